"""Read and write CSV exports whose values round-trip, and read CSV files from other tools."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import csv_text
from panelcast.functions.numeric import quoted
from panelcast.operators.columns import nullify_non_finite
from panelcast.operators.joins import join_dimension
from panelcast.sources import files
from panelcast.sources.csv_records import read_records
from panelcast.sources.editions import current_version_path, new_edition
from panelcast.sources.schemas import to_ddl
from panelcast.sources.scratch import materialize_summary, broadcast_if_small

# Maximum number of distinct column names across files that are read together.
MAX_COLUMNS = 10_000

# RFC 4180 quoting with no whitespace trimming.
_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Gzip files are not splittable, so this caps the rows that a single task has to read from one.
COMPRESSED_FILE_ROWS = 200_000

# Sidecar file listing the columns shared by all files of a compressed output version.
_HEADER_FILE = "_header.json"

# Groups of compatible types, each ordered from narrowest to widest.
_TYPE_FAMILIES = (("int", "bigint", "double"), ("boolean",), ("date", "timestamp"))


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write a new version of the output at ``path`` as CSV files, each with a header row.

    Nulls and empty strings are both written as empty fields. If ``compressed`` is set, the same
    content is written with gzip compression.
    """
    spark = df.sparkSession
    with new_edition(spark, path) as version_path:
        writer = df.write.options(
            **_DIALECT, **files.SUCCESS_MARKER_OPTIONS, emptyValue=""
        )
        if compressed:
            writer.options(
                compression="gzip", maxRecordsPerFile=COMPRESSED_FILE_ROWS
            ).csv(version_path)
            files.write_text(
                spark, f"{version_path}/{_HEADER_FILE}", json.dumps(df.columns)
            )
        else:
            writer.csv(version_path)


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame | None:
    """Read a CSV file, a fully written folder or an output's current version; else return None.

    Large files are read in parallel, and quoted fields may contain line breaks. Files in a folder
    are unioned by column name. Columns are cast according to ``types``, defaulting to string. If
    ``types`` is None, the schema is inferred from all values in an extra pass.

    Empty fields are read as null, as are NaN, infinities and markers such as ``NA`` in non-string
    columns. A record that does not match its header fails the job with an error giving its location.
    """
    path = current_version_path(spark, path) or path
    if not files.is_finished(spark, path):
        return None
    if types is not None and (header := _read_shared_header(spark, path)):
        dtypes = [types.get(name, "string") for name in header]
        return _cast_columns(
            _read_compressed_files(spark, path, header),
            map(quoted, header),
            header,
            dtypes,
        )
    records = read_records(spark, path)
    headers = materialize_summary(records.headers())
    names = _merge_headers(headers) or list(types or ())

    names_array = F.lit(names).cast("array<string>")
    field_indices = F.transform(
        names_array, lambda name: F.array_position("header", name).cast("int") - 1
    )
    layouts = broadcast_if_small(headers).select(
        "path", field_indices.alias("places"), F.size("header").alias("n")
    )
    error_message = (
        "format_string('Record %d of %s does not fit its header.', record_no, path)"
    )
    parsed_df = (
        join_dimension(records.rows.filter("record_no > 0"), layouts, ["path"], "inner")
        # Without the explode, Spark re-parses the line for each column used in a downstream filter.
        .withColumn(
            "fields", F.explode(F.array(csv_text.fields(F.col("text"))))
        ).withColumn(
            "fields",
            F.expr(f"if(size(fields) = n, fields, raise_error({error_message}))"),
        )
    )
    dtypes = (
        _infer_column_types(parsed_df, names)
        if types is None
        else [types.get(n, "string") for n in names]
    )
    return _cast_columns(
        parsed_df,
        (f"get(fields, places[{i}])" for i in range(len(names))),
        names,
        dtypes,
    )


def deduplicate_column_names(headers: Iterable[str]) -> list[str]:
    """Append underscores to empty or duplicate names until all are unique, ignoring case."""
    names, seen = [], {""}
    for name in headers:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        names.append(name)
    return names


def collect_column_metadata(columns: DataFrame) -> list:
    """Collect and sort per-column metadata rows, raising if there are more than ``MAX_COLUMNS``."""
    rows = sorted(columns.limit(MAX_COLUMNS + 1).collect())
    if len(rows) > MAX_COLUMNS:
        raise ValueError(f"The files have more than {MAX_COLUMNS} different columns.")
    return rows


def _read_shared_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a compressed output version, or an empty list for other paths."""
    header_json = (
        ""
        if files.is_file(spark, path)
        else files.read_text(spark, f"{path}/{_HEADER_FILE}")
    )
    return json.loads(header_json or "[]")


def _read_compressed_files(
    spark: SparkSession, path: str, header: Sequence[str]
) -> DataFrame:
    """Read a compressed output version with all columns as strings.

    One task reads each file from the start, so the quote state is known without a scratch copy.
    """
    reader = spark.read.schema(to_ddl(dict.fromkeys(header, "string"))).options(
        **_DIALECT
    )
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def _cast_columns(
    df: DataFrame,
    field_exprs: Iterable[str],
    names: Sequence[str],
    dtypes: Sequence[str],
) -> DataFrame:
    cast_exprs = map(csv_text.cast, field_exprs, dtypes)
    return nullify_non_finite(
        df.selectExpr(*cast_exprs).toDF(*deduplicate_column_names(names))
    )


def _merge_headers(headers: DataFrame) -> list[str]:
    """Return the distinct column names, ordered by their lowest index in any header."""
    names = headers.select(F.posexplode("header").alias("place", "name"))
    min_indices = names.groupBy("name").agg(F.min("place").alias("place"))
    return [
        row.name for row in collect_column_metadata(min_indices.select("place", "name"))
    ]


def _infer_column_types(parsed_df: DataFrame, names: Sequence[str]) -> list[str]:
    """Infer the narrowest type that fits each column's values, using double for all-null columns."""
    values = parsed_df.selectExpr(
        "posexplode(transform(places, i -> get(fields, i))) AS (i, text)"
    )
    observed_types = values.selectExpr("i", csv_text.narrowest_type("text")).distinct()
    types_by_column = [set() for _ in names]
    for index, dtype in observed_types.collect():
        types_by_column[index] |= {dtype} - {None}

    def find_common_type(dtypes: set[str]) -> str:
        family = next(
            (family for family in _TYPE_FAMILIES if dtypes <= set(family)), None
        )
        return max(dtypes, key=family.index, default="double") if family else "string"

    return list(map(find_common_type, types_by_column))
