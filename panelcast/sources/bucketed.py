"""Bucketed, sorted Parquet tables that preserve their layout when read back.

Windows, aggregations and joins on the bucket key need no shuffle, and a filter on it prunes the
scan to one file. Spark only gets bucketing metadata from its catalog, so the bucket spec is stored
in a sidecar file and the table is registered just long enough to plan a scan. No persistent
metastore is required.
"""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.numeric import quoted
from panelcast.sources import files

# Written after the data, so it also marks the table as complete.
MARKER_FILE = "_buckets.json"

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


class BucketSpec(NamedTuple):
    """Table layout: rows are hash-bucketed by ``key``, then sorted by ``key`` and ``order``."""

    key: str
    order: Sequence[str]
    buckets: int


class Bucketed(NamedTuple):
    rows: DataFrame
    layout: BucketSpec


def bucket_count(rows: DataFrame, rows_per_bucket: int) -> int:
    """Return a bucket count targeting ``rows_per_bucket``, with at least one bucket per core."""
    required_buckets = math.ceil(rows.count() / rows_per_bucket)
    return min(
        MAX_BUCKETS,
        max(required_buckets, rows.sparkSession.sparkContext.defaultParallelism),
    )


def write_bucketed(
    rows: DataFrame, path: str, layout: BucketSpec, **options
) -> Bucketed:
    """Write a table to a new folder, one file per bucket, and read it back."""
    spark, (key, sort_columns, num_buckets) = rows.sparkSession, layout
    if files.exists(spark, path):
        raise FileExistsError(path)
    writer = (
        rows.repartition(num_buckets, key)
        .write.bucketBy(num_buckets, key)
        .sortBy(key, *sort_columns)
    )
    with _temporary_catalog_entry(spark) as table_name:
        writer.saveAsTable(
            table_name,
            format="parquet",
            path=files.qualify_path(spark, path),
            **options,
        )
    metadata = {"columns": rows.schema.toDDL(), "layout": layout}
    files.write_text(spark, f"{path}/{MARKER_FILE}", json.dumps(metadata))
    return read_bucketed(spark, path)


def read_bucketed(spark: SparkSession, path: str) -> Bucketed | None:
    """Read a bucketed table written by any session. Return None if it is missing or incomplete."""
    try:
        metadata = json.loads(files.read_text(spark, f"{path}/{MARKER_FILE}"))
    except json.JSONDecodeError:
        return None
    key, sort_columns, num_buckets = layout = BucketSpec(*metadata["layout"])
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_catalog_entry(spark) as table_name:
        spark.sql(f"""CREATE TABLE {table_name} ({metadata["columns"]}) USING parquet
                CLUSTERED BY ({quoted(key)}) SORTED BY ({", ".join(map(quoted, [key, *sort_columns]))})
                INTO {num_buckets} BUCKETS LOCATION '{location}'""")
        return Bucketed(spark.table(table_name), layout)


@contextmanager
def _temporary_catalog_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit, keeping its files."""
    table_name = f"panelcast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
