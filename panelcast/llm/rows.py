"""Helpers for building row keys and adding result columns to DataFrames with any schema."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import quoted

MAX_ID = 2**63 - 1

ResultColumnsFn = Callable[[Column], Mapping[str, Column]]


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def document_key(id_column: str, *content: Column) -> Column:
    """Build a struct key that identifies a document and sorts by id, nulls last.

    Its ``tag`` hashes the id and the content. Rows that share an id but differ in content
    therefore get different keys, and exact duplicates get the same key.
    """
    doc_id = column(id_column).cast("long")
    return F.struct(
        F.coalesce(doc_id, F.lit(MAX_ID)).alias("id"),
        F.xxhash64(doc_id, *content).alias("tag"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any in ``df``, ignoring case."""
    existing = {name.lower() for name in df.columns}
    while base_name.lower() in existing:
        base_name += "_"
    return base_name


def nondeterministic_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that runs once per row, even if a downstream filter uses its result.

    Spark duplicates a deterministic UDF into such a filter, with a separate Python worker.
    """
    return F.arrow_udf(func, return_type).asNondeterministic()


def annotate(df: DataFrame, result: Column, to_columns: ResultColumnsFn) -> DataFrame:
    """Evaluate ``result`` once per row and add the columns that ``to_columns`` derives from it.

    Existing columns of the same name are overwritten.
    """
    tmp_col = unique_column_name(df, "_found")
    return (
        df.withColumn(tmp_col, result)
        .withColumns(dict(to_columns(F.col(tmp_col))))
        .drop(tmp_col)
    )


def annotate_from(
    df: DataFrame, key: Column, results: DataFrame, to_columns: ResultColumnsFn
) -> DataFrame:
    """Like :func:`annotate`, but left-join ``results`` on ``key``, using null if unmatched.

    Both sides of the null-safe join read directly from a shuffle, which lets adaptive query
    execution split skewed join keys.
    """
    key_col = unique_column_name(df, "_key")
    result_col = unique_column_name(df, "_found")
    joined = df.withColumn(key_col, key).join(
        results.select(F.struct("*").alias(result_col)),
        F.col(key_col).eqNullSafe(F.col(result_col)["key"]),
        "left",
    )
    return joined.withColumns(dict(to_columns(F.col(result_col)))).drop(
        key_col, result_col
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
