"""Parquet tables with atomic writes."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast.functions.numeric import quoted
from panelcast.sources import files
from panelcast.sources.editions import current_version_path, new_edition

# Preserves column order and types, even for an empty table.
SCHEMA_FILE = "_schema.json"

BUCKET_COLUMN = "key_bucket"


def write_table(
    rows: DataFrame, path: str, by_season: bool = True, rebalance: bool = True
) -> DataFrame:
    """Replace the table at ``path`` with a new version and read it back.

    Partitions by ``BUCKET_COLUMN`` if present, otherwise by season if ``by_season`` is set.
    Rebalancing keeps files near the advisory partition size by splitting large partitions across
    tasks and coalescing small ones. Without it, each task writes a file to every partition it has
    rows for. ``rows`` may be derived from the table being replaced.
    """
    spark, schema = rows.sparkSession, rows.schema
    partition_col = (
        BUCKET_COLUMN
        if BUCKET_COLUMN in schema.names
        else "season" if by_season else None
    )
    if partition_col in schema.names:
        writer = (
            rows.hint("rebalance", partition_col) if rebalance else rows
        ).write.partitionBy(partition_col)
    else:
        writer = rows.write
    with new_edition(spark, path) as version_path:
        writer.parquet(version_path)
        files.write_text(spark, f"{version_path}/{SCHEMA_FILE}", schema.json())
    return _scan(spark, version_path, schema)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the current version of the table at ``path``, or return None if no write has completed.

    To read an earlier version, pass its folder as ``path``.
    """
    version_path, schema_json = _resolve_table(spark, path)
    return (
        _scan(spark, version_path, StructType.fromJson(json.loads(schema_json)))
        if schema_json
        else None
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`read_table` would find a table at ``path``."""
    return bool(_resolve_table(spark, path)[1])


def _resolve_table(spark: SparkSession, path: str) -> tuple[str, str]:
    """Return the table's data path and schema JSON. The JSON is empty if there is no table."""
    version_path = current_version_path(spark, path) or path
    return version_path, files.read_text(spark, f"{version_path}/{SCHEMA_FILE}")


def _scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(path).selectExpr(*map(quoted, schema.names))
    )
