"""Top-N selection, deduplication and row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.sources.scratch import materialize, materialize_for_join


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based rank in ``rank_col`` if given.

    Spark applies the limit in every map task before the shuffle, so even a hot key sends at most
    ``n`` rows per task to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_df = df.withColumn("_place", row_number).filter(f"_place <= {n}")
    return (
        top_df.withColumnRenamed("_place", rank_col)
        if rank_col
        else top_df.drop("_place")
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the whole row that sorts highest on ``order_cols``."""
    return top_n_per_key(df, keys, [F.desc(name) for name in order_cols], 1)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    start: int = 0,
) -> DataFrame:
    """Number the rows of each non-null key without shuffling all of them to one task.

    The table is range-partitioned and sorted, each task numbers its own partition, and the window
    runs only over per-partition row counts. ``order_by`` must be unique within a key.
    """
    indexed_df = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    offsets_df = (
        indexed_df.groupBy(*keys, "_slice")
        .agg(F.expr("count(*) AS size"), F.expr("min(_serial) AS first"))
        .withColumn(
            "through", F.sum("size").over(Window.partitionBy(*keys).orderBy("_slice"))
        )
        .select(*keys, "_slice", F.expr(f"through - size - first + {start} AS _offset"))
    )
    joined_df = indexed_df.join(materialize_for_join(offsets_df), [*keys, "_slice"])
    return joined_df.select(*df.columns, F.expr("_serial + _offset").alias(name))
