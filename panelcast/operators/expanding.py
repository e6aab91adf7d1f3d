"""Exact expanding-window order statistics for groups of any size.

A window over all preceding rows would sort an entire group in one task. Instead, the values go
through one distributed sort and are split into blocks. Counts per block and period identify the
block containing each period's target rank, and only that block is searched. A group of ``n`` values
has about ``sqrt(n)`` blocks of up to about ``2 * sqrt(n)`` values, which bounds the window size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.joins import join_dimension
from panelcast.operators.ranking import number_rows
from panelcast.sources.scratch import (
    materialize_summary,
    broadcast_if_small,
    materialize,
    materialize_for_join,
)


def expanding_order_statistic(
    df: DataFrame,
    keys: Sequence[str],
    time_cols: Sequence[str],
    value_col: str,
    rank_sql: str,
) -> DataFrame:
    """Return ``n_earlier`` and the ``statistic`` of prior values for each non-null key and period.

    Prior values are the key's non-null values from strictly earlier periods. Periods are ordered by
    ``time_cols`` and must have low cardinality, like calendar weeks. ``rank_sql`` is a SQL
    expression over ``n_earlier`` giving the 1-based ascending rank to select. The statistic is null
    if that rank is out of range.
    """
    keys, period_keys = list(keys), [*keys, *time_cols]
    counts_df = materialize(
        df.groupBy(*period_keys, F.expr(f"{value_col} AS _value")).count()
    )
    time_window = Window.partitionBy(*keys).orderBy(*time_cols)
    periods_df = materialize_summary(
        counts_df.groupBy(*period_keys)
        .agg(F.expr("sum(if(_value IS NULL, 0, count)) AS _size"))
        .select(
            *period_keys,
            F.row_number().over(time_window).alias("_period"),
            F.count("*").over(Window.partitionBy(*keys)).cast("int").alias("_last"),
            (F.sum("_size").over(time_window) - F.col("_size")).alias("n_earlier"),
        )
        .withColumn("_rank", F.expr(rank_sql))
    )

    calendar_df = broadcast_if_small(periods_df).select(
        *period_keys, "_period", "_last"
    )
    values_df = join_dimension(
        counts_df.filter("_value IS NOT NULL"), calendar_df, period_keys, "inner"
    ).drop(*time_cols)
    blocks_df = number_rows(
        values_df.filter("_period < _last"), keys, ["_value", "_period"], "_place"
    )
    blocks_df = blocks_df.withColumn("_block", F.expr("floor(sqrt(_place))"))

    target_keys = [*keys, "_target"]
    ranks_df = broadcast_if_small(periods_df).selectExpr(
        *keys, "_period AS _target", "_rank"
    )
    target_blocks_df = _locate_rank(
        join_dimension(_count_prior_values(blocks_df, keys), ranks_df, target_keys),
        target_keys,
        "_block",
    )
    candidates_df = blocks_df.join(
        materialize_for_join(target_blocks_df.select(*target_keys, "_block", "_rank")),
        [*keys, "_block"],
    )
    prior_df = candidates_df.filter("_period < _target").withColumnRenamed(
        "count", "_size"
    )
    selected_df = _locate_rank(prior_df, target_keys, "_place")
    statistics_df = selected_df.selectExpr(
        *keys, "_target AS _period", "_value AS statistic"
    )
    result_df = periods_df.join(statistics_df, [*keys, "_period"], "left")
    return result_df.select(*period_keys, "n_earlier", "statistic")


def _count_prior_values(blocks_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each block's values that precede each ``_target`` period, omitting zero counts."""
    time_window = Window.partitionBy(*keys, "_block").orderBy("_period")
    return (
        blocks_df.groupBy(*keys, "_block", "_period", "_last")
        .agg(F.sum("count").alias("count"))
        .withColumn("_size", F.sum("count").over(time_window))
        .withColumn("_until", F.coalesce(F.lead("_period").over(time_window), "_last"))
        .selectExpr(
            *keys,
            "_block",
            "_size",
            "explode(sequence(_period + 1, _until)) AS _target",
        )
    )


def _locate_rank(
    buckets_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Select each group's bucket containing ``_rank``, and make ``_rank`` relative to it."""
    prior_count = F.sum("_size").over(
        Window.partitionBy(*keys).orderBy(order_col)
    ) - F.col("_size")
    return buckets_df.withColumn("_rank", F.col("_rank") - prior_count).filter(
        "_rank BETWEEN 1 AND _size"
    )
