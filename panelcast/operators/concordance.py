"""Count concordant and discordant pairs for two columns without enumerating the pairs.

Each group's points are ranked by each column, and both rankings are split into blocks. The points
of a discordant pair share an x block, or else a y block, or else lie in grid cells that are
themselves discordant. Each case reduces to a small weighted inversion count. With ``n`` points,
no subproblem has more than about ``n ** (2 / 3)`` rows.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.joins import join_dimension
from panelcast.operators.ranking import number_rows
from panelcast.sources.scratch import (
    materialize_summary,
    broadcast_if_small,
    materialize,
)

# Minimum block size, in points.
BLOCK_POINTS = 65_536


def count_concordant_pairs(
    df: DataFrame, keys: Sequence[str], x: str, y: str, block_points: int = BLOCK_POINTS
) -> DataFrame:
    """For each non-null key, count the rows (``n``) and pairs that differ in ``x`` (``n_pairs``).

    Of those pairs, ``n_concordant`` have the same order in ``y``, ``n_tied`` are tied in ``y``, and
    ``n_discordant`` have the opposite order. Both columns must be numeric, with no nulls or NaNs.
    """
    keys = list(keys)
    # Adding zero normalizes -0.0 to 0.0.
    points_df = df.groupBy(
        *keys, F.expr(f"{x} + 0 AS x"), F.expr(f"{y} + 0 AS y")
    ).count()
    points_df = materialize(points_df.withColumnRenamed("count", "weight"))
    counts_df = materialize_summary(_count_ties(points_df, keys))

    ranked_df = number_rows(
        number_rows(points_df, keys, ["x", "y"], "by_x"), keys, ["y", "x"], "by_y"
    )
    block_size_sql = (
        f"greatest({int(block_points)}, ceil(pow(n_points, 2 / 3))) AS span"
    )
    blocked_df = join_dimension(
        ranked_df, broadcast_if_small(counts_df).selectExpr(*keys, block_size_sql), keys
    ).selectExpr(
        *keys,
        "weight",
        "by_x",
        "by_y",
        "by_x DIV span AS x_block",
        "by_y DIV span AS y_block",
    )
    subproblems_sql = """stack(3, 'x', x_block, by_x, by_y,
                           'y', y_block, x_block, by_y,
                           'grid', 0L, x_block, y_block) AS (shared, block, x, y)"""

    def count_discordant(group: pa.Table) -> pa.Table:
        inversions = count_weighted_inversions(
            *(group[name].to_numpy() for name in ("x", "y", "weight"))
        )
        return (
            group.select(keys)
            .slice(0, 1)
            .append_column("opposed", pa.array([inversions]))
        )

    discordant_df = (
        blocked_df.selectExpr(*keys, "weight", subproblems_sql)
        .groupBy(*keys, "shared", "block", "x", "y")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*keys, "shared", "block")
        .applyInArrow(
            count_discordant, f"{points_df.select(keys).schema.toDDL()}, opposed bigint"
        )
        .groupBy(*keys)
        .agg(F.sum("opposed").alias("n_discordant"))
    )
    concordant_sql = "n_pairs - n_tied - n_discordant AS n_concordant"
    joined_df = discordant_df.join(broadcast_if_small(counts_df), keys)
    return joined_df.selectExpr(
        *keys, "n", "n_pairs", concordant_sql, "n_tied", "n_discordant"
    )


def count_weighted_inversions(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> int:
    """Sum the weight products of all pairs where one point has greater ``x`` and smaller ``y``.

    Each pair is counted at the most significant bit in which its ``y`` ranks differ. Before each
    step, points that share all higher bits are contiguous and sorted by ``x``.
    """
    order, total = np.lexsort([y, x]), 0
    rank = np.unique(y, return_inverse=True)[1][order]
    weight = weight[order]
    for bit in reversed(range(int(rank.max()).bit_length())):
        set_bit_weight = weight * (rank >> bit & 1)
        prefix_sum = np.cumsum(set_bit_weight) - set_bit_weight
        prefix_sum -= np.maximum.accumulate(
            prefix_sum * (np.diff(rank >> (bit + 1), prepend=-1) != 0)
        )
        total += int(prefix_sum @ (weight - set_bit_weight))
        order = np.argsort(rank >> bit, kind="stable")
        rank, weight = rank[order], weight[order]
    return total


def _count_ties(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``n_points``, ``n_pairs`` and ``n_tied`` per key from tie group sizes."""
    grouping_sets = [[*keys, "x", "y"], [*keys, "x"], [*keys, "y"], keys]
    equal_in_sql = (
        "concat(if(grouping(x) = 0, 'x', ''), if(grouping(y) = 0, 'y', '')) AS equal_in"
    )

    def pair_count_sql(tied_cols: str) -> str:
        return (
            f"sum(weight * (weight - 1) DIV 2) FILTER (WHERE equal_in = '{tied_cols}')"
        )

    return (
        points_df.groupingSets(grouping_sets, *keys, "x", "y")
        .agg(F.sum("weight").alias("weight"), F.expr(equal_in_sql))
        .groupBy(*keys)
        .agg(
            F.expr("max(weight) AS n"),
            F.expr("count_if(equal_in = 'xy') AS n_points"),
            F.expr(f"{pair_count_sql('')} - {pair_count_sql('x')} AS n_pairs"),
            F.expr(f"{pair_count_sql('y')} - {pair_count_sql('xy')} AS n_tied"),
        )
    )
