"""Ridge regression with two sets of additive effects, such as players and opponents.

Each sweep solves for the player effects with the opponent effects fixed, then vice versa. The error
contracts by a factor derived from the row counts, which gives a provable convergence bound. Small
groups are shuffled once and solved in a single task. Larger groups are partitioned by player, since
each player has few rows. An opponent may have any number of rows, because the opponent update uses
partial aggregation.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import double_literal
from panelcast.sources.scratch import (
    materialize_summary,
    broadcast_if_small,
    materialize,
    materialize_for_join,
)

MAX_SWEEPS = 5_000

# Number of sweeps chained into one query before materializing and checking convergence.
SWEEPS_PER_CONVERGENCE_CHECK = 4

# Maximum rows per key to solve in a single task, at about 45 bytes per row.
TASK_ROWS = 8_000_000


def fit_opponent_effects(
    matchups_df: DataFrame,
    keys: Sequence[str],
    penalty: float,
    tolerance: float = 1e-8,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Fit ``value = base + player effect + opponent effect`` separately for each key.

    ``matchups_df`` has the keys, ``player``, ``opponent`` and ``value``, all non-null. ``base``
    is the key's mean value, and the effects minimize the squared error plus an L2 term weighted by
    ``penalty``. Returns the keys, ``opponent``, ``n``, ``mean``, ``base`` and ``effect``. Each
    effect is accurate to ``tolerance``, scaled by the key's largest absolute effect if above 1.
    """
    keys, df = list(keys), materialize(matchups_df)
    large_keys_df = materialize_summary(
        df.groupBy(*keys).count().filter(F.col("count") > task_rows).select(*keys)
    )
    if large_keys_df.isEmpty():
        return _fit_per_group(df, keys, penalty, tolerance)
    small_groups_df, large_groups_df = (
        df.join(broadcast_if_small(large_keys_df), keys, how)
        for how in ("left_anti", "left_semi")
    )
    return _fit_per_group(small_groups_df, keys, penalty, tolerance).unionByName(
        _fit_distributed(large_groups_df, keys, penalty, tolerance)
    )


def _fit_per_group(
    df: DataFrame, keys: list[str], penalty: float, tolerance: float
) -> DataFrame:
    def fit_group(group: pa.Table) -> pa.Table:
        players, opponents = (
            group[name].combine_chunks().dictionary_encode()
            for name in ("player", "opponent")
        )
        player_idx, opponent_idx = (
            encoded.indices.to_numpy().astype(int) for encoded in (players, opponents)
        )
        values = group["value"].to_numpy().astype(float)
        n = np.bincount(opponent_idx)
        return pa.table(
            {
                **{key: pa.repeat(group[key][0], len(n)) for key in keys},
                "opponent": opponents.dictionary,
                "n": n,
                "mean": np.bincount(opponent_idx, values) / n,
                "base": np.full(len(n), values.mean()),
                "effect": _settled(
                    player_idx, opponent_idx, values - values.mean(), penalty, tolerance
                ),
            }
        )

    key_schema = df.select(*keys, "opponent").schema.toDDL()
    schema = f"{key_schema}, n bigint, mean double, base double, effect double"
    input_df = df.select(*keys, "player", "opponent", "value")
    return input_df.groupBy(*keys).applyInArrow(fit_group, schema)


def _settled(
    player_idx: np.ndarray,
    opponent_idx: np.ndarray,
    residuals: np.ndarray,
    penalty: float,
    tolerance: float,
) -> np.ndarray:
    """Solve for one key's opponent effects, given zero-based player and opponent indices."""
    player_denom = np.bincount(player_idx) + penalty
    opponent_denom = np.bincount(opponent_idx) + penalty
    contraction = (
        (1 - penalty / player_denom)[player_idx]
        * (1 - penalty / opponent_denom)[opponent_idx]
    ).max()
    effect = np.zeros(len(opponent_denom))
    for _ in range(MAX_SWEEPS):
        player_effect = (
            np.bincount(player_idx, residuals - effect[opponent_idx]) / player_denom
        )
        previous = effect
        effect = (
            np.bincount(opponent_idx, residuals - player_effect[player_idx])
            / opponent_denom
        )
        threshold = tolerance * (1 - contraction) * max(np.abs(effect).max(), 1)
        if not np.abs(effect - previous).max() * contraction > threshold:
            return effect
    raise ArithmeticError(f"The effects did not settle within {MAX_SWEEPS} sweeps.")


def _fit_distributed(
    df: DataFrame, keys: list[str], penalty: float, tolerance: float
) -> DataFrame:
    baselines_df = df.groupBy(*keys).agg(F.expr("avg(value) AS base"))
    opponents_df = materialize_summary(
        df.groupBy(*keys, "opponent")
        .agg(F.expr("count(*) AS n"), F.expr("avg(value) AS mean"))
        .join(materialize_for_join(baselines_df), keys)
        .withColumn("id", F.monotonically_increasing_id())
    )

    player_window = Window.partitionBy("player", *keys)
    residuals_df = (
        df.join(broadcast_if_small(opponents_df), [*keys, "opponent"])
        .selectExpr("player", *keys, "id", "n", "value - base AS surplus")
        .withColumn("games", F.count("*").over(player_window))
        .persist()
    )
    try:
        effects_df = _solve(residuals_df, keys, opponents_df, penalty, tolerance)
    finally:
        residuals_df.unpersist()
    return opponents_df.join(effects_df, "id").drop("id")


def _solve(
    df: DataFrame,
    keys: list[str],
    opponents_df: DataFrame,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Iteratively solve for the ``effect`` of each opponent ``id``.

    Each sweep starts from a Chebyshev extrapolation of the previous iterates (Golub and Varga,
    1961), which reduces the number of sweeps by about two thirds.
    """
    penalty_sql = double_literal(penalty)
    player_window = Window.partitionBy("player", *keys)
    contraction_sql = (
        f"coalesce(max(n / (n + {penalty_sql}) * games / (games + {penalty_sql})), 0)"
    )
    contraction = df.selectExpr(contraction_sql).first()[0]
    player_effect = F.sum(F.expr("surplus - guess")).over(player_window) / F.expr(
        f"games + {penalty_sql}"
    )
    extrapolated_sql = (
        f"previous + {double_literal(2 / (2 - contraction))} * (effect - previous)"
    )
    # The remaining error is at most contraction / (1 - contraction) times the last update.
    not_converged = F.expr(
        f"""max(abs(effect - previous)) * {double_literal(contraction)}
            > {double_literal(tolerance * (1 - contraction))} * greatest(max(abs(effect)), 1)"""
    )

    def run_sweep(state_df: DataFrame, weight: float) -> DataFrame:
        # The state has one row per opponent, so it can be broadcast if the opponents table can.
        estimates_df = state_df.select("id", "guess", "previous")
        return (
            df.join(
                F.broadcast(estimates_df) if opponents_df.isLocal() else estimates_df,
                "id",
            )
            .withColumn("strength", player_effect)
            .groupBy("id", *keys)
            .agg(
                F.expr(
                    f"sum(surplus - strength) / (count(*) + {penalty_sql}) AS effect"
                ),
                F.expr("max(guess) AS previous"),
                F.expr("max(previous) AS older"),
            )
            .selectExpr(
                "*",
                f"older + {double_literal(weight)} * ({extrapolated_sql} - older) AS guess",
            )
        )

    state_df, weights = opponents_df.selectExpr(
        "id", "0D AS guess", "0D AS previous"
    ), _chebyshev_weights(contraction)
    for _ in range(0, MAX_SWEEPS, SWEEPS_PER_CONVERGENCE_CHECK):
        for weight in islice(weights, SWEEPS_PER_CONVERGENCE_CHECK):
            state_df = run_sweep(state_df, weight)
        state_df = materialize(state_df)
        if (
            state_df.groupBy(*keys)
            .agg(not_converged.alias("open"))
            .filter("open")
            .isEmpty()
        ):
            return state_df.select("id", "effect")
    raise ArithmeticError(f"The effects did not settle within {MAX_SWEEPS} sweeps.")


def _chebyshev_weights(contraction: float) -> Iterator[float]:
    spectral_radius = contraction / (2 - contraction)
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight
