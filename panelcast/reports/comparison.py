"""Model comparison using paired significance tests and pairwise player ranking accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import double_literal
from panelcast.operators.concordance import count_concordant_pairs
from panelcast.operators.permutation import sign_flip_test
from panelcast.reports.forecasts import finite_residuals
from panelcast.sources.scratch import materialize

SIGNIFICANCE_LEVEL = 0.05

# Mean errors that differ by less than this are treated as equal.
ERROR_TOLERANCE = 1e-9

_GAME_KEYS = ["season", "position", "player_id", "week"]
_MODEL_PAIR_KEYS = ["season", "position", "model_a", "model_b"]


def game_errors(forecasts_df: DataFrame) -> DataFrame:
    """Compute the mean absolute ``error`` per model and player-week."""
    valid_df = finite_residuals(forecasts_df).filter("player_id IS NOT NULL")
    return valid_df.groupBy(*_GAME_KEYS, "model").agg(F.avg("abs_error").alias("error"))


def paired_tests(errors_df: DataFrame, **test_options) -> DataFrame:
    """Compute each model pair's MAEs on shared player-weeks and a ``p_value`` for the difference.

    ``errors_df`` is the output of :func:`game_errors`. A player's errors are correlated across
    weeks, so the permutation test swaps model labels per player, not per game. ``test_options``
    are passed to :func:`~panelcast.operators.permutation.sign_flip_test`.
    """
    left_df, right_df = (
        errors_df.toDF(*_GAME_KEYS, f"model_{side}", f"error_{side}") for side in "ab"
    )
    player_errors_df = materialize(
        left_df.join(right_df, _GAME_KEYS)
        .filter("model_a < model_b")
        .groupBy(*_MODEL_PAIR_KEYS, F.expr("player_id AS unit"))
        .agg(
            F.expr("count(*) AS games"),
            F.expr("sum(error_a) AS error_a"),
            F.expr("sum(error_b) AS error_b"),
            F.expr("sum(error_a - error_b) AS difference"),
            F.expr(f"count(*) * {double_literal(ERROR_TOLERANCE)} AS slack"),
        )
    )
    pair_metrics_df = player_errors_df.groupBy(*_MODEL_PAIR_KEYS).agg(
        F.expr("sum(games) AS n"),
        F.expr("count(*) AS n_players"),
        F.expr("sum(error_a) / sum(games) AS mae_a"),
        F.expr("sum(error_b) / sum(games) AS mae_b"),
    )
    return pair_metrics_df.join(
        sign_flip_test(player_errors_df, _MODEL_PAIR_KEYS, **test_options),
        _MODEL_PAIR_KEYS,
    )


def compare_to_best_model(
    errors_df: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test whether each model is significantly worse than the best for its season and position.

    The ``leader`` has the lowest MAE, with ties broken by name. Another model is ``beaten`` if its
    MAE on their shared games is higher, with a p-value of at most ``alpha`` after Holm correction
    for the number of comparisons with the leader. ``errors_df`` is read more than once.
    """
    partition_clause = "PARTITION BY season, position"
    leaderboard_df = (
        errors_df.groupBy("season", "position", "model")
        .agg(F.avg("error").alias("mae"))
        .withColumn(
            "leader",
            F.expr(
                f"first(model) OVER ({partition_clause} ORDER BY round(mae, 9), model)"
            ),
        )
    )
    unpivot_expr = """stack(2, model_a, model_b, mae_a - mae_b,
                        model_b, model_a, mae_b - mae_a) AS (model, leader, gap)"""
    comparisons_df = paired_tests(errors_df).selectExpr(
        "season", "position", unpivot_expr, "p_value"
    )
    p_value_window = f"OVER ({partition_clause} ORDER BY p_value NULLS LAST, model)"
    holm_multiplier = (
        f"count(p_value) OVER ({partition_clause}) + 1 - row_number() {p_value_window}"
    )
    p_adjusted_expr = f"if(p_value IS NULL, null, least(1D, max(stepped) {p_value_window})) AS p_adjusted"
    return (
        leaderboard_df.join(
            comparisons_df, ["season", "position", "model", "leader"], "left"
        )
        .withColumn("stepped", F.expr(f"p_value * ({holm_multiplier})"))
        .selectExpr(
            "season", "position", "model", "mae", "leader", "gap", p_adjusted_expr
        )
        .withColumn(
            "beaten",
            F.expr(f"(gap > 0 AND p_adjusted <= {double_literal(alpha)}) IS TRUE"),
        )
    )


def pairwise_ranking_accuracy(forecasts_df: DataFrame) -> DataFrame:
    """Compute the fraction of correctly ranked player pairs per week, position and model.

    Pairs tied on actual points are excluded; pairs tied on predicted points count as half correct.
    """
    group_keys = ["season", "week", "position", "model"]
    return count_concordant_pairs(
        finite_residuals(forecasts_df), group_keys, "actual", "predicted"
    ).selectExpr(
        *group_keys,
        "n",
        "n_pairs",
        "n_concordant AS n_right",
        "n_tied",
        "try_divide(n_concordant + n_tied / 2, n_pairs) AS accuracy",
    )
