"""Error reports for stored forecasts, grouped by season, position and model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.football import TARGET
from panelcast.operators.accuracy import forecast_errors, to_decimals, with_relative_mae
from panelcast.operators.columns import nullify_non_finite
from panelcast.operators.histogram import histogram
from panelcast.operators.quantiles import exact_quantiles
from panelcast.operators.sketches import group_for_sketches, approx_quantile

GROUP_KEYS = ("season", "position", "model")
ERROR_QUANTILE = 0.95
AXIS_MARGIN = 1.08
RESIDUAL_BINS = 40
OVERLAY_BINS = 35

_AXIS_MAX = f"{AXIS_MARGIN}D * max(greatest(actual, predicted)) AS axis_max"


def with_residuals(forecasts: DataFrame) -> DataFrame:
    """Add ``residual`` (predicted minus actual) and ``abs_error`` columns."""
    return nullify_non_finite(forecasts).selectExpr(
        "*", "predicted - actual AS residual", "abs(predicted - actual) AS abs_error"
    )


def finite_residuals(forecasts: DataFrame) -> DataFrame:
    """Add residuals and keep only forecasts with finite actual and predicted values."""
    return with_residuals(forecasts).filter("residual IS NOT NULL")


def summary(forecasts: DataFrame) -> DataFrame:
    """Compute per-group statistics in one pass, for reuse across reports on the same forecasts."""
    agg_exprs = (
        "count(*) AS n",
        "avg(abs_error) AS mae",
        "avg(residual) AS bias",
        "100 * count_if(predicted > actual) / count(*) AS over_pct",
        "min(residual) AS least_residual",
        "max(residual) AS greatest_residual",
        "min(least(actual, predicted)) AS least_points",
        "max(greatest(actual, predicted)) AS greatest_points",
        _AXIS_MAX,
    )
    return finite_residuals(forecasts).groupBy(*GROUP_KEYS).agg(*map(F.expr, agg_exprs))


def diagnostics(groups: DataFrame) -> DataFrame:
    """Select the count, MAE, bias and overprediction percentage from a :func:`summary`."""
    return groups.select(*GROUP_KEYS, "n", "mae", "bias", "over_pct")


def error_bounds(forecasts: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Compute the exact p95 absolute error and an axis limit that covers all points."""
    axis_limits = (groups or summary(forecasts)).select(*GROUP_KEYS, "axis_max")
    quantiles = {"error_p95": ERROR_QUANTILE}
    return exact_quantiles(
        finite_residuals(forecasts), GROUP_KEYS, "abs_error", quantiles
    ).join(axis_limits, list(GROUP_KEYS))


def sketched_error_bounds(forecasts: DataFrame) -> DataFrame:
    """Approximate :func:`error_bounds` in a single pass using a fixed-size quantile sketch."""
    quantile = approx_quantile("abs_error", ERROR_QUANTILE).alias("error_p95")
    groups = group_for_sketches(finite_residuals(forecasts), *GROUP_KEYS)
    return groups.agg(F.expr("count(*) AS n"), quantile, F.expr(_AXIS_MAX))


def residual_histogram(
    forecasts: DataFrame, groups: DataFrame | None = None, bins: int = RESIDUAL_BINS
) -> DataFrame:
    """Build a histogram of residuals with separate bin edges for each group."""
    bounds = (groups or summary(forecasts)).select(
        *GROUP_KEYS, "least_residual", "greatest_residual"
    )
    return histogram(
        finite_residuals(forecasts), "residual", bins, GROUP_KEYS, bounds=bounds
    )


def overlaid_histogram(
    forecasts: DataFrame, groups: DataFrame | None = None, bins: int = OVERLAY_BINS
) -> DataFrame:
    """Build histograms of actual and predicted points that share bin edges within each group."""
    bounds = (groups or summary(forecasts)).select(
        *GROUP_KEYS, "least_points", "greatest_points"
    )
    unpivot_expr = (
        "stack(2, 'Actual', actual, 'Predicted', predicted) AS (series, points)"
    )
    points = finite_residuals(forecasts).selectExpr(*GROUP_KEYS, unpivot_expr)
    return histogram(points, "points", bins, GROUP_KEYS, ["series"], bounds=bounds)


def compute_accuracy_metrics(forecasts: DataFrame, weekly: DataFrame) -> DataFrame:
    """Compute MAE, RMSE, R squared and relative MAE for each group.

    Relative MAE is normalized by the position's mean points in prior seasons.
    """
    history = (
        weekly.groupBy("position", "season")
        .agg(F.expr(f"sum({TARGET}) AS total"), F.expr(f"count({TARGET}) AS games"))
        .filter("games > 0")
        .groupBy("position")
        .agg(F.expr("array_sort(collect_list((season, total, games))) AS seasons"))
    )

    def sum_prior_seasons(field: str) -> str:
        return f"aggregate(seasons, 0D, (sum, s) -> sum + if(s.season < season, s.{field}, 0))"

    errors = (
        forecast_errors(finite_residuals(forecasts), GROUP_KEYS)
        .join(history, "position", "left")
        .withColumn(
            "train_mean",
            F.expr(
                f"try_divide({sum_prior_seasons('total')}, {sum_prior_seasons('games')})"
            ),
        )
    )
    metrics = ["mae", "rmse", "r2", "relative_mae"]
    return to_decimals(
        with_relative_mae(errors).select(*GROUP_KEYS, "n", *metrics), metrics, 4
    )
