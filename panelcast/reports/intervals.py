"""Conformal prediction intervals for stored forecasts, calibrated on an expanding window.

The half-width is the ``ceil(coverage * (n + 1))``-th smallest of the ``n`` absolute errors for the
same model and position in prior weeks. As long as the error distribution is stable, the coverage
probability is at least ``coverage`` (Vovk, Gammerman and Shafer, 2005).
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.football import PLAYER_WEEK_KEY
from panelcast.operators.expanding import expanding_order_statistic
from panelcast.operators.joins import join_dimension
from panelcast.reports.forecasts import GROUP_KEYS, with_residuals
from panelcast.sources.scratch import materialize_for_join

COVERAGE = 0.95

_SERIES_KEYS = ("position", "model")
_TIME_COLUMNS = ("season", "week")


def with_intervals(forecasts: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Return each finite forecast with its interval and whether it ``covered`` the actual points.

    The interval is null until there are enough prior errors (19 for 95% coverage). To prevent
    leakage, a week's results only affect the intervals of later weeks.
    """
    if not 0 < coverage < 1:
        raise ValueError("coverage must lie between 0 and 1.")
    numerator, denominator = (
        Fraction(coverage).limit_denominator(100_000).as_integer_ratio()
    )
    rank_expr = f"({numerator} * (n_earlier + 1) + {denominator - 1}) DIV {denominator}"
    valid_df = with_residuals(forecasts).filter("predicted IS NOT NULL")
    half_widths = expanding_order_statistic(
        valid_df, _SERIES_KEYS, _TIME_COLUMNS, "abs_error", rank_expr
    )
    return join_dimension(
        valid_df, materialize_for_join(half_widths), [*_SERIES_KEYS, *_TIME_COLUMNS]
    ).selectExpr(
        *PLAYER_WEEK_KEY,
        *_SERIES_KEYS,
        "actual",
        "predicted",
        "n_earlier AS n_calibration",
        "statistic AS half_width",
        "predicted - statistic AS interval_low",
        "predicted + statistic AS interval_high",
        "abs_error <= statistic AS covered",
    )


def coverage_table(intervals: DataFrame) -> DataFrame:
    """Compute empirical coverage and mean half-width per season, position and model.

    Only intervals with a known actual value are counted.
    """
    return intervals.groupBy(*GROUP_KEYS).agg(
        F.expr("count(covered) AS n"),
        F.expr("avg(int(covered)) AS coverage"),
        F.expr("avg(if(covered IS NULL, null, half_width)) AS mean_half_width"),
    )
