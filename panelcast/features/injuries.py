"""Weekly player injury status, derived from practice reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.features.careers import join_player_weeks
from panelcast.football import HEALTHY, PLAYER_WEEK_KEY
from panelcast.functions.scoring import status_code
from panelcast.operators.columns import add_missing_columns

# Player ID columns used by the reports, in order of preference.
ID_COLUMNS = ("gsis_id", "player_id")


def worst_status(reports: DataFrame) -> DataFrame:
    """Return the lowest status code for each player-week, regardless of publication time."""
    id_column = next(name for name in ID_COLUMNS if name in reports.columns)
    return (
        reports.filter(f"{id_column} IS NOT NULL")
        .groupBy(F.col(id_column).alias("player_id"), "season", "week")
        .agg(F.min(status_code()).alias("injury_encoded"))
    )


def get_reported_statuses(reports: DataFrame) -> DataFrame:
    """Like :func:`worst_status`, but return no rows if there is no player ID column."""
    return worst_status(add_missing_columns(reports, {"player_id": "string"}))


def with_injury_status(
    weekly: DataFrame, reports: DataFrame | None, buckets: int | None = None
) -> DataFrame:
    """Add ``injury_encoded``, defaulting to healthy for player-weeks with no report.

    If ``weekly`` is bucketed by player, pass its bucket count as ``buckets`` to avoid shuffling it.
    """
    if reports is None or set(ID_COLUMNS).isdisjoint(reports.columns):
        return weekly.withColumn("injury_encoded", F.lit(HEALTHY))
    statuses = worst_status(reports).dropna(subset=PLAYER_WEEK_KEY)
    if buckets:
        statuses = statuses.repartition(buckets, "player_id")
    return join_player_weeks(weekly, statuses).fillna({"injury_encoded": HEALTHY})
