"""Streaming sinks that replicate a feed or maintain an aggregate of it.

Aggregates are recomputed from the stored feed for only the groups that a batch affects. Unlike
applying additions and retractions, recomputing is idempotent and cannot drift.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.concurrency import run_concurrently
from panelcast.features import matchup
from panelcast.features.form import POINTS_WINDOWS, compute_current_form
from panelcast.features.store import player_week_table
from panelcast.football import PLAYER_WEEK_KEY, TARGET
from panelcast.functions.scoring import status_code
from panelcast.operators.columns import nullify_non_finite
from panelcast.operators.joins import join_dimension, semi_join
from panelcast.sources import schemas
from panelcast.sources.feeds import (
    LISTING_VERSION_COLUMNS,
    filter_game_listings,
    filter_seasons,
    filter_stat_lines,
)
from panelcast.sources.recent import RecentHistoryTable
from panelcast.sources.scratch import materialize_summary
from panelcast.sources.versioned import VersionedTable
from panelcast.streaming.runner import Arrivals

_WEEK_KEY_TYPES = {"season": "int", "week": "int"}


class PlayerWeeksSink:
    """Store the latest version of each player-week, with the given ``columns``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] = tuple(schemas.WEEKLY_STATS),
    ):
        self.path = path
        self.table = player_week_table(spark, f"{path}/player_weeks", columns)

    def inputs(self, sources: Arrivals) -> list[DataFrame]:
        return [
            filter_stat_lines(sources.of("weekly_stats")).selectExpr(
                *self.table.columns
            )
        ]

    def apply(self, version: int, stats_df: DataFrame) -> None:
        self.table.commit(stats_df, version)

    def current(self) -> DataFrame:
        return self.table.read()


class TeamScheduleSink:
    """Store each team's game per week, using the latest schedule listing for that team."""

    COLUMNS = {
        **_WEEK_KEY_TYPES,
        "team": "string",
        "opponent_team": "string",
        "vegas_total": "double",
        "implied_team_total": "double",
        "home": "int",
        **{name: schemas.SCHEDULES[name] for name in LISTING_VERSION_COLUMNS},
    }

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = VersionedTable(
            spark,
            f"{path}/team_weeks",
            self.COLUMNS,
            matchup.TEAM_WEEK_KEY,
            [*LISTING_VERSION_COLUMNS, "home"],
        )

    def inputs(self, sources: Arrivals) -> list[DataFrame]:
        return [
            matchup.explode_schedule_by_team(
                filter_game_listings(sources.of("schedules"))
            )
        ]

    def apply(self, version: int, listings_df: DataFrame) -> None:
        self.table.commit(listings_df, version)

    def current(self) -> DataFrame:
        return self.table.read().select(*matchup.TEAM_SCHEDULE_COLUMNS)


class InjuryReportsSink:
    """Store deduplicated injury reports that have a player ID."""

    COLUMNS = {
        "player_id": "string",
        **_WEEK_KEY_TYPES,
        "report_id": "bigint",
        "report_status": "string",
        "updated_at": "timestamp",
    }

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        keys = [*PLAYER_WEEK_KEY, "report_id"]
        self.table = VersionedTable(spark, f"{path}/reports", self.COLUMNS, keys)

    def inputs(self, sources: Arrivals) -> list[DataFrame]:
        valid_df = filter_seasons(sources.of("injuries")).filter("gsis_id IS NOT NULL")
        return [
            valid_df.withColumnRenamed("gsis_id", "player_id").select(*self.COLUMNS)
        ]

    def apply(self, version: int, reports_df: DataFrame) -> None:
        self.table.commit(reports_df, version)

    def current(self) -> DataFrame:
        return self.table.read()


class WorstInjuryStatusSink(InjuryReportsSink):
    """Maintain the worst injury status and the report count for each reported player-week."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        columns = {
            "player_id": "string",
            **_WEEK_KEY_TYPES,
            "injury_encoded": "int",
            "n_reports": "bigint",
        }
        self.summary = VersionedTable(
            spark, f"{path}/worst_status", columns, PLAYER_WEEK_KEY
        )

    def apply(self, version: int, reports_df: DataFrame) -> None:
        super().apply(version, reports_df)
        stored_df = self.table.read(self.table.affected(*PLAYER_WEEK_KEY))
        worst_status_df = stored_df.groupBy(*PLAYER_WEEK_KEY).agg(
            F.min(status_code()).alias("injury_encoded"),
            F.expr("count(*) AS n_reports"),
        )
        self.summary.commit(worst_status_df, version)

    def current(self) -> DataFrame:
        return self.summary.read()


class PlayerFormSink(PlayerWeeksSink):
    """Maintain each player's rolling point averages going into their next game."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, [TARGET])
        columns = {
            "player_id": "string",
            "games": "bigint",
            "last_season": "int",
            "last_week": "int",
            **{f"avg_pts_{n}": "double" for n in POINTS_WINDOWS},
            "season_avg_pts": "double",
        }
        self.summary = VersionedTable(spark, f"{path}/form", columns, ["player_id"])
        self.recent = RecentHistoryTable(
            self.table, f"{path}/recent", ["player_id"], max(POINTS_WINDOWS)
        )

    def apply(self, version: int, stats_df: DataFrame) -> None:
        super().apply(version, stats_df)
        self.recent.update(version)
        self.summary.commit(compute_current_form(self.recent.last_updated()), version)

    def current(self) -> DataFrame:
        return self.summary.read()


def get_affected_weeks(*tables: VersionedTable) -> DataFrame | None:
    """Return the weeks affected by the tables' latest commits, or None for all weeks."""
    week_dfs = [table.affected(*_WEEK_KEY_TYPES) for table in tables]
    if any(df is None for df in week_dfs):
        return None
    return materialize_summary(reduce(DataFrame.union, week_dfs).distinct())


def replace_weeks(
    summary: VersionedTable,
    weeks_df: DataFrame | None,
    updates_df: DataFrame,
    version: int,
) -> None:
    """Upsert the changed groups in the given weeks. Deleted groups become key-only tombstones."""
    if weeks_df is not None:
        stored_df = summary.read(weeks_df)
        with_tombstones_df = stored_df.select(*summary.keys).join(
            updates_df, list(summary.keys), "full"
        )
        updates_df = with_tombstones_df.select(*summary.columns).subtract(stored_df)
    summary.commit(updates_df, version)


class DefenseAggregator:
    """Aggregate the points allowed by each defense per position and week.

    A correction may move a stat line to another team or position, but never to another week.
    """

    def __init__(self, spark: SparkSession, path: str):
        key_types = {"team": "string", "position": "string", **_WEEK_KEY_TYPES}
        columns = {**key_types, "n_players": "bigint", "fp_allowed": "double"}
        self.table = VersionedTable(
            spark, f"{path}/points_allowed", columns, list(key_types)
        )

    def update(
        self,
        version: int,
        stats_table: VersionedTable,
        schedule_df: DataFrame,
        weeks_df: DataFrame | None,
    ) -> None:
        games_df = schedule_df if weeks_df is None else semi_join(schedule_df, weeks_df)
        points_allowed_df = matchup.points_allowed(
            matchup.with_game(stats_table.read(weeks_df), games_df)
        )
        replace_weeks(self.table, weeks_df, points_allowed_df, version)

    def current(self) -> DataFrame:
        return self.table.read().filter("n_players > 0")


class PointsAllowedSink(PlayerWeeksSink):
    """Update a :class:`DefenseAggregator` from streaming stat lines and a static team schedule."""

    def __init__(self, spark: SparkSession, path: str, schedule_df: DataFrame):
        super().__init__(
            spark, path, ["position", "recent_team", "opponent_team", TARGET]
        )
        self.schedule = schedule_df
        self.defenses = DefenseAggregator(spark, path)

    def apply(self, version: int, stats_df: DataFrame) -> None:
        super().apply(version, stats_df)
        self.defenses.update(
            version, self.table, self.schedule, get_affected_weeks(self.table)
        )

    def current(self) -> DataFrame:
        return self.defenses.current()


class ForecastErrorsSink:
    """Track model error per week and position. Forecasts and actuals may arrive in any order."""

    KEY = {**_WEEK_KEY_TYPES, "position": "string", "model": "string"}

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.results = PlayerWeeksSink(spark, path, [TARGET])
        self.forecasts = VersionedTable(
            spark,
            f"{path}/forecasts",
            {"player_id": "string", **self.KEY, "predicted": "double"},
        )
        columns = {**self.KEY, "n": "bigint", "mae": "double", "bias": "double"}
        self.summary = VersionedTable(spark, f"{path}/errors", columns, list(self.KEY))

    def inputs(self, sources: Arrivals) -> list[DataFrame]:
        forecasts_df = nullify_non_finite(filter_seasons(sources.of("past_forecasts")))
        valid_df = forecasts_df.filter(
            "player_id IS NOT NULL AND predicted IS NOT NULL"
        )
        return [valid_df.select(*self.forecasts.columns), *self.results.inputs(sources)]

    def apply(self, version: int, forecasts_df: DataFrame, stats_df: DataFrame) -> None:
        run_concurrently(
            self.spark,
            lambda: self.forecasts.commit(forecasts_df, version),
            lambda: self.results.apply(version, stats_df),
        )
        weeks_df = get_affected_weeks(self.forecasts, self.results.table)
        actuals_df = self.results.table.read(weeks_df).filter(f"{TARGET} IS NOT NULL")
        matched_df = join_dimension(
            self.forecasts.read(weeks_df), actuals_df, PLAYER_WEEK_KEY, "inner"
        )
        errors_df = matched_df.groupBy(*self.KEY).agg(
            F.expr("count(*) AS n"),
            F.expr(f"avg(abs(predicted - {TARGET})) AS mae"),
            F.expr(f"avg(predicted - {TARGET}) AS bias"),
        )
        replace_weeks(self.summary, weeks_df, errors_df, version)

    def current(self) -> DataFrame:
        return self.summary.read().filter("n > 0")
