"""Next-game forecasts that are recomputed whenever a player's input data changes."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from statistics import median
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelcast.concurrency import run_concurrently
from panelcast.features import matchup, upcoming
from panelcast.features.form import POINTS_WINDOWS
from panelcast.features.table import materialize_with_medians, unfilled_features
from panelcast.football import PLAYER_WEEK_KEY, TARGET
from panelcast.models import experiment, ridge
from panelcast.operators.impute import fill_nulls
from panelcast.operators.joins import join_dimension
from panelcast.sources import schemas
from panelcast.sources.feeds import Feeds
from panelcast.sources.recent import RecentHistoryTable
from panelcast.sources.scratch import materialize, create_local_table
from panelcast.sources.versioned import VersionedTable
from panelcast.streaming.runner import Arrivals
from panelcast.streaming.sinks import (
    DefenseAggregator,
    InjuryReportsSink,
    PlayerWeeksSink,
    TeamScheduleSink,
    get_affected_weeks,
    replace_weeks,
)

# Fraction of the median line count that a week needs to count as started, unless it directly
# follows a started week by number or in the schedule.
WEEK_STARTED_FRACTION = 0.25

_MODEL_SCHEMA = {
    **ridge.MODEL_COLUMNS,
    "model_batch": "bigint",
    "medians": "map<string, double>",
}
_LINE_COUNTS_SCHEMA = {
    "position": "string",
    "season": "int",
    "week": "int",
    "n_lines": "bigint",
}
_PROGRESS_SCHEMA = {"season": "int", "week": "int", "refit": "boolean"}
_LOG_SCHEMA = {
    "batch_id": "bigint",
    "player_id": "string",
    "player_name": "string",
    "position": "string",
    "opponent_team": "string",
    "season": "int",
    "week": "int",
    "predicted": "double",
    "cause": "string",
    "model_batch": "bigint",
}


class Week(NamedTuple):
    season: int
    week: int

    @property
    def earlier(self) -> str:
        """SQL predicate that matches rows before this week."""
        return f"(season < {self.season} OR (season = {self.season} AND week < {self.week}))"


def find_current_week(
    line_counts: Mapping[Week, int], get_next_scheduled: Callable[[Week], Week | None]
) -> Week:
    """Return the latest week that has started, ignoring outlier stat lines dated far in the future.

    A single line is enough to start the next scheduled week, even across a season boundary.
    """
    min_lines = WEEK_STARTED_FRACTION * median(line_counts.values())
    current_week = None
    for week in sorted(line_counts):
        is_consecutive = current_week == (week.season, week.week - 1)
        if (
            line_counts[week] >= min_lines
            or is_consecutive
            or (current_week and week == get_next_scheduled(current_week))
        ):
            current_week = week
    return current_week


class LiveForecasts:
    """Sink that maintains a forecast log, along with its three input feeds and ridge models.

    Weeks before the current week (see :func:`find_current_week`) are complete, and later stat lines
    are deferred until their week starts. The models are refitted on the complete weeks when the
    current week changes, or when any feed delivers a late row for a complete week, so history may
    arrive in any order. A refit produces a new forecast for every active player. Between refits, a
    batch reads only the affected seasons and the current one, and a player gets a new forecast for
    these causes:

    - 'stats': a stat line arrived for the player, or for the team, whose next game may have changed;
    - 'injury': an injury report arrived for the player's next game;
    - 'lines': a new schedule listing arrived for the next game.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.lines = PlayerWeeksSink(spark, path, schemas.FEATURE_INPUTS)
        self.schedule = TeamScheduleSink(spark, path)
        self.reports = InjuryReportsSink(spark, path)
        self.feeds = (self.lines, self.schedule, self.reports)
        self.defenses = DefenseAggregator(spark, path)
        self.recent_lines = RecentHistoryTable(
            self.lines.table, f"{path}/recent_lines", ["player_id"], max(POINTS_WINDOWS)
        )
        self.recent_defenses = RecentHistoryTable(
            self.defenses.table,
            f"{path}/recent_defenses",
            ["team", "position"],
            matchup.DEFENSE_WINDOW,
            "n_players > 0",
        )
        self.sizes = VersionedTable(
            spark,
            f"{path}/week_sizes",
            _LINE_COUNTS_SCHEMA,
            list(_LINE_COUNTS_SCHEMA)[:-1],
        )
        self.progress = VersionedTable(spark, f"{path}/progress", _PROGRESS_SCHEMA)
        self.models = VersionedTable(
            spark, f"{path}/models", _MODEL_SCHEMA, ["position"]
        )
        self.log = VersionedTable(spark, f"{path}/forecast_log", _LOG_SCHEMA)

    def inputs(self, sources: Arrivals) -> list[DataFrame]:
        return [stream for feed in self.feeds for stream in feed.inputs(sources)]

    def apply(self, version: int, *batch_dfs: DataFrame) -> None:
        commits = (
            partial(feed.apply, version, batch_df)
            for feed, batch_df in zip(self.feeds, batch_dfs)
        )
        run_concurrently(self.spark, *commits)
        progress, *_ = run_concurrently(
            self.spark,
            partial(self._advance, version),
            partial(self._update_defenses, version),
            partial(self.recent_lines.update, version),
        )
        if progress is None:
            return
        week = Week(progress.season, progress.week)
        if progress.refit and self.models.last_version() < version:
            self._refit(week, version)
        if models := self.models.last_commit().collect():
            self._issue(week, models, version)

    def current(self) -> DataFrame:
        return self.log.read()

    def _update_defenses(self, version: int) -> None:
        weeks_df = get_affected_weeks(self.lines.table, self.schedule.table)
        schedule_df = self.schedule.table.read(weeks_df).select(
            *matchup.TEAM_SCHEDULE_COLUMNS
        )
        self.defenses.update(version, self.lines.table, schedule_df, weeks_df)
        self.recent_defenses.update(version)

    def _advance(self, version: int) -> Row | None:
        """Update the line counts, then commit and return the current week and refit flag."""
        weeks_df = get_affected_weeks(self.lines.table)
        grouped = self.lines.table.read(weeks_df).groupBy(*self.sizes.keys)
        replace_weeks(
            self.sizes, weeks_df, grouped.agg(F.expr("count(*) AS n_lines")), version
        )
        # Safe to collect: there is at most one row per position and week.
        count_rows = self.sizes.read().filter("n_lines > 0").collect()
        if count_rows and self.progress.last_version() < version:
            progress = self._next_progress(
                count_rows, self.progress.last_commit().first()
            )
            self.progress.commit(
                create_local_table(
                    self.spark, [progress], schemas.to_ddl(_PROGRESS_SCHEMA)
                ),
                version,
            )
        return self.progress.last_commit().first()

    def _next_progress(self, count_rows: Sequence[Row], previous: Row | None) -> tuple:
        line_counts = Counter()
        for row in count_rows:
            line_counts[Week(row.season, row.week)] += row.n_lines
        week = find_current_week(line_counts, self._listed_after)
        week_changed = previous is None or week != (previous.season, previous.week)
        late_dfs = (
            feed.table.last_commit().filter(week.earlier) for feed in self.feeds
        )
        return *week, week_changed or not all(df.isEmpty() for df in late_dfs)

    def _listed_after(self, week: Week) -> Week | None:
        later_weeks_df = (
            self.schedule.current()
            .filter(upcoming.after_week_predicate(week))
            .select(*Week._fields)
        )
        next_week = later_weeks_df.orderBy(*Week._fields).first()
        return next_week and Week(*next_week)

    def _refit(self, week: Week, version: int) -> None:
        weekly_df, schedule_df, reports_df = (feed.current() for feed in self.feeds)
        training_feeds = Feeds(weekly_df.filter(week.earlier), schedule_df, reports_df)
        features_df, medians = materialize_with_medians(
            unfilled_features(training_feeds)
        )
        training_df = fill_nulls(features_df, medians).filter(f"{TARGET} IS NOT NULL")
        models = ridge.train(experiment.plan_full_history(training_df)).collect()
        model_rows = [(*model, version, medians) for model in models]
        self.models.commit(
            create_local_table(self.spark, model_rows, schemas.to_ddl(_MODEL_SCHEMA)),
            version,
        )

    def _issue(self, week: Week, models: list[Row], version: int) -> None:
        weekly_df, schedule_df, reports_df = (
            feed.current().filter(f"season >= {week.season}") for feed in self.feeds
        )
        current_season_df = weekly_df.filter(
            f"season = {week.season} AND week <= {week.week}"
        )
        active_df = upcoming.build_upcoming_rows(
            current_season_df,
            upcoming.get_next_team_games(current_season_df, schedule_df),
        )
        was_refitted = models[0].model_batch == version
        pending_df = (
            active_df.withColumn("cause", F.lit("refit"))
            if was_refitted
            else self._due(active_df)
        )
        pending_df = materialize(pending_df)

        history_df = self.recent_lines.of(pending_df).filter(
            f"NOT {upcoming.after_week_predicate(week)}"
        )
        feeds = Feeds(history_df, schedule_df, reports_df)
        unimputed_df = upcoming.build_upcoming_features(
            pending_df.drop("cause"), feeds, self.recent_defenses.of
        )
        scoring_df = experiment.unplayed_rows(
            fill_nulls(unimputed_df, models[0].medians)
        )
        forecasts_df = (
            ridge.predict(
                scoring_df,
                create_local_table(self.spark, models, schemas.to_ddl(_MODEL_SCHEMA)),
            )
            .join(pending_df.select("player_id", "cause"), "player_id")
            .selectExpr(
                "*",
                f"{version}L AS batch_id",
                f"{models[0].model_batch}L AS model_batch",
            )
        )
        self.log.commit(forecasts_df, version)

    def _due(self, active_df: DataFrame) -> DataFrame:
        """Return the player-games affected by the latest batch, with the first matching ``cause``."""
        stats_df, listings_df, reports_df = (
            feed.table.last_commit() for feed in self.feeds
        )
        changes = [
            ("stats", stats_df.select("player_id")),
            ("stats", stats_df.select("recent_team")),
            ("injury", reports_df.select(*PLAYER_WEEK_KEY)),
            ("lines", listings_df.selectExpr("team AS recent_team", "season", "week")),
        ]
        flagged_df = active_df.withColumn("cause", F.lit(None).cast("string"))
        for cause, keys_df in changes:
            joined_df = join_dimension(
                flagged_df,
                keys_df.distinct().withColumn("news", F.lit(cause)),
                keys_df.columns,
            )
            flagged_df = joined_df.withColumn(
                "cause", F.coalesce("cause", "news")
            ).drop("news")
        return flagged_df.filter("cause IS NOT NULL")
