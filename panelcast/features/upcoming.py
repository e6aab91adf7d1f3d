"""Features for games that have not been played yet."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from panelcast.features import matchup
from panelcast.features.table import (
    scale_shuffle_partitions,
    materialize_with_medians,
    unfilled_features,
)
from panelcast.football import TARGET
from panelcast.operators.columns import add_missing_columns
from panelcast.operators.impute import fill_nulls
from panelcast.operators.joins import join_dimension
from panelcast.operators.ranking import top_n_per_key, get_latest_records
from panelcast.sources.feeds import Feeds
from panelcast.sources.scratch import materialize

# Columns carried forward from a player's latest game to their next one.
_CARRY_FORWARD_COLUMNS = {
    "player_id": "string",
    "player_name": "string",
    "position": "string",
    "recent_team": "string",
    "snap_pct": "double",
}


def get_latest_week(df: DataFrame) -> Row | None:
    """Return the latest ``season`` and ``week`` in ``df``, or None if it is empty."""
    return (
        df.selectExpr("season", "week")
        .orderBy(F.desc("season"), F.desc("week"))
        .first()
    )


def after_week_predicate(cutoff: Row | None) -> str:
    """Return a SQL predicate for rows after the ``cutoff`` week, or ``false`` if it is None."""
    if cutoff is None:
        return "false"
    return f"(season > {cutoff.season} OR (season = {cutoff.season} AND week > {cutoff.week}))"


def build_upcoming_rows(season_stats: DataFrame, next_games: DataFrame) -> DataFrame:
    """Build a placeholder row (no stats) for each player whose latest team is in ``next_games``."""
    latest_stats = get_latest_records(
        add_missing_columns(season_stats, _CARRY_FORWARD_COLUMNS),
        ["player_id"],
        ["week"],
    )
    games = next_games.select("team", "season", "week")
    return join_dimension(
        latest_stats.select(*_CARRY_FORWARD_COLUMNS),
        games,
        {"recent_team": "team"},
        "inner",
    )


def build_features_with_next_week(
    feeds: Feeds, latest_week: Row | None
) -> tuple[DataFrame, DataFrame]:
    """Return the feature table and the features for the first scheduled week after ``latest_week``.

    ``latest_week`` is the last played week, as returned by :func:`get_latest_week`. Players are
    considered active if they have a stat line in the latest season. Their upcoming rows go through
    the same query plan as the historical rows and are imputed with the historical medians.
    """
    weekly = feeds.weekly
    schedule = feeds.team_schedule
    is_upcoming = after_week_predicate(latest_week)
    next_week = schedule.filter(is_upcoming).orderBy("season", "week").first()
    if next_week is not None:
        upcoming_rows = build_upcoming_rows(
            weekly.filter(f"season = {latest_week.season}"),
            schedule.filter(f"season = {next_week.season} AND week = {next_week.week}"),
        )
        if feeds.buckets:
            # A union of co-partitioned inputs stays partitioned, so only the few new rows shuffle.
            upcoming_rows = upcoming_rows.repartition(feeds.buckets, "player_id")
        feeds = feeds._replace(
            weekly=weekly.unionByName(upcoming_rows, allowMissingColumns=True)
        )
    with scale_shuffle_partitions(feeds):
        materialized, medians = materialize_with_medians(
            unfilled_features(feeds), f"NOT {is_upcoming}"
        )
    imputed = fill_nulls(materialized, medians)
    return imputed.filter(
        f"NOT {is_upcoming} AND {TARGET} IS NOT NULL"
    ), imputed.filter(is_upcoming)


def get_next_team_games(season_stats: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return each team's first scheduled game after its latest week with a stat line.

    Unlike a single league-wide next week, this handles partially played weeks and byes.
    """
    last_played = season_stats.groupBy(F.expr("recent_team AS team")).agg(
        F.expr("max(season) AS played_season"), F.expr("max(week) AS played_week")
    )
    is_upcoming = (
        "season > played_season OR (season = played_season AND week > played_week)"
    )
    return top_n_per_key(
        schedule.join(last_played, "team").filter(is_upcoming),
        ["team"],
        ["season", "week"],
        1,
    )


def build_upcoming_features(
    upcoming_rows: DataFrame,
    feeds: Feeds,
    get_points_allowed: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build unimputed features for the output of :func:`build_upcoming_rows`.

    ``feeds`` only needs those players' recent games. ``get_points_allowed`` takes a DataFrame of
    defenses and returns the points they recently allowed.
    """
    matchups = matchup.key_by_opponent(
        matchup.with_game(upcoming_rows, feeds.team_schedule)
    )
    defenses = materialize(matchups.select(*matchup.DEFENSE_WEEK_KEY).distinct())
    ratings = matchup.compute_pregame_ratings(get_points_allowed(defenses), defenses)
    combined = feeds.weekly.unionByName(upcoming_rows, allowMissingColumns=True)
    features = unfilled_features(feeds._replace(weekly=combined), ratings)
    return get_latest_records(features, ["player_id"], ["season", "week"])
