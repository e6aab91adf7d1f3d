"""Game-level features: opponent, venue, betting lines and strength of the opposing defense."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.features.careers import WEEK_KEY_SQL
from panelcast.football import POSITIONS, TARGET
from panelcast.functions.lookback import lagged_rolling_mean
from panelcast.functions.scoring import implied_totals
from panelcast.operators.columns import add_missing_columns
from panelcast.operators.effects import fit_opponent_effects
from panelcast.operators.joins import join_dimension_by_slot
from panelcast.operators.ranking import top_n_per_key, get_latest_records
from panelcast.sources.feeds import LISTING_VERSION_COLUMNS
from panelcast.sources.scratch import materialize

TEAM_WEEK_KEY = ("season", "week", "team")
TEAM_SCHEDULE_COLUMNS = (
    *TEAM_WEEK_KEY,
    "opponent_team",
    "vegas_total",
    "implied_team_total",
    "home",
)
DEFENSE_WEEK_KEY = ("team", "position", "season", "week")
DEFENSE_WINDOW = 4

# Adjusted ratings shrink player and team effects as if each had this many extra average games.
SHRINKAGE_GAMES = 10.0


def explode_schedule_by_team(
    listings: DataFrame, version_columns: Sequence[str] = LISTING_VERSION_COLUMNS
) -> DataFrame:
    """Explode listings into home and away rows in one scan, dropping those with a null team."""
    games = add_missing_columns(
        listings, {"spread_line": "double", "total_line": "double"}
    )
    home_total, away_total = implied_totals(F.col("total_line"), F.col("spread_line"))

    def build_team_struct(
        team: str, opponent: str, implied_total: Column, is_home: int
    ) -> Column:
        return F.struct(
            F.expr(f"{team} AS team"),
            F.expr(f"{opponent} AS opponent_team"),
            F.expr("total_line AS vegas_total"),
            implied_total.alias("implied_team_total"),
            F.expr(f"{is_home} AS home"),
        )

    team_structs = F.array(
        build_team_struct("home_team", "away_team", home_total, 1),
        build_team_struct("away_team", "home_team", away_total, 0),
    )
    valid_games = games.filter("home_team IS NOT NULL AND away_team IS NOT NULL")
    return valid_games.select(
        "season", "week", F.inline(team_structs), *version_columns
    )


def team_schedule(
    listings: DataFrame, version_columns: Sequence[str] = LISTING_VERSION_COLUMNS
) -> DataFrame:
    """Return one row per team and week, taken from the team's latest listing for that week."""
    candidates = explode_schedule_by_team(listings, version_columns)
    return get_latest_records(
        candidates, TEAM_WEEK_KEY, [*version_columns, "home"]
    ).select(*TEAM_SCHEDULE_COLUMNS)


def with_game(weekly: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add the venue and betting lines, which are null if no scheduled game matches.

    The opponent in the schedule takes precedence over the one in the weekly feed.
    """
    scheduled_games = schedule.withColumnRenamed("opponent_team", "_listed_opponent")
    joined = join_dimension_by_slot(
        add_missing_columns(weekly, {"opponent_team": "string"}),
        scheduled_games,
        {"recent_team": "team", "season": "season"},
        WEEK_KEY_SQL,
        [name for name in scheduled_games.columns if name not in TEAM_WEEK_KEY],
    )
    opponent = F.coalesce("_listed_opponent", "opponent_team")
    return joined.withColumn("opponent_team", opponent).drop("_listed_opponent")


def key_by_opponent(games: DataFrame) -> DataFrame:
    """Set ``team`` to the opponent, dropping player-weeks where the opponent is null."""
    return games.filter("opponent_team IS NOT NULL").withColumn(
        "team", F.col("opponent_team")
    )


def points_allowed(games: DataFrame) -> DataFrame:
    """Count players faced and sum points allowed per defense, position and week."""
    return (
        key_by_opponent(games)
        .groupBy(*DEFENSE_WEEK_KEY)
        .agg(
            F.expr("count(*) AS n_players"),
            F.expr(f"coalesce(sum({TARGET}), 0D) AS fp_allowed"),
        )
    )


def _aggregate_points_allowed_by_team(games: DataFrame) -> DataFrame:
    """Compute ``fp_allowed`` as in :func:`points_allowed`, partitioned by team.

    The modeled positions are pivoted into columns so they shuffle as one row per defense and week.
    """
    position_literals = [f"'{position}'" for position in POSITIONS]
    other_position = F.expr(
        f"if(position IN ({', '.join(position_literals)}), null, position)"
    )
    pivot_columns = {
        f"sum_{i}": position for i, position in enumerate([*position_literals, "other"])
    }
    agg_exprs = (
        F.expr(
            f"sum(if(position = {position}, coalesce({TARGET}, 0D), null)) AS {name}"
        )
        for name, position in pivot_columns.items()
    )
    matchups = key_by_opponent(games).withColumn("other", other_position)
    pivoted = (
        matchups.groupBy(*TEAM_WEEK_KEY, "other").agg(*agg_exprs).repartition("team")
    )
    stack_args = ", ".join(
        f"{position}, {name}" for name, position in pivot_columns.items()
    )
    points_allowed = pivoted.selectExpr(
        *TEAM_WEEK_KEY,
        f"stack({len(pivot_columns)}, {stack_args}) AS (position, fp_allowed)",
    )
    return points_allowed.filter("fp_allowed IS NOT NULL")


def compute_defense_ratings(points_allowed: DataFrame) -> DataFrame:
    """Add the mean points allowed per position over each defense's previous four games."""
    window = Window.partitionBy("team", "position").orderBy("season", "week")
    rating = lagged_rolling_mean("fp_allowed", window, DEFENSE_WINDOW)
    return points_allowed.withColumn("opp_def_fp_roll4", rating)


def compute_pregame_ratings(points_allowed: DataFrame, games: DataFrame) -> DataFrame:
    """Compute the defense rating as of the start of each game, including unplayed games."""
    past_games = points_allowed.selectExpr(
        "team", "position", "(season, week) AS played", "fp_allowed"
    )
    history = games.join(past_games, ["team", "position"]).filter(
        "played < (season, week)"
    )
    recent_games = top_n_per_key(
        history, DEFENSE_WEEK_KEY, [F.desc("played")], DEFENSE_WINDOW
    )
    return recent_games.groupBy(*DEFENSE_WEEK_KEY).agg(
        F.avg("fp_allowed").alias("opp_def_fp_roll4")
    )


def with_defense(games: DataFrame, ratings: DataFrame | None = None) -> DataFrame:
    """Add the opponent's defense rating against the player's position.

    By default, ratings are computed from ``games``, which is materialized because it is read twice.
    """
    if ratings is None:
        # Teammates share most column values, so sorting them together improves compression.
        sort_columns = ("opponent_team", "season", "week", "position", "player_id")
        games = materialize(games.sortWithinPartitions(*sort_columns))
        ratings = compute_defense_ratings(_aggregate_points_allowed_by_team(games))
    return join_dimension_by_slot(
        games,
        ratings,
        {"opponent_team": "team", "season": "season"},
        f"concat(position, ' ', {WEEK_KEY_SQL})",
        ["opp_def_fp_roll4"],
    )


def compute_adjusted_ratings(games: DataFrame) -> DataFrame:
    """Estimate the points each defense would allow an average player, per season and position."""
    matchups = games.filter(
        f"opponent_team IS NOT NULL AND {TARGET} IS NOT NULL"
    ).selectExpr(
        "season",
        "position",
        "player_id AS player",
        "opponent_team AS opponent",
        f"{TARGET} AS value",
    )
    return fit_opponent_effects(
        matchups, ["season", "position"], SHRINKAGE_GAMES
    ).selectExpr(
        "season",
        "position",
        "opponent AS team",
        "n",
        "base AS base_pts",
        "mean AS raw_pts",
        "base + effect AS adjusted_pts",
    )
