"""The feature engineering stage, plus a standalone job for each feature group."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.features import as_known, by_player, form, injuries, matchup, table
from panelcast.football import FEATURES, HOLDOUT_SEASON, PLAYER_WEEK_KEY, TARGET
from panelcast.plans import inputs
from panelcast.reports import quality
from panelcast.sources.feeds import filter_game_listings, read_input, filter_stat_lines
from panelcast.sources.workspace import Workspace


def engineer_features(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Build the 24 features per player-week, impute missing values with medians, and write CSV."""
    feeds = inputs.read_feeds(spark, data_dir)
    return table.export_feature_table(feeds, Workspace(spark, workspace).features_csv)


def bucketed_features(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    force: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Build the feature table from stores bucketed by player, which are persisted for reuse."""
    ws = Workspace(spark, workspace)
    stores = by_player.load_player_stores(ws, data_dir, force=force, buckets=buckets)
    schedule_df = inputs.read_team_schedule(spark, data_dir)
    return table.impute_medians(by_player.unfilled_features(stores, schedule_df))


def bucketed_form(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    force: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Build lookback and injury features per player-week from bucketed stores, with no shuffle."""
    ws = Workspace(spark, workspace)
    stores = by_player.load_player_stores(ws, data_dir, force=force, buckets=buckets)
    features_df = by_player.build_form_and_injury_features(stores).drop("snap_pct")
    return features_df.select(
        *PLAYER_WEEK_KEY, *(name for name in FEATURES if name in features_df.columns)
    )


def holdout_safe_features(
    spark: SparkSession, data_dir: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Build features without leaking holdout data into imputation or imputing the target."""
    return table.build_holdout_safe_table(
        inputs.read_feeds(spark, data_dir), holdout_season
    )


def next_game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for every active player whose team plays in the upcoming week."""
    _, upcoming_df = inputs.build_coming_week(spark, data_dir)
    return upcoming_df.drop(TARGET)


def point_in_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature values changed by records published after the start of game day."""
    stats_df = filter_stat_lines(read_input(spark, data_dir, "weekly_stats"))
    schedules_df = filter_game_listings(read_input(spark, data_dir, "schedules"))
    return as_known.changed_features(
        stats_df, schedules_df, inputs.read_injuries(spark, data_dir)
    )


def ppr_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each player-week's PPR score from its stats, and flag mismatches with the feed."""
    return quality.validate_scoring(inputs.read_player_weeks(spark, data_dir))


def team_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each team's opponent, venue, betting total and implied score per week."""
    return inputs.read_team_schedule(spark, data_dir)


def schedule_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each player-week to the opponent, venue and betting lines of its game."""
    return inputs.read_games(spark, data_dir).select(
        *PLAYER_WEEK_KEY,
        "recent_team",
        "opponent_team",
        "vegas_total",
        "implied_team_total",
        "home",
    )


def worst_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the worst injury status of each reported player-week, from 0 (out) to 4 (healthy)."""
    return injuries.worst_status(inputs.read_injuries(spark, data_dir))


def injury_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each player-week to its worst injury status, defaulting to healthy if unreported."""
    player_weeks_df = inputs.read_partitioned_player_weeks(spark, data_dir)
    injuries_df = inputs.read_injuries(spark, data_dir)
    return injuries.with_injury_status(
        player_weeks_df.select(*PLAYER_WEEK_KEY), injuries_df
    )


def rolling_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rolling average points over the previous one, three and five games."""
    player_weeks_df = inputs.read_player_weeks(spark, data_dir)
    return form.with_rolling_points(
        player_weeks_df.select(*PLAYER_WEEK_KEY, TARGET)
    ).drop(TARGET)


def season_to_date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's pre-game season-to-date average points, attempts and passing rates."""
    return form.with_season_to_date(inputs.read_player_weeks(spark, data_dir)).select(
        *PLAYER_WEEK_KEY,
        "season_avg_pts",
        "attempts_season_avg",
        "comp_pct_season_avg",
        "td_rate",
        "int_rate",
    )


def rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average passing, rushing and receiving volume over the three games before each game."""
    usage_df = form.with_rolling_usage(inputs.read_player_weeks(spark, data_dir))
    return usage_df.select(*PLAYER_WEEK_KEY, *form.VOLUME_FEATURES)


def rolling_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion rate and yards per attempt over the three games before each game."""
    usage_df = form.with_rolling_usage(inputs.read_player_weeks(spark, data_dir))
    return usage_df.select(*PLAYER_WEEK_KEY, *form.EFFICIENCY_FEATURES)


def points_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate players faced and points allowed per defense, position and week."""
    return matchup.points_allowed(inputs.read_games(spark, data_dir))


def defense_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each defense per position by the points allowed in its previous four games."""
    return matchup.compute_defense_ratings(points_allowed(spark, data_dir)).drop(
        "n_players"
    )


def defense_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each player-week to the opposing defense's rating against the player's position."""
    games_df = inputs.read_games(spark, data_dir)
    matchups_df = games_df.select(*PLAYER_WEEK_KEY, "position", "opponent_team", TARGET)
    return matchup.with_defense(matchups_df).drop(TARGET)


def adjusted_defense_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each defense per season and position, adjusted for opponent strength."""
    return matchup.compute_adjusted_ratings(inputs.read_games(spark, data_dir))


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact median and the number of imputed values for each feature and the target."""
    feeds = inputs.read_feeds(spark, data_dir)
    with table.scale_shuffle_partitions(feeds):
        return quality.imputation_report(table.unfilled_features(feeds))


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the imputation medians in a single pass over the features."""
    return quality.approx_imputation_report(
        table.unfilled_features(inputs.read_feeds(spark, data_dir))
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the player-weeks with no matching game, betting line, opponent or defense rating."""
    return quality.join_coverage(inputs.read_feeds(spark, data_dir))
