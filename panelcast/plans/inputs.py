"""Cleaned input tables for jobs that do not maintain their own store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelcast.concurrency import run_concurrently
from panelcast.features import matchup, upcoming
from panelcast.features.table import build_feature_table
from panelcast.sources.feeds import (
    Feeds,
    build_partitioned_player_weeks,
    filter_game_listings,
    filter_seasons,
    player_bucket_count,
    player_weeks,
    read_input,
    filter_stat_lines,
)


def read_player_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_weeks(read_input(spark, data_dir, "weekly_stats"))


def read_partitioned_player_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the player-weeks, partitioned by player."""
    return build_partitioned_player_weeks(read_input(spark, data_dir, "weekly_stats"))


def read_team_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return matchup.team_schedule(
        filter_game_listings(read_input(spark, data_dir, "schedules"))
    )


def read_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_seasons(read_input(spark, data_dir, "injuries"))


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the player-weeks, joined to their opponent, venue and betting lines."""
    player_weeks_df = read_partitioned_player_weeks(spark, data_dir)
    return matchup.with_game(player_weeks_df, read_team_schedule(spark, data_dir))


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Lazily read the three cleaned feeds, with a bucket count sized to the weekly stats."""
    readers = (
        partial(read_input, name="weekly_stats"),
        read_team_schedule,
        read_injuries,
    )
    stats_df, *other_dfs = run_concurrently(
        spark, *(partial(reader, spark, data_dir) for reader in readers)
    )
    num_buckets = player_bucket_count(stats_df)
    return Feeds(
        build_partitioned_player_weeks(stats_df, partitions=num_buckets),
        *other_dfs,
        num_buckets
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize the feature table."""
    return build_feature_table(read_feeds(spark, data_dir))


def build_coming_week(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the feature table and the features for the upcoming week's games."""
    latest_week = upcoming.get_latest_week(
        filter_stat_lines(read_input(spark, data_dir, "weekly_stats"))
    )
    return upcoming.build_features_with_next_week(
        read_feeds(spark, data_dir), latest_week
    )


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "past_forecasts")


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "past_runs")
