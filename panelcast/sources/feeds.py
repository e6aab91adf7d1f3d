"""Read and filter the three raw feeds: weekly stats, schedules and injuries."""

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from panelcast.football import PLAYER_WEEK_KEY, POSITIONS, SEASONS, TARGET
from panelcast.functions.scoring import ppr_points
from panelcast.operators.columns import filter_by_values, nullify_non_finite
from panelcast.operators.ranking import get_latest_records
from panelcast.session import SMALL_SPLIT_SETTINGS, apply_default_settings
from panelcast.sources import files, schemas
from panelcast.sources.bucketed import bucket_count
from panelcast.sources.csv_files import read_csv
from panelcast.sources.scratch import create_local_table

log = logging.getLogger(__name__)

# Ordering columns used to pick the latest version of a stat line or game listing.
STAT_VERSION_COLUMNS = ("updated_at", "stat_id")
LISTING_VERSION_COLUMNS = ("updated_at", "listing_id")

OPTIONAL_INPUTS = {"schedules": schemas.SCHEDULES, "injuries": schemas.INJURIES}

# Number of stat lines, with their games, that a feature-stage task can sort without spilling.
TASK_LINES = 400_000


class NoWeeklyDataError(RuntimeError):
    """Raised when no weekly stat lines are available."""


class Feeds(NamedTuple):
    """Feature-stage inputs: one row per player-week, one per team-week, and all injury reports.

    If ``buckets`` is set (see :func:`player_bucket_count`), the stage uses that many buckets for
    player-weeks. Input already partitioned by player into that many partitions is not reshuffled.
    """

    weekly: DataFrame
    team_schedule: DataFrame
    injuries: DataFrame | None
    buckets: int | None = None


def input_path(data_dir: str, name: str, extension: str = "parquet") -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.{extension}"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``, falling back to ``NAME.csv``. Either may be a file or a folder.

    A missing schedule or injury feed is treated as empty.
    """
    if name == "weekly_stats":
        apply_default_settings(spark, SMALL_SPLIT_SETTINGS)
    path = input_path(data_dir, name)
    if not files.exists(spark, path):
        csv_df = read_csv(
            spark, input_path(data_dir, name, "csv"), schemas.INPUT_COLUMNS.get(name)
        )
        if csv_df is not None:
            return csv_df
        if name in OPTIONAL_INPUTS:
            log.warning("%s does not exist; going on without it.", path)
            return create_local_table(spark, [], schemas.to_ddl(OPTIONAL_INPUTS[name]))
    return spark.read.parquet(path)


def filter_seasons(df: DataFrame, seasons: Iterable[int] = SEASONS) -> DataFrame:
    seasons_sql = ", ".join(str(int(season)) for season in seasons)
    return df.filter(f"season IN ({seasons_sql or 'null'})")


def with_points(lines: DataFrame) -> DataFrame:
    """Compute PPR points from the stats if the feed has no points column."""
    columns = lines.columns
    return lines if TARGET in columns else lines.withColumn(TARGET, ppr_points(columns))


def filter_regular_season(listings: DataFrame) -> DataFrame:
    """Keep regular-season listings, or all listings if there is no ``game_type`` column."""
    return (
        listings.filter("game_type = 'REG'")
        if "game_type" in listings.columns
        else listings
    )


def filter_stat_lines(stats: DataFrame, seasons: Iterable[int] = SEASONS) -> DataFrame:
    """Keep stat lines with a non-null player ID and a modeled position, without deduplicating."""
    filtered_df = filter_by_values(
        filter_seasons(stats, seasons), "position", POSITIONS
    )
    return with_points(nullify_non_finite(filtered_df.filter("player_id IS NOT NULL")))


def player_weeks(
    stats: DataFrame,
    seasons: Iterable[int] = SEASONS,
    version_columns: Sequence[str] = STAT_VERSION_COLUMNS,
) -> DataFrame:
    """Deduplicate stat lines, keeping the latest version for each player-week."""
    return get_latest_records(
        filter_stat_lines(stats, seasons), PLAYER_WEEK_KEY, version_columns
    )


def player_bucket_count(stats: DataFrame) -> int:
    """Return the number of player buckets that the feature stage needs for these stat lines."""
    return bucket_count(stats, TASK_LINES)


def repartition_by_player(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Repartition by ``player_id``, letting Spark choose the partition count by default."""
    partition_args = () if partitions is None else (partitions,)
    return df.repartition(*partition_args, "player_id")


def build_partitioned_player_weeks(
    stats: DataFrame, seasons: Iterable[int] = SEASONS, partitions: int | None = None
) -> DataFrame:
    """Build :func:`player_weeks` partitioned by player, so lookback windows avoid a reshuffle."""
    lines = repartition_by_player(filter_stat_lines(stats, seasons), partitions)
    return get_latest_records(lines, PLAYER_WEEK_KEY, STAT_VERSION_COLUMNS)


def filter_game_listings(
    schedules: DataFrame, seasons: Iterable[int] = SEASONS
) -> DataFrame:
    """Keep regular-season game listings for the given seasons, without deduplicating."""
    return nullify_non_finite(filter_regular_season(filter_seasons(schedules, seasons)))
