"""Jobs that incrementally refresh a store with records updated at or after a cutoff.

If the store does not exist yet, it is initialized from the records updated before the cutoff.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.features.store import FormStore, upsert_stat_lines, player_week_table
from panelcast.football import PLAYER_WEEK_KEY, TARGET
from panelcast.sources.feeds import read_input, filter_stat_lines
from panelcast.sources.workspace import Workspace

DEFAULT_CUTOFF = datetime(2024, 11, 1, tzinfo=UTC)


def _split_at_cutoff(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    stats_df = read_input(spark, data_dir, "weekly_stats")
    is_before_cutoff = F.col("updated_at") < cutoff
    return stats_df.filter(is_before_cutoff), stats_df.filter(~is_before_cutoff)


def weekly_upsert(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Upsert new and corrected stats into the player-week table and return each row's outcome."""
    history_df, updates_df = _split_at_cutoff(spark, data_dir, cutoff)
    table = player_week_table(
        spark, Workspace(spark, workspace).path("stores", "merged_weekly")
    )
    if table.last_version() < 0:
        table.commit(filter_stat_lines(history_df))
    merged_df = upsert_stat_lines(table, updates_df)
    return merged_df.select(
        *PLAYER_WEEK_KEY, "stat_id", "position", "recent_team", TARGET, "outcome"
    )


def feature_refresh(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Refresh the stored form features for players with new stat lines and return the changes."""
    history_df, updates_df = _split_at_cutoff(spark, data_dir, cutoff)
    store = FormStore(spark, Workspace(spark, workspace).path("stores", "form"))
    if store.features.last_version() < 0:
        store.refresh(history_df)
    return store.refresh(updates_df)
