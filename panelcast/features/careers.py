"""Shuffle-free joins of player-week tables that are already partitioned by player."""

from pyspark.sql import DataFrame

from panelcast.football import PLAYER_WEEK_KEY
from panelcast.operators.joins import join_preserving_partitioning

# Null-safe join key for the week: null maps to a sentinel value.
WEEK_KEY_SQL = "coalesce(bigint(week), 1L << 31)"


def join_player_weeks(left: DataFrame, right: DataFrame) -> DataFrame:
    """Add the non-key columns of ``right``, which must have at most one row per player-week.

    The only join key is ``player_id``. Rows per key are bounded by the number of calendar weeks.
    """
    value_columns = [name for name in right.columns if name not in PLAYER_WEEK_KEY]
    return join_preserving_partitioning(
        left,
        right,
        "player_id",
        f"(bigint(season) << 33) + {WEEK_KEY_SQL}",
        value_columns,
    )
