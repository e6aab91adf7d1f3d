"""Features computed from stores that are bucketed and sorted by player.

Stat lines are shuffled once, at write time. Each run then computes the lookback features and the
injury join within each bucket, so only the few game-level columns need a shuffle.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from panelcast.concurrency import run_concurrently
from panelcast.features.careers import join_player_weeks
from panelcast.features.form import with_form
from panelcast.features.injuries import get_reported_statuses
from panelcast.features.table import (
    select_feature_columns,
    select_feature_inputs,
    build_game_features,
)
from panelcast.football import HEALTHY, SEASONS
from panelcast.sources.bucketed import (
    Bucketed,
    BucketSpec,
    bucket_count,
    read_bucketed,
    write_bucketed,
)
from panelcast.sources.feeds import filter_seasons, read_input
from panelcast.sources.stores import required_player_weeks
from panelcast.sources.workspace import Workspace

# Each bucket is processed by one task. Sorting this many stat lines takes about 350 MB.
ROWS_PER_BUCKET = 1_000_000

_STORE_DIR = "stores/by_player"
_TABLES = ("weekly", "statuses")


class PlayerStores(NamedTuple):
    """Identically bucketed tables of player-weeks and their worst injury statuses.

    Both have at most one row per player-week, so no single player can skew a bucket.
    ``action`` is either ``built`` or ``reused``.
    """

    weekly: Bucketed
    statuses: Bucketed
    action: str


def load_player_stores(
    workspace: Workspace,
    data_dir: str,
    seasons: Sequence[int] = SEASONS,
    force: bool = False,
    buckets: int | None = None,
) -> PlayerStores:
    """Load the workspace's stores, building them from the feeds if missing or ``force`` is set.

    Both tables are replaced together. The bucket count scales with the feed size by default.
    An empty feed raises an error so that later runs cannot reuse an empty store.
    """
    spark = workspace.spark
    if not force and (current_version := workspace.edition(_STORE_DIR)):
        return PlayerStores(
            *(read_bucketed(spark, current_version.path(name)) for name in _TABLES),
            "reused",
        )

    stats, reports = (
        read_input(spark, data_dir, name) for name in ("weekly_stats", "injuries")
    )
    if buckets is None:
        buckets = bucket_count(stats, ROWS_PER_BUCKET)
    weekly = required_player_weeks(stats, seasons, partitions=buckets)
    tables = weekly, get_reported_statuses(filter_seasons(reports, seasons))
    bucket_spec = BucketSpec("player_id", ("season", "week"), buckets)
    with workspace.new_edition(_STORE_DIR) as new_version:
        paths = map(new_version.path, _TABLES)
        write_jobs = (
            partial(write_bucketed, df, path, bucket_spec)
            for df, path in zip(tables, paths)
        )
        return PlayerStores(*run_concurrently(spark, *write_jobs), "built")


def build_form_and_injury_features(stores: PlayerStores) -> DataFrame:
    """Add all lookback features and ``injury_encoded`` to the player-weeks without a shuffle."""
    form = with_form(select_feature_inputs(stores.weekly.rows))
    return join_player_weeks(form, stores.statuses.rows).fillna(
        {"injury_encoded": HEALTHY}
    )


def unfilled_features(stores: PlayerStores, schedule: DataFrame) -> DataFrame:
    """Build the features, leaving nulls where history, a game or a betting line is missing."""
    weekly, bucket_spec = stores.weekly
    game_features = build_game_features(weekly, schedule).repartition(
        bucket_spec.buckets, bucket_spec.key
    )
    return select_feature_columns(
        join_player_weeks(
            build_form_and_injury_features(stores).drop("opponent_team"), game_features
        )
    )
