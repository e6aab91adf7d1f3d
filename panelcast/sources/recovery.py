"""Record linkage for stat lines that the load drops because ``player_id`` is null."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.football import POSITIONS, SEASONS
from panelcast.operators.columns import filter_by_values
from panelcast.operators.fuzzy import fuzzy_match
from panelcast.operators.joins import join_dimension, semi_join
from panelcast.operators.ranking import get_latest_records
from panelcast.sources.feeds import filter_seasons
from panelcast.sources.scratch import materialize

MAX_DISTANCE = 2

_BLOCKING_KEYS = ["season", "position", "recent_team"]
_NORMALIZED_NAME = "nullif(lower(trim(player_name)), '')"


def find_orphan_lines(
    stats_df: DataFrame, seasons: Iterable[int] = SEASONS
) -> DataFrame:
    """Return the deduplicated stat lines at modeled positions that have a null ``player_id``."""
    modeled_df = filter_by_values(
        filter_seasons(stats_df, seasons), "position", POSITIONS
    )
    return get_latest_records(
        modeled_df.filter("player_id IS NULL"), ["stat_id"], ["updated_at"]
    )


def link_players(
    orphans_df: DataFrame, weekly_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Fuzzy-match orphan lines to players, adding ``outcome`` and, if 'linked', ``player_id``.

    Candidates are the player-weeks with the same season, position and team. Names are trimmed and
    lowercased for comparison. ``distance`` is the minimum edit distance to a player's name, if
    within ``max_distance``, and ``n_nearest`` counts the players at that distance. The outcome is
    'linked' for one, 'ambiguous' for several and 'unmatched' for none, which includes lines with
    no name or team. ``orphans_df`` is scanned more than once.
    """
    normalized_df = orphans_df.withColumn("_name", F.expr(_NORMALIZED_NAME))
    variants_df = materialize(
        _group_name_variants(semi_join(weekly_df, orphans_df.select(_BLOCKING_KEYS)))
    )
    join_keys = [*_BLOCKING_KEYS, "_name"]
    nearest_df = (
        fuzzy_match(normalized_df, variants_df, _BLOCKING_KEYS, "_name", max_distance)
        .join(
            variants_df.withColumnRenamed("_name", "match").hint("merge"),
            [*_BLOCKING_KEYS, "match"],
        )
        .groupBy(*join_keys, "first_player", "players")
        .agg(F.min("distance").alias("distance"))
        .groupBy(*join_keys, "distance")
        .agg(
            F.sum("players").alias("players"), F.min("first_player").alias("player_id")
        )
        .groupBy(*join_keys)
        .agg(F.expr("min(struct(distance, players, player_id)) AS _nearest"))
    )
    outcome_expr = "CASE n_nearest WHEN 0 THEN 'unmatched' WHEN 1 THEN 'linked' ELSE 'ambiguous' END"
    return (
        join_dimension(normalized_df, nearest_df, join_keys)
        .withColumn("distance", F.col("_nearest.distance"))
        .withColumn("n_nearest", F.expr("coalesce(_nearest.players, 0)"))
        .withColumn("outcome", F.expr(outcome_expr))
        .withColumn("player_id", F.expr("if(n_nearest = 1, _nearest.player_id, null)"))
        .drop("_name", "_nearest")
    )


def _group_name_variants(weekly_df: DataFrame) -> DataFrame:
    """Group each block's players by their set of name variants; return a row per group and name.

    ``first_player`` identifies a group and ``players`` is its size. A name shared by thousands
    therefore takes one row, and a player with two similar variants is still counted once. The
    number of variants per player is bounded by the weeks in a season.
    """
    return (
        weekly_df.groupBy(*_BLOCKING_KEYS, "player_id")
        .agg(F.expr(f"sort_array(collect_set({_NORMALIZED_NAME})) AS names"))
        .groupBy(*_BLOCKING_KEYS, "names")
        .agg(F.count("*").alias("players"), F.min("player_id").alias("first_player"))
        .select(
            *_BLOCKING_KEYS,
            F.explode("names").alias("_name"),
            "players",
            "first_player",
        )
    )
