"""The feature table: one row per player-week with its 24 model inputs."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.features import matchup
from panelcast.features.careers import join_player_weeks
from panelcast.features.form import with_form, with_points_form
from panelcast.features.injuries import with_injury_status
from panelcast.football import (
    FEATURES,
    HEALTHY,
    HOLDOUT_SEASON,
    LOOKBACKS,
    PLAYER_WEEK_KEY,
    TARGET,
)
from panelcast.functions.numeric import quoted
from panelcast.operators.columns import add_missing_columns
from panelcast.operators.impute import column_medians, fill_nulls
from panelcast.session import small_shuffle_tasks
from panelcast.sources.bucketed import BucketSpec
from panelcast.sources.csv_files import write_csv
from panelcast.sources.feeds import Feeds, repartition_by_player
from panelcast.sources.schemas import FEATURE_INPUTS, FEATURE_TABLE
from panelcast.sources.scratch import materialize, materialize_in_buckets

IMPUTED_COLUMNS = (*FEATURES, TARGET)


def scale_shuffle_partitions(feeds: Feeds) -> AbstractContextManager[None]:
    """Return a context manager that scales the parallelism of team joins with the feed size."""
    return small_shuffle_tasks(feeds.weekly.sparkSession, feeds.buckets or 1)


def unfilled_features(
    feeds: Feeds, ratings: DataFrame | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Build the features, leaving nulls where history, a game or a betting line is missing.

    Stats are only shuffled by player. The player-weeks are scanned a second time for the few
    columns needed by the schedule and defense joins, from a bucketed copy if ``feeds.buckets`` is
    set. Pass precomputed defense ``ratings`` when the feeds contain only a subset of players.
    ``carried`` lists weekly columns to pass through to the output.
    """
    stat_lines = select_feature_inputs(feeds.weekly, carried)
    buckets = feeds.buckets
    if buckets:
        stat_lines = materialize_in_buckets(
            stat_lines, BucketSpec("player_id", ("season", "week"), buckets)
        )
    player_features = with_injury_status(
        with_form(stat_lines.drop("opponent_team")), feeds.injuries, buckets
    )
    game_features = build_game_features(stat_lines, feeds.team_schedule, ratings)
    return select_feature_columns(
        join_player_weeks(
            player_features, repartition_by_player(game_features, buckets)
        ),
        carried,
    )


def build_game_features(
    weekly: DataFrame, schedule: DataFrame, ratings: DataFrame | None = None
) -> DataFrame:
    """Return each player-week key with its opponent, venue, betting lines and defense rating."""
    input_columns = (
        *PLAYER_WEEK_KEY,
        "position",
        "recent_team",
        "opponent_team",
        TARGET,
    )
    game_inputs = weekly.select(
        *(name for name in input_columns if name in weekly.columns)
    )
    games = matchup.with_game(game_inputs, schedule).drop("recent_team")
    return matchup.with_defense(games, ratings).drop("position", TARGET)


def select_feature_inputs(weekly: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Select the feature input columns and the ``carried`` passthrough columns."""
    weekly = add_missing_columns(
        weekly, {"player_name": "string", "snap_pct": "double"}
    )
    columns = dict.fromkeys([*FEATURE_INPUTS, *carried])
    return weekly.select(*(quoted(name) for name in columns if name in weekly.columns))


def select_feature_columns(df: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Conform fully computed features to the feature table schema, plus the ``carried`` columns."""
    features = df.withColumns(
        {
            "snap_pct": F.expr("coalesce(snap_pct, 0D)"),
            "home": F.expr("double(home)"),
            "injury_encoded": F.expr(f"double(coalesce(injury_encoded, {HEALTHY}))"),
        }
    )
    return features.select(*FEATURE_TABLE, *map(quoted, carried))


def materialize_with_medians(
    df: DataFrame, fit_predicate: str = "true"
) -> tuple[DataFrame, dict[str, float]]:
    """Materialize ``df`` and compute column medians over the rows matching ``fit_predicate``.

    Medians are only computed for nullable feature and target columns.
    """
    nullable_columns = [
        f.name for f in df.schema if f.nullable and f.name in IMPUTED_COLUMNS
    ]
    materialized = materialize(df)
    return materialized, column_medians(
        materialized.filter(fit_predicate), nullable_columns
    )


def impute_medians(df: DataFrame, keep_unscored: bool = False) -> DataFrame:
    """Impute null features and targets with their medians over all rows.

    An all-null target cannot be imputed, so all rows are dropped unless ``keep_unscored`` is set.
    """
    imputed = fill_nulls(*materialize_with_medians(df))
    return imputed if keep_unscored else imputed.filter(f"{TARGET} IS NOT NULL")


def build_feature_table(feeds: Feeds) -> DataFrame:
    """Build the training features, imputed with medians pooled over all seasons."""
    with scale_shuffle_partitions(feeds):
        return impute_medians(unfilled_features(feeds))


def export_feature_table(feeds: Feeds, path: str) -> DataFrame:
    """Build the feature table and overwrite the CSV at ``path`` with it and the weekly stats.

    The stat columns, including long notes, are passed through with each player's rows to avoid
    joining them back. Output is compressed because plain text would be 20x the size of the feed.
    """
    weekly = feeds.weekly if feeds.buckets else materialize(feeds.weekly)
    stat_columns = [
        name for name in weekly.columns if name.lower() not in FEATURE_TABLE
    ]
    with scale_shuffle_partitions(feeds):
        features = impute_medians(
            unfilled_features(feeds._replace(weekly=weekly), carried=stat_columns)
        )
    write_csv(features, path, compressed=True)
    return features.select(*FEATURE_TABLE)


def build_holdout_safe_table(
    feeds: Feeds, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Build features imputed from the training seasons only, dropping rows with a null target."""
    with scale_shuffle_partitions(feeds):
        materialized, medians = materialize_with_medians(
            unfilled_features(feeds), f"season < {holdout_season}"
        )
    return fill_nulls(materialized.filter(f"{TARGET} IS NOT NULL"), medians)


def count_scores(df: DataFrame) -> DataFrame:
    """Count the ``games`` with each score, per season and position.

    Points have two decimal places, so the result stays small regardless of the number of games.
    """
    return df.groupBy("season", "position", TARGET).agg(F.expr("count(*) AS games"))


def count_imputed_scores(weekly: DataFrame) -> DataFrame:
    """Compute :func:`count_scores` for the feature table without building the table."""
    score_counts = materialize(count_scores(weekly))
    imputed = fill_nulls(
        score_counts, column_medians(score_counts, [TARGET], times="games")
    )
    return imputed.filter(f"{TARGET} IS NOT NULL")


def build_imputed_lookbacks(
    weekly: DataFrame, extra_columns: Sequence[str]
) -> DataFrame:
    """Build only the feature table's target, four points lookbacks and ``extra_columns``."""
    return impute_medians(
        with_points_form(weekly).select(*extra_columns, TARGET, *LOOKBACKS.values())
    )
