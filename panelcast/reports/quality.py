"""Data quality reports for the input feeds and imputation reports for the feature table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.features import matchup
from panelcast.features.injuries import worst_status
from panelcast.features.table import IMPUTED_COLUMNS
from panelcast.football import PLAYER_WEEK_KEY, POSITIONS, STATUS_CODES, TARGET
from panelcast.functions.numeric import double_literal
from panelcast.functions.scoring import ppr_points
from panelcast.operators.impute import column_medians
from panelcast.operators.sketches import (
    group_for_sketches,
    approx_distinct_count,
    approx_quantile,
)
from panelcast.sources.feeds import Feeds
from panelcast.sources.scratch import materialize, create_local_table


class FeedRules(NamedTuple):
    """Validation rules for a feed: its row ID, join keys, label column and accepted labels."""

    row_id: str
    keys: Sequence[str]
    label: str
    known_labels: Sequence[str]


FEED_RULES = {
    "weekly_stats": FeedRules("stat_id", ["player_id"], "position", POSITIONS),
    "schedules": FeedRules(
        "listing_id", ["home_team", "away_team"], "game_type", ["REG"]
    ),
    "injuries": FeedRules(
        "report_id", ["gsis_id"], "report_status", list(STATUS_CODES)
    ),
}

# Feeds report points to two decimal places.
POINTS_TOLERANCE = 0.005


def count_feed_violations(feed: DataFrame, rules: FeedRules) -> DataFrame:
    """Count duplicate rows per season, and each type of violation among the deduplicated rows.

    Rows are reduced to flags during the scan, then aggregated by ID, key and season. Each step uses
    partial aggregation before the shuffle, so heavy duplication and hot keys do not cause skew.
    """
    non_finite_checks = [
        f"abs({name}) >= double('inf')"
        for name, dtype in feed.dtypes
        if dtype == "double"
    ]
    flags = {
        "n_null_key": F.expr(" OR ".join(f"{key} IS NULL" for key in rules.keys)),
        "n_not_finite": F.expr(" OR ".join(non_finite_checks) or "false"),
        "n_other_label": ~F.col(rules.label).isin(*rules.known_labels).eqNullSafe(True),
    }
    key_columns = ["season", "week", *rules.keys]
    deduplicated_df = (
        feed.withColumns(flags).groupBy(rules.row_id, *key_columns, *flags).count()
    )
    key_counts = deduplicated_df.groupBy(*key_columns).agg(
        F.expr("sum(`count`) AS delivered"),
        F.expr("count(*) AS versions"),
        *(F.expr(f"count_if({name}) AS {name}") for name in flags),
    )
    return key_counts.groupBy("season").agg(
        F.expr("sum(delivered) AS n_rows"),
        F.expr("sum(delivered - versions) AS n_repeats"),
        F.expr("sum(n_null_key) AS n_null_key"),
        F.expr("count_if(versions > 1 AND n_null_key = 0) AS n_conflicts"),
        F.expr("sum(n_not_finite) AS n_not_finite"),
        F.expr("sum(n_other_label) AS n_other_label"),
    )


def summarize_seasons(df: DataFrame) -> DataFrame:
    """Return the row count and week range for each season."""
    return df.groupBy("season").agg(
        *map(
            F.expr,
            ["count(*) AS n_rows", "min(week) AS first_week", "max(week) AS last_week"],
        )
    )


def approx_season_counts(stat_lines: DataFrame) -> DataFrame:
    """Count raw stat lines per season and estimate the distinct players, player-weeks and teams."""
    return group_for_sketches(stat_lines, "season").agg(
        F.expr("count(*) AS n_rows"),
        approx_distinct_count("player_id").alias("n_players"),
        approx_distinct_count("player_id", "week").alias("n_player_weeks"),
        approx_distinct_count("recent_team").alias("n_teams"),
    )


def validate_scoring(weekly: DataFrame) -> DataFrame:
    """Recompute PPR points for each player-week and flag mismatches with the feed's points."""
    mismatch_expr = (
        f"abs(ppr_points - {TARGET}) > {POINTS_TOLERANCE}D AS differs_from_feed"
    )
    rescored_df = weekly.withColumn("ppr_points", ppr_points(weekly.columns))
    return rescored_df.selectExpr(*PLAYER_WEEK_KEY, "ppr_points", mismatch_expr)


def join_coverage(feeds: Feeds) -> DataFrame:
    """Count unmatched player-weeks for each feature-stage join, by season and position."""
    weekly = feeds.weekly.select(
        *PLAYER_WEEK_KEY, "position", "recent_team", "opponent_team", TARGET
    )
    joined_df = (
        weekly.withColumn("own_opponent", F.col("opponent_team"))
        .join(worst_status(feeds.injuries), list(PLAYER_WEEK_KEY), "left")
        .transform(matchup.with_game, feeds.team_schedule)
        .transform(matchup.with_defense)
    )
    conditions = {
        "n_rows": "true",
        "n_no_game": "home IS NULL",
        "n_no_line": "home IS NOT NULL AND implied_team_total IS NULL",
        "n_no_opponent": "opponent_team IS NULL",
        "n_opponent_conflict": "opponent_team != own_opponent",
        "n_no_defense": "opp_def_fp_roll4 IS NULL",
        "n_reported": "injury_encoded IS NOT NULL",
    }
    counts = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    return joined_df.groupBy("season", "position").agg(*counts)


def imputation_report(unimputed_df: DataFrame) -> DataFrame:
    """Report the non-null count, null count and exact median of each feature and the target."""
    materialized_df = materialize(unimputed_df.select(*IMPUTED_COLUMNS))
    medians = {
        name: double_literal(x)
        for name, x in column_medians(materialized_df, IMPUTED_COLUMNS).items()
    }
    struct_exprs = ", ".join(
        f"""struct('{name}' AS feature,
                   count({name}) AS n_values,
                   count(*) - count({name}) AS n_missing,
                   {medians.get(name, "double(null)")} AS fill_value)"""
        for name in IMPUTED_COLUMNS
    )
    return materialized_df.selectExpr(f"array({struct_exprs}) AS entries").selectExpr(
        "inline(entries)"
    )


def approx_imputation_report(unimputed_df: DataFrame) -> DataFrame:
    """Approximate :func:`imputation_report` in a single pass using fixed-size quantile sketches."""
    values = unimputed_df.select(
        F.posexplode(F.array(*IMPUTED_COLUMNS)).alias("place", "value")
    )
    column_stats = group_for_sketches(values, "place").agg(
        F.expr("count(value) AS n_values"),
        F.expr("count(*) - count(value) AS n_missing"),
        approx_quantile("value", 0.5).alias("fill_value"),
    )
    spark = unimputed_df.sparkSession
    feature_names = create_local_table(
        spark, enumerate(IMPUTED_COLUMNS), "place int, feature string"
    )
    return (
        feature_names.join(column_stats, "place", "left")
        .drop("place")
        .fillna(0, ["n_values", "n_missing"])
    )
