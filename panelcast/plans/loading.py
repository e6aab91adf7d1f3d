"""Jobs that validate the raw feeds, load them into source stores, and refresh those stores."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.concurrency import run_concurrently
from panelcast.features.matchup import team_schedule
from panelcast.football import HOLDOUT_SEASON, SEASONS
from panelcast.operators.columns import union_with_labels
from panelcast.reports import quality
from panelcast.sources import recovery
from panelcast.sources.feeds import player_weeks, read_input, filter_stat_lines
from panelcast.sources.scratch import materialize_summary, materialize, short_lived
from panelcast.sources.stores import load_store, load_stores
from panelcast.sources.tables import write_table
from panelcast.sources.workspace import Workspace


def weekly_source(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    seasons: Sequence[int] = SEASONS,
    force: bool = False,
) -> DataFrame:
    """Store the latest record for each player-week at the modeled positions."""
    return load_store(
        Workspace(spark, workspace), data_dir, "weekly", seasons, force
    ).rows


def schedule_source(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    seasons: Sequence[int] = SEASONS,
    force: bool = False,
) -> DataFrame:
    """Store all regular-season schedule records, including betting lines."""
    return load_store(
        Workspace(spark, workspace), data_dir, "schedules", seasons, force
    ).rows


def injury_source(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    seasons: Sequence[int] = SEASONS,
    force: bool = False,
) -> DataFrame:
    """Store the raw injury reports so that their statuses can be re-encoded later."""
    return load_store(
        Workspace(spark, workspace), data_dir, "injuries", seasons, force
    ).rows


def load_all_sources(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    seasons: Sequence[int] = SEASONS,
    force: bool = False,
) -> DataFrame:
    """Run the load stage and summarize each store and the team schedule by season."""
    stores = load_stores(Workspace(spark, workspace), data_dir, seasons, force)
    tables = {name: store.rows for name, store in stores.items()}
    tables["team_schedule"] = team_schedule(tables["schedules"])
    return union_with_labels(
        "dataset", {name: quality.summarize_seasons(df) for name, df in tables.items()}
    )


def resume_load(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Resume an interrupted load and report whether each store was reused or built."""
    store_counts = {
        name: store.rows.selectExpr(
            f"'{store.action}' AS action",
            "count(*) AS n_rows",
            "count(DISTINCT season) AS n_seasons",
        )
        for name, store in load_stores(Workspace(spark, workspace), data_dir).items()
    }
    return union_with_labels("dataset", store_counts)


def source_cache_refresh(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Extend the weekly store from the training seasons to all seasons, logging each load.

    The log shows that requesting more seasons has no effect until a reload is forced.
    """
    ws = Workspace(spark, workspace)
    loads = [
        (range(SEASONS.start, HOLDOUT_SEASON), False),
        (SEASONS, False),
        (SEASONS, True),
    ]
    load_log = []
    for load_no, (seasons, force) in enumerate(loads, start=1):
        weekly_df, action = load_store(ws, data_dir, "weekly", seasons, force)
        counts_df = weekly_df.groupBy(F.expr(f"{load_no} AS load_no"), "season").agg(
            F.expr(f"'{action}' AS action"),
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT player_id) AS n_players"),
        )
        load_log.append(materialize_summary(counts_df))
    return reduce(DataFrame.union, load_log)


def player_id_recovery(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    seasons: Sequence[int] = SEASONS,
    max_distance: int = recovery.MAX_DISTANCE,
) -> DataFrame:
    """Fuzzy-match stat lines with no player ID to known players by name within the same team.

    Each run replaces the previous edition of ``recovery``. Its ``linked`` table holds the matched
    rows in the feed's schema, and ``unresolved`` holds the rest with their match outcome.
    """
    with Workspace(spark, workspace).new_edition("recovery") as edition, short_lived(
        spark
    ):
        stats_df = read_input(spark, data_dir, "weekly_stats")
        orphans_df = materialize(recovery.find_orphan_lines(stats_df, seasons))
        weekly_df = player_weeks(stats_df, seasons)
        linkage_df = materialize(
            recovery.link_players(orphans_df, weekly_df, max_distance)
        )
        match_columns = ("outcome", "player_id", "distance", "n_nearest")
        tables = {
            "outcomes": linkage_df.select("stat_id", "season", "week", *match_columns),
            "linked": linkage_df.filter("outcome = 'linked'").select(stats_df.columns),
            "unresolved": linkage_df.filter("outcome != 'linked'"),
        }
        writes = (
            partial(write_table, df, edition.path(name)) for name, df in tables.items()
        )
        return run_concurrently(spark, *writes)[0]


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would break a join or a lookback window, per feed and season."""
    violations = {
        table: quality.count_feed_violations(read_input(spark, data_dir, table), rules)
        for table, rules in quality.FEED_RULES.items()
    }
    return union_with_labels("source_table", violations)


def approx_season_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw weekly feed by season in a single scan, using approximate distinct counts."""
    return quality.approx_season_counts(
        filter_stat_lines(read_input(spark, data_dir, "weekly_stats"))
    )
