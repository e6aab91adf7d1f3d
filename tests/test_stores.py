"""Tests for stored table reuse, failure recovery and upserts."""

import random

import pytest
from pyspark.errors import AnalysisException

from panelcast.concurrency import run_concurrently
from panelcast.features.store import FORM_FEATURES, FormStore
from panelcast.football import PLAYER_WEEK_KEY
from panelcast.plans import loading, refresh
from panelcast.plans.definitions import build_query
from panelcast.sources import files
from panelcast.sources.feeds import NoWeeklyDataError
from panelcast.sources.scratch import (
    materialize_and_clean_up,
    materialize,
    shared_folder,
    create_local_table,
)
from panelcast.sources.tables import read_table, write_table
from panelcast.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    append_input_files,
    get_file_mtimes,
    make_stat_line,
    collect_sorted_rows,
    run_sql,
)


def make_failing_df(spark):
    """Return a DataFrame that raises an error when its last row is evaluated."""
    season_expr = "if(id = 99, int(raise_error('stopped')), int(id % 3)) AS season"
    return spark.range(100).selectExpr(season_expr, "9 AS stamp", "9 AS value")


def test_stored_feed_is_reused_unless_forced(spark, league, tmp_path):
    loading.weekly_source(spark, league, tmp_path, seasons=[2022])
    mtimes_before = get_file_mtimes(tmp_path)

    reused_df = loading.weekly_source(spark, "/no/such/folder", tmp_path)
    assert collect_sorted_rows(reused_df.select("season").distinct()) == [(2022,)]
    with pytest.raises(NoWeeklyDataError):
        loading.weekly_source(spark, league, tmp_path, seasons=[1999], force=True)
    assert get_file_mtimes(tmp_path) == mtimes_before

    reloaded_df = loading.weekly_source(spark, league, tmp_path, force=True)
    assert_same_rows(reloaded_df, run_sql_definition(league, "weekly_source"))


def test_resume_load_rebuilds_only_incomplete_stores(spark, league, tmp_path):
    loading.weekly_source(spark, league, tmp_path)
    mtimes_before = get_file_mtimes(tmp_path / "stores" / "weekly")
    with pytest.raises(Exception, match="stopped"):
        write_table(make_failing_df(spark), f"{tmp_path}/stores/schedules")
    spark.range(5).write.parquet(f"{tmp_path}/stores/injuries/edition-1/season=2022")

    result_df = loading.resume_load(spark, league, tmp_path)

    expected_actions = [
        ("injuries", "built"),
        ("schedules", "built"),
        ("weekly", "reused"),
    ]
    assert collect_sorted_rows(result_df, "dataset", "action") == expected_actions
    assert get_file_mtimes(tmp_path / "stores" / "weekly") == mtimes_before
    for store, query_name in [
        ("schedules", "schedule_source"),
        ("injuries", "injury_source"),
    ]:
        assert_same_rows(
            read_table(spark, f"{tmp_path}/stores/{store}"),
            run_sql_definition(league, query_name),
        )


def test_only_weekly_feed_is_required(spark, tmp_path):
    with pytest.raises(AnalysisException):
        loading.load_all_sources(spark, str(tmp_path / "data"), tmp_path)
    assert not (tmp_path / "stores").exists()
    data_dir = append_input_files(
        tmp_path / "data", weekly_stats=[make_stat_line("P", 2024, 3)]
    )
    assert collect_sorted_rows(loading.load_all_sources(spark, data_dir)) == [
        ("weekly", 2024, 1, 3, 3)
    ]


def test_cleanup_removes_only_intermediate_tables_in_scope(spark):
    def build():
        (intermediate_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3))
        )
        intermediate_paths.extend(intermediate_df.inputFiles())
        return intermediate_df

    intermediate_paths = []
    retained_df = materialize(spark.range(2))
    assert (
        materialize_and_clean_up(spark, build).count() == 3 and retained_df.count() == 2
    )
    assert intermediate_paths and not any(
        files.exists(spark, path) for path in intermediate_paths
    )


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert shared_folder(spark).startswith("file:")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(spark)


@pytest.fixture
def table(spark, tmp_path):
    columns = {"season": "int", "stamp": "int", "value": "int"}
    return VersionedTable(spark, str(tmp_path), columns, ["season"], ["stamp"])


def commit(table, rows, version=None):
    table.commit(
        create_local_table(table.spark, rows, "season int, stamp int, value int"),
        version,
    )


def test_compaction_preserves_latest_record_per_key(table):
    rng, expected = random.Random(6), {}
    for version in range(10):
        rows = [
            (season, rng.randrange(4), version) for season in rng.sample(range(5), 2)
        ]
        commit(table, rows)
        expected |= {row[0]: max(row, expected.get(row[0], row)) for row in rows}
    assert collect_sorted_rows(table.read()) == sorted(expected.values())
    assert len(table.superseded()) == 8
    assert not any(
        superseded_dir in path
        for superseded_dir in table.superseded()
        for path in table.read().inputFiles()
    )
    assert collect_sorted_rows(
        table.read(create_local_table(table.spark, [(3,)], "season int"))
    ) == [expected[3]]


def test_commit_is_atomic_and_idempotent(spark, table):
    assert collect_sorted_rows(table.read()) == []
    commit(table, [(1, 1, 1)], version=0)
    commit(table, [(1, 2, 2)], version=0)
    with pytest.raises(Exception, match="stopped"):
        table.commit(make_failing_df(spark))
    failed_commit_dir = f"{table.path}/commits-1-1-level-0/edition-1"
    spark.range(1).write.mode("append").parquet(f"{failed_commit_dir}/season=1")
    assert collect_sorted_rows(table.read()) == [(1, 1, 1)]

    commit(table, [(2, 3, 3)], version=1)
    assert collect_sorted_rows(table.read()) == [(1, 1, 1), (2, 3, 3)]
    with pytest.raises(ValueError, match="checkpoint"):
        commit(table, [(3, 4, 4)], version=0)


def test_weekly_upsert_is_idempotent(spark, league, tmp_path):
    first_df = refresh.weekly_upsert(spark, league, tmp_path)
    rerun_df = refresh.weekly_upsert(spark, league, tmp_path)
    assert_same_rows(rerun_df.drop("outcome"), first_df.drop("outcome"))
    assert set(collect_sorted_rows(first_df, "outcome")) == {
        ("inserted",),
        ("updated",),
        ("kept",),
    }
    assert set(collect_sorted_rows(rerun_df, "outcome")) == {("kept",)}


def test_incremental_form_refresh_matches_full_recompute(spark, league, tmp_path):
    refresh.feature_refresh(spark, league, tmp_path)
    assert refresh.feature_refresh(spark, league, tmp_path).isEmpty()

    recompute_query = f"""SELECT {", ".join([*PLAYER_WEEK_KEY, *FORM_FEATURES])}
        FROM ({build_query("rolling_points")})
        NATURAL JOIN ({build_query("season_to_date_features")})"""
    stored_df = FormStore(spark, f"{tmp_path}/stores/form").features.read()
    assert_same_rows(stored_df.drop("outcome"), run_sql(league, recompute_query))
