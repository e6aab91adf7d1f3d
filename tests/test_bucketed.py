"""Tests for stores bucketed by player and their versioning."""

import re

import pytest

from panelcast.features import by_player
from panelcast.plans.features import bucketed_form
from panelcast.plans.inputs import read_team_schedule
from panelcast.session import DEFAULT_SETTINGS
from panelcast.sources import editions
from panelcast.sources.bucketed import BucketSpec, read_bucketed, write_bucketed
from panelcast.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    get_file_mtimes,
    make_stat_line,
    collect_sorted_rows,
    write_inputs,
)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def workspace(spark, league, tmp_path_factory):
    workspace_dir = tmp_path_factory.mktemp("stores") / "Jo's league"
    stores = by_player.load_player_stores(
        Workspace(spark, workspace_dir), league, buckets=5
    )
    assert stores.action == "built"
    return workspace_dir


@pytest.fixture
def later(spark):
    """Return a new session with more shuffle partitions than the stores have buckets."""
    session = spark.newSession()
    for name, value in (
        DEFAULT_SETTINGS | {"spark.sql.shuffle.partitions": "13"}
    ).items():
        session.conf.set(name, value)
    return session


def test_window_features_and_injury_join_need_no_shuffle(
    later, league, workspace, capsys
):
    form_df = bucketed_form(later, "no such folder", workspace)
    plan = get_query_plan(form_df, capsys)
    assert "Exchange" not in plan and plan.count("Bucketed: true") == 2
    assert "Window" in plan and "SortMergeJoin" in plan
    assert not re.search(r"\) Sort\n.*\nArguments: .*season", plan)
    assert_same_rows(form_df, run_sql_definition(league, "bucketed_form"))
    assert later.catalog.listTables() == []


def test_full_feature_table_does_not_shuffle_stats(
    later, league, workspace, capsys, written_plans
):
    stores = by_player.load_player_stores(Workspace(later, workspace), league)
    features_df = by_player.unfilled_features(stores, read_team_schedule(later, league))
    plans = "".join([*written_plans, get_query_plan(features_df, capsys)])
    shuffle_inputs = "".join(re.findall(r"Exchange\nInput .*", plans))
    assert "vegas_total" in shuffle_inputs and not re.search(
        "yards|rolling_avg|note", shuffle_inputs
    )


def test_player_filter_prunes_to_one_bucket(later, league, workspace, capsys):
    weekly_store = by_player.load_player_stores(
        Workspace(later, workspace), league
    ).weekly
    assert (
        len(list(workspace.glob("stores/by_player/*/weekly/part-*")))
        == weekly_store.layout.buckets
    )
    player_df = bucketed_form(later, league, workspace).filter("player_id = 'P0'")
    assert (
        get_query_plan(player_df, capsys).count("SelectedBucketsCount: 1 out of 5") == 2
    )


def test_forced_load_rebuilds_both_stores_and_preserves_old_files(spark, tmp_path):
    ws = Workspace(spark, tmp_path / "space")
    old_dir, new_dir = (
        write_inputs(tmp_path / name, weekly_stats=[make_stat_line(name, 2024, 1)])
        for name in "ab"
    )
    by_player.load_player_stores(ws, old_dir)
    mtimes_before = get_file_mtimes(tmp_path / "space" / "stores" / "by_player")

    stores = by_player.load_player_stores(ws, new_dir, force=True, buckets=2)

    assert collect_sorted_rows(
        by_player.build_form_and_injury_features(stores), "player_id", "injury_encoded"
    ) == [("b", 4)]
    assert stores.statuses.layout.buckets == 2
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_write_rejects_existing_directory_and_read_ignores_incomplete_table(
    spark, tmp_path
):
    with pytest.raises(FileExistsError):
        write_bucketed(spark.range(3), str(tmp_path), BucketSpec("id", (), 2))
    assert read_bucketed(spark, str(tmp_path)) is None


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path):
    base_path = str(tmp_path)
    assert editions.current_version_path(spark, base_path) is None
    for _ in range(10):
        with editions.new_edition(spark, base_path) as last_committed_path:
            pass
    with pytest.raises(InterruptedError), editions.new_edition(spark, base_path):
        (tmp_path / "edition-11").mkdir()
        raise InterruptedError
    assert editions.current_version_path(spark, base_path) == last_committed_path
    with editions.new_edition(spark, base_path) as version_path:
        assert version_path.endswith("edition-12")
    assert len(editions.superseded(spark, base_path)) == 11
