"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from panelcast.features import form, matchup
from panelcast.features.table import unfilled_features
from panelcast.football import PLAYER_WEEK_KEY, TARGET
from panelcast.operators.ranking import get_latest_records
from panelcast.plans import features, inputs, reporting
from panelcast.session import DEFAULT_SETTINGS, build_session
from panelcast.sources.scratch import PIN_ROWS, materialize_summary, materialize


def get_query_plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture
def without_broadcasts(spark):
    """Return a session that simulates large joins: no auto-broadcast and an 8 KB skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    return session


def test_features_avoid_python_udfs_single_partitions_and_cross_joins(
    spark, league, written_plans
):
    materialize(unfilled_features(inputs.read_feeds(spark, league)))
    plans = "".join(written_plans)
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plans)


def test_features_scan_each_feed_once_and_shuffle_notes_once(
    without_broadcasts, league, written_plans
):
    features.engineer_features(without_broadcasts, league)
    plans = "".join(written_plans)
    for feed in ("weekly_stats", "schedules", "injuries"):
        assert len(re.findall(rf"Location: .*/{feed}\.parquet", plans)) == 1
    note_shuffle_keys = re.findall(
        r"\) Exchange\nInput .*\bnote#.*\nArguments: \w+\((.*?), \d+\)", plans
    )
    assert [re.sub(r"#\d+", "", keys) for keys in note_shuffle_keys] == ["player_id"]


def test_summary_above_row_limit_is_computed_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def count_calls(batches):
        calls.add(1)
        return batches

    df = spark.range(PIN_ROWS + 1, numPartitions=1).mapInArrow(count_calls, "id long")
    assert materialize_summary(df).count() == PIN_ROWS + 1 and calls.value == 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, league, capsys):
    plan = get_query_plan(features.rolling_points(spark, league), capsys, "formatted")
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    required_columns = {*PLAYER_WEEK_KEY, TARGET, "position", "stat_id", "updated_at"}
    assert set(re.findall(r"(\w+):", read_schema)) == required_columns
    assert re.search(r"PushedFilters: .*In\(position", plan)


def test_partial_deduplication_runs_before_shuffle(spark, league, capsys):
    plan = get_query_plan(inputs.read_player_weeks(spark, league), capsys)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_lookback_windows_share_one_shuffle_and_one_sort(spark, league, capsys):
    plan = get_query_plan(
        form.with_form(materialize(inputs.read_player_weeks(spark, league))), capsys
    )
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Window [")) == (
        1,
        1,
        2,
    )


@pytest.mark.parametrize(
    "job", [reporting.best_model, reporting.model_leaderboard, reporting.top_features]
)
def test_run_reports_parse_json_once_and_shuffle_once(spark, league, capsys, job):
    plan = get_query_plan(job(spark, league), capsys)
    assert (plan.count("from_json"), plan.count("Exchange")) == (1, 1)


def test_skewed_team_key_triggers_skew_joins(without_broadcasts, capsys):
    week_exprs = ("2024 AS season", "1 AS week")
    weekly = without_broadcasts.range(60_000, numPartitions=8).selectExpr(
        "string(id) AS player_id",
        "string(if(id % 3 = 0, 0, id % 2000)) AS recent_team",
        *(*week_exprs, "'QB' AS position", "sin(id) AS fantasy_points_ppr"),
    )
    listings = without_broadcasts.range(4000).selectExpr(
        "id", *week_exprs, "string(id % 2000) AS team", "string(id) AS opponent_team"
    )
    schedule = get_latest_records(materialize(listings), matchup.TEAM_WEEK_KEY, ["id"])
    games = matchup.with_game(materialize(weekly), schedule)
    result_df = matchup.with_defense(
        games, matchup.compute_defense_ratings(matchup.points_allowed(games))
    )
    assert len(result_df.collect()) == 60_000
    plan = get_query_plan(result_df, capsys)
    assert plan.count("SortMergeJoin(skew=true)") == plan.count("Join") == 3


def test_explicit_settings_override_session_defaults(spark):
    config_key = "spark.sql.files.openCostInBytes"
    assert spark.conf.get(config_key) == DEFAULT_SETTINGS[config_key]
    spark.conf.set(config_key, "1m")
    try:
        assert build_session().conf.get(config_key) == "1m"
    finally:
        spark.conf.set(config_key, DEFAULT_SETTINGS[config_key])
