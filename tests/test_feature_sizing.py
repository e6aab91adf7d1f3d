"""Tests that the feature stage scales partition count, not partition size, with its input."""

import math
import re

import pytest

from panelcast.plans.inputs import build_features
from panelcast.session import small_shuffle_tasks
from panelcast.sources import feeds
from tests.support import assert_same_rows, run_sql_definition, get_shuffle_keys

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.mark.parametrize("partitions", [1, 200])
def test_shuffle_partitions_scale_with_input_size(
    spark, league, written_plans, monkeypatch, partitions
):
    session = spark.newSession()
    min_partitions = spark.sparkContext.defaultParallelism + 3
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    row_count = feeds.read_input(session, league, "weekly_stats").count()
    monkeypatch.setattr(feeds, "TASK_LINES", math.floor(row_count / min_partitions))

    features_df = build_features(session, league)

    partition_counts = re.findall(
        r"Arguments: hashpartitioning\(.*, (\d+)\)", "".join(written_plans)
    )
    assert min(map(int, partition_counts)) >= min_partitions
    assert get_shuffle_keys(written_plans, "passing_yards") == ["player_id"]
    assert get_shuffle_keys(written_plans, "rolling_avg_pts_3") == []
    assert_same_rows(features_df, run_sql_definition(league, "engineer_features"))


def test_shuffle_sizing_respects_session_config_and_resets_on_outermost_exit(spark):
    session = spark.newSession()
    session.conf.set(ADVISORY_PARTITION_SIZE_KEY, "1m")
    with small_shuffle_tasks(session, 500):
        with small_shuffle_tasks(session, 500):
            assert session.conf.get(ADVISORY_PARTITION_SIZE_KEY) == "1m"
        assert session.conf.get(INITIAL_PARTITION_NUM_KEY) == "500"
    assert (
        session.conf.get(ADVISORY_PARTITION_SIZE_KEY),
        session.conf.get(INITIAL_PARTITION_NUM_KEY, None),
    ) == ("1m", None)
