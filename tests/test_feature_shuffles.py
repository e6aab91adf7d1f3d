"""Tests that building features shuffles the wide stat rows only once."""

from panelcast.features.table import unfilled_features
from panelcast.plans.inputs import read_feeds
from panelcast.sources.scratch import materialize
from tests.support import get_shuffle_keys


def test_stats_are_shuffled_only_by_player(spark, league, written_plans):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    materialize(unfilled_features(read_feeds(session, league)))
    assert get_shuffle_keys(written_plans, "passing_yards") == ["player_id"]
