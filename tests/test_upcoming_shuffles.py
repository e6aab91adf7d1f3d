"""Test that adding the upcoming week does not reshuffle historical stats."""

import pytest

from panelcast.plans.features import next_game_features
from panelcast.plans.training import next_game_forecast
from tests.support import get_shuffle_keys


@pytest.mark.parametrize("job", [next_game_features, next_game_forecast])
def test_stats_are_shuffled_once_with_auto_broadcast_disabled(
    spark, league, written_plans, job
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not job(session, league).isEmpty()
    assert get_shuffle_keys(written_plans, "passing_yards") == ["player_id"]
    assert get_shuffle_keys(written_plans, "rolling_avg_pts_3") == []
