"""Tests that writing the weekly feed to its store shuffles the rows only once."""

from panelcast.plans.loading import weekly_source
from tests.support import get_shuffle_keys


def test_weekly_store_write_shuffles_once(spark, league, written_plans):
    weekly_source(spark, league)
    assert get_shuffle_keys(written_plans, "note") == ["player_id"]
