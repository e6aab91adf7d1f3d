"""Tests that bucketing the weekly feed shuffles its rows only once."""

from panelcast.plans.features import bucketed_form
from tests.support import get_shuffle_keys


def test_deduplication_and_bucketing_share_one_shuffle(spark, league, written_plans):
    bucketed_form(spark, league, buckets=3)
    assert get_shuffle_keys(written_plans, "note") == ["player_id"]
