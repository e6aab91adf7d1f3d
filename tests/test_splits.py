"""Tests that weekly stats are read in input splits small enough for a task to sort in memory."""

import pytest

from panelcast.plans.inputs import read_player_weeks
from panelcast.streaming.jobs import stream_weekly_upsert

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize("job", [read_player_weeks, stream_weekly_upsert])
def test_max_partition_bytes_defaults_to_16mb(spark, league, job):
    session = spark.newSession()
    job(session, league)
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == "16m"


def test_explicit_max_partition_bytes_is_preserved(spark, league):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, "64m")
    read_player_weeks(session, league)
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == "64m"
