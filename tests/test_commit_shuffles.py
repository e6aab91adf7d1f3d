"""Tests that a commit to a table partitioned by season shuffles its rows only once."""

from panelcast.features.matchup import explode_schedule_by_team
from panelcast.sources.feeds import filter_game_listings, read_input, filter_stat_lines
from panelcast.streaming.sinks import PlayerWeeksSink, TeamScheduleSink
from tests.support import get_shuffle_keys


def test_stats_and_schedule_sinks_each_shuffle_once(
    spark, league, tmp_path, written_plans
):
    stats_df = filter_stat_lines(read_input(spark, league, "weekly_stats"))
    schedule_df = explode_schedule_by_team(
        filter_game_listings(read_input(spark, league, "schedules"))
    )
    PlayerWeeksSink(spark, str(tmp_path)).apply(0, stats_df)
    TeamScheduleSink(spark, str(tmp_path)).apply(0, schedule_df)
    assert get_shuffle_keys(written_plans, "passing_yards") == ["player_id"]
    assert get_shuffle_keys(written_plans, "vegas_total") == ["season, week, team"]
