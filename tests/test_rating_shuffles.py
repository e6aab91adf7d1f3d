"""Tests that points allowed are shuffled as one row per defense and week."""

from panelcast.features import matchup
from panelcast.football import TARGET
from panelcast.sources.scratch import create_local_table
from tests.support import collect_sorted_rows, get_shuffle_keys


def test_pivoted_ratings_match_per_position_ratings(spark, capsys):
    positions = ["QB", "RB", "WR", "WR", "TE", "K", "P", None]
    stat_lines = [
        (f"P{i}", season, week, position, "A", None if week == 3 else i + week / 4)
        for i, position in enumerate(positions)
        for season in (2023, 2024)
        for week in range(1, 7)
        if week != i
    ]
    base_schema = (
        "player_id string, season int, week int, position string, opponent_team string"
    )
    games = create_local_table(spark, stat_lines, f"{base_schema}, {TARGET} double")

    result_df = matchup.with_defense(games)
    result_df.explain("formatted")

    assert get_shuffle_keys([capsys.readouterr().out], "fp_allowed") == []
    ratings = matchup.compute_defense_ratings(matchup.points_allowed(games))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        matchup.with_defense(games, ratings)
    )
