"""Tests for feature engineering, using hand-computed examples and invariants."""

import pytest

from panelcast.features import form, matchup, upcoming
from panelcast.features.injuries import with_injury_status
from panelcast.features.table import build_feature_table, unfilled_features
from panelcast.football import FEATURES, TARGET
from panelcast.plans import features as jobs
from panelcast.plans.inputs import read_feeds
from panelcast.sources.feeds import Feeds, filter_game_listings, with_points
from panelcast.sources.scratch import create_local_table
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_stat_line,
    make_schedule_listing,
    report,
    collect_sorted_rows,
    write_inputs,
)

PASSER_SCHEMA = """season int, week int, completions double, attempts double,
    passing_yards double, passing_tds double, interceptions double,
    carries double, rushing_yards double, rushing_tds double"""
PASSER_GAMES = [
    (2023, 16, 20, 30, 250, 2, 1, 2, 10, 0),
    (2023, 17, 2, 2, 25, 0, 0, 0, 0, 0),
    (2024, 1, 25, 40, 300, 3, 0, 5, 30, 1),
    (2024, 3, 15, 20, 200, 1, 2, 5, 20, 0),
    (2024, 4, 18, 30, 150, 0, 1, 0, 0, 0),
]


def make_single_player_df(spark, games, schema):
    player_exprs = ("'P' AS player_id", "'QB' AS position", "'A' AS recent_team")
    return with_points(
        create_local_table(spark, games, schema).selectExpr(*player_exprs, "*")
    )


def in_time_order(df):
    return (
        df.toArrow()
        .sort_by([("season", "ascending"), ("week", "ascending")])
        .to_pydict()
    )


def test_passer_form_features_across_season_boundary_and_missed_week(spark):
    features = in_time_order(
        form.with_form(make_single_player_df(spark, PASSER_GAMES, PASSER_SCHEMA))
    )
    expected = {
        TARGET: [17, 1, 33, 10, 4],
        "rolling_avg_pts_1": [None, 17, 1, 33, 10],
        "rolling_avg_pts_3": [None, 17, 9, 17, 44 / 3],
        "rolling_avg_pts_5": [None, 17, 9, 17, 61 / 4],
        "season_avg_pts": [None, 17, None, 33, 43 / 2],
        "comp_pct_season_avg": [0, 20 / 30, 0, 25 / 40, 40 / 60],
        "td_rate": [0, 2 / 32, 0, 4 / 45, 5 / 70],
        "int_rate": [0, 1 / 30, 0, 0, 2 / 60],
        "ypa_roll3": [0, 250 / 30, 275 / 32, 575 / 72, 525 / 62],
        "receptions_roll3": [0] * 5,
    }
    for name, values in expected.items():
        assert features[name] == pytest.approx(values), name


def test_nulls_count_toward_window_size_but_are_excluded_from_each_mean(spark):
    games = [
        (1, 10, 10, 20),
        (2, None, None, 40),
        (3, 20, 0, 0),
        (4, 30, 0, 0),
        (5, 0, 0, 0),
    ]
    schema = (
        f"season int, week int, {TARGET} double, completions double, attempts double"
    )
    weekly_df = make_single_player_df(spark, [(2024, *game) for game in games], schema)
    features = in_time_order(form.with_form(weekly_df))
    assert features["rolling_avg_pts_3"] == [None, 10, 10, 15, 25]
    assert features["comp_pct_season_avg"][2] == 10 / 30
    assert (
        features["ypa_roll3"] == features["td_rate"] == features["int_rate"] == [0] * 5
    )


def test_feature_table_builds_without_schedule_injuries_or_optional_columns(spark):
    schema = (
        "season int, week int, home_team string, away_team string, listing_id bigint"
    )
    schedule_df = matchup.team_schedule(
        filter_game_listings(create_local_table(spark, [], schema)), ["listing_id"]
    )
    weekly_df = make_single_player_df(spark, PASSER_GAMES, PASSER_SCHEMA)

    features = in_time_order(build_feature_table(Feeds(weekly_df, schedule_df, None)))

    assert (
        features["rolling_avg_pts_1"][0] == 13.5
        and features["season_avg_pts"][0] == 21.5
    )
    assert features["snap_pct"] == [0] * 5 and features["injury_encoded"] == [4] * 5
    assert features["vegas_total"] == features["opp_def_fp_roll4"] == [None] * 5


def test_favored_home_team_has_higher_implied_total(spark, tmp_path):
    games = [
        make_schedule_listing(2024, 1, "H", "A", total_line=47.0, spread_line=-3.0)
    ]
    schedule_df = jobs.team_schedule(spark, write_inputs(tmp_path, schedules=games))
    assert collect_sorted_rows(schedule_df) == [
        (2024, 1, "A", "H", 47, 22, 0),
        (2024, 1, "H", "A", 47, 25, 1),
    ]


def test_defense_rating_averages_previous_four_games(spark, tmp_path):
    scores = enumerate([30.0, 10.0, 20.0, 40.0, 50.0, 0.0], start=1)
    stat_lines = [
        make_stat_line("P", 2024, week, points, opponent_team="D")
        for week, points in scores
    ]
    ratings_df = jobs.defense_rating(
        spark, write_inputs(tmp_path, weekly_stats=stat_lines)
    )
    assert in_time_order(ratings_df)["opp_def_fp_roll4"] == [None, 30, 20, 20, 25, 30]


def test_injury_join_uses_most_severe_status_and_defaults_to_healthy(spark, tmp_path):
    statuses = [(1, "Questionable"), (1, "Out"), (2, "Probable"), (3, None)]
    data_dir = write_inputs(
        tmp_path,
        weekly_stats=[make_stat_line("P", 2024, week) for week in (1, 2, 3, 4)],
        injuries=[report("P", 2024, *entry) for entry in statuses],
    )
    assert in_time_order(jobs.injury_join(spark, data_dir))["injury_encoded"] == [
        0,
        4,
        4,
        4,
    ]


@pytest.mark.parametrize(
    ("ids", "code"),
    [(["'P' AS player_id"], 0), (["'P' AS player_id", "'Q' AS gsis_id"], 4), ([], 4)],
)
def test_injury_reports_join_on_preferred_id_column(spark, ids, code):
    weekly_df = spark.range(1).selectExpr(
        "'P' AS player_id", "2024 AS season", "1 AS week"
    )
    reports_df = weekly_df.selectExpr("season", "week", "'Out' AS report_status", *ids)
    assert collect_sorted_rows(
        with_injury_status(weekly_df, reports_df), "injury_encoded"
    ) == [(code,)]


def perturb_stats_from_week(league_tables, data_dir, season, week):
    """Write the league inputs with all stats except ``snap_pct`` overwritten from the given week on."""

    def perturb_row(row):
        stat_cols = (name for name, value in row.items() if isinstance(value, float))
        return row | {name: 99.0 for name in stat_cols if name != "snap_pct"}

    stat_lines = [
        perturb_row(row) if (row["season"], row["week"]) >= (season, week) else row
        for row in league_tables["weekly_stats"]
    ]
    return write_inputs(data_dir, **(league_tables | {"weekly_stats": stat_lines}))


def test_features_do_not_leak_current_or_future_games(
    spark, league, league_tables, tmp_path
):
    original_df, perturbed_df = (
        unfilled_features(read_feeds(spark, data_dir)).where(
            "season * 100 + week <= 202305"
        )
        for data_dir in (
            league,
            perturb_stats_from_week(league_tables, tmp_path, 2023, 5),
        )
    )
    assert_same_rows(perturbed_df.drop(TARGET), original_df.drop(TARGET))


def test_holdout_safe_features_do_not_leak_holdout_into_training_rows(
    spark, league, league_tables, tmp_path
):
    original_df, perturbed_df = (
        jobs.holdout_safe_features(spark, data_dir).where("season < 2024")
        for data_dir in (
            league,
            perturb_stats_from_week(league_tables, tmp_path, 2024, 1),
        )
    )
    assert_same_rows(perturbed_df, original_df)


def test_next_game_features_match_features_of_appended_stat_lines(
    spark, league, league_tables, tmp_path
):
    weekly_rows = (
        run_sql_definition(league, "weekly_source").sort_by("week").to_pylist()
    )
    latest_by_player = {
        row["player_id"]: row for row in weekly_rows if row["season"] == 2025
    }
    games = run_sql_definition(league, "team_schedule").to_pylist()
    scheduled_teams = {
        game["team"] for game in games if (game["season"], game["week"]) == (2025, 4)
    }
    forward_fill_cols = ("player_name", "position", "recent_team", "snap_pct")
    appended_rows = [
        make_stat_line(
            player, 2025, 4, **{name: row[name] for name in forward_fill_cols}
        )
        for player, row in latest_by_player.items()
        if row["recent_team"] in scheduled_teams
    ]
    extended_tables = league_tables | {
        "weekly_stats": league_tables["weekly_stats"] + appended_rows
    }
    unimputed = run_sql_definition(
        write_inputs(tmp_path, **extended_tables), "unfilled_features"
    ).to_pandas()
    medians = (
        run_sql_definition(league, "feature_medians")
        .to_pandas()
        .set_index("feature")
        .fill_value
    )
    expected = (
        unimputed.query("season == 2025 and week == 4")
        .fillna(medians)
        .drop(columns=TARGET)
    )

    assert len(expected) > 10
    assert_same_rows(jobs.next_game_features(spark, league), expected)


def test_next_game_features_are_empty_without_upcoming_games(spark, no_rows, tmp_path):
    completed_season_dir = write_inputs(
        tmp_path,
        weekly_stats=[make_stat_line("P", 2024, 1, 5.0, recent_team="A")],
        schedules=[make_schedule_listing(2024, 1, "A", "B")],
    )
    for data_dir in (completed_season_dir, no_rows):
        features_df = jobs.next_game_features(spark, data_dir)
        assert features_df.isEmpty() and tuple(features_df.columns[-24:]) == FEATURES


def test_next_game_is_resolved_per_team_midweek(spark):
    stat_lines = [
        ("early", 2024, 5),
        ("late", 2024, 4),
        ("bye", 2024, 4),
        ("done", 2024, 5),
    ]
    games = [(team, 2024, week) for team in ("early", "late") for week in (4, 5, 6)]
    games += [("bye", 2024, 6), ("bye", 2024, 7), ("done", 2025, 1)]
    next_games_df = upcoming.get_next_team_games(
        create_local_table(
            spark, stat_lines, "recent_team string, season int, week int"
        ),
        create_local_table(spark, games, "team string, season int, week int"),
    )
    assert dict(collect_sorted_rows(next_games_df, "team", "week")) == {
        "bye": 6,
        "done": 1,
        "early": 6,
        "late": 5,
    }


def test_adjusted_defense_rating_accounts_for_opponent_strength(spark, tmp_path):
    games = [("star", 30.0, "unlucky"), ("star", 30.0, "common")]
    games += [("reserve", 10.0, "lucky"), ("reserve", 10.0, "common")]
    stat_lines = [
        make_stat_line(player, 2024, week, points, opponent_team=team)
        for week, (player, points, team) in enumerate(games * 5, start=1)
    ]
    ratings_df = jobs.adjusted_defense_rating(
        spark, write_inputs(tmp_path, weekly_stats=stat_lines)
    )
    assert collect_sorted_rows(
        ratings_df, "team", "n", "base_pts", "raw_pts", "adjusted_pts"
    ) == [
        ("common", 10, 20, 20, pytest.approx(20)),
        ("lucky", 5, 20, 10, pytest.approx(20 - 20 / 11)),
        ("unlucky", 5, 20, 30, pytest.approx(20 + 20 / 11)),
    ]
