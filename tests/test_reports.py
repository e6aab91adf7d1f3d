"""Tests for reports, using inputs small enough to verify by hand."""

import json

import pytest

from panelcast.plans import features, loading, reporting
from tests.support import (
    make_stat_line,
    make_schedule_listing,
    make_past_run,
    report,
    collect_sorted_rows,
    write_inputs,
)


def make_single_game_lines(position, *points, season=2024):
    return [
        make_stat_line(f"{position}{n}", season, 1, p, position=position)
        for n, p in enumerate(points)
    ]


def make_player_history(player_id, *points, position="QB"):
    return [
        make_stat_line(player_id, 2024, week, p, position=position)
        for week, p in enumerate(points, 1)
    ]


def test_values_on_iqr_fences_are_not_outliers(spark, tmp_path):
    # The quartiles are 4 and 6, so the 1.5 * IQR fences are 1 and 9.
    stat_lines = make_single_game_lines(
        "QB", 0.9, 1, 4, 5, 5, 5, 6, 9, 9.1
    ) + make_single_game_lines("RB", 1, 2)
    data_dir = write_inputs(tmp_path, weekly_stats=stat_lines)
    assert collect_sorted_rows(reporting.score_box_stats(spark, data_dir)) == [
        ("QB", 9, 4, 5, 6, 1, 9, 1, 1),
        ("RB", 2, 1.25, 1.5, 1.75, 1, 2, 0, 0),
    ]


def test_position_summary_imputes_missing_points_with_global_median(spark, tmp_path):
    stat_lines = make_single_game_lines("QB", 1, 2, None, 10) + make_single_game_lines(
        "TE", 4
    )
    data_dir = write_inputs(tmp_path, weekly_stats=stat_lines)
    assert collect_sorted_rows(reporting.position_summary(spark, data_dir)) == [
        ("QB", 4, 4, 2.5, 4.08, 1, 10),
        ("TE", 1, 4, 4, None, 4, 4),
    ]


def test_correlations_are_null_for_constants_and_omitted_for_all_null_features(
    spark, tmp_path
):
    stat_lines = [
        row | {"snap_pct": s}
        for row, s in zip(make_single_game_lines("QB", 1, 2, 3), (0.1, 0.3, 0.2))
    ]
    matrix = reporting.feature_correlation(
        spark, write_inputs(tmp_path, weekly_stats=stat_lines)
    )
    correlations = {
        (row.feature_a, row.feature_b): row.correlation for row in matrix.collect()
    }
    pair = ("snap_pct", "fantasy_points_ppr")
    assert correlations[pair] == correlations[pair[::-1]] == pytest.approx(0.5)
    assert (
        correlations["snap_pct", "snap_pct"],
        correlations["td_rate", "td_rate"],
    ) == (1, None)
    assert ("home", "home") not in correlations


def test_lookback_requires_six_rows_and_ties_prefer_shorter_window(spark, tmp_path):
    stat_lines = make_player_history("Q", *[6.0] * 6) + make_player_history(
        "R", *[6.0] * 5, position="RB"
    )
    stat_lines += make_player_history("W", 0, 12, 0, 12, 0, 12, position="WR")
    data_dir = write_inputs(tmp_path, weekly_stats=stat_lines)
    # The first forecast is the median, 6. Three-game means then have absolute errors 12, 6, 8, 8 and 8.
    assert collect_sorted_rows(
        reporting.naive_window_mae(spark, data_dir).filter("position != 'QB'")
    ) == [
        ("WR", "1 Game", 1, 6, 11),
        ("WR", "3 Games", 2, 6, 8),
        ("WR", "5 Games", 3, 6, 7.533),
        ("WR", "Season Avg", 4, 6, 7.533),
    ]
    expected_best = [("QB", "1 Game", 0), ("WR", "5 Games", 7.533)]
    assert collect_sorted_rows(reporting.best_window(spark, data_dir)) == expected_best


def test_window_sweep_skips_missing_forecasts_and_requires_six_rows(spark, tmp_path):
    stat_lines = make_player_history("Q", 1, 2, 3, None, 5, 6, 7, 8)
    sweep = reporting.window_size_sweep(
        spark, write_inputs(tmp_path, weekly_stats=stat_lines)
    )
    # Window size 1 scores only five rows. Size 2 has absolute errors 1, 1.5, 2, 1, 1.5 and 1.5.
    assert collect_sorted_rows(sweep.filter("window_size <= 2")) == [
        ("QB", 2, 6, 8.5 / 6)
    ]


def test_tied_models_are_ranked_by_name_and_all_flagged_as_best(spark, tmp_path):
    errors = {
        "QB": {"Ridge": 0.1, "KNN": 0.15, "Decision Tree": 0.1, "Random Forest": 5},
        "RB": {"Ridge": 0.2, "KNN": 0.15, "Decision Tree": 0.9, "Random Forest": None},
    }
    metrics = {
        p: {model: {"mae": mae} for model, mae in row.items()}
        for p, row in errors.items()
    }
    data_dir = write_inputs(tmp_path, past_runs=[make_past_run(1, json.dumps(metrics))])
    leaderboard_df = reporting.model_leaderboard(spark, data_dir)
    assert collect_sorted_rows(
        leaderboard_df, "model_rank", "model", "rb", "medal"
    ) == [
        (1, "KNN", 0.15, "1st"),
        (2, "Ridge", 0.2, "2nd"),
        (3, "Decision Tree", 0.9, "3rd"),
        (4, "Random Forest", None, ""),
    ]
    assert collect_sorted_rows(
        reporting.best_model(spark, data_dir).filter("is_best"), "scope", "model"
    ) == [
        ("ALL", "KNN"),
        ("ALL", "Ridge"),
        ("QB", "Decision Tree"),
        ("QB", "Ridge"),
        ("RB", "KNN"),
    ]


def test_lift_uses_matched_games_and_actuals_from_forecast_rows(spark, tmp_path):
    def make_forecast(player_id, actual, predicted, model="KNN"):
        return make_stat_line(
            player_id, 2024, 2, model=model, actual=actual, predicted=predicted
        )

    forecasts = [
        make_forecast("Q", 14, 13),
        make_forecast("Q", None, 1),
        make_forecast("unknown", 5, 50),
    ]
    forecasts.append(make_forecast("Q", 10, 12, "Ridge"))
    data_dir = write_inputs(
        tmp_path,
        weekly_stats=make_player_history("Q", 10, 99),
        past_forecasts=forecasts,
    )
    lift = reporting.model_lift_over_baseline(spark, data_dir).filter(
        "lookback = '1 Game'"
    )
    assert collect_sorted_rows(
        lift, "model", "n", "model_mae", "baseline_mae", "lift_pct"
    ) == [
        ("KNN", 1, 1, 4, 75),
        ("Ridge", 1, 2, 0, None),
    ]


def test_validation_counts_violations_once_for_duplicate_rows(spark, tmp_path):
    invalid_row = make_stat_line(None, 2024, 1, float("nan"), position="qb")
    stat_lines = [
        invalid_row,
        invalid_row,
        make_stat_line(None, 2024, 1),
        *(make_stat_line("P", 2024, 1, p) for p in (1, 2, 3)),
    ]
    validation_df = loading.feed_validation(
        spark, write_inputs(tmp_path, weekly_stats=stat_lines)
    )
    assert collect_sorted_rows(validation_df) == [
        ("weekly_stats", 2024, 6, 1, 2, 1, 1, 1)
    ]


def test_join_coverage_distinguishes_mismatch_types(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        weekly_stats=[
            make_stat_line("P", 2024, 1, 5.0, recent_team="A", opponent_team="wrong"),
            make_stat_line("P", 2024, 2, 5.0, recent_team="A"),
            make_stat_line("P", 2024, 3, 5.0, recent_team="A", opponent_team="B"),
            make_stat_line("P", 2024, 4, 5.0, recent_team="FA"),
        ],
        schedules=[
            make_schedule_listing(2024, 1, "A", "B", total_line=40, spread_line=0),
            make_schedule_listing(2024, 2, "B", "A"),
        ],
        injuries=[report("P", 2024, 2, "Full"), report("P", 2024, 2, None)],
    )
    assert collect_sorted_rows(features.join_coverage(spark, data_dir)) == [
        (2024, "QB", 4, 2, 1, 1, 1, 2, 1)
    ]
