"""Tests for conformal prediction intervals and the underlying order statistics."""

import math

import numpy as np
import pytest

from panelcast.operators.expanding import expanding_order_statistic
from panelcast.plans.assessment import forecast_intervals
from panelcast.sources.scratch import create_local_table
from panelcast.sources.tables import read_table
from panelcast.sources.workspace import Workspace
from tests.support import forecast, collect_sorted_rows, write_inputs


def test_order_statistics_match_numpy_with_ties_gaps_and_skew(spark):
    rng = np.random.default_rng(3)
    values = np.where(rng.random(6000) < 1 / 3, 0.5, rng.normal(size=6000).round(2))
    keys = rng.choice(["a", "a", "a", "b"], 6000)
    weeks = rng.integers(30, size=6000) ** 2
    rows = [
        *zip(keys, weeks.tolist(), values),
        ("a", 2, None),
        ("c", 1, None),
        ("c", 2, 1.0),
    ]
    df = create_local_table(spark, rows, "key string, week int, value double")

    result_df = expanding_order_statistic(
        df, ["key"], ["week"], "value", "n_earlier * 9 DIV 20"
    )

    expected = []
    for key, week in sorted({row[:2] for row in rows}):
        prior_values = np.sort(
            [v for k, w, v in rows if k == key and w < week and v is not None]
        )
        rank = len(prior_values) * 9 // 20
        expected.append(
            (key, week, len(prior_values), prior_values[rank - 1] if rank else None)
        )
    assert collect_sorted_rows(result_df) == expected


def test_intervals_reach_target_coverage_without_lookahead(spark, tmp_path):
    errors = np.random.default_rng(4).normal(0, 5, size=(3, 10, 150))
    errors[2] *= 10
    rows = [
        forecast(f"P{player}", 2022 + season, 1 + week, 10 + error, 10.0)
        for (season, week, player), error in np.ndenumerate(errors)
    ]
    data_dir = write_inputs(tmp_path / "data", past_forecasts=rows)

    intervals_df = forecast_intervals(spark, data_dir, tmp_path, coverage=0.8)

    half_widths = [
        row[2]
        for row in collect_sorted_rows(
            intervals_df.select("season", "week", "half_width").distinct()
        )
    ]
    prior_residuals = [
        np.sort(np.abs(errors.ravel()[: 150 * n_weeks])) for n_weeks in range(1, 30)
    ]
    expected = [
        residuals[math.ceil(4 * (len(residuals) + 1) / 5) - 1]
        for residuals in prior_residuals
    ]
    assert half_widths[0] is None and half_widths[1:] == pytest.approx(expected)
    coverage_df = read_table(
        spark, Workspace(spark, tmp_path).edition("intervals").path("coverage")
    )
    first_season, stable_season, noisy_season = collect_sorted_rows(
        coverage_df, "season", "n", "coverage"
    )
    assert (first_season[1], stable_season[1]) == (1350, 1500)
    assert stable_season[2] == pytest.approx(0.8, abs=0.03) and noisy_season[2] < 0.3
