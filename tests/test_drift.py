"""Tests for drift alarms on a forecast stream with an injected shift in bias."""

import numpy as np
import pytest

from panelcast.reports.drift import Cusum
from panelcast.streaming.jobs import stream_drift_alarms
from tests.support import append_input_files, forecast, collect_sorted_rows
from tests.test_streaming import run_with_commit_failure


def make_biased_forecasts(bias, season, weeks):
    """Build three forecasts per week, with errors alternating between ``bias`` and ``bias + 1``."""
    return [
        forecast(None, season, week, 10.0, 10 + bias + week % 2) for week in weeks
    ] * 3


def test_cusum_matches_hand_computed_values():
    steps = list(
        Cusum(allowance=0.5, limit=2, warm_up=3).steps(
            np.array([1, 2, 3, 4, -4, 9, 9.0])
        )
    )
    z_drop = 6.5 / np.std([1, 2, 3, 4], ddof=1)
    assert [step["z"] for step in steps] == pytest.approx([0, 0, 0, 2, -z_drop, 0, 0])
    assert [step["sum_up"] for step in steps] == [0, 0, 0, 1.5, 0, 0, 0]
    assert [step["sum_down"] for step in steps] == pytest.approx(
        [0, 0, 0, 0, z_drop - 0.5, 0, 0]
    )
    assert [step["alarm"] for step in steps] == [None] * 4 + ["down", None, None]
    assert not any(step["z"] for step in Cusum().steps(np.array([0.1] * 9 + [50])))


def test_alarm_fires_once_across_restart_and_late_data_can_retract_it(
    spark, tmp_path, monkeypatch
):
    def run_and_collect_alarms():
        chart_df = stream_drift_alarms(spark, str(tmp_path / "data"), tmp_path)
        return collect_sorted_rows(
            chart_df.filter("alarm IS NOT NULL"), "season", "week", "n", "alarm"
        )

    append_input_files(
        tmp_path / "data", past_forecasts=make_biased_forecasts(0, 2022, range(1, 19))
    )
    assert run_and_collect_alarms() == []
    append_input_files(
        tmp_path / "data", past_forecasts=make_biased_forecasts(5, 2023, range(1, 4))
    )
    run_with_commit_failure(
        monkeypatch, run_and_collect_alarms, "chart", committed=True
    )
    append_input_files(
        tmp_path / "data", past_forecasts=make_biased_forecasts(5, 2023, range(4, 15))
    )
    assert run_and_collect_alarms() == [(2023, 1, 3, "up")]

    late_outliers = [
        forecast(None, 2022, week, 0.0, error)
        for week, error in [(1, 400.0), (2, -400.0)]
    ]
    append_input_files(tmp_path / "data", past_forecasts=late_outliers)
    assert run_and_collect_alarms() == []


def test_watermark_bounds_state_and_drops_late_rows(spark, tmp_path):
    for weeks in (range(1, 11), [7, 8]):
        data_dir = append_input_files(
            tmp_path / "data", past_forecasts=make_biased_forecasts(0, 2023, weeks)
        )
        chart_df = stream_drift_alarms(spark, data_dir, tmp_path, max_weeks_late=2)
    assert collect_sorted_rows(chart_df, "week", "n") == [
        (week, 6 if week == 8 else 3) for week in range(1, 11)
    ]
    state_df = spark.read.format("statestore").load(
        f"{tmp_path}/streams/drift_alarms/checkpoint"
    )
    assert collect_sorted_rows(state_df, "key.week") == [(8,), (9,), (10,)]
