"""Check permutation tests and concordant pair counts against brute-force references."""

from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.operators.concordance import (
    count_weighted_inversions,
    count_concordant_pairs,
)
from panelcast.operators.permutation import sign_flip_test
from panelcast.plans import assessment
from panelcast.sources.scratch import create_local_table
from tests.support import (
    run_sql_definition,
    forecast,
    collect_sorted_rows,
    write_inputs,
)

UNIT_SCHEMA = "key int, unit int, difference double, slack double"


def exact_p(differences):
    """Compute the exact two-sided sign-flip p-value for integer differences by convolution."""
    max_total = np.abs(differences).sum()
    pmf = np.eye(1, 2 * max_total + 1, max_total)[0]
    for difference in differences:
        pmf = (np.roll(pmf, difference) + np.roll(pmf, -difference)) / 2
    return pmf[
        np.abs(np.arange(-max_total, max_total + 1)) >= abs(differences.sum())
    ].sum()


def compute_reference_comparisons(forecasts):
    errors = forecasts.dropna(subset="player_id").eval(
        "error = abs(predicted - actual)"
    )
    for (season, position), group in errors.groupby(["season", "position"]):
        game_errors = group.pivot_table("error", ["player_id", "week"], "model")
        for a, b in combinations(sorted(game_errors), 2):
            if len(paired := game_errors[[a, b]].dropna()):
                diffs = (paired[a] - paired[b]).groupby(
                    "player_id"
                ).sum().to_numpy() / len(paired)
                null_stats = np.abs(
                    np.array(list(product([1, -1], repeat=len(diffs)))) @ diffs
                )
                metrics = *paired.mean(), np.mean(null_stats >= null_stats[0] - 1e-9)
                yield (season, position, a, b, len(paired), len(diffs)), metrics


def test_model_significance_matches_exhaustive_permutation_test(spark, league):
    expected = dict(
        compute_reference_comparisons(
            run_sql_definition(league, "scored_forecasts").to_pandas()
        )
    )
    actual = {
        row[:6]: row[6:]
        for row in assessment.model_significance(spark, league).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (mae_a, mae_b, p_value) in expected.items():
        assert actual[key][:2] == pytest.approx((mae_a, mae_b))
        assert actual[key][2] == pytest.approx(
            p_value, abs=0 if key[5] <= 14 else 0.015
        )


def test_monte_carlo_p_values_approximate_exact_values_regardless_of_row_order(spark):
    rng = np.random.default_rng(5)
    groups = [rng.integers(-20, 21 + shift, size=300) for shift in (0, 2, 3, 4, 20)]
    rows = [
        (key, *unit, 0.0)
        for key, diffs in enumerate(groups)
        for unit in enumerate(diffs * 1.0)
    ]

    actual, actual_reversed = (
        collect_sorted_rows(
            sign_flip_test(
                create_local_table(spark, input_rows, UNIT_SCHEMA),
                ["key"],
                lane_units=70,
            )
        )
        for input_rows in (rows, rows[::-1])
    )

    assert actual == actual_reversed
    for (_, p_value), exact in zip(actual, map(exact_p, groups), strict=True):
        assert (
            0
            < p_value
            == pytest.approx(exact, abs=0.03 * np.sqrt(exact * (1 - exact)) + 2e-4)
        )


def test_model_is_marked_beaten_only_if_significantly_worse_than_leader(
    spark, tmp_path
):
    errors_by_model = {
        "Best": [1] * 10,
        "Close": [0, 2.5] * 5,
        "Poor": [3] * 10,
        "Twin": [1] * 10,
    }
    rows = [
        forecast(f"P{player}", 2023, 1, 0.0, error, model=model)
        for model, errors in errors_by_model.items()
        for player, error in enumerate(errors)
    ]
    rows.append(forecast("other", 2023, 1, 0.0, 9.0, model="Unmet"))

    result_df = assessment.model_contenders(
        spark, write_inputs(tmp_path, past_forecasts=rows)
    )

    assert collect_sorted_rows(
        result_df, "model", "leader", "gap", "p_adjusted", "beaten"
    ) == [
        ("Best", "Best", None, None, False),
        ("Close", "Best", 0.25, 1, False),
        ("Poor", "Best", 2, 3 * 2 / 1024, True),
        ("Twin", "Best", 0, 1, False),
        ("Unmet", "Best", None, None, False),
    ]


def test_model_contenders_is_empty_without_forecasts(spark, no_rows):
    assert assessment.model_contenders(spark, no_rows).collect() == []


@given(st.lists(st.tuples(*[st.integers(0, 12)] * 3), min_size=1))
def test_weighted_inversions_match_brute_force(points):
    pairs = combinations(points, 2)
    expected = sum(a[2] * b[2] for a, b in pairs if (a[0] - b[0]) * (a[1] - b[1]) < 0)
    assert count_weighted_inversions(*np.array(points).T) == expected


def test_pair_counts_across_many_blocks_match_brute_force(spark):
    rng = np.random.default_rng(6)
    x = np.where(rng.random(1500) < 1 / 3, 0.0, rng.normal(size=1500).round(1))
    y = (x + rng.normal(size=1500)).round(1)
    rows = [*zip([1] * 1500, x, y), (2, 0.0, 1.0), (2, -0.0, 2.0)]
    df = create_local_table(spark, rows, "key int, x double, y double")

    result_df = count_concordant_pairs(df, ["key"], "x", "y", block_points=1)

    pair_signs = np.sign(np.subtract.outer(y, y))[np.greater.outer(x, x)]
    counts = [int((pair_signs == sign).sum()) for sign in (1, 0, -1)]
    assert collect_sorted_rows(result_df) == [
        (1, 1500, len(pair_signs), *counts),
        (2, 2, 0, 0, 0, 0),
    ]
