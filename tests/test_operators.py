"""Tests for the generic operators, using NumPy and pandas as references."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from panelcast.operators.effects import fit_opponent_effects
from panelcast.operators.impute import column_medians, fill_nulls
from panelcast.operators.joins import join_dimension
from panelcast.operators.moments import Moments, vector_moments
from panelcast.operators.quantiles import CELL_LIMIT, exact_quantiles
from panelcast.operators.ranking import number_rows
from panelcast.sources import scratch
from panelcast.sources.scratch import create_local_table
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(params=["broadcast", "shuffled"])
def either_size(request, monkeypatch):
    """Run a test once with the defaults and once as if every summary were too large to broadcast."""
    if request.param == "shuffled":
        monkeypatch.setattr(scratch, "PIN_ROWS", 0)


@pytest.mark.parametrize("cell_limit", [CELL_LIMIT, 50])
def test_quantiles_are_exact(spark, either_size, cell_limit):
    rng = np.random.default_rng(0)
    groups = {
        "normal": rng.normal(size=2001),
        "narrow": 1000 + rng.random(2000) * 1e-9,
        "mostly equal": np.append(np.full(1500, 7.3), rng.normal(7.3, 1e-3, 500)),
        "adjacent doubles": np.repeat([1.0, np.nextafter(1.0, 2)], 100),
        "extreme": np.array([-1e308, -1e-300, -0.0, 0.0, 5e-324, 1e308]),
        "single": np.array([4.5]),
    }
    rows = [(key, x) for key, values in groups.items() for x in values]
    df = create_local_table(
        spark, [*rows, ("single", None), ("empty", None)], "key string, x double"
    )
    probabilities = {
        "least": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "p95": 0.95,
        "greatest": 1.0,
    }

    quantiles = exact_quantiles(df, ["key"], "x", probabilities, cell_limit)
    actual = {row.key: row for row in quantiles.collect()}

    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        assert actual[key].n == len(values)
        expected = np.quantile(values, list(probabilities.values()))
        np.testing.assert_allclose(actual[key][2:], expected, rtol=1e-15, atol=1e-320)


def test_medians_interpolate_and_skip_all_null_columns(spark):
    df = create_local_table(
        spark, [(0, None), (1, None), (None, None)], "home int, blank double"
    )
    medians = column_medians(df, ["home", "blank"])
    assert medians == {"home": 0.5}
    assert collect_sorted_rows(fill_nulls(df, medians)) == [
        (0.0, None),
        (0.5, None),
        (1.0, None),
    ]


def test_row_numbers_are_consecutive_when_hot_key_spans_all_partitions(
    spark, either_size
):
    df = spark.range(5000).selectExpr(
        "if(id % 50 = 0, 'rare', 'hot') AS key", "hash(id) AS x"
    )
    numbered_df = number_rows(
        df.repartition(5), ["key"], [F.desc("x")], "place", start=1
    )
    expected = df.toPandas()
    expected["place"] = expected.groupby("key").x.rank(ascending=False).astype(int)
    assert_same_rows(numbered_df, expected)


def test_join_dimension_preserves_rows_with_unmatched_or_null_keys(spark):
    rows = [("a", 1), ("a", 2), (None, 1), ("a", None)]
    facts = create_local_table(spark, rows, "club string, week int")
    games = create_local_table(spark, [("a", 1, 9)], "team string, week int, total int")
    joined_df = join_dimension(facts, games, {"club": "team", "week": "week"})
    assert collect_sorted_rows(joined_df) == [
        (None, 1, None),
        ("a", None, None),
        ("a", 1, 9),
        ("a", 2, None),
    ]


def test_moments_are_numerically_stable_with_large_mean(spark):
    rng = np.random.default_rng(1)
    matrix = np.column_stack(
        [1e9 + rng.normal(size=999), rng.random(999), np.full(999, 0.1)]
    )
    df = create_local_table(
        spark, [("k", row) for row in matrix], "key string, v array<double>"
    )

    (row,) = vector_moments(df.repartition(7), ["key"], "v").collect()

    moments = Moments.from_row(row)
    np.testing.assert_allclose(moments.scatter / 998, np.cov(matrix.T), atol=1e-6)
    assert moments.n == 999
    assert moments.mean[2] == 0.1 and not moments.scatter[2].any()


def test_opponent_effects_match_closed_form_ridge_solution(spark, either_size):
    rng = np.random.default_rng(2)
    matchups = pd.DataFrame(
        {
            "season": np.append(rng.integers(2, size=900), 2),
            "player": rng.integers(25, size=901),
            "opponent": np.where(
                rng.random(901) < 1 / 3, 0, rng.integers(12, size=901)
            ),
        }
    )
    matchups["value"] = matchups.player - matchups.opponent + rng.normal(size=901)

    df = spark.createDataFrame(matchups)
    effects = fit_opponent_effects(df, ["season"], 10.0).toPandas()

    for season, rows in matchups.groupby("season"):
        opponents = pd.get_dummies(rows.opponent, dtype=float)
        design = np.hstack([opponents, pd.get_dummies(rows.player, dtype=float)])
        normal_matrix = design.T @ design + 10 * np.eye(design.shape[1])
        expected = np.linalg.solve(
            normal_matrix, design.T @ (rows.value - rows.value.mean())
        )
        actual = effects[effects.season == season].sort_values("opponent")
        np.testing.assert_allclose(
            actual.effect, expected[: opponents.shape[1]], atol=1e-7
        )
        np.testing.assert_allclose(actual.base, rows.value.mean())
        assert list(actual.n) == list(opponents.sum())
