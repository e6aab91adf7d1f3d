"""Tests for tree and forest models: feature importance, cross-validation and holdout accuracy."""

import numpy as np
import pytest

from panelcast.football import POSITION_FEATURES, TARGET
from panelcast.models import experiment
from panelcast.plans import training


def rmse(forecasts):
    return forecasts.selectExpr("sqrt(avg(pow(predicted - actual, 2)))").first()[0]


@pytest.fixture(scope="module")
def holdout(medium_features):
    return experiment.plan_holdout(medium_features)


def test_top_feature_correlates_with_target(spark, medium_data, medium_features):
    importances = training.forest_importance(spark, medium_data).toPandas()
    history = medium_features.where("season < 2024").toPandas()
    for position, rows in history.groupby("position"):
        ranked = importances[importances.position == position].sort_values(
            "importance_rank"
        )
        abs_corr = rows[list(POSITION_FEATURES[position])].corrwith(rows[TARGET]).abs()
        assert abs_corr[ranked.feature.iloc[0]] >= 0.7 * abs_corr.max()
        assert (
            ranked.importance.is_monotonic_decreasing and ranked.importance.min() >= 0
        )
        assert ranked.importance.sum() == pytest.approx(1)


def test_tree_model_cv_and_holdout_mae_are_close_to_ridge(spark, medium_data):
    metrics = training.train_all_models(spark, medium_data).toPandas()
    errors = metrics.set_index(["model", "position"])[["mae", "cv_mae_mean"]]
    assert len(errors) == 16
    assert (errors.loc["Decision Tree"] <= 1.2 * errors.loc["Ridge"]).all(axis=None)
    assert (errors.loc["Random Forest"] <= 1.1 * errors.loc["Ridge"]).all(axis=None)
