"""A caller's own regressors go through the same folds, metrics and files as the built-in ones."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector

from panelcast import cli
from panelcast.football import MODELS
from panelcast.models import experiment
from panelcast.plans.training import full_run, train_estimators
from panelcast.sources.scratch import create_local_table
from tests import brute_force
from tests.support import run_sql_definition, make_stat_line, write_inputs

FOLD_COLUMNS = ["position", "model", "fold", "n_train", "n_scored", "mae", "rmse", "r2"]


def rule(prediction):
    """A regressor that learns nothing."""
    statement = f"SELECT *, {prediction} FROM __THIS__"
    return Pipeline(stages=[SQLTransformer(statement=statement)])


def rules_of_thumb():
    return {"Last Game": rule("rolling_avg_pts_1 AS prediction")}


def make_vector_df(spark, matrix, labels):
    rows = create_local_table(
        spark, zip(matrix.tolist(), labels), "features array<double>, label double"
    )
    return rows.withColumn("features", array_to_vector(rows.features)).coalesce(1)


def compute_reference_fold_metrics(features, name, model):
    rows = [
        {"position": position, "model": name, "fold": fold}
        | {"n_train": len(train), "n_scored": len(test)}
        | brute_force.compute_error_metrics(model, train, test)
        for position, history, holdout in brute_force.iter_holdout_splits(features)
        for fold, (train, test) in enumerate(
            [*brute_force.split_time_series_folds(history), (history, holdout)]
        )
    ]
    return pd.DataFrame(rows)[FOLD_COLUMNS].astype({"fold": "int32"})


@pytest.fixture(scope="module")
def features(league):
    return run_sql_definition(league, "engineer_features").to_pandas()


@pytest.fixture(scope="module")
def passers(league_features):
    return experiment.plan_holdout(league_features.where("position = 'QB'"))


def test_the_command_line_finds_estimators_by_name_and_needs_no_workspace(
    spark, league, tmp_path
):
    options = ["--data-dir", league, "--output", f"{tmp_path}/folds"]
    cli.main(
        ["train_estimators", *options, "--estimators", f"{__name__}:rules_of_thumb"]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/folds").where("model = 'Last Game'").count()
        == 18
    )


def test_a_full_run_reports_a_fifth_model_beside_the_four(spark, tmp_path):
    weeks = [(season, week) for season in (2023, 2024) for week in range(1, 13)]
    lines = [
        make_stat_line(f"P{n}", season, week, float(n))
        for n in range(10)
        for season, week in weeks
    ]
    data_dir = write_inputs(tmp_path, weekly_stats=lines)
    grid = full_run(spark, data_dir, estimators=rules_of_thumb()).collect()
    assert [row.model for row in grid] == [*MODELS, "Last Game"] and grid[-1].qb == 0
