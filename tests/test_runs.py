"""End-to-end tests from input feeds through result files to dashboard tables."""

import json
import shutil

import pytest

from panelcast import cli
from panelcast.football import MODELS, POSITION_FEATURES
from panelcast.plans import reporting, training
from panelcast.sources.feeds import NoWeeklyDataError
from panelcast.sources.schemas import WEEKLY_STATS
from panelcast.sources.tables import read_table
from tests import brute_force
from tests.support import run_sql_definition, get_file_mtimes, collect_sorted_rows


def document(workspace, name):
    (path,) = max(workspace.glob(f"results/{name}.json/edition-?")).glob("part-*")
    return json.loads(path.read_text())


@pytest.fixture(scope="module")
def finished(spark, league, tmp_path_factory):
    """Run the full pipeline and return its workspace and result rows."""
    workspace = tmp_path_factory.mktemp("run")
    return workspace, training.full_run(spark, league, workspace).collect()


def test_metrics_match_brute_force_reference(league, finished):
    metrics = document(finished[0], "metrics")
    features = run_sql_definition(league, "engineer_features").to_pandas()
    for position, train, test in brute_force.iter_holdout_splits(features):
        assert tuple(metrics[position]) == MODELS
        for name, model in [("Ridge", brute_force.ridge), ("KNN", brute_force.knn)]:
            expected = dict(brute_force.fold_errors(model, train).iloc[0])
            expected |= brute_force.compute_error_metrics(model, train, test)
            assert metrics[position][name] == pytest.approx(expected, abs=5.1e-5)
    assert metrics["TE"] == {}


def test_importances_are_written_in_descending_order(finished):
    importances = document(finished[0], "feature_importance")
    assert importances.pop("TE") == {}
    for position, weights in importances.items():
        assert set(weights) == set(POSITION_FEATURES[position])
        assert list(weights.values()) == sorted(weights.values(), reverse=True)
        assert sum(weights.values()) == pytest.approx(1)


def test_cli_skip_if_done_reuses_completed_run(spark, finished, tmp_path):
    workspace, expected_rows = finished
    mtimes_before = get_file_mtimes(workspace)
    output_dir = str(tmp_path / "grid")
    options = [
        "--data-dir",
        "/no/such/folder",
        "--workspace",
        str(workspace),
        "--output",
        output_dir,
    ]
    cli.main(["full_run", *options, "--skip-if-done"])
    assert (
        spark.read.parquet(output_dir).orderBy("model_order").collect() == expected_rows
    )
    assert get_file_mtimes(workspace) == mtimes_before


def get_dashboard_cells(spark, workspace):
    rows = reporting.run_dashboard(spark, "/no/such/folder", workspace).collect()
    cells = {
        (row.selection, row.report, row.row_key, row.column_name): row[-2:]
        for row in rows
    }
    assert len(cells) == len(rows)
    return cells


def test_missing_result_files_produce_empty_reports(spark, finished, tmp_path):
    with pytest.raises(FileNotFoundError):
        reporting.dashboard_selection(spark, tmp_path, "passers")
    shutil.copytree(
        finished[0] / "results/metrics.json", tmp_path / "results/metrics.json"
    )
    manifest = reporting.dashboard_selection(
        spark, tmp_path, "passers", ["QB"], ["KNN", "Ridge"]
    )
    assert manifest.count() == 19
    assert collect_sorted_rows(manifest.where("n_rows > 0"), "report", "n_rows") == [
        ("best_model", 4),
        ("cv_vs_holdout", 2),
        ("dataset_overview", 1),
        ("metrics_table", 2),
        ("model_leaderboard", 2),
    ]


def test_interrupted_rerun_is_not_skipped(spark, finished, tmp_path, monkeypatch):
    def raise_interrupted(*args):
        raise InterruptedError("stopped by the test")

    workspace = shutil.copytree(finished[0], tmp_path / "again")
    monkeypatch.setattr(training.evaluation, "compare_models", raise_interrupted)
    for skip_if_done in (False, True):
        with pytest.raises(InterruptedError):
            training.full_run(
                spark, "/no/such/folder", workspace, skip_if_done=skip_if_done
            )


def test_training_on_stored_features_matches_full_run(spark, finished, tmp_path):
    shutil.copytree(finished[0] / "features.csv", tmp_path / "features.csv")
    training.train_on_stored_features(spark, tmp_path)
    for name in ("metrics", "feature_importance"):
        assert document(tmp_path, name) == document(finished[0], name)


def test_full_run_fails_without_weekly_data(spark, no_rows):
    with pytest.raises(NoWeeklyDataError):
        training.full_run(spark, no_rows)
