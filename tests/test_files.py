"""Tests for CSV and JSON exchange files. All edge-case and malformed inputs are synthetic."""

import itertools
import json

import numpy as np
import pytest

from panelcast.plans import exports, reporting
from panelcast.sources.csv_files import read_csv, write_csv
from panelcast.sources.scratch import create_local_table
from panelcast.sources.tables import write_table
from tests.support import make_past_run, collect_sorted_rows, write_inputs


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    chars = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "a", "😀", "\0", "﻿", " "]
    texts = [
        "".join(t) for size in (1, 2, 3) for t in itertools.product(chars, repeat=size)
    ]
    texts += ["first", "null", "NaN", "x" * 200_000]
    columns = {"first": "string", "last": "string"}
    df = create_local_table(
        spark, [*zip(texts, texts), ("", None)], "first string, last string"
    )

    write_csv(df.limit(5), str(tmp_path))
    write_csv(df, str(tmp_path))

    expected = [(None, None), *sorted(zip(texts, texts))]
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), columns)) == expected


def test_csv_round_trip_preserves_double_precision(spark, tmp_path):
    numbers = (
        np.random.default_rng(5)
        .integers(1 << 64, size=5000, dtype=np.uint64)
        .view(float)
    )
    numbers = sorted(zip(numbers[np.isfinite(numbers)]))
    write_csv(create_local_table(spark, numbers, "x double"), str(tmp_path))
    assert (
        collect_sorted_rows(read_csv(spark, str(tmp_path), {"x": "double"})) == numbers
    )


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("name,week,points\nA,1,2.5\n")
    df = read_csv(spark, str(tmp_path / "plain.csv"))
    assert df.dtypes == [("name", "string"), ("week", "int"), ("points", "double")]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("types", [None, {"week": "int", "predicted": "double"}])
def test_read_csv_preserves_schema_and_converts_nan_to_null(
    spark, tmp_path, ending, types
):
    lines = ["name,week,predicted", '"A, B",1,2.5', '"two\nlines",2,NaN', "C,3,", ""]
    (tmp_path / "plain.csv").write_bytes(ending.join(lines).encode())
    df = read_csv(spark, str(tmp_path / "plain.csv"), types)
    assert df.dtypes == [("name", "string"), ("week", "int"), ("predicted", "double")]
    assert collect_sorted_rows(df) == [
        ("A, B", 1, 2.5),
        ("C", 3, None),
        ("two\nlines", 2, None),
    ]


def test_read_csv_returns_none_for_incomplete_write(spark, tmp_path):
    output_dir = str(tmp_path / "out.csv")
    with pytest.raises(Exception, match="stopped"):
        write_csv(
            spark.range(3).selectExpr("int(raise_error('stopped ' || id)) AS id"),
            output_dir,
        )
    assert read_csv(spark, output_dir) is None
    for directory in (tmp_path / "out.csv" / "edition-1", tmp_path / "out.csv"):
        directory.mkdir(parents=True, exist_ok=True)
        (directory / "part-0.csv").write_text("id\n1\n")
        assert read_csv(spark, output_dir, {"id": "int"}) is None


def test_malformed_json_produces_no_metric_rows(spark, tmp_path):
    valid = '{"QB": {"KNN": {"mae": 1}}}'
    malformed = [
        None,
        "",
        "null",
        "7",
        valid[:-1],
        valid + "x",
        valid + valid,
        f"[{valid}]",
    ]
    malformed += [valid.replace('"', "'"), valid.replace("1", "1,")]
    malformed += [
        valid.replace("1", x)
        for x in ('"1"', '"NaN"', "NaN", "true", "[1]", "{}", "01")
    ]
    malformed += [
        valid[:-1] + f', "RB": {x}}}' for x in ("null", "3", "[]", '{"KNN": 3}')
    ]
    runs = [
        make_past_run(run_id, text)
        for run_id, text in enumerate([f" \n{valid}\t", *malformed])
    ]
    data_dir = write_inputs(tmp_path, past_runs=runs)

    assert collect_sorted_rows(
        reporting.metrics_table(spark, data_dir), "run_id", "mae"
    ) == [(0, 1)]
    assert reporting.mae_summary(spark, data_dir).count() == 4 * len(runs)


def test_duplicate_json_keys_use_last_value(spark, tmp_path):
    metrics = """{"QB": {"Ridge": {"mae": 9}}, "RB": {"KNN": {"mae": 9}, "KNN": {}},
                  "Q\\u0042": {"KNN": {"r2": 9},
                               "KNN": {"mae": 9, "mae": 2e0, "rmse": 9, "rmse": null}}}"""
    importances = '{"QB": {"z": 9, "gone": 9, "a": 1, "z": 1, "gone": null}}'
    data_dir = write_inputs(
        tmp_path, past_runs=[make_past_run(1, metrics, importances)]
    )

    metrics_df = reporting.metrics_table(spark, data_dir)
    assert collect_sorted_rows(metrics_df) == [
        (1, "QB", "KNN", 2, None, None, None, None, None)
    ]
    top_features_df = reporting.top_features(spark, data_dir)
    assert collect_sorted_rows(
        top_features_df, "feature_rank", "feature", "share_pct"
    ) == [(1, "z", 50), (2, "a", 50)]


def test_metrics_export_writes_one_document_per_season_with_all_positions(
    spark, tmp_path
):
    def make_forecast(season):
        return {
            "season": season,
            "position": "RB",
            "model": "Néw one",
            "actual": 1,
            "predicted": 3,
        }

    for seasons in [(2021, 2022), (2022, 2023)]:
        data_dir = write_inputs(
            tmp_path / str(seasons[0]), past_forecasts=map(make_forecast, seasons)
        )
        exports.metrics_json_export(spark, data_dir, tmp_path)

    output_files = sorted(tmp_path.glob("exports/metrics/edition-2/*/part-*"))
    assert [path.parent.name for path in output_files] == ["season=2022", "season=2023"]
    metrics = {"Néw one": {"mae": 2, "rmse": 2, "relative_mae": 0}}
    assert json.loads(output_files[0].read_text()) == {
        "QB": {},
        "RB": metrics,
        "WR": {},
        "TE": {},
    }


def test_mean_importances_are_exported_in_descending_order(spark, tmp_path):
    importances = [
        '{"QB": {"a": 0.25, "b": 0.75}, "K": {"a": 1}}',
        '{"QB": {"a": 0.5, "c": 0.5}}',
        "{",
    ]
    runs = [
        make_past_run(run_id, None, text) for run_id, text in enumerate(importances)
    ]
    data_dir = write_inputs(tmp_path / "data", past_runs=runs)

    result_df = exports.importances_json_export(spark, data_dir, tmp_path)

    expected = [("b", 0.75), ("c", 0.5), ("a", 0.375)]
    ranked = collect_sorted_rows(result_df, "importance_rank", "feature", "importance")
    assert [row[1:] for row in ranked] == expected
    (output_file,) = tmp_path.glob("exports/importances/edition-1/season=2023/part-*")
    assert list(json.loads(output_file.read_text())["QB"].items()) == expected
