"""Tests for versioned, compressed CSV output. The edge-case and malformed inputs are synthetic."""

import csv
import gzip
import itertools

import numpy as np
import pytest

from panelcast.plans.exports import features_csv_export
from panelcast.sources import csv_files
from panelcast.sources.csv_files import read_csv, write_csv
from panelcast.sources.schemas import FEATURE_TABLE, WEEKLY_STATS
from panelcast.sources.scratch import create_local_table
from tests.support import assert_same_rows, run_sql_definition, collect_sorted_rows


def read_gzip_csv(path):
    with gzip.open(path, "rt", newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_feature_export_is_compressed_and_read_in_place(spark, league, tmp_path):
    result_df = features_csv_export(spark, league, tmp_path)
    parts = sorted(tmp_path.glob("features.csv/edition-1/part-*.csv.gz"))
    assert parts and sorted(result_df.inputFiles()) == [part.as_uri() for part in parts]
    assert all(
        set(read_gzip_csv(part)[0]) == {*FEATURE_TABLE, *WEEKLY_STATS} for part in parts
    )
    assert_same_rows(result_df, run_sql_definition(league, "features_csv_export"))


def test_arbitrary_strings_round_trip_with_per_file_row_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "COMPRESSED_FILE_ROWS", 5000)
    chars = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "a", "😀", "\0", "﻿", " "]
    texts = [
        "".join(t)
        for size in range(1, 5)
        for t in itertools.product(chars, repeat=size)
    ]
    texts += ["first", "null", "NaN", "x" * 200_000]
    df = create_local_table(
        spark, [*zip(texts, texts), ("", None)], "first string, last string"
    )

    write_csv(df.limit(5), str(tmp_path), compressed=True)
    write_csv(df, str(tmp_path), compressed=True)

    result_df = read_csv(spark, str(tmp_path), {})
    assert len(result_df.inputFiles()) > len(texts) // 5000
    assert collect_sorted_rows(result_df) == [(None, None), *sorted(zip(texts, texts))]


@pytest.mark.parametrize("types", [None, {"x": "double"}])
def test_doubles_round_trip_without_precision_loss(spark, tmp_path, types):
    numbers = (
        np.random.default_rng(5)
        .integers(1 << 64, size=5000, dtype=np.uint64)
        .view(float)
    )
    numbers = sorted(zip(numbers[np.isfinite(numbers)]))
    write_csv(
        create_local_table(spark, numbers, "x double"), str(tmp_path), compressed=True
    )
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), types)) == numbers


@pytest.mark.parametrize("text", [b"a,b\n3\n", b"a,b\n3,4,5\n", b"b,a\n3,4\n"])
def test_file_with_mismatched_schema_fails_read(spark, tmp_path, text):
    write_csv(
        create_local_table(spark, [(1, 2)], "a int, b int"),
        str(tmp_path),
        compressed=True,
    )
    (tmp_path / "edition-1" / "misfit.csv.gz").write_bytes(gzip.compress(text))
    with pytest.raises(Exception, match="misfit.csv.gz"):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "int"}).select("a").collect()
