"""Tests for reading large CSV files in splits. The edge-case and malformed records are synthetic."""

import csv
import gzip
import io
import random
from datetime import date

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.functions import csv_text
from panelcast.plans.features import injury_join
from panelcast.sources.csv_files import read_csv, write_csv
from panelcast.sources.csv_records import ends_inside_quotes, read_records
from panelcast.sources.feeds import read_input
from panelcast.sources.tables import read_table
from tests.support import assert_same_rows, run_sql_definition, collect_sorted_rows

SPLIT_BYTES = 4096


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a session whose input splits are a few kilobytes and span several Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    session.conf.set("spark.sql.files.maxPartitionNum", 6)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    return session


def write_text_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def parse_reference_records(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


@given(st.lists(st.tuples(st.booleans(), st.booleans()), min_size=1), st.booleans())
def test_vectorized_quote_state_matches_sequential_scan(transitions, in_quotes):
    actual = ends_inside_quotes(*np.array(transitions).T, in_quotes)
    assert actual.tolist() == [
        in_quotes := transition[in_quotes] for transition in transitions
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multi_split_read_matches_csv_module(splitting, tmp_path, ending):
    rng, buffer = random.Random(1), io.StringIO()
    tokens = ['"', ",", "\n", "\r\n", "\n\n", " ", "é😀", "word", "7,8\n"]
    rows = [
        [row_id, *("".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in "ab")]
        for row_id in range(900)
    ]
    # This multiline field spans entire splits, and its lines look like valid records.
    rows[400][1] = "1,a,b\n" * 2500
    csv.writer(buffer, lineterminator=ending).writerows(
        [["n", "two\nlines", "b"], *rows]
    )
    path = write_text_file(tmp_path / "large.csv", buffer.getvalue())

    df = read_csv(splitting, path, {})

    assert (
        splitting.read.text(path).select(F.spark_partition_id()).distinct().count() > 3
    )
    header, *records = parse_reference_records(buffer.getvalue())
    assert df.columns == header and collect_sorted_rows(df) == sorted(
        map(tuple, records)
    )


def test_unescaped_quote_handling_matches_csv_module(splitting, tmp_path):
    rng = random.Random(2)
    tokens = ['"', '"', ",", "\n", "\r\n", "a", "b "]
    texts = {
        f"{n}.csv": "".join(rng.choices(tokens, k=9000)) + 'x"\n' for n in range(4)
    }
    for name, text in texts.items():
        write_text_file(tmp_path / name, text)

    records_df = read_records(splitting, str(tmp_path)).rows

    result_df = records_df.select(
        F.substring_index("path", "/", -1), "record_no", csv_text.fields(F.col("text"))
    )
    expected = [
        (n, *record)
        for n, text in texts.items()
        for record in enumerate(parse_reference_records(text))
    ]
    assert collect_sorted_rows(result_df) == expected


def test_read_records_handles_file_boundaries_and_unterminated_quote(spark, tmp_path):
    file_contents = ["﻿a\r\n\r\nb\r\n", "\n\na\nb\r", "\r\n\n", 'a\n"b\n' + "c\n" * 100]
    for index, content in enumerate(file_contents):
        write_text_file(tmp_path / f"{index}.csv", content)
    (tmp_path / "4.csv.gz").write_bytes(gzip.compress(b'"a\nb"\r\n'))

    records = read_records(spark, str(tmp_path), max_record_bytes=100)

    assert records.paths.count() == 5
    result_df = records.rows.withColumn(
        "path", F.expr("int(left(substring_index(path, '/', -1), 1))")
    )
    assert collect_sorted_rows(result_df) == [
        *[(0, 0, "a"), (0, 1, "b")],
        *[(1, 0, "a"), (1, 1, "b\r")],
        *[(3, 0, "a"), (3, 1, None)],
        (4, 0, '"a\nb"'),
    ]


def test_unions_files_by_column_name_and_infers_schema_from_all_rows(
    splitting, tmp_path
):
    write_text_file(
        tmp_path / "a.csv", "n,big,late,day,none\n" + "1,2,3,2024-09-08,NA\n" * 999
    )
    write_text_file(
        tmp_path / "b.csv",
        "late,big,N,flag,at\n.5,3000000000,NA,True,2024-09-08 13:00:00\n",
    )
    write_text_file(tmp_path / "_SUCCESS", "")

    df = read_csv(splitting, str(tmp_path))

    assert dict(df.dtypes) == {
        "n": "int",
        "big": "bigint",
        "late": "double",
        "day": "date",
        "none": "double",
        "N_": "double",
        "flag": "boolean",
        "at": "timestamp",
    }
    assert collect_sorted_rows(
        df.groupBy("n", "big", "late", "day", "flag").count()
    ) == [
        (None, 3_000_000_000, 0.5, None, True, 1),
        (1, 2, 3.0, date(2024, 9, 8), None, 999),
    ]


def test_malformed_record_error_includes_record_number_and_path(spark, tmp_path):
    df = read_csv(spark, write_text_file(tmp_path / "bad.csv", "a,b\n1,2\n3\n"), {})
    with pytest.raises(Exception, match="Record 2 of .*bad.csv"):
        df.collect()


def test_jobs_accept_csv_feeds(spark, league, tmp_path):
    for name in ("weekly_stats", "injuries"):
        write_csv(read_input(spark, league, name), f"{tmp_path}/{name}.csv")
    assert_same_rows(
        injury_join(spark, str(tmp_path)), run_sql_definition(league, "injury_join")
    )
