"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from contextlib import contextmanager

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.words import WORD_PATTERN
from panelcast.sources.scratch import create_local_table
from tests.support import assert_same_rows

# Null, empty, blank and short texts, and Unicode whitespace that is not a word delimiter.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    " a\xa0b\u2003c\x1cd ",
    "😀 é\x00 ß",
    "123",
]

# Names that operators use for their output or internal columns.
CONFLICTING_COLUMNS = "_found _key _spans _doc _block _offset _sketches key tag id doc size kept a.b `".split()


def words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of the texts with IDs 0, 1, ..., in shuffled order."""
    return make_docs_df(spark, enumerate(texts))


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    rows = list(rows)
    random.Random(0).shuffle(rows)
    return create_local_table(spark, rows, "doc_id long, text string")


def add_conflicting_columns(rows: DataFrame, *extra_cols: str) -> DataFrame:
    return rows.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, *extra_cols]}
    )


def assert_conflicting_columns_preserved(
    rows: Sequence, *overwritten_cols: str
) -> None:
    assert rows
    for row in rows:
        assert len(row) == len(row.asDict())
        assert [name for name in CONFLICTING_COLUMNS if row[name] != "mine"] == list(
            overwritten_cols
        )


def collect_by_id(rows: DataFrame, name: str = "doc_id") -> dict:
    collected = rows.collect()
    rows_by_id = {row[name]: row for row in collected}
    assert len(rows_by_id) == len(collected)
    return rows_by_id


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    connection = duckdb.connect()
    for name in ("documents", "pages", "conversations"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(
        result_df.select(*result_df.columns[: expected.num_columns]), expected
    )


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(rows: DataFrame) -> str:
    """Assert that the executed plan contains no Python UDFs, and return the plan."""
    plan = get_executed_plan(rows)
    assert not re.search("Python|Pandas|Arrow", plan)
    return plan


@contextmanager
def small_batches(spark: SparkSession, rows: int = 7):
    """Temporarily reduce the Arrow batch size so that groups span batch boundaries."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, rows)
    try:
        yield
    finally:
        spark.conf.unset(config_key)
