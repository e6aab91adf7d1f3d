"""Single-pass means, ranges and covariances of vectors per group.

Each task pre-aggregates its rows to one small summary per group, and only the summaries are
shuffled. They hold centered sums, merged with the formula of Chan, Golub and LeVeque (1983), which
is numerically stable when the mean is large relative to the spread.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from panelcast.operators.batches import split_by, to_matrix

# A group's partial summaries are merged in up to this many buckets before the final one-task merge.
MERGE_BUCKETS = 512

_VECTOR_FIELDS = ("mean", "low", "high", "scatter")


@dataclass(frozen=True)
class Moments:
    """Summary of ``n`` vectors; ``scatter`` is their covariance matrix times ``n``."""

    n: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        low, high = matrix.min(axis=0), matrix.max(axis=0)
        # Use a constant column's exact value as its mean, so that its scatter is exactly 0.
        mean = np.where(low == high, low, matrix.mean(axis=0))
        centered = matrix - mean
        return cls(len(matrix), mean, low, high, centered.T @ centered)

    @classmethod
    def from_row(cls, row) -> Moments:
        mean, low, high, scatter = (
            np.array(row[name], dtype=float) for name in _VECTOR_FIELDS
        )
        return cls(row["n"], mean, low, high, scatter.reshape(len(mean), len(mean)))

    def to_row(self) -> dict:
        return {"n": self.n} | {
            name: getattr(self, name).ravel() for name in _VECTOR_FIELDS
        }

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        delta = other.mean - self.mean
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n),
        )


def vector_moments(df: DataFrame, keys: Sequence[str], vector_col: str) -> DataFrame:
    """Return one row per key with the fields of :class:`Moments`.

    ``scatter`` is flattened in row-major order. All vectors of a key must have the same length.
    An element that is null in any of them gets NaN statistics.
    """
    keys = list(keys)
    schema = StructType(
        [StructField(key, df.schema[key].dataType) for key in keys]
        + [StructField("n", LongType())]
        + [StructField(name, ArrayType(DoubleType())) for name in _VECTOR_FIELDS]
    )
    arrow_schema = to_arrow_schema(schema)

    def reduce_by_key(
        partials: Iterable[tuple[tuple, Moments]],
    ) -> Iterator[pa.RecordBatch]:
        merged: dict[tuple, Moments] = {}
        for key, moments in partials:
            merged[key] = merged[key] + moments if key in merged else moments
        summaries = [
            dict(zip(keys, key)) | total.to_row() for key, total in merged.items()
        ]
        yield pa.RecordBatch.from_pylist(summaries, arrow_schema)

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return reduce_by_key(
            (key, Moments.of(to_matrix(group[vector_col])))
            for batch in batches
            for key, group in split_by(batch, keys)
        )

    def merge_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce_by_key(
            (tuple(row[key] for key in keys), Moments.from_row(row))
            for batch in batches
            for row in batch.to_pylist()
        )

    partial_df = df.select(*keys, vector_col).mapInArrow(summarize_partition, schema)
    bucketed_df = partial_df.withColumn("lane", F.spark_partition_id() % MERGE_BUCKETS)
    bucket_moments_df = bucketed_df.repartition(*keys, "lane").mapInArrow(
        merge_summaries, schema
    )
    return bucket_moments_df.repartition(*keys).mapInArrow(merge_summaries, schema)
