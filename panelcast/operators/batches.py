"""Arrow batch utilities for Spark tasks: grouping, row iteration and matrix conversion."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 5 * 1024 * 1024


def set_default_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already sets a limit.

    Batches of large rows reach Spark's default of 64 MB. The JVM and Python each hold several
    copies of a batch, and an idle Python worker retains that memory between tasks.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix; null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column with one fixed-size list per row."""
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])


def split_by(batch: pa.RecordBatch | pa.Table, keys: Sequence[str]) -> Iterator[tuple]:
    """Group by ``keys`` and yield each key tuple with its rows, preserving row order."""
    indexed = pa.table(batch.select(keys)).append_column(
        "_row", [np.arange(batch.num_rows)]
    )
    groups = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
    group_keys = zip(*(groups[key].to_pylist() for key in keys))
    for group_key, row_indices in zip(group_keys, groups["_row_list"]):
        yield group_key, batch.take(row_indices.values)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches to at least ``min_rows`` rows; the last may be smaller."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= min_rows:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def iter_large_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Like :func:`iter_rows`, but copy one row at a time to limit memory use for large rows."""
    return iter_rows(batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def make_single_row_batch(schema: pa.Schema, **values) -> pa.RecordBatch:
    """Create a single-row batch, with nulls in unspecified columns."""
    return pa.RecordBatch.from_pylist([values], schema)
