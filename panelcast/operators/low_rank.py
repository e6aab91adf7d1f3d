"""Imputation of missing vector elements with a low-rank model per group.

After standardization, element ``j`` of row ``i`` is modeled as ``u_i . v_j``. Alternating least
squares (ALS) fits both factors to the observed elements, with a ridge penalty (Zhou et al., 2008).
The matrix is tall, and rows with the same missingness pattern get their ``u`` from the same linear
map. One pass therefore aggregates the rows to second moments per pattern, and ALS iterates on
those, without approximation, until convergence. Row factors are never stored or shuffled, and rows
outside the training data are imputed in the same way.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.batches import split_by, to_matrix
from panelcast.operators.moments import Moments, vector_moments

RANK = 8
PENALTY = 0.2

# ALS stops when an iteration reduces the loss per observed element by less than this.
_CONVERGENCE_TOLERANCE = 1e-12


class LowRankModel(NamedTuple):
    """Each column's scaling, range and row of ``loadings``. NaN marks a column never observed."""

    center: np.ndarray
    scale: np.ndarray
    low: np.ndarray
    high: np.ndarray
    loadings: np.ndarray
    penalty: float

    def completed(self, matrix: np.ndarray) -> np.ndarray:
        """Return the matrix with NaNs imputed, each clipped to its column's training range."""
        standardized = (matrix - self.center) / self.scale
        patterns, pattern_indices = np.unique(
            ~np.isnan(standardized), axis=0, return_inverse=True
        )
        projections = _projection_matrices(self.loadings, patterns, self.penalty)[
            pattern_indices.ravel()
        ]
        factors = np.einsum("rkc,rc->rk", projections, np.nan_to_num(standardized))
        estimates = self.center + self.scale * (factors @ self.loadings.T)
        return np.where(np.isnan(matrix), estimates.clip(self.low, self.high), matrix)


def fit_low_rank(
    df: DataFrame, key: str, vector_col: str, rank: int = RANK, penalty: float = PENALTY
) -> dict[object, LowRankModel]:
    """Fit one model per key from its equal-length vectors, with nulls marking missing values.

    The key should have low cardinality. A task holds one summary per missingness pattern in the
    data, so vectors should be short: length ``d`` allows at most ``2 ** d`` patterns, regardless
    of the row count.
    """
    if rank < 1 or penalty <= 0:
        raise ValueError("rank and penalty must be positive.")
    array_fields = LowRankModel._fields[:-1]

    def fit_group(patterns: pa.Table) -> pa.Table:
        summaries = list(map(Moments.from_row, patterns.sort_by("gaps").to_pylist()))
        model_columns = {
            name: [param.ravel()]
            for name, param in zip(array_fields, fit(summaries, rank, penalty))
        }
        return pa.table({"key": patterns["key"][:1]} | model_columns)

    null_mask_expr = (
        f"array_join(transform({vector_col}, x -> int(x IS NULL)), '') AS gaps"
    )
    vectors_df = df.selectExpr(
        f"{key} AS key", null_mask_expr, f"{vector_col} AS vector"
    )
    schema = vectors_df.select("key").schema.toDDL() + "".join(
        f", {n} array<double>" for n in array_fields
    )
    grouped_moments = vector_moments(vectors_df, ["key", "gaps"], "vector").groupBy(
        "key"
    )
    models = {}
    for group_key, *params in grouped_moments.applyInArrow(fit_group, schema).collect():
        *column_stats, loadings = (np.array(param, float) for param in params)
        models[group_key] = LowRankModel(
            *column_stats, loadings.reshape(len(column_stats[0]), -1), penalty
        )
    return models


def complete(
    df: DataFrame, key: str, vector_col: str, models: Mapping[object, LowRankModel]
) -> DataFrame:
    """Impute the nulls in ``vector_col``. Nulls remain where the key or the column has no model."""

    def impute_batch(keys: pa.Array, vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy(zero_copy_only=False, writable=True)
        offsets = np.append(0, np.cumsum(vectors.value_lengths().to_numpy()))
        batch = pa.record_batch({"key": keys, "vector": vectors, "start": offsets[:-1]})
        for (group_key,), group in split_by(batch, ["key"]):
            if group_key in models:
                matrix = models[group_key].completed(to_matrix(group["vector"]))
                values[
                    group["start"].to_numpy()[:, None] + np.arange(matrix.shape[1])
                ] = matrix
        return pa.ListArray.from_arrays(offsets, pa.array(values, from_pandas=True))

    return df.withColumn(
        vector_col, F.arrow_udf(impute_batch, "array<double>")(key, vector_col)
    )


def fit(summaries: Sequence[Moments], rank: int, penalty: float) -> LowRankModel:
    """Fit a low-rank model from moment summaries, one per missingness pattern."""
    n, mean, low, high, scatter = (
        np.array(stat) for stat in zip(*map(_unpack_moments, summaries))
    )
    observed = ~np.isnan(mean)
    counts = n @ observed
    mean = np.nan_to_num(mean)
    scatter = np.nan_to_num(scatter)
    low = np.fmin.reduce(low)
    high = np.fmax.reduce(high)
    center = np.where(low < high, n @ mean / counts.clip(1), low)
    offsets = np.where(observed, mean - center, 0)
    moments = scatter + n[:, None, None] * offsets[:, :, None] * offsets[:, None, :]
    stddev = np.sqrt(np.diag(moments.sum(axis=0)) / counts.clip(1))
    scale = np.where(stddev > 0, stddev, 1.0)
    loadings = _fit_als(
        moments / np.outer(scale, scale), observed, counts, rank, penalty
    )
    return LowRankModel(center, scale, low, high, loadings, penalty)


def _unpack_moments(summary: Moments) -> tuple:
    return summary.n, summary.mean, summary.low, summary.high, summary.scatter


def _fit_als(
    moments: np.ndarray,
    observed: np.ndarray,
    counts: np.ndarray,
    rank: int,
    penalty: float,
) -> np.ndarray:
    """Fit the loadings by alternating least squares, initialized from the principal components."""
    counts = counts.clip(1)
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments.sum(axis=0) / np.sqrt(np.outer(counts, counts))
    )
    loadings = (eigenvectors * np.sqrt(eigenvalues.clip(0)))[:, -rank:]
    prev_loss = math.inf
    ridge = penalty * counts[:, None, None] * np.eye(loadings.shape[1])
    while True:
        projections = _projection_matrices(loadings, observed, penalty)
        cross_moments = projections @ moments
        explained = np.einsum("pkc,ck->", cross_moments, loadings)
        loss = (
            penalty * counts @ np.square(loadings).sum(axis=1) - explained
        ) / counts.sum()
        if not prev_loss - loss >= _CONVERGENCE_TOLERANCE:
            return loadings
        factor_gram = np.einsum("pc,pkl->ckl", observed, cross_moments @ projections.mT)
        rhs = cross_moments.sum(axis=0).T[..., None]
        loadings = np.linalg.solve(factor_gram + ridge, rhs)[..., 0]
        prev_loss = loss


def _projection_matrices(
    loadings: np.ndarray, observed: np.ndarray, penalty: float
) -> np.ndarray:
    """Return, per missingness pattern, the matrix that maps a row to its optimal latent factors."""
    masked_loadings = observed[:, :, None] * loadings
    return np.linalg.solve(
        masked_loadings.mT @ masked_loadings + penalty * np.eye(loadings.shape[1]),
        masked_loadings.mT,
    )
