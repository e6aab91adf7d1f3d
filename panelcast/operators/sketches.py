"""Single-pass approximate aggregations using fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000

# 2^14 HyperLogLog registers per distinct count, for a standard error below 1%.
DISTINCT_BITS = 14

# Each task emits a sketch of up to about 100 kB per group, and one task merges a group's sketches.
MAX_SKETCHES = 20_000


def group_for_sketches(df: DataFrame, *keys: str) -> GroupedData:
    """Coalesce before ``groupBy`` to cap the sketches per group, regardless of input size."""
    return df.coalesce(MAX_SKETCHES).groupBy(*keys)


def approx_quantile(value_col: str, probability: float | Sequence[float]) -> Column:
    """Return an approximate quantile, or an array of them for a sequence of probabilities."""
    return F.percentile_approx(value_col, probability, QUANTILE_ACCURACY)


def approx_distinct_count(*cols: str) -> Column:
    """Estimate the number of distinct combinations of ``cols``, excluding any with a null."""
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in cols)
    sketch = f"hll_sketch_agg(xxhash64({', '.join(cols)}), {DISTINCT_BITS}) FILTER (WHERE {all_not_null})"
    return F.expr(f"coalesce(hll_sketch_estimate({sketch}), 0)")
