"""Paired permutation tests across many groups, with any number of units.

Under the null hypothesis that two treatments are equivalent, each unit's paired difference is
equally likely to have either sign. The test counts the sign patterns whose total is at least as
extreme as the observed one. Small groups enumerate all patterns, and larger ones sample them. Each
task sums its own units under every pattern, so only those partial sums are shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.joins import join_dimension

# With 2 ** 14 patterns, a p-value has a standard error of at most 0.004.
PATTERN_BITS = 14

# Target number of units per hash bucket.
UNITS_PER_BUCKET = 16_384

# Lookup table from each byte value to eight signs, one per bit.
_SIGNS = 1.0 - 2 * np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_UNITS_IN_CACHE = 16


def sign_flip_test(
    units_df: DataFrame,
    keys: Sequence[str],
    pattern_bits: int = PATTERN_BITS,
    lane_units: int = UNITS_PER_BUCKET,
    seed: int = 0,
) -> DataFrame:
    """Compute the two-sided ``p_value`` for each non-null key, from one row per ``unit``.

    Each row holds the unit's ``difference`` and its tolerance, ``slack``. A total counts as extreme
    if its magnitude falls short of the observed one by no more than the group's summed tolerance.
    The p-value is exact for up to ``pattern_bits`` units. Above that, the sample includes the
    observed pattern, so the p-value is never 0. Sampling depends on the seed and the units, not on
    row order or partitioning. ``units_df`` is read twice.
    """
    keys = list(keys)

    def compute_bucket_totals(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("unit")
        differences = bucket["difference"].to_numpy()
        if bucket["n_units"][0].as_py() <= pattern_bits:
            totals = _exact_totals(differences)
        else:
            rng = np.random.default_rng([seed, bucket["lane"][0].as_py()])
            totals = _sampled_totals(differences, 2**pattern_bits, rng)
        summary = (
            bucket.select(keys).slice(0, 1).append_column("totals", pa.array([totals]))
        )
        return summary.append_column(
            "slack", pa.array([bucket["slack"].to_numpy().sum()])
        )

    group_sizes_df = units_df.groupBy(*keys).agg(F.count("*").alias("n_units"))
    num_buckets = F.ceil(F.col("n_units") / max(lane_units, pattern_bits))
    schema = (
        f"{units_df.select(keys).schema.toDDL()}, totals array<double>, slack double"
    )
    return (
        join_dimension(
            units_df.select(*keys, "unit", "difference", "slack"), group_sizes_df, keys
        )
        .withColumn("lane", F.pmod(F.xxhash64("unit"), num_buckets))
        .groupBy(*keys, "lane")
        .applyInArrow(compute_bucket_totals, schema)
        .selectExpr(
            *keys,
            "slack",
            "totals[0] AS real",
            "posexplode(totals) AS (pattern, total)",
        )
        .groupBy(*keys, "pattern")
        .agg(F.expr("abs(sum(total)) >= abs(sum(real)) - sum(slack) AS as_far"))
        .groupBy(*keys)
        .agg(F.expr("avg(int(as_far)) AS p_value"))
    )


def _exact_totals(differences: np.ndarray) -> np.ndarray:
    """Return the total for every sign pattern, starting with the observed one."""
    totals = np.zeros(1)
    for difference in differences:
        totals = np.concatenate([totals + difference, totals - difference])
    return totals


def _sampled_totals(
    differences: np.ndarray, num_patterns: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the totals for ``num_patterns`` sign patterns: the observed one, then random ones."""
    totals = np.zeros(num_patterns)
    for start in range(0, len(differences), _UNITS_IN_CACHE):
        chunk = differences[start : start + _UNITS_IN_CACHE]
        random_bytes = rng.integers(
            256, size=(len(chunk), -(-num_patterns // 8)), dtype=np.uint8
        )
        signs = _SIGNS.take(random_bytes, axis=0).reshape(len(chunk), -1)[
            :, :num_patterns
        ]
        signs[:, 0] = 1
        totals += chunk @ signs
    return totals
