"""Fuzzy join on edit distance that avoids comparing all pairs within a block.

Each string is split into segments. With ``k`` edits, at most ``k`` segments change; the rest appear
intact in the edited string, shifted by at most one position per preceding edit (the partition
filter of Li et al., "Pass-Join", 2011). Reference strings are indexed by a hash of the intact
segments for each combination of edited segments, and queries probe every combination and shift.
Each key covers two thirds of a string, which keeps candidate sets small even for common surnames.
The filter has no false negatives.
"""

import json
from collections.abc import Iterator, Sequence
from itertools import accumulate, combinations, pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEGMENTS_PER_EDIT = 3


def fuzzy_match(
    query_df: DataFrame,
    reference_df: DataFrame,
    block_cols: Sequence[str],
    text_col: str,
    max_distance: int,
) -> DataFrame:
    """Pair each query string with every ``match`` in ``reference_df`` and its ``distance``.

    A match has the same values in ``block_cols``, and a Levenshtein distance on ``text_col`` of at
    most ``max_distance`` code points. Nulls never match. Strings are deduplicated before
    comparison. The number of blocking keys does not grow with string length, but grows steeply with
    ``max_distance``: at 2, a reference string has 15 keys and a query at most 135.
    """
    pairs_df = candidates(query_df, reference_df, block_cols, text_col, max_distance)
    distance = F.levenshtein(text_col, "match", max_distance)
    return pairs_df.withColumn("distance", distance).filter("distance >= 0")


def candidates(
    query_df: DataFrame,
    reference_df: DataFrame,
    block_cols: Sequence[str],
    text_col: str,
    max_distance: int,
) -> DataFrame:
    """Return distinct pairs sharing a blocking key, a superset of the :func:`fuzzy_match` pairs."""
    probe_df = _add_blocking_keys(
        query_df.select(*block_cols, text_col).distinct(),
        text_col,
        max_distance,
        steps=(-1, 0, 1),
    )
    index_df = _add_blocking_keys(
        reference_df.select(*block_cols, text_col).distinct(),
        text_col,
        max_distance,
        steps=(0,),
    )
    # Force a sort-merge join: Spark estimates one key per string and would broadcast too much data.
    joined_df = probe_df.join(
        index_df.withColumnRenamed(text_col, "match").hint("merge"),
        [*block_cols, "_key"],
    )
    return joined_df.drop("_key").distinct()


def _add_blocking_keys(
    df: DataFrame, text_col: str, n_edits: int, steps: Sequence[int]
) -> DataFrame:
    """Explode to a row per ``_key``, assuming each edit changes the length by one of ``steps``."""
    n_segments = max(1, _SEGMENTS_PER_EDIT * n_edits)
    patterns_json = json.dumps(
        sorted(set(_segment_patterns(n_segments, n_edits, steps)))
    )
    patterns = F.from_json(F.lit(patterns_json), "array<array<array<int>>>")

    def intact_run_sql(run: str) -> str:
        start, end = (f"{run}[{bound}] * _length DIV {n_segments}" for bound in (0, 1))
        return f"{run}[0], {run}[1], substr({text_col}, {start} + {run}[2] + 1, {end} - {start})"

    runs_sql = ", ".join(intact_run_sql(f"_runs[{i}]") for i in range(n_edits + 1))
    return (
        df.withColumn("_runs", F.explode(patterns))
        .withColumn(
            "_length", F.expr(f"bigint(length({text_col})) - _runs[{n_edits}][2]")
        )
        .filter("_length >= 0")
        .select(*df.columns, F.expr(f"xxhash64(_length, {runs_sql}) AS _key"))
    )


def _segment_patterns(
    n_segments: int, n_edits: int, steps: Sequence[int]
) -> Iterator[tuple]:
    """Yield the ``(start, end, shift)`` runs of intact segments for each combination of edits.

    The last run's shift is the total change in length. Shifts of other empty runs are irrelevant
    and set to 0.
    """
    for edited in combinations(range(n_segments), n_edits):
        runs = [
            (prev_edit + 1, next_edit)
            for prev_edit, next_edit in pairwise([-1, *edited, n_segments])
        ]
        for length_deltas in product(steps, repeat=n_edits):
            yield tuple(
                (start, end, 0 if start == end < n_segments else shift)
                for (start, end), shift in zip(
                    runs, accumulate(length_deltas, initial=0)
                )
            )
