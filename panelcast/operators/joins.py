"""Skew-tolerant many-to-one joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import quoted
from panelcast.sources.scratch import materialize_for_join


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Add the non-key columns of ``dim_df``, which has one row per non-null key, to ``fact_df``.

    ``on`` lists the join keys, or maps their names in ``fact_df`` to those in ``dim_df``.

    Adaptive query execution splits a skewed partition only if both sides of the join read directly
    from a shuffle. A dimension that was just grouped by its key would skip that shuffle, leaving
    a hot key in one task; a null-safe comparison on the last key forces it to shuffle again. A
    dimension that Spark measures as small is broadcast as usual.
    """
    join_keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    key_aliases = {dim_key: f"_key_{i}" for i, dim_key in enumerate(join_keys.values())}
    operators = ["="] * (len(join_keys) - 1) + ["<=>"]
    conditions = map(
        " ".join, zip(map(quoted, join_keys), operators, key_aliases.values())
    )
    joined_df = fact_df.join(
        dim_df.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined_df.drop(*key_aliases.values())


def join_dimension_by_slot(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Mapping[str, str],
    slot_expr: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Like :func:`join_dimension`, for a dimension keyed by ``on`` and the SQL in ``slot_expr``.

    Each ``on`` key must have few slots, such as the weeks of a team's season. They are collected
    into one row, so facts are shuffled by ``on`` alone. This keeps adjacent fact rows together,
    and they compress equally well regardless of the partition count.
    """
    arrays_df = _collect_slot_arrays(dim_df, list(on.values()), slot_expr, value_cols)
    return _extract_slot_values(
        join_dimension(fact_df, arrays_df, on), slot_expr, value_cols
    )


def join_preserving_partitioning(
    fact_df: DataFrame,
    dim_df: DataFrame,
    partition_key: str,
    slot_expr: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Like :func:`join_dimension_by_slot`, but preserve the facts' partitioning.

    Facts already partitioned by ``partition_key`` are not shuffled. Spark would reshuffle them for
    a join on additional keys.
    """
    arrays_df = _collect_slot_arrays(dim_df, [partition_key], slot_expr, value_cols)
    return _extract_slot_values(
        fact_df.join(arrays_df.hint("merge"), partition_key, "left"),
        slot_expr,
        value_cols,
    )


def _collect_slot_arrays(
    df: DataFrame, keys: Sequence[str], slot_expr: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per non-null key, with parallel arrays of its slots and each value column."""
    entry = F.struct(F.expr(slot_expr).alias("_slot"), *value_cols)
    grouped_df = (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.collect_list(entry).alias("_entries"))
    )
    arrays = (
        F.col("_entries")[name].alias(f"_all_{name}") for name in ("_slot", *value_cols)
    )
    return grouped_df.select(*keys, *arrays)


def _extract_slot_values(
    joined_df: DataFrame, slot_expr: str, value_cols: Sequence[str]
) -> DataFrame:
    indexed_df = joined_df.withColumn(
        "_at", F.expr(f"int(array_position(_all__slot, {slot_expr})) - 1")
    )
    extracted_df = indexed_df.withColumns(
        {name: F.get(f"_all_{name}", "_at") for name in value_cols}
    )
    return extracted_df.drop(
        "_at", *(f"_all_{name}" for name in ("_slot", *value_cols))
    )


def semi_join(fact_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``fact_df`` that match a row of ``keys_df`` on all of its columns."""
    return fact_df.join(
        materialize_for_join(keys_df.distinct()), keys_df.columns, "left_semi"
    ).select(*fact_df.columns)
