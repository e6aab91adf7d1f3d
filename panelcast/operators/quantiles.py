"""Exact quantiles for groups of any size.

Spark's built-in ``percentile`` collects every distinct value of a group in one task. This module
uses histograms instead: one pass counts values on a coarse grid and finds the cell (bin) containing
each target rank, and later passes refine only those cells. Only cell counts are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.sources.scratch import (
    materialize_summary,
    broadcast_if_small,
    materialize,
)

# A cell with at most this many rows is counted per distinct value; a larger one is split into this
# many narrower cells. In both cases, this bounds the number of rows in a window partition.
CELL_LIMIT = 1_000_000

# Monotonically non-decreasing in the value, and covers all doubles with fewer than 100,000 cells.
_COARSE_CELL = "floor(signum(_value) * log1p(abs(_value)) * 64)"


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    cell_limit: int = CELL_LIMIT,
    times: str = "1",
) -> DataFrame:
    """Return one row per non-null key, with its value count ``n`` and a column per named quantile.

    Quantiles are linearly interpolated at index ``p * (n - 1)`` of the sorted values, which must
    be finite. ``times`` may name a column of frequency weights. ``df`` is read twice, so
    materialize it first if it is expensive to compute.
    """
    keys = list(keys)
    values_df = df.selectExpr(
        *keys, f"{value_col} AS _value", f"bigint({times}) AS _rows"
    )
    values_df = values_df.filter("_value IS NOT NULL")
    cells_df = materialize_summary(_build_initial_cells(values_df, keys, probabilities))
    needs_split = f"_low < _high AND _size > {cell_limit}"
    if not cells_df.filter(needs_split).isEmpty():
        # Several more passes are needed, so materialize these cells' distinct values for reuse.
        unresolved_df = _filter_unresolved_values(
            values_df,
            keys,
            materialize_summary(cells_df.select(*keys, "_low", "_high").distinct()),
        )
        values_df = materialize(
            unresolved_df.groupBy(*keys, "_value").agg(F.expr("sum(_rows) AS _rows"))
        )
        while not cells_df.filter(needs_split).isEmpty():
            cells_df = materialize_summary(
                _refine_cells(values_df, keys, cells_df, cell_limit)
            )
    cells_df = _refine_cells(values_df, keys, cells_df, cell_limit)
    return cells_df.groupBy(*keys, "n").agg(
        *(
            F.expr(_interpolation_sql(p)).alias(name)
            for name, p in probabilities.items()
        )
    )


def _count_cells(
    values_df: DataFrame, group_cols: Sequence[str], cell_expr: str
) -> DataFrame:
    """Compute each cell's size and value range, and the row count of its group's earlier cells."""
    window = Window.partitionBy(*group_cols).orderBy("_cell")
    return (
        values_df.groupBy(*group_cols, F.expr(f"{cell_expr} AS _cell"))
        .agg(
            *map(
                F.expr,
                ["sum(_rows) AS _size", "min(_value) AS _low", "max(_value) AS _high"],
            )
        )
        .withColumn("_before", F.sum("_size").over(window) - F.col("_size"))
    )


def _locate_ranks(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the cell containing each target rank; ``_skip`` becomes the rank's offset within it."""
    return cells_df.filter("_before <= _skip AND _skip < _before + _size").select(
        *keys,
        "n",
        "_rank",
        F.expr("_skip - _before AS _skip"),
        "_size",
        "_low",
        "_high",
    )


def _build_initial_cells(
    values_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    ranks_sql = ", ".join(
        f"{round_fn}({p!r}D * (n - 1))"
        for p in probabilities.values()
        for round_fn in ("floor", "ceil")
    )
    cells_df = (
        _count_cells(values_df, keys, _COARSE_CELL)
        .withColumn("n", F.sum("_size").over(Window.partitionBy(*keys)))
        .selectExpr("*", f"explode(array_distinct(array({ranks_sql}))) AS _rank")
        .selectExpr("*", "_rank AS _skip")
    )
    return _locate_ranks(cells_df, keys)


def _filter_unresolved_values(
    values_df: DataFrame, keys: Sequence[str], cells_df: DataFrame
) -> DataFrame:
    """Return the values that fall in cells with more than one distinct value."""
    joined_df = values_df.join(
        broadcast_if_small(cells_df).filter("_low < _high"), list(keys)
    )
    return joined_df.filter("_low <= _value AND _value <= _high")


def _refine_cells(
    values_df: DataFrame, keys: Sequence[str], cells_df: DataFrame, cell_limit: int
) -> DataFrame:
    unresolved_df = _filter_unresolved_values(values_df, keys, cells_df)
    subcell_expr = f"floor((_value - _low) / (_high - _low) * {cell_limit})"
    counts_df = _count_cells(
        unresolved_df,
        [*keys, "n", "_rank", "_skip"],
        f"if(_size <= {cell_limit}, _value, {subcell_expr})",
    )
    return _locate_ranks(counts_df, keys).unionByName(cells_df.filter("_low = _high"))


def _interpolation_sql(probability: float) -> str:
    index = f"({probability!r}D * (n - 1))"
    lower = f"max(if(_rank = floor({index}), _low, null))"
    upper = f"max(if(_rank = ceil({index}), _low, null))"
    fraction = f"({index} - floor({index}))"
    return f"if({lower} = {upper}, {lower}, (1 - {fraction}) * {lower} + {fraction} * {upper})"
