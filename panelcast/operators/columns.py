"""Projections and filters that adapt to a DataFrame's schema."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import finite_or_null


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: finite_or_null(name) for name in float_cols})


def add_missing_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add any missing columns from ``column_types`` (name to SQL type) as typed nulls."""
    existing_cols = set(df.columns)
    missing_cols = {
        name: dtype for name, dtype in column_types.items() if name not in existing_cols
    }
    if not missing_cols:
        return df
    return df.withColumns(
        {name: F.expr(f"cast(null AS {dtype})") for name, dtype in missing_cols.items()}
    )


def filter_by_values(
    df: DataFrame, name: str, allowed_values: Sequence[str]
) -> DataFrame:
    """Keep the rows where column ``name`` exactly matches one of ``allowed_values``."""
    return df.filter(F.col(name).isin(*allowed_values))


def union_with_labels(name: str, dfs_by_label: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, prepending each one's label as column ``name``."""
    labeled_dfs = (
        df.select(F.lit(label).alias(name), "*") for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)
