"""Impute missing values with exact medians."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from panelcast.functions.numeric import double_literal, quoted
from panelcast.operators.quantiles import exact_quantiles


def column_medians(
    df: DataFrame, columns: Sequence[str], times: str = "1"
) -> dict[str, float]:
    """Return the exact median of each of ``columns``, omitting those that are entirely null.

    ``times`` may name a column of frequency weights. Collects one row per column to the driver.
    """
    if not columns:
        return {}
    casts_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    values_df = df.selectExpr(
        f"posexplode(array({casts_sql})) AS (place, value)", f"{times} AS times"
    )
    medians_df = exact_quantiles(
        values_df, ["place"], "value", {"median": 0.5}, times="times"
    )
    return {columns[row.place]: row.median for row in medians_df.collect()}


def fill_nulls(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace nulls in each column named in ``fill_values``, coercing the column to double."""

    def fill_sql(name: str) -> str:
        column = quoted(name)
        if name not in fill_values:
            return column
        return f"coalesce({column}, {double_literal(fill_values[name])}) AS {column}"

    return df.selectExpr(*map(fill_sql, df.columns))
