"""Numeric helpers with explicit null handling."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a number as a full-precision SQL double."""
    return f"double('{float(value)!r}')"


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return F.expr(f"if(abs({quoted(name)}) < double('inf'), {quoted(name)}, null)")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if either operand is null or the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def row_sum(columns: Iterable[str]) -> Column:
    """Sum the columns row-wise, treating nulls as 0. Return 0 if no columns are given."""
    return F.expr(
        " + ".join(["0D", *(f"coalesce({quoted(name)}, 0D)" for name in columns)])
    )


def deterministic_uniform(*columns: str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across task retries."""
    return F.expr(
        f"pmod(xxhash64({', '.join(map(quoted, columns))}), 1L << 52) / (1L << 52)"
    )
