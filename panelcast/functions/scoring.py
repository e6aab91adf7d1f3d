"""Fantasy points, injury codes and the team scores implied by betting lines."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.football import HEALTHY, PPR_WEIGHTS, STATUS_CODES
from panelcast.functions.numeric import quoted


def ppr_points(columns: Collection[str]) -> Column:
    """Compute PPR points from the stats in ``columns``. Absent stats add 0; nulls propagate."""
    terms = [
        f"{weight}D * {stat}" for stat, weight in PPR_WEIGHTS.items() if stat in columns
    ]
    return F.expr(" + ".join(terms) or "0D")


def status_code(status_column: str = "report_status") -> Column:
    """Encode status as 0 (out) to 4 (healthy) by exact match. Unknown or null maps to healthy."""
    cases = " ".join(
        f"WHEN '{label}' THEN {code}" for label, code in STATUS_CODES.items()
    )
    return F.expr(f"CASE {quoted(status_column)} {cases} ELSE {HEALTHY} END")


def implied_totals(total: Column, spread: Column) -> tuple[Column, Column]:
    """Return the implied home and away scores. A negative spread favors the home team."""
    return (total - spread) / 2, (total + spread) / 2
