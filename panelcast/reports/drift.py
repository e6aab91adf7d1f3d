"""Drift detection for model bias, using a CUSUM chart (Page, 1954) with an estimated baseline."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

SERIES_KEYS = ("position", "model")
WEEK_KEYS = (*SERIES_KEYS, "season", "week")

# Below this standard deviation, the baseline is effectively constant and cannot scale a z-score.
_MIN_STDDEV = 1e-9

_CHART_SCHEMA = pa.schema(
    {"z": "double", "sum_up": "double", "sum_down": "double", "alarm": "string"}
)


class Cusum(NamedTuple):
    """Two-sided CUSUM of weekly deviations from a baseline of prior weeks, beyond an ``allowance``.

    The sums and allowance are in standard deviations of the baseline, which needs ``warm_up``
    weeks. A sum above ``limit`` raises an alarm and resets the baseline and both sums, so a
    persistent shift is reported only once.
    """

    allowance: float = 0.5
    limit: float = 4.0
    warm_up: int = 8

    def steps(self, biases: np.ndarray) -> Iterator[dict]:
        baseline_start, sum_up, sum_down = 0, 0.0, 0.0
        for week_index, bias in enumerate(biases):
            baseline = biases[baseline_start:week_index]
            stddev = (
                baseline.std(ddof=1) if len(baseline) >= max(2, self.warm_up) else 0
            )
            z = (bias - baseline.mean()) / stddev if stddev >= _MIN_STDDEV else 0.0
            sum_up = max(0.0, sum_up + z - self.allowance)
            sum_down = max(0.0, sum_down - z - self.allowance)
            alarm = (
                "up"
                if sum_up > self.limit
                else "down" if sum_down > self.limit else None
            )
            yield {"z": z, "sum_up": sum_up, "sum_down": sum_down, "alarm": alarm}
            if alarm:
                baseline_start = week_index + 1
                sum_up = 0.0
                sum_down = 0.0


def control_chart(weekly_bias_df: DataFrame, cusum: Cusum = Cusum()) -> DataFrame:
    """Add ``z``, ``sum_up``, ``sum_down`` and ``alarm`` to ``bias`` rows keyed by ``WEEK_KEYS``.

    Each task processes one series at a time, so group size is bounded by the number of weeks.
    """

    def add_cusum_columns(series: pa.Table) -> pa.Table:
        series = series.sort_by([("season", "ascending"), ("week", "ascending")])
        cusum_stats = pa.Table.from_pylist(
            list(cusum.steps(series["bias"].to_numpy())), _CHART_SCHEMA
        )
        return pa.table(
            series.columns + cusum_stats.columns,
            series.column_names + _CHART_SCHEMA.names,
        )

    schema = StructType([*weekly_bias_df.schema, *from_arrow_schema(_CHART_SCHEMA)])
    return weekly_bias_df.groupBy(*SERIES_KEYS).applyInArrow(add_cusum_columns, schema)
