"""Streaming drift detection: a control chart per model and position, updated from forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.reports.drift import SERIES_KEYS, WEEK_KEYS, Cusum, control_chart
from panelcast.reports.forecasts import finite_residuals
from panelcast.sources.scratch import materialize
from panelcast.sources.versioned import VersionedTable
from panelcast.streaming.runner import Arrivals

# Forecasts have no timestamp, so derive a synthetic event time that maps each week to one day.
_EVENT_TIME = "timestamp_seconds((season * 53L + week) * 86400)"


class DriftAlarms:
    """Sink that maintains the weekly forecast bias and its CUSUM control chart.

    Spark's state store keeps a running count and mean per week. Tasks partially aggregate their
    rows first, and individual forecasts are never stored or reread. Each batch contains the weeks
    that changed. Their series are recomputed, so a late row revises all subsequent weeks and may
    retract an alarm.

    Late data is always accepted unless ``max_weeks_late`` is set. A watermark then evicts the state
    of weeks further behind the latest, counting 53 weeks per season, and drops their rows.
    """

    COLUMNS = {
        **dict(zip(WEEK_KEYS, ["string", "string", "int", "int"])),
        "n": "bigint",
        **dict.fromkeys(["bias", "z", "sum_up", "sum_down"], "double"),
        "alarm": "string",
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cusum: Cusum = Cusum(),
        max_weeks_late: int | None = None,
    ):
        self.path = path
        self.cusum = cusum
        self.max_weeks_late = max_weeks_late
        self.table = VersionedTable(spark, f"{path}/chart", self.COLUMNS, WEEK_KEYS)

    def inputs(self, sources: Arrivals) -> list[DataFrame]:
        forecasts_df = finite_residuals(sources.of("past_forecasts"))
        group_keys = WEEK_KEYS
        if self.max_weeks_late is not None:
            timestamped_df = forecasts_df.withColumn("clock", F.expr(_EVENT_TIME))
            group_keys = (*WEEK_KEYS, "clock")
            forecasts_df = timestamped_df.withWatermark(
                "clock", f"{self.max_weeks_late + 1} days"
            )
        aggregates = F.expr("count(*) AS n"), F.expr("avg(residual) AS bias")
        return [forecasts_df.groupBy(*group_keys).agg(*aggregates).drop("clock")]

    def apply(self, version: int, batch_df: DataFrame) -> None:
        # Consuming the batch commits the state store, so even a replayed batch must be read in full.
        changed_df = materialize(batch_df)
        existing_df = self.table.read(changed_df.select(*SERIES_KEYS))
        unchanged_df = existing_df.join(
            changed_df, list(WEEK_KEYS), "left_anti"
        ).select(changed_df.columns)
        chart_df = control_chart(unchanged_df.union(changed_df), self.cusum)
        self.table.commit(chart_df.subtract(existing_df), version)

    def current(self) -> DataFrame:
        return self.table.read()
