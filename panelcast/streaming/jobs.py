"""Entry points for the streaming jobs.

Each job stores its tables and checkpoint under ``streams/NAME`` in the workspace, ingests the
files added since its last run there, and returns the current snapshot of its table. See
:class:`~panelcast.streaming.runner.TriggerConfig` for ``files_per_batch`` and ``interval``.
"""

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans.inputs import read_team_schedule
from panelcast.sources.workspace import Workspace
from panelcast.streaming import sinks
from panelcast.streaming.drift import DriftAlarms
from panelcast.streaming.landing import SeasonFiles
from panelcast.streaming.live import LiveForecasts
from panelcast.streaming.runner import TriggerConfig, run_stream


def _stream_path(spark: SparkSession, workspace: str | None, name: str) -> str:
    return Workspace(spark, workspace).path("streams", name)


def stream_weekly_upsert(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert stat lines into the player-week table, handling duplicates and late corrections."""
    sink = sinks.PlayerWeeksSink(spark, _stream_path(spark, workspace, "weekly"))
    return run_stream(spark, data_dir, sink, TriggerConfig(files_per_batch, interval))


def stream_season_files(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest the valid lines of season files as they arrive, and count the failures."""
    sink = SeasonFiles(spark, _stream_path(spark, workspace, "season_files"))
    return run_stream(spark, data_dir, sink, TriggerConfig(files_per_batch, interval))


def stream_team_schedule(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each team's opponent and implied score as betting lines move."""
    sink = sinks.TeamScheduleSink(
        spark, _stream_path(spark, workspace, "team_schedule")
    )
    return run_stream(spark, data_dir, sink, TriggerConfig(files_per_batch, interval))


def stream_worst_status(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each player's worst injury status of the week as reports arrive."""
    sink = sinks.WorstInjuryStatusSink(
        spark, _stream_path(spark, workspace, "worst_status")
    )
    return run_stream(spark, data_dir, sink, TriggerConfig(files_per_batch, interval))


def stream_player_form(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each player's rolling averages for the next game."""
    sink = sinks.PlayerFormSink(spark, _stream_path(spark, workspace, "player_form"))
    return run_stream(spark, data_dir, sink, TriggerConfig(files_per_batch, interval))


def stream_points_allowed(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the points allowed by each defense as stat lines are added and corrected."""
    schedule_df = read_team_schedule(spark, data_dir)
    sink = sinks.PointsAllowedSink(
        spark, _stream_path(spark, workspace, "points_allowed"), schedule_df
    )
    return run_stream(spark, data_dir, sink, TriggerConfig(files_per_batch, interval))


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor each model's weekly error as forecasts, results and corrections arrive."""
    sink = sinks.ForecastErrorsSink(
        spark, _stream_path(spark, workspace, "forecast_errors")
    )
    return run_stream(spark, data_dir, sink, TriggerConfig(files_per_batch, interval))


def stream_drift_alarms(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    max_weeks_late: int | None = None,
) -> DataFrame:
    """Monitor each model's weekly bias per position, and raise one alarm per level shift."""
    path = _stream_path(spark, workspace, "drift_alarms")
    sink = DriftAlarms(spark, path, max_weeks_late=max_weeks_late)
    return run_stream(
        spark, data_dir, sink, TriggerConfig(files_per_batch, interval), "update"
    )


def stream_live_forecasts(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Log a new next-game forecast when a player's stats, injury status or betting lines change."""
    sink = LiveForecasts(spark, _stream_path(spark, workspace, "live_forecasts"))
    return run_stream(spark, data_dir, sink, TriggerConfig(files_per_batch, interval))
