"""Jobs that quantify the uncertainty of stored forecasts and compare models."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans import inputs
from panelcast.reports import comparison, intervals
from panelcast.sources.scratch import materialize_and_clean_up, materialize
from panelcast.sources.tables import write_table
from panelcast.sources.workspace import Workspace


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    coverage: float = intervals.COVERAGE,
) -> DataFrame:
    """Add a prediction interval to each forecast, based on the errors of earlier weeks.

    The empirical coverage is written to the ``coverage`` table in a new version of ``intervals``.
    """
    intervals_df = intervals.with_intervals(
        inputs.read_forecasts(spark, data_dir), coverage
    )
    with Workspace(spark, workspace).new_edition("intervals") as version:
        write_table(
            intervals.coverage_table(intervals_df),
            version.path("coverage"),
            by_season=False,
        )
    return intervals_df


def model_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of models for a statistically significant difference in error."""
    return comparison.paired_tests(
        comparison.game_errors(inputs.read_forecasts(spark, data_dir))
    )


def model_contenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best model per season and position, and the models that are significantly worse."""
    errors_df = comparison.game_errors(inputs.read_forecasts(spark, data_dir))
    return comparison.compare_to_best_model(materialize(errors_df))


def start_sit_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each model picks the higher scorer of two players in the same week."""
    forecasts_df = inputs.read_forecasts(spark, data_dir)
    return materialize_and_clean_up(
        spark, lambda: comparison.pairwise_ranking_accuracy(forecasts_df)
    )
