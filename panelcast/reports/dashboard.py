"""Definitions of the five dashboard tabs and the job step that writes their tables."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from panelcast.concurrency import run_concurrently
from panelcast.features.table import count_scores
from panelcast.football import HOLDOUT_SEASON, TARGET
from panelcast.reports import baselines, exploration, forecasts, runs
from panelcast.reports.selection import Selection
from panelcast.sources.scratch import (
    materialize_summary,
    materialize,
    short_lived,
    create_local_table,
)
from panelcast.sources.tables import write_table

# Report builders by tab and name. Reports are built lazily because planning some scans the data.
Tabs = dict[str, dict[str, Callable[[], DataFrame]]]
Section = Callable[[], Tabs]

# The key columns that identify a row in each report.
REPORT_KEYS = {
    "metrics_table": ("run_id", "position", "model"),
    "model_leaderboard": ("run_id", "model"),
    "best_model": ("run_id", "scope", "model"),
    "cv_vs_holdout": ("run_id", "position", "model"),
    "importance_share": ("run_id", "position", "feature"),
    "top_features": ("run_id", "position", "feature_rank"),
    "prediction_diagnostics": forecasts.GROUP_KEYS,
    "error_bounds": forecasts.GROUP_KEYS,
    "residual_histogram": (*forecasts.GROUP_KEYS, "bin"),
    "actual_predicted_histogram": (*forecasts.GROUP_KEYS, "series", "bin"),
    "dataset_overview": (),
    "position_summary": ("position",),
    "score_histogram": ("position", "bin"),
    "score_box_stats": ("position",),
    "season_trend": ("season", "position"),
    "feature_correlation": ("position", "feature_a", "feature_b"),
    "naive_window_mae": ("position", "lookback"),
    "best_window": ("position",),
    "window_mae_matrix": ("position",),
}


class Report(NamedTuple):
    name: str
    tab: str
    rows: DataFrame


def build_run_tabs(runs_df: DataFrame, selection: Selection = Selection()) -> Tabs:
    """Build the tabs derived from training run metrics and feature importances."""
    metrics_df = materialize(runs.metrics_table(runs_df, selection))
    importances_df = runs.importances_table(runs_df, selection)
    return {
        "Model Comparison": {
            "metrics_table": lambda: metrics_df,
            "model_leaderboard": partial(runs.leaderboard, metrics_df),
            "best_model": partial(runs.best_models, metrics_df),
            "cv_vs_holdout": partial(runs.cv_against_holdout, metrics_df),
        },
        "Feature Importance": {
            "importance_share": partial(runs.importance_shares, importances_df),
            "top_features": partial(runs.top_features, importances_df),
        },
    }


def build_forecast_tabs(predictions_df: DataFrame) -> Tabs:
    """Build the tab derived from the holdout forecasts."""
    summary_df = materialize_summary(forecasts.summary(predictions_df))
    report_builders = {
        "error_bounds": forecasts.error_bounds,
        "residual_histogram": forecasts.residual_histogram,
        "actual_predicted_histogram": forecasts.overlaid_histogram,
    }
    return {
        "Predictions": {
            "prediction_diagnostics": partial(forecasts.diagnostics, summary_df),
            **{
                name: partial(builder, predictions_df, summary_df)
                for name, builder in report_builders.items()
            },
        }
    }


def build_feature_tabs(
    features_df: DataFrame,
    holdout_season: int = HOLDOUT_SEASON,
    selection: Selection = Selection(),
) -> Tabs:
    """Build the tabs derived from the feature table. The overview ignores the selection."""
    selected_df = selection.apply(features_df).filter(f"{TARGET} IS NOT NULL")
    score_counts_df = materialize(count_scores(selected_df))
    lookback_errors_df = materialize_summary(
        baselines.lookback_errors(selected_df, holdout_season)
    )
    return {
        "EDA": {
            "dataset_overview": partial(
                exploration.overview, features_df, holdout_season
            ),
            "position_summary": partial(exploration.position_summary, score_counts_df),
            "score_histogram": partial(exploration.score_histogram, score_counts_df),
            "score_box_stats": partial(exploration.score_box_stats, score_counts_df),
            "season_trend": partial(exploration.season_trend, score_counts_df),
            "feature_correlation": partial(
                exploration.feature_correlation, selected_df
            ),
        },
        "Rolling Window": {
            "naive_window_mae": lambda: lookback_errors_df,
            "best_window": partial(baselines.best_lookback, lookback_errors_df),
            "window_mae_matrix": partial(baselines.lookback_grid, lookback_errors_df),
        },
    }


def publish(
    spark: SparkSession, get_path: Callable[[str], str], *sections: Section
) -> list[Report]:
    """Overwrite each report's table at ``get_path(name)`` and return the written reports."""

    def write_report(name: str, tab: str, builder: Callable[[], DataFrame]) -> Report:
        return Report(
            name, tab, write_table(builder(), get_path(name), by_season=False)
        )

    def write_section(section: Section) -> list[Report]:
        tabs = section()
        writes = [
            partial(write_report, name, tab, builder)
            for tab in tabs
            for name, builder in tabs[tab].items()
        ]
        return run_concurrently(spark, *writes)

    with short_lived(spark):
        section_reports = run_concurrently(
            spark, *(partial(write_section, section) for section in sections)
        )
    return [report for reports in section_reports for report in reports]


def build_manifest(spark: SparkSession, reports: Sequence[Report]) -> DataFrame:
    """Return the name, tab and row count of each written report."""
    row_counts = run_concurrently(spark, *(report.rows.count for report in reports))
    entries = [
        (report.name, report.tab, n_rows) for report, n_rows in zip(reports, row_counts)
    ]
    return create_local_table(
        spark, entries, "report string, tab string, n_rows bigint"
    )


def cells(report: Report) -> DataFrame:
    """Unpivot a report to one row per cell so reports with different schemas can be unioned."""
    keys = REPORT_KEYS[report.name]

    def build_cell_struct(field: StructField) -> Column:
        is_numeric = isinstance(field.dataType, NumericType)
        value = F.col(field.name)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            (value if is_numeric else F.lit(None)).cast("double").alias("number_value"),
            (F.lit(None) if is_numeric else value).cast("string").alias("text_value"),
        )

    return report.rows.select(
        F.lit(report.tab).alias("tab"),
        F.lit(report.name).alias("report"),
        F.concat_ws("|", *keys).alias("row_key"),
        F.inline(
            F.array(
                *(
                    build_cell_struct(field)
                    for field in report.rows.schema
                    if field.name not in keys
                )
            )
        ),
    )
