"""Jobs that export files for downstream consumers and read them back, or list output locations."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.features.table import export_feature_table
from panelcast.models.evaluation import HOLDOUT_METRICS
from panelcast.operators.columns import nullify_non_finite
from panelcast.plans import inputs, reporting
from panelcast.reports.runs import mean_importances
from panelcast.sources import documents, results
from panelcast.sources.csv_files import write_csv
from panelcast.sources.editions import list_versions_recursive
from panelcast.sources.schemas import FEATURE_TABLE, PREDICTIONS
from panelcast.sources.scratch import short_lived, create_local_table
from panelcast.sources.workspace import Workspace

_SEASON_PARTITION = {"season": "int"}


def features_csv_export(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write the feature table as CSV and read it back, including the scorers' notes."""
    ws = Workspace(spark, workspace)
    with short_lived(spark):
        export_feature_table(inputs.read_feeds(spark, data_dir), ws.features_csv)
    return results.load_features(ws).selectExpr(*FEATURE_TABLE, "note")


def forecasts_csv_export(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write the past forecasts as the predictions CSV and read them back."""
    ws = Workspace(spark, workspace)
    forecasts_df = inputs.read_forecasts(spark, data_dir).select(*PREDICTIONS)
    write_csv(nullify_non_finite(forecasts_df), ws.predictions_csv)
    return results.load_predictions(ws)


def metrics_json_export(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write the past forecasts' metrics as one JSON document per season and read them back."""
    path = Workspace(spark, workspace).path("exports", "metrics")
    keys = list(_SEASON_PARTITION)
    metrics_df = reporting.regression_metrics(spark, data_dir)
    documents.write_documents(
        documents.metrics_documents(metrics_df, HOLDOUT_METRICS, keys), path
    )
    documents_df = documents.read_documents(spark, path, _SEASON_PARTITION)
    return documents.metric_entries(documents_df, "document", keys).selectExpr(
        *keys, "position", "model", "explode(metrics) AS (metric, metric_value)"
    )


def importances_json_export(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write the past runs' mean importances as one JSON document per season and read them back."""
    path = Workspace(spark, workspace).path("exports", "importances")
    keys = list(_SEASON_PARTITION)
    importances_df = mean_importances(inputs.read_runs(spark, data_dir))
    documents.write_documents(
        documents.importance_documents(importances_df, keys), path
    )
    documents_df = documents.read_documents(spark, path, _SEASON_PARTITION)
    return documents.importance_entries(documents_df, "document", keys).selectExpr(
        *keys, "position", "feature", "importance", "place + 1 AS importance_rank"
    )


def list_editions(spark: SparkSession, workspace: str) -> DataFrame:
    """List every version (edition) of a workspace's outputs, with its state and directory.

    Downstream tools read the current versions. The library never deletes superseded versions; an
    external retention job may remove them once no reader is using them.
    """
    root = Workspace(spark, workspace).root
    rows = (
        (
            version.home.removeprefix(root).lstrip("/"),
            version.number,
            version.state,
            version.folder,
        )
        for version in list_versions_recursive(spark, root)
    )
    return create_local_table(
        spark, rows, "output string, edition int, state string, folder string"
    )
