"""Jobs that compute the dashboard tables, individually or all together."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from panelcast.concurrency import run_concurrently
from panelcast.features import table
from panelcast.football import HOLDOUT_SEASON, PLAYER_WEEK_KEY
from panelcast.operators.columns import union_with_labels
from panelcast.plans import inputs
from panelcast.plans.training import full_run
from panelcast.reports import baselines, dashboard, exploration, forecasts, runs
from panelcast.reports.selection import STANDARD_SELECTIONS, Selection
from panelcast.sources import results
from panelcast.sources.schemas import FEATURE_TABLE, PREDICTIONS, to_ddl
from panelcast.sources.scratch import (
    materialize_and_clean_up,
    short_lived,
    create_local_table,
)
from panelcast.sources.workspace import Workspace


def _load_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table.count_imputed_scores(inputs.read_player_weeks(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    holdout_season: int = HOLDOUT_SEASON,
) -> DataFrame:
    """Write the tables for all five tabs from the feeds and past runs, and return a manifest."""

    def load_feature_tabs() -> dashboard.Tabs:
        feeds = inputs.read_feeds(spark, data_dir)
        with table.scale_shuffle_partitions(feeds):
            features_df = table.impute_medians(
                table.unfilled_features(feeds), keep_unscored=True
            )
        return dashboard.build_feature_tabs(features_df, holdout_season)

    reports = dashboard.publish(
        spark,
        partial(Workspace(spark, workspace).path, "reports"),
        load_feature_tabs,
        lambda: dashboard.build_forecast_tabs(inputs.read_forecasts(spark, data_dir)),
        lambda: dashboard.build_run_tabs(inputs.read_runs(spark, data_dir)),
    )
    return dashboard.build_manifest(spark, reports)


def _publish_run(
    ws: Workspace, selections: Mapping[str, Selection], holdout_season: int
) -> dict[str, list[dashboard.Report]]:
    """Write each selection's reports for the workspace's run, parsing the run's files only once."""
    spark, run_df = ws.spark, results.load_run(ws)
    if run_df is None:
        raise FileNotFoundError(
            f"{ws.metrics_json} is missing; train the models first."
        )

    def load_or_empty(loader: Callable, schema: Mapping[str, str]) -> DataFrame:
        df = loader(ws)
        return (
            df.select(*schema) if df else create_local_table(spark, [], to_ddl(schema))
        )

    def publish_selection(name: str, selection: Selection) -> list[dashboard.Report]:
        return dashboard.publish(
            spark,
            lambda report_name: ws.path("dashboard", report_name, f"selection={name}"),
            lambda: dashboard.build_feature_tabs(
                features_df, holdout_season, selection
            ),
            lambda: dashboard.build_forecast_tabs(selection.apply(predictions_df)),
            lambda: dashboard.build_run_tabs(run_df, selection),
        )

    with short_lived(spark):
        # Release the reader's copy of each file's raw text as soon as it is parsed.
        features_df = materialize_and_clean_up(
            spark, partial(load_or_empty, results.load_features, FEATURE_TABLE)
        )
        predictions_df = materialize_and_clean_up(
            spark, partial(load_or_empty, results.load_predictions, PREDICTIONS)
        )
        tasks = (partial(publish_selection, *entry) for entry in selections.items())
        return dict(zip(selections, run_concurrently(spark, *tasks)))


def run_dashboard(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    holdout_season: int = HOLDOUT_SEASON,
) -> DataFrame:
    """Run the full pipeline unless already complete, and return the run's dashboard in long format.

    Reports are written for each of the ``STANDARD_SELECTIONS``. A missing features, predictions
    or importances file is treated as empty.
    """
    ws = Workspace(spark, workspace)
    full_run(spark, data_dir, ws.root, holdout_season=holdout_season, skip_if_done=True)
    cells_by_selection = {
        name: reduce(DataFrame.union, map(dashboard.cells, reports))
        for name, reports in _publish_run(
            ws, STANDARD_SELECTIONS, holdout_season
        ).items()
    }
    return union_with_labels("selection", cells_by_selection)


def dashboard_selection(
    spark: SparkSession,
    workspace: str,
    name: str,
    positions: Sequence[str] = (),
    models: Sequence[str] = (),
    holdout_season: int = HOLDOUT_SEASON,
) -> DataFrame:
    """Add a named selection of positions and models to a completed run's dashboard."""
    selections = {name: Selection(positions, models)}
    reports = _publish_run(Workspace(spark, workspace), selections, holdout_season)
    return dashboard.build_manifest(spark, reports[name])


def dataset_overview(
    spark: SparkSession, data_dir: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Count the player-weeks, seasons, positions, training rows and holdout rows."""
    return exploration.overview(
        inputs.read_player_weeks(spark, data_dir), holdout_season
    )


def position_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weekly points per position."""
    return exploration.position_summary(_load_score_counts(spark, data_dir))


def season_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season-over-season trend in mean points per position."""
    return exploration.season_trend(_load_score_counts(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of weekly points per position, using 55 shared bins."""
    return exploration.score_histogram(_load_score_counts(spark, data_dir))


def score_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for each position's weekly points."""
    return exploration.score_box_stats(_load_score_counts(spark, data_dir))


def approx_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each position's reported points in one pass."""
    return exploration.sketched_quartiles(inputs.read_player_weeks(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the target, per position."""
    return exploration.feature_correlation(inputs.build_features(spark, data_dir))


def naive_window_mae(
    spark: SparkSession, data_dir: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Compute the holdout MAE of each rolling-mean baseline."""
    weekly_df = inputs.read_player_weeks(spark, data_dir)
    lookbacks_df = table.build_imputed_lookbacks(weekly_df, ["season", "position"])
    return baselines.lookback_errors(lookbacks_df, holdout_season)


def best_window(
    spark: SparkSession, data_dir: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Return the lookback window with the lowest MAE for each position."""
    return baselines.best_lookback(naive_window_mae(spark, data_dir, holdout_season))


def window_mae_matrix(
    spark: SparkSession, data_dir: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Pivot the baseline MAEs into a matrix of position by lookback window."""
    return baselines.lookback_grid(naive_window_mae(spark, data_dir, holdout_season))


def window_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lookback windows of 1 to 16 games across all seasons."""
    return baselines.window_sweep(inputs.read_player_weeks(spark, data_dir))


def model_lift_over_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of past forecasts over each rolling-mean baseline on the same games."""
    lookbacks_df = table.build_imputed_lookbacks(
        inputs.read_player_weeks(spark, data_dir), PLAYER_WEEK_KEY
    )
    return baselines.model_lift(inputs.read_forecasts(spark, data_dir), lookbacks_df)


def forecast_residuals(
    spark: SparkSession,
    data_dir: str,
    positions: Sequence[str] = ("RB", "WR"),
    models: Sequence[str] = (),
) -> DataFrame:
    """Return the selected past forecasts with their residuals and absolute errors."""
    selected_df = Selection(positions, models).apply(
        inputs.read_forecasts(spark, data_dir)
    )
    return forecasts.with_residuals(selected_df)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for past forecasts per season, position and model."""
    weekly_df = inputs.read_player_weeks(spark, data_dir)
    return forecasts.compute_accuracy_metrics(
        inputs.read_forecasts(spark, data_dir), weekly_df
    )


def prediction_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's forecast bias (its tendency to over- or underpredict)."""
    return forecasts.diagnostics(
        forecasts.summary(inputs.read_forecasts(spark, data_dir))
    )


def error_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95th percentile of each model's absolute error and an axis limit for its plot."""
    return forecasts.error_bounds(inputs.read_forecasts(spark, data_dir))


def approx_error_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 95th percentile of each model's error in one pass."""
    return forecasts.sketched_error_bounds(inputs.read_forecasts(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 40-bin histogram of each model's residuals."""
    return forecasts.residual_histogram(inputs.read_forecasts(spark, data_dir))


def actual_predicted_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of actual and predicted points per model, using 35 shared bins."""
    return forecasts.overlaid_histogram(inputs.read_forecasts(spark, data_dir))


def metrics_table(
    spark: SparkSession,
    data_dir: str,
    positions: Sequence[str] = (),
    models: Sequence[str] = (),
) -> DataFrame:
    """Flatten the metrics JSON of each past run."""
    return runs.metrics_table(
        inputs.read_runs(spark, data_dir), Selection(positions, models)
    )


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    positions: Sequence[str] = (),
    models: Sequence[str] = (),
) -> DataFrame:
    """Rank the models in each past run by mean holdout error."""
    return runs.leaderboard(metrics_table(spark, data_dir, positions, models))


def best_model(
    spark: SparkSession,
    data_dir: str,
    positions: Sequence[str] = (),
    models: Sequence[str] = (),
) -> DataFrame:
    """Flag the most accurate model in each past run, per position and overall."""
    return runs.best_models(metrics_table(spark, data_dir, positions, models))


def cv_vs_holdout(
    spark: SparkSession,
    data_dir: str,
    positions: Sequence[str] = (),
    models: Sequence[str] = (),
) -> DataFrame:
    """Compare cross-validation error with holdout error to detect overfitting."""
    return runs.cv_against_holdout(metrics_table(spark, data_dir, positions, models))


def mae_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full holdout MAE matrix for each past run, including missing entries."""
    return runs.mae_grid(inputs.read_runs(spark, data_dir))


def importance_share(
    spark: SparkSession, data_dir: str, positions: Sequence[str] = ()
) -> DataFrame:
    """Normalize each past run's feature importances to percentages of the position total."""
    importances_df = runs.importances_table(
        inputs.read_runs(spark, data_dir), Selection(positions)
    )
    return runs.importance_shares(importances_df)


def top_features(
    spark: SparkSession, data_dir: str, positions: Sequence[str] = ()
) -> DataFrame:
    """Return the five most important features per position for each past run."""
    importances_df = runs.importances_table(
        inputs.read_runs(spark, data_dir), Selection(positions)
    )
    return runs.top_features(importances_df)
