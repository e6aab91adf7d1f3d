"""Jobs for data preparation, model training and evaluation, including the end-to-end pipeline."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.concurrency import run_concurrently
from panelcast.features import table
from panelcast.features.matchup import team_schedule
from panelcast.football import HOLDOUT_SEASON, MODELS, PLAYER_WEEK_KEY, SEASONS
from panelcast.models import (
    completion,
    evaluation,
    experiment,
    folds,
    forest,
    knn,
    ridge,
    store,
)
from panelcast.models.estimators import Estimators, forecast_with_estimators
from panelcast.operators.ranking import number_rows
from panelcast.plans import inputs
from panelcast.reports.runs import mae_grid
from panelcast.sources import results
from panelcast.sources.feeds import Feeds, player_bucket_count
from panelcast.sources.schemas import FEATURE_TABLE, PREDICTIONS
from panelcast.sources.scratch import materialize_and_clean_up, materialize, short_lived
from panelcast.sources.stores import load_stores
from panelcast.sources.tables import write_table
from panelcast.sources.workspace import Workspace

_HOLDOUT_FORECAST_COLUMNS = (*PLAYER_WEEK_KEY, "position", "actual", "predicted")


def _build_holdout_experiment(
    spark: SparkSession, data_dir: str, holdout_season: int
) -> experiment.Experiment:
    return experiment.plan_holdout(
        inputs.build_features(spark, data_dir), holdout_season
    )


def _train_and_save(
    ws: Workspace,
    features_df: DataFrame,
    holdout_season: int,
    custom_estimators: Estimators | None = None,
) -> DataFrame:
    """Train and save results. Metrics mark a completed run, so remove them first and write last."""
    comparison = evaluation.compare_models(
        features_df, holdout_season, custom_estimators
    )
    results.withdraw_metrics(ws)
    run_concurrently(
        ws.spark,
        partial(results.save_predictions, ws, comparison.predictions),
        partial(results.save_importances, ws, comparison.importances),
    )
    results.save_metrics(ws, comparison.metrics)
    return comparison.metrics.orderBy("position", "model")


def full_run(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    seasons: Sequence[int] = SEASONS,
    holdout_season: int = HOLDOUT_SEASON,
    force: bool = False,
    skip_if_done: bool = False,
    estimators: Estimators | None = None,
) -> DataFrame:
    """Load the feeds, build features, train and evaluate all models, and return the holdout errors.

    Stored feeds are reused unless ``force`` is set; features and results are always overwritten.
    With ``skip_if_done`` and no ``force``, a workspace that already has metrics is left unchanged.
    Custom ``estimators`` are trained and reported alongside the four built-in models.
    """
    ws = Workspace(spark, workspace)
    if force or not skip_if_done or results.load_run(ws) is None:
        weekly, schedules, injuries = load_stores(ws, data_dir, seasons, force).values()
        n_buckets = player_bucket_count(weekly.rows)
        feeds = Feeds(
            weekly.rows, team_schedule(schedules.rows), injuries.rows, n_buckets
        )
        results.withdraw_metrics(ws)
        with short_lived(spark):
            features_df = table.export_feature_table(feeds, ws.features_csv)
            _train_and_save(ws, features_df, holdout_season, estimators)
    mae_df = mae_grid(results.load_run(ws), [*MODELS, *(estimators or ())])
    return mae_df.drop("run_id").orderBy("model_order")


def train_all_models(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    holdout_season: int = HOLDOUT_SEASON,
) -> DataFrame:
    """Cross-validate, refit and evaluate four regressors per position, and write the results."""
    ws = Workspace(spark, workspace)
    with short_lived(spark):
        return _train_and_save(
            ws, inputs.build_features(spark, data_dir), holdout_season
        )


def train_estimators(
    spark: SparkSession,
    data_dir: str,
    estimators: Estimators,
    workspace: str | None = None,
    holdout_season: int = HOLDOUT_SEASON,
) -> DataFrame:
    """Cross-validate, refit and evaluate named custom regressors, and return per-fold errors.

    They use the same folds and holdout set as the four built-in models. Each run replaces the
    previous edition of ``own_models`` with a new metrics JSON, predictions CSV and ``folds`` table.
    """
    with Workspace(spark, workspace).new_edition("own_models") as edition, short_lived(
        spark
    ):
        cv_experiment = experiment.plan_cross_validation(
            inputs.build_features(spark, data_dir), holdout_season
        )
        evaluation.report_skipped(cv_experiment)
        forecasts_df = forecast_with_estimators(cv_experiment, estimators)
        errors_df = evaluation.errors_by_fit(
            forecasts_df, cv_experiment, list(estimators)
        )
        saved_errors_df, *_ = run_concurrently(
            spark,
            partial(write_table, errors_df, edition.path("folds")),
            partial(
                results.save_metrics,
                edition,
                evaluation.model_metrics(forecasts_df, cv_experiment),
            ),
            partial(
                results.save_predictions, edition, evaluation.held_out(forecasts_df)
            ),
        )
    return saved_errors_df.orderBy("position", "model", "fold")


def train_on_stored_features(
    spark: SparkSession, workspace: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Run the training stage on the workspace's existing features CSV."""
    ws = Workspace(spark, workspace)
    features_df = results.load_features(ws)
    if features_df is None:
        raise FileNotFoundError(
            f"{ws.features_csv} is missing; build the features first."
        )
    with short_lived(spark):
        return _train_and_save(
            ws, materialize(features_df.select(*FEATURE_TABLE)), holdout_season
        )


def prediction_table(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    holdout_season: int = HOLDOUT_SEASON,
) -> DataFrame:
    """Forecast the holdout season with all four regressors, and write the predictions CSV."""
    forecasts_df = materialize_and_clean_up(
        spark,
        lambda: evaluation.forecast_with_all(
            _build_holdout_experiment(spark, data_dir, holdout_season)
        )[0],
    )
    results.save_predictions(Workspace(spark, workspace), forecasts_df)
    return forecasts_df.select(*PREDICTIONS)


def _save_models(ws: Workspace, features_df: DataFrame, holdout_season: int) -> None:
    holdout_experiment = experiment.plan_holdout(features_df, holdout_season)
    evaluation.report_skipped(holdout_experiment)
    with short_lived(ws.spark):
        store.save_models(holdout_experiment, ws.path("models"))


def _score_later_games(
    ws: Workspace, features_df: DataFrame, holdout_season: int
) -> DataFrame:
    post_holdout_df = features_df.filter(f"season > {holdout_season}")
    forecasts_df = store.score_with_saved(ws.spark, ws.path("models"), post_holdout_df)
    columns = (*PLAYER_WEEK_KEY, "position", "model", "actual", "predicted")
    return write_table(forecasts_df.select(*columns), ws.path("scored"))


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    holdout_season: int = HOLDOUT_SEASON,
) -> DataFrame:
    """Fit and save all models, then reload them and score the games after the holdout season."""
    ws = Workspace(spark, workspace)
    with short_lived(spark):
        features_df = inputs.build_features(spark, data_dir)
        _save_models(ws, features_df, holdout_season)
        return _score_later_games(ws, features_df, holdout_season)


def score_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    workspace: str,
    holdout_season: int = HOLDOUT_SEASON,
) -> DataFrame:
    """Score the games after the holdout season with the models saved in the workspace."""
    ws = Workspace(spark, workspace)
    with short_lived(spark):
        return _score_later_games(
            ws, inputs.build_features(spark, data_dir), holdout_season
        )


def feature_matrix(
    spark: SparkSession, data_dir: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Assemble position-specific feature vectors and labels for the training and holdout rows."""
    matrix_df = experiment.split_train_holdout(
        inputs.build_features(spark, data_dir), holdout_season
    )
    return matrix_df.select(
        *PLAYER_WEEK_KEY, "position", experiment.split_name(), "features", "label"
    )


def _load_unimputed_rows(
    spark: SparkSession, data_dir: str, holdout_season: int
) -> DataFrame:
    feeds = inputs.read_feeds(spark, data_dir)
    with table.scale_shuffle_partitions(feeds):
        return completion.build_unimputed_rows(
            table.unfilled_features(feeds), holdout_season
        )


def completed_feature_matrix(
    spark: SparkSession, data_dir: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Build the feature matrix for labeled rows, using low-rank instead of median imputation."""
    imputed_df = completion.impute_low_rank(
        _load_unimputed_rows(spark, data_dir, holdout_season)
    )
    split_col = experiment.split_name()
    return imputed_df.select(
        *PLAYER_WEEK_KEY, "position", split_col, "features", "label", "n_filled"
    )


def imputation_backtest(
    spark: SparkSession, data_dir: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Compare low-rank and median imputation on masked holdout values, per feature."""
    return completion.backtest_imputation(
        _load_unimputed_rows(spark, data_dir, holdout_season)
    )


def segment_eligibility(
    spark: SparkSession, data_dir: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Determine which positions have enough training rows to be modeled."""
    score_counts_df = table.count_imputed_scores(
        inputs.read_player_weeks(spark, data_dir)
    )
    return folds.eligibility(score_counts_df, holdout_season)


def chronological_index(
    spark: SparkSession, data_dir: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Assign chronological row numbers to each position's training rows."""
    train_df = folds.training_rows(
        inputs.read_player_weeks(spark, data_dir), holdout_season
    )
    return folds.in_time_order(train_df)


def time_series_folds(
    spark: SparkSession, data_dir: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Return the boundaries of each position's five expanding-window cross-validation folds."""
    train_df = folds.training_rows(
        inputs.read_player_weeks(spark, data_dir), holdout_season
    )
    return folds.expanding_folds(materialize(train_df))


def standard_scale(
    spark: SparkSession, data_dir: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Standardize each position's features using its training mean and standard deviation."""
    return experiment.standardize_features(
        inputs.build_features(spark, data_dir), holdout_season
    )


def ridge_alpha_search(
    spark: SparkSession, data_dir: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Compare ridge penalties for each position by exact leave-one-out MSE."""
    candidates_df = ridge.candidates(
        _build_holdout_experiment(spark, data_dir, holdout_season)
    )
    return candidates_df.select("position", "alpha", "loo_mse", "chosen")


def ridge_coefficients(
    spark: SparkSession, data_dir: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Return each position's ridge coefficients, in points per unit of each feature."""
    return ridge.coefficients(
        ridge.train(_build_holdout_experiment(spark, data_dir, holdout_season))
    ).drop("era")


def ridge_forecast(
    spark: SparkSession, data_dir: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Forecast the holdout season with one ridge regression per position."""
    return ridge.forecast(
        _build_holdout_experiment(spark, data_dir, holdout_season)
    ).select(*_HOLDOUT_FORECAST_COLUMNS)


def knn_forecast(
    spark: SparkSession, data_dir: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Forecast each holdout game from its ten nearest training neighbors at the same position."""
    forecasts_df = materialize_and_clean_up(
        spark,
        lambda: knn.forecast(
            _build_holdout_experiment(spark, data_dir, holdout_season)
        ),
    )
    return forecasts_df.select(*_HOLDOUT_FORECAST_COLUMNS)


def approx_knn_forecast(
    spark: SparkSession, data_dir: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Find ten similar past games for each holdout game, using a cheaper approximate kNN search."""
    holdout_experiment = _build_holdout_experiment(spark, data_dir, holdout_season)
    return materialize_and_clean_up(
        spark,
        lambda: knn.comparable_games(holdout_experiment, reach=knn.APPROXIMATE_REACH),
    )


def tree_forecast(
    spark: SparkSession, data_dir: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Forecast the holdout season with one regression tree per position."""
    fitted_trees = forest.train(
        _build_holdout_experiment(spark, data_dir, holdout_season), forest.DECISION_TREE
    )
    return forest.forecast(fitted_trees).select(*_HOLDOUT_FORECAST_COLUMNS)


def forest_forecast(
    spark: SparkSession, data_dir: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Forecast the holdout season with one 200-tree random forest per position."""
    fitted_forests = forest.train(
        _build_holdout_experiment(spark, data_dir, holdout_season), forest.RANDOM_FOREST
    )
    return forest.forecast(fitted_forests).select(*_HOLDOUT_FORECAST_COLUMNS)


def forest_importance(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    holdout_season: int = HOLDOUT_SEASON,
) -> DataFrame:
    """Rank each position's features by random forest importance and write the importances file."""
    fitted_forests = forest.train(
        _build_holdout_experiment(spark, data_dir, holdout_season), forest.RANDOM_FOREST
    )
    importances_df = forest.importances(fitted_forests).drop("era")
    results.save_importances(Workspace(spark, workspace), importances_df)
    return importances_df


def forecast_explanations(
    spark: SparkSession, data_dir: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Decompose each random forest holdout forecast into per-feature contributions, in points."""
    fitted_forests = forest.train(
        _build_holdout_experiment(spark, data_dir, holdout_season), forest.RANDOM_FOREST
    )
    return forest.explain(fitted_forests).drop("era")


def feature_influence(
    spark: SparkSession, data_dir: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Rank features by the magnitude of their contributions to random forest holdout forecasts."""
    return forest.influence(forecast_explanations(spark, data_dir, holdout_season))


def ridge_time_series_cv(
    spark: SparkSession, data_dir: str, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Run time series cross-validation for the ridge model and return per-fold errors."""
    features_df = inputs.build_features(spark, data_dir)
    cv_experiment = experiment.plan_cross_validation(
        features_df, holdout_season, with_holdout=False
    )
    return evaluation.fold_errors(ridge.forecast(cv_experiment))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the ridge model on each season, training on the preceding seasons."""
    backtest_experiment = experiment.plan_walk_forward(
        inputs.build_features(spark, data_dir)
    )
    return evaluation.era_errors(
        ridge.forecast(backtest_experiment), backtest_experiment
    ).selectExpr(
        "position", "era AS season", "n_train", "n_test", *evaluation.HOLDOUT_METRICS
    )


def next_game_forecast(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Forecast and rank players for the upcoming week with ridge models trained on all past games.

    Overwrites only that week under ``forecasts``; other weeks are preserved.
    """
    history_df, upcoming_df = inputs.build_coming_week(spark, data_dir)
    models = ridge.train(experiment.plan_full_history(history_df))
    forecasts_df = ridge.predict(experiment.unplayed_rows(upcoming_df), models).select(
        "player_id",
        "player_name",
        "position",
        "opponent_team",
        "season",
        "week",
        "predicted",
    )
    rank_order = [F.desc("predicted"), "player_id"]
    ranked_df = number_rows(
        forecasts_df, ["position"], rank_order, "position_rank", start=1
    )
    results.save_weekly_forecasts(Workspace(spark, workspace), ranked_df)
    return ranked_df
