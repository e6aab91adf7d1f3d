"""Experiment planning: split feature vectors into consecutive eras and define the models to fit.

The model for an era trains on all earlier eras of its position and is tested on that era. A
holdout test has two eras, cross-validation one per fold, and a backtest one per season. The
regressors fit all models of an experiment together, sharing each pass over the data.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.football import (
    COMMON_FEATURES,
    CV_FOLDS,
    FEATURES,
    HOLDOUT_SEASON,
    MIN_TRAINING_ROWS,
    PLAYER_WEEK_KEY,
    POSITION_FEATURES,
    POSITIONS,
    TARGET,
    TIME_ORDER,
)
from panelcast.models.folds import expanding_folds, training_rows
from panelcast.operators.moments import Moments, vector_moments
from panelcast.sources.scratch import materialize_for_join, create_local_table

ID_COLUMNS = ("player_id", "player_name", "season", "week", "position", "opponent_team")
FORECAST_COLUMNS = (
    "player_id",
    "player_name",
    "season",
    "week",
    "position",
    "era",
    "actual",
    "predicted",
)

# Era -1 is training-only, fold f is validated in era f, and the holdout sorts after every fold.
HOLDOUT_ERA = 2**31 - 1


class FitSpec(NamedTuple):
    """One model to fit. ``train`` holds the moments of its training vectors, label appended."""

    position: str
    era: int
    train: Moments

    @property
    def center(self) -> np.ndarray:
        return self.train.mean[:-1]

    @property
    def scale(self) -> np.ndarray:
        """Each feature's population standard deviation, or 1 if it is constant."""
        std = np.sqrt(np.diag(self.train.scatter)[:-1] / self.train.n)
        return np.where(std > 0, std, 1.0)

    @property
    def label_mean(self) -> float:
        return float(self.train.mean[-1])


class Experiment(NamedTuple):
    """A dataset and its fits. ``rows`` has ``ID_COLUMNS``, ``era``, ``features`` and ``label``."""

    rows: DataFrame
    fits: Sequence[FitSpec]

    def fit_table(self) -> DataFrame:
        """Return a lookup table of fits indexed by ``fit``, at most one per position and era."""
        rows = [
            (i, f.position, f.era, f.train.n, f.label_mean)
            for i, f in enumerate(self.fits)
        ]
        schema = "fit int, position string, era int, n_train bigint, train_mean double"
        return F.broadcast(create_local_table(self.rows.sparkSession, rows, schema))

    def test_rows(self) -> DataFrame:
        """Return the rows that belong to any fit's test set."""
        predicates = (
            f"(position = '{fit.position}' AND era = {fit.era})" for fit in self.fits
        )
        return self.rows.filter(" OR ".join(predicates) or "false")


def feature_vector(missing: str = "0D") -> Column:
    """Build the position-specific feature vector, replacing nulls with the SQL value ``missing``.

    Each feature list appears only once, which keeps the generated method small enough for the JIT.
    """

    def array_sql(names: Sequence[str]) -> str:
        return (
            "array(" + ", ".join(f"coalesce({name}, {missing})" for name in names) + ")"
        )

    position_groups: dict[Sequence[str], list[str]] = {}
    for position, names in POSITION_FEATURES.items():
        position_groups.setdefault(names[len(COMMON_FEATURES) :], []).append(
            f"'{position}'"
        )
    cases = (
        f"WHEN position IN ({', '.join(p)}) THEN {array_sql(cols)}"
        for cols, p in position_groups.items()
    )
    return F.expr(f"concat({array_sql(COMMON_FEATURES)}, CASE {' '.join(cases)} END)")


def feature_names() -> Column:
    """Return the feature names in the same order as :func:`feature_vector`."""
    cases = (
        f"WHEN '{pos}' THEN array{names}" for pos, names in POSITION_FEATURES.items()
    )
    return F.expr(f"CASE position {' '.join(cases)} END")


def build_design_matrix(
    features_df: DataFrame, era: Column, missing: str = "0D"
) -> DataFrame:
    """Project the feature table to the schema of ``Experiment.rows``."""
    return features_df.select(
        *ID_COLUMNS,
        era.alias("era"),
        feature_vector(missing).alias("features"),
        F.expr(f"{TARGET} AS label"),
    )


def plan_experiment(
    df: DataFrame, wanted: Callable[[FitSpec], bool], final_era: int | None = None
) -> Experiment:
    """Compute moments per position and era in one pass, keeping the fits that satisfy ``wanted``.

    ``final_era`` gets a fit even if it has no test rows.
    """
    labeled_df = df.withColumn("vector", F.expr("concat(features, array(label))"))
    summaries = vector_moments(labeled_df, ["position", "era"], "vector").collect()
    fits = []
    for position in POSITIONS:
        era_moments = {
            row.era: Moments.from_row(row)
            for row in summaries
            if row.position == position
        }
        cumulative = None
        for era in sorted({*era_moments, final_era} - {None}):
            if cumulative is not None:
                fits.append(FitSpec(position, era, cumulative))
            if era in era_moments:
                cumulative = (
                    era_moments[era]
                    if cumulative is None
                    else cumulative + era_moments[era]
                )
    return Experiment(df, [fit for fit in fits if wanted(fit)])


def has_enough_rows(fit: FitSpec) -> bool:
    return fit.train.n >= MIN_TRAINING_ROWS


def split_train_holdout(
    features_df: DataFrame, holdout_season: int = HOLDOUT_SEASON, missing: str = "0D"
) -> DataFrame:
    """Assign the training seasons to one era and the holdout to the next; drop later seasons."""
    era = F.expr(f"if(season < {holdout_season}, -1, {HOLDOUT_ERA})")
    return build_design_matrix(
        features_df.filter(f"season <= {holdout_season}"), era, missing
    )


def plan_holdout(
    features_df: DataFrame, holdout_season: int = HOLDOUT_SEASON
) -> Experiment:
    """Plan one model per eligible position, tested on the holdout season."""
    return plan_experiment(
        split_train_holdout(features_df, holdout_season), has_enough_rows, HOLDOUT_ERA
    )


def plan_full_history(features_df: DataFrame) -> Experiment:
    """Plan one model per eligible position, trained on all rows, to score :func:`unplayed_rows`."""
    return plan_experiment(
        build_design_matrix(features_df, F.lit(-1)), has_enough_rows, HOLDOUT_ERA
    )


def unplayed_rows(features_df: DataFrame) -> DataFrame:
    """Build the design matrix for upcoming games, in the era :func:`plan_full_history` predicts."""
    return build_design_matrix(features_df, F.lit(HOLDOUT_ERA))


def plan_walk_forward(features_df: DataFrame) -> Experiment:
    """Plan one model for each position and season with enough prior training rows."""
    return plan_experiment(
        build_design_matrix(features_df, F.col("season")), has_enough_rows
    )


def plan_cross_validation(
    features_df: DataFrame,
    holdout_season: int = HOLDOUT_SEASON,
    n_folds: int = CV_FOLDS,
    with_holdout: bool = True,
) -> Experiment:
    """Plan one model per eligible position and fold, optionally with one more for the holdout."""
    boundary_fields = ", ".join(f"first_{name} AS {name}" for name in TIME_ORDER)
    boundaries_df = (
        expanding_folds(training_rows(features_df, holdout_season), n_folds)
        .groupBy("position")
        .agg(F.expr(f"collect_list(struct({boundary_fields})) AS cuts"))
    )
    folds_started_sql = (
        f"size(filter(cuts, cut -> cut <= struct({', '.join(TIME_ORDER)})))"
    )
    era = F.expr(
        f"if(season = {holdout_season}, {HOLDOUT_ERA}, {folds_started_sql} - 1)"
    )
    last_season = holdout_season if with_holdout else holdout_season - 1
    df = build_design_matrix(
        features_df.filter(f"season <= {last_season}").join(
            materialize_for_join(boundaries_df), "position"
        ),
        era,
    )
    return plan_experiment(df, lambda fit: True, HOLDOUT_ERA if with_holdout else None)


def split_name() -> Column:
    """Return a ``split`` column that labels each row 'train' or 'holdout'."""
    return F.expr(f"if(era = {HOLDOUT_ERA}, 'holdout', 'train') AS split")


def standardize_features(
    features_df: DataFrame, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Convert training and holdout features to z-scores using per-position training statistics.

    Features that the position's models do not use are null.
    """
    df, fits = plan_experiment(
        split_train_holdout(features_df, holdout_season), lambda fit: True, HOLDOUT_ERA
    )

    def get_feature_indices(position: str) -> list[int | None]:
        names = POSITION_FEATURES[position]
        return [names.index(name) if name in names else None for name in FEATURES]

    scalers_df = create_local_table(
        df.sparkSession,
        [
            (fit.position, get_feature_indices(fit.position), fit.center, fit.scale)
            for fit in fits
        ],
        "position string, places array<int>, center array<double>, scale array<double>",
    )
    scaled_sql = (
        "transform(places, i -> (features[i] - center[i]) / scale[i]) AS scaled"
    )
    joined_df = df.join(F.broadcast(scalers_df), "position").selectExpr("*", scaled_sql)
    columns = (F.expr(f"get(scaled, {i}) AS {name}") for i, name in enumerate(FEATURES))
    return joined_df.select(*PLAYER_WEEK_KEY, "position", split_name(), *columns)
