"""Brute-force reference implementations used to verify the distributed models."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from panelcast.football import POSITION_FEATURES, TARGET

ALPHAS = [0.1, 1.0, 10.0, 100.0]

Model = Callable[[pd.DataFrame, pd.DataFrame], np.ndarray]


def iter_holdout_splits(
    features: pd.DataFrame,
) -> Iterator[tuple[str, pd.DataFrame, pd.DataFrame]]:
    """Yield each eligible position with its time-ordered training rows and its holdout rows."""
    for position, group in features.sort_values(
        ["season", "week", "player_id"]
    ).groupby("position"):
        train = group[group.season < 2024]
        if len(train) >= 100:
            yield position, train, group[group.season == 2024]


def split_time_series_folds(
    train: pd.DataFrame,
) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    fold_size = len(train) // 6
    starts = range(len(train) - 5 * fold_size, len(train), fold_size)
    return [
        (train.iloc[:start], train.iloc[start : start + fold_size]) for start in starts
    ]


def standardize_features(train: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    feature_cols = list(POSITION_FEATURES[train.position.iloc[0]])
    x_train = train[feature_cols].fillna(0)
    std = x_train.std(ddof=0).where(x_train.nunique() > 1, 1)
    return ((df[feature_cols].fillna(0) - x_train.mean()) / std).to_numpy()


def solve_ridge(x: np.ndarray, y: np.ndarray, alpha: float) -> np.ndarray:
    """Return the ridge regression intercept followed by the coefficients."""
    design = np.column_stack([np.ones(len(x)), x])
    return np.linalg.solve(
        design.T @ design + np.diag([0] + [alpha] * x.shape[1]), design.T @ y
    )


def compute_leave_one_out_errors(train: pd.DataFrame) -> list[float]:
    x = standardize_features(train, train)
    y = train[TARGET].to_numpy()

    def compute_squared_error(index: int, alpha: float) -> float:
        weights = solve_ridge(np.delete(x, index, axis=0), np.delete(y, index), alpha)
        return (weights[0] + x[index] @ weights[1:] - y[index]) ** 2

    return [
        np.mean([compute_squared_error(index, alpha) for index in range(len(y))])
        for alpha in ALPHAS
    ]


def fit_best_ridge(train: pd.DataFrame) -> np.ndarray:
    alpha = ALPHAS[np.argmin(compute_leave_one_out_errors(train))]
    return solve_ridge(
        standardize_features(train, train), train[TARGET].to_numpy(), alpha
    )


def ridge(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    weights = fit_best_ridge(train)
    return weights[0] + standardize_features(train, test) @ weights[1:]


def predict_least_squares(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    mean = train[TARGET].mean()
    weights, *_ = np.linalg.lstsq(
        standardize_features(train, train), train[TARGET] - mean, rcond=1e-9
    )
    return mean + standardize_features(train, test) @ weights


def compute_pairwise_distances(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    x_train = standardize_features(train, train)
    return np.array(
        [
            np.linalg.norm(x_train - row, axis=1)
            for row in standardize_features(train, test)
        ]
    )


def knn(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    def predict(distances: np.ndarray) -> float:
        nearest = np.argsort(distances, kind="stable")[:10]
        weights = (
            distances[nearest] == 0 if distances.min() == 0 else 1 / distances[nearest]
        )
        return np.average(train[TARGET].to_numpy()[nearest], weights=weights)

    return np.array(
        [predict(distances) for distances in compute_pairwise_distances(train, test)]
    )


def compute_error_metrics(
    model: Model, train: pd.DataFrame, test: pd.DataFrame
) -> dict[str, float]:
    errors = model(train, test) - test[TARGET].to_numpy()
    return {
        "mae": np.abs(errors).mean(),
        "rmse": np.sqrt(np.square(errors).mean()),
        "r2": 1 - np.square(errors).mean() / test[TARGET].var(ddof=0),
        "relative_mae": np.abs(errors).mean() / train[TARGET].mean(),
    }


def fold_errors(model: Model, train: pd.DataFrame) -> pd.DataFrame:
    """Return per-fold error metrics, with the cross-validation summary repeated on every row."""
    metrics = pd.DataFrame(
        [compute_error_metrics(model, *fold) for fold in split_time_series_folds(train)]
    )
    return metrics.drop(columns="relative_mae").assign(
        cv_mae_mean=metrics.mae.mean(),
        cv_mae_std=metrics.mae.std(ddof=0),
        cv_rmse_mean=metrics.rmse.mean(),
        cv_r2_mean=metrics.r2.mean(),
    )


def predict_holdout(model: Model, features: pd.DataFrame) -> pd.DataFrame:
    return pd.concat(
        test[["player_id", "season", "week", "position"]].assign(
            actual=test[TARGET], predicted=model(train, test)
        )
        for _, train, test in iter_holdout_splits(features)
    )
