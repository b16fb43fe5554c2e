"""Naive reference implementations for testing logic that can't be expressed in SQL."""

import numpy as np
import pandas as pd

from moodtape.config import Setting


def alerts_and_positions(
    days: pd.DataFrame, params: Setting
) -> tuple[np.ndarray, np.ndarray]:
    """Compute daily alerts and positions, handling each strategy mode explicitly."""
    sentiment, proba, anomaly = (
        np.asarray(days[c]) for c in ("avg_sentiment", "proba", "anomaly")
    )
    alerts = (
        (sentiment < params.sentiment_threshold) | (anomaly == -1)
    ) & params.use_alerts
    long_masks = {(True, False): alerts, (True, True): ~alerts}
    long_allowed = long_masks.get((params.use_alerts, params.enable_short), True)
    is_short = (sentiment < params.short_threshold) & params.enable_short
    return alerts, np.where(
        is_short, -1, (proba > params.proba_threshold) & long_allowed
    )


def sharpe(returns: np.ndarray) -> float:
    """Compute the annualized Sharpe ratio of daily returns."""
    return returns.mean() / returns.std(ddof=1) * 252**0.5 if np.ptp(returns) else 0.0


def roc_auc(scores: pd.Series, targets: pd.Series) -> float:
    """Compute ROC AUC by comparing every positive sample with every negative sample."""
    positives = scores[targets == 1].to_numpy()
    negatives = scores[targets == 0].to_numpy()
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def isolation_scores(
    points: np.ndarray, n_trees: int, rng: np.random.Generator
) -> np.ndarray:
    """Compute isolation forest scores for up to 256 points, building the trees recursively."""

    def average_path_length(size: int) -> float:
        if size <= 2:
            return size - 1
        return 2 * (np.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size

    def isolate(rows: np.ndarray, depth: int) -> None:
        varying_features = np.flatnonzero(np.ptp(points[rows], axis=0))
        if depth == np.ceil(np.log2(len(points))) or not varying_features.size:
            path_lengths[rows] += depth + average_path_length(len(rows))
            return
        values = points[rows, rng.choice(varying_features)]
        left = values <= rng.uniform(values.min(), values.max())
        isolate(rows[left], depth + 1)
        isolate(rows[~left], depth + 1)

    path_lengths = np.zeros(len(points))
    for _ in range(n_trees):
        isolate(np.arange(len(points)), 0)
    return 2 ** -(path_lengths / n_trees / average_path_length(len(points)))


def random_forest_predict(
    x_train: np.ndarray,
    y_train: np.ndarray,
    x_test: np.ndarray,
    n_trees: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a random forest recursively and return `x_test` probabilities and feature importances."""

    def weighted_gini(rows: np.ndarray) -> float:
        n_positive = y_train[rows].sum()
        return 2 * n_positive * (len(rows) - n_positive) / len(rows)

    def split_node(rows: np.ndarray, test_rows: np.ndarray, gains: np.ndarray) -> None:
        varying_features = rng.permutation(
            np.flatnonzero(np.ptp(x_train[rows], axis=0))
        )
        if weighted_gini(rows) == 0 or not varying_features.size:
            votes[test_rows] += y_train[rows].mean()
            return
        candidates = []
        for feature in varying_features[: int(x_train.shape[1] ** 0.5)]:
            values = np.unique(x_train[rows, feature])
            for threshold in (values[1:] + values[:-1]) / 2:
                left = x_train[rows, feature] <= threshold
                candidates.append(
                    (
                        weighted_gini(rows[left]) + weighted_gini(rows[~left]),
                        feature,
                        threshold,
                    )
                )
        child_impurity, feature, threshold = min(
            candidates, key=lambda candidate: candidate[0]
        )
        gains[feature] += weighted_gini(rows) - child_impurity
        for compare in (np.less_equal, np.greater):
            child_test_rows = test_rows[compare(x_test[test_rows, feature], threshold)]
            split_node(
                rows[compare(x_train[rows, feature], threshold)], child_test_rows, gains
            )

    votes = np.zeros(len(x_test))
    gains = np.zeros((n_trees, x_train.shape[1]))
    for tree_gains in gains:
        split_node(
            rng.integers(len(x_train), size=len(x_train)),
            np.arange(len(x_test)),
            tree_gains,
        )
    return votes / n_trees, (gains / gains.sum(axis=1, keepdims=True)).mean(axis=0)
