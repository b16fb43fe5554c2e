"""Predict the probability of a next-day price increase with one random forest per series.

After Breiman, "Random Forests", 2001: fully grown Gini trees on bootstrap samples, considering
sqrt(n_features) features per split. Every series uses the same seed and is sorted by date, so
results are reproducible.
"""

import math
from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtape.cluster import register_module_by_value
from moodtape.config import ASSET_KEYS, N_TREES, SEED
from moodtape.models.trees import (
    FOREST_COLUMNS,
    LEAF,
    Forest,
    Level,
    interpolate_threshold,
    grow_forest,
)
from moodtape.operators.per_series import (
    apply_models,
    extend_series,
    to_matrix,
    summarize_series,
)

register_module_by_value(__name__)

# The anomaly label is fitted on the whole series, so forecasts exclude it to avoid look-ahead bias.
FORECAST_FEATURES = ("avg_sentiment", "sentiment_change", "ret")
FEATURES = (*FORECAST_FEATURES, "anomaly")


class _GiniSplitter:
    """Draws bootstrap samples from a series and chooses tree splits by Gini impurity.

    A sample is a (tree, day) pair, weighted by its bootstrap count. Per feature, its rank, weight
    and target are packed into one integer, since sorting integers directly is several times faster
    than an argsort. `gains` accumulates the impurity decrease per tree and feature.
    """

    def __init__(self, days: pa.Table, features: Sequence[str]) -> None:
        points = to_matrix(days, features)
        n_days = days.num_rows
        self.rng = np.random.default_rng(SEED)
        bootstrap_indices = self.rng.integers(n_days, size=(N_TREES, n_days))
        counts = np.bincount(
            (bootstrap_indices + n_days * np.arange(N_TREES)[:, None]).ravel()
        )
        self.trees, rows = np.divmod(np.flatnonzero(counts), n_days)
        self.points = points[rows]
        target = days["target"].to_numpy()[rows]
        self.weight = counts[counts > 0]
        self.ups = self.weight * target
        self.orders = np.array(list(permutations(range(len(features)))))
        self.gains = np.zeros((N_TREES, len(features)))

        self.by_rank = np.sort(points, axis=0)
        ranks = np.column_stack(list(map(np.searchsorted, self.by_rank.T, points.T)))
        self.rank_shift = int(self.weight.max()).bit_length() + 1
        self.node_shift = self.rank_shift + n_days.bit_length()
        self.packed = (ranks << self.rank_shift)[rows] | (self.weight << 1 | target)[
            :, None
        ]

    def fit(self) -> Forest:
        """Fit the forest. Each leaf stores its fraction of positive samples."""
        return grow_forest(self.points, self.trees, self._decide)

    def _decide(self, level: Level) -> tuple[np.ndarray, np.ndarray]:
        """Choose each impure node's best split among a random subset of non-constant features."""
        weight = np.bincount(level.nodes, self.weight[level.samples]).astype(int)
        positives = np.bincount(level.nodes, self.ups[level.samples]).astype(int)
        feature = np.full(level.width, LEAF)
        value = positives / weight
        best_gain = np.full(level.width, -1.0)
        tries_left = ((positives > 0) & (positives < weight)) * math.isqrt(
            self.points.shape[1]
        )
        for candidate in self.orders[
            self.rng.integers(len(self.orders), size=level.width)
        ].T:
            active = np.flatnonzero(tries_left)
            if not active.size:
                break
            gain, threshold = self._best_cuts(
                level.only(tries_left > 0),
                candidate[active],
                weight[active],
                positives[active],
            )
            tries_left[active] -= gain >= 0
            is_better = gain > best_gain[active]
            improved = active[is_better]
            feature[improved], value[improved], best_gain[improved] = (
                candidate[improved],
                threshold[is_better],
                gain[is_better],
            )

        tree_ids = np.empty(level.width, int)
        tree_ids[level.nodes] = self.trees[level.samples]
        flat_indices = tree_ids * self.gains.shape[1] + feature
        np.add.at(self.gains.ravel(), flat_indices, np.maximum(best_gain, 0))
        return feature, value

    def _best_cuts(
        self,
        level: Level,
        feature: np.ndarray,
        weight: np.ndarray,
        positives: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best gain on its `feature` (-inf if constant) and split threshold."""
        sorted_keys = np.sort(
            level.nodes << self.node_shift | level.pick(self.packed, feature)
        )
        nodes = sorted_keys >> self.node_shift
        rank_keys = sorted_keys >> self.rank_shift
        sample_weight = (sorted_keys & ((1 << self.rank_shift) - 1)) >> 1
        node_weight = weight[nodes]
        left_weight = sample_weight.cumsum() - (weight.cumsum() - weight)[nodes]
        residual_sum = (
            (sample_weight * ((sorted_keys & 1) * node_weight - positives[nodes]))
            .cumsum()
            .astype(float)
        )
        score = (
            residual_sum
            * residual_sum
            / np.maximum(left_weight * (node_weight - left_weight), 1)
        )
        score[:-1][rank_keys[:-1] == rank_keys[1:]] = -np.inf
        ends = np.flatnonzero(left_weight == node_weight)
        score[ends] = -np.inf

        starts = np.concatenate(([0], ends[:-1] + 1))
        best_score = np.maximum.reduceat(score, starts)
        best_indices = np.flatnonzero(score == best_score[nodes])
        last_left = best_indices[best_indices.searchsorted(starts)]
        boundary_keys = sorted_keys.take([last_left, last_left + 1], mode="clip")
        low, high = self.by_rank[
            boundary_keys % (1 << self.node_shift) >> self.rank_shift, feature
        ]
        return 2 * best_score / weight, interpolate_threshold(low, high, 0.5)


def with_fitted_proba(days: DataFrame, keys: Sequence[str] = ASSET_KEYS) -> DataFrame:
    """Add in-sample predictions as `proba`. They measure fit, not forecast accuracy."""

    def score_in_sample(series: pa.Table) -> dict:
        return {
            "proba": _GiniSplitter(series, FEATURES)
            .fit()
            .predict(to_matrix(series, FEATURES))
        }

    return extend_series(days, keys, score_in_sample, "proba double")


def compute_feature_importances(days: DataFrame) -> DataFrame:
    """Return Gini importances of the `with_fitted_proba` forests, for assets with both classes."""

    def compute_importances(series: pa.Table) -> dict:
        splitter = _GiniSplitter(series, FEATURES)
        splitter.fit()
        gains = splitter.gains[splitter.gains.any(axis=1)]
        importances = (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0) / max(
            len(gains), 1
        )
        has_both_classes = len(series["target"].unique()) == 2
        return {
            "n_rows": series.num_rows,
            "shares": importances if has_both_classes else None,
        }

    train_df = days.select("asset", "date", "target", *FEATURES)
    fitted = summarize_series(
        train_df, ASSET_KEYS, compute_importances, "n_rows bigint, shares array<double>"
    )
    importance_map = F.map_from_arrays(F.lit(list(FEATURES)), "shares")
    exploded = fitted.select(
        "*", F.explode(importance_map).alias("feature", "importance")
    )
    return exploded.select("asset", "feature", "n_rows", "importance")


def fit_direction_models(days: DataFrame) -> DataFrame:
    """Fit a random forest per asset and return each as a storable row with its `n_train`."""

    def fit(series: pa.Table) -> dict:
        forest = _GiniSplitter(series, FORECAST_FEATURES).fit()
        return {"n_train": series.num_rows, **forest._asdict()}

    train_df = days.select("asset", "date", "target", *FORECAST_FEATURES)
    return summarize_series(
        train_df, ASSET_KEYS, fit, f"n_train bigint, {FOREST_COLUMNS}"
    )


def forecast(days: DataFrame, models: DataFrame) -> DataFrame:
    """Add `n_train` and `proba` for the assets that have a stored model."""

    def score(series: pa.Table, model: pa.Table) -> dict:
        proba = Forest.from_row(model).predict(to_matrix(series, FORECAST_FEATURES))
        return {
            "n_train": np.full(series.num_rows, model["n_train"][0].as_py()),
            "proba": proba,
        }

    return apply_models(days, models, ASSET_KEYS, score, "n_train bigint, proba double")


def walk_forward(days: DataFrame, min_train_days: int) -> DataFrame:
    """Add `n_train` and `proba` from a forest refitted monthly on an expanding window.

    A day is in a month's training set if its `next_date`, when its target becomes known, precedes
    that month. Rows are replicated to every fold that uses them, so each fit is a separate group
    and a long history is spread over many tasks. Months with too little history are dropped.
    """
    row_month = F.trunc("date", "month")
    fold_keys = ["asset", "month"]
    folds = (
        days.withColumn(
            "months", F.collect_set(row_month).over(Window.partitionBy("asset"))
        )
        .select(*days.columns, F.explode("months").alias("month"))
        .withColumn("trains", F.col("next_date") < F.col("month"))
        .filter(F.col("trains") | (row_month == F.col("month")))
        .withColumn(
            "n_train", F.count_if("trains").over(Window.partitionBy(*fold_keys))
        )
        .filter(F.col("n_train") >= max(min_train_days, 1))
    )

    def score_month(series: pa.Table) -> dict:
        is_train = series["trains"].to_numpy()
        forest = _GiniSplitter(series.filter(is_train), FORECAST_FEATURES).fit()
        proba = np.full(series.num_rows, np.nan)
        proba[~is_train] = forest.predict(
            to_matrix(series, FORECAST_FEATURES)[~is_train]
        )
        return {"proba": proba}

    scored = extend_series(folds, fold_keys, score_month, "proba double")
    return scored.filter(~F.col("trains")).drop("month", "trains")
