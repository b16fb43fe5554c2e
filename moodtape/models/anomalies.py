"""Detect anomalous days with one isolation forest per series.

After Liu, Ting and Zhou, "Isolation Forest", ICDM 2008: outliers take fewer random splits to
isolate than inliers. Every series uses the same seed and is sorted by date, so results are
independent of row order, partitioning and the other series.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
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
from moodtape.operators.strategy import NORMAL, OUTLIER

register_module_by_value(__name__)

FEATURES = ("avg_sentiment", "ret")
DAYS_PER_TREE = 256
CONTAMINATION = 0.1

_SCORE_COLUMNS = "anomaly_score double, cutoff double"


def _average_path_length(n_samples: np.ndarray) -> np.ndarray:
    """Return the expected number of random splits needed to isolate one of `n_samples` points."""
    harmonic = np.log(np.maximum(n_samples - 1, 1)) + np.euler_gamma
    return np.where(
        n_samples > 2, 2 * harmonic - 2 * (n_samples - 1) / n_samples, n_samples - 1.0
    )


def _fit_isolation_forest(points: np.ndarray) -> Forest:
    """Fit an isolation forest whose leaves store path lengths normalised by the expected length."""
    rng = np.random.default_rng(SEED)
    n_samples = min(DAYS_PER_TREE, len(points))
    rows = np.tile(np.arange(len(points)), (N_TREES, 1))
    samples = points[
        (
            rows
            if n_samples == len(points)
            else rng.permuted(rows, axis=1)[:, :n_samples]
        ).ravel()
    ]
    max_depth = math.ceil(math.log2(n_samples))
    expected_length = _average_path_length(np.array(n_samples))

    def choose_splits(level: Level) -> tuple[np.ndarray, np.ndarray]:
        lows = np.full((len(FEATURES), level.width), np.inf)
        highs = -lows
        for values, low, high in zip(samples.T, lows, highs):
            level_values = values[level.samples]
            np.minimum.at(low, level.nodes, level_values)
            np.maximum.at(high, level.nodes, level_values)
        feature = (rng.random(lows.shape) + (lows < highs)).argmax(axis=0)
        low = feature.choose(lows)
        high = feature.choose(highs)
        can_split = (low < high) & (level.depth < max_depth)
        path_length = level.depth + _average_path_length(np.bincount(level.nodes))
        threshold = interpolate_threshold(low, high, rng.random(level.width))
        leaf_value = path_length / expected_length if n_samples > 1 else 1.0
        return np.where(can_split, feature, LEAF), np.where(
            can_split, threshold, leaf_value
        )

    return grow_forest(samples, np.repeat(np.arange(N_TREES), n_samples), choose_splits)


def _compute_anomaly_scores(forest: Forest, days: pa.Table) -> np.ndarray:
    return 2.0 ** -forest.predict(to_matrix(days, FEATURES))


def _fit_with_cutoff(days: pa.Table) -> tuple[Forest, np.ndarray, float]:
    forest = _fit_isolation_forest(to_matrix(days, FEATURES))
    scores = _compute_anomaly_scores(forest, days)
    return forest, scores, np.quantile(scores, 1 - CONTAMINATION)


def _with_anomaly_label(scored: DataFrame) -> DataFrame:
    is_outlier = F.col("anomaly_score") > F.col("cutoff")
    return scored.withColumn("anomaly", F.when(is_outlier, OUTLIER).otherwise(NORMAL))


def label_anomalies(days: DataFrame, keys: Sequence[str] = ASSET_KEYS) -> DataFrame:
    """Add `anomaly_score` and `anomaly`, which is -1 for the top 10% of scores in each series."""

    def score_in_sample(series: pa.Table) -> dict:
        _, scores, cutoff = _fit_with_cutoff(series)
        return {"anomaly_score": scores, "cutoff": np.full(len(scores), cutoff)}

    return _with_anomaly_label(
        extend_series(days, keys, score_in_sample, _SCORE_COLUMNS)
    ).drop("cutoff")


def fit_anomaly_models(days: DataFrame) -> DataFrame:
    """Fit an isolation forest per asset and return each as a storable row with its `cutoff`."""

    def fit(series: pa.Table) -> dict:
        forest, _, cutoff = _fit_with_cutoff(series)
        return {"cutoff": cutoff, **forest._asdict()}

    train_df = days.select("asset", "date", *FEATURES)
    return summarize_series(
        train_df, ASSET_KEYS, fit, f"cutoff double, {FOREST_COLUMNS}"
    )


def detect_anomalies(days: DataFrame, models: DataFrame) -> DataFrame:
    """Add `anomaly_score`, `cutoff` and `anomaly` for the assets that have a stored model."""

    def score(series: pa.Table, model: pa.Table) -> dict:
        cutoff = np.full(series.num_rows, model["cutoff"][0].as_py())
        return {
            "anomaly_score": _compute_anomaly_scores(Forest.from_row(model), series),
            "cutoff": cutoff,
        }

    return _with_anomaly_label(
        apply_models(days, models, ASSET_KEYS, score, _SCORE_COLUMNS)
    )
