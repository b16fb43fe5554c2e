"""Shared helpers for writing and reporting job results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtape.config import ASSET_PARAM_KEYS
from moodtape.models import anomalies
from moodtape.operators import correlation, performance, strategy
from moodtape.sources.outputs import Outputs


def report_correlations(days: DataFrame, outputs: Outputs, name: str) -> DataFrame:
    """Write each asset's correlation coefficients and report a formatted summary."""
    coefficients = outputs.store(name, correlation.compute_correlations(days))
    outputs.report(name, correlation.format_correlations(coefficients), "Correlations")
    return coefficients


def report_anomalies(days: DataFrame, outputs: Outputs, prefix: str = "") -> DataFrame:
    """Write the anomaly-labelled days, plus separate tables of normal and outlier days."""
    daily_features = days.select("asset", "date", "avg_sentiment", "close", "ret")
    labelled = outputs.store(
        f"{prefix}anomalies", anomalies.label_anomalies(daily_features)
    )
    for name, label in (
        ("normal_days", strategy.NORMAL),
        ("outlier_days", strategy.OUTLIER),
    ):
        subset = labelled.filter(F.col("anomaly") == label)
        outputs.store(prefix + name, subset.select("asset", "date", "close"))
    return labelled


def report_metrics(
    curves: DataFrame,
    outputs: Outputs,
    name: str,
    keys: Sequence[str] = ASSET_PARAM_KEYS,
) -> DataFrame:
    """Write each backtest's metrics and report a formatted summary of the main ones."""
    metrics = outputs.store(name, performance.compute_strategy_metrics(curves, keys))
    outputs.report(name, performance.format_metrics(metrics, keys), "Strategy results")
    return metrics
