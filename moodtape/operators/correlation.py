"""Correlations between sentiment and prices, with significance tests and confidence intervals."""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtape.cluster import materialize, register_module_by_value
from moodtape.config import ASSET_KEYS, SEED
from moodtape.functions.formatting import format_decimal
from moodtape.functions.performance import date_ordered_window
from moodtape.functions.stats import (
    correlation_p_value,
    mean_rank,
    pearson,
    snap_to_zero,
)
from moodtape.operators.per_series import extend_series, to_matrix, summarize_series
from moodtape.operators.ranking import with_row_number, with_running_min

register_module_by_value(__name__)

COEFFICIENTS = ("pearson_close", "pearson_ret", "spearman_close", "spearman_ret")
_CORRELATION_COLUMNS = ("avg_sentiment", "ret")

# Bootstrap resamples are drawn in blocks of about this many rows to bound memory use per task.
_DRAWS_PER_BLOCK = 1_000_000


def compute_correlations(days: DataFrame) -> DataFrame:
    """Compute per-asset Pearson and Spearman correlations of sentiment with close and return."""
    ranks = {
        f"{c}_rank": mean_rank(c, ASSET_KEYS) for c in ("avg_sentiment", "close", "ret")
    }
    ranked_df = days.withColumns(ranks)
    return ranked_df.groupBy("asset").agg(
        F.count("*").alias("n_days"),
        pearson("avg_sentiment", "close").alias("pearson_close"),
        pearson("avg_sentiment", "ret").alias("pearson_ret"),
        pearson("avg_sentiment_rank", "close_rank").alias("spearman_close"),
        pearson("avg_sentiment_rank", "ret_rank").alias("spearman_ret"),
    )


def format_correlations(report_df: DataFrame) -> DataFrame:
    """Format the coefficients from `compute_correlations` as strings with four decimal places."""
    return report_df.select(
        "asset", "n_days", *[format_decimal(name, 4) for name in COEFFICIENTS]
    )


def compute_lagged_correlations(features_df: DataFrame, max_lag: int = 5) -> DataFrame:
    """Correlate sentiment with the return `lag` rows later, for each asset and lag."""
    lags = range(-max_lag, max_lag + 1)
    shifted_returns = F.array(
        *[F.lead("ret", lag).over(date_ordered_window(ASSET_KEYS)) for lag in lags]
    )
    pairs_df = (
        features_df.withColumn("shifted", shifted_returns)
        .select("asset", "avg_sentiment", F.posexplode("shifted").alias("place", "ret"))
        .dropna()
    )
    return pairs_df.groupBy("asset", (F.col("place") - max_lag).alias("lag")).agg(
        F.count("*").alias("n_pairs"), pearson("avg_sentiment", "ret").alias("pearson")
    )


def _pearson_by_row(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the row-wise Pearson correlation of `x` and `y`; NaN where either row is constant."""
    has_variance = (x != x[:, :1]).any(axis=1) & (y != y[:, :1]).any(axis=1)
    x, y = x - x.mean(axis=1, keepdims=True), y - y.mean(axis=1, keepdims=True)
    xy, xx, yy = (np.einsum("ij,ij->i", a, b) for a, b in ((x, y), (x, x), (y, y)))
    return np.clip(xy / np.sqrt(np.where(has_variance, xx * yy, np.nan)), -1, 1)


def _correlate_windows(days: pa.Table, span: int) -> dict:
    coefficients = {
        name: np.full(days.num_rows, np.nan) for name in ("pearson", "spearman")
    }
    if days.num_rows >= span:
        windows = sliding_window_view(
            to_matrix(days, _CORRELATION_COLUMNS).T.copy(), span, axis=1
        )
        # The count of smaller values minus larger values is linear in mean rank and avoids a sort.
        ranks = sum(np.sign(windows - windows[..., [i]]) for i in range(span))
        coefficients["pearson"][span - 1 :] = _pearson_by_row(*windows)
        coefficients["spearman"][span - 1 :] = _pearson_by_row(*ranks)
    return coefficients


def compute_rolling_correlations(days: DataFrame, span: int = 30) -> DataFrame:
    """Compute rolling Pearson and Spearman correlations of sentiment and return over `span` rows.

    Window functions can't rank within a sliding frame, and replicating each row into every window
    that contains it is far more expensive than ranking the series in NumPy.
    """
    from_date = (
        F.lag("date", span - 1).over(date_ordered_window(ASSET_KEYS)).alias("from_date")
    )
    series_df = days.select("asset", "date", from_date, *_CORRELATION_COLUMNS)
    correlate = partial(_correlate_windows, span=span)
    rolling_df = extend_series(
        series_df, ASSET_KEYS, correlate, "pearson double, spearman double"
    )
    coefficients = [
        snap_to_zero(F.nanvl(c, F.lit(None))).alias(c) for c in ("pearson", "spearman")
    ]
    return rolling_df.dropna(subset="from_date").select(
        "asset", "date", "from_date", *coefficients
    )


def _correlate_with_returns(days: DataFrame, min_days: int) -> DataFrame:
    summary_df = days.groupBy("asset").agg(
        F.count("*").alias("n_days"),
        pearson("avg_sentiment", "ret").alias("pearson_ret"),
    )
    return summary_df.filter(F.col("n_days") >= min_days).dropna(subset="pearson_ret")


def compute_significance(
    days: DataFrame, min_days: int = 10, max_q: float = 0.05
) -> DataFrame:
    """Test each asset's sentiment-return correlation, correcting for multiple comparisons.

    `q_value` follows Benjamini and Hochberg (1995), which limits the false discovery rate among
    assets flagged `significant` to `max_q`.
    """
    p_value = correlation_p_value(F.col("pearson_ret"), F.col("n_days"))
    p_values_df = materialize(
        _correlate_with_returns(days, min_days).withColumn("p_value", p_value)
    )
    ranked_df = with_row_number(p_values_df, [], ["p_value", "asset"])
    adjusted_p_value = F.col("p_value") * (F.col("group_size") / F.col("place"))
    q_values_df = with_running_min(
        ranked_df, [F.desc("place")], adjusted_p_value, "q_value"
    )
    is_significant = (F.col("q_value") < max_q).alias("significant")
    return q_values_df.select(*p_values_df.columns, "q_value", is_significant)


def _bootstrap_series_interval(
    days: pa.Table, resamples: int, confidence: float
) -> dict:
    (sentiment, returns), rng = to_matrix(
        days, _CORRELATION_COLUMNS
    ).T, np.random.default_rng(SEED)
    block_size = max(1, _DRAWS_PER_BLOCK // days.num_rows)
    coefficients = np.empty(resamples)
    for block in np.split(coefficients, range(block_size, resamples, block_size)):
        sample_idx = rng.integers(days.num_rows, size=(len(block), days.num_rows))
        block[:] = _pearson_by_row(sentiment[sample_idx], returns[sample_idx])
    valid = coefficients[~np.isnan(coefficients)]
    tail_prob = (1 - confidence) / 2
    low, high = (
        np.quantile(valid, [tail_prob, 1 - tail_prob]) if valid.size else (None, None)
    )
    return {"ci_low": low, "ci_high": high}


def compute_bootstrap_intervals(
    days: DataFrame, resamples: int = 1000, confidence: float = 0.9, min_days: int = 30
) -> DataFrame:
    """Compute a percentile bootstrap interval for each asset's sentiment-return correlation."""
    pairs_df = materialize(days.select("asset", "date", *_CORRELATION_COLUMNS))
    compute_interval = partial(
        _bootstrap_series_interval, resamples=resamples, confidence=confidence
    )
    intervals_df = summarize_series(
        pairs_df, ASSET_KEYS, compute_interval, "ci_low double, ci_high double"
    )
    return _correlate_with_returns(pairs_df, min_days).join(intervals_df, "asset")
