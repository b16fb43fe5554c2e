"""Check sweeps, sketches, p-values and confidence intervals against exact or brute-force results."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from moodtape.config import REPORT_END, REPORT_START, Setting
from moodtape.functions.stats import correlation_p_value
from moodtape.operators import attention, sentiment, sweep
from moodtape.plans.analysis import jobs as analysis
from moodtape.plans.collection.jobs import approx_distinct_posts
from moodtape.plans.rules.jobs import grid_sweep
from moodtape.plans.sentiment.reports import approx_sentiment_quantiles
from tests import brute_force
from tests.support import assert_same_rows, run_in_duckdb, day, to_sorted_pandas


def threshold_range(low: float, high: float) -> list[float]:
    return [float(f"{value:.2f}") for value in np.arange(low, high + 0.01, 0.05)]


def assert_sweep_is_exhaustive(
    sweep_results: pd.DataFrame, signals: pd.DataFrame
) -> None:
    assert len(sweep_results) == 4 * signals.asset.nunique()
    grid = list(
        itertools.product(
            threshold_range(-1, 1), threshold_range(0.4, 0.9), threshold_range(-1, 0)
        )
    )
    for row in sweep_results.itertuples():
        asset_signals = {
            name: column.to_numpy()
            for name, column in signals[signals.asset == row.asset].items()
        }
        sharpes, total_returns = {}, []
        for alert, proba, short in grid:
            params = Setting(0, alert, proba, row.use_alerts, row.enable_short, short)
            daily_returns = (
                asset_signals["ret"]
                * brute_force.alerts_and_positions(asset_signals, params)[1]
            )
            sharpes[alert, proba, short] = brute_force.sharpe(daily_returns)
            total_returns.append(np.prod(1 + daily_returns) - 1)
        selected_sharpe = sharpes[
            row.sentiment_threshold, row.proba_threshold, row.short_threshold
        ]
        best = max(sharpes.values())
        mean = np.mean(list(sharpes.values()))
        assert row.n_settings == len(grid) == 9471
        assert (row.best_sharpe, selected_sharpe, row.mean_sharpe) == pytest.approx(
            (best, best, mean), 1e-9
        )
        assert row.best_return == pytest.approx(max(total_returns), 1e-9)
        assert row.worst_return == pytest.approx(min(total_returns), 1e-9)


def test_sweep_handles_ties_extreme_returns_and_short_series(spark):
    rng = np.random.default_rng(5)
    rows = [
        (
            "ON_LEVELS",
            day(n),
            float(rng.choice(threshold_range(-1, 1))),
            float(rng.normal(0, 0.03)),
        )
        + (float(rng.choice(threshold_range(0.3, 1))), int(rng.choice([1, 1, -1])))
        for n in range(60)
    ]
    rows += [
        ("WILD", day(n), -0.4 * n, ret, 0.7, 1)
        for n, ret in enumerate([-1.0, 1.5, 1.0, 0.1])
    ]
    rows += [("STEADY", day(n), 0.1, 0.013, 0.95, 1) for n in range(7)]
    rows += [("ONE_DAY", day(1), -0.5, 0.1, 0.5, -1)]
    schema = "asset string, date date, avg_sentiment double, ret double, proba double, anomaly int"
    signals = spark.createDataFrame(rows, schema)
    assert_sweep_is_exhaustive(
        to_sorted_pandas(sweep.run_grid_sweep(signals), "asset"),
        to_sorted_pandas(signals, "date"),
    )


def test_grid_sweep(spark, tiny_dir):
    curves = to_sorted_pandas(run_in_duckdb("rule_curves", tiny_dir), "date").query(
        "param_id == 1"
    )
    signals = curves.merge(
        to_sorted_pandas(run_in_duckdb("daily_features", tiny_dir), "date")
    )
    assert_sweep_is_exhaustive(
        to_sorted_pandas(grid_sweep(spark, tiny_dir), "asset"), signals
    )


def t_test_p_value(r: float, n: int) -> float:
    """Compute the two-sided p-value using the power series of the incomplete beta function."""
    a, x = (n - 2) / 2, 1 - r * r
    log_beta = math.lgamma(a) + math.lgamma(0.5) - math.lgamma(a + 0.5)
    term, total, k = 1.0, 0.0, 0
    while term > total * 1e-17:
        total = total + term
        term = term * x * (a + 0.5 + k) / (a + 1 + k)
        k = k + 1
    return math.exp(a * math.log(x) - log_beta) * abs(r) / a * total


def test_p_values_are_accurate_in_extreme_tails(spark):
    cases = [
        (r, n) for r in (0.02, -0.1, 0.35, -0.8, 0.9999) for n in (3, 10, 11, 153, 5000)
    ]
    df = spark.createDataFrame(
        [*cases, (0.0, 50), (1.0, 10), (-1.0, 10)], "r double, n bigint"
    )
    actual = df.withColumn("p", correlation_p_value(F.col("r"), F.col("n"))).collect()
    for r, n, p in actual:
        expected = (
            {0: 1.0, 1: 0.0}[abs(r)] if abs(r) in (0, 1) else t_test_p_value(r, n)
        )
        assert p == pytest.approx(expected, rel=1e-9, abs=1e-300)


def test_correlation_significance(spark, sample_dir):
    report = to_sorted_pandas(run_in_duckdb("correlation_report", sample_dir), "asset")
    tested = report.loc[
        report.n_days >= 10, ["asset", "n_days", "pearson_ret"]
    ].dropna()
    p_values = [
        t_test_p_value(row.pearson_ret, row.n_days) for row in tested.itertuples()
    ]
    scaled = [
        (p, p * len(p_values) / rank) for rank, p in enumerate(sorted(p_values), 1)
    ]
    q_values = [min(q for other_p, q in scaled if other_p >= p) for p in p_values]
    expected = tested.assign(
        p=p_values, q=q_values, significant=np.array(q_values) < 0.05
    )
    actual = analysis.correlation_significance(spark, sample_dir)
    assert_same_rows(actual, expected.to_numpy(), 1e-8)


@pytest.mark.parametrize("study", ["sample_dir", "awkward_dir"])
def test_bootstrap_bounds_are_close_to_reference_percentiles(spark, request, study):
    data_dir = request.getfixturevalue(study)
    rng = np.random.default_rng(0)
    actual = to_sorted_pandas(analysis.bootstrap_correlation(spark, data_dir), "asset")
    columns = ["asset", "n_days", "pearson_ret"]
    report = to_sorted_pandas(run_in_duckdb("correlation_report", data_dir), "asset")[
        columns
    ].dropna()
    assert_same_rows(actual[columns].to_numpy(), report[report.n_days >= 30].to_numpy())

    days = to_sorted_pandas(run_in_duckdb("daily_features", data_dir), "date")
    days = days[days.full_bar & days.date.between(REPORT_START, REPORT_END)]
    for row in actual.itertuples():
        pairs = (
            days.loc[days.asset == row.asset, ["avg_sentiment", "ret"]]
            .dropna()
            .to_numpy()
        )
        samples = [rng.choice(pairs, len(pairs)).T for _ in range(2000)]
        correlations = np.array(
            [np.corrcoef(s)[0, 1] for s in samples if np.ptp(s, axis=1).all()]
        )
        assert 0.01 < (correlations < row.ci_low).mean() < 0.10
        assert 0.90 < (correlations < row.ci_high).mean() < 0.99


@pytest.mark.parametrize("study", ["sample_dir", "awkward_dir"])
def test_distinct_post_estimates(spark, request, study):
    data_dir = request.getfixturevalue(study)
    keys = ["subreddit", "fetch_month"]
    actual = to_sorted_pandas(approx_distinct_posts(spark, data_dir), *keys)
    exact = to_sorted_pandas(run_in_duckdb("exact_distinct_posts", data_dir), *keys)
    assert_same_rows(
        actual[[*keys, "n_rows"]].to_numpy(), exact[[*keys, "n_rows"]].to_numpy()
    )
    assert (
        (actual.approx_posts - exact.n_posts).abs()
        <= np.maximum(0.05 * exact.n_posts, 2)
    ).all()


def test_large_group_distinct_estimate_is_independent_of_duplicates_and_partitioning(
    spark,
):
    def estimate(copies: int, partitions: int) -> int:
        posts = spark.range(0, 60_000 * copies, 1, partitions).select(
            (F.col("id") % 60_000).cast("string").alias("id"),
            F.lit("hub").alias("subreddit"),
            F.timestamp_seconds(F.lit(0)).alias("fetched_at"),
        )
        return attention.compute_fetch_coverage(posts).first().approx_posts

    assert estimate(1, 1) == estimate(3, 7) == pytest.approx(60_000, rel=0.03)


def assert_quantiles_are_close(actual: pd.DataFrame, mentions: pd.DataFrame) -> None:
    assert set(actual.asset) == set(mentions.asset)
    for row in actual.itertuples():
        scores = np.sort(mentions.sentiment[mentions.asset == row.asset])
        assert row.n_posts == len(scores)
        for name, quantile in sentiment.QUANTILES.items():
            ranks = np.flatnonzero(scores == getattr(row, name)) + 1
            assert (
                np.abs(ranks - quantile * len(scores)).min() <= 0.01 * len(scores) + 1
            )


def test_sentiment_quantiles(spark, sample_dir):
    actual = to_sorted_pandas(approx_sentiment_quantiles(spark, sample_dir), "asset")
    assert_quantiles_are_close(
        actual, to_sorted_pandas(run_in_duckdb("scored_mentions", sample_dir), "asset")
    )


def test_sentiment_quantiles_with_skewed_groups(spark):
    row_id = F.col("id")
    mentions = spark.range(0, 200_000, 1, 40).select(
        F.least(F.floor(F.sqrt(row_id)), F.lit(5)).cast("string").alias("asset"),
        F.round(F.sin(row_id * row_id), 4).alias("sentiment"),
    )
    actual = to_sorted_pandas(sentiment.estimate_sentiment_quantiles(mentions), "asset")
    assert_quantiles_are_close(actual, to_sorted_pandas(mentions, "asset"))
