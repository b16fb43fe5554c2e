"""Tests for a short backtest with hand-computed expected values."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodtape.config import Setting
from moodtape.operators import correlation, features, performance, strategy, timeline
from tests import brute_force
from tests.support import assert_same_rows, day, to_sorted_pandas

# Day of August 2024: sentiment, close, anomaly and proba. The 3rd has no bar, the 7th no sentiment.
DAYS = {
    1: (0.1, 100.0, 1, 0.0),
    2: (0.4, 110.0, 1, 0.70),
    3: (0.9, None, 1, 0.0),
    5: (-0.8, 99.0, 1, 0.90),
    6: (-0.3, 99.0, 1, 0.80),
    7: (None, 120.0, 1, 0.0),
    8: (-0.5, 108.9, 1, 0.60),
    9: (0.4, 87.12, -1, 0.65),
    12: (-0.7, 95.832, 1, 0.75),
}


@pytest.fixture(scope="module")
def signals(spark):
    rows = [("A", day(day_number), *values) for day_number, values in DAYS.items()]
    schema = "asset string, date date, avg_sentiment double, close double, anomaly int, proba double"
    input_df = spark.createDataFrame(rows, schema)
    placeholder_columns = dict.fromkeys(("high", "low", "open", "volume"), F.lit(1))
    prices = input_df.dropna(subset="close").withColumns(placeholder_columns)
    features_df = features.daily_features(
        input_df.dropna(subset="avg_sentiment"), prices
    )
    model_outputs = input_df.drop("avg_sentiment", "close")
    return features.filter_complete_days(features_df).join(
        model_outputs, ["asset", "date"]
    )


def test_features_are_computed_across_missing_days(signals):
    actual = to_sorted_pandas(signals, "date")
    assert actual.ret.tolist() == pytest.approx([0.1, -0.1, 0, 0.1, -0.2, 0.1])
    assert actual.sentiment_change.tolist() == pytest.approx(
        [0.3, -1.2, 0.5, -0.2, 0.9, -1.1]
    )
    assert actual.target.tolist() == [0, 0, 1, 0, 1, 0]


@pytest.mark.parametrize(
    "use_alerts, enable_short, positions, figures",
    [
        (
            False,
            False,
            [1, 1, 1, 0, 1, 1],
            (-0.1288, 1.855802, -2.263173, 0.308, 5 / 6, 5 / 6),
        ),
        (
            True,
            False,
            [0, 1, 0, 0, 1, 1],
            (-0.208, 1.639512, -5.123475, 0.28, 0.5, 0.5),
        ),
        (
            False,
            True,
            [1, -1, 1, 0, 1, 1],
            (0.0648, 1.855802, 2.263173, 0.242, 5 / 6, 0.5),
        ),
        (True, True, [1, -1, 1, 0, 0, 0], (0.21, 0.819756, 10.246951, 0.0, 0.5, 1 / 6)),
    ],
)
def test_positions_and_metrics_for_each_mode(
    signals, use_alerts, enable_short, positions, figures
):
    curves = strategy.run_backtests(
        signals, [Setting(use_alerts=use_alerts, enable_short=enable_short)]
    )
    assert to_sorted_pandas(curves, "date").position.tolist() == positions
    metrics = performance.compute_strategy_metrics(curves).first()
    metric_names = "total_return volatility sharpe max_drawdown gross_exposure net_exposure".split()
    assert [metrics[name] for name in metric_names] == pytest.approx(figures, abs=1e-6)
    assert metrics.buy_hold_return == pytest.approx(0.95832 - 1)


def test_computes_and_formats_correlations(signals):
    report = correlation.format_correlations(correlation.compute_correlations(signals))
    assert_same_rows(report, [("A", 6, "-0.0714", "-0.2378", "0.0882", "0.0441")])
    one_day_report = correlation.format_correlations(
        correlation.compute_correlations(signals.limit(1))
    )
    assert_same_rows(one_day_report, [("A", 1, *["n/a"] * 4)])


def test_distributed_parameter_sweep_matches_brute_force(signals):
    param_sets = [
        Setting(n, n / 100 - 1, n / 250, n % 2 == 0, n % 3 == 0, -n / 200)
        for n in range(200)
    ]
    curves = to_sorted_pandas(
        strategy.run_backtests(signals, param_sets), "date"
    ).groupby("param_id")
    assert len(curves) == len(param_sets)
    for param_id, curve in curves:
        _, positions = brute_force.alerts_and_positions(curve, param_sets[param_id])
        np.testing.assert_allclose(
            curve.cum_strategy, np.cumprod(1 + curve.ret * positions)
        )
    assert strategy.run_backtests(signals, []).isEmpty()


def test_ewma_is_numerically_stable_over_a_century_with_long_gaps(spark):
    rng = np.random.default_rng(2)
    start = date(1950, 1, 1)
    day_numbers = np.cumsum(
        rng.choice([1, 2, 9, 2000], 3000, p=[0.6, 0.2, 0.195, 0.005])
    )
    values = rng.uniform(-1, 1, len(day_numbers))
    rows = [
        ("A", day(int(n), start), float(value)) for n, value in zip(day_numbers, values)
    ]
    sentiment_df = spark.createDataFrame(
        rows, "asset string, date date, avg_sentiment double"
    )
    actual = to_sorted_pandas(timeline.compute_ewma(sentiment_df), "date")
    assert len(actual) == day_numbers[-1] - day_numbers[0] + 1
    expected = [
        np.average(
            values[: k + 1],
            weights=0.5 ** ((day_numbers[k] - day_numbers[: k + 1]) / 7),
        )
        for k in range(len(day_numbers))
    ]
    np.testing.assert_allclose(
        actual.smoothed[actual.days_stale == 0], expected, atol=1e-12
    )
