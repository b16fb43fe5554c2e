"""Tests for the per-series isolation forests and random forests, using synthetic series."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from moodtape.models import anomalies, direction
from tests import brute_force
from tests.support import assert_same_rows, day, to_sorted_pandas

SCHEMA = (
    "asset string, date date, avg_sentiment double, sentiment_change double, ret double, "
    "anomaly int, target int"
)


def random_series(asset: str, n_days: int, seed: int = 0, **overrides) -> pd.DataFrame:
    """Generate random daily features where higher sentiment makes a price rise more likely."""
    rng = np.random.default_rng(seed)
    sentiment = rng.normal(0, 0.3, n_days).round(2)
    columns = {
        "asset": asset,
        "date": [day(i + 1) for i in range(n_days)],
        "avg_sentiment": sentiment,
        "sentiment_change": rng.normal(0, 0.3, n_days),
        "ret": rng.normal(0, 0.02, n_days),
        "anomaly": rng.choice([1, -1], n_days, p=[0.9, 0.1]),
        "target": (sentiment + rng.normal(0, 0.2, n_days) > 0).astype(int),
    }
    return pd.DataFrame(columns | overrides)


@pytest.fixture
def table(spark):
    return lambda *frames: spark.createDataFrame(pd.concat(frames), SCHEMA)


def test_isolation_scores_match_reference_implementation(table):
    series = random_series("A", 120)
    actual = to_sorted_pandas(anomalies.label_anomalies(table(series)), "date")
    features = series[list(anomalies.FEATURES)].to_numpy()
    expected = brute_force.isolation_scores(features, 600, np.random.default_rng(1))
    assert np.abs(actual.anomaly_score - expected).mean() < 0.015
    assert np.corrcoef(actual.anomaly_score, expected)[0, 1] > 0.97


@pytest.mark.parametrize("n_days", [41, 256, 701])
def test_flags_ten_percent_of_days_including_injected_outliers(table, n_days):
    series = random_series("A", n_days)
    series.loc[5, "ret"], series.loc[9, "avg_sentiment"] = 0.5, -3.0
    actual = to_sorted_pandas(anomalies.label_anomalies(table(series)), "date")
    assert actual.anomaly[[5, 9]].tolist() == [-1, -1]
    assert (actual.anomaly == -1).sum() == np.ceil((n_days - 1) / 10)


def test_degenerate_series_have_no_outliers(table):
    constant = random_series("FLAT", 300, avg_sentiment=0.1, ret=0.0)
    near_constant = random_series(
        "TWINS", 2, avg_sentiment=[0.1, np.nextafter(0.1, 1)], ret=0.0
    )
    actual = to_sorted_pandas(
        anomalies.label_anomalies(
            table(constant, near_constant, random_series("ONE", 1))
        ),
        "date",
    )
    assert set(actual.anomaly) == {1}
    assert actual.anomaly_score.tolist() == pytest.approx([0.5] * 303)


@pytest.mark.parametrize(
    "fit", [anomalies.label_anomalies, direction.with_fitted_proba]
)
def test_results_are_independent_of_row_order_and_other_assets(table, fit):
    series = random_series("A", 300)
    multi_asset_df = table(
        random_series("B", 50, seed=1), series.sample(frac=1, random_state=2)
    ).repartition(5)
    assert_same_rows(
        fit(multi_asset_df).where(F.col("asset") == "A"),
        fit(table(series)),
        tolerance=0,
    )


def test_stored_anomaly_model_reproduces_training_scores(table):
    train_df = table(random_series("A", 80))
    inference_df = table(random_series("A", 80), random_series("UNKNOWN", 5))
    scored_df = anomalies.detect_anomalies(
        inference_df, anomalies.fit_anomaly_models(train_df)
    )
    assert_same_rows(
        scored_df.drop("cutoff"), anomalies.label_anomalies(train_df), tolerance=0
    )


def test_forecast_matches_reference_implementation(table):
    train = random_series("A", 70)
    test = random_series("A", 60, seed=3)
    feature_cols = list(direction.FORECAST_FEATURES)
    models = direction.fit_direction_models(table(train))
    actual = to_sorted_pandas(direction.forecast(table(test), models), "date")
    expected, _ = brute_force.random_forest_predict(
        train[feature_cols].to_numpy(),
        train.target.to_numpy(),
        test[feature_cols].to_numpy(),
        500,
        np.random.default_rng(1),
    )
    assert np.abs(actual.proba - expected).mean() < 0.05
    assert brute_force.roc_auc(actual.proba, actual.target) > 0.75


def test_feature_importances_match_reference_implementation(table):
    series = random_series("A", 70)
    features = series[list(direction.FEATURES)].to_numpy()
    rng = np.random.default_rng(1)
    _, expected = brute_force.random_forest_predict(
        features, series.target.to_numpy(), features, 300, rng
    )
    actual = to_sorted_pandas(
        direction.compute_feature_importances(table(series)), "feature"
    ).set_index("feature")
    assert actual.importance[list(direction.FEATURES)].tolist() == pytest.approx(
        expected, abs=0.05
    )
    assert actual.importance.sum() == pytest.approx(1)


def test_feature_importances_of_degenerate_series(table):
    constant_features = {"avg_sentiment": 0.0, "sentiment_change": 0.0, "anomaly": 1}
    df = table(
        random_series("ONLY_RET", 30, **constant_features),
        random_series("NOTHING", 30, ret=0.0, **constant_features),
        random_series("ONE_CLASS", 30, target=1),
    )
    actual = to_sorted_pandas(
        direction.compute_feature_importances(df), "asset", "feature"
    )
    assert actual.groupby("asset").importance.agg(list).to_dict() == {
        "NOTHING": [0, 0, 0, 0],
        "ONLY_RET": [0, 0, 1, 0],
    }


def test_proba_matches_base_rate_for_single_class_or_constant_features(table):
    constant_features = {
        "avg_sentiment": 0.0,
        "sentiment_change": 0.0,
        "ret": 0.0,
        "anomaly": 1,
    }
    df = table(
        random_series("UP", 9, target=1),
        random_series("DOWN", 1, target=0),
        random_series("MIXED", 40, target=[1, 1, 1, 0] * 10, **constant_features),
    )
    actual = (
        to_sorted_pandas(direction.with_fitted_proba(df), "date")
        .groupby("asset")
        .proba.unique()
    )
    assert actual["UP"].tolist() == [1] and actual["DOWN"].tolist() == [0]
    assert actual["MIXED"].tolist() == pytest.approx([0.75], abs=0.03)


def test_walk_forward_has_no_lookahead_bias(table):
    def run_walk_forward(series: pd.DataFrame) -> pd.DataFrame:
        df = table(series).withColumn("next_date", F.date_add("date", 1))
        return to_sorted_pandas(direction.walk_forward(df, 60), "date")

    series = random_series("A", 150)
    perturbed_series = pd.concat([series[:100], random_series("A", 150, seed=9)[100:]])
    baseline = run_walk_forward(series)
    perturbed = run_walk_forward(perturbed_series)
    assert baseline.date[0] == day(62) and baseline.n_train.unique().tolist() == [
        60,
        91,
        121,
    ]
    unchanged = baseline.date <= day(100)
    assert baseline.proba[unchanged].tolist() == perturbed.proba[unchanged].tolist()
    assert baseline.proba[~unchanged].tolist() != perturbed.proba[~unchanged].tolist()
