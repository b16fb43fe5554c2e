"""Model training jobs: output matches the SQL definitions and the models pass quality checks."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from moodtape.config import (
    DEFAULT_STRATEGY_PARAMS,
    HOLDOUT_START,
    REPORT_END,
    REPORT_START,
)
from moodtape.errors import StudyError
from moodtape.models import direction, holdout
from moodtape.models.logistic import fit_logistic
from moodtape.plans.files.jobs import export_dashboard_files
from moodtape.plans.modelling import backtests, forecasts, study
from moodtape.sources.inputs import Inputs
from tests import brute_force
from tests.support import (
    assert_same_rows,
    run_in_duckdb,
    to_sorted_pandas,
    report_rows,
    write_study,
)

DAY_KEYS = ["asset", "date"]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def days(data_dir) -> pd.DataFrame:
    """Return the SQL-defined daily features with each asset's next date and return."""
    features = to_sorted_pandas(run_in_duckdb("daily_features", data_dir), *DAY_KEYS)
    next_day = features.groupby("asset")[["date", "ret"]].shift(-1)
    return features.assign(next_date=next_day.date, next_ret=next_day.ret)


@pytest.fixture(scope="module")
def past_and_future(days) -> tuple[pd.DataFrame, pd.DataFrame]:
    labeled = days[days.complete & days.next_date.notna()]
    return (
        labeled[labeled.next_date < HOLDOUT_START],
        labeled[labeled.date >= HOLDOUT_START],
    )


def assert_same_days(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    columns = [name for name in actual.columns if name in expected.columns]
    assert len(expected) > 0
    assert_same_rows(actual[columns].to_numpy(), expected[columns].to_numpy())


def assert_follows_strategy_rules(curve: pd.DataFrame, params) -> None:
    alerts, positions = brute_force.alerts_and_positions(curve, params)
    assert curve.alert.tolist() == alerts.tolist()
    assert curve.position.tolist() == positions.tolist()
    np.testing.assert_allclose(curve.strategy_return, curve.ret * positions)
    np.testing.assert_allclose(
        curve.cum_strategy, np.cumprod(1 + curve.ret * positions)
    )
    np.testing.assert_allclose(curve.cum_buy_hold, np.cumprod(1 + curve.ret))


def assert_fits_training_data(actual: pd.DataFrame, keys: list[str]) -> None:
    unique = actual.drop_duplicates(
        [*keys, "avg_sentiment", "ret", "anomaly"], keep=False
    )
    assert ((unique.proba - 0.5) * (unique.target - 0.5) > 0).mean() >= 0.95


def assert_auc_near_sentiment_baseline(
    actual: pd.DataFrame, days: pd.DataFrame, tolerance: float
):
    predictions = actual[[*DAY_KEYS, "proba"]].merge(days, on=DAY_KEYS)
    baseline = brute_force.roc_auc(predictions.avg_sentiment, predictions.target)
    margin = tolerance + 2 / len(predictions) ** 0.5
    assert predictions.proba.between(0, 1).all()
    assert (
        brute_force.roc_auc(predictions.proba, predictions.target) >= baseline - margin
    )


def assert_outliers_are_flagged(actual: pd.DataFrame) -> None:
    flagged = []
    for _, group in actual.groupby("asset"):
        points = group[["avg_sentiment", "ret"]]
        if len(group) >= 30 and (points.nunique() > 1).all():
            distance = (((points - points.mean()) / points.std()) ** 2).sum(axis=1)
            flagged.append(group.anomaly[distance.idxmax()] == -1)
    assert sum(flagged) >= 0.9 * len(flagged)


@pytest.mark.parametrize(
    "job, features, prefix",
    [
        (backtests.anomaly_report, "daily_features", ""),
        (backtests.market_anomalies, "market_features", "market_"),
    ],
)
def test_anomaly_reports(spark, data_dir, tmp_path, job, features, prefix):
    actual = to_sorted_pandas(job(spark, data_dir, str(tmp_path)), *DAY_KEYS)
    usable = to_sorted_pandas(run_in_duckdb(features, data_dir), *DAY_KEYS).dropna(
        subset=["avg_sentiment", "ret"]
    )
    assert_same_days(
        actual, usable[usable.full_bar & usable.date.between(REPORT_START, REPORT_END)]
    )
    cutoff = actual.groupby("asset").anomaly_score.transform(
        lambda s: np.percentile(s, 90)
    )
    assert ((actual.anomaly == -1) == (actual.anomaly_score > cutoff)).all()
    assert actual.anomaly_score.between(0, 1, inclusive="right").all()
    assert_outliers_are_flagged(actual)
    for name, label in (("normal_days", 1), ("outlier_days", -1)):
        expected = actual.loc[actual.anomaly == label, [*DAY_KEYS, "close"]].to_numpy()
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{prefix}{name}"), expected)


def test_build_features(spark, data_dir, days, tmp_path):
    actual = to_sorted_pandas(
        backtests.build_features(spark, data_dir, str(tmp_path)), *DAY_KEYS
    )
    assert_same_days(actual, days[days.complete])
    assert_outliers_are_flagged(actual)
    assert (
        actual.groupby(["asset", "avg_sentiment", "ret"]).anomaly_score.nunique().max()
        == 1
    )
    outliers = actual[actual.anomaly == -1].groupby("asset").size()
    assert (
        outliers <= np.ceil(days.groupby("asset").size() / 10)[outliers.index]
    ).all()
    configured = set(run_in_duckdb("usable_series", data_dir)["asset"].to_pylist())
    skipped = {asset for asset, _ in report_rows(spark, tmp_path, "skipped_assets")}
    assert skipped == configured - set(actual.asset)


def test_backtest_daily_and_metrics(spark, data_dir, tmp_path):
    actual = to_sorted_pandas(
        backtests.backtest_daily(spark, data_dir), "asset", "param_id", "date"
    )
    first_param_rows = actual[actual.param_id == 1]
    assert_same_days(
        first_param_rows,
        to_sorted_pandas(backtests.build_features(spark, data_dir), *DAY_KEYS),
    )
    assert_fits_training_data(first_param_rows, ["asset"])
    assert actual.groupby(DAY_KEYS).proba.nunique().max() == 1

    param_sets = Inputs(spark, data_dir).table("strategy_params").collect()
    params_by_id = {params.param_id: params for params in param_sets}
    expected = []
    assert len(actual) == len(first_param_rows) * len(params_by_id)
    for (asset, param_id), curve in actual.groupby(["asset", "param_id"]):
        assert_follows_strategy_rules(curve, params_by_id[param_id])
        daily_returns = curve.strategy_return.to_numpy()
        equity = curve.cum_strategy.to_numpy()
        total_returns = equity[-1] - 1, curve.cum_buy_hold.iloc[-1] - 1
        volatility = daily_returns.std(ddof=1) * 252**0.5 if len(curve) > 1 else None
        risk = (
            volatility,
            brute_force.sharpe(daily_returns),
            max(np.maximum.accumulate(equity) - equity),
        )
        exposure = (
            (curve.position == -1).sum(),
            (curve.position != 0).mean(),
            curve.position.mean(),
        )
        expected.append((asset, param_id, len(curve), *total_returns, *risk, *exposure))
    assert_same_rows(
        backtests.backtest_metrics(spark, data_dir, str(tmp_path)), expected
    )
    summary = {
        row[:2]: row[2:4] for row in report_rows(spark, tmp_path, "backtest_metrics")
    }
    asset, param_id, _, total_return, _, _, sharpe, *_ = expected[1]
    assert summary[asset, str(param_id)] == (f"{total_return:.2%}", f"{sharpe:.2f}")


def test_model_sweep_is_at_least_as_good_as_each_default_mode(spark, sample_dir):
    sweep_results = to_sorted_pandas(
        backtests.model_grid_sweep(spark, sample_dir), "asset"
    )
    modes = to_sorted_pandas(Inputs(spark, sample_dir).table("strategy_params")).query(
        "param_id <= 4"
    )
    metrics = to_sorted_pandas(
        backtests.backtest_metrics(spark, sample_dir), "asset"
    ).merge(modes)
    joined = metrics.merge(sweep_results, on=["asset", "use_alerts", "enable_short"])
    assert len(joined) == len(sweep_results) > 0
    assert (joined.sharpe <= joined.best_sharpe + 1e-9).all()
    assert joined.total_return.between(
        joined.worst_return - 1e-9, joined.best_return + 1e-9
    ).all()


def test_feature_importance(spark, sample_dir):
    actual = to_sorted_pandas(
        backtests.feature_importance(spark, sample_dir), "asset", "feature"
    )
    assert (actual.importance >= 0).all()
    np.testing.assert_allclose(actual.groupby("asset").importance.sum(), 1)
    assert (
        actual[actual.n_rows >= 100].groupby("feature").importance.mean().idxmin()
        == "anomaly"
    )


def test_period_backtest_runs_each_series_independently(spark, data_dir, tmp_path):
    keys = ["asset", "period"]
    actual = to_sorted_pandas(
        backtests.period_backtest(spark, data_dir, str(tmp_path)), *keys, "date"
    )
    assert_fits_training_data(actual, keys)
    for _, curve in actual.groupby(keys):
        assert_follows_strategy_rules(curve, DEFAULT_STRATEGY_PARAMS)
    n_series = actual.groupby(keys).ngroups
    inputs = Inputs(spark, data_dir)
    assert spark.read.parquet(str(tmp_path / "period_metrics")).count() == n_series
    n_configured = inputs.table("assets").count() * len(inputs.periods)
    assert (
        len(report_rows(spark, tmp_path, "skipped_series")) == n_configured - n_series
    )

    (asset, period), group = next(iter(actual.groupby(keys)))
    single_series = backtests.period_backtest(
        spark, data_dir, asset=asset, period=period
    )
    assert_same_rows(single_series, group.to_numpy(), tolerance=0)


@pytest.mark.parametrize(
    "asset, period, message",
    [
        ("AAA", "empty", "is empty"),
        ("ZZZ", "007", "Unknown asset"),
        ("AAA", "x", "Unknown period"),
    ],
)
def test_period_backtest_raises_for_empty_or_unknown_series(
    spark, awkward_dir, asset, period, message
):
    with pytest.raises(StudyError, match=message):
        backtests.period_backtest(spark, awkward_dir, asset=asset, period=period)


@pytest.mark.parametrize("job", [backtests.backtest_daily, backtests.folder_backtest])
def test_backtest_raises_without_sentiment(spark, tmp_path, job):
    with pytest.raises(StudyError, match="no sentiment"):
        job(spark, write_study(tmp_path))


def test_posts_to_backtest(spark, data_dir):
    actual = to_sorted_pandas(study.posts_to_backtest(spark, data_dir), *DAY_KEYS)
    expected = to_sorted_pandas(run_in_duckdb("post_features", data_dir), *DAY_KEYS)
    assert_same_days(actual, expected[expected.complete])
    assert_fits_training_data(actual, ["asset"])
    for _, curve in actual.groupby("asset"):
        assert_follows_strategy_rules(curve, DEFAULT_STRATEGY_PARAMS)


def test_backtest_from_exported_files_matches_backtest_from_tables(
    spark, awkward_dir, tmp_path
):
    export_dashboard_files(spark, awkward_dir, str(tmp_path))
    from_files = backtests.folder_backtest(
        spark, awkward_dir, folder=str(tmp_path / "dashboard")
    )
    exportable = backtests.backtest_metrics(spark, awkward_dir).where("asset != 'd-d'")
    assert from_files.count() > 0
    assert_same_rows(from_files, exportable)


def test_holdout_forecast(spark, data_dir, days, past_and_future, tmp_path):
    train, test = past_and_future
    actual = to_sorted_pandas(
        forecasts.holdout_forecast(spark, data_dir, str(tmp_path)), *DAY_KEYS
    )
    train_counts = (
        train.groupby("asset").size().rename("n_train").loc[lambda n: n >= 30]
    )
    assert_same_days(actual, test.join(train_counts, on="asset", how="inner"))
    assert_auc_near_sentiment_baseline(actual, days, 0.07)
    assert spark.read.parquet(str(tmp_path / "direction_models")).count() == len(
        train_counts
    )
    skipped = report_rows(spark, tmp_path, "too_little_history")
    assert (
        len(skipped) + len(train_counts)
        == Inputs(spark, data_dir).table("assets").count()
    )


def test_new_day_anomalies(spark, data_dir, days):
    actual = to_sorted_pandas(forecasts.new_day_anomalies(spark, data_dir), *DAY_KEYS)
    complete = days[days.complete].assign(is_new=lambda d: d.date >= HOLDOUT_START)
    assert_same_days(
        actual, complete.groupby("asset").filter(lambda d: (~d.is_new).sum() >= 30)
    )
    assert ((actual.anomaly == -1) == (actual.anomaly_score > actual.cutoff)).all()
    out_of_range_labels = []
    for _, group in actual.groupby("asset"):
        points = group[["avg_sentiment", "ret"]]
        is_train = ~group.is_new
        np.testing.assert_allclose(
            group.cutoff, np.percentile(group.anomaly_score[is_train], 90)
        )
        low = points[is_train].min()
        high = points[is_train].max()
        out_of_range_labels += list(
            group.anomaly[
                (((points < low) | (points > high)) & (low < high)).any(axis=1)
            ]
        )
    assert len(out_of_range_labels) < 30 or out_of_range_labels.count(-1) >= 0.7 * len(
        out_of_range_labels
    )


@pytest.mark.parametrize(
    "job", [forecasts.holdout_forecast, forecasts.new_day_anomalies]
)
def test_saved_models_are_reused_without_refitting(spark, tiny_dir, tmp_path, job):
    with pytest.raises(StudyError, match="no table"):
        job(spark, tiny_dir, str(tmp_path), refit=False)
    first_run = job(spark, tiny_dir, str(tmp_path)).toArrow()
    assert first_run.num_rows > 0
    assert_same_rows(
        job(spark, tiny_dir, str(tmp_path), min_days=9999, refit=False), first_run, 0
    )


def test_walk_forward_backtest(spark, data_dir, days):
    actual = to_sorted_pandas(
        forecasts.walk_forward_backtest(spark, data_dir), *DAY_KEYS
    )
    labeled = days[days.complete & days.next_ret.notna()]
    label_dates = labeled.groupby("asset").next_date.agg(list)
    n_train = [
        sum(
            label_date < row.date.replace(day=1)
            for label_date in label_dates[row.asset]
        )
        for row in labeled.itertuples()
    ]
    assert_same_days(actual, labeled.assign(n_train=n_train).query("n_train >= 60"))
    assert_auc_near_sentiment_baseline(actual, days, 0.07)
    assert (actual.position == (actual.proba > 0.6)).all()
    for name, position in (("cum_strategy", actual.position), ("cum_buy_hold", 1)):
        expected = (1 + position * actual.next_ret).groupby(actual.asset).cumprod()
        np.testing.assert_allclose(actual[name], expected)


def test_pooled_forecast_and_ablation(spark, data_dir, days, past_and_future):
    train, test = past_and_future
    actual = to_sorted_pandas(
        forecasts.pooled_holdout_forecast(spark, data_dir), *DAY_KEYS
    )
    assert_same_days(actual, test)
    assert_auc_near_sentiment_baseline(actual, days, 0.05)

    results = to_sorted_pandas(
        forecasts.sentiment_ablation(spark, data_dir), "feature_set"
    )
    baseline = brute_force.roc_auc(test.avg_sentiment, test.target)
    accuracy = ((actual.proba > 0.5) == actual.target).mean()
    auc = brute_force.roc_auc(actual.proba, actual.target)
    expected_row = (
        "both",
        len(train),
        len(test),
        test.target.mean(),
        baseline,
        accuracy,
        auc,
    )
    assert results.feature_set.tolist() == ["both", "price", "sentiment"]
    assert_same_rows(results[:1].to_numpy(), [expected_row])
    assert results.auc[2] >= baseline - 0.07 - 2 / len(test) ** 0.5


@pytest.mark.parametrize(
    "job", [forecasts.pooled_holdout_forecast, forecasts.sentiment_ablation]
)
@pytest.mark.parametrize("first_test_day", [date(2000, 1, 1), date(2100, 1, 1)])
def test_pooled_jobs_return_empty_without_train_or_test_data(
    spark, tiny_dir, job, first_test_day
):
    assert job(spark, tiny_dir, first_test_day=first_test_day).isEmpty()


def test_roc_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    rows = [("a", 0.1, 0), ("a", 0.5, 0), ("a", 0.5, 1), ("a", 0.9, 1), ("b", 0.3, 1)]
    scored = spark.createDataFrame(rows, "model string, score double, target int")
    assert_same_rows(
        holdout.roc_auc(scored, ["model"], "score"), [("a", 0.875), ("b", None)]
    )


def test_logistic_fit_converges_to_zero_gradient(spark, data_dir, days):
    actual = to_sorted_pandas(
        forecasts.pooled_logistic_fit(spark, data_dir), "term"
    ).set_index("term")
    complete = days[days.complete]
    feature_cols = list(direction.FORECAST_FEATURES)
    scaled = (complete[feature_cols] - complete[feature_cols].mean()) / complete[
        feature_cols
    ].std()
    design_matrix = scaled.assign(intercept=1.0)
    beta = actual.coefficient
    errors = 1 / (1 + np.exp(-design_matrix.dot(beta))) - complete.target
    gradient = design_matrix.mul(errors, axis=0).mean() + 0.01 * beta * (
        beta.index != "intercept"
    )
    assert gradient.abs().max() < 1e-12
    assert set(actual.n_rows) == {len(complete)}


def test_logistic_fit_handles_separable_constant_and_single_class_data(spark):
    rows = [(float(x), 0.1, int(x > 2)) for x in range(40)]
    df = spark.createDataFrame(rows, "x double, constant double, target int")
    fit = fit_logistic(df, ["x", "constant"])
    assert (
        fit.converged
        and fit.coefficients["constant"] == 0
        and fit.coefficients["x"] > 1
    )
    assert not fit_logistic(df, ["x"], max_iterations=1).converged
    assert fit_logistic(df.where("target = 1"), ["x"]) is None
