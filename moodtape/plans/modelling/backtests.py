"""Anomaly labelling and model-driven backtests.

These models predict in-sample and positions earn the same day's return, so the results overstate
performance. Use `forecasts.walk_forward_backtest` for an estimate without look-ahead bias.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.cluster import materialize, spread
from moodtape.config import (
    ASSET_KEYS,
    ASSET_PERIOD_KEYS,
    DEFAULT_STRATEGY_PARAMS,
    REPORT_END,
    REPORT_START,
    Setting,
    get_merge_precedence,
)
from moodtape.errors import StudyError
from moodtape.models import anomalies, direction
from moodtape.operators import features, performance, periods, strategy, sweep
from moodtape.plans import shared
from moodtape.plans.reporting import report_anomalies, report_metrics
from moodtape.sources import csv_folder
from moodtape.sources.inputs import Inputs
from moodtape.sources.literals import create_literal_df
from moodtape.sources.outputs import Outputs

_SIGNAL_COLUMNS = ("date", "avg_sentiment", "ret", "target", "anomaly", "proba")


def prepare_model_days(
    daily_features: DataFrame, keys: Sequence[str] = ASSET_KEYS
) -> DataFrame:
    """Return complete days with anomaly labels. The anomaly fit also includes incomplete days."""
    return features.filter_complete_days(
        anomalies.label_anomalies(daily_features, keys)
    )


def compute_model_curves(
    days: DataFrame, settings: strategy.Settings, keys: Sequence[str] = ASSET_KEYS
) -> DataFrame:
    """Fit one direction model per series on `prepare_model_days` output; backtest each setting."""
    return strategy.run_backtests(_compute_model_signals(days, keys), settings, keys)


def _compute_model_signals(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    return spread(
        direction.with_fitted_proba(days, keys).select(*keys, *_SIGNAL_COLUMNS), keys
    )


def _load_usable_model_days(
    inputs: Inputs,
    outputs: Outputs,
    sentiment_path: str | None,
    prices_path: str | None,
    asset: str | None,
) -> DataFrame:
    """Load model-ready days. Report and skip unusable assets, or raise if `asset` is unusable."""
    daily_features = materialize(
        shared.load_archive_features(inputs, sentiment_path, prices_path, asset)
    )
    if asset is None:
        skipped = features.skipped_series(
            daily_features, inputs.table("assets").select("asset")
        )
        outputs.warn("skipped_assets", skipped, "Skipped assets")
    else:
        expected_series = create_literal_df(inputs.spark, [[asset]], "asset string")
        if skipped_row := features.skipped_series(
            daily_features, expected_series
        ).first():
            raise StudyError(f"The series of {asset} is {skipped_row.reason}.")
    return prepare_model_days(daily_features)


def _build_fitted_curves(
    inputs: Inputs,
    outputs: Outputs,
    settings: strategy.Settings,
    sentiment_path: str | None,
    prices_path: str | None,
    asset: str | None,
) -> DataFrame:
    in_merged_period = F.col("period").isin(get_merge_precedence(inputs.periods))
    if (
        shared.load_period_series(inputs, sentiment_path)
        .filter(in_merged_period)
        .isEmpty()
    ):
        raise StudyError(
            "There is no sentiment series in any merged period. Run build_sentiment first, and "
            "pass its daily_sentiment as the sentiment path."
        )
    days = _load_usable_model_days(inputs, outputs, sentiment_path, prices_path, asset)
    return compute_model_curves(days, settings)


def anomaly_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sentiment_path: str | None = None,
    prices_path: str | None = None,
    start: date = REPORT_START,
    end: date = REPORT_END,
) -> DataFrame:
    """Label each asset's days as normal or anomalous based on sentiment and return.

    Also writes separate `normal_days` and `outlier_days` tables for plotting. `sentiment_path`
    takes `build_sentiment` or `merge_periods` output; `prices_path` takes `build_prices` output.
    """
    daily_features = shared.load_archive_features(
        Inputs(spark, data_dir), sentiment_path, prices_path
    )
    days = features.filter_report_days(daily_features, start, end)
    return report_anomalies(days, Outputs(spark, output_dir))


def market_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = REPORT_START,
    end: date = REPORT_END,
) -> DataFrame:
    """Label each asset's days as normal or anomalous based on its return and market sentiment."""
    days = features.filter_report_days(
        shared.market_features(Inputs(spark, data_dir)), start, end
    )
    return report_anomalies(days, Outputs(spark, output_dir), prefix="market_")


def build_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sentiment_path: str | None = None,
    prices_path: str | None = None,
    asset: str | None = None,
) -> DataFrame:
    """Build the model-ready daily table: features, next-day target and a fitted anomaly label.

    `sentiment_path` and `prices_path` override the archive and bars with Parquet or CSV series.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    return _load_usable_model_days(inputs, outputs, sentiment_path, prices_path, asset)


def backtest_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sentiment_path: str | None = None,
    prices_path: str | None = None,
    asset: str | None = None,
) -> DataFrame:
    """Fit each asset's direction model and backtest every strategy setting against buy-and-hold."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    settings = inputs.table("strategy_params")
    return _build_fitted_curves(
        inputs, outputs, settings, sentiment_path, prices_path, asset
    )


def backtest_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sentiment_path: str | None = None,
    prices_path: str | None = None,
    asset: str | None = None,
) -> DataFrame:
    """Write model-driven strategy metrics per asset and setting to `backtest_metrics`."""
    outputs = Outputs(spark, output_dir)
    curves = backtest_daily(
        spark, data_dir, outputs.root, sentiment_path, prices_path, asset
    )
    return report_metrics(curves, outputs, "backtest_metrics")


def dashboard_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sentiment_path: str | None = None,
    prices_path: str | None = None,
    asset: str | None = None,
    setting: Setting = Setting(enable_short=True),
) -> DataFrame:
    """Build the dashboard data for one setting: equity curves, chart markers and key metrics.

    Reads the output of `merge_periods` and `build_prices`. If a path is omitted, that series is
    built and stored first. Writes daily rows to `dashboard_days` and reports `dashboard_metrics`.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    if sentiment_path is None:
        outputs.store_by_asset(
            "dashboard_sentiment", shared.load_merged_archive(inputs)
        )
        sentiment_path = outputs.path("dashboard_sentiment")
    if prices_path is None:
        outputs.store_by_asset(
            "dashboard_prices", shared.load_study_prices(inputs).drop("ticker")
        )
        prices_path = outputs.path("dashboard_prices")
    curves = _build_fitted_curves(
        inputs, outputs, [setting], sentiment_path, prices_path, asset
    )
    days = outputs.store(
        "dashboard_days", performance.with_chart_marks(curves).drop("param_id")
    )
    metrics = report_metrics(days, outputs, "dashboard_metrics", ASSET_KEYS)
    summary_metrics = metrics.select(
        "asset", "total_return", "sharpe", "max_drawdown", "gross_exposure"
    )
    return days.drop("alert", "strategy_return").join(summary_metrics, "asset")


def folder_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Compute model-driven strategy metrics per asset and setting from a study's CSV files.

    Reads from `folder`, falling back to the files archived in the `csv_files` table.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    files = inputs.files(folder)
    assets = csv_folder.listed_assets(files).select("asset")
    if assets.isEmpty():
        raise StudyError(
            "The folder has no sentiment file. Run export_dashboard_files first."
        )
    daily_features = materialize(
        features.daily_features(*csv_folder.parse_daily_series(files))
    )
    outputs.warn(
        "skipped_assets",
        features.skipped_series(daily_features, assets),
        "Skipped assets",
    )
    curves = compute_model_curves(
        prepare_model_days(daily_features), inputs.table("strategy_params")
    )
    return report_metrics(curves, outputs, "folder_metrics")


def model_grid_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search all 37,884 settings on each asset's fitted models; return the best per mode."""
    days = prepare_model_days(shared.load_archive_features(Inputs(spark, data_dir)))
    return sweep.run_grid_sweep(_compute_model_signals(days, ASSET_KEYS))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the importance of the direction model's four features for each asset."""
    days = prepare_model_days(shared.load_archive_features(Inputs(spark, data_dir)))
    return direction.compute_feature_importances(days)


def backtest_periods(
    daily_features: DataFrame,
    expected_series: DataFrame,
    outputs: Outputs,
    setting: Setting,
    asset: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Backtest each (asset, period) series independently and write its daily rows and metrics.

    Reports any unusable series in `expected_series`. If `asset` and `period` select a single
    series and it is unusable, raises `StudyError` instead.
    """
    keys = ASSET_PERIOD_KEYS
    if asset is not None and period is not None:
        expected_series = create_literal_df(
            outputs.spark, [[asset, period]], "asset string, period string"
        )
        if skipped_row := features.skipped_series(
            daily_features, expected_series
        ).first():
            raise StudyError(
                f"The series of {asset} in {period} is {skipped_row.reason}."
            )
    outputs.warn(
        "skipped_series",
        features.skipped_series(daily_features, expected_series),
        "Skipped series",
    )
    curves = compute_model_curves(
        prepare_model_days(daily_features, keys), [setting], keys
    ).drop("param_id")
    stored_curves = outputs.store("period_backtest", curves)
    report_metrics(stored_curves, outputs, "period_metrics", keys)
    return stored_curves


def period_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    asset: str | None = None,
    period: str | None = None,
    setting: Setting = DEFAULT_STRATEGY_PARAMS,
    sentiment_path: str | None = None,
    prices_path: str | None = None,
) -> DataFrame:
    """Backtest each asset within each study period, with models fitted to that period only.

    Writes daily rows to `period_backtest` and metrics to `period_metrics`. Unusable series are
    reported and skipped, unless a single series was requested, which raises `StudyError` instead.

    `sentiment_path` and `prices_path` override the archive and bars with Parquet or CSV series.
    All series at `sentiment_path` are tested, even for assets and periods not listed in the study.
    """
    inputs = Inputs(spark, data_dir)
    keys = ASSET_PERIOD_KEYS
    if sentiment_path is None:
        selected_periods = inputs.periods if period is None else [inputs.period(period)]
        series = periods.separate_periods(
            shared.load_period_series(inputs), selected_periods
        )
        expected_series = periods.explode_periods(
            inputs.table("assets"), selected_periods
        ).select(*keys)
    else:
        series = periods.separate_periods(
            shared.load_period_series(inputs, sentiment_path)
        )
        expected_series = series.select(*keys).distinct()
    series, expected_series = (
        periods.only(df, asset, period) for df in (series, expected_series)
    )
    prices = shared.load_price_series(inputs, prices_path, asset)
    daily_features = materialize(features.daily_features(series, prices, keys))
    return backtest_periods(
        daily_features,
        expected_series,
        Outputs(spark, output_dir),
        setting,
        asset,
        period,
    )
