"""Jobs that align sentiment with prices and measure their relationship."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from moodtape.config import ALERT_THRESHOLD, REPORT_END, REPORT_START
from moodtape.operators import correlation, features, hypotheses, studies
from moodtape.operators.periods import merge_periods
from moodtape.plans import shared
from moodtape.plans.reporting import report_correlations
from moodtape.sources.inputs import Inputs
from moodtape.sources.outputs import Outputs


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared.load_archive_features(Inputs(spark, data_dir))


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align daily sentiment with prices; derive return, sentiment change and next-day target."""
    return _load_features(spark, data_dir)


def usable_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each configured asset's aligned series is usable for analysis."""
    inputs = Inputs(spark, data_dir)
    assets = inputs.table("assets").select("asset")
    return features.compute_series_status(shared.load_archive_features(inputs), assets)


def correlation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sentiment_path: str | None = None,
    prices_path: str | None = None,
    start: date = REPORT_START,
    end: date = REPORT_END,
) -> DataFrame:
    """Report the correlation of daily sentiment with price and return for each asset.

    `sentiment_path` points to a table written by `build_sentiment` or `merge_periods`, and
    `prices_path` to one written by `build_prices`.
    """
    aligned = shared.load_archive_features(
        Inputs(spark, data_dir), sentiment_path, prices_path
    )
    report_days = features.filter_report_days(aligned, start, end)
    return report_correlations(report_days, Outputs(spark, output_dir), "correlations")


def posts_to_correlation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = REPORT_START,
    end: date = REPORT_END,
) -> DataFrame:
    """Correlate sentiment with price and return, end to end from raw posts and bars."""
    inputs = Inputs(spark, data_dir)
    prioritized_periods = [
        period for period in inputs.periods if period.priority is not None
    ]
    sentiment = merge_periods(
        shared.compute_sentiment_from_posts(inputs, prioritized_periods),
        prioritized_periods,
    )
    aligned = features.daily_features(sentiment, shared.load_study_prices(inputs))
    report_days = features.filter_report_days(aligned, start, end)
    return report_correlations(
        report_days, Outputs(spark, output_dir), "post_correlations"
    )


def market_correlation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = REPORT_START,
    end: date = REPORT_END,
) -> DataFrame:
    """Report how each asset's price and return correlate with market-wide sentiment."""
    report_days = features.filter_report_days(
        shared.market_features(Inputs(spark, data_dir)), start, end
    )
    return report_correlations(
        report_days, Outputs(spark, output_dir), "market_correlations"
    )


def lagged_correlation(
    spark: SparkSession, data_dir: str, max_lag: int = 5
) -> DataFrame:
    """Compute lagged correlations per asset; at positive lags, sentiment leads returns."""
    return correlation.compute_lagged_correlations(
        _load_features(spark, data_dir), max_lag
    )


def rolling_correlation(
    spark: SparkSession, data_dir: str, span: int = 30
) -> DataFrame:
    """Compute the rolling correlation between sentiment and return for each asset."""
    complete_days = features.filter_complete_days(_load_features(spark, data_dir))
    return correlation.compute_rolling_correlations(complete_days, span)


def correlation_significance(
    spark: SparkSession,
    data_dir: str,
    start: date = REPORT_START,
    end: date = REPORT_END,
) -> DataFrame:
    """Screen all assets for statistically significant correlations."""
    return correlation.compute_significance(
        features.filter_report_days(_load_features(spark, data_dir), start, end)
    )


def bootstrap_correlation(
    spark: SparkSession,
    data_dir: str,
    start: date = REPORT_START,
    end: date = REPORT_END,
    resamples: int = 1000,
    confidence: float = 0.9,
) -> DataFrame:
    """Bootstrap a confidence interval for each asset's correlation by resampling its days."""
    report_days = features.filter_report_days(
        _load_features(spark, data_dir), start, end
    )
    return correlation.compute_bootstrap_intervals(report_days, resamples, confidence)


def alert_event_study(
    spark: SparkSession, data_dir: str, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compare forward returns after sentiment alert days with those after other days."""
    return studies.run_event_study(_load_features(spark, data_dir), threshold)


def sentiment_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assets into daily sentiment quintiles and compare their forward returns."""
    return studies.compute_quintile_returns(_load_features(spark, data_dir))


def sentiment_granger(
    spark: SparkSession, data_dir: str, lags: int = 3, min_days: int = 30
) -> DataFrame:
    """Test whether sentiment Granger-causes returns for each asset."""
    return hypotheses.run_granger_tests(_load_features(spark, data_dir), lags, min_days)
