"""Benchmarks and rule-based backtests that serve as baselines for the models."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.config import ASSET_PERIOD_KEYS, ASSET_PARAM_KEYS
from moodtape.operators import performance, strategy, sweep
from moodtape.operators.features import filter_complete_days
from moodtape.operators.periods import assign_days_to_periods
from moodtape.plans import shared
from moodtape.sources.inputs import Inputs


def _days(inputs: Inputs) -> DataFrame:
    return filter_complete_days(shared.load_archive_features(inputs))


def _build_baseline_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    signals = strategy.with_baseline_signals(_days(inputs))
    return strategy.run_backtests(signals, inputs.table("strategy_params"))


def buy_hold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's buy-and-hold equity curve, running peak and drawdown."""
    return performance.compute_buy_hold_curves(_days(Inputs(spark, data_dir)))


def buy_hold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy-and-hold return, volatility, Sharpe ratio and drawdown per asset and period."""
    inputs = Inputs(spark, data_dir)
    days = assign_days_to_periods(_days(inputs), inputs.periods)
    return performance.buy_hold_metrics(days, ASSET_PERIOD_KEYS)


def rule_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline strategy's daily alerts, positions and equity for every setting."""
    columns = ("date", "proba", "anomaly", *strategy.TRACE_COLUMNS)
    return _build_baseline_curves(spark, data_dir).select(*ASSET_PARAM_KEYS, *columns)


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline strategy metrics per asset and setting."""
    return performance.compute_strategy_metrics(
        _build_baseline_curves(spark, data_dir)
    ).drop("short_days")


def signal_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract chart data for each baseline backtest: signal markers and axis bounds."""
    return performance.signal_points(_build_baseline_curves(spark, data_dir))


def next_day_backtest(
    spark: SparkSession, data_dir: str, cost: float = performance.TRADING_COST
) -> DataFrame:
    """Backtest with trading costs, lagging signals by one day to avoid look-ahead bias."""
    return performance.compute_next_day_results(
        _build_baseline_curves(spark, data_dir), cost
    )


def trade_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily positions into long and short trades with their dates and returns."""
    return performance.extract_trades(_build_baseline_curves(spark, data_dir))


def portfolio_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-weighted portfolio curves over all assets per setting, versus buy-and-hold."""
    return performance.compute_portfolio_curves(_build_baseline_curves(spark, data_dir))


def setting_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each strategy setting with buy-and-hold across all assets."""
    return performance.build_leaderboard(rule_metrics(spark, data_dir))


def grid_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search all 37,884 settings of the five parameters; return the best per asset and mode."""
    return sweep.run_grid_sweep(
        strategy.with_baseline_signals(_days(Inputs(spark, data_dir)))
    )


def walk_forward_tuning(
    spark: SparkSession, data_dir: str, min_past_days: int = 60
) -> DataFrame:
    """Evaluate walk-forward tuning by trading each month with the best setting to date.

    Returns match `next_day_backtest`, net of costs. Ties are broken by the lowest `param_id`, and
    `hindsight_return` is what the month's best setting would have earned.
    """
    return performance.tune_monthly(
        _build_baseline_curves(spark, data_dir), min_past_days
    )
