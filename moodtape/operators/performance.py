"""Performance metrics for buy-and-hold and for the equity curves from `strategy.run_backtests`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtape.cluster import materialize
from moodtape.config import ASSET_KEYS, ASSET_PARAM_KEYS, TRADING_DAYS_PER_YEAR
from moodtape.functions.formatting import format_decimal, percent
from moodtape.functions.performance import (
    date_ordered_window,
    compound_returns,
    equity_curve,
    running_peak,
    sharpe,
    cumulative_window,
    volatility,
)
from moodtape.functions.stats import snap_to_zero
from moodtape.operators.ranking import with_row_number
from moodtape.operators.strategy import FLAT, LONG, SHORT

# Transaction cost per unit of position change, as a fraction of capital.
TRADING_COST = 0.001
# Returns within this tolerance of another strategy or of buy-and-hold count as a tie.
TIE_TOLERANCE = 1e-9
# Multipliers applied to the curves' minimum and maximum to pad a chart's y-axis.
AXIS_LOW, AXIS_HIGH = 0.98, 1.02


def compute_buy_hold_curves(
    daily_df: DataFrame, keys: Sequence[str] = ASSET_KEYS
) -> DataFrame:
    """Compute the buy-and-hold equity curve, running peak and drawdown for each series."""
    equity = equity_curve(F.col("ret"), keys)
    curves = daily_df.select(*keys, "date", "ret", equity.alias("cum_buy_hold"))
    peak = F.col("peak")
    drawdown = peak - F.col("cum_buy_hold")
    return curves.withColumn("peak", running_peak("cum_buy_hold", keys)).withColumns(
        {"drawdown": drawdown, "relative_drawdown": F.when(peak > 0, drawdown / peak)}
    )


def buy_hold_metrics(
    daily_df: DataFrame, keys: Sequence[str] = ASSET_KEYS
) -> DataFrame:
    """Compute buy-and-hold return, volatility, Sharpe ratio and max drawdown for each series."""
    curves = compute_buy_hold_curves(daily_df, keys)
    return curves.groupBy(*keys).agg(
        F.count("*").alias("n_days"),
        (F.max_by("cum_buy_hold", "date") - 1).alias("total_return"),
        volatility("ret").alias("volatility"),
        sharpe("ret").alias("sharpe"),
        F.max("drawdown").alias("max_drawdown"),
    )


def compute_strategy_metrics(
    curves: DataFrame,
    keys: Sequence[str] = ASSET_PARAM_KEYS,
    days_per_year: int = TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Compute one row of metrics per backtest. Drawdown is a difference in equity, not a ratio."""
    drawdowns = curves.withColumn(
        "fall", running_peak("cum_strategy", keys) - F.col("cum_strategy")
    )
    return drawdowns.groupBy(*keys).agg(
        F.count("*").alias("n_days"),
        (F.max_by("cum_strategy", "date") - 1).alias("total_return"),
        (F.max_by("cum_buy_hold", "date") - 1).alias("buy_hold_return"),
        volatility("strategy_return", days_per_year).alias("volatility"),
        sharpe("strategy_return", days_per_year).alias("sharpe"),
        F.max("fall").alias("max_drawdown"),
        F.count_if(F.col("position") == SHORT).alias("short_days"),
        F.avg(F.abs("position")).alias("gross_exposure"),
        F.avg("position").alias("net_exposure"),
    )


def format_metrics(
    metrics: DataFrame, keys: Sequence[str] = ASSET_PARAM_KEYS
) -> DataFrame:
    """Format the headline metrics from `compute_strategy_metrics` as strings."""
    percent_columns = ("max_drawdown", "gross_exposure", "net_exposure")
    return metrics.select(
        *keys,
        percent("total_return"),
        format_decimal("sharpe", 2),
        *map(percent, percent_columns),
    )


def with_chart_marks(curves: DataFrame) -> DataFrame:
    """Add the y-values of alert and position markers, and the chart's y-axis bounds."""
    window = Window.partitionBy(*ASSET_PARAM_KEYS)
    curve_columns = ("cum_strategy", "cum_buy_hold")
    return curves.withColumns(
        {
            "alert_level": F.when(F.col("alert"), F.col("cum_buy_hold")),
            "position_level": F.when(F.col("position") != FLAT, F.col("cum_strategy")),
            "y_min": F.min(F.least(*curve_columns)).over(window) * AXIS_LOW,
            "y_max": F.max(F.greatest(*curve_columns)).over(window) * AXIS_HIGH,
        }
    )


def signal_points(curves: DataFrame) -> DataFrame:
    """Return chart markers for each backtest's alert, long and short days, with axis bounds."""
    points = with_chart_marks(curves).select(
        *ASSET_PARAM_KEYS,
        "date",
        F.col("alert").alias("is_alert"),
        (F.col("position") == LONG).alias("is_long"),
        (F.col("position") == SHORT).alias("is_short"),
        "alert_level",
        "position_level",
        "y_min",
        "y_max",
    )
    return points.filter("is_alert OR is_long OR is_short")


def _with_next_day_execution(curves: DataFrame, cost: float) -> DataFrame:
    """Lag positions by one day and add turnover (`trades`) and the `gross` and `net` returns."""
    window = date_ordered_window(ASSET_PARAM_KEYS)
    held_position, prev_held_position = (
        F.lag("position", offset, FLAT).over(window) for offset in (1, 2)
    )
    turnover = F.abs(held_position - prev_held_position)
    delayed = curves.withColumns(
        {"gross": F.col("ret") * held_position, "trades": turnover}
    )
    return delayed.withColumn("net", F.col("gross") - cost * F.col("trades"))


def tune_monthly(
    curves: DataFrame, min_past_days: int, cost: float = TRADING_COST
) -> DataFrame:
    """Run monthly walk-forward optimization for each asset.

    Selects the parameter set with the best prior net return and reports its return for the month.
    """
    month = F.trunc("date", "month").alias("month")
    monthly = _with_next_day_execution(curves, cost).groupBy(*ASSET_PARAM_KEYS, month)
    monthly = monthly.agg(
        F.count("*").alias("n_days"),
        F.product(1 + F.col("net")).alias("growth"),
        compound_returns(F.col("ret")).alias("buy_hold"),
    )
    window = Window.partitionBy(*ASSET_PARAM_KEYS).orderBy("month")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    history_columns = {
        "n_past": F.sum("n_days").over(preceding_window),
        "past": F.product("growth").over(preceding_window) - 1,
    }
    candidates = monthly.withColumns(history_columns).filter(
        F.col("n_past") >= min_past_days
    )
    best_past_return = F.max("past").over(Window.partitionBy("asset", "month"))
    is_best = F.col("past") >= best_past_return - TIE_TOLERANCE
    candidates = candidates.withColumn("leader", F.when(is_best, F.col("param_id")))
    return candidates.groupBy("asset", "month", "n_past", "n_days").agg(
        F.min("leader").alias("param_id"),
        snap_to_zero(F.min_by("past", "leader")).alias("past_return"),
        snap_to_zero(F.min_by("growth", "leader") - 1).alias("month_return"),
        snap_to_zero(F.max("growth") - 1).alias("hindsight_return"),
        snap_to_zero(F.max("buy_hold")).alias("buy_hold_return"),
    )


def compute_next_day_results(
    curves: DataFrame, cost: float = TRADING_COST
) -> DataFrame:
    """Compute each backtest's performance with next-day execution and transaction costs."""
    delayed = _with_next_day_execution(curves, cost)
    net_return = F.col("net")
    return delayed.groupBy(*ASSET_PARAM_KEYS).agg(
        F.count("*").alias("n_days"),
        F.sum("trades").alias("turnover"),
        (F.max_by("cum_strategy", "date") - 1).alias("same_day_return"),
        compound_returns(F.col("gross")).alias("next_day_return"),
        compound_returns(net_return).alias("net_return"),
        sharpe(net_return).alias("net_sharpe"),
    )


def extract_trades(curves: DataFrame) -> DataFrame:
    """Group consecutive rows with the same long or short position into one row per trade."""
    keys = ASSET_PARAM_KEYS
    position = F.col("position")
    flagged = curves.withColumns(
        {
            "turns": position
            != F.lag(position, 1, FLAT).over(date_ordered_window(keys)),
            "is_last": F.lead("date").over(date_ordered_window(keys)).isNull(),
        }
    )
    runs = flagged.withColumn(
        "run", F.count_if("turns").over(cumulative_window(keys))
    ).filter(position != FLAT)
    trades = runs.groupBy(*keys, "run").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.when(F.max(position) == LONG, "long").otherwise("short").alias("side"),
        F.count("*").alias("n_days"),
        compound_returns(F.col("strategy_return")).alias("trade_return"),
        F.bool_or("is_last").alias("still_open"),
    )
    return trades.drop("run")


def compute_portfolio_curves(curves: DataFrame) -> DataFrame:
    """Compute portfolio equity per parameter set, equally weighting the assets trading each day."""
    daily_df = curves.groupBy("param_id", "date").agg(
        F.count("*").alias("n_assets"),
        F.count_if(F.col("position") == LONG).alias("n_long"),
        F.count_if(F.col("position") == SHORT).alias("n_short"),
        F.avg("strategy_return").alias("portfolio_return"),
        F.avg("ret").alias("benchmark_return"),
    )
    return daily_df.withColumns(
        {
            "cum_portfolio": equity_curve(F.col("portfolio_return"), ["param_id"]),
            "cum_benchmark": equity_curve(F.col("benchmark_return"), ["param_id"]),
        }
    )


def build_leaderboard(metrics: DataFrame) -> DataFrame:
    """Compare each parameter set against buy-and-hold across all assets.

    The median is computed by rank, as Spark's built-in would collect all assets' values in one task.
    """
    excess = (F.col("total_return") - F.col("buy_hold_return")).alias("excess")
    results = materialize(
        metrics.select(*ASSET_PARAM_KEYS, "sharpe", "gross_exposure", excess)
    )
    is_median_row = F.abs(2 * F.col("place") - F.col("group_size") - 1) <= 1
    ranked = with_row_number(results, ["param_id"], ["sharpe", "asset"])
    return ranked.groupBy("param_id").agg(
        F.count("*").alias("n_assets"),
        F.count_if(F.col("excess") > TIE_TOLERANCE).alias("n_better"),
        F.count_if(F.col("excess") < -TIE_TOLERANCE).alias("n_worse"),
        F.avg("excess").alias("mean_excess"),
        F.avg(F.when(is_median_row, F.col("sharpe"))).alias("median_sharpe"),
        F.avg("gross_exposure").alias("mean_exposure"),
    )
