"""Derive alerts, positions and equity curves from signals.

The rules read `proba` and `anomaly` as ordinary columns, whether produced by a model or a formula.
Positions earn the same day's return, which introduces look-ahead bias: the curves measure signal
fit, not tradable performance. See `performance.compute_next_day_results`.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from moodtape.cluster import spread
from moodtape.config import ASSET_KEYS, Setting
from moodtape.functions.arrays import nested_literal
from moodtape.functions.performance import date_ordered_window, equity_curve
from moodtape.operators.joins import broadcast_if_small
from moodtape.schemas import STRATEGY_PARAMS_SCHEMA

# Strategy parameter sets, as a short sequence or a DataFrame of any size.
Settings = Sequence[Setting] | DataFrame

OUTLIER, NORMAL = -1, 1
LONG, FLAT, SHORT = 1, 0, -1

# Without a model, a day is an outlier when its absolute return exceeds this threshold.
LARGE_MOVE = 0.04

# Columns added by `run_backtests`.
TRACE_COLUMNS = ("alert", "position", "strategy_return", "cum_strategy", "cum_buy_hold")

_SETTINGS_PER_TASK = 64


def with_baseline_signals(features: DataFrame) -> DataFrame:
    """Add model-free signals: `proba` from lagged sentiment and `anomaly` from large returns."""
    prev_sentiment = F.lag("avg_sentiment", default=0.0).over(
        date_ordered_window(ASSET_KEYS)
    )
    anomaly = F.when(F.abs("ret") > LARGE_MOVE, OUTLIER).otherwise(NORMAL)
    return features.withColumns({"proba": (1 + prev_sentiment) / 2, "anomaly": anomaly})


def alert() -> Column:
    """Flag days with below-threshold sentiment or an anomaly, if alerts are enabled."""
    is_low_sentiment = F.col("avg_sentiment") < F.col("sentiment_threshold")
    return F.col("use_alerts") & (is_low_sentiment | (F.col("anomaly") == OUTLIER))


def position() -> Column:
    """Return SHORT on low sentiment if enabled, else LONG on a confident signal, else FLAT.

    With alerts enabled, a long-only strategy treats an alert as a dip to buy and requires one to
    go long. A long/short strategy treats an alert as a warning that blocks going long.
    """
    is_short = F.col("enable_short") & (
        F.col("avg_sentiment") < F.col("short_threshold")
    )
    long_allowed = ~F.col("use_alerts") | (alert() != F.col("enable_short"))
    is_confident = F.col("proba") > F.col("proba_threshold")
    return (
        F.when(is_short, SHORT).when(is_confident & long_allowed, LONG).otherwise(FLAT)
    )


def _cross_join_settings(
    signals: DataFrame, settings: Settings, keys: Sequence[str]
) -> DataFrame:
    """Cross join daily rows with parameter sets, adding the parameter columns and a `block` id.

    A few parameter sets are exploded from a literal, avoiding a shuffle. A large table is joined
    in blocks to maintain parallelism even when there are few assets.
    """
    if isinstance(settings, DataFrame):
        first_rows = settings.take(_SETTINGS_PER_TASK + 1)
        if len(first_rows) > _SETTINGS_PER_TASK:
            n_blocks = math.ceil(settings.count() / _SETTINGS_PER_TASK)
            blocks = settings.withColumn(
                "block", F.pmod(F.hash("param_id"), F.lit(n_blocks))
            )
            block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
            replicated = spread(
                signals.withColumn("block", block_ids), [*keys, "block"]
            )
            return replicated.join(broadcast_if_small(blocks), "block")
        settings = [Setting(**row.asDict()) for row in first_rows]
    data_type = ArrayType(StructType.fromDDL(STRATEGY_PARAMS_SCHEMA)).simpleString()
    settings_array = nested_literal([asdict(params) for params in settings], data_type)
    return signals.select("*", F.lit(0).alias("block"), F.inline(settings_array))


def run_backtests(
    signals: DataFrame, settings: Settings, keys: Sequence[str] = ASSET_KEYS
) -> DataFrame:
    """Backtest each series, returning one row per day and `param_id` with `TRACE_COLUMNS` added."""
    with_benchmark = signals.withColumn(
        "cum_buy_hold", equity_curve(F.col("ret"), keys)
    )
    positions = _cross_join_settings(with_benchmark, settings, keys).withColumns(
        {"alert": alert(), "position": position()}
    )
    returns = positions.withColumn("strategy_return", F.col("ret") * F.col("position"))
    curve = equity_curve(F.col("strategy_return"), [*keys, "block", "param_id"])
    results = returns.withColumn("cum_strategy", curve)
    return results.select(
        *keys, "param_id", *signals.drop(*keys).columns, *TRACE_COLUMNS
    )
