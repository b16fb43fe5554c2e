"""Grid search over the five strategy parameters without backtesting each combination.

Total return and Sharpe ratio derive from three aggregates of daily returns: the sum, the sum of
squares and the compounded growth. This triple, called a *leg*, is order-independent and mergeable
across disjoint sets of days. Under `strategy.position`, a parameter set is long or short on the
days on one side of a sentiment level. Returns are therefore aggregated once per band between
adjacent levels, running aggregates give the legs on either side of each level, and each parameter
set is evaluated by merging a few legs.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from moodtape.config import ASSET_KEYS, TRADING_DAYS_PER_YEAR
from moodtape.functions.arrays import nested_literal
from moodtape.functions.performance import date_ordered_window
from moodtape.functions.stats import EPSILON
from moodtape.operators.strategy import OUTLIER

# Thresholds use a step size of 0.05. SHORT_LEVELS is a prefix of SENTIMENT_LEVELS.
SENTIMENT_LEVELS = [step / 20 for step in range(-20, 21)]
SHORT_LEVELS = [step / 20 for step in range(-20, 1)]
PROBA_LEVELS = [step / 20 for step in range(8, 19)]

_BEHAVIOUR_TYPE = "struct<use_alerts: boolean, enable_short: boolean, short_level: int, n_alike: bigint>"


def _enumerate_behaviours(level: int) -> list[dict]:
    """List the distinct behaviours at a sentiment level, with counts of equivalent parameter sets.

    Each parameter that a mode ignores multiplies the count. With alerts and shorting enabled, an
    alert level at or below the short level has no effect, since those days are already short.
    """
    n_levels = len(SENTIMENT_LEVELS)
    n_short_levels = len(SHORT_LEVELS)
    behaviours = [(True, False, 0, n_short_levels)]
    behaviours += [
        (True, True, short_level, 1)
        for short_level in range(min(level, n_short_levels))
    ]
    if level < n_short_levels:
        behaviours += [(True, True, level, level + 1), (False, True, level, n_levels)]
    if level == 0:
        behaviours += [(False, False, 0, n_levels * n_short_levels)]
    return [
        dict(zip(("use_alerts", "enable_short", "short_level", "n_alike"), b))
        for b in behaviours
    ]


def _make_leg(total: Column, sum_squares: Column, growth: Column) -> Column:
    return F.struct(
        total.alias("total"), sum_squares.alias("squares"), growth.alias("growth")
    )


def _combine_legs(*legs: Column) -> Column:
    def merge(a: Column, b: Column) -> Column:
        return _make_leg(
            a["total"] + b["total"],
            a["squares"] + b["squares"],
            a["growth"] * b["growth"],
        )

    return reduce(merge, legs)


def _aggregate_legs_by_band(signals: DataFrame) -> DataFrame:
    """Aggregate legs per asset, probability threshold and sentiment band.

    The legs are `calm` (long on normal days), `odd` (long on outlier days) and `short`. Band k
    holds days with sentiment in [level k - 1, level k). Each asset's first day also contributes
    a zero return to all other bands, so no band is missing.
    """
    levels = F.lit(SENTIMENT_LEVELS)
    sentiment = F.col("avg_sentiment")
    banded = signals.withColumns(
        {
            "band": F.size(F.filter(levels, lambda level: level <= sentiment)),
            "is_first": F.row_number().over(date_ordered_window(ASSET_KEYS)) == 1,
            "n_days": F.count("*").over(Window.partitionBy("asset")),
        }
    )
    all_bands = F.sequence(F.lit(0), F.lit(len(SENTIMENT_LEVELS)))
    exploded = banded.withColumn(
        "level",
        F.explode(F.when(F.col("is_first"), all_bands).otherwise(F.array("band"))),
    ).withColumn("proba_threshold", F.explode(F.lit(PROBA_LEVELS)))

    def aggregate_leg(in_position: Column, side: int) -> Column:
        is_included = in_position & (F.col("level") == F.col("band"))
        returns = F.when(is_included, F.col("ret") * side).otherwise(0.0)
        return _make_leg(
            F.sum(returns), F.sum(returns * returns), F.product(1 + returns)
        )

    is_confident = F.col("proba") > F.col("proba_threshold")
    is_outlier = F.col("anomaly") == OUTLIER
    return exploded.groupBy("asset", "n_days", "proba_threshold", "level").agg(
        aggregate_leg(is_confident & ~is_outlier, 1).alias("calm"),
        aggregate_leg(is_confident & is_outlier, 1).alias("odd"),
        aggregate_leg(F.lit(True), -1).alias("short"),
    )


def _accumulate_legs_by_level(bands: DataFrame) -> DataFrame:
    """Compute cumulative legs below (`_below`) and at or above (`_above`) each sentiment level."""
    base_window = Window.partitionBy("asset", "proba_threshold")
    below = base_window.orderBy("level").rowsBetween(Window.unboundedPreceding, 0)
    above = base_window.orderBy(F.desc("level")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = below.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def running_leg(name: str, window: WindowSpec) -> Column:
        def agg_field(agg_func: Callable[[Column], Column], field: str) -> Column:
            return agg_func(F.col(name)[field]).over(window)

        return _make_leg(
            agg_field(F.sum, "total"),
            agg_field(F.sum, "squares"),
            agg_field(F.product, "growth"),
        )

    return (
        bands.withColumns(
            {f"{name}_above": running_leg(name, above) for name in ("calm", "odd")}
        )
        .withColumns(
            {
                f"{name}_below": running_leg(name, below)
                for name in ("calm", "odd", "short")
            }
        )
        .withColumn("short_legs", F.collect_list("short_below").over(full_window))
        .filter(F.col("level") < len(SENTIMENT_LEVELS))
    )


def _evaluate_behaviours(level_legs: DataFrame) -> DataFrame:
    """Compute each behaviour's return and Sharpe ratio, with a representative parameter set."""
    by_level = [_enumerate_behaviours(level) for level in range(len(SENTIMENT_LEVELS))]
    behaviours = nested_literal(by_level, f"array<array<{_BEHAVIOUR_TYPE}>>")[
        F.col("level")
    ]
    normal_below, normal_above, outlier_below, outlier_above = map(
        F.col, ("calm_below", "calm_above", "odd_below", "odd_above")
    )
    short_leg = F.col("short_legs")[F.col("short_level")]
    use_alerts = F.col("use_alerts")
    enable_short = F.col("enable_short")
    combined_leg = (
        F.when(use_alerts & enable_short, _combine_legs(short_leg, normal_above))
        .when(enable_short, _combine_legs(short_leg, normal_above, outlier_above))
        .when(use_alerts, _combine_legs(normal_below, outlier_below, outlier_above))
        .otherwise(
            _combine_legs(normal_below, normal_above, outlier_below, outlier_above)
        )
    )
    behaviour_legs = level_legs.select("*", F.inline(behaviours)).withColumn(
        "earned", combined_leg
    )

    n_days = F.col("n_days")
    total = F.col("earned.total")
    sum_squares = F.col("earned.squares")
    sum_sq_dev = sum_squares - total * total / n_days
    sharpe = (
        total
        / n_days
        / F.sqrt(sum_sq_dev / (n_days - 1))
        * math.sqrt(TRADING_DAYS_PER_YEAR)
    )
    return behaviour_legs.withColumns(
        {
            "sharpe": F.when(sum_sq_dev > sum_squares * EPSILON, sharpe).otherwise(0.0),
            "total_return": F.col("earned.growth") - 1,
            "sentiment_threshold": F.lit(SENTIMENT_LEVELS)[F.col("level")],
            "short_threshold": F.lit(SHORT_LEVELS)[F.col("short_level")],
        }
    )


def run_grid_sweep(signals: DataFrame) -> DataFrame:
    """Summarize Sharpe ratios and returns over the full parameter grid, per asset and mode."""
    threshold_cols = ("sentiment_threshold", "proba_threshold", "short_threshold")
    results = _evaluate_behaviours(
        _accumulate_legs_by_level(_aggregate_legs_by_band(signals))
    )
    return results.groupBy("asset", "use_alerts", "enable_short").agg(
        F.sum("n_alike").alias("n_settings"),
        F.max("sharpe").alias("best_sharpe"),
        (F.sum(F.col("sharpe") * F.col("n_alike")) / F.sum("n_alike")).alias(
            "mean_sharpe"
        ),
        F.max("total_return").alias("best_return"),
        F.min("total_return").alias("worst_return"),
        *[F.max_by(name, "sharpe").alias(name) for name in threshold_cols],
    )
