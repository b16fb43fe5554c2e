"""Join sentiment with prices and build the daily features used by every analysis."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtape.cluster import materialize, spread
from moodtape.config import ASSET_KEYS
from moodtape.functions.performance import date_ordered_window
from moodtape.operators.joins import broadcast_if_small
from moodtape.operators.prices import is_full_bar


def _select_closes(prices: DataFrame) -> DataFrame:
    full_bar = F.col("full_bar") if "full_bar" in prices.columns else is_full_bar()
    return prices.select("asset", "date", "close", full_bar.alias("full_bar"))


def daily_features(
    sentiment: DataFrame, prices: DataFrame, keys: Sequence[str] = ASSET_KEYS
) -> DataFrame:
    """Join sentiment with price bars and derive the return, sentiment change and next-day `target`.

    Expects one sentiment row and one bar per series and day. Lags and leads run over the joined
    rows, so returns span date gaps. Null closes are forward-filled when computing returns. The last
    day's target is unknown and defaults to 0. A day is `complete` if it has all model inputs.

    The result is partitioned by series, so downstream windows and aggregations need no shuffle.
    """
    daily_sentiment = sentiment.select(*keys, "date", "avg_sentiment")
    return _derive_features(
        daily_sentiment.join(_select_closes(prices), ["asset", "date"]), keys
    )


def market_features(market: DataFrame, prices: DataFrame) -> DataFrame:
    """Like `daily_features`, but use one market-wide sentiment series for every asset."""
    sentiment = broadcast_if_small(materialize(market.select("date", "avg_sentiment")))
    return _derive_features(_select_closes(prices).join(sentiment, "date"), ASSET_KEYS)


def _derive_features(aligned: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = date_ordered_window(keys)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    sentiment = F.col("avg_sentiment")
    prev_close = F.col("previous_close")
    lagged = spread(aligned, keys).withColumns(
        {
            "previous_close": F.last("close", ignorenulls=True).over(preceding_window),
            "sentiment_change": sentiment - F.lag(sentiment).over(window),
        }
    )
    returns = lagged.withColumn(
        "ret", F.try_divide(F.coalesce("close", prev_close), prev_close) - 1
    )
    is_complete = (
        F.col("full_bar") & is_usable() & F.col("sentiment_change").isNotNull()
    )
    return returns.select(
        *keys,
        "date",
        "avg_sentiment",
        "close",
        "ret",
        "sentiment_change",
        F.when(F.lead("ret").over(window) > 0, 1).otherwise(0).alias("target"),
        "full_bar",
        is_complete.alias("complete"),
    )


def is_usable() -> Column:
    """Return whether a day has both a sentiment value and a return."""
    return F.col("avg_sentiment").isNotNull() & F.col("ret").isNotNull()


def filter_complete_days(features: DataFrame) -> DataFrame:
    """Filter to the complete days used by models and backtests."""
    return features.filter("complete").drop("full_bar", "complete")


def filter_report_days(
    features: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter to usable days with a full bar in the date range.

    The first return may be based on a close from before `start`.
    """
    in_range = F.col("date").between(start or F.col("date"), end or F.col("date"))
    return features.filter(F.col("full_bar") & is_usable() & in_range)


def with_next_day(features: DataFrame) -> DataFrame:
    """Add `next_date` and `next_ret` from the asset's next aligned day, even if incomplete."""
    lead_columns = {
        f"next_{name}": F.lead(name).over(date_ordered_window(ASSET_KEYS))
        for name in ("date", "ret")
    }
    return features.withColumns(lead_columns)


def compute_series_status(features: DataFrame, expected: DataFrame) -> DataFrame:
    """Compute day counts and a `status` (ok, unusable or empty) for each series in `expected`."""
    keys = expected.columns
    counts = features.groupBy(*keys).agg(
        F.count("*").alias("n_aligned"),
        F.count_if(is_usable()).alias("n_usable"),
        F.count_if("complete").alias("n_complete"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    status = (
        F.when(F.col("n_aligned") == 0, "empty")
        .when(F.col("n_usable") == 0, "unusable")
        .otherwise("ok")
    )
    return expected.join(counts, keys, "left").fillna(0).withColumn("status", status)


def skipped_series(features: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the series in `expected` that have no complete days to model, with a `reason`."""
    reason = F.when(F.col("status") == "ok", "incomplete").otherwise(F.col("status"))
    skipped = compute_series_status(features, expected).filter(F.col("n_complete") == 0)
    return skipped.select(*expected.columns, reason.alias("reason"))
