"""Assign rows to study periods and merge the per-period series."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.config import Period, get_merge_precedence
from moodtape.functions.arrays import nested_literal
from moodtape.functions.dates import to_utc_date, to_utc_midnight

_BOUND_COLUMNS = ("start_date", "end_date")


def _to_array_literal(periods: Sequence[Period]) -> Column:
    data_type = "array<struct<period: string, start_date: date, end_date: date>>"
    return nested_literal([asdict(period) for period in periods], data_type)


def _post_in_period(
    start_date: Column, end_date: Column, whole_end_day: bool
) -> Column:
    if whole_end_day:
        return to_utc_date("created_utc").between(start_date, end_date)
    return F.col("created_utc").between(
        to_utc_midnight(start_date), to_utc_midnight(end_date)
    )


def explode_periods(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Replicate each row once per period, adding `period`, `start_date` and `end_date`."""
    return df.select("*", F.inline(_to_array_literal(periods)))


def assign_posts_to_periods(
    posts: DataFrame, periods: Sequence[Period], whole_end_day: bool = False
) -> DataFrame:
    """Return each post once per `period` that contains it. Periods may overlap.

    A period ends at 00:00 UTC on its end date, inclusive, unless `whole_end_day` is set.
    """
    in_period = _post_in_period(F.col("start_date"), F.col("end_date"), whole_end_day)
    return explode_periods(posts, periods).filter(in_period).drop(*_BOUND_COLUMNS)


def in_any_period(periods: Sequence[Period], whole_end_day: bool = False) -> Column:
    """Return whether `assign_posts_to_periods` would keep a post.

    The check on the overall date range allows predicate pushdown.
    """
    if not periods:
        return F.lit(False)
    start = to_utc_midnight(F.lit(min(period.start_date for period in periods)))
    end = to_utc_midnight(
        F.date_add(F.lit(max(period.end_date for period in periods)), 1)
    )
    return F.col("created_utc").between(start, end) & F.exists(
        _to_array_literal(periods),
        lambda p: _post_in_period(p["start_date"], p["end_date"], whole_end_day),
    )


def assign_days_to_periods(daily_df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return each row once per `period` that contains its date. Both bounds are inclusive."""
    in_period = F.col("date").between(F.col("start_date"), F.col("end_date"))
    return explode_periods(daily_df, periods).filter(in_period).drop(*_BOUND_COLUMNS)


def merge_periods(series: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Deduplicate by asset and date, keeping the highest-precedence period's value even if null."""
    period_names = get_merge_precedence(periods)
    precedence = nested_literal(period_names, "array<string>")
    filtered = series.filter(F.col("period").isin(period_names))
    ranked = filtered.withColumn(
        "place", F.array_position(precedence, F.col("period")).cast("int")
    )
    return ranked.groupBy("asset", "date").agg(
        F.min_by("avg_sentiment", "place").alias("avg_sentiment"),
        F.element_at(precedence, F.min("place")).alias("period"),
    )


def separate_periods(
    series: DataFrame, periods: Sequence[Period] | None = None
) -> DataFrame:
    """Return one value per asset, period and date, optionally filtered to the given `periods`."""
    if periods is not None:
        series = series.filter(
            F.col("period").isin([period.period for period in periods])
        )
    sentiment = F.max("avg_sentiment").alias("avg_sentiment")
    return series.groupBy("asset", "period", "date").agg(sentiment)


def only(df: DataFrame, asset: str | None, period: str | None) -> DataFrame:
    """Filter by asset and period, skipping either filter if its value is None."""
    for name, value in (("asset", asset), ("period", period)):
        if value is not None:
            df = df.filter(F.col(name) == value)
    return df


def find_non_empty_periods(series: DataFrame, period_names: Sequence[str]) -> set[str]:
    """Return the subset of `period_names` with at least one row."""
    non_empty = (
        series.filter(F.col("period").isin(list(period_names)))
        .select("period")
        .distinct()
    )
    return {row.period for row in non_empty.collect()}


def partition_status(
    series: DataFrame, bars: DataFrame, assets: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Count sentiment and price days per asset and period, flagging missing or unexpected data."""
    sentiment_days = series.groupBy("asset", "period").agg(
        F.count_distinct("date").alias("sentiment_days")
    )
    price_days = (
        assign_days_to_periods(bars.select("ticker", "date").distinct(), periods)
        .groupBy("ticker", "period")
        .agg(F.count("*").alias("price_days"))
    )
    expected = explode_periods(assets.select("asset", "ticker"), periods)
    status = (
        F.when(F.col("start_date").isNull(), "unexpected")
        .when(F.col("sentiment_days") == 0, "no_sentiment")
        .when(F.col("price_days") == 0, "no_prices")
        .otherwise("ok")
    )
    return (
        expected.join(price_days, ["ticker", "period"], "left")
        .join(sentiment_days, ["asset", "period"], "full")
        .fillna(0, ["sentiment_days", "price_days"])
        .select(
            "asset", "period", "sentiment_days", "price_days", status.alias("status")
        )
    )
