"""Daily price bars: asset joins, validation and drawdown statistics."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtape.functions.arrays import bind
from moodtape.functions.performance import date_ordered_window
from moodtape.operators.joins import fits_broadcast, salted_join
from moodtape.operators.versions import latest_fetch
from moodtape.schemas import BAR_FIELDS, PRICE_FIELDS

# Flag a close that rises or falls by more than this factor from the previous positive close.
JUMP_FACTOR = 2


def current_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by ticker and date, keeping the latest fetch."""
    return latest_fetch(bars, "ticker", "date")


def filter_date_range(bars: DataFrame, start: date, end: date) -> DataFrame:
    """Filter bars to [`start`, `end`), matching the end-exclusive ranges of price sources."""
    return bars.filter((F.col("date") >= start) & (F.col("date") < end))


def is_full_bar() -> Column:
    """Return whether all five fields of a bar are non-null."""
    return F.least(*[F.col(name).isNotNull() for name in BAR_FIELDS])


def join_bars_to_assets(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Join bars to assets on ticker. Expects one bar per ticker and date.

    Bars per ticker are bounded by the number of dates, but any number of assets can share a
    ticker. The asset side is therefore salted when it is too large to broadcast.
    """
    tickers = assets.select("asset", "ticker").dropna(subset="ticker")
    if fits_broadcast(tickers):
        asset_bars = bars.join(F.broadcast(tickers), "ticker")
    else:
        asset_bars = salted_join(tickers, bars, "ticker")
    return asset_bars.select("asset", *bars.drop("fetched_at").columns)


def get_latest_asset_prices(raw_bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the most recently fetched bar for each asset and date.

    If the assets can be broadcast, the join runs first. Deduplicating by asset and date then
    leaves the rows partitioned as the downstream sentiment join requires.
    """
    tickers = assets.select("asset", "ticker").dropna(subset="ticker")
    if not fits_broadcast(tickers):
        return join_bars_to_assets(current_bars(raw_bars), assets)
    asset_bars = latest_fetch(
        raw_bars.join(F.broadcast(tickers), "ticker"), "asset", "date"
    )
    return asset_bars.select("asset", *raw_bars.drop("fetched_at").columns)


def validate_bars(bars: DataFrame) -> DataFrame:
    """Return one row per bar and failed check, named in `fault`. Expects deduplicated bars."""
    close, high, low, open_price = map(F.col, PRICE_FIELDS)
    preceding_window = date_ordered_window(["ticker"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_valid_close = F.last(F.when(close > 0, close), ignorenulls=True).over(
        preceding_window
    )
    prev_close = F.col("before")
    checks = {
        "missing_value": ~is_full_bar(),
        "not_positive": F.least(*PRICE_FIELDS) <= 0,
        "bad_range": (high < F.greatest(low, open_price, close))
        | (low > F.least(open_price, close)),
        "jump": (close > 0)
        & ((close > prev_close * JUMP_FACTOR) | (close < prev_close / JUMP_FACTOR)),
    }
    failures = F.array_compact(
        F.array(*[F.when(failed, name) for name, failed in checks.items()])
    )
    with_prev_close = bars.withColumn("before", last_valid_close)
    return with_prev_close.select("ticker", "date", F.explode(failures).alias("fault"))


def buy_hold_stats(raw_bars: Column) -> Column:
    """Return a struct of buy-and-hold return and drawdown since a ticker's first positive close.

    Expects an array of (`date`, `fetched_at`, `close`) structs and uses each date's latest fetch.
    """

    def filter_latest_valid(sorted_bars: Column) -> Column:
        def is_latest_valid(bar: Column, i: Column) -> Column:
            return (bar["close"] > 0) & ~F.get(sorted_bars, i + 1)["date"].eqNullSafe(
                bar["date"]
            )

        return F.filter(sorted_bars, is_latest_valid)

    def compute_stats(bars: Column) -> Column:
        first_close = F.get(bars, 0)["close"]
        last_bar = F.get(bars, F.size(bars) - 1)

        def update_drawdown(acc: Column, close: Column) -> Column:
            peak = F.greatest(acc[0], close / first_close)
            return F.array(peak, F.greatest(acc[1], peak - close / first_close))

        return F.struct(
            F.size(bars).cast("long").alias("n_days"),
            last_bar["date"].alias("last_date"),
            last_bar["close"].alias("last_close"),
            (last_bar["close"] / first_close - 1).alias("total_return"),
            (
                F.array_max(bars["close"]) / first_close
                - last_bar["close"] / first_close
            ).alias("drawdown"),
            F.aggregate(bars["close"], F.lit([0.0, 0.0]), update_drawdown)[1].alias(
                "max_drawdown"
            ),
        )

    return bind(bind(F.sort_array(raw_bars), filter_latest_valid), compute_stats)
