"""Streaming jobs that maintain daily metrics, handling late data, edits and revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.config import ALERT_THRESHOLD
from moodtape.operators.prices import join_bars_to_assets, current_bars, buy_hold_stats
from moodtape.operators.sentiment import post_date, with_avg_sentiment
from moodtape.sources.inputs import Inputs
from moodtape.sources.outputs import Outputs
from moodtape.stores.batch_table import BatchTable, latest_per_key
from moodtape.streaming.post_state import TOTALS_SCHEMA, MarketState, PostState, add_up
from moodtape.streaming.settling import SETTLE_DAYS, SettlingState
from moodtape.streaming.source import BACKFILL, StreamSource, run_stream
from moodtape.streaming.steps import StagingFolder, Step

_DAY_KEY_SCHEMA = "asset string, date date"
_BAR_SCHEMA = "bar struct<fetched_at: timestamp, close: double, volume: bigint>"
_SENTIMENT_PRICE_SCHEMA = (
    f"{_DAY_KEY_SCHEMA}, n_posts bigint, avg_sentiment double, close double, volume bigint, alert boolean, "
    "batch bigint"
)
_CLOSE_SCHEMA = "ticker string, date date, fetched_at timestamp, close double"
_DRAWDOWN_SCHEMA = (
    "ticker string, n_days bigint, last_date date, last_close double, total_return double, "
    "drawdown double, max_drawdown double, batch bigint"
)


def _aggregate_by_day(changes: DataFrame) -> DataFrame:
    return add_up(changes, "asset", post_date())


def stream_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = BACKFILL,
) -> DataFrame:
    """Maintain each asset's daily mean sentiment from a stream of new, late and edited posts."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    daily = BatchTable(
        spark,
        outputs.path("live_sentiment"),
        f"{_DAY_KEY_SCHEMA}, {TOTALS_SCHEMA}",
        add_up,
    )
    state = PostState(inputs, outputs)
    step = Step(
        "posts",
        state.changes(),
        lambda df, batch_id: daily.write(_aggregate_by_day(df), batch_id),
    )
    run_stream(
        source, inputs, outputs, ["posts"], lambda _, posts: state.add(posts), step
    )
    return with_avg_sentiment(source.result(daily))


def stream_settled_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = BACKFILL,
    settle_days: int = SETTLE_DAYS,
) -> DataFrame:
    """Maintain daily sentiment with expiring state, and flag the days that are final.

    Uses each post's latest version fetched within `settle_days` of creation, so state holds only
    that many days of posts. A `settled` day never changes again. Ignored fetches are reported.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    daily = BatchTable(
        spark,
        outputs.path("settled_sentiment"),
        f"{_DAY_KEY_SCHEMA}, {TOTALS_SCHEMA}",
        add_up,
    )
    state = SettlingState(inputs, outputs, settle_days)
    step = Step(
        "posts",
        state.changes(),
        lambda df, batch_id: daily.write(_aggregate_by_day(df), batch_id),
    )
    run_stream(source, inputs, outputs, ["posts"], state.take_in, step)
    outputs.report("ignored", source.result(state.ignored), "Fetches that don't count")
    return with_avg_sentiment(source.result(daily)).withColumn(
        "settled", state.is_settled(F.col("date"))
    )


def stream_market_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = BACKFILL,
) -> DataFrame:
    """Maintain the market-wide daily mean sentiment from a stream of all posts and edits."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    daily = BatchTable(
        spark, outputs.path("live_market"), f"date date, {TOTALS_SCHEMA}", add_up
    )
    state = MarketState(inputs, outputs)

    def write_daily_deltas(changes: DataFrame, batch_id: int) -> None:
        daily.write(add_up(changes, post_date()), batch_id)

    step = Step("posts", state.changes(), write_daily_deltas)
    run_stream(
        source, inputs, outputs, ["posts"], lambda _, posts: state.add(posts), step
    )
    return with_avg_sentiment(source.result(daily))


def stream_sentiment_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = BACKFILL,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Join the sentiment and price bar streams on asset and date, regardless of arrival order.

    Both sides update shared state per join key, and a row is written whenever either changes.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    keys = ["asset", "date"]
    state = PostState(inputs, outputs)
    staged_sentiment = StagingFolder(
        outputs, "moods", f"{_DAY_KEY_SCHEMA}, {TOTALS_SCHEMA}"
    )
    staged_prices = StagingFolder(
        outputs, "prices", f"{_DAY_KEY_SCHEMA}, {_BAR_SCHEMA}"
    )
    joined_table = BatchTable(
        spark,
        outputs.path("paired_days"),
        _SENTIMENT_PRICE_SCHEMA,
        latest_per_key(*keys),
    )

    def process_batch(_: int, posts: DataFrame, bars: DataFrame) -> None:
        state.add(posts)
        bar = F.struct("fetched_at", "close", "volume").alias("bar")
        latest_bars = current_bars(bars).select("ticker", "date", bar)
        staged_prices.append(
            join_bars_to_assets(latest_bars, inputs.table("assets")).drop("ticker")
        )

    updates = staged_sentiment.stream_once(*keys).unionByName(
        staged_prices.stream(), allowMissingColumns=True
    )
    sums = [F.sum(name).alias(name) for name in ("n_posts", "units")]
    daily_df = with_avg_sentiment(
        updates.groupBy(keys).agg(*sums, F.max("bar").alias("bar")).dropna()
    )
    alert = (F.col("avg_sentiment") < threshold).alias("alert")
    daily_df = daily_df.select(
        *keys, "n_posts", "avg_sentiment", "bar.close", "bar.volume", alert
    )
    steps = [
        Step(
            "posts",
            state.changes(),
            lambda df, batch_id: staged_sentiment.append(
                _aggregate_by_day(df), batch_id
            ),
        ),
        Step("days", daily_df, joined_table.write_latest),
    ]
    run_stream(source, inputs, outputs, ["posts", "price_bars"], process_batch, *steps)
    return source.result(joined_table).filter("n_posts > 0").drop("batch")


def stream_price_drawdown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = BACKFILL,
) -> DataFrame:
    """Maintain each ticker's buy-and-hold return and drawdown from a stream of price bars.

    A late or revised bar can change any past peak, so state holds each ticker's full close history.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    staged_closes = StagingFolder(outputs, "closes", _CLOSE_SCHEMA)
    fields = ["date", "fetched_at", "close"]
    drawdowns = BatchTable(
        spark, outputs.path("drawdowns"), _DRAWDOWN_SCHEMA, latest_per_key("ticker")
    )

    def process_batch(_: int, bars: DataFrame) -> None:
        staged_closes.append(current_bars(bars).select("ticker", *fields))

    close_history = (
        staged_closes.stream()
        .groupBy("ticker")
        .agg(F.collect_set(F.struct(*fields)).alias("seen"))
    )
    metrics = close_history.select(
        "ticker", F.inline(F.array(buy_hold_stats(F.col("seen"))))
    )
    step = Step("tickers", metrics, drawdowns.write_latest)
    run_stream(source, inputs, outputs, ["price_bars"], process_batch, step)
    return source.result(drawdowns).filter("n_days > 0").drop("batch")
