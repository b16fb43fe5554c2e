"""Intraday streaming jobs: sliding-window sentiment alerts and post burst detection.

Both use the earliest fetch of each post and drop rows fetched more than a day after the post was
created, since those are too late to act on.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.config import ALERT_THRESHOLD
from moodtape.operators.sentiment import with_avg_sentiment
from moodtape.sources.inputs import Inputs
from moodtape.sources.outputs import Outputs
from moodtape.stores.batch_table import BatchTable, latest_per_key
from moodtape.streaming import bursts
from moodtape.streaming.post_state import PostState
from moodtape.streaming.source import BACKFILL, StreamSource, run_stream
from moodtape.streaming.steps import StagingFolder, Step

MAX_DELAY_MICROS = 24 * 3600 * 1_000_000
# Windows slide by one six-hour slot and span four slots.
SLOT_MICROS = 6 * 3600 * 1_000_000
WINDOW_SLOTS = 4
MIN_POSTS = 3

# Number of consecutive windows of an asset packed into a block, which is one state row.
_WINDOWS_PER_BLOCK = 16
_BLOCK_SCHEMA = "asset string, block bigint, n_posts array<bigint>, units array<bigint>"
_WINDOW_SCHEMA = (
    "asset string, window_start timestamp, window_end timestamp, n_posts bigint, "
    "avg_sentiment double, raised boolean, batch bigint"
)


def _is_within_max_delay() -> Column:
    return (
        F.unix_micros("fetched_at") - F.unix_micros("created_utc") <= MAX_DELAY_MICROS
    )


def _sum_row_counts(counts: DataFrame) -> DataFrame:
    return counts.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"))


def _floor_div(dividend: str, divisor: int) -> Column:
    return F.expr(f"({dividend} - pmod({dividend}, {divisor})) div {divisor}")


def _aggregate_by_block(changes: DataFrame) -> DataFrame:
    """Sum each window's deltas by asset and block. Windows without posts are null."""
    with_slot = changes.withColumn(
        "slot", _floor_div("unix_micros(created_utc)", SLOT_MICROS)
    )
    block_bounds = [
        _floor_div(f"slot - {offset}", _WINDOWS_PER_BLOCK)
        for offset in (WINDOW_SLOTS - 1, 0)
    ]
    with_block = with_slot.withColumn("block", F.explode(F.sequence(*block_bounds)))
    with_block = with_block.withColumn(
        "slot", F.col("slot") - F.col("block") * _WINDOWS_PER_BLOCK
    )
    window_filters = [
        F.col("slot").between(i, i + WINDOW_SLOTS - 1)
        for i in range(_WINDOWS_PER_BLOCK)
    ]
    sums = [
        F.array(
            [F.sum(F.when(in_window, F.col(name))) for in_window in window_filters]
        ).alias(name)
        for name in ("n_posts", "units")
    ]
    return with_block.groupBy("asset", "block").agg(*sums)


def _update_window_totals(blocks: DataFrame) -> DataFrame:
    """Return running totals for the windows updated by each micro-batch.

    `blocks` is a stream of `_aggregate_by_block` output. Each window carries the timestamp of the
    last batch that updated it; see `PostState.changes`.
    """
    indices = range(_WINDOWS_PER_BLOCK)
    n_posts = F.col("n_posts")
    last_updated = [
        F.max(F.when(n_posts[i].isNotNull(), F.col("stamp"))) for i in indices
    ]
    sums = [
        F.array([F.sum(F.col(name)[i]) for i in indices]).alias(name)
        for name in ("n_posts", "units")
    ]
    grouped = blocks.withColumn("stamp", F.current_timestamp()).groupBy(
        "asset", "block"
    )
    totals = grouped.agg(*sums, F.array(last_updated).alias("stamp"))
    exploded = F.posexplode(F.arrays_zip("n_posts", "units", "stamp")).alias(
        "place", "window"
    )
    windows = totals.select("asset", "block", exploded)
    start_slot = F.col("block") * _WINDOWS_PER_BLOCK + F.col("place")
    return windows.filter(F.col("window.stamp") >= F.current_timestamp()).select(
        "asset",
        F.timestamp_micros(start_slot * SLOT_MICROS).alias("window_start"),
        F.timestamp_micros((start_slot + WINDOW_SLOTS) * SLOT_MICROS).alias(
            "window_end"
        ),
        "window.n_posts",
        "window.units",
    )


def stream_sliding_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = BACKFILL,
    threshold: float = ALERT_THRESHOLD,
    min_posts: int = MIN_POSTS,
) -> DataFrame:
    """Raise an alert when an asset's mean sentiment over 24 hours is below the threshold.

    Windows slide every six hours. An alert is emitted as soon as its condition is met, without
    waiting for the window to close, and is retracted if later posts bring the mean back up.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    state = PostState(inputs, outputs, earliest=True)
    block_deltas = StagingFolder(outputs, "slots", _BLOCK_SCHEMA)
    late_counts = BatchTable(
        spark, outputs.path("too_late"), "n_rows bigint", _sum_row_counts
    )
    alerts = BatchTable(
        spark,
        outputs.path("alerts"),
        _WINDOW_SCHEMA,
        latest_per_key("asset", "window_end"),
    )

    def ingest_batch(batch_id: int, posts: DataFrame) -> None:
        late_counts.write(
            posts.agg(F.count_if(~_is_within_max_delay()).alias("n_rows")), batch_id
        )
        state.add(posts.filter(_is_within_max_delay()))

    windows = with_avg_sentiment(
        _update_window_totals(block_deltas.stream_once("asset", "block"))
    )
    bounds = ["window_start", "window_end"]
    is_raised = (F.col("n_posts") >= min_posts) & (F.col("avg_sentiment") < threshold)
    windows = windows.select(
        "asset", *bounds, "n_posts", "avg_sentiment", is_raised.alias("raised")
    )
    steps = [
        Step(
            "posts",
            state.changes(),
            lambda df, batch_id: block_deltas.append(_aggregate_by_block(df), batch_id),
        ),
        Step("windows", windows, alerts.write_latest),
    ]
    run_stream(source, inputs, outputs, ["posts"], ingest_batch, *steps)
    outputs.report("too_late", source.result(late_counts), "Rows that came too late")
    return source.result(alerts).filter("raised").drop("raised", "batch")


def stream_post_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = BACKFILL,
    min_posts: int = MIN_POSTS,
) -> DataFrame:
    """Detect bursts by sessionizing each asset's posts with a maximum gap of 30 minutes.

    A session is written once it reaches `min_posts`, and again whenever it grows. Posts are never
    retracted from a session, so the fetches of each post must arrive in order.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    state = PostState(inputs, outputs, earliest=True)
    partial_sessions = StagingFolder(
        outputs, "short_runs", bursts.PARTIAL_SESSION_SCHEMA
    )
    bursts_table = BatchTable(
        spark, outputs.path("bursts"), bursts.SESSION_SCHEMA, bursts.grown_runs
    )

    def ingest_batch(_: int, posts: DataFrame) -> None:
        state.add(posts.filter(_is_within_max_delay()))

    def stage_partial_sessions(changes: DataFrame, batch_id: int) -> None:
        partial_sessions.append(
            bursts.aggregate_partial_sessions(changes.filter("is_new")), batch_id
        )

    sessions = bursts.sessionize_stream(
        partial_sessions.stream_once("asset", "first_post")
    )
    steps = [
        Step("posts", state.changes(), stage_partial_sessions),
        Step(
            "runs", sessions.filter(F.col("n_posts") >= min_posts), bursts_table.write
        ),
    ]
    run_stream(source, inputs, outputs, ["posts"], ingest_batch, *steps)
    return with_avg_sentiment(source.result(bursts_table))
