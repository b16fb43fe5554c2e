"""Jobs that build and maintain the stored sentiment series."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape import schemas
from moodtape.cluster import materialize, run_concurrently, collect_aggregates
from moodtape.config import get_merge_precedence
from moodtape.errors import StudyError
from moodtape.functions.dates import parse_instant, to_utc_date, to_utc_midnight
from moodtape.operators import as_known, periods
from moodtape.operators.sentiment import (
    diff_daily_totals,
    compute_mean_sentiment,
    post_date,
)
from moodtape.plans import shared
from moodtape.sources import filesystem, scratch
from moodtape.sources.inputs import Inputs, read_job_output
from moodtape.sources.outputs import Outputs
from moodtape.sources.stages import StageRunner
from moodtape.stores.batch_table import BatchTable
from moodtape.streaming.post_state import TOTALS_SCHEMA, PostState, add_up
from moodtape.streaming.steps import Step, run_steps

log = logging.getLogger(__name__)

REFRESH_FROM = date(2025, 3, 15)


def build_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score raw posts and compute the daily mean sentiment per asset and period.

    Writes `scored_posts` and `daily_sentiment`, and reports the days written per asset and period.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    keys = ["asset", "period"]
    scored_posts = shared.load_scored_posts_by_period(inputs)
    stored_posts = outputs.store_by_asset(
        "scored_posts", scored_posts, and_period=True, dealt=True
    )
    daily_means = compute_mean_sentiment(stored_posts, *keys, post_date())
    daily_sentiment = outputs.store_by_asset(
        "daily_sentiment", daily_means, and_period=True
    )

    day_counts = daily_sentiment.groupBy(*keys).agg(F.count("*").alias("n_days"))
    expected_keys = periods.explode_periods(
        inputs.table("assets"), inputs.periods
    ).select(*keys)
    run_concurrently(
        spark,
        lambda: outputs.report("days_written", day_counts, "Days written"),
        lambda: outputs.warn(
            "without_posts",
            expected_keys.join(day_counts, keys, "anti"),
            "No posts for",
        ),
    )
    return daily_sentiment


def rebuild_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Rebuild one period of the stored `daily_sentiment`, including its entire end date.

    Defaults to the period with the highest merge precedence. Other periods' partitions are left
    unchanged. If the table does not exist yet, all periods are built first.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    period_names = (
        get_merge_precedence(inputs.periods)[:1] if period is None else [period]
    )
    selected_periods = [inputs.period(name) for name in period_names]
    if not filesystem.exists(spark, outputs.path("daily_sentiment/_SUCCESS")):
        full_sentiment = shared.compute_sentiment_from_posts(inputs, inputs.periods)
        outputs.store_by_asset("daily_sentiment", full_sentiment, and_period=True)
    for selected_period in selected_periods:
        rebuilt = materialize(
            shared.compute_sentiment_from_posts(
                inputs, [selected_period], whole_end_day=True
            )
        )
        outputs.replace_period("daily_sentiment", selected_period.period, rebuilt)
    daily_sentiment = outputs.read("daily_sentiment", schemas.DAILY_SENTIMENT_SCHEMA)
    return daily_sentiment.withColumn("rebuilt", F.col("period").isin(period_names))


def refresh_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = REFRESH_FROM,
) -> DataFrame:
    """Incrementally update the stored daily sentiment with rows fetched on or after `since`.

    Returns every day with its `change`. An empty table is first backfilled with the earlier rows.
    The refresh is idempotent: a rerun leaves the table unchanged and returns the same result.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    posts = inputs.table("posts")
    is_new = F.col("fetched_at") >= to_utc_midnight(F.lit(since))
    schema = f"asset string, period string, date date, {TOTALS_SCHEMA}"
    totals_table = BatchTable(
        spark, outputs.path("refreshed_sentiment"), schema, add_up
    )
    state_outputs = Outputs(spark, outputs.path("refresh_state"))
    state = PostState(inputs, state_outputs)

    def merge_batch(changes: DataFrame, batch_id: int) -> None:
        period_changes = periods.assign_posts_to_periods(changes, inputs.periods)
        totals_table.write(
            add_up(period_changes, "asset", "period", post_date()), batch_id
        )

    def ingest_posts(df: DataFrame) -> DataFrame:
        state.add(df)
        run_steps([Step("posts", state.changes(), merge_batch)], state_outputs)
        return totals_table.read()

    def load_or_backfill_totals() -> DataFrame:
        return (
            totals_table.read()
            if totals_table.last_batch() >= 0
            else ingest_posts(posts.filter(~is_new))
        )

    baseline = StageRunner(outputs, {"since": str(since)}).run(
        "sentiment_before_refresh", load_or_backfill_totals
    )
    return diff_daily_totals(baseline, ingest_posts(posts.filter(is_new)))


def merge_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sentiment_path: str | None = None,
) -> DataFrame:
    """Merge each asset's period series into one and write the result to `merged_sentiment`.

    Reads the series from the archive, or from `sentiment_path`, such as a stored `daily_sentiment`.
    """
    inputs = Inputs(spark, data_dir)
    series = shared.load_period_series(inputs, sentiment_path)
    period_names = get_merge_precedence(inputs.periods)
    non_empty_periods = periods.find_non_empty_periods(series, period_names)
    for name in period_names:
        if name not in non_empty_periods:
            log.warning("Period %s has no data and is skipped", name)
    merged = periods.merge_periods(series, inputs.periods)
    if not non_empty_periods:
        log.warning("No listed period has data, so nothing is written")
        return merged
    return Outputs(spark, output_dir).store_by_asset("merged_sentiment", merged)


def aggregate_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scored_path: str | None = None,
) -> DataFrame:
    """Aggregate all scored posts into a market-wide daily mean and write it as CSV.

    Reads the scored posts from `scored_path` (Parquet or CSV). If no path is given, the posts
    are scored and written first.
    """
    outputs = Outputs(spark, output_dir)
    if scored_path is None:
        outputs.store("post_scores", shared.load_post_scores(Inputs(spark, data_dir)))
        scored_path = outputs.path("post_scores")
    scored_posts = read_job_output(spark, scored_path, schemas.POST_SCORES_SCHEMA)
    date_col = F.when(F.col("sentiment").isNotNull(), to_utc_date("created_utc")).alias(
        "date"
    )
    n_skipped = F.sum(F.when(F.isnull("date"), F.col("n_posts")))
    means = scratch.store(compute_mean_sentiment(scored_posts, date_col))
    counts = collect_aggregates(means, skipped=n_skipped, days=F.count("date"))
    daily_sentiment = means.dropna()
    if counts["skipped"]:
        log.warning(
            "Skipped %d scored posts without a time or a score", counts["skipped"]
        )
    csv_df = (
        daily_sentiment.select("date", "avg_sentiment")
        .coalesce(1)
        .sortWithinPartitions("date")
    )
    outputs.store_csv("market_sentiment", csv_df)
    log.info("Wrote %d days to %s", counts["days"], outputs.path("market_sentiment"))
    return daily_sentiment


def sentiment_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_path: str | None = None,
    known_at: str | None = None,
) -> DataFrame:
    """Build a point-in-time history of each asset's daily sentiment.

    This lets a backtest exclude posts and edits that arrived later. The history is written to
    `sentiment_history`, unless `history_path` points to an existing one. If `known_at` (an ISO
    timestamp in UTC) is given, returns the daily sentiment as of that time.
    """
    if history_path is None:
        inputs = Inputs(spark, data_dir)
        posts = inputs.texts("posts")
        assets = inputs.table("assets")
        versions = as_known.build_sentiment_history(
            posts, assets, shared.build_scorer(inputs)
        )
        history = Outputs(spark, output_dir).store("sentiment_history", versions)
    else:
        history = read_job_output(spark, history_path, schemas.SENTIMENT_HISTORY_SCHEMA)
    if known_at is None:
        return history
    as_of_time = parse_instant(F.lit(known_at))
    if spark.range(1).filter(as_of_time.isNotNull()).isEmpty():
        raise StudyError(f"{known_at!r} is not a time like '2025-01-31 16:00:00'.")
    return as_known.as_of(history, as_of_time)


def settling_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late posts and edits that would be dropped at each allowed-lateness threshold.

    Use this to tune `settle_days` for `stream_settled_sentiment`, which determines its state size.
    """
    return as_known.compute_late_data_losses(Inputs(spark, data_dir).table("posts"))
