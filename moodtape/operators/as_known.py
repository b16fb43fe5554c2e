"""Point-in-time daily sentiment, as it was known before late-arriving posts and edits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtape.functions.text import full_text
from moodtape.functions.valence import to_score_units
from moodtape.operators.routing import Router
from moodtape.operators.scoring import Scorer
from moodtape.operators.sentiment import post_date, with_avg_sentiment

_TOTAL_COLUMNS = ("n_posts", "units")
_DAY_MICROS = 24 * 3600 * 1_000_000


def build_sentiment_history(
    posts_df: DataFrame, assets_df: DataFrame, scorer: Scorer
) -> DataFrame:
    """Build an SCD Type 2 history of sentiment totals per asset and date.

    Each row covers an interval [`known_from`, `known_to`) with unchanged totals. A post version is
    valid from its fetch time until the post's next fetch. The current interval is open-ended, and a
    date has no row while it has no known posts.
    """
    fetches_df = posts_df.select("id", "fetched_at").distinct()
    next_fetched_at = F.lead("fetched_at").over(
        Window.partitionBy("id").orderBy("fetched_at")
    )
    scored_df = scorer.score_matches(Router(assets_df).match(posts_df, "inner"))
    units = to_score_units(F.col("sentiment")).alias("units")
    versions_df = scored_df.select(
        "id", "fetched_at", "asset", post_date(), units
    ).distinct()
    events = F.array(
        F.struct(F.col("fetched_at").alias("known_from"), F.lit(1).alias("sign")),
        F.struct(F.col("until").alias("known_from"), F.lit(-1).alias("sign")),
    )
    deltas_df = (
        versions_df.join(
            fetches_df.withColumn("until", next_fetched_at), ["id", "fetched_at"]
        )
        .select("asset", "date", "units", F.inline(events))
        .dropna(subset="known_from")
        .groupBy("asset", "date", "known_from")
        .agg(
            F.sum("sign").alias("n_posts"),
            F.sum(F.col("sign") * F.col("units")).alias("units"),
        )
        .filter("n_posts != 0 OR units != 0")
    )
    history_window = Window.partitionBy("asset", "date").orderBy("known_from")
    running_totals = [
        F.sum(name).over(history_window).alias(name) for name in _TOTAL_COLUMNS
    ]
    known_to = F.lead("known_from").over(history_window).alias("known_to")
    history_df = deltas_df.select(
        "asset", "date", "known_from", known_to, *running_totals
    )
    return with_avg_sentiment(history_df.filter("n_posts > 0"))


def as_of(history_df: DataFrame, timestamp: Column) -> DataFrame:
    """Return the daily sentiment snapshot at `timestamp` from `build_sentiment_history` output."""
    is_valid = (F.col("known_from") <= timestamp) & ~(
        F.col("known_to") <= timestamp
    ).eqNullSafe(True)
    return history_df.filter(is_valid).drop("known_from", "known_to")


def _count_changes_by_delay(posts_df: DataFrame) -> DataFrame:
    """Count `fetches` and post changes by fetch delay in days.

    `seen` counts posts fetched for the first time. `right` is the net change in the number of posts
    that match their final version.
    """
    delay_micros = F.unix_micros("fetched_at") - F.unix_micros("created_utc")
    delay_days = (
        F.greatest(F.ceil(delay_micros / _DAY_MICROS), F.lit(1))
        .cast("int")
        .alias("settle_days")
    )
    content_hash = F.xxhash64(full_text(), "subreddit")
    by_post_delay = posts_df.filter(delay_micros >= 0).groupBy(
        "id", "created_utc", delay_days
    )
    versions_df = by_post_delay.agg(
        F.count("*").alias("n"), F.max_by(content_hash, "fetched_at").alias("content")
    )
    post_window = Window.partitionBy("id", "created_utc").orderBy("settle_days")
    full_window = post_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    final_hash = F.last("content").over(full_window)
    prev_hash = F.lag("content").over(post_window)
    correct_delta = (F.col("content") == final_hash).cast("int") - prev_hash.eqNullSafe(
        final_hash
    ).cast("int")
    deltas_df = versions_df.select(
        "settle_days", "n", prev_hash.isNull().cast("int"), correct_delta
    )
    count_columns = ["fetches", "seen", "right"]
    by_delay = deltas_df.toDF("settle_days", *count_columns).groupBy("settle_days")
    return by_delay.agg(*[F.sum(name).alias(name) for name in count_columns])


def compute_late_data_losses(posts_df: DataFrame) -> DataFrame:
    """Measure the data lost by using each post's latest fetch within `settle_days` of creation.

    Returns one row per observed fetch delay in days, used as the cutoff. `n_late_fetches` counts
    fetches after the cutoff, `n_missing` counts posts with only late fetches, and `n_outdated`
    counts posts whose text or subreddit at the cutoff differs from their final version.
    `share_right` is the fraction of posts that are neither missing nor outdated. Posts are keyed by
    id and creation time, and fetches dated before creation are ignored.

    Only a hash of each text is shuffled. The unpartitioned running sums cover one row per day of
    delay, so their size is bounded by the date range.
    """
    running_window = Window.orderBy("settle_days")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_fetches, n_seen, n_correct = (
        F.sum(name).over(running_window) for name in ("fetches", "seen", "right")
    )
    n_posts = F.sum("seen").over(full_window)
    return _count_changes_by_delay(posts_df).select(
        "settle_days",
        (F.sum("fetches").over(full_window) - n_fetches).alias("n_late_fetches"),
        (n_posts - n_seen).alias("n_missing"),
        (n_seen - n_correct).alias("n_outdated"),
        (n_correct / n_posts).alias("share_right"),
    )
