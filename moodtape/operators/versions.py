"""Deduplication of repeated fetches of the same post or bar.

Deduplication uses aggregations, so partial aggregation reduces each key to one row per task before
the shuffle. Rows with the same key and `fetched_at` are exact duplicates, so each column can be
aggregated independently and unused columns can be pruned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.cluster import get_target_parallelism
from moodtape.config import SEED
from moodtape.schemas import BAR_FIELDS, POST_FIELDS

# Approximate row count at which a key is hot, and a sample fraction large enough to detect it.
_HOT_KEY_MIN_ROWS = 10_000
_HOT_KEY_SAMPLE_FRACTION = 0.001


def _latest_value_aggregates(columns: Sequence[str]) -> list[Column]:
    aggregates = [F.max_by(name, "fetched_at").alias(name) for name in columns]
    return [*aggregates, F.max("fetched_at").alias("fetched_at")]


def _value_columns(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in rows.columns if name not in (*keys, "fetched_at")]


def latest_fetch(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the row with the latest `fetched_at` for each key, preserving null values."""
    return rows.groupBy(*keys).agg(
        *_latest_value_aggregates(_value_columns(rows, keys))
    )


def earliest_fetch(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the row with the earliest `fetched_at` for each key."""
    aggregates = [
        F.min_by(name, "fetched_at").alias(name) for name in _value_columns(rows, keys)
    ]
    return rows.groupBy(*keys).agg(*aggregates, F.min("fetched_at").alias("fetched_at"))


def deduplicate_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Drop exact duplicate rows for hot keys, without shuffling the other rows.

    Hot keys are detected by sampling. The sample only affects how early duplicates are dropped,
    never which distinct rows remain.
    """
    sample_counts = (
        rows.select(key).sample(_HOT_KEY_SAMPLE_FRACTION, SEED).groupBy(key).count()
    )
    hot_key_counts = sample_counts.filter(
        F.col("count") >= _HOT_KEY_MIN_ROWS * _HOT_KEY_SAMPLE_FRACTION
    ).orderBy(F.desc("count"))
    hot_keys = [
        row[key]
        for row in hot_key_counts.take(get_target_parallelism(rows.sparkSession))
    ]
    if not hot_keys:
        return rows
    is_hot_key = F.col(key).isin(hot_keys)
    return rows.filter(~is_hot_key).union(rows.filter(is_hot_key).distinct())


def as_post_history(posts: DataFrame) -> DataFrame:
    """Convert fetched posts to the input and output schema of `merge_post_history`."""
    return posts.withColumn("first_fetched_at", F.col("fetched_at"))


def merge_post_history(history: DataFrame) -> DataFrame:
    """Return one row per post with its latest state and first fetch time."""
    return history.groupBy("id").agg(
        *_latest_value_aggregates(POST_FIELDS[1:]),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )


def as_bar_history(bars: DataFrame) -> DataFrame:
    """Convert downloaded bars to the input and output schema of `merge_bar_history`."""
    first_fetch_columns = {
        "first_close": F.col("close"),
        "first_fetched_at": F.col("fetched_at"),
    }
    return bars.withColumns(first_fetch_columns)


def merge_bar_history(history: DataFrame) -> DataFrame:
    """Return the latest bar and the originally published close for each ticker and date."""
    return history.groupBy("ticker", "date").agg(
        *_latest_value_aggregates(BAR_FIELDS),
        F.min_by("first_close", "first_fetched_at").alias("first_close"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )
