"""Time-based train/test splits and holdout evaluation of forecasts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtape.cluster import materialize
from moodtape.operators.features import filter_complete_days, with_next_day
from moodtape.operators.ranking import with_running_sum


def train_test_split_by_date(
    features: DataFrame, first_test_day: date
) -> tuple[DataFrame, DataFrame]:
    """Split the complete days with a known target into training and test sets.

    A day is used for training only if the next day, which sets its target, also precedes the split.
    """
    days = materialize(
        filter_complete_days(with_next_day(features)).dropna(subset="next_date")
    )
    train_df = days.filter(F.col("next_date") < first_test_day)
    return train_df, days.filter(F.col("date") >= first_test_day)


def filter_by_min_days(days: DataFrame, min_days: int) -> DataFrame:
    """Keep the rows of assets that have at least `min_days` days."""
    has_min_days = F.count("*").over(Window.partitionBy("asset")) >= min_days
    return days.withColumn("enough", has_min_days).filter("enough").drop("enough")


def find_short_histories(
    days: DataFrame, assets: DataFrame, min_days: int
) -> DataFrame:
    """Return the assets that have fewer than `min_days` rows in `days`, with their `n_days`."""
    counts = days.groupBy("asset").agg(F.count("*").alias("n_days"))
    assets_with_counts = assets.select("asset").join(counts, "asset", "left").fillna(0)
    return assets_with_counts.filter(F.col("n_days") < min_days)


def roc_auc(scored: DataFrame, keys: Sequence[str], score_col: str) -> DataFrame:
    """Compute the exact `auc` per group: the probability that a positive outscores a negative.

    Ties count as half. The result is null for a group with only one `target` class.
    """
    counts_by_score = scored.groupBy(*keys, score_col).agg(
        F.count_if(F.col("target") == 1).cast("double").alias("ups"),
        F.count_if(F.col("target") == 0).cast("double").alias("downs"),
    )
    positives = F.col("ups")
    negatives = F.col("downs")
    ranked = with_running_sum(
        counts_by_score, keys, [score_col], negatives, "downs_so_far"
    )
    u_statistic = F.sum(positives * (F.col("downs_so_far") - negatives / 2))
    return ranked.groupBy(*keys).agg(
        F.try_divide(u_statistic, F.sum(positives) * F.sum(negatives)).alias("auc")
    )
