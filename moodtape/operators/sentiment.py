"""Aggregate scored posts into sentiment per asset and day.

All operators use map-side partial aggregation, so frequently mentioned assets don't cause skew.
Scores are summed as integers, so means don't depend on row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.cluster import materialize
from moodtape.config import ALERT_THRESHOLD, Period
from moodtape.functions.dates import to_session_date, to_utc_date
from moodtape.functions.valence import mean_score, to_score_units
from moodtape.operators.periods import assign_posts_to_periods
from moodtape.operators.ranking import top_per_group

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
ROLLUP_LEVELS = ("month", "subreddit", "asset", "all")


def post_date() -> Column:
    """Return a post's UTC creation date, aliased as `date`."""
    return to_utc_date("created_utc").alias("date")


def avg_sentiment() -> Column:
    """Return an aggregate expression for the unweighted mean score, including zeros."""
    return mean_score(F.sum(to_score_units(F.col("sentiment"))), F.count("*")).alias(
        "avg_sentiment"
    )


def compute_mean_sentiment(scored: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `n_posts` and `avg_sentiment` per group."""
    return scored.groupBy(*keys).agg(F.count("*").alias("n_posts"), avg_sentiment())


def with_avg_sentiment(totals: DataFrame) -> DataFrame:
    """Replace the summed score `units` with `avg_sentiment`, the mean score over `n_posts`."""
    mean = mean_score(F.col("units"), F.col("n_posts"))
    return totals.withColumn("avg_sentiment", mean).drop("units")


def diff_daily_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two tables of daily totals, setting `change` to added, removed, updated or kept."""
    keys = after.drop("n_posts", "units").columns
    totals = F.struct("n_posts", "units")
    change = (
        F.when(F.col("was").isNull(), "added")
        .when(F.col("n_posts").isNull(), "removed")
        .when(F.col("was") != totals, "updated")
        .otherwise("kept")
    )
    joined = after.join(before.select(*keys, totals.alias("was")), keys, "full")
    diff = with_avg_sentiment(joined.withColumn("change", change)).fillna(0, "n_posts")
    return diff.select(*keys, "n_posts", "avg_sentiment", "change")


def compute_period_sentiment(
    mentions: DataFrame, periods: Sequence[Period], whole_end_day: bool = False
) -> DataFrame:
    """Compute daily sentiment for each asset and study period."""
    routed = assign_posts_to_periods(mentions, periods, whole_end_day)
    return compute_mean_sentiment(routed, "asset", "period", post_date())


def compute_session_sentiment(
    mentions: DataFrame, timezone: str, closing_hour: int
) -> DataFrame:
    """Compute daily sentiment with a cutoff at market close, so posts predate the closing price."""
    session_date = to_session_date("created_utc", timezone, closing_hour).alias(
        "session_date"
    )
    return compute_mean_sentiment(mentions, "asset", session_date)


def weighted_sentiment(mentions: DataFrame) -> DataFrame:
    """Compute daily sentiment, weighting each post by 1 + votes + comments."""
    votes, comments = (F.greatest(name, F.lit(0)) for name in ("score", "num_comments"))
    weight = F.lit(1).cast("decimal(20, 0)") + votes + comments
    weighted_units = F.sum(weight * to_score_units(F.col("sentiment")).cast("int"))
    return mentions.groupBy("asset", post_date()).agg(
        F.count("*").alias("n_posts"),
        F.sum(weight).try_cast("long").alias("total_weight"),
        avg_sentiment(),
        mean_score(weighted_units, F.sum(weight)).alias("weighted_sentiment"),
    )


def subreddit_rollup(mentions: DataFrame) -> DataFrame:
    """Roll up sentiment by asset, subreddit and month, with subtotals and a grand total."""
    month = F.trunc(to_utc_date("created_utc"), "month").alias("month")
    monthly = mentions.groupBy("asset", "subreddit", month).agg(
        F.count("*").alias("n_mentions"),
        F.count_if(F.col("sentiment") > 0).alias("n_positive"),
        F.count_if(F.col("sentiment") < 0).alias("n_negative"),
        F.sum(to_score_units(F.col("sentiment"))).alias("units"),
    )
    count_cols = ("n_mentions", "n_positive", "n_negative")
    totals = monthly.rollup("asset", "subreddit", "month").agg(
        F.lit(list(ROLLUP_LEVELS))[F.bit_count(F.grouping_id())].alias("level"),
        mean_score(F.sum("units"), F.sum("n_mentions")).alias("avg_sentiment"),
        *[F.sum(name).alias(name) for name in count_cols],
    )
    return totals.select(
        "level", "asset", "subreddit", "month", *count_cols, "avg_sentiment"
    )


def estimate_sentiment_quantiles(
    mentions: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each asset's score quantiles, with a relative rank error of at most `rank_error`."""
    percentiles = F.percentile_approx(
        "sentiment", list(QUANTILES.values()), int(1 / rank_error)
    )
    stats = mentions.groupBy("asset").agg(
        F.count("*").alias("n_posts"), percentiles.alias("at")
    )
    quantile_cols = [F.col("at")[i].alias(name) for i, name in enumerate(QUANTILES)]
    return stats.select("asset", "n_posts", *quantile_cols)


def find_alert_day_posts(
    mentions: DataFrame, threshold: float = ALERT_THRESHOLD, posts_per_day: int = 3
) -> DataFrame:
    """Return the most negative posts of each day averaging below `threshold`; votes break ties."""
    posts = materialize(
        mentions.withColumn("date", to_utc_date("created_utc")).drop("created_utc")
    )
    keys = ["asset", "date"]
    daily_stats = compute_mean_sentiment(posts, *keys).toDF(
        *keys, "day_posts", "day_sentiment"
    )
    order_by = ["sentiment", F.desc_nulls_last("score")]
    most_negative = top_per_group(
        posts, keys, order_by, "id", posts_per_day, "post_rank"
    )
    return most_negative.join(
        daily_stats.filter(F.col("day_sentiment") < threshold), keys
    ).select(
        *keys,
        "post_rank",
        "id",
        "subreddit",
        "title",
        "sentiment",
        "day_posts",
        "day_sentiment",
    )


def compare_scores(
    scored: DataFrame, key: str, before_col: str, after_col: str
) -> DataFrame:
    """Summarize how often and by how much two score columns differ, per `key`."""
    old = to_score_units(F.col(before_col))
    new = to_score_units(F.col(after_col))
    return scored.groupBy(key).agg(
        F.count("*").alias("n_posts"),
        F.count_if(old != new).alias("n_changed"),
        F.count_if(old * new < 0).alias("n_flipped"),
        mean_score(F.sum(F.abs(old - new)), F.count("*")).alias("mean_abs_shift"),
    )
