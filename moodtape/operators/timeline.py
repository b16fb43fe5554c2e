"""Daily sentiment time series: smoothing, trading-day alignment and alert episodes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtape.config import ALERT_THRESHOLD, ASSET_KEYS
from moodtape.functions.performance import date_ordered_window
from moodtape.functions.stats import snap_to_zero

# After this many half-lives, a weight is far below double-precision machine epsilon.
_HALF_LIVES_PER_ERA = 100


def compute_ewma(sentiment: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Compute an exponentially weighted moving average per asset, forward-filling calendar gaps.

    With weights that grow over time, the average is a ratio of two running sums. To avoid overflow,
    the weights reset in each fixed-length time bucket (`era`), and the previous era's sums are
    rescaled and carried forward.
    """
    half_lives = F.unix_date("date") / half_life_days
    era = F.floor(half_lives / _HALF_LIVES_PER_ERA)
    observations = sentiment.dropna(subset="avg_sentiment").withColumns(
        {
            "era": era,
            "weight": F.pow(F.lit(2.0), half_lives - era * _HALF_LIVES_PER_ERA),
            "gap": F.coalesce(
                F.datediff(
                    F.lead("date").over(date_ordered_window(ASSET_KEYS)), "date"
                ),
                F.lit(1),
            ),
        }
    )
    current_era_window = date_ordered_window(["asset", "era"])
    previous_era_window = (
        Window.partitionBy("asset").orderBy("era").rangeBetween(-1, -1)
    )

    def decayed_sum(value: Column) -> Column:
        carryover = F.sum(value).over(previous_era_window) * 0.5**_HALF_LIVES_PER_ERA
        return F.sum(value).over(current_era_window) + F.coalesce(carryover, F.lit(0.0))

    weight = F.col("weight")
    days_stale = F.col("days_stale")
    smoothed = decayed_sum(weight * F.col("avg_sentiment")) / decayed_sum(weight)
    return (
        observations.withColumn("smoothed", smoothed)
        .withColumn("days_stale", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
        .select(
            "asset",
            F.date_add("date", days_stale).alias("date"),
            F.when(days_stale == 0, F.col("avg_sentiment")).alias("avg_sentiment"),
            "smoothed",
            "days_stale",
        )
    )


def align_to_trading_days(
    sentiment: DataFrame, prices: DataFrame, max_days: int = 7
) -> DataFrame:
    """For each trading day, average the sentiment since the previous one, up to `max_days` old.

    The as-of join takes a single sort: both sides are unioned and scanned in descending date order.
    """
    closes = prices.filter(F.col("close") > 0).select("asset", "date", "close")
    valid_sentiment = sentiment.select("asset", "date", "avg_sentiment").dropna(
        subset="avg_sentiment"
    )
    lookahead_window = Window.partitionBy("asset").orderBy(F.desc("date"))
    trading_day = F.min(F.when(F.col("close").isNotNull(), F.col("date"))).over(
        lookahead_window
    )
    return (
        closes.unionByName(valid_sentiment, allowMissingColumns=True)
        .withColumn("trading_day", trading_day)
        .filter(F.datediff("trading_day", "date") <= max_days)
        .groupBy("asset", F.col("trading_day").alias("date"))
        .agg(
            F.max("close").alias("close"),
            F.count("avg_sentiment").alias("n_days"),
            snap_to_zero(F.avg("avg_sentiment")).alias("avg_sentiment"),
        )
    )


def find_alert_episodes(
    sentiment: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Group consecutive calendar days with sentiment below `threshold` (gaps and islands)."""
    alert_days = sentiment.filter(F.col("avg_sentiment") < threshold)
    episode_id = F.unix_date("date") - F.row_number().over(
        date_ordered_window(ASSET_KEYS)
    )
    episodes = alert_days.withColumn("run", episode_id).groupBy("asset", "run")
    return episodes.agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("*").alias("n_days"),
        F.min("avg_sentiment").alias("min_sentiment"),
        F.min_by("date", F.struct("avg_sentiment", "date")).alias("worst_date"),
    ).drop("run")
