"""Analyze forward returns conditioned on daily sentiment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.config import ALERT_THRESHOLD, ASSET_KEYS
from moodtape.functions.performance import date_ordered_window
from moodtape.operators.features import filter_complete_days, with_next_day
from moodtape.operators.ranking import with_row_number

N_QUINTILES = 5


def run_event_study(
    features: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    horizons: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Summarize each asset's forward returns `horizons` rows after alert and non-alert days."""

    def forward_return(horizon: int) -> Column:
        ret = (
            F.lead("close", horizon).over(date_ordered_window(ASSET_KEYS))
            / F.col("close")
            - 1
        )
        return F.struct(F.lit(horizon).alias("horizon"), ret.alias("gain"))

    valid_days = filter_complete_days(features).filter(F.col("close") > 0)
    events = valid_days.withColumn(
        "outlook", F.array(*map(forward_return, horizons))
    ).select(
        "asset",
        (F.col("avg_sentiment") < threshold).alias("alert"),
        F.inline("outlook"),
    )
    groups = events.dropna(subset="gain").groupBy("asset", "alert", "horizon")
    return groups.agg(
        F.count("*").alias("n_events"),
        F.avg("gain").alias("mean_return"),
        F.min("gain").alias("worst_return"),
        F.avg((F.col("gain") > 0).cast("int")).alias("up_share"),
    )


def compute_quintile_returns(features: DataFrame) -> DataFrame:
    """Compute the mean next-day return per date and sentiment quintile (1 is the lowest).

    Each date contains every asset, so ranking is distributed instead of using a single window.
    """
    valid_days = filter_complete_days(with_next_day(features)).dropna(subset="next_ret")
    projected = valid_days.select("date", "avg_sentiment", "asset", "next_ret")
    ranked = with_row_number(projected, ["date"], ["avg_sentiment", "asset"])
    quintile = F.floor(N_QUINTILES * (F.col("place") - 1) / F.col("group_size")) + 1
    return ranked.groupBy("date", quintile.cast("int").alias("quintile")).agg(
        F.count("*").alias("n_assets"),
        F.min("avg_sentiment").alias("min_sentiment"),
        F.max("avg_sentiment").alias("max_sentiment"),
        F.avg("next_ret").alias("mean_next_return"),
    )
