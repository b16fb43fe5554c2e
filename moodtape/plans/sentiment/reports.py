"""Sentiment reports: weighted and smoothed series, breakdowns and diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.cluster import materialize
from moodtape.config import ALERT_THRESHOLD, LISTING_LIMIT, MATCH_LIMIT
from moodtape.functions.dates import EXCHANGE_CLOSING_HOUR, EXCHANGE_ZONE
from moodtape.operators import periods, routing, sentiment, timeline
from moodtape.plans import shared
from moodtape.sources.inputs import Inputs


def capped_sentiment(
    spark: SparkSession,
    data_dir: str,
    listing_limit: int = LISTING_LIMIT,
    match_limit: int = MATCH_LIMIT,
) -> DataFrame:
    """Measure how a collector's limits would bias the daily sentiment per asset and period.

    Each day has the uncapped `n_posts` and `avg_sentiment`, plus the count (`n_capped`) and mean
    (`capped_sentiment`) of the posts within the limits. The mean is null if no posts remain.
    """
    inputs = Inputs(spark, data_dir)
    matches = routing.match_latest_posts(
        inputs.texts("posts"),
        inputs.table("assets"),
        ["subreddit", "created_utc", "sentiment"],
        shared.build_scorer(inputs).score_matches,
    )
    posts = materialize(routing.collect_assets_per_post(matches))
    uncapped_daily = sentiment.compute_period_sentiment(
        routing.explode_assets(posts), inputs.periods
    )
    capped_matches = routing.cap_matches(
        posts, inputs.periods, listing_limit, match_limit
    )
    capped_daily = sentiment.compute_mean_sentiment(
        capped_matches, "asset", "period", sentiment.post_date()
    )
    join_keys = ["asset", "period", "date"]
    joined = uncapped_daily.join(
        capped_daily.toDF(*join_keys, "n_capped", "capped_sentiment"), join_keys, "left"
    )
    return joined.fillna(0, "n_capped")


def weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily mean sentiment, unweighted and weighted by votes and comments."""
    mentions = shared.scored_mentions(
        Inputs(spark, data_dir), ["score", "num_comments"]
    )
    return sentiment.weighted_sentiment(mentions)


def market_close_sentiment(
    spark: SparkSession,
    data_dir: str,
    zone: str = EXCHANGE_ZONE,
    closing_hour: int = EXCHANGE_CLOSING_HOUR,
) -> DataFrame:
    """Compute daily sentiment with a cutoff at market close, so it predates the closing price."""
    mentions = shared.scored_mentions(Inputs(spark, data_dir))
    return sentiment.compute_session_sentiment(mentions, zone, closing_hour)


def subreddit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each asset's sentiment by subreddit and month, with subtotals."""
    mentions = shared.scored_mentions(Inputs(spark, data_dir), ["subreddit"])
    return sentiment.subreddit_rollup(mentions)


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate post sentiment quantiles per asset to help choose thresholds."""
    return sentiment.estimate_sentiment_quantiles(
        shared.scored_mentions(Inputs(spark, data_dir))
    )


def alert_day_posts(
    spark: SparkSession,
    data_dir: str,
    threshold: float = ALERT_THRESHOLD,
    per_day: int = 3,
) -> DataFrame:
    """Return the most negative posts for each day that triggers a sentiment alert."""
    mentions = shared.scored_mentions(
        Inputs(spark, data_dir), ["subreddit", "title", "score"]
    )
    return sentiment.find_alert_day_posts(mentions, threshold, per_day)


def alert_episodes(
    spark: SparkSession, data_dir: str, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Group consecutive alert days into episodes to avoid duplicate alerts for the same event."""
    return timeline.find_alert_episodes(
        shared.load_merged_archive(Inputs(spark, data_dir)), threshold
    )


def smoothed_sentiment(
    spark: SparkSession, data_dir: str, half_life_days: float = 7.0
) -> DataFrame:
    """Apply exponential smoothing to each asset's daily sentiment and fill days without posts."""
    return timeline.compute_ewma(
        shared.load_merged_archive(Inputs(spark, data_dir)), half_life_days
    )


def trading_day_sentiment(
    spark: SparkSession, data_dir: str, max_days: int = 7
) -> DataFrame:
    """Roll weekend and holiday sentiment forward to the next trading day instead of dropping it."""
    inputs = Inputs(spark, data_dir)
    merged = shared.load_merged_archive(inputs)
    prices = shared.load_all_prices(inputs)
    return timeline.align_to_trading_days(merged, prices, max_days)


def partition_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which assets and periods lack sentiment or prices, and which are not configured."""
    inputs = Inputs(spark, data_dir)
    tables = map(inputs.table, ("sentiment_archive", "price_bars", "assets"))
    return periods.partition_status(*tables, inputs.periods)
