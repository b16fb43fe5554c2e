"""Intermediate datasets shared across jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape import schemas
from moodtape.cluster import run_concurrently
from moodtape.config import PRICE_END, PRICE_START, Period
from moodtape.errors import StudyError
from moodtape.functions import text
from moodtape.operators import features, periods, prices, routing, scoring, sentiment
from moodtape.operators.versions import latest_fetch
from moodtape.sources.inputs import Inputs, read_job_output


def current_posts(inputs: Inputs) -> DataFrame:
    """Load the most recently fetched version of each post."""
    return latest_fetch(inputs.table("posts"), "id")


def build_scorer(inputs: Inputs) -> scoring.Scorer:
    """Build a scorer from the study's lexicon and word lists."""
    return scoring.Scorer(inputs.table("lexicon"), inputs.table("word_lists"))


def _prepare_scoring_inputs(inputs: Inputs) -> list:
    """Return the posts, a router and a scorer. Their validation and profiling run concurrently."""
    return run_concurrently(
        inputs.spark,
        lambda: inputs.texts("posts"),
        lambda: routing.Router(inputs.table("assets")),
        lambda: build_scorer(inputs),
    )


def load_post_scores(inputs: Inputs) -> DataFrame:
    """Return each post's latest `id`, `created_utc` and `sentiment`, without filtering by asset."""
    posts, scorer = run_concurrently(
        inputs.spark, lambda: inputs.texts("posts"), lambda: build_scorer(inputs)
    )
    scored_posts = scorer.score(posts, text.normalize_post_text())
    return latest_fetch(scored_posts, "id").select("id", "created_utc", "sentiment")


def load_scored_posts_by_period(inputs: Inputs) -> DataFrame:
    """Return each post's latest version, with text and score, once per matching asset and period.

    Only matched posts are shuffled, without derived text columns. Cleaning and scoring run after
    rebalancing by asset, so the result can be written without another shuffle.
    """
    posts, router, scorer = _prepare_scoring_inputs(inputs)
    period_filter = periods.in_any_period(inputs.periods)
    mentions = routing.find_mentions(
        posts, router, schemas.POST_FIELDS[1:], wanted=period_filter
    )
    mentions = mentions.hint("rebalance", "asset")
    text_columns = {
        "full_text": text.full_text(),
        "clean_text": text.clean_text(text.full_text()),
    }
    scored_mentions = scorer.score(
        mentions.withColumns(text_columns), F.col("clean_text")
    )
    return periods.assign_posts_to_periods(scored_mentions, inputs.periods).select(
        "asset",
        "period",
        *schemas.POST_FIELDS,
        *text_columns,
        "sentiment",
        sentiment.post_date(),
    )


def scored_mentions(
    inputs: Inputs, columns: Sequence[str] = (), wanted: Column | None = None
) -> DataFrame:
    """Return each post's latest version, with its sentiment, once per matching asset."""
    return scoring.scored_mentions(*_prepare_scoring_inputs(inputs), columns, wanted)


def compute_sentiment_from_posts(
    inputs: Inputs, selected_periods: Sequence[Period], whole_end_day: bool = False
) -> DataFrame:
    """Compute daily sentiment per asset for the selected periods, scoring only their posts."""
    mentions = scored_mentions(
        inputs, wanted=periods.in_any_period(selected_periods, whole_end_day)
    )
    return sentiment.compute_period_sentiment(mentions, selected_periods, whole_end_day)


def load_period_series(inputs: Inputs, sentiment_path: str | None = None) -> DataFrame:
    """Load daily sentiment per asset and period from `sentiment_path` if given, or the archive."""
    if sentiment_path is None:
        return inputs.table("sentiment_archive")
    return read_job_output(
        inputs.spark, sentiment_path, schemas.SENTIMENT_ARCHIVE_SCHEMA
    )


def load_merged_archive(inputs: Inputs) -> DataFrame:
    """Load the archived period series and merge them into one series per asset."""
    return periods.merge_periods(load_period_series(inputs), inputs.periods)


def load_all_prices(inputs: Inputs, asset: str | None = None) -> DataFrame:
    """Load the latest version of each price bar across all dates, optionally for a single asset."""
    bars = inputs.table("price_bars")
    assets = inputs.table("assets")
    if asset is not None:
        assets = assets.filter(F.col("asset") == asset)
        if not (asset_config := assets.first()):
            raise StudyError(f"Unknown asset {asset!r}.")
        bars = bars.filter(F.col("ticker") == asset_config.ticker)
    return prices.get_latest_asset_prices(bars, assets)


def load_study_prices(
    inputs: Inputs, start: date = PRICE_START, end: date = PRICE_END
) -> DataFrame:
    """Load the latest version of every asset's price bars in the date range [`start`, `end`)."""
    bars = prices.filter_date_range(inputs.table("price_bars"), start, end)
    return prices.get_latest_asset_prices(bars, inputs.table("assets"))


def load_price_series(
    inputs: Inputs, prices_path: str | None, asset: str | None = None
) -> DataFrame:
    """Load price bars per asset from `prices_path` if given, or via `load_all_prices`."""
    if prices_path is None:
        return load_all_prices(inputs, asset)
    return read_job_output(
        inputs.spark, prices_path, schemas.PRICES_SCHEMA, optional="full_bar boolean"
    )


def load_archive_features(
    inputs: Inputs,
    sentiment_path: str | None = None,
    prices_path: str | None = None,
    asset: str | None = None,
) -> DataFrame:
    """Build daily features from the archive and price bars. A path overrides either source."""
    merged = periods.merge_periods(
        load_period_series(inputs, sentiment_path), inputs.periods
    )
    daily_features = features.daily_features(
        merged, load_price_series(inputs, prices_path, asset)
    )
    return (
        daily_features
        if asset is None
        else daily_features.filter(F.col("asset") == asset)
    )


def market_features(inputs: Inputs) -> DataFrame:
    """Build each asset's daily features using the mean sentiment of all posts."""
    market_sentiment = sentiment.compute_mean_sentiment(
        load_post_scores(inputs), sentiment.post_date()
    )
    return features.market_features(market_sentiment, load_study_prices(inputs))
