"""Jobs on posts that need no sentiment scores: ingestion, routing, limits and attention metrics."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.cluster import cached
from moodtape.config import LISTING_LIMIT, MATCH_LIMIT
from moodtape.operators import attention, routing
from moodtape.operators.periods import assign_posts_to_periods
from moodtape.plans import shared
from moodtape.sources import feed
from moodtape.sources.batches import DEFAULT_BATCHES
from moodtape.sources.inputs import Inputs
from moodtape.sources.outputs import Outputs
from moodtape.stores.history import PostStore, load_in_batches

_ROUTE_COLUMNS = ("asset", "period", "id", "subreddit", "created_utc")


def _load_mentions(inputs: Inputs) -> DataFrame:
    return routing.find_mentions(inputs.table("posts"), inputs.table("assets"))


def ingest_post_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw JSON feed into a table of posts, and quarantine invalid lines with a reason.

    Writes `posts` and `quarantine`, and reports line counts by outcome.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    with cached(feed.parse_lines(inputs.texts("post_feed"))) as parsed:
        posts = outputs.store("posts", feed.current_posts(parsed))
        outputs.store("quarantine", feed.rejected_lines(parsed))
        outputs.report(
            "line_counts", feed.line_counts(parsed, posts.count()), "Lines by outcome"
        )
    return posts


def upsert_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    rewrite: bool = False,
) -> DataFrame:
    """Upsert new and refetched posts into the stored table of current posts.

    Each batch is written to its own directory. With `rewrite`, they are compacted into one at the end.
    """
    store = PostStore(spark, Outputs(spark, output_dir).path("current_posts"))
    load_in_batches(store, Inputs(spark, data_dir).table("posts"), batches, rewrite)
    return store.read()


def route_posts(
    spark: SparkSession, data_dir: str, whole_end_day: bool = False
) -> DataFrame:
    """Assign each post to every matching asset and every study period that contains it."""
    inputs = Inputs(spark, data_dir)
    return assign_posts_to_periods(
        _load_mentions(inputs), inputs.periods, whole_end_day
    ).select(*_ROUTE_COLUMNS)


def newest_posts(
    spark: SparkSession, data_dir: str, limit: int = LISTING_LIMIT
) -> DataFrame:
    """Return the newest `limit` posts per subreddit, emulating a single collector listing."""
    posts = shared.current_posts(Inputs(spark, data_dir)).select(
        "id", "subreddit", "created_utc"
    )
    return routing.newest_posts(posts, limit)


def cap_matches(
    spark: SparkSession,
    data_dir: str,
    listing_limit: int = LISTING_LIMIT,
    match_limit: int = MATCH_LIMIT,
) -> DataFrame:
    """Route posts to assets, applying the collector's listing and match limits."""
    inputs = Inputs(spark, data_dir)
    columns = ["subreddit", "created_utc"]
    matches = routing.match_latest_posts(
        inputs.table("posts"), inputs.table("assets"), columns
    )
    posts = routing.collect_assets_per_post(matches)
    capped = routing.cap_matches(posts, inputs.periods, listing_limit, match_limit)
    return capped.select(*_ROUTE_COLUMNS, "match_rank")


def stage_counts(
    spark: SparkSession,
    data_dir: str,
    listing_limit: int = LISTING_LIMIT,
    match_limit: int = MATCH_LIMIT,
) -> DataFrame:
    """Count posts filtered out by keyword matching and collector limits, per asset and period."""
    inputs = Inputs(spark, data_dir)
    posts = inputs.table("posts")
    assets = inputs.table("assets")
    return routing.stage_counts(
        posts, assets, inputs.periods, listing_limit, match_limit
    )


def keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts each keyword matches, and how many are substring-only matches."""
    inputs = Inputs(spark, data_dir)
    return routing.keyword_audit(inputs.texts("posts"), inputs.table("assets"))


def discover_subreddits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all posts for each asset's keywords to find subreddits not configured for it."""
    inputs = Inputs(spark, data_dir)
    return routing.count_subreddit_mentions(
        inputs.texts("posts"), inputs.table("assets")
    )


def approx_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct post count across overlapping fetches, per subreddit and month."""
    return attention.compute_fetch_coverage(Inputs(spark, data_dir).table("posts"))


def buzz_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when an asset's mention volume spikes above its trailing four-week baseline."""
    return attention.buzz_spikes(_load_mentions(Inputs(spark, data_dir)))


def co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the pairwise overlap between the posts used for each asset's sentiment."""
    return attention.co_mentions(_load_mentions(Inputs(spark, data_dir)))


def co_mention_groups(
    spark: SparkSession, data_dir: str, min_shared: int = 3
) -> DataFrame:
    """Group assets connected by shared posts, since their signals aren't independent."""
    inputs = Inputs(spark, data_dir)
    return attention.co_mention_groups(
        _load_mentions(inputs), inputs.table("assets"), min_shared
    )
