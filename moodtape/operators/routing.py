"""Match posts to assets and apply the collector's limits."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtape.cluster import fits_single_task, materialize, collect_aggregates
from moodtape.config import LISTING_LIMIT, MATCH_LIMIT, Period
from moodtape.functions.arrays import bind
from moodtape.functions.dates import to_utc_date
from moodtape.functions.text import contains_whole_word, lowered_text
from moodtape.operators.joins import (
    broadcast_bytes,
    get_broadcast_threshold,
    salted_join,
)
from moodtape.operators.keyword_search import KeywordSearch
from moodtape.operators.periods import explode_periods, assign_posts_to_periods
from moodtape.operators.ranking import top_per_group
from moodtape.operators.versions import (
    earliest_fetch,
    latest_fetch,
    deduplicate_hot_keys,
)
from moodtape.sources import scratch

Transform = Callable[[DataFrame], DataFrame]

# Below this many assets per subreddit, checking each one is cheaper than using an automaton.
CROWDED_FROM = 500


def _entries(array_col: str) -> Column:
    return F.array_distinct(F.array_compact(array_col))


def explode_subscriptions(assets: DataFrame) -> DataFrame:
    """Return one row per asset and subscribed `subreddit`, with the asset's distinct `keywords`."""
    with_keywords = assets.select(
        "asset", "subreddits", _entries("keywords").alias("keywords")
    )
    return with_keywords.select(
        "asset", "keywords", F.explode(_entries("subreddits")).alias("subreddit")
    )


def _find_hot_subreddits(subscriptions: DataFrame) -> DataFrame | None:
    """Return subreddits with at least `CROWDED_FROM` assets and their `count`, or None if empty."""
    hot_subreddits = (
        subscriptions.groupBy("subreddit")
        .count()
        .filter(F.col("count") >= CROWDED_FROM)
    )
    return None if hot_subreddits.isEmpty() else scratch.store(hot_subreddits)


def _deduplicate_hot_posts(posts: DataFrame) -> DataFrame:
    return posts if fits_single_task(posts) else deduplicate_hot_keys(posts, "id")


class Router:
    """Matches posts to assets. Assets are sized and indexed once, then reused across batches.

    A post matches when the asset subscribes to its subreddit and one of the asset's `keywords` is
    a substring of its lower-cased text. Assets are broadcast when small enough, avoiding a shuffle.
    Otherwise, heavily duplicated posts are deduplicated first and posts are shuffled by subreddit,
    salting skewed keys. Subreddits with many subscribed assets use `KeywordSearch` instead.
    """

    def __init__(self, assets: DataFrame) -> None:
        self._lookup = subscriptions = explode_subscriptions(assets)
        stats = collect_aggregates(
            subscriptions, size=broadcast_bytes(), n=F.approx_count_distinct("asset")
        )
        self._is_small = stats["size"] <= get_broadcast_threshold(assets.sparkSession)
        self._crowded = (
            _find_hot_subreddits(subscriptions) if stats["n"] >= CROWDED_FROM else None
        )
        if self._crowded is not None:
            flagged = salted_join(
                subscriptions, self._crowded, "subreddit", None, "left", self._crowded
            )
            self._lookup = flagged.filter(F.isnull("count")).drop("count")
            keywords = flagged.filter("count > 0").select(
                "subreddit", F.explode("keywords"), "asset"
            )
            self._search = KeywordSearch(keywords.toDF("scope", "keyword", "asset"))

    def _tested(self, texts: DataFrame, how: str) -> DataFrame:
        """Join posts to subscriptions on subreddit and a keyword substring match."""
        has_keyword = F.exists(
            "keywords", lambda keyword: F.col("lowered").contains(keyword)
        )
        if not self._is_small:
            return salted_join(texts, self._lookup, "subreddit", has_keyword, how)
        lookup = F.broadcast(self._lookup.withColumnRenamed("subreddit", "followed"))
        return texts.join(
            lookup, (F.col("subreddit") == F.col("followed")) & has_keyword, how
        )

    def match(self, posts: DataFrame, how: str = "left") -> DataFrame:
        """Return one row per input row and matching `asset`, with lower-cased text in `lowered`.

        `keywords` includes at least the asset's keywords found in the text. Unless `how` is
        "inner", unmatched rows are kept with a null asset; a matched post may also produce such
        rows. Their `lowered` is null, so downstream text processing skips them.
        """
        texts = posts if self._is_small else _deduplicate_hot_posts(posts)
        texts = texts.withColumn("lowered", lowered_text())
        matched_text = F.when(F.col("asset").isNotNull(), F.col("lowered")).alias(
            "lowered"
        )
        columns = [*posts.columns, "asset", "keywords", matched_text]
        matched = self._tested(texts, how).select(columns)
        if self._crowded is None:
            return matched
        hot_subreddit_posts = texts.join(self._crowded, "subreddit", "left_semi")
        return matched.union(
            self._search.find(hot_subreddit_posts, F.col("subreddit")).select(columns)
        )


def deduplicate_matches(matched: DataFrame, earliest: bool = False) -> DataFrame:
    """Deduplicate `Router.match` output, keeping only each post's latest (or earliest) fetch.

    Rows are deduplicated by post and asset first, so the window stays small however often a post
    was fetched. The input must include unmatched rows: an edit that removes the last keyword
    invalidates the post's earlier matches.
    """
    select_fetch, agg_func = (
        (earliest_fetch, F.min) if earliest else (latest_fetch, F.max)
    )
    is_selected = F.col("fetched_at") == agg_func("fetched_at").over(
        Window.partitionBy("id")
    )
    deduplicated = select_fetch(matched, "id", "asset")
    return (
        deduplicated.withColumn("chosen", is_selected).filter("chosen").drop("chosen")
    )


def match_latest_posts(
    posts: DataFrame,
    assets: DataFrame,
    columns: Sequence[str],
    transform: Transform | None = None,
) -> DataFrame:
    """Return `id`, `asset` and `columns` for each post's latest fetch, including unmatched posts.

    Matching and `transform` run before deduplication. This costs a few percent of extra work but
    avoids shuffling the text by post id.
    """
    matched = Router(assets).match(posts)
    enriched = transform(matched) if transform else matched
    return deduplicate_matches(
        enriched.select("id", "asset", "fetched_at", *columns)
    ).drop("fetched_at")


def find_mentions(
    posts: DataFrame,
    assets: DataFrame | Router,
    columns: Sequence[str] = ("subreddit", "created_utc"),
    transform: Transform | None = None,
    wanted: Column | None = None,
) -> DataFrame:
    """Like `match_latest_posts`, but keep only posts that satisfy `wanted` and match an asset.

    Filtering and keyword matching run during the text scan. A second scan of only ids and fetch
    times identifies matches superseded by a later fetch, even one that the filter excludes.
    Both scans share one shuffle by id, before which each task prunes superseded fetches locally.
    """
    posts = _deduplicate_hot_posts(posts)
    router = assets if isinstance(assets, Router) else Router(assets)
    matched = router.match(posts if wanted is None else posts.filter(wanted), "inner")
    return _filter_to_latest_fetch(
        transform(matched) if transform else matched, posts, columns
    )


def _filter_to_latest_fetch(
    matched: DataFrame, posts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Keep the matches from each post's latest fetch in `posts`, deduplicated by id and asset."""
    projected = matched.select("id", "asset", "fetched_at", *columns)
    combined = projected.unionByName(
        posts.select("id", "fetched_at"), allowMissingColumns=True
    )
    recency = F.rank().over(Window.partitionBy("id").orderBy(F.desc("fetched_at")))
    latest = combined.withColumn("recency", recency).filter(
        "recency = 1 AND asset IS NOT NULL"
    )
    return latest.select("id", "asset", *columns).dropDuplicates(["id", "asset"])


def collect_assets_per_post(matches: DataFrame) -> DataFrame:
    """Aggregate `match_latest_posts` output to one row per post, with an `assets` array."""
    post_columns = matches.drop("asset").columns
    return matches.groupBy(*post_columns).agg(F.collect_list("asset").alias("assets"))


def explode_assets(posts: DataFrame) -> DataFrame:
    """Explode `collect_assets_per_post` output to one row per post and matching asset."""
    return posts.withColumn("asset", F.explode("assets")).drop("assets")


def newest_posts(posts: DataFrame, limit: int = LISTING_LIMIT) -> DataFrame:
    """Return each subreddit's newest posts with their `recency_rank`. Expects one row per post."""
    return top_per_group(
        posts, ["subreddit"], [F.desc("created_utc")], "id", limit, "recency_rank"
    )


def cap_matches(
    posts: DataFrame,
    periods: Sequence[Period],
    listing_limit: int = LISTING_LIMIT,
    match_limit: int = MATCH_LIMIT,
) -> DataFrame:
    """Apply the collector's limits, returning matches per asset and period with a `match_rank`.

    Expects `collect_assets_per_post` output. The collector lists a subreddit's newest posts before
    filtering by keyword or date, so older periods of a high-volume subreddit may be empty.
    """
    recent = newest_posts(posts, listing_limit).drop("recency_rank")
    routed = assign_posts_to_periods(explode_assets(recent), periods)
    keys = ["asset", "period", "subreddit"]
    return top_per_group(
        routed, keys, [F.desc("created_utc")], "id", match_limit, "match_rank"
    )


def stage_counts(
    posts: DataFrame,
    assets: DataFrame,
    periods: Sequence[Period],
    listing_limit: int = LISTING_LIMIT,
    match_limit: int = MATCH_LIMIT,
) -> DataFrame:
    """Count the posts and days remaining after each collection stage, per asset and period."""
    matches = match_latest_posts(posts, assets, ["subreddit", "created_utc"])
    latest_posts = materialize(collect_assets_per_post(matches))
    keys = ["asset", "period"]

    def count_posts_and_days(
        routed: DataFrame, posts_col: str, days_col: str
    ) -> DataFrame:
        n_days = F.count_distinct(to_utc_date("created_utc"))
        return routed.groupBy(*keys).agg(
            F.count("*").alias(posts_col), n_days.alias(days_col)
        )

    seen_counts = (
        assign_posts_to_periods(latest_posts, periods)
        .groupBy("subreddit", "period")
        .count()
        .join(explode_subscriptions(assets), "subreddit")
        .groupBy(*keys)
        .agg(F.sum("count").alias("n_seen"))
    )
    matched = assign_posts_to_periods(explode_assets(latest_posts), periods)
    capped = cap_matches(latest_posts, periods, listing_limit, match_limit)
    return (
        explode_periods(assets, periods)
        .select(*keys)
        .join(seen_counts, keys, "left")
        .join(count_posts_and_days(matched, "n_matched", "n_days"), keys, "left")
        .join(count_posts_and_days(capped, "n_capped", "n_capped_days"), keys, "left")
        .fillna(0)
    )


def keyword_audit(posts: DataFrame, assets: DataFrame) -> DataFrame:
    """Count matching posts per asset and keyword: total, whole-word and sole-keyword matches."""

    def find_keywords(text: Column) -> Column:
        def to_match_struct(keyword: Column) -> Column:
            is_whole_word = contains_whole_word(text, keyword)
            return F.struct(keyword.alias("keyword"), is_whole_word.alias("whole_word"))

        return F.transform(
            F.filter("keywords", lambda keyword: text.contains(keyword)),
            to_match_struct,
        )

    def with_keyword_matches(matched: DataFrame) -> DataFrame:
        return matched.withColumn("found", bind(F.col("lowered"), find_keywords))

    counts = (
        find_mentions(posts, assets, ["found"], with_keyword_matches)
        .select("asset", (F.size("found") == 1).alias("sole"), F.inline("found"))
        .groupBy("asset", "keyword")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if("whole_word").alias("n_whole_word"),
            F.count_if("sole").alias("n_sole"),
        )
    )
    asset_keywords = assets.select(
        "asset", F.explode(_entries("keywords")).alias("keyword")
    )
    return asset_keywords.join(counts, ["asset", "keyword"], "left").fillna(0)


def count_subreddit_mentions(posts: DataFrame, assets: DataFrame) -> DataFrame:
    """Count posts whose latest fetch mentions each asset, per subreddit, `followed` or not.

    `n_whole_word` counts posts with a whole-word match; `n_posts` counts all the subreddit's posts.
    """
    keywords = assets.select(F.lit(""), F.explode(_entries("keywords")), "asset")
    search = KeywordSearch(
        keywords.toDF("scope", "keyword", "asset").filter("keyword != ''")
    )
    posts = _deduplicate_hot_posts(posts)
    keys = ["asset", "subreddit"]
    texts = posts.select(
        "id", "fetched_at", "subreddit", lowered_text().alias("lowered")
    )
    mentions = _filter_to_latest_fetch(
        search.find(texts, F.lit("")), posts, ["subreddit", "whole_word"]
    )
    aggs = [
        F.count("*").alias("n_mentions"),
        F.count_if("whole_word").alias("n_whole_word"),
    ]
    subscriptions = explode_subscriptions(assets).select(
        *keys, F.lit(True).alias("followed")
    )
    mention_counts = (
        mentions.groupBy(keys)
        .agg(*aggs)
        .join(subscriptions, keys, "left")
        .fillna(False)
    )
    post_counts = (
        latest_fetch(posts, "id")
        .groupBy("subreddit")
        .agg(F.count("*").alias("n_posts"))
    )
    joined = salted_join(
        scratch.store(mention_counts), post_counts, "subreddit", salt_by="asset"
    )
    return joined.select(*keys, "followed", "n_mentions", "n_whole_word", "n_posts")
