"""Post volume, asset co-mention and fetch coverage metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtape.cluster import materialize, spread
from moodtape.functions.dates import to_utc_date
from moodtape.operators.components import find_connected_components
from moodtape.operators.joins import salted_join
from moodtape.operators.sentiment import post_date

# 2^14 HyperLogLog registers give a standard error of 0.8%; small groups are counted almost exactly.
SKETCH_PRECISION = 14

_LEFT_ASSETS_PER_TASK = 64


def buzz_spikes(
    mentions_df: DataFrame, baseline_days: int = 28, factor: int = 3, min_posts: int = 5
) -> DataFrame:
    """Return days when an asset's post count exceeds `factor` times its trailing daily average.

    A spike requires at least `min_posts` posts and a full `baseline_days` of history.
    """
    daily_df = mentions_df.groupBy("asset", post_date()).agg(
        F.count("*").alias("n_posts")
    )
    asset_window = Window.partitionBy("asset").orderBy(F.unix_date("date"))
    prior_posts = F.sum("n_posts").over(asset_window.rangeBetween(-baseline_days, -1))
    baseline_df = daily_df.withColumns(
        {
            "prior_posts": F.coalesce(prior_posts, F.lit(0)),
            "age": F.datediff("date", F.min("date").over(asset_window)),
        }
    )
    scaled_posts = F.col("n_posts") * baseline_days
    spikes_df = baseline_df.filter(
        (F.col("n_posts") >= min_posts)
        & (scaled_posts > F.col("prior_posts") * factor)
        & (F.col("age") >= baseline_days)
    )
    return spikes_df.drop("age").withColumn(
        "ratio", F.try_divide(scaled_posts, "prior_posts")
    )


def count_asset_sets(mentions_df: DataFrame) -> DataFrame:
    """Count posts (`n_posts`) for each distinct, sorted set of matched `assets`.

    This lets asset pairs be generated once per set rather than once per post.
    """
    post_assets_df = mentions_df.groupBy("id").agg(
        F.sort_array(F.collect_list("asset")).alias("assets")
    )
    return post_assets_df.groupBy("assets").agg(F.count("*").alias("n_posts"))


def count_shared_posts(asset_sets_df: DataFrame) -> DataFrame:
    """Count shared posts (`n_shared`) per asset pair from the output of `count_asset_sets`.

    Only pairs that appear in the result are generated. Large sets are split into blocks of
    left-side assets to distribute pair generation across tasks.
    """
    starts = F.sequence(F.lit(0), F.size("assets") - 2, F.lit(_LEFT_ASSETS_PER_TASK))
    blocks_df = asset_sets_df.filter(F.size("assets") > 1).withColumn(
        "start", F.explode(starts)
    )
    remaining_assets = F.slice("assets", F.col("start") + 1, F.size("assets")).alias(
        "assets"
    )
    blocks_df = spread(blocks_df.select(remaining_assets, "n_posts"), ["assets"])
    left_assets = F.posexplode(F.slice("assets", 1, _LEFT_ASSETS_PER_TASK)).alias(
        "place", "asset_a"
    )
    right_assets = F.slice("assets", F.col("place") + 2, F.size("assets"))
    exploded_df = blocks_df.select("*", left_assets)
    pairs_df = exploded_df.select(
        "asset_a", F.explode(right_assets).alias("asset_b"), "n_posts"
    )
    return pairs_df.groupBy("asset_a", "asset_b").agg(
        F.sum("n_posts").alias("n_shared")
    )


def co_mentions(mentions_df: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity (`overlap`) of the post sets of each co-mentioned asset pair."""
    asset_sets_df = materialize(count_asset_sets(mentions_df))
    exploded_df = asset_sets_df.select(F.explode("assets").alias("asset"), "n_posts")
    totals_df = exploded_df.groupBy("asset").agg(F.sum("n_posts"))
    jaccard = F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    return (
        count_shared_posts(asset_sets_df)
        .join(totals_df.toDF("asset_a", "n_a"), "asset_a")
        .join(totals_df.toDF("asset_b", "n_b"), "asset_b")
        .select(
            "asset_a", "asset_b", "n_shared", "n_a", "n_b", jaccard.alias("overlap")
        )
    )


def co_mention_groups(
    mentions_df: DataFrame, assets_df: DataFrame, min_shared: int = 3
) -> DataFrame:
    """Group assets into connected components, linking pairs sharing at least `min_shared` posts."""
    mentions_df = materialize(mentions_df.select("id", "asset"))
    frequent_df = (
        mentions_df.groupBy("asset").count().filter(F.col("count") >= min_shared)
    )
    eligible_df = salted_join(
        mentions_df, frequent_df.drop("count"), "asset", sizes=frequent_df, salt_by="id"
    )
    edges_df = materialize(
        count_shared_posts(count_asset_sets(eligible_df)).filter(
            F.col("n_shared") >= min_shared
        )
    )
    endpoints_df = edges_df.select(
        F.explode(F.array("asset_a", "asset_b")).alias("asset")
    )
    degrees_df = endpoints_df.groupBy("asset").agg(F.count("*").alias("n_links"))
    members_df = find_connected_components(edges_df, "asset_a", "asset_b").toDF(
        "asset", "group_asset"
    )
    sizes_df = members_df.groupBy("group_asset").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members_with_size_df = salted_join(
        members_df, sizes_df, "group_asset", sizes=sizes_df, salt_by="asset"
    )
    roots_df = sizes_df.withColumn("asset", F.col("group_asset"))
    return (
        assets_df.join(degrees_df, "asset", "left")
        .join(members_with_size_df.unionByName(roots_df), "asset", "left")
        .withColumn("group_asset", F.coalesce("group_asset", "asset"))
        .select("asset", "group_asset", "group_size", "n_links")
        .fillna({"group_size": 1, "n_links": 0})
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, as unmerged sketch estimates depend on row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def compute_fetch_coverage(posts_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct posts per subreddit and fetch month, with an 'all' rollup."""
    month = F.trunc(to_utc_date("fetched_at"), "month").alias("month")
    monthly_df = posts_df.groupBy("subreddit", month).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("id"), SKETCH_PRECISION).alias("ids"),
    )
    periods = F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))
    return (
        monthly_df.withColumn("fetch_month", F.explode(periods))
        .groupBy("subreddit", "fetch_month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            _estimate_distinct_count(F.hll_union_agg("ids")).alias("approx_posts"),
        )
    )
