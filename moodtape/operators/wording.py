"""Word frequencies in posts, and word valences learned from forward returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtape.cluster import materialize, get_target_parallelism, collect_aggregates
from moodtape.config import ASSET_KEYS, Period
from moodtape.functions.arrays import bind
from moodtape.functions.dates import to_session_date
from moodtape.functions.performance import date_ordered_window
from moodtape.functions.stats import EPSILON, clip
from moodtape.functions.text import remove_urls_and_non_letters, tokenize_for_scoring
from moodtape.functions.valence import WEIGHT_BY_DISTANCE
from moodtape.operators.periods import in_any_period, assign_posts_to_periods
from moodtape.operators.ranking import top_per_group
from moodtape.operators.routing import find_mentions
from moodtape.operators.word_table import WordTable
from moodtape.sources import scratch

MAX_VALENCE = 4.0
# A forward return of half a standard deviation maps to the maximum valence.
VALENCE_PER_DEVIATION = 2 * MAX_VALENCE
# Clip returns to this many standard deviations so one outlier day can't dominate a word's valence.
MAX_DEVIATIONS = 3.0
# Bytes of words that one task can aggregate by day in memory. Does not affect results.
WORD_BYTES_PER_TASK = 4 << 20

_NEGATION_MARKER = "-"


def find_top_lexicon_words(
    posts: DataFrame,
    assets: DataFrame,
    periods: Sequence[Period],
    lexicon: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the `top_n` most frequent lexicon words per asset, period and polarity."""
    polarity = F.when(F.col("valence") > 0, "positive").otherwise("negative")
    polar_words = lexicon.filter(F.col("valence") != 0)
    entries = polar_words.select(
        "token", F.col("token").alias("word"), polarity.alias("polarity")
    )
    table = WordTable(entries)

    def with_hits(matched_posts: DataFrame) -> DataFrame:
        enriched = table.look_up(
            matched_posts,
            tokenize_for_scoring(remove_urls_and_non_letters(F.col("lowered"))),
            "hits",
        )
        return enriched.withColumn("hits", F.sort_array(F.array_compact("hits")))

    mentions = find_mentions(
        posts, assets, ["created_utc", "hits"], with_hits, in_any_period(periods)
    )
    occurrences = assign_posts_to_periods(mentions, periods).select(
        "*", F.posexplode("hits").alias("n", "hit")
    )
    is_first_in_post = ~F.get("hits", F.col("n") - 1)["word"].eqNullSafe(
        F.col("hit.word")
    )
    group_keys = ["asset", "period", "polarity"]
    counts = (
        occurrences.select(
            "asset", "period", "hit.*", is_first_in_post.alias("first_in_post")
        )
        .groupBy(*group_keys, F.col("word").alias("token"))
        .agg(F.count("*").alias("n_uses"), F.count_if("first_in_post").alias("n_posts"))
    )
    top_words = top_per_group(
        counts, group_keys, [F.desc("n_uses")], "token", top_n, "token_rank"
    )
    return top_words.select(*group_keys, "token_rank", "token", "n_uses", "n_posts")


def find_frequent_unknown_words(
    rows: DataFrame,
    cleaned_text: Column,
    known_words: DataFrame,
    frequency_denominator: int = 1000,
) -> DataFrame:
    """Find frequent out-of-vocabulary (OOV) words, i.e. words missing from `known_words`.

    A word qualifies if it accounts for at least 1 / `frequency_denominator` of all OOV occurrences.
    With partial aggregation only the vocabulary is shuffled, so exact counts cost about as much as
    a sketch.
    """
    counts = (
        rows.select(F.explode(tokenize_for_scoring(cleaned_text)).alias("token"))
        .groupBy("token")
        .count()
    )
    unknown_counts = materialize(
        counts.join(known_words.select("token"), "token", "left_anti")
    )
    total_count = unknown_counts.agg(F.sum("count")).scalar()
    return unknown_counts.filter(
        F.col("count") * frequency_denominator >= total_count
    ).toDF("token", "approx_uses")


def _compute_forward_returns(prices: DataFrame, max_deviations: float) -> DataFrame:
    """Compute the standardized forward return (`move`) for each asset and calendar date.

    This is the close-to-close return starting at the first close on or after that date. It is
    standardized per asset so that assets with different volatilities can be pooled.
    """
    date_window = date_ordered_window(ASSET_KEYS)
    asset_window = Window.partitionBy("asset")
    closes = prices.filter(F.col("close") > 0).withColumns(
        {
            "next_ret": F.lead("close").over(date_window) / F.col("close") - 1,
            "since": F.coalesce(F.date_add(F.lag("date").over(date_window), 1), "date"),
        }
    )
    return_stddev = F.stddev_samp("next_ret").over(asset_window)
    demeaned_return = F.col("next_ret") - F.avg("next_ret").over(asset_window)
    standardized_return = F.when(
        return_stddev > EPSILON, demeaned_return / return_stddev
    )
    forward_returns = closes.withColumn(
        "move", clip(standardized_return, max_deviations)
    ).dropna(subset="move")
    return forward_returns.select(
        "asset", F.explode(F.sequence("since", "date")).alias("date"), "move"
    )


def _extract_signed_words(
    posts: DataFrame, assets: DataFrame, word_lists: DataFrame
) -> DataFrame:
    """Extract each mention's distinct words into a space-separated `words` string.

    Words in `word_lists` are excluded, and negated words are prefixed with `_NEGATION_MARKER`.
    """
    is_negator = F.bool_or(F.col("list_name") == "negator").alias("negates")
    table = WordTable(word_lists.groupBy("token").agg(is_negator))

    def build_signed_text(text: Column) -> Column:
        def mark_negation(word: Column, position: Column) -> Column:
            negator_flags = [
                F.get(text["roles"], position - distance)["negates"]
                for distance in WEIGHT_BY_DISTANCE
            ]
            signed_word = F.when(
                F.greatest(*negator_flags), F.concat(F.lit(_NEGATION_MARKER), word)
            ).otherwise(word)
            return F.when(text["roles"][position].isNull(), signed_word)

        return F.array_join(
            F.array_distinct(F.transform(text["words"], mark_negation)), " "
        )

    def with_words(matched_posts: DataFrame) -> DataFrame:
        tokenized = matched_posts.withColumn(
            "words", tokenize_for_scoring(remove_urls_and_non_letters(F.col("lowered")))
        )
        enriched = table.look_up(tokenized, F.col("words"), "roles")
        return enriched.withColumn(
            "words", bind(F.struct("words", "roles"), build_signed_text)
        )

    return find_mentions(posts, assets, ["created_utc", "words"], with_words)


def _count_tokens(labeled_mentions: DataFrame) -> DataFrame:
    """Count occurrences per asset-day and token: total (`n`) and non-negated minus negated (`net`)."""
    day_columns = ["asset_day", "weight", "move"]
    signed_word = F.col("use")
    occurrences = labeled_mentions.select(
        *day_columns, F.explode(F.split("words", " ")).alias("use")
    ).filter(signed_word != "")
    sign = F.when(signed_word.startswith(_NEGATION_MARKER), -1).otherwise(1)
    per_token = occurrences.groupBy(
        *day_columns,
        F.substring_index(signed_word, _NEGATION_MARKER, -1).alias("token")
    )
    return per_token.agg(F.count("*").alias("n"), F.sum(sign).alias("net")).drop(
        "asset_day"
    )


def _count_daily_token_usage(
    mentions: DataFrame, forward_returns: DataFrame
) -> DataFrame:
    """Apply `_count_tokens` per asset-day, with the day's `move` and per-mention `weight`.

    Mentions are partitioned by asset-day before being exploded, so counting needs no further
    shuffle. Skewed days that are too large for one task are partially aggregated in their existing
    partitions and then merged by token. There are fewer skewed days than tasks.
    """
    size_bytes = F.sum(F.octet_length("words") + 1).alias("size")
    daily_sizes = mentions.groupBy("asset_day").agg(
        (1 / F.count("*")).alias("weight"), size_bytes
    )
    weight = F.when(F.col("move").isNotNull(), F.col("weight"))
    daily_stats = scratch.store(
        daily_sizes.join(forward_returns, "asset_day", "left").withColumn(
            "weight", weight
        )
    )
    total_bytes = collect_aggregates(daily_stats, size=F.sum("size"))["size"] or 0
    num_partitions = max(
        get_target_parallelism(mentions.sparkSession),
        total_bytes // WORD_BYTES_PER_TASK + 1,
    )
    skewed_days = F.broadcast(daily_stats.filter(F.col("size") > WORD_BYTES_PER_TASK))
    non_skewed = mentions.join(skewed_days, "asset_day", "left_anti").repartition(
        num_partitions, "asset_day"
    )
    non_skewed = non_skewed.join(
        daily_stats.repartition(num_partitions, "asset_day").hint("shuffle_hash"),
        "asset_day",
    )
    return _count_tokens(non_skewed).union(
        _count_tokens(mentions.join(skewed_days, "asset_day"))
    )


def learn_valences(
    posts: DataFrame,
    assets: DataFrame,
    prices: DataFrame,
    lexicon: DataFrame,
    word_lists: DataFrame,
    prior_days: float = 100.0,
    min_z_score: float = 4.0,
    max_deviations: float = MAX_DEVIATIONS,
) -> DataFrame:
    """Estimate each word's valence from the returns that follow posts containing it.

    Posts for the same asset and day share one forward return, so together they count as one day of
    `evidence_days`. `mean_move` is the word's mean standardized forward return, and `z_score`
    measures its significance. `valence` shrinks the return-based estimate toward the prior
    `general_valence` (0 for a new word), which has a weight of `prior_days` days. `adopted` is true
    for existing lexicon words and for new words whose absolute z-score reaches `min_z_score`.

    Returns are clipped to `max_deviations` standard deviations. `n_without_outcome` counts mentions
    that precede the asset's first close, have no forward return, or refer to a zero-variance asset.
    """
    asset_day = F.struct("asset", "date").alias("asset_day")
    dated_mentions = _extract_signed_words(posts, assets, word_lists).withColumn(
        "date", to_session_date("created_utc")
    )
    mentions = scratch.store(dated_mentions.select(asset_day, "words"))
    forward_returns = _compute_forward_returns(prices, max_deviations).select(
        asset_day, "move"
    )
    # Standardized returns have unit variance, so a weighted sum's variance is the sum of squared weights.
    signed_weight = F.col("net") * F.col("weight")
    token_stats = (
        _count_daily_token_usage(mentions, forward_returns)
        .groupBy("token")
        .agg(
            F.sum(F.when(F.col("move").isNotNull(), F.col("n"))).alias("n_mentions"),
            F.sum(F.when(F.col("move").isNull(), F.col("n"))).alias(
                "n_without_outcome"
            ),
            F.sum(F.col("n") * F.col("weight")).alias("evidence_days"),
            F.sum(signed_weight * F.col("move")).alias("moves"),
            F.sum(signed_weight * signed_weight).alias("variance"),
        )
    )
    prior_valences = lexicon.select("token", F.col("valence").alias("general_valence"))
    joined = token_stats.join(prior_valences, "token", "full")
    evidence_days = F.col("evidence_days")
    return_sum = F.col("moves")
    prior = F.col("general_valence")
    weighted_valence_sum = (
        F.coalesce(prior, F.lit(0.0)) * prior_days + return_sum * VALENCE_PER_DEVIATION
    )
    z_score = F.coalesce(F.try_divide(return_sum, F.sqrt("variance")), F.lit(0.0))
    return joined.fillna(
        0, ["n_mentions", "n_without_outcome", "evidence_days", "moves"]
    ).select(
        "token",
        clip(weighted_valence_sum / (evidence_days + prior_days), MAX_VALENCE).alias(
            "valence"
        ),
        "general_valence",
        "n_mentions",
        "n_without_outcome",
        "evidence_days",
        F.try_divide(return_sum, evidence_days).alias("mean_move"),
        z_score.alias("z_score"),
        (prior.isNotNull() | (F.abs(z_score) >= min_z_score)).alias("adopted"),
    )
