"""Exact token statistics for a corpus, computed from a histogram of encoded document lengths.

The corpus is encoded once and aggregated by length, so only counts are shuffled. A corpus of T
tokens has at most sqrt(2T) distinct lengths. All other statistics are derived from suffix sums over
the histogram.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtape.llm.bpe import Tokenizer
from moodtape.sources import scratch

# Suffix sums are computed within bands of this many lengths, and then across the band totals.
_LENGTH_BAND_WIDTH = 4096


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    banded = counts.withColumn("band", F.floor(F.col("n_tokens") / _LENGTH_BAND_WIDTH))
    metrics = {"docs": F.col("n_docs"), "tokens": F.col("n_docs") * F.col("n_tokens")}
    band_totals = banded.groupBy("band").agg(
        *[F.sum(metric).alias(name) for name, metric in metrics.items()]
    )
    desc_window = Window.orderBy(F.desc("band"))
    global_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_totals = band_totals.select(
        "band",
        *[
            (F.sum(name).over(desc_window) - F.col(name)).alias(f"{name}_above")
            for name in metrics
        ],
        *[F.sum(name).over(global_window).alias(f"total_{name}") for name in metrics],
    )
    band_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    suffix_sums = [
        (F.col(f"{name}_above") + F.sum(metric).over(band_window)).alias(
            f"{name}_at_least"
        )
        for name, metric in metrics.items()
    ]
    joined = banded.join(band_totals, "band")
    return joined.select(
        "n_tokens", "n_docs", *suffix_sums, "total_docs", "total_tokens"
    )


def length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per distinct encoded length `n_tokens`, with its document count `n_docs`.

    `docs_at_least` and `tokens_at_least` are suffix sums: the number of documents of that length or
    longer, and their token count. `quantile` is the fraction of documents of that length or
    shorter, and `truncated_total` is the corpus token count after truncating documents to that
    length. Every row also includes `total_docs` and `total_tokens`.

    Null and empty texts have length 0, duplicate rows are counted separately, and an empty corpus
    returns no rows. See `Tokenizer` for the cost of encoding very long texts.
    """
    lengths = docs.select(
        F.size(tokenizer.encode("text")).cast("long").alias("n_tokens")
    )
    counts = scratch.store(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    )
    return _with_suffix_sums(counts).withColumns(
        {
            "quantile": F.expr("(total_docs - docs_at_least + n_docs) / total_docs"),
            "truncated_total": F.expr(
                "total_tokens - tokens_at_least + n_tokens * docs_at_least"
            ),
        }
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute `docs_truncated`, `tokens_lost` and `truncated_total` for each `context_limit`.

    A limit does not have to match a length in the histogram. An empty corpus returns zeros.
    """
    zero = F.lit(0).cast("long")
    limit_stats = []
    for limit in limits:
        n_docs, n_tokens = (
            F.coalesce(F.max(F.when(F.col("n_tokens") > limit, F.col(name))), zero)
            for name in ("docs_at_least", "tokens_at_least")
        )
        tokens_lost = n_tokens - n_docs * limit
        limit_stats.append(
            F.struct(
                F.lit(limit).cast("long").alias("context_limit"),
                n_docs.alias("docs_truncated"),
                tokens_lost.alias("tokens_lost"),
                (F.coalesce(F.max("total_tokens"), zero) - tokens_lost).alias(
                    "truncated_total"
                ),
            )
        )
    return histogram.agg(F.array(*limit_stats).alias("answers")).select(
        F.inline("answers")
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Compute the exact document length quantile for each probability.

    Returns the probability as `share`, and as `n_tokens` the smallest length that at least that
    fraction of documents do not exceed. An empty corpus returns null lengths.
    """
    quantiles = [
        F.struct(
            F.lit(float(probability)).alias("share"),
            F.min(F.when(F.col("quantile") >= probability, F.col("n_tokens"))).alias(
                "n_tokens"
            ),
        )
        for probability in probabilities
    ]
    return histogram.agg(F.array(*quantiles).alias("answers")).select(
        F.inline("answers")
    )
