"""Select documents that resemble a target corpus using importance resampling.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling", 2023. Both
corpora are modelled as bags of hashed word n-grams. A document's weight is the mean log ratio of
its n-gram frequencies in the target and source corpora. Adding Gumbel noise and taking the top
scores yields a sample without replacement.

Texts are scanned once (see `word_automaton`), and their bucket ids are materialized for counting
and scoring. Only one count per bucket is collected to the driver, and no text is shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtape.llm import batches
from moodtape.llm.corpus import text_digest, semi_join_docs
from moodtape.llm.word_automaton import compute_ngram_crcs
from moodtape.sources import scratch

# Logarithms are stored as fixed-point integers so that sums and ties are exact.
_FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class Resampling:
    """Settings for sampling `percent`% of the documents that have at least `min_words` words.

    Features are n-grams of up to `ngram_words` words, hashed into `n_buckets` buckets. A
    document's noise depends only on `seed` and its id.
    """

    percent: int = 25
    min_words: int = 20
    seed: int = 7
    n_buckets: int = 10_000
    ngram_words: int = 2

    def __post_init__(self) -> None:
        if not (
            0 <= self.percent <= 100
            and 0 < self.n_buckets <= 2**24
            and self.ngram_words > 0
        ):
            raise ValueError(
                "Draw 0 to 100 percent, by 1 to 2^24 buckets of at least one word."
            )


class Gains(NamedTuple):
    """Per-bucket log ratios (gains), in thousandths, for n-grams of up to `ngram_words` words."""

    per_bucket: np.ndarray
    ngram_words: int

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to a DataFrame with one row per `bucket`, plus `gain` and `ngram_words`."""
        table = pa.table(
            {"bucket": np.arange(len(self.per_bucket)), "gain": self.per_bucket}
        )
        return spark.createDataFrame(table).withColumn(
            "ngram_words", F.lit(self.ngram_words)
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "Gains":
        """Load gains from a DataFrame produced by `as_table`."""
        table = df.toArrow().sort_by("bucket")
        return cls(table["gain"].to_numpy(), table["ngram_words"][0].as_py())


def _bucket_dtype(n_buckets: int) -> np.dtype:
    return np.min_scalar_type(n_buckets - 1).newbyteorder("<")


def _extract_features(config: Resampling) -> Column:
    """Return a struct of the text's `n_words` and the packed `buckets` of its n-grams."""
    dtype = _bucket_dtype(config.n_buckets)

    @F.arrow_udf("n_words long, buckets binary")
    def hash_ngrams(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in batches.iter_slices(texts):
            crcs, offsets, n_words = compute_ngram_crcs(chunk, config.ngram_words)
            data = (crcs % config.n_buckets).astype(dtype).view(np.uint8)
            packed = batches.from_bytes(data, offsets * dtype.itemsize).cast(
                pa.binary()
            )
            yield pa.StructArray.from_arrays([n_words, packed], ["n_words", "buckets"])

    return hash_ngrams("text").alias("features")


def _count_features_per_bucket(featurized: DataFrame, n_buckets: int) -> list[int]:
    """Count features per bucket across all rows. Each task emits one partial count per bucket."""

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for chunk in batches.iter_slices(batch["buckets"] for batch in record_batches):
            counts += np.bincount(
                batches.to_bytes(chunk)[0].view(dtype), minlength=n_buckets
            )
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["bucket", "n"]
        )

    dtype = _bucket_dtype(n_buckets)
    counts = np.zeros(n_buckets, np.int64)
    partials = featurized.select("features.buckets").mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partials.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts.tolist()


def _compute_log_ratios(
    target_counts: list[int], source_counts: list[int]
) -> np.ndarray:
    """Return each bucket's target-to-source log frequency ratio, with add-one smoothing."""
    t_total, s_total = (
        float(sum(counts) + len(counts)) for counts in (target_counts, source_counts)
    )
    ratios = [
        (t + 1) * s_total / ((s + 1) * t_total)
        for t, s in zip(target_counts, source_counts)
    ]
    return np.array(
        [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios], np.int32
    )


def _with_importance_weights(featurized: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace `features` with `n_words`, `n_features` and `weight`, the floored mean gain."""
    gains_bc = featurized.sparkSession.sparkContext.broadcast(gains)
    dtype = _bucket_dtype(len(gains))

    @F.arrow_udf("n_features long, weight long")
    def compute_weights(packed: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in batches.iter_slices(packed):
            data, offsets = batches.to_bytes(chunk)
            offsets = offsets // dtype.itemsize
            sums = np.diff(
                batches.lengths_to_offsets(gains_bc.value[data.view(dtype)])[offsets]
            )
            weights = sums // np.maximum(np.diff(offsets), 1)
            yield pa.StructArray.from_arrays(
                [np.diff(offsets), weights], ["n_features", "weight"]
            )

    weighted = featurized.withColumn("found", compute_weights("features.buckets"))
    return weighted.select("doc_id", "digest", "features.n_words", "found.*")


def _gumbel_noise(seed: int) -> Column:
    id_hash = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(id_hash, 1, 8), 16, 10).cast("long") + 0.5) / (
        1 << 32
    )
    return F.floor(-_FIXED_POINT_SCALE * F.log(-F.log(uniform)))


def _with_rank(scored: DataFrame, config: Resampling) -> DataFrame:
    """Add `rank`: the count of higher scores, from a histogram, plus the row number among ties.

    Weights are logarithms of 64-bit counts, so fewer than 120,000 distinct scores are possible,
    which bounds the histogram size. The noise prevents skew by spreading even heavily duplicated
    texts over thousands of scores.
    """
    is_eligible = F.col("n_words") >= config.min_words
    eligible = scored.filter(is_eligible)
    ineligible = scored.filter(~is_eligible)
    score_window = Window.orderBy(F.desc("score"))
    full_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {
        "up_to": F.sum("count").over(score_window),
        "total": F.sum("count").over(full_window),
    }
    histogram = eligible.groupBy("score").count().withColumns(sums)
    histogram = histogram.selectExpr(
        "score",
        "up_to - count AS higher",
        f"total * {config.percent:d} DIV 100 AS n_drawn",
    )
    tiebreak_window = Window.partitionBy("score").orderBy(
        F.asc_nulls_last("doc_id"), "digest"
    )
    rank = F.col("higher") + F.row_number().over(tiebreak_window)
    ranked = eligible.join(F.broadcast(histogram), "score")
    ranked = ranked.select(
        *scored.columns, F.when(rank <= F.col("n_drawn"), rank).alias("rank")
    )
    return ranked.unionByName(ineligible, allowMissingColumns=True)


def _sample_and_rank(
    featurized: DataFrame, gains: Gains, config: Resampling
) -> DataFrame:
    score = F.col("weight") + _gumbel_noise(config.seed)
    scored = _with_importance_weights(featurized, gains.per_bucket).withColumn(
        "score", score
    )
    return _with_rank(scratch.store(scored), config)


def _featurize_documents(docs: DataFrame, config: Resampling) -> DataFrame:
    return docs.select(
        "doc_id", text_digest().alias("digest"), _extract_features(config)
    )


def fit_and_rank(
    docs: DataFrame, target: DataFrame, config: Resampling
) -> tuple[Gains, DataFrame]:
    """Return the gains of `target` over all `docs` and the `rank_documents` output, in one scan."""
    target_counts = _count_features_per_bucket(
        target.select(_extract_features(config)), config.n_buckets
    )
    with scratch.temporary_tables(docs.sparkSession) as materialize:
        featurized = materialize(_featurize_documents(docs, config))
        source_counts = _count_features_per_bucket(featurized, config.n_buckets)
        gains = Gains(
            _compute_log_ratios(target_counts, source_counts), config.ngram_words
        )
        return gains, _sample_and_rank(featurized, gains, config)


def rank_by_gains(
    docs: DataFrame, gains: Gains, config: Resampling = Resampling()
) -> DataFrame:
    """Rank like `rank_documents`, but with pre-fitted gains so scores compare across corpora.

    Runs in a single pass without materializing features. The sampling percentage applies to `docs`.
    """
    n_buckets = len(gains.per_bucket)
    ngram_words = gains.ngram_words
    if (n_buckets, ngram_words) != (config.n_buckets, config.ngram_words):
        raise ValueError(
            f"The gains are for {n_buckets} buckets of up to {ngram_words} words."
        )
    return _sample_and_rank(_featurize_documents(docs, config), gains, config)


def rank_documents(
    docs: DataFrame, target: DataFrame, config: Resampling = Resampling()
) -> DataFrame:
    """Compute each document's importance weight against `target` and rank the sampled documents.

    Returns one row per input row: `doc_id`, the text's `digest`, `n_words`, `n_features`, `weight`
    (in thousandths), `score` (the weight plus noise) and `rank`, which starts at 1 in descending
    score order and is null for unsampled rows. Ties are broken by ascending id (nulls last), then
    by digest.

    A null or empty text has no features and a weight of 0. A null id gets the same noise as an
    empty id. Duplicate rows are counted and ranked separately. With an empty target, rare n-grams
    get the highest weights; an empty corpus returns no rows. Each text is processed whole and may
    need up to 100 times its size in memory.
    """
    return fit_and_rank(docs, target, config)[1]


def resample(
    docs: DataFrame, target: DataFrame, config: Resampling = Resampling()
) -> DataFrame:
    """Return the documents sampled by `rank_documents`, with all columns and no duplicate rows."""
    return semi_join_docs(
        docs, rank_documents(docs, target, config).dropna(subset="rank")
    )
