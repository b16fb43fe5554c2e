"""A document quality classifier using word vectors learned by random indexing.

Every word has a sparse random index vector, and its context vector is the sum of its neighbours'
index vectors over the whole corpus (Sahlgren, "An Introduction to Random Indexing", 2005). Word
shapes, such as `Aa,` or `A!!`, are embedded the same way, so rare words still get useful features.
Words and shapes are hashed into a fixed number of slots, so model size is independent of the corpus.

Document features are mean-pooled word vectors, computed once over all words and once over those
that start a repeated n-gram. A two-layer network maps the features to a calibrated probability.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.config import SEED
from moodtape.llm import batches
from moodtape.llm.network import Network, fit_network

WORD_SLOTS = 1 << 15
SHAPE_SLOTS = 1 << 12
DIMENSIONS = 32
MAX_EXAMPLES = 20_000

_N_SLOTS = WORD_SLOTS + SHAPE_SLOTS
_N_FEATURES = 4 * DIMENSIONS + 1
_INDEX_SIGNS = (1, 1, -1, -1)
_PHRASE_WORDS = 3
# Word shape lookup: uppercase maps to "A", digits to "0", and lowercase or non-ASCII bytes to "a".
_BYTE_TO_SHAPE = np.arange(256, dtype=np.uint8)
_BYTE_TO_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_TO_SHAPE[ord("0") : ord("9") + 1] = ord("0")
_BYTE_TO_SHAPE[ord("a") : ord("z") + 1] = _BYTE_TO_SHAPE[128:] = ord("a")


def _build_index_dimensions() -> np.ndarray:
    """Return the nonzero dimensions of each slot's index vector, one row per index sign."""
    sort_keys = batches.combine_hashes(
        np.arange(_N_SLOTS)[:, None], np.arange(DIMENSIONS)
    )
    return np.argsort(sort_keys, axis=1)[:, : len(_INDEX_SIGNS)].T.copy()


def _encode_word_shapes(vocabulary: pa.Array) -> pa.DictionaryArray:
    data, offsets = batches.to_bytes(vocabulary)
    data = _BYTE_TO_SHAPE[data]
    is_run_start = data != np.roll(data, 1)
    is_run_start[offsets[:-1]] = True
    shapes = batches.from_bytes(
        data[is_run_start], batches.lengths_to_offsets(is_run_start)[offsets]
    )
    return shapes.dictionary_encode()


def _assign_slots(
    words: batches.TokenizedTexts, hashes: np.ndarray
) -> list[np.ndarray]:
    """Return the word slot and the shape slot of every token."""
    shapes = _encode_word_shapes(words.vocabulary)
    shape_slots = WORD_SLOTS + batches.hash_blobs(shapes.dictionary)[0] % SHAPE_SLOTS
    vocabulary_slots = (hashes % WORD_SLOTS, shape_slots[shapes.indices.to_numpy()])
    return [slots.astype(np.int64)[words.codes] for slots in vocabulary_slots]


def _sum_context_vectors(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum context vectors within one partition. Left neighbours' index vectors are reversed."""
    index_dims = _build_index_dimensions()
    sums = np.zeros(_N_SLOTS * DIMENSIONS, np.int64)
    for texts in batches.iter_slices(batch["text"] for batch in rows):
        words = batches.split_words(texts)
        bigram_starts = np.flatnonzero(batches.remaining(words.bounds) > 1)
        for slots in _assign_slots(words, batches.hash_blobs(words.vocabulary)[0]):
            left = slots[bigram_starts]
            right = slots[bigram_starts + 1]
            for dims, sign in zip(index_dims, _INDEX_SIGNS):
                np.add.at(sums, left * DIMENSIONS + dims[right], sign)
                np.add.at(
                    sums, right * DIMENSIONS + (DIMENSIONS - 1 - dims)[left], sign
                )
    sums = sums.reshape(_N_SLOTS, DIMENSIONS)
    used_slots = np.flatnonzero(sums.any(axis=1))
    vectors = batches.to_list_array(
        sums[used_slots].ravel(), np.arange(len(used_slots) + 1) * DIMENSIONS
    )
    yield pa.record_batch([used_slots, vectors], ["slot", "sums"])


def _to_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width)


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn an embedding matrix with one column per slot from the full corpus.

    Each vector is the slot's unit-length context vector plus its own index vector at length 0.5,
    which distinguishes words that occur in the same contexts. The sums are integers, so they don't
    depend on how the corpus is partitioned.
    """
    partials = docs.select("text").mapInArrow(
        _sum_context_vectors, "slot long, sums array<long>"
    )
    vector_sum = F.array(*[F.sum(F.col("sums")[dim]) for dim in range(DIMENSIONS)])
    sums = partials.groupBy("slot").agg(vector_sum.alias("sums")).toArrow()
    vectors = np.zeros((DIMENSIONS, _N_SLOTS))
    vectors[:, sums["slot"].to_numpy()] = _to_matrix(sums["sums"], DIMENSIONS).T
    vectors /= np.maximum(np.linalg.norm(vectors, axis=0), 1)
    for dim, sign in zip(_build_index_dimensions(), _INDEX_SIGNS):
        vectors[dim, np.arange(_N_SLOTS)] += sign / 4
    return vectors.astype(np.float32)


def _sum_per_text(
    vectors: np.ndarray, slots: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    sums = np.zeros((len(offsets) - 1, DIMENSIONS))
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    for dim, values in enumerate(vectors):
        sums[non_empty_rows, dim] = np.add.reduceat(
            values.take(slots), offsets[non_empty_rows]
        )
    return sums


def _pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one row of pooled features per text. The last feature encodes the word count."""
    words = batches.split_words(texts)
    hashes = batches.hash_blobs(words.vocabulary)[0]
    starts = np.flatnonzero(batches.remaining(words.bounds) >= _PHRASE_WORDS)
    ngrams = batches.window_hashes(hashes[words.codes], _PHRASE_WORDS)[starts]
    repeats = starts[
        batches.count_prior_occurrences(ngrams, batches.owners(words.bounds)[starts])
        > 0
    ]
    sums = []
    for slots in _assign_slots(words, hashes):
        sums.append(_sum_per_text(vectors, slots, words.bounds))
        sums.append(
            _sum_per_text(
                vectors, slots[repeats], np.searchsorted(repeats, words.bounds)
            )
        )
    word_counts = np.maximum(np.diff(words.bounds), 1)[:, None]
    return np.hstack([np.hstack(sums) / word_counts, word_counts**-0.5]).astype(
        np.float32
    )


def _extract_features(vectors: Broadcast) -> Column:
    @F.arrow_udf("array<float>")
    def pool(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in batches.iter_slices(texts):
            offsets = np.arange(len(chunk) + 1) * _N_FEATURES
            yield batches.to_list_array(
                _pool_word_vectors(chunk, vectors.value).ravel(), offsets
            )

    return pool("text")


def _sample_labeled_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Deterministically sample up to `limit` labelled texts by hashing `doc_id`."""
    doc_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.avg("quality").alias("label"))
    unique_ids = docs.groupBy("doc_id").count().filter("count = 1").select("doc_id")
    sample = doc_labels.join(unique_ids, "doc_id").withColumn(
        "draw", F.xxhash64("doc_id")
    )
    sample = sample.orderBy("draw", "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


class QualityModel(NamedTuple):
    """Word vectors and their classifier network, about 5 MB regardless of corpus size."""

    vectors: np.ndarray
    network: Network

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "QualityModel":
        """Fit word vectors on all `docs` and the network on `labels` (`doc_id`, `quality`).

        The network is fitted on a sample of at most `max_examples` labelled documents. Labels other
        than 0 and 1 are ignored, as are labels whose `doc_id` is missing or duplicated in `docs`.
        Multiple labels for a document are averaged. With no valid labels, every score is 0.5.
        """
        vectors = learn_word_vectors(docs)
        vectors_bc = docs.sparkSession.sparkContext.broadcast(vectors)
        examples = _sample_labeled_examples(docs, labels, max_examples)
        sample = examples.select(
            "draw", "label", _extract_features(vectors_bc).alias("features")
        ).toArrow()
        vectors_bc.destroy()
        sample = sample.sort_by("draw")
        features = _to_matrix(sample["features"], _N_FEATURES)
        return cls(vectors, fit_network(features, sample["label"].to_numpy(), SEED))

    def _score(self, docs: DataFrame) -> Column:
        vectors = docs.sparkSession.sparkContext.broadcast(self.vectors)
        network = self.network

        @F.arrow_udf("double")
        def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for chunk in batches.iter_slices(texts):
                # Round because floating-point error in matrix products varies with batch size.
                yield pa.array(
                    network.probabilities(
                        _pool_word_vectors(chunk, vectors.value)
                    ).round(10)
                )

        return score("text")

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability of good quality, based only on each document's full text.

        Null, empty and blank texts are all scored as having no words. Each text is processed in
        full and can use up to 50 times its size in memory.
        """
        return docs.withColumn("score", self._score(docs))

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the documents that score at least `threshold`, with their columns unchanged."""
        return docs.filter(self._score(docs) >= threshold)
