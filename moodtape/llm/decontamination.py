"""Detect benchmark contamination in a training corpus using suffix arrays.

The corpus is split into shards map-side. Each task builds suffix arrays for its shards and
binary-searches them for every suffix of every benchmark item, which gives the longest verbatim
matches and their locations. The benchmark is split into blocks by measured size and broadcast.

Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.llm import batches
from moodtape.llm.corpus import text_digest, flatten_doc_struct
from moodtape.llm.suffix_array import Matches, SuffixArray
from moodtape.sources import scratch

BLOCK_BYTES = 8 << 20

_OVERLAP_SCHEMA = (
    "n_words long, longest_match long, spans array<struct<start: long, end: long>>, "
    "items array<string>"
)
# Lowercases ASCII letters and maps non-alphanumeric ASCII characters to spaces.
_BYTE_NORMALIZATION_TABLE = np.array(
    [ord(chr(byte).lower()) if chr(byte).isalnum() else 32 for byte in range(128)]
    + list(range(128, 256)),
    np.uint8,
)


def _tokenize(texts: pa.Array) -> batches.TokenizedTexts:
    data, offsets = batches.to_bytes(texts)
    return batches.split_words(
        batches.from_bytes(_BYTE_NORMALIZATION_TABLE[data], offsets).view(
            pa.large_string()
        )
    )


class _Items(NamedTuple):
    """A tokenized benchmark block: item ids, words, and the item index of each word."""

    ids: list[str | None]
    words: batches.TokenizedTexts
    owners: np.ndarray

    @classmethod
    def load(cls, block: Broadcast) -> "_Items":
        words = _tokenize(block.value["text"].combine_chunks())
        return cls(
            block.value["item_id"].to_pylist(), words, batches.owners(words.bounds)
        )

    def search(
        self, shard: batches.TokenizedTexts, index: SuffixArray, prune_at: int
    ) -> Iterator[Matches]:
        shard_codes = (
            pc.index_in(self.words.vocabulary, shard.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        return index.search(shard_codes[self.words.codes], self.words.bounds, prune_at)


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [items.filter(block_id == block) for block in range(n_blocks)]


def _broadcast_as_arrow(block: DataFrame) -> Broadcast:
    return block.sparkSession.sparkContext.broadcast(block.toArrow())


def _compute_shard_overlap(
    texts: pa.Array, items: _Items, window: int
) -> pa.StructArray:
    words = _tokenize(texts)
    index = SuffixArray(words)
    min_lengths = np.minimum(np.diff(items.words.bounds), window)[items.owners]
    match_lengths = np.zeros(len(words.codes), np.int64)
    longest = np.zeros(len(texts), np.int64)
    matched_ids = [set() for _ in range(len(texts))]
    for length, suffixes, low, high in items.search(words, index, window):
        # Identical passages share a range; deduplicate to visit each occurrence once per length.
        long_enough = np.flatnonzero(min_lengths[suffixes] <= length)
        distinct = long_enough[np.unique(low[long_enough], return_index=True)[1]]
        rows, positions = index.locate(
            batches.concat_ranges(low[distinct], high[distinct])
        )
        match_lengths[positions] = longest[rows] = length
        ids_by_range = {}
        for match in np.flatnonzero(min_lengths[suffixes] == length):
            item_id = items.ids[items.owners[suffixes[match]]]
            ids_by_range.setdefault((low[match], high[match]), set()).add(item_id)
        for suffix_range, ids in ids_by_range.items():
            for row in np.unique(index.locate(np.arange(*suffix_range))[0]):
                matched_ids[row] |= ids
    starts = np.flatnonzero(match_lengths)
    is_matched = batches.ranges_to_mask(
        starts, starts + match_lengths[starts], len(match_lengths)
    )
    item_ids = pa.array(
        [sorted(ids - {None}) for ids in matched_ids], pa.list_(pa.string())
    )
    return pa.StructArray.from_arrays(
        [
            np.diff(words.bounds),
            longest,
            batches.find_runs(is_matched, words.bounds),
            item_ids,
        ],
        ["n_words", "longest_match", "spans", "items"],
    )


def _compute_block_overlap(block: Broadcast, window: int) -> Column:
    @F.arrow_udf(_OVERLAP_SCHEMA)
    def search_shards(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = _Items.load(block)
        for shard in batches.iter_slices(texts):
            yield _compute_shard_overlap(shard, items, window)

    # Mark as nondeterministic so the optimizer doesn't run the UDF for both filter and projection.
    return search_shards.asNondeterministic()("text")


def _merged(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged = last.withField("end", F.greatest(last["end"], span["end"]))
        return F.when(
            span["start"] <= last["end"],
            F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged),
        ).otherwise(F.array_append(acc, span))

    return F.aggregate(F.sort_array(spans), F.slice(spans, 1, 0), merge_span)


def _with_remaining_block_overlaps(
    df: DataFrame, blocks: list[DataFrame], window: int
) -> DataFrame:
    """Add `further`, an array of each text's overlaps with `blocks`. Takes one pass per block."""
    keyed_docs = df.withColumns(
        {"digest": text_digest(), "salt": F.xxhash64("doc.doc_id")}
    )
    block_results = []
    for block in map(_broadcast_as_arrow, blocks):
        overlaps = keyed_docs.select(
            "digest", "salt", _compute_block_overlap(block, window).alias("overlap")
        )
        block_results.append(
            scratch.store(overlaps.filter("overlap.longest_match > 0").distinct())
        )
        block.destroy()
    grouped = reduce(DataFrame.union, block_results).groupBy("digest", "salt")
    overlaps_per_doc = grouped.agg(F.collect_list("overlap").alias("further"))
    return keyed_docs.join(overlaps_per_doc, ["digest", "salt"], "left")


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its verbatim overlap with `benchmark` (`item_id`, `text`).

    A match must cover at least `window` words, or all of a shorter item. Adds `n_words`; `n_hit`,
    the number of matched words; `spans`, their maximal runs (word positions, end exclusive);
    `longest_match`, in words; `items`, the distinct matched item ids as sorted strings; and
    `contaminated`.

    Null and empty texts on either side have no words and never match. An item with a null id
    counts as contamination but is omitted from `items`, and duplicate items count once. Each row
    of `docs` is evaluated independently. A benchmark larger than `block_bytes` takes one corpus
    pass per block. Each text is processed whole and can need up to 50 times its size in memory.
    """
    first_block, *other_blocks = _blocks(benchmark, block_bytes)
    df = docs.select(F.struct("*").alias("doc"), "text")
    if other_blocks:
        df = _with_remaining_block_overlaps(df, other_blocks, window).withColumn(
            "text", F.col("doc.text")
        )
    df = df.withColumn(
        "found", _compute_block_overlap(_broadcast_as_arrow(first_block), window)
    )
    new_cols = {
        name: F.col("found")[name]
        for name in ("n_words", "longest_match", "spans", "items")
    }
    if other_blocks:
        overlaps = F.coalesce(
            F.array_append("further", F.col("found")), F.array("found")
        )
        new_cols |= {
            "longest_match": F.array_max(overlaps["longest_match"]),
            "spans": _merged(F.flatten(overlaps["spans"])),
            "items": F.sort_array(F.array_distinct(F.flatten(overlaps["items"]))),
        }
    new_cols["n_hit"] = F.aggregate(
        new_cols["spans"],
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    new_cols["contaminated"] = new_cols["longest_match"] > 0
    return flatten_doc_struct(df, new_cols)


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents flagged by `mark_contamination`, leaving the input columns unchanged."""
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("original"))
    marked = mark_contamination(wrapped, benchmark, window)
    return marked.filter(~F.col("contaminated")).select("original.*")


def _find_longest_matches_per_task(docs: DataFrame, block: Broadcast) -> DataFrame:
    def search_shards(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        items, best_by_item = _Items.load(block), {}
        for batch in record_batches:
            doc_ids = batch["doc_id"].to_numpy()
            for shard in batches.iter_slices([batch["text"]]):
                for item, match in _find_longest_matches_in_shard(
                    shard, doc_ids, items
                ):
                    best_by_item[item] = min(match, best_by_item.get(item, match))
                doc_ids = doc_ids[len(shard) :]
        columns = np.array(list(best_by_item.values()), np.int64).reshape(-1, 4).T
        ids = pa.array([items.ids[item] for item in best_by_item], pa.string())
        yield pa.record_batch(
            [ids, *columns], ["item_id", "rank", "doc_id", "start", "item_start"]
        )

    schema = "item_id string, rank long, doc_id long, start long, item_start long"
    return docs.mapInArrow(search_shards, schema)


def _find_longest_matches_in_shard(
    texts: pa.Array, doc_ids: np.ndarray, items: _Items
) -> Iterator[tuple[int, tuple]]:
    """Yield each item's longest matches as (item index, (-length, doc_id, start, item_start))."""
    words = _tokenize(texts)
    index = SuffixArray(words)
    best_by_suffix = np.zeros((3, len(items.owners)), np.int64)
    for length, suffixes, low, high in items.search(words, index, prune_at=8):
        best_by_suffix[:, suffixes] = np.full_like(low, length), low, high
    longest = np.ones(len(items.ids), np.int64)
    np.maximum.at(longest, items.owners, best_by_suffix[0])
    for suffix in np.flatnonzero(best_by_suffix[0] == longest[items.owners]):
        item, (length, low, high) = items.owners[suffix], best_by_suffix[:, suffix]
        rows, positions = index.locate(np.arange(low, high))
        doc_id = doc_ids[rows].min()
        start = (positions - words.bounds[rows])[doc_ids[rows] == doc_id].min()
        yield item, (-length, doc_id, start, suffix - items.words.bounds[item])


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find each benchmark item's longest verbatim match in the corpus, with no minimum length.

    Returns `item_id` as a string, `length`, `doc_id`, and the word positions `start` and
    `item_start`. Ties go to the lowest `doc_id`, then the earliest positions. Documents with a null
    id are skipped, and items that share no word with the remaining documents are omitted.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    block_results = []
    for block in map(_broadcast_as_arrow, _blocks(benchmark, block_bytes)):
        block_results.append(scratch.store(_find_longest_matches_per_task(docs, block)))
        block.destroy()
    best_match = F.min(F.struct("rank", "doc_id", "start", "item_start")).alias("best")
    best_by_item = (
        reduce(DataFrame.union, block_results).groupBy("item_id").agg(best_match)
    )
    length = (-F.col("best.rank")).alias("length")
    return best_by_item.select(
        "item_id", length, "best.doc_id", "best.start", "best.item_start"
    )
