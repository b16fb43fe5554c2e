"""Annotate each row with the number of rows in the table that share each of its keys.

Exploding the keys, counting them and joining the counts back would shuffle one row per key three
times and cause skew on hot keys. Instead, rows are hash-partitioned into chunks of bounded size.
Each chunk pre-aggregates its key counts and sends them to shards, one packed row (packet) per
shard, and the shards respond with the totals of the keys that occur more than once. Even for a hot
key, its shard receives only one count per chunk.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodtape.cluster import collect_aggregates
from moodtape.llm import batches

# A task needs about 200 bytes of memory per key in a chunk or shard.
CHUNK_KEYS = 1 << 18

_COUNT_DTYPE = np.dtype(
    [(name, np.int64) for name in ("size", "key", "label", "votes")]
)
_SHARED_KEYS_SCHEMA = (
    "shared array<struct<size: long, key: long, label: long, votes: long>>"
)
_PACKET_SCHEMA = "chunk long, shard long, counts binary"


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_run_start)


def _aggregate_counts(counts: np.ndarray) -> np.ndarray:
    """Sum counts by key and select each key's label with the most votes.

    Ties go to the smallest label. The result is sorted by key.
    """
    counts = counts[np.lexsort((counts["label"], counts["key"]))]
    label_starts = _find_run_starts(counts["key"], counts["label"])
    labels = counts[label_starts]
    labels["votes"] = np.add.reduceat(counts["votes"], label_starts)
    totals = labels[
        np.lexsort((-labels["votes"], labels["key"]))[_find_run_starts(labels["key"])]
    ]
    totals["size"] = np.add.reduceat(counts["size"], _find_run_starts(counts["key"]))
    return totals


def _pack(counts: np.ndarray, chunk_ids: np.ndarray, shard_ids: np.ndarray) -> pa.Table:
    """Pack each run of counts with the same chunk and shard into one row."""
    starts = _find_run_starts(chunk_ids, shard_ids)
    offsets = np.append(starts, len(counts)) * _COUNT_DTYPE.itemsize
    packed = batches.from_bytes(counts.view(np.uint8), offsets).cast(pa.binary())
    return pa.table(
        {"chunk": chunk_ids[starts], "shard": shard_ids[starts], "counts": packed}
    )


def _unpack(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked counts and the packet index of each."""
    data, offsets = batches.to_bytes(packets["counts"].combine_chunks())
    return data.view(_COUNT_DTYPE), batches.owners(offsets // _COUNT_DTYPE.itemsize)


def _flatten_keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's flattened keys and the row index of each."""
    key_lists = rows["_keys"].combine_chunks()
    return key_lists.flatten().to_numpy(), key_lists.value_parent_indices().to_numpy()


def _build_count_requests(rows: pa.Table, n_shards: int) -> pa.Table:
    keys, row_indices = _flatten_keys(rows)
    counts = np.ones(len(keys), _COUNT_DTYPE)
    labels = rows["_label"].combine_chunks()
    counts["key"] = keys
    counts["label"] = (
        labels.flatten() if pa.types.is_list(labels.type) else labels.take(row_indices)
    )
    counts = _aggregate_counts(counts)
    shard_ids = (
        batches.combine_hashes(counts["key"], counts["key"]).view(np.int64) % n_shards
    )
    order = np.argsort(shard_ids, kind="stable")
    return _pack(
        counts[order], np.full(len(counts), rows["_chunk"][0].as_py()), shard_ids[order]
    )


def _build_count_responses(packets: pa.Table) -> pa.Table:
    partial_counts, packet_indices = _unpack(packets)
    totals = _aggregate_counts(partial_counts)
    responses = totals[np.searchsorted(totals["key"].copy(), partial_counts["key"])]
    is_shared = responses["size"] > 1
    routing_keys = (
        packets[name].to_numpy()[packet_indices[is_shared]]
        for name in ("chunk", "shard")
    )
    return _pack(responses[is_shared], *routing_keys)


def _attach_shared_keys(rows: pa.Table, packets: pa.Table) -> pa.Table:
    (keys, row_indices), (totals, _) = _flatten_keys(rows), _unpack(packets)
    totals = totals[np.lexsort((totals["key"], totals["size"]))]
    positions = pc.index_in(keys, pa.array(totals["key"])).fill_null(-1).to_numpy()
    row_indices = row_indices[positions >= 0]
    positions = positions[positions >= 0]
    matches = totals[positions[np.lexsort((positions, row_indices))]]
    shared = pa.StructArray.from_arrays(
        [matches[name] for name in _COUNT_DTYPE.names], _COUNT_DTYPE.names
    )
    shared_lists = batches.to_list_array(
        shared, np.searchsorted(row_indices, np.arange(len(rows) + 1))
    )
    return rows.drop_columns(["_chunk", "_keys", "_label"]).append_column(
        "shared", shared_lists
    )


def with_shared_keys(
    rows: DataFrame,
    id_col: str,
    keys: Column,
    label: Column,
    weight: Column,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add a `shared` column listing each row's `keys` that also occur in other rows.

    `keys` is an array of distinct longs. `label` is either one integer per row or an array with one
    per key. `shared` is sorted by ascending frequency, then by key. Each element holds the `key`,
    the number of rows containing it as `size`, and the top-voted `label` among those rows. `votes`
    is a lower bound on that label's row count, and equals `size` if and only if all those rows have
    the label. If all labels differ, the smallest is selected.

    `weight` is used to size the chunks. It should approximate the number of keys in a row, or be
    higher for a wide row. Columns in `drop` are used only to compute `keys`, `label` and `weight`,
    and are neither shuffled nor returned.
    """
    total_weight = collect_aggregates(rows, keys=F.sum(weight))["keys"] or 0
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_chunks = max(2 * parallelism, math.ceil(total_weight / CHUNK_KEYS))
    temp_columns = {
        "_chunk": F.pmod(F.xxhash64(id_col), F.lit(n_chunks)),
        "_keys": keys,
        "_label": label,
    }
    chunks = rows.withColumns(temp_columns).drop(*drop).groupBy("_chunk")
    requests = chunks.applyInArrow(
        lambda chunk: _build_count_requests(chunk, n_chunks), _PACKET_SCHEMA
    )
    responses = requests.groupBy("shard").applyInArrow(
        _build_count_responses, _PACKET_SCHEMA
    )
    schema = StructType(
        [*rows.drop(*drop).schema, *StructType.fromDDL(_SHARED_KEYS_SCHEMA)]
    )
    return chunks.cogroup(responses.groupBy("chunk")).applyInArrow(
        _attach_shared_keys, schema
    )
