"""Shard documents with best-fit decreasing bin packing, keeping identical texts together.

Spark groups identical texts and builds a histogram of group sizes. Only that histogram is packed,
and a corpus of B bytes has at most sqrt(2B) distinct sizes. The packing plan maps rank ranges within
each size to shards, and Spark ranks the groups and joins them to it. No step shuffles the text.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtape.llm.bin_packing import Histogram, Placement, pack_by_capacity, pack_evenly
from moodtape.llm.corpus import text_digest
from moodtape.operators.joins import salted_join
from moodtape.sources import scratch

# Join groups to the plan in pages of this many ranks, so a common size doesn't skew the join.
_PAGE_SIZE = 256


def _with_row_numbers(
    df: DataFrame, key: str, order_by: list[str], output_col: str
) -> DataFrame:
    """Add zero-based row numbers within each `key`, in a deterministic pseudo-random order.

    `df` must be materialized. Each key's rows are hashed into sqrt(n) slices, numbered within each
    slice, and offset by the row count of the preceding slices.
    """
    n_slices = math.isqrt(df.count()) + 1
    sliced = df.withColumn("slice", F.pmod(F.xxhash64(*order_by), F.lit(n_slices)))
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("slice")) - F.col(
        "count"
    )
    offsets = (
        sliced.groupBy(key, "slice")
        .count()
        .select(key, "slice", offset.alias("before"))
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(key, "slice").orderBy(*order_by)
    )
    joined = sliced.join(offsets, [key, "slice"])
    return joined.select(
        *df.columns, (F.col("before") + slice_row_number - 1).alias(output_col)
    )


def _assign_groups_to_bins(
    groups: DataFrame, pack: Callable[[Histogram], list[Placement]]
) -> DataFrame:
    histogram = groups.groupBy("bytes").count().toArrow().to_pydict()
    placements = pack(list(zip(histogram["bytes"], histogram["count"])))
    columns = [pa.array([row[i] for row in placements], pa.int64()) for i in range(4)]
    plan = groups.sparkSession.createDataFrame(
        pa.table(columns, ["bytes", "first", "n", "shard"])
    )
    last_rank = F.col("first") + F.col("n") - 1
    pages = F.sequence(
        F.floor(F.col("first") / _PAGE_SIZE), F.floor(last_rank / _PAGE_SIZE)
    )
    ranked = _with_row_numbers(groups, "bytes", ["digest"], "rank")
    return (
        ranked.withColumn("page", F.floor(F.col("rank") / _PAGE_SIZE))
        .join(plan.withColumn("page", F.explode(pages)), ["bytes", "page"])
        .filter(F.col("rank").between(F.col("first"), last_rank))
        .select("digest", F.col("shard").cast("int"))
    )


def assign_shards(
    docs: DataFrame, n_shards: int | None = None, capacity: int | None = None
) -> DataFrame:
    """Assign documents to best-fit shards of `capacity` bytes, or to `n_shards` balanced shards.

    A document's `size` is its UTF-8 byte length plus 1 for a separator. Identical texts form a
    group that is never split. Null text is treated as empty, and duplicate rows each count toward
    the size. A group larger than the capacity, or than an even share of the total, gets its own
    shard. Groups of equal size are assigned in a deterministic pseudo-random order by digest.

    Returns one row per input row: `doc_id`, `size`, `text_crc32`, the text's `digest`, `shard`,
    and `slot`, the zero-based position in the shard. The result depends only on the input rows.
    """
    if (n_shards is None) == (capacity is None) or (n_shards or capacity or 0) < 1:
        raise ValueError(
            "Give either a positive number of shards or a positive capacity."
        )

    def pack(histogram: Histogram) -> list[Placement]:
        if n_shards:
            return pack_evenly(histogram, n_shards)
        return pack_by_capacity(histogram, capacity)

    text = F.coalesce("text", F.lit(""))
    manifest = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        text_digest().alias("digest"),
    )
    with scratch.temporary_tables(docs.sparkSession) as materialize:
        manifest = materialize(manifest)
        aggs = [F.sum("size").alias("bytes"), F.count("*").alias("n_rows")]
        groups = materialize(manifest.groupBy("digest").agg(*aggs))
        shards = _assign_groups_to_bins(groups, pack)
        sizes = groups.select("digest", "n_rows")
        df = scratch.store(
            salted_join(manifest, shards, "digest", sizes=sizes, salt_by="doc_id")
        )
    return _with_row_numbers(df, "shard", ["doc_id", "digest"], "slot")


def write_shards(docs: DataFrame, assignments: DataFrame, output_path: str) -> None:
    """Write `doc_id`, `slot` and `text` to a new Parquet dataset partitioned by shard, in slot order."""
    join_keys = ["digest", "id_hash"]
    id_hash = F.xxhash64("doc_id").alias("id_hash")
    texts = docs.select(text_digest().alias("digest"), id_hash, "text").dropDuplicates(
        join_keys
    )
    df = assignments.select("*", id_hash).join(texts, join_keys)
    df = df.select("shard", "doc_id", "slot", "text")
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_path)
