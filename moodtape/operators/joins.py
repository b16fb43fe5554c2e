"""Size-aware broadcast joins and salted joins for skewed keys."""

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.cluster import get_target_parallelism, collect_aggregates
from moodtape.functions.arrays import nested_literal

# Spark's broadcast threshold is applied to compressed files, while rows are measured uncompressed.
_COMPRESSION_RATIO = 8
# Per-row overhead in a broadcast hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 64
# Keys with at most this many rows are too small to cause stragglers, regardless of skew.
_MIN_HOT_ROWS = 1000


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast limit in uncompressed bytes, derived from Spark's own threshold."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return (
        int(number)
        * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
        * _COMPRESSION_RATIO
    )


def broadcast_bytes() -> Column:
    """Return an aggregate expression that measures the total row size in bytes.

    A size estimate would miss the growth from exploding arrays.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether `df` fits within `max_bytes`, which defaults to the broadcast threshold."""
    size = collect_aggregates(df, size=broadcast_bytes())["size"]
    return size <= (
        get_broadcast_threshold(df.sparkSession) if max_bytes is None else max_bytes
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of `df` allows it; otherwise the join shuffles."""
    return F.broadcast(df) if fits_broadcast(df) else df


def _find_hot_keys(counts: DataFrame) -> dict[int, int]:
    """Return salt counts by key hash for keys that exceed the average number of rows per task."""
    n_tasks = get_target_parallelism(counts.sparkSession)
    candidates = counts.filter(F.col("count") > _MIN_HOT_ROWS).select(
        F.xxhash64("key"), "count"
    )
    if not (top_keys := candidates.orderBy(F.desc("count")).take(n_tasks)):
        return {}
    rows_per_task = (
        collect_aggregates(counts, n_rows=F.sum("count"))["n_rows"] / n_tasks
    )
    return {
        key_hash: math.ceil(n / rows_per_task)
        for key_hash, n in top_keys
        if n > rows_per_task
    }


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    key: str,
    condition: Column | None = None,
    how: str = "inner",
    sizes: DataFrame | None = None,
    salt_by: str | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join on `key`, salting the hot keys of `skewed` across tasks.

    A hot key's salt count is its row count divided by the average rows per task, rounded up. Its
    rows in `other` are replicated once per salt. There are always fewer hot keys than tasks, so
    they are inlined in the plan as a literal. Pass `sizes`, a table of keys and row counts, to
    avoid recounting.

    Each row's salt is derived from the `salt_by` column or, by default, from its input partition
    ID, which can split even identical rows. Both are deterministic across task retries.
    """
    key_type = skewed.schema[key].dataType
    counts = (skewed.groupBy(key).count() if sizes is None else sizes).toDF(
        "key", "count"
    )
    other = other.withColumn("_other_key", F.col(key).cast(key_type)).drop(key)
    join_expr = F.col(key) == F.col("_other_key")
    if hot_keys := _find_hot_keys(
        counts.withColumn("key", F.col("key").cast(key_type))
    ):
        salt_counts = F.map_from_arrays(
            *[
                nested_literal(list(s), "array<long>")
                for s in (hot_keys, hot_keys.values())
            ]
        )

        def get_salt_count(name: str) -> Column:
            return F.when(
                F.xxhash64(name).isin(*hot_keys), salt_counts[F.xxhash64(name)]
            ).otherwise(1)

        salt_source = F.xxhash64(salt_by) if salt_by else F.spark_partition_id()
        skewed = skewed.withColumn("_salt", F.pmod(salt_source, get_salt_count(key)))
        other = other.withColumn(
            "_copy", F.explode(F.sequence(F.lit(0), get_salt_count("_other_key") - 1))
        )
        join_expr &= F.col("_salt") == F.col("_copy")
    joined = skewed.join(
        other, join_expr if condition is None else join_expr & condition, how
    )
    return joined.drop("_salt", "_other_key", "_copy")
