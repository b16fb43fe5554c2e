"""Ranks and running totals over groups that may be too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtape.cluster import materialize, get_target_parallelism

Order = Sequence[Column | str]

# Approximate fan-in: how many of a group's partial top-N lists a task merges in the next pass.
LISTS_PER_TASK = 500


def top_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    id_col: str,
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's top `limit` rows by `order_by` and then `id_col`, ranked in `rank_col`.

    For a small limit, Spark applies a window group limit to each partition before the shuffle.
    Above that threshold, salted passes prune the rows so a hot group is never sorted in one task.
    """
    spark = rows.sparkSession

    def take_top_n(candidates: DataFrame, *keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy(*order_by, id_col)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= limit
        )

    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        n_salts = get_target_parallelism(spark)
        while n_salts > 1:
            rows = take_top_n(
                rows, *group_by, F.pmod(F.xxhash64(id_col), F.lit(n_salts))
            )
            n_salts //= LISTS_PER_TASK
    return take_top_n(rows, *group_by)


def _with_running_aggregate(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    output_col: str,
    value: Column,
    agg_func: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the running aggregate of `value` as `output_col` and the group's as `group_total`.

    Rows are range-partitioned. Each partition is aggregated independently and combined with the
    aggregate of earlier partitions, which needs only one row per partition to compute. The data
    is checkpointed because range boundaries are sampled and both passes must see the same ones.
    """
    partitioned = rows.repartitionByRange(
        get_target_parallelism(rows.sparkSession), *group_by, *order_by
    )
    checkpointed = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    keys = [*group_by, "_slice"]

    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_aggs = (
        checkpointed.groupBy(*keys)
        .agg(agg_func(value).alias("_own"))
        .select(
            *keys,
            agg_func(F.col("_own")).over(preceding_window).alias("_before"),
            agg_func(F.col("_own")).over(group_window).alias("group_total"),
        )
    )
    local_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = combine(agg_func(value).over(local_window), F.col("_before"))
    return (
        checkpointed.join(prefix_aggs, keys)
        .withColumn(output_col, running)
        .drop("_slice", "_before")
    )


def with_running_sum(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running sum of `value` and the `group_total`. Group keys must not be null."""

    def add_offset(local_sum: Column, offset: Column) -> Column:
        return local_sum + F.coalesce(offset, F.lit(0))

    return _with_running_aggregate(
        rows, group_by, order_by, output_col, value, F.sum, add_offset
    )


def with_running_min(
    rows: DataFrame, order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the running minimum of `value` over the whole DataFrame."""
    return _with_running_aggregate(
        rows, (), order_by, output_col, value, F.min, F.least
    ).drop("group_total")


def with_row_number(
    rows: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Add the 1-based row number within each group as `place`, along with the `group_size`."""
    numbered = with_running_sum(rows, group_by, order_by, F.lit(1), "place")
    return numbered.withColumnRenamed("group_total", "group_size")
