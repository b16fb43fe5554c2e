"""Cluster utilities for parallelism, shared scratch storage and shipping code to executors."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from moodtape.errors import StudyError

# The jobs build large expressions. Capturing a Python call site for every subexpression and
# recompiling generated code for every query would add significant overhead to small runs.
SESSION_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Allow tables bucketed by asset to join on asset and date without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
}

# In local mode, more tasks per core than this only add overhead.
_LOCAL_TASKS_PER_CORE = 4
_SINGLE_TASK_MAX_BYTES = 32 << 20


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), num_cores)
    return (
        min(num_tasks, num_cores * _LOCAL_TASKS_PER_CORE)
        if _is_local(spark)
        else num_tasks
    )


def spread(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` to the target parallelism ahead of compute-intensive work.

    Adaptive query execution coalesces partitions by byte size, so it would put a few megabytes of
    daily series into a single task even when fitting models to them takes minutes.
    """
    return rows.repartition(get_target_parallelism(rows.sparkSession), *keys)


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan with too few partitions for the cores. Large scans are unchanged."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = scan_df.select().rdd.getNumPartitions()
    return (
        scan_df.repartition(num_cores) if 2 * num_partitions <= num_cores else scan_df
    )


def fits_single_task(scan_df: DataFrame) -> bool:
    """Return whether a scan's input files are small enough that data skew is irrelevant."""
    return (
        scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _SINGLE_TASK_MAX_BYTES
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Override session settings for the duration of a `with` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`. Only local mode may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise StudyError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="moodtape-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_checkpoint_root(spark)}/moodtape-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a reliable checkpoint that survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def collect_aggregates(rows: DataFrame, **aggregates: Column) -> dict:
    """Compute global aggregates over `rows` and return them as a dict keyed by name."""
    return (
        rows.agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .first()
        .asDict()
    )


def run_concurrently(spark: SparkSession, *funcs: Callable[[], object]) -> list:
    """Return the results of independent callables, run in threads to overlap small Spark jobs.

    Threads inherit the caller's job group. Errors are raised in submission order after all finish.
    """
    with ThreadPoolExecutor(len(funcs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
