"""Streaming queries chained through staging directories.

Spark allows one update-mode aggregation per query, with no batch-only operations upstream of it.
Jobs that need more are split into a chain of queries, each with its own checkpoint.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodtape.cluster import session_settings, get_target_parallelism
from moodtape.errors import StudyError
from moodtape.sources import filesystem
from moodtape.sources.outputs import Outputs

# State grows with the number of posts, so keep it on disk unless the session overrides this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Step(NamedTuple):
    """A streaming query. `handle` receives each batch's new or updated `rows` and the batch ID.

    After a restart, Spark replays the uncommitted batch with the same ID.
    """

    name: str
    rows: DataFrame
    handle: Callable[[DataFrame, int], None]


class StagingFolder:
    """A directory that one step appends to and a downstream step reads as a stream.

    Writes are at-least-once: a restart may duplicate a batch.
    """

    def __init__(self, outputs: Outputs, name: str, schema: str) -> None:
        self._spark = outputs.spark
        self._path = outputs.path(f"relay/{name}")
        self._schema = schema
        filesystem.make_folder(self._spark, self._path)

    def append(self, df: DataFrame, batch_id: int = 0) -> None:
        """Append rows tagged with their batch ID."""
        df.withColumn("batch", F.lit(batch_id).cast("long")).write.parquet(
            self._path, "append"
        )

    def stream(self) -> DataFrame:
        """Stream the staged rows. The consumer must tolerate duplicates."""
        return self._spark.readStream.schema(self._schema).parquet(self._path)

    def stream_once(self, *keys: str) -> DataFrame:
        """Stream the staged rows, deduplicated. `keys` must be unique within a batch."""
        df = self._spark.readStream.schema(f"{self._schema}, batch bigint").parquet(
            self._path
        )
        return df.dropDuplicates(["batch", *keys]).drop("batch")


def _start_query(
    step: Step, outputs: Outputs, trigger: dict, errors: list
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            step.handle(batch_df, batch_id)
        except StudyError as error:
            errors.append(error)
            raise

    spark = outputs.spark
    settings = {
        key: spark.conf.get(key, value) for key, value in _STATE_SETTINGS.items()
    }
    writer = (
        step.rows.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with session_settings(
        spark,
        settings | {"spark.sql.shuffle.partitions": get_target_parallelism(spark)},
    ):
        return writer.start(checkpointLocation=outputs.path(f"checkpoint/{step.name}"))


def _run_concurrently(steps: Sequence[Step], outputs: Outputs, trigger: dict) -> None:
    """Run the queries until any terminates. A handler's `StudyError` is re-raised unwrapped."""
    queries, errors = [], []
    try:
        for step in steps:
            queries.append(_start_query(step, outputs, trigger, errors))
        while not any(query.awaitTermination(1) for query in queries):
            pass
    except StreamingQueryException as exc:
        if errors:
            raise errors[0] from exc
        raise
    finally:
        for query in queries:
            query.stop()


def run_steps(
    steps: Sequence[Step], outputs: Outputs, trigger_seconds: int | None = None
) -> None:
    """Run the steps sequentially over all available data.

    With `trigger_seconds`, run them concurrently at that interval until one is stopped.
    """
    if trigger_seconds is not None:
        _run_concurrently(
            steps, outputs, {"processingTime": f"{trigger_seconds} seconds"}
        )
        return
    for step in steps:
        _run_concurrently([step], outputs, {"availableNow": True})
