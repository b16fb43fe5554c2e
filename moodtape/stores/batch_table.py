"""A Parquet table with one folder per batch."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.sources import filesystem
from moodtape.sources.literals import create_literal_df

Reducer = Callable[[DataFrame], DataFrame]


def read_folders(
    spark: SparkSession, schema: str, folders: Collection[str]
) -> DataFrame:
    """Read Parquet data from `folders`, or return an empty DataFrame if there are none."""
    if not folders:
        return create_literal_df(spark, [], schema)
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders)
    )


def latest_per_key(*keys: str) -> Reducer:
    """Return a reducer that keeps the row with the highest `batch` value for each key."""

    def deduplicate(df: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "batch").alias(name) for name in df.drop(*keys).columns
        ]
        return df.groupBy(*keys).agg(*latest_values).select(df.columns)

    return deduplicate


class BatchTable:
    """A single-writer, merge-on-read table. `reducer` aggregates its batches into current rows.

    A batch is committed by its marker file, which is written last. After an interruption, committed
    batches remain readable and an uncommitted batch is overwritten on retry.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, reducer: Reducer
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._fold = reducer

    def _finished(self, kind: str) -> list[int]:
        names = filesystem.list_names(self._spark, f"{self._path}/{kind}")
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self._path}/{kind}/{batch_id:08d}"

    def _write(self, folder: str, df: DataFrame, label: str = "") -> None:
        df.write.parquet(folder, mode="overwrite")
        filesystem.publish_json(self._spark, f"{folder}.json", {"label": label})

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return max(self._finished("batches"), default=-1)

    def last_label(self) -> str | None:
        """Return the label of the last committed batch, if any."""
        if (batch_id := self.last_batch()) < 0:
            return None
        return filesystem.read_json(
            self._spark, f"{self._folder('batches', batch_id)}.json"
        )["label"]

    def write(self, df: DataFrame, batch_id: int, label: str = "") -> None:
        """Write a batch unless already committed. Always evaluate it, to update streaming state."""
        if filesystem.exists(self._spark, f"{self._folder('batches', batch_id)}.json"):
            df.write.format("noop").mode("append").save()
        else:
            self._write(self._folder("batches", batch_id), df, label)

    def write_latest(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch like `write`, adding the `batch` column that `latest_per_key` orders by."""
        self.write(df.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)

    def read(self) -> DataFrame:
        """Return the current rows by merging the latest snapshot with later committed batches."""
        snapshot_id = max(self._finished("rewritten"), default=-1)
        folders = [self._folder("rewritten", snapshot_id)] if snapshot_id >= 0 else []
        folders += [
            self._folder("batches", n)
            for n in self._finished("batches")
            if n > snapshot_id
        ]
        return self._fold(read_folders(self._spark, self._schema, folders))

    def rewrite(self) -> None:
        """Compact the current rows into one snapshot. All earlier folders can then be expired."""
        if (last_batch_id := self.last_batch()) > max(
            self._finished("rewritten"), default=-1
        ):
            self._write(self._folder("rewritten", last_batch_id), self.read())
