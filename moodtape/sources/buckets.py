"""Read and write Parquet tables bucketed by asset, so joins and windows on them avoid a shuffle.

Spark only reads bucketing metadata from a catalog, so each directory is temporarily registered as
an external table in the session catalog while it is written or opened. A sidecar file in the
directory records the layout for later sessions. Other readers see plain Parquet.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodtape.cluster import session_settings
from moodtape.sources import filesystem

_LAYOUT_FILE = "_buckets.json"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Partitions are discovered by file listing, so scans remain valid after the table is dropped.
    """
    table_name = f"spark_catalog.default.moodtape_{uuid.uuid4().hex}"
    with session_settings(
        spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}
    ):
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def read_bucket_layout(spark: SparkSession, path: str) -> dict | None:
    """Return the bucket count (`buckets`) and partition columns (`folders`), or None if absent."""
    layout_path = f"{path}/{_LAYOUT_FILE}"
    return (
        filesystem.read_json(spark, layout_path)
        if filesystem.exists(spark, layout_path)
        else None
    )


def write(
    df: DataFrame, path: str, n_buckets: int, partition_columns: Sequence[str] = ()
) -> None:
    """Overwrite `path` with `df`: one file per bucket and partition, sorted by asset and date."""
    sort_columns = [name for name in ("asset", "date") if name in df.columns]
    writer = (
        df.repartition(n_buckets, "asset")
        .write.bucketBy(n_buckets, "asset")
        .sortBy(sort_columns)
    )
    location = filesystem.absolute_path(df.sparkSession, path)
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", "overwrite", list(partition_columns), path=location
        )
    layout = {"buckets": n_buckets, "folders": list(partition_columns)}
    filesystem.publish_json(df.sparkSession, f"{path}/{_LAYOUT_FILE}", layout)


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in `schema` from a Parquet table, exposing any bucketing to the planner."""
    layout = read_bucket_layout(spark, path)
    if not layout or not {"asset", *layout["folders"]} <= set(schema.names):
        return spark.read.schema(schema).parquet(path).select(schema.names)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(layout['folders'])})" if layout["folders"] else ""
    )
    location = (
        filesystem.absolute_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause} "
            f"CLUSTERED BY (asset) INTO {layout['buckets']:d} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name).select(schema.names)
