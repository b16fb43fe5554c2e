"""Intermediate tables in the shared scratch space.

Like checkpoints, these tables truncate lineage and survive executor loss. Unlike checkpoints, they
are compressed and support column pruning.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from moodtape.cluster import new_scratch_folder
from moodtape.sources.filesystem import locate

Materializer = Callable[[DataFrame], DataFrame]


def _write_and_read(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `rows` in a scratch table that is retained so lazy results can still read it."""
    return _write_and_read(rows, new_scratch_folder(rows.sparkSession), compression)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a new scratch folder, or a hidden folder under `parent`, and delete it on exit."""
    folder = (
        f"{parent}/_draft-{uuid.uuid4().hex}" if parent else new_scratch_folder(spark)
    )
    try:
        yield folder
    finally:
        fs, hadoop_path = locate(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `store` that writes to a temporary folder, deleted on exit."""
    with temporary_folder(spark) as folder:
        yield lambda rows: _write_and_read(rows, f"{folder}/{uuid.uuid4().hex}")
