"""Find a table's invalid files and report why they fail validation.

Spark reads a column that is missing from a file as nulls, so a post without a title or key would
be silently dropped from every result. Each file is therefore validated individually. Spark
identifies the suspect files, and only their footers are opened.
"""

from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from moodtape.errors import StudyError
from moodtape.sources import filesystem

# An extreme sentinel per type, which file statistics can nearly always rule out without a scan.
_SENTINEL_DEFAULTS = {
    "string": "'\U0010ffff'",
    "array<string>": "array('\U0010ffff')",
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "double": "-1E308D",
    "boolean": "true",
}


class FileFault(NamedTuple):
    """A validation failure: the file's `uri` as reported by Spark, and the `problem` found."""

    uri: str
    problem: str

    @property
    def path(self) -> str:
        """The URL-decoded, human-readable file path."""
        return unquote(self.uri)

    def as_error(self) -> StudyError:
        """Convert the fault to a `StudyError` for failing the job."""
        return StudyError(f"{self.path} {self.problem}.")


def missing_columns(
    expected_columns: Sequence[str], actual_columns: Collection[str]
) -> list[str]:
    """Return the expected columns that are missing, ignoring the optional `fetched_at`."""
    return [
        name for name in expected_columns if name not in (*actual_columns, "fetched_at")
    ]


def null_keys_fault(uri: str, keys: list[str]) -> FileFault:
    """Build the fault for a file with nulls in the given key columns."""
    return FileFault(uri, f"has rows without a valid value in {keys}")


def _missing_columns_fault(uri: str, columns: list[str]) -> FileFault:
    return FileFault(uri, f"lacks the columns {columns}")


def _read_file_columns(spark: SparkSession, uri: str) -> list[str]:
    """Return the columns in a Parquet file's footer plus the partition columns in its path."""
    partition_columns = [
        part.split("=")[0] for part in unquote(uri).split("/")[:-1] if "=" in part
    ]
    return filesystem.parquet_columns(spark, unquote(uri)) + partition_columns


def find_files_missing_columns(
    spark: SparkSession, path: str, fields: Sequence[StructField]
) -> Iterator[FileFault]:
    """Yield a fault for each file in a Parquet table that is missing any of `fields`.

    The reader fills missing columns with a sentinel default. The filter on that value is pushed
    down to the row group statistics, so a valid file usually needs only a footer read.
    """
    sentinels = {
        field.name: _SENTINEL_DEFAULTS[field.dataType.simpleString()]
        for field in fields
    }
    fields_with_defaults = [
        StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": sentinels[field.name]},
        )
        for field in fields
    ]
    has_sentinel = " OR ".join(f"{name} = {value}" for name, value in sentinels.items())
    suspects_df = (
        spark.read.schema(StructType(fields_with_defaults))
        .parquet(path)
        .filter(has_sentinel)
    )
    for (uri,) in (
        suspects_df.select("_metadata.file_path").distinct().toLocalIterator()
    ):
        if missing := missing_columns(list(sentinels), _read_file_columns(spark, uri)):
            yield _missing_columns_fault(uri, missing)


def find_batch_faults(
    batch_df: DataFrame, keys: Sequence[str], is_parquet: bool
) -> Iterator[FileFault]:
    """Yield a fault for each invalid file in a batch with `file` and `malformed` columns.

    JSON lines may omit null fields, so for JSON only the keys are required, and `fetched_at` must
    be present in either all of a file's lines or none.
    """
    columns = batch_df.drop("file", "malformed").columns
    null_rates = [F.avg(F.isnull(name).cast("int")).alias(name) for name in columns]
    file_stats_df = batch_df.groupBy("file").agg(
        *null_rates, F.count_if("malformed").alias("malformed")
    )
    is_suspect = (F.greatest(*keys, "malformed") > 0) | (F.greatest(*columns) == 1)
    for stats in file_stats_df.filter(is_suspect).toLocalIterator():
        if is_parquet:
            actual_columns = filesystem.parquet_columns(
                batch_df.sparkSession, unquote(stats.file)
            )
        else:
            actual_columns = [
                name for name in columns if name != "fetched_at" or stats[name] < 1
            ]
        if stats.malformed:
            yield FileFault(
                stats.file, f"has malformed or mistyped lines ({stats.malformed})"
            )
        elif missing := missing_columns(columns, actual_columns):
            yield _missing_columns_fault(stats.file, missing)
        elif null_keys := [key for key in keys if key in actual_columns and stats[key]]:
            yield null_keys_fault(stats.file, null_keys)
