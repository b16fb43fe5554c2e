"""Test helpers for building small study datasets and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from moodtape.schemas import INPUT_TABLES
from moodtape.sources import filesystem
from moodtape.sql_definitions import build_sql

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def utc(text: str) -> datetime:
    """Parse an ISO timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def day(number: int, start: date = date(2024, 8, 1)) -> date:
    """Return the date of day `number`, where `start` is day 1."""
    return start + timedelta(number - 1)


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Write rows as a Parquet file with the schema of the named input table."""
    fields = [field.split() for field in INPUT_TABLES[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_study(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def run_in_duckdb(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as db:
        for table in INPUT_TABLES:
            db.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return db.sql(build_sql(name)).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic order, comparing float values last."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            str(value.timestamp() if isinstance(value, datetime) else value)
            for value in row
            if not isinstance(value, float)
        ]
        return non_floats, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, result), key=sort_key)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(
    actual: object, expected: object, tolerance: float = 1e-10
) -> None:
    """Assert that both results have the same rows in any order, with floats within `tolerance`."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        matches = all(
            _values_match(*pair, tolerance)
            for pair in zip(row, expected_row, strict=True)
        )
        assert matches, f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def to_sorted_pandas(result: DataFrame | pa.Table, *sort_columns: str) -> pd.DataFrame:
    """Convert a result to a pandas DataFrame sorted by `sort_columns`."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pandas().sort_values(list(sort_columns), ignore_index=True)


def report_rows(spark: SparkSession, output_dir: Path | str, name: str) -> list[tuple]:
    """Read a job's CSV report as sorted rows of strings."""
    return sorted_rows(
        spark.read.csv(f"{output_dir}/reports/{name}", header=True, escape='"')
    )


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_publishing(fragment: str) -> Iterator[None]:
    """Raise `Stopped` before publishing a manifest or receipt whose path contains `fragment`.

    This simulates a job being killed after its rows have been written.
    """
    original_publish = filesystem.publish_json

    def publish_or_stop(spark: SparkSession, path: str, content: dict) -> None:
        if fragment in path:
            raise Stopped(path)
        original_publish(spark, path, content)

    with mock.patch.object(filesystem, "publish_json", publish_or_stop):
        yield


@contextmanager
def traffic(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict populated on exit with the shuffle and output row counts of the block's jobs."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = {}
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        status.lastStageAttempt(n) for n in {n for job in jobs for n in job.stageIds}
    ]
    metrics["shuffled_rows"] = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics["written_rows"] = sum(stage.outputRecords() for stage in stages)
