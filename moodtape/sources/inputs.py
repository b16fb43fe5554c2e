"""The input tables of a study, read with their declared schemas."""

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodtape.cluster import repartition_small_scan
from moodtape.config import Period
from moodtape.errors import StudyError
from moodtape.schemas import INPUT_TABLES, KEY_COLUMNS
from moodtape.sources import buckets, filesystem
from moodtape.sources.csv_folder import read_folder
from moodtape.sources.file_faults import find_files_missing_columns, null_keys_fault
from moodtape.sources.formats import READERS, default_fetched_at, read_csv
from moodtape.sources.outputs import restore_empty_period_names

# Periods are user-defined date ranges that are embedded in query plans as literals.
MAX_PERIODS = 50_000


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, since Spark sorts NaN above all numbers."""
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns({name: F.nanvl(name, F.lit(None)) for name in double_cols})


def _fill_missing_fetch_times(df: DataFrame) -> DataFrame:
    """Default `fetched_at` in files where it is always null. Raise if it is only partly null."""
    null_fraction = F.avg(F.isnull("fetched_at").cast("int")).alias("share")
    if (
        partly_null := df.groupBy("file")
        .agg(null_fraction)
        .filter("share NOT IN (0, 1)")
        .first()
    ):
        raise null_keys_fault(partly_null.file, ["fetched_at"]).as_error()
    return df.withColumn("fetched_at", F.coalesce("fetched_at", default_fetched_at()))


def check_keys(df: DataFrame, name: str) -> DataFrame:
    """Raise an error naming the source `file` if any row has a null key.

    Files are validated independently, so old dumps without fetch times can be mixed with new ones.
    """
    keys = KEY_COLUMNS[name]

    def find_null_key_row(table: DataFrame) -> Row | None:
        return (
            table.select("file", *keys)
            .filter(" OR ".join(f"{k} IS NULL" for k in keys))
            .first()
        )

    if (invalid_row := find_null_key_row(df)) and "fetched_at" in keys:
        df = _fill_missing_fetch_times(df)
        invalid_row = find_null_key_row(df)
    if invalid_row:
        raise null_keys_fault(
            invalid_row.file, [key for key in keys if invalid_row[key] is None]
        ).as_error()
    return df


def read_job_output(
    spark: SparkSession, path: str, schema: str, optional: str = ""
) -> DataFrame:
    """Read another job's Parquet or CSV output, raising if a required column is missing.

    The `optional` column, such as 'n bigint', is also read if a Parquet table has it.
    """
    if not filesystem.exists(spark, path):
        raise StudyError(f"There is no table at {path}.")
    if path.endswith(".csv") or filesystem.glob_exists(spark, f"{path}/*.csv"):
        return nan_to_null(read_csv(spark, path, schema))
    fields = StructType.fromDDL(schema)
    actual_cols = filesystem.parquet_columns(spark, path) or fields.names
    if missing := [name for name in fields.names if name not in actual_cols]:
        raise StudyError(f"The table at {path} lacks the columns {missing}.")
    if optional.partition(" ")[0] in actual_cols:
        fields = StructType.fromDDL(f"{schema}, {optional}")
    return nan_to_null(restore_empty_period_names(buckets.read(spark, path, fields)))


def _check_file_columns(df: DataFrame, path: str, name: str) -> None:
    """Raise an error naming the first file in a Parquet folder that lacks a non-key column."""
    spark = df.sparkSession
    value_fields = [f for f in df.schema if f.name not in KEY_COLUMNS[name]]
    if value_fields and (
        fault := next(find_files_missing_columns(spark, path, value_fields), None)
    ):
        raise fault.as_error()


class Inputs:
    """Reads a data folder's tables: files or folders named NAME.parquet, .json, .csv or .tsv."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._data_dir = data_dir.rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        for suffix in READERS:
            if filesystem.exists(
                self.spark, path := f"{self._data_dir}/{name}.{suffix}"
            ):
                return path
        raise StudyError(f"The table {name} is missing from {self._data_dir}.")

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, replacing NaN with null.

        Null keys are rejected in text files, in Parquet folders, and in any table keyed by fetch
        time, where they would null out a post or bar; see `check_keys`. A column missing from any
        Parquet file is also an error. Both checks use Parquet statistics, usually avoiding a scan.
        """
        if name not in self._tables:
            path, keys = self.path(name), KEY_COLUMNS[name]
            df = READERS[path.rsplit(".", 1)[1]](self.spark, path, INPUT_TABLES[name])
            is_parquet = path.endswith(".parquet")
            if is_parquet_folder := is_parquet and filesystem.is_folder(
                self.spark, path
            ):
                _check_file_columns(df, path, name)
            if "fetched_at" in keys or is_parquet_folder or not is_parquet:
                has_file_metadata = path.endswith((".parquet", ".json"))
                source_file = (
                    F.col("_metadata.file_path") if has_file_metadata else F.lit(path)
                )
                df = check_keys(df.withColumn("file", source_file), name).drop("file")
            self._tables[name] = nan_to_null(df)
        return self._tables[name]

    def texts(self, name: str) -> DataFrame:
        """Read a table, repartitioned if small, for costly text processing before any shuffle."""
        return repartition_small_scan(self.table(name))

    def files(self, folder: str | None = None) -> DataFrame:
        """Read the CSV files in `folder`, defaulting to those archived in the `csv_files` table."""
        return read_folder(self.spark, folder) if folder else self.texts("csv_files")

    @cached_property
    def periods(self) -> list[Period]:
        """The study periods."""
        rows = self.table("study_periods").take(MAX_PERIODS + 1)
        if len(rows) > MAX_PERIODS:
            raise StudyError(
                f"There are over {MAX_PERIODS} periods. Split them over several runs."
            )
        return [Period(**row.asDict()) for row in rows]

    def period(self, name: str) -> Period:
        """Look up a study period by name."""
        by_name = {period.period: period for period in self.periods}
        if name not in by_name:
            raise StudyError(
                f"Unknown period {name!r}. The study has {sorted(by_name)}."
            )
        return by_name[name]

    def check_schemas(self, *names: str) -> None:
        """Raise a single error listing any missing tables, missing columns and type mismatches."""
        problems = [
            problem for name in names for problem in self._schema_problems(name)
        ]
        if problems:
            raise StudyError("The inputs are not as declared. " + " ".join(problems))

    def _schema_problems(self, name: str) -> list[str]:
        try:
            path = self.path(name)
            is_parquet = path.endswith(".parquet")
            df = self.spark.read.parquet(path) if is_parquet else self.table(name)
        except StudyError as error:
            return [str(error)]
        expected_fields = [field.split() for field in INPUT_TABLES[name].split(", ")]
        actual_types = {"fetched_at": "timestamp"} | dict(df.dtypes)
        return [
            f"{name}.{column} should be {data_type} but is {actual_types.get(column, 'missing')}."
            for column, data_type in expected_fields
            if actual_types.get(column) != data_type
        ]
