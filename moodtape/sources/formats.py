"""Readers that load each supported input file format with a declared schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from moodtape.cluster import collect_aggregates
from moodtape.errors import StudyError
from moodtape.functions import csv_text
from moodtape.functions.dates import parse_instant
from moodtape.sources import csv_splits, filesystem
from moodtape.sources.file_faults import missing_columns

# Standard CSV: quotes are escaped by doubling, and whitespace and line breaks are preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def _timestamps_as_strings(fields: StructType) -> StructType:
    return StructType(
        [
            StructField(f.name, StringType()) if f.dataType == TimestampType() else f
            for f in fields
        ]
    )


def _parse_timestamps(df: DataFrame, fields: StructType) -> DataFrame:
    timestamp_cols = [
        field.name for field in fields if field.dataType == TimestampType()
    ]
    return df.withColumns({name: parse_instant(F.col(name)) for name in timestamp_cols})


def check_columns(path: str, fields: StructType, actual_cols: list[str]) -> None:
    """Raise if a declared column is missing from `actual_cols`. Only `fetched_at` is optional."""
    if missing := missing_columns(fields.names, actual_cols):
        raise StudyError(f"{path} lacks the columns {missing}.")


def default_fetched_at() -> Column:
    """Return the Unix epoch, so a dump without fetch times counts as a single, oldest fetch."""
    return F.timestamp_seconds(F.lit(0))


def _parse_cell(cell: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        is_json = cell.startswith("[")
        return F.when(is_json, F.from_json(cell, data_type)).otherwise(
            F.split(cell, ";")
        )
    if isinstance(data_type, TimestampType):
        return parse_instant(cell)
    if isinstance(data_type, IntegralType):
        cell = csv_text.parse_whole_number(cell)
    return cell.try_cast(data_type)


def _parse_cells(
    raw_df: DataFrame, path: str, fields: StructType, location: Column
) -> DataFrame:
    """Cast string cells to their declared types. Raise with the `location` of a failed cast."""
    check_columns(path, fields, raw_df.columns)
    present_fields = [field for field in fields if field.name in raw_df.columns]
    parsed_cols = {
        field.name: _parse_cell(F.col(field.name), field.dataType)
        for field in present_fields
    }
    cast_errors = [
        F.when(value.isNull(), F.concat(F.lit(f"{name} is "), name))
        for name, value in parsed_cols.items()
    ]
    if (
        invalid_row := raw_df.select(location, F.coalesce(*cast_errors))
        .toDF("place", "misfit")
        .dropna()
        .first()
    ):
        raise StudyError(
            f"{invalid_row.place} at {path} has a value of the wrong type: {invalid_row.misfit}."
        )
    return raw_df.withColumns(
        {"fetched_at": default_fetched_at()} | parsed_cols
    ).select(fields.names)


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet, the preferred format for large tables, and check for missing columns."""
    df = spark.read.schema(schema).parquet(path)
    check_columns(
        path, df.schema, filesystem.parquet_columns(spark, path) or df.columns
    )
    return df


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines, as used in forum dumps. Malformed lines raise; see `sources.feed`."""
    fields = StructType.fromDDL(schema)
    return _parse_timestamps(
        spark.read.json(path, _timestamps_as_strings(fields), mode="FAILFAST"), fields
    )


def stream_json(reader: DataStreamReader, path: str, schema: str) -> DataFrame:
    """Stream JSON Lines like `read_json`, but flag corrupt lines as `malformed` instead of raising.

    A type mismatch is only detected by queries that read the affected column.
    """
    fields = StructType.fromDDL(schema)
    raw_schema = _timestamps_as_strings(fields).add("malformed", StringType())
    df = reader.json(
        path, raw_schema, mode="PERMISSIVE", columnNameOfCorruptRecord="malformed"
    )
    return _parse_timestamps(df, fields).withColumn(
        "malformed", F.isnotnull("malformed")
    )


def read_cells(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return the CSV files' shared header and each record's `file_name`, `record_no` and `cells`.

    Text is preserved verbatim. An unclosed quote or a wrong cell count raises an error that
    identifies the file and record.
    """
    records = csv_splits.read_records(spark, path, parse=csv_splits.as_cells)
    syntax_error = csv_splits.syntax_fault().alias("fault")
    checked_df = records.select("file_name", "record_no", "cells", syntax_error)
    header = F.when(F.col("record_no") == 0, F.col("cells"))
    error_details = F.when(
        F.col("fault").isNotNull(), F.struct("file_name", "record_no", "fault")
    )
    summary = collect_aggregates(
        checked_df,
        fault=F.min(error_details),
        header=F.min(header),
        other_header=F.max(header),
    )
    if summary["fault"]:
        file_name, record_no, reason = summary["fault"]
        raise StudyError(
            f"Record {record_no} of {file_name} at {path} is malformed: {reason}."
        )
    if summary["header"] != summary["other_header"]:
        raise StudyError(f"The files in {path} have different headers.")
    return summary["header"] or [], checked_df.filter("record_no > 0").drop("fault")


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with a shared header, allowing extra columns and any column order.

    Empty cells are read as null. Arrays may be JSON-encoded or semicolon-delimited.
    """
    fields, (header, records) = StructType.fromDDL(schema), read_cells(spark, path)
    cells = [
        F.nullif(F.col("cells")[header.index(name)], F.lit("")).alias(name)
        for name in fields.names
        if name in header
    ]
    location = F.format_string("Record %d of %s", "record_no", "file_name").alias(
        "_place"
    )
    return _parse_cells(records.select(*cells, location), path, fields, F.col("_place"))


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headerless, unquoted TSV, the format in which lexicons are published.

    The declared columns must come first, in schema order. Extra columns are ignored.
    """
    fields = StructType.fromDDL(schema)
    raw_schema = StructType([StructField(name, StringType()) for name in fields.names])
    location = F.concat(
        F.lit("A line of "), csv_splits.file_name("_metadata.file_path")
    )
    return _parse_cells(
        spark.read.csv(path, raw_schema, sep="\t", quote=""), path, fields, location
    )


# Keyed by file extension, in order of preference.
READERS = {"parquet": read_parquet, "json": read_json, "csv": read_csv, "tsv": read_tsv}
