"""Write the per-asset CSV files that the dashboard reads.

Spark can't control output file names. On a shared mount, executors write the files directly. On
other storage, Spark writes staging files that are then renamed, as in its own commit protocol, so
Hadoop's configuration and credentials apply. Each file has one line per day, which keeps it small.
"""

import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.cluster import register_module_by_value
from moodtape.functions import csv_text
from moodtape.schemas import BAR_FIELDS
from moodtape.sources import filesystem, scratch
from moodtape.sources.csv_folder import (
    price_file_name,
    read_file_texts,
    sentiment_file_name,
)
from moodtape.sources.formats import CSV_DIALECT

register_module_by_value(__name__)

# Header line for each file type.
SENTIMENT_HEADER = "date,avg_sentiment,period"
PRICE_HEADER = "Date,Close,High,Low,Open,Volume"

# Renames are I/O-bound.
_RENAMING_THREADS = 32


def has_safe_name() -> Column:
    """Check whether an asset name can be used in a file name without collisions."""
    return F.col("asset").rlike(r"\A[A-Z0-9]+\z")


def _aggregate_csv_text(
    header_lines: Sequence[Column], columns: Sequence[str]
) -> Column:
    """Aggregate rows into CSV text: `header_lines`, then one line per row in date order."""
    line = F.to_csv(F.struct("date", *columns), CSV_DIALECT).alias("line")
    lines = F.sort_array(F.collect_list(F.struct("date", line)))["line"]
    return F.concat(F.concat_ws("\n", *header_lines, lines), F.lit("\n")).alias(
        "file_text"
    )


def render_sentiment_files(sentiment_df: DataFrame) -> DataFrame:
    """Render each asset's sentiment file as CSV text."""
    text = _aggregate_csv_text([F.lit(SENTIMENT_HEADER)], ["avg_sentiment", "period"])
    metadata_columns = {
        "file_name": sentiment_file_name("asset"),
        "kind": F.lit("sentiment"),
    }
    return (
        sentiment_df.filter(has_safe_name())
        .groupBy("asset")
        .agg(text)
        .withColumns(metadata_columns)
    )


def render_price_files(prices_df: DataFrame) -> DataFrame:
    """Render each asset's price file. The dashboard expects a ticker line under the header."""
    tickers = [F.col("ticker").alias(name) for name in BAR_FIELDS]
    ticker_line = F.concat(F.lit(","), F.to_csv(F.struct(*tickers), CSV_DIALECT))
    text = _aggregate_csv_text([F.lit(PRICE_HEADER), ticker_line], BAR_FIELDS)
    metadata_columns = {"file_name": price_file_name("asset"), "kind": F.lit("prices")}
    files_df = prices_df.filter(has_safe_name()).groupBy("asset", "ticker").agg(text)
    return files_df.drop("ticker").withColumns(metadata_columns)


def _write_and_read_back(fs: FileSystem, folder: str, name: str, text: str) -> str:
    """Write a file atomically by renaming a hidden temporary file, then read its content back."""
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    final_path = f"{folder}/{name}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(text.encode())
    fs.move(temp_path, final_path)
    with fs.open_input_stream(final_path) as stream:
        return stream.read().decode()


def _write_to_mount(files_df: DataFrame, uri: str) -> DataFrame:
    """Write files to a shared mount. Writes are idempotent, so task retries are safe."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path)
        for batch in batches:
            contents = zip(
                batch["file_name"].to_pylist(), batch["file_text"].to_pylist()
            )
            written_texts = [
                _write_and_read_back(fs, path, name, text) for name, text in contents
            ]
            text_index = batch.schema.get_field_index("file_text")
            yield batch.set_column(
                text_index, "file_text", pa.array(written_texts, batch[text_index].type)
            )

    return files_df.mapInArrow(write_partition, files_df.schema)


def _write_to_store(files_df: DataFrame, folder: str) -> DataFrame:
    spark = files_df.sparkSession
    files_df = scratch.store(files_df)
    with scratch.temporary_folder(spark, folder) as staging_dir:

        def commit(partition_dir: str) -> None:
            (part_file,) = filesystem.list_names(
                spark, f"{staging_dir}/{partition_dir}"
            )
            final_path = f"{folder}/{partition_dir.removeprefix('file_name=')}"
            filesystem.replace_file(
                spark, f"{staging_dir}/{partition_dir}/{part_file}", final_path
            )

        # The text writer appends its own trailing newline.
        texts_df = files_df.select(
            "file_name", F.regexp_replace("file_text", r"\n\z", "")
        )
        texts_df.write.partitionBy("file_name").text(staging_dir, compression="none")
        partition_dirs = [
            name for name in filesystem.list_names(spark, staging_dir) if "=" in name
        ]
        with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
            list(pool.map(commit, partition_dirs))
    return files_df.drop("file_text").join(read_file_texts(spark, folder), "file_name")


def publish(files_df: DataFrame, folder: str) -> DataFrame:
    """Write the files and return a manifest built by reading them back.

    The writes are only guaranteed to be complete once the manifest has been evaluated.
    """
    uri = filesystem.qualified_uri(files_df.sparkSession, folder)
    is_mounted = uri.startswith("file:")
    written_df = (
        _write_to_mount(files_df, uri)
        if is_mounted
        else _write_to_store(files_df, folder)
    )
    n_header_lines = F.when(F.col("kind") == "prices", 2).otherwise(1)
    data_lines = F.filter(
        csv_text.split_records(F.col("file_text")),
        lambda line, index: (index >= n_header_lines) & (line != ""),
    )

    def extract_date(position: int) -> Column:
        return F.substring_index(F.element_at("lines", position), ",", 1).cast("date")

    return written_df.withColumn("lines", data_lines).select(
        "file_name",
        "kind",
        "asset",
        F.size("lines").cast("long").alias("n_rows"),
        extract_date(1).alias("first_date"),
        extract_date(-1).alias("last_date"),
    )
