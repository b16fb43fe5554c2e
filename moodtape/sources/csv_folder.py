"""Read prices, sentiment and posts from a study's folder of CSV files.

The readers take the folder as a DataFrame of `file_name` and `file_text`, which is both the
storage format of an archived folder and the output of `read_folder` for a live one. Files are
parsed in parallel, each using its own header. Price and sentiment files hold daily data, so their
size is bounded. Post files can be any size, so `read_post_folder` reads live ones in input splits.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtape.functions import csv_text
from moodtape.functions.dates import parse_day, parse_utc_day, parse_utc_time
from moodtape.operators.joins import salted_join
from moodtape.schemas import BAR_FIELDS, POST_FIELDS, PRICE_FIELDS
from moodtape.sources import csv_splits, filesystem, scratch

# File name patterns for each file type.
PRICE_FILE_PATTERN = r"(?s)\A(.*)_prices\.csv\z"
SENTIMENT_FILE_PATTERN = r"(?s)\Adaily_sentiment_(.+)_full\.csv\z"
PERIOD_FILE_PATTERN = r"(?s)\Adaily_sentiment_([^_]+)_(.+)(?<!_full)\.csv\z"
MARKET_FILE_NAME = "daily_sentiment_full.csv"
# Like PERIOD_FILE_PATTERN, but for folders without merged files, so a period may end in _full.
READY_FILE_PATTERN = r"(?s)\Adaily_sentiment_([^_]+)_(?!full\.csv\z)(.+)\.csv\z"
POST_PREFIX = "posts_"

# Table in an export folder that lists stale files left over from earlier exports.
RETIRED_MANIFEST = "retired.parquet"

# Columns that identify a row's source file and position.
LINEAGE_COLUMNS = ("file_name", "line_number")


def price_file_name(asset: Column | str) -> Column:
    """Return the name of an asset's price file."""
    return F.concat(F.lower(asset), F.lit("_prices.csv"))


def sentiment_file_name(asset: Column | str) -> Column:
    """Return the name of an asset's merged sentiment file."""
    return F.concat(F.lit("daily_sentiment_"), asset, F.lit("_full.csv"))


def read_file_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read each non-empty CSV file in a folder as a single row."""
    scan_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv")
    name = csv_splits.file_name("_metadata.file_name")
    return scan_df.select(name.alias("file_name"), F.col("value").alias("file_text"))


def list_file_names(scan_df: DataFrame) -> DataFrame:
    """List the `file_name` of every input file of a scan, without opening the files."""
    return filesystem.list_scanned_files(scan_df).select(
        csv_splits.file_name("uri").alias("file_name")
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per CSV file in a folder, including empty files but excluding retired ones."""
    non_empty_df = read_file_texts(spark, folder)
    listing_df = list_file_names(non_empty_df).withColumn("file_text", F.lit(""))
    files_df = non_empty_df.unionByName(
        listing_df.join(non_empty_df.select("file_name"), "file_name", "left_anti")
    )
    if filesystem.exists(spark, f"{folder}/{RETIRED_MANIFEST}"):
        return files_df.join(
            spark.read.parquet(f"{folder}/{RETIRED_MANIFEST}"), "file_name", "left_anti"
        )
    return files_df


def _extract_file_name_part(pattern: str, group: int = 1) -> Column:
    return F.regexp_extract("file_name", pattern, group)


def _with_header(files_df: DataFrame, pattern: str) -> DataFrame:
    """Return the files matching `pattern`, each with its `header` cells and all its `records`."""
    text = F.ltrim("file_text", F.lit("\N{BYTE ORDER MARK}"))
    matched_df = files_df.where(F.col("file_name").rlike(pattern)).select(
        "file_name", text.alias("text")
    )
    records_df = matched_df.select(
        "file_name", csv_text.split_records(F.col("text")).alias("records")
    )
    return records_df.withColumn("header", csv_text.parse_cells(F.get("records", 0)))


def _parse_data_records(files_df: DataFrame, positions: dict[str, Column]) -> DataFrame:
    """Return one row per data record, with one string column per entry in `positions`.

    Positions are 1-based and computed once per file. Empty and missing cells become null.
    """
    positions_df = files_df.select(
        "file_name", "records", F.array(*positions.values()).alias("places")
    )
    lines_df = positions_df.select(
        "*", F.posexplode_outer("records").alias("line_number", "line")
    )
    return _extract_cells(
        lines_df.where(F.col("line_number") > 0), LINEAGE_COLUMNS, positions
    )


def _extract_cells(
    lines_df: DataFrame, passthrough_columns: Sequence[str], cell_names: Iterable[str]
) -> DataFrame:
    """Extract the cells at the `places` positions of each non-empty `line` as `cell_names`."""
    cells_df = lines_df.where(F.col("line") != "").withColumn(
        "cells", csv_text.parse_cells(F.col("line"))
    )
    cell_columns = [
        F.nullif(F.get("cells", F.col("places")[index] - 1), F.lit("")).alias(name)
        for index, name in enumerate(cell_names)
    ]
    return cells_df.select(*passthrough_columns, *cell_columns)


def _header_position(name: str) -> Column:
    """Return the 1-based position of a column in the header, or 0 if it is missing."""
    return F.array_position("header", name).cast("int")


def _date_column_position() -> Column:
    """Return the position of a price file's date column: 'Date', or else the pandas index."""
    return (
        F.when(_header_position("Date") > 0, _header_position("Date"))
        .when(F.get("header", 0).isin("", "Unnamed: 0"), 1)
        .otherwise(_header_position("index"))
    )


def parse_price_lines(files_df: DataFrame) -> DataFrame:
    """Parse the price files, dropping lines without a valid date, such as ticker lines."""
    positions = {name: _header_position(name.capitalize()) for name in BAR_FIELDS}
    lines_df = _parse_data_records(
        _with_header(files_df, PRICE_FILE_PATTERN),
        {"date": _date_column_position(), **positions},
    )
    typed_df = lines_df.select(
        *LINEAGE_COLUMNS,
        F.upper(_extract_file_name_part(PRICE_FILE_PATTERN)).alias("asset"),
        parse_utc_day(F.col("date")).alias("date"),
        *[
            csv_text.parse_finite_number(F.col(name)).alias(name)
            for name in PRICE_FIELDS
        ],
        csv_text.parse_whole_number(F.col("volume")).alias("volume"),
    )
    return _drop_null_dates(typed_df)


def _parse_sentiment_files(files_df: DataFrame, pattern: str) -> DataFrame:
    positions = {
        name: _header_position(name) for name in ("period", "date", "avg_sentiment")
    }
    typed_df = _parse_data_records(_with_header(files_df, pattern), positions).select(
        *LINEAGE_COLUMNS,
        _extract_file_name_part(pattern).alias("asset"),
        "period",
        parse_day(F.col("date")).alias("date"),
        csv_text.parse_finite_number(F.col("avg_sentiment")).alias("avg_sentiment"),
    )
    return _drop_null_dates(typed_df)


def parse_merged_sentiment(files_df: DataFrame) -> DataFrame:
    """Parse the merged sentiment files, dropping lines without a valid date."""
    return _parse_sentiment_files(files_df, SENTIMENT_FILE_PATTERN)


def _deduplicate_by_date(
    lines_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by key and date, keeping the last line."""
    aggregations = [F.max_by(name, "line_number").alias(name) for name in columns]
    return lines_df.groupBy(*keys, "date").agg(*aggregations)


def parse_period_sentiment(
    files_df: DataFrame, pattern: str = PERIOD_FILE_PATTERN
) -> DataFrame:
    """Parse per-period daily sentiment, taking the asset and period from each file name."""
    lines_df = _parse_sentiment_files(files_df, pattern).withColumn(
        "period", _extract_file_name_part(pattern, 2)
    )
    return _deduplicate_by_date(lines_df, ["asset", "period"], ["avg_sentiment"])


def with_precomputed_series(scored_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Upsert whole series from per-period sentiment files. Even an empty file replaces its series."""
    retained_df = scored_df.join(
        series_keys_from_file_names(files_df, READY_FILE_PATTERN),
        ["asset", "period"],
        "left_anti",
    )
    return retained_df.unionByName(parse_period_sentiment(files_df, READY_FILE_PATTERN))


def series_keys_from_file_names(files_df: DataFrame, pattern: str) -> DataFrame:
    """Extract `asset` and `period` from every file name that matches `pattern`."""
    matched_df = files_df.where(F.col("file_name").rlike(pattern))
    return matched_df.select(
        _extract_file_name_part(pattern, 1), _extract_file_name_part(pattern, 2)
    ).toDF("asset", "period")


def parse_bars_for_assets(assets_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Parse one bar per day from each asset's price file.

    `full_bar` is true when the close and every other bar field in the file's header are non-null.
    """
    optional_fields = [name for name in BAR_FIELDS if name != "close"]
    absent_flags = F.struct(
        *[
            (_header_position(name.capitalize()) == 0).alias(name)
            for name in optional_fields
        ]
    )
    headers_df = _with_header(files_df, PRICE_FILE_PATTERN).select(
        "file_name", absent_flags.alias("absent")
    )
    asset_files_df = assets_df.select(
        "asset", price_file_name("asset").alias("file_name")
    ).distinct()
    bars_df = _deduplicate_by_date(
        parse_price_lines(files_df), ["file_name"], BAR_FIELDS
    )
    completeness_checks = [
        F.col(name).isNotNull() | F.col("absent")[name] for name in optional_fields
    ]
    full_bar = F.least(F.col("close").isNotNull(), *completeness_checks).alias(
        "full_bar"
    )
    joined_df = bars_df.join(asset_files_df.join(headers_df, "file_name"), "file_name")
    return joined_df.select("asset", "date", *BAR_FIELDS, full_bar)


def parse_market_sentiment(files_df: DataFrame) -> DataFrame:
    """Parse the given files as a single market-wide daily sentiment series."""
    return _deduplicate_by_date(
        _parse_sentiment_files(files_df, "(.*)"), [], ["avg_sentiment"]
    )


def parse_all_asset_bars(files_df: DataFrame) -> DataFrame:
    """Parse one bar per asset and day.

    If file names differ only in case, the one that sorts first is used.
    """
    bars_df = _deduplicate_by_date(
        parse_price_lines(files_df), ["asset", "file_name"], BAR_FIELDS
    )
    is_first_file = F.col("file_name") == F.min("file_name").over(
        Window.partitionBy("asset")
    )
    return (
        bars_df.withColumn("chosen", is_first_file)
        .where("chosen")
        .drop("chosen", "file_name")
    )


def _drop_null_dates(lines_df: DataFrame) -> DataFrame:
    """Drop rows with a null date. With a filter, predicate pushdown would repeat the parsing."""
    return lines_df.withColumn(
        "date", F.explode(F.when(F.col("date").isNotNull(), F.array("date")))
    )


def post_file_pattern(prefix: str) -> str:
    """Return the regex for post file names: `<prefix><asset>_<period>.csv`."""
    return rf"(?s)\A{re.escape(prefix)}([^_]+)_(.+)\.csv\z"


def _parse_post_cells(cells_df: DataFrame, prefix: str) -> DataFrame:
    return cells_df.select(
        _extract_file_name_part(post_file_pattern(prefix), 1).alias("asset"),
        _extract_file_name_part(post_file_pattern(prefix), 2).alias("period"),
        "id",
        "title",
        "selftext",
        *[
            csv_text.parse_integer(F.col(name)).alias(name)
            for name in ("score", "num_comments")
        ],
        parse_utc_time(F.col("created_utc")).alias("created_utc"),
        "subreddit",
    )


def parse_post_files(files_df: DataFrame, prefix: str = POST_PREFIX) -> DataFrame:
    """Parse every record in the post files, leaving the post text unchanged."""
    positions = {name: _header_position(name) for name in POST_FIELDS}
    return _parse_post_cells(
        _parse_data_records(
            _with_header(files_df, post_file_pattern(prefix)), positions
        ),
        prefix,
    )


def read_post_folder(
    spark: SparkSession, folder: str, prefix: str = POST_PREFIX
) -> DataFrame:
    """Read a live folder's posts like `parse_post_files`, splitting large files across tasks."""
    records_df = csv_splits.read_records(
        spark, folder, f"{re.escape(prefix)}*.csv", strict=False
    )
    positions_df = records_df.withColumn(
        "places", F.array(*map(_header_position, POST_FIELDS))
    )
    post_records_df = positions_df.where(
        F.col("file_name").rlike(post_file_pattern(prefix)) & (F.col("record_no") > 0)
    )
    return _parse_post_cells(
        _extract_cells(post_records_df, ["file_name"], POST_FIELDS), prefix
    )


def _with_record_faults(records_df: DataFrame) -> DataFrame:
    """Return each record's `date`, if its file has dates, and its row-level `faults`."""
    name, record_no, date = map(F.col, ("file_name", "record_no", "date"))
    is_price_file = name.endswith("_prices.csv")
    is_dated_file = is_price_file | name.startswith("daily_sentiment_")
    date_position = F.when(is_price_file, _date_column_position()).otherwise(
        _header_position("date")
    )
    value_position = F.when(is_price_file, _header_position("Close")).otherwise(
        _header_position("avg_sentiment")
    )
    cells_df = records_df.withColumns(csv_splits.as_cells(F.col("line"))).withColumns(
        {
            "syntax": csv_splits.syntax_fault(),
            "day": F.coalesce(F.get("cells", date_position - 1), F.lit("")),
            "value": F.get("cells", value_position - 1),
        }
    )
    raw_date = F.col("day")
    quotes_closed = ~F.col("syntax").eqNullSafe("open_quote")
    expects_date = is_dated_file & (date_position > 0) & (record_no > 0) & quotes_closed
    is_ticker_line = is_price_file & (record_no == 1) & (raw_date == "")
    parsed_date = F.when(is_price_file, parse_utc_day(raw_date)).otherwise(
        parse_day(raw_date)
    )
    faults = F.array(
        "syntax",
        F.when(
            is_dated_file & (date_position == 0) & (record_no == 1), "no_date_column"
        ),
        F.when(expects_date & date.isNull() & ~is_ticker_line, "bad_date"),
        F.when(
            date.isNotNull() & csv_text.parse_finite_number(F.col("value")).isNull(),
            "no_value",
        ),
    )
    dated_df = cells_df.withColumn("date", F.when(expects_date, parsed_date))
    return dated_df.select(
        name, record_no, date, F.array_compact(faults).alias("faults")
    )


def find_record_faults(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Validate the files' records, returning one row per `file_name`, `record_no` and `fault`.

    Any file can have an 'open_quote', a wrong 'field_count', or be an 'empty_file'. A price or
    sentiment file can also have 'no_date_column', or a 'bad_date', 'repeated_date' or 'no_value'.
    """
    validated_df = scratch.store(_with_record_faults(records_df))
    record_keys = ["file_name", "record_no"]
    record_no = F.when(F.col("fault") == "no_date_column", 0).otherwise(
        F.col("record_no")
    )
    row_faults_df = validated_df.select(
        *record_keys, F.explode("faults").alias("fault")
    ).withColumn("record_no", record_no)
    non_empty_df = validated_df.where(
        "record_no = 1 OR array_contains(faults, 'open_quote')"
    )
    empty_files_df = files_df.join(non_empty_df, "file_name", "left_anti")
    dates_df = validated_df.dropna(subset="date").select(
        *record_keys, F.struct("file_name", "date").alias("day")
    )
    date_counts_df = dates_df.groupBy("day").agg(
        F.count("*").alias("n"), F.min("record_no").alias("first")
    )
    date_counts_df = scratch.store(date_counts_df.where("n > 1"))
    is_duplicate = F.col("record_no") > F.col("first")
    duplicates_df = salted_join(
        dates_df,
        date_counts_df,
        "day",
        is_duplicate,
        sizes=date_counts_df.drop("first"),
    )
    empty_files_df = empty_files_df.select("file_name", F.lit(0), F.lit("empty_file"))
    return row_faults_df.union(empty_files_df).union(
        duplicates_df.select(*record_keys, F.lit("repeated_date"))
    )


def validate_price_files(files_df: DataFrame) -> DataFrame:
    """Return every price file with its `problem`: 'empty', 'no_date_column' or null."""
    is_empty = F.forall("records", lambda record: record == "")
    problem = F.when(is_empty, "empty").when(
        _date_column_position() == 0, "no_date_column"
    )
    return _with_header(files_df, PRICE_FILE_PATTERN).select(
        "file_name", problem.alias("problem")
    )


def listed_assets(files_df: DataFrame) -> DataFrame:
    """Return the assets that have a merged sentiment file, each with its price `file_name`."""
    asset = _extract_file_name_part(SENTIMENT_FILE_PATTERN)
    sentiment_files_df = files_df.where(
        F.col("file_name").rlike(SENTIMENT_FILE_PATTERN)
    )
    return sentiment_files_df.select(
        asset.alias("asset"), price_file_name(asset).alias("file_name")
    )


def assets_without_prices(files_df: DataFrame) -> DataFrame:
    """Return the listed assets whose price file is missing or unreadable, with the `problem`."""
    price_files_df = validate_price_files(files_df).withColumn("present", F.lit(True))
    problem = F.when(F.col("present"), F.col("problem")).otherwise("missing")
    joined_df = listed_assets(files_df).join(price_files_df, "file_name", "left")
    return joined_df.select("asset", "file_name", problem.alias("problem")).dropna(
        subset="problem"
    )


def join_sentiment_and_prices(files_df: DataFrame) -> DataFrame:
    """Inner join sentiment and price lines on asset and date, without deduplicating."""
    sentiment_df = parse_merged_sentiment(files_df).withColumn(
        "file_name", price_file_name("asset")
    )
    closes_df = parse_price_lines(files_df).select("file_name", "date", "close")
    joined_df = sentiment_df.join(closes_df, ["file_name", "date"])
    return joined_df.select("asset", "date", "avg_sentiment", "close")


def parse_daily_series(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the listed assets' sentiment and bars, keeping the last line for each date."""
    bars_df = _deduplicate_by_date(
        parse_price_lines(files_df), ["file_name"], BAR_FIELDS
    )
    sentiment_df = _deduplicate_by_date(
        parse_merged_sentiment(files_df), ["asset"], ["avg_sentiment"]
    )
    return sentiment_df, bars_df.join(listed_assets(files_df), "file_name")
