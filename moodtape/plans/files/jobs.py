"""Jobs that import, export and process a study's CSV files.

Import jobs read from `folder`, falling back to the files archived in the `csv_files` table. Post
files are named PREFIX + ASSET_PERIOD.csv.
"""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape import schemas
from moodtape.cluster import materialize, repartition_small_scan
from moodtape.config import ASSET_PERIOD_KEYS, DEFAULT_STRATEGY_PARAMS, Setting
from moodtape.errors import StudyError
from moodtape.functions import text
from moodtape.operators import features, periods
from moodtape.operators.ranking import with_row_number
from moodtape.operators.sentiment import compute_mean_sentiment, post_date
from moodtape.plans import reporting, shared
from moodtape.plans.modelling.backtests import backtest_periods
from moodtape.sources import csv_folder, csv_splits, dashboard, filesystem, formats
from moodtape.sources.inputs import Inputs, read_job_output
from moodtape.sources.outputs import Outputs

_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d+-[0-9a-f-]{36}.*\.csv.*|_SUCCESS|_temporary"
)


def _warn_unreadable_files(price_files: DataFrame, outputs: Outputs) -> None:
    unreadable = csv_folder.validate_price_files(price_files).dropna(subset="problem")
    outputs.warn("unreadable_price_files", unreadable, "Skipped price files")


def _read_post_files(inputs: Inputs, folder: str | None, prefix: str) -> DataFrame:
    if folder is None:
        return csv_folder.parse_post_files(inputs.table("csv_files"), prefix)
    return csv_folder.read_post_folder(inputs.spark, folder, prefix)


def list_assets(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List the assets that have a merged sentiment file, flagging those with a price file."""
    file_names = Inputs(spark, data_dir).files(folder).select("file_name")
    existing_files = file_names.withColumn("has_prices", F.lit(True))
    assets = (
        csv_folder.listed_assets(file_names)
        .join(existing_files, "file_name", "left")
        .fillna(False)
    )
    list_rank = F.col("place").cast("int").alias("list_rank")
    return with_row_number(assets, [], ["asset"]).select(
        "asset", "has_prices", list_rank
    )


def import_price_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Import per-asset price files with varying headers and time zones into one table."""
    files = Inputs(spark, data_dir).files(folder)
    outputs = Outputs(spark, output_dir)
    _warn_unreadable_files(files, outputs)
    prices = csv_folder.parse_price_lines(files).drop(*csv_folder.LINEAGE_COLUMNS)
    return outputs.store_by_asset("imported_prices", prices)


def import_post_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    prefix: str = csv_folder.POST_PREFIX,
) -> DataFrame:
    """Import per-asset, per-period post files into one table, leaving their text unchanged."""
    posts = _read_post_files(Inputs(spark, data_dir), folder, prefix)
    return Outputs(spark, output_dir).store_by_asset(
        "imported_posts", posts, and_period=True
    )


def import_sentiment_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Import per-asset, per-period sentiment files into one table, ready for merging.

    The period is parsed from the file name, and merged `_full` files are excluded. Rows are
    deduplicated by asset, period and date, keeping the last line in the file.
    """
    series = csv_folder.parse_period_sentiment(Inputs(spark, data_dir).files(folder))
    return Outputs(spark, output_dir).store_by_asset(
        "imported_sentiment", series, and_period=True
    )


def load_folder_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Join each listed asset's sentiment file to its price file on date."""
    files = Inputs(spark, data_dir).files(folder)
    missing_prices = csv_folder.assets_without_prices(files)
    Outputs(spark, output_dir).warn(
        "without_price_file", missing_prices, "No readable price file for"
    )
    return csv_folder.join_sentiment_and_prices(files)


def export_dashboard_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish merged sentiment and prices as the dashboard's per-asset CSV files.

    Writes to the `dashboard` subfolder and returns the manifest, which is stored alongside it.
    Stale files from previous exports are not deleted. They are reported and marked as retired, so
    jobs no longer read them.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    merged = shared.load_merged_archive(inputs)
    prices = shared.load_study_prices(inputs)
    unsafe_names = (
        merged.select("asset")
        .union(prices.select("asset"))
        .filter(~dashboard.has_safe_name())
    )
    outputs.warn(
        "not_exported", unsafe_names.distinct(), "Names not fit for a file, so skipped"
    )
    files = dashboard.render_sentiment_files(merged).unionByName(
        dashboard.render_price_files(prices)
    )
    retired_table = f"dashboard/{csv_folder.RETIRED_MANIFEST}"
    manifest_paths = [
        outputs.path(name) for name in ("dashboard_manifest", retired_table)
    ]
    manifest_paths = [path for path in manifest_paths if filesystem.exists(spark, path)]
    previous_files = (
        materialize(spark.read.schema("file_name string").parquet(*manifest_paths))
        if manifest_paths
        else None
    )
    published = dashboard.publish(files, outputs.path("dashboard"))
    manifest = outputs.store("dashboard_manifest", published)
    if previous_files is not None:
        retired_files = outputs.store(
            retired_table, previous_files.subtract(manifest.select("file_name"))
        )
        outputs.warn(
            "retired_files", retired_files, "No longer exported, and safe to delete"
        )
    return manifest


def score_post_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    scored_path: str | None = None,
    prefix: str = csv_folder.POST_PREFIX,
) -> DataFrame:
    """Score the records in post files and aggregate to daily sentiment per asset and period.

    Records are not deduplicated. Writes `scored_post_files` and `file_sentiment` as CSV;
    `merge_periods` and the backtests accept the latter as `sentiment_path`. If `scored_path`
    points to previously scored records, only the daily aggregation runs.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    if scored_path is None:
        posts = _read_post_files(inputs, folder, prefix)
        cleaned = posts.withColumn("clean_text", text.clean_text(text.full_text()))
        scored = shared.build_scorer(inputs).score(cleaned, F.col("clean_text"))
        outputs.store_csv("scored_post_files", scored, quoteAll="true", timeZone="UTC")
        scored_path = outputs.path("scored_post_files")
    stored_scores = read_job_output(
        spark, scored_path, f"asset string, period string, {schemas.POST_SCORES_SCHEMA}"
    )
    mean_sentiment = materialize(
        compute_mean_sentiment(stored_scores, "asset", "period", post_date())
    )
    daily = mean_sentiment.dropna(subset="date")
    outputs.store_csv(
        "file_sentiment", daily.drop("n_posts").sort("asset", "period", "date")
    )
    counts = mean_sentiment.agg(
        F.sum("n_posts").alias("records_scored"),
        F.sum(F.when(F.isnull("date"), F.col("n_posts"))).alias("records_without_time"),
        F.count("date").alias("days_written"),
    )
    outputs.report("file_scores", counts.fillna(0), "Scored post files")
    return daily


def post_files_to_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    prefix: str = csv_folder.POST_PREFIX,
    asset: str | None = None,
    period: str | None = None,
    setting: Setting = DEFAULT_STRATEGY_PARAMS,
) -> DataFrame:
    """Score a folder's post files, then fit models and run a backtest per asset and period.

    A precomputed daily_sentiment_ASSET_PERIOD.csv takes precedence over that series' posts. Writes
    the `period_backtest` tables, plus `folder_sentiment` and `folder_prices` so that job can be
    rerun standalone. Returns every day with sentiment; `complete` rows include backtest results.
    """
    files = Inputs(spark, data_dir).files(folder)
    outputs = Outputs(spark, output_dir)
    scored = score_post_files(spark, data_dir, outputs.root, folder, prefix=prefix)
    series = csv_folder.with_precomputed_series(scored.drop("n_posts"), files)
    series = outputs.store_by_asset("folder_sentiment", series)
    prices = outputs.store_by_asset(
        "folder_prices", csv_folder.parse_bars_for_assets(series, files)
    )

    patterns = (csv_folder.post_file_pattern(prefix), csv_folder.READY_FILE_PATTERN)
    expected_series = DataFrame.union(
        *[
            csv_folder.series_keys_from_file_names(files, pattern)
            for pattern in patterns
        ]
    ).distinct()
    series, expected_series = (
        periods.only(df, asset, period) for df in (series, expected_series)
    )
    daily_features = materialize(
        features.daily_features(series, prices, ASSET_PERIOD_KEYS)
    )
    curves = backtest_periods(
        daily_features, expected_series, outputs, setting, asset, period
    )
    curves = curves.drop("avg_sentiment", "alert", "strategy_return")
    complete_days = curves.select(F.lit(True).alias("complete"), "*")
    return series.join(complete_days, [*ASSET_PERIOD_KEYS, "date"], "left").fillna(
        False
    )


def _check_safe_to_overwrite(
    spark: SparkSession, output_path: str, csv_path: str
) -> None:
    """Raise if an existing output path contains the input or anything but Spark CSV output."""
    if not filesystem.exists(spark, output_path):
        return
    abs_output, abs_input = (
        f"{filesystem.absolute_path(spark, path)}/" for path in (output_path, csv_path)
    )
    if abs_input.startswith(abs_output):
        raise StudyError(
            f"The output {output_path} would replace the input. Choose another path."
        )
    file_names = filesystem.list_names(spark, output_path)
    if unexpected_files := [
        name for name in file_names if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]:
        raise StudyError(
            f"{output_path} is no earlier output, as it holds {unexpected_files[0]}."
        )


def score_clean_csv(
    spark: SparkSession, data_dir: str, csv_path: str, output_path: str
) -> DataFrame:
    """Add a sentiment column to a CSV by scoring its `clean_text` without further cleaning.

    Writes every record to the `output_path` folder, which is overwritten on rerun. An existing
    `sentiment` column is replaced in place, and other columns are unchanged. Rejects a path that
    contains the input or anything other than Spark CSV output. Returns the number of records
    scored.
    """
    _check_safe_to_overwrite(spark, output_path, csv_path)
    header, records = formats.read_cells(spark, csv_path)
    if "clean_text" not in header:
        raise StudyError(f"{csv_path} has no clean_text column, only {header}.")
    cells = [F.col("cells")[index] for index in range(len(header))]
    tokens = text.tokenize_prepared_text(cells[header.index("clean_text")])
    scored = shared.build_scorer(Inputs(spark, data_dir)).score_words(
        repartition_small_scan(records), tokens
    )
    column_names = header if "sentiment" in header else [*header, "sentiment"]
    columns = [
        name if name == "sentiment" else cells[index]
        for index, name in enumerate(column_names)
    ]
    writer = (
        scored.select(columns).toDF(*column_names).write.options(**formats.CSV_DIALECT)
    )
    writer.csv(output_path, mode="overwrite", header=True, quoteAll=True)
    return records.agg(F.count("*").alias("records_scored"))


def csv_record_faults(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List, per file, the CSV records that are malformed or would silently drop a day."""
    if folder is None:
        files = (
            Inputs(spark, data_dir).files().filter(F.col("file_name").endswith(".csv"))
        )
        return csv_folder.find_record_faults(
            files, csv_splits.parse_archived_records(files)
        )
    files = csv_folder.list_file_names(csv_folder.read_file_texts(spark, folder))
    return csv_folder.find_record_faults(
        files, csv_splits.read_records(spark, folder, "*.csv")
    )


def file_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sentiment_path: str | None = None,
    prices_path: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Run the anomaly and correlation reports on one market-wide sentiment file and price files.

    `sentiment_path` is a CSV file or the output folder of `aggregate_daily_sentiment`.
    `prices_path` is a file named ASSET_prices.csv or a folder of such files. Both default to the
    archived files. Returns the labelled days joined to each asset's four correlation coefficients.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    sentiment_files = inputs.files(sentiment_path)
    price_files = inputs.files(prices_path)
    if sentiment_path is None:
        sentiment_files = sentiment_files.filter(
            F.col("file_name") == csv_folder.MARKET_FILE_NAME
        )
    _warn_unreadable_files(price_files, outputs)
    market_sentiment = csv_folder.parse_market_sentiment(sentiment_files)
    bars = csv_folder.parse_all_asset_bars(price_files)
    days = features.filter_report_days(
        features.market_features(market_sentiment, bars), start, end
    )
    labelled = reporting.report_anomalies(days, outputs, prefix="file_")
    coefficients = reporting.report_correlations(labelled, outputs, "file_correlations")
    return labelled.join(coefficients.drop("n_days"), "asset")
