"""Append-only streaming jobs that ingest the raw feed and log scored posts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.cluster import cached, repartition_small_scan
from moodtape.functions.dates import to_year_month, to_utc_date
from moodtape.operators.routing import Router
from moodtape.plans.shared import build_scorer
from moodtape.sources import feed, filesystem
from moodtape.sources.inputs import Inputs
from moodtape.sources.outputs import Outputs
from moodtape.stores.batch_table import BatchTable, read_folders
from moodtape.streaming.source import BACKFILL, StreamSource, run_stream

_LINE_COUNT_SCHEMA = "fetch_date date, status string, n_lines bigint, first_line_id bigint, last_line_id bigint"
_SCORED_VERSION_SCHEMA = (
    "asset string, id string, fetched_at timestamp, subreddit string, created_utc timestamp, "
    "sentiment double"
)


def _as_line_counts(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        to_utc_date("fetched_at").alias("fetch_date"),
        "status",
        F.lit(1).alias("n_lines"),
        F.col("line_id").alias("first_line_id"),
        F.col("line_id").alias("last_line_id"),
    )


def _merge_line_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("fetch_date", "status").agg(
        F.sum("n_lines").alias("n_lines"),
        F.min("first_line_id").alias("first_line_id"),
        F.max("last_line_id").alias("last_line_id"),
    )


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = BACKFILL,
) -> DataFrame:
    """Validate the incoming JSON feed and count valid and invalid lines per day.

    Accepted lines are appended to `posts` and rejected ones to `quarantine`. Each batch has its own
    folder, which is overwritten on retry. The counts are committed last, under the batch ID.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    counts = BatchTable(
        spark, outputs.path("line_counts"), _LINE_COUNT_SCHEMA, _merge_line_counts
    )

    def process_batch(batch_id: int, lines: DataFrame) -> None:
        if batch_id <= counts.last_batch():
            return
        with cached(feed.parse_lines(repartition_small_scan(lines))) as parsed:
            outputs.store(f"posts/batch_id={batch_id}", feed.accepted_lines(parsed))
            outputs.store(
                f"quarantine/batch_id={batch_id}", feed.rejected_lines(parsed)
            )
            counts.write(_merge_line_counts(_as_line_counts(parsed)), batch_id)

    run_stream(source, inputs, outputs, ["post_feed"], process_batch)
    return source.result(counts)


def _fetch_month() -> Column:
    return to_year_month(to_utc_date("fetched_at"))


def _read_duplicate_candidates(posts: DataFrame, path: str) -> DataFrame:
    """Read logged rows in the `fetched_at` range of `posts`, since duplicates share that value.

    Only the batch's month partitions are listed, and file statistics prune most remaining data.
    """
    spark = posts.sparkSession
    micros = F.unix_micros("fetched_at")
    months, *bounds = posts.agg(
        F.collect_set(_fetch_month()), F.min(micros), F.max(micros)
    ).first()
    partitions = {f"fetch_month={month}" for month in months} & set(
        filesystem.list_names(spark, path)
    )
    logged_df = read_folders(
        spark, _SCORED_VERSION_SCHEMA, [f"{path}/{name}" for name in partitions]
    )
    min_fetched_at, max_fetched_at = (
        F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds
    )
    return logged_df.filter(F.col("fetched_at").between(min_fetched_at, max_fetched_at))


def stream_scored_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = BACKFILL,
) -> DataFrame:
    """Route and score incoming posts, logging each fetched version once per asset.

    Each batch appends only rows missing from the log. This deduplicates rows no matter how far
    apart they arrive, and lets a retry complete a partially written batch.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    router = Router(inputs.table("assets"))
    scorer = build_scorer(inputs)
    path = outputs.path("scored_versions")
    version_keys = ["asset", "id", "fetched_at"]

    def process_batch(_: int, posts: DataFrame) -> None:
        scored = scorer.score_matches(
            router.match(repartition_small_scan(posts), "inner")
        )
        versions = scored.select(
            *version_keys, "subreddit", "created_utc", "sentiment"
        ).distinct()
        new_versions = versions.join(
            _read_duplicate_candidates(posts, path), version_keys, "left_anti"
        )
        new_versions.withColumn("fetch_month", _fetch_month()).write.parquet(
            path, "append", "fetch_month"
        )

    run_stream(source, inputs, outputs, ["posts"], process_batch)
    return read_folders(
        spark, _SCORED_VERSION_SCHEMA, [path] if filesystem.exists(spark, path) else []
    )
