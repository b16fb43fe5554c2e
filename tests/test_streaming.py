"""Tests that streaming results are independent of batching, arrival order and restarts."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from moodtape.catalog import JOBS
from moodtape.errors import StudyError
from moodtape.streaming.source import StreamSource
from tests.support import (
    assert_same_rows,
    run_in_duckdb,
    day,
    report_rows,
    stop_before_publishing,
    utc,
    write_study,
    write_table,
)

TABLES = {
    "stream_feed_ingest": ["post_feed"],
    "stream_scored_posts": ["posts"],
    "stream_daily_sentiment": ["posts"],
    "stream_settled_sentiment": ["posts"],
    "stream_market_sentiment": ["posts"],
    "stream_sentiment_prices": ["posts", "price_bars"],
    "stream_price_drawdown": ["price_bars"],
    "stream_sliding_alerts": ["posts"],
    "stream_post_bursts": ["posts"],
}
FETCH_ORDERED_JOBS = (
    "stream_settled_sentiment",
    "stream_sliding_alerts",
    "stream_post_bursts",
)


def write_landing_files(
    data_dir: str, table: str, landing_dir: Path, n_files: int, in_order: bool
) -> None:
    """Split a table into files in the landing directory, with increasing modification times."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    rows = rows.take(np.random.default_rng(0).permutation(len(rows)))
    rows = rows.sort_by("fetched_at") if in_order else rows
    (landing_dir / table).mkdir(parents=True, exist_ok=True)
    for file_index, row_indices in enumerate(
        np.array_split(np.arange(len(rows)), n_files)
    ):
        path = landing_dir / table / f"{file_index}.parquet"
        pq.write_table(rows.take(row_indices), path)
        os.utime(path, (time.time() - n_files + file_index,) * 2)


@pytest.mark.parametrize("name", TABLES)
def test_result_is_independent_of_batching_and_arrival_order(
    spark, awkward_dir, tmp_path, name
):
    for table in TABLES[name]:
        write_landing_files(
            awkward_dir, table, tmp_path / "landing", 5, name in FETCH_ORDERED_JOBS
        )
    source = StreamSource(str(tmp_path / "landing"), max_files=1)
    result = JOBS[name](spark, awkward_dir, str(tmp_path / "out"), source)
    assert_same_rows(result, run_in_duckdb(name, awkward_dir))
    assert (tmp_path / "out" / "checkpoint" / "landing" / "commits" / "4").exists()


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_feed_ingest", "line_counts"),
        ("stream_daily_sentiment", "live_sentiment"),
        ("stream_settled_sentiment", "ignored"),
        ("stream_sentiment_prices", "paired_days"),
        ("stream_price_drawdown", "drawdowns"),
        ("stream_sliding_alerts", "alerts"),
        ("stream_post_bursts", "bursts"),
    ],
)
def test_recovers_from_mid_batch_failure(spark, awkward_dir, tmp_path, name, table):
    with stop_before_publishing(f"{table}/batches/00000001"):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            JOBS[name](spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        JOBS[name](spark, awkward_dir, str(tmp_path)), run_in_duckdb(name, awkward_dir)
    )
    if name == "stream_feed_ingest":
        output_dfs = [
            spark.read.parquet(str(tmp_path / table))
            for table in ("posts", "quarantine")
        ]
        line_ids = (
            output_dfs[0].select("line_id").union(output_dfs[1].select("line_id"))
        )
        assert_same_rows(
            line_ids, run_in_duckdb("feed_lines", awkward_dir).select(["line_id"])
        )


@pytest.mark.parametrize("name", TABLES)
def test_replaying_a_completed_batch_is_idempotent(spark, awkward_dir, tmp_path, name):
    source = StreamSource(batches=2)
    JOBS[name](spark, awkward_dir, str(tmp_path), source)
    for commit_file in tmp_path.glob("checkpoint/*/commits/*1*"):
        commit_file.unlink()
    result = JOBS[name](spark, awkward_dir, str(tmp_path), source)
    assert_same_rows(result, run_in_duckdb(name, awkward_dir))
    if name == "stream_sliding_alerts":
        posts = pq.read_table(f"{awkward_dir}/posts.parquet").to_pandas()
        n_late_posts = (
            posts.fetched_at - posts.created_utc > timedelta(hours=24)
        ).sum()
        assert report_rows(spark, tmp_path, "too_late") == [(str(n_late_posts),)]


def test_join_emits_days_once_both_sides_arrive(spark, awkward_dir, tmp_path):
    name = "stream_sentiment_prices"
    landing_dir = tmp_path / "landing"
    write_landing_files(awkward_dir, "price_bars", landing_dir, 1, in_order=False)
    (landing_dir / "posts").mkdir()
    job_args = spark, awkward_dir, str(tmp_path / "out"), StreamSource(str(landing_dir))
    assert JOBS[name](*job_args).isEmpty()
    write_landing_files(awkward_dir, "posts", landing_dir, 1, in_order=False)
    assert_same_rows(JOBS[name](*job_args), run_in_duckdb(name, awkward_dir))


@pytest.mark.parametrize(
    "name, tables",
    [
        ("stream_daily_sentiment", ["relay/versions", "live_sentiment"]),
        ("stream_sentiment_prices", ["paired_days"]),
        ("stream_sliding_alerts", ["relay/slots", "alerts"]),
        ("stream_post_bursts", ["relay/short_runs", "bursts"]),
    ],
)
def test_small_batch_does_not_rewrite_the_full_month(spark, tmp_path, name, tables):
    def make_post(day_number: int, minute: int, word: str) -> tuple:
        created_at = utc(f"{day(day_number)} 12:00:00") + timedelta(minutes=minute)
        return (
            f"{day_number}-{minute}",
            f"aaa {word}",
            None,
            0,
            0,
            created_at,
            "hub",
            created_at,
        )

    month_posts = [
        make_post(n, minute, "bad") for n in range(1, 29) for minute in range(3)
    ]
    # These posts extend the last burst and retract the latest alerts.
    new_posts = [make_post(28, minute, "good") for minute in (10, 20)]
    bars = [
        ("T", day(n), 1.0, 1.0, 1.0, 1.0, 1, utc("2024-08-28")) for n in range(1, 29)
    ]
    data_dir = write_study(
        tmp_path / "study",
        posts=month_posts + new_posts,
        price_bars=bars,
        assets=[("A", "T", ["hub"], ["aaa"])],
        lexicon=[("good", 2.0), ("bad", -2.5)],
    )
    landing_dir = tmp_path / "landing"
    out_dir = tmp_path / "out"
    write_table(landing_dir / "price_bars" / "0.parquet", "price_bars", bars)
    for file_index, posts in enumerate((month_posts, new_posts)):
        files_before = set(out_dir.rglob("*.parquet"))
        write_table(landing_dir / "posts" / f"{file_index}.parquet", "posts", posts)
        result = JOBS[name](
            spark, data_dir, str(out_dir), StreamSource(str(landing_dir))
        )
    assert_same_rows(result, run_in_duckdb(name, data_dir))
    for table in tables:
        new_files = set((out_dir / table).rglob("*.parquet")) - files_before
        assert 0 < sum(pq.read_metadata(path).num_rows for path in new_files) <= 4


def test_processing_time_trigger_ingests_files_until_stopped(
    spark, awkward_dir, tmp_path
):
    name = "stream_price_drawdown"
    landing_dir = tmp_path / "landing"
    write_landing_files(awkward_dir, "price_bars", landing_dir, 2, in_order=False)
    source = StreamSource(str(landing_dir), max_files=1, trigger_seconds=1)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS[name], spark, awkward_dir, str(tmp_path / "out"), source
        )
        while not (len(spark.streams.active) == 2 or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active * 3:
            query.processAllAvailable()
        still_running = not future.done()
        query.stop()
    assert still_running
    assert_same_rows(future.result(), run_in_duckdb(name, awkward_dir))


def test_backfill_rejects_resuming_with_different_batch_count(
    spark, awkward_dir, tmp_path
):
    JOBS["stream_feed_ingest"](
        spark, awkward_dir, str(tmp_path), StreamSource(batches=1)
    )
    with pytest.raises(StudyError, match="changed since this backfill began"):
        JOBS["stream_feed_ingest"](
            spark, awkward_dir, str(tmp_path), StreamSource(batches=2)
        )


def test_file_without_fetched_at_is_treated_as_oldest_version(spark, tmp_path):
    created_at = utc("2024-08-01 12:00")
    landing_dir = tmp_path / "landing"
    posts = [
        (post_id, "aaa good", None, 0, 0, created_at, "hub", created_at)
        for post_id in "pq"
    ]
    data_dir = write_study(
        tmp_path,
        posts=posts,
        assets=[("A", "T", ["hub"], ["aaa"])],
        lexicon=[("good", 2.0)],
    )
    write_table(
        landing_dir / "posts" / "edit.parquet", "posts", [("q", "gone", *posts[0][2:])]
    )
    dump = pq.read_table(f"{data_dir}/posts.parquet").drop_columns("fetched_at")
    pq.write_table(dump, landing_dir / "posts" / "old dump.parquet")
    result = JOBS["stream_daily_sentiment"](
        spark, data_dir, source=StreamSource(str(landing_dir))
    )
    assert_same_rows(result, [("A", day(1), 1, 0.4588)])


def test_json_landing_files_are_validated_and_deduplicated(spark, tmp_path):
    data_dir = write_study(tmp_path, lexicon=[("good", 2.0), ("bad", -2.5)])
    (posts_dir := tmp_path / "landing" / "posts").mkdir(parents=True)
    source = StreamSource(str(posts_dir.parent), landing_format="json")
    job_args = spark, data_dir, f"{tmp_path}/out", source
    post = {
        "id": "p",
        "title": "bad",
        "subreddit": "hub",
        "created_utc": 1722556799,
        "more": [1],
    }
    edited_post = post | {"title": "good", "fetched_at": "2024-08-02T12:00:00Z"}
    (posts_dir / "dump.json").write_text(json.dumps(post))
    (posts_dir / "an edit.json").write_text(
        json.dumps(edited_post | {"created_utc": "yesterday"})
    )
    with pytest.raises(StudyError, match="an edit.json has rows without .*created_utc"):
        JOBS["stream_market_sentiment"](*job_args)
    (posts_dir / "an edit.json").write_text(json.dumps(edited_post))
    assert_same_rows(JOBS["stream_market_sentiment"](*job_args), [(day(1), 1, 0.4588)])
    with pytest.raises(StudyError, match="not 'xml'"):
        StreamSource(landing_format="xml")


@pytest.mark.parametrize("name", TABLES)
def test_invalid_file_is_named_in_error_and_can_be_replaced(
    spark, awkward_dir, tmp_path, name
):
    for table in TABLES[name]:
        write_landing_files(awkward_dir, table, tmp_path / "landing", 1, in_order=True)
    job_args = (
        spark,
        awkward_dir,
        f"{tmp_path}/out",
        StreamSource(f"{tmp_path}/landing"),
    )
    valid = pq.read_table(path := tmp_path / "landing" / table / "0.parquet")
    missing_column = valid.drop_columns(valid.column_names[2])
    for invalid, message in (
        (missing_column, "lacks"),
        (valid.take([0, None]), "has rows without"),
    ):
        pq.write_table(invalid, path)
        with pytest.raises(StudyError, match=f"{table}/0.parquet {message}"):
            JOBS[name](*job_args)
    pq.write_table(valid, path)
    assert_same_rows(JOBS[name](*job_args), run_in_duckdb(name, awkward_dir))


def test_sliding_windows_share_state_store_rows(spark, tmp_path):
    # These timestamps span the Unix epoch, where window indices change sign.
    timestamps = [utc("1969-12-12") + timedelta(hours=6 * slot) for slot in range(160)]
    data_dir = write_study(
        tmp_path / "study",
        posts=[(str(ts), "aaa bad", None, 0, 0, ts, "hub", ts) for ts in timestamps],
        assets=[("A", "T", ["hub"], ["aaa"])],
        lexicon=[("bad", -2.5)],
    )
    name = "stream_sliding_alerts"
    out_dir = tmp_path / "out"
    result = JOBS[name](spark, data_dir, str(out_dir), StreamSource(batches=2))
    assert_same_rows(result, run_in_duckdb(name, data_dir))
    state = spark.read.load(f"{out_dir}/checkpoint/windows", "statestore")
    assert result.count() == 159 and state.count() <= 12
