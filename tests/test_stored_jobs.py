"""Tests for persisted job outputs, including reruns and recovery from interruptions."""

import logging
import shutil
from datetime import date
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from moodtape import schemas
from moodtape.cluster import SESSION_SETTINGS, session_settings
from moodtape.config import Setting
from moodtape.errors import StudyError
from moodtape.plans import shared
from moodtape.plans.analysis.jobs import correlation_report
from moodtape.plans.collection.jobs import upsert_posts
from moodtape.plans.modelling.study import posts_to_backtest
from moodtape.plans.prices.jobs import build_prices, upsert_price_bars
from moodtape.plans.sentiment import jobs
from moodtape.plans.text.jobs import score_posts
from moodtape.sources.batches import split_into_fetch_spans
from moodtape.sources.inputs import Inputs
from moodtape.sources.outputs import FOLDER_PER_ASSET
from moodtape.stores.history import BarStore, PostStore
from tests import awkward_data
from tests.support import (
    Stopped,
    assert_same_rows,
    run_in_duckdb,
    to_sorted_pandas,
    report_rows,
    stop_before_publishing,
    write_study,
    write_table,
)


def data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_build_sentiment_writes_tables_and_reports_idempotently(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        daily = to_sorted_pandas(
            jobs.build_sentiment(spark, awkward_dir, str(tmp_path)), "date"
        )
    scored = spark.read.parquet(str(tmp_path / "scored_posts"))
    added_columns = {"asset", "period", "full_text", "clean_text", "sentiment", "date"}
    assert set(scored.columns) == {*schemas.POST_FIELDS, *added_columns}
    assert (
        scored.count()
        == daily.n_posts.sum()
        == run_in_duckdb("route_posts", awkward_dir).num_rows
    )

    day_counts = daily.groupby(["asset", "period"]).size()
    days_written = report_rows(spark, tmp_path, "days_written")
    assert {row[:2]: int(row[2]) for row in days_written} == day_counts.to_dict()
    asset_periods = {
        (a[0], p[0]) for a in awkward_data.ASSETS for p in awkward_data.PERIODS
    }
    assert set(report_rows(spark, tmp_path, "without_posts")) == asset_periods - set(
        day_counts.index
    )


def test_build_prices_supports_date_range_and_partitioning_by_asset(
    spark, awkward_dir, tmp_path
):
    build_prices(spark, awkward_dir, str(tmp_path))
    start, end = date(2025, 1, 1), date(2025, 2, 1)
    with session_settings(spark, {FOLDER_PER_ASSET: "true"}):
        january_prices = build_prices(spark, awkward_dir, str(tmp_path), start, end)
    all_prices = run_in_duckdb("build_prices", awkward_dir).to_pylist()
    assert_same_rows(
        january_prices,
        [row.values() for row in all_prices if start <= row["date"] < end],
    )
    assert (tmp_path / "prices" / "asset=AAA").is_dir()
    skipped_assets = [
        asset for asset, _ in report_rows(spark, tmp_path, "without_prices")
    ]
    assert skipped_assets == ["FFF", "GGG", "HHH"]


def test_merged_series_are_clustered_by_asset_and_sorted_by_date(
    spark, awkward_dir, tmp_path, caplog
):
    jobs.merge_periods(spark, awkward_dir, str(tmp_path))
    assert "Period empty has no data" in caplog.text
    file_dfs = [
        pq.read_table(path).to_pandas()
        for path in data_files(tmp_path / "merged_sentiment")
    ]
    assert (
        sum(df.asset.nunique() for df in file_dfs)
        == pd.concat(file_dfs).asset.nunique()
    )
    assert all(
        df.set_index(["asset", "date"]).index.is_monotonic_increasing for df in file_dfs
    )


def test_stored_series_are_joined_and_windowed_without_shuffle(
    spark, awkward_dir, tmp_path, capsys
):
    out_dir = f"{tmp_path}/it's 50% out"
    jobs.build_sentiment(spark, awkward_dir, out_dir)
    build_prices(spark, awkward_dir, out_dir)
    paths = f"{out_dir}/daily_sentiment", f"{out_dir}/prices"
    conf_key = "spark.sql.requireAllClusterKeysForCoPartition"
    settings = {
        conf_key: SESSION_SETTINGS[conf_key],
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        features_df = shared.load_archive_features(Inputs(spark, awkward_dir), *paths)
        features_df.explain()
        assert_same_rows(features_df, run_in_duckdb("post_features", awkward_dir))
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Window" in plan and "Exchange" not in plan
    assert not spark.catalog.listTables()


def test_merge_writes_nothing_when_no_listed_period_has_data(spark, tmp_path):
    archive = [("A", "unmerged", date(2025, 3, 1), 0.5)]
    data_dir = write_study(
        tmp_path, study_periods=awkward_data.PERIODS, sentiment_archive=archive
    )
    assert jobs.merge_periods(spark, data_dir, str(tmp_path / "out")).isEmpty()
    assert not (tmp_path / "out").exists()


def test_downstream_jobs_read_upstream_output_tables(
    spark, awkward_dir, tmp_path, caplog
):
    out_dir = str(tmp_path)
    with caplog.at_level(logging.INFO, "moodtape"):
        n_posts = score_posts(spark, awkward_dir, out_dir).count()
        daily = jobs.aggregate_daily_sentiment(
            spark, "", out_dir, f"{out_dir}/all_scored_posts"
        )
    expected = to_sorted_pandas(
        run_in_duckdb("aggregate_daily_sentiment", awkward_dir), "date"
    )
    assert_same_rows(daily, expected.to_numpy())
    assert (
        f"Scored {n_posts} posts" in caplog.text
        and f"Wrote {len(expected)} days" in caplog.text
    )
    (csv_path,) = (tmp_path / "market_sentiment").glob("*.csv")
    expected_csv = expected[["date", "avg_sentiment"]].astype({"date": str})
    pd.testing.assert_frame_equal(pd.read_csv(csv_path), expected_csv)

    jobs.build_sentiment(spark, awkward_dir, out_dir)
    jobs.merge_periods(
        spark, awkward_dir, out_dir, sentiment_path=f"{out_dir}/daily_sentiment"
    )
    build_prices(spark, awkward_dir, out_dir)
    report = correlation_report(
        spark, awkward_dir, out_dir, f"{out_dir}/merged_sentiment", f"{out_dir}/prices"
    )
    assert_same_rows(report, run_in_duckdb("posts_to_correlation", awkward_dir))
    with pytest.raises(StudyError, match="lacks the columns"):
        correlation_report(
            spark, awkward_dir, out_dir, sentiment_path=f"{out_dir}/prices"
        )


def test_rebuild_period_overwrites_only_its_partition(spark, awkward_dir, tmp_path):
    jobs.build_sentiment(spark, awkward_dir, str(tmp_path))
    files_before = data_files(tmp_path)
    stored = to_sorted_pandas(
        jobs.rebuild_period(spark, awkward_dir, str(tmp_path), "007"), "date"
    )
    assert {path.parent.name for path in files_before ^ data_files(tmp_path)} == {
        "period=007"
    }
    assert set(stored.period[stored.rebuilt]) == {"007"}

    no_posts_dir = write_study(tmp_path / "emptied", study_periods=awkward_data.PERIODS)
    remaining = jobs.rebuild_period(spark, no_posts_dir, str(tmp_path), "007")
    assert_same_rows(remaining, stored[~stored.rebuilt].to_numpy())


def test_refresh_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    raises_stopped = pytest.raises(StreamingQueryException, match="Stopped")
    with stop_before_publishing("00000001.json"), raises_stopped:
        jobs.refresh_daily_sentiment(spark, awkward_dir, str(tmp_path))
    expected = run_in_duckdb("refresh_daily_sentiment", awkward_dir)
    assert set(expected["change"].to_pylist()) == {
        "added",
        "removed",
        "updated",
        "kept",
    }
    for _ in range(2):
        assert_same_rows(
            jobs.refresh_daily_sentiment(spark, awkward_dir, str(tmp_path)), expected
        )


UPSERTS = [
    (upsert_posts, PostStore, "current_posts", "posts"),
    (upsert_price_bars, BarStore, "current_bars", "price_bars"),
]


@pytest.mark.parametrize("job, store_type, name, table", UPSERTS)
def test_interrupted_upsert_leaves_store_readable_and_resumes(
    spark, awkward_dir, tmp_path, job, store_type, name, table
):
    with stop_before_publishing("00000001.json"), pytest.raises(Stopped):
        job(spark, awkward_dir, str(tmp_path))
    df = Inputs(spark, awkward_dir).table(table)
    first_batch_store = store_type(spark, f"{tmp_path}/first")
    first_batch_store.absorb(split_into_fetch_spans(df, 3)[0].of(df))
    assert_same_rows(
        store_type(spark, f"{tmp_path}/{name}").read(), first_batch_store.read()
    )

    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path)), run_in_duckdb(job.__name__, awkward_dir)
    )
    assert store_type(spark, f"{tmp_path}/{name}").table.last_batch() == 2


@pytest.mark.parametrize("job, store_type, name, table", UPSERTS)
def test_upsert_handles_out_of_order_and_duplicate_batches(
    spark, awkward_dir, tmp_path, job, store_type, name, table
):
    store = store_type(spark, f"{tmp_path}/{name}")
    df = Inputs(spark, awkward_dir).table(table)
    spans = split_into_fetch_spans(df, 4)
    for batch_id in (3, 1, 3, 0, 2, 0):
        store.absorb(spans[batch_id].of(df))
    assert_same_rows(store.read(), run_in_duckdb(job.__name__, awkward_dir))


@pytest.mark.parametrize("job, store_type, name, table", UPSERTS)
def test_rewrite_compacts_into_one_directory(
    spark, tiny_dir, tmp_path, job, store_type, name, table
):
    result = job(spark, tiny_dir, str(tmp_path), rewrite=True)
    assert {uri.split("/")[-3] for uri in result.inputFiles()} == {"rewritten"}
    assert_same_rows(result, run_in_duckdb(job.__name__, tiny_dir))


def test_small_batches_cause_no_write_amplification(spark, sample_dir, tmp_path):
    posts = Inputs(spark, sample_dir).table("posts")
    store = PostStore(spark, str(tmp_path))
    bucket = F.pmod(F.xxhash64("id", "fetched_at"), F.lit(300))
    store.absorb(posts.where(bucket >= 30))
    store.table.rewrite()
    files_before = data_files(tmp_path)
    for batch_id in range(30):
        store.absorb(posts.where(bucket == batch_id))
    rows_written = sum(
        pq.read_metadata(path).num_rows for path in data_files(tmp_path) - files_before
    )
    assert rows_written <= posts.where(bucket < 30).count()
    assert_same_rows(store.read(), run_in_duckdb("upsert_posts", sample_dir))


def test_study_resumes_and_reruns_uncommitted_stage(spark, awkward_dir, tmp_path):
    with stop_before_publishing("features/"), pytest.raises(Stopped):
        posts_to_backtest(spark, awkward_dir, str(tmp_path))
    files_before = data_files(tmp_path)
    resumed = posts_to_backtest(spark, awkward_dir, str(tmp_path))
    assert {path.parent.name for path in files_before - data_files(tmp_path)} == {
        "features"
    }
    assert_same_rows(resumed, posts_to_backtest(spark, awkward_dir), tolerance=0)
    assert dict(report_rows(spark, tmp_path, "stage_rows"))["backtest"] == str(
        resumed.count()
    )
    assert ("FFF", "empty") in report_rows(spark, tmp_path, "skipped_assets")

    always_long = Setting(proba_threshold=-1, use_alerts=False)
    long_backtest = posts_to_backtest(
        spark, awkward_dir, str(tmp_path), setting=always_long
    )
    assert set(to_sorted_pandas(long_backtest, "date").position) == {1}


def test_study_validates_inputs_before_running(spark, tmp_path):
    data_dir = write_study(tmp_path / "data")
    write_table(tmp_path / "data" / "lexicon.parquet", "lemmas", [])
    with pytest.raises(
        StudyError, match="lexicon.valence should be double but is missing"
    ):
        posts_to_backtest(spark, data_dir, str(tmp_path / "out"))
    with pytest.raises(StudyError, match="posts is missing"):
        posts_to_backtest(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_study_recomputes_when_an_input_changes(spark, awkward_dir, tmp_path):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "data")
    assert not posts_to_backtest(spark, str(data_dir), str(tmp_path / "out")).isEmpty()
    write_table(data_dir / "price_bars.parquet", "price_bars", [])
    assert posts_to_backtest(spark, str(data_dir), str(tmp_path / "out")).isEmpty()
