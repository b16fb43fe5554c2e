"""Tests for CSV folders and the JSON feed. The posts and malformed lines are synthetic."""

import csv
import io
import random
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from moodtape import schemas
from moodtape.cluster import session_settings
from moodtape.errors import StudyError
from moodtape.plans.collection.jobs import ingest_post_feed
from moodtape.plans.files import jobs
from moodtape.plans.sentiment.jobs import build_sentiment
from moodtape.sources import csv_folder, feed, formats
from moodtape.sources.inputs import Inputs
from tests import awkward_data
from tests.support import (
    assert_same_rows,
    run_in_duckdb,
    day,
    to_sorted_pandas,
    report_rows,
    utc,
)


def parse_posts_with_csv_module(name: str, content: str) -> list[tuple]:
    """Parse a post file with Python's csv module to get the reference rows."""
    _, asset, period = name.removesuffix(".csv").split("_", 2)
    rows = []
    for record in csv.DictReader(io.StringIO(content, newline="")):
        values = {field: record.get(field) or None for field in schemas.POST_FIELDS}
        for field in ("score", "num_comments"):
            values[field] = (
                int(values[field])
                if re.fullmatch(r"-?\d+", values[field] or "")
                else None
            )
        timestamp_match = re.fullmatch(
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", values["created_utc"] or ""
        )
        values["created_utc"] = utc(timestamp_match[0]) if timestamp_match else None
        rows.append((asset, period, *values.values()))
    return rows


@pytest.fixture
def folder(tmp_path):
    """Write the edge-case dataset's archived CSV files to a temporary folder."""
    path = tmp_path / "study files"
    path.mkdir()
    for name, content in awkward_data.CSV_FILES:
        (path / name).write_bytes(content.encode())
    return path


def test_archived_post_import_matches_csv_module(spark, sample_dir):
    files = pq.read_table(f"{sample_dir}/csv_files.parquet").to_pylist()
    post_files = [
        file.values() for file in files if file["file_name"].startswith("posts_")
    ]
    expected = [
        row for file in post_files for row in parse_posts_with_csv_module(*file)
    ]
    assert expected
    assert_same_rows(jobs.import_post_files(spark, sample_dir), expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_folder_import_preserves_post_text_exactly(spark, folder, line_end):
    rng = random.Random(1)
    fragments = [*'",\r\n\\ \t\0\xe9\U0001f680\u2028', "\r\n", "null", "NaN"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(400)]
    texts.append('a "long",\r\ntext ' * 50_000)
    with open(
        folder / "posts_A+B_spring 50%_24.csv", "w", newline="", encoding="utf-8"
    ) as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(["title", "extra", "score", "created_utc", "id", "selftext"])
        writer.writerows(
            [text, text, -3, "2024-02-29 23:59:59", "x", text] for text in texts
        )
        writer.writerows([[], ["", "", "2.5", "2023-02-29 00:00:00", "short"]])
    key = ("A+B", "spring 50%_24")
    created_utc = utc("2024-02-29 23:59:59")
    expected = [(*key, "x", text, text, -3, None, created_utc, None) for text in texts]
    expected.append((*key, "short", *[None] * 6))
    assert_same_rows(jobs.import_post_files(spark, "", folder=str(folder)), expected)


@pytest.mark.parametrize("split_bytes", [150, 1 << 20])
def test_post_file_split_read_matches_whole_file_read(spark, tmp_path, split_bytes):
    rng = random.Random(2)
    fragments = ['"', '"', '""', ",", ',"', "\n", "\r\n", "a", "b c"]
    bodies = ["".join(rng.choices(fragments, k=250)) + "\n" for _ in range(8)]
    bodies.append('1,"' + "a cell over many splits\n\n" * 30 + '",x\n2,last')
    bodies.append('1,"two\nlines","never closed\n' + "2,an ordinary record\n" * 30)
    files = {
        f"posts_A_{n}.csv": f"id,title,selftext\r\n{body}"
        for n, body in enumerate(bodies)
    }
    files["posts_B_p.csv"] = '\ufeff"' + "a long name\n" * 30 + '",title,id\nx,y,z\n'
    files |= {
        "posts_C_p.csv": "",
        "posts_D_p.csv": "id,title",
        "posts_E.csv": "id\n1\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    whole_file_df = csv_folder.parse_post_files(
        spark.createDataFrame(files.items(), schemas.CSV_FILES_SCHEMA)
    )
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        split_df = csv_folder.read_post_folder(spark, str(tmp_path))
    assert_same_rows(split_df, whole_file_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_table_split_read_matches_whole_file_read(spark, tmp_path, line_end):
    rng, fragments = random.Random(3), [*'",\n\\ \t\xe9#', "\r\n", "null"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(300)]
    with open(tmp_path / "part.csv", "w", newline="", encoding="utf-8") as file:
        rows = [
            ["title", "x", "score", "id"],
            *([t, "x", n, t] for n, t in enumerate(texts)),
            [],
        ]
        csv.writer(file, lineterminator=line_end).writerows(rows)
    args = spark, str(tmp_path), "id string, title string, score bigint"
    whole_file_df = formats.read_csv(*args)
    assert_same_rows(
        whole_file_df, [(text or None, text or None, n) for n, text in enumerate(texts)]
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        split_df = formats.read_csv(*args)
    assert_same_rows(split_df, whole_file_df)

    (tmp_path / "other.csv").write_text("id,x,score,title\na,x,1,b\n")
    with pytest.raises(StudyError, match="different headers"):
        formats.read_csv(*args)


def test_read_csv_allows_unnamed_index_column(spark, tmp_path):
    pd.DataFrame({"id": ["a", "b"], "score": [1, 2]}).to_csv(
        path := f"{tmp_path}/scores.csv"
    )
    assert_same_rows(
        formats.read_csv(spark, path, "id string, score bigint"), [("a", 1), ("b", 2)]
    )


def test_quote_in_unquoted_field_is_literal(spark):
    content = '\ufeffid,title\n1,a 5" disk\n2,lone\rreturn\n3,"last"'
    files = spark.createDataFrame(
        [("posts_A_p.csv", content)], schemas.CSV_FILES_SCHEMA
    )
    expected = [("1", 'a 5" disk'), ("2", "lone\rreturn"), ("3", "last")]
    assert_same_rows(csv_folder.parse_post_files(files).select("id", "title"), expected)


@pytest.mark.parametrize(
    "job", [jobs.list_assets, jobs.import_price_files, jobs.load_folder_series]
)
def test_folder_read_matches_archive_read(spark, awkward_dir, folder, job):
    assert_same_rows(
        job(spark, "", folder=str(folder)), run_in_duckdb(job.__name__, awkward_dir)
    )


def test_unusable_price_files_are_reported(spark, awkward_dir, tmp_path, caplog):
    jobs.import_price_files(spark, awkward_dir, str(tmp_path))
    jobs.load_folder_series(spark, awkward_dir, str(tmp_path))
    unreadable = [("eee_prices.csv", "no_date_column"), ("fff_prices.csv", "empty")]
    assert report_rows(spark, tmp_path, "unreadable_price_files") == unreadable
    reasons = {
        row[0]: row[2] for row in report_rows(spark, tmp_path, "without_price_file")
    }
    assert reasons == {
        "DDD": "missing",
        "EEE": "no_date_column",
        "FFF": "empty",
        "GGG": "missing",
    }
    assert "eee_prices.csv, no_date_column" in caplog.text


def test_dashboard_export_round_trips_and_overwrites_stale_files(
    spark, awkward_dir, tmp_path
):
    dashboard_dir = tmp_path / "my \xe9xport" / "dashboard"
    dashboard_dir.mkdir(parents=True)
    (dashboard_dir / "ccc_prices.csv").write_text("stale")
    (dashboard_dir / "notes.txt").write_text("not ours")
    exported = jobs.export_dashboard_files(
        spark, awkward_dir, str(dashboard_dir.parent)
    )
    manifest = to_sorted_pandas(exported, "asset")
    assert {path.name for path in dashboard_dir.iterdir()} == {
        *manifest.file_name,
        "notes.txt",
    }
    assert report_rows(spark, dashboard_dir.parent, "not_exported") == [
        ("d-d",),
        ("stranger",),
    ]

    header_rows = list(
        csv.reader((dashboard_dir / "ccc_prices.csv").read_text().splitlines())
    )[:2]
    assert header_rows == [
        ["Date", "Close", "High", "Low", "Open", "Volume"],
        ["", *['T2,"x"'] * 5],
    ]
    for name, skiprows, query_name in (
        ("ccc_prices.csv", [1], "build_prices"),
        ("daily_sentiment_CCC_full.csv", [], "merge_periods"),
    ):
        actual = pd.read_csv(
            dashboard_dir / name, skiprows=skiprows, float_precision="round_trip"
        )
        rows = to_sorted_pandas(run_in_duckdb(query_name, awkward_dir), "date").query(
            "asset == 'CCC'"
        )
        expected = (
            rows.drop(columns="asset").astype({"date": str}).reset_index(drop=True)
        )
        pd.testing.assert_frame_equal(
            actual.rename(columns=str.lower), expected, check_exact=True
        )


def test_dashboard_export_supports_hadoop_only_filesystem(spark, awkward_dir, tmp_path):
    viewfs_dir = tmp_path / "store"
    local_dir = tmp_path / "mount"
    (viewfs_dir / "dashboard").mkdir(parents=True)
    (viewfs_dir / "dashboard" / "ccc_prices.csv").write_text("stale")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./out", viewfs_dir.as_uri()
    )
    manifest = jobs.export_dashboard_files(spark, awkward_dir, str(local_dir))
    for _ in range(2):
        exported = jobs.export_dashboard_files(
            spark, awkward_dir, "viewfs://exports/out"
        )
        assert_same_rows(exported, manifest)
    actual, expected = (
        {path.name: path.read_bytes() for path in root.glob("dashboard/*.csv")}
        for root in (viewfs_dir, local_dir)
    )
    assert actual == expected and not list(viewfs_dir.glob("dashboard/_draft*"))


def test_reads_json_csv_and_tsv_input_tables(spark, tmp_path):
    files = {
        "assets.json": '{"asset": "A", "subreddits": ["hub"], "keywords": ["aaa"], "more": 1}',
        "study_periods.csv": "priority,period,end_date,start_date\n,all,2025-01-01,2024-01-01\n",
        "word_lists.csv": "token,list_name\nnot,negator\n",
        "lexicon.tsv": 'good\t2.0\t0.9\t[2, 1]\n"-(\t-1.5\nbad\t-2.5\n',
        "posts.csv": (
            "extra,id,title,selftext,score,num_comments,created_utc,subreddit,fetched_at\n"
            'x,p,"AAA, ""really""\\","not\ngood",1,2,2024-08-01 23:30:00,hub,1722556800\n'
            "x,q,aaa bad,,,,1722556800.0,hub,2024-08-02T02:00:00+02:00\n"
        ),
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    expected = [("A", "all", day(1), 1, -0.357), ("A", "all", day(2), 1, -0.5423)]
    assert_same_rows(build_sentiment(spark, str(tmp_path)), expected)
    fetch_times = (
        Inputs(spark, str(tmp_path)).table("posts").select("fetched_at").distinct()
    )
    assert_same_rows(fetch_times, [(utc("2024-08-02"),)])


def test_feed_ingestion_reconciles_line_counts_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        posts = ingest_post_feed(spark, awkward_dir, str(tmp_path))
    lines = to_sorted_pandas(run_in_duckdb("feed_lines", awkward_dir), "line_id")
    counts = {
        outcome: int(n) for outcome, n in report_rows(spark, tmp_path, "line_counts")
    }
    assert sum(counts.values()) == len(lines) and counts["accepted"] == posts.count()

    payloads = to_sorted_pandas(
        pq.read_table(f"{awkward_dir}/post_feed.parquet"), "line_id"
    ).payload
    rejected = lines.assign(payload=payloads).query("status != 'accepted'")
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).drop("fetched_at")
    assert_same_rows(quarantine, rejected[["line_id", "payload", "status"]].to_numpy())


def test_feed_parser_requires_strict_json(spark):
    valid_fields = '"id": "a", "subreddit": "s", "created_utc": 1e3'
    expected = {
        f"{{{valid_fields}}}": "accepted",
        f'{{{valid_fields}, "more": {{"k": 1, "k": 2}}, "score": 1e999}}': "accepted",
        f"{{{valid_fields},}}": "malformed",
        f"{{{valid_fields}, 'quoted': 1}}": "malformed",
        f'{{{valid_fields}, "score": NaN}}': "malformed",
        f'{{{valid_fields}, "score": 01}}': "malformed",
        f'{{{valid_fields}, "more": "raw\ttab"}}': "malformed",
        f'{{{valid_fields}}}, {{"id": 1}}] junk': "malformed",
        '{"id": "a", "subreddit": "s", "created_utc": 1e999}': "bad_time",
        "{}": "no_id",
    }
    rows = [(n, utc("2024-01-01"), payload) for n, payload in enumerate(expected)]
    parsed = feed.parse_lines(spark.createDataFrame(rows, schemas.POST_FEED_SCHEMA))
    assert to_sorted_pandas(parsed, "line_id").status.tolist() == list(
        expected.values()
    )
