"""Test WARC format compatibility and round trips through the capture index."""

import gzip
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from moodtape.errors import StudyError
from moodtape.llm.capture_index import CaptureIndex, find_blocks_by_prefix, url_key
from moodtape.llm.member_files import publish
from moodtape.llm.warc import WebArchive
from tests.llm.support import random_text, table
from tests.support import assert_same_rows

SCHEMA = "page_id long, url string, html string, payload int, digest int, original int"
LARGE, SMALL = "é" * 500, "x" * 999
LONG_URL = "http://example.net/" + "deep/" * 40
PAGES = [
    *[
        (n, f"https://host{n % 7}.example.com/{n}", random_text(n, n))
        for n in range(60)
    ],
    *[(n, "http://example.org/same", LARGE) for n in range(100, 130)],
    *[(n, f"{LONG_URL}{n}", SMALL) for n in range(200, 215)],
    (None, "http://example.org/no-id", LARGE),
    (300, None, None),
    (301, "", ""),
    (302, "not a url\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n\x00😀"),
    (303, "http://example.org/twice", "row"),
    (303, "http://example.org/twice", "row"),
    (304, "http://bücher.example/ä\x85", random_text("long", 800_000)),
]


def expected_records(pages: list[tuple]) -> list[tuple]:
    records = []
    for page_id, url, html in pages:
        metadata = (
            ("revisit", 129) if html == LARGE and page_id != 129 else ("response", None)
        )
        records.append((page_id, url, *metadata, (html or "").encode()))
    return records


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("archive") / "with space"
    WebArchive(spark, str(path)).write(
        table(spark, PAGES, SCHEMA), file_bytes=4000, block_lines=4
    )
    return path


def test_all_pages_round_trip(spark, folder):
    result = WebArchive(spark, str(folder)).fetch(table(spark, PAGES, SCHEMA))
    assert_same_rows(result, expected_records(PAGES))


def test_url_and_prefix_lookups_return_only_matching_records(spark, folder):
    archive = WebArchive(spark, str(folder))
    urls = [
        "HTTPS://www.example.org/same#top",
        f"{LONG_URL}207",
        "https://host1.example.com/1",
    ]
    urls += ["http://a.absent/", "http://example.org/sam", "http://zz.zz/"]
    matches = [page for page in PAGES if page[0] in (1, 207, *range(100, 130))]
    assert_same_rows(
        archive.fetch(table(spark, zip(urls), "url string")), expected_records(matches)
    )
    domain_df = archive.fetch_prefixes(
        table(spark, [("com,example,",)], "prefix string")
    )
    assert_same_rows(domain_df, expected_records(PAGES[:60]))


def read_warc_records(archive_dir: Path) -> list[tuple[dict, bytes]]:
    records = []
    for path in archive_dir.glob("records/*.warc.gz"):
        with gzip.open(path) as stream:
            while version := stream.readline():
                lines = iter(stream.readline, b"\r\n")
                fields = dict(line.decode().rstrip().split(": ", 1) for line in lines)
                block = stream.read(int(fields["Content-Length"]))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                assert re.fullmatch(
                    r"<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"]
                )
                records.append((fields, block))
    return records


def test_index_lookups_match_full_scan(spark, folder):
    records = read_warc_records(folder)
    urls = {url for _, url, _ in PAGES[:105:4]}
    payloads = {
        f["WARC-Record-ID"]: block.split(b"\r\n\r\n", 1)[1] for f, block in records
    }
    expected = [
        (
            int(f["Page-ID"]),
            f["WARC-Type"],
            payloads[f.get("WARC-Refers-To", f["WARC-Record-ID"])],
        )
        for f, _ in records
        if f["WARC-Target-URI"] in urls
    ]
    result = WebArchive(spark, str(folder)).fetch(table(spark, zip(urls), "url string"))
    assert_same_rows(result.select("page_id", "record_type", "payload"), expected)


def test_lookup_with_long_common_prefix_needs_at_most_two_blocks(spark, tmp_path):
    prefix = "org,example)/" + "deep/" * 60
    count = 100_000
    entries = spark.range(count).selectExpr(
        f"concat('{prefix}', id) AS key", "'place' AS entry"
    )
    CaptureIndex(spark, str(tmp_path)).write(entries)
    separators = sorted(pq.read_table(tmp_path / "directory")["separator"].to_pylist())
    block_counts = {
        len(find_blocks_by_prefix(separators, f"{prefix}{n} ".encode()))
        for n in range(count)
    }
    assert len(separators) > 300 and block_counts <= {1, 2}


def test_publish_is_idempotent_and_skips_uncommitted_files(spark, tmp_path):
    for name in ("committed", "abandoned"):
        (tmp_path / name).touch()
    for _ in range(2):
        files = table(spark, [("committed",)] * 3, "file string")
        publish(files, tmp_path.as_uri(), (tmp_path / "records").as_uri())
    assert [path.name for path in tmp_path.glob("records/*")] == ["committed"]


def test_fails_fast_on_filesystem_without_range_reads(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.web.link./out", tmp_path.as_uri()
    )
    with pytest.raises(StudyError, match="range reads"):
        WebArchive(spark, "viewfs://web/out/archive")


def test_files_can_be_read_sequentially_as_standard_warc(folder):
    records = read_warc_records(folder)
    response_ids = {
        f["WARC-Record-ID"] for f, _ in records if f["WARC-Type"] == "response"
    }
    revisits = [(f, block) for f, block in records if f["WARC-Type"] == "revisit"]
    assert len(records) == len(PAGES) and len(revisits) == 30
    assert all(
        f["WARC-Refers-To"] in response_ids and len(block) < 100
        for f, block in revisits
    )


def test_url_key_canonicalises_urls(spark):
    expected_keys = {
        "http://user@WWW2.Example.com:80/A?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "https://a.b.example.org:8080": "org,example,b,a:8080)/",
        " example.com/a b ": "com,example)/a%20b",
        None: ")/",
    }
    urls = table(spark, zip(expected_keys), "url string")
    assert_same_rows(urls.select("url", url_key("url")), expected_keys.items())


def test_empty_archive_returns_no_rows_and_cannot_be_overwritten(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(table(spark, [], SCHEMA))
    assert archive.fetch(table(spark, PAGES[:3], SCHEMA)).count() == 0
    with pytest.raises(StudyError, match="not empty"):
        archive.write(table(spark, PAGES[:3], SCHEMA))


def test_fetch_raises_on_corrupt_record(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    pages = table(spark, PAGES[59:60], SCHEMA)
    archive.write(pages)
    # Simulate corruption by zeroing the end of the file.
    (path,) = tmp_path.glob("records/*.warc.gz")
    path.write_bytes(path.read_bytes()[:-30] + bytes(30))
    with pytest.raises(PythonException):
        archive.fetch(pages).collect()
