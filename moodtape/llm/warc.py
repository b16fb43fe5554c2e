"""Write pages to WARC 1.1 archives with a capture index, and read them back by URL.

An archive folder contains `records/`, with `.warc.gz` files of one gzip member per record, and
`index/` (see `capture_index`). Files are published to `records/` only after Spark commits their
task; output from failed attempts stays in `_drafts/`. The index's directory is written last, so an
archive that can be opened is complete.
"""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from moodtape.cluster import get_target_parallelism
from moodtape.errors import StudyError
from moodtape.llm.batches import SLICE_BYTES
from moodtape.llm.capture_index import BLOCK_LINES, CaptureIndex, url_key
from moodtape.llm.corpus import broadcast_if_small, text_digest
from moodtape.llm.member_files import (
    MemberReader,
    MemberWriter,
    resolve_folder_uri,
    publish,
)
from moodtape.operators.joins import salted_join
from moodtape.sources import filesystem, scratch

_LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
_ENTRY_SCHEMA = f"url string, place {_LOCATION_TYPE}, original {_LOCATION_TYPE}"
_CAPTURE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "place": pa.struct(
            {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
        ),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)
# Records in the same byte range of this size within a file are read by the same task.
_READ_SPAN_BYTES = 1 << 20


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _format_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _format_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Return a page's header fields and serialised record. Revisits omit the HTTP payload."""
    payload = page["payload"]
    original = page["original"]
    digest = hashlib.sha1(payload).hexdigest()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d\r\n\r\n" % len(payload)
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return fields, f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC header fields and HTTP payload."""
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _build_page_row(url: str | None, fields: dict[str, str], payload: bytes) -> dict:
    if fields["WARC-Payload-Digest"] != f"sha1:{hashlib.sha1(payload).hexdigest()}":
        raise ValueError(
            f"The payload of record {fields['WARC-Record-ID']} fails its digest."
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return dict(
        zip(
            _RECORD_SCHEMA.names,
            (page_id, url, fields["WARC-Type"], refers_to, payload),
        )
    )


def _resolve_revisit_targets(
    pages: DataFrame, min_bytes: int, materialize: scratch.Materializer
) -> DataFrame:
    """Return page payloads, with `original` set to the page that each duplicate revisits.

    Duplicates are detected by digest alone, to avoid shuffling identical payloads to one task.
    """
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
        text_digest("html").alias("digest"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("id_text"),
    )
    candidates = materialize(
        hashed_pages.where(F.length("payload") >= min_bytes).drop("payload")
    )
    digest_groups = candidates.groupBy("digest").agg(
        F.count("*").alias("n"), F.max(F.struct("page_id", "url")).alias("original")
    )
    digest_groups = materialize(digest_groups.where("n > 1"))
    group_sizes = digest_groups.select("digest", "n")
    duplicates = salted_join(
        candidates, digest_groups, "digest", sizes=group_sizes, salt_by="page_id"
    )
    revisits = duplicates.where(~F.col("page_id").eqNullSafe(F.col("original.page_id")))
    revisits = materialize(revisits.select("digest", "id_text", "original").distinct())
    return hashed_pages.join(
        broadcast_if_small(revisits), ["digest", "id_text"], "left"
    )


def _build_index_entries(captures: DataFrame) -> DataFrame:
    """Build each capture's index key and entry. Revisits also store their original's location."""
    responses = captures.where(F.col("refers_to").isNull())
    originals = (
        responses.groupBy("record_id").agg(F.min("place")).toDF("refers_to", "original")
    )
    revisits = captures.where(F.col("refers_to").isNotNull())
    resolved = salted_join(revisits, originals, "refers_to", salt_by="place")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        url_key("url").alias("key"),
        F.to_json(F.struct("url", "place", "original")).alias("entry"),
    )


class WebArchive:
    """An indexed WARC archive in a folder accessible to all executors.

    Fetch methods return one row per record: `page_id`, `url`, `record_type`, `refers_to` (a
    revisit's original `page_id`) and the full `payload`, verified against the record's digest.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._records = resolve_folder_uri(spark, f"{self._folder}/records")
        self._index = CaptureIndex(spark, f"{self._folder}/index")

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 1000,
        captured_at: datetime | None = None,
        file_bytes: int = 1 << 30,
        block_lines: int = BLOCK_LINES,
    ) -> None:
        """Write one record per row of `pages` (`page_id`, `url`, `html`). The folder must be new.

        Identical payloads of at least `min_revisit_bytes` are deduplicated: the highest `page_id`
        becomes the response and the rest become revisits. Null html gives an empty payload, null
        ids sort lowest, and null URLs are written as `about:blank`. Duplicate rows give duplicate
        records. Empty input gives an empty archive. Memory must fit a few full copies of a page.
        """
        if filesystem.list_names(self._spark, self._folder):
            raise StudyError(
                f"{self._folder} is not empty. Write each archive to a new folder."
            )
        staging_uri = resolve_folder_uri(self._spark, f"{self._folder}/_drafts")
        date = f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

        def write_records(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with MemberWriter(staging_uri, ".warc.gz", file_bytes) as writer:
                for batch in record_batches:
                    captures = []
                    for row in batch.to_struct_array():
                        fields, record = _format_record(page := row.as_py(), date)
                        ids = fields["WARC-Record-ID"], fields.get("WARC-Refers-To")
                        capture = (page["url"], *ids, writer.write(record))
                        captures.append(dict(zip(_CAPTURE_SCHEMA.names, capture)))
                    yield pa.RecordBatch.from_pylist(captures, _CAPTURE_SCHEMA)

        with scratch.temporary_tables(self._spark) as materialize:
            resolved_pages = _resolve_revisit_targets(
                pages, min_revisit_bytes, materialize
            )
            resolved_pages = resolved_pages.select(
                "page_id", "url", "payload", "original"
            )
            captures = materialize(
                resolved_pages.mapInArrow(
                    write_records, from_arrow_schema(_CAPTURE_SCHEMA)
                )
            )
            publish(captures.select("place.file"), staging_uri, self._records)
            self._index.write(materialize(_build_index_entries(captures)), block_lines)

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return the records whose URL key matches that of any `url` in `urls`, once each."""
        return self._read(
            self._index.find_keys(urls.select(url_key("url").alias("key")))
        )

    def fetch_prefixes(self, prefixes: DataFrame) -> DataFrame:
        """Return the records whose keys start with each distinct `prefix`; "" matches all."""
        return self._read(self._index.find_prefixes(prefixes))

    def _read(self, entries: DataFrame) -> DataFrame:
        records_uri = self._records

        def read_records(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pages, buffered_bytes = [], 0
            with MemberReader(records_uri) as reader, MemberReader(
                records_uri
            ) as original_reader:
                read_original = lru_cache(8)(original_reader.read)
                for entry in (
                    row for batch in record_batches for row in batch.to_pylist()
                ):
                    fields, payload = _parse_record(reader.read(**entry["place"]))
                    if entry["original"]:
                        _, payload = _parse_record(read_original(**entry["original"]))
                    pages.append(_build_page_row(entry["url"], fields, payload))
                    buffered_bytes += len(payload) + entry["place"]["length"]
                    if buffered_bytes > SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(pages, _RECORD_SCHEMA)
                        pages, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(pages, _RECORD_SCHEMA)

        locations = entries.select(
            F.from_json("entry", _ENTRY_SCHEMA).alias("entry")
        ).select("entry.*")
        offset_bucket = F.floor(F.col("place.offset") / _READ_SPAN_BYTES)
        partitioned = locations.repartition(
            get_target_parallelism(self._spark), "place.file", offset_bucket
        )
        return partitioned.sortWithinPartitions("place").mapInArrow(
            read_records, from_arrow_schema(_RECORD_SCHEMA)
        )
