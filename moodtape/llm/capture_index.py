"""A two-level index mapping URLs to the locations of their captures in web archives.

The lower level has one line per capture, sorted by a key with the host labels reversed and split
into compressed blocks. The upper level is a sparse directory of separator keys: the shortest
prefix of each block's first line that sorts after the previous block. A lookup binary-searches the
directory, fetches only the candidate blocks with range reads, and searches within them.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import groupby, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.cluster import get_target_parallelism, collect_aggregates
from moodtape.llm.member_files import MemberReader, MemberWriter, resolve_folder_uri

BLOCK_LINES = 256
# Block size scales with the total key size to keep the directory roughly within this limit.
DIRECTORY_BYTES = 32 << 20
_BLOCK_LOCATION_BYTES = 250

_DIRECTORY_SCHEMA = "separator binary, file string, offset long, length long"
_URL_PARTS = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
)


def url_key(url: Column | str) -> Column:
    """The sort key of a URL: `http://www.Example.com/a?y=2&x=1#top` gives `com,example)/a?x=1&y=2`.

    Case, scheme, user, `www.`, default ports and fragment are ignored, and parameters are sorted.
    A null URL has the key of an empty one, `)/`.
    """
    cleaned = F.regexp_replace(
        F.lower(F.trim(F.coalesce(url, F.lit("")))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(cleaned, _URL_PARTS, part) for part in (1, 2, 3, 4)
    )
    labels = F.split(F.regexp_replace(host, r"^www\d*\.", ""), r"\.")
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(labels), ","),
        F.regexp_replace(port, "^:(80|443)$", ""),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)),
    )


def find_blocks_by_prefix(separators: list[bytes], prefix: bytes) -> range:
    """Return candidate blocks for `prefix`. 0xff is a safe upper bound, as UTF-8 never uses it."""
    first = max(bisect_right(separators, prefix) - 1, 0)
    return range(first, bisect_left(separators, prefix + b"\xff"))


class CaptureIndex:
    """A capture index stored in a folder accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._blocks = resolve_folder_uri(spark, f"{folder}/blocks")
        self._directory = f"{folder}/directory"

    def write(self, entries: DataFrame, block_lines: int = BLOCK_LINES) -> None:
        """Index a materialized DataFrame of distinct `key` and `entry` (single-line text) rows.

        Range partitioning on the full line avoids skew from URLs with very many captures.
        """
        blocks_uri = self._blocks
        total_bytes = (
            collect_aggregates(
                entries, size=F.sum(F.octet_length("key") + _BLOCK_LOCATION_BYTES)
            )["size"]
            or 0
        )
        block_lines = max(block_lines, math.ceil(total_bytes / DIRECTORY_BYTES))

        def write_blocks(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lines = (
                line for batch in record_batches for line in batch["line"].to_pylist()
            )
            directory, prev_line = [], None
            with MemberWriter(blocks_uri, ".cdxj.gz") as writer:
                while block := list(islice(lines, block_lines)):
                    separator = block[0][
                        : len(commonprefix([block[0], prev_line or block[0]])) + 1
                    ]
                    location = writer.write(b"\n".join(block) + b"\n")
                    directory.append({"separator": separator} | location)
                    prev_line = block[-1]
            if directory:
                yield pa.RecordBatch.from_pylist(directory)

        lines = entries.select(
            F.concat_ws(" ", "key", "entry").cast("binary").alias("line")
        )
        partitioned = lines.repartitionByRange(
            get_target_parallelism(self._spark), "line"
        )
        directory = partitioned.sortWithinPartitions("line").mapInArrow(
            write_blocks, _DIRECTORY_SCHEMA
        )
        directory.write.parquet(self._directory)

    def find_keys(self, keys: DataFrame) -> DataFrame:
        """Return `key` and `entry` for all index lines that exactly match a `key` in `keys`."""
        return self.find_prefixes(
            keys.select(F.concat("key", F.lit(" ")).alias("prefix"))
        )

    def find_prefixes(self, prefixes: DataFrame) -> DataFrame:
        """Return `key` and `entry` for each `prefix` match, e.g. `com,example` for a domain."""
        blocks_uri = self._blocks
        directory = (
            self._spark.read.schema(_DIRECTORY_SCHEMA)
            .parquet(self._directory)
            .toArrow()
        )
        directory_bc = self._spark.sparkContext.broadcast(
            directory.sort_by("separator").to_pydict()
        )

        @F.arrow_udf("array<int>")
        def search_directory(batch: pa.Array) -> pa.Array:
            block_ranges = [
                find_blocks_by_prefix(directory_bc.value["separator"], prefix)
                for prefix in batch.to_pylist()
            ]
            return pa.array(map(list, block_ranges), pa.list_(pa.int32()))

        def search_blocks(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            requests = (row for batch in record_batches for row in batch.to_pylist())
            with MemberReader(blocks_uri) as reader:
                for block, block_requests in groupby(
                    requests, lambda row: row["block"]
                ):
                    location = [
                        directory_bc.value[name][block]
                        for name in ("file", "offset", "length")
                    ]
                    lines, matches = reader.read(*location).splitlines(), []
                    for row in block_requests:
                        start, end = row["prefix"], row["prefix"] + b"\xff"
                        matches += lines[
                            bisect_left(lines, start) : bisect_left(lines, end)
                        ]
                    yield pa.record_batch([pa.array(matches, pa.string())], ["line"])

        distinct_prefixes = (
            prefixes.select(F.col("prefix").cast("binary")).dropna().distinct()
        )
        requests = distinct_prefixes.withColumn(
            "block", F.explode_outer(search_directory("prefix"))
        ).dropna()
        by_block = requests.repartition(get_target_parallelism(self._spark), "block")
        lines = by_block.sortWithinPartitions("block").mapInArrow(
            search_blocks, "line string"
        )
        parts = F.split("line", " ", 2)
        return lines.select(parts[0].alias("key"), parts[1].alias("entry"))
