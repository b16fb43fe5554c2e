"""Read CSV files of any size in parallel, with support for multiline cells.

Spark divides files into input splits at line boundaries, so a task can't know whether its split
starts inside a quoted cell. Each line therefore gets a quote state transition: whether it ends
inside quotes when starting outside them (`if_outside`) or inside them (`if_inside`). Composing the
transitions over each split's lines, then over each file's splits, gives every split's initial
state. Only records at split boundaries are merged across tasks. All others are assembled by the
task that reads them, and their text is never shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodtape.cluster import register_module_by_value, spread
from moodtape.functions import csv_text
from moodtape.operators.joins import broadcast_if_small
from moodtape.sources import filesystem, scratch

register_module_by_value(__name__)

# Maps a record, without its line terminator, to its output columns.
Parser = Callable[[Column], dict[str, Column]]

_SPLIT_KEYS = ["file", "split"]
_LINE_PATTERN = r"[^\r\n]*+(?:\r\n?|\n)"
# Files up to this size are small enough to read as a single row.
_ROW_BYTES = 16 << 20
_SNIFFED_BYTES = 1 << 16
_QUOTE_TRANSITION_SCHEMA = "if_outside boolean, if_inside boolean, closes boolean"
_FRAGMENT_SCHEMA = "number long, at_edge boolean, text binary"


def file_name(uri: Column | str) -> Column:
    """Extract the URL-decoded file name from a URI."""
    return F.url_decode(
        F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    )


def _cumulative_window(keys: list[str], *order_by: Column | str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _ends_inside_quotes(window: WindowSpec, starts_inside: Column) -> Column:
    """Return the quote state after applying the transitions in `window`.

    Start from the last transition whose result is independent of its input, or `starts_inside` if
    there is none, and apply the toggles that follow.
    """
    toggle_count = F.count_if(F.col("if_outside") & ~F.col("if_inside")).over(window)
    is_reset = F.col("if_outside") == F.col("if_inside")
    last_reset = F.last(
        F.when(is_reset, F.col("if_inside").cast("int") + toggle_count), True
    ).over(window)
    return (F.coalesce(last_reset, starts_inside.cast("int")) + toggle_count) % 2 == 1


def _read_text_rows(
    spark: SparkSession, path: str, names: str, strict: bool
) -> DataFrame:
    """Read files as rows of `text` ending in a line terminator, with their `file` and `split`.

    The line separator is LF, unless the file is large and its first bytes show CR-only line
    endings. In both cases the rows concatenate to the same text.
    """
    file_path, cr_delimited_uris = F.col("_metadata.file_path"), []
    if strict:
        listing_df = spark.read.load(path, "binaryFile", pathGlobFilter=names)
        for (uri,) in (
            listing_df.where(F.col("length") > _ROW_BYTES).select(file_path).collect()
        ):
            sample = filesystem.read_first_bytes(spark, unquote(uri), _SNIFFED_BYTES)
            cr_delimited_uris += (
                [uri] if sample.count(b"\r") > sample.count(b"\n") + 1 else []
            )

    def read_with_separator(line_sep: str) -> DataFrame:
        scan_df = spark.read.text(path, lineSep=line_sep, pathGlobFilter=names)
        matched_df = scan_df.where(
            file_path.isin(cr_delimited_uris) == (line_sep == "\r")
        )
        rows_df = matched_df.select(
            file_path, "_metadata.file_block_start", F.concat("value", F.lit(line_sep))
        )
        return rows_df.toDF(*_SPLIT_KEYS, "text")

    return (
        read_with_separator("\n").union(read_with_separator("\r"))
        if cr_delimited_uris
        else read_with_separator("\n")
    )


def _split_lines(rows: DataFrame, strict: bool) -> DataFrame:
    line = F.col("text")
    if strict:
        rows = rows.withColumn(
            "text", F.explode(F.regexp_extract_all(line, F.lit(_LINE_PATTERN), 0))
        )
    return rows.select(
        *_SPLIT_KEYS,
        line.cast("binary").alias("text"),
        csv_text.has_unclosed_quote(line).alias("if_outside"),
        csv_text.has_unclosed_quote(F.concat(F.lit('"'), line)).alias("if_inside"),
        csv_text.closes_quotes(line).alias("closes"),
    )


def _map_splits(
    lines_df: DataFrame, process_split: Callable, columns: str
) -> DataFrame:
    """Apply `process_split` to each split's lines, which must be contiguous and in order."""
    spark_schema = StructType.fromDDL(f"file string, split long, {columns}")
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, should_flush = [], False

        def iter_keyed_lines() -> Iterator[tuple]:
            nonlocal should_flush
            for batch in batches:
                values = [column.to_numpy(False).tolist() for column in batch.columns]
                yield from zip(zip(*values[:2]), zip(*values[2:]))
                should_flush = True

        for split_key, keyed_lines in groupby(iter_keyed_lines(), lambda line: line[0]):
            for row in process_split(line for _, line in keyed_lines):
                # Flush once per input batch to bound the output batch size in rows and bytes.
                if should_flush and rows:
                    yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                    rows, should_flush = [], False
                rows.append(split_key + row)
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return lines_df.mapInArrow(process_partition, spark_schema)


def _compose_transitions(answers: Iterable[tuple]) -> Iterator[tuple]:
    """Compose the quote state transitions of consecutive lines into a single transition."""
    if_outside, if_inside, closes = False, True, False
    for transition in answers:
        if_outside = transition[if_outside]
        if_inside = transition[if_inside]
        closes = closes or transition[2]
    yield if_outside, if_inside, closes


def _resolve_split_quote_states(lines_df: DataFrame) -> DataFrame:
    """Determine whether each split `starts_inside` quotes and a later split could close them."""
    transitions_df = _map_splits(
        lines_df.drop("text"), _compose_transitions, _QUOTE_TRANSITION_SCHEMA
    )
    end_states_df = transitions_df.withColumn(
        "inside",
        _ends_inside_quotes(_cumulative_window(["file"], "split"), F.lit(False)),
    )
    file_window = Window.partitionBy("file")
    last_closing_split = F.max(
        F.when(F.col("closes"), F.col("split")).otherwise(0)
    ).over(file_window)
    return end_states_df.select(
        *_SPLIT_KEYS,
        F.lag("inside", 1, False)
        .over(file_window.orderBy("split"))
        .alias("starts_inside"),
        (F.col("split") < last_closing_split).alias("closes_later"),
    )


def _concat_in_order(*order_by: str) -> Column:
    """Return an aggregate expression that concatenates `text` values sorted by `order_by`."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, "text")))["text"], ""
    )


def _iter_fragment_texts(lines: Iterator[tuple], strict: bool) -> Iterator[bytes]:
    """Yield the previous record's continuation (possibly empty), then this split's own records."""
    first_line = next(lines)
    fragment = []
    unclosed_lines = []
    in_quotes, closes_later = first_line[-2:]
    for text, if_outside, if_inside, closes, _, _ in chain([first_line], lines):
        if in_quotes:
            unclosed_lines.append(text)
            if closes or closes_later:
                fragment.extend(unclosed_lines)
                unclosed_lines.clear()
        elif not (strict and text in (b"\n", b"\r", b"\r\n")):
            yield b"".join(fragment)
            fragment = [text]
        in_quotes = if_inside if in_quotes else if_outside
    yield b"".join(fragment)
    if not strict:
        yield from unclosed_lines


def _build_fragments(lines_df: DataFrame, strict: bool) -> DataFrame:
    """Build each split's record fragments. Fragment `number` 0 continues the previous split."""

    def number_fragments(split_lines: Iterator[tuple]) -> Iterator[tuple]:
        text_pairs = pairwise(chain(_iter_fragment_texts(split_lines, strict), [None]))
        for number, (text, next_text) in enumerate(text_pairs):
            if text:
                yield number, number < 2 or next_text is None, text

    return _map_splits(lines_df, number_fragments, _FRAGMENT_SCHEMA).withColumn(
        "text", F.col("text").cast("string")
    )


def _merge_boundary_fragments(fragments_df: DataFrame) -> DataFrame:
    """Merge fragments into complete records, keyed by the `split` and `number` where they start."""
    record_id = F.count_if(F.col("number") > 0).over(
        _cumulative_window(["file"], "split", "number")
    )
    grouped = fragments_df.withColumn("begun", record_id).groupBy("file", "begun")
    return grouped.agg(
        F.min(F.struct("split", "number")).alias("start"),
        _concat_in_order("split", "number").alias("text"),
    ).select("file", "start.*", "text")


def _line() -> Column:
    """Strip the line terminator, which is always present, from a record's `text`."""
    text = F.col("text")
    return F.left(text, F.length(text) - F.when(text.endswith("\r\n"), 2).otherwise(1))


def _passthrough_parser(line: Column) -> dict[str, Column]:
    return {"line": line}


def _build_numbered_records(
    lines_df: DataFrame, strict: bool, parse: Parser
) -> DataFrame:
    """Assemble lines into parsed records, numbered within each file.

    Records are materialized once, after parsing. Boundary fragments remain raw text until merged.
    """
    is_boundary = F.col("at_edge")
    parsed_columns = parse(F.col("_line"))
    interior_columns = {
        name: F.when(~is_boundary, value) for name, value in parsed_columns.items()
    }
    fragments_df = _build_fragments(lines_df, strict).withColumn("_line", _line())
    fragments_df = fragments_df.withColumns(
        interior_columns | {"text": F.when(is_boundary, F.col("text"))}
    ).drop("_line")
    fragments_df = scratch.store(fragments_df, compression="zstd")
    boundary_df = scratch.store(
        _merge_boundary_fragments(fragments_df.where(is_boundary))
    ).withColumn("_line", _line())
    columns = [*_SPLIT_KEYS, "number", *parsed_columns]
    running_window = _cumulative_window(["file"], "split")
    interior_df = fragments_df.where(~is_boundary).select(columns)
    records_df = interior_df.union(
        boundary_df.withColumns(parsed_columns).select(columns)
    )
    first_record = F.max(F.when(F.col("number") == 1, F.col("_line"))).alias("opening")
    # Include the split in the join key to avoid skew from large files.
    split_counts_df = boundary_df.groupBy(_SPLIT_KEYS).agg(
        F.max("number").alias("n"), first_record
    )
    split_metadata_df = split_counts_df.select(
        *_SPLIT_KEYS,
        (F.sum("n").over(running_window) - F.col("n")).alias("before"),
        F.first("opening").over(running_window).alias("header"),
    )
    split_metadata_df = broadcast_if_small(
        split_metadata_df.withColumn("header", csv_text.parse_cells(F.col("header")))
    )
    record_no = (F.col("before") + F.col("number") - 1).alias("record_no")
    joined_df = records_df.join(split_metadata_df, _SPLIT_KEYS)
    return joined_df.select(
        F.col("file").alias("file_name"), record_no, *parsed_columns, "header"
    )


def read_records(
    spark: SparkSession,
    path: str,
    names: str = "*",
    strict: bool = True,
    parse: Parser = _passthrough_parser,
) -> DataFrame:
    """Read the CSV records of the files under `path` that match the glob `names`.

    Returns `file_name`, `record_no` (0 for the header), the record as `line`, and the file's
    `header` cells. Outside quotes, LF, CRLF or CR ends a record, and empty lines are skipped. A
    record with an unclosed quote is the file's last; it is truncated, but `syntax_fault` still
    reports it.

    If `strict` is false, records are delimited as in `csv_text.split_records`: a lone CR and an
    unclosed quote are ordinary characters, and empty lines count as records.

    `parse` replaces `line` with other columns, which are computed once for all downstream steps.
    """
    lines_df = _split_lines(_read_text_rows(spark, path, names, strict), strict)
    # One row per split is no larger than Spark's own listing, and broadcasting preserves line order.
    records_df = _build_numbered_records(
        lines_df.join(F.broadcast(_resolve_split_quote_states(lines_df)), _SPLIT_KEYS),
        strict,
        parse,
    )
    return records_df.withColumn("file_name", file_name("file_name"))


def parse_archived_records(files_df: DataFrame) -> DataFrame:
    """Parse records like `read_records`, from a DataFrame of `file_name` and `file_text`."""
    text = F.concat(F.ltrim("file_text", F.lit("\N{BYTE ORDER MARK}")), F.lit("\n"))
    rows_df = files_df.select(
        "file_name", F.lit(0), text, F.monotonically_increasing_id()
    )
    rows_df = spread(rows_df.toDF(*_SPLIT_KEYS, "text", "place"), ["file"])
    lines_df = _split_lines(rows_df.sortWithinPartitions("file", "place"), strict=True)
    lines_with_state_df = lines_df.withColumns(
        dict.fromkeys(("starts_inside", "closes_later"), F.lit(False))
    )
    return _build_numbered_records(
        lines_with_state_df, strict=True, parse=_passthrough_parser
    )


def as_cells(line: Column) -> dict[str, Column]:
    """Parse a record into its `cells` and an `ends_in_quotes` flag."""
    return {
        "cells": csv_text.parse_cells(line),
        "ends_in_quotes": csv_text.has_unclosed_quote(line),
    }


def syntax_fault() -> Column:
    """Validate `as_cells` output: return 'open_quote', 'field_count' (header mismatch) or null."""
    has_count_mismatch = F.size("cells") != F.size("header")
    return F.when(F.col("ends_in_quotes"), "open_quote").when(
        has_count_mismatch, "field_count"
    )
