"""Test helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Covers null and duplicate IDs; null, empty and whitespace-only texts; and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (None, "a text without an id"),
    (None, None),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9004, "and its id with another text"),
    (9005, "émoji 😀 no\xa0break\x1cfile\x85next\x00null"),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc digest chunk key score spans found original secrets size".split()
)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from `rows`, coalesced to at most three partitions."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    ).coalesce(3)


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) corpus with extra columns to expose column name collisions."""
    docs = table(spark, rows, "doc_id long, text string")
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def words(seed: object, count: int, vocab_size: int = 100_000) -> list[str]:
    """Generate `count` random words, deterministic for a given seed."""
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocab_size), k=count)
    ]


def random_text(seed: object, count: int, vocab_size: int = 100_000) -> str:
    """Generate a string of `count` space-separated random words."""
    return " ".join(words(seed, count, vocab_size))


def mask_to_spans(mask: Sequence[bool]) -> list[dict]:
    """Return a [start, end) span for each maximal run of True values."""
    padded = [False, *mask, False]
    edges = [i for i in range(len(mask) + 1) if padded[i] != padded[i + 1]]
    return [{"start": start, "end": end} for start, end in zip(edges[::2], edges[1::2])]


def physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, executed or not, without AQE's initial plan section."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
