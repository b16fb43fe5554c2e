"""Helpers for corpus DataFrames with arbitrary document ids and extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.operators.joins import fits_broadcast

# Broadcasting up to this size is worthwhile to avoid shuffling the corpus.
MAX_BROADCAST_BYTES = 64 << 20


def text_digest(text: Column | str = "text") -> Column:
    """Return the first 128 bits of the text's SHA-256, treating null as an empty string."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame's measured size fits `MAX_BROADCAST_BYTES`.

    This avoids shuffling text when joining it to a corpus. Larger DataFrames need a shuffle join.
    """
    return F.broadcast(keys) if fits_broadcast(keys, MAX_BROADCAST_BYTES) else keys


def _join_on_doc_keys(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    join_keys = ["digest", "id_hash"]
    id_hash = F.xxhash64("doc_id").alias("id_hash")
    keyed_docs = docs.select(
        text_digest().alias("digest"), id_hash, F.struct("*").alias("doc")
    )
    joined = keyed_docs.join(doc_keys.select("digest", id_hash), join_keys, how)
    return joined.dropDuplicates(join_keys).select("doc.*")


def semi_join_docs(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return documents that match `doc_keys` on `doc_id` and `digest`, deduplicated on that key."""
    return _join_on_doc_keys(docs, doc_keys, "left_semi")


def anti_join_docs(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Like `semi_join_docs`, but return the documents with no match in `doc_keys`."""
    return _join_on_doc_keys(docs, doc_keys, "left_anti")


def flatten_doc_struct(rows: DataFrame, new_cols: dict[str, Column]) -> DataFrame:
    """Flatten the `doc` struct and append `new_cols`, replacing fields with the same name.

    Operators nest the caller's columns in that struct to avoid name collisions with their own.
    """
    names = [
        name
        for name in rows.schema["doc"].dataType.names
        if name.lower() not in new_cols
    ]
    new_struct = F.struct(*[column.alias(name) for name, column in new_cols.items()])
    passthrough_cols = [F.col("doc")[name].alias(name) for name in names]
    return rows.select("doc", new_struct.alias("added")).select(
        *passthrough_cols, "added.*"
    )
