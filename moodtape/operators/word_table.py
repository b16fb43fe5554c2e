"""Token lookups against a word table, using an inline expression or a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.functions.arrays import build_literal_lookup
from moodtape.operators.joins import salted_join
from moodtape.sources import scratch

MAX_INLINE_WORDS = 100_000


class WordTable:
    """A lookup table keyed by a unique `token` column; the other columns form each token's entry.

    Lexicons and lemma lists are small and don't grow with post volume, so a table of up to
    `max_inline` words is inlined as a literal expression and lookups need no shuffle. A larger
    table is joined to the exploded words instead, with the same result. Both strategies evaluate
    the input texts only once.
    """

    def __init__(self, table: DataFrame, max_inline: int = MAX_INLINE_WORDS) -> None:
        fields = [name for name in table.columns if name != "token"]
        self._entries = table.select("token", F.struct(*fields).alias("entry"))
        rows = self._entries.limit(max_inline + 1).collect()
        self._entry_of = None
        if len(rows) <= max_inline:
            entry_type = self._entries.schema["entry"].dataType.simpleString()
            self._entry_of = build_literal_lookup(
                {token: entry.asDict() for token, entry in rows}, entry_type
            )

    def look_up(self, texts: DataFrame, words: Column, output_column: str) -> DataFrame:
        """Add an array column with the entry for each of `words`, or null for unmatched words."""
        if self._entry_of is None:
            return self._join(texts, words, output_column)
        return texts.withColumn(output_column, F.transform(words, self._entry_of))

    def _join(self, texts: DataFrame, words: Column, output_column: str) -> DataFrame:
        # Materialize the rows to keep their IDs stable and avoid repeated scans in chained lookups.
        temp_columns = {"_words": words, "_row": F.monotonically_increasing_id()}
        rows = scratch.store(texts.withColumns(temp_columns))
        exploded = rows.select("_row", F.posexplode("_words").alias("place", "token"))
        joined = salted_join(
            exploded, self._entries, "token", how="left", salt_by="_row"
        )
        ordered_entries = F.sort_array(F.collect_list(F.struct("place", "entry")))[
            "entry"
        ]
        default_entries = F.when(F.col("_words").isNotNull(), F.array())
        return (
            rows.withColumn("_words", default_entries)
            .join(
                joined.groupBy("_row").agg(ordered_entries.alias(output_column)),
                "_row",
                "left",
            )
            .withColumn(output_column, F.coalesce(output_column, "_words"))
            .drop("_words", "_row")
        )
