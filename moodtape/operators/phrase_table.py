"""Match phrases of any length in tokenized text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.functions.arrays import bind
from moodtape.operators.word_table import WordTable


class PhraseTable:
    """Two-level trie over a table with a unique `phrase` column; the other columns form the entry.

    The first level maps a word to the lengths of the phrases that start with it, and the second
    maps full phrases to their entries. Matching takes two lookups regardless of phrase length, and
    most words need only the first. Both levels are `WordTable`s, so they can be of any size.
    """

    def __init__(self, table: DataFrame) -> None:
        tokens = F.split("phrase", " ")
        lengths_desc = F.sort_array(F.collect_set(F.size(tokens)), asc=False).alias(
            "lengths"
        )
        self._openers = WordTable(
            table.groupBy(tokens[0].alias("token")).agg(lengths_desc)
        )
        self._phrases = WordTable(table.withColumnRenamed("phrase", "token"))

    def find(self, rows: DataFrame, tokens_col: str, into: str) -> DataFrame:
        """Add an array column `into` of all matches: `start`, `length`, `phrase` and `entry`.

        Matches may overlap and are ordered by start position, then by descending length.
        """

        def build_candidate_spans(text: Column) -> Column:
            def build_spans_at(prefix_entry: Column, start: Column) -> Column:
                def build_span(length: Column) -> Column:
                    phrase = F.array_join(
                        F.slice(text[tokens_col], start + 1, length), " "
                    )
                    fields = {"start": start, "length": length, "phrase": phrase}
                    return F.struct(
                        *[value.alias(name) for name, value in fields.items()]
                    )

                n_remaining = F.size(text[tokens_col]) - start
                return F.transform(
                    F.filter(prefix_entry["lengths"], lambda n: n <= n_remaining),
                    build_span,
                )

            return F.flatten(
                F.array_compact(F.transform(text["_openers"], build_spans_at))
            )

        def attach_entry(span: Column, entry: Column) -> Column:
            return F.when(entry.isNotNull(), span.withField("entry", entry))

        with_prefixes = self._openers.look_up(rows, F.col(tokens_col), "_openers")
        with_spans = with_prefixes.withColumn(
            "_spans", bind(F.struct(tokens_col, "_openers"), build_candidate_spans)
        )
        with_entries = self._phrases.look_up(
            with_spans.drop("_openers"), F.col("_spans.phrase"), "_phrases"
        )
        matches = F.array_compact(F.zip_with("_spans", "_phrases", attach_entry))
        return with_entries.withColumn(into, matches).drop("_spans", "_phrases")
