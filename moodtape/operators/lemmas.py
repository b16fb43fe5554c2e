"""Stop word removal and lemmatization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.functions.text import words
from moodtape.operators.word_table import WordTable

PRONOUN = "-PRON-"


def _build_word_table(lemmas: DataFrame, word_lists: DataFrame) -> WordTable:
    stop_flags = word_lists.select(
        "token", (F.col("list_name") == "stop").alias("stop")
    )
    entries = lemmas.select("token", "lemma").unionByName(
        stop_flags, allowMissingColumns=True
    )
    agg_exprs = [F.max(name).alias(name) for name in ("lemma", "stop")]
    return WordTable(entries.groupBy("token").agg(*agg_exprs))


def _is_stop_word(entry: Column) -> Column:
    return entry["stop"].eqNullSafe(True)


def preprocess(
    df: DataFrame, cleaned_text: Column, lemmas: DataFrame, word_lists: DataFrame
) -> DataFrame:
    """Add `kept_text` (cleaned text without stop words) and `lemma_text` (its lemmatized form).

    Each word is looked up once, regardless of part of speech. Pronouns have no lemma and are
    dropped from `lemma_text`.
    """
    word_table = _build_word_table(lemmas, word_lists)
    with_entries = word_table.look_up(
        df.withColumn("_plain", words(cleaned_text)), F.col("_plain"), "_forms"
    )

    def mask_stop_word(word: Column, entry: Column) -> Column:
        return F.when(~_is_stop_word(entry), word)

    def lemmatize(word: Column, entry: Column) -> Column:
        should_keep = ~_is_stop_word(entry) & ~entry["lemma"].eqNullSafe(PRONOUN)
        return F.when(should_keep, F.coalesce(entry["lemma"], word))

    return with_entries.select(
        *df.columns,
        F.array_join(F.zip_with("_plain", "_forms", mask_stop_word), " ").alias(
            "kept_text"
        ),
        F.array_join(F.zip_with("_plain", "_forms", lemmatize), " ").alias(
            "lemma_text"
        ),
    )
