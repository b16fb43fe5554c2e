"""Part-of-speech (POS) tagging and POS-aware lemmatization."""

from collections.abc import Callable, Iterator
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.cluster import register_module_by_value, repartition_small_scan
from moodtape.functions.text import (
    WHITE_SPACE,
    keep_letters_and_whitespace,
    remove_urls,
)
from moodtape.models.tagger import MAX_WORDS, PARTS_OF_SPEECH, TRAINING_ROUNDS, Tagger
from moodtape.models.tokens import (
    CLAUSE_END,
    SUFFIX_PATTERNS,
    Tokens,
    offsets_after_filter,
    tokenize_batches,
)
from moodtape.operators.lemmas import PRONOUN
from moodtape.operators.word_table import MAX_INLINE_WORDS, WordTable
from moodtape.sources import scratch
from moodtape.sources.literals import create_literal_df

register_module_by_value(__name__)

_TAGGED_WORDS_TYPE = "array<struct<word: string, tag: string, lemma: string>>"
_LEMMA_TEXTS_SCHEMA = "pos_tags string, lemma_text string, content_text string"


def _form_by_suffix(word: Column | str) -> Column:
    suffix = F.right(word, F.lit(16))
    forms = [
        F.when(suffix.rlike(f"{pattern}$"), form)
        for form, pattern in SUFFIX_PATTERNS.items()
    ]
    return F.coalesce(*forms, F.lit("plain"))


def _dictionary(lemmas: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Build a lookup table of `lemma`, `form` and `stop` flag for every word in the inputs."""
    is_verb = F.col("token").rlike("(ing|ed)$")
    base_forms = lemmas.select("lemma", F.when(is_verb, "verb").otherwise("base"))
    roles = word_lists.select("token", "list_name").union(base_forms)
    attributes = roles.unionByName(
        lemmas.select("token", "lemma"), allowMissingColumns=True
    )
    per_word = attributes.groupBy("token").agg(
        F.max("lemma").alias("lemma"), F.collect_set("list_name").alias("roles")
    )

    def has_role(*names: str) -> Column:
        return F.arrays_overlap("roles", F.lit(list(names)))

    suffix_form = _form_by_suffix(F.col("token"))
    is_inflected = F.col("lemma") != F.col("token")
    form = (
        F.when(F.col("lemma") == PRONOUN, "pronoun")
        .when(has_role("booster", "dampener"), "degree")
        .when(has_role("stop"), "stop")
        .when(suffix_form.isin("ing", "ed", "s"), suffix_form)
        .when(is_inflected & has_role("verb", "base"), "irregular or base")
        .when(is_inflected, "irregular")
        .when(has_role("verb"), "verb stem")
        .otherwise(suffix_form)
    )
    entries = per_word.withColumns({"form": form, "stop": has_role("stop")})
    return entries.select(
        "token", F.col("token").alias("word"), "lemma", "form", "stop"
    )


def _mark_clause_boundaries(text: Column) -> Column:
    """Return the words of `clean_text`, with a marker in place of clause-ending punctuation."""
    lowered = remove_urls(F.lower(F.coalesce(text, F.lit(""))))
    marked = F.regexp_replace(
        lowered, rf"[.,:;!?](?=[{WHITE_SPACE}])", f" {CLAUSE_END}"
    )
    letters = keep_letters_and_whitespace(marked, ascii_lowercase + CLAUSE_END)
    return F.array_join(
        F.regexp_extract_all(letters, F.lit(f"[a-z{CLAUSE_END}]+"), 0), " "
    )


def _lemmatize_tokens(tokens: Tokens, tags: pa.DictionaryArray) -> pa.ListArray:
    """Map each token to its dictionary lemma, unless it is already tagged as a base form."""

    def map_tags(func: Callable[[str], object]) -> pa.Array:
        return pa.array(map(func, tags.dictionary.to_pylist())).take(tags.indices)

    lemma, is_stop_word = (
        pc.struct_field(tokens.entries, name) for name in ("lemma", "stop")
    )
    lookup_lemmas = pc.if_else(
        pc.not_equal(lemma, PRONOUN).fill_null(False), lemma, tokens.words
    )
    words, lookup_lemmas, is_stop_word = (
        array.take(tokens.codes)
        for array in (tokens.words, lookup_lemmas, is_stop_word)
    )
    is_function_word = pc.and_(
        is_stop_word.fill_null(False), map_tags(lambda tag: tag != "PRON")
    )
    pos_tags = pc.if_else(is_function_word, "function", map_tags(PARTS_OF_SPEECH.get))
    lemmas = pc.if_else(
        map_tags(lambda tag: tag in ("NN", "VB", "ADJ")), words, lookup_lemmas
    )
    tagged_words = pa.StructArray.from_arrays(
        [words, pos_tags, lemmas], ["word", "tag", "lemma"]
    )
    return pa.ListArray.from_arrays(tokens.offsets, tagged_words)


def _build_lemma_texts(tokens: Tokens, tags: pa.DictionaryArray) -> pa.StructArray:
    """Return each text's POS tags, lemmas and content-word lemmas as space-separated strings."""
    _, pos_tags, lemmas = _lemmatize_tokens(tokens, tags).values.flatten()
    is_content = ~pc.is_in(pos_tags, pa.array(["function", "pronoun"])).to_numpy(False)
    fields = {
        "pos_tags": (tokens.offsets, pos_tags),
        "lemma_text": (tokens.offsets, lemmas),
        "content_text": (
            offsets_after_filter(tokens.offsets, is_content),
            lemmas.filter(is_content),
        ),
    }
    texts = [
        pc.binary_join(pa.ListArray.from_arrays(*arrays), " ")
        for arrays in fields.values()
    ]
    return pa.StructArray.from_arrays(texts, list(fields))


class TaggingCorpus:
    """A table whose raw text is cleaned once and reused for training and tagging.

    Each text remains a single string until a task tokenizes its batch. A small dictionary is
    broadcast to those tasks. A large one is joined instead, so each row holds its own entries.
    """

    def __init__(
        self,
        rows: DataFrame,
        text_column: str,
        lemmas: DataFrame,
        word_lists: DataFrame,
    ) -> None:
        self._spark = rows.sparkSession
        self._dictionary = _dictionary(lemmas, word_lists)
        texts = rows.withColumn(
            "_said", _mark_clause_boundaries(F.col(text_column))
        ).drop(text_column)
        entries = self._dictionary.drop("token").select(F.struct("*").alias("entry"))
        broadcast_entries = (
            entries.limit(MAX_INLINE_WORDS + 1).toArrow()["entry"].combine_chunks()
        )
        row_entries = F.array().cast(f"array<{entries.dtypes[0][1]}>")
        if len(broadcast_entries) > MAX_INLINE_WORDS:
            words = F.array_distinct(F.split("_said", " "))
            texts = WordTable(self._dictionary, max_inline=0).look_up(
                texts, words, "_entries"
            )
            broadcast_entries = pa.array([], broadcast_entries.type)
            row_entries = F.array_compact("_entries")
        self._listed = self._spark.sparkContext.broadcast(broadcast_entries)
        self._rows = repartition_small_scan(scratch.store(texts))
        self._text = F.struct(
            F.col("_said").alias("said"), row_entries.alias("entries")
        ).alias("text")

    def train(
        self, max_words: int = MAX_WORDS, rounds: int = TRAINING_ROUNDS
    ) -> Tagger:
        """Train a tagger on the full corpus."""
        occurrences = self._rows.select(F.explode(F.split("_said", " ")).alias("word"))
        counts = (
            occurrences.filter(~F.col("word").isin("", CLAUSE_END))
            .groupBy("word")
            .count()
        )
        frequent_words = (
            counts.orderBy(F.desc("count"), "word").limit(max_words).select("word")
        )
        known_words = create_literal_df(
            self._spark, zip(Tagger.known_words()), "word string"
        )
        vocabulary = frequent_words.union(known_words).join(
            self._dictionary, "word", "left"
        )
        forms = dict(
            vocabulary.select(
                "word", F.coalesce("form", _form_by_suffix("word"))
            ).collect()
        )
        return Tagger.fit(self._rows.select(self._text), self._listed, forms, rounds)

    def analysed(self, tagger: Tagger) -> DataFrame:
        """Replace the text with `words`, an array of (`word`, `tag`, `lemma`) structs."""
        return self._tagged(tagger, "words", _TAGGED_WORDS_TYPE, _lemmatize_tokens)

    def lemmatized(self, tagger: Tagger) -> DataFrame:
        """Replace the text with `pos_tags`, `lemma_text` and `content_text` columns."""
        tagged = self._tagged(tagger, "_texts", _LEMMA_TEXTS_SCHEMA, _build_lemma_texts)
        return tagged.select("*", "_texts.*").drop("_texts")

    def _tagged(
        self, tagger: Tagger, output_column: str, data_type: str, build_output: Callable
    ) -> DataFrame:
        """Tag the text and replace it with the result of `build_output(tokens, tags)`."""
        broadcast_tagger = self._spark.sparkContext.broadcast(tuple(tagger))
        dictionary = self._listed

        @F.arrow_udf(data_type)
        def tag_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = Tagger(*broadcast_tagger.value)
            for tokens in tokenize_batches(batches, dictionary.value):
                yield build_output(tokens, model.tag(tokens))

        # Mark the UDF nondeterministic so the optimizer doesn't evaluate it again for a filter.
        tagged = self._rows.withColumn(
            output_column, tag_batches.asNondeterministic()(self._text)
        )
        return tagged.drop("_said", "_entries")


def lemmatize_in_context(
    rows: DataFrame,
    text_column: str,
    lemmas: DataFrame,
    word_lists: DataFrame,
    tagger: Tagger | None = None,
) -> DataFrame:
    """Replace a raw text column with `pos_tags`, `lemma_text` and `content_text`.

    Lemmas depend on the POS tag: the noun in 'the red rose' is unchanged, while the verb in
    'it rose' becomes 'rise'. If `tagger` is omitted, one is trained on the input texts. The first
    two columns have one item per word of `clean_text`; `content_text` excludes function words and
    pronouns.
    """
    corpus = TaggingCorpus(rows, text_column, lemmas, word_lists)
    return corpus.lemmatized(tagger or corpus.train())
