"""Score post sentiment using a lexicon and word lists supplied as DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.functions import emphasis, valence
from moodtape.functions.arrays import array_sum, nested_literal
from moodtape.functions.phrases import select_leftmost_longest
from moodtape.functions.text import remove_urls_and_non_letters, tokenize_for_scoring
from moodtape.operators.phrase_table import PhraseTable
from moodtape.operators.routing import Router, find_mentions
from moodtape.operators.word_table import WordTable
from moodtape.sources.literals import create_literal_df

_ROLE_SCHEMA = "token string, list_name string, valence double"


def _build_token_roles(
    lexicon: DataFrame, word_lists: DataFrame, extra_roles: Sequence[tuple] = ()
) -> DataFrame:
    """Union the lexicon, word lists, cue words and `extra_roles` into one table of token roles."""
    cues = [(token, "cue", None) for token in valence.CUE_WORDS]
    builtin_roles = create_literal_df(
        lexicon.sparkSession, [*cues, *extra_roles], _ROLE_SCHEMA
    )
    lexicon_roles = lexicon.select(
        "token", F.lit("lexicon").alias("list_name"), "valence"
    )
    list_roles = word_lists.select("token", "list_name")
    return lexicon_roles.unionByName(list_roles, allowMissingColumns=True).unionByName(
        builtin_roles
    )


def _has_role(list_name: str) -> Column:
    return F.bool_or(F.col("list_name") == list_name)


def _entry_aggregates() -> dict[str, Column]:
    """Return the aggregates that build a token's entry from its roles; see `functions.valence`.

    Boosters and dampeners have no valence of their own, and lexicon words never act as modifiers.
    """
    is_booster = _has_role("booster")
    is_dampener = _has_role("dampener")
    can_modify = ~_has_role("lexicon")
    direction = is_booster.cast("double") - is_dampener.cast("double")
    lexicon_valence = F.avg(F.when(F.col("list_name") == "lexicon", F.col("valence")))
    return {
        "valence": F.when(~is_booster & ~is_dampener, lexicon_valence),
        "lift": F.when(can_modify, direction * valence.BOOST).otherwise(0.0),
        "factor": F.when(
            can_modify & _has_role("negator"), valence.NEGATION_FACTOR
        ).otherwise(1.0),
        "cue": F.when(_has_role("cue"), F.col("token")),
    }


def _entries(roles: DataFrame, fields: dict[str, Column]) -> DataFrame:
    return roles.groupBy("token").agg(
        *[expr.alias(name) for name, expr in fields.items()]
    )


class Scorer:
    """Scores cleaned text. Reuse one instance per job so the word tables are read only once."""

    def __init__(self, lexicon: DataFrame, word_lists: DataFrame) -> None:
        self.vocabulary = WordTable(
            _entries(_build_token_roles(lexicon, word_lists), _entry_aggregates())
        )
        self._score = F.coalesce(valence.sentiment(F.col("_entries")), F.lit(0.0))

    def score(
        self, df: DataFrame, cleaned_text: Column, output_col: str = "sentiment"
    ) -> DataFrame:
        """Add the sentiment score of cleaned, lower-case text. Null and empty texts score 0."""
        return self.score_words(df, tokenize_for_scoring(cleaned_text), output_col)

    def score_words(
        self, df: DataFrame, words: Column, output_col: str = "sentiment"
    ) -> DataFrame:
        """Add the sentiment score of an array of words."""
        with_entries = self.vocabulary.look_up(df, words, "_entries")
        return with_entries.withColumn(output_col, self._score).drop("_entries")

    def score_matches(self, matched: DataFrame) -> DataFrame:
        """Add a `sentiment` column to rows from `routing.Router`."""
        return self.score(matched, remove_urls_and_non_letters(F.col("lowered")))


def scored_mentions(
    posts: DataFrame,
    assets: DataFrame | Router,
    scorer: Scorer,
    columns: Sequence[str] = (),
    predicate: Column | None = None,
) -> DataFrame:
    """Return `created_utc`, `sentiment` and `columns` per deduplicated post and matching asset."""
    output_cols = ["created_utc", "sentiment", *columns]
    return find_mentions(posts, assets, output_cols, scorer.score_matches, predicate)


def _build_raw_vocabulary(
    lexicon: DataFrame, word_lists: DataFrame, idioms: DataFrame | None
) -> tuple[WordTable, PhraseTable]:
    """Build case-insensitive word and phrase lookup tables for raw text."""
    builtin_idioms = [
        (token, "idiom", value) for token, value in emphasis.IDIOMS.items()
    ]
    modifiers = [(token, "phrase", None) for token in emphasis.MODIFIER_PHRASES]
    roles = _build_token_roles(lexicon, word_lists, [*builtin_idioms, *modifiers])
    roles = roles.withColumn("token", emphasis.lookup_key(F.col("token")))
    if idioms is not None:
        key = emphasis.phrase_key(F.col("phrase"))
        roles = roles.union(idioms.select(key, F.lit("given"), "valence"))

    def mean_valence(list_name: str) -> Column:
        return F.avg(F.when(F.col("list_name") == list_name, F.col("valence")))

    fields = _entry_aggregates()
    is_custom_idiom = _has_role("given")
    modifier = nested_literal(emphasis.MODIFIER_PHRASES, "map<string, array<double>>")[
        F.col("token")
    ]
    fields |= {
        "valence": F.coalesce(
            mean_valence("given"), fields["valence"], mean_valence("idiom")
        ),
        "lift": F.coalesce(F.when(is_custom_idiom, 0.0), modifier[0], fields["lift"]),
        "factor": F.coalesce(
            F.when(is_custom_idiom, 1.0), modifier[1], fields["factor"]
        ),
    }
    entries = _entries(roles, fields)
    is_phrase = F.col("token").contains(" ")
    phrases = entries.filter(is_phrase).withColumnRenamed("token", "phrase")
    return WordTable(entries.filter(~is_phrase)), PhraseTable(phrases)


def score_raw_text(
    df: DataFrame,
    text: Column,
    lexicon: DataFrame,
    word_lists: DataFrame,
    idioms: DataFrame | None = None,
) -> DataFrame:
    """Add the `sentiment` of raw text and its `positive`, `neutral` and `negative` proportions.

    The proportions sum to 1, or are all 0 for text with no words. Overlapping phrases resolve to
    the leftmost-longest match, treated as one token that can be emphasized, boosted or negated.

    Phrases in `idioms` take precedence over the lexicon. They are normalized like the text,
    ignoring case, outer punctuation and one-letter words; duplicates then use their mean valence.
    """
    vocabulary, phrases = _build_raw_vocabulary(lexicon, word_lists, idioms)
    normalized, words, keys, valences = map(
        F.col, ("_prose", "_raw_words", "_keys", "_values")
    )
    tokenized = df.withColumn("_prose", emphasis.normalize_raw_text(text)).withColumns(
        {
            "_raw_words": emphasis.split_raw_words(normalized),
            "_marks": emphasis.punctuation_boost(normalized),
        }
    )
    tokenized = tokenized.withColumn("_keys", F.transform(words, emphasis.lookup_key))
    tokenized = phrases.find(
        vocabulary.look_up(tokenized, keys, "_singles"), "_keys", "_matches"
    )
    selected_phrases = select_leftmost_longest(F.col("_matches"))
    entries = emphasis.build_emphasis_entries(
        words, F.col("_singles"), selected_phrases
    )

    scored = tokenized.withColumn(
        "_values", valence.compute_word_valences(entries)
    ).withColumns(
        {
            "_total": array_sum(valences),
            "positive": emphasis.polarity_weight(valences, 1),
            "neutral": F.size(F.filter(valences, lambda value: value == 0)),
            "negative": emphasis.polarity_weight(valences, -1),
        }
    )
    total = F.col("_total")
    punct_boost = F.col("_marks")
    weights = {
        "positive": F.col("positive") + F.when(total > 0, punct_boost).otherwise(0),
        "neutral": F.col("neutral"),
        "negative": F.col("negative") + F.when(total < 0, punct_boost).otherwise(0),
    }
    proportions = [
        F.coalesce(F.try_divide(weight, sum(weights.values())), F.lit(0.0)).alias(name)
        for name, weight in weights.items()
    ]
    score = F.coalesce(
        valence.normalize_score(total + F.signum(total) * punct_boost), F.lit(0.0)
    )
    return scored.select(*df.columns, score.alias("sentiment"), *proportions)
