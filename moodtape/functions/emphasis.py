"""Sentiment rules that need raw text: all caps, punctuation, emoticons, contractions and idioms.

They adjust a text's lexicon entries so that `valence.compute_word_valences` can apply the remaining
rules unchanged.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodtape.functions.arrays import array_sum, bind
from moodtape.functions.phrases import replace_matches
from moodtape.functions.text import WHITE_SPACE
from moodtape.functions.valence import BOOST, NEGATION_FACTOR

# VADER emphasis constants.
ALL_CAPS_BOOST = 0.733
EXCLAMATION_BOOST = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_BOOST = 0.18
MANY_QUESTIONS_BOOST = 0.96

# Built-in idiom valences; a lexicon or an idioms table may add more.
IDIOMS = {
    "bad ass": 1.5,
    "cut the mustard": 2.0,
    "hand to mouth": -2.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "yeah right": -2.0,
}
# Phrases that act as a single modifier, mapped to (lift, factor).
MODIFIER_PHRASES = {
    "just enough": (-BOOST, 1.0),
    "kind of": (-BOOST, 1.0),
    "never so": (BOOST, 1.5),
    "never this": (0.0, 1.5),
    "sort of": (-BOOST, 1.0),
}

# In a whitespace-delimited token, the word spans the first to the last alphanumeric character. A
# token with fewer than two of those may be an emoticon, so only trailing punctuation is stripped.
_SIGN = f"[^{WHITE_SPACE}]"
_LETTER = r"\p{javaLetterOrDigit}"
_WORD = f"{_LETTER}{_SIGN}*{_LETTER}"
_EMOTICON = f"(?<!{_SIGN})(?!{_SIGN}*?{_WORD}){_SIGN}{{2,}}(?<![.,!?])"


def normalize_raw_text(text: Column) -> Column:
    """Remove URLs from raw text and convert curly apostrophes to ASCII."""
    without_urls = F.regexp_replace(text, f"(?i)http{_SIGN}+", "")
    return F.replace(without_urls, F.lit("\N{RIGHT SINGLE QUOTATION MARK}"), F.lit("'"))


def split_raw_words(text: Column) -> Column:
    """Tokenize `normalize_raw_text` output, stripping outer punctuation but keeping emoticons."""
    return F.regexp_extract_all(text, F.lit(f"{_WORD}|{_EMOTICON}"), 0)


def lookup_key(word: Column) -> Column:
    """Normalize a raw word or lexicon token into its lookup key."""
    return F.replace(F.lower(word), F.lit("'"))


def phrase_key(phrase: Column) -> Column:
    """Build a phrase's lookup key by space-joining the keys of its `split_raw_words` tokens."""
    return F.array_join(
        F.transform(split_raw_words(normalize_raw_text(phrase)), lookup_key), " "
    )


def build_emphasis_entries(
    words: Column, word_entries: Column, phrase_matches: Column
) -> Column:
    """Merge word entries and selected phrase matches for `valence.compute_word_valences`.

    A matched phrase replaces its words. A word ending in n't is a negator. All-caps words, and
    phrases that start with one, are boosted unless the entire text is uppercase.
    """

    def build_entries(inputs: Column) -> Column:
        def adjust_entry(entry: Column, word: Column, is_negator: Column) -> Column:
            is_emphasized = (
                inputs["mixed_case"] & (word == F.upper(word)) & (word != F.lower(word))
            )
            caps_boost = F.when(is_emphasized, ALL_CAPS_BOOST).otherwise(0.0)
            lift = F.coalesce(entry["lift"], F.lit(0.0))
            adjusted_entry = F.struct(
                (entry["valence"] + F.signum(entry["valence"]) * caps_boost).alias(
                    "valence"
                ),
                (lift + F.signum(lift) * caps_boost).alias("lift"),
                F.when(is_negator, NEGATION_FACTOR)
                .otherwise(entry["factor"])
                .alias("factor"),
                entry["cue"].alias("cue"),
            )
            return F.when(entry.isNotNull() | is_negator, adjusted_entry)

        def adjust_word(entry: Column, word: Column) -> Column:
            return adjust_entry(
                entry, word, word.endswith("n't") | word.endswith("N'T")
            )

        def adjust_phrase(match: Column) -> Column:
            return adjust_entry(
                match["entry"], F.get(inputs["words"], match["start"]), F.lit(False)
            )

        entries = F.zip_with(inputs["singles"], inputs["words"], adjust_word)
        return replace_matches(
            entries, inputs["taken"], F.transform(inputs["taken"], adjust_phrase)
        )

    input_struct = F.struct(
        words.alias("words"),
        word_entries.alias("singles"),
        phrase_matches.alias("taken"),
        F.exists(words, lambda word: word != F.upper(word)).alias("mixed_case"),
    )
    return bind(input_struct, build_entries)


def punctuation_boost(text: Column) -> Column:
    """Return the magnitude boost from '!' and repeated '?' in `normalize_raw_text` output."""

    def count_char(char: str) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))

    exclamation_count = F.least(count_char("!"), F.lit(MAX_EXCLAMATIONS))
    question_boost = bind(
        count_char("?"),
        lambda n: F.when(n > 3, MANY_QUESTIONS_BOOST)
        .when(n > 1, n * QUESTION_BOOST)
        .otherwise(0),
    )
    return exclamation_count * EXCLAMATION_BOOST + question_boost


def polarity_weight(valences: Column, sign: int) -> Column:
    """Sum the weights of positive (1) or negative (-1) words, where a neutral word has weight 1."""
    matching_valences = F.filter(valences, lambda valence: valence * sign > 0)
    return array_sum(F.transform(matching_valences, lambda valence: F.abs(valence) + 1))
