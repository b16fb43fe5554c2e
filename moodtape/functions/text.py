"""Cleaning and tokenization of post text."""

from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the four separator control characters, for use in a character class. Keep
# the named property: the same set written as explicit ranges is ten times slower to match.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"


def full_text() -> Column:
    """Concatenate a post's title and body with a space, treating nulls as empty strings."""
    return F.concat(
        F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("selftext", F.lit(""))
    )


def lowered_text() -> Column:
    """Return a post's lowercased full text, the input to keyword matching and cleaning."""
    return F.lower(full_text())


def remove_urls(text: Column) -> Column:
    """Remove each 'http' and the non-whitespace characters after it. A bare 'http' is kept."""
    return F.regexp_replace(text, f"http[^{WHITE_SPACE}]+", "")


def remove_urls_and_non_letters(lower_text: Column) -> Column:
    """Remove URLs, then everything except a-z and whitespace, so 'risk-on' becomes 'riskon'."""
    return keep_letters_and_whitespace(remove_urls(lower_text), ascii_lowercase)


def keep_letters_and_whitespace(text: Column, letters: str) -> Column:
    """Keep only `letters` and whitespace. Listing each letter enables a fast bitmap lookup."""
    return F.regexp_replace(text, f"[^{letters} ](?<![{WHITE_SPACE}])", "")


def normalize_post_text() -> Column:
    """Lowercase a post and remove URLs and non-letters. Tokenizes the same as `clean_text`."""
    return remove_urls_and_non_letters(lowered_text())


def words(normalized_text: Column) -> Column:
    """Tokenize text that contains only letters and whitespace."""
    return F.regexp_extract_all(normalized_text, F.lit("[a-z]+"), 0)


def tokenize_for_scoring(normalized_text: Column) -> Column:
    """Tokenize like `words`, but drop single-letter words, which scoring ignores."""
    return F.regexp_extract_all(normalized_text, F.lit("[a-z][a-z]+"), 0)


def tokenize_on_spaces(text: Column) -> Column:
    """Tokenize like `tokenize_for_scoring`, but allow any non-space character, as in lemmas."""
    return F.regexp_extract_all(text, F.lit("[^ ][^ ]+"), 0)


def tokenize_prepared_text(text: Column) -> Column:
    """Lowercase preprocessed text and split on whitespace, dropping single-character tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[^{WHITE_SPACE}]{{2,}}+"), 0)


def clean_text(text: Column) -> Column:
    """Lowercase text, remove URLs, digits and punctuation, and join words with single spaces."""
    lower_text = F.lower(F.coalesce(text, F.lit("")))
    return F.array_join(words(remove_urls_and_non_letters(lower_text)), " ")


def contains_whole_word(lower_text: Column, keyword: Column) -> Column:
    """Return whether the literal `keyword` occurs with no adjacent letter or digit."""
    escaped = F.regexp_replace(keyword, r"\p{Punct}", r"\\$0")
    return F.rlike(
        lower_text, F.concat(F.lit("(?<![a-z0-9])"), escaped, F.lit("(?![a-z0-9])"))
    )
