"""Rule-based sentiment scoring, based on Hutto and Gilbert, "VADER", ICWSM 2014.

The rules operate on a text's lexicon *entries*: an array with one element per word. An element is
null if the word does not affect scoring, and otherwise a struct with these fields:

    valence   the word's base sentiment value, or null
    lift      amount added to the magnitude of a following valence; negative for a dampener
    factor    multiplier applied to a following valence; negative for a negator
    cue       the word itself if a rule references it (see CUE_WORDS), or null
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodtape.functions.arrays import array_sum, bind, nested_literal

# VADER constants.
BOOST = 0.293
NEGATION_FACTOR = -0.74
WEIGHT_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
BEFORE_BUT_WEIGHT = 0.5
AFTER_BUT_WEIGHT = 1.5
NORMALIZATION_ALPHA = 15

# Words referenced by special-case rules.
CUE_WORDS = ("at", "but", "kind", "least", "of", "very")

# Fixed-point scale: scores have four decimal places, so they are integers in these units.
UNITS_PER_POINT = 10_000


def _apply_modifiers(entries: Column, index: Column, valence: Column) -> Column:
    """Apply the boosters, dampeners and negators among the three words before `index`."""
    lookback_steps = nested_literal(
        [
            {"distance": distance, "weight": w}
            for distance, w in WEIGHT_BY_DISTANCE.items()
        ],
        "array<struct<distance: int, weight: double>>",
    )

    def apply_modifier(acc: Column, step: Column) -> Column:
        modifier = F.get(entries, index - step["distance"])
        signed_weight = F.when(acc < 0, -step["weight"]).otherwise(step["weight"])
        return F.coalesce(
            (acc + modifier["lift"] * signed_weight) * modifier["factor"], acc
        )

    return F.aggregate(lookback_steps, valence, apply_modifier)


def find_first_but(entries: Column) -> Column:
    """Return the zero-based index of the first 'but', or -1 if there is none."""
    return F.array_position(entries["cue"], "but") - 1


def contrast_weight(index: Column, but_index: Column) -> Column:
    """Return the contrast weight of the word at `index`, given the result of `find_first_but`."""
    is_after = (but_index >= 0) & (index > but_index)
    return (
        F.when(index < but_index, BEFORE_BUT_WEIGHT)
        .when(is_after, AFTER_BUT_WEIGHT)
        .otherwise(1.0)
    )


def compute_word_valences(entries: Column) -> Column:
    """Compute each word's context-adjusted valence; 0 for words without a valence."""

    def score_words(bound_entries: Column, but_index: Column) -> Column:
        def score_word(entry: Column, index: Column) -> Column:
            def get_cue(offset: int) -> Column:
                return F.coalesce(
                    F.get(bound_entries, index + offset)["cue"], F.lit("")
                )

            negated_by_least = (get_cue(-1) == "least") & ~get_cue(-2).isin(
                "at", "very"
            )
            negation = F.when(negated_by_least, NEGATION_FACTOR).otherwise(1.0)
            modified_valence = _apply_modifiers(bound_entries, index, entry["valence"])
            return (
                F.when(entry["valence"].isNull(), 0.0)
                .when((entry["cue"] == "kind") & (get_cue(1) == "of"), 0.0)
                .otherwise(
                    modified_valence * negation * contrast_weight(index, but_index)
                )
            )

        return F.transform(bound_entries, score_word)

    def score_with_contrast(bound_entries: Column) -> Column:
        return bind(
            find_first_but(bound_entries),
            lambda but_index: score_words(bound_entries, but_index),
        )

    return bind(entries, score_with_contrast)


def normalize_score(total: Column) -> Column:
    """Normalize a sum of word valences to (-1, 1), rounded to four decimal places."""
    return bind(total, lambda s: F.round(s / F.sqrt(s * s + NORMALIZATION_ALPHA), 4))


def sentiment(entries: Column) -> Column:
    """Compute a text's sentiment score from its lexicon entries."""
    return normalize_score(array_sum(compute_word_valences(entries)))


def to_score_units(score: Column) -> Column:
    """Convert a four-decimal score to a fixed-point integer so sums are exact in any order."""
    return F.rint(score * UNITS_PER_POINT).cast("long")


def mean_score(total_units: Column, count: Column) -> Column:
    """Compute the mean score from a sum of `to_score_units` values.

    This is a single division of two integers, so equal fractions produce the same double, and
    comparing the result with a threshold such as -0.3 is equivalent to comparing exact fractions.
    """
    return F.try_divide(
        total_units.cast("double"), count.cast("double") * UNITS_PER_POINT
    )
