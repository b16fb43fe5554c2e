"""Overlap resolution and replacement of phrase matches in tokenized text.

A match has a zero-based `start` word index and a `length` in words. Matches are sorted by `start`
ascending, then by `length` descending.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodtape.functions.arrays import bind


def _match_end(match: Column) -> Column:
    return F.coalesce(match["start"] + match["length"], F.lit(0))


def select_leftmost_longest(matches: Column) -> Column:
    """Greedily select non-overlapping matches in leftmost-longest order."""

    def select_matches(candidates: Column) -> Column:
        # Use one mask character per match: appending to a string is much faster than to an array.
        def make_state(mask: Column, end: Column) -> Column:
            return F.struct(mask.alias("marks"), end.alias("end"))

        def update_state(acc: Column, match: Column) -> Column:
            is_selected = match["start"] >= acc["end"]
            mask = F.concat(acc["marks"], F.when(is_selected, "+").otherwise("-"))
            return make_state(
                mask, F.when(is_selected, _match_end(match)).otherwise(acc["end"])
            )

        def apply_mask(mask: Column) -> Column:
            return F.filter(candidates, lambda _, index: F.get(mask, index) == "+")

        mask = F.aggregate(candidates, make_state(F.lit(""), F.lit(0)), update_state)[
            "marks"
        ]
        return bind(F.regexp_extract_all(mask, F.lit("."), 0), apply_mask)

    return bind(matches, select_matches)


def replace_matches(items: Column, matches: Column, replacements: Column) -> Column:
    """Replace each selected match's span in a per-word array with a single replacement item."""

    def splice(inputs: Column) -> Column:
        def slice_gap(index: Column, end: Column) -> Column:
            start = _match_end(F.get(inputs["taken"], index - 1))
            return F.slice(inputs["items"], start + 1, end - start)

        def build_segment(match: Column, index: Column) -> Column:
            return F.concat(
                slice_gap(index, match["start"]), F.slice(inputs["new"], index + 1, 1)
            )

        tail = slice_gap(F.size(inputs["taken"]), F.size(inputs["items"]))
        return F.concat(F.flatten(F.transform(inputs["taken"], build_segment)), tail)

    input_struct = F.struct(
        items.alias("items"), matches.alias("taken"), replacements.alias("new")
    )
    return bind(input_struct, splice)
