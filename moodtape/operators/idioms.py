"""Idiom-aware sentiment scoring, where a phrase's valence overrides those of its words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.functions import valence
from moodtape.functions.arrays import array_sum
from moodtape.functions.phrases import select_leftmost_longest
from moodtape.operators.phrase_table import PhraseTable
from moodtape.operators.scoring import Scorer
from moodtape.operators.versions import latest_fetch


def _score_phrase_matches(text: Column) -> Column:
    """Score a text in one pass over its matches, greedily selecting non-overlapping ones."""
    word_valences = text["values"]

    def make_state(total: Column, end: Column, n_selected: Column) -> Column:
        return F.struct(total.alias("total"), end.alias("end"), n_selected.alias("n"))

    def total_before(position: Column, acc: Column) -> Column:
        gap_valences = F.slice(word_valences, acc["end"] + 1, position - acc["end"])
        return F.aggregate(
            gap_valences, acc["total"], lambda total, value: total + value
        )

    def merge_match(acc: Column, match: Column) -> Column:
        start = match["start"]
        end = match["start"] + match["length"]
        score = match["entry"]["valence"] * valence.contrast_weight(
            start, text["first_but"]
        )
        next_state = make_state(total_before(start, acc) + score, end, acc["n"] + 1)
        return F.when(start >= acc["end"], next_state).otherwise(acc)

    def finish(acc: Column) -> Column:
        return F.struct(
            valence.normalize_score(total_before(F.size(word_valences), acc)).alias(
                "sentiment"
            ),
            valence.normalize_score(array_sum(word_valences)).alias("plain_sentiment"),
            acc["n"].cast("long").alias("n_idioms"),
        )

    return F.aggregate(
        text["_matches"],
        make_state(F.lit(0.0), F.lit(0), F.lit(0)),
        merge_match,
        finish,
    )


def score_with_idioms(
    df: DataFrame, tokens: Column, scorer: Scorer, idioms: DataFrame
) -> DataFrame:
    """Score an array of tokens, adding `sentiment`, `plain_sentiment` and `n_idioms`.

    Selects non-overlapping matches using the leftmost-longest rule. A selected phrase contributes
    its own valence, adjusted only by the 'but' contrast weight. All other words keep their
    word-level valences, whose lookback context still includes words inside phrases.
    """
    tokenized = df.withColumn("_tokens", F.coalesce(tokens, F.array()))
    matched = PhraseTable(idioms).find(tokenized, "_tokens", "_matches")
    matched = scorer.vocabulary.look_up(matched, F.col("_tokens"), "_entries")
    word_valences = valence.compute_word_valences(F.col("_entries"))
    first_but = valence.find_first_but(F.col("_entries"))
    text = F.struct(
        "_matches", word_valences.alias("values"), first_but.alias("first_but")
    )
    return matched.select(
        *df.columns, F.inline(F.transform(F.array(text), _score_phrase_matches))
    )


def count_phrase_usage(
    posts: DataFrame, tokens: Column, idioms: DataFrame
) -> DataFrame:
    """Count each phrase's total and selected matches across the latest versions of the posts.

    `n_posts` counts the posts in which the phrase was selected. A match goes unselected when an
    overlapping phrase takes precedence. Only matched phrases are shuffled, never the post text.
    """
    matched = PhraseTable(idioms).find(
        posts.withColumn("_tokens", tokens), "_tokens", "matches"
    )
    selected = select_leftmost_longest(F.col("matches"))["phrase"].alias("taken")
    latest = latest_fetch(
        matched.select("id", "fetched_at", "matches.phrase", selected), "id"
    )
    arrays = {
        "n_matches": "phrase",
        "n_taken": "taken",
        "n_posts": F.array_distinct("taken"),
    }
    exploded = latest.select(
        F.posexplode(F.array(*arrays.values())).alias("kind", "phrases")
    )
    by_phrase = exploded.select("kind", F.explode("phrases").alias("phrase")).groupBy(
        "phrase"
    )
    counts = by_phrase.agg(
        *[F.count_if(F.col("kind") == i).alias(name) for i, name in enumerate(arrays)]
    )
    return idioms.join(counts, "phrase", "left").fillna(0, list(arrays))
