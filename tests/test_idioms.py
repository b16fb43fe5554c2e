"""Check idiom scoring against a brute-force phrase matcher. All texts are synthetic."""

import math
import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moodtape import schemas
from moodtape.functions.text import tokenize_for_scoring
from moodtape.operators import idioms, phrase_table, scoring
from moodtape.operators.word_table import WordTable
from moodtape.plans import shared
from moodtape.plans.text.jobs import score_idioms, score_raw_idioms, score_raw_text
from moodtape.sources.inputs import Inputs
from moodtape.sources.literals import create_literal_df
from tests.support import assert_same_rows, run_in_duckdb, sorted_rows, utc, write_study


class ReferenceScorer:
    """Pure-Python reference implementation that applies the scoring rules word by word."""

    def __init__(self, data_dir: str) -> None:
        self.lexicon = dict(sorted_rows(pq.read_table(f"{data_dir}/lexicon.parquet")))
        self.roles = set(sorted_rows(pq.read_table(f"{data_dir}/word_lists.parquet")))

    def lift(self, word: str) -> int:
        return ((word, "booster") in self.roles) - ((word, "dampener") in self.roles)

    def value(self, word: str, preceding: list[str], following: list[str]) -> float:
        is_modifier = {(word, "booster"), (word, "dampener")} & self.roles
        if (
            word not in self.lexicon
            or is_modifier
            or [word, *following] == ["kind", "of"]
        ):
            return 0.0
        valence = self.lexicon[word]
        for prev_word, weight in zip(reversed(preceding), (1, 0.95, 0.9)):
            if prev_word not in self.lexicon:
                valence += (
                    self.lift(prev_word) * 0.293 * (-weight if valence < 0 else weight)
                )
                valence *= -0.74 if (prev_word, "negator") in self.roles else 1
        after_least = preceding[-1:] == ["least"] and preceding[-2:-1] not in (
            ["at"],
            ["very"],
        )
        return valence * (-0.74 if after_least else 1)

    def score(self, words: list[str], phrases: dict[str, float]) -> tuple[float, int]:
        but_pos = words.index("but") if "but" in words else None
        total = 0.0
        pos = 0
        n_matches = 0
        while pos < len(words):
            window = words[pos : pos + 20]
            match_lengths = [
                n for n in range(1, len(window) + 1) if " ".join(window[:n]) in phrases
            ]
            word_valence = self.value(
                words[pos], words[max(pos - 3, 0) : pos], window[1:2]
            )
            valence = (
                phrases[" ".join(window[: max(match_lengths)])]
                if match_lengths
                else word_valence
            )
            total += valence * (
                1 if but_pos in (None, pos) else 0.5 if pos < but_pos else 1.5
            )
            pos = pos + max(match_lengths, default=1)
            n_matches = n_matches + bool(match_lengths)
        return round(total / math.sqrt(total * total + 15), 4), n_matches

    def row(self, text: str | None, phrases: dict[str, float]) -> tuple:
        words = [word for word in (text or "").split() if len(word) > 1]
        sentiment, n_matches = self.score(words, phrases)
        return sentiment, self.score(words, {})[0], n_matches


def score_idiom_texts(spark, data_dir: str, texts: list, phrases: dict[str, float]):
    texts_df = create_literal_df(spark, zip(texts), "text string")
    idioms_df = create_literal_df(spark, phrases.items(), schemas.IDIOMS_SCHEMA)
    scorer = shared.build_scorer(Inputs(spark, data_dir))
    return idioms.score_with_idioms(
        texts_df, tokenize_for_scoring(F.col("text")), scorer, idioms_df
    )


@pytest.mark.parametrize("study", ["tiny_dir", "awkward_dir"])
def test_score_idioms_matches_reference_scorer(spark, request, study):
    data_dir = request.getfixturevalue(study)
    reference = ReferenceScorer(data_dir)
    cleaned = sorted_rows(run_in_duckdb("clean_text", data_dir))
    phrases = dict(sorted_rows(pq.read_table(f"{data_dir}/idioms.parquet")))
    expected = [(post_id, *reference.row(text, phrases)) for post_id, text in cleaned]
    assert sum(row[3] for row in expected) > 20
    assert_same_rows(score_idioms(spark, data_dir), expected)


def test_phrase_matching_is_leftmost_longest(spark, awkward_dir):
    phrases = {
        "strong sell": -3.0,
        "too good": -0.9,
        "too good to be": -2.4,
        "good to": 0.6,
    }
    phrases |= {"bad call": 0.0, "Good Price": 9.0}
    cases = {
        "not strong sell": (-3, 1),
        "too good to be true": (-2.4, 1),
        "too good to": (-0.9, 1),
        "too a good but strong sell": (-0.45 - 0.2 - 4.5, 2),
        "not bad call good": (-1.48, 1),
        "good price": (2, 0),
        "bad call " * 30_000 + "good": (2, 30_000),
        None: (0, 0),
    }
    expected = [
        (text, round(s / math.sqrt(s * s + 15), 4), n) for text, (s, n) in cases.items()
    ]
    assert_same_rows(
        score_idiom_texts(spark, awkward_dir, [*cases], phrases).drop(
            "plain_sentiment"
        ),
        expected,
    )


@pytest.mark.parametrize("max_inline", [1000, 1])
def test_overlapping_phrases_of_any_length(spark, awkward_dir, monkeypatch, max_inline):
    monkeypatch.setattr(
        phrase_table, "WordTable", partial(WordTable, max_inline=max_inline)
    )
    rng = random.Random(1)
    words = ["good", "not", "but", "zz"]
    phrases = {
        " ".join(rng.choices(words, k=2 + n % 12)): rng.uniform(-4, 4)
        for n in range(90)
    }
    texts = [
        " ".join(rng.choices([*phrases, *words * 20], k=n % 9)) for n in range(300)
    ]
    reference = ReferenceScorer(awkward_dir)
    expected = [(text, *reference.row(text, phrases)) for text in texts]
    assert_same_rows(score_idiom_texts(spark, awkward_dir, texts, phrases), expected)


def raw_scores(spark, texts: list, phrases: dict[str, float]):
    lexicon_df = create_literal_df(
        spark, [("good", 2.0), ("strong", 2.3), ("sell", -0.1)], schemas.LEXICON_SCHEMA
    )
    word_lists_df = create_literal_df(
        spark, [("not", "negator"), ("very", "booster")], schemas.WORD_LISTS_SCHEMA
    )
    texts_df = create_literal_df(spark, zip(texts), "text string")
    idioms_df = create_literal_df(spark, phrases.items(), schemas.IDIOMS_SCHEMA)
    scored_df = scoring.score_raw_text(
        texts_df, F.col("text"), lexicon_df, word_lists_df, idioms_df
    )
    return scored_df.select("text", "sentiment")


def test_phrase_in_raw_text_is_scored_as_single_token(spark):
    phrases = {
        "strong sell": -3.0,
        "too good": -0.9,
        "too good to be true": -2.4,
        "sell off": -1.0,
    }
    phrases |= {"Not a Chance": -2.0, "can't lose": 1.0, "very": 0.5, "the bomb": -1.0}
    valence_sums = {
        "Strong sell.": -3,
        "a STRONG SELL now!": -3 - 0.733 - 0.292,
        "isn't a strong sell": -3 * -0.74,
        "too good, to be true": -2.4,
        "too good to be": -0.9,
        "strong sell off good": -1,
        "not a chance, good": 0,
        "can\u2019t lose, good": 3,
        "very good": 2.5,
        "the bomb": -1,
        "strong sell can't lose good " * 10_000 + "good": 2,
        "": 0,
        None: 0,
    }
    expected = [
        (text, round(s / math.sqrt(s * s + 15), 4)) for text, s in valence_sums.items()
    ]
    assert_same_rows(raw_scores(spark, [*valence_sums], phrases), expected)


@pytest.mark.parametrize("max_inline", [1000, 1])
def test_raw_phrase_scores_match_merged_token_scores(spark, monkeypatch, max_inline):
    rng = random.Random(2)
    words = ["good", "not", "but", "very", "zz"]
    phrases = {
        " ".join(rng.choices(words, k=2 + n % 7)): rng.uniform(-4, 4) for n in range(40)
    }
    texts = [
        " ".join(rng.choices([*phrases, *words * 10], k=n % 9)) for n in range(300)
    ]

    def merge_phrases(tokens: list[str]) -> list[str]:
        length = max(
            (n for n in range(len(tokens) + 1) if " ".join(tokens[:n]) in phrases),
            default=1,
        )
        return (
            ["_".join(tokens[:length]), *merge_phrases(tokens[length:])]
            if tokens
            else []
        )

    merged_texts = {text: " ".join(merge_phrases(text.split())) for text in texts}
    merged_phrases = {
        phrase.replace(" ", "_"): valence for phrase, valence in phrases.items()
    }
    scores = dict(
        sorted_rows(raw_scores(spark, [*merged_texts.values()], merged_phrases))
    )
    monkeypatch.setattr(
        phrase_table, "WordTable", partial(WordTable, max_inline=max_inline)
    )
    expected = [(text, scores[merged_texts[text]]) for text in texts]
    assert_same_rows(raw_scores(spark, texts, phrases), expected)


def test_idioms_apply_to_score_raw_idioms_but_not_score_raw_text(spark, tmp_path):
    posts = [
        ("p", "Strong sell", None, 0, 0, utc("2024-08-01"), "hub", utc("2024-08-01"))
    ]
    tables = {"lexicon": [("strong", 2.0)], "idioms": [("strong sell", -2.5)]}
    data_dir = write_study(tmp_path, posts=posts, **tables)
    assert_same_rows(score_raw_idioms(spark, data_dir), [("p", -0.5423, 0.0, 0.0, 1.0)])
    assert_same_rows(score_raw_text(spark, data_dir), [("p", 0.4588, 0.75, 0.25, 0.0)])
