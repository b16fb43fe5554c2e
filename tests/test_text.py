"""Tests for text cleaning, scoring and lemmatization, using synthetic sentences and URLs."""

import math
import random
import re
import sys

import pytest
from pyspark.sql import functions as F

from moodtape import schemas
from moodtape.functions import text
from moodtape.operators import lemmas, scoring, tagging
from moodtape.operators.word_table import WordTable
from moodtape.plans.text import jobs
from tests.support import (
    assert_same_rows,
    run_in_duckdb,
    day,
    to_sorted_pandas,
    traffic,
    utc,
    write_study,
)

LEXICON = [
    ("good", 2.0),
    ("great", 3.0),
    ("bad", -2.5),
    ("kind", 1.0),
    (":)", 1.5),
    ("YOLO", 1.0),
    ("rock-solid", 2.6),
    ("dead money", -2.2),
]
WORD_LISTS = [("very", "booster"), ("so", "booster"), ("barely", "dampener")]
WORD_LISTS += [(token, "negator") for token in ("not", "never", "dont")]
WORD_LISTS += [
    (token, "stop") for token in ("the", "it", "very", "is", "are", "they", "a")
]


def normalize_score(valence_sum: float) -> float:
    return round(valence_sum / math.sqrt(valence_sum * valence_sum + 15), 4)


@pytest.fixture(scope="module")
def word_tables(spark):
    lexicon = spark.createDataFrame(LEXICON, schemas.LEXICON_SCHEMA)
    return lexicon, spark.createDataFrame(WORD_LISTS, schemas.WORD_LISTS_SCHEMA)


@pytest.fixture
def texts(spark):
    return lambda values: spark.createDataFrame(
        [(value,) for value in values], "text string"
    )


def test_clean_text(texts):
    expected = {
        "S&P 500 is UP 3%!!! https://x.example/a?b=1 :)": "sp is up",
        "Don't buy TSLA\n\nnow": "dont buy tsla now",
        "caf\xe9, risk-on": "caf riskon",
        "see(HTTP://a.example)now www.x.example": "see wwwxexample",
        "http": "http",
        "\U0001f680\U0001f680 100%": "",
        None: "",
    }
    cleaned = texts(expected).select("text", text.clean_text(F.col("text")))
    assert dict(cleaned.collect()) == expected


def test_clean_text_matches_python_unicode_handling(texts):
    characters = [
        chr(c) for c in range(sys.maxunicode + 1) if c < 0x3100 or chr(c).isspace()
    ]
    raw_text = "".join(f"a{c}b http{c}x{c}y " for c in characters)
    expected = " ".join(re.sub(r"http\S+|[^a-z\s]", "", raw_text.lower()).split())
    assert (
        texts([raw_text]).select(text.clean_text(F.col("text"))).first()[0] == expected
    )


def test_scoring_rules(texts, word_tables):
    valence_sums = {
        "good": 2,
        "very good": 2.293,
        "very a good": 2.293,
        "very bad": -2.793,
        "barely good": 1.707,
        "very much more good": 2 + 0.293 * 0.9,
        "very far from any good": 2,
        "not good": -1.48,
        "not very good": 2.293 * -0.74,
        "very not good": -1.48 - 0.293 * 0.95,
        "good but bad but good": 1 - 3.75 + 3,
        "least good": -1.48,
        "at least good": 2,
        "kind of kind": 1,
        "table": 0,
        "": 0,
        None: 0,
    }
    scored = scoring.Scorer(*word_tables).score(texts(valence_sums), F.col("text"))
    assert dict(scored.collect()) == {
        phrase: normalize_score(total) for phrase, total in valence_sums.items()
    }


def test_long_text_is_scored_without_truncation_even_when_filtered(texts, word_tables):
    long_text_df = texts(["good bad filler " * 50_000 + "good " * 12_501])
    scored = scoring.Scorer(*word_tables).score(long_text_df, F.col("text"))
    assert scored.where("sentiment > 0").first().sentiment == normalize_score(2)
    raw_scores = scoring.score_raw_text(long_text_df, F.col("text"), *word_tables)
    assert raw_scores.first().sentiment == normalize_score(2)


def test_raw_scoring_rules(texts, word_tables):
    valence_sums = {
        "Good.": 2,
        '"good",': 2,
        "this is GOOD": 2.733,
        "THIS IS GOOD": 2,
        "VERY bad stuff": -2.5 - 0.293 - 0.733,
        "good!!": 2 + 2 * 0.292,
        "bad!!!!!!": -2.5 - 4 * 0.292,
        "good?": 2,
        "good??": 2.36,
        "good????": 2.96,
        "good https://x.example/bad?a?b!": 2,
        "table!!!": 0,
        "fine :).": 1.5,
        "yolo on a rock-solid one": 3.6,
        "shouldn\u2019t be good": -1.48,
        "Don't sell, good": -1.48,
        "it's Dead Money": -2.2,
        "a bad ass chart": 1.5,
        "not the kiss of death": -1.5 * -0.74,
        "kind of good": 1.707,
        "never so good": 2.293 * 1.5,
        "good, BUT bad": 1 - 3.75,
        "": 0,
        None: 0,
    }
    scored = scoring.score_raw_text(
        texts(valence_sums), F.col("text"), *word_tables
    ).collect()
    assert {r.text: r.sentiment for r in scored} == {
        t: normalize_score(s) for t, s in valence_sums.items()
    }
    proportions = {row.text: row[2:] for row in scored}
    assert proportions["good, BUT bad"] == pytest.approx(
        (2 / 7.75, 1 / 7.75, 4.75 / 7.75)
    )
    assert proportions["table!!!"] == (0, 1, 0) and proportions[""] == proportions[
        None
    ] == (0, 0, 0)


def test_raw_scores_cover_every_post_and_correlate_with_clean_text_scores(
    spark, sample_dir
):
    raw_scores = to_sorted_pandas(jobs.score_raw_text(spark, sample_dir), "id")
    clean_scores = to_sorted_pandas(run_in_duckdb("score_posts", sample_dir), "id")
    assert raw_scores.id.tolist() == clean_scores.id.tolist()
    assert 0.9 < raw_scores.sentiment.corr(clean_scores.sentiment) < 1


def test_lemmas_depend_on_part_of_speech(spark, texts, word_tables):
    lemma_map = {
        "rose": "rise",
        "roses": "rose",
        "filing": "file",
        "worried": "worry",
        "are": "be",
    }
    lemma_map |= {"mice": "mouse", "feet": "foot", "better": "good"}
    lemma_map |= dict.fromkeys(("it", "they", "mine"), lemmas.PRONOUN)
    expected = [
        ("It rose.", "pronoun verb", "it rise", "rise"),
        ("They rose", "pronoun verb", "they rise", "rise"),
        ("The rose", "function noun", "the rose", "rose"),
        ("the roses", "function noun", "the rose", "rose"),
        ("a filing", "function noun", "a filing", "filing"),
        ("the filing", "function noun", "the filing", "filing"),
        ("they are filing", "pronoun function verb", "they be file", "file"),
        ("very worried", "function adjective", "very worried", "worried"),
        (
            "the mine is mine",
            "function noun function pronoun",
            "the mine is mine",
            "mine",
        ),
        ("Filing rose", "noun verb", "filing rise", "filing rise"),
        (
            "A filing. X rose",
            "function noun noun verb",
            "a filing x rise",
            "filing x rise",
        ),
        ("the mice", "function noun", "the mouse", "mouse"),
        ("the feet", "function noun", "the foot", "foot"),
        ("very better", "function adjective", "very good", "good"),
        ("the red rose", "function adjective noun", "the red rose", "red rose"),
        (
            "a very big rose",
            "function function adjective noun",
            "a very big rose",
            "big rose",
        ),
        ("the price rose", "function noun verb", "the price rise", "price rise"),
        ("it is good", "pronoun function adjective", "it is good", "good"),
        ("it is quiet", "pronoun function adjective", "it is quiet", "quiet"),
        ("it rose sharply", "pronoun verb adverb", "it rise sharply", "rise sharply"),
        (None, "", "", ""),
    ]
    df = texts([row[0] for row in expected]).select(
        F.col("text").alias("given"), "text"
    )
    lemmas_df = spark.createDataFrame(list(lemma_map.items()), schemas.LEMMAS_SCHEMA)
    assert_same_rows(
        tagging.lemmatize_in_context(df, "text", lemmas_df, word_tables[1]), expected
    )


@pytest.mark.parametrize("study", ["sample_dir", "awkward_dir"])
def test_every_word_has_a_tag_and_a_lemma(spark, request, study):
    data_dir = request.getfixturevalue(study)
    actual = to_sorted_pandas(jobs.lemmatize_in_context(spark, data_dir), "id")
    n_words = (
        to_sorted_pandas(run_in_duckdb("clean_text", data_dir), "id")
        .clean_text.str.split()
        .str.len()
    )
    for column in ("pos_tags", "lemma_text"):
        assert actual[column].str.split().str.len().tolist() == n_words.tolist()


def test_word_table_join_fallback_matches_inline_lookup(spark, word_tables):
    word_arrays = [["good", "x", "good", None, "dead money"], ["x"], [], None] * 3
    df = spark.createDataFrame(
        list(enumerate(word_arrays)), "n int, words array<string>"
    )
    inline_df, joined_df = (
        WordTable(word_tables[0], inline_limit).look_up(df, F.col("words"), "entries")
        for inline_limit in (99, 2)
    )
    assert inline_df.first().entries[:3] == [(2.0,), None, (2.0,)]
    assert_same_rows(joined_df, inline_df)


def test_market_lexicon_learns_slang_correlated_with_returns(spark, tmp_path):
    rng, posts, bars = random.Random(3), [], []
    for asset in ("AAA", "BBB"):
        close = 100.0
        for day_number in range(1, 301):
            price_rises = rng.random() < 0.5
            slang = rng.choice(
                ["moon", "not rekt"] if price_rises else ["rekt", "not moon"]
            )
            noon = utc(f"{day(day_number)} 12:00")
            title = f"{asset} good {rng.choice(['chair', 'table'])} {slang}"
            posts.append((f"{asset}{day_number}", title, None, 0, 0, noon, "hub", noon))
            bars.append((asset, day(day_number), close, close, close, close, 1, noon))
            close *= 1.01 if price_rises else 0.99
    assets = [(asset, asset, ["hub"], [asset.lower()]) for asset in ("AAA", "BBB")]
    data_dir = write_study(
        tmp_path,
        posts=posts,
        price_bars=bars,
        assets=assets,
        lexicon=LEXICON,
        word_lists=WORD_LISTS,
    )
    learned_lexicon = jobs.learn_market_lexicon(spark, data_dir, str(tmp_path / "out"))
    words = to_sorted_pandas(learned_lexicon, "token").set_index("token")
    assert words.valence["moon"] > 3 and words.valence["rekt"] < -3
    assert abs(words.valence["good"]) < 1 and words.valence["great"] == 3
    assert "not" not in words.index
    stored_tokens = set(
        to_sorted_pandas(
            spark.read.parquet(f"{tmp_path}/out/market_lexicon"), "token"
        ).token
    )
    assert stored_tokens == {token for token, _ in LEXICON} | {"moon", "rekt"}


def test_z_scores_stay_calibrated_on_days_with_many_posts(spark, tmp_path):
    rng = random.Random(4)
    posts = []
    bars = []
    close = 100.0
    neutral_words = [
        first + second + "x" for first in "bcdfghjklm" for second in "bcdfghjklm"
    ]
    # Closes are ten days apart, so each post's outcome is observed more than a week later.
    for day_number in range(10, 1510, 10):
        price_rises = rng.random() < 0.5
        noon = utc(f"{day(day_number - 9)} 12:00")
        for post_index in range(50):
            title = f"aaa {rng.choice(neutral_words)} {'moon' if price_rises and post_index < 3 else ''}"
            posts.append(
                (f"{day_number}-{post_index}", title, None, 0, 0, noon, "hub", noon)
            )
        bars.append(("A", day(day_number), close, close, close, close, 1, noon))
        close *= 1.01 if price_rises else 0.99
    assets = [("A", "A", ["hub"], ["aaa"])]
    data_dir = write_study(tmp_path, posts=posts, price_bars=bars, assets=assets)
    words = to_sorted_pandas(
        jobs.learn_market_lexicon(spark, data_dir), "token"
    ).set_index("token")
    assert list(words.index[words.adopted]) == ["moon"]
    assert 0.7 < words.z_score[neutral_words].std() < 1.2
    assert (words.n_mentions["aaa"], words.n_without_outcome["aaa"]) == (
        148 * 50,
        2 * 50,
    )


def test_daily_word_counts_are_aggregated_before_shuffle(spark, tmp_path, monkeypatch):
    rng, posts, bars = random.Random(6), [], []
    slang = [first + second + "x" for first in "bcdfghjklm" for second in "bcdfghjklm"]
    for day_number in range(1, 301):
        noon = utc(f"{day(day_number)} 12:00")
        close = rng.uniform(90, 110)
        for post_index in range(30 if day_number == 7 else 2):
            title = " ".join(["aaa", *rng.choices([*slang, "not"], k=80)])
            posts.append(
                (f"{day_number}-{post_index}", title, None, 0, 0, noon, "hub", noon)
            )
        bars.append(("A", day(day_number), close, close, close, close, 1, noon))
    tables = {"price_bars": bars, "assets": [("A", "A", ["hub"], ["aaa"])]}
    data_dir = write_study(tmp_path, posts=posts, word_lists=WORD_LISTS, **tables)
    with traffic(spark) as metrics:
        learned_lexicon = jobs.learn_market_lexicon(spark, data_dir).toArrow()
    assert metrics["shuffled_rows"] < 10 * len(posts)
    # Lower the limit so that the skewed day (day 7) no longer fits in a single task.
    monkeypatch.setattr(jobs.wording, "WORD_BYTES_PER_TASK", 5000)
    assert_same_rows(jobs.learn_market_lexicon(spark, data_dir), learned_lexicon)
