"""Tests for the part-of-speech tagger, using synthetic sentences."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from moodtape.models import markov, tokens
from moodtape.models.tagger import Tagger, load_tagged_clauses
from moodtape.operators import tagging
from moodtape.plans.text import jobs
from moodtape.sources.inputs import Inputs
from moodtape.sources.literals import create_literal_df
from tests.support import assert_same_rows, run_in_duckdb, to_sorted_pandas

# Expected POS tags, one initial per word (R for adverb). None of these is in the training set.
HELD_OUT = {
    "investors buy stocks": "NVN",
    "earnings beat estimates": "NVN",
    "tesla crashes again": "NVR",
    "the price fell": "FNV",
    "workers demand raises": "NVN",
    "the airline cancels flights": "FNVN",
    "a storm damaged the old harbor": "FNVFAN",
    "we finally paid the loan": "PRVFN",
    "retailers offer massive discounts": "NVAN",
    "the chart looks dangerous": "FNVA",
    "they will launch a cheaper phone": "PFVFAN",
    "copper gains slowly": "NVR",
    "my broker blocked the order": "FNVFN",
    "farmers plant corn in april": "NVNFN",
    "the startup is burning cash": "FNFVN",
    "hackers stole the keys": "NVFN",
    "this model uses less power": "FNVAN",
    "she quietly trimmed her stake": "PRVFN",
    "the auditors found serious errors": "FNVAN",
    "you can hedge with futures": "PFVFN",
    "tariffs hurt exporters": "NVN",
    "the union rejects the offer": "FNVFN",
    "margins are very thin": "NFFA",
    "he has doubled his bet": "PFVFN",
    "nervous holders dumped bonds": "ANVN",
    "the bank plans to cut staff": "FNVFVN",
    "spending drops when rates rise": "NVFNV",
    "i regret that trade": "PVFN",
    "the court delayed its ruling": "FNVFN",
    "volatility scares beginners": "NVN",
}
INITIALS = dict(zip("noun verb adjective adverb pronoun function".split(), "NVARPF"))


def predict_tag_initials(
    spark, data_dir: str, texts: list[str], tagger: Tagger | None
) -> dict[str, str]:
    inputs = Inputs(spark, data_dir)
    df = create_literal_df(spark, zip(texts, texts), "given string, text string")
    lookup_tables = inputs.table("lemmas"), inputs.table("word_lists")
    tagged_rows = tagging.lemmatize_in_context(
        df, "text", *lookup_tables, tagger
    ).collect()
    return {
        row.given: "".join(map(INITIALS.get, row.pos_tags.split()))
        for row in tagged_rows
    }


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("tagger")
    words = to_sorted_pandas(
        jobs.train_word_tagger(spark, sample_dir, str(out_dir)), "id", "position"
    )
    return words, f"{out_dir}/word_tagger"


def test_hmm_inference_matches_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 5, 2, 5])
    transitions = markov.normalise_rows(rng.random((4, 4)))
    emissions = rng.random((16, 4)) * [0, 1, 1, 1]
    best_states = []
    posteriors = np.zeros((16, 4))
    transition_counts = np.zeros((4, 4))
    for positions in np.split(np.arange(16), np.cumsum(lengths)[:-1]):
        weights = {
            path: emissions[positions, path].prod()
            * transitions[[0, *path], [*path, 0]].prod()
            for path in product(range(4), repeat=len(positions))
        }
        best_states += max(weights, key=weights.get)
        for path, probability in zip(
            weights, markov.normalise_rows(np.array([*weights.values()]))
        ):
            posteriors[positions, path] += probability
            for transition in pairwise([0, *path, 0]):
                transition_counts[transition] += probability
    assert (
        markov.viterbi_decode(transitions, emissions, lengths).tolist() == best_states
    )
    actual = markov.expected_counts(transitions, emissions, lengths)
    assert np.allclose(actual[0], posteriors) and np.allclose(
        actual[1], transition_counts
    )


def test_saved_model_accuracy_on_held_out_sentences(spark, sample_dir, trained):
    assert not {
        " ".join(word for word, _ in clause) for clause in load_tagged_clauses()
    } & {*HELD_OUT}
    tagger = Tagger.from_table(spark.read.parquet(trained[1]))
    predicted = predict_tag_initials(spark, sample_dir, list(HELD_OUT), tagger)
    is_correct = [
        a == b for text, tags in HELD_OUT.items() for a, b in zip(tags, predicted[text])
    ]
    assert np.mean(is_correct) >= 0.9
    assert all(
        predicted[text].find("V") == HELD_OUT[text].find("V")
        for text in list(HELD_OUT)[:4]
    )


def test_learns_tags_for_unknown_words_from_the_corpus(spark, tiny_dir):
    texts = ["they will zorb it", "the blick is high"] * 20 + [
        "prices zorb",
        "stock blick",
    ]
    predicted = predict_tag_initials(spark, tiny_dir, [*texts, "zorb", "blick"], None)
    assert (predicted["zorb"], predicted["blick"], predicted["prices zorb"]) == (
        "V",
        "N",
        "NV",
    )


def test_every_word_is_tagged_and_saved_model_reproduces_lemmas(
    spark, sample_dir, trained
):
    words, model_path = trained
    post_texts = words.groupby("id")[["word", "lemma"]].agg(" ".join)
    cleaned = to_sorted_pandas(run_in_duckdb("clean_text", sample_dir), "id").query(
        "clean_text != ''"
    )
    assert post_texts.word.tolist() == cleaned.clean_text.tolist()
    lemmatized = to_sorted_pandas(
        jobs.lemmatize_in_context(spark, sample_dir, model_path), "id"
    )
    assert (
        post_texts.lemma.tolist()
        == lemmatized.lemma_text[lemmatized.lemma_text != ""].tolist()
    )
    assert np.allclose(
        [sum(row) for row in pq.read_table(model_path)["probabilities"].to_pylist()], 1
    )


def test_tagging_uses_one_arrow_udf_pass_over_plain_strings(spark, tiny_dir, capsys):
    jobs.train_word_tagger(spark, tiny_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1
    assert "_said:string" in plan and "lambdafunction" not in plan


def test_rare_and_frequent_words_use_the_same_suffix_rules(spark):
    words = "zorbing sing aing zorbed need bliks bus zorbly ably zorber zorbful zorbment x".split()
    words += ["a" + "z" * padding + "ing" for padding in (12, 13)]
    df = create_literal_df(spark, zip(words), "word string")
    null_entries = pa.nulls(len(words), pa.struct([("form", pa.string())]))
    actual = zip(
        words, tokens.resolve_word_forms(pa.array(words), null_entries).to_pylist()
    )
    assert_same_rows(actual, df.select("word", tagging._form_by_suffix("word")))


def test_lemmas_are_concatenated_inside_the_tagging_udf(spark, tiny_dir, capsys):
    inputs = Inputs(spark, tiny_dir)
    texts = ["", "It. The", "1, 2, 3", None, "The zorb"]
    df = create_literal_df(spark, enumerate(texts), "n int, text string")
    lookup_tables = inputs.table("lemmas"), inputs.table("word_lists")
    actual = tagging.lemmatize_in_context(df, "text", *lookup_tables)
    actual.explain()
    assert "array_join" not in capsys.readouterr().out
    expected = [
        (1, "pronoun function", "it the", ""),
        (4, "function noun", "the zorb", "zorb"),
    ]
    assert_same_rows(actual, expected + [(n, "", "", "") for n in (0, 2, 3)])
