"""A part-of-speech tagger based on a semi-supervised hidden Markov model (HMM).

Follows Merialdo, "Tagging English Text with a Probabilistic Model", 1994. A few hand-labelled
clauses initialise the states. Each expectation-maximisation (EM) iteration then runs
forward-backward over every unlabelled text, and Spark sums the expected counts. Unconstrained EM
drifts away from the parts of speech, so the weight of the unlabelled counts is capped relative to
the labelled ones.

A word's *form*, such as its suffix, determines its allowed tags. The most frequent words learn
their own tag distributions and all others fall back to that of their form, which bounds the model
size regardless of corpus size.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.cluster import register_module_by_value
from moodtape.models.markov import expected_counts, viterbi_decode, normalise_rows
from moodtape.models.tokens import (
    Tokens,
    resolve_word_forms,
    tokenize_batches,
    iter_chunk_bounds,
)

register_module_by_value(__name__)

MAX_WORDS = 50_000
TRAINING_ROUNDS = 2

# Maps each tag to its part of speech. NNS is a plural and CMP a comparative or superlative; VBZ,
# VBD and VBG are the -s, past and -ing verb forms; MD is a modal or 'do', and DEG a degree word.
PARTS_OF_SPEECH = {
    **dict.fromkeys(["NN", "NNS"], "noun"),
    **dict.fromkeys(["VB", "VBZ", "VBD", "VBG"], "verb"),
    **dict.fromkeys(["ADJ", "CMP"], "adjective"),
    **dict.fromkeys(["ADV", "DEG"], "adverb"),
    "PRON": "pronoun",
    **dict.fromkeys(["DET", "PREP", "TO", "CONJ", "MD", "BE", "HAVE"], "function"),
}
# Allowed tags for each word form.
TAGS_BY_FORM = {
    "pronoun": "PRON NN",
    "degree": "DEG ADV",
    "stop": "DET PREP CONJ ADV MD",
    "ing": "VBG NN ADJ",
    "ed": "VBD ADJ",
    "s": "NNS VBZ",
    "ly": "ADV ADJ",
    "er": "NN CMP VB",
    "adjective": "ADJ NN",
    "noun": "NN",
    "irregular": "VBD NNS",
    "irregular or base": "VBD NN ADJ VB",
    "verb stem": "VB NN ADJ",
    "plain": "NN VB ADJ ADV VBD",
}
# English closed-class words, restricted to the tags listed here or seen in the labelled clauses.
CLOSED_CLASSES = {
    "DET": "a all an any each her his its my no our some that the their these this those your",
    "PRON": "he her him i it me she that them they this us we what which who you",
    "PREP": "about as at by down for from in into of off on out over than to under up with",
    "CONJ": "and because but if nor or so that when while",
    "MD": "can cant could did didnt do does doesnt dont might must should will wont would",
    "BE": "am are arent be been being is isnt was wasnt were",
    "HAVE": "had has have",
    "ADV": "down here just never not off only out over then there too up",
    "CMP": "best better least less more most worse worst",
    "DEG": "least less more most so too very",
}

_TAGS = ["END", *PARTS_OF_SPEECH]
_FINITE_VERBS = ("VB", "VBZ", "VBD", "MD", "BE", "HAVE")
# Noun phrases before a clause's verb get separate states, so a verb is expected after a subject.
_STATES = [(tag, False) for tag in _TAGS] + [
    (t, True) for t in ("DET", "ADJ", "NN", "NNS", "PRON")
]
_TAG_OF_STATE = np.array([_TAGS.index(tag) for tag, _ in _STATES])

# Weights in a word's tag distribution, relative to 1 for its form's prior: the weight of each
# labelled occurrence, and the maximum combined weight of all unlabelled occurrences.
_LABELLED_WEIGHT = 4.0
_UNLABELLED_WEIGHT = 2.0
# Weights in a state's transitions: the smoothing pseudocount, distributed by state frequency, and
# the maximum ratio of unlabelled to initial counts.
_TRANSITION_SMOOTHING = 0.5
_UNLABELLED_TRANSITION_RATIO = 0.25
_WORDS_PER_BATCH = 7000
# Words beyond this clause length count less towards the batch size, so that several long clauses
# can still be vectorised together.
_LONG_CLAUSE_LENGTH = 16

Clause = list[tuple[str, str]]


def load_tagged_clauses() -> list[Clause]:
    """Load the hand-labelled clauses as lists of (word, tag) pairs."""
    lines = (
        resources.files(__package__)
        .joinpath("tagged_clauses.txt")
        .read_text()
        .splitlines()
    )
    return [[tuple(word.split("/")) for word in line.split()] for line in lines]


def _initial_transition_counts(clauses: list[Clause]) -> np.ndarray:
    counts = np.zeros((len(_STATES), len(_STATES)))
    for clause in clauses:
        path, before_verb = [0], True
        for _, tag in clause:
            path.append(_STATES.index((tag, before_verb and (tag, True) in _STATES)))
            before_verb = tag == "CONJ" or (before_verb and tag not in _FINITE_VERBS)
        np.add.at(counts, (path, [*path[1:], 0]), 1)
    return counts + _TRANSITION_SMOOTHING * normalise_rows(counts.sum(axis=0))


def _initial_tag_counts(
    clauses: list[Clause], forms: dict[str, str]
) -> dict[str, np.ndarray]:
    """Return the prior tag counts for each form, followed by those for each word."""

    def to_tag_vector(weights: dict[str, float]) -> np.ndarray:
        return np.array([weights.get(tag, 0.0) for tag in _TAGS])

    labelled = defaultdict(Counter)
    closed_class = defaultdict(dict)
    for word, tag in (pair for clause in clauses for pair in clause):
        labelled[word][tag] += 1
    for tag, words in CLOSED_CLASSES.items():
        for word in words.split():
            closed_class[word][tag] = 1.0
    # Out-of-vocabulary words behave like rare words, so count each word once whatever its frequency.
    prior_words = [
        word
        for word in labelled
        if word not in closed_class or forms[word] == "pronoun"
    ]
    form_tag_counts = Counter(
        (forms[w], tag) for w in prior_words for tag in labelled[w]
    )
    counts = {
        f"<{form}>": to_tag_vector(
            {tag: form_tag_counts[form, tag] + 1 for tag in tags.split()}
        )
        for form, tags in TAGS_BY_FORM.items()
    }
    for word, form in sorted(forms.items()):
        prior = (
            to_tag_vector(closed_class[word])
            if word in closed_class
            else normalise_rows(counts[f"<{form}>"])
        )
        counts[word] = prior + _LABELLED_WEIGHT * to_tag_vector(labelled[word])
    return counts


def _interpolate_counts(
    prior: np.ndarray, expected: np.ndarray, max_weight: np.ndarray | float
) -> np.ndarray:
    """Combine both counts into probabilities, capping each `expected` row total at `max_weight`."""
    scale = max_weight / np.maximum(expected.sum(axis=1, keepdims=True), max_weight)
    # Round to float32 to drop the low-order bits, which depend on summation order.
    return normalise_rows(prior + scale * expected).astype(np.float32).astype(float)


def _accumulate_tag_counts(
    tag_counts: np.ndarray, symbols: np.ndarray, posteriors: np.ndarray
) -> None:
    """Add each token's state posteriors, which are mostly zero, to its symbol's counts in place."""
    nonzero_idx = np.flatnonzero(posteriors > 0)
    token_idx = nonzero_idx // len(_STATES)
    flat_idx = (
        symbols[token_idx] * len(_TAGS)
        + _TAG_OF_STATE[nonzero_idx - token_idx * len(_STATES)]
    )
    np.add.at(tag_counts.ravel(), flat_idx, posteriors.take(nonzero_idx))


class Tagger(NamedTuple):
    """An HMM with state `transitions` and tag probabilities (`tags`) for `symbols` (forms and words)."""

    transitions: np.ndarray
    symbols: pa.Array
    tags: np.ndarray

    @staticmethod
    def known_words() -> list[str]:
        """Return the words whose forms `fit` requires, even if they are absent from the corpus."""
        labelled_words = {
            word for clause in load_tagged_clauses() for word, _ in clause
        }
        return sorted(labelled_words.union(*map(str.split, CLOSED_CLASSES.values())))

    @classmethod
    def fit(
        cls,
        texts_df: DataFrame,
        dictionary: Broadcast,
        forms: dict[str, str],
        rounds: int = TRAINING_ROUNDS,
    ) -> "Tagger":
        """Train on the `text` column of a materialized DataFrame.

        See `tokenize_batches` for the formats of `text` and `dictionary`. Words in `forms` learn
        their own tag distributions and must include all `known_words`.
        """
        clauses = load_tagged_clauses()
        symbol_priors = _initial_tag_counts(clauses, forms)
        transition_priors = _initial_transition_counts(clauses)
        tag_priors = np.array(list(symbol_priors.values()))
        transition_caps = _UNLABELLED_TRANSITION_RATIO * transition_priors.sum(
            axis=1, keepdims=True
        )
        model = cls(
            normalise_rows(transition_priors),
            pa.array(symbol_priors),
            normalise_rows(tag_priors),
        )
        for _ in range(rounds):
            transition_counts, tag_counts = model.expected_counts(texts_df, dictionary)
            model = model._replace(
                transitions=_interpolate_counts(
                    transition_priors, transition_counts, transition_caps
                ),
                tags=_interpolate_counts(tag_priors, tag_counts, _UNLABELLED_WEIGHT),
            )
        return model

    def _observed(self, tokens: Tokens) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of token positions, symbols, per-state emission scores and clause lengths.

        Emission scores are derived using Bayes' rule. Each batch fits in the CPU cache and holds
        clauses of similar length.
        """
        vocab_idx = pc.index_in(tokens.words, self.symbols)
        forms = resolve_word_forms(
            tokens.words.filter(vocab_idx.is_null()),
            tokens.entries.filter(vocab_idx.is_null()),
        )
        form_symbols = pc.binary_join_element_wise("<", forms, ">", "")
        symbol_idx = pc.replace_with_mask(
            vocab_idx, vocab_idx.is_null(), pc.index_in(form_symbols, self.symbols)
        )
        symbol_idx = symbol_idx.to_numpy()
        tag_marginals = np.bincount(
            _TAG_OF_STATE, np.linalg.matrix_power(self.transitions, 256)[0]
        )
        emissions = (self.tags[symbol_idx] / tag_marginals).take(_TAG_OF_STATE, axis=1)
        order = np.argsort(tokens.clause_lengths, kind="stable")
        lengths = tokens.clause_lengths[order]
        ends = np.cumsum(tokens.clause_lengths)[order]
        bounds = np.append(0, np.cumsum(lengths))
        token_order = np.repeat(ends - bounds[1:], lengths) + np.arange(bounds[-1])
        for start, end in iter_chunk_bounds(
            np.minimum(lengths, _LONG_CLAUSE_LENGTH + lengths // 16), _WORDS_PER_BATCH
        ):
            positions = token_order[bounds[start] : bounds[end]]
            codes = tokens.codes[positions]
            yield positions, symbol_idx[codes], emissions.take(codes, axis=0), lengths[
                start:end
            ]

    def expected_counts(
        self, texts_df: DataFrame, dictionary: Broadcast
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the E-step: sum the expected transition and per-symbol tag counts over all texts."""
        model_broadcast = texts_df.sparkSession.sparkContext.broadcast(tuple(self))

        def compute_partition_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = Tagger(*model_broadcast.value)
            transition_counts = np.zeros(model.transitions.shape)
            tag_counts = np.zeros(model.tags.shape)
            for tokens in tokenize_batches(
                (batch["text"] for batch in batches), dictionary.value
            ):
                for _, symbols, emissions, lengths in model._observed(tokens):
                    posteriors, batch_transitions = expected_counts(
                        model.transitions, emissions, lengths
                    )
                    transition_counts += batch_transitions
                    _accumulate_tag_counts(tag_counts, symbols, posteriors)
            flat_counts = np.append(transition_counts, tag_counts)
            yield pa.record_batch(
                [np.flatnonzero(flat_counts), flat_counts[flat_counts > 0]],
                ["cell", "n"],
            )

        partial_counts_df = texts_df.select("text").mapInArrow(
            compute_partition_counts, "cell long, n double"
        )
        totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        model_broadcast.destroy()
        flat_counts = np.zeros(self.transitions.size + self.tags.size)
        flat_counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
        transition_counts, tag_counts = np.split(flat_counts, [self.transitions.size])
        return transition_counts.reshape(self.transitions.shape), tag_counts.reshape(
            self.tags.shape
        )

    def tag(self, tokens: Tokens) -> pa.DictionaryArray:
        """Predict each token's tag using Viterbi decoding."""
        states = np.empty(len(tokens.codes), int)
        for positions, _, emissions, lengths in self._observed(tokens):
            states[positions] = viterbi_decode(self.transitions, emissions, lengths)
        return pa.DictionaryArray.from_arrays(_TAG_OF_STATE[states], _TAGS)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the per-state transition and per-symbol tag `probabilities` to a DataFrame."""
        state_names = [
            f"{tag} before the verb" if before_verb else tag
            for tag, before_verb in _STATES
        ]
        columns = {
            "place": range(len(state_names) + len(self.symbols)),
            "symbol": state_names + self.symbols.to_pylist(),
            "probabilities": [*self.transitions, *self.tags],
        }
        return spark.createDataFrame(pa.table(columns))

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "Tagger":
        """Deserialize a model from the output of `as_table`."""
        table = model_df.toArrow().sort_by("place")
        transitions, tags = map(
            np.stack, np.split(table["probabilities"].to_numpy(), [len(_STATES)])
        )
        return cls(transitions, table["symbol"][len(_STATES) :].combine_chunks(), tags)
