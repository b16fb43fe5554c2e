"""Batched inference for hidden Markov models.

State 0 is the start and end state of every sequence. `emissions` has one row per token, with the
token's unnormalised likelihood in each state, and `lengths` splits these rows into sequences.
Each timestep is vectorised across all sequences.
"""

import numpy as np

from moodtape.cluster import register_module_by_value

register_module_by_value(__name__)


def normalise_rows(weights: np.ndarray) -> np.ndarray:
    """Divide each row by its sum."""
    return weights / weights.sum(axis=-1, keepdims=True)


def _indices_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each timestep, across all sequences.

    Longer sequences come first, so the active sequences are a prefix of the previous timestep's.
    """
    starts = (np.cumsum(lengths) - lengths)[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths, minlength=2))[:-1]
    return [starts[:count] + offset for offset, count in enumerate(active_counts)]


def expected_counts(
    transitions: np.ndarray, emissions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token state posteriors and expected transition counts with forward-backward."""
    ones = np.ones(len(transitions))
    forward_steps = []
    forward = np.tile(np.eye(len(transitions))[0], (len(lengths), 1))
    for indices in _indices_by_timestep(lengths):
        prev_forward = forward[: len(indices)]
        scaled = emissions.take(indices, axis=0)
        forward = prev_forward @ transitions
        scaled *= (1 / ((forward * scaled) @ ones))[:, None]
        forward *= scaled
        forward_steps.append((indices, prev_forward, scaled, forward))
    posteriors = np.empty_like(emissions)
    counts = np.zeros_like(transitions)
    weighted_backward = emissions[:0]
    for indices, prev_forward, scaled, forward in reversed(forward_steps):
        final_forward = forward[len(weighted_backward) :]
        final_scale = 1 / (final_forward @ transitions[:, 0])
        backward = np.concatenate(
            [
                weighted_backward @ transitions.T,
                final_scale[:, None] * transitions[:, 0],
            ]
        )
        posteriors[indices], weighted_backward = forward * backward, scaled * backward
        counts += prev_forward.T @ weighted_backward
        counts[:, 0] += final_scale @ final_forward
    return posteriors, counts * transitions


def _viterbi_step(
    transitions: np.ndarray, prev_scores: np.ndarray, emissions: np.ndarray
) -> np.ndarray:
    """Return the best path score into each state, skipping states with zero emission likelihood."""
    nonzero_indices = np.flatnonzero(emissions > 0)
    rows = nonzero_indices // len(transitions)
    candidate_scores = prev_scores.take(rows, axis=0)
    candidate_scores *= transitions.T.take(
        nonzero_indices - rows * len(transitions), axis=0
    )
    best_scores = np.zeros(emissions.size)
    best_scores[nonzero_indices] = candidate_scores.T.copy().max(axis=0)
    return best_scores.reshape(emissions.shape) * emissions


def viterbi_decode(
    transitions: np.ndarray, emissions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each token's state on its sequence's most likely path, using the Viterbi algorithm."""
    first_step, *later_steps = _indices_by_timestep(lengths)
    trellis = [normalise_rows(transitions[0] * emissions.take(first_step, axis=0))]
    for indices in later_steps:
        trellis.append(
            normalise_rows(
                _viterbi_step(transitions, trellis[-1], emissions.take(indices, axis=0))
            )
        )
    states = np.empty(len(emissions), int)
    next_states = np.zeros(len(lengths), int)
    for indices, path_scores in zip(
        [*reversed(later_steps), first_step], reversed(trellis)
    ):
        path_scores *= transitions.T.take(next_states[: len(indices)], axis=0)
        states[indices] = next_states[: len(indices)] = path_scores.argmax(axis=1)
    return states
