"""A small neural network that predicts a masked token from its left and right context.

Tokens are mapped to a fixed-size vocabulary of units. The embeddings of the context units pass
through one hidden layer. A two-level hierarchical softmax predicts a group and then a unit within
that group, which is much cheaper than a full softmax (Goodman, "Classes for fast maximum entropy
training", 2001).

A sequence packs multiple texts, with `WINDOW` copies of `PADDING_UNIT` before, between and after them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from crashcast.llm.averaging import split_parameters
from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

GROUPS, GROUP_UNITS = 32, 32
UNITS = GROUPS * GROUP_UNITS
PADDING_UNIT = UNITS
WINDOW = 2
DIMENSIONS, HIDDEN = 8, 32

_BATCH_SIZE = 4096
_CONTEXT_OFFSETS = np.array([offset for offset in range(-WINDOW, WINDOW + 1) if offset])
_LAYER_SHAPES = [
    (UNITS + 1, DIMENSIONS),
    (len(_CONTEXT_OFFSETS) * DIMENSIONS, HIDDEN),
    (HIDDEN, GROUPS),
    (GROUPS, HIDDEN, GROUP_UNITS),
]
# Clip logits to this magnitude so the softmax cannot overflow, even without subtracting the max logit.
_MAX_LOGIT = 60.0


class _ForwardPass(NamedTuple):
    """Intermediate results of a forward pass, with the masked tokens sorted by group."""

    contexts: np.ndarray
    inputs: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    right_answers: np.ndarray
    group_rows: list[tuple[int, slice]]


class WindowNetwork:
    """Masked-token model with layers as views of one flat float32 vector. Hidden unit 0 is the bias, fixed at 1."""

    def __init__(self, parameters: np.ndarray) -> None:
        self.parameters = parameters
        self._vectors, self._to_hidden, self._to_group, self._to_unit = (
            split_parameters(parameters, _LAYER_SHAPES)
        )

    @staticmethod
    def initial_parameters(unit_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return initial parameters that predict the unigram distribution regardless of context."""
        rng = np.random.default_rng(seed)
        embeddings, w_hidden = (
            rng.normal(0, 0.3, shape) for shape in _LAYER_SHAPES[:2]
        )
        w_group, w_unit = (np.zeros(shape) for shape in _LAYER_SHAPES[2:])
        counts = (unit_counts + 0.01).reshape(GROUPS, GROUP_UNITS)
        w_group[0] = np.log(counts.sum(axis=1) / counts.sum())
        w_unit[:, 0] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return np.concatenate(
            [layer.ravel() for layer in (embeddings, w_hidden, w_group, w_unit)],
            dtype=np.float32,
        )

    def log_probabilities(self, sequence: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each unit given its context, or 0 at padding positions."""
        log_probs = np.zeros(len(sequence), np.float32)
        for positions in iter_position_batches(sequence):
            forward = self._forward(sequence, positions)
            log_probs[positions] = np.log(
                forward.odds.take(forward.right_answers) / forward.totals
            ).sum(axis=0)
        return log_probs

    def gradient(self, sequence: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood for one batch from `iter_position_batches`."""
        forward = self._forward(sequence, positions)
        grad_logits = forward.odds
        grad_logits /= forward.totals[:, :, None]
        grad_logits.reshape(-1)[forward.right_answers] -= 1

        gradient = np.zeros_like(self.parameters)
        grad_embeddings, grad_w_hidden, grad_w_group, grad_w_unit = split_parameters(
            gradient, _LAYER_SHAPES
        )
        grad_hidden = np.empty_like(forward.hidden)
        for group, rows in forward.group_rows:
            np.matmul(
                forward.hidden[rows].T, grad_logits[1, rows], out=grad_w_unit[group]
            )
            np.matmul(
                grad_logits[1, rows], self._to_unit[group].T, out=grad_hidden[rows]
            )
        np.matmul(forward.hidden.T, grad_logits[0], out=grad_w_group)
        grad_hidden += grad_logits[0] @ self._to_group.T
        grad_hidden *= forward.hidden > 0
        grad_hidden[:, 0] = 0
        np.matmul(forward.inputs.T, grad_hidden, out=grad_w_hidden)
        grad_inputs = (self._to_hidden @ grad_hidden.T).reshape(
            len(_CONTEXT_OFFSETS), DIMENSIONS, -1
        )
        contexts = forward.contexts.T.ravel()
        for dimension in range(DIMENSIONS):
            grad_embeddings[:, dimension] = np.bincount(
                contexts, grad_inputs[:, dimension].ravel(), UNITS + 1
            )
        return gradient

    def _forward(self, sequence: np.ndarray, positions: np.ndarray) -> _ForwardPass:
        batch_size = len(positions)
        contexts = sequence.take(positions[:, None] + _CONTEXT_OFFSETS)
        inputs = self._vectors.take(contexts, axis=0).reshape(batch_size, -1)
        hidden = inputs @ self._to_hidden
        hidden *= hidden > 0
        hidden[:, 0] = 1

        group_ids, member_ids = np.divmod(sequence.take(positions), GROUP_UNITS)
        group_bounds = pairwise(
            np.searchsorted(group_ids, np.arange(GROUPS + 1)).tolist()
        )
        group_rows = [
            (group, slice(start, end))
            for group, (start, end) in enumerate(group_bounds)
            if start < end
        ]
        scores = np.empty((2, batch_size, GROUPS), hidden.dtype)
        np.matmul(hidden, self._to_group, out=scores[0])
        for group, rows in group_rows:
            np.matmul(hidden[rows], self._to_unit[group], out=scores[1, rows])
        np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
        target_indices = np.arange(2 * batch_size).reshape(2, batch_size) * GROUPS + (
            group_ids,
            member_ids,
        )
        return _ForwardPass(
            contexts,
            inputs,
            hidden,
            scores,
            scores @ np.ones(GROUPS, scores.dtype),
            target_indices,
            group_rows,
        )


def iter_position_batches(sequence: np.ndarray) -> Iterator[np.ndarray]:
    """Yield all non-padding positions in batches, each strided across the whole sequence and sorted by group."""
    positions = np.flatnonzero(sequence != PADDING_UNIT)
    num_batches = -(-len(positions) // _BATCH_SIZE)
    for batch in (positions[offset::num_batches] for offset in range(num_batches)):
        yield batch[
            np.argsort((sequence[batch] // GROUP_UNITS).astype(np.uint8), kind="stable")
        ]


class RmsProp:
    """RMSProp optimizer: divides each parameter's step by the root mean square of its recent gradients."""

    def __init__(self, parameters: np.ndarray, rate: float) -> None:
        self._parameters, self._rate = parameters, rate
        self._squares = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Update the parameters in place. The epsilon term damps gradients much smaller than a single token's."""
        self._steps += 1
        self._squares += (gradient * gradient + 0.1 - self._squares) / min(
            self._steps, 50
        )
        self._parameters -= self._rate * gradient / np.sqrt(self._squares)
