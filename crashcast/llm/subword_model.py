"""A fastText-style text classifier based on averaged subword embeddings.

Words, word bigrams and character n-grams are hashed into buckets, each with a learned embedding.
A text is represented by its mean embedding, and a softmax layer gives the probability of each class.
See Joulin et al., "Bag of tricks for efficient text classification", 2017.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from crashcast.llm.arrays import GOLDEN_GAMMA, SpanHasher, mix64, sum_segments
from crashcast.llm.averaging import split_parameters
from crashcast.llm.texts import Texts
from crashcast.llm.words import find_word_boundaries
from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

BUCKET_BITS = 17
EMBEDDING_DIM = 8
NUM_CLASSES = 2
NGRAM_BYTES = (2, 3, 4)

_PARAMETER_SHAPES = [
    (2**BUCKET_BITS, EMBEDDING_DIM),
    (EMBEDDING_DIM, NUM_CLASSES),
    (NUM_CLASSES,),
]


class FeatureBag(NamedTuple):
    """The distinct hash buckets of a text and their weights in the mean embedding."""

    buckets: np.ndarray
    shares: np.ndarray


def _features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the bucket ids and per-text offsets for each feature family.

    Case and punctuation are preserved because they are strong quality signals.
    """

    def hash_to_buckets(values: np.ndarray, family: int) -> np.ndarray:
        return (
            ((values + np.uint64(family << 56)) * GOLDEN_GAMMA) >> (64 - BUCKET_BITS)
        ).view(np.int64)

    starts, ends = find_word_boundaries(texts)
    word_hashes = SpanHasher(texts.data)(starts, ends)
    word_offsets = np.searchsorted(starts, texts.offsets)
    yield hash_to_buckets(word_hashes, 0), word_offsets
    # Bigrams are keyed by the difference of their word hashes, so all doubled words share a bucket, even unseen ones.
    yield hash_to_buckets(
        mix64(word_hashes - _lag_within_segments(word_hashes, word_offsets)), 1
    ), word_offsets
    ngrams = texts.data.astype(np.uint64)
    for length in range(2, max(NGRAM_BYTES) + 1):
        ngrams = _lag_within_segments(ngrams, texts.offsets) << 8 | texts.data
        if length in NGRAM_BYTES:
            yield hash_to_buckets(ngrams, length), texts.offsets


def _lag_within_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the previous value within each segment, or 0 at the start of a segment."""
    shifted = np.concatenate((np.zeros(1, values.dtype), values))
    shifted[offsets] = 0
    return shifted[:-1]


def extract_feature_bags(texts: Texts) -> list[FeatureBag]:
    """Build a feature bag per text. Feature families are weighted equally, although n-grams far outnumber words."""
    families = [
        [buckets[start:end] for start, end in pairwise(offsets)]
        for buckets, offsets in _features(texts)
    ]
    bags = []
    for text_features in zip(*families):
        sizes = np.array([len(family) for family in text_features])
        buckets, inverse = np.unique(
            np.concatenate(text_features).astype(np.int32), return_inverse=True
        )
        weights = np.bincount(
            inverse, np.repeat(1 / np.maximum(sizes, 1) / len(sizes), sizes)
        )
        bags.append(FeatureBag(buckets, weights.astype(np.float32)))
    return bags


class SubwordModel:
    """A classifier whose embeddings, output weights and class biases are views into one flat float32 vector."""

    def __init__(self, parameters: np.ndarray) -> None:
        self._vectors, self._output, self._bias = split_parameters(
            parameters, _PARAMETER_SHAPES
        )

    @staticmethod
    def initial_parameters(seed: int) -> np.ndarray:
        """Return initial parameters. Embeddings start at zero, so buckets unseen in training contribute nothing."""
        output = np.linalg.qr(
            np.random.default_rng(seed).normal(size=_PARAMETER_SHAPES[1])
        )[0]
        return np.concatenate(
            [
                np.zeros(_PARAMETER_SHAPES[0]).ravel(),
                output.ravel(),
                np.zeros(NUM_CLASSES),
            ],
            dtype=np.float32,
        )

    def descend(
        self,
        bags: Sequence[FeatureBag],
        targets: np.ndarray,
        order: np.ndarray,
        learning_rates: np.ndarray,
    ) -> None:
        """Take one SGD step on the cross-entropy loss of each text in `order`."""
        for index, learning_rate in zip(order.tolist(), learning_rates.tolist()):
            buckets, weights = bags[index]
            embeddings = self._vectors.take(buckets, axis=0)
            mean = weights @ embeddings
            error = learning_rate * (
                targets[index] - _softmax(mean @ self._output + self._bias)
            )
            # Normalize by the sum of squared weights so the update to the mean is independent of text length.
            update = self._output @ error / (weights @ weights + 1e-3)
            self._output += np.outer(mean, error) / (1 + mean @ mean)
            self._bias += error / 10
            self._vectors[buckets] = embeddings + np.outer(weights, update)

    def log_odds(self) -> tuple[np.ndarray, float]:
        """Return the per-bucket and bias contributions to the log-odds of class 1 versus class 0.

        Averaging and the output layer are both linear, so scoring needs only one scalar per bucket.
        """
        return self._vectors @ (self._output[:, 1] - self._output[:, 0]), float(
            self._bias[1] - self._bias[0]
        )


def predict_positive_probability(
    texts: Texts, bucket_log_odds: np.ndarray, bias: float
) -> np.ndarray:
    """Return class 1 probabilities using `SubwordModel.log_odds`. Empty texts are scored on the bias alone."""
    means = [
        sum_segments(bucket_log_odds.take(buckets), offsets)
        / np.maximum(np.diff(offsets), 1)
        for buckets, offsets in _features(texts)
    ]
    return 0.5 + np.tanh((np.mean(means, axis=0) + bias) / 2) / 2


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max())
    return weights / weights.sum()
