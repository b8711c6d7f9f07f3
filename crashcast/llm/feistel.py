"""A keyed pseudorandom permutation over an integer range of any size, without a lookup table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from crashcast.llm.arrays import GOLDEN_GAMMA, mix64
from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

_NUM_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of [0, size), deterministic for a given key. Any task can compute any value independently.

    A Feistel network permutes integers of an even bit width. Outputs at or above `size` are fed back
    through the network until they are in range, a technique known as cycle-walking (Black and Rogaway,
    "Ciphers with arbitrary finite domains", 2002). This takes fewer than four passes on average.
    """

    size: int
    key: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, self._step_keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(positions, self._step_keys()[::-1])

    def _step_keys(self) -> np.ndarray:
        return mix64(
            mix64(np.array([self.key % 2**64], np.uint64))
            + np.arange(1, _NUM_ROUNDS + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & (2**half_bits - 1)
            for round_key in round_keys:
                left, right = right, left ^ (
                    mix64(right ^ round_key) & (2**half_bits - 1)
                )
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
