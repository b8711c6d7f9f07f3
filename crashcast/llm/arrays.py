"""NumPy helpers for hashing and for ragged arrays stored as contiguous variable-length segments."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each segment's start offset, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_segment_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the ID of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment ID and index within that segment, given the segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment in double precision. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.float64)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert the segments to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class SpanHasher:
    """Hashes any span of a sequence in constant time. Equal spans have equal hashes, even across sequences."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._powers = np.cumprod(np.full(len(symbols) + 1, GOLDEN_GAMMA))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._powers[:-1], out=self._sums[1:])
        self._rescale = np.uint64(pow(int(GOLDEN_GAMMA), -len(symbols), 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts])
            * self._powers[-1 - starts]
            * self._rescale
        )
