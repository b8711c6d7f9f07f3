"""Task-local suffix operations: anchor selection before the shuffle and suffix sorting after it."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from crashcast.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    find_segment_ids,
)
from crashcast.llm.texts import Texts
from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of bytes packed into a token and compared as one unsigned integer.
TOKEN_BYTES = 8

_LOW_32_MASK = np.uint64(2**32 - 1)


def bytes_to_tokens(data: np.ndarray) -> np.ndarray:
    """Return the token at each byte offset, preserving lexicographic order. The input is zero-padded at the end."""
    padded = np.concatenate((data, np.zeros(TOKEN_BYTES, np.uint8)))
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


class Pieces(NamedTuple):
    """Text spans given as byte offsets into a chunk. All windows in a piece share the same anchor."""

    text: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    end: np.ndarray


@dataclass(frozen=True)
class AnchorSelector:
    """Selects a content-defined anchor position for every window of `length` bytes.

    Identical windows therefore have the same anchor offset, and adjacent windows usually share an anchor.
    The anchor is the offset of the minimum-hash token, modulo half the window length (Groot Koerkamp and
    Pibiri, "The mod-minimizer", 2024). This gives about three anchors per window length.
    """

    length: int

    @property
    def reach(self) -> int:
        """Exclusive upper bound on an anchor's byte offset within its windows."""
        return (self.length - TOKEN_BYTES) // 2 + 1

    @property
    def lead(self) -> int:
        """Length of the anchor prefix: the bytes from the anchor on that all of its windows contain."""
        return self.length - self.reach + 1

    def pieces(self, texts: Texts, tokens: np.ndarray) -> Pieces:
        """Split texts into overlapping pieces so that every window belongs to exactly one piece."""
        n_windows = len(tokens) - self.length + 1
        if n_windows < 1:
            return Pieces(*[np.zeros(0, np.int64)] * 4)
        indexed_hashes = (
            (tokens ^ (tokens >> 29)) * GOLDEN_GAMMA
        ) & ~_LOW_32_MASK | np.arange(len(tokens), dtype=np.uint64)
        min_positions = _sliding_minimum(indexed_hashes, self.length - TOKEN_BYTES + 1)[
            :n_windows
        ].astype(np.uint32)
        in_second_half = min_positions >= np.arange(
            self.reach, n_windows + self.reach, dtype=np.uint32
        )
        anchors = min_positions - in_second_half * np.uint32(self.reach)

        window_stops = texts.offsets[1:] - self.length + 1
        anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        boundaries = np.sort(
            np.concatenate((anchor_changes, texts.offsets, window_stops)).clip(
                0, n_windows
            )
        )
        starts, ends = boundaries[:-1], boundaries[1:]
        text_idx = find_segment_ids(texts.offsets, starts)
        is_valid = (starts < ends) & (starts < window_stops[text_idx])
        starts = starts[is_valid]
        return Pieces(
            text_idx[is_valid],
            starts,
            anchors[starts].astype(np.int64),
            ends[is_valid] + self.length - 1,
        )

    def lead_hashes(self, tokens: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Hash the prefix tokens at each anchor. Pieces with different hashes have no window in common."""
        hashes = np.zeros(len(anchors), np.uint64)
        for depth in range(0, self.lead - TOKEN_BYTES + 1, TOKEN_BYTES):
            hashes = mix64(hashes ^ tokens.take(anchors + depth))
        return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def multikey_quicksort(
    tokens: np.ndarray, starts: np.ndarray, length: int, groups: np.ndarray
) -> np.ndarray:
    """Rank suffixes by group, then by their first `length` bytes. A rank is the number of smaller suffixes.

    Each partition is split three ways on its current token, and only the middle one advances to the next
    token (Bentley and Sedgewick, "Fast algorithms for sorting and searching strings", 1997). All
    partitions are split in one vectorized step.
    """
    sizes = np.bincount(groups)
    ranks = lengths_to_offsets(sizes)[groups]
    # The last suffix of a partition is its pivot, so a random order gives random pivots.
    active = np.random.default_rng(0).permutation(np.flatnonzero(sizes[groups] > 1))
    partition = groups[active]
    position = starts[active]
    depths = np.zeros(len(sizes), np.int64)
    while len(active):
        token = tokens.take(
            position + np.minimum(depths, length - TOKEN_BYTES).take(partition)
        )
        pivots = np.zeros(len(depths), np.uint64)
        pivots[partition] = token
        pivot = pivots.take(partition)
        subpartition = 3 * partition + (token >= pivot) + (token > pivot)
        sizes = np.bincount(subpartition, minlength=3 * len(depths)).reshape(-1, 3)
        ranks[active] += (sizes.cumsum(axis=1) - sizes).take(subpartition)
        depths = (depths[:, None] + (0, TOKEN_BYTES, 0)).ravel()
        unsorted = (sizes.ravel() > 1) & (depths < length)
        remaining = np.flatnonzero(unsorted.take(subpartition))
        active = active.take(remaining)
        position = position.take(remaining)
        partition = (unsorted.cumsum() - 1).take(subpartition.take(remaining))
        depths = depths[unsorted]
    return ranks


def common_prefix_upper_bound(
    tokens: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return an upper bound on each suffix pair's common prefix length, valid for lengths up to `limit`."""
    bounds = np.full(len(left), limit)
    active = np.arange(len(left))
    for depth in range(0, limit, TOKEN_BYTES):
        is_equal = tokens.take(left[active] + depth, mode="clip") == tokens.take(
            right[active] + depth, mode="clip"
        )
        bounds[active[~is_equal]] = depth + TOKEN_BYTES - 1
        active = active[is_equal]
    return bounds
