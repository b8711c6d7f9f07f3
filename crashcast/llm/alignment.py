"""Vectorised Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its score in the high bits and its alignment start in the low bits, avoiding a traceback.
_SCORE_SCALE = 2**32


class Alignments(NamedTuple):
    """The best score for each pair and its word span [start, end) in the passage."""

    score: np.ndarray
    start: np.ndarray
    end: np.ndarray


def align(queries: np.ndarray, passages: np.ndarray) -> Alignments:
    """Align each row of `queries` with the corresponding row of `passages`.

    Pad the two inputs with different values so that padding never matches and cannot raise a score.
    The dynamic programming table is filled row by row; with a linear gap penalty, horizontal gaps reduce
    to a cumulative maximum. Adjacent pairs with the same passage share a table over their common query prefix.
    """
    num_pairs, width = passages.shape
    initial_row = np.arange(width + 1)
    gap_penalties = initial_row * GAP * _SCORE_SCALE
    owns_table = np.ones(num_pairs, bool)
    owns_table[1:] = (passages[1:] != passages[:-1]).any(axis=1)
    table_ids = np.cumsum(owns_table) - 1
    targets = passages[owns_table]
    row = np.tile(initial_row, (len(targets), 1))
    best = row.copy()
    for words in queries.T:
        owns_table[1:] |= words[1:] != words[:-1]
        if len(parents := table_ids[owns_table]) > len(row):
            table_ids = np.cumsum(owns_table) - 1
            targets = targets[parents]
            row = row[parents]
            best = best[parents]
        diagonal = row[:, :-1] + np.where(
            targets == words[owns_table, None],
            MATCH * _SCORE_SCALE,
            MISMATCH * _SCORE_SCALE,
        )
        row[:, 1:] = np.maximum(
            np.maximum(diagonal, row[:, 1:] + GAP * _SCORE_SCALE), initial_row[1:]
        )
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, row, out=best)
    ends = (best // _SCORE_SCALE).argmax(axis=1)[table_ids]
    return Alignments(*np.divmod(best[table_ids, ends], _SCORE_SCALE), ends)


def build_padded_matrix(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, padding: int
) -> np.ndarray:
    """Return a matrix with values[start:end] in each row, right-padded to equal length."""
    indices = starts[:, None] + np.arange((ends - starts).max(initial=0))
    return np.where(indices < ends[:, None], values.take(indices, mode="clip"), padding)
