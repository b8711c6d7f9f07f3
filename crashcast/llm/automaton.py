"""Suffix automata packed into one array, for vectorised parsing of many passages.

A suffix automaton accepts exactly the substrings of its text (Blumer et al., "The smallest automaton
recognizing the subwords of a text", 1985), so following transitions until one is missing finds a longest match.

In the packed form, a state is an offset into the table. Its transition on a byte is stored at
offset + byte, with the next state in the high bits and the byte itself in the low 8 bits. Offsets are
unique, so an entry with a different byte belongs to another state and the transition does not exist.
The start state is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from crashcast.llm.arrays import lengths_to_offsets
from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# States must fit in the upper 24 bits of an entry.
MAX_TEXT_BYTES = 2**20


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Build the packed suffix automaton for `text`, which must not contain null bytes."""
    if len(text) > MAX_TEXT_BYTES:
        raise ValueError(f"an automaton takes at most {MAX_TEXT_BYTES} bytes")
    return _pack_transitions(_build_transitions(text))


def _build_transitions(text: bytes) -> list[dict[int, int]]:
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state][byte] == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return transitions


def _pack_transitions(transitions: list[dict[int, int]]) -> np.ndarray:
    """Place each state at the next offset where all its transitions map to free entries."""
    offsets, offset, occupied_mask = [], 0, 0
    for edges in transitions:
        required_mask = sum(1 << byte for byte in edges)
        while occupied_mask & required_mask:
            offset = offset + 1
            occupied_mask = occupied_mask >> 1
        offsets.append(offset)
        offset = offset + 1
        occupied_mask = (occupied_mask | required_mask) >> 1
    table = np.zeros(offset + 256, np.uint32)
    indices = [
        start + byte for start, edges in zip(offsets, transitions) for byte in edges
    ]
    table[indices] = [
        offsets[target] << 8 | byte
        for edges in transitions
        for byte, target in edges.items()
    ]
    return table


class Automata:
    """A batch of packed automata that are traversed together."""

    def __init__(self, tables: Sequence[np.ndarray]) -> None:
        self._table = np.concatenate(tables)
        self._origins = lengths_to_offsets([len(table) for table in tables])[:-1, None]
        start_transitions = np.stack([table[:256] for table in tables])
        self.alphabets = (start_transitions & 0xFF == np.arange(256)) & (
            start_transitions > 0
        )
        self._restarts = np.where(self.alphabets, start_transitions, 0)

    def count_phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the greedy longest-match phrases for each automaton (rows) and passage of `data` (columns).

        A byte outside an automaton's alphabet counts as its own phrase. Takes one vectorised step per
        byte of the longest passage.
        """
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[:-1][order]
        lengths = np.diff(offsets)[order]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        phrase_counts = np.zeros((len(self._origins), len(order)), np.int32)
        entries = np.zeros(phrase_counts.shape, np.uint32)
        for step, num_active in enumerate(active_counts.tolist()):
            byte = data[starts[:num_active] + step]
            states = entries[:, :num_active] >> 8
            next_entries = self._table.take(self._origins + byte + states)
            is_boundary = (next_entries.astype(np.uint8) != byte) | (states == 0)
            phrase_counts[:, :num_active] += is_boundary
            entries = np.where(
                is_boundary, self._restarts.take(byte, axis=1), next_entries
            )
        return phrase_counts[:, np.argsort(order)]
