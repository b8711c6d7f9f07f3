"""Vectorized word tokenization for batches of texts, producing offsets and hashes instead of strings."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from crashcast.llm.arrays import SpanHasher, lengths_to_offsets
from crashcast.llm.texts import Texts
from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

_GAP, _IN_WORD, _ALONE = 0, 1, 2


def find_word_boundaries(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of words delimited by ASCII whitespace."""
    in_token = (texts.data != 0x20) & (texts.data - 0x09 > 0x0D - 0x09)
    same_token = np.zeros(len(in_token) + 1, bool)
    same_token[1:-1] = in_token[1:] & in_token[:-1]
    same_token[texts.offsets] = False
    return (
        np.flatnonzero(in_token & ~same_token[:-1]),
        np.flatnonzero(in_token & ~same_token[1:]) + 1,
    )


class Characters:
    """The code points of a batch of texts, with a space appended to each text."""

    def __init__(self, texts: Texts) -> None:
        strings = texts.strings()
        self.offsets = lengths_to_offsets([len(text) + 1 for text in strings])
        self._points = np.frombuffer(
            " ".join([*strings, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        self._present = [
            *range(128),
            *np.flatnonzero(np.bincount(self._points[self._points >= 128])).tolist(),
        ]

    def map(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character to a value via a lookup table, calling `func` once per distinct character."""
        lookup_table = np.zeros(self._present[-1] + 1, dtype)
        lookup_table[self._present] = [
            func(chr(code_point)) for code_point in self._present
        ]
        return lookup_table.take(self._points)


def lower_point(character: str) -> int:
    """Return the code point of the lowercased character."""
    return ord(character.lower()[0])


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. The words of text i have indices in [offsets[i], offsets[i + 1])."""

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    hasher: SpanHasher

    @classmethod
    def of(cls, texts: Texts, keep_signs: bool = False) -> Words:
        """Tokenize texts into runs of Unicode letters, marks and digits.

        Each wide East Asian character is its own token, since those scripts do not delimit words with spaces.
        With `keep_signs`, so is each punctuation mark and symbol; otherwise they are treated as whitespace.
        """

        def classify_character(character: str) -> int:
            if unicodedata.category(character)[0] in "LMN":
                return (
                    _ALONE
                    if unicodedata.east_asian_width(character) == "W"
                    else _IN_WORD
                )
            return _ALONE if keep_signs and not character.isspace() else _GAP

        characters = Characters(texts)
        char_classes = characters.map(classify_character, np.uint8)
        in_token = char_classes != _GAP
        is_word_char = char_classes == _IN_WORD
        same_token = np.concatenate(
            ([False], is_word_char[1:] & is_word_char[:-1], [False])
        )
        starts = np.flatnonzero(in_token & ~same_token[:-1])
        ends = np.flatnonzero(in_token & ~same_token[1:]) + 1
        hasher = SpanHasher(characters.map(lower_point, np.uint64))
        return cls(
            np.searchsorted(starts, characters.offsets),
            starts,
            ends,
            characters.offsets,
            hasher,
        )

    def hashes(self) -> np.ndarray:
        """Return a case-insensitive 64-bit hash of each word."""
        return self.hasher(self.starts, self.ends)

    def ending_hashes(self, suffix_length: int) -> np.ndarray:
        """Return a case-insensitive 64-bit hash of the last `suffix_length` characters of each word."""
        return self.hasher(
            np.maximum(self.starts, self.ends - suffix_length), self.ends
        )
