"""An index of rare word n-grams (seeds) in benchmark items, used to find candidate passages in other texts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from crashcast.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    find_segment_ids,
    expand_segments,
)
from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# An n-gram is rare if its words would co-occur by chance at most once in 2 ** RARE_SURPRISAL_BITS.
RARE_SURPRISAL_BITS = 22
# Each section's rarest n-grams are seeds regardless of the threshold, or a heavily leaked item could go undetected.
NUM_RAREST_SEEDS = 16

# Section lengths are rounded up to a multiple of this many words, so sections of similar length share passages.
_LENGTH_STEP = 16
_HITS_AT_ONCE = 2**19


class Candidates(NamedTuple):
    """Candidate pairs of a benchmark section and a text passage, with passage bounds given as word indices."""

    section: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram starting at each word."""
    hashes = words[: max(len(words) - length + 1, 0)]
    for offset in range(1, length):
        hashes = hashes * GOLDEN_GAMMA + words[offset : offset + len(hashes)]
    return hashes


def _select_rarest_per_window(
    surprisal: np.ndarray, ngram_counts: np.ndarray, window_sizes: np.ndarray
) -> np.ndarray:
    """Return the index of the rarest n-gram in each sliding window. Counts and window sizes are per section."""
    section_ids, positions = expand_segments(ngram_counts - window_sizes + 1)
    starts = lengths_to_offsets(ngram_counts)[section_ids] + positions
    max_offsets = window_sizes[section_ids] - 1
    rarest = starts
    for offset in range(1, window_sizes.max(initial=0)):
        candidates = starts + np.minimum(offset, max_offsets)
        rarest = np.where(surprisal[candidates] > surprisal[rarest], candidates, rarest)
    return rarest


class SeedIndex:
    """The build side of a hash join from seed n-grams to their benchmark sections."""

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        word_surprisal: np.ndarray,
        seed_words: int,
        leak_words: np.ndarray,
    ) -> None:
        """Index the word hashes, split into sections by `offsets`, using each word's corpus surprisal in bits.

        Every window of `leak_words` words in a section contains a seed, no matter how common its words are or
        how many sections contain it, so no verbatim copy of that length is missed.
        """
        self.words = words
        self.offsets = offsets
        self._seed_words = seed_words
        self.rounded_lengths = -(-np.diff(offsets) // _LENGTH_STEP) * _LENGTH_STEP
        counts = np.diff(offsets) - seed_words + 1
        section_ids, positions = expand_segments(counts)
        starts = offsets[section_ids] + positions
        ngrams = hash_ngrams(words, seed_words)[starts]
        surprisal = sum(word_surprisal[starts + i] for i in range(seed_words))

        is_seed = surprisal >= RARE_SURPRISAL_BITS
        is_seed[np.lexsort((-surprisal, section_ids))[positions < NUM_RAREST_SEEDS]] = (
            True
        )
        is_seed[
            _select_rarest_per_window(
                surprisal, counts, np.clip(leak_words - seed_words + 1, 1, counts)
            )
        ] = True
        seeds = np.flatnonzero(is_seed)[np.argsort(ngrams[is_seed])]
        self._grams = ngrams[seeds]
        self._section = section_ids[seeds].astype(np.int32)
        self._place = positions[seeds].astype(np.int16)
        # A bitmap of hash prefixes filters out most corpus n-grams before the binary search.
        self._shift = 64 - (len(seeds).bit_length() + 4)
        prefix_bitmap = np.zeros(2 ** (64 - self._shift), bool)
        prefix_bitmap[self._grams >> self._shift] = True
        self._possible = np.packbits(prefix_bitmap, bitorder="little")

    def candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[Candidates]:
        """Yield the passages around every seed hit in `words`, which `offsets` splits into texts.

        Results come in one or more batches because a seed can belong to any number of sections.
        """
        ngrams = hash_ngrams(words, self._seed_words)
        prefixes = (ngrams >> self._shift).view(np.int64)
        probes = np.flatnonzero(
            self._possible.take(prefixes >> 3) >> (prefixes & 7) & 1
        )
        probes = probes[
            probes + self._seed_words <= offsets[find_segment_ids(offsets, probes) + 1]
        ]
        starts, ends = (
            np.searchsorted(self._grams, ngrams[probes], side)
            for side in ("left", "right")
        )
        batch_ids = lengths_to_offsets(ends - starts)[:-1] // _HITS_AT_ONCE
        for batch in np.split(
            np.arange(len(probes)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            probe_ids, hit_offsets = expand_segments(ends[batch] - starts[batch])
            yield self._passages(
                starts[batch][probe_ids] + hit_offsets,
                probes[batch][probe_ids],
                offsets,
            )

    def _passages(
        self, seed: np.ndarray, hit_positions: np.ndarray, offsets: np.ndarray
    ) -> Candidates:
        """Return the distinct passages around the given hits, ordered by text, bin and section.

        Hits are binned by the section start they imply, with the section's rounded length as the bin width.
        Hits in the same bin share a passage, padded by half that length on each side to allow for inserted words.
        """
        text_ids = find_segment_ids(offsets, hit_positions)
        section_ids = self._section[seed]
        bins = (
            hit_positions - offsets[text_ids] - self._place[seed]
        ) // self.rounded_lengths[section_ids]
        # A section that would start before the text falls in bin -1.
        shape = len(offsets), bins.max(initial=0) + 2, len(self.offsets)
        unique_keys = np.unique(
            np.ravel_multi_index((text_ids, bins + 1, section_ids), shape)
        )
        text_ids, shifted_bins, section_ids = np.unravel_index(unique_keys, shape)
        bins = shifted_bins - 1
        length = self.rounded_lengths[section_ids]
        start = offsets[text_ids] + bins * length - length // 2
        return Candidates(
            section_ids,
            text_ids,
            *np.clip(
                (start, start + 3 * length), offsets[text_ids], offsets[text_ids + 1]
            ),
        )


def split_into_sections(
    offsets: np.ndarray, max_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into sections of at most `max_words` words that overlap by at least half.

    Returns the concatenated word indices of all sections, the section offsets into that array, and
    the index of each text's first section.
    """
    lengths = np.diff(offsets)
    max_starts = np.maximum(lengths - max_words, 0)
    section_counts = -(-max_starts // (max_words // 2)) + 1
    text_ids, index_in_text = expand_segments(section_counts)
    starts = offsets[text_ids] + np.minimum(
        index_in_text * (max_words // 2), max_starts[text_ids]
    )
    section_sizes = np.minimum(lengths[text_ids], max_words)
    section_ids, positions = expand_segments(section_sizes)
    return (
        starts[section_ids] + positions,
        lengths_to_offsets(section_sizes),
        lengths_to_offsets(section_counts),
    )
