"""Benchmark decontamination: detect exact and fuzzy matches of benchmark items in training texts.

Uses a seed-and-extend search with rare word n-grams from the items as seeds. Every n-gram of every text is
joined to the seeds map-side, and the passage around each hit is aligned with the item (Smith and Waterman,
"Identification of common molecular subsequences", 1981). Case, punctuation and whitespace are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.llm.alignment import MATCH, align, build_padded_matrix
from crashcast.llm.arrays import to_list_array, lengths_to_offsets
from crashcast.llm.rows import digest, stage
from crashcast.llm.seed_index import Candidates, SeedIndex, split_into_sections
from crashcast.llm.texts import (
    Texts,
    iter_text_chunks,
    select_text_bytes,
    text_bytes,
    with_text_columns,
)
from crashcast.llm.words import Words
from crashcast.operators.joins import lookup
from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate number of words per benchmark block sent to the tasks. The index uses up to 26 bytes per word.
BLOCK_WORDS = 2_000_000
SECTION_WORDS = 128

_COUNTER_BITS = 16
_ALIGNMENT_BATCH_SIZE = 256
_LEAKS_SCHEMA = "leaks ARRAY<STRUCT<similarity: DOUBLE, aligned_words: DOUBLE, item_id: BIGINT, start: BIGINT, end: BIGINT>>"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying an alignment as a leak.

    An alignment scores 1 per matching word, minus 0.5 per substitution, insertion or deletion. It is a leak
    if the score reaches `min_similarity` times the item length, capped at `enough_words`. The score must also
    reach `fewest_words`, unless the whole item matches. Items shorter than `seed_words` are skipped.
    """

    seed_words: int = 3
    min_similarity: float = 0.4
    fewest_words: int = 8
    enough_words: int = 13

    def words_needed(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum alignment score, in words, for each item length."""
        return np.minimum(
            np.clip(
                self.min_similarity * item_lengths, self.fewest_words, self.enough_words
            ),
            item_lengths,
        )


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add or replace the `leaks` column, listing the items of `benchmark` (item_id, text) found in each text.

    Each leak has a similarity from 0 to 1, aligned_words, item_id, and the start and end of the passage in
    code points. Leaks are sorted by descending similarity. Items longer than `SECTION_WORDS` words are split
    into overlapping sections that match independently. Identical items are deduplicated to their smallest id.

    A single-block benchmark scans the texts twice, for word counts and for matching, without shuffling them.
    Each additional block adds one scan. Returns one row per input row, regardless of id. A null or empty
    text, or an empty benchmark, produces an empty list. Items without text are ignored.
    """
    word_surprisal = _compute_word_surprisal(docs)
    sections = stage(_split_benchmark_sections(benchmark, rule))
    num_blocks = -(
        -(sections.agg(F.sum(F.size("words"))).first()[0] or 1) // block_words
    )

    def search_block(df: DataFrame, block: int) -> DataFrame:
        block_sections = (
            sections.filter(F.pmod(F.xxhash64("words"), F.lit(num_blocks)) == block)
            .orderBy("words")
            .toArrow()
        )
        return with_text_columns(
            df, _LeakMatcher(block_sections, word_surprisal, rule), _LEAKS_SCHEMA
        )

    keyed_df = docs.select(
        F.struct(docs.drop("leaks")["*"]).alias("doc"),
        "text",
        digest(text_bytes()).alias("key"),
    )
    result_df, leaks = search_block(keyed_df, 0), F.col("leaks")
    if num_blocks > 1:
        block_dfs = (
            search_block(keyed_df, block).filter(F.size(leaks) > 0).select("key", leaks)
            for block in range(1, num_blocks)
        )
        matches_df = reduce(
            DataFrame.union, (stage(block_df.distinct()) for block_df in block_dfs)
        )
        extra_leaks_df = stage(
            matches_df.groupBy("key").agg(
                F.flatten(F.collect_list(leaks)).alias("more")
            )
        )
        result_df, leaks = lookup(result_df, extra_leaks_df, ["key"]), F.concat(
            leaks, F.coalesce("more", F.array())
        )
    return result_df.select("doc.*", F.sort_array(leaks, asc=False).alias("leaks"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `with_leaks` finds no leaks."""
    annotated_df = with_leaks(
        docs.select(F.struct("*").alias("original"), "text"), benchmark, rule
    )
    return annotated_df.filter(F.size("leaks") == 0).select("original.*")


def _hash_to_counter_indices(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes >> (64 - _COUNTER_BITS)).astype(np.intp)


def _compute_word_surprisal(docs: DataFrame) -> np.ndarray:
    """Compute word surprisal in bits over all texts, hashing words into a fixed number of counters."""

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**_COUNTER_BITS, np.int64)
        for _, texts in iter_text_chunks(batches):
            counts += np.bincount(
                _hash_to_counter_indices(Words.of(texts).hashes()),
                minlength=len(counts),
            )
        yield pa.record_batch(
            {"counter": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = select_text_bytes(docs).mapInArrow(
        count_partition_words, "counter BIGINT, count BIGINT"
    )
    totals = (
        partial_counts_df.groupBy("counter")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.full(2**_COUNTER_BITS, 0.5)
    counts[totals["counter"].to_numpy()] += totals["count"].to_numpy()
    return -np.log2(counts / counts.sum())


def _split_benchmark_sections(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Split benchmark items into deduplicated sections, each with its word hashes and item_id."""

    def split_items(texts: Texts) -> dict[str, pa.Array]:
        words = Words.of(texts)
        word_indices, section_offsets, item_offsets = split_into_sections(
            words.offsets, SECTION_WORDS
        )
        return {
            "sections": to_list_array(
                to_list_array(
                    words.hashes()[word_indices].view(np.int64), section_offsets
                ),
                item_offsets,
            )
        }

    items_df = with_text_columns(
        benchmark.select("item_id", "text"),
        split_items,
        "sections ARRAY<ARRAY<BIGINT>>",
    )
    sections = items_df.select("item_id", F.explode("sections").alias("words")).filter(
        F.size("words") >= rule.seed_words
    )
    return sections.groupBy("words").agg(F.min("item_id").cast("long").alias("item_id"))


class _LeakMatcher:
    """Match chunks of texts against one block of benchmark sections.

    When sections are sorted by their words, those with a common prefix are adjacent and share its alignment.
    """

    def __init__(
        self, sections: pa.Table, word_surprisal: np.ndarray, rule: LeakRule
    ) -> None:
        word_lists = sections["words"].combine_chunks()
        hashes = word_lists.flatten().to_numpy().view(np.uint64)
        lengths = word_lists.value_lengths().to_numpy()
        min_leak_words = np.ceil(rule.words_needed(lengths)).astype(np.int64)
        self._index = SeedIndex(
            hashes,
            lengths_to_offsets(lengths),
            word_surprisal[_hash_to_counter_indices(hashes)],
            rule.seed_words,
            min_leak_words,
        )
        self._item_ids = sections["item_id"].combine_chunks()
        self._lengths = lengths
        self._rule = rule

    def __call__(self, texts: Texts) -> dict[str, pa.Array]:
        words = Words.of(texts)
        hashes = words.hashes()
        leaks = np.zeros((5, 0), np.int64)
        for candidates in self._index.candidates(hashes, words.offsets):
            leaks = self._best(np.hstack((leaks, self._leaks(candidates, hashes))))
        text_idx, section_idx, score, start, end = leaks
        fields = {
            "similarity": score / MATCH / self._lengths[section_idx],
            "aligned_words": score / MATCH,
            "item_id": self._item_ids.take(section_idx),
            "start": words.starts[start] - words.text_starts[text_idx],
            "end": words.ends[end - 1] - words.text_starts[text_idx],
        }
        leak_structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return {
            "leaks": to_list_array(
                leak_structs, np.searchsorted(text_idx, np.arange(len(texts) + 1))
            )
        }

    def _leaks(self, candidates: Candidates, hashes: np.ndarray) -> np.ndarray:
        """Return a matrix with one column per leak and rows (text, section, score, start word, end word)."""
        score, start, end = self._align(candidates, hashes)
        is_leak = score / MATCH >= self._rule.words_needed(
            self._lengths[candidates.section]
        )
        return np.stack(
            (
                candidates.text,
                candidates.section,
                score,
                candidates.start + start,
                candidates.start + end,
            )
        )[:, is_leak]

    def _best(self, leaks: np.ndarray) -> np.ndarray:
        """Keep the highest-scoring leak per (text, section), ordered by text. Ties go to the earliest match."""
        text_idx, section_idx, score, _, end = leaks
        order = np.lexsort((end, -score))
        return leaks[
            :,
            order[
                np.unique(
                    (text_idx * len(self._lengths) + section_idx)[order],
                    return_index=True,
                )[1]
            ],
        ]

    def _align(self, candidates: Candidates, hashes: np.ndarray) -> np.ndarray:
        """Align candidates in batches, returning one column per candidate with rows (score, start, end)."""
        index = self._index
        results = np.zeros((3, len(candidates.text)), np.int64)
        by_length = np.argsort(index.rounded_lengths[candidates.section], kind="stable")
        for start in range(0, len(by_length), _ALIGNMENT_BATCH_SIZE):
            batch = by_length[start : start + _ALIGNMENT_BATCH_SIZE]
            section_idx = candidates.section[batch]
            items = build_padded_matrix(
                index.words,
                index.offsets[section_idx],
                index.offsets[section_idx + 1],
                padding=0,
            )
            results[:, batch] = align(
                items,
                build_padded_matrix(
                    hashes, candidates.start[batch], candidates.end[batch], padding=1
                ),
            )
        return results
