from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crashcast.llm import seed_index
from crashcast.llm.alignment import GAP, MATCH, MISMATCH, align
from crashcast.llm.arrays import mix64
from crashcast.llm.decontamination import drop_contaminated, with_leaks
from crashcast.session import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    assert_columns_preserved,
    count_documents,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = {
    1: generate_text(-1, 40, "de"),
    2: generate_text(502, 15),
    3: generate_text(503, 700),
    4: generate_text(504, 5, "ru"),
    5: "on the",
}
BENCHMARK_ROWS = [
    *BENCHMARK_ITEMS.items(),
    (6, None),
    (7, ""),
    (8, BENCHMARK_ITEMS[2]),
    (2, BENCHMARK_ITEMS[2]),
    (None, generate_text(509, 30)),
]


def _surround_with_filler(passage: str, seed: int) -> str:
    return f"{generate_text(seed, 150, 'de')}. {passage} {generate_text(seed + 1, 90)}"


def _slice_item(item_id: int, start: int, end: int) -> str:
    return " ".join(BENCHMARK_ITEMS[item_id].split()[start:end])


CONTAMINATED_DOCS = {
    Doc(1, _surround_with_filler(BENCHMARK_ITEMS[1], 10)): {1},
    Doc(2, BENCHMARK_ITEMS[2].upper().replace(" ", ",\n")): {2},
    Doc(3, _surround_with_filler(replace_words(BENCHMARK_ITEMS[1], every=4), 20)): {1},
    Doc(
        4,
        _surround_with_filler(
            f"{_slice_item(1, 0, 9)} and some more words {_slice_item(1, 9, 18)} {_slice_item(1, 22, 31)}",
            30,
        ),
    ): {1},
    Doc(5, f"{_slice_item(1, 20, 40)} {_slice_item(1, 0, 20)}"): {1},
    Doc(6, _surround_with_filler(_slice_item(3, 310, 335), 40)): {3},
    Doc(7, f"{BENCHMARK_ITEMS[4]} {generate_text(50, 30_000)} {BENCHMARK_ITEMS[2]}"): {
        2,
        4,
    },
    Doc(None, generate_text(509, 30)): {None},
    # An item leaked so often that its words are among the most frequent in the corpus.
    **{Doc(1000 + i, f"{BENCHMARK_ITEMS[2]} " * 20): {2} for i in range(150)},
}
CLEAN_DOCS = [
    *(
        Doc(doc_id, _surround_with_filler("on the", 2 * doc_id))
        for doc_id in range(100, 140)
    ),
    Doc(20, _surround_with_filler(_slice_item(1, 5, 11), 60)),
    Doc(21, " ".join(reversed(BENCHMARK_ITEMS[1].split()))),
    Doc(22, _slice_item(2, 0, 7)),
    Doc(23, _slice_item(2, 7, 14)),
    *EDGE_CASE_DOCS,
]


def _make_benchmark_df(spark, rows=BENCHMARK_ROWS):
    return literal_rows(spark, rows, "item_id BIGINT, text STRING")


def _best_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal_score = scores[i, j] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(2, 5), max_size=12), st.lists(st.integers(2, 5), max_size=25)
)
def test_alignment_returns_optimal_score_and_span(item, passage):
    (score,), (start,), (end,) = align(
        np.array([[*item, 0, 0]]), np.array([[*passage, 1, 1]])
    )
    assert (
        score
        == _best_alignment_score(item, passage)
        == _best_alignment_score(item, passage[start:end])
    )
    assert end <= len(passage)


def test_batch_alignment_with_shared_prefixes_matches_individual_alignment():
    rng = np.random.default_rng(0)
    items = np.tile(sorted(rng.integers(2, 5, (60, 6)).tolist()), (3, 1))
    passages = np.repeat(rng.integers(2, 6, (4, 20)), 45, axis=0)
    individual_alignments = [
        align(item[None], passage[None]) for item, passage in zip(items, passages)
    ]
    assert np.array_equal(align(items, passages), np.hstack(individual_alignments))


def test_batching_seed_hits_preserves_all_candidates(monkeypatch):
    def collect_batches() -> list[set]:
        return [
            set(zip(*pairs))
            for pairs in index.candidates(np.tile(passage, 6), np.arange(4) * 60)
        ]

    passage = mix64(np.arange(30, dtype=np.uint64))
    index = seed_index.SeedIndex(
        np.tile(passage, 20), np.arange(21) * 30, np.full(600, 10.0), 3, np.full(20, 12)
    )
    (all_candidates,) = collect_batches()
    monkeypatch.setattr(seed_index, "_HITS_AT_ONCE", 50)
    assert (
        len(collect_batches()) > 1 and set().union(*collect_batches()) == all_candidates
    )


@pytest.mark.parametrize("block_words", [1_000_000, 600])
def test_detects_verbatim_edited_and_partial_copies_without_false_positives(
    spark, block_words
):
    rows = with_leaks(
        documents(spark, [*CONTAMINATED_DOCS, *CLEAN_DOCS]),
        _make_benchmark_df(spark),
        block_words=block_words,
    ).collect()
    assert len(rows) == len(CONTAMINATED_DOCS) + len(CLEAN_DOCS)
    assert {
        Doc(*row[:4]): {leak.item_id for leak in row.leaks} for row in rows if row.leaks
    } == CONTAMINATED_DOCS
    verbatim, edited = (
        next(row for row in rows if row.doc_id == doc_id) for doc_id in (1, 3)
    )
    (leak,) = verbatim.leaks
    assert (
        leak.similarity,
        leak.aligned_words,
        verbatim.text[leak.start : leak.end],
    ) == (1, 40, BENCHMARK_ITEMS[1])
    assert edited.leaks[0].aligned_words == 30 - 9 / 2


@pytest.mark.parametrize(("items", "copies"), [(9, 1), (300, 1), (9, 300)])
def test_shared_passage_matches_every_item_containing_it(spark, items, copies):
    # With many copies in the corpus, no n-gram of the passage is rare.
    passage = generate_text(600, 100)
    questions = [generate_text(700 + i, 20 + i % 5, "ru") for i in range(items)]
    texts = [
        f"{passage} {question}" if i % 3 else f"{question} {passage}"
        for i, question in enumerate(questions)
    ]
    contaminated_docs = [
        Doc(1, _surround_with_filler(" ".join([passage] * copies), 70)),
        Doc(2, replace_words(passage, every=20)),
    ]
    clean_doc = Doc(3, generate_text(80, 5000, "de"))
    docs_df = documents(spark, [*contaminated_docs, clean_doc])
    benchmark_df = _make_benchmark_df(spark, list(enumerate(texts)))
    leaks_by_id = dict(
        with_leaks(docs_df, benchmark_df).select("doc_id", "leaks").collect()
    )
    for doc_id, expected_score in ((1, 100), (2, 95 - 4 / 2)):
        assert sorted(
            (leak.item_id, leak.aligned_words) for leak in leaks_by_id[doc_id]
        ) == [(i, expected_score) for i in range(items)]
    assert {
        contaminated_docs[0].text[leak.start : leak.end] for leak in leaks_by_id[1]
    } == {passage}
    assert count_documents(drop_contaminated(docs_df, benchmark_df)) == Counter(
        [clean_doc]
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*CONTAMINATED_DOCS, *CLEAN_DOCS])
    )
    clean_df = drop_contaminated(
        docs_df, with_conflicting_columns(_make_benchmark_df(spark))
    )
    assert count_documents(clean_df) == Counter(CLEAN_DOCS)
    assert_columns_preserved(clean_df)


def test_handles_empty_benchmark_or_corpus(spark):
    assert (
        drop_contaminated(
            documents(spark, CLEAN_DOCS[:3]), _make_benchmark_df(spark, [])
        ).count()
        == 3
    )
    assert with_leaks(documents(spark, []), _make_benchmark_df(spark)).isEmpty()
