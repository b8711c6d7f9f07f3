from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crashcast.llm.suffix_dedup import remove_duplicate_substrings
from crashcast.llm.suffix_sort import (
    AnchorSelector,
    multikey_quicksort,
    bytes_to_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    assert_columns_preserved,
    documents,
    replace_words,
    generate_text,
    make_texts,
    with_conflicting_columns,
)


def by_all_windows(texts: list[str | None], length: int) -> list[tuple[tuple, bytes]]:
    """Return each text's removed spans and remaining bytes after brute-force substring deduplication."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[pos : pos + length]
        for text in encoded
        for pos in range(len(text) - length + 1)
    )
    results = []
    for text in encoded:
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if counts[text[pos : pos + length]] > 1:
                duplicate_mask[pos : pos + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def _assert_matches_brute_force(
    spark, docs: list[Doc], length: int, bucket_pieces: int
) -> None:
    rows = remove_duplicate_substrings(
        documents(spark, docs), length, bucket_pieces
    ).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    )
    expected = by_all_windows([doc.text for doc in docs], length)
    assert actual == Counter(
        (doc.doc_id, *result) for doc, result in zip(docs, expected)
    )
    assert sum(bool(spans and remaining) for spans, remaining in expected) > 10


@settings(database=None, deadline=None)
@given(st.text("ab\x00é", min_size=30, max_size=90), st.integers(8, 29))
def test_multikey_quicksort_ranks_match_builtin_sort(text, length):
    data = (text * 2).encode()
    starts = np.arange(len(data) - length + 1)
    keys = [(start % 2, data[start : start + length]) for start in starts]
    ranks = multikey_quicksort(
        bytes_to_tokens(np.frombuffer(data, np.uint8)), starts, length, starts % 2
    )
    assert ranks.tolist() == list(map(sorted(keys).index, keys))


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("ab", max_size=70), min_size=1, max_size=5), st.integers(16, 25)
)
def test_pieces_cover_each_window_once_and_equal_windows_share_anchor_offset(
    strings, length
):
    texts = make_texts(*strings, *(text[3:] for text in strings))
    selector = AnchorSelector(length)
    pieces = selector.pieces(texts, bytes_to_tokens(texts.data))
    anchors = [
        (pos, anchor)
        for _, start, anchor, end in zip(*pieces)
        for pos in range(start, end - length + 1)
    ]
    bounds = zip(texts.offsets, texts.offsets[1:])
    assert [pos for pos, _ in anchors] == [
        pos for start, end in bounds for pos in range(start, end - length + 1)
    ]
    anchor_offsets = {}
    for pos, anchor in anchors:
        assert 0 <= anchor - pos <= length - selector.lead
        assert (
            anchor_offsets.setdefault(
                texts.data[pos : pos + length].tobytes(), anchor - pos
            )
            == anchor - pos
        )


@pytest.mark.parametrize("bucket_pieces", [5000, 7])
def test_removes_exact_byte_spans_of_duplicates_within_and_across_documents(
    spark, bucket_pieces
):
    passage = generate_text(1, 70, "de")
    line = generate_text(2, 80)
    docs = [
        *(
            Doc(
                i,
                f"{generate_text(i, 30)}{passage[i % 9 :]}{generate_text(-i, 9, 'ru')}",
            )
            for i in range(10, 60)
        ),
        *(Doc(i, f"{i}<{line[:150]}>{generate_text(i, 40)}") for i in range(60, 90)),
        *(
            Doc(length, f"{delimiter}{generate_text(length, 80)[:length]}{delimiter}")
            for length in (199, 200, 201)
            for delimiter in "[]"
        ),
        Doc(300, generate_text(300, 500)),
        Doc(301, replace_words(generate_text(300, 500), every=35)),
        Doc(302, "a" * 200),
        Doc(303, "b" * 201),
        Doc(304, f"{generate_text(304, 20)} {'é la ' * 150}{generate_text(305, 20)}"),
        # A passage split across two documents is not a duplicate of the full passage.
        Doc(305, generate_text(306, 60)[:150]),
        Doc(306, generate_text(306, 60)[150:300]),
        Doc(307, generate_text(306, 60)),
        *EDGE_CASE_DOCS,
    ]
    _assert_matches_brute_force(spark, docs, 200, bucket_pieces)


def test_finds_duplicates_in_random_binary_text_across_bucket_boundaries(spark):
    rng = random.Random(3)
    docs = [
        Doc(i, "".join(rng.choices("a\x00", (3, 1), k=rng.randrange(150))))
        for i in range(120)
    ]
    _assert_matches_brute_force(spark, docs, 21, bucket_pieces=11)


def test_preserves_other_columns(spark):
    result = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, [Doc(1, "short")]))
    )
    assert_columns_preserved(result, replaced=["removed", "kept"])


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
