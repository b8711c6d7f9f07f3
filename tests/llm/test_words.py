from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from crashcast.llm.texts import chunk_bounds
from crashcast.llm.words import Words, find_word_boundaries
from tests.llm.corpus import make_texts


def _split_words(*strings: str, keep_signs: bool = False) -> list[list[str]]:
    words = Words.of(make_texts(*strings), keep_signs)
    spans = [slice(start, end) for start, end in zip(words.starts, words.ends)]
    return [
        [" ".join(strings)[span] for span in spans[start_word:end_word]]
        for start_word, end_word in zip(words.offsets, words.offsets[1:])
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab é\t\n\x0b\x0c\r\x08\x0e\x1c ", max_size=8), max_size=5))
def test_whitespace_tokenization_matches_bytes_split(strings):
    texts = make_texts(*strings)
    actual = [
        texts.data[start:end].tobytes()
        for start, end in zip(*find_word_boundaries(texts))
    ]
    assert actual == [word for text in strings for word in text.encode().split()]


def test_words_are_alphanumeric_runs_or_single_ideographs():
    assert _split_words("It's 4x, naïve!", "", "日本ab") == [
        ["It", "s", "4x", "naïve"],
        [],
        ["日", "本", "ab"],
    ]
    assert _split_words("a, b!!", keep_signs=True) == [["a", ",", "b", "!", "!"]]


def test_word_hash_is_independent_of_case_position_and_chunk():
    first = Words.of(make_texts("Élan vital")).hashes()
    second = Words.of(make_texts("no", "more  éLAN, lané")).hashes()
    assert first[0] == second[2]
    assert len({*first, *second}) == 5


def test_chunks_are_size_bounded_but_do_not_split_oversized_texts():
    texts = pa.array([b"xx", b"aaa", b"", b"bb", b"c" * 9, b"d"]).slice(1)
    assert list(chunk_bounds(texts, 5)) == [slice(0, 3), slice(3, 4), slice(4, 5)]
