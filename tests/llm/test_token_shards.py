from __future__ import annotations

import hashlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from crashcast.llm.feistel import FeistelPermutation
from crashcast.llm.shard_files import ShardFolder, shard_name
from crashcast.llm.token_shards import write_token_shards
from crashcast.llm.tokenizer import SPLIT_PATTERN, Encoder, Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    generate_text,
    make_texts,
    with_conflicting_columns,
)

DOCS = [
    *(Doc(i, generate_text(i, i)) for i in range(60)),
    *EDGE_CASE_DOCS,
    *[Doc(70, "<|endoftext|> is only text")] * 9,
    *[Doc(71, "twice")] * 2,
]
SHARD_OPTIONS = {"sequence_length": 256, "sequences_per_shard": 70, "key": 7}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="module")
def encoders(tokenizer):
    ranks = {token: rank for rank, token in enumerate(tokenizer.vocabulary)}
    reference = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Encoder(tokenizer), reference


@pytest.fixture(scope="module")
def written(spark, tokenizer, tmp_path_factory):
    folder = tmp_path_factory.mktemp("with space") / "shards"
    index = write_token_shards(
        with_conflicting_columns(documents(spark, DOCS)),
        str(folder),
        tokenizer,
        **SHARD_OPTIONS,
    )
    return folder, sorted(index.collect())


def _read_shards(folder: Path) -> list[bytes]:
    return [file.read_bytes() for file in sorted(folder.glob("*.bin"))]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, key=-3)
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(range(size))
    assert permutation.backward(slots).tolist() == list(range(size))


def test_permutation_is_uncorrelated_with_input_and_across_keys():
    indices = np.arange(5000)
    first, second = (FeistelPermutation(10**15, key).forward(indices) for key in (0, 1))
    assert np.abs(np.corrcoef([indices, first, second]) - np.eye(3)).max() < 0.05
    with pytest.raises(ValueError):
        FeistelPermutation(5, 0).forward(np.array([5]))


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.text("ab's1.é—    \n\t\x1c\x85\xa0\u2003\u3000", max_size=30),
        min_size=1,
        max_size=5,
    )
)
@example(["  \n\n It's ".join(generate_text(i, 7, "de") for i in range(2000))])
def test_token_ids_match_unchunked_encoding(tokenizer, encoders, strings):
    encode, reference = encoders
    ids = [
        np.frombuffer(packed, tokenizer.dtype).tolist()
        for packed in encode(make_texts(*strings))
    ]
    assert ids == [
        [*reference.encode_ordinary(text), tokenizer.end_of_text] for text in strings
    ]


def test_long_words_and_whitespace_runs_round_trip(tokenizer, encoders):
    long_text = "a" * 40_000 + " " * 40_000
    (packed,) = encoders[0](make_texts(long_text))
    assert (
        tokenizer.decode(np.frombuffer(packed, tokenizer.dtype)[:-1])
        == long_text.encode()
    )


def test_inverting_permutation_restores_all_documents(written, tokenizer):
    folder, index = written
    shard_folder = ShardFolder(str(folder))
    layout = shard_folder.layout()
    slots = layout.order.forward(np.arange(layout.n_sequences))
    stream = np.stack(list(shard_folder.sequences()))[slots].ravel()
    assert (stream[layout.n_tokens - 1 :] == layout.end_of_text).all()

    ends = np.flatnonzero(stream[: layout.n_tokens] == layout.end_of_text)
    restored = Counter()
    for doc_index, (start, end) in enumerate(zip([0, *ends + 1], ends)):
        sequence = end // layout.sequence_length
        doc_id = index[slots[sequence]].doc_ids[
            doc_index - np.searchsorted(ends, sequence * layout.sequence_length)
        ]
        restored[doc_id, tokenizer.decode(stream[start:end]).decode()] += 1
    assert restored == Counter((doc.doc_id, doc.text or "") for doc in DOCS)


def test_index_locates_every_sequence_at_fixed_stride(written):
    folder, index = written
    layout = ShardFolder(str(folder)).layout()
    shards = _read_shards(folder)
    assert [row.slot for row in index] == list(range(layout.n_sequences))
    assert len(shards) > 8 and {len(shard) for shard in shards[:-1]} == {70 * 256 * 2}
    assert sum(row.n_tokens for row in index) == layout.n_tokens
    for row in index:
        assert (
            hashlib.sha256(
                shards[row.shard][row.byte_offset :][: layout.stride]
            ).hexdigest()
            == row.sha256
        )
    assert sum(71 in row.doc_ids for row in index) == 2


def test_reading_resumes_at_any_slot(written):
    shard_folder = ShardFolder(str(written[0]))
    all_sequences = [sequence.tobytes() for sequence in shard_folder.sequences()]
    for slot in (1, 69, 70, 141, len(all_sequences)):
        assert [
            sequence.tobytes() for sequence in shard_folder.sequences(slot)
        ] == all_sequences[slot:]


def test_shards_are_independent_of_row_order_and_partitioning(
    spark, written, tokenizer, tmp_path
):
    write_token_shards(
        documents(spark, DOCS[::-1]).repartition(3),
        f"{tmp_path}/again",
        tokenizer,
        **SHARD_OPTIONS,
    )
    assert _read_shards(tmp_path / "again") == _read_shards(written[0])


def test_shard_writes_are_atomic_and_retryable(tmp_path):
    shard_folder = ShardFolder(str(tmp_path))
    with pytest.raises(InterruptedError), shard_folder.create(shard_name(0)) as file:
        file.write(b"half")
        raise InterruptedError
    assert _read_shards(tmp_path) == []
    for _ in range(2):
        with shard_folder.create(shard_name(0)) as file:
            file.write(b"whole")
    assert _read_shards(tmp_path) == [b"whole"]


def test_rejects_existing_output_folder(spark, tokenizer, tmp_path):
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, DOCS[:1]), str(tmp_path), tokenizer)


def test_empty_input_writes_manifest_without_shards(spark, tokenizer, tmp_path):
    assert write_token_shards(
        documents(spark, []), f"{tmp_path}/none", tokenizer
    ).isEmpty()
    assert list(ShardFolder(f"{tmp_path}/none").sequences()) == []
