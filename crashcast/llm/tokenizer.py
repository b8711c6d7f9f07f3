"""Byte-level BPE with a pretrained vocabulary that is loaded once and serialized with the tasks."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from crashcast.llm.arrays import lengths_to_offsets
from crashcast.llm.texts import Texts
from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that the published byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that cannot start a Unicode whitespace character in UTF-8.
_STARTS_WORD = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3)
)

# Maximum characters per encode call. Pre-tokenization and merging break down on very long words or whitespace runs.
_MAX_PART_LENGTH = 2**14
_UP_TO_LAST_WORD_END = re.compile(r".*\S(?=[ \n])", re.DOTALL)


@dataclass(frozen=True)
class Tokenizer:
    """Maps token ids to bytes. The first id past the vocabulary is the end-of-text token."""

    vocabulary: tuple[bytes, ...]

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a tiktoken rank file, defaulting to the 50k vocabulary in TOKENIZER_DIR."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a vocabulary, or set TOKENIZER_DIR")
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        lines = map(bytes.split, file.read_bytes().splitlines())
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(tuple(tokens[rank] for rank in range(len(tokens))))

    @property
    def end_of_text(self) -> int:
        """The token id appended to every text and used to pad the last sequence."""
        return len(self.vocabulary)

    @property
    def dtype(self) -> np.dtype:
        """The narrowest little-endian dtype that fits every token id."""
        return np.dtype("<u2" if self.end_of_text < 2**16 else "<u4")

    def sha256(self) -> str:
        """Return a SHA-256 fingerprint of the vocabulary."""
        return hashlib.sha256(
            b" ".join(map(base64.b64encode, self.vocabulary))
        ).hexdigest()

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to UTF-8 bytes. The input must not contain the end-of-text id."""
        return b"".join(self.vocabulary[token_id] for token_id in ids.tolist())


class Encoder:
    """Encodes chunks of texts within a task. Construction is expensive, so reuse instances.

    Tokens never cross the boundary before a word's leading space, and most words repeat many times in a
    chunk. Texts are therefore split at those spaces, and each distinct word is encoded once.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        ranks = {token: rank for rank, token in enumerate(tokenizer.vocabulary)}
        self._encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.array([len(token) for token in tokenizer.vocabulary])
        self._end = np.array([tokenizer.end_of_text], tokenizer.dtype)

    def __call__(self, texts: Texts) -> list[bytes]:
        """Encode each text as packed token ids followed by the end-of-text id. Texts must be valid UTF-8."""
        is_leading_space = np.append(
            (texts.data[:-1] == ord(" ")) & _STARTS_WORD.take(texts.data[1:]), False
        )
        is_leading_space[texts.offsets - 1] = False
        split_points = np.flatnonzero(is_leading_space)
        split_offsets = np.searchsorted(split_points, texts.offsets)

        # The prefix of each text before its first split point may be empty and is encoded separately.
        parts = Texts(
            texts.data, np.insert(split_points, split_offsets, texts.offsets)
        ).to_arrow()
        is_prefix = np.insert(
            np.zeros(len(split_points), bool), split_offsets[:-1], True
        )
        words = parts.filter(~is_prefix).dictionary_encode()
        packed = Texts.of(
            self._each_word(Texts.of(words.dictionary)).take(words.indices)
        )
        prefixes = parts.filter(is_prefix).to_pylist()
        encoded_tails = Texts(packed.data, packed.offsets[split_offsets])
        return [
            b"".join((self._ids(prefix), tail, self._end))
            for prefix, tail in zip(prefixes, encoded_tails)
        ]

    def _each_word(self, words: Texts) -> pa.Array:
        ids = self._ids(words.data.tobytes())
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), words.offsets
        )
        return Texts(ids.view(np.uint8), token_offsets * ids.itemsize).to_arrow()

    def _ids(self, text: bytes) -> np.ndarray:
        ids = [
            self._encoding.encode_to_numpy(part, disallowed_special=())
            for part in _split_at_word_boundaries(text.decode())
        ]
        return np.concatenate([self._end[:0], *ids]).astype(self._end.dtype)


def _split_at_word_boundaries(text: str) -> Iterator[str]:
    """Split long text at word ends, which tokens never span. Split mid-word only if a part has no word end."""
    start = 0
    while start < len(text):
        end = start + _MAX_PART_LENGTH
        if end < len(text) and (match := _UP_TO_LAST_WORD_END.match(text, start, end)):
            end = match.end()
        yield text[start:end]
        start = end
