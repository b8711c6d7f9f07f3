"""File layout of a tokenised corpus, and a reader that streams it in training order without Spark.

manifest.json      the layout; written last, so a folder without it is incomplete
shard-000000.bin   raw token ids; every sequence has the same size in bytes
index/             a Parquet table with each sequence's location, checksum and documents
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from crashcast.llm.feistel import FeistelPermutation
from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate any sequence. A slot is a sequence's position in the training order."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    key: int
    dtype: str
    end_of_text: int
    vocabulary_sha256: str

    @property
    def n_sequences(self) -> int:
        """Number of sequences in the token stream. The last one is padded to full length."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """Number of shards. Only the last one may be partially filled."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """Permutation mapping a sequence's index in the token stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)

    def locate(self, slot: int) -> tuple[int, int]:
        """Return the shard containing a slot and the slot's byte offset within it."""
        shard, position = divmod(slot, self.sequences_per_shard)
        return shard, position * self.stride


@dataclass(frozen=True)
class ShardFolder:
    """A folder of shards at an absolute path or an Arrow-supported URI: file, hdfs, viewfs, s3, s3a, gs or abfs."""

    uri: str

    def layout(self) -> ShardLayout:
        """Read the manifest. Raises FileNotFoundError if the folder is incomplete."""
        file_system, path = self._resolve()
        with file_system.open_input_stream(f"{path}/{_MANIFEST}") as file:
            return ShardLayout(**json.loads(file.read()))

    def sequences(self, first_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield sequences in training order. To resume with a single seek, pass the number already consumed."""
        layout, (file_system, path) = self.layout(), self._resolve()
        if not 0 <= first_slot <= layout.n_sequences:
            raise ValueError(
                f"there are {layout.n_sequences} sequences, so reading cannot start at {first_slot}"
            )
        first_shard, offset = layout.locate(first_slot)
        for shard in range(first_shard, layout.n_shards):
            with file_system.open_input_file(f"{path}/{shard_name(shard)}") as file:
                file.seek(offset if shard == first_shard else 0)
                while sequence := file.read(layout.stride):
                    yield np.frombuffer(sequence, layout.dtype)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a temporary file and rename it on success, so failed or retried tasks cannot corrupt the output."""
        file_system, path = self._resolve()
        file_system.create_dir(path)
        temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, buffer_size=2**20) as file:
            yield file
        file_system.move(temp_path, f"{path}/{name}")

    def finish(self, layout: ShardLayout) -> None:
        """Write the manifest."""
        with self.create(_MANIFEST) as file:
            file.write(json.dumps(asdict(layout), indent=2).encode())

    def _resolve(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", self.uri))


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:06}.bin"
