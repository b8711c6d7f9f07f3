"""Process texts with NumPy in size-bounded chunks and add the results as DataFrame columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Small enough that intermediate arrays several times the size of the text still fit in the CPU caches.
CHUNK_BYTES = 2**18

# Lower than Spark's 64 MiB default because the JVM and each Python worker hold several copies of a batch.
BATCH_BYTES = 2**22
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one contiguous byte buffer. Text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | Sequence[bytes]) -> Texts:
        """Build a batch from non-null byte strings. The data buffer of an Arrow array is not copied."""
        array = (
            values.cast(pa.large_binary())
            if isinstance(values, pa.Array)
            else pa.array(values, pa.large_binary())
        )
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    def strings(self) -> list[str]:
        """Decode the texts, replacing invalid UTF-8 with U+FFFD."""
        return [text.decode(errors="replace") for text in self]

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


TextBatchFunction = Callable[[Texts], Mapping[str, object]]


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def select_text_bytes(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and `text_bytes` from the documents, for use with `iter_text_chunks`."""
    _limit_arrow_batch_size(docs.sparkSession)
    return docs.select(*columns, text_bytes().alias("text"))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless already set. It cannot be restored because evaluation is lazy."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def chunk_bounds(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that split an array into chunks of at most `max_bytes`. An oversized text gets its own chunk."""
    offsets = Texts.of(texts).offsets
    start = 0
    while start < len(texts):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split record batches into chunks, yielding each chunk's rows and its binary `text` column as `Texts`."""
    for batch in batches:
        for bounds in chunk_bounds(batch["text"], max_bytes):
            yield batch[bounds], Texts.of(batch["text"][bounds])


def with_text_columns(
    docs: DataFrame,
    batch_fn: TextBatchFunction,
    schema_ddl: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema_ddl` without a shuffle. `batch_fn` returns one value per text for each column.

    Only the text is sent to the Python workers. Existing columns with the same names are replaced.
    """
    _limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def compute(texts: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(fields))]
        for bounds in chunk_bounds(texts, max_bytes):
            values = batch_fn(Texts.of(texts[bounds]))
            arrays = [pa.array(values[field.name], field.type) for field in fields]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(results)

    return with_struct_fields(
        docs, F.arrow_udf(compute, schema)(text_bytes()), schema.names
    )


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Expand an expensive struct into columns, using a generator so that filter pushdown does not recompute it."""
    return df.drop(*names).select("*", F.inline(F.array(struct)))
