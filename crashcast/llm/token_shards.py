"""Tokenize a corpus and write it as shards in training order.

Documents, each followed by an end-of-text id, are concatenated into one stream ordered by a keyed hash.
The stream is split into fixed-length sequences, a keyed Feistel permutation assigns each sequence a slot,
and each slot range is shuffled to the task that writes its shard. A trainer can read the files sequentially
and compute the offset to resume from. No global sort is needed: stream positions are running sums within
blocks of the hash range, plus a fixed-size table of block offsets.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crashcast.llm.arrays import lengths_to_offsets, expand_segments
from crashcast.llm.rows import releasing_shuffles, repeat_rows, stage
from crashcast.llm.shard_files import ShardLayout, ShardFolder, shard_name
from crashcast.llm.texts import Texts, iter_text_chunks, select_text_bytes
from crashcast.llm.tokenizer import Encoder, Tokenizer
from crashcast.session import literal_rows, scratch_space, register_pickle_by_value
from crashcast.sources import folders

register_pickle_by_value(__name__)

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_SHARD = 8192
INDEX_SCHEMA = "slot BIGINT, shard BIGINT, byte_offset BIGINT, n_tokens BIGINT, sha256 STRING, doc_ids ARRAY<BIGINT>"

_CHUNK_BYTES = 2**23
_BLOCK_BITS = 16
# Number of epochs in the stream. Copies of a row are spread across epochs to avoid repetition within a sequence.
_MAX_EPOCHS = 4
# Number of waves in which shards are written. Only one wave's shuffle files are on disk at a time.
_WAVES = 2


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
    key: int = 0,
) -> DataFrame:
    """Write `docs` as token shards to a new folder readable by `ShardFolder`, and return the index.

    The index has one row per sequence: slot, shard, byte_offset, n_tokens (excluding padding), the sha256
    of its bytes, and its source doc_ids in order. Output is deterministic for the same rows and key,
    regardless of partitioning. Raises `FileExistsError` if the folder already exists.

    Long texts span as many sequences as needed. A null or empty text produces only the end-of-text id.
    Duplicate rows are written once per occurrence, ids may be null, and other columns are ignored.
    Empty input produces a manifest with no shards and an empty index.
    """
    if sequence_length < 1 or sequences_per_shard < 1:
        raise ValueError("sequence_length and sequences_per_shard must be at least 1")
    spark = docs.sparkSession
    file_system, path = folders.resolve_hadoop_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(folder)
    shard_folder = ShardFolder(file_system.makeQualified(path).toUri().toASCIIString())

    with scratch_space(spark), releasing_shuffles(spark):
        encoded = stage(_with_running_sums(_tokenize_documents(docs, tokenizer, key)))
        block_starts, n_tokens = _compute_block_offsets(encoded)
        tokenizer_metadata = (
            tokenizer.dtype.str,
            tokenizer.end_of_text,
            tokenizer.sha256(),
        )
        layout = ShardLayout(
            n_tokens, sequence_length, sequences_per_shard, key, *tokenizer_metadata
        )
        stream = _build_token_stream(encoded, block_starts)
        shards_per_wave = max(
            -(-layout.n_shards // _WAVES), spark.sparkContext.defaultParallelism
        )
        for first_shard in range(0, layout.n_shards, shards_per_wave):
            shards = range(
                first_shard, min(first_shard + shards_per_wave, layout.n_shards)
            )
            _write(
                _split_into_shard_fragments(stream, layout, shards),
                layout,
                shard_folder,
            ).write.mode("append").parquet(f"{folder}/index")
    if not layout.n_shards:
        literal_rows(spark, [], INDEX_SCHEMA).write.parquet(f"{folder}/index")
    shard_folder.finish(layout)
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _tokenize_documents(docs: DataFrame, tokenizer: Tokenizer, key: int) -> DataFrame:
    """Compute each document's sort key and packed token ids. Duplicates within a chunk become one row with a count."""
    schema = StructType.fromDDL("rank BIGINT, doc_id BIGINT, ids BINARY, copies BIGINT")
    arrow_schema = to_arrow_schema(schema)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch, texts in iter_text_chunks(batches, _CHUNK_BYTES):
            encoder = encoder or Encoder(tokenizer)
            counts = Counter(
                zip(
                    batch["rank"].to_pylist(),
                    batch["doc_id"].to_pylist(),
                    encoder(texts),
                )
            )
            yield pa.record_batch([*zip(*counts), list(counts.values())], arrow_schema)

    sanitized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.make_valid_utf8("text").alias("text"),
    )
    ranked = select_text_bytes(sanitized, "doc_id").withColumn(
        "rank", F.xxhash64(F.lit(str(key)), "doc_id", "text")
    )
    length = F.expr(f"octet_length(ids) div {tokenizer.dtype.itemsize}")
    return ranked.mapInArrow(encode_batches, schema).withColumn("length", length)


def _with_running_sums(encoded: DataFrame) -> DataFrame:
    """Add each row's block and per-epoch token counts for the row (`own`) and preceding rows in its block (`ahead`)."""
    blocks = encoded.withColumn(
        "block", F.shiftrightunsigned("rank", 64 - _BLOCK_BITS)
    ).repartition("block")
    merged = blocks.groupBy("block", "rank", "doc_id", "length", "ids").agg(
        F.sum("copies").alias("copies")
    )
    token_counts = [
        F.col("length")
        * F.expr(f"(copies + {_MAX_EPOCHS - 1 - epoch}) div {_MAX_EPOCHS}")
        for epoch in range(_MAX_EPOCHS)
    ]
    window = (
        Window.partitionBy("block")
        .orderBy("rank", "doc_id", "ids")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return merged.withColumns(
        {
            "own": F.array(token_counts),
            "ahead": F.array(
                [F.sum(count).over(window) - count for count in token_counts]
            ),
        }
    )


def _compute_block_offsets(encoded: DataFrame) -> tuple[DataFrame, int]:
    """Return each block's start offset per epoch and the total token count of the stream."""
    sums = [
        F.sum(F.col("own")[epoch]).alias(f"lap_{epoch}") for epoch in range(_MAX_EPOCHS)
    ]
    totals = encoded.groupBy("block").agg(*sums).toArrow().sort_by("block")
    starts = lengths_to_offsets(
        np.concatenate([column.to_numpy() for column in totals.columns[1:]])
    )
    table = pa.table(
        {
            "block": totals["block"],
            "block_starts": starts[:-1].reshape(_MAX_EPOCHS, -1).T.tolist(),
        }
    )
    return encoded.sparkSession.createDataFrame(
        table, "block BIGINT, block_starts ARRAY<BIGINT>"
    ), int(starts[-1])


def _build_token_stream(encoded: DataFrame, block_starts: DataFrame) -> DataFrame:
    """Return one row per document copy with the stream position of its first token."""
    copies = repeat_rows(encoded, "copies").join(F.broadcast(block_starts), "block")
    epoch = (F.col("copy_no") % _MAX_EPOCHS).cast("int")
    position = (
        F.col("block_starts")[epoch]
        + F.col("ahead")[epoch]
        + F.expr(f"copy_no div {_MAX_EPOCHS}") * F.col("length")
    )
    return copies.select("doc_id", position.alias("position"), "ids")


def _split_into_shard_fragments(
    stream: DataFrame, layout: ShardLayout, shards: range
) -> DataFrame:
    """Split documents at sequence boundaries and return the fragments in `shards`, one sorted partition per shard."""
    bytes_per_token = np.dtype(layout.dtype).itemsize
    seq_len = layout.sequence_length

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = Texts.of(batch["ids"])
            starts = batch["position"].to_numpy()
            ends = starts + np.diff(ids.offsets) // bytes_per_token
            doc_idx, fragment_idx = expand_segments(
                (ends - 1) // seq_len - starts // seq_len + 1
            )
            sequence_idx = starts[doc_idx] // seq_len + fragment_idx
            position = np.maximum(starts[doc_idx], sequence_idx * seq_len)
            parts = Texts(
                ids.data,
                np.append(
                    ids.offsets[doc_idx]
                    + (position - starts[doc_idx]) * bytes_per_token,
                    len(ids.data),
                ),
            )
            slot = layout.order.forward(sequence_idx)
            columns = {
                "slot": slot,
                "position": position,
                "doc_id": batch["doc_id"].take(doc_idx),
            }
            shard = slot // layout.sequences_per_shard
            in_range = (shard >= shards.start) & (shard < shards.stop)
            yield pa.record_batch(
                columns | {"ids": parts.to_arrow().cast(pa.binary())}
            ).filter(pa.array(in_range))

    fragments = stream.mapInArrow(
        split_documents, "slot BIGINT, position BIGINT, doc_id BIGINT, ids BINARY"
    )
    partition_id = (
        F.expr(f"slot div {layout.sequences_per_shard}") - shards.start
    ).cast("int")
    return fragments.repartitionById(len(shards), partition_id).sortWithinPartitions(
        "slot", "position"
    )


def _write(
    fragments: DataFrame, layout: ShardLayout, shard_folder: ShardFolder
) -> DataFrame:
    """Return the index rows. Evaluating them writes the shards as a side effect; task retries are idempotent."""
    schema = StructType.fromDDL(INDEX_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    padding = np.full(layout.sequence_length, layout.end_of_text, layout.dtype)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(
            rows, lambda row: layout.locate(row["slot"])[0]
        ):
            index = []
            with shard_folder.create(shard_name(shard)) as file:
                for slot, slot_rows in groupby(shard_rows, itemgetter("slot")):
                    doc_ids, parts = zip(*map(itemgetter("doc_id", "ids"), slot_rows))
                    n_tokens = sum(map(len, parts)) // padding.itemsize
                    sequence = b"".join([*parts, padding[n_tokens:].tobytes()])
                    file.write(sequence)
                    index.append(
                        (
                            slot,
                            *layout.locate(slot),
                            n_tokens,
                            hashlib.sha256(sequence).hexdigest(),
                            doc_ids,
                        )
                    )
            yield pa.record_batch(list(zip(*index)), arrow_schema)

    return fragments.mapInArrow(write_shards, schema)
