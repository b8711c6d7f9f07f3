"""Exact substring deduplication using a distributed suffix array.

Shuffling the first 200 bytes of every suffix would move 200 times the corpus size. Instead, only
anchored suffixes are shuffled (see `AnchorSelector`), each with a few preceding bytes. Each such
piece represents all windows that share its anchor.

1. Hash the prefix of each suffix and filter out suffixes whose prefix is unique.
2. Range-partition the rest by prefix using sampled splitters, then split each partition into
   fixed-size buckets. A passage shared by a third of the corpus simply spans many buckets.
3. Sort all suffixes of each bucket's pieces with multikey quicksort. Equal neighbors are duplicates.
4. Compare the windows that match a bucket's first or last suffix across bucket boundaries.

Hashes are only used to prune candidates. Every removal is verified by a byte comparison.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    find_segment_ids,
    expand_segments,
)
from crashcast.llm.rows import digest, stage
from crashcast.llm.suffix_sort import (
    TOKEN_BYTES,
    AnchorSelector,
    Pieces,
    common_prefix_upper_bound,
    multikey_quicksort,
    bytes_to_tokens,
)
from crashcast.llm.texts import (
    Texts,
    iter_text_chunks,
    select_text_bytes,
    text_bytes,
    with_struct_fields,
)
from crashcast.operators.joins import lookup
from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_BYTES = 200
PIECES_PER_BUCKET = 5000

_SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_pieces: int = PIECES_PER_BUCKET
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once.

    Occurrences may be in the same text and may overlap, but never cross text boundaries. All occurrences
    are removed. Duplicates are detected on the original input, not on the text left after removal.

    Adds or replaces two columns: `removed` lists the maximal removed spans as UTF-8 byte offsets (end
    exclusive), and `kept` holds the remaining bytes, as binary because a span may split a character.
    Returns one row per input row. Null text counts as empty, ids are ignored, and identical rows count as duplicates.
    """
    if min_bytes < 2 * TOKEN_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * TOKEN_BYTES}")
    selector = AnchorSelector(min_bytes)
    texts = select_text_bytes(docs).withColumn("text_hash", F.xxhash64("text"))
    pieces = stage(
        _extract_candidate_pieces(
            texts, stage(_find_duplicate_prefixes(texts, selector)), selector
        )
    )
    spans = stage(_find_duplicate_spans(pieces, selector, bucket_pieces))

    doc_struct = F.struct(docs.drop("removed", "kept")["*"]).alias("doc")
    joined = lookup(
        docs.select(
            doc_struct, text_bytes().alias("text"), digest(text_bytes()).alias("key")
        ),
        spans,
        ["key"],
    )
    result = F.arrow_udf(_remove_spans, f"removed {_SPANS_TYPE}, kept BINARY")(
        "text", F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    )
    return with_struct_fields(joined, result, []).select("doc.*", "removed", "kept")


def _find_duplicate_prefixes(texts: DataFrame, selector: AnchorSelector) -> DataFrame:
    """For each `text_hash`, return the anchor prefix hashes that occur more than once in the corpus."""

    def hash_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunk in iter_text_chunks(batches):
            tokens = bytes_to_tokens(chunk.data)
            pieces = selector.pieces(chunk, tokens)
            hashes = selector.lead_hashes(tokens, pieces.anchor)
            _, prefix_ids, counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            _, unique_idx = np.unique(
                prefix_ids * len(chunk) + pieces.text, return_index=True
            )
            columns = [
                hashes[unique_idx],
                batch["text_hash"].take(pieces.text[unique_idx]),
                counts[prefix_ids[unique_idx]] > 1,
            ]
            yield pa.record_batch(columns, ["lead", "text_hash", "shared"])

    # Frequent prefixes are already flagged as shared within each chunk, which keeps hot keys out of the join.
    prefixes = stage(
        texts.mapInArrow(hash_prefixes, "lead BIGINT, text_hash BIGINT, shared BOOLEAN")
    )
    cross_chunk_matches = lookup(
        prefixes.filter(~F.col("shared")),
        _find_duplicate_values(prefixes, "lead"),
        ["lead"],
        "left_semi",
    )
    return (
        prefixes.filter("shared")
        .union(cross_chunk_matches)
        .groupBy("text_hash")
        .agg(F.collect_set("lead").alias("leads"))
    )


def _find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values that occur in more than one row. Partial aggregation prevents skew from hot keys."""
    return df.groupBy(column).count().filter(F.col("count") > 1).select(column)


def _extract_candidate_pieces(
    texts: DataFrame, duplicate_prefixes: DataFrame, selector: AnchorSelector
) -> DataFrame:
    """Extract pieces with a duplicate prefix: the bytes before the anchor, the anchored suffix and start offsets.

    Identical pieces from a text, or from its copies in the same chunk, are aggregated into one row with a count.
    """

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunk in iter_text_chunks(batches):
            tokens = bytes_to_tokens(chunk.data)
            pieces = selector.pieces(chunk, tokens)
            is_candidate = np.isin(
                selector.lead_hashes(tokens, pieces.anchor),
                batch["leads"].flatten().to_numpy(),
            )
            if starts_by_piece := _locate_pieces(
                chunk,
                batch["key"].to_pylist(),
                Pieces(*(column[is_candidate] for column in pieces)),
            ):
                starts = starts_by_piece.values()
                columns = [
                    *map(pa.array, zip(*starts_by_piece)),
                    pa.array(map(set, starts)),
                    pa.array(map(len, starts)),
                ]
                yield pa.record_batch(
                    columns, ["key", "before", "suffix", "starts", "count"]
                )

    candidates = lookup(texts, duplicate_prefixes, ["text_hash"], "inner").withColumn(
        "key", digest(F.col("text"))
    )
    return candidates.mapInArrow(
        extract_pieces,
        "key BINARY, before BINARY, suffix BINARY, starts ARRAY<BIGINT>, count BIGINT",
    )


def _locate_pieces(
    texts: Texts, keys: list[bytes], pieces: Pieces
) -> dict[tuple[bytes, bytes, bytes], list[int]]:
    """Map each distinct piece of each distinct text to its start offsets.

    Identical pieces are removed in full, so an occurrence covered by its two neighbors is skipped.
    This keeps the offset lists from blowing up for texts that repeat a single word or character.
    """
    data = texts.data.tobytes()
    text_offsets = texts.offsets.tolist()
    starts_by_piece = defaultdict(list)
    for text_idx, start, anchor, end in zip(*map(memoryview, pieces)):
        starts = starts_by_piece[keys[text_idx], data[start:anchor], data[anchor:end]]
        offset = start - text_offsets[text_idx]
        if (
            len(starts) > 1
            and starts[-2] < starts[-1] < offset <= starts[-2] + end - start
        ):
            starts.pop()
        starts.append(offset)
    return starts_by_piece


def _find_duplicate_spans(
    pieces: DataFrame, selector: AnchorSelector, bucket_pieces: int
) -> DataFrame:
    """Return the spans covering duplicate windows for each text key. Spans may overlap."""

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, bucket_pieces):
                yield from _sort_bucket(batch.slice(start, bucket_pieces), selector)

    sorted_pieces = pieces.repartitionByRange("suffix", "key").sortWithinPartitions(
        "suffix"
    )
    piece_columns = F.concat("before", "suffix").alias("piece"), F.octet_length(
        "before"
    ).alias("anchor")
    schema = "key BINARY, starts ARRAY<BIGINT>, start BIGINT, end BIGINT, window BINARY"
    candidates = stage(
        sorted_pieces.select("key", "starts", "count", *piece_columns).mapInArrow(
            sort_buckets, schema
        )
    )

    # A bucket emits each boundary window once, so a second row must come from another bucket.
    cross_bucket_matches = lookup(
        candidates,
        _find_duplicate_values(candidates, "window"),
        ["window"],
        "left_semi",
    )
    duplicates = candidates.filter(F.isnull("window")).union(
        cross_bucket_matches.filter(F.isnotnull("window"))
    )

    def build_span(piece_start: Column) -> Column:
        return F.struct(
            (piece_start + F.col("start")).alias("start"),
            (piece_start + F.col("end")).alias("end"),
        )

    spans = duplicates.select(
        "key", F.explode(F.transform("starts", build_span)).alias("span")
    )
    return spans.groupBy("key").agg(F.collect_set("span").alias("spans"))


def _sort_bucket(
    batch: pa.RecordBatch, selector: AnchorSelector
) -> Iterator[pa.RecordBatch]:
    """Yield each piece's duplicate span, if any, then the windows that may have duplicates in another bucket."""
    length = selector.length
    encoded = batch["piece"].dictionary_encode()
    unique_pieces = Texts.of(encoded.dictionary)
    row_to_piece = encoded.indices.to_numpy()
    _, piece_to_row = np.unique(row_to_piece, return_index=True)
    tokens = bytes_to_tokens(unique_pieces.data)
    piece_starts = unique_pieces.offsets[:-1]
    anchors = piece_starts + batch["anchor"].to_numpy()[piece_to_row]

    piece_ids, window_offsets = expand_segments(
        np.diff(unique_pieces.offsets) - length + 1
    )
    starts = piece_starts[piece_ids] + window_offsets
    anchor_offsets = anchors[piece_ids] - starts
    # Identical windows have the same anchor prefix and anchor offset, so use those as the initial sort groups.
    prefix_ids = lengths_to_offsets(
        common_prefix_upper_bound(tokens, anchors[:-1], anchors[1:], selector.lead)
        < selector.lead
    )
    ranks = multikey_quicksort(
        tokens, starts, length, prefix_ids[piece_ids] * selector.reach + anchor_offsets
    )
    occurrences = np.bincount(
        ranks, np.bincount(row_to_piece, batch["count"].to_numpy())[piece_ids]
    )

    def build_span_batch(
        row_indices: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
        windows: list[bytes | None],
    ) -> pa.RecordBatch:
        columns = {name: batch[name].take(row_indices) for name in ("key", "starts")}
        return pa.record_batch(
            columns
            | {
                "start": first,
                "end": last + length,
                "window": pa.array(windows, pa.binary()),
            }
        )

    # All windows of a piece overlap in the anchor prefix, so its duplicate windows form one contiguous span.
    is_duplicate = occurrences[ranks] > 1
    first_windows = np.flatnonzero(window_offsets == 0)
    first = np.minimum.reduceat(
        np.where(is_duplicate, window_offsets, length), first_windows
    )[row_to_piece]
    last = np.maximum.reduceat(
        np.where(is_duplicate, window_offsets, -1), first_windows
    )[row_to_piece]
    matched_rows = np.flatnonzero(last >= 0)
    yield build_span_batch(
        matched_rows,
        first[matched_rows],
        last[matched_rows],
        [None] * len(matched_rows),
    )

    # Every suffix sorted between a window and its duplicate, including boundary suffixes, starts with its bytes from the anchor on.
    prefix_bounds = [
        common_prefix_upper_bound(
            tokens, anchors, np.full(len(anchors), boundary), length
        )
        for boundary in anchors[[0, -1]]
    ]
    boundary_idx = np.flatnonzero(
        np.maximum(*prefix_bounds)[piece_ids] >= length - anchor_offsets
    )
    boundary_idx = boundary_idx[
        np.sort(np.unique(ranks[boundary_idx], return_index=True)[1])
    ]
    data = unique_pieces.data.tobytes()
    windows = [data[start : start + length] for start in starts[boundary_idx].tolist()]
    yield build_span_batch(
        piece_to_row[piece_ids[boundary_idx]],
        window_offsets[boundary_idx],
        window_offsets[boundary_idx],
        windows,
    )


def _remove_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans and remove them from each text."""
    texts = Texts.of(text)
    text_starts = np.repeat(texts.offsets[:-1], spans.value_lengths().to_numpy())
    starts, ends = (
        np.sort(text_starts + endpoints.to_numpy())
        for endpoints in spans.flatten().flatten()
    )
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (text_starts[1:] != text_starts[:-1])
    starts, ends, text_starts = (
        starts[is_new_span],
        ends[np.roll(is_new_span, -1)],
        text_starts[is_new_span],
    )

    span_offsets = np.searchsorted(
        find_segment_ids(texts.offsets, starts), np.arange(len(texts) + 1)
    )
    removed = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    run_lengths = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    deduplicated = Texts(
        texts.data[keep_mask],
        texts.offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
    columns = [
        to_list_array(removed, span_offsets),
        deduplicated.to_arrow().cast(text.type),
    ]
    return pa.StructArray.from_arrays(columns, ["removed", "kept"])
