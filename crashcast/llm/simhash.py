"""SimHash near-duplicate detection (Charikar, "Similarity estimation techniques from rounding algorithms", 2002)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.llm.popcount_grid import link_similar_fingerprints
from crashcast.llm.rows import row_key, stage, apply_copy_counts
from crashcast.llm.texts import Texts, with_text_columns
from crashcast.operators.components import connected_components
from crashcast.operators.joins import lookup
from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Maximum shingles per batch without overflowing the 16-bit vote counters.
_VOTE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a signed integer: the bits set in more than half of its shingles' XXH64 hashes.

    The text is lowercased (A to Z only) and split on ASCII whitespace, and each shingle joins its words with
    spaces. A text shorter than one shingle forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace the BIGINT column `fingerprint`."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: Texts) -> dict[str, list[int]]:
        return {"fingerprint": [fingerprint(text, shingle_words) for text in texts]}

    return with_text_columns(docs, compute_fingerprints, "fingerprint BIGINT")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    The search is exact. Fingerprints are deduplicated first, so documents that share one count as a single point.

    Returns row_key, doc_id, fingerprint, component_id (the group's smallest doc_id) and keeper (that
    document's row_key, or the smallest on a tie) for each row of `docs`. Null and blank texts have
    fingerprint 0 and so form one group. Null ids sort last: component_id is null only if every id in the
    group is null. Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    fingerprints = stage(
        with_fingerprints(docs.select(row_key(), "doc_id", "text"), shingle_words).drop(
            "text"
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    nodes = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    )

    roots = connected_components(
        link_similar_fingerprints(nodes.select("fingerprint"), max_distance)
    )
    nodes_with_roots = lookup(
        nodes, roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    duplicates = nodes_with_roots.filter(F.isnotnull("root") | (F.col("rows") > 1))
    duplicates = stage(
        duplicates.select(
            "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    canonical_docs = lookup(
        duplicates.drop("first"),
        duplicates.groupBy("root").agg(F.min("first").alias("first")),
        ["root"],
    )

    canonical_key = F.coalesce("first", sort_key)
    group_cols = canonical_key["doc_id"].alias("component_id"), canonical_key[
        "row_key"
    ].alias("keeper")
    return lookup(fingerprints, canonical_docs, ["fingerprint"]).select(
        "row_key", "doc_id", "fingerprint", *group_cols
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `group_near_duplicates` group, even if that row is duplicated."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    copy_count = (F.col("row_key") == F.col("keeper")).cast("long").alias("copies")
    return apply_copy_counts(
        docs, groups.groupBy("row_key", copy_count).agg(F.count("*").alias("rows"))
    )
