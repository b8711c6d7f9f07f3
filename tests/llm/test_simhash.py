from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, product

import pytest
import xxhash
from pyspark.sql import functions as F

from crashcast.llm.popcount_grid import link_similar_fingerprints, segment_popcounts
from crashcast.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from crashcast.session import literal_rows
from tests.comparison import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    assert_columns_preserved,
    count_documents,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.graphs import find_connected_components

DOCS = [
    *(Doc(i, generate_text(i, 50)) for i in range(20)),
    *(
        Doc(100 - i, f"{generate_text(100, 900)} {generate_text(i, 3)}")
        for i in range(30)
    ),
    Doc(200, generate_text(3, 50).upper().replace(" ", " \n")),
    *EDGE_CASE_DOCS,
]


def _to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def brute_force_clusters(fingerprints: set[int], max_distance: int) -> set[frozenset]:
    return find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
        ),
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "One",
        "Ä b",
        "a B\tc",
        "a b c d",
        "a b\x1cc d e f f f f",
        generate_text(1, 300),
        "x " * 70_000,
    ],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = Counter(
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    )
    votes = [
        sum(count for value, count in hashes.items() if value >> bit & 1)
        for bit in range(64)
    ]
    assert fingerprint(text.encode()) == _to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(shingles))
    )


@pytest.mark.parametrize("bits", [2, 8, 32])
def test_segment_popcounts_are_packed_in_unary(spark, bits):
    fingerprints = [0, -1, -(2**63), 0x0123456789ABCDEF]
    df = literal_rows(spark, zip(fingerprints), "fingerprint BIGINT")
    for value, point in collect_rows(
        df.select(
            "fingerprint", segment_popcounts(F.col("fingerprint"), bits).alias("point")
        )
    ):
        for shift in range(0, 64, bits):
            assert (
                point >> shift & (2**bits - 1)
                == 2 ** (value >> shift & (2**bits - 1)).bit_count() - 1
            )


@pytest.mark.parametrize(
    ("max_distance", "segment_bits", "cell_points"),
    [(2, 2, 512), (2, 2, 8), (3, 8, 40), (0, 4, 8)],
)
def test_grid_search_components_match_brute_force(
    spark, max_distance, segment_bits, cell_points
):
    rng = random.Random(5)
    fingerprints = [rng.getrandbits(64) for _ in range(150)]
    fingerprints += [
        value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for value in fingerprints
    ]
    # These have the same popcount in every segment, so their cell can only be split by tiling.
    fingerprints += [
        sum(pair << 2 * position for position, pair in enumerate(pairs))
        for pairs in product((1, 2), repeat=7)
        if rng.random() < 0.2
    ]
    fingerprints = set(map(_to_signed_int64, fingerprints))
    edges = link_similar_fingerprints(
        literal_rows(spark, zip(fingerprints), "fingerprint BIGINT"),
        max_distance,
        segment_bits,
        cell_points,
    )
    assert find_connected_components(
        fingerprints, collect_rows(edges)
    ) == brute_force_clusters(fingerprints, max_distance)


def test_component_id_is_min_doc_id_in_cluster(spark):
    fingerprints = [fingerprint((doc.text or "").encode()) for doc in DOCS]
    clusters = brute_force_clusters(set(fingerprints), 2)
    assert max(map(len, clusters)) > 3
    expected = Counter()
    for cluster in clusters:
        members = [
            (doc.doc_id, value)
            for doc, value in zip(DOCS, fingerprints)
            if value in cluster
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update((*member, min_doc_id) for member in members)
    actual_df = group_near_duplicates(documents(spark, DOCS)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert Counter(collect_rows(actual_df)) == expected


def test_deduplication_keeps_one_row_per_cluster(spark):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, DOCS))
    )
    fingerprints = {doc: fingerprint((doc.text or "").encode()) for doc in DOCS}
    members = [
        [doc for doc in DOCS if fingerprints[doc] in cluster]
        for cluster in brute_force_clusters(set(fingerprints.values()), 2)
    ]
    assert count_documents(deduplicated_df) == Counter(
        min(cluster, key=lambda doc: (doc.doc_id is None, doc.doc_id))
        for cluster in members
    )
    assert_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
