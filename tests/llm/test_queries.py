"""Validate the predefined queries on the sample tables against brute-force results or held-out labels."""

from __future__ import annotations

import hashlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

from crashcast.llm import queries
from crashcast.llm.rows import releasing_shuffles
from crashcast.llm.simhash import fingerprint
from crashcast.sources.tables import table_path
from tests.comparison import collect_rows
from tests.llm.test_credentials import strong_spans
from tests.llm.test_embedding_dedup import brute_force_dedup
from tests.llm.test_simhash import brute_force_clusters
from tests.llm.test_suffix_dedup import by_all_windows


def _table(folder: str, name: str, *columns: str) -> list[tuple]:
    return collect_rows(pq.read_table(table_path(folder, name), columns=list(columns)))


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return dict(sorted(_table(sample_dir, "documents", "doc_id", "text")))


@pytest.fixture(scope="module")
def results(request, spark, sample_dir) -> dict:
    """Run the query each selected test is named after in a thread pool and return futures by query name."""
    names = [
        test.name.removeprefix("test_")
        for test in request.session.items
        if test.module is request.module
    ]
    with releasing_shuffles(spark), ThreadPoolExecutor(3) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, sample_dir).collect(), getattr(queries, name)
            )
            for name in names
        }


@pytest.fixture
def rows(request, results) -> list:
    return sorted(results[request.node.name.removeprefix("test_")].result())


def test_source_mix(rows, texts):
    assert [(row.doc_id, row.size) for row in rows] == [
        (doc_id, len(text.encode().split())) for doc_id, text in texts.items()
    ]
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(row.size for row in rows), rel=0.02
    )


def test_suffix_dedup(rows, texts):
    for row, text, (duplicate_spans, deduplicated) in zip(
        rows, texts.values(), by_all_windows(list(texts.values()), 200), strict=True
    ):
        n_bytes = len(text.encode())
        assert row[1:] == (
            n_bytes,
            n_bytes - len(deduplicated),
            len(duplicate_spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )


def test_language_id(rows, sample_dir):
    labels = dict(_table(sample_dir, "documents", "doc_id", "lang"))
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert (
        len(rows) == len(labels)
        and 0.2 < len(is_correct) / len(rows) < 0.3
        and np.mean(is_correct) > 0.98
    )


def test_token_shards(rows, texts):
    assert [row.slot for row in rows] == list(range(len(rows)))
    assert {doc_id for row in rows for doc_id in row.doc_ids} == set(texts)


def test_embedding_dedup(rows, sample_dir):
    assert Counter(map(tuple, rows)) == brute_force_dedup(
        _table(sample_dir, "embeddings", "vec_id", "embedding")
    )


def test_benchmark_leaks(rows, texts, sample_dir):
    items = [item for (item,) in _table(sample_dir, "benchmark", "text")]
    verbatim = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged = {row.doc_id for row in rows if row.contaminated}
    assert (
        len(rows) == len(texts)
        and verbatim
        and verbatim <= flagged
        and len(flagged) < 1.5 * len(verbatim)
    )


def test_secret_scan(rows, texts):
    assert any(row.n_assign for row in rows)
    for row, spans in zip(rows, map(strong_spans, texts.values()), strict=True):
        kind_counts = Counter(kind for kind, _, _ in spans)
        span_strings = [":".join(map(str, span)) for span in spans]
        checksum = hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        assert row[1:5] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            checksum,
        )
        assert set(span_strings) <= set(row.spans.split(","))


def test_pseudo_perplexity(rows, texts):
    assert [row.doc_id for row in rows] == list(texts)
    assert all(
        row.n_tokens >= len(texts[row.doc_id].split()) and row.log_likelihood < 0
        for row in rows
    )


def test_simhash_dedup(rows, texts):
    fingerprints = {
        doc_id: fingerprint(text.encode()) % 2**64 for doc_id, text in texts.items()
    }
    first_id_by_hash = {
        simhash: doc_id for doc_id, simhash in reversed(fingerprints.items())
    }
    clusters = brute_force_clusters(set(first_id_by_hash), 2)
    cluster_ids = {
        simhash: min(map(first_id_by_hash.get, cluster))
        for cluster in clusters
        for simhash in cluster
    }
    assert rows == [
        (doc_id, f"{simhash:016x}", cluster_ids[simhash])
        for doc_id, simhash in fingerprints.items()
    ]


def test_quality_scores(rows, texts, sample_dir):
    labels = dict(_table(sample_dir, "labels", "doc_id", "quality"))
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert (
        len(rows) == len(texts) and len(is_correct) > 50 and np.mean(is_correct) > 0.97
    )
