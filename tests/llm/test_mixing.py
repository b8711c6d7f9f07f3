from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from crashcast.llm.mixing import (
    round_robin_weights,
    mix_sources,
    named_weights,
    pivotal_sample,
    plan_mix,
)
from crashcast.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    assert_columns_preserved,
    count_documents,
    documents,
    generate_text,
    with_conflicting_columns,
)

_RNG = random.Random(1)
_SOURCES = ["Zeit", "alpha", "alpha", "alpha", "book", "web", "é", None]
DOCS = [
    *(
        Doc(
            doc_id,
            generate_text(doc_id, _RNG.randint(1, 90)),
            source=_RNG.choice(_SOURCES),
        )
        for doc_id in range(700)
    ),
    *EDGE_CASE_DOCS,
    *[Doc(800, "the same row again", source="alpha")] * 300,
    Doc(801, "", source="blank"),
]


def _count_words(doc: Doc) -> int:
    return len((doc.text or "").encode().split())


def _compute_target_sizes(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(
        documents(spark, DOCS), round_robin_weights((5, 2, 1)), budget=1.5, fan_in=8
    ).collect()


def test_pivotal_sampling_preserves_total_size_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = np.array([0.1, 0.5, 0.5, 0.9, 0.3, 0.0, 0.7])
    sizes = np.array([5, 1, 40, 7, 7, 0, 19])
    draws = np.array([pivotal_sample(probabilities, sizes, rng) for _ in range(4000)])
    assert np.allclose(draws @ sizes, probabilities @ sizes)
    assert ((draws % 1 > 0).sum(axis=1) <= 1).all()
    assert np.allclose(draws.mean(axis=0), probabilities, atol=0.03)


def test_plan_includes_every_row_with_its_word_count(plan):
    expected = Counter((doc.doc_id, doc.source, _count_words(doc)) for doc in DOCS)
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == expected
    assert all(0 <= row.copies <= 2 and (row.size or not row.copies) for row in plan)


def test_each_source_is_within_half_a_document_of_target_size(plan):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in plan:
        sizes[row.source] += row.size
        rows_by_source[row.source].append(row)
    weights = dict(zip([*sorted(filter(None, sizes)), None], cycle((5, 2, 1))))
    targets = _compute_target_sizes(sizes, weights, 1.5)
    assert (
        0
        < sum(targets[source] == 2 * size for source, size in sizes.items())
        < len(sizes)
    )
    for source, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert rows[0].target == pytest.approx(targets[source])
        sampled_size = sum(row.size * row.copies for row in rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - targets[source] / sizes[source]) < 1
            for row in rows
            if row.size
        )


def test_plan_is_independent_of_row_order_and_partitioning(spark, plan):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        reordered_plan_df = plan_mix(
            documents(spark, DOCS[::-1], 3),
            round_robin_weights((5, 2, 1)),
            budget=1.5,
            fan_in=8,
        )
    assert sorted(map(repr, reordered_plan_df.collect())) == sorted(map(repr, plan))


def test_mix_samples_complete_rows_by_source_weight(spark):
    weights = named_weights({"alpha": 3, None: 1, "book": -1})
    mixed_df = mix_sources(
        with_conflicting_columns(documents(spark, DOCS)), weights, budget=0.25
    )
    doc_counts = count_documents(mixed_df)
    word_counts = Counter()
    for doc, copies in doc_counts.items():
        assert copies <= 2 * DOCS.count(doc)
        word_counts[doc.source] += copies * _count_words(doc)
    budget = 0.25 * sum(map(_count_words, DOCS))
    assert word_counts == {
        "alpha": pytest.approx(0.75 * budget, abs=45),
        None: pytest.approx(0.25 * budget, abs=45),
    }
    assert_columns_preserved(mixed_df)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), round_robin_weights((1,))).isEmpty()
