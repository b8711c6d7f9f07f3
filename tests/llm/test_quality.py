from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from crashcast.llm.quality import train_quality_classifier, with_quality_score
from crashcast.llm.subword_model import (
    extract_feature_bags,
    predict_positive_probability,
)
from crashcast.session import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    assert_columns_preserved,
    count_documents,
    documents,
    generate_text,
    make_texts,
    with_conflicting_columns,
)


def _make_text(doc_id: int) -> str:
    """Generate synthetic prose, deliberately corrupting every fourth document in one of three ways."""
    words = generate_text(
        doc_id, 20 + doc_id % 100, ("en", "de")[doc_id % 5 == 0]
    ).split()
    corrupted = [
        "### ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words[:3] for _ in range(20)),
    ]
    return " ".join(words) if doc_id % 4 else corrupted[doc_id % 3]


DOCS = [Doc(doc_id, _make_text(doc_id)) for doc_id in range(600)]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
EDGE_CASE_LABELS = [
    (None, 1),
    (1, 1),
    (1, None),
    (2, 7),
    (9001, 1),
    (9008, 1),
    (9008, 0),
    (9009, 1),
    (9012, 1),
    (123456, 0),
]


def _train(spark, docs: list[Doc], labels: list[tuple], partitions: int = 2):
    labels_df = with_conflicting_columns(
        literal_rows(spark, labels, "doc_id BIGINT, quality INT")
    )
    return train_quality_classifier(
        with_conflicting_columns(documents(spark, docs, partitions)),
        labels_df,
        sample_documents=300,
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return _train(spark, [*DOCS, *EDGE_CASE_DOCS], [*LABELS, *EDGE_CASE_LABELS])


def test_classifies_held_out_documents_correctly(spark, classifier):
    rows = with_quality_score(documents(spark, DOCS[400:]), classifier).collect()
    assert sum(
        (row.score >= 0.5) == (row.doc_id % 4 > 0) for row in rows
    ) >= 0.98 * len(rows)


def test_score_uses_full_text_not_just_prefix(classifier):
    assert (
        classifier.score(make_texts(generate_text(1, 500) + " spam" * 20_000))["score"][
            0
        ]
        < 0.3
    )


def test_scoring_averages_same_features_as_training(classifier):
    texts = make_texts("", "a", _make_text(1), " ", _make_text(4), "é é")
    logits = (
        np.array(
            [
                classifier.bucket_odds[bag.buckets] @ bag.shares
                for bag in extract_feature_bags(texts)
            ]
        )
        + classifier.bias
    )
    batch_scores = predict_positive_probability(
        texts, classifier.bucket_odds, classifier.bias
    )
    assert batch_scores == pytest.approx(1 / (1 + np.exp(-logits)), abs=1e-5)
    assert batch_scores[-1] == classifier.score(make_texts("é é"))["score"][0]


def test_assigns_valid_probability_to_every_row(spark, classifier):
    result_df = with_quality_score(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS)), classifier
    )
    assert count_documents(result_df.filter("score BETWEEN 0 AND 1")) == Counter(
        EDGE_CASE_DOCS
    )
    assert_columns_preserved(result_df, replaced=["score"])


def test_training_is_independent_of_row_order_and_partitioning(spark, classifier):
    retrained = _train(
        spark,
        [*EDGE_CASE_DOCS, *DOCS[::-1]],
        [*EDGE_CASE_LABELS, *LABELS],
        partitions=3,
    )
    assert np.array_equal(retrained.bucket_odds, classifier.bucket_odds)


def test_score_is_one_half_without_training_data(spark):
    untrained = _train(spark, [], [])
    assert (
        with_quality_score(documents(spark, DOCS[:1]), untrained).first().score == 0.5
    )
    assert with_quality_score(documents(spark, []), untrained).isEmpty()
