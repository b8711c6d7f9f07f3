from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from crashcast.llm.pseudo_likelihood import score_documents, train_masked_model
from crashcast.llm.window_network import (
    PADDING_UNIT,
    UNITS,
    WindowNetwork,
    iter_position_batches,
)
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, documents, with_conflicting_columns


def _generate_markov_words(seed: int, n_words: int = 300) -> list[str]:
    """Generate synthetic words from a Markov chain in which each word has two possible successors."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(50)]
    for _ in range(n_words - 1):
        word_ids.append((7 * word_ids[-1] + rng.choice((1, 20))) % 50)
    return [f"w{word_id}" for word_id in word_ids]


MARKOV_DOCS = [
    Doc(doc_id, " ".join(_generate_markov_words(doc_id))) for doc_id in range(2000)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(documents(spark, [*MARKOV_DOCS, *EDGE_CASE_DOCS]))


@pytest.fixture
def network():
    parameters = WindowNetwork.initial_parameters(np.arange(UNITS), seed=0)
    return WindowNetwork(
        parameters + np.random.default_rng(0).normal(0, 0.2, len(parameters))
    )


def test_masked_probabilities_sum_to_one_and_depend_on_left_and_right_context(network):
    def predict_masked(left: int, right: int) -> np.ndarray:
        sequence = np.array(
            [
                PADDING_UNIT,
                PADDING_UNIT,
                *(
                    unit
                    for masked in range(UNITS)
                    for unit in (left, masked, right, PADDING_UNIT, PADDING_UNIT)
                ),
            ]
        )
        return np.exp(network.log_probabilities(sequence)[3::5])

    assert predict_masked(1, 2).sum() == pytest.approx(1, abs=1e-4)
    assert not np.allclose(predict_masked(1, 2), predict_masked(9, 2), rtol=0.01)
    assert not np.allclose(predict_masked(1, 2), predict_masked(1, 9), rtol=0.01)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    sequence = np.array(
        [
            PADDING_UNIT,
            PADDING_UNIT,
            *rng.integers(0, UNITS, 40),
            PADDING_UNIT,
            PADDING_UNIT,
        ]
    )
    gradient = network.gradient(sequence, next(iter_position_batches(sequence)))
    for _ in range(5):
        delta = rng.normal(0, 1e-4, len(gradient))
        log_probs_plus, log_probs_minus = (
            WindowNetwork(network.parameters + step).log_probabilities(sequence)
            for step in (delta, -delta)
        )
        assert (log_probs_minus - log_probs_plus).sum() / 2 == pytest.approx(
            gradient @ delta, abs=2e-5
        )


def test_unseen_text_has_lower_perplexity_than_shuffled_text(spark, model):
    texts = [_generate_markov_words(seed) for seed in range(5000, 5020)]
    shuffled = [random.Random(0).sample(words, len(words)) for words in texts]
    docs = [
        Doc(doc_id, " ".join(words)) for doc_id, words in enumerate(texts + shuffled)
    ]
    perplexities = [
        row.pseudo_perplexity
        for row in sorted(score_documents(documents(spark, docs), model).collect())
    ]
    assert max(perplexities[:20]) < 25 and min(perplexities[20:]) > 50


def test_scores_full_text_of_every_row(spark, model):
    rows = score_documents(
        with_conflicting_columns(
            documents(spark, [*EDGE_CASE_DOCS, Doc(1, "neverseen")])
        ),
        model,
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        [1, *(doc.doc_id for doc in EDGE_CASE_DOCS)]
    )
    rows_by_id = {row.doc_id: row for row in rows}
    assert [rows_by_id[doc_id][1:] for doc_id in (9001, 9002, 9003)] == [
        (0, 0.0, None)
    ] * 3
    assert rows_by_id[9012].n_tokens == 60_000
    assert [row.log_likelihood for row in rows if row.doc_id == 9008] == pytest.approx(
        [rows_by_id[9008].log_likelihood] * 3
    )
    for row in filter(lambda row: row.n_tokens, rows):
        assert (
            1
            < row.pseudo_perplexity
            == pytest.approx(math.exp(-row.log_likelihood / row.n_tokens))
        )


def test_joins_exact_counts_for_tokens_outside_lookup_table(spark):
    words = [f"w{word_id}x" for word_id in range(1, 200) for _ in range(20 * word_id)]
    trained_model = train_masked_model(
        documents(spark, [Doc(1, " ".join(words))]), table_bits=4
    )
    untrained_model = replace(
        trained_model,
        parameters=WindowNetwork.initial_parameters(trained_model.unit_counts, seed=0),
    )
    scored_df = score_documents(
        documents(spark, [Doc(word_id, f"w{word_id}x") for word_id in range(1, 200)]),
        untrained_model,
    )
    for row in scored_df.collect():
        assert row.log_likelihood == pytest.approx(
            math.log(20 * row.doc_id / len(words)), abs=0.01
        )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert score_documents(empty_df, train_masked_model(empty_df)).isEmpty()
