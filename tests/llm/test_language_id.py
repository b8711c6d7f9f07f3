from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crashcast.llm.automaton import Automata, build_suffix_automaton
from crashcast.llm.language_id import (
    filter_by_language_score,
    train_language_profiles,
    with_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    Doc,
    assert_columns_preserved,
    count_documents,
    documents,
    generate_text,
    make_texts,
    with_conflicting_columns,
)

# Imbalanced classes: one language has far more labelled text than the others.
LABELLED_DOCS = [
    Doc(doc_id, generate_text(doc_id, 80, lang), lang)
    for lang, count in zip(SYLLABLES, (300, 10, 10))
    for doc_id in range(count)
]
DOCS_WITHOUT_LETTERS = [
    doc for doc in EDGE_CASE_DOCS if not any(map(str.isalpha, doc.text or ""))
]


def _count_phrases(text: bytes, sample: bytes) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


@pytest.fixture(scope="module")
def profiles(spark):
    return train_language_profiles(
        documents(spark, [*LABELLED_DOCS, *EDGE_CASE_DOCS, Doc(1, "42", "digits")]),
        sample_documents=100,
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("abé", max_size=40), min_size=1, max_size=3),
    st.lists(st.text("abcé", max_size=30), max_size=6),
)
def test_automata_count_longest_matches(samples, passages):
    texts = make_texts(*passages)
    automata = Automata([build_suffix_automaton(sample.encode()) for sample in samples])
    counts = automata.count_phrases(texts.data, texts.offsets)
    assert counts.tolist() == [
        [_count_phrases(passage, sample.encode()) for passage in texts]
        for sample in samples
    ]


def test_identifies_unseen_texts_regardless_of_case_and_label(spark, profiles):
    ground_truth = [
        (lang, generate_text(seed, 12, lang))
        for lang in SYLLABLES
        for seed in range(1000, 1100)
    ]
    docs = [
        Doc(doc_id, text.title().replace(" ", "!! "), "wrong")
        for doc_id, (_, text) in enumerate(ground_truth)
    ]
    rows = with_languages(documents(spark, docs), profiles).collect()
    assert profiles.languages == ["de", "en", "ru"]
    assert sum(
        row.lang_pred == ground_truth[row.doc_id][0] and 0.5 < row.score <= 1
        for row in rows
    ) >= 0.99 * len(docs)


def test_prediction_uses_full_text_not_just_prefix(profiles):
    predictions = profiles.identify(
        make_texts(
            f"{generate_text(5000, 2000, 'en')} {generate_text(5001, 9000, 'de')}"
        )
    )
    assert list(predictions["lang_pred"]) == ["de"]


def test_score_is_independent_of_other_texts_in_batch(profiles):
    single = profiles.identify(make_texts("er en"))
    batched = profiles.identify(make_texts(generate_text(1, 200), "", "er en", "x"))
    assert single["score"][0] == batched["score"][2]


def test_texts_without_letters_are_undetermined(spark, profiles):
    result_df = with_languages(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS)), profiles
    )
    assert count_documents(
        result_df.filter("lang_pred = 'und' AND score = 0")
    ) == Counter(DOCS_WITHOUT_LETTERS)
    assert count_documents(result_df.filter("score BETWEEN 0 AND 1")) == Counter(
        EDGE_CASE_DOCS
    )
    assert_columns_preserved(result_df, replaced=["lang_pred", "score"])


def test_filter_drops_unknown_scripts_and_preserves_other_rows(spark, profiles):
    clean_docs = [doc for doc in EDGE_CASE_DOCS if len(doc.text or "") > 100]
    docs_df = documents(
        spark,
        [*clean_docs, *DOCS_WITHOUT_LETTERS, Doc(1, "αυτό είναι ελληνικό κείμενο")],
    )
    filtered_df = filter_by_language_score(with_conflicting_columns(docs_df), profiles)
    assert count_documents(filtered_df) == Counter(clean_docs)
    assert_columns_preserved(filtered_df)


def test_ties_are_broken_by_language_order(spark):
    identical_profiles = train_language_profiles(
        documents(spark, [Doc(1, "same text", "b"), Doc(2, "same text", "a")])
    )
    predictions = identical_profiles.identify(make_texts("same"))
    assert (predictions["lang_pred"][0], predictions["score"][0]) == ("a", 0.5)


def test_language_is_undetermined_without_training_data(spark):
    empty_profiles = train_language_profiles(documents(spark, []))
    assert (
        with_languages(documents(spark, [Doc(1, "text")]), empty_profiles)
        .first()
        .lang_pred
        == "und"
    )
    assert with_languages(documents(spark, []), empty_profiles).isEmpty()
