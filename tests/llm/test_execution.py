"""Test operator execution: shuffles, data skew handling and task retries."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark import TaskContext

from crashcast.llm import rows, suffix_dedup
from crashcast.llm.decontamination import drop_contaminated
from crashcast.llm.language_id import LanguageProfiles, filter_by_language_score
from crashcast.llm.simhash import drop_near_duplicates
from crashcast.llm.token_shards import write_token_shards
from crashcast.llm.tokenizer import Tokenizer
from crashcast.session import literal_rows
from tests.llm.corpus import Doc, count_documents, documents, generate_text
from tests.test_plans import explain_plan

DOCS = [Doc(doc_id, generate_text(doc_id % 40, 60)) for doc_id in range(50)]


@pytest.fixture(scope="module")
def stored(spark):
    return rows.stage(documents(spark, DOCS))


def test_filters_evaluate_udf_once_without_shuffle(spark, stored):
    benchmark_df = literal_rows(
        spark, [(1, generate_text(1, 20))], "item_id BIGINT, text STRING"
    )
    for filtered_df in (
        filter_by_language_score(stored, LanguageProfiles([], None, None)),
        drop_contaminated(stored, benchmark_df),
    ):
        assert re.findall(
            r"^\(\d+\) (\w*(?:Exchange|Python))",
            explain_plan(filtered_df),
            re.MULTILINE,
        ) == ["ArrowEvalPython"]


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_dedup_uses_broadcast_join_only_within_row_limit(
    stored, monkeypatch, limit, join
):
    monkeypatch.setattr(rows, "BROADCAST_ROWS", limit)
    deduplicated_df = drop_near_duplicates(stored)
    assert (
        join in explain_plan(deduplicated_df)
        and sorted(count_documents(deduplicated_df).elements()) == DOCS[:40]
    )


def test_duplicate_and_periodic_texts_are_merged_before_suffix_shuffle(
    spark, monkeypatch
):
    def spy_stage(df):
        staged_dfs.append(rows.stage(df))
        return staged_dfs[-1]

    staged_dfs = []
    monkeypatch.setattr(suffix_dedup, "stage", spy_stage)
    docs = [
        Doc(0, "a" * 100_000),
        *(Doc(doc_id, generate_text(1, 100)) for doc_id in range(1, 300)),
    ]
    assert (
        suffix_dedup.remove_duplicate_substrings(documents(spark, docs, 1))
        .filter("length(kept) > 0")
        .isEmpty()
    )
    (suffix_rows,) = (df.collect() for df in staged_dfs if "suffix" in df.columns)
    assert len(suffix_rows) < 30 and sum(len(row.starts) for row in suffix_rows) < 600


def test_task_retries_produce_identical_shards(spark, stored, tmp_path):
    failure_marker = str(tmp_path / "died")
    tokenizer = Tokenizer.load()

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            Path(failure_marker).touch()
            raise OSError("lost on purpose")

    baseline_rows, retried_rows = (
        sorted(
            write_token_shards(
                drop_near_duplicates(docs_df), f"{tmp_path}/{name}", tokenizer, 64
            ).collect()
        )
        for name, docs_df in {
            "clean": stored,
            "shaken": stored.mapInArrow(fail_first_attempt, stored.schema),
        }.items()
    )
    assert Path(failure_marker).exists() and retried_rows == baseline_rows
