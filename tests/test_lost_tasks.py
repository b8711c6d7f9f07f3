"""Tests that jobs neither lose nor duplicate rows when tasks fail midway and are retried, as after executor loss."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from crashcast.jobs import loading, training
from crashcast.sources.feed import recorded_page_source
from crashcast.sources.tables import read_table
from tests.builders import add_table_file, make_crash, page, record, resolve_schema
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def unreliable(spark, tmp_path):
    """Provide an input table reader whose tasks each fail on their first attempt, after emitting their rows."""
    failure_marker = str(tmp_path / "died")

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            Path(failure_marker).touch()
            raise OSError("lost on purpose")

    def read_with_failures(table: str, rows: list[dict]) -> DataFrame:
        for part in range(3):
            data_dir = add_table_file(tmp_path, table, rows[part::3])
        return read_table(spark, data_dir, table).mapInArrow(
            fail_first_attempt, resolve_schema(table)
        )

    yield read_with_failures
    assert Path(failure_marker).exists()


def test_backfill_loads_each_record_once_despite_task_retries(warehouse, unreliable):
    # The unparseable ID is synthetic test data.
    pages = [
        page(
            "crashes",
            "2025-05-01",
            [record(n, "2025-05-01"), record("x", "2025-05-01")],
        )
        for n in range(6)
    ]
    table = warehouse.table("crashes").create(resolve_schema("crashes"))
    source = recorded_page_source(unreliable("feed_responses", pages))
    (report,) = loading.backfill(
        warehouse, source, "crashes", "2025-05-01", "2025-05-01"
    ).collect()
    assert sorted(row.collision_id for row in table.read().collect()) == list(range(6))
    assert (
        report.accepted
        == report.rejected
        == warehouse.rejects("crashes").read().count()
        == 6
    )


def test_overwrite_and_training_match_clean_run_despite_task_retries(
    warehouse, unreliable
):
    crashes = unreliable(
        "crashes",
        [make_crash(n, f"2025-0{n % 3 + 3}-{n % 20 + 1:02}") for n in range(200)],
    )
    table = warehouse.table("crashes")
    table.overwrite(crashes, in_date_order=True)
    assert sorted(row.collision_id for row in table.read().collect()) == list(
        range(200)
    )
    retried_rows = collect_rows(
        training.train_and_publish(warehouse, crashes, "2025-08-01")
    )
    assert_same_rows(
        retried_rows,
        collect_rows(training.train_and_publish(warehouse, table.read(), "2025-08-01")),
    )
