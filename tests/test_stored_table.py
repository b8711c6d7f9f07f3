from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from crashcast.sources import stored_table
from crashcast.sources.stored_table import GRAINS, StoredTable
from tests.builders import day, make_df, resolve_schema
from tests.comparison import assert_same_rows, collect_rows
from tests.stops import stopped_at_write

SCHEMA = "id BIGINT, ds DATE, version INT"
MAY_1 = day("2025-05-01")
MAY_2 = day("2025-05-02")
JUNE_1 = day("2025-06-01")
ROWS = [(1, MAY_1, 1), (2, MAY_2, 1), (3, JUNE_1, 1), (4, None, 1)]


@pytest.fixture(params=GRAINS)
def table(request, spark, tmp_path) -> StoredTable:
    table = StoredTable(spark, str(tmp_path / "rows"), "ds", request.param)
    table.overwrite(make_df(spark, SCHEMA, ROWS))
    return table


def assert_table_rows(table: StoredTable, expected: list[tuple]) -> None:
    assert_same_rows(
        collect_rows(StoredTable(table.spark, table.path, "ds").read()), expected
    )


def test_empty_table_preserves_schema(spark, tmp_path):
    StoredTable(spark, str(tmp_path), "ds", "day").create(resolve_schema(SCHEMA))
    reopened = StoredTable(spark, str(tmp_path), "ds")
    assert (reopened.schema, reopened.grain, reopened.read().count()) == (
        resolve_schema(SCHEMA),
        "day",
        0,
    )
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "absent")).read()


def test_retried_load_overwrites_previous_attempt(spark, table):
    table.append(make_df(spark, SCHEMA, [(5, JUNE_1, 1), (5, None, 1)]), load=1)
    table.append(make_df(spark, SCHEMA, [ROWS[0]]), load=1)
    table.append(make_df(spark, SCHEMA, [ROWS[0]]), load=2)
    assert_table_rows(table, ROWS + [ROWS[0]] * 2)
    table.discard(2)
    assert_table_rows(table, ROWS + [ROWS[0]])


def test_replace_days_does_not_rewrite_other_partitions(spark, table):
    june_files = set(Path(table.path).glob("*2025-06*/*/*.parquet"))
    table.append(make_df(spark, SCHEMA, [(6, MAY_2, 1)]), load=1)
    table.replace_days(
        [MAY_2, day("2020-01-01")], make_df(spark, SCHEMA, [(7, MAY_2, 1)])
    )
    table.replace_days([MAY_1])
    assert_table_rows(table, [(7, MAY_2, 1), *ROWS[2:]])
    assert june_files and june_files == set(
        Path(table.path).glob("*2025-06*/*/*.parquet")
    )


def test_read_supports_full_date_range(spark, table):
    days = [date.min, day("1582-10-10"), day("1969-12-31"), date.max]
    table.append(make_df(spark, SCHEMA, [(9, ds, 1) for ds in days]), load=1)
    assert sorted(row.ds for row in table.read(days).collect()) == days


def test_replace_days_rejects_rows_outside_target_days(spark, table):
    with pytest.raises(Exception, match="dated outside"):
        table.replace_days([MAY_1], make_df(spark, SCHEMA, [(8, JUNE_1, 1)]))
    assert_table_rows(table, ROWS)


def test_overwrite_clears_partitions_without_new_rows(spark, table):
    table.overwrite(make_df(spark, SCHEMA, ROWS[:1]))
    assert_table_rows(table, ROWS[:1])


def test_parquet_files_contain_only_current_rows(spark, table):
    table.append(make_df(spark, SCHEMA, [(5, JUNE_1, 1)]), load=1)
    table.discard(1)
    table.replace_days([JUNE_1])
    table.upsert(make_df(spark, SCHEMA, [(4, MAY_2, 2)]), ["id"])
    stored_rows = [
        row
        for file in Path(table.path).rglob("*.parquet")
        for row in collect_rows(pq.ParquetFile(file).read())
    ]
    assert_same_rows(stored_rows, [*ROWS[:2], (4, MAY_2, 2)])


def test_small_upsert_does_not_rewrite_other_partitions(spark, table):
    other_files = {
        file
        for file in Path(table.path).glob("by_*/*/*.parquet")
        if "2025-06" not in str(file)
    }
    table.upsert(
        make_df(
            spark, SCHEMA, [(3, JUNE_1, 2), (2**62, JUNE_1, 1), (-(2**63), JUNE_1, 1)]
        ),
        ["id"],
        ["version"],
    )
    assert other_files and all(file.exists() for file in other_files)
    assert_table_rows(
        table,
        [*ROWS[:2], ROWS[3], (3, JUNE_1, 2), (2**62, JUNE_1, 1), (-(2**63), JUNE_1, 1)],
    )


def test_upsert_rewrites_large_partition_only_when_row_is_removed(
    spark, table, monkeypatch
):
    monkeypatch.setattr(stored_table, "SPARED_BYTES", 1)
    original_files = set(Path(table.path).glob("by_*/*/*.parquet"))
    new_rows = [(5, JUNE_1, 1), (6, None, 1)]
    duplicate_row = ROWS[2]
    stale_row = (1, MAY_1, 0)
    for _ in range(2):
        table.upsert(
            make_df(spark, SCHEMA, [*new_rows, duplicate_row, stale_row]),
            ["id"],
            ["version"],
        )
        assert_table_rows(table, ROWS + new_rows)
    assert all(file.exists() for file in original_files) and table.last_load() == 0

    changes_df = make_df(spark, SCHEMA, [(5, MAY_1, 2), (7, None, 1), (7, None, 1)])
    with mock.patch.object(StoredTable, "_stage", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.upsert(changes_df, ["id"])
    assert [row.version for row in table.read().filter("id = 5").collect()] == [1]
    table.upsert(changes_df, ["id"])
    assert_table_rows(table, [*ROWS, new_rows[1], *collect_rows(changes_df)])


def test_upserts_into_large_partition_keep_directory_count_bounded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "SPARED_BYTES", 1)
    monkeypatch.setattr(stored_table, "ADDITION_LOADS", (-1, -2))
    table = StoredTable(spark, str(tmp_path), "ds")
    rows = [(row_id, MAY_1, 1) for row_id in range(6)]
    for row in rows:
        table.upsert(make_df(spark, SCHEMA, [row]), ["id"])
    assert_table_rows(table, rows)
    assert (
        len(list(tmp_path.glob("by_*/load_no=*"))) == 3
        and collect_rows(table.read(load=-2)) == rows[-1:]
    )


def test_compaction_bounds_directory_count_despite_interruption(
    spark, table, monkeypatch
):
    def append_load(load_no: int) -> None:
        table.append(make_df(spark, SCHEMA, [(10 + load_no, JUNE_1, 1)]), load_no)

    monkeypatch.setattr(stored_table, "FOLD_EVERY", 3)
    for load_no in range(1, 11):
        if load_no == 6:
            with mock.patch.object(
                StoredTable, "_unstage", side_effect=OSError
            ), pytest.raises(OSError):
                append_load(load_no)
            # Spark deletes a directory before overwriting it. Simulate a failure between the two steps.
            shutil.rmtree(min(Path(table.path).glob("*2025-06*")))
            assert table.last_load() == 6
        append_load(load_no)
        assert (
            len(list(Path(table.path).glob("*2025-06*/load_no=*"))) <= 4
            and table.last_load() == load_no
        )
    table.append(make_df(spark, SCHEMA, []), load=12)
    assert table.last_load() == 10
    assert_table_rows(
        table, ROWS + [(10 + load_no, JUNE_1, 1) for load_no in range(1, 11)]
    )


def test_recovery_completes_interrupted_schema_change(spark, table):
    table.replace_days([MAY_1, MAY_2])
    with stopped_at_write("rows"):
        table.transform(lambda df: df.withColumn("twice", df.id * 2))
    assert_table_rows(table, [(3, JUNE_1, 1, 6), (4, None, 1, 8)])
    StoredTable(spark, table.path, "ds").recover()
    assert_table_rows(table, [(3, JUNE_1, 1, 6), (4, None, 1, 8)])


def test_upsert_moves_key_across_partitions(spark, table):
    changes_df = make_df(
        spark,
        SCHEMA,
        [(3, MAY_1, 2), (3, MAY_2, 0), (4, MAY_2, 1), (1, JUNE_1, 0), (9, None, 1)],
    )
    for _ in range(2):
        table.upsert(changes_df, ["id"], ["version"])
        assert_table_rows(
            table, [*ROWS[:2], (3, MAY_1, 2), (4, MAY_2, 1), (9, None, 1)]
        )


def test_interrupted_partition_swap_loses_no_rows(spark, table):
    with stopped_at_write("rows"):
        table.upsert(make_df(spark, SCHEMA, [(5, MAY_1, 1)]), ["id"])
    # Spark deletes a partition before moving its replacement in. Simulate a failure between the two steps.
    shutil.rmtree(min(Path(table.path).glob("*2025-05*/*")))
    table.append(make_df(spark, SCHEMA, []), load=1)
    assert_table_rows(table, [*ROWS, (5, MAY_1, 1)])


def test_read_returns_complete_partitions_during_unfinished_swap(spark, table):
    with stopped_at_write("rows"):
        table.upsert(make_df(spark, SCHEMA, [(5, MAY_1, 1), (4, MAY_1, 2)]), ["id"])
    shutil.rmtree(min(Path(table.path).glob("*2025-05*/*")))
    assert_table_rows(table, [*ROWS[:3], (4, MAY_1, 2), (5, MAY_1, 1)])
    assert sorted(row.id for row in table.read([MAY_1]).collect()) == [1, 4, 5]
    assert table.read(load=1).isEmpty()


def test_single_partition_table_still_exists_during_swap(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "rows"), "ds", "day")
    table.overwrite(make_df(spark, SCHEMA, ROWS[:1]))
    with stopped_at_write("rows"):
        table.upsert(make_df(spark, SCHEMA, [(5, MAY_1, 1)]), ["id"])
    shutil.rmtree(min(Path(table.path).glob("by_day=*")))
    assert_table_rows(table, [ROWS[0], (5, MAY_1, 1)])
    StoredTable(spark, table.path, "ds").append(
        make_df(spark, SCHEMA, ROWS[1:2]), load=1
    )
    assert_table_rows(table, [*ROWS[:2], (5, MAY_1, 1)])
