from __future__ import annotations

import pytest

from crashcast.jobs import backfill_queue, loading, upkeep
from crashcast.sources import stored_table
from crashcast.sources.feed import recorded_page_source
from tests.builders import (
    make_crash,
    make_df,
    moment,
    page,
    person,
    record,
    resolve_schema,
)
from tests.stops import stopped_at_write

FIRST, LAST = "2025-05-01", "2025-05-05"
EXISTING_CRASHES = [make_crash(100 + n, f"2025-05-0{n}") for n in (1, 2, 3)] + [
    make_crash(100, None)
]
# The truncated page and the unparseable ID are synthetic test data.
PAGES = [
    page(
        "crashes", "2025-05-01", [record(9, "2025-05-01")], fetched="2025-05-02T00:00"
    ),
    page(
        "crashes",
        "2025-05-01",
        [record(1, "2025-05-01"), record(1, "2025-05-01"), record("x", "2025-05-01")],
    ),
    page("crashes", "2025-05-02", []),
    page("crashes", "2025-05-03", [record(3, "2025-05-03")]),
    page("crashes", "2025-05-03", '[{"collision_id":'),
    page("crashes", "2025-05-04", [record(4, "2025-05-04"), record(5, "2024-01-01")]),
    page("person", "2025-05-05", [record(6, "2025-05-05")]),
]
IDS_AFTER_APPEND = [1, 1, 4, 5, 100, 101, 102, 103]


@pytest.fixture
def source(spark, warehouse):
    warehouse.table("crashes").overwrite(make_df(spark, "crashes", EXISTING_CRASHES))
    return recorded_page_source(make_df(spark, "feed_responses", PAGES))


def ids(warehouse) -> list[int]:
    return sorted(
        row.collision_id for row in warehouse.table("crashes").read().collect()
    )


def blamed(warehouse) -> list[str]:
    return sorted(
        row.bad_columns for row in warehouse.rejects("crashes").read().collect()
    )


def no_fetching(feed, days):
    raise AssertionError("nothing may be fetched")


def test_backfill_reports_each_day_and_loads_it_once(warehouse, source, caplog):
    report = sorted(
        loading.backfill(warehouse, source, "crashes", FIRST, LAST).collect()
    )
    expected = [
        ("loaded", 2, 1),
        ("empty", 0, 0),
        ("failed", 0, 0),
        ("loaded", 2, 0),
        ("not_fetched", 0, 0),
    ]
    assert [(row.status, row.accepted, row.rejected) for row in report] == expected
    assert "2025-05-03: no good fetch" in caplog.text

    retry_report = loading.backfill(warehouse, source, "crashes", FIRST, LAST)
    assert sorted(row.slice_date.day for row in retry_report.collect()) == [2, 3, 5]
    assert (ids(warehouse), blamed(warehouse)) == (IDS_AFTER_APPEND, ["collision_id"])

    loading.backfill(warehouse, source, "crashes", FIRST, FIRST, again=True)
    assert ids(warehouse) == [1, 1, *IDS_AFTER_APPEND]


@pytest.mark.parametrize("table", ["crashes", "crashes_rejects", "crashes_loads"])
def test_interrupted_backfill_resumes_with_any_date_range(warehouse, source, table):
    with stopped_at_write(table):
        loading.backfill(warehouse, source, "crashes", FIRST, LAST)
    loading.backfill(warehouse, source, "crashes", FIRST, FIRST)
    loading.backfill(warehouse, source, "crashes", FIRST, LAST)
    assert (ids(warehouse), blamed(warehouse)) == (IDS_AFTER_APPEND, ["collision_id"])


def test_resumed_live_load_writes_each_record_once(spark, warehouse, source):
    def live_source(feed, days):
        """Return new response IDs on every call, as the live service does."""
        return make_df(
            spark,
            "feed_responses",
            [page(feed, FIRST, [record(1, FIRST), record("x", FIRST)])],
        )

    with stopped_at_write("crashes_loads"):
        loading.backfill(warehouse, live_source, "crashes", FIRST, FIRST)
    assert (ids(warehouse), blamed(warehouse)) == ([100, 101, 102, 103], [])
    loading.backfill(warehouse, live_source, "crashes", FIRST, FIRST)
    assert (ids(warehouse), blamed(warehouse)) == (
        [1, 100, 101, 102, 103],
        ["collision_id"],
    )
    loading.reload_days(warehouse, live_source, "crashes", FIRST, FIRST)
    assert (ids(warehouse), blamed(warehouse)) == ([1, 100, 102, 103], ["collision_id"])


def test_compacting_table_and_ledger_preserves_all_loads(
    spark, warehouse, source, monkeypatch
):
    monkeypatch.setattr(stored_table, "FOLD_EVERY", 2)
    for force in (False, False, True, True):
        loading.backfill(warehouse, source, "crashes", FIRST, FIRST, again=force)
    assert (ids(warehouse), blamed(warehouse)) == (
        [1] * 6 + [100, 101, 102, 103],
        ["collision_id"] * 3,
    )


def test_resumed_queue_report_matches_clean_run(spark, warehouse, source):
    warehouse.table("person").create(resolve_schema("person"))
    early = moment("2025-08-01T01:00")
    late = moment("2025-08-01T02:00")
    expected_by_request = {
        (1, late, "crashes", "2025-4-30", LAST, False): ("run", 1, 2, 3, 2, 0),
        (2, early, "crashes", FIRST, "2025-05-02", False): ("run", 2, 0, 0, 2, 1),
        (3, early, "crashes", FIRST, FIRST, False): ("run", 0, 1, 0, 0, 0),
        (4, early, "person", FIRST, LAST, True): ("dry_run", 0, 0, 0, 0, 0),
        (5, early, "person", LAST, FIRST, False): ("run", 0, 0, 0, 0, 0),
        (6, early, None, FIRST, LAST, False): ("refused", 0, 0, 0, 0, 0),
        (7, late, "person", "0001-01-01", "9999-12-31", False): (
            "run",
            1,
            0,
            3_652_058,
            1,
            0,
        ),
    }
    tables = make_df(spark, "backfill_requests", list(expected_by_request)), make_df(
        spark, "feed_responses", PAGES
    )
    with stopped_at_write("crashes_loads"):
        backfill_queue.run_queue(warehouse, source, *tables)
    report = backfill_queue.run_queue(warehouse, source, *tables)
    assert [row[1:] for row in sorted(report.collect())] == list(
        expected_by_request.values()
    )
    assert (ids(warehouse), blamed(warehouse)) == (IDS_AFTER_APPEND, ["collision_id"])
    assert warehouse.table("person").read().count() == 1


def test_added_columns_are_backfilled_and_populated_by_later_loads(
    spark, warehouse, source
):
    records = [
        record(101, FIRST, cars="1"),
        record(101, FIRST, cars=2),
        record(101, FIRST, cars="many"),
        record(102, FIRST),
    ]
    earlier_page = page(
        "crashes",
        FIRST,
        [record(n, FIRST, cars="7") for n in (100, 102)],
        fetched="2025-05-02T00:00",
    )
    pages = make_df(
        spark, "feed_responses", [page("crashes", FIRST, records), earlier_page]
    )
    with stopped_at_write("crashes"):
        upkeep.add_feed_columns(warehouse, pages, "crashes", resolve_schema("cars INT"))
    upkeep.add_feed_columns(warehouse, pages, "crashes", resolve_schema("cars INT"))
    later_pages = make_df(
        spark, "feed_responses", [page("crashes", LAST, [record(5, LAST, cars="3")])]
    )
    loading.backfill(
        warehouse, recorded_page_source(later_pages), "crashes", LAST, LAST
    )
    cars = warehouse.table("crashes").read().select("collision_id", "cars").collect()
    assert sorted(map(tuple, cars)) == [
        (5, 3),
        (100, 7),
        (101, 2),
        (102, None),
        (103, None),
    ]
    with pytest.raises(ValueError, match="always had"):
        upkeep.add_feed_columns(
            warehouse, pages, "crashes", resolve_schema("Borough STRING")
        )


def test_interrupted_backfill_keeps_completed_batches(warehouse, source, monkeypatch):
    def failing_source(feed, days):
        if days[0].day > 2:
            raise OSError("stopped on purpose")
        return source(feed, days)

    monkeypatch.setattr(loading, "DAYS_PER_LOAD", 2)
    with pytest.raises(OSError, match="on purpose"):
        loading.backfill(warehouse, failing_source, "crashes", FIRST, LAST)
    resumed_report = loading.backfill(warehouse, source, "crashes", FIRST, LAST)
    assert sorted(row.slice_date.day for row in resumed_report.collect()) == [
        2,
        3,
        4,
        5,
    ]
    assert ids(warehouse) == IDS_AFTER_APPEND


@pytest.mark.parametrize(
    "arguments",
    [
        ("Crashes", FIRST, LAST),
        ("crashes", "2025-02-30", LAST),
        ("person", FIRST, "20250505"),
        ("person", None, LAST),
    ],
)
def test_dry_run_rejects_invalid_arguments(warehouse, arguments):
    with pytest.raises(ValueError):
        loading.backfill(warehouse, no_fetching, *arguments, dry_run=True)


def test_dry_run_lists_days_without_fetching_or_writing(warehouse, tmp_path):
    assert (
        loading.backfill(
            warehouse, no_fetching, "person", "2025-5-1", LAST, dry_run=True
        ).count()
        == 5
    )
    assert not list(tmp_path.iterdir())


def test_reversed_date_range_loads_nothing(warehouse, source):
    assert loading.backfill(warehouse, source, "crashes", LAST, FIRST).isEmpty()
    assert ids(warehouse) == [100, 101, 102, 103]


def test_reload_distinguishes_empty_days_from_failed_days(warehouse, source):
    with stopped_at_write("crashes"):
        loading.reload_days(warehouse, source, "crashes", FIRST, LAST)
    for _ in range(2):
        loading.reload_days(warehouse, source, "crashes", FIRST, LAST)
        assert (ids(warehouse), blamed(warehouse)) == (
            [1, 1, 4, 100, 103],
            ["collision_id", "crash_date"],
        )


def test_catch_up_loads_only_missing_days_after_interruption(warehouse, source):
    with stopped_at_write("crashes_loads"):
        loading.catch_up(warehouse, source, "crashes", FIRST, LAST)
    for missing_days in ([4, 5], [5]):
        report = loading.catch_up(warehouse, source, "crashes", FIRST, LAST)
        assert sorted(row.slice_date.day for row in report.collect()) == missing_days
        assert (ids(warehouse), blamed(warehouse)) == (
            [4, 100, 101, 102, 103],
            ["crash_date"],
        )


def test_deleted_day_can_be_backfilled_again(warehouse, source):
    loading.backfill(warehouse, source, "crashes", FIRST, FIRST)
    for _ in range(2):
        upkeep.delete_day(warehouse, "crashes", FIRST)
        assert ids(warehouse) == [100, 102, 103]
    loading.backfill(warehouse, source, "crashes", FIRST, FIRST)
    assert ids(warehouse) == [1, 1, 100, 102, 103]


@pytest.mark.parametrize(("body", "status"), [("", 503), ("[]", 200)])
def test_failed_or_empty_refetch_does_not_cause_duplicate_load(
    spark, warehouse, source, body, status
):
    later_source = recorded_page_source(
        make_df(spark, "feed_responses", [page("crashes", FIRST, body, status=status)])
    )
    loading.backfill(warehouse, source, "crashes", FIRST, FIRST)
    loading.backfill(warehouse, later_source, "crashes", FIRST, FIRST, again=True)
    loading.backfill(warehouse, source, "crashes", FIRST, FIRST)
    assert ids(warehouse) == [1, 1, 100, 101, 102, 103]


def test_day_emptied_by_reload_can_be_backfilled_again(spark, warehouse, source):
    empty_source = recorded_page_source(
        make_df(spark, "feed_responses", [page("crashes", FIRST, [])])
    )
    loading.backfill(warehouse, source, "crashes", FIRST, FIRST)
    loading.reload_days(warehouse, empty_source, "crashes", FIRST, FIRST)
    loading.backfill(warehouse, source, "crashes", FIRST, FIRST)
    assert ids(warehouse) == [1, 1, 100, 102, 103]


def test_merging_fetches_in_any_order_keeps_one_row_per_id(spark, warehouse, source):
    missing_id_page = page(
        "crashes", "2025-05-02", [{"zip_code": "001"}], fetched="2025-05-03T00:00"
    )
    for pages in (PAGES[1:-1], PAGES[:1], [*PAGES[:-1], missing_id_page]):
        loading.merge_fetches(
            warehouse,
            make_df(spark, "feed_responses", pages),
            "crashes",
            "collision_id",
        )
    assert (ids(warehouse), blamed(warehouse)) == (
        [1, 4, 5, 9, 100, 101, 102, 103],
        ["collision_id"] * 2,
    )


def test_compact_quarantines_rows_with_null_id(spark, warehouse):
    people = make_df(
        spark, "person", [person(1, 5), person(1, 6), person(None, 7), person(None, 7)]
    )
    (row,) = upkeep.compact(warehouse, people, "people", "unique_id").read().collect()
    assert (
        row.collision_id,
        row.copies,
        warehouse.table("people_unidentified").read().count(),
    ) == (6, 2, 2)
