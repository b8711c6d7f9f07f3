"""Check that streaming output is independent of arrival order, batch boundaries and restarts."""

from __future__ import annotations

import time
import zlib
from unittest import mock

import pyarrow.parquet as pq
import pytest

from crashcast.plans import dashboard_sql, models_sql, streams_sql
from crashcast.sources import feed
from crashcast.sources.tables import SCHEMAS, stream_table, table_path
from crashcast.streaming import alerts, counts, ingest, matching, scoring, severity
from crashcast.streaming.follow import STREAMS, follow
from tests.awkward_tables import write_edge_case_tables
from tests.builders import add_table_file, make_crash, page, record, resolve_schema
from tests.comparison import assert_matches_sql
from tests.stops import stopped_at_write

NUM_BATCHES = 3

REFERENCE_SQL = {
    ingest.PERSON_TABLE: streams_sql.PERSON_SLICES,
    scoring.ANSWERS_TABLE: models_sql.SCORING_RESPONSES,
    counts.TRAFFIC_TABLE: streams_sql.HOURLY_TRAFFIC,
    counts.CHART_TABLE: dashboard_sql.CHART_OF_ALL_DAYS,
    counts.SETTLED_TABLE: streams_sql.SETTLED_SERIES,
    severity.TOTALS_TABLE: streams_sql.SEVERITY_TOTALS,
    matching.MATCHES_TABLE: streams_sql.MATCHED_PEOPLE,
    alerts.ALERTS_TABLE: streams_sql.ALERTS,
}


def catch_up(warehouse, folder, table: str, run_date: str = "2025-08-01"):
    return follow(
        warehouse,
        str(folder),
        table,
        **({"run_date": run_date} if table == ingest.PERSON_TABLE else {}),
    )


def assign_batch(table: str, row_index: int, row: dict) -> int:
    """Hash a row to a batch to simulate out-of-order delivery, keeping the pages of a fetch together."""
    batch_key = (
        (row["slice_date"], row["fetched_at"])
        if table == "feed_responses"
        else row_index
    )
    return zlib.crc32(repr(batch_key).encode()) % NUM_BATCHES


@pytest.mark.parametrize("table", STREAMS)
def test_out_of_order_batches_match_sql_after_restart(warehouse, tmp_path, table):
    full_data_dir = write_edge_case_tables(tmp_path / "whole")
    landing_dir = tmp_path / "arriving"
    job = STREAMS[table]
    for name in job.static:
        add_table_file(
            landing_dir,
            name,
            pq.read_table(table_path(full_data_dir, name)).to_pylist(),
        )
    for batch_id in range(NUM_BATCHES):
        for name in job.streamed:
            rows = pq.read_table(table_path(full_data_dir, name)).to_pylist()
            add_table_file(
                landing_dir,
                name,
                [
                    row
                    for i, row in enumerate(rows)
                    if assign_batch(name, i, row) == batch_id
                ],
            )
        if batch_id == 1:
            with stopped_at_write(table):
                catch_up(warehouse, landing_dir, table)
        else:
            catch_up(warehouse, landing_dir, table)
    assert_matches_sql(
        warehouse.table(table).read(), full_data_dir, REFERENCE_SQL[table]
    )


@pytest.mark.parametrize("table", STREAMS)
def test_empty_input_produces_empty_table(warehouse, tmp_path, table):
    for name in SCHEMAS:
        folder = add_table_file(tmp_path / "empty", name, [])
    assert_matches_sql(catch_up(warehouse, folder, table), folder, REFERENCE_SQL[table])


def test_recent_days_are_deferred_and_empty_fetch_clears_day(warehouse, tmp_path):
    def ingest_and_get_ids(run_date: str) -> list[int]:
        slices_df = catch_up(warehouse, tmp_path, ingest.PERSON_TABLE, run_date)
        return sorted(row.collision_id for row in slices_df.collect())

    add_table_file(tmp_path, "person", [])
    pages = [
        page("person", f"2025-07-{n}", [record(n, "2025-07-01"), 0]) for n in (26, 27)
    ]
    add_table_file(tmp_path, "feed_responses", pages)
    assert ingest_and_get_ids("2025-08-01") == [26]
    assert ingest_and_get_ids("2025-08-02") == [26, 27]
    assert warehouse.table(f"{ingest.PERSON_TABLE}_held_pages").read().isEmpty()
    add_table_file(
        tmp_path,
        "feed_responses",
        [page("person", "2025-07-26", [], fetched="2025-08-02T09:00")],
    )
    assert ingest_and_get_ids("2025-08-02") == [27]
    assert [
        row.slice_date.day
        for row in warehouse.rejects(ingest.PERSON_TABLE).read().collect()
    ] == [27]


def test_running_stream_loads_deferred_day_when_run_date_advances(
    spark, warehouse, tmp_path
):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 180
        while not query.lastProgress or query.lastProgress.batchId < batch_id:
            assert not query.awaitTermination(0.2) and time.monotonic() < deadline

    folder = add_table_file(
        tmp_path,
        "feed_responses",
        [page("person", "2025-07-27", [record(27, "2025-07-27")])],
    )
    job = ingest.FeedIngest(
        warehouse, "person", "slices", resolve_schema("person"), "2025-08-01"
    )
    query = job.start(
        stream_table(spark, folder, "feed_responses"), every="1 second", recorded=True
    )
    try:
        wait_for_batch(0)
        assert job.target.read().isEmpty()
        job.run_date = "2025-08-02"
        wait_for_batch(query.lastProgress.batchId + 2)
    finally:
        query.stop()
    assert [row.collision_id for row in job.target.read().collect()] == [
        27
    ] and job.held.read().isEmpty()


def test_interrupted_backlog_ingest_preserves_committed_days(
    warehouse, tmp_path, monkeypatch
):
    def fail_on_second_call(records_df):
        if staged_mock.call_count == 2:
            raise RuntimeError("stopped on purpose")
        return mock.DEFAULT

    monkeypatch.setattr(ingest, "DAYS_PER_COMMIT", 2)
    add_table_file(tmp_path, "person", [])
    add_table_file(
        tmp_path,
        "feed_responses",
        [page("person", f"2025-07-0{n}", [record(n, "2025-07-01")]) for n in (1, 2, 3)],
    )
    with mock.patch.object(
        feed, "staged", wraps=feed.staged, side_effect=fail_on_second_call
    ) as staged_mock:
        with pytest.raises(Exception, match="stopped on purpose"):
            catch_up(warehouse, tmp_path, ingest.PERSON_TABLE)
        assert warehouse.table(ingest.PERSON_TABLE).read().count() == 2
        assert catch_up(warehouse, tmp_path, ingest.PERSON_TABLE).count() == 3
    assert staged_mock.call_count == 3


def test_amended_crash_date_clears_old_totals_after_restart(warehouse, tmp_path):
    def run_stream():
        catch_up(warehouse, tmp_path, severity.TOTALS_TABLE)

    add_table_file(tmp_path, "crashes", [make_crash(1, "2025-01-05", injured=1)])
    run_stream()
    add_table_file(
        tmp_path, "crashes", [make_crash(1, "2025-03-09", "2025-07-01T00:00", killed=1)]
    )
    with stopped_at_write(severity.TOTALS_TABLE):
        run_stream()
    run_stream()
    (row,) = warehouse.table(severity.TOTALS_TABLE).read().collect()
    assert (str(row.crash_date), row.severity, row.collisions) == (
        "2025-03-09",
        "Death",
        1,
    )


def test_late_rows_are_routed_to_late_table(warehouse, tmp_path):
    add_table_file(
        tmp_path,
        "crashes",
        [
            make_crash(1, loaded="2025-08-01T23:59"),
            *[make_crash(2, loaded="2025-08-02T00:00")] * 2,
        ],
    )
    catch_up(warehouse, tmp_path, counts.SETTLED_TABLE)
    assert [
        row.collision_id for row in warehouse.table(counts.LATE_TABLE).read().collect()
    ] == [2, 2]
    assert warehouse.table(counts.SETTLED_TABLE).read().first()[1:] == (1, 2, True)
