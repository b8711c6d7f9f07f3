"""Load daily feed slices into warehouse tables.

Records are conformed to the target table's schema, and invalid records go to its rejects table. A day
whose fetch failed is reported and left unchanged. Each load returns a report with the status, fetch
counts and record counts per slice_date.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.jobs.ledger import Ledger
from crashcast.operators.days import day_list, distinct_days
from crashcast.operators.feed_checks import audit_days
from crashcast.operators.latest import get_current_rows, version_order_columns
from crashcast.schedule import DayLike, days_between, load_day
from crashcast.session import collect_as_literal, scratch_space, run_concurrently
from crashcast.sources import feed, folders
from crashcast.sources.feed import PageSource
from crashcast.sources.tables import FEED_KEYS, FEEDS
from crashcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Number of days fetched in parallel and committed together, which bounds the work lost on interruption.
DAYS_PER_LOAD = 100


def backfill(
    warehouse: Warehouse,
    source: PageSource,
    table: str,
    start: DayLike,
    end: DayLike,
    dry_run: bool = False,
    again: bool = False,
) -> DataFrame:
    """Append a date range of a feed to the table of the same name. A reversed range loads nothing.

    Previously loaded days are skipped unless `again` is set, which appends them a second time.
    A dry run validates the arguments and lists the days without fetching or writing.
    """
    days = _validate_date_range(table, start, end)
    if dry_run:
        return day_list(warehouse.spark, days, "slice_date").withColumn(
            "status", F.lit("dry_run")
        )
    return append_days(warehouse, source, table, table, days, again)


def load_lagged_day(
    warehouse: Warehouse,
    source: PageSource,
    run_date: DayLike,
    feed_name: str = "person",
    table: str = "collisions",
) -> DataFrame:
    """Run the daily load, appending the day that trails `run_date` by the ingestion lag."""
    return append_days(warehouse, source, feed_name, table, [load_day(run_date)])


def append_days(
    warehouse: Warehouse,
    source: PageSource,
    feed_name: str,
    table: str,
    days: Sequence[date],
    again: bool = False,
) -> DataFrame:
    """Append all valid records in the days' slices, including duplicates and records with mismatched dates."""
    loaded_days = set() if again else Ledger(warehouse, table).loaded_days()
    return _Loader(warehouse, source, feed_name, table).load(set(days) - loaded_days)


def reload_days(
    warehouse: Warehouse, source: PageSource, table: str, start: DayLike, end: DayLike
) -> DataFrame:
    """Overwrite each fetched day with its slice's records for that date. An empty slice clears the day."""
    days = _validate_date_range(table, start, end)
    return _Loader(
        warehouse, source, table, table, own_day_only=True, replace=True
    ).load(days)


def catch_up(
    warehouse: Warehouse, source: PageSource, table: str, start: DayLike, end: DayLike
) -> DataFrame:
    """Load only the days in the range that have no rows in the table."""
    days = _validate_date_range(table, start, end)
    Ledger(warehouse, table).roll_back()
    existing_days = distinct_days(warehouse.table(table).read(days), "crash_date")
    return _Loader(warehouse, source, table, table, own_day_only=True).load(
        set(days) - existing_days
    )


def merge_days(
    warehouse: Warehouse, source: PageSource, table: str, start: DayLike, end: DayLike
) -> DataFrame:
    """Upsert a date range's updates and late-arriving records into merged_TABLE, which has one row per key.

    That table is initialised from the current rows of `table`. The report marks each fetched day as merged or failed.
    """
    days = _validate_date_range(table, start, end)
    merged_table = f"merged_{table}"
    key = FEED_KEYS[table]
    started_marker = warehouse.progress(f"{merged_table}/started")
    if not folders.exists(warehouse.spark, started_marker):
        warehouse.table(merged_table).overwrite(
            get_current_rows(warehouse.table(table).read(), key)
        )
        folders.touch(warehouse.spark, started_marker)
    pages = source(table, days)
    merge_fetches(warehouse, pages, merged_table, key)
    status = (
        F.when(F.col("fetched_at").isNull(), "failed")
        .otherwise("merged")
        .alias("status")
    )
    return collect_as_literal(
        feed.fetched_days(pages).select(
            "slice_date", status, "fetches", "failed_fetches"
        )
    )


def merge_fetches(warehouse: Warehouse, pages: DataFrame, table: str, key: str) -> None:
    """Upsert all successful fetches of one feed into a table that keeps only the current row per key."""
    target = warehouse.table(table)
    with scratch_space(warehouse.spark):
        conformed = feed.conform(feed.successful_fetch_pages(pages), target.schema)
        records = feed.staged(
            feed.reject_unless(conformed, F.col("row")[key].isNotNull(), key)
        )
        valid_rows = feed.accepted(records)
        upsert = partial(
            target.upsert, valid_rows, [key], version_order_columns(valid_rows, key)
        )
        run_concurrently(
            warehouse.spark, upsert, partial(set_aside, warehouse, table, records)
        )


def set_aside(warehouse: Warehouse, table: str, checked: DataFrame) -> None:
    """Upsert records that failed validation into the rejects table. A record rejected twice is stored once."""
    warehouse.rejects(table).upsert(
        feed.rejected(checked), ["slice_date", "response_id", "position"]
    )


def _validate_date_range(table: str, start: DayLike, end: DayLike) -> list[date]:
    days = days_between(start, end)
    if table not in FEEDS:
        raise ValueError(f"table must be one of {FEEDS}, got {table!r}")
    return days


@dataclass(frozen=True)
class _Loader:
    """Loads a feed into a table, optionally rejecting date mismatches and overwriting days instead of appending."""

    warehouse: Warehouse
    source: PageSource
    feed_name: str
    table: str
    own_day_only: bool = False
    replace: bool = False

    def load(self, days: Iterable[date]) -> DataFrame:
        batches = list(itertools.batched(sorted(days), DAYS_PER_LOAD)) or [()]
        return reduce(DataFrame.union, map(self._load_batch, batches))

    def _load_batch(self, days: Sequence[date]) -> DataFrame:
        """Run one load: fetch and parse once, write rows and rejects, and only then commit the report."""
        spark = self.warehouse.spark
        ledger = Ledger(self.warehouse, self.table)
        schema = ledger.target.schema
        load_id = ledger.begin()
        with scratch_space(spark):
            pages = self.source(self.feed_name, days)
            fetched = collect_as_literal(feed.fetched_days(pages))
            conformed = feed.conform(feed.slice_pages(pages, fetched), schema)
            records = feed.staged(
                feed.reject_date_mismatches(conformed)
                if self.own_day_only
                else conformed
            )
            successful_days = [
                row.slice_date for row in fetched.dropna(subset="fetched_at").collect()
            ]
            requested = day_list(spark, days, "slice_date").withColumn(
                "feed", F.lit(self.feed_name)
            )
            writes = (
                self._writes(ledger, load_id, successful_days, records)
                if successful_days
                else []
            )
            audit, *_ = run_concurrently(
                spark,
                lambda: collect_as_literal(audit_days(requested, fetched, records)),
                *writes,
            )
        report = ledger.commit(load_id, audit, self.replace)
        self._log(report)
        return report

    def _writes(
        self, ledger: Ledger, load_id: int, days: Sequence[date], records: DataFrame
    ) -> list[Callable]:
        """Return the write tasks for valid and rejected rows. Loading a day from scratch overwrites its rejects."""
        valid = feed.accepted(records)
        rejected = feed.rejected(records)
        target = ledger.target
        rejects = ledger.rejects
        return [
            lambda: (
                target.replace_days(days, valid)
                if self.replace
                else target.append(valid, load_id)
            ),
            lambda: (
                rejects.replace_days(days, rejected)
                if self.own_day_only
                else rejects.append(rejected, load_id)
            ),
        ]

    def _log(self, report: DataFrame) -> None:
        for row in sorted(report.collect()):
            label = f"{self.table} {row.slice_date}"
            if row.fetches > row.failed_fetches:
                log.info(
                    "%s: %d rows loaded, %d refused", label, row.accepted, row.rejected
                )
            else:
                log.warning(
                    "%s: no good fetch among %d, day left as it was", label, row.fetches
                )
