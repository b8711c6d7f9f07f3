"""Commit log of the days loaded into a table, which makes loads restartable.

Each load has a sequential ID. It first writes its rows and rejects under that ID, then atomically
commits its ledger entry. Rows without an entry belong to an interrupted load. They are invisible to
readers, and the next load rolls them back before it starts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.operators.days import distinct_days
from crashcast.operators.latest import get_latest_rows
from crashcast.sources.warehouse import LEDGER_SUFFIX, Warehouse

# is_loaded indicates whether the table contains the day's slice after the load. It is null if the day is unchanged.
ENTRY_SCHEMA = """
    slice_date DATE, status STRING, fetches BIGINT, failed_fetches BIGINT, records BIGINT, accepted BIGINT,
    rejected BIGINT, load BIGINT, is_loaded BOOLEAN"""


class Ledger:
    """Load history of one table. All appends to that table must get their load ID from this ledger."""

    def __init__(self, warehouse: Warehouse, table: str):
        self.target = warehouse.table(table)
        self.rejects = warehouse.rejects(table)
        self.entries = warehouse.table(
            table + LEDGER_SUFFIX, day=None, schema=ENTRY_SCHEMA
        )

    def roll_back(self) -> None:
        """Discard the rows and rejects of a load that was interrupted before it committed."""
        uncommitted_load_id = self.entries.last_load() + 1
        self.target.discard(uncommitted_load_id)
        self.rejects.discard(uncommitted_load_id)

    def begin(self) -> int:
        """Roll back any uncommitted load and return the next load ID."""
        self.entries.create(self.entries.schema)
        self.roll_back()
        return self.entries.last_load() + 1

    def commit(
        self, load_id: int, report: DataFrame, replaced: bool = False
    ) -> DataFrame:
        """Commit a load by writing its report (one row per slice_date), and return the report.

        An empty slice clears its day only if the load `replaced` days; appending it is a no-op.
        """
        status = F.col("status")
        cleared_statuses = ["deleted", "empty"] if replaced else ["deleted"]
        is_loaded = F.when(status == "loaded", True).when(
            status.isin(cleared_statuses), False
        )
        entry = report.withColumns({"load": F.lit(load_id), "is_loaded": is_loaded}).to(
            self.entries.schema
        )
        self.entries.append(entry.coalesce(1), load_id)
        return entry.drop("is_loaded")

    def days(self) -> DataFrame:
        """Return the attempt count, latest status and is_loaded flag for each attempted day."""
        change_load_id = F.when(F.col("is_loaded").isNotNull(), F.col("load"))
        return (
            self.entries.read()
            .groupBy("slice_date")
            .agg(
                F.count("*").alias("attempts"),
                F.max_by("status", "load").alias("last_status"),
                F.max_by("is_loaded", change_load_id)
                .eqNullSafe(True)
                .alias("is_loaded"),
            )
        )

    def slices(self) -> DataFrame:
        """Return the accepted and rejected counts of each day's latest successful fetch.

        Empty slices are included; days that have since been deleted are not.
        """
        changes = self.entries.read().filter(
            F.col("status").isin("loaded", "empty", "deleted")
        )
        latest = get_latest_rows(changes, ["slice_date"], ["load"])
        return latest.filter(F.col("status") != "deleted").select(
            "slice_date", "accepted", "rejected"
        )

    def last_change(self) -> int:
        """Return the ID of the latest load that added or removed rows, or 0 if there is none."""
        return (
            self.entries.read()
            .filter(F.col("is_loaded").isNotNull())
            .agg(F.max("load"))
            .first()[0]
            or 0
        )

    def loaded_days(self) -> set[date]:
        """Return the days whose slice is in the table, even if a later load attempt failed."""
        return self._days_where(F.col("is_loaded"))

    def failed_days(self) -> set[date]:
        """Return the days missing from the table because their latest fetch failed."""
        return self._days_where(
            (F.col("last_status") == "failed") & ~F.col("is_loaded")
        )

    def _days_where(self, condition: Column) -> set[date]:
        return (
            distinct_days(self.days().filter(condition), "slice_date")
            if self.entries.exists()
            else set()
        )
