"""Directory layout of the warehouse that stores all job outputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from crashcast.sources.forecast_files import ForecastFiles
from crashcast.sources.stored_table import StoredTable

LEDGER_SUFFIX = "_loads"
REJECTS_SCHEMA = "response_id BIGINT, position INT, feed STRING, slice_date DATE, bad_columns STRING, record STRING"


@dataclass(frozen=True)
class Warehouse:
    """A warehouse rooted at `root`. New tables are partitioned by `grain`, either month or day."""

    spark: SparkSession
    root: str
    grain: str = "month"

    def table(
        self,
        name: str,
        day: str | None = "crash_date",
        schema: StructType | str | None = None,
    ) -> StoredTable:
        """Return the named table, partitioned by the date in column `day`.

        If the table has a ledger, readers see only the loads committed to it.
        """
        return StoredTable(
            self.spark,
            self._path(name),
            day,
            self.grain,
            schema,
            partial(self._last_entry, name),
        )

    def rejects(self, name: str) -> StoredTable:
        """Return a table's rejected feed records. They become visible when their load is committed."""
        path = self._path(f"{name}_rejects")
        get_last_committed_load = partial(self._last_entry, name)
        return StoredTable(
            self.spark,
            path,
            "slice_date",
            self.grain,
            REJECTS_SCHEMA,
            get_last_committed_load,
        )

    def predictions(self, keys: Sequence[str] = ()) -> StoredTable:
        """Return the forecast table used by reports. The citywide table is too small to partition."""
        return self.table("_".join([*keys, "predictions"]), "ds" if keys else None)

    def models(self, keys: Sequence[str] = ()) -> StoredTable:
        """Return the model table for the series identified by `keys`, partitioned by cutoff."""
        return StoredTable(
            self.spark, f"{self.root}/models/{_get_level_name(keys)}", "cutoff", "day"
        )

    def upload_models(self) -> StoredTable:
        """Return the table that stores the model for each uploaded file."""
        return StoredTable(self.spark, f"{self.root}/models/uploads")

    def forecasts(self, keys: Sequence[str] = ()) -> ForecastFiles:
        """Return the published forecast files for the series identified by `keys`."""
        return ForecastFiles(
            self.spark, f"{self.root}/forecasts/{_get_level_name(keys)}", tuple(keys)
        )

    def progress(self, name: str) -> str:
        """Return the checkpoint path for a job or stream."""
        return f"{self.root}/progress/{name}"

    def _path(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    def _last_entry(self, table: str) -> int | None:
        ledger = StoredTable(self.spark, self._path(table + LEDGER_SUFFIX))
        return ledger.last_load() if ledger.exists() else None


def _get_level_name(keys: Sequence[str]) -> str:
    return "_".join(keys) or "city"
