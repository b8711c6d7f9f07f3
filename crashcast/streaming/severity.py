"""Maintain the latest record per collision and daily severity totals from a stream of collision updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crashcast.operators.breakdowns import daily_severity_totals
from crashcast.operators.latest import version_order_columns
from crashcast.sources.warehouse import Warehouse
from crashcast.streaming.runner import start_stream

CURRENT_TABLE = "current_crashes"
TOTALS_TABLE = "severity_totals"
_KEY = "collision_id"


def start_severity_totals(
    warehouse: Warehouse, crashes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert collisions into CURRENT_TABLE and recompute TOTALS_TABLE for their old and new crash dates."""
    current = warehouse.table(CURRENT_TABLE, schema=crashes.schema)
    totals = warehouse.table(TOTALS_TABLE)
    affected_days_log = warehouse.table(f"{TOTALS_TABLE}_touched_days", day=None)

    def process_batch(batch: DataFrame, load_id: int) -> None:
        # Log the affected days first: after the upsert, a replay could not recover the old crash dates.
        if affected_days_log.last_load() < load_id:
            versions = (
                batch.union(current.read_keys(batch, [_KEY]))
                if current.exists()
                else batch
            )
            affected_days_log.append(versions.select("crash_date").distinct(), load_id)
        # Small enough to collect: one row per calendar day, plus one for null dates.
        days = {day for (day,) in affected_days_log.read(load=load_id).collect()}
        current.upsert(
            batch.dropna(subset=_KEY), [_KEY], version_order_columns(batch, _KEY), days
        )
        totals.replace_days(
            days - {None}, daily_severity_totals(current.read(days - {None}))
        )

    return start_stream(warehouse, TOTALS_TABLE, crashes, process_batch, every)
