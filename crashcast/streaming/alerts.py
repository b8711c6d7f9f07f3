"""Emit one alert per zip code and day whose collision count exceeds the forecast's upper bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashcast.operators.days import distinct_days
from crashcast.operators.joins import lookup
from crashcast.operators.latest import get_current_forecasts
from crashcast.operators.timelines import Timeline, apply_over_timelines
from crashcast.session import materialize
from crashcast.sources.warehouse import Warehouse
from crashcast.streaming.runner import start_stream

ALERTS_TABLE = "alerts"
_ZIP_DAY_KEYS = ["zip_code", "ds"]


def start_alerts(
    warehouse: Warehouse,
    crashes: DataFrame,
    zip_predictions: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ALERTS_TABLE with each alert's collision count and the load time of its threshold breach.

    An out-of-order row can move the breach time earlier, so collision events are logged and each
    micro-batch recomputes the alerts for the zip codes and days it affects.
    """
    bounds = materialize(
        get_current_forecasts(zip_predictions).select(*_ZIP_DAY_KEYS, "yhat_upper")
    )
    # Small enough to broadcast: one row per calendar day.
    forecast_days = F.broadcast(bounds.select("ds").distinct())
    events = crashes.select(
        "zip_code", F.col("crash_date").alias("ds"), "collision_id", "loaded_at"
    ).dropna()
    event_log = warehouse.table(f"{ALERTS_TABLE}_sightings", day="ds")
    alerts = warehouse.table(ALERTS_TABLE, day="ds")

    def process_batch(batch: DataFrame, load_id: int) -> None:
        event_log.append(batch.join(forecast_days, "ds", "left_semi"), load_id)
        batch_keys = event_log.read(load=load_id).select(*_ZIP_DAY_KEYS).distinct()
        affected = lookup(
            event_log.read(distinct_days(batch_keys, "ds")),
            batch_keys,
            _ZIP_DAY_KEYS,
            "left_semi",
        )
        alerts.upsert(
            find_threshold_breaches(materialize(affected), bounds), _ZIP_DAY_KEYS
        )

    return start_stream(warehouse, ALERTS_TABLE, events, process_batch, every)


def find_threshold_breaches(events: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the zip codes and days whose distinct collisions exceed yhat_upper, with the first breach time."""

    def add_running_total(timeline: Timeline, load_counts: DataFrame) -> DataFrame:
        return timeline.so_far(load_counts, "so_far", F.sum, F.col("count"))

    first_seen = events.groupBy(*_ZIP_DAY_KEYS, "collision_id").agg(
        F.min("loaded_at").alias("loaded_at")
    )
    new_per_load = first_seen.groupBy(*_ZIP_DAY_KEYS, "loaded_at").count()
    running_totals = apply_over_timelines(
        new_per_load, _ZIP_DAY_KEYS, "loaded_at", add_running_total, events
    )
    return (
        lookup(running_totals, bounds, _ZIP_DAY_KEYS, "inner")
        .filter(F.col("so_far") > F.col("yhat_upper"))
        .groupBy(*_ZIP_DAY_KEYS)
        .agg(
            F.max("so_far").alias("crashes"),
            F.max("yhat_upper").alias("yhat_upper"),
            F.min("loaded_at").alias("crossed_at"),
        )
    )
