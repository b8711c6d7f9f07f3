"""Exact running counts for the daily dashboard, the training series and scoring service traffic.

Structured Streaming does not support distinct aggregations, so each job unions its input with a
deduplicated branch. Deduplication uses the state store, so a micro-batch processes only its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashcast.forecasting.scoring import deduplicate_requests
from crashcast.functions.dates import hour_start
from crashcast.operators.dashboard import chart
from crashcast.schedule import REPORT_LAG_DAYS
from crashcast.session import collect_as_literal
from crashcast.sources.warehouse import Warehouse
from crashcast.streaming.runner import start_stream

CHART_TABLE = "daily_chart"
SETTLED_TABLE = "settled_series"
LATE_TABLE = "late_crashes"
TRAFFIC_TABLE = "hourly_traffic"

MAX_FUTURE_DAYS = 365
_DEDUP_KEYS = ["crash_date", "collision_id"]


def _union_with_first_seen(df: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Union the raw and deduplicated streams, flagging the deduplicated rows with is_first."""
    flagged = first_seen.withColumn("is_first", F.lit(True))
    return df.withColumn("is_first", F.lit(False)).unionByName(
        flagged, allowMissingColumns=True
    )


def start_chart(
    warehouse: Warehouse,
    person: DataFrame,
    predictions: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain CHART_TABLE with daily person and collision counts alongside the static forecasts."""
    dated_people = person.filter(F.col("crash_date").isNotNull()).select(*_DEDUP_KEYS)
    is_first = F.col("is_first")
    daily_counts = (
        _union_with_first_seen(dated_people, dated_people.dropna().dropDuplicates())
        .groupBy("crash_date")
        .agg(
            F.count_if(~is_first).alias("people_involved"),
            F.count_if(is_first).alias("crashes"),
        )
    )
    table = warehouse.table(CHART_TABLE, day=None)
    return start_stream(
        warehouse,
        CHART_TABLE,
        daily_counts,
        lambda batch, _: table.overwrite(chart(batch, predictions)),
        every,
        "complete",
    )


def _is_late() -> Column:
    """Flag late rows using loaded_at rather than a watermark, so the result is independent of arrival order."""
    return F.datediff(F.col("loaded_at").cast("date"), "crash_date") > REPORT_LAG_DAYS


def start_settled_counts(
    warehouse: Warehouse, crashes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain SETTLED_TABLE with each day's on-time collision count, late row count and settled flag."""
    valid_crashes = crashes.dropna(subset=_DEDUP_KEYS)
    daily_counts = (
        _union_with_first_seen(
            valid_crashes,
            valid_crashes.filter(~_is_late()).select(*_DEDUP_KEYS).dropDuplicates(),
        )
        .groupBy(F.col("crash_date").alias("ds"))
        .agg(
            F.count_if("is_first").alias("y"),
            F.count_if(_is_late()).alias("late_rows"),
            F.max("loaded_at").cast("date").alias("newest"),
        )
    )
    table = warehouse.table(SETTLED_TABLE, day=None)

    def process_batch(batch: DataFrame, _: int) -> None:
        totals = collect_as_literal(batch).coalesce(1)
        is_settled = (
            F.datediff(totals.agg(F.max("newest")).scalar(), "ds") > REPORT_LAG_DAYS
        )
        table.overwrite(
            totals.select("ds", "y", "late_rows", is_settled.alias("settled"))
        )

    return start_stream(
        warehouse, SETTLED_TABLE, daily_counts, process_batch, every, "complete"
    )


def start_late_rows(
    warehouse: Warehouse, crashes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append rows loaded more than REPORT_LAG_DAYS after their crash date to LATE_TABLE."""
    late_rows = crashes.dropna(subset=_DEDUP_KEYS).filter(_is_late())
    return start_stream(
        warehouse,
        LATE_TABLE,
        late_rows,
        warehouse.table(LATE_TABLE, day=None).append,
        every,
    )


def start_traffic(
    warehouse: Warehouse, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain TRAFFIC_TABLE with hourly counts of deliveries and of distinct, invalid and far-future requests."""
    is_first = F.col("is_first")
    hour = hour_start(F.col("received_at")).alias("hour_start")
    days_ahead = F.datediff("ds", F.col("received_at").cast("date")).alias("days_ahead")
    requests = deduplicate_requests(deliveries).select(hour, days_ahead)
    hourly_counts = (
        _union_with_first_seen(deliveries.select(hour), requests)
        .groupBy("hour_start")
        .agg(
            F.count_if(~is_first).alias("deliveries"),
            F.count_if(is_first).alias("requests"),
            F.count_if(is_first & F.col("days_ahead").isNull()).alias("invalid"),
            F.count_if(is_first & (F.col("days_ahead") > MAX_FUTURE_DAYS)).alias(
                "far_ahead"
            ),
        )
    )
    table = warehouse.table(TRAFFIC_TABLE, day="hour_start")
    return start_stream(
        warehouse,
        TRAFFIC_TABLE,
        hourly_counts,
        lambda batch, _: table.upsert(batch, ["hour_start"]),
        every,
        "update",
    )
