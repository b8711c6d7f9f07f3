"""Run the streaming jobs on a directory of input tables that continually receives new files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crashcast.sources.tables import read_table, stream_table
from crashcast.sources.warehouse import Warehouse
from crashcast.streaming import alerts, counts, ingest, matching, scoring, severity
from crashcast.streaming.runner import await_all


class StreamJob(NamedTuple):
    """Functions that start a job's queries, and their input tables in argument order: streaming, then static."""

    starters: Sequence[Callable[..., StreamingQuery]]
    streamed: Sequence[str]
    static: Sequence[str] = ()


# Streaming jobs keyed by output table.
STREAMS = {
    ingest.PERSON_TABLE: StreamJob(
        [ingest.start_person_slices], ["feed_responses"], ["person"]
    ),
    scoring.ANSWERS_TABLE: StreamJob(
        [scoring.start_scoring], ["score_requests"], ["saved_models"]
    ),
    counts.TRAFFIC_TABLE: StreamJob([counts.start_traffic], ["score_requests"]),
    counts.CHART_TABLE: StreamJob([counts.start_chart], ["person"], ["predictions"]),
    counts.SETTLED_TABLE: StreamJob(
        [counts.start_settled_counts, counts.start_late_rows], ["crashes"]
    ),
    severity.TOTALS_TABLE: StreamJob([severity.start_severity_totals], ["crashes"]),
    matching.MATCHES_TABLE: StreamJob([matching.start_matching], ["crashes", "person"]),
    alerts.ALERTS_TABLE: StreamJob(
        [alerts.start_alerts], ["crashes"], ["zip_predictions"]
    ),
}


def follow(
    warehouse: Warehouse,
    data_dir: str,
    table: str,
    every: str | None = None,
    own_models: bool = False,
    **options,
) -> DataFrame:
    """Run one of the STREAMS jobs from its last checkpoint and return its output table.

    If `every` sets a trigger interval, such as "5 minutes", the job runs until stopped. With `own_models`, requests
    are scored with the warehouse's zip-code models instead of the saved_models table. `options` are passed to the job.
    """
    spark, job = warehouse.spark, STREAMS[table]
    stream_dfs = [stream_table(spark, data_dir, name) for name in job.streamed]
    overrides = (
        {"saved_models": warehouse.models(["zip_code"]).read()} if own_models else {}
    )
    static_dfs = [
        overrides[name] if name in overrides else read_table(spark, data_dir, name)
        for name in job.static
    ]
    await_all(
        *[
            start(warehouse, *stream_dfs, *static_dfs, every=every, **options)
            for start in job.starters
        ]
    )
    return warehouse.table(table).read()
