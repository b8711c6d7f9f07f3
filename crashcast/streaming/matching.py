"""Match streaming person records to their collisions, regardless of which arrives first.

A stream-stream join would keep every person with a skewed, catch-all collision ID in one task's state,
and without a watermark it could never evict rows. Instead, arrivals are logged in a table partitioned
by load date, and each micro-batch is joined against the part of that log within its match window.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashcast.operators.days import distinct_days
from crashcast.operators.joins import lookup
from crashcast.sources.warehouse import Warehouse
from crashcast.streaming.runner import start_stream

MATCHES_TABLE = "collision_people"
MATCH_DAYS = 7


def start_matching(
    warehouse: Warehouse,
    crashes: DataFrame,
    person: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain MATCHES_TABLE with each person loaded within MATCH_DAYS of any load of their collision.

    A pair matches at the later of its two load times, and matched_at is the earliest such time.
    """
    people = person.filter(F.col("unique_id").isNotNull()).select(
        "collision_id", "unique_id", "loaded_at"
    )
    arrivals = people.unionByName(
        crashes.select("collision_id", "loaded_at"), allowMissingColumns=True
    )
    arrival_log = warehouse.table(f"{MATCHES_TABLE}_arrivals", day="loaded_at")
    matches = warehouse.table(MATCHES_TABLE, day="matched_at")
    earliest_match_order = [
        F.lit("1970-01-01").cast("timestamp_ntz") - F.col("matched_at")
    ]

    def process_batch(batch: DataFrame, load_id: int) -> None:
        arrival_log.append(
            batch.withColumn("batch", F.lit(load_id)), load_id, in_date_order=True
        )
        new_arrivals = arrival_log.read(load=load_id)
        window_days = _get_match_window_days(distinct_days(new_arrivals, "loaded_at"))
        candidates = arrival_log.read(window_days).withColumn(
            "is_new", F.col("batch") == load_id
        )
        if matches.exists():
            affected = lookup(
                candidates,
                new_arrivals.select("collision_id").distinct(),
                ["collision_id"],
                "left_semi",
            )
            matches.upsert(
                _find_new_matches(affected),
                ["unique_id", "collision_id"],
                earliest_match_order,
            )
        else:
            matches.overwrite(_find_new_matches(candidates))

    return start_stream(
        warehouse,
        MATCHES_TABLE,
        arrivals.filter(F.col("collision_id").isNotNull()),
        process_batch,
        every,
    )


def _get_match_window_days(days: Iterable[date]) -> list[date]:
    ordinals = {
        day.toordinal() + offset
        for day in days
        for offset in range(-MATCH_DAYS, MATCH_DAYS + 1)
    }
    return [
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    ]


def _find_new_matches(arrivals: DataFrame) -> DataFrame:
    """Return the matches that involve a new arrival. Rows with a null unique_id are collision loads.

    Load times are grouped into buckets of MATCH_DAYS days. A person's earliest match is always with the first
    or last load in the same or an adjacent bucket, so each person row joins to at most three rows.
    """
    loaded_at = F.col("loaded_at")
    max_gap = F.lit(timedelta(days=MATCH_DAYS))
    bucketed = arrivals.withColumn(
        "span", F.floor(F.unix_date(loaded_at.cast("date")) / MATCH_DAYS)
    )
    collision_loads = (
        bucketed.filter(F.col("unique_id").isNull())
        .groupBy("collision_id", "span")
        .agg(
            F.min(loaded_at).alias("first"),
            F.max(loaded_at).alias("last"),
            F.bool_or("is_new").alias("has_new"),
        )
        .withColumn("span", F.explode(F.sequence(F.col("span") - 1, F.col("span") + 1)))
    )
    match_times = [
        F.when(F.abs(F.col(bound) - loaded_at) <= max_gap, F.greatest(bound, loaded_at))
        for bound in ("first", "last")
    ]
    return (
        lookup(
            bucketed.filter(F.col("unique_id").isNotNull()),
            collision_loads,
            ["collision_id", "span"],
            "inner",
        )
        .filter(F.col("is_new") | F.col("has_new"))
        .groupBy("collision_id", "unique_id")
        .agg(F.min(F.least(*match_times)).alias("matched_at"))
        .filter(F.col("matched_at").isNotNull())
    )
