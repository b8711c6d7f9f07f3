"""Validate queued backfill calls, plan the days to fetch, and summarize each call's outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashcast.functions.dates import parse_date, day_range
from crashcast.sources.tables import FEEDS

# Date ranges are split at multiples of each of these block sizes in turn.
_BLOCK_DAYS = (4096, 64, 1)


def _with_validation_status(calls: DataFrame) -> DataFrame:
    parsed = calls.withColumns(
        {
            "start_day": parse_date(F.col("start_date")),
            "end_day": parse_date(F.col("end_date")),
        }
    )
    status = (
        F.when(F.col("start_day").isNull(), "bad_start")
        .when(F.col("end_day").isNull(), "bad_end")
        .when(
            F.col("table_name").isNull() | ~F.col("table_name").isin(*FEEDS),
            "bad_table",
        )
        .when(F.col("dryrun"), "dry_run")
        .otherwise("run")
    )
    return parsed.withColumn("status", status)


def validate_calls(calls: DataFrame) -> DataFrame:
    """Return each call's validation status and the number of days it would load."""
    range_length = F.greatest(
        F.datediff("end_day", "start_day").cast("long") + 1, F.lit(0)
    )
    num_days = F.when(F.col("status").isin("run", "dry_run"), range_length)
    return _with_validation_status(calls).select(
        "backfill_id", "status", "start_day", "end_day", num_days.alias("days")
    )


def plan_days(calls: DataFrame) -> DataFrame:
    """Return the number of runnable calls covering each table and day, with the earliest call's timestamp and ID.

    Ranges are split into progressively smaller blocks, and identical subranges are merged after each split.
    This avoids exploding to one row per call and day, even for a million calls that each span years.
    """
    ranges = (
        _with_validation_status(calls)
        .filter((F.col("status") == "run") & (F.col("start_day") <= F.col("end_day")))
        .select(
            "table_name",
            F.unix_date("start_day").alias("first"),
            F.unix_date("end_day").alias("last"),
            F.lit(1).alias("requests"),
            F.struct("requested_at", "backfill_id").alias("earliest"),
        )
    )
    for block_size in _BLOCK_DAYS:
        blocks = F.sequence(
            F.floor(F.col("first") / block_size), F.floor(F.col("last") / block_size)
        )
        block_start = F.col("block") * block_size
        ranges = (
            ranges.withColumn("block", F.explode(blocks))
            .groupBy(
                "table_name",
                F.greatest("first", block_start).alias("first"),
                F.least("last", block_start + (block_size - 1)).alias("last"),
            )
            .agg(
                F.sum("requests").alias("requests"), F.min("earliest").alias("earliest")
            )
        )
    slice_date = F.date_from_unix_date(F.col("first").cast("int"))
    earliest_call_cols = (
        F.col("earliest.requested_at").alias("first_requested_at"),
        "earliest.backfill_id",
    )
    return ranges.select(
        "table_name", slice_date.alias("slice_date"), "requests", *earliest_call_cols
    )


def summarize_call_outcomes(calls: DataFrame, slices: DataFrame) -> DataFrame:
    """Count each call's loaded, skipped and failed days, and its loaded and rejected records.

    `slices` has one row per loaded table_name and slice_date, with the backfill_id that loaded it and its
    accepted and rejected record counts. The number of slices in a call's date range is the difference of two
    running counts, so the range is never exploded.
    """
    date_window = Window.partitionBy("table_name").orderBy("slice_date")
    gap_end = F.coalesce(
        F.date_sub(F.lead("slice_date").over(date_window), 1), "slice_date"
    )
    running_counts = slices.withColumns(
        {"until": gap_end, "so_far": F.count("*").over(date_window)}
    )
    calendar = running_counts.select(
        "table_name",
        F.explode(day_range(F.col("slice_date"), F.col("until"))),
        "so_far",
    )
    latest_dates = slices.groupBy("table_name").agg(F.max("slice_date").alias("newest"))
    load_aggs = {
        "days_loaded": F.count("*"),
        "rows_loaded": F.sum("accepted"),
        "rows_rejected": F.sum("rejected"),
    }
    load_totals = slices.groupBy("backfill_id").agg(
        *[expr.alias(name) for name, expr in load_aggs.items()]
    )

    # Safe to broadcast: each lookup has at most one row per table and calendar day.
    joined = _with_validation_status(calls).join(
        F.broadcast(latest_dates), "table_name", "left"
    )
    joined = joined.join(F.broadcast(load_totals), "backfill_id", "left")
    for count_col, day in {
        "before": F.date_sub("start_day", 1),
        "through": F.col("end_day"),
    }.items():
        count_lookup = F.broadcast(calendar.toDF("table_name", "day", count_col))
        joined = joined.withColumn("day", F.least(day, "newest")).join(
            count_lookup, ["table_name", "day"], "left"
        )

    status = F.col("status")
    slice_count = F.col("through") - F.col("before")
    covers_days = (status == "run") & (F.col("start_day") <= F.col("end_day"))
    return joined.fillna(0, ["before", "through", *load_aggs]).select(
        "backfill_id",
        F.when(status.isin("run", "dry_run"), status)
        .otherwise("refused")
        .alias("status"),
        "days_loaded",
        F.when(covers_days, slice_count - F.col("days_loaded"))
        .otherwise(0)
        .alias("days_skipped"),
        F.when(covers_days, F.datediff("end_day", "start_day") + 1 - slice_count)
        .otherwise(0)
        .alias("days_failed"),
        "rows_loaded",
        "rows_rejected",
    )
