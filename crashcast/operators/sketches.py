"""Approximate distinct collision counts for any period by merging daily HyperLogLog (HLL) sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.operators.days import filter_by_date_range
from crashcast.schedule import DayLike

# 2^14 HyperLogLog registers: at most 16 KiB per day, with a standard error of 0.8%.
SKETCH_BITS = 14


def daily_sketches(person: DataFrame) -> DataFrame:
    """Compute the exact person row count and an HLL sketch of collision IDs for each day."""
    valid_rows = person.filter(
        F.col("crash_date").isNotNull() & F.col("collision_id").isNotNull()
    )
    return valid_rows.groupBy("crash_date").agg(
        F.count("*").alias("people_involved"),
        F.hll_sketch_agg("collision_id", SKETCH_BITS).alias("sketch"),
    )


def _merged_sketch_aggregates() -> list[Column]:
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return [
        F.sum("people_involved").alias("people_involved"),
        estimate.alias("crashes"),
    ]


def period_estimates(sketches: DataFrame) -> DataFrame:
    """Roll up person counts and estimated collisions by day, month, year and overall."""
    date_str = F.col("crash_date").cast("string")
    periods = {
        "day": date_str,
        "month": date_str.substr(1, 7),
        "year": date_str.substr(1, 4),
        "all": F.lit("all"),
    }
    unpivoted = sketches.withColumns(periods).unpivot(
        ["people_involved", "sketch"], list(periods), "grain", "period"
    )
    return unpivoted.groupBy("grain", "period").agg(*_merged_sketch_aggregates())


def range_estimate(sketches: DataFrame, start: DayLike, end: DayLike) -> DataFrame:
    """Return the person count and estimated collisions for a date range."""
    return filter_by_date_range(sketches, start, end).agg(*_merged_sketch_aggregates())
