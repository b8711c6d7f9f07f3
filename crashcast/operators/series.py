"""Build, profile and inspect daily collision time series.

A series has one row per day, so the size of its window partition is bounded by the date range,
regardless of the number of collisions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashcast.operators.dashboard import daily_collisions
from crashcast.operators.days import fill_with_zeros, filter_up_to_cutoff
from crashcast.schedule import DayLike

# Exactly 52 weeks, so that year-over-year comparisons align on the day of the week.
YEAR_IN_WEEKS_DAYS = 364


def daily_series(
    crashes: DataFrame, cutoff: DayLike = date.max, keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows per day up to the cutoff as (keys, ds, y), without deduplicating or filling gaps."""
    valid_crashes = crashes.dropna(subset=list(keys)) if keys else crashes
    return (
        filter_up_to_cutoff(valid_crashes, cutoff)
        .groupBy(*keys, F.col("crash_date").alias("ds"))
        .agg(F.count("*").alias("y"))
    )


def first_days(series: DataFrame, n: int, keys: Sequence[str] = ()) -> DataFrame:
    """Return the earliest n rows of each series, in date order."""
    return _top_n_per_series(series, n, keys, F.asc("ds"))


def last_days(series: DataFrame, n: int, keys: Sequence[str] = ()) -> DataFrame:
    """Return the latest n rows of each series, in date order."""
    return _top_n_per_series(series, n, keys, F.desc("ds"))


def _top_n_per_series(
    series: DataFrame, n: int, keys: Sequence[str], sort_order: Column
) -> DataFrame:
    if not keys:
        return series.orderBy(sort_order).limit(n).orderBy("ds")
    ranked = series.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(sort_order))
    )
    return ranked.filter(F.col("rank") <= n).drop("rank").orderBy(*keys, "ds")


def head_and_tail(series: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """Return the first and last n rows of each series, with head and tail numbered separately in date order."""
    date_window = Window.partitionBy(*keys).orderBy("ds")
    row_count = F.count("*").over(
        date_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    rank = F.row_number().over(date_window)
    ranked = series.withColumns(
        {"head": rank, "tail": rank - F.greatest(row_count - n, F.lit(0)).cast("int")}
    )
    unpivoted = ranked.unpivot([*keys, "ds", "y"], ["head", "tail"], "side", "position")
    return unpivoted.filter(F.col("position").between(1, n)).select(
        *keys, "side", "position", "ds", "y"
    )


def profile(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count, date range, longest gap, total and maximum of each series."""
    gap_days = (
        F.datediff(
            "ds", F.lag("ds").over(Window.partitionBy(*keys).orderBy("ds"))
        ).cast("long")
        - 1
    )
    return (
        series.withColumn("gap", F.zeroifnull(gap_days))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("observed_days"),
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            F.max("gap").alias("longest_gap"),
            F.sum("y").alias("total"),
            F.max("y").alias("max_y"),
        )
    )


def rolling_trend(
    crashes: DataFrame, cutoff: DayLike, keys: Sequence[str]
) -> DataFrame:
    """Return zero-filled daily distinct collisions with 7- and 28-day rolling sums and a year-over-year ratio."""
    daily_counts = daily_collisions(
        filter_up_to_cutoff(crashes, cutoff).dropna(subset=list(keys)), keys
    )
    date_window = Window.partitionBy(*keys).orderBy("ds")
    running_totals = fill_with_zeros(daily_counts, keys, "crashes", cutoff).withColumn(
        "so_far",
        F.sum("crashes").over(
            date_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )

    def rolling_sum(window_days: int, offset_days: int = 0) -> Column:
        sum_before_window = F.lag(
            F.col("so_far") - F.col("crashes"), offset_days + window_days - 1
        ).over(date_window)
        return F.lag("so_far", offset_days).over(date_window) - sum_before_window

    return running_totals.select(
        *keys,
        "ds",
        "crashes",
        rolling_sum(7).alias("sum_7"),
        rolling_sum(28).alias("sum_28"),
        F.try_divide(rolling_sum(28), rolling_sum(28, YEAR_IN_WEEKS_DAYS)).alias(
            "year_ratio"
        ),
    )
