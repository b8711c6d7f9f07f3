"""Measure collision reporting lag and its effect on recent counts and past training runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.operators.days import day_spine, filter_up_to_cutoff
from crashcast.schedule import (
    LOAD_LAG_DAYS,
    REPORT_LAG_DAYS,
    DayLike,
    as_day,
    cutoff_day,
)

WAIT_DAYS = (LOAD_LAG_DAYS, 14, 30, REPORT_LAG_DAYS, 120)


def first_reports(crashes: DataFrame) -> DataFrame:
    """Return each collision's earliest crash date (ds) and the lag in days until its first load."""
    lag = F.datediff(F.min("loaded_at").cast("date"), F.min("crash_date"))
    valid_df = crashes.filter(
        F.col("collision_id").isNotNull() & F.col("crash_date").isNotNull()
    )
    return valid_df.groupBy("collision_id").agg(
        F.min("crash_date").alias("ds"), lag.alias("lag")
    )


def lag_curve(crashes: DataFrame, wait_days: Sequence[int] = WAIT_DAYS) -> DataFrame:
    """Return the share of each month's collisions that arrived within each lag threshold in `wait_days`."""
    arrivals = [
        F.struct(
            F.lit(days).alias("wait_days"),
            F.count_if(F.col("lag") <= days).alias("arrived"),
        )
        for days in wait_days
    ]
    return (
        first_reports(crashes)
        .groupBy(F.trunc("ds", "month").alias("month"))
        .agg(F.count("*").alias("collisions"), F.array(*arrivals).alias("arrivals"))
        .select("month", "collisions", F.inline("arrivals"))
        .select("month", "wait_days", "collisions", "arrived")
        .withColumn("arrived_share", F.col("arrived") / F.col("collisions"))
    )


def nowcast(crashes: DataFrame, run_date: DayLike) -> DataFrame:
    """Estimate the final collision count for each loaded day still within the reporting lag window.

    The observed count is divided by its expected completeness: the share of collisions on mature days
    (those before the cutoff) that had arrived by the same age.
    """
    yesterday = as_day(run_date) - timedelta(days=1)
    cutoff = cutoff_day(run_date)
    snapshot = crashes.filter(F.col("loaded_at").cast("date") <= yesterday)
    counts = first_reports(snapshot).groupBy("ds", "lag").count()
    mature_counts = counts.filter(
        (F.col("ds") < cutoff) & (F.col("lag") <= REPORT_LAG_DAYS)
    )
    # Align mature and recent counts by age. Arrivals are cumulative: a collision counts at every age from its lag on.
    ages = F.sequence(F.greatest("lag", F.lit(LOAD_LAG_DAYS)), F.lit(REPORT_LAG_DAYS))
    arrivals = (
        mature_counts.select(F.explode(ages).alias("age_days"), "count")
        .groupBy("age_days")
        .sum("count")
    )
    arrivals_by_age = arrivals.agg(
        F.map_from_entries(F.collect_list(F.struct("*")))
    ).scalar()
    observed_counts = (
        counts.filter(F.col("ds") >= cutoff)
        .groupBy("ds")
        .agg(F.sum("count").alias("seen"))
    )
    days = day_spine(
        crashes.sparkSession, cutoff, yesterday - timedelta(days=LOAD_LAG_DAYS)
    )
    age = F.datediff(F.lit(yesterday), "ds")
    return (
        days.join(observed_counts, "ds", "left")
        .withColumn("arrived", arrivals_by_age)
        .select(
            "ds",
            age.alias("age_days"),
            F.zeroifnull("seen").alias("seen"),
            (
                F.zeroifnull(F.col("arrived")[age]) / F.col("arrived")[REPORT_LAG_DAYS]
            ).alias("completeness"),
        )
        .withColumn("estimate", F.try_divide("seen", "completeness"))
    )


def vintages(crashes: DataFrame, run_dates: Sequence[DayLike]) -> DataFrame:
    """Return the point-in-time and current row counts for each past run and each day in its training series."""
    run_days = [as_day(run_date) for run_date in run_dates]
    load_date = F.col("loaded_at").cast("date")
    as_of_counts = [
        F.struct(
            F.lit(day).alias("run_date"), F.count_if(load_date < day).alias("y_then")
        )
        for day in run_days
    ]
    return (
        filter_up_to_cutoff(crashes, cutoff_day(max(run_days)))
        .groupBy(F.col("crash_date").alias("ds"))
        .agg(F.count("*").alias("y_now"), F.array(*as_of_counts).alias("seen"))
        .select("ds", "y_now", F.inline("seen"))
        .filter(F.col("ds") <= F.date_sub("run_date", REPORT_LAG_DAYS))
        .select("run_date", "ds", "y_then", "y_now")
    )
