"""Date filters, date spines, and gap detection and filling for daily series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashcast.functions.dates import day_range
from crashcast.schedule import DayLike, as_day
from crashcast.session import literal_rows


def filter_by_day(
    df: DataFrame, day: DayLike, date_col: str = "crash_date"
) -> DataFrame:
    """Return the rows for the given day."""
    return df.filter(F.col(date_col) == as_day(day))


def filter_by_date_range(
    df: DataFrame, start: DayLike, end: DayLike, date_col: str = "crash_date"
) -> DataFrame:
    """Return the rows from `start` to `end`, inclusive. Raise ValueError if `start` is after `end`."""
    start_date, end_date = as_day(start), as_day(end)
    if start_date > end_date:
        raise ValueError(
            f"the range starts on {start_date}, after its end on {end_date}"
        )
    return df.filter(F.col(date_col).between(start_date, end_date))


def filter_up_to_cutoff(
    df: DataFrame, cutoff: DayLike, date_col: str = "crash_date"
) -> DataFrame:
    """Return the rows dated on or before `cutoff`."""
    return df.filter(F.col(date_col) <= as_day(cutoff))


def day_spine(
    spark: SparkSession, start: DayLike, end: DayLike, date_col: str = "ds"
) -> DataFrame:
    """Build a date spine with one row per day from `start` to `end`, inclusive. A reversed range has no rows."""
    start_date, end_date = as_day(start), as_day(end)
    offsets = spark.range(max((end_date - start_date).days + 1, 0), numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(date_col)
    )


def day_list(
    spark: SparkSession, days: Sequence[date], date_col: str = "ds"
) -> DataFrame:
    """Create a DataFrame with one row for each of the given days."""
    return literal_rows(spark, [(day,) for day in days], f"{date_col} DATE")


def distinct_days(df: DataFrame, date_col: str) -> set[date]:
    """Collect a column's distinct dates for partition pruning. Safe to collect, as dates have low cardinality."""
    return {
        day
        for (day,) in df.select(F.col(date_col).cast("date"))
        .dropna()
        .distinct()
        .collect()
    }


def missing_ranges(
    df: DataFrame, keys: Sequence[str], date_col: str, last_day: DayLike
) -> DataFrame:
    """Return the contiguous ranges of missing dates for each key, between its first date and `last_day`."""
    existing_dates = (
        filter_up_to_cutoff(df, last_day, date_col).select(*keys, date_col).distinct()
    )
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    gaps = existing_dates.select(
        *keys,
        F.date_add(date_col, 1).alias("start_date"),
        F.coalesce(F.date_sub(next_date, 1), F.lit(as_day(last_day))).alias("end_date"),
    )
    gap_length = F.datediff("end_date", "start_date").cast("long") + 1
    return gaps.withColumn("days", gap_length).filter(F.col("days") > 0)


def fill_with_zeros(
    series: DataFrame, keys: Sequence[str], value_col: str, last_day: DayLike
) -> DataFrame:
    """Zero-fill the missing dates in each daily series, from its first ds through `last_day`."""
    next_date = F.lead("ds").over(Window.partitionBy(*keys).orderBy("ds"))
    ranges = series.withColumn(
        "until", F.coalesce(F.date_sub(next_date, 1), F.lit(as_day(last_day)))
    )
    exploded = ranges.select(
        *keys,
        value_col,
        F.posexplode(day_range(F.col("ds"), F.col("until"))).alias("offset", "ds"),
    )
    return exploded.select(
        *keys,
        "ds",
        F.when(F.col("offset") == 0, F.col(value_col)).otherwise(0).alias(value_col),
    )
