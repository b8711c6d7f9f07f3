"""Data quality queries on the completeness, consistency and timeliness of the crashes and person tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.operators import lateness, quality
from crashcast.operators.days import missing_ranges
from crashcast.plans.defaults import LOAD_DAY, PAST_RUN_DATES, RUN_DATE
from crashcast.schedule import DayLike
from crashcast.sources.tables import FEEDS, read_table


def crash_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crashes rows with each type of data quality issue per month.

    Duplicate rows inflate the training series, while missing coordinates or zip codes cause undercounts in the map
    and the zip code series.
    """
    return quality.monthly_quality_issues(read_table(spark, data_dir, "crashes"))


def crash_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily collision counts used by training, the dashboard tiles and the chart.

    Training counts rows in crashes, the tiles count distinct ids in crashes, and the chart counts distinct ids in
    person.
    """
    return quality.reconcile_daily_counts(
        read_table(spark, data_dir, "crashes"), read_table(spark, data_dir, "person")
    )


def collision_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collisions that are inconsistent between the crashes and person tables.

    A collision may be missing from one table, or the current rows may differ in date or casualty counts.
    """
    return quality.find_inconsistencies(
        read_table(spark, data_dir, "crashes"), read_table(spark, data_dir, "person")
    )


def crash_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each collision's version history with validity intervals (SCD Type 2).

    A load creates a new version only if it changes the date, the coordinates or a casualty count.
    """
    return quality.revision_history(read_table(spark, data_dir, "crashes"))


def amendment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how late each date, coordinate and casualty count field is amended.

    Late amendments arrive after the 61-day training lag, so they change days already used in training and reports.
    """
    return quality.amendments(crash_revision_history(spark, data_dir))


def missing_day_ranges(
    spark: SparkSession, data_dir: str, last_day: DayLike = LOAD_DAY
) -> DataFrame:
    """Return the date ranges in which each table has no rows, for use as backfill input."""
    date_dfs = [
        read_table(spark, data_dir, name).select(
            F.lit(name).alias("table_name"), "crash_date"
        )
        for name in FEEDS
    ]
    return missing_ranges(
        reduce(DataFrame.union, date_dfs), ["table_name"], "crash_date", last_day
    )


def repeated_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with duplicate rows from repeated loads. A duplicate share near 0.5 means a day was loaded twice."""
    duplicate_counts = {
        name: quality.count_duplicates_per_day(read_table(spark, data_dir, name))
        for name in FEEDS
    }
    tagged_dfs = [
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in duplicate_counts.items()
    ]
    return reduce(DataFrame.union, tagged_dfs)


def reporting_lag_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's collisions loaded within 6, 14, 30, 61 and 120 days.

    This shows whether the ingestion and training lags are long enough.
    """
    return lateness.lag_curve(read_table(spark, data_dir, "crashes"))


def nowcast_recent_days(
    spark: SparkSession, data_dir: str, run_date: DayLike = RUN_DATE
) -> DataFrame:
    """Estimate the final collision counts for recent days that are still incomplete.

    Each day's current count is divided by the completeness of older days at the same age.
    """
    return lateness.nowcast(read_table(spark, data_dir, "crashes"), run_date)


def training_series_vintages(
    spark: SparkSession, data_dir: str, run_dates: Sequence[DayLike] = PAST_RUN_DATES
) -> DataFrame:
    """Compare the training series as of past run dates with the current series.

    The difference comes from late-arriving rows and reloads, and explains why a past model cannot be
    refitted exactly.
    """
    return lateness.vintages(read_table(spark, data_dir, "crashes"), run_dates)
