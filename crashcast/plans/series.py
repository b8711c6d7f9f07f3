"""Queries on training time series built from the crashes table and from uploaded files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crashcast.operators import screening, series
from crashcast.plans.defaults import CUTOFF, FILE_KEYS, ZIP_KEYS
from crashcast.schedule import DayLike
from crashcast.sources import series_csv
from crashcast.sources.tables import read_table


def training_series(
    spark: SparkSession, data_dir: str, cutoff: DayLike = CUTOFF
) -> DataFrame:
    """Return the citywide daily training series, ordered by date.

    All rows are counted, including duplicates. Days with no rows are omitted rather than zero-filled.
    """
    return series.daily_series(read_table(spark, data_dir, "crashes"), cutoff).orderBy(
        "ds"
    )


def series_profile(
    spark: SparkSession, data_dir: str, cutoff: DayLike = CUTOFF
) -> DataFrame:
    """Profile the length, date range, gaps and volume of each zip code's training series.

    Use this before fitting to identify series that are too short or too sparse to be reliable.
    """
    return series.profile(
        series.daily_series(read_table(spark, data_dir, "crashes"), cutoff, ZIP_KEYS),
        ZIP_KEYS,
    )


def series_head_tail(
    spark: SparkSession, data_dir: str, cutoff: DayLike = CUTOFF, days: int = 5
) -> DataFrame:
    """Return the first and last `days` observations of each zip code's training series."""
    return series.head_and_tail(
        series.daily_series(read_table(spark, data_dir, "crashes"), cutoff, ZIP_KEYS),
        days,
        ZIP_KEYS,
    )


def rolling_crash_trend(
    spark: SparkSession, data_dir: str, cutoff: DayLike = CUTOFF
) -> DataFrame:
    """Return each zip code's zero-filled daily series with rolling sums and a year-over-year ratio.

    A rolling sum is null until its window is full.
    """
    return series.rolling_trend(
        read_table(spark, data_dir, "crashes"), cutoff, ZIP_KEYS
    )


def read_series_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploaded CSV files into typed rows, flagging malformed lines."""
    return series_csv.parse_lines(read_table(spark, data_dir, "series_files"))


def series_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each uploaded series at its level shifts.

    A persistent shift, such as a change in how collisions are recorded, would otherwise be fitted as a trend.
    """
    return series_csv.transform_per_file(
        read_table(spark, data_dir, "series_files"),
        partial(screening.level_shifts, keys=FILE_KEYS),
    )


def series_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in uploaded series, including those masked by larger outliers.

    An outlier is more than three standard deviations from the mean of the remaining values in its calendar quarter.
    """
    detect_outliers = partial(screening.outliers, keys=FILE_KEYS)
    return series_csv.transform_per_file(
        read_table(spark, data_dir, "series_files"),
        partial(detect_outliers, all_short=True),
        detect_outliers,
    )
