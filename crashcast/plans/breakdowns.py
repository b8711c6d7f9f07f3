"""Collision breakdowns by location, time and road user type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashcast.operators import breakdowns
from crashcast.sources.tables import read_table


def severity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly collisions and casualties by severity at the zip code, borough and city levels.

    Collisions are deduplicated to their latest record. Unknown or rolled-up locations are empty strings.
    """
    return breakdowns.severity_by_place(read_table(spark, data_dir, "crashes"))


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute collision counts and the proportion with casualties by weekday and hour.

    Weekday 1 is Monday. Collisions with a missing or unparseable time are assigned to hour -1.
    """
    return breakdowns.by_hour_of_week(read_table(spark, data_dir, "crashes"))


def top_intersections(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the intersections with the most collisions in each borough.

    Matching ignores case, extra spaces and the order of the two street names.
    """
    return breakdowns.worst_intersections(read_table(spark, data_dir, "crashes"), top)


def frequent_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streets that account for at least 0.5% of collision records."""
    return breakdowns.busiest_streets(read_table(spark, data_dir, "crashes"))


def person_outcomes_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people involved, injured and killed by borough, road user type and age band.

    People are deduplicated to their latest record and assigned to the borough of their collision.
    """
    return breakdowns.outcomes_by_borough(
        read_table(spark, data_dir, "crashes"), read_table(spark, data_dir, "person")
    )
