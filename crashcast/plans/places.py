"""Geospatial queries on collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashcast.operators.breakdowns import grid_density
from crashcast.operators.duplicates import duplicate_groups
from crashcast.operators.hotspots import find_hotspots
from crashcast.operators.nearest import fill_zip_codes
from crashcast.sources.tables import read_table


def map_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate collisions and casualties per grid cell at three zoom levels.

    The grid replaces individual points when there are too many to render.
    """
    return grid_density(read_table(spark, data_dir, "crashes"))


def crash_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with at least 15 collisions each into hotspots.

    Cells are 1/512 of a degree wide and diagonal neighbours count as adjacent, so a hotspot can follow a road for
    any distance.
    """
    return find_hotspots(read_table(spark, data_dir, "crashes"))


def fill_missing_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing zip codes for geolocated collisions from the nearest neighbour within 100 metres.

    Without a zip code, these collisions are excluded from every zip code's series.
    """
    return fill_zip_codes(read_table(spark, data_dir, "crashes"))


def duplicate_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group collision ids into connected components, linking same-day reports within 50 metres and 10 minutes.

    Each group is probably a single collision, which even a distinct count of ids would overcount.
    """
    return duplicate_groups(read_table(spark, data_dir, "crashes"))
