"""Queries for the dashboard's KPI tiles, chart and map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashcast.forecasting.accuracy import get_actuals
from crashcast.jobs import upkeep
from crashcast.operators import dashboard, sketches
from crashcast.operators.latest import get_current_forecasts
from crashcast.plans.defaults import CHART_START, CUTOFF
from crashcast.plans.workspace import create_warehouse
from crashcast.schedule import DayLike
from crashcast.sources.tables import read_table


def day_kpi(spark: SparkSession, data_dir: str, day: DayLike = CUTOFF) -> DataFrame:
    """Return the KPI tiles for one day: the collision count, the forecast and their difference.

    There is one row per forecast for that day, so the result is empty if none exists. Collisions are counted by
    distinct ID, and the difference is also a count.
    """
    return dashboard.day_tiles(
        read_table(spark, data_dir, "crashes"),
        read_table(spark, data_dir, "predictions"),
        day,
    )


def zip_day_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI tiles for every zip code and day that has a forecast.

    If a forecast was published more than once, the latest version is used.
    """
    forecasts = get_current_forecasts(read_table(spark, data_dir, "zip_predictions"))
    return dashboard.tiles(
        forecasts,
        get_actuals(forecasts, read_table(spark, data_dir, "crashes")),
        ["zip_code"],
    )


def actual_vs_forecast(
    spark: SparkSession,
    data_dir: str,
    start: DayLike = CHART_START,
    end: DayLike = CUTOFF,
) -> DataFrame:
    """Return the chart data: daily person and collision counts with the forecast and its bounds, in date order.

    Both counts come from the person table. Days without person rows are omitted, and missing forecasts default
    to 0. Raises ValueError if `start` is after `end`.
    """
    person, predictions = (
        read_table(spark, data_dir, name) for name in ("person", "predictions")
    )
    return dashboard.range_chart(person, predictions, start, end)


def collision_points(
    spark: SparkSession, data_dir: str, day: DayLike = CUTOFF
) -> DataFrame:
    """Return the map points for one day: geolocated collisions with a person count and a severity class.

    Rows are not deduplicated. Only person rows with the same crash date are counted.
    """
    return dashboard.day_map(
        read_table(spark, data_dir, "crashes"),
        read_table(spark, data_dir, "person"),
        day,
    )


def collision_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute, write and return the map points for all dates.

    This lets the dashboard show any day without joining the person table.
    """
    crashes, person = (
        read_table(spark, data_dir, name) for name in ("crashes", "person")
    )
    return upkeep.build_map_layer(
        create_warehouse(spark, data_dir, "crashes"), crashes, person
    ).read()


def people_per_collision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count person rows and distinct people per collision."""
    return dashboard.people_per_collision(read_table(spark, data_dir, "person"))


def approx_distinct_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct collisions by day, month, year and overall, using only the stored daily HLL sketches.

    Daily distinct counts are not additive, but their sketches can be merged with an error of about 1%.
    """
    sketch_table = upkeep.build_sketches(
        create_warehouse(spark, data_dir, "person"),
        read_table(spark, data_dir, "person"),
    )
    return sketches.period_estimates(sketch_table.read())
