"""Dashboard datasets: metric tiles, the chart of actuals and forecasts, and the map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.functions.collisions import INJURED, KILLED, has_location, severity
from crashcast.functions.numbers import count_delta, round_to_integer
from crashcast.operators.days import filter_by_date_range, filter_by_day
from crashcast.operators.joins import lookup
from crashcast.schedule import DayLike


def daily_collisions(crashes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count distinct collisions per key and day, returning (keys, ds, crashes)."""
    by_day = crashes.groupBy(*keys, F.col("crash_date").alias("ds"))
    return by_day.agg(F.count_distinct("collision_id").alias("crashes"))


def daily_people(person: DataFrame) -> DataFrame:
    """Count person rows and their distinct collisions per crash_date."""
    by_day = person.groupBy("crash_date")
    return by_day.agg(
        F.count("*").alias("people_involved"),
        F.count_distinct("collision_id").alias("crashes"),
    )


def people_per_collision(person: DataFrame) -> DataFrame:
    """Count person rows and distinct people per collision.

    Spark first groups by both IDs, which spreads a skewed catch-all collision_id across all tasks.
    """
    grouped = person.filter(F.col("collision_id").isNotNull()).groupBy("collision_id")
    return grouped.agg(
        F.count("*").alias("people_involved"),
        F.count_distinct("unique_id").alias("distinct_people"),
    )


def tiles(
    forecasts: DataFrame, actuals: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Left-join forecasts to the actuals from `daily_collisions`. Actuals are null for days with no rows."""
    return forecasts.join(actuals, [*keys, "ds"], "left").select(
        *keys,
        "ds",
        "crashes",
        round_to_integer(F.col("yhat")).alias("yhat"),
        count_delta(F.col("crashes"), F.col("yhat")).alias("delta"),
    )


def as_chart_columns(predictions: DataFrame) -> DataFrame:
    """Rename forecast columns to match the chart schema."""
    column_mapping = {
        "ds": "crash_date",
        "yhat_lower": "lower_bound",
        "yhat_upper": "upper_bound",
    }
    return predictions.withColumnsRenamed(column_mapping)


def chart(actuals: DataFrame, predictions: DataFrame) -> DataFrame:
    """Left-join each `daily_people` row to all forecasts for its date, filling missing forecasts with zeros."""
    forecasts = as_chart_columns(predictions).withColumn(
        "yhat", round_to_integer(F.col("yhat"))
    )
    forecast_cols = [
        F.zeroifnull(name).alias(name)
        for name in ("yhat", "lower_bound", "upper_bound")
    ]
    return actuals.join(forecasts, "crash_date", "left").select(
        *actuals.columns, *forecast_cols
    )


def with_people(crashes: DataFrame, person: DataFrame) -> DataFrame:
    """Add people_involved, the number of person rows matching each row's collision_id and crash_date."""
    join_keys = ["collision_id", "crash_date"]
    people_counts = person.groupBy(*join_keys).agg(
        F.count("*").alias("people_involved")
    )
    return lookup(crashes, people_counts, join_keys).fillna(0, ["people_involved"])


def map_points(crashes: DataFrame, person: DataFrame) -> DataFrame:
    """Return the crash records that have a date and location, with their people count and severity."""
    return with_people(
        crashes.filter(F.col("crash_date").isNotNull() & has_location()), person
    ).select(
        "crash_date",
        "collision_id",
        "crash_time",
        "latitude",
        "longitude",
        "people_involved",
        INJURED,
        KILLED,
        severity().alias("person_injury"),
    )


def day_tiles(crashes: DataFrame, predictions: DataFrame, day: DayLike) -> DataFrame:
    """Return the citywide `tiles` for one day."""
    return tiles(
        filter_by_day(predictions, day, "ds"),
        daily_collisions(filter_by_day(crashes, day)),
    ).drop("ds")


def range_chart(
    person: DataFrame, predictions: DataFrame, start: DayLike, end: DayLike
) -> DataFrame:
    """Return the `chart` data from `start` to `end`, sorted by date. Raise ValueError if `start` is after `end`."""
    return chart(
        daily_people(filter_by_date_range(person, start, end)), predictions
    ).orderBy("crash_date")


def day_map(crashes: DataFrame, person: DataFrame, day: DayLike) -> DataFrame:
    """Return the `map_points` for one day."""
    return map_points(filter_by_day(crashes, day), filter_by_day(person, day)).drop(
        "crash_date"
    )
