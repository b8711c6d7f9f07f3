"""Collision aggregations by location, time and demographics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashcast.functions.collisions import (
    INJURED,
    KILLED,
    casualty_aggregates,
    normalize_place_name,
    has_valid_position,
    severity,
    casualty_rollup_aggregates,
)
from crashcast.functions.dates import minute_of_day
from crashcast.functions.geo import grid_cell_columns
from crashcast.operators.latest import get_current_collisions, get_current_people

AGE_BANDS = ((0, 17), (18, 34), (35, 64), (65, 110))
UNKNOWN = "unknown"
UNKNOWN_HOUR = -1


def grid_density(
    crashes: DataFrame, resolutions: Sequence[int] = (32, 128, 512)
) -> DataFrame:
    """Count collisions and casualties per grid cell. Coarser resolutions are rolled up from the finest one."""
    finest = max(resolutions)
    if any(finest % resolution for resolution in resolutions):
        raise ValueError(f"every number of cells per degree must divide {finest}")
    collisions = get_current_collisions(
        crashes, "latitude", "longitude", INJURED, KILLED
    )
    cells = (
        collisions.filter(has_valid_position())
        .groupBy(*grid_cell_columns(finest))
        .agg(*casualty_aggregates())
    )
    cell_cols = [
        F.floor(F.col(axis) * F.col("cells_per_degree") / finest).alias(axis)
        for axis in ("cell_y", "cell_x")
    ]
    return (
        cells.withColumn("cells_per_degree", F.explode(F.lit(list(resolutions))))
        .groupBy("cells_per_degree", *cell_cols)
        .agg(*casualty_rollup_aggregates())
    )


def daily_severity_totals(collisions: DataFrame) -> DataFrame:
    """Count collisions and casualties per day and severity. Expects one row per collision."""
    dated_collisions = collisions.filter(F.col("crash_date").isNotNull())
    return dated_collisions.groupBy("crash_date", severity().alias("severity")).agg(
        *casualty_aggregates()
    )


def severity_by_place(crashes: DataFrame) -> DataFrame:
    """Count monthly collisions and casualties by severity at zip code, borough and city level."""
    collisions = get_current_collisions(
        crashes, "crash_date", "borough", "zip_code", INJURED, KILLED
    )
    by_zip = (
        collisions.filter(F.col("crash_date").isNotNull())
        .fillna("", ["borough", "zip_code"])
        .groupBy(
            "borough",
            "zip_code",
            F.trunc("crash_date", "month").alias("month"),
            severity().alias("severity"),
        )
        .agg(*casualty_aggregates())
    )
    group_cols = ["month", "severity", "borough", "zip_code"]
    level = (
        F.when(F.grouping("borough") == 1, "city")
        .when(F.grouping("zip_code") == 1, "borough")
        .otherwise("zip")
    )
    return (
        by_zip.groupingSets([group_cols, group_cols[:3], group_cols[:2]], *group_cols)
        .agg(level.alias("level"), *casualty_rollup_aggregates())
        .fillna("", ["borough", "zip_code"])
        .select("level", *by_zip.columns)
    )


def by_hour_of_week(crashes: DataFrame) -> DataFrame:
    """Count collisions per weekday (1 is Monday) and hour, with the fraction that caused casualties."""
    collisions = get_current_collisions(
        crashes, "crash_date", "crash_time", INJURED, KILLED
    )
    hour = F.coalesce(
        (minute_of_day(F.col("crash_time")) / 60).cast("int"), F.lit(UNKNOWN_HOUR)
    )
    harmful_count = F.count_if(F.greatest(INJURED, KILLED) > 0)
    return (
        collisions.filter(F.col("crash_date").isNotNull())
        .groupBy((F.weekday("crash_date") + 1).alias("weekday"), hour.alias("hour"))
        .agg(F.count("*").alias("collisions"), harmful_count.alias("harmful"))
        .withColumn("harmful_share", F.col("harmful") / F.col("collisions"))
    )


def worst_intersections(crashes: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each borough's `top_n` intersections by collision count, normalizing street names and their order."""
    place_cols = ["borough", "on_street_name", "cross_street_name"]
    intersections = (
        get_current_collisions(crashes, *place_cols, INJURED, KILLED)
        .filter(
            (F.trim(place_cols[0]) != "")
            & (F.trim(place_cols[1]) != "")
            & (F.trim(place_cols[2]) != "")
        )
        .withColumns({name: normalize_place_name(F.col(name)) for name in place_cols})
        .groupBy(
            "borough",
            F.least(*place_cols[1:]).alias("street_a"),
            F.greatest(*place_cols[1:]).alias("street_b"),
        )
        .agg(*casualty_aggregates())
    )
    # Spark applies the rank limit in each task before the shuffle, so even a large borough shuffles few rows.
    window = Window.partitionBy("borough").orderBy(
        F.desc("collisions"), F.desc("injured"), "street_a", "street_b"
    )
    ranked = intersections.select(
        "borough",
        F.row_number().over(window).alias("position"),
        *intersections.columns[1:],
    )
    return ranked.filter(F.col("position") <= top_n)


def busiest_streets(crashes: DataFrame, support_denominator: int = 200) -> DataFrame:
    """Return the streets that account for at least 1 / `support_denominator` of the rows with a street name.

    Pre-aggregating by raw street name leaves few rows to normalize and shuffle, so no sketch is needed and
    estimated_rows is exact.
    """
    streets = (
        crashes.groupBy("on_street_name")
        .count()
        .filter(F.trim("on_street_name") != "")
        .groupBy(normalize_place_name(F.col("on_street_name")).alias("street"))
        .agg(F.sum("count").alias("estimated_rows"))
    )
    total = streets.agg(F.sum("estimated_rows")).scalar()
    return streets.withColumn("total_rows", total).filter(
        F.col("estimated_rows") * support_denominator >= F.col("total_rows")
    )


def outcomes_by_borough(crashes: DataFrame, person: DataFrame) -> DataFrame:
    """Count people involved, injured and killed per borough, person type and age band.

    People are pre-aggregated per collision, so a catch-all collision_id does not skew the join.
    """
    age_bands = [
        F.when(F.col("person_age").between(low, high), f"{low}-{high}")
        for low, high in AGE_BANDS
    ]
    per_collision = (
        get_current_people(
            person, "collision_id", "person_type", "person_injury", "person_age"
        )
        .fillna(UNKNOWN, ["person_type"])
        .groupBy(
            "collision_id",
            "person_type",
            F.coalesce(*age_bands, F.lit(UNKNOWN)).alias("age_band"),
        )
        .agg(
            F.count("*").alias("people"),
            F.count_if(F.col("person_injury") == "Injured").alias("injured"),
            F.count_if(F.col("person_injury") == "Killed").alias("killed"),
        )
    )
    return (
        per_collision.join(
            get_current_collisions(crashes, "borough"), "collision_id", "left"
        )
        .fillna(UNKNOWN, ["borough"])
        .groupBy("borough", "person_type", "age_band")
        .agg(
            *[F.sum(name).alias(name) for name in ("people", "injured", "killed")],
            F.count("collision_id").alias("collisions"),
        )
    )
