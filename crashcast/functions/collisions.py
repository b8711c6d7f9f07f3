"""Column expressions for collision records: severity, casualties, location and place names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INJURED = "number_of_persons_injured"
KILLED = "number_of_persons_killed"

# Severity labels, as they appear on the map and in reports.
INJURY = "Injury"
INJURY_AND_DEATH = "Injury+Death"
DEATH = "Death"
UNSPECIFIED = "Unspecified"


def severity() -> Column:
    """Return the severity class. A null in either count gives Unspecified, regardless of the other."""
    injured, killed = F.col(INJURED), F.col(KILLED)
    return (
        F.when((injured > 0) & (killed == 0), INJURY)
        .when((injured > 0) & (killed > 0), INJURY_AND_DEATH)
        .when((injured == 0) & (killed > 0), DEATH)
        .otherwise(UNSPECIFIED)
    )


def casualty_aggregates() -> list[Column]:
    """Return the collisions, injured and killed aggregates. Null and negative counts are treated as zero."""
    return [
        F.count("*").alias("collisions"),
        F.sum(F.greatest(INJURED, F.lit(0))).alias("injured"),
        F.sum(F.greatest(KILLED, F.lit(0))).alias("killed"),
    ]


def casualty_rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up the output of `casualty_aggregates` to a coarser grain."""
    return [F.sum(name).alias(name) for name in ("collisions", "injured", "killed")]


def has_location() -> Column:
    """Check whether a collision has a location. The source marks a missing one with a null or zero latitude."""
    return F.col("latitude").isNotNull() & (F.col("latitude") != 0)


def has_valid_position() -> Column:
    """Check whether a collision has a location with both coordinates in their valid ranges."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return (
        has_location()
        & latitude.between(-90, 90)
        & longitude.isNotNull()
        & longitude.between(-180, 180)
    )


def is_zip_code_missing() -> Column:
    """Check whether the zip code is null, empty or only spaces."""
    return F.col("zip_code").isNull() | (F.trim("zip_code") == "")


def normalize_place_name(name: Column) -> Column:
    """Uppercase a place name, trim it and collapse repeated spaces."""
    single_spaced = F.when(
        name.contains("  "), F.regexp_replace(name, " {2,}", " ")
    ).otherwise(name)
    return F.upper(F.trim(single_spaced))
