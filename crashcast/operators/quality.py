"""Data quality and cross-table consistency checks for the crashes and person tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.functions.collisions import (
    INJURED,
    KILLED,
    has_valid_position,
    has_location,
    is_zip_code_missing,
)
from crashcast.functions.dates import is_clock_time
from crashcast.operators.copies import count_row_occurrences
from crashcast.operators.latest import (
    LOADED_AT,
    get_current_collisions,
    get_current_people,
    get_latest_rows,
)
from crashcast.operators.timelines import Timeline, apply_over_timelines
from crashcast.schedule import REPORT_LAG_DAYS
from crashcast.session import materialize

# A reload that changes any of these columns creates a new version of the collision.
VERSIONED_COLUMNS = ("crash_date", "latitude", "longitude", INJURED, KILLED)


def monthly_quality_issues(crashes: DataFrame) -> DataFrame:
    """Count rows per month for each data quality issue that distorts the training series or the map."""
    has_valid_counts = ((F.col(INJURED) >= 0) & (F.col(KILLED) >= 0)).eqNullSafe(True)
    checks = {
        "no_id": F.col("collision_id").isNull(),
        "unlocated": ~has_location(),
        "bad_location": has_location() & ~has_valid_position(),
        "bad_time": ~is_clock_time(F.col("crash_time")),
        "no_zip": is_zip_code_missing(),
        "bad_counts": ~has_valid_counts,
    }
    # Count distinct ids separately; in a single aggregation, all other counts would be shuffled once per id.
    by_month = crashes.groupBy(F.trunc("crash_date", "month").alias("first_day"))
    counts = by_month.agg(
        F.count("*").alias("total_rows"),
        *[F.count_if(cond).alias(name) for name, cond in checks.items()],
    )
    id_counts = by_month.agg(F.count_distinct("collision_id")).toDF("id_month", "ids")
    return counts.join(
        id_counts, F.col("first_day").eqNullSafe(F.col("id_month"))
    ).select(
        F.coalesce(
            F.substring_index(F.col("first_day").cast("string"), "-", 2),
            F.lit("unknown"),
        ).alias("month"),
        "total_rows",
        "no_id",
        (F.col("total_rows") - F.col("no_id") - F.col("ids")).alias("surplus_rows"),
        *[name for name in checks if name != "no_id"],
    )


def count_duplicates_per_day(df: DataFrame) -> DataFrame:
    """Count duplicate rows per day, ignoring loaded_at. Days without duplicates are omitted."""
    row_counts = count_row_occurrences(
        df.filter(F.col("crash_date").isNotNull()).drop(LOADED_AT)
    )
    return (
        row_counts.groupBy("crash_date")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
        )
        .filter(F.col("repeated_rows") > 0)
        .withColumn("repeated_share", F.col("repeated_rows") / F.col("total_rows"))
    )


def reconcile_daily_counts(crashes: DataFrame, person: DataFrame) -> DataFrame:
    """Compare daily collision counts under the three definitions used by training, the tiles and the chart."""
    keys = ["crash_date", "collision_id"]
    combined = crashes.select(*keys, F.lit(True).alias("is_crash")).union(
        person.select(*keys, F.lit(False))
    )
    counts_by_id = (
        combined.filter(F.col("crash_date").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count_if("is_crash").alias("rows"),
            F.bool_or(~F.col("is_crash")).alias("has_people"),
        )
    )
    in_crashes = F.col("collision_id").isNotNull() & (F.col("rows") > 0)
    in_person = F.col("collision_id").isNotNull() & F.col("has_people")
    return counts_by_id.groupBy("crash_date").agg(
        F.sum("rows").alias("crash_rows"),
        F.count_if(in_crashes).alias("crash_ids"),
        F.count_if(in_person).alias("person_ids"),
        F.count_if(in_crashes & ~in_person).alias("only_in_crashes"),
        F.count_if(in_person & ~in_crashes).alias("only_in_person"),
    )


def find_inconsistencies(crashes: DataFrame, person: DataFrame) -> DataFrame:
    """Return one row per collision and failed consistency check between the crashes and person tables."""
    collisions = get_current_collisions(
        crashes, "crash_date", INJURED, KILLED
    ).withColumn("recorded", F.lit(True))
    person_stats = (
        get_current_people(person, "collision_id", "crash_date", "person_injury")
        .filter(F.col("collision_id").isNotNull())
        .groupBy("collision_id")
        .agg(
            F.count("*").alias("people"),
            F.min("crash_date").alias("earliest"),
            F.max("crash_date").alias("latest"),
            F.count_if(F.col("person_injury") == "Injured").alias("injured"),
            F.count_if(F.col("person_injury") == "Killed").alias("killed"),
        )
    )
    checks = {
        "no_people": F.col("people").isNull(),
        "no_crash": F.col("recorded").isNull(),
        "date_differs": (F.col("earliest") != F.col("crash_date"))
        | (F.col("latest") != F.col("crash_date")),
        "injured_differs": F.col("injured") != F.col(INJURED),
        "killed_differs": F.col("killed") != F.col(KILLED),
    }
    failed_checks = F.array(*[F.when(cond, name) for name, cond in checks.items()])
    return (
        collisions.join(person_stats, "collision_id", "full")
        .select(
            "collision_id",
            F.explode(failed_checks).alias("problem"),
            F.zeroifnull("people").alias("people"),
        )
        .filter(F.col("problem").isNotNull())
    )


def revision_history(crashes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per collision version and its validity period."""
    valid_df = crashes.filter(F.col("collision_id").isNotNull())
    loads = get_latest_rows(valid_df, ["collision_id", "loaded_at"], [])
    states = loads.select(
        "collision_id", "loaded_at", F.struct(*VERSIONED_COLUMNS).alias("state")
    )
    return apply_over_timelines(
        states, ["collision_id"], "loaded_at", _build_versions, valid_df
    )


def amendments(history: DataFrame) -> DataFrame:
    """Summarize amendment counts and ages for each versioned column in a `revision_history`.

    An amendment's age is the number of days from the previous version's crash_date to the amendment's load.
    It is late if its age exceeds REPORT_LAG_DAYS, the delay before a day is used for training.
    """
    state = F.struct(*VERSIONED_COLUMNS)
    is_superseded = F.col("valid_to").isNotNull()
    is_amendment = F.col("version") > 1
    amended = materialize(history.filter(is_superseded | is_amendment))
    superseded = amended.filter(is_superseded)
    previous_df = superseded.select(
        "collision_id", (F.col("version") + 1).alias("version"), state.alias("before")
    )
    changed_fields = [
        F.when(~F.col(name).eqNullSafe(F.col("before")[name]), name)
        for name in VERSIONED_COLUMNS
    ]
    age = F.datediff(F.col("valid_from").cast("date"), "before.crash_date")
    return (
        amended.filter(is_amendment)
        .join(previous_df, ["collision_id", "version"])
        .select(
            "collision_id",
            age.alias("age"),
            F.explode(F.array(*changed_fields)).alias("field"),
        )
        .filter(F.col("field").isNotNull())
        .groupBy("field")
        .agg(
            F.count("*").alias("amendments"),
            F.count_distinct("collision_id").alias("collisions"),
            F.count_if(F.col("age") > REPORT_LAG_DAYS).alias("late_amendments"),
            F.avg("age").alias("mean_age_days"),
            F.max("age").alias("max_age_days"),
        )
    )


def _build_versions(timeline: Timeline, states: DataFrame) -> DataFrame:
    changes = timeline.previous(states, "before", F.col("state")).filter(
        ~F.col("state").eqNullSafe(F.col("before"))
    )
    versions = timeline.so_far(changes.drop("before"), "version", F.sum, F.lit(1))
    return timeline.following(versions, "valid_to", F.col("loaded_at")).select(
        "collision_id",
        F.col("version").cast("int"),
        "state.*",
        F.col("loaded_at").alias("valid_from"),
        "valid_to",
    )
