"""Feed quality checks: daily load audits, schema drift, table reconciliation and changes between fetches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashcast.functions.dates import is_on_days
from crashcast.functions.json_text import json_keys
from crashcast.operators.days import day_spine, distinct_days, filter_by_date_range
from crashcast.operators.joins import lookup
from crashcast.operators.latest import LOADED_AT, get_current_collisions
from crashcast.operators.timelines import Timeline, apply_over_timelines
from crashcast.schedule import DayLike
from crashcast.session import collect_as_literal, materialize
from crashcast.sources import feed
from crashcast.sources.tables import FEEDS, SCHEMAS


def audit_pages(pages: DataFrame, start: DayLike, end: DayLike) -> DataFrame:
    """Audit both feeds for every day in a date range, including days that were never fetched."""
    pages = filter_by_date_range(pages, start, end, "slice_date")
    days = collect_as_literal(feed.fetched_days(pages))
    schemas = {name: StructType.fromDDL(SCHEMAS[name]) for name in FEEDS}
    expected = day_spine(pages.sparkSession, start, end, "slice_date").withColumn(
        "feed", F.explode(F.lit(list(FEEDS)))
    )
    return audit_days(
        expected,
        days,
        feed.check(feed.slice_pages(pages, days), schemas, with_text=False),
    )


def audit_days(
    expected: DataFrame, days: DataFrame, checked_df: DataFrame
) -> DataFrame:
    """Return load status and counts per expected feed and slice_date, from `fetched_days` and the checked records."""
    counts = checked_df.groupBy(*feed.DAY_KEYS).agg(
        F.count("*").alias("records"), F.count("bad_columns").alias("rejected")
    )
    status = (
        F.when(F.col("fetches") == 0, "not_fetched")
        .when(F.col("fetched_at").isNull(), "failed")
        .when(F.col("records") == 0, "empty")
        .otherwise("loaded")
    )
    return (
        expected.join(days, feed.DAY_KEYS, "left")
        .join(counts, feed.DAY_KEYS, "left")
        .fillna(0)
        .withColumns(
            {"status": status, "accepted": F.col("records") - F.col("rejected")}
        )
        .select(
            *feed.DAY_KEYS,
            "status",
            "fetches",
            "failed_fetches",
            "records",
            "accepted",
            "rejected",
        )
    )


def schema_drift(records: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Classify each feed's fields as kept, dropped or absent on load, with the first and last slice containing them."""
    observed_df = (
        records.filter(F.col("feed").isin(*schemas))
        .select(*feed.DAY_KEYS, F.explode(json_keys(F.col("record"))).alias("field"))
        .withColumn("is_column", F.lit(False))
    )
    declared_fields = [
        F.struct(
            F.lit(name).alias("feed"),
            F.lit(field.name).alias("field"),
            F.lit(True).alias("is_column"),
        )
        for name, schema in schemas.items()
        for field in feed.wire_fields(schema)
    ]
    declared_df = records.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*declared_fields))
    )
    status = (
        F.when(~F.bool_or("is_column"), "dropped")
        .when(F.count("slice_date") > 0, "kept")
        .otherwise("absent")
    )
    return (
        observed_df.unionByName(declared_df, allowMissingColumns=True)
        .groupBy("feed", "field")
        .agg(
            status.alias("status"),
            F.count("slice_date").alias("records"),
            F.min("slice_date").alias("first_slice"),
            F.max("slice_date").alias("last_slice"),
        )
    )


def table_differences(pages: DataFrame, crashes: DataFrame) -> DataFrame:
    """Return the collisions that differ between the feed and the table on successfully fetched days."""
    days = collect_as_literal(
        feed.fetched_days(pages).filter(F.col("fetched_at").isNotNull())
    )
    conformed = feed.conform(
        feed.slice_pages(pages, days), crashes.schema, with_text=False
    )
    feed_df = materialize(feed.accepted(feed.reject_date_mismatches(conformed))).dropna(
        subset="collision_id"
    )
    in_slice = is_on_days("crash_date", distinct_days(days, "slice_date"))
    # Rows from other days matter only if they supersede a row, so just the leading sort columns are needed.
    other_days_df = crashes.filter(~in_slice.eqNullSafe(True)).select(
        "collision_id", "crash_date", LOADED_AT
    )
    candidates = crashes.filter(in_slice).unionByName(
        other_days_df, allowMissingColumns=True
    )
    table_df = get_current_collisions(candidates).filter(in_slice)

    comparison = _compare_by_key(
        table_df.drop(LOADED_AT),
        feed_df.drop(LOADED_AT),
        ["crash_date", "collision_id"],
    )
    difference = (
        F.when(~F.col("in_old"), "only_in_feed")
        .when(~F.col("in_new"), "only_in_table")
        .otherwise("changed")
    )
    return comparison.filter(~F.col("agree")).select(
        "crash_date", "collision_id", difference.alias("difference")
    )


def fetch_changes(pages: DataFrame, schema: StructType, key: str) -> DataFrame:
    """Count the changes between consecutive successful fetches of the same day, for one feed.

    Valid records are matched on `key`. A record is amended if its key is in both fetches but no row is identical.
    """

    def add_previous_fetch(timeline: Timeline, df: DataFrame) -> DataFrame:
        return timeline.previous(df, "previous_fetched_at", F.col("fetched_at"))

    successful_fetches = materialize(feed.fetches(pages).filter("good").drop("good"))
    fetch_pairs = materialize(
        apply_over_timelines(
            successful_fetches, feed.DAY_KEYS, "fetched_at", add_previous_fetch
        ).dropna()
    )
    refetched = lookup(
        successful_fetches,
        fetch_pairs.select(*feed.DAY_KEYS).distinct(),
        feed.DAY_KEYS,
        "left_semi",
    )
    conformed = feed.conform(
        lookup(pages, materialize(refetched), feed.FETCH_KEYS, "left_semi"),
        schema,
        with_text=False,
    )
    valid_df = materialize(
        feed.accepted(conformed, *feed.FETCH_KEYS).drop(LOADED_AT).dropna(subset=key)
    )

    previous_df = valid_df.withColumnRenamed("fetched_at", "previous_fetched_at")
    old_df = lookup(
        previous_df, fetch_pairs, [*feed.DAY_KEYS, "previous_fetched_at"], "inner"
    ).drop("previous_fetched_at")
    in_old = F.col("in_old")
    in_new = F.col("in_new")
    is_match = F.col("agree")
    change_types = {
        "added": ~in_old,
        "withdrawn": ~in_new,
        "amended": in_old & in_new & ~is_match,
        "unchanged": is_match,
    }
    counts = [
        F.count_if(condition).alias(change_type)
        for change_type, condition in change_types.items()
    ]
    changes = (
        _compare_by_key(old_df, valid_df, [*feed.FETCH_KEYS, key])
        .groupBy(*feed.FETCH_KEYS)
        .agg(*counts)
    )
    return fetch_pairs.join(changes, feed.FETCH_KEYS, "left").fillna(0)


def _compare_by_key(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Flag whether each key is present on each side, and whether the sides share at least one identical row.

    Uses aggregation instead of a join to avoid row explosion when a key is duplicated on both sides.
    """
    combined = old_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
    presence_flags = [
        F.bool_or(~F.col("is_new")).alias("in_old"),
        F.bool_or("is_new").alias("in_new"),
    ]
    distinct_rows = (
        combined.groupBy(*old_df.columns)
        .agg(*presence_flags)
        .withColumn("agree", F.col("in_old") & F.col("in_new"))
    )
    return distinct_rows.groupBy(*keys).agg(
        *[F.bool_or(name).alias(name) for name in ("in_old", "in_new", "agree")]
    )
