"""Queries that read and validate the feeds and plan backfills, without modifying destination tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashcast.functions.json_text import json_keys
from crashcast.jobs.loading import set_aside
from crashcast.operators import backfill_calls, feed_checks
from crashcast.operators.partitioning import repartition_small_scan
from crashcast.plans.defaults import FEED_END, FEED_START
from crashcast.plans.workspace import create_warehouse
from crashcast.schedule import DayLike
from crashcast.session import run_concurrently
from crashcast.sources import feed
from crashcast.sources.tables import FEED_KEYS, FEEDS, read_table, read_stored_schema


def read_received_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all response pages of both feeds, with enough partitions to parse them on every core."""
    return repartition_small_scan(read_table(spark, data_dir, "feed_responses"))


def _destination_schemas(spark: SparkSession, data_dir: str) -> dict[str, StructType]:
    return {
        feed_name: read_stored_schema(spark, data_dir, feed_name) for feed_name in FEEDS
    }


def read_day_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record from each day's latest complete fetch, with its JSON key count.

    A failed or truncated page invalidates the whole fetch, and an earlier successful fetch is used instead.
    """
    records = feed.records(feed.slice_pages(read_received_pages(spark, data_dir)))
    key_count = F.array_size(json_keys(F.col("record")))
    return records.select(
        "response_id",
        "position",
        *feed.DAY_KEYS,
        key_count.alias("key_count"),
        "record",
    )


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the records that fail validation against their destination schema.

    bad_columns lists the invalid columns, or is * if the record is not a JSON object.
    """
    warehouse = create_warehouse(spark, data_dir, "feed_responses")
    pages = feed.slice_pages(read_received_pages(spark, data_dir))
    set_aside(
        warehouse, "feed", feed.check(pages, _destination_schemas(spark, data_dir))
    )
    return warehouse.rejects("feed").read()


def load_audit(
    spark: SparkSession,
    data_dir: str,
    start: DayLike = FEED_START,
    end: DayLike = FEED_END,
) -> DataFrame:
    """Count attempted and failed fetches, and received, accepted and rejected records, per feed and calendar day.

    The status column distinguishes not_fetched and failed days from days that were fetched but empty.
    """
    return feed_checks.audit_pages(read_received_pages(spark, data_dir), start, end)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: fields the loader keeps or silently drops, and columns the feed never populates.

    Each field's first and last dates show when the source started or stopped sending it.
    """
    records = feed.records(feed.slice_pages(read_received_pages(spark, data_dir)))
    return feed_checks.schema_drift(records, _destination_schemas(spark, data_dir))


def feed_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collisions that exist only in the feed, exist only in the crashes table, or differ between the two.

    Only days with a complete fetch are compared. Days in the result are candidates for reloading.
    """
    pages = read_received_pages(spark, data_dir).filter(F.col("feed") == "crashes")
    return feed_checks.table_differences(pages, read_table(spark, data_dir, "crashes"))


def feed_fetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserts, deletes and updates between fetches of the same day, which a one-time load would miss."""
    pages = read_received_pages(spark, data_dir)
    schemas = _destination_schemas(spark, data_dir)

    def count_changes(feed_name: str) -> DataFrame:
        return feed_checks.fetch_changes(
            pages.filter(F.col("feed") == feed_name),
            schemas[feed_name],
            FEED_KEYS[feed_name],
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *[partial(count_changes, feed_name) for feed_name in FEEDS]
        ),
    )


def backfill_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each queued backfill request and count the days it would load.

    A reversed date range is valid and loads zero days.
    """
    return backfill_calls.validate_calls(
        read_table(spark, data_dir, "backfill_requests")
    )


def backfill_day_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days covered by queued backfill requests, deduplicated so that each is fetched only once."""
    return backfill_calls.plan_days(
        read_table(spark, data_dir, "backfill_requests")
    ).drop("backfill_id")
