"""Ingestion and maintenance jobs, each run on an isolated copy of the tables using recorded feed responses."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashcast.jobs import backfill_queue, daily, loading, upkeep
from crashcast.operators.latest import get_current_collisions
from crashcast.operators.partitioning import repartition_small_scan
from crashcast.plans.defaults import CUTOFF, FEED_START, LOAD_DAY, NEW_COLUMNS, RUN_DATE
from crashcast.plans.workspace import create_warehouse, page_source
from crashcast.schedule import DayLike, days_between
from crashcast.session import run_concurrently
from crashcast.sources.tables import FEEDS, read_table, read_stored_schema


def backfill_crashes(
    spark: SparkSession,
    data_dir: str,
    start: DayLike = FEED_START,
    end: DayLike = LOAD_DAY,
) -> DataFrame:
    """Append a date range of the crashes feed to the crashes table and return the table.

    Rows are not deduplicated. Rejected records are quarantined, and a day with no successful fetch does not block
    the other days.
    """
    warehouse = create_warehouse(spark, data_dir, "crashes", copies=["crashes"])
    loading.backfill(warehouse, page_source(spark, data_dir), "crashes", start, end)
    return warehouse.table("crashes").read()


def backfill_person(
    spark: SparkSession,
    data_dir: str,
    start: DayLike = FEED_START,
    end: DayLike = LOAD_DAY,
) -> DataFrame:
    """Backfill a new person table from a date range of the person feed and return the table.

    The new table starts empty, with the schema of the input person table.
    """
    warehouse = create_warehouse(spark, data_dir, "feed_responses")
    table = warehouse.table("person").create(
        read_stored_schema(spark, data_dir, "person")
    )
    loading.backfill(warehouse, page_source(spark, data_dir), "person", start, end)
    return table.read()


def ingest_lagged_day(
    spark: SparkSession, data_dir: str, run_date: DayLike = RUN_DATE
) -> DataFrame:
    """Run the daily load of the person feed into a new collisions table and return the table.

    The load lags the run date by six days, since the source needs that long to publish most of a day's records.
    """
    warehouse = create_warehouse(spark, data_dir, "feed_responses")
    table = warehouse.table("collisions").create(
        read_stored_schema(spark, data_dir, "person")
    )
    loading.load_lagged_day(warehouse, page_source(spark, data_dir), run_date)
    return table.read()


def replace_days(
    spark: SparkSession,
    data_dir: str,
    start: DayLike = FEED_START,
    end: DayLike = LOAD_DAY,
) -> DataFrame:
    """Overwrite each fetched day in a date range with its feed slice and return the crashes table.

    Unlike a backfill, this is idempotent. An empty slice clears its day, while a failed fetch leaves the day
    unchanged.
    """
    warehouse = create_warehouse(spark, data_dir, "crashes", copies=["crashes"])
    loading.reload_days(warehouse, page_source(spark, data_dir), "crashes", start, end)
    return warehouse.table("crashes").read()


def delete_day(
    spark: SparkSession, data_dir: str, table: str = "person", day: DayLike = CUTOFF
) -> DataFrame:
    """Delete one day from a table and return the remaining rows."""
    warehouse = create_warehouse(spark, data_dir, table, copies=[table])
    upkeep.delete_day(warehouse, table, day)
    return warehouse.table(table).read()


def upsert_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all successful fetches into the current crashes and return one row per collision.

    The latest load replaces the entire row, so amendments and late-arriving reports do not create duplicates.
    """
    warehouse = create_warehouse(spark, data_dir, "crashes")
    table = warehouse.table("current_crashes")
    table.overwrite(get_current_collisions(read_table(spark, data_dir, "crashes")))
    responses = read_table(spark, data_dir, "feed_responses").filter(
        F.col("feed") == "crashes"
    )
    loading.merge_fetches(
        warehouse, repartition_small_scan(responses), "current_crashes", "collision_id"
    )
    return table.read()


def add_feed_columns(
    spark: SparkSession,
    data_dir: str,
    table: str = "crashes",
    columns: str = NEW_COLUMNS,
) -> DataFrame:
    """Add feed fields as new columns, backfill them from stored responses and return the table.

    Each row with an id gets the values of that id's latest valid record. The row count and existing values are
    unchanged.
    """
    warehouse = create_warehouse(spark, data_dir, table, copies=[table])
    responses = repartition_small_scan(read_table(spark, data_dir, "feed_responses"))
    return upkeep.add_feed_columns(
        warehouse, responses, table, StructType.fromDDL(columns)
    ).read()


def run_backfill_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all queued backfill requests against empty tables and return the outcome of each request.

    A day is loaded by the earliest request that covers it and skipped by the others. A day with no feed slice
    counts as failed.
    """
    warehouse = create_warehouse(spark, data_dir, "feed_responses")
    for table in FEEDS:
        warehouse.table(table).create(read_stored_schema(spark, data_dir, table))
    requests, responses = (
        read_table(spark, data_dir, name)
        for name in ("backfill_requests", "feed_responses")
    )
    return backfill_queue.run_queue(
        warehouse, page_source(spark, data_dir), requests, offered=responses
    )


def compact_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the person table and return one row per record, with its original number of copies.

    This removes duplicates introduced by retries and reloads. Rows without a unique_id go to a separate table.
    """
    warehouse = create_warehouse(spark, data_dir, "person")
    return upkeep.compact(
        warehouse, read_table(spark, data_dir, "person"), "current_person", "unique_id"
    ).read()


def catch_up_missing_days(
    spark: SparkSession,
    data_dir: str,
    start: DayLike = FEED_START,
    end: DayLike = LOAD_DAY,
) -> DataFrame:
    """Load each table's missing days and return the status and row count for each of those days.

    Existing rows are never modified, and the job is idempotent.
    """
    warehouse = create_warehouse(spark, data_dir, "crashes", copies=FEEDS)

    def load_missing_days(table: str) -> DataFrame:
        report = loading.catch_up(
            warehouse, page_source(spark, data_dir), table, start, end
        )
        row_counts = (
            warehouse.table(table)
            .read(days_between(start, end))
            .groupBy("crash_date")
            .count()
        )
        return report.join(
            row_counts, F.col("slice_date") == F.col("crash_date"), "left"
        ).select(
            F.lit(table).alias("table_name"),
            F.col("slice_date").alias("crash_date"),
            F.when(F.col("fetches") > F.col("failed_fetches"), "loaded")
            .otherwise("no_slice")
            .alias("status"),
            F.zeroifnull("count").alias("rows_loaded"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *[partial(load_missing_days, table) for table in FEEDS]
        ),
    )


def daily_run(
    spark: SparkSession, data_dir: str, run_date: DayLike = RUN_DATE
) -> DataFrame:
    """Load, retrain, publish and merge for one run date, and return the table row counts and the new forecast.

    With fewer than two days of training data, the forecast is null and the predictions are left unchanged.
    """
    warehouse = create_warehouse(
        spark, data_dir, "crashes", copies=[*FEEDS, "predictions"]
    )
    return daily.run_daily_pipeline(warehouse, page_source(spark, data_dir), run_date)
