"""Table maintenance: creation, schema evolution, deleting a day, compaction, and rebuilding derived tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashcast.jobs.ledger import Ledger
from crashcast.operators.dashboard import map_points
from crashcast.operators.days import day_list
from crashcast.operators.joins import lookup
from crashcast.operators.latest import get_current_rows, get_latest_rows
from crashcast.operators.sketches import daily_sketches
from crashcast.schedule import DayLike, as_day
from crashcast.session import run_concurrently
from crashcast.sources import feed, folders
from crashcast.sources.stored_table import StoredTable
from crashcast.sources.tables import FEED_KEYS, FEEDS, SCHEMAS, table_path
from crashcast.sources.warehouse import Warehouse

# Maps each load target table to the feed whose schema it uses.
FEED_BY_TABLE = {"crashes": "crashes", "person": "person", "collisions": "person"}


def import_tables(
    warehouse: Warehouse, data_dir: str, table_names: Sequence[str]
) -> None:
    """Copy any of crashes, person and predictions into the warehouse.

    Existing tables are skipped unless they were left incomplete by an interrupted import.
    """
    spark = warehouse.spark

    def import_table(name: str) -> None:
        table = (
            warehouse.predictions() if name == "predictions" else warehouse.table(name)
        )
        started_marker, done_marker = (
            warehouse.progress(f"import/{name}/{marker}")
            for marker in ("started", "done")
        )
        if not table.exists() or (
            folders.exists(spark, started_marker)
            and not folders.exists(spark, done_marker)
        ):
            df = spark.read.parquet(table_path(data_dir, name))
            folders.touch(spark, started_marker)
            table.overwrite(df, in_date_order=True)
            folders.touch(spark, done_marker)

    run_concurrently(spark, *[partial(import_table, name) for name in table_names])


def create_tables(warehouse: Warehouse, copy_from: str | None = None) -> None:
    """Create the target tables for loads and forecasts, either empty or from a directory of input tables."""
    if copy_from:
        import_tables(warehouse, copy_from, [*FEEDS, "predictions"])
    for table, feed_name in FEED_BY_TABLE.items():
        warehouse.table(table).create(StructType.fromDDL(SCHEMAS[feed_name]))
    warehouse.predictions().create(StructType.fromDDL(SCHEMAS["predictions"]))


def delete_day(warehouse: Warehouse, table: str, day: DayLike) -> None:
    """Delete one day's rows from a table. A subsequent backfill will reload that day."""
    days = [as_day(day)]
    ledger = Ledger(warehouse, table)
    ledger.target.replace_days(days)
    if days[0] in ledger.loaded_days():
        entry = day_list(warehouse.spark, days, "slice_date").withColumn(
            "status", F.lit("deleted")
        )
        ledger.commit(ledger.begin(), entry)


def add_feed_columns(
    warehouse: Warehouse, pages: DataFrame, table: str, columns: StructType
) -> StoredTable:
    """Add columns for feed fields that loads have been dropping, and backfill them from already fetched pages.

    Each row takes its values from the latest successfully fetched record with the same key that is valid
    under the new schema, or nulls if there is none. Later loads populate the columns directly.
    This operation is idempotent.
    """
    target = warehouse.table(table)
    feed_name = FEED_BY_TABLE[table]
    key = FEED_KEYS[feed_name]
    original_columns = StructType.fromDDL(SCHEMAS[feed_name]).names
    if conflicts := [
        name for name in columns.names if name.lower() in original_columns
    ]:
        raise ValueError(f"{table} has always had the column {', '.join(conflicts)}")
    Ledger(warehouse, table).roll_back()
    base_schema = target.read().drop(*columns.names).schema

    successful_pages = feed.successful_fetch_pages(
        pages.filter(F.col("feed") == feed_name)
    )
    records = feed.conform(
        successful_pages, StructType([*base_schema, *columns]), with_text=False
    )
    recency = F.struct("fetched_at", "response_id", "position").alias("_recency")
    valid_rows = feed.accepted(records.select("*", recency), "_recency").select(
        key, *columns.names, "_recency"
    )
    latest_values = get_latest_rows(valid_rows, [key], ["_recency"])
    target.transform(
        lambda df: lookup(
            df.select(*base_schema.names), latest_values.drop("_recency"), [key]
        )
    )
    return target


def compact(warehouse: Warehouse, df: DataFrame, table: str, key: str) -> StoredTable:
    """Deduplicate by key and overwrite the table with each key's current row and number of copies.

    Rows with a null key go to a separate table with the suffix _unidentified.
    """
    compacted = warehouse.table(table)
    null_key_table = warehouse.table(f"{table}_unidentified")
    run_concurrently(
        warehouse.spark,
        lambda: compacted.overwrite(get_current_rows(df, key, copies=F.count("*"))),
        lambda: null_key_table.overwrite(df.filter(F.col(key).isNull())),
    )
    return compacted


def build_map_layer(
    warehouse: Warehouse, crashes: DataFrame, person: DataFrame
) -> StoredTable:
    """Materialise the map points for all days, so that querying a day reads only that day's partition."""
    layer = warehouse.table("map_layer")
    layer.overwrite(map_points(crashes, person))
    return layer


def build_sketches(warehouse: Warehouse, person: DataFrame) -> StoredTable:
    """Materialise the daily sketches used to estimate the distinct collision count for any period."""
    sketches = warehouse.table("collision_sketches", day=None)
    sketches.overwrite(daily_sketches(person))
    return sketches
