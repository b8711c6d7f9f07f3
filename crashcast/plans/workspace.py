"""Helpers that set up a new warehouse and a page source for queries that run a job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from crashcast.jobs.upkeep import import_tables
from crashcast.session import new_folder
from crashcast.sources import folders
from crashcast.sources.feed import PageSource, recorded_page_source
from crashcast.sources.tables import read_table, table_path
from crashcast.sources.warehouse import Warehouse

# At this size, a table with a few years of history has enough data per day to fill a Parquet file.
DAILY_PARTITIONS_FROM_BYTES = 64 * 2**30


def create_warehouse(
    spark: SparkSession, data_dir: str, sized_for: str, copies: Sequence[str] = ()
) -> Warehouse:
    """Create a warehouse in the shared folder and import the input tables listed in `copies`.

    The size of the `sized_for` table determines whether partitions are daily or monthly.
    """
    is_large = (
        folders.size_in_bytes(spark, table_path(data_dir, sized_for))
        >= DAILY_PARTITIONS_FROM_BYTES
    )
    warehouse = Warehouse(
        spark, new_folder(spark, "warehouse"), "day" if is_large else "month"
    )
    import_tables(warehouse, data_dir, copies)
    return warehouse


def page_source(spark: SparkSession, data_dir: str) -> PageSource:
    """Return a page source backed by the feed_responses input table."""
    return recorded_page_source(read_table(spark, data_dir, "feed_responses"))
