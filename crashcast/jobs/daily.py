"""Daily pipeline: load both feeds, retrain, then publish and merge the forecast."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.jobs import loading, training
from crashcast.jobs.ledger import Ledger
from crashcast.schedule import DayLike, as_day, cutoff_day, load_day
from crashcast.session import run_concurrently
from crashcast.sources import folders
from crashcast.sources.feed import PageSource
from crashcast.sources.stored_table import StoredTable
from crashcast.sources.tables import FEEDS
from crashcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_daily_pipeline(
    warehouse: Warehouse, source: PageSource, run_date: DayLike
) -> DataFrame:
    """Run the remaining steps for a run date. Return the cutoff, table row counts and the forecast.

    The ledgers track which feeds were loaded, so a rerun fetches only failed feeds. Each later step
    writes a completion marker and is safe to retry if interrupted before that. Markers are scoped
    to the last change to the crashes table, so a retry that loads more rows rolls back the stale
    forecast and retrains.
    """
    spark = warehouse.spark
    cutoff = cutoff_day(run_date)
    run_concurrently(
        spark,
        *[
            partial(loading.load_lagged_day, warehouse, source, run_date, name, name)
            for name in FEEDS
        ],
    )
    progress_path = warehouse.progress(f"daily_run/{as_day(run_date)}")
    backup = StoredTable(spark, f"{progress_path}/displaced")
    steps = {
        "withdraw": lambda: _roll_back_forecast_merge(warehouse, cutoff, backup),
        "train": lambda: training.train(
            warehouse, warehouse.table("crashes").read(), cutoff
        ),
        "publish": lambda: training.publish(warehouse, [cutoff]),
        "remember": lambda: _back_up_predictions(warehouse, cutoff, backup),
        "merge": lambda: training.merge_published(warehouse, cutoffs=[cutoff]),
    }
    last_change = Ledger(warehouse, "crashes").last_change()
    for name, step in steps.items():
        marker_path = f"{progress_path}/after_load_{last_change}/{name}"
        if folders.exists(spark, marker_path):
            log.info("%s for %s is already done", name, run_date)
        else:
            step()
            folders.touch(spark, marker_path)

    tables = {name: warehouse.table(name) for name in FEEDS} | {
        "predictions": warehouse.predictions()
    }
    row_counts = [
        table.read().agg(F.count("*")).scalar().alias(f"{name}_rows")
        for name, table in tables.items()
    ]
    summary = spark.range(1, numPartitions=1).select(
        F.lit(cutoff).alias("cutoff"), *row_counts
    )
    forecast = (
        warehouse.forecasts()
        .read([cutoff])
        .drop("cutoff")
        .select(F.struct("*"))
        .scalar()
    )
    return summary.withColumn("forecast", forecast).select(
        *summary.columns, "forecast.*"
    )


def _back_up_predictions(
    warehouse: Warehouse, cutoff: date, backup: StoredTable
) -> None:
    """Back up the predictions that merging this cutoff's forecast will overwrite."""
    predictions = warehouse.predictions()
    published = warehouse.forecasts().read([cutoff])
    existing = predictions.read() if predictions.exists() else published.limit(0)
    backup.overwrite(existing.join(published, "ds", "left_semi"))


def _roll_back_forecast_merge(
    warehouse: Warehouse, cutoff: date, backup: StoredTable
) -> None:
    """Roll back an earlier merge of this cutoff's forecast, unless a later forecast has superseded it."""
    if not backup.exists() or not warehouse.predictions().exists():
        return
    predictions = warehouse.predictions()
    published = warehouse.forecasts().read([cutoff])
    if not predictions.read().join(published, ["ds", "yhat"], "left_semi").isEmpty():
        unaffected = predictions.read().join(published, "ds", "left_anti")
        predictions.transform(
            lambda df: unaffected.unionByName(backup.read()).select(df.columns)
        )


def get_failed_feeds(warehouse: Warehouse, run_date: DayLike) -> list[str]:
    """Return the feeds whose latest fetch for this run date failed."""
    return [
        name
        for name in FEEDS
        if load_day(run_date) in Ledger(warehouse, name).failed_days()
    ]
