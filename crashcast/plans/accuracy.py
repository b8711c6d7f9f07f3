"""Queries on published zip-code forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashcast.forecasting import accuracy
from crashcast.forecasting.predict import FORECAST_COLUMNS
from crashcast.jobs.training import merge_published
from crashcast.operators.days import missing_ranges
from crashcast.operators.latest import get_current_forecasts, get_latest_rows
from crashcast.plans.defaults import CALIBRATION_END, CUTOFF, ZIP_KEYS
from crashcast.plans.workspace import create_warehouse
from crashcast.schedule import DayLike
from crashcast.sources.tables import read_table


def _read_current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_forecasts(read_table(spark, data_dir, "zip_predictions"))


def load_published_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest run for each cutoff as CSV, then merge all output directories into a predictions table.

    The table has one row per zip code and day, taken from the latest cutoff with a forecast for it.
    """
    warehouse = create_warehouse(spark, data_dir, "zip_predictions")
    predictions = read_table(spark, data_dir, "zip_predictions")
    warehouse.forecasts(ZIP_KEYS).publish(
        get_latest_rows(
            predictions, [*ZIP_KEYS, "cutoff"], ["published_at", "publish_id"]
        )
    )
    return (
        merge_published(warehouse, ZIP_KEYS)
        .read()
        .select(*ZIP_KEYS, "ds", "cutoff", *FORECAST_COLUMNS)
    )


def missing_forecast_ranges(
    spark: SparkSession, data_dir: str, last_day: DayLike = CUTOFF
) -> DataFrame:
    """Find the date ranges per zip code that have no forecast because of missed training runs.

    The dashboard tiles are empty on those dates. To fill a gap, backfill forecasts with a cutoff one day before
    each missing date.
    """
    return missing_ranges(
        read_table(spark, data_dir, "zip_predictions"), ZIP_KEYS, "ds", last_day
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and interval coverage per zip code and month, with a weekly seasonal naive baseline.

    A model only beats the baseline if mae is below naive_mae. Coverage should be close to 0.8.
    """
    return accuracy.compute_monthly_accuracy(
        _read_current_forecasts(spark, data_dir), read_table(spark, data_dir, "crashes")
    )


def forecast_breach_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which a zip code's collision count was outside the prediction interval.

    Breaches are expected on 20% of days. A long streak indicates that the forecast has drifted from the actual level.
    """
    return accuracy.find_breach_streaks(
        _read_current_forecasts(spark, data_dir), read_table(spark, data_dir, "crashes")
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate forecast error quantiles per month across all zip codes."""
    return accuracy.compute_error_quantiles(
        _read_current_forecasts(spark, data_dir), read_table(spark, data_dir, "crashes")
    )


def calibrate_intervals(
    spark: SparkSession, data_dir: str, last_past_day: DayLike = CALIBRATION_END
) -> DataFrame:
    """Return forecasts after `last_past_day` with 80% intervals calibrated on each zip code's historical errors.

    The intervals remain valid when errors are not normally distributed, as is the case for small counts.
    """
    return accuracy.calibrated(
        _read_current_forecasts(spark, data_dir),
        read_table(spark, data_dir, "crashes"),
        last_past_day,
    )


def reconcile_zip_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale zip-code forecasts so that they sum to the citywide forecast for each day.

    The two levels are fitted separately and would otherwise be inconsistent. Negative forecasts get zero
    weight.
    """
    return accuracy.reconciled(
        _read_current_forecasts(spark, data_dir),
        read_table(spark, data_dir, "predictions"),
    )
