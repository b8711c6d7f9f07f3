"""Queries that fit models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.forecasting import backtest, review
from crashcast.forecasting.fit import fit_models
from crashcast.forecasting.pooled import forecast_pooled
from crashcast.forecasting.predict import (
    FORECAST_COLUMNS,
    forecast_next_day,
    pack_models,
)
from crashcast.jobs import reports, training
from crashcast.operators.partitioning import repartition_by
from crashcast.operators.series import daily_series
from crashcast.plans.defaults import (
    CUTOFF,
    FILE_KEYS,
    FIRST_PAST_CUTOFF,
    LAST_PAST_CUTOFF,
    RUN_DATE,
    ZIP_KEYS,
)
from crashcast.plans.workspace import create_warehouse
from crashcast.schedule import DayLike, as_day, cutoff_day
from crashcast.session import materialize
from crashcast.sources.series_csv import observations
from crashcast.sources.tables import read_table
from crashcast.sources.warehouse import Warehouse


def train_and_publish(
    spark: SparkSession,
    data_dir: str,
    run_date: DayLike = RUN_DATE,
    base_folder: str | None = None,
) -> DataFrame:
    """Train, save and reload the citywide model, then publish and return the next-day forecast.

    The cutoff is 61 days before the run date. If `base_folder` is set, the model and forecast are stored there,
    and a rerun overwrites only those with the same cutoff.
    """
    warehouse = (
        Warehouse(spark, base_folder)
        if base_folder
        else create_warehouse(spark, data_dir, "crashes")
    )
    return training.train_and_publish(
        warehouse, read_table(spark, data_dir, "crashes"), run_date
    )


def train_zip_forecasts(
    spark: SparkSession, data_dir: str, run_date: DayLike = RUN_DATE
) -> DataFrame:
    """Train and save a model per zip code and publish its next-day forecast (null if history is too short)."""
    warehouse = create_warehouse(spark, data_dir, "crashes")
    forecasts = training.train_and_publish(
        warehouse, read_table(spark, data_dir, "crashes"), run_date, ZIP_KEYS
    )
    model_metadata = (
        warehouse.models(ZIP_KEYS)
        .read([cutoff_day(run_date)])
        .select(*ZIP_KEYS, "observed_days", "status")
    )
    return model_metadata.join(forecasts.drop("cutoff"), ZIP_KEYS, "left")


def train_and_serve(
    spark: SparkSession,
    data_dir: str,
    run_date: DayLike = RUN_DATE,
    base_folder: str | None = None,
) -> DataFrame:
    """Train and save a model per zip code, then score each request once using the reloaded model store.

    The status is bad_request, bad_date, no_model or ok. If `base_folder` is set, the models are stored there,
    and a rerun overwrites only those with the same cutoff.
    """
    warehouse = (
        Warehouse(spark, base_folder)
        if base_folder
        else create_warehouse(spark, data_dir, "crashes")
    )
    training.train(
        warehouse,
        read_table(spark, data_dir, "crashes"),
        cutoff_day(run_date),
        ZIP_KEYS,
    )
    deliveries = read_table(spark, data_dir, "score_requests").drop("received_at")
    return training.score_requests(warehouse, deliveries, cutoff_day(run_date)).drop(
        "model_id"
    )


def city_model_review(
    spark: SparkSession, data_dir: str, cutoff: DayLike = CUTOFF
) -> DataFrame:
    """Train, save and reload the citywide model, then predict all observed days and the next, sorted by date.

    Rows hold the observed count, the trend, weekly and yearly components, their sum yhat and its 80% interval.
    """
    warehouse = create_warehouse(spark, data_dir, "crashes")
    crashes = read_table(spark, data_dir, "crashes")
    training.train(warehouse, crashes, as_day(cutoff))
    return reports.build_model_review(warehouse, crashes, cutoff)


def backfill_forecasts(
    spark: SparkSession,
    data_dir: str,
    first: DayLike = FIRST_PAST_CUTOFF,
    last: DayLike = LAST_PAST_CUTOFF,
) -> DataFrame:
    """Backfill the forecasts that the daily training job would have published for a range of past cutoffs.

    A separate model is trained for each cutoff, using only rows dated on or before it.
    """
    warehouse = create_warehouse(spark, data_dir, "crashes")
    forecasts = training.backfill_forecasts(
        warehouse, read_table(spark, data_dir, "crashes"), first, last
    )
    return (
        warehouse.models()
        .read()
        .select("cutoff", "observed_days")
        .join(forecasts, "cutoff")
    )


def train_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model for each uploaded file, and forecast its next day from the saved model."""
    warehouse = create_warehouse(spark, data_dir, "series_files")
    model_store = training.train_uploads(
        warehouse, read_table(spark, data_dir, "series_files")
    )
    return forecast_next_day(model_store.read(), *FILE_KEYS, "observations", "status")


def fit_residuals(
    spark: SparkSession, data_dir: str, cutoff: DayLike = CUTOFF, days: int = 40
) -> DataFrame:
    """Fit the citywide series and compare fitted and observed counts for its last days, sorted by date.

    The residuals are in-sample, so they measure goodness of fit rather than forecast accuracy.
    """
    citywide = daily_series(read_table(spark, data_dir, "crashes"), cutoff)
    series = materialize(citywide.withColumn("cutoff", F.lit(as_day(cutoff))))
    models = pack_models(fit_models(series, ["cutoff"]), "cutoff", "history_dates")
    return (
        review.compute_residuals(models, series, ["cutoff"], days)
        .drop("cutoff")
        .orderBy("ds")
    )


def calendar_day_effects(
    spark: SparkSession, data_dir: str, cutoff: DayLike = CUTOFF
) -> DataFrame:
    """Find the days of the year, such as holidays, on which zip code counts deviate from their fitted values."""
    series = materialize(
        daily_series(read_table(spark, data_dir, "crashes"), cutoff, ZIP_KEYS)
    )
    models = pack_models(
        fit_models(repartition_by(series, *ZIP_KEYS), ZIP_KEYS),
        *ZIP_KEYS,
        "history_dates",
    )
    return review.compute_calendar_effects(
        review.compute_residuals(models, series, ZIP_KEYS)
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a rolling-origin backtest on the last four weeks of each uploaded series, one week per fold.

    A week is evaluated only if at least 60 observed days precede it.
    """
    results = backtest.backtest_rolling_origin(
        observations(read_table(spark, data_dir, "series_files")), FILE_KEYS
    )
    return results.select(*FILE_KEYS, "line_no", "cutoff", "ds", "y", *FORECAST_COLUMNS)


def backtest_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error and 80% interval coverage for horizons of one to seven days."""
    return backtest.compute_accuracy_by_horizon(
        rolling_backtest(spark, data_dir), FILE_KEYS
    )


def tune_trend_flexibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare low, default and high changepoint prior scales for each uploaded series.

    Each candidate is evaluated on the last four weeks of the series, which are held out from training.
    """
    return backtest.compare_changepoint_priors(
        observations(read_table(spark, data_dir, "series_files")), FILE_KEYS
    )


def pooled_count_model(
    spark: SparkSession, data_dir: str, cutoff: DayLike = CUTOFF
) -> DataFrame:
    """Forecast next week's collisions per zip code using weekday and month effects pooled across zip codes.

    This suits zip codes with too few collisions to fit individually. Missing days are treated as 0.
    """
    return forecast_pooled(
        daily_series(read_table(spark, data_dir, "crashes"), cutoff, ZIP_KEYS),
        ZIP_KEYS,
        cutoff,
    )
