"""Queries for storing, publishing, scoring and evaluating saved models."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from crashcast.forecasting import predict, review, scoring
from crashcast.forecasting.long_range import forecast_long_range
from crashcast.jobs import training
from crashcast.operators.days import filter_by_date_range, filter_up_to_cutoff
from crashcast.operators.series import daily_series
from crashcast.plans.defaults import CUTOFF, MODEL_CUTOFF, ZIP_KEYS
from crashcast.plans.workspace import create_warehouse
from crashcast.schedule import DayLike, as_day
from crashcast.sources.tables import read_table


def read_latest_models(
    spark: SparkSession, data_dir: str, *columns: str | Column
) -> DataFrame:
    """Read the latest saved model per zip code, packed for forecasting, along with any extra columns."""
    return predict.get_latest_models(
        read_table(spark, data_dir, "saved_models"), ZIP_KEYS, *columns
    )


def model_store_reload(
    spark: SparkSession, data_dir: str, cutoff: DayLike = MODEL_CUTOFF
) -> DataFrame:
    """Import all saved models into a model store and read back the models for one cutoff.

    The store keeps the latest version per zip code and cutoff.
    """
    warehouse = create_warehouse(spark, data_dir, "saved_models")
    return training.import_saved_models(
        warehouse, read_table(spark, data_dir, "saved_models"), ZIP_KEYS
    ).read([as_day(cutoff)])


def publish_saved_forecasts(
    spark: SparkSession, data_dir: str, cutoff: DayLike = MODEL_CUTOFF
) -> DataFrame:
    """Publish next-day forecasts from the models for the given cutoff and read the files back.

    A zip code without a model for that exact cutoff gets no forecast; there is no fallback to an older model.
    """
    models = predict.get_models_for_cutoff(
        read_table(spark, data_dir, "saved_models"), ZIP_KEYS, cutoff
    )
    return training.publish_models(
        create_warehouse(spark, data_dir, "saved_models"),
        models,
        [as_day(cutoff)],
        ZIP_KEYS,
    )


def forecast_with_history(
    spark: SparkSession, data_dir: str, periods: int = 1
) -> DataFrame:
    """Return forecasts and prediction intervals from each zip code's latest model.

    The result covers all of the model's training dates and the next `periods` days.
    """
    forecast_dates = predict.explode_forecast_dates(
        read_latest_models(spark, data_dir, "history_dates"), periods
    )
    return predict.with_forecast(forecast_dates.drop("model_id"))


def forecast_components(
    spark: SparkSession, data_dir: str, periods: int = 1
) -> DataFrame:
    """Return the trend, weekly and yearly components for the same dates as `forecast_with_history`."""
    forecast_dates = predict.explode_forecast_dates(
        read_latest_models(spark, data_dir, "history_dates"), periods
    )
    return predict.with_components(forecast_dates.drop("model_id", "is_future"))


def long_range_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast up to two years ahead, with prediction intervals that account for future trend changepoints."""
    return forecast_long_range(
        read_latest_models(spark, data_dir, predict.last_history_day()), ZIP_KEYS
    )


def score_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per scoring request, using the latest model for its zip code.

    The status is bad_request, bad_date, no_model or ok, so an invalid request never fails the job. Redelivered
    requests are deduplicated.
    """
    requests = scoring.deduplicate_requests(
        read_table(spark, data_dir, "score_requests").drop("received_at")
    )
    return scoring.answer(requests, read_latest_models(spark, data_dir))


def score_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request with the latest model as of the time it was received.

    The point-in-time lookup makes past responses reproducible: a model saved later never changes them.
    """
    requests = scoring.deduplicate_requests(
        read_table(spark, data_dir, "score_requests")
    )
    return scoring.score_requests_point_in_time(
        requests, read_table(spark, data_dir, "saved_models")
    )


def retraining_queue(
    spark: SparkSession, data_dir: str, cutoff: DayLike = CUTOFF
) -> DataFrame:
    """Report each zip code's request count and whether its model is missing or stale, to prioritize retraining."""
    requests = scoring.deduplicate_requests(
        read_table(spark, data_dir, "score_requests")
    )
    return scoring.summarize_request_demand(
        requests,
        read_latest_models(spark, data_dir, predict.last_history_day()),
        cutoff,
    )


def saved_model_residuals(
    spark: SparkSession, data_dir: str, days: int = 60
) -> DataFrame:
    """Compute residuals for each zip code's latest model on the last `days` dates with a forecast and an actual."""
    series = daily_series(read_table(spark, data_dir, "crashes"), keys=ZIP_KEYS)
    return review.compute_residuals(
        read_latest_models(spark, data_dir, "history_dates"), series, ZIP_KEYS, days
    )


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each retraining changed a zip code's forecast for the next four weeks.

    Large drift indicates either a change in the data or an unstable fit.
    """
    return review.compute_forecast_drift(
        predict.get_latest_models(
            read_table(spark, data_dir, "saved_models"), [*ZIP_KEYS, "cutoff"]
        ),
        ZIP_KEYS,
    )


def best_model_per_zip(
    spark: SparkSession,
    data_dir: str,
    cutoff: DayLike = MODEL_CUTOFF,
    last_test_day: DayLike = CUTOFF,
) -> DataFrame:
    """Select each zip code's best model trained up to `cutoff`, evaluated on the holdout period after it."""
    candidates = filter_up_to_cutoff(
        read_table(spark, data_dir, "saved_models"), cutoff, "cutoff"
    )
    holdout = filter_by_date_range(
        read_table(spark, data_dir, "crashes"),
        as_day(cutoff) + timedelta(days=1),
        last_test_day,
    )
    return review.select_best_models(
        predict.get_latest_models(candidates, [*ZIP_KEYS, "cutoff"]),
        daily_series(holdout, keys=ZIP_KEYS),
        ZIP_KEYS,
    )
