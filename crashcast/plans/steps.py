"""Intermediate steps of the reports and jobs, exposed as queries for debugging unexpected results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.forecasting import predict
from crashcast.forecasting.accuracy import with_actual
from crashcast.forecasting.fit import fit_models
from crashcast.functions.collisions import INJURED, KILLED, has_location, severity
from crashcast.functions.dates import parse_date, parse_feed_date
from crashcast.functions.json_text import extract_json_fields
from crashcast.functions.numbers import count_delta, residual, round_to_integer
from crashcast.jobs import loading, training
from crashcast.operators import dashboard, days, series
from crashcast.operators.latest import get_current_forecasts, get_latest_rows
from crashcast.operators.partitioning import repartition_by
from crashcast.plans.defaults import (
    CHART_START,
    CUTOFF,
    FEED_START,
    LOAD_DAY,
    MODEL_CUTOFF,
    ZIP_KEYS,
)
from crashcast.plans.feed import read_received_pages
from crashcast.plans.models import read_latest_models
from crashcast.plans.workspace import create_warehouse, page_source
from crashcast.schedule import LOAD_LAG_DAYS, REPORT_LAG_DAYS, DayLike
from crashcast.sources import feed, series_csv
from crashcast.sources.tables import read_table, read_stored_schema
from crashcast.sources.warehouse import Warehouse

# Reads and writes


def crash_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crashes table as stored."""
    return read_table(spark, data_dir, "crashes")


def uploaded_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the uploaded files that are used for training."""
    return series_csv.observations(read_table(spark, data_dir, "series_files"))


def typed_crash_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all records in the crashes feed's slices to the table schema, including rejected records."""
    pages = feed.slice_pages(
        read_received_pages(spark, data_dir).filter(F.col("feed") == "crashes")
    )
    conformed = feed.conform(
        pages, read_stored_schema(spark, data_dir, "crashes"), with_text=False
    )
    return conformed.select("response_id", "position", "row.*", "bad_columns")


def appended_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the crash rows, including duplicates, to a new table and read them back."""
    table = create_warehouse(spark, data_dir, "crashes").table("crashes")
    table.append(crash_rows(spark, data_dir), load=1)
    return table.read()


def _backfill(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[Warehouse, DataFrame]:
    warehouse = create_warehouse(spark, data_dir, "feed_responses")
    warehouse.table(table).create(read_stored_schema(spark, data_dir, table))
    return warehouse, loading.backfill(
        warehouse, page_source(spark, data_dir), table, FEED_START, LOAD_DAY
    )


def backfill_report(
    spark: SparkSession, data_dir: str, table: str = "crashes"
) -> DataFrame:
    """Backfill an empty table and return the per-day load report."""
    _, report = _backfill(spark, data_dir, table)
    return report.drop("load")


def backfill_rejects(
    spark: SparkSession, data_dir: str, table: str = "crashes"
) -> DataFrame:
    """Backfill an empty table and return the rejected records."""
    warehouse, _ = _backfill(spark, data_dir, table)
    return warehouse.rejects(table).read()


def people_with_day_reloaded(
    spark: SparkSession, data_dir: str, day: DayLike = CUTOFF
) -> DataFrame:
    """Return the person table after overwriting one day with its feed slice."""
    warehouse = create_warehouse(spark, data_dir, "person", copies=["person"])
    loading.reload_days(warehouse, page_source(spark, data_dir), "person", day, day)
    return warehouse.table("person").read()


def published_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the next-day forecast for each zip code and cutoff to CSV and read it back."""
    models = get_latest_rows(
        read_table(spark, data_dir, "saved_models"),
        [*ZIP_KEYS, "cutoff"],
        predict.MODEL_VERSION_ORDER,
    )
    forecast_files = create_warehouse(spark, data_dir, "saved_models").forecasts(
        ZIP_KEYS
    )
    forecast_files.publish(predict.forecast_next_day(models, *ZIP_KEYS, "cutoff"))
    return forecast_files.read()


def models_of_cutoff(
    spark: SparkSession, data_dir: str, cutoff: DayLike = MODEL_CUTOFF
) -> DataFrame:
    """Return each zip code's latest saved model for exactly the given cutoff."""
    return predict.get_models_for_cutoff(
        read_table(spark, data_dir, "saved_models"), ZIP_KEYS, cutoff
    )


def stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all saved models and return the model store, with one model per zip code and cutoff."""
    warehouse = create_warehouse(spark, data_dir, "saved_models")
    return training.import_saved_models(
        warehouse, read_table(spark, data_dir, "saved_models"), ZIP_KEYS
    ).read()


# Filters and projections


def crashes_on_day(
    spark: SparkSession, data_dir: str, day: DayLike = CUTOFF
) -> DataFrame:
    """Return the crash rows for one day, as used by the dashboard tiles."""
    return days.filter_by_day(crash_rows(spark, data_dir), day)


def people_in_range(
    spark: SparkSession,
    data_dir: str,
    start: DayLike = CHART_START,
    end: DayLike = CUTOFF,
) -> DataFrame:
    """Return the person rows in a date range, as used by the dashboard chart."""
    return days.filter_by_date_range(read_table(spark, data_dir, "person"), start, end)


def crashes_up_to_cutoff(
    spark: SparkSession, data_dir: str, cutoff: DayLike = CUTOFF
) -> DataFrame:
    """Return the crash rows on or before the cutoff, as used by the training series."""
    return days.filter_up_to_cutoff(crash_rows(spark, data_dir), cutoff)


def located_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crash rows that have a location to plot on the map."""
    return crash_rows(spark, data_dir).filter(has_location())


def forecast_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published zip code forecasts with columns renamed for the chart."""
    forecasts = read_table(spark, data_dir, "zip_predictions")
    return dashboard.as_chart_columns(
        forecasts.select(*ZIP_KEYS, "ds", *predict.FORECAST_COLUMNS)
    )


# Derived columns


def crash_severities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's severity class and the casualty counts it is derived from."""
    return crash_rows(spark, data_dir).select(
        "collision_id", INJURED, KILLED, severity().alias("person_injury")
    )


def feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date of each feed record."""
    records = feed.records(feed.slice_pages(read_received_pages(spark, data_dir)))
    raw_date = extract_json_fields(F.col("record"), ["crash_date"])["crash_date"]
    raw_dates_df = records.select("response_id", "position", raw_date.alias("sent"))
    return raw_dates_df.withColumn("crash_date", parse_feed_date(F.col("sent")))


def call_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backfill request's start date as raw input, a parsed date and an ISO string."""
    requests = read_table(spark, data_dir, "backfill_requests").select(
        "backfill_id", "start_date"
    )
    parsed_df = requests.withColumn("start_day", parse_date(F.col("start_date")))
    return parsed_df.withColumn("start_text", F.col("start_day").cast("string"))


def load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, day due for loading and training cutoff for each date crashes were loaded."""
    by_run_date = crash_rows(spark, data_dir).groupBy(
        F.col("loaded_at").cast("date").alias("run_date")
    )
    lagged_dates = {
        "load_day": F.date_sub("run_date", LOAD_LAG_DAYS),
        "cutoff": F.date_sub("run_date", REPORT_LAG_DAYS),
    }
    return by_run_date.agg(F.count("*").alias("rows_loaded")).withColumns(lagged_dates)


def crash_and_load_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the crash date to timestamp_ntz and the load time to date, for comparison as either type."""
    day_start = F.col("crash_date").cast("timestamp_ntz").alias("day_start")
    loaded_on = F.col("loaded_at").cast("date").alias("loaded_on")
    return crash_rows(spark, data_dir).select("collision_id", day_start, loaded_on)


def rounded_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published zip code forecast with its rounded display value."""
    forecasts = read_table(spark, data_dir, "zip_predictions")
    return forecasts.select(
        "publish_id", "yhat", round_to_integer(F.col("yhat")).alias("shown")
    )


def casualty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's casualty counts, replacing nulls with 0."""
    return crash_rows(spark, data_dir).select(
        "collision_id", *[F.zeroifnull(c).alias(c) for c in (INJURED, KILLED)]
    )


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current forecast's error as defined by the tiles (delta) and the model review (diff)."""
    forecasts = get_current_forecasts(read_table(spark, data_dir, "zip_predictions"))
    actual, yhat = F.col("actual"), F.col("yhat")
    errors = {"delta": count_delta(actual, yhat), "diff": residual(actual, yhat)}
    return (
        with_actual(forecasts, crash_rows(spark, data_dir))
        .select(*ZIP_KEYS, "ds", actual, yhat)
        .withColumns(errors)
    )


# Aggregations and joins


def zip_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crash rows per zip code and day over the full history."""
    return series.daily_series(crash_rows(spark, data_dir), keys=ZIP_KEYS)


def zip_series_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily zip code series sorted by date."""
    return zip_series(spark, data_dir).orderBy("ds", *ZIP_KEYS)


def zip_series_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observed days in each zip code's series."""
    return (
        zip_series(spark, data_dir)
        .groupBy(*ZIP_KEYS)
        .agg(F.count("*").alias("observed_days"))
    )


def earliest_days(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first `n` observed days of each zip code's series."""
    return series.first_days(zip_series(spark, data_dir), n, ZIP_KEYS)


def latest_days(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the last `n` observed days of each zip code's series."""
    return series.last_days(zip_series(spark, data_dir), n, ZIP_KEYS)


def gap_free_series(
    spark: SparkSession, data_dir: str, cutoff: DayLike = CUTOFF
) -> DataFrame:
    """Return each zip code's daily counts from its first day to the cutoff, filling missing days with 0."""
    return days.fill_with_zeros(
        days.filter_up_to_cutoff(zip_series(spark, data_dir), cutoff, "ds"),
        ZIP_KEYS,
        "y",
        cutoff,
    )


def daily_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct collisions per day for the dashboard tiles."""
    return dashboard.daily_collisions(crash_rows(spark, data_dir))


def daily_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people and distinct collisions per day for the dashboard chart."""
    return dashboard.daily_people(
        read_table(spark, data_dir, "person").dropna(subset="crash_date")
    )


def tiles_of_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard tiles for every citywide forecast."""
    return dashboard.tiles(
        read_table(spark, data_dir, "predictions"), daily_collisions(spark, data_dir)
    )


def chart_of_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard chart data over the full history."""
    return dashboard.chart(
        daily_people(spark, data_dir), read_table(spark, data_dir, "predictions")
    )


def crashes_with_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the person rows matching each crash row on collision ID and date, regardless of location."""
    crashes = crash_rows(spark, data_dir).select("crash_date", "collision_id")
    return dashboard.with_people(crashes, read_table(spark, data_dir, "person"))


# Forecasting


def zip_models(
    spark: SparkSession, data_dir: str, cutoff: DayLike = CUTOFF
) -> DataFrame:
    """Fit one model per zip code and return the coefficients."""
    return fit_models(
        repartition_by(
            series.daily_series(crash_rows(spark, data_dir), cutoff, ZIP_KEYS),
            *ZIP_KEYS,
        ),
        ZIP_KEYS,
    )


def _model_days(spark: SparkSession, data_dir: str, periods: int = 1) -> DataFrame:
    return predict.explode_forecast_dates(
        read_latest_models(spark, data_dir, "history_dates").drop("model_id"), periods
    )


def model_days(spark: SparkSession, data_dir: str, periods: int = 1) -> DataFrame:
    """Return the training dates of each zip code's latest model, plus `periods` future dates."""
    return _model_days(spark, data_dir, periods).drop("model")


def point_forecasts(spark: SparkSession, data_dir: str, periods: int = 1) -> DataFrame:
    """Compute the point forecast for each date in `model_days`."""
    return predict.with_point_forecast(
        _model_days(spark, data_dir, periods).drop("is_future")
    )


def next_day_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-day forecast and prediction interval for all saved models, including superseded ones."""
    return predict.forecast_next_day(
        read_table(spark, data_dir, "saved_models"), "model_id"
    )


def fitted_and_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join point forecasts to observed counts on zip code and date."""
    return point_forecasts(spark, data_dir).join(
        zip_series(spark, data_dir).hint("merge"), [*ZIP_KEYS, "ds"]
    )
