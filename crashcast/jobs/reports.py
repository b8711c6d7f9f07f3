"""Warehouse queries for the dashboard's tiles, chart and map, model reviews, and forecasts for any date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.forecasting.fit import filter_fitted_models
from crashcast.forecasting.predict import (
    explode_forecast_dates,
    pack_models,
    with_components_and_bounds,
    with_forecast,
)
from crashcast.operators import dashboard
from crashcast.operators.series import daily_series
from crashcast.schedule import DayLike, as_day, days_between
from crashcast.sources.warehouse import Warehouse


def tiles(warehouse: Warehouse, day: DayLike) -> DataFrame:
    """Return one day's collision count, its forecast and their difference."""
    return dashboard.day_tiles(
        warehouse.table("crashes").read([as_day(day)]),
        warehouse.predictions().read(),
        day,
    )


def chart(warehouse: Warehouse, start: DayLike, end: DayLike) -> DataFrame:
    """Return daily person and collision counts with the forecasts for a date range."""
    person = warehouse.table("person").read(days_between(start, end))
    return dashboard.range_chart(person, warehouse.predictions().read(), start, end)


def get_map_points(warehouse: Warehouse, day: DayLike) -> DataFrame:
    """Return one day's geolocated collisions with the people involved and severity.

    Reads the materialised map layer unless the day's source partitions were written after it was built.
    """
    days = [as_day(day)]
    layer, crashes, person = (
        warehouse.table(name) for name in ("map_layer", "crashes", "person")
    )
    if layer.written_at(days) > max(crashes.written_at(days), person.written_at(days)):
        return layer.read(days).drop("crash_date")
    return dashboard.day_map(crashes.read(days), person.read(days), day)


def build_model_review(
    warehouse: Warehouse, crashes: DataFrame, cutoff: DayLike, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the components, forecast and bounds of each model saved for the cutoff.

    Rows cover the model's history plus the next day, in date order. These values come from the saved
    model alone; `crashes` only supplies the observed count y.
    """
    models = pack_models(
        filter_fitted_models(warehouse.models(keys).read([as_day(cutoff)])),
        *keys,
        "history_dates",
    )
    with_actuals = explode_forecast_dates(models).join(
        daily_series(crashes, cutoff, keys), [*keys, "ds"], "left"
    )
    return with_components_and_bounds(with_actuals).orderBy(*keys, "ds")


def forecasts(
    warehouse: Warehouse,
    cutoff: DayLike,
    days: Sequence[DayLike],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Forecast the given days with each model saved for exactly this cutoff."""
    return _score_models(warehouse.models(keys).read([as_day(cutoff)]), keys, days)


def forecast_uploads(warehouse: Warehouse, days: Sequence[DayLike]) -> DataFrame:
    """Forecast the given days with each uploaded file's saved model."""
    return _score_models(
        warehouse.upload_models().read(), ["file_id", "file_name"], days
    )


def _score_models(
    models: DataFrame, keys: Sequence[str], days: Sequence[DayLike]
) -> DataFrame:
    forecast_date = F.explode(F.lit([as_day(day) for day in days]).cast("array<date>"))
    return with_forecast(
        pack_models(filter_fitted_models(models), *keys).withColumn("ds", forecast_date)
    )
