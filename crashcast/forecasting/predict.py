"""Generate forecasts from model rows using column expressions, so no Python UDFs run after fitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.functions import model_form
from crashcast.functions.dates import day_range
from crashcast.operators.days import filter_by_day
from crashcast.operators.latest import get_latest_rows
from crashcast.operators.partitioning import repartition_by
from crashcast.schedule import DayLike

FORECAST_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")
MODEL_VERSION_ORDER = ("saved_at", "model_id")


def last_history_day() -> Column:
    """Return the last date in a model's training history."""
    return F.coalesce(
        F.try_element_at("history_dates", F.lit(-1)), F.date_add("t0", "span_days")
    ).alias("last_day")


def pack_models(models: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the given columns and pack the coefficients into the `model` struct used for forecasting."""
    return models.select(*columns, model_form.coefficients_struct().alias("model"))


def get_latest_models(
    versions: DataFrame, keys: Sequence[str], *columns: str | Column
) -> DataFrame:
    """Return the latest packed model per key. The large history array is shuffled only if requested."""
    return get_latest_rows(
        pack_models(versions, *keys, *MODEL_VERSION_ORDER, *columns),
        keys,
        MODEL_VERSION_ORDER,
    ).drop("saved_at")


def get_models_for_cutoff(
    versions: DataFrame, keys: Sequence[str], cutoff: DayLike
) -> DataFrame:
    """Return the latest model version per key for exactly this cutoff, with all columns."""
    return get_latest_rows(
        filter_by_day(versions, cutoff, "cutoff"), keys, MODEL_VERSION_ORDER
    )


def with_components(df: DataFrame) -> DataFrame:
    """Replace `model` with the trend, weekly and yearly components for `ds`, and their sum yhat."""
    features = model_form.time_features()
    components = {
        "trend": model_form.trend(),
        "weekly": model_form.weekly(),
        "yearly": model_form.yearly(),
    }
    yhat = F.col("trend") + F.col("weekly") + F.col("yearly")
    return (
        df.withColumns(features)
        .withColumns(components)
        .select(*df.drop("model").columns, *components, yhat.alias("yhat"))
    )


def with_point_forecast(df: DataFrame) -> DataFrame:
    """Replace `model` with yhat for `ds`. It is not clipped, so a downward trend can make it negative."""
    return with_components(df).drop("trend", "weekly", "yearly")


def with_forecast(df: DataFrame, half_width: Column | None = None) -> DataFrame:
    """Replace `model` with yhat for `ds` and its prediction interval (80% by default); null without a model."""
    return with_components_and_bounds(df, half_width).drop("trend", "weekly", "yearly")


def with_components_and_bounds(
    df: DataFrame, half_width: Column | None = None
) -> DataFrame:
    """Replace `model` with the forecast components, yhat and the prediction interval bounds."""
    yhat, margin = F.col("yhat"), F.col("margin")
    components = with_components(
        df.withColumn(
            "margin", model_form.half_width() if half_width is None else half_width
        )
    )
    return components.withColumns(
        {"yhat_lower": yhat - margin, "yhat_upper": yhat + margin}
    ).drop("margin")


def explode_forecast_dates(models: DataFrame, periods: int = 1) -> DataFrame:
    """Explode each row over its history_dates and the next `periods` days, adding ds and is_future."""
    last_date = F.try_element_at("history_dates", F.lit(-1))
    future_dates = F.coalesce(
        day_range(F.date_add(last_date, 1), F.date_add(last_date, periods)),
        F.array().cast("array<date>"),
    )
    date_columns = {
        "history_days": F.size("history_dates"),
        "dates": F.concat("history_dates", future_dates),
    }
    with_dates = repartition_by(models).withColumns(date_columns)
    other_columns = models.drop("history_dates").columns
    exploded = with_dates.select(
        *other_columns, "history_days", F.posexplode("dates").alias("index", "ds")
    )
    return exploded.select(
        *other_columns,
        "ds",
        (F.col("index") >= F.col("history_days")).alias("is_future"),
    )


def forecast_next_day(models: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns and the one-day-ahead forecast for each model.

    The forecast date follows the last observation, so it precedes the cutoff if the data ends early.
    """
    return with_forecast(
        pack_models(models, *columns, F.date_add(last_history_day(), 1).alias("ds"))
    )
