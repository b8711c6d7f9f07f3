"""Score forecast requests, each for a single zip code and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.forecasting.predict import FORECAST_COLUMNS, pack_models, with_forecast
from crashcast.functions.dates import parse_date
from crashcast.functions.json_text import get_json_string_field
from crashcast.operators.as_of import as_of_join
from crashcast.operators.joins import lookup
from crashcast.operators.partitioning import with_column_evaluated_once
from crashcast.schedule import DayLike, as_day

# The request body field that holds the date to forecast.
DATE_KEY = "feature_1"


def parse_requests(raw_requests: DataFrame) -> DataFrame:
    """Replace `body` with has_text (whether it matches the request schema) and ds (its date, if valid)."""
    extracted = with_column_evaluated_once(
        raw_requests, "text", get_json_string_field(F.col("body"), DATE_KEY)
    )
    parsed = extracted.withColumns(
        {"has_text": F.col("text").isNotNull(), "ds": parse_date(F.col("text"))}
    )
    return parsed.drop("body", "text")


def deduplicate_requests(raw_requests: DataFrame) -> DataFrame:
    """Parse and deduplicate batch or streaming requests. Parsing runs first to avoid shuffling request bodies."""
    parsed = parse_requests(raw_requests)
    return (
        parsed.dropDuplicates(["request_id"])
        if parsed.isStreaming
        else parsed.distinct()
    )


def answer(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Score parsed requests using one packed model per zip code. Invalid requests get only a status."""
    status = (
        F.when(~F.col("has_text"), "bad_request")
        .when(F.col("ds").isNull(), "bad_date")
        .when(F.col("model_id").isNull(), "no_model")
        .otherwise("ok")
    )
    keyed_requests = requests.withColumn(
        "zip_code", F.when(F.col("ds").isNotNull(), F.col("zip_code"))
    )
    scored = with_forecast(lookup(keyed_requests, models, ["zip_code"]))
    return scored.select(
        "request_id", status.alias("status"), "ds", "model_id", *FORECAST_COLUMNS
    )


def score_requests_point_in_time(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Score each valid parsed request with the latest model version as of the time it was received."""
    valid = requests.filter(F.col("ds").isNotNull())
    matched = as_of_join(
        valid,
        versions,
        "zip_code",
        at="received_at",
        since="saved_at",
        value="model_id",
    )
    scored = with_forecast(
        lookup(matched, pack_models(versions, "model_id"), ["model_id"])
    )
    return scored.select("request_id", "ds", "model_id", *FORECAST_COLUMNS)


def summarize_request_demand(
    requests: DataFrame, models: DataFrame, cutoff: DayLike, max_lag_days: int = 31
) -> DataFrame:
    """Count valid parsed requests per zip code and report how far its model's last_day lags the cutoff.

    The status is no_model if there is no model, stale if the lag exceeds `max_lag_days`, and otherwise fresh.
    """
    request_counts = (
        requests.dropna(subset=["zip_code", "ds"])
        .groupBy("zip_code")
        .agg(
            F.count("*").alias("requests"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    days_behind = F.datediff(F.lit(as_day(cutoff)), "last_day")
    status = (
        F.when(F.col("model_id").isNull(), "no_model")
        .when(days_behind > max_lag_days, "stale")
        .otherwise("fresh")
    )
    joined = request_counts.join(
        models.select("zip_code", "model_id", "last_day"), "zip_code", "left"
    )
    return joined.withColumns({"days_behind": days_behind, "status": status}).drop(
        "last_day"
    )
