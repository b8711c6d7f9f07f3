"""Queries that run a streaming job until all available input is processed and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashcast.plans.defaults import RUN_DATE
from crashcast.plans.workspace import create_warehouse
from crashcast.schedule import DayLike
from crashcast.streaming import alerts, counts, ingest, matching, scoring, severity
from crashcast.streaming.follow import follow


def ingest_stream(
    spark: SparkSession, data_dir: str, run_date: DayLike = RUN_DATE
) -> DataFrame:
    """Ingest the latest person feed slice for each day that is old enough to load."""
    return follow(
        create_warehouse(spark, data_dir, "feed_responses"),
        data_dir,
        ingest.PERSON_TABLE,
        run_date=run_date,
    )


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per scoring request, loading the models only once."""
    return follow(
        create_warehouse(spark, data_dir, "score_requests"),
        data_dir,
        scoring.ANSWERS_TABLE,
    )


def request_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly scoring traffic: deliveries, distinct requests, invalid requests and far-future requests."""
    return follow(
        create_warehouse(spark, data_dir, "score_requests"),
        data_dir,
        counts.TRAFFIC_TABLE,
    )


def actual_vs_forecast_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily person and collision counts alongside the forecasts."""
    return follow(
        create_warehouse(spark, data_dir, "person"), data_dir, counts.CHART_TABLE
    )


def settled_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct on-time collisions and late-arriving rows per day, and flag finalized days."""
    return follow(
        create_warehouse(spark, data_dir, "crashes"), data_dir, counts.SETTLED_TABLE
    )


def severity_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate collisions and casualties by day and severity, using the latest version of each collision."""
    return follow(
        create_warehouse(spark, data_dir, "crashes"), data_dir, severity.TOTALS_TABLE
    )


def collision_people_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each person to their collision, with the earliest time at which both had been loaded."""
    return follow(
        create_warehouse(spark, data_dir, "person"), data_dir, matching.MATCHES_TABLE
    )


def forecast_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zip codes and days whose collision count exceeded the upper forecast bound, and when it did."""
    return follow(
        create_warehouse(spark, data_dir, "crashes"), data_dir, alerts.ALERTS_TABLE
    )
