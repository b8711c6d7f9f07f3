"""Schemas and readers for the input tables, stored as NAME.parquet in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Record key for each feed. A feed loads into the table of the same name.
FEED_KEYS = {"crashes": "collision_id", "person": "unique_id"}
FEEDS = tuple(FEED_KEYS)

SCHEMAS = {
    "crashes": """
        collision_id BIGINT, crash_date DATE, crash_time STRING, borough STRING, zip_code STRING,
        latitude DOUBLE, longitude DOUBLE, on_street_name STRING, cross_street_name STRING,
        number_of_persons_injured BIGINT, number_of_persons_killed BIGINT, loaded_at TIMESTAMP_NTZ""",
    "person": """
        unique_id BIGINT, collision_id BIGINT, crash_date DATE, crash_time STRING, person_type STRING,
        person_injury STRING, person_age BIGINT, person_sex STRING, loaded_at TIMESTAMP_NTZ""",
    "feed_responses": """
        response_id BIGINT, feed STRING, slice_date DATE, fetched_at TIMESTAMP_NTZ, status_code INT, body STRING""",
    "backfill_requests": """
        backfill_id BIGINT, requested_at TIMESTAMP_NTZ, table_name STRING, start_date STRING, end_date STRING,
        dryrun BOOLEAN""",
    "predictions": "ds DATE, yhat DOUBLE, yhat_lower DOUBLE, yhat_upper DOUBLE",
    "zip_predictions": """
        publish_id BIGINT, zip_code STRING, cutoff DATE, published_at TIMESTAMP_NTZ, ds DATE,
        yhat DOUBLE, yhat_lower DOUBLE, yhat_upper DOUBLE""",
    "series_files": "file_id BIGINT, file_name STRING, content STRING",
    "saved_models": """
        model_id BIGINT, zip_code STRING, cutoff DATE, saved_at TIMESTAMP_NTZ, t0 DATE, span_days INT,
        y_scale DOUBLE, k DOUBLE, m DOUBLE, sigma DOUBLE, changepoints ARRAY<DOUBLE>, delta ARRAY<DOUBLE>,
        beta_weekly ARRAY<DOUBLE>, beta_yearly ARRAY<DOUBLE>, history_dates ARRAY<DATE>""",
    "score_requests": "request_id BIGINT, received_at TIMESTAMP_NTZ, zip_code STRING, body STRING",
}

# Cap the micro-batch size when processing a backlog to limit reprocessing after a restart.
MICRO_BATCH_BYTES = 32 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a job to infer it from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's existing and newly added files as a stream.

    The feed_responses table has no batch size limit, since one could split a fetch across micro-batches.
    """
    options = (
        {} if name == "feed_responses" else {"maxBytesPerTrigger": MICRO_BATCH_BYTES}
    )
    # The streaming file source rejects a plain path to a single file but accepts a glob that matches it.
    pattern = table_path(data_dir, f"{{{name}}}")
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(pattern)


def read_stored_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    """Infer a table's schema from its files, including any undeclared columns."""
    return spark.read.parquet(table_path(data_dir, name)).schema
