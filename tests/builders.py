"""Builders for small test input tables. Rows are dictionaries, and omitted columns are null."""

from __future__ import annotations

import itertools
import json
import uuid
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crashcast.sources.tables import SCHEMAS, table_path

day = date.fromisoformat
moment = datetime.fromisoformat

_ids = itertools.count(1)


def resolve_schema(table: str) -> StructType:
    """Return the schema for an input table name or a DDL string."""
    return StructType.fromDDL(SCHEMAS.get(table, table))


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(resolve_schema(table)))


def make_df(
    spark: SparkSession, table: str, rows: list[dict] | list[tuple]
) -> DataFrame:
    schema = resolve_schema(table)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(_to_arrow_table(table, row_dicts), schema)


def add_table_file(data_dir: Path | str, table: str, rows: list[dict]) -> str:
    """Add one Parquet file to an input table under `data_dir` and return `data_dir`."""
    table_dir = Path(table_path(str(data_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )
    return str(data_dir)


def make_crash(
    collision_id,
    on="2025-06-01",
    loaded="2025-06-07T05:00",
    injured=0,
    killed=0,
    **overrides,
) -> dict:
    return {
        "collision_id": collision_id,
        "crash_date": on and day(on),
        "number_of_persons_injured": injured,
        "number_of_persons_killed": killed,
        "loaded_at": moment(loaded),
        **overrides,
    }


def person(
    unique_id, collision_id, on="2025-06-01", loaded="2025-06-07T04:00", **overrides
) -> dict:
    ids = {"unique_id": unique_id, "collision_id": collision_id}
    return {
        **ids,
        "crash_date": on and day(on),
        "loaded_at": moment(loaded),
        **overrides,
    }


def record(collision_id, on, **overrides) -> dict:
    """Build a raw feed record."""
    return {
        "collision_id": str(collision_id),
        "crash_date": f"{on}T00:00:00.000",
        **overrides,
    }


def page(feed, on, body, fetched="2025-08-01T02:00", status=200) -> dict:
    """Build a feed response page. A non-string body is serialized as JSON."""
    return {
        "response_id": next(_ids),
        "feed": feed,
        "slice_date": day(on),
        "fetched_at": moment(fetched),
        "status_code": status,
        "body": body if isinstance(body, str) else json.dumps(body),
    }


def make_saved_model(
    model_id, zip_code, cutoff="2025-05-01", saved="2025-07-01T08:00", **overrides
) -> dict:
    """Build a saved model row with three history dates in April 2025."""
    return {
        "model_id": model_id,
        "zip_code": zip_code,
        "cutoff": day(cutoff),
        "saved_at": moment(saved),
        "t0": day("2025-04-01"),
        "span_days": 20,
        "y_scale": 10.0,
        "k": 0.1,
        "m": 0.5,
        "sigma": 0.1,
        "changepoints": [0.25, 0.5],
        "delta": [-0.08, 0.04],
        "beta_weekly": [0.02, -0.01],
        "beta_yearly": [],
        "history_dates": [day("2025-04-01"), day("2025-04-03"), day("2025-04-21")],
        **overrides,
    }


def make_zip_forecast(
    zip_code, ds, yhat, upper=None, published="2025-07-01T08:00", cutoff=None
) -> dict:
    return {
        "publish_id": next(_ids),
        "zip_code": zip_code,
        "cutoff": day(cutoff) if cutoff else date.fromordinal(day(ds).toordinal() - 1),
        "published_at": moment(published),
        "ds": day(ds),
        "yhat": yhat,
        "yhat_lower": yhat - 1.0,
        "yhat_upper": yhat + 1.0 if upper is None else upper,
    }


def request(request_id, body, zip_code="001", received="2025-07-02T10:30") -> dict:
    return {
        "request_id": request_id,
        "received_at": moment(received),
        "zip_code": zip_code,
        "body": body,
    }


def make_series_file(file_id: int, observations) -> dict:
    """Build an uploaded CSV file row from (ds, y) pairs."""
    content = "\n".join(["ds,y", *(f"{ds},{y}" for ds, y in observations)])
    return {"file_id": file_id, "file_name": "counts.csv", "content": content}
