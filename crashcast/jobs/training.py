"""Train and save models, and publish their forecasts.

Steps share state only through the warehouse: publishing reads the saved models, and merging reads
the published files. Each step overwrites only its own previous output for the same cutoff.
`keys` are the columns that identify a series, such as ["zip_code"]; with no keys there is one citywide series.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.forecasting.backtest import fit_each_cutoff
from crashcast.forecasting.fit import TOO_SHORT, fit_models, filter_fitted_models
from crashcast.forecasting.predict import (
    MODEL_VERSION_ORDER,
    forecast_next_day,
    pack_models,
)
from crashcast.forecasting.scoring import answer, deduplicate_requests
from crashcast.operators.latest import get_latest_rows
from crashcast.operators.partitioning import repartition_by
from crashcast.operators.series import daily_series
from crashcast.schedule import DayLike, cutoff_day, days_between
from crashcast.sources.series_csv import transform_per_file
from crashcast.sources.stored_table import StoredTable
from crashcast.sources.warehouse import Warehouse

# Number of low bits in a model_id that identify the series within a cutoff.
_SERIES_BITS = 47


def train(
    warehouse: Warehouse, crashes: DataFrame, cutoff: date, keys: Sequence[str] = ()
) -> None:
    """Fit every series up to the cutoff and save the models for that cutoff."""
    series = daily_series(crashes, cutoff, keys)
    models = fit_models(repartition_by(series, *keys) if keys else series, keys)
    warehouse.models(keys).replace_days(
        [cutoff],
        _with_version_metadata(models.withColumn("cutoff", F.lit(cutoff)), keys),
    )


def _with_version_metadata(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the model_id and saved_at columns that scoring relies on. Both are null for unfitted series.

    The ID increases with the cutoff, so the latest cutoff breaks ties between models saved together.
    """
    series_hash = F.shiftrightunsigned(F.xxhash64("cutoff", *keys), 64 - _SERIES_BITS)
    model_id = F.shiftleft(F.unix_date("cutoff").cast("long"), _SERIES_BITS).bitwiseOR(
        series_hash
    )
    metadata = {
        "model_id": model_id,
        "saved_at": F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()),
    }
    return models.withColumns(
        {
            name: F.when(F.col("t0").isNotNull(), value)
            for name, value in metadata.items()
        }
    )


def score_requests(
    warehouse: Warehouse, requests: DataFrame, cutoff: date
) -> DataFrame:
    """Return one response per scoring request, using the zip-code models saved for exactly this cutoff."""
    models = pack_models(
        filter_fitted_models(warehouse.models(["zip_code"]).read([cutoff])),
        "zip_code",
        "model_id",
    )
    return answer(deduplicate_requests(requests), models)


def publish(
    warehouse: Warehouse, cutoffs: Collection[date], keys: Sequence[str] = ()
) -> DataFrame:
    """Publish the next-day forecast of each model saved for the cutoffs, and read the files back."""
    return publish_models(
        warehouse, warehouse.models(keys).read(cutoffs), cutoffs, keys
    )


def publish_models(
    warehouse: Warehouse,
    models: DataFrame,
    cutoffs: Collection[date],
    keys: Sequence[str],
) -> DataFrame:
    """Like `publish`, but for the given models (one per series and cutoff). Unfitted series are skipped."""
    forecast_files = warehouse.forecasts(keys)
    forecast_files.publish(
        forecast_next_day(filter_fitted_models(models), *keys, "cutoff"), cutoffs
    )
    return forecast_files.read(cutoffs)


def train_and_publish(
    warehouse: Warehouse,
    crashes: DataFrame,
    run_date: DayLike,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Run the daily training job and return the published rows."""
    cutoff = cutoff_day(run_date)
    train(warehouse, crashes, cutoff, keys)
    return publish(warehouse, [cutoff], keys)


def backfill_forecasts(
    warehouse: Warehouse,
    crashes: DataFrame,
    first: DayLike,
    last: DayLike,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Backfill the daily training job's models and forecasts for each cutoff, scanning `crashes` once."""
    cutoffs = days_between(first, last)
    models = fit_each_cutoff(daily_series(crashes, last, keys), first, last, keys)
    warehouse.models(keys).replace_days(cutoffs, _with_version_metadata(models, keys))
    return publish(warehouse, cutoffs, keys)


def merge_published(
    warehouse: Warehouse,
    keys: Sequence[str] = (),
    cutoffs: Collection[date] | None = None,
) -> StoredTable:
    """Upsert published forecasts into the predictions table, which keeps one row per series and day.

    The latest cutoff takes precedence. If the table has no cutoff column, matching rows are always overwritten.
    """
    predictions = warehouse.predictions(keys)
    published = warehouse.forecasts(keys).read(cutoffs)
    merge_keys = [*keys, "ds"]
    if predictions.exists() and "cutoff" not in predictions.schema.names:
        predictions.upsert(
            get_latest_rows(published, merge_keys, ["cutoff"]), merge_keys
        )
    else:
        predictions.upsert(published, merge_keys, ["cutoff"])
    return predictions


def import_saved_models(
    warehouse: Warehouse, saved_models: DataFrame, keys: Sequence[str]
) -> StoredTable:
    """Upsert externally saved models into the store, keeping the entire latest row per series and cutoff."""
    model_store = warehouse.models(keys)
    model_store.upsert(saved_models, [*keys, "cutoff"], MODEL_VERSION_ORDER)
    return model_store


def train_uploads(warehouse: Warehouse, files: DataFrame) -> StoredTable:
    """Fit a model to each uploaded file and upsert it by file_id."""
    models = transform_per_file(files, partial(fit_models, keys=["file_id"]))
    defaults = {"observations": 0, "observed_days": 0, "status": TOO_SHORT}
    model_store = warehouse.upload_models()
    model_store.upsert(
        files.select("file_id", "file_name")
        .join(models, "file_id", "left")
        .fillna(defaults),
        ["file_id"],
    )
    return model_store
