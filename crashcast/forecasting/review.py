"""Evaluate models against observed counts and against each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashcast.forecasting.predict import with_forecast, with_point_forecast
from crashcast.functions.dates import day_range
from crashcast.functions.numbers import residual
from crashcast.operators.partitioning import repartition_by


def compute_residuals(
    models: DataFrame, series: DataFrame, keys: Sequence[str], days: int | None = None
) -> DataFrame:
    """Compare fitted and observed values on all dates common to a series and its model, or the last `days` of them.

    `models` must be packed and include history_dates. A model covers those dates plus the next day.
    Each series is aggregated to one row before the join, which avoids shuffling a row per model and day.
    """
    observed = series.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("ds", "y"))).alias("observed")
    )
    model_dates = F.array_append(
        "history_dates", F.date_add(F.array_max("history_dates"), 1)
    )
    common_dates = F.sort_array(
        F.array_intersect(model_dates, F.map_keys("observed")), asc=False
    )
    joined = repartition_by(models.join(observed, list(keys)), *keys)
    exploded = joined.withColumn(
        "ds",
        F.explode(common_dates if days is None else F.slice(common_dates, 1, days)),
    )
    fitted = with_forecast(
        exploded.select(*keys, "ds", F.col("observed")[F.col("ds")].alias("y"), "model")
    )
    return fitted.withColumn("diff", residual(F.col("y"), F.col("yhat")))


def compute_calendar_effects(fitted: DataFrame) -> DataFrame:
    """Compute the relative excess of observed over fitted counts per calendar day, across all series.

    `fitted` is the output of `compute_residuals`. The model has no holiday terms, so a holiday
    appears as a day whose min_effect and max_effect across years have the same sign.
    """
    totals = [F.sum("y").alias("y"), F.sum("yhat").alias("yhat")]
    effect = F.try_divide("y", "yhat") - 1
    return (
        fitted.groupBy("ds")
        .agg(*totals)
        .groupBy(F.month("ds").alias("month"), F.day("ds").alias("day"))
        .agg(
            F.count("*").alias("years"),
            *totals,
            F.min(effect).alias("min_effect"),
            F.max(effect).alias("max_effect"),
        )
        .withColumn("effect", effect)
    )


def compute_forecast_drift(
    models: DataFrame, keys: Sequence[str], horizon_days: int = 28
) -> DataFrame:
    """Measure how much each packed model's forecast differs from the previous cutoff's over `horizon_days`."""
    cutoff_window = Window.partitionBy(*keys).orderBy("cutoff")
    pair_keys = [*keys, "cutoff", "previous_cutoff"]
    model_pairs = (
        models.withColumn("previous_cutoff", F.lag("cutoff").over(cutoff_window))
        .withColumn("previous", F.lag("model").over(cutoff_window))
        .filter(F.col("previous_cutoff").isNotNull())
        .select(*pair_keys, F.explode(F.array("model", "previous")).alias("model"))
        .withColumn(
            "ds",
            F.explode(
                day_range(F.date_add("cutoff", 1), F.date_add("cutoff", horizon_days))
            ),
        )
    )
    return (
        with_point_forecast(model_pairs)
        .groupBy(*pair_keys, "ds")
        .agg((F.max("yhat") - F.min("yhat")).alias("change"))
        .groupBy(*pair_keys)
        .agg(
            F.avg("change").alias("mean_abs_change"),
            F.max("change").alias("max_abs_change"),
        )
    )


def select_best_models(
    models: DataFrame, test_series: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Select the packed model with the lowest mean absolute error per series; ties go to the latest cutoff."""
    # Join the test data as one date-sorted array so that identical models get identical errors.
    test_arrays = test_series.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("ds", "y"))).alias("days")
    )
    candidates = models.join(test_arrays, list(keys)).select(
        *models.columns, F.inline("days")
    )
    sort_key = F.struct(
        "mae", -F.unix_date("cutoff"), "cutoff", "model_id", "test_days"
    )
    return (
        with_point_forecast(candidates)
        .groupBy(*keys, "cutoff", "model_id")
        .agg(
            F.avg(F.abs(F.col("yhat") - F.col("y"))).alias("mae"),
            F.count("*").alias("test_days"),
        )
        .groupBy(*keys)
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("candidates"))
        .select(
            *keys,
            "best.model_id",
            "best.cutoff",
            "best.mae",
            "candidates",
            "best.test_days",
        )
    )
