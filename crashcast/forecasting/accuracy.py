"""Evaluate published zip-code forecasts against actuals.

`forecasts` always has one row per zip_code and ds, so each zip code's window partition is bounded by the
number of dates. Collisions are aggregated by zip code and day before being joined to the forecasts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashcast.functions.dates import is_on_days
from crashcast.operators.dashboard import daily_collisions
from crashcast.operators.days import distinct_days
from crashcast.schedule import DayLike, as_day

ZIP_DAY_KEYS = ["zip_code", "ds"]
ERROR_PERCENTILES = (1, 10, 50, 90, 99)
# The reciprocal of the quantile sketch's maximum relative rank error.
_QUANTILE_ACCURACY = 2000
_DAYS_PER_WEEK = 7


def get_actuals(
    forecasts: DataFrame, crashes: DataFrame, lag_days: Sequence[int] = (0,)
) -> DataFrame:
    """Count distinct collisions per zip code and day, only for dates `lag_days` before a forecast date.

    The dates are collected first so that the crashes scan can skip the rest of the history.
    """
    lagged_date = F.explode(F.array(*[F.date_sub("ds", lag) for lag in lag_days]))
    date_filter = is_on_days(
        "crash_date", distinct_days(forecasts.select(lagged_date.alias("day")), "day")
    )
    return daily_collisions(
        crashes.filter(F.col("zip_code").isNotNull() & date_filter), ["zip_code"]
    )


def with_actual(forecasts: DataFrame, crashes: DataFrame) -> DataFrame:
    """Add an `actual` column with the distinct collision count for each zip code and day, defaulting to 0."""
    joined = forecasts.join(get_actuals(forecasts, crashes), ZIP_DAY_KEYS, "left")
    return joined.withColumn("actual", F.zeroifnull("crashes")).drop("crashes")


def compute_monthly_accuracy(forecasts: DataFrame, crashes: DataFrame) -> DataFrame:
    """Compute MAE, RMSE, interval coverage and the weekly seasonal naive MAE per zip code and month."""
    # Each count is both the actual for its own date and the naive forecast for one week later.
    lags = {"actual": 0, "naive": _DAYS_PER_WEEK}
    counts = (
        get_actuals(forecasts, crashes, list(lags.values()))
        .withColumn("lag", F.explode(F.lit(list(lags.values()))))
        .groupBy("zip_code", F.date_add("ds", "lag").alias("ds"))
        .agg(
            *[
                F.sum(F.when(F.col("lag") == lag, F.col("crashes"))).alias(name)
                for name, lag in lags.items()
            ]
        )
    )
    joined = forecasts.join(counts, ZIP_DAY_KEYS, "left").fillna(0, list(lags))
    actual = F.col("actual")
    error = actual - F.col("yhat")
    return joined.groupBy("zip_code", F.trunc("ds", "month").alias("month")).agg(
        F.count("*").alias("days"),
        F.sum(actual).alias("actual_total"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(
            actual.between(F.col("yhat_lower"), F.col("yhat_upper")).cast("int")
        ).alias("coverage"),
        F.avg(F.abs(actual - F.col("naive"))).alias("naive_mae"),
    )


def find_breach_streaks(forecasts: DataFrame, crashes: DataFrame) -> DataFrame:
    """Find streaks of consecutive days on which a zip code's actuals stayed above or below the prediction interval."""
    upper_excess = F.col("actual") - F.col("yhat_upper")
    lower_excess = F.col("yhat_lower") - F.col("actual")
    breaches = (
        with_actual(forecasts, crashes)
        .withColumn(
            "direction",
            F.when(upper_excess > 0, "above").when(lower_excess > 0, "below"),
        )
        .filter(F.col("direction").isNotNull())
    )
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_id = F.date_sub(
        "ds",
        F.row_number().over(Window.partitionBy("zip_code", "direction").orderBy("ds")),
    )
    return (
        breaches.withColumn("run", streak_id)
        .groupBy("zip_code", "direction", "run")
        .agg(
            F.min("ds").alias("start_ds"),
            F.max("ds").alias("end_ds"),
            F.count("*").alias("days"),
            F.sum("actual").alias("actual_total"),
            F.max(F.when(upper_excess > 0, upper_excess).otherwise(lower_excess)).alias(
                "worst_excess"
            ),
        )
        .select(
            "zip_code",
            "start_ds",
            "end_ds",
            "direction",
            "days",
            "actual_total",
            "worst_excess",
        )
    )


def compute_error_quantiles(
    forecasts: DataFrame,
    crashes: DataFrame,
    percentiles: Sequence[int] = ERROR_PERCENTILES,
) -> DataFrame:
    """Estimate monthly percentiles of actual minus forecast across all zip codes, using a mergeable sketch."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        F.col("actual") - F.col("yhat"), probabilities, _QUANTILE_ACCURACY
    )
    return (
        with_actual(forecasts, crashes)
        .groupBy(F.trunc("ds", "month").alias("month"))
        .agg(F.count("*").alias("forecasts"), quantiles.alias("errors"))
        .select("month", "forecasts", F.posexplode("errors").alias("index", "error"))
        .select(
            "month",
            F.get(F.lit(list(percentiles)), "index").alias("percentile"),
            "forecasts",
            "error",
        )
    )


def calibrated(
    forecasts: DataFrame,
    crashes: DataFrame,
    calibration_end: DayLike,
    coverage_pct: int = 80,
) -> DataFrame:
    """Return forecasts after `calibration_end` with split-conformal prediction intervals.

    Each zip code is calibrated on its errors up to that date. Bounds are null if too few exist to guarantee coverage.
    """
    is_calibration = F.col("ds") <= as_day(calibration_end)
    rank_window = Window.partitionBy("zip_code").orderBy(is_calibration.desc(), "error")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    quantile_rank = F.ceil((F.col("past_days") + 1) * coverage_pct / 100)
    yhat = F.col("yhat")
    half_width = F.col("half_width")
    return (
        with_actual(forecasts, crashes)
        .withColumn("error", F.abs(F.col("actual") - yhat))
        .withColumns(
            {
                "rank": F.row_number().over(rank_window),
                "past_days": F.count_if(is_calibration).over(full_window),
            }
        )
        .withColumn(
            "half_width",
            F.max(
                F.when(
                    is_calibration & (F.col("rank") == quantile_rank), F.col("error")
                )
            ).over(full_window),
        )
        .filter(~is_calibration)
        .select(
            *ZIP_DAY_KEYS,
            "past_days",
            "half_width",
            "yhat",
            (yhat - half_width).alias("yhat_lower"),
            (yhat + half_width).alias("yhat_upper"),
            (F.col("error") <= half_width).alias("covered"),
        )
    )


def reconciled(forecasts: DataFrame, city_predictions: DataFrame) -> DataFrame:
    """Scale each day's zip-code forecasts so that they sum to the citywide forecast."""
    weight = F.greatest("yhat", F.lit(0.0))
    city_daily = city_predictions.groupBy("ds").agg(F.avg("yhat").alias("city_yhat"))
    # Small enough to broadcast: one row per date.
    daily_totals = F.broadcast(
        forecasts.groupBy("ds")
        .agg(F.sum(weight).alias("total"))
        .join(city_daily, "ds", "left")
    )
    reconciled_yhat = F.try_divide(F.col("city_yhat") * weight, "total")
    return forecasts.join(daily_totals, "ds").select(
        *ZIP_DAY_KEYS, "yhat", "city_yhat", reconciled_yhat.alias("reconciled")
    )
