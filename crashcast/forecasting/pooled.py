"""A pooled Poisson model for many sparse series: mean = series factor x weekday factor x month factor.

Missing days are treated as zeros but never materialized. Series with the same start date have
the same exposure to weekdays and months, so Spark aggregates all series into two sums per date.
The 19 shared factors are fitted to those marginal totals, and each series factor then has a closed form.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.schedule import DayLike, as_day
from crashcast.session import collect_as_literal, register_pickle_by_value

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

_MAX_SWEEPS = 20_000


def forecast_pooled(
    series: DataFrame, keys: Sequence[str], cutoff: DayLike, days: int = 7
) -> DataFrame:
    """Forecast each series' daily mean for the next `days` days from rows of (keys, ds, y) up to the cutoff.

    The forecast is null for a weekday or month outside every series' history. Non-convergence is logged as a warning.
    """
    cutoff_date = as_day(cutoff)
    totals = series.groupBy(*keys).agg(
        F.min("ds").alias("first_day"), F.sum("y").alias("total")
    )
    daily_counts = series.select("ds", "y", F.lit(0).alias("total"))
    start_totals = totals.select(
        F.col("first_day").alias("ds"), F.lit(0).alias("y"), "total"
    )
    marginals = (
        daily_counts.union(start_totals)
        .groupBy("ds")
        .agg(F.sum("y").alias("y"), F.sum("total").alias("total"))
    )
    schema = "first_day DATE, ds DATE, share DOUBLE, converged BOOLEAN"
    ratios = collect_as_literal(
        marginals.groupBy().applyInArrow(
            lambda table: _compute_forecast_ratios(table, cutoff_date, days), schema
        )
    )
    if not ratios.filter(~F.col("converged")).isEmpty():
        log.warning(
            "the weekday and month factors were still moving after %d sweeps",
            _MAX_SWEEPS,
        )
    # Small enough to broadcast: a few rows per distinct series start date.
    forecasts = totals.join(F.broadcast(ratios), "first_day")
    return forecasts.select(
        *keys, "ds", (F.col("total") * F.col("share")).alias("yhat")
    )


def _compute_forecast_ratios(
    marginals: pa.Table, cutoff_date: date, days: int
) -> pa.Table:
    """Compute the ratio of the forecast mean to a series' historical total, per start date and forecast date."""
    dates, y, total = (marginals[name].to_numpy() for name in ("ds", "y", "total"))
    calendar = np.arange(dates.min(), np.datetime64(cutoff_date) + 1 + days)
    weekday = calendar.astype("int64") % 7
    month = calendar.astype("datetime64[M]").astype("int64") % 12
    past, future = slice(0, -days), slice(-days, None)
    day_offsets = (dates - dates.min()).astype("int64")
    counts, cohort_totals = (
        np.bincount(day_offsets, values, len(calendar) - days) for values in (y, total)
    )

    def compute_exposure(rates: np.ndarray) -> np.ndarray:
        return np.cumsum(rates[past][::-1])[::-1]

    # Iterative proportional fitting: scale each factor until its fitted total matches the observed total.
    rates = np.ones(len(calendar))
    for _ in range(_MAX_SWEEPS):
        prev_rates = rates
        for level in (weekday, month):
            fitted = rates[past] * np.cumsum(
                _safe_divide(cohort_totals, compute_exposure(rates))
            )
            rates = (
                rates
                * _safe_divide(
                    np.bincount(level[past], counts, 12),
                    np.bincount(level[past], fitted, 12),
                )[level]
            )
        if converged := np.allclose(rates, prev_rates, rtol=1e-12, atol=0):
            break

    has_history = np.isin(weekday[future], weekday[past]) & np.isin(
        month[future], month[past]
    )
    ratios = _safe_divide(
        rates[None, future], compute_exposure(rates)[day_offsets, None]
    )
    return pa.table(
        {
            "first_day": np.repeat(dates, days),
            "ds": np.tile(calendar[future], len(dates)),
            "share": pa.array(ratios.ravel(), mask=np.tile(~has_history, len(dates))),
            "converged": np.full(ratios.size, converged),
        }
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is not positive."""
    return np.where(
        denominator > 0, numerator / np.where(denominator > 0, denominator, 1.0), 0.0
    )
