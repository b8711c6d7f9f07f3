"""Fit one trend and seasonality model per series, in parallel.

Spark aggregates the observations into one row of sufficient statistics per series and day.
The size of each group is therefore bounded by the number of dates, regardless of input volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from crashcast.forecasting.posterior import fit_map_estimate
from crashcast.functions.model_form import (
    MAX_CHANGEPOINTS,
    WEEK_DAYS,
    WEEKLY_PAIRS,
    YEAR_DAYS,
    YEARLY_PAIRS,
)
from crashcast.operators.partitioning import repartition_by
from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Scales of the zero-centred priors: normal for the linear trend and seasonality, Laplace for changepoints.
TREND_PRIOR_SCALE = 5.0
SEASONALITY_PRIOR_SCALE = 10.0
CHANGEPOINT_PRIOR_SCALE = 0.05

# Candidate changepoints are placed at evenly spaced observations in this initial percentage of the history.
CHANGEPOINT_RANGE_PERCENT = 80

# A seasonal component is fitted only when the history spans at least two of its periods.
WEEKLY_MIN_SPAN = 14
YEARLY_MIN_SPAN = 730

OK = "ok"
TOO_SHORT = "too_short"
NOT_CONVERGED = "not_converged"

MODEL_SCHEMA = """
    observations BIGINT, observed_days BIGINT, status STRING, t0 DATE, span_days INT, y_scale DOUBLE,
    k DOUBLE, m DOUBLE, sigma DOUBLE, changepoints ARRAY<DOUBLE>, delta ARRAY<DOUBLE>,
    beta_weekly ARRAY<DOUBLE>, beta_yearly ARRAY<DOUBLE>, history_dates ARRAY<DATE>"""


class Trial(NamedTuple):
    """A training configuration: the number of trailing days to hold out and the changepoint prior scale."""

    held_out_days: int = 0
    bend_scale: float = CHANGEPOINT_PRIOR_SCALE


def fit_models(
    series: DataFrame,
    keys: Sequence[str] = (),
    bend_scale: float = CHANGEPOINT_PRIOR_SCALE,
) -> DataFrame:
    """Fit models to rows of (keys, ds, y) and return one `MODEL_SCHEMA` row per series.

    Dates may be duplicated or missing, and rows with a null ds or y are skipped. A series with fewer
    than two distinct days gets the status too_short and null coefficients, so it cannot fail the job.
    If the solver reaches its iteration limit, the best coefficients are returned with the status not_converged.
    """
    return fit_trials(series, keys, [Trial(bend_scale=bend_scale)]).drop(
        "trial", "trained_to"
    )


def fit_trials(
    series: DataFrame, keys: Sequence[str], trials: Sequence[Trial], min_days: int = 2
) -> DataFrame:
    """Fit each trial as in `fit_models`, adding the trial index and trained_to, the inclusive training cutoff."""
    key_fields = [StructField(key, series.schema[key].dataType) for key in keys]
    schema = StructType(
        [
            *key_fields,
            *StructType.fromDDL(f"trial INT, trained_to DATE, {MODEL_SCHEMA}"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group):
        sorted_stats = group.sort_by("ds")
        key_values = {key: group[key][0].as_py() for key in keys}
        models = [
            {**key_values, "trial": index, **_fit_trial(sorted_stats, trial, min_days)}
            for index, trial in enumerate(trials)
        ]
        return pa.Table.from_pylist(models, arrow_schema)

    daily_stats = _aggregate_daily_stats(series, keys)
    return (
        (
            repartition_by(daily_stats, *keys)
            if keys and len(trials) > 1
            else daily_stats
        )
        .groupBy(*keys)
        .applyInArrow(fit_group, schema)
    )


def filter_fitted_models(models: DataFrame) -> DataFrame:
    """Return only the models that have coefficients."""
    return models.where(F.col("t0").isNotNull())


def _aggregate_daily_stats(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate observations into sufficient statistics per series and day."""
    y = F.col("y").cast("double")
    return (
        series.where(F.col("ds").isNotNull() & y.isNotNull() & ~F.isnan(y))
        .groupBy(*keys, "ds")
        .agg(
            F.count("*").alias("count"),
            F.avg(y).alias("mean"),
            F.var_pop(y).alias("variance"),
            F.max(F.abs(y)).alias("peak"),
        )
    )


def _fit_trial(daily_stats: pa.Table, trial: Trial, min_days: int) -> dict:
    epoch_days = daily_stats["ds"].to_numpy().astype("int64")
    trained_to = int(epoch_days[-1]) - trial.held_out_days
    train_stats = daily_stats.slice(
        0, np.searchsorted(epoch_days, trained_to, side="right")
    )
    metadata = {
        "trained_to": trained_to,
        "observations": train_stats["count"].to_numpy().sum(),
        "observed_days": len(train_stats),
    }
    if len(train_stats) < max(min_days, 2):
        return {**metadata, "status": TOO_SHORT}
    return {**metadata, **_fit_daily_stats(train_stats, trial.bend_scale)}


def _fit_daily_stats(daily_stats: pa.Table, bend_scale: float) -> dict:
    dates, counts, means, variances = (
        daily_stats[name].to_numpy() for name in ("ds", "count", "mean", "variance")
    )
    epoch_days = dates.astype("int64")
    span_days = int(epoch_days[-1] - epoch_days[0])
    t = (epoch_days - epoch_days[0]) / span_days
    y_scale = daily_stats["peak"].to_numpy().max() or 1.0

    changepoints = t[_select_changepoint_indices(counts)]
    has_weekly = span_days >= WEEKLY_MIN_SPAN and np.diff(epoch_days).min() < WEEK_DAYS
    feature_blocks = [
        np.column_stack([t, np.ones_like(t)]),
        np.maximum(t[:, None] - changepoints, 0.0),
        _build_fourier_features(
            epoch_days, WEEK_DAYS, WEEKLY_PAIRS if has_weekly else 0
        ),
        _build_fourier_features(
            epoch_days, YEAR_DAYS, YEARLY_PAIRS if span_days >= YEARLY_MIN_SPAN else 0
        ),
    ]
    block_widths = [block.shape[1] for block in feature_blocks]
    within_day_sse = counts @ variances / y_scale**2
    if within_day_sse == 0 and np.ptp(means) == 0:
        # Fit only the intercept: without noise, the priors would spread a constant across the seasonal terms.
        coefs = np.zeros(sum(block_widths))
        sigma = 0.0
        converged = True
        coefs[1] = means[0] / y_scale
    else:
        prior_scales = np.repeat(
            [
                TREND_PRIOR_SCALE,
                bend_scale,
                SEASONALITY_PRIOR_SCALE,
                SEASONALITY_PRIOR_SCALE,
            ],
            block_widths,
        )
        is_laplace = np.repeat([False, True, False, False], block_widths)
        coefs, sigma, converged = fit_map_estimate(
            np.hstack(feature_blocks),
            means / y_scale,
            counts,
            within_day_sse,
            prior_scales,
            is_laplace,
        )
    (k, m), delta, beta_weekly, beta_yearly = np.split(
        coefs, np.cumsum(block_widths)[:-1]
    )
    return {
        "status": OK if converged else NOT_CONVERGED,
        "t0": daily_stats["ds"][0],
        "span_days": span_days,
        "y_scale": y_scale,
        "k": k,
        "m": m,
        "sigma": sigma,
        "changepoints": changepoints,
        "delta": delta,
        "beta_weekly": beta_weekly,
        "beta_yearly": beta_yearly,
        "history_dates": epoch_days.tolist(),
    }


def _select_changepoint_indices(counts: np.ndarray) -> np.ndarray:
    """Return the day index of each candidate changepoint, spacing them evenly by observation count."""
    last_position = int(counts.sum()) * CHANGEPOINT_RANGE_PERCENT // 100 - 1
    num_changepoints = max(0, min(MAX_CHANGEPOINTS, last_position))
    positions = np.rint(
        np.arange(1, num_changepoints + 1) * last_position / max(num_changepoints, 1)
    )
    return np.searchsorted(np.cumsum(counts), positions, side="right")


def _build_fourier_features(
    epoch_days: np.ndarray, period: float, fourier_order: int
) -> np.ndarray:
    """Build alternating sin and cos columns. Higher harmonics are computed as powers of the first for speed."""
    fundamental = np.exp(2j * np.pi / period * (epoch_days % period))
    harmonics = np.cumprod(
        np.broadcast_to(fundamental, (fourier_order, len(epoch_days))), axis=0
    )
    return (
        np.stack([harmonics.imag, harmonics.real], axis=1)
        .reshape(2 * fourier_order, len(epoch_days))
        .T
    )
