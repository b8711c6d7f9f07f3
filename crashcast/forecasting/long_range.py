"""Prediction intervals for long horizons, where a few future trend changepoints dominate the daily noise.

Future changepoints follow a Poisson process and, like past ones, have Laplace-distributed magnitudes. Their sum is
far from normal when few are expected, but its characteristic function has a closed form. The intervals
are computed by inverting it (Gil-Pelaez, 1951), so they have no sampling noise and need no random seed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.forecasting.predict import with_forecast
from crashcast.functions.model_form import (
    INTERVAL_Z_SCORE,
    mean_abs_slope_change,
    scaled_horizon,
)
from crashcast.operators.partitioning import repartition_by
from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

HORIZONS = (1, 30, 90, 365, 730)
COVERAGE = 0.8

# The inversion integral uses the midpoint rule with these steps. Gaussian damping, equivalent to adding noise
# of _BLUR times the half-width, allows it to be truncated early and shifts the bounds by 0.1%.
_STEP, _STEPS, _BLUR = 0.5, 240, 0.03
_BISECTION_STEPS = 20


def forecast_long_range(
    models: DataFrame, keys: Sequence[str], horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return a forecast and 80% prediction interval per packed model and horizon, in days after its last_day."""

    @F.arrow_udf("double")
    def half_width_udf(
        sigma: pa.Array, rate: pa.Array, delta_scale: pa.Array, horizon: pa.Array
    ) -> pa.Array:
        return pa.array(
            _solve_interval_half_widths(
                *(
                    values.to_numpy(zero_copy_only=False)
                    for values in (sigma, rate, delta_scale, horizon)
                )
            )
        )

    future_df = repartition_by(models).withColumn(
        "horizon", F.explode(F.lit(list(horizons)))
    )
    future_df = future_df.select(
        *keys, "horizon", F.date_add("last_day", "horizon").alias("ds"), "model"
    )
    half_width = half_width_udf(
        F.col("model.sigma"),
        F.size("model.delta"),
        mean_abs_slope_change(),
        scaled_horizon(),
    )
    return with_forecast(future_df, F.col("model.y_scale") * half_width)


def _solve_interval_half_widths(
    sigma: np.ndarray, rate: np.ndarray, delta_scale: np.ndarray, horizon: np.ndarray
) -> np.ndarray:
    """Find interval half-widths by log-scale bisection between the noise-only half-width and Chebyshev's bound."""
    half_widths = INTERVAL_Z_SCORE * np.abs(sigma)
    has_trend_uncertainty = rate * delta_scale * horizon > 0
    sigma, expected_changepoints, shift_scale = (
        values[has_trend_uncertainty, None]
        for values in (sigma, rate * horizon, delta_scale * horizon)
    )
    high = np.sqrt(
        (sigma**2 + 2 * expected_changepoints * shift_scale**2 / 3) / (1 - COVERAGE)
    )
    low = np.maximum(half_widths[has_trend_uncertainty, None], 1e-12 * high)
    nodes = (np.arange(_STEPS) + 0.5) * _STEP
    kernel = (
        2 / np.pi * _STEP * np.sin(nodes) / nodes * np.exp(-((_BLUR * nodes) ** 2) / 2)
    )
    for _ in range(_BISECTION_STEPS):
        mid = np.sqrt(low * high)
        frequency = nodes / mid
        exponent = (
            expected_changepoints
            * (np.arctan(shift_scale * frequency) / (shift_scale * frequency) - 1)
            - (sigma * frequency) ** 2 / 2
        )
        meets_coverage = (np.exp(exponent) * kernel).sum(
            axis=1, keepdims=True
        ) >= COVERAGE
        low = np.where(meets_coverage, low, mid)
        high = np.where(meets_coverage, mid, high)
    half_widths[has_trend_uncertainty] = high[:, 0]
    return half_widths
