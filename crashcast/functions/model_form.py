"""The trend-and-seasonality model as column expressions.

A forecast is a piecewise-linear trend plus weekly and yearly Fourier terms (Taylor and Letham,
"Forecasting at Scale", 2018). The expressions read the columns `model`, a struct of COEFFICIENTS,
and `ds`. The three components also read the `time_features` columns, which are computed once per row.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

COEFFICIENTS = (
    "t0",
    "span_days",
    "y_scale",
    "k",
    "m",
    "sigma",
    "changepoints",
    "delta",
    "beta_weekly",
    "beta_yearly",
)

# Dimensions of a full model: trend changepoints, and Fourier order (sine/cosine pairs) for each period.
MAX_CHANGEPOINTS = 25
WEEK_DAYS, WEEKLY_PAIRS = 7.0, 3
YEAR_DAYS, YEARLY_PAIRS = 365.25, 10

# The 90th percentile of the standard normal distribution, which gives an 80% prediction interval.
INTERVAL_Z_SCORE = 1.2815515655446004


def coefficients_struct() -> Column:
    """Pack the coefficient columns into the model struct."""
    return F.struct(*COEFFICIENTS)


def model_time() -> Column:
    """Return scaled time: 0 on the first day of the training history and 1 on the last."""
    return F.datediff("ds", "model.t0") / F.col("model.span_days")


def scaled_horizon() -> Column:
    """Return the scaled time since the end of the training history; 0 for earlier dates."""
    return F.greatest(model_time() - 1, F.lit(0.0))


def time_features() -> dict[str, Column]:
    """Return scaled time and the weekly and yearly phase angles, in radians."""
    week, year = (
        F.pmod(F.unix_date("ds"), F.lit(period)) * (2 * math.pi / period)
        for period in (WEEK_DAYS, YEAR_DAYS)
    )
    return {"model_time": model_time(), "week_angle": week, "year_angle": year}


def trend() -> Column:
    """Return the piecewise-linear trend, whose slope changes by `delta` at each of the `changepoints`."""
    changepoint_sum = _build_unrolled_sum_sql(
        lambda j: f"get(model.delta, {j}) * greatest(model_time - get(model.changepoints, {j}), 0D)",
        "size(model.delta)",
        MAX_CHANGEPOINTS,
    )
    return F.expr(
        f"model.y_scale * (model.m + model.k * model_time + {changepoint_sum})"
    )


def weekly() -> Column:
    """Return the weekly seasonal component; 0 for a model without one."""
    return _seasonal_component("model.beta_weekly", "week_angle", WEEKLY_PAIRS)


def yearly() -> Column:
    """Return the yearly seasonal component; 0 for a model without one."""
    return _seasonal_component("model.beta_yearly", "year_angle", YEARLY_PAIRS)


def mean_abs_slope_change() -> Column:
    """Return the mean absolute slope change; 0 for a trend without changepoints."""
    total = _build_unrolled_sum_sql(
        lambda j: f"abs(get(model.delta, {j}))", "size(model.delta)", MAX_CHANGEPOINTS
    )
    return F.expr(f"{total} / greatest(size(model.delta), 1)")


def half_width() -> Column:
    """Return the half-width of the 80% prediction interval.

    Combines daily noise with trend uncertainty, assuming that future changepoints resemble past ones.
    """
    trend_variance = (
        2
        * F.size("model.delta")
        * mean_abs_slope_change() ** 2
        * scaled_horizon() ** 3
        / 3
    )
    return (
        INTERVAL_Z_SCORE
        * F.col("model.y_scale")
        * F.sqrt(F.col("model.sigma") ** 2 + trend_variance)
    )


def _seasonal_component(betas: str, angle: str, fourier_order: int) -> Column:
    def fourier_term(i: int | str) -> str:
        phase = f"({i} + 1) * {angle}"
        return f"get({betas}, 2 * {i}) * sin({phase}) + get({betas}, 2 * {i} + 1) * cos({phase})"

    return F.expr(
        f"model.y_scale * {_build_unrolled_sum_sql(fourier_term, f'shiftright(size({betas}), 1)', fourier_order)}"
    )


def _build_unrolled_sum_sql(
    term: Callable[[int | str], str], length: str, unroll_count: int
) -> str:
    """Build SQL that sums `term` over the indices below `length`.

    Spark interprets lambda functions, which is ten times slower than generated code. The first
    `unroll_count` terms, enough for a full model, are therefore unrolled, and only the rest use `aggregate`.
    """
    unrolled = " + ".join(
        f"coalesce({term(index)}, 0D)" for index in range(unroll_count)
    )
    remainder = f"aggregate(sequence({unroll_count}, {length} - 1), 0D, (total, i) -> total + {term('i')})"
    return f"({unrolled} + IF({length} > {unroll_count}, {remainder}, 0D))"
