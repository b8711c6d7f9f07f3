"""Refit models at historical cutoffs and evaluate them on holdout data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashcast.forecasting.fit import (
    CHANGEPOINT_PRIOR_SCALE,
    Trial,
    fit_models,
    fit_trials,
    filter_fitted_models,
)
from crashcast.forecasting.predict import (
    pack_models,
    with_forecast,
    with_point_forecast,
)
from crashcast.functions.dates import day_range
from crashcast.operators.joins import broadcast_if_small, lookup
from crashcast.operators.partitioning import repartition_by
from crashcast.schedule import DayLike, as_day
from crashcast.session import materialize

MIN_TRAINING_DAYS = 60
CHANGEPOINT_PRIOR_GRID = {
    "stiff": 0.005,
    "default": CHANGEPOINT_PRIOR_SCALE,
    "loose": 0.5,
}
# Each packed model is smaller than 1 KB.
_MAX_BROADCAST_MODELS = 50_000


def fit_each_cutoff(
    series: DataFrame,
    first_cutoff: DayLike,
    last_cutoff: DayLike,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Fit one model per series and cutoff in the inclusive range, each on the observations up to that cutoff."""
    cutoffs = day_range(
        F.greatest("ds", F.lit(as_day(first_cutoff))), F.lit(as_day(last_cutoff))
    )
    return fit_models(
        repartition_by(
            series.withColumn("cutoff", F.explode(cutoffs)), *keys, "cutoff"
        ),
        [*keys, "cutoff"],
    )


def _build_holdout_set(
    observations: DataFrame,
    keys: Sequence[str],
    trials: Sequence[Trial],
    horizon_days: int,
) -> DataFrame:
    """Join each trial's packed model to the `horizon_days` of observations after its cutoff.

    Trials with too little training data are skipped. Observations are materialized once and
    filtered to each series' most recent days before being joined to the packed models.
    """
    observations = materialize(observations)
    fitted_models = filter_fitted_models(
        fit_trials(observations, keys, trials, MIN_TRAINING_DAYS)
    )
    models = broadcast_if_small(
        pack_models(fitted_models, *keys, "trial", F.col("trained_to").alias("cutoff")),
        _MAX_BROADCAST_MODELS,
    )
    # Trial 0 has the shortest holdout, so any series with a fitted model has one for trial 0.
    latest_cutoffs = models.filter(F.col("trial") == 0).select(*keys, "cutoff")
    lookback_days = (
        max(trial.held_out_days for trial in trials) - trials[0].held_out_days
    )
    recent = lookup(observations, latest_cutoffs, keys, "inner").filter(
        F.datediff("cutoff", "ds") < lookback_days
    )
    return lookup(recent.drop("cutoff"), models, keys, "inner").filter(
        F.datediff("ds", "cutoff").between(1, horizon_days)
    )


def backtest_rolling_origin(
    observations: DataFrame, keys: Sequence[str], num_folds: int = 4, fold_days: int = 7
) -> DataFrame:
    """Forecast each series' last `num_folds` periods of `fold_days` days, training each fold on the preceding data.

    Return the holdout observations with their cutoff and forecast.
    """
    holdout = _build_holdout_set(
        observations,
        keys,
        [Trial(fold_days * fold) for fold in range(1, num_folds + 1)],
        fold_days,
    )
    return with_forecast(holdout.drop("trial"))


def compute_accuracy_by_horizon(
    backtest_results: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute bias, MAE and interval coverage per forecast horizon from `backtest_rolling_origin` results.

    Series are weighted equally regardless of observation count, so a large series cannot dominate the metrics.
    """
    error = F.col("yhat") - F.col("y")
    is_covered = F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper"))
    metrics = {"bias": error, "mae": F.abs(error), "coverage": is_covered.cast("int")}
    return (
        backtest_results.groupBy(*keys, F.datediff("ds", "cutoff").alias("days_ahead"))
        .agg(*[F.avg(metric).alias(name) for name, metric in metrics.items()])
        .groupBy("days_ahead")
        .agg(
            F.count("*").alias("series"), *[F.avg(name).alias(name) for name in metrics]
        )
    )


def compare_changepoint_priors(
    observations: DataFrame,
    keys: Sequence[str],
    candidates: Mapping[str, float] = CHANGEPOINT_PRIOR_GRID,
    held_out_days: int = 28,
) -> DataFrame:
    """Compute holdout MAE per series and changepoint prior scale, and flag each series' best scale.

    Ties are broken in favour of the smaller scale.
    """
    names = sorted(candidates, key=candidates.get)
    holdout = _build_holdout_set(
        observations,
        keys,
        [Trial(held_out_days, candidates[name]) for name in names],
        held_out_days,
    )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("mae", "trial"))
    return (
        with_point_forecast(holdout)
        .groupBy(*keys, "trial")
        .agg(
            F.count("*").alias("held_out"),
            F.avg(F.abs(F.col("yhat") - F.col("y"))).alias("mae"),
        )
        .select(
            *keys,
            F.get(F.lit(names), "trial").alias("candidate"),
            "held_out",
            "mae",
            (rank == 1).alias("chosen"),
        )
    )
