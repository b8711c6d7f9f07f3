from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashcast.forecasting import pooled, posterior
from crashcast.forecasting.fit import fit_models
from crashcast.forecasting.predict import (
    explode_forecast_dates,
    forecast_next_day,
    pack_models,
    with_forecast,
)
from tests.builders import day, make_df, make_saved_model
from tests.slow_model import ReferenceModel

START = day("2022-01-01")


def dated(values, step=1):
    return [
        (START + timedelta(days=index * step), float(value))
        for index, value in enumerate(values)
    ]


def make_synthetic_series(noise_sd: float, n_days: int = 1061):
    i = np.arange(n_days)
    signal = (
        290 - 0.03 * i - 0.03 * np.maximum(i - 500, 0) + 18 * np.sin(2 * np.pi * i / 7)
    )
    return dated(
        signal
        - 15 * np.cos(2 * np.pi * i / 365.25)
        + np.random.default_rng(1).normal(0, noise_sd, n_days)
    )


def fit(spark, series: dict):
    rows = [
        (name, ds, y) for name, observations in series.items() for ds, y in observations
    ]
    return fit_models(make_df(spark, "name STRING, ds DATE, y DOUBLE", rows), ["name"])


def next_days(spark, series: dict) -> dict:
    return {
        row.name: row
        for row in forecast_next_day(fit(spark, series), "name", "status").collect()
    }


def predict_in_sample(spark, observations):
    dates_df = explode_forecast_dates(
        pack_models(fit(spark, {"only": observations}), "history_dates"), periods=0
    )
    return with_forecast(dates_df).orderBy("ds").collect()


def test_fits_match_brute_force_solver(spark):
    rng, i = np.random.default_rng(2), np.arange(200)
    series = {
        "seasonal": make_synthetic_series(22),
        "sparse counts": [pair for pair in dated(rng.poisson(0.4, 900)) if pair[1]],
        "repeated days": dated(rng.poisson(30, 70)) + dated(rng.poisson(50, 3)) * 40,
        "step": dated(np.where(i < 120, 20, 90) + rng.normal(0, 2, 200)),
        "zigzag": dated(100 + 20 * np.abs(i % 40 - 20) / 20 + rng.normal(0, 0.2, 200)),
        "spike": dated(np.where(i == 199, 5000, rng.poisson(10, 200))),
        "negative": dated(-50 - i + rng.normal(0, 5, 200)),
        "weekly samples": dated(rng.poisson(40, 110), step=7),
        "straight line": dated(3 + i),
    }
    for name, row in next_days(spark, series).items():
        ReferenceModel(series[name]).assert_agrees(row)


def test_recovers_noiseless_synthetic_series(spark):
    observations = make_synthetic_series(0)
    fitted = [row.yhat for row in predict_in_sample(spark, observations)]
    np.testing.assert_allclose(fitted, [y for _, y in observations], atol=0.5)


def test_prediction_intervals_have_80_percent_coverage(spark):
    observations = make_synthetic_series(22)
    fitted = predict_in_sample(spark, observations)
    in_interval = [
        row.yhat_lower <= y <= row.yhat_upper
        for row, (_, y) in zip(fitted, observations)
    ]
    assert 0.76 < np.mean(in_interval) < 0.84


def test_degenerate_series_do_not_fail_or_affect_other_series(spark):
    constants = {
        "flat": dated([7] * 90),
        "zeros": dated([0] * 30),
        "few": dated([10**9] * 5, step=5),
    }
    too_short = {"one row": dated([4]), "one day": dated([4]) + dated([9])}
    too_short["nulls"] = dated([1]) + [(None, 2.0), (START, None)]
    short_series = {
        f"{n} rows": dated(np.arange(n) ** 2 % 7, step=3) for n in range(2, 30)
    }
    rows = next_days(
        spark,
        constants
        | too_short
        | short_series
        | {"normal": make_synthetic_series(22, 100)},
    )

    for name, observations in constants.items():
        assert rows[name].yhat == pytest.approx(observations[0][1], abs=0.01)
    for name in too_short:
        assert tuple(rows[name]) == (name, "too_short", None, None, None, None)
    for name in short_series:
        assert (
            -100
            < rows[name].yhat_lower
            <= rows[name].yhat
            <= rows[name].yhat_upper
            < 100
        )
    assert (
        rows["normal"]
        == next_days(spark, {"normal": make_synthetic_series(22, 100)[::-1]})["normal"]
    )


def test_seasonality_requires_two_periods_of_history(spark):
    series = {
        str(span): make_synthetic_series(5, span + 1) for span in (13, 14, 729, 730)
    } | {"weeks": dated(range(9), step=7)}
    coefficient_counts = {
        row.name: (len(row.beta_weekly), len(row.beta_yearly))
        for row in fit(spark, series).collect()
    }
    assert coefficient_counts == {
        "13": (0, 0),
        "14": (6, 0),
        "729": (6, 0),
        "730": (6, 20),
        "weeks": (0, 0),
    }


def test_fit_reports_non_convergence_without_affecting_other_series(spark, monkeypatch):
    monkeypatch.setattr(posterior, "_MAX_STEPS", 2)
    rows = next_days(
        spark, {"hard": make_synthetic_series(22), "flat": dated([7] * 90)}
    )
    assert {name: row.status for name, row in rows.items()} == {
        "hard": "not_converged",
        "flat": "ok",
    }
    assert 150 < rows["hard"].yhat < 350


@pytest.mark.parametrize(("sweeps", "warned"), [(1, True), (20_000, False)])
def test_pooled_fit_warns_on_non_convergence(
    spark, monkeypatch, caplog, sweeps, warned
):
    monkeypatch.setattr(pooled, "_MAX_SWEEPS", sweeps)
    series = make_df(
        spark,
        "name STRING, ds DATE, y BIGINT",
        [("a", ds, int(y)) for ds, y in make_synthetic_series(5, 100)],
    )
    assert pooled.forecast_pooled(series, ["name"], "2022-04-10").count() == 7
    assert ("still moving" in caplog.text) == warned


def test_empty_input_returns_no_models(spark):
    assert fit_models(make_df(spark, "ds DATE, y BIGINT", [])).isEmpty()


@pytest.mark.parametrize("periods", [0, 1, 3])
def test_future_dates_start_after_history(spark, periods):
    dates_df = explode_forecast_dates(
        make_df(spark, "saved_models", [make_saved_model(1, "001")]), periods
    )
    assert dates_df.filter(~F.col("is_future")).count() == 3
    assert [row.ds.day for row in dates_df.filter("is_future").collect()] == [
        22,
        23,
        24,
    ][:periods]
