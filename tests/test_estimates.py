"""Validate estimates against exact counts, Monte Carlo simulation and a reference regression."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from crashcast.forecasting.pooled import forecast_pooled
from crashcast.operators.sketches import daily_sketches, range_estimate
from crashcast.plans import accuracy, accuracy_sql, dashboard, dashboard_sql, models
from tests.awkward_tables import write_edge_case_tables
from tests.builders import add_table_file, day, make_df, person, make_saved_model
from tests.comparison import run_sql

CUTOFF = day("2025-06-01")
ZIP_SERIES_SCHEMA = "zip_code STRING, ds DATE, y BIGINT"


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, spark, sample_dir, tmp_path) -> str:
    return sample_dir if request.param == "sample" else write_edge_case_tables(tmp_path)


def test_sketches_are_close_to_exact_counts(spark, data_dir):
    estimates = {
        row[:2]: row[2:]
        for row in dashboard.approx_distinct_collisions(spark, data_dir).collect()
    }
    _, exact = run_sql(data_dir, dashboard_sql.EXACT_COLLISIONS_PER_PERIOD)
    assert len(estimates) == len(exact)
    for grain, period, n_people, n_crashes in exact:
        assert estimates[grain, period] == (
            n_people,
            pytest.approx(n_crashes, rel=0.03, abs=1),
        )


def test_range_estimate_deduplicates_ids_across_days(spark):
    people = [person(n, n % 2, f"2025-06-0{n}") for n in range(1, 6)] + [
        person(9, None),
        person(9, 9, None),
    ]
    estimate = range_estimate(
        daily_sketches(make_df(spark, "person", people)), "2025-06-01", "2025-06-04"
    )
    assert tuple(estimate.first()) == (4, 2)


def test_error_quantiles_are_within_rank_tolerance(spark, data_dir):
    errors = defaultdict(list)
    for ds, error in run_sql(
        data_dir,
        f"SELECT ds, actual - yhat FROM ({accuracy_sql.FORECASTS_WITH_ACTUALS})",
    )[1]:
        errors[ds.replace(day=1)].append(error)
    rows = accuracy.approx_error_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (month, p) for month in sorted(errors) for p in (1, 10, 50, 90, 99)
    ]
    for month, percentile, n, error in rows:
        assert n == len(errors[month]) and error in errors[month]
        assert (
            sum(other < error for other in errors[month])
            <= (percentile / 100 + 0.005) * n + 1
        )
        assert (
            sum(other <= error for other in errors[month])
            >= (percentile / 100 - 0.005) * n - 1
        )


def test_long_range_intervals_match_monte_carlo_simulation(spark, tmp_path):
    model_params = [
        (0.1, [0.08, -0.04]),
        (1e-5, [0.5, 0.1]),
        (0.3, []),
        (0.05, [0.0, 0.0]),
        (0.01, [0.2] * 25),
        (0.0, [0.3]),
    ]
    saved_models = [
        make_saved_model(
            n, str(n), sigma=sigma, delta=delta, changepoints=[0.5] * len(delta)
        )
        for n, (sigma, delta) in enumerate(model_params)
    ]
    rows = models.long_range_intervals(
        spark, add_table_file(tmp_path, "saved_models", saved_models)
    ).collect()
    assert len(rows) == 5 * len(model_params)
    rng, n_draws = np.random.default_rng(4), 10_000
    for row in rows:
        sigma, delta = model_params[int(row.zip_code)]
        assert row.ds == day("2025-04-21") + timedelta(days=row.horizon)
        scaled_horizon = row.horizon / 20
        draw_ids = np.repeat(
            np.arange(n_draws), rng.poisson(len(delta) * scaled_horizon, n_draws)
        )
        trend_shifts = rng.laplace(
            0, np.abs(delta or [0]).mean(), len(draw_ids)
        ) * rng.uniform(0, scaled_horizon, len(draw_ids))
        outcomes = row.yhat + 10 * (
            rng.normal(0, sigma, n_draws) + np.bincount(draw_ids, trend_shifts, n_draws)
        )
        for bound, quantile in ((row.yhat_lower, 0.1), (row.yhat_upper, 0.9)):
            assert (
                np.mean(outcomes < bound - 1e-9) - 0.012
                < quantile
                < np.mean(outcomes <= bound + 1e-9) + 0.012
            )


def test_pooled_model_matches_poisson_regression_on_all_days(spark):
    rng = np.random.default_rng(5)
    lengths = {"001": 500, "002": 90, "003": 90, " ": 3}
    observations = [
        (
            zip_code,
            CUTOFF - timedelta(days=lag),
            int(rng.poisson(0.3 + lag % 7 / 5)) + (lag == length - 1),
        )
        for zip_code, length in lengths.items()
        for lag in range(length)
    ]

    def encode_features(zip_code, ds):
        return np.r_[
            np.eye(4)[list(lengths).index(zip_code)],
            np.eye(7)[ds.weekday()][1:],
            np.eye(12)[ds.month - 1][1:],
        ]

    x = np.array([encode_features(zip_code, ds) for zip_code, ds, _ in observations])
    y = np.array([row[2] for row in observations])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        mean = np.exp(x @ weights)
        weights += np.linalg.solve(x.T @ (x * mean[:, None]), x.T @ (y - mean))

    series = make_df(spark, ZIP_SERIES_SCHEMA, [row for row in observations if row[2]])
    rows = forecast_pooled(series, ["zip_code"], CUTOFF).collect()
    next_week = [CUTOFF + timedelta(days=horizon) for horizon in range(1, 8)]
    assert sorted(row[:2] for row in rows) == [
        (zip_code, ds) for zip_code in sorted(lengths) for ds in next_week
    ]
    for row in rows:
        assert row.yhat == pytest.approx(
            np.exp(encode_features(row.zip_code, row.ds) @ weights), rel=1e-8
        )


def test_pooled_forecast_is_null_for_unseen_weekday(spark):
    series = make_df(spark, ZIP_SERIES_SCHEMA, [("001", day("2025-06-10"), 4)])
    forecasts = {
        row.ds.day: row.yhat
        for row in forecast_pooled(series, ["zip_code"], "2025-06-11").collect()
    }
    assert forecasts == {
        12: None,
        13: None,
        14: None,
        15: None,
        16: None,
        17: pytest.approx(4),
        18: 0,
    }
    assert forecast_pooled(series.limit(0), ["zip_code"], CUTOFF).isEmpty()
