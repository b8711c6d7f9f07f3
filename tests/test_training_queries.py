"""Test the model training queries against the brute-force reference solver."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from crashcast.plans import loading, training
from crashcast.plans.defaults import CUTOFF
from crashcast.schedule import days_between
from crashcast.sources.warehouse import Warehouse
from crashcast.streaming.follow import follow
from crashcast.streaming.scoring import ANSWERS_TABLE
from tests.builders import (
    add_table_file,
    make_crash,
    day,
    page,
    person,
    record,
    request,
    make_series_file,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.slow_model import ReferenceModel

RNG = np.random.default_rng(3)
LAST_OBSERVED = day("2025-05-29")
DAYS = [LAST_OBSERVED - timedelta(days=offset) for offset in range(150)]

CRASHES = [
    make_crash(1, str(ds), zip_code=zip_code)
    for ds in DAYS
    for zip_code in ("001", " 02")
    for _ in range(RNG.poisson(3))
]
CRASHES += [
    make_crash(None, str(LAST_OBSERVED), zip_code=""),
    make_crash(2, None, zip_code="009"),
    make_crash(3, "2025-03-01"),
]
CRASHES += [make_crash(4, "2025-06-02", zip_code="001")] * 50

LONG_SERIES = [
    (ds, int(RNG.poisson(40 + index // 3)))
    for index, ds in enumerate(DAYS)
    if index % 11 != 5
] + [(DAYS[2], 70)]
SHORT_SERIES = [(ds, int(RNG.poisson(9))) for ds in DAYS[:70]]


def counts(cutoff=CUTOFF, **filters):
    rows = [
        row
        for row in CRASHES
        if all(row.get(name) == value for name, value in filters.items())
    ]
    days = [row["crash_date"] for row in rows]
    return sorted(Counter(ds for ds in days if ds and ds <= cutoff).items())


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("tables")
    files = [
        make_series_file(1, LONG_SERIES),
        make_series_file(2, SHORT_SERIES),
        make_series_file(3, []),
    ]
    files.append(make_series_file(4, [(DAYS[0], 1), (DAYS[1], "")]))
    add_table_file(folder, "series_files", files)
    add_table_file(folder, "person", [person(1, 1)])
    requests = [
        request(n, '{"feature_1":"2025-6-3"}', zip_code)
        for n, zip_code in enumerate(["001", " 02", "", "02"])
    ]
    add_table_file(
        folder,
        "score_requests",
        [*requests, requests[0], request(4, '{"feature_1":"soon"}'), request(5, None)],
    )
    forecasts = [
        {"ds": day("2025-05-30"), "yhat": 1.0},
        {"ds": day("2025-05-01")},
        {"ds": None},
    ]
    add_table_file(folder, "predictions", forecasts * 2)
    add_table_file(
        folder,
        "feed_responses",
        [page("crashes", "2025-07-26", [record(9, "2025-07-26")] * 2 + [7])],
    )
    return add_table_file(folder, "crashes", CRASHES)


def test_publishes_forecast_for_day_after_last_observation(spark, data_dir):
    (row,) = training.train_and_publish(spark, data_dir).collect()
    assert (row.cutoff, row.ds) == (CUTOFF, day("2025-05-30"))
    ReferenceModel(counts()).assert_agrees(row)


def test_daily_run_loads_trains_and_replaces_only_forecast_day(spark, data_dir):
    (row,) = loading.daily_run(spark, data_dir).collect()
    assert tuple(row)[:5] == (CUTOFF, len(CRASHES) + 2, 1, 5, day("2025-05-30"))
    ReferenceModel(counts()).assert_agrees(row)


def test_residuals_cover_last_observed_days_in_order(spark, data_dir):
    rows = training.fit_residuals(spark, data_dir).collect()
    model = ReferenceModel(counts())
    assert [(row.ds, row.y) for row in rows] == counts()[-40:]
    for row in rows:
        model.assert_agrees(row)
        assert row.diff == row.yhat - row.y


def test_calendar_day_effects_detect_synthetic_holiday(spark, tmp_path):
    days = days_between("2023-06-01", CUTOFF)
    baseline_counts = {"001": 8, "002": 4, None: 1}
    rows = [
        make_crash(1, str(ds), zip_code=zip_code)
        for ds in days
        for zip_code, count in baseline_counts.items()
        for _ in range(count // 2 if (ds.month, ds.day) == (12, 25) else count)
    ]
    folder = add_table_file(
        tmp_path,
        "crashes",
        [*rows, make_crash(2, "2025-01-01", zip_code="one day"), make_crash(3, None)],
    )
    holiday, *other_days = (
        training.calendar_day_effects(spark, folder).orderBy("effect").collect()
    )
    assert (
        holiday[:4] == (12, 25, 2, 12)
        and -0.5 < holiday.min_effect <= holiday.effect <= holiday.max_effect < -0.45
    )
    assert len(other_days) == 365 and max(abs(row.effect) for row in other_days) < 0.05


def test_trains_separate_forecast_per_zip_code(spark, data_dir):
    rows = {
        row.zip_code: row
        for row in training.train_zip_forecasts(spark, data_dir).collect()
    }
    assert tuple(rows.pop("")) == ("", 1, "too_short", None, None, None, None)
    assert set(rows) == {"001", " 02"}
    for zip_code, row in rows.items():
        assert (row.status, row.observed_days) == ("ok", len(counts(zip_code=zip_code)))
        ReferenceModel(counts(zip_code=zip_code)).assert_agrees(row)


def test_batch_and_streaming_scoring_use_newly_trained_models(
    spark, data_dir, tmp_path
):
    batch_df = training.train_and_serve(spark, data_dir, base_folder=str(tmp_path))
    rows = sorted(batch_df.collect())
    assert [row.status for row in rows] == [
        "ok",
        "ok",
        "no_model",
        "no_model",
        "bad_date",
        "bad_request",
    ]
    for row, zip_code in zip(rows, ("001", " 02")):
        ReferenceModel(counts(zip_code=zip_code)).assert_agrees(row)
    assert {row[3:] for row in rows[2:]} == {(None, None, None)}
    streamed_df = follow(
        Warehouse(spark, str(tmp_path)), data_dir, ANSWERS_TABLE, own_models=True
    )
    assert_same_rows(collect_rows(streamed_df.drop("model_id")), collect_rows(batch_df))


def test_model_review_covers_history_and_next_day_in_order(spark, data_dir):
    rows = training.city_model_review(spark, data_dir).collect()
    model = ReferenceModel(counts())
    assert [row[:3] for row in rows] == [
        *((ds, False, y) for ds, y in counts()),
        (day("2025-05-30"), True, None),
    ]
    for row, next_week_row in zip(rows, rows[7:]):
        assert row.weekly == pytest.approx(next_week_row.weekly) and row.yearly == 0
    for row in rows:
        model.assert_agrees(row)
        assert row.trend + row.weekly + row.yearly == pytest.approx(row.yhat)


def test_backfilled_forecasts_use_only_data_up_to_cutoff(spark, data_dir):
    rows = training.backfill_forecasts(
        spark, data_dir, "2025-05-27", "2025-05-31"
    ).collect()
    assert sorted(row.cutoff.day for row in rows) == [27, 28, 29, 30, 31]
    for row in rows:
        history = counts(row.cutoff)
        assert (row.observed_days, row.ds) == (
            len(history),
            history[-1][0] + timedelta(days=1),
        )
        ReferenceModel(history).assert_agrees(row)


def test_single_observed_day_produces_no_forecast(spark, tmp_path):
    for table in ("person", "feed_responses"):
        add_table_file(tmp_path, table, [])
    add_table_file(tmp_path, "predictions", [{"ds": day("2024-11-04")}])
    folder = add_table_file(
        tmp_path, "crashes", [make_crash(1, "2024-11-03"), make_crash(2, None)]
    )
    for query in (
        training.train_and_publish,
        training.fit_residuals,
        training.backfill_forecasts,
    ):
        assert query(spark, folder).isEmpty()
    assert training.city_model_review(spark, folder).isEmpty()
    assert [tuple(row) for row in loading.daily_run(spark, folder).collect()] == [
        (CUTOFF, 2, 0, 1, *[None] * 4)
    ]


def test_train_from_csv_returns_one_row_per_file(spark, data_dir):
    rows = sorted(training.train_from_csv(spark, data_dir).collect())
    expected = [
        (1, len(LONG_SERIES), "ok"),
        (2, 70, "ok"),
        (3, 0, "too_short"),
        (4, 1, "too_short"),
    ]
    assert [tuple(row)[:3] for row in rows] == expected
    ReferenceModel(LONG_SERIES).assert_agrees(rows[0])
    ReferenceModel(SHORT_SERIES).assert_agrees(rows[1])
    assert tuple(rows[2])[3:] == tuple(rows[3])[3:] == (None,) * 4


def test_backtest_forecasts_each_week_from_prior_observations(spark, data_dir):
    rows = {
        (row.file_id, row.line_no): row
        for row in training.rolling_backtest(spark, data_dir).collect()
    }
    for file_id, observations, weeks_back in [
        (1, LONG_SERIES, 1),
        (1, LONG_SERIES, 2),
        (1, LONG_SERIES, 3),
        (1, LONG_SERIES, 4),
        (2, SHORT_SERIES, 1),
    ]:
        cutoff = LAST_OBSERVED - timedelta(weeks=weeks_back)
        model = ReferenceModel([point for point in observations if point[0] <= cutoff])
        for line_no, (ds, y) in enumerate(observations, start=2):
            if 0 < (ds - cutoff).days <= 7:
                row = rows.pop((file_id, line_no))
                assert (row.cutoff, row.ds, row.y) == (cutoff, ds, y)
                model.assert_agrees(row)
    assert not rows


def test_backtest_summary_weights_each_series_equally(spark, data_dir):
    backtest_pdf = training.rolling_backtest(spark, data_dir).toPandas()
    backtest_pdf["days_ahead"] = [
        (ds - cutoff).days for ds, cutoff in zip(backtest_pdf.ds, backtest_pdf.cutoff)
    ]
    error = backtest_pdf.yhat - backtest_pdf.y
    covered = backtest_pdf.y.between(backtest_pdf.yhat_lower, backtest_pdf.yhat_upper)
    metrics_pdf = backtest_pdf[["days_ahead", "file_id"]].assign(
        bias=error, mae=error.abs(), coverage=covered
    )
    per_series_pdf = metrics_pdf.groupby(["days_ahead", "file_id"]).mean()
    expected = [
        (horizon, len(group), *group.mean())
        for horizon, group in per_series_pdf.groupby("days_ahead")
    ]
    assert len(expected) == 7
    assert_same_rows(
        collect_rows(training.backtest_by_horizon(spark, data_dir)), expected
    )


def test_tuning_selects_scale_with_lowest_holdout_mae(spark, data_dir):
    rows = {
        row.candidate: row
        for row in training.tune_trend_flexibility(spark, data_dir).collect()
    }
    holdout = [point for point in LONG_SERIES if (LAST_OBSERVED - point[0]).days < 28]
    for candidate, scale in {"stiff": 0.005, "default": 0.05, "loose": 0.5}.items():
        model = ReferenceModel(
            [point for point in LONG_SERIES if point not in holdout], scale
        )
        mae = np.mean([abs(model.predict(ds)[0] - y) for ds, y in holdout])
        assert tuple(rows[candidate])[:4] == (
            1,
            candidate,
            len(holdout),
            pytest.approx(mae, rel=0.02),
        )
    assert [row for row in rows.values() if row.chosen] == [
        min(rows.values(), key=lambda row: row.mae)
    ]
