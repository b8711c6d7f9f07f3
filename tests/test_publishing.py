from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from crashcast.jobs import daily, training
from crashcast.sources.feed import recorded_page_source
from crashcast.sources.warehouse import Warehouse
from tests.builders import (
    make_crash,
    day,
    make_df,
    page,
    record,
    make_saved_model,
    resolve_schema,
    make_series_file,
    make_zip_forecast,
)
from tests.stops import stopped_at_write

ZIP_KEYS = ["zip_code"]
CRASHES = [make_crash(n, f"2025-05-{n % 20 + 1:02}") for n in range(70)]


def test_rerun_overwrites_only_its_own_cutoff(spark, warehouse):
    crashes = make_df(spark, "crashes", CRASHES)
    earlier_forecast = training.train_and_publish(
        warehouse, crashes, "2025-07-15"
    ).first()
    initial_forecast = training.train_and_publish(
        warehouse, crashes, "2025-08-01"
    ).first()
    rerun_forecast = training.train_and_publish(
        warehouse, crashes.union(crashes), "2025-08-01"
    ).first()
    assert rerun_forecast.yhat == pytest.approx(2 * initial_forecast.yhat)
    assert sorted(warehouse.forecasts().read().collect()) == [
        earlier_forecast,
        rerun_forecast,
    ]
    assert warehouse.models().read().count() == 2

    (published_csv,) = Path(warehouse.forecasts().path).glob("cutoff=2025-06-01/*.csv")
    assert published_csv.read_text().startswith(
        "ds,yhat,yhat_lower,yhat_upper\n2025-05-21,"
    )

    assert training.train_and_publish(
        warehouse, crashes.limit(0), "2025-08-01"
    ).isEmpty()
    assert warehouse.forecasts().read().collect() == [earlier_forecast]


def test_model_upsert_preserves_other_series_and_cutoffs(spark, warehouse):
    initial = [
        make_saved_model(1, "001"),
        make_saved_model(2, "002"),
        make_saved_model(3, "001", cutoff="2025-04-01"),
    ]
    updates = [
        make_saved_model(4, "001", saved="2025-07-02T00:00"),
        make_saved_model(5, "002", saved="2025-06-30T00:00"),
    ]
    for batch in (initial, updates, initial):
        store = training.import_saved_models(
            warehouse, make_df(spark, "saved_models", batch), ZIP_KEYS
        )
    assert [row.asDict() for row in sorted(store.read().collect())] == [
        initial[1],
        initial[2],
        updates[0],
    ]
    assert store.read([day("2025-03-01")]).isEmpty()


def test_merge_keeps_latest_cutoff_regardless_of_order(spark, warehouse):
    late, early = day("2025-05-09"), day("2025-05-01")
    for cutoff, yhat in ((late, 9.0), (late, 2.0), (early, 5.0)):
        forecast = make_zip_forecast(" 01", "2025-05-10", yhat, cutoff=str(cutoff))
        warehouse.forecasts(ZIP_KEYS).publish(
            make_df(spark, "zip_predictions", [forecast])
        )
        predictions = training.merge_published(warehouse, ZIP_KEYS, [cutoff])
    assert [
        (row.zip_code, row.cutoff, row.yhat) for row in predictions.read().collect()
    ] == [(" 01", late, 2.0)]


def test_new_upload_replaces_model_for_same_file(spark, warehouse):
    for y_by_file_id in ({1: 5, 2: 6}, {2: 7}):
        uploads = [
            make_series_file(n, [("2025-01-01", y), ("2025-01-02", y)])
            for n, y in y_by_file_id.items()
        ]
        store = training.train_uploads(
            warehouse, make_df(spark, "series_files", uploads)
        )
    assert sorted((row.file_id, row.y_scale) for row in store.read().collect()) == [
        (1, 5),
        (2, 7),
    ]


def test_daily_pipeline_resumes_without_repeating_completed_steps(spark, warehouse):
    warehouse.table("crashes").overwrite(make_df(spark, "crashes", CRASHES))
    warehouse.table("person").create(resolve_schema("person"))
    pages = [
        page(feed, "2025-07-26", [record(1, "2025-07-26"), None])
        for feed in ("crashes", "person")
    ]
    source = recorded_page_source(make_df(spark, "feed_responses", pages))

    for table in ("person_loads", "models/city", "predictions"):
        with stopped_at_write(table):
            daily.run_daily_pipeline(warehouse, source, "2025-08-01")
    with mock.patch.object(training, "train") as mock_train, mock.patch.object(
        training, "publish"
    ) as mock_publish:
        rows = [
            daily.run_daily_pipeline(warehouse, source, "2025-08-01").first()
            for _ in range(2)
        ]

    assert not mock_train.called and not mock_publish.called
    assert rows[0] == rows[1] and rows[0][:5] == (
        day("2025-06-01"),
        71,
        1,
        1,
        day("2025-05-21"),
    )
    assert warehouse.rejects("person").read().count() == 1


def test_retry_with_late_arriving_records_matches_clean_run(spark, tmp_path):
    def run_pipeline(warehouse_name: str, *statuses: int):
        warehouse = Warehouse(spark, str(tmp_path / warehouse_name))
        warehouse.table("crashes").overwrite(make_df(spark, "crashes", CRASHES))
        warehouse.table("person").create(resolve_schema("person"))
        warehouse.predictions().overwrite(
            make_df(spark, "predictions", [{"ds": day("2025-05-21"), "yhat": 9.0}] * 2)
        )
        for status in statuses:
            pages = [
                page("crashes", "2025-07-26", [record(1, "2025-05-25")], status=status)
            ]
            row = daily.run_daily_pipeline(
                warehouse,
                recorded_page_source(make_df(spark, "feed_responses", pages)),
                "2025-08-01",
            ).first()
        return row, sorted(warehouse.predictions().read().collect())

    retry_result = run_pipeline("retried", 503, 200)
    assert retry_result == run_pipeline("clean", 200) and retry_result[0].ds == day(
        "2025-05-26"
    )
