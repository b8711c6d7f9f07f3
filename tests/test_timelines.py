"""Check that splitting long histories into time buckets does not change the results."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from crashcast.operators import timelines
from crashcast.operators.as_of import MAX_CHANGES_FOR_LOOKUP, as_of_join
from crashcast.plans import quality, quality_sql, streams, streams_sql
from tests.builders import (
    add_table_file,
    make_crash,
    make_df,
    moment,
    make_zip_forecast,
)
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows

START = moment("2025-06-07T00:00")


@pytest.fixture(
    params=[20, timelines.LONG_HISTORY], ids=["sliced", "whole"], autouse=True
)
def long_history(request, monkeypatch):
    monkeypatch.setattr(timelines, "LONG_HISTORY", request.param)


def random_timestamp(rng: random.Random):
    """Return a random timestamp, skewed so that most values fall within a fraction of a second."""
    return START + timedelta(
        microseconds=rng.randrange(300) * rng.choice([1, 1, 1, 10**9])
    )


def test_revision_history_with_skewed_collision_ids(spark, tmp_path):
    rng = random.Random(11)
    rows = [
        make_crash(
            rng.choice([1, 1, 2, None, rng.randrange(50)]),
            loaded=str(random_timestamp(rng)),
            injured=injured,
        )
        for injured in rng.choices([None, 0, 1], [1, 6, 1], k=600)
    ]
    folder = add_table_file(tmp_path, "crashes", rows)
    assert_matches_sql(
        quality.crash_revision_history(spark, folder),
        folder,
        quality_sql.REVISION_HISTORY,
    )


@pytest.mark.parametrize(
    "count",
    [MAX_CHANGES_FOR_LOOKUP, 3 * MAX_CHANGES_FOR_LOOKUP, 10 * MAX_CHANGES_FOR_LOOKUP],
    ids=["few", "mixed", "many"],
)
def test_as_of_join_matches_latest_change_at_or_before_event_time(spark, count):
    rng = random.Random(12)
    changes = [
        (rng.choice(["a", "a", "b", None]), random_timestamp(rng), rng.randrange(1000))
        for _ in range(count)
    ]
    events = [
        (rng.choice(["a", "a", "b", "c", None]), random_timestamp(rng))
        for _ in range(500)
    ] + [("a", None)]

    def get_value_as_of(key, ts):
        candidates = [
            change[1:]
            for change in changes
            if key and ts and change[0] == key and change[1] <= ts
        ]
        return max(candidates)[1] if candidates else None

    joined_df = as_of_join(
        make_df(spark, "key STRING, at TIMESTAMP_NTZ", events),
        make_df(spark, "key STRING, since TIMESTAMP_NTZ, value INT", changes),
        "key",
        at="at",
        since="since",
        value="value",
    )
    assert_same_rows(
        collect_rows(joined_df), [(*event, get_value_as_of(*event)) for event in events]
    )


def test_forecast_alert_when_collisions_arrive_incrementally(spark, tmp_path):
    rng = random.Random(13)
    rows = [
        make_crash(
            rng.randrange(300), loaded=str(random_timestamp(rng)), zip_code="001"
        )
        for _ in range(400)
    ]
    add_table_file(tmp_path, "crashes", [*rows, make_crash(1, zip_code="002")])
    upper_bounds = {"001": 150.0, "002": -2.0}
    forecasts = [
        make_zip_forecast(zip_code, "2025-06-01", 0.0, upper)
        for zip_code, upper in upper_bounds.items()
    ]
    folder = add_table_file(tmp_path, "zip_predictions", forecasts)
    assert_matches_sql(
        streams.forecast_alert_stream(spark, folder), folder, streams_sql.ALERTS
    )
