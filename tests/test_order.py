"""Tests for query sort order guarantees and date range validation."""

from __future__ import annotations

import pytest

from crashcast.operators.series import first_days, last_days
from crashcast.plans import dashboard, series, steps
from tests.comparison import collect_rows

SORT_KEYS = {
    series.training_series: ["ds"],
    dashboard.actual_vs_forecast: ["crash_date"],
    steps.zip_series_by_date: ["ds", "zip_code"],
    steps.earliest_days: ["zip_code", "ds"],
    steps.latest_days: ["zip_code", "ds"],
}


@pytest.mark.parametrize("query", SORT_KEYS, ids=lambda query: query.__name__)
def test_rows_are_sorted_ascending(spark, sample_dir, query):
    keys = collect_rows(query(spark, sample_dir).toArrow().select(SORT_KEYS[query]))
    assert len(keys) > 20 and keys == sorted(keys)


def test_first_and_last_days_of_single_series_are_sorted_ascending(spark, sample_dir):
    citywide = series.training_series(spark, sample_dir)
    days = sorted(collect_rows(citywide))
    assert (
        collect_rows(first_days(citywide, 3)),
        collect_rows(last_days(citywide, 3)),
    ) == (days[:3], days[-3:])


@pytest.mark.parametrize("query", [dashboard.actual_vs_forecast, steps.people_in_range])
def test_rejects_start_after_end(spark, sample_dir, query):
    with pytest.raises(ValueError, match="after its end"):
        query(spark, sample_dir, start="2025-03-02", end="2025-03-01")
