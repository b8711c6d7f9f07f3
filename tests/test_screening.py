"""Test level shift and outlier detection against naive reference implementations using exact fractions."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction

import pytest

from crashcast.operators import screening
from crashcast.plans import series
from crashcast.sources import series_csv
from tests.builders import add_table_file, day, make_series_file
from tests.comparison import assert_same_rows, collect_rows

RNG = random.Random(6)


def dated(values):
    return [
        (day("2024-01-01") + timedelta(days=index), value)
        for index, value in enumerate(values)
    ]


SERIES = [
    dated([RNG.randint(0, 9) + level for level in (10, 40, 15, 17) for _ in range(45)]),
    dated([0] * 28 + [9] * 28 + [0] * 28)[::-1],
    dated([2**63 - 2] * 30 + [2**63 - 1] * 30 + [2**63 - 9]),
    dated([5] * 100),
    dated([0, 4] * 14 + [2, 6] * 14),
    dated([0] * 9 + [10]),
    dated([0] * 10 + [10]),
    dated([RNG.randint(20, 25) for _ in range(80)] + [60, -300, 5000, 10**6, -(2**63)]),
    dated([3] * 60) + dated([1, 50] * 15) * 2,
    dated([1]),
    [],
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    files = [
        make_series_file(file_id, observations)
        for file_id, observations in enumerate(SERIES)
    ]
    return add_table_file(tmp_path_factory.mktemp("tables"), "series_files", files)


def sum_squared_errors(values) -> Fraction:
    mean = Fraction(sum(values), len(values))
    return sum((value - mean) ** 2 for value in values)


def find_segments(points):
    values = [y for _, y in points]
    splits = [
        (sum_squared_errors(values[:i]) + sum_squared_errors(values[i:]), i)
        for i in range(28, len(points) - 27)
    ]
    if splits and min(splits)[0] < Fraction(4, 5) * sum_squared_errors(values):
        return find_segments(points[: min(splits)[1]]) + find_segments(
            points[min(splits)[1] :]
        )
    return [(points[0][0], points[-1][0], len(points), sum(values) / len(points))]


def test_level_shifts_match_reference(spark, data_dir):
    expected = [
        (file_id, *segment)
        for file_id, observations in enumerate(SERIES)
        if observations
        for segment in find_segments(sorted(dict(sorted(observations)).items()))
    ]
    assert len(expected) > len(SERIES)
    assert_same_rows(
        collect_rows(series.series_level_shifts(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    "task_values", [None, 0, 3], ids=["in tasks", "in passes", "both"]
)
def test_outliers_match_reference(spark, data_dir, monkeypatch, task_values):
    if task_values is not None:
        monkeypatch.setattr(series_csv, "LARGE_FILE_BYTES", 500 * task_values)
        monkeypatch.setattr(screening, "TASK_VALUES", task_values)
    groups, expected = defaultdict(list), []
    for file_id, observations in enumerate(SERIES):
        for line_no, (ds, y) in enumerate(observations, start=2):
            groups[file_id, ds.year, (ds.month - 1) // 3].append(
                (file_id, line_no, ds, y)
            )
    for rows in groups.values():
        for iteration in range(1, len(rows)):
            values = [row[3] for row in rows]
            mean, variance = Fraction(sum(values), len(values)), sum_squared_errors(
                values
            ) / len(values)
            outliers = [row for row in rows if (row[3] - mean) ** 2 > 9 * variance]
            expected += [(*row, iteration) for row in outliers]
            rows = [row for row in rows if row not in outliers]
    assert max(row[4] for row in expected) == 5
    assert_same_rows(
        collect_rows(series.series_outlier_days(spark, data_dir)), expected
    )
