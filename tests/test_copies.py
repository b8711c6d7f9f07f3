"""Test that duplicate counts are exact and task size stays bounded as the table grows."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import DataFrame

from crashcast.operators import copies
from crashcast.operators.quality import count_duplicates_per_day
from tests.builders import make_crash, day, make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.test_plans import explain_plan


def make_single_day_df(spark, n_rows: int, record_expr: str = "id") -> DataFrame:
    df = spark.range(n_rows).selectExpr(f"{record_expr} AS record")
    return df.selectExpr(
        "record", "record / 7 AS latitude", "DATE '2025-06-01' AS crash_date"
    )


def get_record_shuffles(df: DataFrame) -> list[tuple[str, int]]:
    """Return the pre-aggregation status and partition count of each full-record shuffle in the plan."""
    shuffles = re.findall(
        r"\) Exchange\nInput (.*record#.*)\nArguments: hashpartitioning\(.*, (\d+)\)",
        explain_plan(df),
    )
    return [
        ("merged" if "count#" in columns else "as read", int(n_partitions))
        for columns, n_partitions in shuffles
    ]


@pytest.mark.parametrize(
    ("size", "tasks"),
    [
        (3_000_000, [6]),
        (30_000_000, [60]),
        (150_000_000, [150] * 2),
        (500_000_000, [250] * 4),
    ],
)
def test_task_count_scales_with_rows_without_map_side_aggregation(spark, size, tasks):
    assert get_record_shuffles(
        count_duplicates_per_day(make_single_day_df(spark, size))
    ) == [("as read", count) for count in tasks]


def test_skewed_duplicates_are_aggregated_before_shuffle(spark):
    daily_counts_df = count_duplicates_per_day(
        make_single_day_df(spark, 3_000_000, "IF(id % 3 = 0, 0, id)")
    )
    assert get_record_shuffles(daily_counts_df) == [("as read", 6), ("merged", 4)]
    assert_same_rows(
        collect_rows(daily_counts_df),
        [(day("2025-06-01"), 3_000_000, 999_999, 0.333333)],
    )


@pytest.mark.parametrize(
    ("rows_per_task", "tasks_per_pass"),
    [(100, 200), (100, 2), (2, 200), (2, 1), (1, 3)],
)
def test_compares_full_rows_regardless_of_partitioning(
    spark, monkeypatch, rows_per_task, tasks_per_pass
):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(copies, "TASKS_PER_PASS", tasks_per_pass)
    reloaded = [
        make_crash(1),
        make_crash(1),
        make_crash(1, loaded="2025-06-08T05:00"),
        make_crash(None),
        make_crash(None),
    ]
    equivalent_floats = [
        make_crash(2, latitude=latitude)
        for latitude in (0.0, -0.0, math.nan, -math.nan)
    ]
    # Hashing skips nulls, so these two rows collide.
    hash_collisions = [
        make_crash(3, on_street_name="A"),
        make_crash(3, cross_street_name="A"),
    ]
    excluded = [
        make_crash(1, on="2025-06-02"),
        make_crash(4, on=None),
        make_crash(4, on=None),
    ]
    daily_counts_df = count_duplicates_per_day(
        make_df(
            spark, "crashes", reloaded + equivalent_floats + hash_collisions + excluded
        )
    )
    assert_same_rows(
        collect_rows(daily_counts_df), [(day("2025-06-01"), 11, 5, 5 / 11)]
    )
