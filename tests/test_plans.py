"""Tests that physical plans scale to large and skewed tables."""

from __future__ import annotations

import contextlib
import io
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.forecasting.predict import get_latest_models
from crashcast.forecasting.scoring import answer
from crashcast.operators.dashboard import with_people
from crashcast.operators.joins import broadcast_if_small, lookup
from crashcast.plans import (
    accuracy,
    breakdowns,
    dashboard,
    feed,
    models,
    quality,
    series,
    training,
)
from crashcast.session import session_settings
from crashcast.sources.stored_table import StoredTable
from tests.builders import day, make_df, make_saved_model

# Lower the thresholds so that a few thousand rows count as a skewed key, and disable automatic broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.shuffle.partitions": "64",
}


def explain_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(30_000, numPartitions=6).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (dashboard.day_kpi, {"ds,yhat", "collision_id,crash_date"}),
        (
            dashboard.actual_vs_forecast,
            {"ds,yhat,yhat_lower,yhat_upper", "collision_id,crash_date"},
        ),
        (series.training_series, {"crash_date"}),
    ],
)
def test_scans_push_down_date_filters_and_prune_columns(
    spark, sample_dir, query, scans
):
    plan = explain_plan(query(spark, sample_dir))
    assert {
        re.sub(r":\w+", "", columns)
        for columns in re.findall(r"ReadSchema: struct<(.*)>", plan)
    } == scans
    assert len(re.findall(r"PushedFilters: .*2025-06-01", plan)) == len(scans)


@pytest.mark.parametrize(
    "query",
    [
        feed.read_day_slices,
        feed.backfill_day_plan,
        series.read_series_csv,
        series.rolling_crash_trend,
        breakdowns.top_intersections,
        breakdowns.person_outcomes_by_borough,
        quality.collision_integrity_check,
        quality.crash_revision_history,
        models.score_dates,
        models.score_as_of_request,
        models.forecast_with_history,
        accuracy.reconcile_zip_forecasts,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, sample_dir, query
):
    assert not re.findall(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition",
        explain_plan(query(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    ("query", "first_day"),
    [
        (accuracy.forecast_breach_runs, "2025-01-01"),
        (accuracy.forecast_accuracy, "2024-12-25"),
    ],
)
def test_forecast_date_range_is_pushed_down_to_actuals_scan(
    spark, sample_dir, query, first_day
):
    (pushed_filters,) = re.findall(
        r"PushedFilters: .*crash_date.*", explain_plan(query(spark, sample_dir))
    )
    assert f"GreaterThanOrEqual(crash_date,{first_day})" in pushed_filters
    assert "LessThanOrEqual(crash_date,2025-06-01)" in pushed_filters


@pytest.mark.parametrize(
    "query", [models.score_dates, models.score_as_of_request, models.retraining_queue]
)
def test_request_body_is_not_shuffled(spark, sample_dir, query):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*", explain_plan(query(spark, sample_dir))
    )
    assert exchange_inputs and not any(
        "body#" in columns for columns in exchange_inputs
    )


def test_backtest_does_not_rescan_files_after_fitting(spark, sample_dir):
    assert "series_files" not in explain_plan(
        training.rolling_backtest(spark, sample_dir)
    )


def test_skew_join_splits_hot_collision_id(spark, skewed):
    df = skewed.select(
        "id",
        F.col("key").alias("collision_id"),
        F.lit(day("2025-06-01")).alias("crash_date"),
    )
    with session_settings(spark, LARGE_DATA_CONF):
        joined = with_people(df, df.drop("id"))
        assert Counter(row.people_involved for row in joined.collect()) == {
            10_000: 10_000,
            1: 20_000,
        }
        assert "skew=true" in explain_plan(joined)


def test_skew_join_splits_hot_zip_code(spark, skewed):
    requests = skewed.selectExpr(
        "id AS request_id",
        "CAST(key AS STRING) AS zip_code",
        "true AS has_text",
        "DATE '2025-06-01' AS ds",
    )
    saved_models = make_df(
        spark, "saved_models", [make_saved_model(1, "0"), make_saved_model(2, "1")]
    )
    with session_settings(spark, LARGE_DATA_CONF):
        scored = answer(requests, get_latest_models(saved_models, ["zip_code"]))
        assert Counter(row.model_id for row in scored.collect()) == {
            1: 10_000,
            2: 1,
            None: 19_999,
        }
        assert "skew=true" in explain_plan(scored)


@pytest.mark.parametrize(
    ("max_rows", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_broadcasts_only_within_row_limit(spark, skewed, max_rows, join):
    assert join in explain_plan(
        lookup(
            skewed,
            broadcast_if_small(spark.range(10).toDF("key"), max_rows),
            ["key"],
            "inner",
        )
    )


def test_skewed_day_is_written_to_multiple_files_and_read_with_partition_pruning(
    spark, skewed, tmp_path
):
    table = StoredTable(spark, str(tmp_path), "ds", "day")
    with session_settings(spark, LARGE_DATA_CONF):
        table.overwrite(
            skewed.selectExpr("id", "DATE '2025-06-01' + CAST(key % 3 AS INT) AS ds")
        )
    files = table.read([day("2025-06-01")]).inputFiles()
    assert len(files) > 1 and all("by_day=2025-06-01" in file for file in files)
