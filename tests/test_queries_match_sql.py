"""Check that every query with an exact result returns the same rows as its DuckDB reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from crashcast.plans import (
    accuracy,
    accuracy_sql,
    breakdowns,
    breakdowns_sql,
    dashboard,
    dashboard_sql,
    feed,
    feed_sql,
    loading,
    loading_sql,
    models,
    models_sql,
    places,
    places_sql,
    quality,
    quality_sql,
    series,
    series_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    workspace,
)
from crashcast.session import session_settings
from crashcast.sources import stored_table, tables
from tests.awkward_tables import write_edge_case_tables
from tests.comparison import assert_matches_sql

REFERENCE_SQL = {
    feed.read_day_slices: feed_sql.SLICE_RECORDS,
    feed.feed_rejects: feed_sql.REJECTED_RECORDS,
    feed.load_audit: feed_sql.LOAD_AUDIT,
    feed.feed_schema_drift: feed_sql.SCHEMA_DRIFT,
    feed.feed_table_diff: feed_sql.FEED_TABLE_DIFFERENCES,
    feed.feed_fetch_changes: feed_sql.FETCH_CHANGES,
    feed.backfill_dry_run: feed_sql.CHECKED_CALLS,
    feed.backfill_day_plan: feed_sql.PLANNED_DAYS,
    loading.backfill_crashes: loading_sql.BACKFILLED_CRASHES,
    loading.backfill_person: loading_sql.BACKFILLED_PEOPLE,
    loading.ingest_lagged_day: loading_sql.LAGGED_DAY_PEOPLE,
    loading.replace_days: loading_sql.RELOADED_CRASHES,
    loading.delete_day: loading_sql.PEOPLE_WITHOUT_DAY,
    loading.upsert_crashes: loading_sql.MERGED_CRASHES,
    loading.add_feed_columns: loading_sql.WIDENED_CRASHES,
    loading.run_backfill_queue: loading_sql.CALL_OUTCOMES,
    loading.compact_person: loading_sql.COMPACTED_PEOPLE,
    loading.catch_up_missing_days: loading_sql.CAUGHT_UP_DAYS,
    dashboard.day_kpi: dashboard_sql.DAY_TILES,
    dashboard.zip_day_kpis: dashboard_sql.ZIP_DAY_TILES,
    dashboard.actual_vs_forecast: dashboard_sql.CHART,
    dashboard.collision_points: dashboard_sql.MAP_POINTS,
    dashboard.collision_map_layer: dashboard_sql.MAP_LAYER,
    dashboard.people_per_collision: dashboard_sql.PEOPLE_PER_COLLISION,
    breakdowns.severity_rollup: breakdowns_sql.SEVERITY_ROLLUP,
    breakdowns.hour_weekday_profile: breakdowns_sql.HOUR_WEEKDAY_PROFILE,
    breakdowns.top_intersections: breakdowns_sql.TOP_INTERSECTIONS,
    breakdowns.frequent_streets: breakdowns_sql.FREQUENT_STREETS,
    breakdowns.person_outcomes_by_borough: breakdowns_sql.OUTCOMES_BY_BOROUGH,
    places.map_grid_density: places_sql.GRID_DENSITY,
    places.crash_hotspots: places_sql.HOTSPOTS,
    places.fill_missing_zip: places_sql.FILLED_ZIP_CODES,
    places.duplicate_report_groups: places_sql.DUPLICATE_GROUPS,
    quality.crash_quality_profile: quality_sql.MONTHLY_QUALITY_ISSUES,
    quality.crash_count_reconciliation: quality_sql.RECONCILED_COUNTS,
    quality.collision_integrity_check: quality_sql.INCONSISTENCIES,
    quality.crash_revision_history: quality_sql.REVISION_HISTORY,
    quality.amendment_profile: quality_sql.AMENDMENTS,
    quality.missing_day_ranges: quality_sql.MISSING_RANGES,
    quality.repeated_load_days: quality_sql.DUPLICATES_PER_DAY,
    quality.reporting_lag_curve: quality_sql.LAG_CURVE,
    quality.nowcast_recent_days: quality_sql.NOWCAST,
    quality.training_series_vintages: quality_sql.VINTAGES,
    series.training_series: series_sql.CITY_SERIES,
    series.series_profile: series_sql.SERIES_PROFILE,
    series.series_head_tail: series_sql.HEADS_AND_TAILS,
    series.rolling_crash_trend: series_sql.ROLLING_TREND,
    series.read_series_csv: series_sql.SERIES_LINES,
    models.model_store_reload: models_sql.STORED_MODELS,
    models.publish_saved_forecasts: models_sql.PUBLISHED_FORECASTS,
    models.forecast_with_history: models_sql.HISTORY_FORECASTS,
    models.forecast_components: models_sql.FORECAST_COMPONENTS,
    models.score_dates: models_sql.SCORING_RESPONSES,
    models.score_as_of_request: models_sql.SCORING_RESPONSES_AS_OF_ARRIVAL,
    models.retraining_queue: models_sql.RETRAINING_QUEUE,
    models.saved_model_residuals: models_sql.MODEL_RESIDUALS,
    models.model_drift: models_sql.MODEL_DRIFT,
    models.best_model_per_zip: models_sql.BEST_MODELS,
    accuracy.load_published_forecasts: accuracy_sql.MERGED_FORECASTS,
    accuracy.missing_forecast_ranges: accuracy_sql.MISSING_FORECASTS,
    accuracy.forecast_accuracy: accuracy_sql.MONTHLY_ACCURACY,
    accuracy.forecast_breach_runs: accuracy_sql.BREACH_RUNS,
    accuracy.calibrate_intervals: accuracy_sql.CALIBRATED_INTERVALS,
    accuracy.reconcile_zip_forecasts: accuracy_sql.RECONCILED_FORECASTS,
    streams.ingest_stream: streams_sql.PERSON_SLICES,
    streams.score_stream: models_sql.SCORING_RESPONSES,
    streams.request_traffic_stream: streams_sql.HOURLY_TRAFFIC,
    streams.actual_vs_forecast_stream: dashboard_sql.CHART_OF_ALL_DAYS,
    streams.settled_counts_stream: streams_sql.SETTLED_SERIES,
    streams.severity_totals_stream: streams_sql.SEVERITY_TOTALS,
    streams.collision_people_stream: streams_sql.MATCHED_PEOPLE,
    streams.forecast_alert_stream: streams_sql.ALERTS,
    steps.crash_rows: steps_sql.CRASH_ROWS,
    steps.uploaded_observations: steps_sql.UPLOADED_OBSERVATIONS,
    steps.appended_crashes: steps_sql.CRASH_ROWS,
    steps.backfill_rejects: steps_sql.BACKFILL_REJECTS,
    steps.people_with_day_reloaded: steps_sql.PEOPLE_WITH_DAY_RELOADED,
    steps.published_forecasts: steps_sql.ALL_PUBLISHED_FORECASTS,
    steps.models_of_cutoff: models_sql.STORED_MODELS,
    steps.stored_models: steps_sql.ALL_STORED_MODELS,
    steps.backfill_report: steps_sql.BACKFILL_REPORT,
    steps.typed_crash_records: steps_sql.TYPED_CRASH_RECORDS,
    steps.forecast_bounds: steps_sql.FORECAST_BOUNDS,
    steps.crashes_on_day: steps_sql.CRASHES_ON_DAY,
    steps.people_in_range: steps_sql.PEOPLE_IN_RANGE,
    steps.crashes_up_to_cutoff: steps_sql.CRASHES_UP_TO_CUTOFF,
    steps.located_crashes: steps_sql.LOCATED_CRASHES,
    steps.crash_severities: steps_sql.CRASH_SEVERITIES,
    steps.tiles_of_all_days: steps_sql.TILES_OF_ALL_DAYS,
    steps.chart_of_all_days: dashboard_sql.CHART_OF_ALL_DAYS,
    steps.crashes_with_people: steps_sql.CRASHES_WITH_PEOPLE,
    steps.fitted_and_observed: steps_sql.FITTED_AND_OBSERVED,
    steps.zip_series: steps_sql.DAILY_ZIP_COUNTS,
    steps.daily_collisions: steps_sql.DAILY_COLLISIONS,
    steps.daily_people: steps_sql.DAILY_PEOPLE,
    steps.zip_series_lengths: steps_sql.SERIES_LENGTHS,
    steps.zip_series_by_date: steps_sql.DAILY_ZIP_COUNTS,
    steps.latest_days: steps_sql.LATEST_DAYS,
    steps.earliest_days: steps_sql.EARLIEST_DAYS,
    steps.feed_dates: steps_sql.FEED_DATES,
    steps.call_dates: steps_sql.CALL_DATES,
    steps.load_windows: steps_sql.LOAD_WINDOWS,
    steps.gap_free_series: steps_sql.GAP_FREE_SERIES,
    steps.crash_and_load_times: steps_sql.CRASH_AND_LOAD_TIMES,
    steps.rounded_forecasts: steps_sql.ROUNDED_FORECASTS,
    steps.casualty_counts: steps_sql.CASUALTY_COUNTS,
    steps.forecast_errors: steps_sql.FORECAST_ERRORS,
    steps.model_days: steps_sql.HISTORY_AND_NEXT_DAY,
    steps.point_forecasts: steps_sql.POINT_FORECASTS,
    steps.next_day_intervals: steps_sql.NEXT_DAY_INTERVALS,
}

JOBS = [
    query
    for query in REFERENCE_SQL
    if query.__module__ in (loading.__name__, streams.__name__)
]

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


def run_selected_queries(request, spark, data_dir: str) -> dict:
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    queries = [test.callspec.params["query"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir) -> dict:
    return run_selected_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir) -> dict:
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Denver"}):
        return run_selected_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def large_table_results(request, spark, awkward_dir) -> dict:
    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        patch.setattr(workspace, "DAILY_PARTITIONS_FROM_BYTES", 0)
        patch.setattr(tables, "MICRO_BATCH_BYTES", 1)
        patch.setattr(stored_table, "SPARED_BYTES", 1)
        return run_selected_queries(request, spark, awkward_dir)


@parametrize_queries
def test_matches_sql_on_sample_tables(sample_results, sample_dir, query):
    assert_matches_sql(sample_results[query].result(), sample_dir, REFERENCE_SQL[query])


@parametrize_queries
def test_matches_sql_on_edge_case_tables_in_dst_time_zone(
    awkward_results, awkward_dir, query
):
    assert_matches_sql(
        awkward_results[query].result(), awkward_dir, REFERENCE_SQL[query]
    )


@pytest.mark.parametrize("query", JOBS, ids=lambda query: query.__name__)
def test_matches_sql_with_large_table_settings(large_table_results, awkward_dir, query):
    assert_matches_sql(
        large_table_results[query].result(), awkward_dir, REFERENCE_SQL[query]
    )
