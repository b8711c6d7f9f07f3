"""DuckDB SQL for the expected output tables of `streams` after all input is processed."""

from crashcast.plans.common_sql import (
    CASUALTY_TOTALS,
    CURRENT_CRASHES,
    CURRENT_FORECASTS,
    PERSON_COLUMNS,
    SEVERITY,
)
from crashcast.plans.defaults import LOAD_DAY
from crashcast.plans.feed_sql import FEED_RECORDS
from crashcast.plans.models_sql import PARSED_REQUESTS

PERSON_SLICES = f"""
    WITH {FEED_RECORDS}
    SELECT {", ".join(PERSON_COLUMNS)}, loaded_at, slice_date FROM person_records
    WHERE in_slice AND bad_columns IS NULL AND slice_date <= DATE '{LOAD_DAY}'"""

HOURLY_TRAFFIC = f"""
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries,
           count(DISTINCT request_id) AS requests,
           count(DISTINCT request_id) FILTER (ds IS NULL) AS invalid,
           count(DISTINCT request_id) FILTER (ds - received_at::DATE > 365) AS far_ahead
    FROM {PARSED_REQUESTS} GROUP BY 1"""

SETTLED_SERIES = """
    WITH used AS (
        SELECT *, loaded_at::DATE - crash_date > 61 AS late FROM crashes
        WHERE collision_id IS NOT NULL AND crash_date IS NOT NULL)
    SELECT crash_date AS ds, count(DISTINCT collision_id) FILTER (NOT late) AS y, count(*) FILTER (late) AS late_rows,
           (SELECT max(loaded_at)::DATE FROM used) - crash_date > 61 AS settled
    FROM used GROUP BY crash_date"""

SEVERITY_TOTALS = f"""
    SELECT crash_date, {SEVERITY} AS severity, {CASUALTY_TOTALS}
    FROM {CURRENT_CRASHES} WHERE crash_date IS NOT NULL GROUP BY 1, 2"""

MATCHED_PEOPLE = """
    SELECT collision_id, unique_id, min(greatest(c.loaded_at, p.loaded_at)) AS matched_at
    FROM crashes c JOIN person p USING (collision_id)
    WHERE unique_id IS NOT NULL
      AND p.loaded_at BETWEEN c.loaded_at - INTERVAL 168 HOUR AND c.loaded_at + INTERVAL 168 HOUR
    GROUP BY 1, 2"""

ALERTS = f"""
    WITH seen AS (
        SELECT zip_code, ds, count(*) AS n, list(first_load ORDER BY first_load) AS loads FROM (
            SELECT zip_code, crash_date AS ds, collision_id, min(loaded_at) AS first_load
            FROM crashes WHERE collision_id IS NOT NULL GROUP BY ALL)
        GROUP BY ALL)
    SELECT zip_code, ds, n AS crashes, yhat_upper, loads[greatest(floor(yhat_upper) + 1, 1)::BIGINT] AS crossed_at
    FROM seen JOIN {CURRENT_FORECASTS} USING (zip_code, ds) WHERE n > yhat_upper"""
