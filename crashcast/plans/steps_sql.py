"""DuckDB SQL equivalents of the queries in `steps`."""

from crashcast.plans.accuracy_sql import FORECASTS_WITH_ACTUALS
from crashcast.plans.common_sql import (
    CRASH_COLUMNS,
    PERSON_COLUMNS,
    SEVERITY,
    ZIP_SERIES,
    parse_date_sql,
)
from crashcast.plans.defaults import CHART_START, CUTOFF, FEED_START, LOAD_DAY
from crashcast.plans.feed_sql import FEED_RECORDS, LOAD_AUDIT, REJECTED_RECORDS
from crashcast.plans.models_sql import HISTORY_FORECASTS, STANDING_MODELS, forecast_sql
from crashcast.plans.series_sql import SERIES_LINES

CRASH_ROWS = "SELECT * FROM crashes"

UPLOADED_OBSERVATIONS = (
    f"SELECT file_id, line_no, ds, y FROM ({SERIES_LINES}) WHERE y IS NOT NULL"
)

TYPED_CRASH_RECORDS = f"""
    WITH {FEED_RECORDS}
    SELECT response_id, position, {", ".join(CRASH_COLUMNS)}, loaded_at, bad_columns
    FROM crash_records WHERE in_slice"""

BACKFILL_REPORT = f"""
    SELECT * EXCLUDE (feed) FROM ({LOAD_AUDIT}) WHERE feed = 'crashes' AND slice_date <= DATE '{LOAD_DAY}'"""

BACKFILL_REJECTS = f"""
    SELECT * FROM ({REJECTED_RECORDS})
    WHERE feed = 'crashes' AND slice_date BETWEEN DATE '{FEED_START}' AND DATE '{LOAD_DAY}'"""

PEOPLE_WITH_DAY_RELOADED = f"""
    WITH {FEED_RECORDS}
    SELECT * FROM person WHERE NOT EXISTS (
        SELECT 1 FROM slices WHERE feed = 'person' AND slice_date = crash_date AND slice_date = DATE '{CUTOFF}')
    UNION ALL SELECT {", ".join(PERSON_COLUMNS)}, loaded_at FROM person_records
    WHERE bad_columns IS NULL AND in_slice AND slice_date = DATE '{CUTOFF}' AND crash_date = slice_date"""

ALL_PUBLISHED_FORECASTS = f"""
    SELECT zip_code, cutoff, ds, yhat, yhat_lower, yhat_upper
    FROM {forecast_sql(f"SELECT *, history_dates[-1] + 1 AS ds FROM {STANDING_MODELS}")}"""

ALL_STORED_MODELS = f"SELECT * FROM {STANDING_MODELS}"

CRASHES_ON_DAY = f"SELECT * FROM crashes WHERE crash_date = DATE '{CUTOFF}'"

PEOPLE_IN_RANGE = f"SELECT * FROM person WHERE crash_date BETWEEN DATE '{CHART_START}' AND DATE '{CUTOFF}'"

CRASHES_UP_TO_CUTOFF = f"SELECT * FROM crashes WHERE crash_date <= DATE '{CUTOFF}'"

LOCATED_CRASHES = "SELECT * FROM crashes WHERE latitude <> 0"

FORECAST_BOUNDS = """
    SELECT zip_code, ds AS crash_date, yhat, yhat_lower AS lower_bound, yhat_upper AS upper_bound
    FROM zip_predictions"""

CRASH_SEVERITIES = f"""
    SELECT collision_id, number_of_persons_injured, number_of_persons_killed, {SEVERITY} AS person_injury
    FROM crashes"""

FEED_DATES = f"""
    WITH {FEED_RECORDS}
    SELECT response_id, position, json_extract_string(record, '$.crash_date') AS sent, crash_date FROM checked"""

CALL_DATES = f"""
    SELECT backfill_id, start_date, {parse_date_sql("start_date")} AS start_day, start_day::VARCHAR AS start_text
    FROM backfill_requests"""

LOAD_WINDOWS = """
    SELECT run_date, count(*) AS rows_loaded, run_date - 6 AS load_day, run_date - 61 AS cutoff
    FROM (SELECT loaded_at::DATE AS run_date FROM crashes) GROUP BY run_date"""

CRASH_AND_LOAD_TIMES = """
    SELECT collision_id, crash_date::TIMESTAMP AS day_start, loaded_at::DATE AS loaded_on FROM crashes"""

ROUNDED_FORECASTS = (
    "SELECT publish_id, yhat, round(yhat) + 0.0 AS shown FROM zip_predictions"
)

CASUALTY_COUNTS = """
    SELECT collision_id, coalesce(number_of_persons_injured, 0) AS number_of_persons_injured,
           coalesce(number_of_persons_killed, 0) AS number_of_persons_killed
    FROM crashes"""

FORECAST_ERRORS = f"""
    SELECT zip_code, ds, actual, yhat, round(actual - yhat) + 0.0 AS delta, yhat - actual AS diff
    FROM ({FORECASTS_WITH_ACTUALS})"""

DAILY_ZIP_COUNTS = f"SELECT * FROM {ZIP_SERIES} ORDER BY ds, zip_code"

SERIES_LENGTHS = (
    f"SELECT zip_code, count(*) AS observed_days FROM {ZIP_SERIES} GROUP BY zip_code"
)

EARLIEST_DAYS = f"SELECT * FROM {ZIP_SERIES} QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY ds) <= 5"

LATEST_DAYS = f"SELECT * FROM {ZIP_SERIES} QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY ds DESC) <= 20"

GAP_FREE_SERIES = f"""
    SELECT zip_code, ds, coalesce(y, 0) AS y
    FROM (SELECT zip_code, unnest(generate_series(min(ds), DATE '{CUTOFF}', INTERVAL 1 DAY))::DATE AS ds
          FROM {ZIP_SERIES} GROUP BY zip_code)
    LEFT JOIN {ZIP_SERIES} USING (zip_code, ds)"""

DAILY_COLLISIONS = "SELECT crash_date AS ds, count(DISTINCT collision_id) AS crashes FROM crashes GROUP BY ALL"

DAILY_PEOPLE = """
    SELECT crash_date, count(*) AS people_involved, count(DISTINCT collision_id) AS crashes
    FROM person WHERE crash_date IS NOT NULL GROUP BY ALL"""

TILES_OF_ALL_DAYS = f"""
    SELECT ds, a.crashes, round(f.yhat) + 0.0 AS yhat, round(a.crashes - f.yhat) + 0.0 AS delta
    FROM predictions f LEFT JOIN ({DAILY_COLLISIONS}) a USING (ds)"""

CRASHES_WITH_PEOPLE = """
    SELECT crash_date, collision_id,
           (SELECT count(*) FROM person p WHERE p.collision_id = c.collision_id AND p.crash_date = c.crash_date)
               AS people_involved
    FROM crashes c"""

HISTORY_AND_NEXT_DAY = f"SELECT zip_code, ds, is_future FROM ({HISTORY_FORECASTS})"

POINT_FORECASTS = f"SELECT zip_code, ds, yhat FROM ({HISTORY_FORECASTS})"

NEXT_DAY_INTERVALS = f"""
    SELECT model_id, ds, yhat, yhat_lower, yhat_upper
    FROM {forecast_sql("SELECT *, history_dates[-1] + 1 AS ds FROM saved_models")}"""

FITTED_AND_OBSERVED = (
    f"SELECT * FROM ({POINT_FORECASTS}) JOIN {ZIP_SERIES} USING (zip_code, ds)"
)
