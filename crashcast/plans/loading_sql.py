"""DuckDB SQL equivalents of the queries in `loading`."""

from crashcast.plans.common_sql import (
    CRASH_COLUMNS,
    CURRENT_PERSON,
    PERSON_COLUMNS,
    current_rows_sql,
)
from crashcast.plans.defaults import CUTOFF, FEED_START, LOAD_DAY
from crashcast.plans.feed_sql import CHECKED_CALLS, FEED_RECORDS

_IN_RANGE = f"slice_date BETWEEN DATE '{FEED_START}' AND DATE '{LOAD_DAY}'"
_VALID_CRASHES = f"SELECT {', '.join(CRASH_COLUMNS)}, loaded_at FROM crash_records WHERE bad_columns IS NULL"
_VALID_PEOPLE = f"SELECT {', '.join(PERSON_COLUMNS)}, loaded_at FROM person_records WHERE bad_columns IS NULL"

BACKFILLED_CRASHES = f"""
    WITH {FEED_RECORDS} SELECT * FROM crashes UNION ALL {_VALID_CRASHES} AND in_slice AND {_IN_RANGE}"""

BACKFILLED_PEOPLE = f"WITH {FEED_RECORDS} {_VALID_PEOPLE} AND in_slice AND {_IN_RANGE}"

LAGGED_DAY_PEOPLE = f"WITH {FEED_RECORDS} {_VALID_PEOPLE} AND in_slice AND slice_date = DATE '{LOAD_DAY}'"

RELOADED_CRASHES = f"""
    WITH {FEED_RECORDS}
    SELECT * FROM crashes
    WHERE NOT EXISTS (SELECT 1 FROM slices WHERE feed = 'crashes' AND slice_date = crash_date AND {_IN_RANGE})
    UNION ALL {_VALID_CRASHES} AND in_slice AND {_IN_RANGE} AND crash_date = slice_date"""

PEOPLE_WITHOUT_DAY = (
    f"SELECT * FROM person WHERE crash_date IS DISTINCT FROM DATE '{CUTOFF}'"
)

MERGED_CRASHES = f"""
    WITH {FEED_RECORDS}, versions AS (SELECT * FROM crashes UNION ALL {_VALID_CRASHES})
    SELECT * FROM {current_rows_sql("versions", CRASH_COLUMNS)}"""

WIDENED_CRASHES = f"""
    WITH {FEED_RECORDS},
    latest AS (
        SELECT collision_id, record ->> 'contributing_factor' AS contributing_factor,
               record ->> 'report_channel' AS report_channel
        FROM crash_records WHERE bad_columns IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY collision_id ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1)
    SELECT * FROM crashes LEFT JOIN latest USING (collision_id)"""

CALL_OUTCOMES = f"""
    WITH {FEED_RECORDS},
    calls AS (SELECT * FROM ({CHECKED_CALLS}) JOIN backfill_requests USING (backfill_id)),
    counts AS (SELECT feed, slice_date, count(*) AS total, count(bad_columns) AS bad FROM checked GROUP BY ALL),
    covered AS (
        SELECT backfill_id, total, bad,
               row_number() OVER (PARTITION BY feed, slice_date ORDER BY requested_at, backfill_id) = 1 AS loads
        FROM slices LEFT JOIN counts USING (feed, slice_date)
        JOIN calls ON status = 'run' AND feed = table_name AND slice_date BETWEEN start_day AND end_day)
    SELECT backfill_id, CASE WHEN status LIKE 'bad%' THEN 'refused' ELSE status END AS status,
           count(*) FILTER (loads) AS days_loaded, count(*) FILTER (NOT loads) AS days_skipped,
           CASE WHEN status = 'run' THEN days - count(loads) ELSE 0 END AS days_failed,
           coalesce(sum(total - bad) FILTER (loads), 0)::BIGINT AS rows_loaded,
           coalesce(sum(bad) FILTER (loads), 0)::BIGINT AS rows_rejected
    FROM calls LEFT JOIN covered USING (backfill_id) GROUP BY backfill_id, status, days"""

COMPACTED_PEOPLE = f"""
    SELECT * FROM {CURRENT_PERSON}
    JOIN (SELECT unique_id, count(*) AS copies FROM person GROUP BY ALL) USING (unique_id)"""

CAUGHT_UP_DAYS = f"""
    WITH {FEED_RECORDS},
    missing AS (
        SELECT feed, unnest(generate_series(DATE '{FEED_START}', DATE '{LOAD_DAY}', INTERVAL 1 DAY))::DATE AS slice_date
        FROM (VALUES ('crashes'), ('person')) feeds(feed)
        EXCEPT (SELECT 'crashes', crash_date FROM crashes UNION SELECT 'person', crash_date FROM person)),
    added AS (
        SELECT feed, slice_date, count(*) AS n FROM checked
        WHERE bad_columns IS NULL AND crash_date = slice_date GROUP BY ALL)
    SELECT feed AS table_name, slice_date AS crash_date,
           CASE WHEN latest IS NULL THEN 'no_slice' ELSE 'loaded' END AS status, coalesce(n, 0) AS rows_loaded
    FROM missing LEFT JOIN slices USING (feed, slice_date) LEFT JOIN added USING (feed, slice_date)"""
