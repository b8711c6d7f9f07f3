"""DuckDB reference queries for `feed`."""

from crashcast.plans.common_sql import (
    CRASH_COLUMNS,
    CURRENT_CRASHES,
    PERSON_COLUMNS,
    parse_date_sql,
)
from crashcast.plans.defaults import FEED_END, FEED_START

_WIRE_PATTERNS = {
    "BIGINT": r"-?\d+",
    "DOUBLE": r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?",
    "DATE": r"[\d-]+T([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\.\d{1,6}",
    "VARCHAR": r"(?s).*",
}


def _typed_records_sql(feed_name: str, column_types: dict[str, str]) -> str:
    select_exprs, error_exprs = [], []
    for name, dtype in column_types.items():
        raw = f"json_extract_string(record, '$.{name}')"
        parsed = (
            parse_date_sql(f"split_part({raw}, 'T', 1)")
            if dtype == "DATE"
            else f"TRY_CAST({raw} AS {dtype})"
        )
        select_exprs.append(
            f"CASE WHEN regexp_full_match({raw}, '{_WIRE_PATTERNS[dtype]}') THEN {parsed} END AS {name}"
        )
        is_present = f"{raw} <> ''" if dtype == "DATE" else f"{raw} IS NOT NULL"
        error_exprs.append(
            f"CASE WHEN {is_present} AND {name} IS NULL THEN '{name}' END"
        )
    return f"""SELECT *, CASE WHEN json_type(record) <> 'OBJECT' THEN '*'
            ELSE nullif(array_to_string(list_sort([{", ".join(error_exprs)}]), ','), '') END AS bad_columns
        FROM (SELECT *, {", ".join(select_exprs)}, fetched_at AS loaded_at FROM records WHERE feed = '{feed_name}')"""


FEED_RECORDS = f"""
    fetches AS (
        SELECT feed, slice_date, fetched_at,
               bool_and(CASE WHEN status_code = 200 AND json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)
                   AS good
        FROM feed_responses GROUP BY ALL),
    slices AS (SELECT feed, slice_date, max(fetched_at) AS latest FROM fetches WHERE good GROUP BY ALL),
    arrays AS MATERIALIZED (
        SELECT response_id, feed, slice_date, fetched_at, fetched_at = latest AS in_slice,
               json_extract(CASE WHEN good THEN body END, '$[*]') AS elements
        FROM feed_responses JOIN fetches USING (feed, slice_date, fetched_at) JOIN slices USING (feed, slice_date)),
    records AS (
        SELECT * EXCLUDE (elements), generate_subscripts(elements, 1)::INT AS position,
               coalesce(unnest(elements)::VARCHAR, 'null') AS record
        FROM arrays),
    crash_records AS ({_typed_records_sql("crashes", CRASH_COLUMNS)}),
    person_records AS ({_typed_records_sql("person", PERSON_COLUMNS)}),
    checked AS (SELECT * FROM (FROM crash_records UNION ALL BY NAME FROM person_records) WHERE in_slice)"""

SLICE_RECORDS = f"""
    WITH {FEED_RECORDS}
    SELECT response_id, position, feed, slice_date,
           CASE WHEN json_type(record) = 'OBJECT' THEN len(list_distinct(json_keys(record))) END::INT AS key_count,
           record
    FROM records WHERE in_slice"""

REJECTED_RECORDS = f"""
    WITH {FEED_RECORDS}
    SELECT response_id, position, feed, slice_date, bad_columns, record FROM checked WHERE bad_columns IS NOT NULL"""

LOAD_AUDIT = f"""
    WITH {FEED_RECORDS},
    days AS (
        SELECT feed, unnest(generate_series(DATE '{FEED_START}', DATE '{FEED_END}', INTERVAL 1 DAY))::DATE AS slice_date
        FROM (VALUES ('crashes'), ('person')) feeds(feed)),
    tried AS (SELECT feed, slice_date, count(*) AS n, count(*) FILTER (NOT good) AS failed FROM fetches GROUP BY ALL),
    got AS (SELECT feed, slice_date, count(*) AS total, count(bad_columns) AS bad FROM checked GROUP BY ALL)
    SELECT feed, slice_date,
           CASE WHEN n IS NULL THEN 'not_fetched' WHEN n = failed THEN 'failed'
                WHEN total IS NULL THEN 'empty' ELSE 'loaded' END AS status,
           coalesce(n, 0) AS fetches, coalesce(failed, 0) AS failed_fetches, coalesce(total, 0) AS records,
           coalesce(total - bad, 0) AS accepted, coalesce(bad, 0) AS rejected
    FROM days LEFT JOIN tried USING (feed, slice_date) LEFT JOIN got USING (feed, slice_date)"""

SCHEMA_DRIFT = f"""
    WITH {FEED_RECORDS},
    seen AS (
        SELECT feed, field, count(*) AS n, min(slice_date) AS first_slice, max(slice_date) AS last_slice
        FROM (SELECT feed, slice_date, unnest(list_distinct(json_keys(record))) AS field FROM checked) GROUP BY ALL),
    wanted AS (
        SELECT 'crashes' AS feed, unnest({list(CRASH_COLUMNS)}) AS field, true AS known
        UNION ALL SELECT 'person', unnest({list(PERSON_COLUMNS)}), true)
    SELECT feed, field, CASE WHEN known IS NULL THEN 'dropped' WHEN n IS NULL THEN 'absent' ELSE 'kept' END AS status,
           coalesce(n, 0) AS records, first_slice, last_slice
    FROM seen FULL JOIN wanted USING (feed, field)"""

FEED_TABLE_DIFFERENCES = f"""
    WITH {FEED_RECORDS},
    sent AS (
        SELECT {", ".join(CRASH_COLUMNS)} FROM crash_records
        WHERE in_slice AND bad_columns IS NULL AND collision_id IS NOT NULL AND crash_date = slice_date),
    kept AS (
        SELECT {", ".join(CRASH_COLUMNS)} FROM {CURRENT_CRASHES}
        WHERE crash_date IN (SELECT slice_date FROM slices WHERE feed = 'crashes'))
    SELECT DISTINCT crash_date, collision_id,
           CASE WHEN kept.collision_id IS NULL THEN 'only_in_feed'
                WHEN sent.collision_id IS NULL THEN 'only_in_table' ELSE 'changed' END AS difference
    FROM sent FULL JOIN kept USING (crash_date, collision_id)
    EXCEPT SELECT crash_date, collision_id, 'changed' FROM (FROM sent INTERSECT FROM kept)"""

FETCH_CHANGES = f"""
    WITH {FEED_RECORDS},
    pairs AS (
        SELECT feed, slice_date, fetched_at,
               lag(fetched_at) OVER (PARTITION BY feed, slice_date ORDER BY fetched_at) AS previous_fetched_at
        FROM fetches WHERE good QUALIFY previous_fetched_at IS NOT NULL),
    sent AS (
        SELECT feed, slice_date, fetched_at, collision_id AS id, to_json(({", ".join(CRASH_COLUMNS)})) AS form
        FROM crash_records WHERE bad_columns IS NULL
        UNION ALL SELECT feed, slice_date, fetched_at, unique_id, to_json(({", ".join(PERSON_COLUMNS)}))
        FROM person_records WHERE bad_columns IS NULL),
    forms AS (
        SELECT p.*, id, list(form) FILTER (s.fetched_at = previous_fetched_at) AS earlier,
               list(form) FILTER (s.fetched_at = p.fetched_at) AS later
        FROM pairs p LEFT JOIN sent s ON s.feed = p.feed AND s.slice_date = p.slice_date AND id IS NOT NULL
        GROUP BY ALL)
    SELECT feed, slice_date, fetched_at, previous_fetched_at,
           count(later) FILTER (earlier IS NULL) AS added, count(earlier) FILTER (later IS NULL) AS withdrawn,
           count(*) FILTER (NOT list_has_any(earlier, later)) AS amended,
           count(*) FILTER (list_has_any(earlier, later)) AS unchanged
    FROM forms GROUP BY ALL"""

_CALLS = f"""(
    SELECT *, {parse_date_sql("start_date")} AS start_day, {parse_date_sql("end_date")} AS end_day FROM backfill_requests)"""

CHECKED_CALLS = f"""
    SELECT backfill_id,
           CASE WHEN start_day IS NULL THEN 'bad_start' WHEN end_day IS NULL THEN 'bad_end'
                WHEN coalesce(table_name, '') NOT IN ('crashes', 'person') THEN 'bad_table'
                WHEN dryrun THEN 'dry_run' ELSE 'run' END AS status,
           start_day, end_day,
           CASE WHEN status IN ('run', 'dry_run') THEN greatest(end_day - start_day + 1, 0) END AS days
    FROM {_CALLS}"""

PLANNED_DAYS = f"""
    SELECT table_name, slice_date, count(*) AS requests, min(requested_at) AS first_requested_at
    FROM (SELECT *, unnest(generate_series(start_day, end_day, INTERVAL 1 DAY))::DATE AS slice_date
          FROM {_CALLS} WHERE NOT dryrun AND table_name IN ('crashes', 'person'))
    GROUP BY ALL"""
