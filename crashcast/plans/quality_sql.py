"""DuckDB SQL equivalents of the queries in `quality`."""

from crashcast.plans.common_sql import (
    CRASH_COLUMNS,
    CURRENT_CRASHES,
    CURRENT_PERSON,
    MINUTE_OF_DAY,
    PERSON_COLUMNS,
    VALID_POSITION,
)
from crashcast.plans.defaults import CUTOFF, LOAD_DAY, PAST_RUN_DATES, RUN_DATE

MONTHLY_QUALITY_ISSUES = f"""
    SELECT coalesce(strftime(crash_date, '%Y-%m'), 'unknown') AS month, count(*) AS total_rows,
           count(*) FILTER (collision_id IS NULL) AS no_id,
           count(collision_id) - count(DISTINCT collision_id) AS surplus_rows,
           count(*) FILTER (coalesce(latitude, 0) = 0) AS unlocated,
           count(*) FILTER (latitude <> 0 AND {VALID_POSITION} IS NOT TRUE) AS bad_location,
           count(*) FILTER (({MINUTE_OF_DAY}) IS NULL) AS bad_time,
           count(*) FILTER (coalesce(trim(zip_code, ' '), '') = '') AS no_zip,
           count(*) FILTER (coalesce(number_of_persons_injured, -1) < 0 OR coalesce(number_of_persons_killed, -1) < 0)
               AS bad_counts
    FROM crashes GROUP BY 1"""

RECONCILED_COUNTS = """
    WITH c AS (
        SELECT crash_date, count(*) AS n, list_distinct(list(collision_id)) AS ids FROM crashes GROUP BY crash_date),
    p AS (SELECT crash_date, list_distinct(list(collision_id)) AS ids FROM person GROUP BY crash_date)
    SELECT crash_date, coalesce(n, 0) AS crash_rows,
           coalesce(len(c.ids), 0) AS crash_ids, coalesce(len(p.ids), 0) AS person_ids,
           crash_ids - coalesce(len(list_intersect(c.ids, p.ids)), 0) AS only_in_crashes,
           person_ids - coalesce(len(list_intersect(c.ids, p.ids)), 0) AS only_in_person
    FROM c FULL JOIN p USING (crash_date) WHERE crash_date IS NOT NULL"""

INCONSISTENCIES = f"""
    WITH compared AS (
        SELECT collision_id, count(unique_id) AS people, count(c.loaded_at) > 0 AS known,
               bool_or(p.crash_date <> c.crash_date) AS dates,
               any_value(number_of_persons_injured) <> count(*) FILTER (person_injury = 'Injured') AS injured,
               any_value(number_of_persons_killed) <> count(*) FILTER (person_injury = 'Killed') AS killed
        FROM {CURRENT_CRASHES} c FULL JOIN {CURRENT_PERSON} p USING (collision_id)
        WHERE collision_id IS NOT NULL GROUP BY collision_id)
    SELECT collision_id, 'no_people' AS problem, people FROM compared WHERE people = 0
    UNION ALL SELECT collision_id, 'no_crash', people FROM compared WHERE NOT known
    UNION ALL SELECT collision_id, 'date_differs', people FROM compared WHERE dates
    UNION ALL SELECT collision_id, 'injured_differs', people FROM compared WHERE people > 0 AND injured
    UNION ALL SELECT collision_id, 'killed_differs', people FROM compared WHERE people > 0 AND killed"""

_VERSIONED_COLUMNS = [
    "crash_date",
    "latitude",
    "longitude",
    "number_of_persons_injured",
    "number_of_persons_killed",
]

REVISION_HISTORY = f"""
    WITH loads AS (
        SELECT * FROM crashes WHERE collision_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY collision_id, loaded_at
            ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in CRASH_COLUMNS)}) = 1),
    changes AS (
        SELECT * FROM loads WINDOW w AS (PARTITION BY collision_id ORDER BY loaded_at)
        QUALIFY row_number() OVER w = 1
            OR {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER w" for name in _VERSIONED_COLUMNS)})
    SELECT collision_id, (row_number() OVER w)::INT AS version, {", ".join(_VERSIONED_COLUMNS)},
           loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
    FROM changes WINDOW w AS (PARTITION BY collision_id ORDER BY loaded_at)"""

MISSING_RANGES = f"""
    WITH present AS (
        SELECT 'crashes' AS table_name, crash_date FROM crashes UNION SELECT 'person', crash_date FROM person),
    missing AS (
        SELECT table_name, unnest(generate_series(min(crash_date), DATE '{LOAD_DAY}', INTERVAL 1 DAY))::DATE AS d
        FROM present GROUP BY table_name EXCEPT SELECT * FROM present)
    SELECT table_name, min(d) AS start_date, max(d) AS end_date, count(*) AS days
    FROM (SELECT *, d - (row_number() OVER (PARTITION BY table_name ORDER BY d))::INT AS run FROM missing)
    GROUP BY table_name, run"""

_FIRST_REPORTS = """
    SELECT min(crash_date) AS ds, min(loaded_at)::DATE - min(crash_date) AS lag_days
    FROM crashes WHERE collision_id IS NOT NULL AND crash_date IS NOT NULL"""

DUPLICATES_PER_DAY = f"""
    SELECT *, repeated_rows / total_rows AS repeated_share FROM (
        SELECT 'crashes' AS table_name, crash_date, count(*) AS total_rows,
               count(*) - count(DISTINCT ({", ".join(CRASH_COLUMNS)})) AS repeated_rows
        FROM crashes GROUP BY crash_date
        UNION ALL SELECT 'person', crash_date, count(*), count(*) - count(DISTINCT ({", ".join(PERSON_COLUMNS)}))
        FROM person GROUP BY crash_date)
    WHERE crash_date IS NOT NULL AND repeated_rows > 0"""

LAG_CURVE = f"""
    SELECT date_trunc('month', ds)::DATE AS month, wait_days, count(*) AS collisions,
           count(*) FILTER (lag_days <= wait_days) AS arrived, arrived / collisions AS arrived_share
    FROM (SELECT *, unnest([6, 14, 30, 61, 120]) AS wait_days FROM ({_FIRST_REPORTS} GROUP BY collision_id))
    GROUP BY 1, 2"""

NOWCAST = f"""
    WITH reports AS MATERIALIZED ({_FIRST_REPORTS} AND loaded_at < DATE '{RUN_DATE}' GROUP BY collision_id),
    days AS (
        SELECT unnest(generate_series(DATE '{CUTOFF}', DATE '{LOAD_DAY}' - 1, INTERVAL 1 DAY))::DATE AS ds),
    aged AS (SELECT ds, (DATE '{RUN_DATE}' - 1 - ds)::INT AS age_days FROM days)
    SELECT *, seen / nullif(completeness, 0) AS estimate FROM (
        SELECT ds, age_days, (SELECT count(*) FROM reports r WHERE r.ds = aged.ds) AS seen,
               (SELECT avg((lag_days <= age_days)::INT) FROM reports r WHERE r.ds < DATE '{CUTOFF}' AND lag_days <= 61)
                   AS completeness
        FROM aged)"""

VINTAGES = f"""
    SELECT run_date, crash_date AS ds, count(*) FILTER (loaded_at < run_date) AS y_then, count(*) AS y_now
    FROM (SELECT *, unnest({[str(run_date) for run_date in PAST_RUN_DATES]})::DATE AS run_date FROM crashes)
    WHERE crash_date <= run_date - 61 GROUP BY 1, 2"""

AMENDMENTS = f"""
    WITH history AS ({REVISION_HISTORY}), changes AS (
        SELECT a.collision_id, b.valid_from::DATE - a.crash_date AS age, unnest([
            CASE WHEN a.crash_date IS DISTINCT FROM b.crash_date THEN 'crash_date' END,
            CASE WHEN a.latitude IS DISTINCT FROM b.latitude THEN 'latitude' END,
            CASE WHEN a.longitude IS DISTINCT FROM b.longitude THEN 'longitude' END,
            CASE WHEN a.number_of_persons_injured IS DISTINCT FROM b.number_of_persons_injured
                 THEN 'number_of_persons_injured' END,
            CASE WHEN a.number_of_persons_killed IS DISTINCT FROM b.number_of_persons_killed
                 THEN 'number_of_persons_killed' END]) AS field
        FROM history a JOIN history b ON a.collision_id = b.collision_id AND b.version = a.version + 1)
    SELECT field, count(*) AS amendments, count(DISTINCT collision_id) AS collisions,
           count(*) FILTER (age > 61) AS late_amendments, avg(age) AS mean_age_days, max(age)::INT AS max_age_days
    FROM changes WHERE field IS NOT NULL GROUP BY field"""
