"""DuckDB reference queries for `breakdowns`."""

from crashcast.plans.common_sql import (
    CASUALTY_TOTALS,
    CURRENT_CRASHES,
    CURRENT_PERSON,
    MINUTE_OF_DAY,
    SEVERITY,
)


def _normalize_name(col_name: str) -> str:
    return f"upper(regexp_replace(trim({col_name}, ' '), ' +', ' ', 'g'))"


SEVERITY_ROLLUP = f"""
    WITH levelled AS (
        SELECT *, unnest(['zip', 'borough', 'city']) AS level FROM {CURRENT_CRASHES} WHERE crash_date IS NOT NULL)
    SELECT level, CASE WHEN level = 'city' THEN '' ELSE coalesce(borough, '') END AS borough,
           CASE WHEN level = 'zip' THEN coalesce(zip_code, '') ELSE '' END AS zip_code,
           date_trunc('month', crash_date)::DATE AS month, {SEVERITY} AS severity, {CASUALTY_TOTALS}
    FROM levelled GROUP BY 1, 2, 3, 4, 5"""

HOUR_WEEKDAY_PROFILE = f"""
    SELECT isodow(crash_date)::INT AS weekday, coalesce(({MINUTE_OF_DAY}) // 60, -1) AS hour, count(*) AS collisions,
           count(*) FILTER (number_of_persons_injured > 0 OR number_of_persons_killed > 0) AS harmful,
           harmful / collisions AS harmful_share
    FROM {CURRENT_CRASHES} WHERE crash_date IS NOT NULL GROUP BY 1, 2"""

TOP_INTERSECTIONS = f"""
    WITH cleaned AS (
        SELECT * REPLACE ({_normalize_name("borough")} AS borough),
               {_normalize_name("on_street_name")} AS one, {_normalize_name("cross_street_name")} AS other
        FROM {CURRENT_CRASHES}),
    pairs AS (
        SELECT borough, least(one, other) AS street_a, greatest(one, other) AS street_b, {CASUALTY_TOTALS}
        FROM cleaned WHERE borough <> '' AND one <> '' AND other <> '' GROUP BY ALL)
    SELECT borough,
           row_number() OVER (PARTITION BY borough ORDER BY collisions DESC, injured DESC, street_a, street_b)::INT
               AS position,
           street_a, street_b, collisions, injured, killed
    FROM pairs QUALIFY position <= 20"""

FREQUENT_STREETS = f"""
    SELECT street, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM (SELECT {_normalize_name("on_street_name")} AS street FROM crashes) WHERE street <> ''
    GROUP BY street QUALIFY estimated_rows >= 0.005 * total_rows"""

OUTCOMES_BY_BOROUGH = f"""
    SELECT coalesce(c.borough, 'unknown') AS borough, coalesce(person_type, 'unknown') AS person_type,
           CASE WHEN person_age < 0 THEN 'unknown' WHEN person_age < 18 THEN '0-17' WHEN person_age < 35 THEN '18-34'
                WHEN person_age < 65 THEN '35-64' WHEN person_age <= 110 THEN '65-110' ELSE 'unknown' END AS age_band,
           count(*) AS people, count(*) FILTER (person_injury = 'Injured') AS injured,
           count(*) FILTER (person_injury = 'Killed') AS killed, count(DISTINCT collision_id) AS collisions
    FROM {CURRENT_PERSON} p LEFT JOIN {CURRENT_CRASHES} c USING (collision_id) GROUP BY 1, 2, 3"""
