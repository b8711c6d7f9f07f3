"""DuckDB reference queries for `dashboard`."""

from crashcast.plans.common_sql import CURRENT_FORECASTS, SEVERITY, ZIP_ACTUALS
from crashcast.plans.defaults import CHART_START, CUTOFF

DAY_TILES = f"""
    WITH actual AS (SELECT crash_date AS ds, count(DISTINCT collision_id) AS n FROM crashes GROUP BY ALL)
    SELECT n AS crashes, round(f.yhat) + 0.0 AS yhat, round(n - f.yhat) + 0.0 AS delta
    FROM predictions f LEFT JOIN actual USING (ds) WHERE ds = DATE '{CUTOFF}'"""

ZIP_DAY_TILES = f"""
    SELECT zip_code, ds, a.crashes, round(f.yhat) + 0.0 AS yhat, round(a.crashes - f.yhat) + 0.0 AS delta
    FROM {CURRENT_FORECASTS} f LEFT JOIN {ZIP_ACTUALS} a USING (zip_code, ds)"""

CHART_OF_ALL_DAYS = """
    WITH days AS (
        SELECT crash_date, count(*) AS people_involved, count(DISTINCT collision_id) AS crashes
        FROM person WHERE crash_date IS NOT NULL GROUP BY ALL)
    SELECT days.*, coalesce(round(f.yhat), 0) + 0.0 AS yhat,
           coalesce(f.yhat_lower, 0) AS lower_bound, coalesce(f.yhat_upper, 0) AS upper_bound
    FROM days LEFT JOIN predictions f ON f.ds = days.crash_date"""

CHART = f"{CHART_OF_ALL_DAYS} WHERE crash_date BETWEEN DATE '{CHART_START}' AND DATE '{CUTOFF}' ORDER BY crash_date"

MAP_LAYER = f"""
    SELECT crash_date, collision_id, crash_time, latitude, longitude,
           (SELECT count(*) FROM person p WHERE p.collision_id = c.collision_id AND p.crash_date = c.crash_date)
               AS people_involved,
           number_of_persons_injured, number_of_persons_killed, {SEVERITY} AS person_injury
    FROM crashes c WHERE crash_date IS NOT NULL AND latitude <> 0"""

MAP_POINTS = f"SELECT * EXCLUDE (crash_date) FROM ({MAP_LAYER}) WHERE crash_date = DATE '{CUTOFF}'"

PEOPLE_PER_COLLISION = """
    SELECT collision_id, count(*) AS people_involved, count(DISTINCT unique_id) AS distinct_people
    FROM person WHERE collision_id IS NOT NULL GROUP BY ALL"""

EXACT_COLLISIONS_PER_PERIOD = """
    SELECT grain, CASE WHEN grain = 'all' THEN 'all' ELSE left(crash_date::VARCHAR, width) END AS period,
           count(*) AS people_involved, count(DISTINCT collision_id) AS crashes
    FROM (SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain, unnest([10, 7, 4, 0]) AS width FROM person)
    WHERE crash_date IS NOT NULL AND collision_id IS NOT NULL GROUP BY ALL"""
