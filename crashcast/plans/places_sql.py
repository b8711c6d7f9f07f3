"""DuckDB SQL equivalents of the queries in `places`."""

from crashcast.plans.common_sql import (
    CASUALTY_TOTALS,
    CURRENT_CRASHES,
    MINUTE_OF_DAY,
    VALID_POSITION,
)

_GEOLOCATED_CRASHES = f"(SELECT * FROM {CURRENT_CRASHES} WHERE {VALID_POSITION})"

_HAVERSINE_DISTANCE_M = """2 * 6371000 * asin(least(1, sqrt(
    pow(sin(radians(a.latitude - b.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2))))"""

GRID_DENSITY = f"""
    SELECT cells_per_degree, floor(latitude * cells_per_degree)::BIGINT AS cell_y,
           floor(longitude * cells_per_degree)::BIGINT AS cell_x, {CASUALTY_TOTALS}
    FROM (SELECT *, unnest([32, 128, 512]) AS cells_per_degree FROM {_GEOLOCATED_CRASHES}) GROUP BY ALL"""

HOTSPOTS = f"""
    WITH RECURSIVE dense AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY cell_y, cell_x) AS id FROM (
            SELECT floor(latitude * 512)::BIGINT AS cell_y, floor(longitude * 512)::BIGINT AS cell_x,
                   count(*) AS collisions
            FROM {_GEOLOCATED_CRASHES} GROUP BY ALL HAVING collisions >= 15)),
    links AS MATERIALIZED (
        SELECT a.id, b.id AS neighbour FROM dense a JOIN dense b
        ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1 AND b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1),
    reached AS (
        SELECT id, id AS origin FROM links GROUP BY id HAVING min(neighbour) = id
        UNION SELECT neighbour, origin FROM reached JOIN links USING (id)),
    roots AS (SELECT id, min(origin) AS root FROM reached GROUP BY id)
    SELECT d.cell_y, d.cell_x, d.collisions, r.cell_y AS hotspot_y, r.cell_x AS hotspot_x,
           count(*) OVER (PARTITION BY root) AS hotspot_cells,
           (sum(d.collisions) OVER (PARTITION BY root))::BIGINT AS hotspot_collisions
    FROM dense d JOIN roots ON roots.id = d.id JOIN dense r ON r.id = root"""

FILLED_ZIP_CODES = f"""
    WITH placed AS MATERIALIZED (SELECT *, coalesce(trim(zip_code, ' '), '') = '' AS lacks FROM {_GEOLOCATED_CRASHES}),
    nearest AS (
        SELECT a.collision_id, b.zip_code, round({_HAVERSINE_DISTANCE_M})::INT AS distance_m
        FROM (SELECT *, floor(latitude * 1000) + unnest([-1, 0, 1]) AS band FROM placed WHERE lacks) a
        JOIN (SELECT *, floor(latitude * 1000) AS band FROM placed WHERE NOT lacks) b USING (band)
        WHERE distance_m <= 100
        QUALIFY row_number() OVER (PARTITION BY a.collision_id ORDER BY distance_m, b.zip_code) = 1)
    SELECT collision_id, nearest.zip_code, distance_m FROM placed LEFT JOIN nearest USING (collision_id) WHERE lacks"""

DUPLICATE_GROUPS = f"""
    WITH RECURSIVE timed AS MATERIALIZED (SELECT *, {MINUTE_OF_DAY} AS minutes FROM {_GEOLOCATED_CRASHES}),
    links AS MATERIALIZED (
        SELECT a.collision_id, b.collision_id AS other FROM timed a JOIN timed b USING (crash_date)
        WHERE a.collision_id <> b.collision_id AND abs(a.minutes - b.minutes) <= 10 AND {_HAVERSINE_DISTANCE_M} <= 50),
    reached AS (
        SELECT collision_id, collision_id AS origin FROM links
        UNION SELECT other, origin FROM reached JOIN links USING (collision_id))
    SELECT collision_id, min(origin) AS group_id, count(*) AS group_size FROM reached GROUP BY collision_id"""
