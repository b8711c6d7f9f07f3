"""DuckDB SQL equivalents of the queries in `series`."""

from crashcast.plans.common_sql import ZIP_ACTUALS, ZIP_SERIES, parse_date_sql
from crashcast.plans.defaults import CUTOFF

_TRAINING_SERIES = f"(SELECT * FROM {ZIP_SERIES} WHERE ds <= DATE '{CUTOFF}')"

CITY_SERIES = f"""
    SELECT ds, count(*) AS y FROM (SELECT crash_date AS ds FROM crashes) WHERE ds <= DATE '{CUTOFF}'
    GROUP BY ds ORDER BY ds"""

SERIES_PROFILE = f"""
    SELECT zip_code, count(*) AS observed_days, min(ds) AS first_ds, max(ds) AS last_ds,
           coalesce(max(step) - 1, 0) AS longest_gap, sum(y)::BIGINT AS total, max(y) AS max_y
    FROM (SELECT *, lead(ds) OVER (PARTITION BY zip_code ORDER BY ds) - ds AS step FROM {_TRAINING_SERIES})
    GROUP BY zip_code"""

HEADS_AND_TAILS = f"""
    WITH sides AS (
        SELECT *, 'head' AS side FROM {_TRAINING_SERIES} QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY ds) <= 5
        UNION ALL
        SELECT *, 'tail' FROM {_TRAINING_SERIES} QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY ds DESC) <= 5)
    SELECT zip_code, side, (row_number() OVER (PARTITION BY zip_code, side ORDER BY ds))::INT AS position, ds, y
    FROM sides"""

ROLLING_TREND = f"""
    WITH days AS (
        SELECT zip_code, unnest(generate_series(min(ds), DATE '{CUTOFF}', INTERVAL 1 DAY))::DATE AS ds
        FROM {_TRAINING_SERIES} GROUP BY zip_code),
    filled AS (
        SELECT zip_code, ds, coalesce(a.crashes, 0) AS n FROM days LEFT JOIN {ZIP_ACTUALS} a USING (zip_code, ds)),
    summed AS (
        SELECT zip_code, ds, n AS crashes,
               CASE WHEN count(*) OVER short = 7 THEN sum(n) OVER short END::BIGINT AS sum_7,
               CASE WHEN count(*) OVER long = 28 THEN sum(n) OVER long END::BIGINT AS sum_28
        FROM filled
        WINDOW short AS (PARTITION BY zip_code ORDER BY ds ROWS 6 PRECEDING),
               long AS (PARTITION BY zip_code ORDER BY ds ROWS 27 PRECEDING))
    SELECT s.*, s.sum_28 / nullif(earlier.sum_28, 0) AS year_ratio
    FROM summed s LEFT JOIN summed earlier ON earlier.zip_code = s.zip_code AND earlier.ds = s.ds - 364"""

SERIES_LINES = rf"""
    WITH lines AS (
        SELECT file_id, generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS line
        FROM (SELECT file_id, string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS parts
              FROM series_files)),
    fields AS (
        SELECT *, [regexp_replace(field, '^"(.*)"$', '\1') FOR field IN string_split(line, ',')] AS f
        FROM lines WHERE line_no > 1 AND line <> ''),
    typed AS (
        SELECT *, {parse_date_sql("f[1]")} AS d,
               CASE WHEN regexp_full_match(f[2], '-?\d+') THEN TRY_CAST(f[2] AS BIGINT) END AS n
        FROM fields)
    SELECT file_id, line_no,
           len(f) = 2 AND length(f[1]) = 10 AND d IS NOT NULL AND (f[2] = '' OR n IS NOT NULL) AS well_formed,
           CASE WHEN well_formed THEN d END AS ds, CASE WHEN well_formed THEN n END AS y
    FROM typed"""
