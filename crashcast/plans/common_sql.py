"""DuckDB SQL fragments shared by the reference queries in the other `*_sql` modules.

The queries read the input tables as views and use the dates in `defaults`. They prioritize
simplicity and independence from the Spark implementation over scalability.
"""

from crashcast.functions.collisions import INJURED, KILLED

CRASH_COLUMNS = {
    "collision_id": "BIGINT",
    "crash_date": "DATE",
    "crash_time": "VARCHAR",
    "borough": "VARCHAR",
    "zip_code": "VARCHAR",
    "latitude": "DOUBLE",
    "longitude": "DOUBLE",
    "on_street_name": "VARCHAR",
    "cross_street_name": "VARCHAR",
    "number_of_persons_injured": "BIGINT",
    "number_of_persons_killed": "BIGINT",
}
PERSON_COLUMNS = {
    "unique_id": "BIGINT",
    "collision_id": "BIGINT",
    "crash_date": "DATE",
    "crash_time": "VARCHAR",
    "person_type": "VARCHAR",
    "person_injury": "VARCHAR",
    "person_age": "BIGINT",
    "person_sex": "VARCHAR",
}


def current_rows_sql(table: str, column_types: dict[str, str]) -> str:
    """Build a subquery that selects the latest row per key, using the first column as the key."""
    key_col, *value_cols = column_types
    order_by = ", ".join(
        f"{col_name} DESC NULLS LAST" for col_name in ["loaded_at", *value_cols]
    )
    return f"""(SELECT * FROM {table} WHERE {key_col} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key_col} ORDER BY {order_by}) = 1)"""


def parse_date_sql(expr: str) -> str:
    """Build an expression that parses a year-month-day string as a date, or returns null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d?-\d\d?') AND NOT starts_with({expr}, '0000')
        THEN TRY_CAST({expr} AS DATE) END"""


CURRENT_CRASHES = current_rows_sql("crashes", CRASH_COLUMNS)
CURRENT_PERSON = current_rows_sql("person", PERSON_COLUMNS)

CURRENT_FORECASTS = """(SELECT * FROM zip_predictions
    QUALIFY row_number() OVER (PARTITION BY zip_code, ds ORDER BY published_at DESC, publish_id DESC) = 1)"""

ZIP_ACTUALS = "(SELECT zip_code, crash_date AS ds, count(DISTINCT collision_id) AS crashes FROM crashes GROUP BY ALL)"

ZIP_SERIES = """(SELECT zip_code, crash_date AS ds, count(*) AS y FROM crashes
    WHERE zip_code IS NOT NULL AND crash_date IS NOT NULL GROUP BY ALL)"""

SEVERITY = f"""CASE
    WHEN {INJURED} > 0 AND {KILLED} = 0 THEN 'Injury'
    WHEN {INJURED} > 0 AND {KILLED} > 0 THEN 'Injury+Death'
    WHEN {INJURED} = 0 AND {KILLED} > 0 THEN 'Death'
    ELSE 'Unspecified' END"""

CASUALTY_TOTALS = """count(*) AS collisions,
    sum(greatest(coalesce(number_of_persons_injured, 0), 0))::BIGINT AS injured,
    sum(greatest(coalesce(number_of_persons_killed, 0), 0))::BIGINT AS killed"""

VALID_POSITION = (
    "(latitude <> 0 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"
)

MINUTE_OF_DAY = r"""CASE WHEN regexp_full_match(crash_time, '([01]?\d|2[0-3]):[0-5]\d')
    THEN split_part(crash_time, ':', 1)::INT * 60 + split_part(crash_time, ':', 2)::INT END"""
