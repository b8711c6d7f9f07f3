"""Default dates and series keys for the predefined queries."""

from datetime import date

from crashcast.schedule import cutoff_day, load_day

ZIP_KEYS = ["zip_code"]
FILE_KEYS = ["file_id"]

# Fields present in the crashes feed but missing from the destination table schema.
NEW_COLUMNS = "contributing_factor STRING, report_channel STRING"

RUN_DATE = date(2025, 8, 1)
LOAD_DAY = load_day(RUN_DATE)
CUTOFF = cutoff_day(RUN_DATE)

CHART_START = date(2025, 1, 1)
FEED_START = date(2025, 5, 1)
FEED_END = date(2025, 7, 31)
MODEL_CUTOFF = date(2025, 5, 1)
CALIBRATION_END = date(2025, 4, 30)
FIRST_PAST_CUTOFF = date(2024, 11, 1)
LAST_PAST_CUTOFF = date(2024, 11, 30)
PAST_RUN_DATES = tuple(date(2025, month, 1) for month in range(1, RUN_DATE.month + 1))
