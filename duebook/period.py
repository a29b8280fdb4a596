"""Default accounting period settings for jobs."""

from datetime import date

CLOSE_DATE = date(2024, 6, 30)
LAST_YEAR_END = date(2023, 12, 31)
BUCKET_WIDTH = 30
HISTORY_MONTHS = 24
