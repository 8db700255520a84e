"""Date conversions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECONDS_PER_DAY = 86_400
LAST_SECOND_OF_2099 = 4_102_444_799


def date_from_yyyymmdd(column: str) -> Column:
    """Convert an eight-digit integer such as 20240229 to a date; null if the date is invalid."""
    timestamp_sql = f"try_make_timestamp_ntz({column} DIV 10000, {column} DIV 100 % 100, {column} % 100, 0, 0, 0)"
    return expr(
        f"CASE WHEN {column} BETWEEN 10000101 AND 99991231 THEN date({timestamp_sql}) END"
    )


def is_plausible_epoch(column: str) -> Column:
    """Return true for epoch seconds in the years 1970 to 2099."""
    return expr(f"{column} BETWEEN 0 AND {LAST_SECOND_OF_2099}")


def utc_month_start(column: str) -> Column:
    """Truncate non-negative epoch seconds to the first day of the month in UTC."""
    return expr(
        f"trunc(date_from_unix_date(int({column} DIV {SECONDS_PER_DAY})), 'month')"
    )
