"""Date parsing and comparison, independent of the session's time zone and parser policy."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_from_unix_date,
    floor,
    last_day,
    regexp_replace,
    trunc,
    try_to_date,
    unix_micros,
    unix_seconds,
    when,
)

from billsift.schema import INVOICE_DATE, RECEIVED_DATE

# M/D/YYYY or M-D-YYYY with optional leading spaces. Capture groups: month, separator, day, year.
MONTH_FIRST_PATTERN = r" *+(\d{1,2})([/-])(\d{1,2})\2(?!0000)(\d{4})(?!\d)"

MICROS_PER_HOUR = 3_600_000_000
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column) -> Column:
    """Parse a leading month-first date, ignoring trailing text. Return null if there is none."""
    year_first = regexp_replace(text, rf"(?s)^(?:{MONTH_FIRST_PATTERN})?.*", "$4-$1-$3")
    return try_to_date(year_first)


def first_anniversary(date: Column) -> Column:
    """Add one year to a date, keeping month-end dates at the end of the month."""
    one_year_later = add_months(date, 12)
    return when(date == last_day(date), last_day(one_year_later)).otherwise(
        one_year_later
    )


def is_late(
    invoice_date_col: str = INVOICE_DATE, received_date_col: str = RECEIVED_DATE
) -> Column:
    """Check whether receipt was over a year after the invoice date; null if either date is null."""
    return col(received_date_col) > first_anniversary(col(invoice_date_col))


def utc_date(instant: Column | str) -> Column:
    """Return the calendar date of a timestamp in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(utc_date(instant), "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)
