"""Date and time expressions. Times of day are represented as minutes since midnight."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulary.functions.columns import ColumnOrName, column
from tabulary.functions.numbers import integer_divide

LAST_MINUTE_OF_DAY = 24 * 60 - 1

# Accepted formats: d-M-yyyy, yyyy-MM-dd and H:m. ASCII digits only; the entire string must match.
DAY_FIRST_DATE_PATTERN = r"\A[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_OF_DAY_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a d-M-yyyy date with optional zero padding; return null if invalid."""
    text = column(text)
    year_first = F.array_join(F.reverse(F.split(text, "-")), "-")
    return F.when(text.rlike(DAY_FIRST_DATE_PATTERN), year_first.try_cast("date"))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a zero-padded yyyy-MM-dd date; return null if invalid."""
    text = column(text)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def format_date(date: ColumnOrName) -> Column:
    """Format a date as dd-MM-yyyy."""
    return F.date_format(column(date), "dd-MM-yyyy")


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, unaffected by DST in the session time zone."""
    return F.substring_index(column(timestamp).cast("string"), ".", 1)


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour, avoiding the time zone conversion in `date_trunc`."""
    date_and_hour = F.substring_index(column(timestamp).cast("string"), ":", 1)
    return F.concat(date_and_hour, F.lit(":00")).cast("timestamp_ntz")


def parse_clock(text: ColumnOrName) -> Column:
    """Parse an H:m time into minutes since midnight; return null outside 0:00 to 23:59."""
    text = column(text)
    hour, minute = (
        F.substring_index(text, ":", count).try_cast("int") for count in (1, -1)
    )
    return F.when(text.rlike(TIME_OF_DAY_PATTERN), hour * 60 + minute)


def format_time_of_day(minutes: ColumnOrName) -> Column:
    """Format minutes since midnight as HH:mm."""
    hour = integer_divide(minutes, 60)
    minute = column(minutes) % 60
    return F.concat(F.lpad(hour, 2, "0"), F.lit(":"), F.lpad(minute, 2, "0"))


def is_weekend(date: ColumnOrName) -> Column:
    """Return true if the date is a Saturday or Sunday."""
    return F.weekday(column(date)) >= 5


def days_ahead(date: ColumnOrName, today: dt.date) -> Column:
    """Return the number of days from `today` to `date`, negative for past dates."""
    return F.datediff(column(date), F.lit(today))


def forecast_offset_hours(
    date: ColumnOrName, start_min: ColumnOrName, today: dt.date
) -> Column:
    """Return the offset in whole hours from 00:00 on `today` to the given date and time."""
    return (24 * days_ahead(date, today) + integer_divide(start_min, 60)).cast("int")
