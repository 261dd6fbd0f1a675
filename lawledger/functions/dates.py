"""Gregorian date helpers that are independent of the session's time zone and parser settings."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    floor,
    month,
    regexp_replace,
    unix_seconds,
    when,
    year,
)

# Asia/Riyadh is UTC+3 all year.
RIYADH_OFFSET_SECONDS = 3 * 3600
RIYADH = timezone(timedelta(seconds=RIYADH_OFFSET_SECONDS))
DAY_SECONDS = 24 * 3600


def riyadh_today() -> date:
    """Return the current date in Riyadh, which is the collection date of a run starting now."""
    return datetime.now(RIYADH).date()


def riyadh_date(instant: Column | str) -> Column:
    """Convert a timestamp to its calendar date in Riyadh, which is used as the collection date."""
    epoch_days = floor((unix_seconds(instant) + RIYADH_OFFSET_SECONDS) / DAY_SECONDS)
    return date_from_unix_date(epoch_days.cast("int"))


def is_on_riyadh_date(instant: str, day: date) -> Column:
    """Return whether a timestamp falls on a Riyadh date, as a range filter that allows Parquet predicate pushdown."""
    midnight = datetime.combine(day, time(), RIYADH)
    return (col(instant) >= midnight) & (col(instant) < midnight + timedelta(days=1))


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format, returning null if it is invalid."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_day_first_date(text: Column) -> Column:
    """Parse a date in DD/MM/YYYY format, returning null if it is invalid."""
    return parse_iso_date(regexp_replace(text, r"\A(..)/(..)/(....)\z", "$3-$2-$1"))


def date_key(day: Column | str) -> Column:
    """Convert a date to its yyyymmdd integer key in the date dimension."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)
