"""Umm al-Qura calendar conversion as a lookup expression, avoiding joins and per-row calendar calls."""

from datetime import date
from functools import cache
from itertools import accumulate

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import date_add, get, lit, when

from lawledger.functions.expressions import typed_literal

# The supported range of Hijri years, and the Gregorian date on which it begins.
MIN_HIJRI_YEAR = 1343
MAX_HIJRI_YEAR = 1500
CALENDAR_START_DATE = date(1924, 8, 2)


def hijri_to_gregorian(year: Column, month: Column, day: Column) -> Column:
    """Convert a Hijri date to Gregorian, returning null if it is invalid or outside the supported years."""
    month_starts = typed_literal(_month_start_offsets(), "array<int>")
    month_index = (year - MIN_HIJRI_YEAR) * 12 + month - 1
    day_offset = get(month_starts, month_index) + day - 1
    is_supported_month = year.between(MIN_HIJRI_YEAR, MAX_HIJRI_YEAR) & month.between(
        1, 12
    )
    is_valid_day = (day >= 1) & (day_offset < get(month_starts, month_index + 1))
    return when(
        is_supported_month & is_valid_day,
        date_add(lit(CALENDAR_START_DATE), day_offset),
    )


@cache
def _month_start_offsets() -> list[int]:
    """Return day offsets from CALENDAR_START_DATE to the start of each of the 1,896 months and the end of the last.

    Month lengths come from the JDK's calendar: a month has 30 days if day 30 is valid, otherwise 29.
    """
    months = SparkSession.active().range(
        MIN_HIJRI_YEAR * 12, (MAX_HIJRI_YEAR + 1) * 12, numPartitions=1
    )
    day_30_expr = "try_reflect('java.time.chrono.HijrahDate', 'of', int(id div 12), int(id % 12) + 1, 30)"
    month_lengths = months.selectExpr(
        f"if({day_30_expr} is null, 29, 30) as days"
    ).collect()
    return list(accumulate((month.days for month in month_lengths), initial=0))
