"""Parse Arabic duration phrases, such as "ninety days" or "six months"."""

from pyspark.sql import Column
from pyspark.sql.functions import add_months, date_add, least, lit, regexp_extract, when

from lawledger.functions.expressions import typed_literal, first_where, make_struct
from lawledger.functions.text import parse_digits

DAYS = "days"
MONTHS = "months"

# Spelled-out durations as (unit, amount, spellings). Order matters: the first matching entry is used.
SPELLED_DELAYS = (
    (DAYS, 180, ("مائة وثمانين", "مئة وثمانين", "مائة وثمانيين")),
    (DAYS, 120, ("مائة وعشرين", "مئة وعشرين")),
    (DAYS, 30, ("ثلاثين",)),
    (DAYS, 60, ("ستين",)),
    (DAYS, 90, ("تسعين",)),
    (DAYS, 200, ("مائتين",)),
    (MONTHS, 18, ("ثمانية عشر شهرا",)),
    (MONTHS, 6, ("ستة أشهر", "ستة اشهر")),
    (MONTHS, 3, ("ثلاثة أشهر", "ثلاثة اشهر")),
    (MONTHS, 2, ("شهرين",)),
    (MONTHS, 1, ("شهر",)),
    (MONTHS, 12, ("سنة", "عام")),
)

# Cap on day counts: large enough to pass the year 9999 from any date, but small enough to avoid overflow.
_DURATION_OVERFLOW_LIMIT = 4_000_000


def parse_duration(phrase: Column) -> Column:
    """Parse a phrase into struct<unit, amount>, or null if it is unparseable. Digits are always treated as days."""
    spellings = typed_literal(
        [
            {"spelling": spelling, "delay": {"unit": unit, "amount": amount}}
            for unit, amount, variants in SPELLED_DELAYS
            for spelling in variants
        ],
        "array<struct<spelling:string, delay:struct<unit:string, amount:int>>>",
    )
    spelled_duration = first_where(
        spellings, lambda entry: phrase.contains(entry.spelling)
    ).delay
    digits = regexp_extract(phrase, r"\p{Nd}+", 0)
    days = parse_digits(digits)
    return when(digits == "", spelled_duration).when(
        days.isNotNull(), make_struct(unit=lit(DAYS), amount=days)
    )


def add_duration(start_date: Column, duration: Column) -> Column:
    """Add a duration to a date. Months are calendar months, clamped to the last day of the month."""
    date_plus_days = date_add(
        start_date, least(duration.amount, lit(_DURATION_OVERFLOW_LIMIT))
    )
    return when(duration.unit == DAYS, date_plus_days).otherwise(
        add_months(start_date, duration.amount)
    )
