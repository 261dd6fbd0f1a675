"""Reference Umm al-Qura calendar backed by ICU, which ships with Spark and is independent of the JDK implementation."""

from datetime import date, timedelta


class HijriCalendar:
    def __init__(self, spark):
        icu = spark._jvm.com.ibm.icu.util
        self._days = icu.Calendar.getInstance(
            icu.TimeZone.GMT_ZONE, icu.ULocale("@calendar=islamic-umalqura")
        )
        self._day_field = icu.Calendar.DAY_OF_MONTH

    def convert(self, year: int, month: int, day: int) -> date | None:
        if not (1343 <= year <= 1500 and 1 <= month <= 12 and 1 <= day <= 30):
            return None
        self._days.clear()
        self._days.set(year, month - 1, day)
        if self._days.get(self._day_field) != day:
            return None
        return date(1970, 1, 1) + timedelta(milliseconds=self._days.getTimeInMillis())
