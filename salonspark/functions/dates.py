"""Date-text keys.

Visit dates are stored as the text staff typed, normally `DD.MM.YYYY`.  The classic reports group
and sort by that text on purpose (so `01.02.2025` sorts before `05.01.2025`); the calendar
reports read it as a date, strictly or leniently, and leave out what does not read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly two-digit day and month, four-digit year, nothing else.
STRICT_DAY_PATTERN = r"^\d{2}\.\d{2}\.\d{4}$"
# One- or two-digit day and month, four-digit year (used after trimming outer spaces).
LENIENT_DAY_PATTERN = r"^\d{1,2}\.\d{1,2}\.\d{4}$"
# ISO form `YYYY-MM-DD`.
ISO_DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# A month key of the form `MM.YYYY` with a real month number.
CALENDAR_MONTH_KEY_PATTERN = r"^(0[1-9]|1[0-2])\.\d{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(date: Column | str) -> Column:
    """Characters 4 to 10 of the date text: `MM.YYYY` for `DD.MM.YYYY`, whatever is there otherwise."""
    return F.substring(_col(date), 4, 7)


def strict_day(date: Column | str) -> Column:
    """The date text read strictly as `DD.MM.YYYY` of a real calendar day, else null."""
    d = _col(date)
    return F.when(d.rlike(STRICT_DAY_PATTERN), F.try_to_date(d, "dd.MM.yyyy"))


def lenient_day(date: Column | str) -> Column:
    """The date text, outer spaces removed, read as `D.M.YYYY` with one- or two-digit parts, else null."""
    d = F.trim(_col(date))
    return F.when(d.rlike(LENIENT_DAY_PATTERN), F.try_to_date(d, "d.M.yyyy"))


def iso_day(date: Column | str) -> Column:
    """The date text read as ISO `YYYY-MM-DD` of a real day, else null."""
    d = _col(date)
    return F.when(d.rlike(ISO_DAY_PATTERN), F.try_to_date(d, "yyyy-MM-dd"))


def any_day(date: Column | str) -> Column:
    """The date text, outer spaces removed, read as `D.M.YYYY` or `YYYY-MM-DD` of a real day, else null."""
    return F.coalesce(lenient_day(date), iso_day(F.trim(_col(date))))


def calendar_month(day: Column | str) -> Column:
    """`YYYY-MM` of a date column."""
    return F.date_format(_col(day), "yyyy-MM")


def year_key(date: Column | str) -> Column:
    """The last four characters of the trimmed date text when they are four digits, else null."""
    tail = F.substring(F.trim(_col(date)), -4, 4)
    return F.when(tail.rlike(r"^\d{4}$"), tail)


def month_sort_keys(month: Column | str, chronological: bool = False) -> list[Column]:
    """Plain key columns whose ascending, nulls-first order is the month order.

    Text order by default, null first.  Chronological order puts every key that is not a real
    `MM.YYYY` first (null first, the rest in text order), then the real months by year and month.
    """
    m = _col(month)
    if not chronological:
        return [m]
    is_calendar = F.coalesce(m.rlike(CALENDAR_MONTH_KEY_PATTERN), F.lit(False))
    year = F.when(is_calendar, F.substring(m, 4, 4).cast("int"))
    mon = F.when(is_calendar, F.substring(m, 1, 2).cast("int"))
    return [is_calendar, year, mon, m]


def month_order(month: Column | str, chronological: bool = False) -> list[Column]:
    """Sort orders for `orderBy` giving the month order of `month_sort_keys`."""
    return [k.asc_nulls_first() for k in month_sort_keys(month, chronological)]


_EPOCH = "1970-01-01 00:00:00"


def wall_clock_instant(ts: Column | str) -> Column:
    """A wall-clock TIMESTAMP_NTZ as the TIMESTAMP instant with the same reading in UTC.

    Event-time watermarks and windows need TIMESTAMP; this mapping does not depend on the session
    time zone, so hourly windows align with the wall-clock hours of the entries.
    """
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, _col(ts)))


def instant_wall_clock(ts: Column | str) -> Column:
    """The inverse of `wall_clock_instant`: a TIMESTAMP back to its UTC reading as TIMESTAMP_NTZ."""
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)
