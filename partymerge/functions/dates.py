"""Month and date expressions.

Periods travel as ``YYYYMM`` strings.  Comparing such strings orders months
correctly, so period filters compare text and never parse it; parsing is left
to the columns that must produce dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yyyymm_of_date(c: Column | str) -> Column:
    """``YYYYMM`` text of a date; NULL stays NULL."""
    return F.date_format(_col(c), "yyyyMM")


def first_of_month(c: Column | str) -> Column:
    """First day of a date's month."""
    return F.trunc(_col(c), "month")


def month_end(year: Column | str, month: Column | str) -> Column:
    """Last day of the month given as year and month strings.

    Anything that is not a valid year and month gives NULL, whatever the
    session's ANSI setting.
    """
    y = _col(year).try_cast("int")
    m = _col(month).try_cast("int")
    ok = y.between(1, 9999) & m.between(1, 12)
    return F.when(ok, F.last_day(F.make_date(y, m, F.lit(1))))


def month_start_from_yyyymm(c: Column | str) -> Column:
    """First day of the month written as six characters ``YYYYMM``."""
    c = _col(c)
    return month_start(F.substring(c, 1, 4), F.substring(c, 5, 2))


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of the month given as year and month strings, NULL if invalid."""
    y = _col(year).try_cast("int")
    m = _col(month).try_cast("int")
    ok = y.between(1, 9999) & m.between(1, 12)
    return F.when(ok, F.make_date(y, m, F.lit(1)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
