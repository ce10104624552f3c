"""Date column functions for fiscal periods and as-of tolerances.

All functions return Spark ``Column`` expressions built from built-ins, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlens.functions.util import col_of

# Day zero of the day numbers statistical packages use for dates.
STAT_EPOCH = "1960-01-01"


def year_of(date) -> Column:
    """Calendar year of a date."""
    return F.year(col_of(date))


def month_index(date) -> Column:
    """Months since year zero: ``12 * year + month``.  Differences of two
    indices count the calendar-month boundaries between the dates."""
    d = col_of(date)
    return F.year(d) * 12 + F.month(d)


def month_boundaries(start, end) -> Column:
    """Number of month boundaries crossed from ``start`` to ``end``."""
    return month_index(end) - month_index(start)


def month_end(date) -> Column:
    """Last day of the date's month."""
    return F.last_day(col_of(date))


def month_start(date, shift: int = 0) -> Column:
    """First day of the month ``shift`` months after the date's month."""
    d = col_of(date)
    if shift:
        d = F.add_months(d, shift)
    return F.trunc(d, "month")


def date_from_parts(year, month, day=None) -> Column:
    """Build a date; null when a part is null or the parts name no date.

    Without ``day`` the first of the month is used.
    """
    y, m = col_of(year), col_of(month)
    if day is None:
        return F.when(m.between(1, 12), F.make_date(y, m, F.lit(1)))
    text = F.format_string("%04d-%02d-%02d", y, m, col_of(day))
    return F.try_to_date(text, F.lit("yyyy-MM-dd"))


def period_end_from_parts(year, month) -> Column:
    """Month-end date of fiscal period ``(year, month)``; null if invalid."""
    return F.last_day(date_from_parts(year, month))


def age_within_months(later, earlier, months: int = 2) -> Column:
    """True when ``later - earlier`` is less than ``months`` months as an age.

    The age is whole months plus days, with a month counted as 30 days when
    compared with the bound: for ``m`` month boundaries and day difference
    ``d``, age in days is ``(m - 1) * 30 + d + days_in_month(earlier)`` when
    ``d < 0`` and ``m * 30 + d`` otherwise.  So 15 January to 14 March is one
    month and 30 days (rejected for two months) while 31 January to 1 March
    is one month and one day (accepted).
    """
    lat, ear = col_of(later), col_of(earlier)
    m = month_boundaries(ear, lat)
    d = F.dayofmonth(lat) - F.dayofmonth(ear)
    age_days = F.when(d < 0, (m - 1) * 30 + d + F.dayofmonth(F.last_day(ear))).otherwise(m * 30 + d)
    return age_days < months * 30


def within_calendar_months(later, earlier, months: int = 1) -> Column:
    """True when ``later`` is in the same or one of the ``months`` calendar
    months after ``earlier``'s month."""
    m = month_boundaries(earlier, later)
    return (m >= 0) & (m <= months)


def stat_day_number(date) -> Column:
    """Days since 1960-01-01, the date encoding of statistical packages."""
    return F.datediff(col_of(date), F.lit(STAT_EPOCH).cast("date"))


def date_literal(text: str) -> Column:
    """Parse a ``03jan2018``-style literal into a date column."""
    return F.to_date(F.lit(text), "ddMMMyyyy")
