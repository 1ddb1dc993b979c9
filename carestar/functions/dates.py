"""Dates, instants and ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A date, or the beginning of one, and a time behind it.
DATE = r"\d{4}(-\d{1,2}(-\d{1,2}"
TIME = r"([T ]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d*)?)?\s*(Z|[+-]\d{1,2}(:?\d{2})?)?)?"
DATE_TIME = rf"^\s*{DATE}{TIME})?)?\s*$"


def to_instant(text: Column) -> Column:
    """ISO-8601 text with an offset to a UTC timestamp; invalid text gives NULL.

    A bare date becomes its midnight, and a time without a date is invalid.  The
    session time zone must be UTC.
    """
    return F.when(text.rlike(DATE_TIME), text.try_cast("timestamp"))


def to_tolerant_date(text: Column) -> Column:
    """Date text to a date; invalid text gives NULL, a bare year or year-month its first day."""
    return F.when(text.rlike(DATE_TIME), text.try_cast("date"))


def age_years(birth: Column, end: Column) -> Column:
    """Whole years from ``birth`` to ``end`` (both dates), as ``months_between`` counts them.

    One month is lost when the end day is before the birth day, unless both
    days are the last of their months.
    """
    months = (F.year(end) - F.year(birth)) * 12 + (F.month(end) - F.month(birth))
    both_month_end = (F.last_day(end) == end) & (F.last_day(birth) == birth)
    borrow = F.when((F.dayofmonth(end) < F.dayofmonth(birth)) & ~both_month_end, 1).otherwise(0)
    return F.floor((months - borrow) / F.lit(12)).cast("bigint")


# Patient age bands used by the dashboards: (label, lower bound in years).
AGE_BANDS = [("0-17", 0), ("18-34", 18), ("35-49", 35), ("50-64", 50), ("65-79", 65), ("80+", 80)]


def age_band(age: Column) -> Column:
    """Band label of an age; a NULL age falls through to ``80+``."""
    expr = None
    for (label, _), (_, upper) in zip(AGE_BANDS[:-1], AGE_BANDS[1:]):
        cond = age < F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(AGE_BANDS[-1][0]))


def age_band_order(label: Column) -> Column:
    """Sort key of a band label: the number before ``-``, or 80 for ``80+``."""
    lower = F.regexp_extract(label, r"^(\d+)-", 1)
    return F.when(lower != F.lit(""), lower.cast("int")).otherwise(F.lit(80))


def minutes_between(start: Column, end: Column) -> Column:
    """Whole seconds between two timestamps over 60, rounded half-up to one decimal."""
    seconds = F.unix_timestamp(end) - F.unix_timestamp(start)
    return F.round(seconds.cast("decimal(20,0)") / F.lit(60), 1).cast("double")
