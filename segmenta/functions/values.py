"""Parsing and arithmetic on raw sales values.

The raw table keeps dates and amounts as text.  These helpers turn them into
typed columns with built-in expressions only, so they stay inside whole-stage
code generation and never call Python per row.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchor day for recency in the silver table and the gold jobs.
AS_OF_DEFAULT = dt.datetime(2025, 1, 1)

# A sales amount is a decimal number in plain or exponent form, with
# optional surrounding white space.  Anything else ("n/a", "#VALUE!", "--",
# "12.5 EUR", "1,204", "NaN", "") is not an amount.
AMOUNT_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# The three date layouts the deliveries use.
MONTH_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
ISO_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"

MICROS_PER_DAY = 86_400_000_000

# Money is summed as decimals so totals do not depend on partitioning: amounts
# below the first limit keep 18 decimals, those below the second 7, which is all
# that a double of that size has.  Larger ones are summed as doubles.  Each type leaves
# ten digits for the sum, enough for ten billion of the largest amounts.
MONEY_LIMITS = (1e9, 1e20)
MONEY_TYPES = ("decimal(27,18)", "decimal(28,7)")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sales_amount(c) -> Column:
    """Text amount -> double; null for non-numbers, NaN and infinities."""
    c = _col(c)
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    value = F.when(c.rlike(AMOUNT_PATTERN), trimmed.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def money_parts(c) -> list[Column]:
    """Aggregates: the sums of small, large and huge double amounts, null where there are none."""
    c = _col(c)
    size, (small, large) = F.abs(c), MONEY_LIMITS
    return [F.sum(F.when(size < small, c).cast(MONEY_TYPES[0])),
            F.sum(F.when((size >= small) & (size < large), c).cast(MONEY_TYPES[1])),
            F.sum(F.when(size >= large, c))]


def money_from_parts(parts: list[Column]) -> Column:
    """The total of the sums that :func:`money_parts` gives."""
    return sum((F.coalesce(p.cast("double"), F.lit(0.0)) for p in parts[1:]),
               F.coalesce(parts[0].cast("double"), F.lit(0.0)))


def money_total(c) -> Column:
    """Aggregate: the sum of all non-null double amounts, 0 when there are none."""
    return money_from_parts(money_parts(c))


def _fields(c: Column, pattern: str, *groups: int) -> list[Column]:
    return [F.regexp_extract(c, pattern, g).try_cast("int") for g in groups]


def parse_timestamp(c, strict: bool = True) -> Column:
    """Date text -> TIMESTAMP_NTZ.

    Accepts ``M/d/yyyy``, ``yyyy-MM-dd`` and ``yyyy-MM-dd HH:mm:ss``; a date
    without time is midnight.  Null stays null.  With ``strict`` a non-null
    text that fits no layout (or names an impossible day) fails the job.
    Temporal input passes through unchanged.
    """
    c = _col(c)
    zero = F.lit(0)
    m, d, y = _fields(c, MONTH_FIRST, 1, 2, 3)
    month_first = F.try_make_timestamp_ntz(y, m, d, zero, zero, zero)
    y2, m2, d2 = _fields(c, ISO_DATE, 1, 2, 3)
    iso_date = F.try_make_timestamp_ntz(y2, m2, d2, zero, zero, zero)
    y3, m3, d3, hh, mi, ss = _fields(c, ISO_DATETIME, 1, 2, 3, 4, 5, 6)
    iso_datetime = F.try_make_timestamp_ntz(y3, m3, d3, hh, mi, ss)
    parsed = (
        F.when(c.rlike(MONTH_FIRST), month_first)
        .when(c.rlike(ISO_DATE), iso_date)
        .when(c.rlike(ISO_DATETIME), iso_datetime)
    )
    if not strict:
        return parsed
    failure = F.when(c.isNotNull(), F.raise_error(F.concat(F.lit("unparseable date text: "), c)))
    return F.coalesce(parsed, failure.cast("timestamp_ntz"))


def _time_of_day(ts: Column) -> Column:
    """Seconds since midnight (with microseconds), read from the wall clock."""
    return (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("decimal(12,6)") + \
        F.date_part(F.lit("SECOND"), ts).cast("decimal(12,6)")


def days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (floor of 24 h units).

    Computed from calendar days and the time of day, so no session time
    zone (and no daylight-saving shift) enters zone-free timestamps.
    """
    start, end = _col(start), _col(end)
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
    return days - F.when(_time_of_day(end) < _time_of_day(start), 1).otherwise(0)


def timestamp_literal(value: dt.datetime) -> Column:
    """A zone-free timestamp literal (wall-clock fields, no session zone)."""
    return F.make_timestamp_ntz(
        F.lit(value.year), F.lit(value.month), F.lit(value.day),
        F.lit(value.hour), F.lit(value.minute),
        F.lit(value.second + value.microsecond / 1e6).cast("decimal(16,6)"),
    )


def elapsed_days(ts, as_of: dt.datetime = AS_OF_DEFAULT) -> Column:
    """Whole days from a timestamp to the anchor ``as_of``."""
    return days_between(ts, timestamp_literal(as_of))


def positive_part(c) -> Column:
    c = F.coalesce(_col(c), F.lit(0.0))
    return F.when(c > 0, c).otherwise(F.lit(0.0))


def negative_part(c) -> Column:
    c = F.coalesce(_col(c), F.lit(0.0))
    return F.when(c < 0, c).otherwise(F.lit(0.0))
