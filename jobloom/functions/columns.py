"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

def col_or_name(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(c) -> Column:
    """Calendar year of a timestamp as an integer (NULL stays NULL)."""
    return F.year(col_or_name(c))


def month_of(c) -> Column:
    """Calendar month (1-12) of a timestamp as an integer."""
    return F.month(col_or_name(c))


def month_start(year: int, month: int) -> dt.datetime:
    return dt.datetime(year, month, 1)


def next_month_start(year: int, month: int) -> dt.datetime:
    return dt.datetime(year + (month == 12), month % 12 + 1, 1)


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal.

    Built from its text, so it does not depend on the Python process's local
    time zone (a ``datetime`` literal would be read in it) or on the
    session's.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def in_month(c, year: int, month: int) -> Column:
    """Half-open range test for one calendar month.

    Written as a range on the raw column (not ``month(c) = m``) so that the
    predicate reaches the Parquet scan as a pushed filter.
    """
    c = col_or_name(c)
    lo = ntz_literal(month_start(year, month))
    hi = ntz_literal(next_month_start(year, month))
    return (c >= lo) & (c < hi)


def canonical_double(c) -> Column:
    """Map every NaN to one NaN and -0.0 to 0.0.

    Set-valued aggregates compare doubles by bits; after this they agree
    with SQL DISTINCT, where all NaNs are one value and -0.0 equals 0.0.
    """
    c = col_or_name(c)
    return F.when(F.isnan(c), F.lit(float("nan"))).otherwise(c + F.lit(0.0))


def valid_value(c) -> Column:
    """The value when it is neither NULL nor NaN, else NULL."""
    c = col_or_name(c)
    return F.when(~F.isnan(c), c)


def host_list_length(c="host_list") -> Column:
    """Length of the host list's first dimension; NULL for NULL or empty.

    ``array_size`` (unlike ``size``) gives NULL for a NULL array whatever the
    ANSI setting; an empty list has no first dimension, so it maps to NULL.
    """
    return F.nullif(F.array_size(col_or_name(c)), F.lit(0))


EPOCH = dt.datetime(1970, 1, 1)


def micros_between(later, earlier) -> Column:
    """Exact difference of two zone-less timestamps in microseconds."""
    return F.timestamp_diff("MICROSECOND", col_or_name(earlier), col_or_name(later))


def seconds_between(later, earlier) -> Column:
    """Difference of two zone-less timestamps in (fractional) seconds."""
    return micros_between(later, earlier) / F.lit(1e6)


def micros_of(c) -> Column:
    """Microseconds since the epoch of a timestamp without time zone."""
    return micros_between(c, ntz_literal(EPOCH))


def series_key_not_null() -> Column:
    return F.col("jid").isNotNull() & F.col("host").isNotNull() & F.col("event").isNotNull()
