"""Column expressions used across the library.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage codegen;
none is a Python UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space of typed tickers: space, tab, line feed, carriage return, form
# feed and vertical tab.
_WHITE_SPACE = " \t\n\r\f\u000b"

# A Monday used as day 0 when counting weekdays.
_MONDAY = "1970-01-05"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_symbol(c: Column | str) -> Column:
    """Ticker as stored: surrounding white space removed, upper case."""
    return F.upper(F.btrim(_col(c), F.lit(_WHITE_SPACE)))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values (NULL included) pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def cents(c: Column | str) -> Column:
    """A vendor price rounded to 2 decimals, NaN or NULL to NULL."""
    return F.round(nan_to_null(c), 2)


def whole_volume(c: Column | str) -> Column:
    """A vendor volume rounded to a whole number, halves to even; NaN or NULL to NULL."""
    return F.bround(nan_to_null(c), 0).cast("long")


def null_safe_equal(a: Column | str, b: Column | str) -> Column:
    """Equality where NULL equals NULL and a value differs from NULL."""
    return _col(a).eqNullSafe(_col(b))


def rows_equal(pairs: list[tuple[Column | str, Column | str]]) -> Column:
    """All pairs null-safe equal."""
    return reduce(lambda x, y: x & y, [null_safe_equal(a, b) for a, b in pairs])


def weekday_ordinal(d: Column | str) -> Column:
    """Number of Monday-to-Friday dates from a fixed Monday up to ``d`` inclusive.

    The difference of two ordinals counts the weekdays in the half-open interval between
    them, which turns weekday arithmetic into integer arithmetic.
    """
    days = F.datediff(_col(d), F.lit(_MONDAY).cast("date"))
    weeks = F.floor(days / 7)
    rest = days - weeks * 7
    return (weeks * 5 + F.least(rest + 1, F.lit(5))).cast("long")


def weekdays_after(start: Column | str, end: Column | str) -> Column:
    """Weekdays ``d`` with ``start < d <= end`` (0 when ``end <= start``)."""
    return F.greatest(weekday_ordinal(end) - weekday_ordinal(start), F.lit(0)).cast("int")


def next_weekday(anchor: Column | str, k: Column | str | int) -> Column:
    """The k-th Monday-to-Friday date strictly after ``anchor`` (k >= 1).

    With ``wd`` the anchor's weekday (Monday 0) and ``n = min(wd, 4) + k``, the answer is
    ``anchor + (n div 5) * 7 + n mod 5 - wd``: a weekend anchor behaves like the Friday
    before it.
    """
    anchor = _col(anchor)
    k = F.lit(k) if isinstance(k, int) else _col(k)
    wd = F.weekday(anchor)
    n = F.least(wd, F.lit(4)) + k
    return F.date_add(anchor, (F.floor(n / 5) * 7 + n % 5 - wd).cast("int"))
