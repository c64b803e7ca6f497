"""Reusable column expressions.

All of them are built-in Catalyst expressions, so they stay inside whole-stage
code generation. Ratios are rounded with exact integer-decimal arithmetic:
``round(sum / count, 2)`` on Spark decimals first rounds the quotient to a
limited scale, which can move a value that sits just below a half-cent
boundary across it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
SECONDS = "decimal(18,6)"
SECONDS_PER_DAY = 86400

# Day parts by whole hour of the wall-clock purchase time, inclusive bounds.
DAYPARTS = (("Dawn", 0, 6), ("Morning", 7, 12), ("Afternoon", 13, 18), ("Night", 19, 23))


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a wall-clock timestamp, as a date."""
    return F.trunc(col(ts).cast("date"), "MM")


def daypart(ts: str | Column) -> Column:
    """Name of the day part that holds the timestamp's hour; null for a null time."""
    hour = F.hour(col(ts))
    expr = None
    for name, lo, hi in DAYPARTS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds, exact to the microsecond, on wall-clock values."""
    return (col(end) - col(start)).cast(SECONDS)


def seconds_to_days(seconds: str | Column) -> Column:
    """Seconds as fractional days in double precision, unrounded."""
    return col(seconds).cast("double") / F.lit(float(SECONDS_PER_DAY))


def ratio_round(num: str | Column, den: str | Column, digits: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` places, exactly.

    ``num`` is an integer or decimal column and ``den`` an integer-valued count.
    The quotient is split into an integral part and a remainder with exact
    decimal ``div`` and ``%``, then the remainder decides the rounding. Null when
    ``den`` is null or zero, or ``num`` is null.
    """
    n = col(num) * F.lit(10**digits)
    d = col(den)
    q = F.call_function("div", n, d)
    r = n % d
    sign = (F.signum(n) * F.signum(d)).cast("int")
    up = (F.abs(r) * F.lit(2) >= F.abs(d)).cast("int") * sign
    scaled = (q + up).cast("decimal(38,0)") / F.lit(10**digits)
    return F.when(d != 0, scaled.cast(f"decimal(18,{digits})"))


def mean2(total: str | Column, count: str | Column) -> Column:
    """Exact mean rounded half away from zero to two places, as decimal(18,2)."""
    return ratio_round(total, count, 2)


def pct2(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to two places."""
    return ratio_round(col(part) * F.lit(100), whole, 2)


def mean_days2(total_seconds: str | Column, count: str | Column) -> Column:
    """Mean of exact second durations, in days, rounded to two places exactly."""
    return ratio_round(total_seconds, col(count) * F.lit(SECONDS_PER_DAY), 2)
