"""Fragments for the DuckDB statements that state, independently of Spark, what
some analyses return. The statements live beside the analyses they describe."""

from __future__ import annotations


def round_ratio_sql(num: str, den: str) -> str:
    """DuckDB text for ``num / den`` rounded half away from zero to two places, exactly.

    ``num`` is a decimal with at most two places (or an integer) and ``den`` a
    positive integer; the arithmetic runs on integer hundredths.
    """
    h = f"cast(round(({num}) * 100) as hugeint)"
    d = f"cast({den} as hugeint)"
    return (
        f"(case when {d} <> 0 and ({num}) is not null then cast("
        f"cast(sign({h}) * sign({d}) * ((2 * abs({h}) + abs({d})) // (2 * abs({d}))) as double) / 100"
        f" as decimal(18,2)) end)"
    )


def round_days_sql(micros_sum: str, count: str) -> str:
    """DuckDB text for a mean of microsecond durations in days, rounded to two places exactly."""
    h = f"cast({micros_sum} as hugeint) * 100"
    d = f"cast({count} as hugeint) * 86400 * 1000000"
    return (
        f"(case when {count} > 0 then cast("
        f"cast(sign({h}) * ((2 * abs({h}) + {d}) // (2 * {d})) as double) / 100 as decimal(18,2)) end)"
    )


def micros_between_sql(start: str, end: str) -> str:
    """Exact microseconds from ``start`` to ``end`` on wall-clock values."""
    return f"date_diff('microsecond', {start}, {end})"


def money_ratio_pct_sql(part: str, whole: str) -> str:
    """DuckDB text for ``100 * part / whole`` on two-place amounts, rounded exactly to two places."""
    return round_ratio_sql(f"100 * ({part}) * 100", f"({whole}) * 100")
