"""Exact per-group percentiles with linear interpolation, without buffering a group.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation
buffer, so a group holding a large share of the data lands in one task's memory.
Here values are first counted per group and interval of fixed width. Running totals
of those counts tell which intervals hold the needed ranks, and only their values are
ranked, equal ones counted together. Groups of all sizes take this path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join on ``keys`` where null keys match each other (a null group is a group)."""
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    return left.join(renamed, cond).drop(*[f"__r_{k}" for k in keys])


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, fractions: Sequence[float], names: Sequence[str], width: float, mean: str | None = None
) -> DataFrame:
    """Per group of ``keys``: ``n`` and, for each fraction, the linearly interpolated percentile.

    For n sorted values v0..v(n-1) and fraction q the result interpolates
    between v[floor(q(n-1))] and the next value, as the exact ``percentile``.
    Null values are ignored. ``width`` is the size of the counting intervals; it
    affects the work only, not the result. ``mean`` names a column for the group's mean,
    which comes from the same counting pass.
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    vals = df.where(v.isNotNull()).select(*keys, v.alias("v"), F.floor(v / F.lit(width)).alias("interval"))
    counts = vals.groupBy(*keys, "interval").agg(F.count(F.lit(1)).alias("count"), F.sum("v").alias("sum"))
    upto = Window.partitionBy(*keys).orderBy("interval").rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.select(
        *keys,
        "interval",
        F.sum("count").over(Window.partitionBy(*keys)).alias("n"),
        F.sum("sum").over(Window.partitionBy(*keys)).alias("total"),
        (F.sum("count").over(upto) - F.col("count")).alias("first"),
        F.sum("count").over(upto).alias("end"),
    )
    pos = [F.lit(q) * (F.col("n") - 1) for q in fractions]
    low = [F.floor(p).cast("bigint") for p in pos]
    high = [F.least(r + 1, F.col("n") - 1) for r in low]
    holds = lambda r: (r >= F.col("first")) & (r < F.col("end"))
    needed = F.lit(False)
    for r in low + high:
        needed = needed | holds(r)
    inside = _join_null_safe(vals, placed.where(needed).drop("end"), [*keys, "interval"])
    same = inside.groupBy(*keys, "interval", "n", "first", "v").agg(F.count(F.lit(1)).alias("count"), F.max("total").alias("total"))
    upto = Window.partitionBy(*keys, "interval").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("first") + F.sum("count").over(upto)
    ranked = same.select(*keys, "n", "total", "v", (end - F.col("count")).alias("first"), end.alias("end"))
    at = lambda r: F.max(F.when(holds(r), F.col("v")))
    ends = [at(r).alias(f"{side}{i}") for side, ranks in (("lo", low), ("hi", high)) for i, r in enumerate(ranks)]
    found = ranked.groupBy(*keys, "n").agg(F.max("total").alias("total"), *ends)
    means = [(F.col("total") / F.col("n")).alias(mean)] if mean else []
    return found.select(*keys, "n", *means, *[
        (F.col(f"lo{i}") + (p - r) * (F.col(f"hi{i}") - F.col(f"lo{i}"))).alias(name)
        for i, (p, r, name) in enumerate(zip(pos, low, names))
    ])
