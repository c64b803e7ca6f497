"""Deterministic top-k, two-sided extremes, share of total and leaderboards.

Every ranking states its null order and breaks ties on the group keys, so
reruns and repartitionings agree. Ranking always happens after aggregation,
on one row per group; ``orderBy().limit(k)`` plans as a per-partition top-k
followed by a single small merge (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import mean2, pct2


def desc_nulls_first(c: str) -> Column:
    return F.col(c).desc_nulls_first()


def desc_nulls_last(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def asc_nulls_last(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (a full, deterministic order)."""
    return df.orderBy(*order).limit(k)


def with_share_of_total(df: DataFrame, value: str, share: str) -> DataFrame:
    """Add ``share`` = 100 * value / total of value over all rows, rounded exactly.

    The total is a one-row global aggregate; the cross join to it is a broadcast
    of exactly one row, which is a fixed size whatever the data.
    """
    total = df.agg(F.sum(value).alias("__total"))
    return df.crossJoin(F.broadcast(total)).withColumn(share, pct2(F.col(value), F.col("__total"))).drop(
        "__total"
    )


def ranked(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rnk") -> DataFrame:
    """Top ``k`` rows of ``df`` in ``order`` with their 1-based position as ``rank_col``.

    ``df`` holds one row per group (already aggregated), so the unpartitioned
    window sees a bounded number of rows; Spark plans the ``rnk <= k`` filter as
    a group limit below the window.
    """
    w = Window.orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
        .where(F.col(rank_col) <= k)
    )


def leaderboard(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    k: int,
    min_volume: int = 1,
) -> DataFrame:
    """Groups ranked by mean ``value`` after dropping those with fewer than ``min_volume`` values.

    Output: keys, ``volume`` (non-null values counted) and ``avg_value``; the
    ``k`` groups with the largest mean, ties by volume descending, then keys
    ascending with nulls last.
    """
    totals = values.groupBy(*keys).agg(F.count(value).alias("volume"), F.sum(value).alias("total"))
    return leading_means(totals, keys, k, min_volume)


def leading_means(totals: DataFrame, keys: Sequence[str], k: int, min_volume: int = 1) -> DataFrame:
    """:func:`leaderboard` of groups that are summed already: ``keys``, ``volume`` and ``total``."""
    agg = totals.where(F.col("volume") >= min_volume).select(*keys, "volume", mean2("total", "volume").alias("avg_value"))
    order = [desc_nulls_first("avg_value"), desc_nulls_last("volume")] + [asc_nulls_last(c) for c in keys]
    return top_k(agg, order, k)
