"""Exact totals over all rows of smaller value, for tables of any size.

A window over a whole table would put every row into one task. Here equal values are
added up first. Ranges of the distinct values then each form running totals of their own,
and one row per range carries what lies before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import fresh_work_dir


def totals_below(df: DataFrame, value: str, amount: str) -> DataFrame:
    """``value, below`` for every distinct ``value`` of ``df``: the sum of ``amount`` over rows of strictly smaller value.

    The ranges are stored before they are numbered, as drawing them again after a lost
    executor could move their borders.
    """
    per_value = df.groupBy(value).agg(F.sum(amount).alias("amount"))
    ranged = per_value.repartitionByRange(value).withColumn("range", F.spark_partition_id())
    path = fresh_work_dir(df.sparkSession, "value-ranges")
    ranged.write.parquet(path)
    stored = df.sparkSession.read.schema(ranged.schema).parquet(path)

    earlier = (Window.unboundedPreceding, -1)
    before = F.sum("amount").over(Window.orderBy("range").rowsBetween(*earlier))
    ranges = stored.groupBy("range").agg(F.sum("amount").alias("amount")).select("range", before.alias("before"))
    inside = F.sum("amount").over(Window.partitionBy("range").orderBy(value).rowsBetween(*earlier))
    nothing = F.lit(0)
    return (
        stored.withColumn("inside", inside)
        .join(ranges, "range")
        .select(value, (F.coalesce("before", nothing) + F.coalesce("inside", nothing)).alias("below"))
    )
