"""Money owed and money due: orders that are not paid as charged, and receipts by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import MONEY, month_start
from orderlens.operators.relations import dated_orders
from orderlens.sources.tables import OrderTables, table_job


def _sum_without_copies(rows: DataFrame, number: str, amounts: list[str], name: str) -> DataFrame:
    """Per order, the sum of ``amounts``; rows of an order that share their ``number`` are copies and count once.

    Dealing out by order serves both groupings with one shuffle.
    """
    once = rows.select("order_id", number, *amounts).repartition("order_id").groupBy("order_id", number)
    once = once.agg(*[F.max(c).alias(c) for c in amounts])
    return once.groupBy("order_id").agg(sum(F.coalesce(F.sum(c), F.lit(0)) for c in amounts).cast(MONEY).alias(name))


@table_job
def payment_mismatches(t: OrderTables) -> DataFrame:
    """Orders whose payments differ from their line prices plus freight; negative when money is missing."""
    charged = _sum_without_copies(t.order_items, "order_item_id", ["price", "freight_value"], "charged")
    paid = _sum_without_copies(t.payments, "payment_sequential", ["payment_value"], "paid")
    nothing = F.lit(0).cast(MONEY)
    return (
        t.order_headers.select("order_id", "order_status")
        .join(charged, "order_id", "left")
        .join(paid, "order_id", "left")
        .select("order_id", "order_status", F.coalesce("charged", nothing).alias("charged"), F.coalesce("paid", nothing).alias("paid"))
        .where("charged != paid")
        .withColumn("difference", (F.col("paid") - F.col("charged")).cast(MONEY))
    )


@table_job
def installment_receipts_by_month(t: OrderTables) -> DataFrame:
    """Parts that fall due in each calendar month, and their value, when payments are spread over their installments.

    Parts are whole cents; the first one takes the cents left over. A payment adds to the
    running totals in its first month and takes away after its last, so its parts are never
    listed one by one.
    """
    orders = dated_orders(t).select("order_id", month_start("order_purchase_timestamp").alias("first"))
    paid = t.payments.where(F.col("payment_value").isNotNull()).select(
        "order_id", F.greatest(F.coalesce("payment_installments", F.lit(1)), F.lit(1)).alias("parts"),
        (F.col("payment_value") * 100).cast("bigint").alias("cents"),
    )
    part = F.call_function("div", F.col("cents"), F.col("parts"))
    paid = paid.join(orders, "order_id").withColumn("part", part).withColumn("left", F.col("cents") - F.col("part") * F.col("parts"))
    change = lambda months, parts, cents: F.struct(
        F.add_months("first", months).alias("month"), F.lit(parts).alias("parts"), cents.alias("cents")
    )
    changes = F.explode(F.array(
        change(F.lit(0), 1, F.col("part") + F.col("left")), change(F.lit(1), 0, -F.col("left")), change(F.col("parts"), -1, -F.col("part"))
    ))
    per_month = paid.select(changes.alias("c")).groupBy("c.month").agg(
        F.sum("c.parts").alias("parts"), F.sum(F.col("c.cents").cast("decimal(38,0)")).alias("cents")
    )
    # One row per calendar month from here on.
    in_order = Window.orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), "month")
    running = per_month.select(
        "month", until.alias("until"), F.sum("parts").over(so_far).alias("parts_due"), F.sum("cents").over(so_far).alias("cents")
    )
    return running.where("parts_due > 0").select(
        F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"), "parts_due",
        (F.col("cents") / 100).cast(MONEY).alias("value_due"),
    )


PAYMENT_MISMATCHES_SQL = """
with lines as (select distinct on (order_id, order_item_id) * from order_items),
parts as (select distinct on (order_id, payment_sequential) * from payments),
charged as (select order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) as charged from lines group by order_id),
paid as (select order_id, sum(coalesce(payment_value, 0)) as paid from parts group by order_id)
select order_id, order_status, cast(coalesce(charged, 0) as decimal(18,2)) as charged, cast(coalesce(paid, 0) as decimal(18,2)) as paid,
       cast(coalesce(paid, 0) - coalesce(charged, 0) as decimal(18,2)) as difference
from order_headers left join charged using (order_id) left join paid using (order_id)
where coalesce(paid, 0) != coalesce(charged, 0)
"""

INSTALLMENT_RECEIPTS_BY_MONTH_SQL = """
with paid as (
  select date_trunc('month', o.order_purchase_timestamp) as first, greatest(coalesce(p.payment_installments, 1), 1) as n,
         cast(p.payment_value * 100 as bigint) as cents
  from payments p join order_headers o using (order_id)
  where p.payment_value is not null and o.order_purchase_timestamp is not null),
parts as (select *, unnest(range(n)) as no from paid)
select cast(first + to_months(cast(no as int)) as date) as month, count(*) as parts_due,
       cast(sum(case when no = 0 then cents - cents // n * (n - 1) else cents // n end) / 100.0 as decimal(18,2)) as value_due
from parts group by 1
"""
