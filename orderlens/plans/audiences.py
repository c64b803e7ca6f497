"""Whom to write to and what to stock: buyer scores, product classes and categories that sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import MONEY
from orderlens.operators.cumulative import totals_below
from orderlens.session import fresh_work_dir
from orderlens.sources.tables import OrderTables, table_job

TS = "order_purchase_timestamp"
SCORES = 5


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@table_job
def customer_rfm_scores(t: OrderTables) -> DataFrame:
    """Recency, frequency and spending of every person with orders, each scored from 1 to 5.

    A score tells which fifth of all persons do worse. Persons with equal values have equal
    scores, so a fifth may be larger or smaller than the others.
    """
    revenue = t.order_items.groupBy("order_id").agg(F.sum("price").alias("revenue"))
    orders = t.order_headers.where(F.col(TS).isNotNull()).select("order_id", "customer_id", F.col(TS).cast("date").alias("day"))
    persons = (
        orders.join(t.customers.select("customer_id", "customer_unique_id"), "customer_id")
        .join(revenue, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
            F.max("day").alias("day"),
        )
    )
    persons = _stored(persons.withColumn("persons", F.lit(1).cast("bigint")), "buyers")
    scored = persons.crossJoin(F.broadcast(persons.agg(F.max("day").alias("last_day"), F.count(F.lit(1)).alias("n"))))
    for value, score in (("day", "recency_score"), ("orders", "frequency_score"), ("revenue", "monetary_score")):
        worse = totals_below(persons, value, "persons")
        fifth = F.call_function("div", F.col("below") * SCORES, F.col("n"))
        scored = scored.join(worse, value).withColumn(score, (fifth + 1).cast("int")).drop("below")
    return scored.select(
        "customer_unique_id", "orders", "revenue", F.datediff("last_day", "day").alias("recency_days"),
        "recency_score", "frequency_score", "monetary_score",
    )


@table_job
def product_abc_classes(t: OrderTables, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Class every sold product by the share of revenue that better-selling products bring in.

    Products behind less than ``a_percent`` of all revenue are in class A, those behind less
    than ``b_percent`` in B, the others in C. Products of equal revenue share their class.
    """
    sold = t.order_items.groupBy("product_id").agg(F.sum("price").alias("revenue"))
    sold = _stored(sold.withColumn("less", -F.col("revenue")), "product-revenue")
    total = sold.agg(F.sum("revenue").alias("total"))
    ahead = F.col("below") * 100
    abc = F.when(ahead < F.col("total") * a_percent, "A").when(ahead < F.col("total") * b_percent, "B").otherwise("C")
    return (
        sold.join(totals_below(sold, "less", "revenue"), "less")
        .crossJoin(F.broadcast(total))
        .join(t.products.select("product_id", "product_category_name"), "product_id", "left")
        .select(
            "product_id", F.col("product_category_name").alias("category"), F.col("revenue").cast(MONEY).alias("revenue"),
            abc.alias("abc_class"),
        )
    )


@table_job
def categories_bought_together(t: OrderTables) -> DataFrame:
    """Pairs of categories by the orders that hold both, and how much more often that is than by chance (``lift``).

    Pairs are formed inside each order's set of categories, so repeated lines do not matter.
    """
    known = t.products.where(F.col("product_category_name").isNotNull()).select("product_id", "product_category_name")
    lines = t.order_items.select("order_id", "product_id").join(known, "product_id")
    baskets = lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.collect_set("product_category_name").alias("held"))
    # A category paired with itself counts its orders; a pair of nulls counts all orders.
    firsts = baskets.select("held", F.explode(F.concat("held", F.array(F.lit(None)))).alias("a"))
    seconds = F.explode_outer(F.filter("held", lambda b: b >= F.col("a")))
    counts = _stored(firsts.select("a", seconds.alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders")), "category-pairs")
    alone = counts.where("a = b")
    n = counts.where("a IS NULL").select(F.col("orders").cast("double").alias("n"))
    return (
        counts.where("a < b")
        .join(alone.select("a", F.col("orders").cast("double").alias("n_a")), "a")
        .join(alone.select("b", F.col("orders").cast("double").alias("n_b")), "b")
        .crossJoin(F.broadcast(n))
        .select(
            F.col("a").alias("category_a"), F.col("b").alias("category_b"), "orders",
            (F.col("orders") * F.col("n") / (F.col("n_a") * F.col("n_b"))).alias("lift"),
        )
    )


CUSTOMER_RFM_SCORES_SQL = """
with lines as (select order_id, sum(price) as revenue from order_items group by order_id),
persons as (
  select c.customer_unique_id, count(*) as orders, cast(coalesce(sum(l.revenue), 0) as decimal(18,2)) as revenue,
         cast(max(o.order_purchase_timestamp) as date) as day
  from order_headers o join customers c using (customer_id) left join lines l on l.order_id = o.order_id
  where o.order_purchase_timestamp is not null group by 1)
select customer_unique_id, orders, revenue, cast(max(day) over () - day as int) as recency_days,
       cast(1 + 5 * (rank() over (order by day) - 1) // count(*) over () as int) as recency_score,
       cast(1 + 5 * (rank() over (order by orders) - 1) // count(*) over () as int) as frequency_score,
       cast(1 + 5 * (rank() over (order by revenue) - 1) // count(*) over () as int) as monetary_score
from persons
"""

PRODUCT_ABC_CLASSES_SQL = """
with sold as (select product_id, sum(price) as revenue from order_items group by product_id),
ranked as (
  select *, sum(revenue) over () as total,
         sum(revenue) over (order by revenue desc range unbounded preceding) - sum(revenue) over (partition by revenue) as ahead
  from sold)
select product_id, p.product_category_name as category, cast(revenue as decimal(18,2)) as revenue,
       case when ahead * 100 < total * 80 then 'A' when ahead * 100 < total * 95 then 'B' else 'C' end as abc_class
from ranked left join products p using (product_id)
"""

CATEGORIES_BOUGHT_TOGETHER_SQL = """
with held as (
  select distinct i.order_id, p.product_category_name as category
  from order_items i join products p using (product_id) where p.product_category_name is not null),
uses as (select category, count(*) as n from held group by category)
select a.category as category_a, b.category as category_b, count(*) as orders,
       cast(count(*) as double) * (select count(distinct order_id) from held) / (any_value(ua.n) * any_value(ub.n)) as lift
from held a join held b on a.order_id = b.order_id and a.category < b.category
join uses ua on ua.category = a.category join uses ub on ub.category = b.category
group by 1, 2
"""
