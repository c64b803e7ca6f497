"""Revenue: payments, merchandise value, categories, sellers and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import MONEY, mean2, month_start, pct2, ratio_round
from orderlens.functions.sql_text import money_ratio_pct_sql, round_ratio_sql
from orderlens.operators.ranking import (
    asc_nulls_last,
    desc_nulls_first,
    leading_means,
    top_k,
    with_share_of_total,
)
from orderlens.operators.relations import dated_orders, order_payment, order_state
from orderlens.sources.tables import OrderTables, table_job

TS = "order_purchase_timestamp"


@table_job
def payment_growth(
    t: OrderTables, base_year: int = 2017, next_year: int = 2018, months: tuple[int, int] = (1, 8)
) -> DataFrame:
    """Payment totals for the same months of two years and the percentage increase.

    The purchase-time filter is written as explicit range bounds so it reaches
    the Parquet scan as pushed filters. Payment rows are joined to the selected
    orders before any aggregation (a sum of per-order totals equals the sum of
    their rows), so only payments of qualifying orders are aggregated.
    """
    first, last = min(base_year, next_year), max(base_year, next_year)
    # Wall-clock bounds: a Python datetime would be shifted by the session's time zone.
    lo, hi = (F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz") for year in (first, last + 1))
    orders = (
        t.order_headers.where((F.col(TS) >= lo) & (F.col(TS) < hi))
        .where(F.year(TS).isin(base_year, next_year) & F.month(TS).between(months[0], months[1]))
        .select("order_id", F.year(TS).alias("y"))
    )
    joined = orders.join(t.payments.select("order_id", "payment_value"), "order_id")
    v = F.col("payment_value")
    totals = joined.agg(
        F.sum(F.when(F.col("y") == base_year, v)).alias("base_sum"),
        F.sum(F.when(F.col("y") == next_year, v)).alias("next_sum"),
    )
    return totals.select(
        F.col("base_sum").cast(MONEY).alias("base_total"),
        F.col("next_sum").cast(MONEY).alias("next_total"),
        ratio_round((F.col("next_sum") - F.col("base_sum")) * F.lit(100), F.col("base_sum")).alias("pct_increase"),
    )


@table_job
def order_value_by_state(t: OrderTables) -> DataFrame:
    """Total and mean per-order payment by customer state, largest total first."""
    per_order = order_payment(t).join(order_state(t), "order_id")
    return (
        per_order.groupBy(F.col("customer_state").alias("state"))
        .agg(F.sum("order_payment_value").alias("s"), F.count("order_payment_value").alias("n"))
        .select(
            "state",
            F.col("s").cast(MONEY).alias("total_order_price"),
            mean2("s", "n").alias("avg_order_price"),
        )
        .orderBy(desc_nulls_first("total_order_price"), asc_nulls_last("state"))
    )


@table_job
def monthly_orders_by_payment_type(t: OrderTables) -> DataFrame:
    """Distinct dated orders per purchase month and payment type."""
    types = t.payments.select("order_id", "payment_type").distinct()
    orders = dated_orders(t).select("order_id", month_start(TS).alias("month"))
    return (
        orders.join(types, "order_id")
        .groupBy("month", "payment_type")
        .agg(F.count(F.lit(1)).alias("orders_count"))
        .orderBy("month", asc_nulls_last("payment_type"))
    )


@table_job
def orders_by_installments(t: OrderTables) -> DataFrame:
    """Distinct orders per installment count; null and 0 are their own groups."""
    return (
        t.payments.select("payment_installments", "order_id")
        .distinct()
        .groupBy("payment_installments")
        .agg(F.count(F.lit(1)).alias("orders_count"))
        .orderBy(asc_nulls_last("payment_installments"))
    )


@table_job
def payment_value_by_month_type(t: OrderTables) -> DataFrame:
    """Payment rows and value per purchase month and payment type, dated orders only."""
    orders = dated_orders(t).select("order_id", month_start(TS).alias("month"))
    return (
        t.payments.select("order_id", "payment_type", "payment_value")
        .join(orders, "order_id")
        .groupBy("month", "payment_type")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").cast(MONEY).alias("total_value"))
        .orderBy("month", asc_nulls_last("payment_type"))
    )


def payment_credit_by_product(t: OrderTables) -> DataFrame:
    """Per product: the sum over its lines of the line's whole-order payment total."""
    lines = t.order_items.select("order_id", "product_id").join(order_payment(t), "order_id")
    return lines.groupBy("product_id").agg(F.sum("order_payment_value").alias("credited"))


def category_payment_revenue(t: OrderTables) -> DataFrame:
    """Per category: the sum over its lines of the line's whole-order payment total.

    Lines meet their order's total first and are summed per product, which
    collapses hot products before the product lookup.
    """
    products = t.products.where(F.col("product_category_name").isNotNull()).select(
        "product_id", "product_category_name"
    )
    return (
        payment_credit_by_product(t)
        .join(products, "product_id")
        .groupBy(F.col("product_category_name").alias("category"))
        .agg(F.sum("credited").cast(MONEY).alias("revenue"))
    )


@table_job
def top_categories_by_payment(t: OrderTables, k: int = 10) -> DataFrame:
    """Top ``k`` categories crediting each line with its whole order's payment total.

    This reproduces the original report's measure, which counts an order's
    payment once per line; :func:`category_item_revenue` is the correct measure.
    """
    order = [desc_nulls_first("revenue"), asc_nulls_last("category")]
    return top_k(category_payment_revenue(t), order, k)


def category_line_revenue(t: OrderTables, include_freight: bool = False) -> DataFrame:
    """Per known category: the sum of line prices (plus freight when asked).

    Lines are summed per product before the join to products, which shrinks the
    line table to one row per product and dissolves hot products map-side.
    """
    amount = F.col("price")
    if include_freight:
        amount = amount + F.coalesce(F.col("freight_value"), F.lit(0).cast(MONEY))
    per_product = t.order_items.groupBy("product_id").agg(F.sum(amount).alias("amount"))
    products = t.products.where(F.col("product_category_name").isNotNull()).select(
        "product_id", "product_category_name"
    )
    return (
        per_product.join(products, "product_id")
        .groupBy(F.col("product_category_name").alias("category"))
        .agg(F.sum("amount").alias("revenue"))
    )


@table_job
def category_item_revenue(t: OrderTables, include_freight: bool = False, k: int = 10) -> DataFrame:
    """Top ``k`` categories by line revenue with their share over all known categories."""
    shared = with_share_of_total(category_line_revenue(t, include_freight), "revenue", "revenue_share_pct")
    ranked = top_k(shared, [desc_nulls_first("revenue"), asc_nulls_last("category")], k)
    return ranked.select("category", F.col("revenue").cast(MONEY).alias("revenue"), "revenue_share_pct")


def _order_revenue(t: OrderTables) -> DataFrame:
    """Per order id in order_items: line revenue and freight (freight null when all null)."""
    return t.order_items.groupBy("order_id").agg(
        F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight")
    )


def _revenue_aov(t: OrderTables, keys: list[tuple[str, str]], include_freight: bool) -> DataFrame:
    customers = t.customers.select("customer_id", *[src for src, _ in keys])
    orders = t.order_headers.select("order_id", "customer_id").join(customers, "customer_id")
    per_order = _order_revenue(t).join(orders, "order_id")
    if include_freight:
        total = F.coalesce("revenue", F.lit(0)) + F.coalesce("freight", F.lit(0))
        per_order = per_order.withColumn("revenue", F.when(F.coalesce("revenue", "freight").isNotNull(), total))
    return (
        per_order.groupBy(*[F.col(src).alias(dst) for src, dst in keys])
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            F.sum("revenue").alias("rev"),
            F.sum("freight").alias("fr"),
            F.count("freight").alias("fr_n"),
        )
        .select(
            *[dst for _, dst in keys],
            "orders_count",
            F.col("rev").cast(MONEY).alias("revenue"),
            mean2("rev", "orders_count").alias("aov"),
            mean2("fr", "fr_n").alias("avg_freight"),
        )
        .orderBy(desc_nulls_first("revenue"), *[asc_nulls_last(dst) for _, dst in keys])
    )


@table_job
def revenue_aov_by_state(t: OrderTables, include_freight: bool = False) -> DataFrame:
    """Line revenue, average order value and mean order freight by customer state.

    ``include_freight`` counts the freight that customers paid as revenue.
    """
    return _revenue_aov(t, [("customer_state", "state")], include_freight)


@table_job
def revenue_aov_by_city(t: OrderTables, include_freight: bool = False) -> DataFrame:
    """Line revenue, average order value and mean order freight by customer city and state.

    ``include_freight`` counts the freight that customers paid as revenue.
    """
    return _revenue_aov(t, [("customer_city", "city"), ("customer_state", "state")], include_freight)


@table_job
def monthly_installment_usage(t: OrderTables) -> DataFrame:
    """Per purchase month, the share of paid dated orders with a payment in several installments."""
    per_order = t.payments.groupBy("order_id").agg(
        F.max(F.col("payment_installments") > 1).alias("split")
    )
    orders = dated_orders(t).select("order_id", month_start(TS).alias("month"))
    return (
        orders.join(per_order, "order_id")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            F.count_if(F.col("split")).cast("bigint").alias("installment_orders"),
        )
        .select(
            "month",
            "orders_count",
            "installment_orders",
            pct2("installment_orders", "orders_count").alias("installment_share_pct"),
        )
        .orderBy("month")
    )


@table_job
def repeat_revenue_share(t: OrderTables, min_orders: int = 2) -> DataFrame:
    """Line revenue of repeat customer ids against one-time ones, with shares."""
    revenue = t.order_items.groupBy("order_id").agg(F.sum("price").alias("revenue"))
    per_customer = (
        t.order_headers.select("order_id", "customer_id")
        .join(revenue, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders_cnt"),
            F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        )
    )
    segment = F.when(F.col("orders_cnt") >= min_orders, "repeat").otherwise("one_time")
    per_segment = per_customer.groupBy(segment.alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue")
    )
    shared = with_share_of_total(per_segment, "revenue", "revenue_share_pct")
    return shared.select(
        "segment", "customers", F.col("revenue").cast(MONEY).alias("revenue"), "revenue_share_pct"
    ).orderBy("segment")


@table_job
def monthly_gmv_growth(t: OrderTables) -> DataFrame:
    """Monthly dated orders and line-price value with growth over the previous calendar month.

    After the monthly aggregate the table holds one row per month, so the
    unpartitioned ``lag`` window runs over a calendar-sized input.
    """
    revenue = t.order_items.groupBy("order_id").agg(F.sum("price").alias("revenue"))
    monthly = (
        dated_orders(t)
        .select("order_id", month_start(TS).alias("month"))
        .join(revenue, "order_id", "left")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("gmv"),
        )
    )
    w = Window.orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_gmv = F.when(prev_month == F.add_months("month", -1), F.lag("gmv").over(w))
    return (
        monthly.withColumn("prev_gmv", prev_gmv)
        .withColumn("growth_pct", ratio_round((F.col("gmv") - F.col("prev_gmv")) * F.lit(100), F.col("prev_gmv")))
        .select("month", "orders", "gmv", "prev_gmv", "growth_pct")
        .orderBy("month")
    )


@table_job
def seller_revenue_leaderboard(t: OrderTables, k: int = 20) -> DataFrame:
    """The ``k`` sellers with the highest line revenue, with orders, lines and state."""
    per_seller = t.order_items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast(MONEY).alias("revenue"),
    )
    best = top_k(per_seller, [desc_nulls_first("revenue"), asc_nulls_last("seller_id")], k)
    sellers = t.sellers.select("seller_id", "seller_state")
    return (
        best.join(sellers, "seller_id", "left")
        .select("seller_id", "seller_state", "lines", "orders", "revenue")
        .orderBy(desc_nulls_first("revenue"), asc_nulls_last("seller_id"))
    )


@table_job
def category_price_leaderboard(t: OrderTables, min_volume: int = 100, k: int = 10) -> DataFrame:
    """Categories ranked by mean line price, dropping those with fewer than ``min_volume`` lines."""
    products = t.products.where(F.col("product_category_name").isNotNull()).select(
        "product_id", F.col("product_category_name").alias("category")
    )
    per_product = t.order_items.groupBy("product_id").agg(F.count("price").alias("n"), F.sum("price").alias("s"))
    totals = per_product.join(products, "product_id").groupBy("category").agg(F.sum("n").alias("volume"), F.sum("s").alias("total"))
    return leading_means(totals, ["category"], k, min_volume)


@table_job
def category_translation_gaps(t: OrderTables) -> DataFrame:
    """Product categories without an English name, with their products and order lines."""
    untranslated = (
        t.products.where(F.col("product_category_name").isNotNull())
        .select("product_id", "product_category_name")
        .join(t.category_names.select("product_category_name"), "product_category_name", "left_anti")
    )
    lines = t.order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        untranslated.join(lines, "product_id", "left")
        .groupBy("product_category_name")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("order_lines"),
        )
        .orderBy("product_category_name")
    )


# DuckDB statements over the raw tables stating what some of these analyses return.
PAYMENT_GROWTH_SQL = f"""
with t as (
  select year(o.order_purchase_timestamp) as y, p.v
  from order_headers o
  join (select order_id, sum(payment_value) as v from payments group by 1) p using (order_id)
  where year(o.order_purchase_timestamp) in (2017, 2018) and month(o.order_purchase_timestamp) between 1 and 8),
s as (select sum(v) filter (where y = 2017) as b, sum(v) filter (where y = 2018) as n from t)
select cast(b as decimal(18,2)) as base_total, cast(n as decimal(18,2)) as next_total,
       {money_ratio_pct_sql("n - b", "b")} as pct_increase
from s
"""

ORDER_VALUE_BY_STATE_SQL = f"""
select c.customer_state as state, cast(sum(p.v) as decimal(18,2)) as total_order_price,
       {round_ratio_sql("sum(p.v)", "count(p.v)")} as avg_order_price
from (select order_id, sum(payment_value) as v from payments group by 1) p
join order_headers o using (order_id) join customers c on o.customer_id = c.customer_id
group by 1
"""

MONTHLY_ORDERS_BY_PAYMENT_TYPE_SQL = """
select cast(date_trunc('month', o.order_purchase_timestamp) as date) as month, p.payment_type,
       count(distinct o.order_id) as orders_count
from order_headers o join payments p using (order_id)
where o.order_purchase_timestamp is not null group by 1, 2
"""

ORDERS_BY_INSTALLMENTS_SQL = """
select payment_installments, count(distinct order_id) as orders_count from payments group by 1
"""

PAYMENT_VALUE_BY_MONTH_TYPE_SQL = """
select cast(date_trunc('month', o.order_purchase_timestamp) as date) as month, p.payment_type,
       count(*) as payments, cast(sum(p.payment_value) as decimal(18,2)) as total_value
from payments p join order_headers o using (order_id)
where o.order_purchase_timestamp is not null group by 1, 2
"""

TOP_CATEGORIES_BY_PAYMENT_SQL = """
select pr.product_category_name as category, cast(sum(p.v) as decimal(18,2)) as revenue
from order_items i join products pr using (product_id)
join (select order_id, sum(payment_value) as v from payments group by 1) p using (order_id)
where pr.product_category_name is not null
group by 1 order by revenue desc nulls first, category limit 10
"""

CATEGORY_ITEM_REVENUE_SQL = f"""
with g as (
  select pr.product_category_name as category, sum(i.price) as revenue
  from order_items i join products pr using (product_id)
  where pr.product_category_name is not null group by 1)
select category, cast(revenue as decimal(18,2)) as revenue,
       {money_ratio_pct_sql("revenue", "(select sum(revenue) from g)")} as revenue_share_pct
from g order by revenue desc, category limit 10
"""

REVENUE_AOV_BY_STATE_SQL = f"""
select c.customer_state as state, count(*) as orders_count, cast(sum(r.rev) as decimal(18,2)) as revenue,
       {round_ratio_sql("sum(r.rev)", "count(*)")} as aov,
       {round_ratio_sql("sum(r.fr)", "count(r.fr)")} as avg_freight
from (select order_id, sum(price) as rev, sum(freight_value) as fr from order_items group by 1) r
join order_headers o using (order_id) join customers c on o.customer_id = c.customer_id
group by 1
"""

MONTHLY_INSTALLMENT_USAGE_SQL = f"""
select cast(date_trunc('month', o.order_purchase_timestamp) as date) as month, count(*) as orders_count,
       count(*) filter (where p.split) as installment_orders,
       {round_ratio_sql("100 * count(*) filter (where p.split)", "count(*)")} as installment_share_pct
from order_headers o
join (select order_id, coalesce(bool_or(payment_installments > 1), false) as split from payments group by 1) p
  using (order_id)
where o.order_purchase_timestamp is not null group by 1
"""

REPEAT_REVENUE_SHARE_SQL = f"""
with pc as (
  select o.customer_id, count(*) as n, coalesce(sum(r.rev), 0) as rev
  from order_headers o left join (select order_id, sum(price) as rev from order_items group by 1) r using (order_id)
  group by 1),
seg as (select case when n >= 2 then 'repeat' else 'one_time' end as segment, count(*) as customers,
               sum(rev) as revenue from pc group by 1)
select segment, customers, cast(revenue as decimal(18,2)) as revenue,
       {money_ratio_pct_sql("revenue", "(select sum(revenue) from seg)")} as revenue_share_pct
from seg
"""

SELLER_REVENUE_LEADERBOARD_SQL = """
select i.seller_id, s.seller_state, count(*) as lines, count(distinct i.order_id) as orders,
       cast(sum(i.price) as decimal(18,2)) as revenue
from order_items i left join sellers s using (seller_id)
group by 1, 2 order by revenue desc, seller_id limit 20
"""

CATEGORY_TRANSLATION_GAPS_SQL = """
select p.product_category_name, count(*) as products, cast(coalesce(sum(l.n), 0) as bigint) as order_lines
from products p left join (select product_id, count(*) as n from order_items group by 1) l using (product_id)
where p.product_category_name is not null
  and p.product_category_name not in (select product_category_name from category_names)
group by 1
"""

ORDER_PAYMENT_SQL = """
select order_id, cast(sum(payment_value) as decimal(18,2)) as order_payment_value from payments group by 1
"""

REVENUE_AOV_BY_CITY_SQL = f"""
select c.customer_city as city, c.customer_state as state, count(*) as orders_count,
       cast(sum(r.rev) as decimal(18,2)) as revenue,
       {round_ratio_sql("sum(r.rev)", "count(*)")} as aov,
       {round_ratio_sql("sum(r.fr)", "count(r.fr)")} as avg_freight
from (select order_id, sum(price) as rev, sum(freight_value) as fr from order_items group by 1) r
join order_headers o using (order_id) join customers c on o.customer_id = c.customer_id
group by 1, 2
"""

MONTHLY_GMV_GROWTH_SQL = f"""
with m as (
  select cast(date_trunc('month', o.order_purchase_timestamp) as date) as month, count(*) as orders,
         cast(coalesce(sum(r.rev), 0) as decimal(18,2)) as gmv
  from order_headers o left join (select order_id, sum(price) as rev from order_items group by 1) r using (order_id)
  where o.order_purchase_timestamp is not null group by 1)
select a.month, a.orders, a.gmv, b.gmv as prev_gmv,
       {money_ratio_pct_sql("a.gmv - b.gmv", "b.gmv")} as growth_pct
from m a left join m b on b.month = a.month - interval 1 month
"""

CATEGORY_PRICE_LEADERBOARD_SQL = f"""
select p.product_category_name as category, count(*) as volume,
       {round_ratio_sql("sum(i.price)", "count(*)")} as avg_value
from order_items i join products p using (product_id) where p.product_category_name is not null
group by 1 having count(*) >= 100 order by avg_value desc, volume desc, category limit 10
"""
