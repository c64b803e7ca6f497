"""Shared per-order and per-line relations.

Each relation is defined once and reused by the analyses. Child tables are
aggregated to order grain before they meet another table, so joins never
multiply rows and the partial aggregate runs map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import MONEY, elapsed_seconds, seconds_to_days
from orderlens.sources.tables import OrderTables, table_job


@table_job
def order_payment(t: OrderTables) -> DataFrame:
    """Payment total per order id found in payments (null when every value is null)."""
    return t.payments.groupBy("order_id").agg(
        F.sum("payment_value").cast(MONEY).alias("order_payment_value")
    )


@table_job
def order_state(t: OrderTables) -> DataFrame:
    """Buyer's state per order, for orders whose customer id has a customers row."""
    orders = t.order_headers.select("order_id", "customer_id")
    customers = t.customers.select("customer_id", "customer_state")
    return orders.join(customers, "customer_id").select("order_id", "customer_state")


@table_job
def order_freight(t: OrderTables) -> DataFrame:
    """Freight total per order id found in order_items (null when every value is null)."""
    return t.order_items.groupBy("order_id").agg(
        F.sum("freight_value").cast(MONEY).alias("order_freight_value")
    )


@table_job
def order_delivery(t: OrderTables) -> DataFrame:
    """Delivered minus purchased, per order where both times are known."""
    o = t.order_headers
    secs = elapsed_seconds("order_purchase_timestamp", "order_delivered_customer_date")
    return (
        o.where(
            F.col("order_purchase_timestamp").isNotNull()
            & F.col("order_delivered_customer_date").isNotNull()
        )
        .select("order_id", secs.alias("delivery_seconds"))
        .withColumn("delivery_days", seconds_to_days("delivery_seconds"))
    )


@table_job
def order_early(t: OrderTables) -> DataFrame:
    """Estimated minus delivered (positive is early), per order where both are known."""
    o = t.order_headers
    secs = elapsed_seconds("order_delivered_customer_date", "order_estimated_delivery_date")
    return (
        o.where(
            F.col("order_estimated_delivery_date").isNotNull()
            & F.col("order_delivered_customer_date").isNotNull()
        )
        .select("order_id", secs.alias("early_seconds"))
        .withColumn("early_days", seconds_to_days("early_seconds"))
    )


@table_job
def order_category(t: OrderTables) -> DataFrame:
    """Category of every order line whose product has a known category; line grain."""
    products = t.products.where(F.col("product_category_name").isNotNull()).select(
        "product_id", "product_category_name"
    )
    return t.order_items.select("order_id", "product_id").join(products, "product_id").select(
        "order_id", "product_category_name"
    )


@table_job
def customer_orders(t: OrderTables) -> DataFrame:
    """Order rows per customer id; null ids form one group."""
    return t.order_headers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_cnt"))


def dated_orders(t: OrderTables) -> DataFrame:
    """Order rows with a known purchase time."""
    return t.order_headers.where(F.col("order_purchase_timestamp").isNotNull())


def dated_orders_with_customer(t: OrderTables, *customer_cols: str) -> DataFrame:
    """Dated orders joined to their customers row, carrying ``customer_cols``."""
    customers = t.customers.select("customer_id", *customer_cols)
    return dated_orders(t).join(customers, "customer_id")


@table_job
def city_orders(t: OrderTables) -> DataFrame:
    """Dated orders per customer city and state, exactly as stored."""
    return (
        dated_orders_with_customer(t, "customer_city", "customer_state")
        .groupBy(F.col("customer_city").alias("city"), F.col("customer_state").alias("state"))
        .agg(F.count(F.lit(1)).alias("orders_count"))
    )


ENRICHED_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "order_purchase_timestamp",
    "customer_id",
    "customer_city",
    "customer_state",
    "product_category_name",
)


@table_job
def order_items_enriched(t: OrderTables) -> DataFrame:
    """Line-grain fact table: every order line with order time, buyer geography and category.

    Left joins keep every line, including lines whose lookups find nothing. Parent
    keys are unique, so the row count equals the line count.
    """
    orders = t.order_headers.select("order_id", "order_purchase_timestamp", "customer_id")
    customers = t.customers.select("customer_id", "customer_city", "customer_state")
    products = t.products.select("product_id", "product_category_name")
    lines = t.order_items.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"
    )
    return (
        lines.join(orders, "order_id", "left")
        .join(customers, "customer_id", "left")
        .join(products, "product_id", "left")
        .select(*ENRICHED_COLUMNS)
    )


# DuckDB statements over the raw tables stating what these relations return.
ORDER_STATE_SQL = """
select o.order_id, c.customer_state from order_headers o join customers c on o.customer_id = c.customer_id
"""

ORDER_FREIGHT_SQL = """
select order_id, cast(sum(freight_value) as decimal(18,2)) as order_freight_value from order_items group by 1
"""

ORDER_DELIVERY_SQL = """
select order_id,
       cast(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 1e6
         as decimal(18,6)) as delivery_seconds,
       date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400e6 as delivery_days
from order_headers
where order_purchase_timestamp is not null and order_delivered_customer_date is not null
"""

ORDER_EARLY_SQL = """
select order_id,
       cast(date_diff('microsecond', order_delivered_customer_date, order_estimated_delivery_date) / 1e6
         as decimal(18,6)) as early_seconds,
       date_diff('microsecond', order_delivered_customer_date, order_estimated_delivery_date) / 86400e6 as early_days
from order_headers
where order_estimated_delivery_date is not null and order_delivered_customer_date is not null
"""

ORDER_CATEGORY_SQL = """
select i.order_id, p.product_category_name
from order_items i join products p using (product_id) where p.product_category_name is not null
"""

ORDER_ITEMS_ENRICHED_SQL = """
select i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
       o.order_purchase_timestamp, o.customer_id, c.customer_city, c.customer_state, p.product_category_name
from order_items i
left join order_headers o using (order_id)
left join customers c on o.customer_id = c.customer_id
left join products p on i.product_id = p.product_id
"""
