"""Logistics: freight, delivery times and delivery performance against the estimate."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import (
    MONEY,
    elapsed_seconds,
    mean2,
    mean_days2,
    month_start,
    pct2,
    seconds_to_days,
)
from orderlens.functions.sql_text import micros_between_sql, money_ratio_pct_sql, round_days_sql, round_ratio_sql
from orderlens.operators.quantiles import exact_percentiles
from orderlens.operators.ranking import (
    asc_nulls_last,
    desc_nulls_first,
    desc_nulls_last,
    leaderboard,
    ranked,
    top_k,
)
from orderlens.operators.relations import order_freight, order_state
from orderlens.sources.tables import OrderTables, table_job

PURCHASED = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"


def _state_freight(t: OrderTables) -> DataFrame:
    """Per customer state: sum and count of non-null per-order freight totals."""
    return (
        order_freight(t)
        .join(order_state(t), "order_id")
        .groupBy(F.col("customer_state").alias("state"))
        .agg(F.sum("order_freight_value").alias("s"), F.count("order_freight_value").alias("n"))
    )


@table_job
def freight_by_state(t: OrderTables) -> DataFrame:
    """Total and mean per-order freight by customer state, largest total first."""
    return (
        _state_freight(t)
        .select("state", F.col("s").cast(MONEY).alias("total_freight"), mean2("s", "n").alias("avg_freight"))
        .orderBy(desc_nulls_first("total_freight"), asc_nulls_last("state"))
    )


@table_job
def freight_extremes(t: OrderTables, k: int = 5) -> DataFrame:
    """The ``k`` states with the highest and the ``k`` with the lowest mean per-order freight.

    Both lists rank the rounded mean; a null mean ranks above every value in
    'highest' and after every value in 'lowest'; ties go to state ascending.
    """
    means = _state_freight(t).select("state", mean2("s", "n").alias("avg_freight"))
    highest = top_k(means, [desc_nulls_first("avg_freight"), asc_nulls_last("state")], k)
    lowest = top_k(means, [asc_nulls_last("avg_freight"), asc_nulls_last("state")], k)
    return highest.select(F.lit("highest").alias("kind"), "state", "avg_freight").unionByName(
        lowest.select(F.lit("lowest").alias("kind"), "state", "avg_freight")
    )


@table_job
def state_freight_leaderboard(t: OrderTables, min_volume: int = 30, k: int = 10) -> DataFrame:
    """States ranked by mean per-order freight, dropping those with fewer than ``min_volume`` orders."""
    values = (
        order_freight(t)
        .where(F.col("order_freight_value").isNotNull())
        .join(order_state(t), "order_id")
        .select(F.col("customer_state").alias("state"), "order_freight_value")
    )
    return leaderboard(values, ["state"], "order_freight_value", k, min_volume)


@table_job
def seller_customer_state_freight(t: OrderTables) -> DataFrame:
    """Lines, orders and mean line freight per route from seller state to customer state.

    Lines are first reduced to one row per (order, seller), so the hot seller's
    lines collapse map-side before the two lookups.
    """
    per_pair = t.order_items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("freight_value").alias("fs"),
        F.count("freight_value").alias("fn"),
    )
    sellers = t.sellers.select("seller_id", "seller_state")
    routed = per_pair.join(sellers, "seller_id").join(order_state(t), "order_id")
    return (
        routed.groupBy(F.col("seller_state"), F.col("customer_state"))
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("fs").alias("s"),
            F.sum("fn").alias("n"),
        )
        .select("seller_state", "customer_state", "lines", "orders", mean2("s", "n").alias("avg_freight"))
        .orderBy(asc_nulls_last("seller_state"), asc_nulls_last("customer_state"))
    )


@table_job
def delivery_times(t: OrderTables) -> DataFrame:
    """Per order with all three times known: time to deliver and lateness against the estimate."""
    o = t.order_headers.where(
        F.col(PURCHASED).isNotNull() & F.col(DELIVERED).isNotNull() & F.col(ESTIMATED).isNotNull()
    )
    return o.select(
        "order_id",
        (F.col(DELIVERED) - F.col(PURCHASED)).alias("time_to_deliver_interval"),
        seconds_to_days(elapsed_seconds(PURCHASED, DELIVERED)).alias("time_to_deliver_days"),
        (F.col(DELIVERED) - F.col(ESTIMATED)).alias("diff_estimated_delivery_interval"),
        seconds_to_days(elapsed_seconds(ESTIMATED, DELIVERED)).alias("diff_estimated_delivery_days"),
    )


def _durations_by_state(t: OrderTables, start: str, end: str) -> DataFrame:
    """``state`` and ``seconds`` from ``start`` to ``end`` of every order that has both times and a customers row."""
    orders = t.order_headers.where(F.col(start).isNotNull() & F.col(end).isNotNull())
    customers = t.customers.select("customer_id", F.col("customer_state").alias("state"))
    return orders.select("customer_id", elapsed_seconds(start, end).alias("seconds")).join(customers, "customer_id")


def _state_means(t: OrderTables, start: str, end: str) -> DataFrame:
    """Per customer state: exact sum and count of a per-order duration in seconds."""
    return _durations_by_state(t, start, end).groupBy("state").agg(F.sum("seconds").alias("s"), F.count("seconds").alias("n"))


@table_job
def delivery_time_extremes(t: OrderTables, k: int = 5) -> DataFrame:
    """The ``k`` states with the longest and the ``k`` with the shortest mean delivery time.

    Ranks use the unrounded mean (an exact decimal quotient); ties go to state
    ascending, null last. Ranking runs on the per-state aggregate only.
    """
    means = _state_means(t, PURCHASED, DELIVERED).select(
        "state",
        (F.col("s") / F.col("n").cast("decimal(20,0)")).alias("mean_seconds"),
        mean_days2("s", "n").alias("avg_delivery_days"),
    )
    highest = ranked(means, [desc_nulls_last("mean_seconds"), asc_nulls_last("state")], k)
    lowest = ranked(means, [asc_nulls_last("mean_seconds"), asc_nulls_last("state")], k)
    cols = ["rnk", "state", "avg_delivery_days"]
    return (
        highest.select(F.lit("highest").alias("kind"), *cols)
        .unionByName(lowest.select(F.lit("lowest").alias("kind"), *cols))
        .orderBy("kind", "rnk")
    )


@table_job
def fastest_vs_estimate(t: OrderTables, k: int = 5) -> DataFrame:
    """The ``k`` states delivering furthest ahead of the estimate on average (rounded mean)."""
    means = _state_means(t, DELIVERED, ESTIMATED).select(
        F.lit("fastest_vs_estimate").alias("kind"), "state", mean_days2("s", "n").alias("avg_days_early")
    )
    return top_k(means, [desc_nulls_last("avg_days_early"), asc_nulls_last("state")], k)


def delivered_orders(t: OrderTables) -> DataFrame:
    """Orders with purchase, delivery and estimate known: id, customer, purchase month, seconds, days, late flag."""
    o = t.order_headers.where(
        F.col(PURCHASED).isNotNull() & F.col(DELIVERED).isNotNull() & F.col(ESTIMATED).isNotNull()
    )
    secs = elapsed_seconds(PURCHASED, DELIVERED)
    return o.select(
        "order_id",
        "customer_id",
        month_start(PURCHASED).alias("month"),
        secs.alias("delivery_seconds"),
        seconds_to_days(secs).alias("delivery_days"),
        (F.col(DELIVERED) > F.col(ESTIMATED)).alias("late"),
    )


def sla_measures(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Delivery performance per group of (order, group) pairs, one pair per order and group."""
    return (
        pairs.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.count_if("late").cast("bigint").alias("late_orders"),
            F.sum("delivery_seconds").alias("s"),
            F.stddev_samp("delivery_days").alias("stddev_delivery_days"),
        )
        .select(
            *keys,
            "delivered_orders",
            "late_orders",
            pct2("late_orders", "delivered_orders").alias("late_pct"),
            mean_days2("s", "delivered_orders").alias("avg_delivery_days"),
            "stddev_delivery_days",
        )
        .orderBy(*[asc_nulls_last(k) for k in keys])
    )


def _sla_by_customer(t: OrderTables, keys: list[tuple[str, str]]) -> DataFrame:
    customers = t.customers.select("customer_id", *[F.col(src).alias(dst) for src, dst in keys])
    pairs = delivered_orders(t).join(customers, "customer_id")
    return sla_measures(pairs, [dst for _, dst in keys])


@table_job
def delivery_sla_by_state(t: OrderTables) -> DataFrame:
    """Late share, mean and spread of delivery days per customer state."""
    return _sla_by_customer(t, [("customer_state", "state")])


@table_job
def delivery_sla_by_city(t: OrderTables) -> DataFrame:
    """Late share, mean and spread of delivery days per customer city and state."""
    return _sla_by_customer(t, [("customer_city", "city"), ("customer_state", "state")])


def _delivered_by_seller(t: OrderTables) -> DataFrame:
    """Delivered orders, once per distinct seller of their lines."""
    sellers = t.order_items.select("order_id", "seller_id").distinct()
    return delivered_orders(t).drop("customer_id").join(sellers, "order_id")


@table_job
def delivery_sla_by_seller(t: OrderTables) -> DataFrame:
    """Delivery performance per seller, each order counted once per seller it involves."""
    return sla_measures(_delivered_by_seller(t), ["seller_id"])


@table_job
def seller_sla_trend(t: OrderTables) -> DataFrame:
    """Late share and mean delivery days per seller and purchase month, to see whether delays shrink."""
    return sla_measures(_delivered_by_seller(t), ["seller_id", "month"]).drop("stddev_delivery_days")


@table_job
def category_freight_ratio(t: OrderTables) -> DataFrame:
    """Freight as a share of line price per category, over the lines whose freight is known.

    Lines are summed per product before the product lookup. The share may exceed 100;
    it is null where the lines cost nothing.
    """
    per_product = t.order_items.where("freight_value IS NOT NULL").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight")
    )
    products = t.products.where("product_category_name IS NOT NULL")
    sums = per_product.join(products.select("product_id", F.col("product_category_name").alias("category")), "product_id")
    sums = sums.groupBy("category").agg(
        F.sum("lines").alias("lines"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("freight").cast(MONEY).alias("freight"),
    )
    # In cents, so that the exact division works on whole numbers.
    cents = lambda c: (F.col(c) * 100).cast("decimal(20,0)")
    return sums.withColumn("freight_pct", pct2(cents("freight"), cents("revenue"))).orderBy("category")


@table_job
def delivery_sla_by_category(t: OrderTables) -> DataFrame:
    """Delivery performance per product category, each order counted once per category."""
    products = t.products.select("product_id", F.col("product_category_name").alias("category"))
    categories = (
        t.order_items.select("order_id", "product_id")
        .distinct()
        .join(products, "product_id")
        .select("order_id", "category")
        .distinct()
    )
    pairs = delivered_orders(t).drop("customer_id").join(categories, "order_id")
    return sla_measures(pairs, ["category"])


@table_job
def delivery_sla_by_payment_type(t: OrderTables) -> DataFrame:
    """Delivery performance per payment type, each order counted once per type it used."""
    types = t.payments.select("order_id", "payment_type").distinct()
    pairs = delivered_orders(t).drop("customer_id").join(types, "order_id")
    return sla_measures(pairs, ["payment_type"])


def _state_delivery_days(t: OrderTables) -> DataFrame:
    return _durations_by_state(t, PURCHASED, DELIVERED).select("state", seconds_to_days("seconds").alias("delivery_days"))


@table_job
def delivery_days_percentiles_by_state(t: OrderTables) -> DataFrame:
    """Exact median and 90th percentile of delivery days per state, linearly interpolated.

    Computed by distributed exact selection (see :mod:`orderlens.operators.quantiles`),
    so no task ever holds all delivery times of one state.
    """
    return (
        exact_percentiles(
            _state_delivery_days(t), ["state"], "delivery_days", [0.5, 0.9], ["p50_days", "p90_days"], width=1 / 1440
        )
        .select("state", F.col("n").alias("orders"), "p50_days", "p90_days")
        .orderBy(asc_nulls_last("state"))
    )


@table_job
def approx_delivery_quantiles_by_state(t: OrderTables, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state.

    ``percentile_approx`` keeps a mergeable summary per group, so memory per
    group is bounded by ``accuracy`` whatever the group's size; the returned
    values are data values within ``1/accuracy`` of the target rank.
    """
    return (
        _state_delivery_days(t)
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.percentile_approx("delivery_days", [0.5, 0.9], accuracy).alias("p"),
        )
        .select("state", "orders", F.col("p")[0].alias("p50_days"), F.col("p")[1].alias("p90_days"))
        .orderBy(asc_nulls_last("state"))
    )


@table_job
def late_delivery_causes(t: OrderTables) -> DataFrame:
    """Late deliveries per route between seller and buyer states, split by who lost the time.

    A late delivery is the seller's if the parcel was handed over after the seller's deadline
    by at least as much as it reached the buyer after the estimate; else it arose in transit.
    An order counts once per seller, by the earliest deadline of that seller's lines.
    """
    handed = "order_delivered_carrier_date"
    deadlines = t.order_items.groupBy("order_id", "seller_id").agg(F.min("shipping_limit_date").alias("deadline"))
    orders = t.order_headers.where(F.col(handed).isNotNull() & F.col(DELIVERED).isNotNull() & F.col(ESTIMATED).isNotNull())
    late_by = elapsed_seconds(ESTIMATED, DELIVERED)
    shipments = (
        deadlines.join(orders.select("order_id", "customer_id", handed, late_by.alias("late_by")), "order_id")
        .join(t.sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .join(t.customers.select("customer_id", "customer_state"), "customer_id", "left")
    )
    late, by_seller = F.col("late_by") > 0, elapsed_seconds("deadline", handed) >= F.col("late_by")
    return shipments.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(late).alias("late_shipments"),
        F.count_if(late & by_seller).alias("late_by_seller"),
        F.count_if(late & ~F.coalesce(by_seller, F.lit(False))).alias("late_in_transit"),
    )


@table_job
def freight_outliers(t: OrderTables) -> DataFrame:
    """Order lines whose freight is over the upper quartile of the buyer's state by 1.5 times the quartiles' distance.

    Quartiles are exact. They come from one row per state and amount, so no task holds all
    lines of a state. Copies of a line count once.
    """
    cents = (F.col("freight_value") * 100).cast("bigint").alias("cents")
    lines = t.order_items.where("freight_value IS NOT NULL").select("order_id", "order_item_id", "product_id", "freight_value", cents)
    lines = lines.dropDuplicates(["order_id", "order_item_id"]).join(order_state(t), "order_id")
    amounts = lines.groupBy("customer_state", "cents").agg(F.count(F.lit(1)).alias("n"))
    state = Window.partitionBy("customer_state")
    upto = F.sum("n").over(state.orderBy("cents"))
    amounts = amounts.select("customer_state", "cents", "n", upto.alias("upto"), F.sum("n").over(state).alias("size"))

    def four_times_quartile(k: int) -> Column:
        place = k * (F.col("size") - 1)
        low = F.floor(place / 4)
        value_at = lambda rank: F.max(F.when((rank < F.col("upto")) & (rank >= F.col("upto") - F.col("n")), F.col("cents")))
        part = F.max(place % 4)
        return (4 - part) * value_at(low) + part * value_at(F.least(low + 1, F.col("size") - 1))

    quartiles = amounts.groupBy("customer_state").agg(four_times_quartile(1).alias("q1"), four_times_quartile(3).alias("q3"))
    # q3 + 1.5 * (q3 - q1), in steps of 0.00001.
    limit = ((5 * F.col("q3") - 3 * F.col("q1")) * 125).cast("decimal(20,0)") * F.lit(Decimal("0.00001"))
    limits = quartiles.select(F.col("customer_state").alias("state"), limit.cast("decimal(18,5)").alias("upper_limit"))
    far = lines.join(limits, F.col("customer_state").eqNullSafe(F.col("state"))).where("freight_value > upper_limit")
    return far.join(t.products.select("product_id", "product_weight_g"), "product_id", "left").select(
        "order_id", "order_item_id", "customer_state", "product_id", "product_weight_g", "freight_value", "upper_limit"
    )


# DuckDB statements over the raw tables stating what some of these analyses return.
LATE_DELIVERY_CAUSES_SQL = """
with parcels as (
  select order_id, seller_id, min(shipping_limit_date) as deadline from order_items group by all),
timed as (
  select s.seller_state, c.customer_state, o.order_delivered_customer_date > o.order_estimated_delivery_date as late,
         o.order_delivered_carrier_date - p.deadline >= o.order_delivered_customer_date - o.order_estimated_delivery_date as by_seller
  from parcels p join order_headers o using (order_id) left join sellers s using (seller_id) left join customers c using (customer_id)
  where o.order_delivered_carrier_date is not null and o.order_delivered_customer_date is not null
    and o.order_estimated_delivery_date is not null)
select seller_state, customer_state, count(*) as shipments, count(*) filter (where late) as late_shipments,
       count(*) filter (where late and by_seller) as late_by_seller, count(*) filter (where late and not by_seller) as late_in_transit
from timed group by all
"""

FREIGHT_OUTLIERS_SQL = """
with lines as (
  select distinct on (i.order_id, i.order_item_id) i.order_id, i.order_item_id, c.customer_state, i.product_id, i.freight_value
  from order_items i join order_headers o using (order_id) join customers c using (customer_id) where i.freight_value is not null),
quartiles as (
  select customer_state, quantile_cont(cast(freight_value * 100 as double), 0.25) as q1,
         quantile_cont(cast(freight_value * 100 as double), 0.75) as q3
  from lines group by customer_state),
limits as (select customer_state, cast((q3 + 1.5 * (q3 - q1)) * 1000 as bigint) as steps from quartiles)
select l.order_id, l.order_item_id, l.customer_state, l.product_id, p.product_weight_g, l.freight_value,
       cast(cast(m.steps as decimal(18,0)) * 0.00001 as decimal(18,5)) as upper_limit
from lines l join limits m on l.customer_state is not distinct from m.customer_state left join products p using (product_id)
where cast(l.freight_value * 100000 as bigint) > m.steps
"""

FREIGHT_BY_STATE_SQL = f"""
select c.customer_state as state, cast(sum(f.v) as decimal(18,2)) as total_freight,
       {round_ratio_sql("sum(f.v)", "count(f.v)")} as avg_freight
from (select order_id, sum(freight_value) as v from order_items group by 1) f
join order_headers o using (order_id) join customers c on o.customer_id = c.customer_id
group by 1
"""

FREIGHT_EXTREMES_SQL = f"""
with m as (
  select c.customer_state as state, {round_ratio_sql("sum(f.v)", "count(f.v)")} as avg_freight
  from (select order_id, sum(freight_value) as v from order_items group by 1) f
  join order_headers o using (order_id) join customers c on o.customer_id = c.customer_id group by 1)
(select 'highest' as kind, state, avg_freight from m order by avg_freight desc nulls first, state nulls last limit 5)
union all
(select 'lowest' as kind, state, avg_freight from m order by avg_freight asc nulls last, state nulls last limit 5)
"""

DELIVERY_TIME_EXTREMES_SQL = f"""
with d as (
  select c.customer_state as state,
         {micros_between_sql("o.order_purchase_timestamp", "o.order_delivered_customer_date")} as s
  from order_headers o join customers c on o.customer_id = c.customer_id
  where o.order_purchase_timestamp is not null and o.order_delivered_customer_date is not null),
m as (select state, sum(s) / count(*) as mean_s, {round_days_sql("sum(s)", "count(*)")} as avg_delivery_days
      from d group by 1),
r as (select state, avg_delivery_days,
             row_number() over (order by mean_s desc, state asc nulls last) as hi,
             row_number() over (order by mean_s asc, state asc nulls last) as lo from m)
select 'highest' as kind, cast(hi as bigint) as rnk, state, avg_delivery_days from r where hi <= 5
union all
select 'lowest' as kind, cast(lo as bigint) as rnk, state, avg_delivery_days from r where lo <= 5
"""

FASTEST_VS_ESTIMATE_SQL = f"""
with d as (
  select c.customer_state as state,
         {micros_between_sql("o.order_delivered_customer_date", "o.order_estimated_delivery_date")} as s
  from order_headers o join customers c on o.customer_id = c.customer_id
  where o.order_estimated_delivery_date is not null and o.order_delivered_customer_date is not null)
select 'fastest_vs_estimate' as kind, state, {round_days_sql("sum(s)", "count(*)")} as avg_days_early
from d group by 2 order by avg_days_early desc, state asc nulls last limit 5
"""

DELIVERY_SLA_BY_STATE_SQL = f"""
with d as (
  select c.customer_state as state,
         {micros_between_sql("o.order_purchase_timestamp", "o.order_delivered_customer_date")} as s,
         o.order_delivered_customer_date > o.order_estimated_delivery_date as late
  from order_headers o join customers c on o.customer_id = c.customer_id
  where o.order_purchase_timestamp is not null and o.order_delivered_customer_date is not null
    and o.order_estimated_delivery_date is not null)
select state, count(*) as delivered_orders, count(*) filter (where late) as late_orders,
       {round_ratio_sql("100 * count(*) filter (where late)", "count(*)")} as late_pct,
       {round_days_sql("sum(s)", "count(*)")} as avg_delivery_days,
       stddev_samp(s / 86400e6) as stddev_delivery_days
from d group by 1
"""

DELIVERY_SLA_BY_SELLER_SQL = f"""
with d as (
  select distinct o.order_id, i.seller_id,
         {micros_between_sql("o.order_purchase_timestamp", "o.order_delivered_customer_date")} as s,
         o.order_delivered_customer_date > o.order_estimated_delivery_date as late
  from order_headers o join order_items i using (order_id)
  where o.order_purchase_timestamp is not null and o.order_delivered_customer_date is not null
    and o.order_estimated_delivery_date is not null)
select seller_id, count(*) as delivered_orders, count(*) filter (where late) as late_orders,
       {round_ratio_sql("100 * count(*) filter (where late)", "count(*)")} as late_pct,
       {round_days_sql("sum(s)", "count(*)")} as avg_delivery_days,
       stddev_samp(s / 86400e6) as stddev_delivery_days
from d group by 1
"""

DELIVERY_DAYS_PERCENTILES_BY_STATE_SQL = """
select c.customer_state as state, count(*) as orders,
       quantile_cont(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date)
                     / 86400e6, 0.5) as p50_days,
       quantile_cont(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date)
                     / 86400e6, 0.9) as p90_days
from order_headers o join customers c on o.customer_id = c.customer_id
where o.order_purchase_timestamp is not null and o.order_delivered_customer_date is not null
group by 1
"""

STATE_FREIGHT_LEADERBOARD_SQL = f"""
with f as (
  select c.customer_state as state, v
  from (select order_id, sum(freight_value) as v from order_items group by 1) x
  join order_headers o using (order_id) join customers c on o.customer_id = c.customer_id
  where v is not null)
select state, count(*) as volume, {round_ratio_sql("sum(v)", "count(*)")} as avg_value
from f group by 1 having count(*) >= 30
order by avg_value desc, volume desc, state asc nulls last limit 10
"""

SELLER_CUSTOMER_STATE_FREIGHT_SQL = f"""
select s.seller_state, c.customer_state, count(*) as lines, count(distinct i.order_id) as orders,
       {round_ratio_sql("sum(i.freight_value)", "count(i.freight_value)")} as avg_freight
from order_items i join sellers s using (seller_id) join order_headers o using (order_id)
join customers c on o.customer_id = c.customer_id
group by 1, 2
"""

DELIVERY_TIMES_SQL = """
select order_id,
       order_delivered_customer_date - order_purchase_timestamp as time_to_deliver_interval,
       date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400e6
         as time_to_deliver_days,
       order_delivered_customer_date - order_estimated_delivery_date as diff_estimated_delivery_interval,
       date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400e6
         as diff_estimated_delivery_days
from order_headers
where order_purchase_timestamp is not null and order_delivered_customer_date is not null
  and order_estimated_delivery_date is not null
"""


def _sla_sql(group_cols: str, pairs: str) -> str:
    return f"""
with d as (
  select distinct {group_cols}, o.order_id,
         {micros_between_sql("o.order_purchase_timestamp", "o.order_delivered_customer_date")} as s,
         o.order_delivered_customer_date > o.order_estimated_delivery_date as late
  from order_headers o {pairs}
  where o.order_purchase_timestamp is not null and o.order_delivered_customer_date is not null
    and o.order_estimated_delivery_date is not null)
select {group_cols.replace("g.", "")}, count(*) as delivered_orders, count(*) filter (where late) as late_orders,
       {round_ratio_sql("100 * count(*) filter (where late)", "count(*)")} as late_pct,
       {round_days_sql("sum(s)", "count(*)")} as avg_delivery_days,
       stddev_samp(s / 86400e6) as stddev_delivery_days
from d group by all
"""


DELIVERY_SLA_BY_CITY_SQL = _sla_sql(
    "g.city, g.state",
    "join (select customer_id, customer_city as city, customer_state as state from customers) g using (customer_id)",
)
DELIVERY_SLA_BY_CATEGORY_SQL = _sla_sql(
    "g.category",
    "join (select i.order_id, p.product_category_name as category from order_items i "
    "join products p using (product_id)) g using (order_id)",
)
DELIVERY_SLA_BY_PAYMENT_TYPE_SQL = _sla_sql(
    "g.payment_type", "join (select order_id, payment_type from payments) g using (order_id)"
)

SELLER_SLA_TREND_SQL = f"""
with sellers as (select distinct order_id, seller_id from order_items),
delivered as (
  select s.seller_id, cast(date_trunc('month', o.order_purchase_timestamp) as date) as month,
         o.order_delivered_customer_date > o.order_estimated_delivery_date as late,
         {micros_between_sql("o.order_purchase_timestamp", "o.order_delivered_customer_date")} as micros
  from order_headers o join sellers s using (order_id)
  where o.order_purchase_timestamp is not null and o.order_delivered_customer_date is not null
    and o.order_estimated_delivery_date is not null
)
select seller_id, month, count(*) as delivered_orders, count(*) filter (where late) as late_orders,
       {round_ratio_sql("100 * count(*) filter (where late)", "count(*)")} as late_pct,
       {round_days_sql("sum(micros)", "count(*)")} as avg_delivery_days
from delivered group by 1, 2
"""

CATEGORY_FREIGHT_RATIO_SQL = f"""
select p.product_category_name as category, count(*) as lines, cast(sum(i.price) as decimal(18,2)) as revenue,
       cast(sum(i.freight_value) as decimal(18,2)) as freight,
       {money_ratio_pct_sql("sum(i.freight_value)", "sum(i.price)")} as freight_pct
from order_items i join products p using (product_id)
where i.freight_value is not null and p.product_category_name is not null group by 1
"""
