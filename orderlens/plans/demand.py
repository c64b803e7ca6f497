"""Demand: when and where orders are placed, and how often customers return."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import daypart, month_start, pct2
from orderlens.functions.sql_text import round_ratio_sql
from orderlens.operators.ranking import asc_nulls_last, desc_nulls_last, top_k, with_share_of_total
from orderlens.operators.relations import (
    city_orders,
    customer_orders,
    dated_orders,
    dated_orders_with_customer,
)
from orderlens.sources.tables import OrderTables, table_job

TS = "order_purchase_timestamp"


@table_job
def order_date_range(t: OrderTables) -> DataFrame:
    """Earliest and latest purchase time over all orders; one row, nulls ignored."""
    return t.order_headers.agg(F.min(TS).alias("first_order"), F.max(TS).alias("last_order"))


@table_job
def geographic_coverage(t: OrderTables) -> DataFrame:
    """Distinct city names and states among customers with at least one order."""
    ordering = t.customers.join(t.order_headers.select("customer_id"), "customer_id", "left_semi")
    return ordering.agg(
        F.count_distinct("customer_city").alias("cities"),
        F.count_distinct("customer_state").alias("states"),
    )


@table_job
def orders_by_year(t: OrderTables) -> DataFrame:
    """Dated orders per calendar year, oldest first."""
    return (
        dated_orders(t)
        .groupBy(F.year(TS).alias("year"))
        .agg(F.count(F.lit(1)).alias("orders_count"))
        .orderBy("year")
    )


@table_job
def monthly_seasonality(t: OrderTables) -> DataFrame:
    """Dated orders per calendar month, all years pooled, January first."""
    counts = dated_orders(t).groupBy(F.month(TS).alias("month_num")).agg(
        F.count(F.lit(1)).alias("orders_count")
    )
    name = F.monthname(F.make_date(F.lit(2000), F.col("month_num"), F.lit(1)))
    return counts.select(name.alias("month_name"), "month_num", "orders_count").orderBy("month_num")


@table_job
def orders_by_daypart(t: OrderTables) -> DataFrame:
    """Dated orders per day part (Dawn 0-6, Morning 7-12, Afternoon 13-18, Night 19-23)."""
    return (
        dated_orders(t)
        .groupBy(daypart(TS).alias("daypart"))
        .agg(F.count(F.lit(1)).alias("orders_count"))
        .orderBy(F.col("orders_count").desc(), "daypart")
    )


@table_job
def monthly_orders_by_state(t: OrderTables) -> DataFrame:
    """Dated orders per customer state and purchase month."""
    return (
        dated_orders_with_customer(t, "customer_state")
        .groupBy(F.col("customer_state").alias("state"), month_start(TS).alias("month"))
        .agg(F.count(F.lit(1)).alias("orders_count"))
        .orderBy(asc_nulls_last("state"), "month")
    )


@table_job
def customers_by_state(t: OrderTables) -> DataFrame:
    """Distinct ordering customer ids per customer state, largest first."""
    ordering = t.customers.select("customer_id", "customer_state").join(
        t.order_headers.select("customer_id"), "customer_id", "left_semi"
    )
    return (
        ordering.groupBy(F.col("customer_state").alias("state"))
        .agg(F.count_distinct("customer_id").alias("unique_customers"))
        .orderBy(F.col("unique_customers").desc(), asc_nulls_last("state"))
    )


@table_job
def repeat_purchase_rate(t: OrderTables, min_orders: int = 2) -> DataFrame:
    """Share of ordering customer ids (null ids as one) with at least ``min_orders`` orders."""
    return customer_orders(t).agg(
        F.sum(F.when(F.col("orders_cnt") >= min_orders, 1).otherwise(0)).cast("bigint").alias("repeat_customers"),
        F.count(F.lit(1)).alias("total_customers_with_orders"),
    ).select(
        "repeat_customers",
        "total_customers_with_orders",
        pct2("repeat_customers", "total_customers_with_orders").alias("repeat_rate_pct"),
    )


@table_job
def repeat_purchase_rate_by_person(t: OrderTables, min_orders: int = 2) -> DataFrame:
    """Share of persons (customer_unique_id over all their customer ids) with repeat orders."""
    per_person = (
        t.order_headers.select("customer_id")
        .join(t.customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return per_person.agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(F.col("orders") >= min_orders).cast("bigint").alias("repeat_persons"),
    ).select("persons", "repeat_persons", pct2("repeat_persons", "persons").alias("repeat_rate_pct"))


@table_job
def top_cities(t: OrderTables, k: int = 10) -> DataFrame:
    """The ``k`` cities with most dated orders and their share of all such orders."""
    shared = with_share_of_total(city_orders(t), "orders_count", "orders_share_pct")
    order = [desc_nulls_last("orders_count"), asc_nulls_last("city"), asc_nulls_last("state")]
    return top_k(shared, order, k)


@table_job
def basket_size_distribution(t: OrderTables) -> DataFrame:
    """Orders per number of order lines (0 for orders without lines)."""
    lines = t.order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    sizes = t.order_headers.select("order_id").join(lines, "order_id", "left")
    return (
        sizes.groupBy(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("basket_size"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("basket_size")
    )


@table_job
def first_purchase_cohorts(t: OrderTables) -> DataFrame:
    """Monthly retention of persons grouped by the month of their first purchase.

    Orders are first reduced to distinct (person, month) pairs, so a very active
    person contributes at most one row per month to the later steps.
    """
    person_months = (
        dated_orders_with_customer(t, "customer_unique_id")
        .select("customer_unique_id", month_start(TS).alias("month"))
        .distinct()
    )
    cohorts = person_months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        person_months.join(cohorts, "customer_unique_id")
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
        )
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_persons"))
    )
    return (
        active.join(sizes, "cohort_month")
        .select("cohort_month", "month_offset", "active_persons", "cohort_size")
        .orderBy("cohort_month", "month_offset")
    )


@table_job
def daily_order_forecast(t: OrderTables, horizon_days: int = 28, history_weeks: int = 8) -> DataFrame:
    """Forecast daily dated-order volume for ``horizon_days`` after the last purchase day.

    A seasonal-naive model with trend: the level of each weekday is its mean over
    the last ``history_weeks`` weeks, scaled by the ratio of the last four weeks'
    volume to the four weeks before. The history is first reduced to one row
    per day, so every later step works on a calendar-sized table.
    """
    daily = (
        dated_orders(t)
        .groupBy(F.col(TS).cast("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    last = daily.agg(F.max("day").alias("last_day"))
    span = daily.crossJoin(F.broadcast(last)).withColumn("age", F.datediff("last_day", "day"))
    recent = span.where(F.col("age") < history_weeks * 7)
    weekday_level = recent.groupBy(F.dayofweek("day").alias("dow")).agg(
        (F.sum("orders") / F.lit(float(history_weeks))).alias("level")
    )
    trend = span.agg(
        F.sum(F.when(F.col("age") < 28, F.col("orders"))).alias("last4"),
        F.sum(F.when((F.col("age") >= 28) & (F.col("age") < 56), F.col("orders"))).alias("prev4"),
    ).select(
        F.coalesce(F.try_divide(F.col("last4").cast("double"), F.col("prev4").cast("double")), F.lit(1.0)).alias(
            "trend"
        )
    )
    future = last.select(
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days))).alias(
            "forecast_date"
        )
    )
    return (
        future.withColumn("dow", F.dayofweek("forecast_date"))
        .join(F.broadcast(weekday_level), "dow", "left")
        .crossJoin(F.broadcast(trend))
        .select(
            "forecast_date",
            F.date_format("forecast_date", "EEE").alias("weekday"),
            F.round(F.coalesce(F.col("level"), F.lit(0.0)) * F.col("trend"), 2).alias("forecast_orders"),
        )
        .orderBy("forecast_date")
    )


@table_job
def approx_customers_by_state(t: OrderTables, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct ordering customer ids per state, for data too large for exact counts.

    Each state keeps a mergeable HyperLogLog sketch (``2**lg_config_k`` buckets,
    about 1.6% relative error at 12), built map-side and merged after the
    shuffle, so no task ever holds a group's distinct ids. Small groups stay in
    the sketch's exact list mode.
    """
    ordering = t.customers.select("customer_id", "customer_state").join(
        t.order_headers.select("customer_id"), "customer_id", "left_semi"
    )
    return (
        ordering.groupBy(F.col("customer_state").alias("state"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("unique_customers_estimate"))
        .orderBy(F.col("unique_customers_estimate").desc(), asc_nulls_last("state"))
    )


# DuckDB statements over the raw tables stating what some of these analyses return.
ORDER_DATE_RANGE_SQL = """
select min(order_purchase_timestamp) as first_order, max(order_purchase_timestamp) as last_order
from order_headers
"""

GEOGRAPHIC_COVERAGE_SQL = """
select count(distinct customer_city) as cities, count(distinct customer_state) as states
from customers c
where exists (select 1 from order_headers o where o.customer_id = c.customer_id)
"""

ORDERS_BY_YEAR_SQL = """
select cast(year(order_purchase_timestamp) as int) as year, count(*) as orders_count
from order_headers where order_purchase_timestamp is not null group by 1
"""

MONTHLY_SEASONALITY_SQL = """
select strftime(order_purchase_timestamp, '%b') as month_name,
       cast(month(order_purchase_timestamp) as int) as month_num, count(*) as orders_count
from order_headers where order_purchase_timestamp is not null group by 1, 2
"""

ORDERS_BY_DAYPART_SQL = """
select case when hour(order_purchase_timestamp) between 0 and 6 then 'Dawn'
            when hour(order_purchase_timestamp) between 7 and 12 then 'Morning'
            when hour(order_purchase_timestamp) between 13 and 18 then 'Afternoon'
            else 'Night' end as daypart,
       count(*) as orders_count
from order_headers where order_purchase_timestamp is not null group by 1
"""

MONTHLY_ORDERS_BY_STATE_SQL = """
select c.customer_state as state, cast(date_trunc('month', o.order_purchase_timestamp) as date) as month,
       count(*) as orders_count
from order_headers o join customers c on o.customer_id = c.customer_id
where o.order_purchase_timestamp is not null group by 1, 2
"""

CUSTOMERS_BY_STATE_SQL = """
select c.customer_state as state, count(distinct c.customer_id) as unique_customers
from order_headers o join customers c on o.customer_id = c.customer_id group by 1
"""

REPEAT_PURCHASE_RATE_SQL = f"""
select cast(sum(case when orders_cnt >= 2 then 1 else 0 end) as bigint) as repeat_customers,
       count(*) as total_customers_with_orders,
       {round_ratio_sql("100 * sum(case when orders_cnt >= 2 then 1 else 0 end)", "count(*)")} as repeat_rate_pct
from (select customer_id, count(*) as orders_cnt from order_headers group by 1)
"""

REPEAT_PURCHASE_RATE_BY_PERSON_SQL = f"""
select count(*) as persons, count(*) filter (where n >= 2) as repeat_persons,
       {round_ratio_sql("100 * count(*) filter (where n >= 2)", "count(*)")} as repeat_rate_pct
from (select c.customer_unique_id, count(*) as n
      from order_headers o join customers c on o.customer_id = c.customer_id group by 1)
"""

TOP_CITIES_SQL = f"""
with g as (
  select c.customer_city as city, c.customer_state as state, count(*) as orders_count
  from order_headers o join customers c on o.customer_id = c.customer_id
  where o.order_purchase_timestamp is not null group by 1, 2)
select city, state, orders_count,
       {round_ratio_sql("100 * orders_count", "(select sum(orders_count) from g)")} as orders_share_pct
from g order by orders_count desc, city asc nulls last, state asc nulls last limit 10
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
select cast(coalesce(n, 0) as bigint) as basket_size, count(*) as orders
from order_headers o left join (select order_id, count(*) as n from order_items group by 1) i using (order_id)
group by 1
"""

CITY_ORDERS_SQL = """
select c.customer_city as city, c.customer_state as state, count(*) as orders_count
from order_headers o join customers c on o.customer_id = c.customer_id
where o.order_purchase_timestamp is not null group by 1, 2
"""

CUSTOMER_ORDERS_SQL = "select customer_id, count(*) as orders_cnt from order_headers group by 1"

FIRST_PURCHASE_COHORTS_SQL = """
with pm as (
  select distinct c.customer_unique_id as p, cast(date_trunc('month', o.order_purchase_timestamp) as date) as m
  from order_headers o join customers c on o.customer_id = c.customer_id
  where o.order_purchase_timestamp is not null),
co as (select p, min(m) as cohort_month from pm group by 1),
sz as (select cohort_month, count(*) as cohort_size from co group by 1)
select co.cohort_month, cast(date_diff('month', co.cohort_month, pm.m) as int) as month_offset,
       count(*) as active_persons, any_value(sz.cohort_size) as cohort_size
from pm join co using (p) join sz using (cohort_month) group by 1, 2
"""
