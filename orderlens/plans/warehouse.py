"""Jobs that publish cleaned tables: valid rows only, one row per order, one spelling per city.

Each run writes to a folder of its own, new under the shared checkpoint folder unless one is
named. A folder that already holds a table is an error and stays as it is, so readers of an
earlier run are never disturbed. A run that was stopped is repeated with another folder.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import MONEY, elapsed_seconds, mean2, month_start, seconds_to_days
from orderlens.functions.text import fold_name, single_spaced
from orderlens.operators.relations import dated_orders
from orderlens.session import fresh_work_dir
from orderlens.sources.tables import OrderTables, table_job

# Each table after its parents, with the parent table of every foreign key.
FOREIGN_KEYS = {
    "customers": {},
    "sellers": {},
    "products": {},
    "order_headers": {"customer_id": "customers"},
    "order_items": {"order_id": "order_headers", "product_id": "products", "seller_id": "sellers"},
    "payments": {"order_id": "order_headers"},
    "order_reviews": {"order_id": "order_headers"},
}


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@table_job
def publish_valid_tables(t: OrderTables, target_dir: str | None = None) -> DataFrame:
    """Write rows whose foreign keys all find a valid row to ``target_dir/published``, others to ``quarantine``.

    A null key is allowed. Parents are published first and children are checked against
    them, so an invalid order also holds back its lines, payments and reviews. Output: rows
    read, published and held back per table.
    """
    target = target_dir or fresh_work_dir(t.spark, "valid_tables")
    published: dict[str, DataFrame] = {}
    report = None
    for name, keys in FOREIGN_KEYS.items():
        rows = t.table(name)
        columns, dangling = rows.columns, F.lit(False)
        for key, parent in keys.items():
            # Few values dangle, so the large side rarely needs a shuffle to look them up.
            values = rows.where(F.col(key).isNotNull()).select(key).distinct().join(published[parent].select(key), key, "left_anti")
            values = _written(values, f"{target}/dangling/{name}.{key}").withColumn(f"dangling_{key}", F.lit(True))
            dangling = dangling | F.coalesce(f"dangling_{key}", F.lit(False))
            rows = rows.join(values, key, "left")
        published[name] = _written(rows.where(~dangling).select(*columns), f"{target}/published/{name}.parquet")
        held_back = _written(rows.where(dangling).select(*columns), f"{target}/quarantine/{name}.parquet")
        sides = t.table(name).select(F.lit(0).alias("side")).unionAll(published[name].select(F.lit(1))).unionAll(held_back.select(F.lit(2)))
        counts = sides.agg(*[F.count_if(F.col("side") == side).alias(c) for side, c in enumerate(("rows", "published_rows", "quarantined_rows"))])
        counts = counts.select(F.lit(name).alias("table_name"), "*")
        report = counts if report is None else report.unionAll(counts)
    return report


@table_job
def publish_order_summary(t: OrderTables, target_dir: str | None = None, table: str | None = None, buckets: int = 200) -> DataFrame:
    """Write one wide row per order: buyer's place, lines, payments, reviews and delivery.

    Lines, payments and reviews are each brought to one row per order before they meet. With
    ``table``, the result is also registered under that name in ``buckets`` by order, so that
    later joins and groupings by order need no shuffle of it.
    """
    target = target_dir or fresh_work_dir(t.spark, "order_summary")
    count = F.count(F.lit(1))
    lines = t.order_items.groupBy("order_id").agg(
        count.alias("lines"), F.sum("price").cast(MONEY).alias("revenue"), F.sum("freight_value").cast(MONEY).alias("freight")
    )
    paid = t.payments.groupBy("order_id").agg(count.alias("payments"), F.sum("payment_value").cast(MONEY).alias("paid"))
    scores = t.order_reviews.groupBy("order_id").agg(
        count.alias("reviews"), mean2(F.sum("review_score"), F.count("review_score")).alias("avg_score")
    )
    bought, delivered, estimate = "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"
    orders = t.order_headers.select("order_id", "customer_id", "order_status", bought, delivered, estimate)
    known = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    summary = (
        orders.join(t.customers.select("customer_id", "customer_city", "customer_state"), "customer_id", "left")
        .join(lines, "order_id", "left")
        .join(paid, "order_id", "left")
        .join(scores, "order_id", "left")
        .select(
            "order_id", "customer_id", "order_status", bought, "customer_city", "customer_state",
            known("lines"), "revenue", "freight", known("payments"), "paid", known("reviews"), "avg_score",
            seconds_to_days(elapsed_seconds(bought, delivered)).alias("delivery_days"),
            (F.col(delivered) > F.col(estimate)).alias("late"),
        )
    )
    if table is None:
        return _written(summary, target)
    writer = summary.repartition(buckets, "order_id").write.format("parquet").option("path", target)
    writer.bucketBy(buckets, "order_id").sortBy("order_id").saveAsTable(table)
    return t.spark.table(table)


@table_job
def allocate_payments_to_lines(t: OrderTables, target_dir: str | None = None) -> DataFrame:
    """Write every payment split over its order's lines by price plus freight, to ``target_dir/allocated``.

    Lines are taken in order. Each gets what is due up to it, cut to whole cents, less what
    the lines before it got, so the parts add up to the payment. Where all lines cost
    nothing, the first one takes the payment. Payments of orders without lines go to
    ``target_dir/without_lines``. Copies of a line or payment count once.
    """
    target = target_dir or fresh_work_dir(t.spark, "allocated_payments")
    cents = lambda c: (F.coalesce(c, F.lit(0)) * 100).cast("bigint")
    lines = t.order_items.select(
        "order_id", "order_item_id", "product_id", "seller_id", (cents("price") + cents("freight_value")).alias("weight")
    )
    order = Window.partitionBy("order_id")
    in_order = order.orderBy("order_item_id")
    lines = lines.repartition("order_id").dropDuplicates(["order_id", "order_item_id"]).select(
        "*", F.row_number().over(in_order).alias("no"), F.sum("weight").over(in_order).alias("upto"), F.sum("weight").over(order).alias("all")
    )
    payments = t.payments.where("payment_value IS NOT NULL").dropDuplicates(["order_id", "payment_sequential"])

    def due(weight: Column, nothing_weighed: Column) -> Column:
        paid = cents("payment_value").cast("decimal(19,0)") * weight.cast("decimal(19,0)")
        return F.when(F.col("all") == 0, nothing_weighed).otherwise(F.call_function("div", paid, F.col("all").cast("decimal(19,0)")))

    before = due(F.col("upto") - F.col("weight"), F.when(F.col("no") == 1, 0).otherwise(cents("payment_value")))
    part = due(F.col("upto"), cents("payment_value")) - before
    parts = payments.select("order_id", "payment_sequential", "payment_type", "payment_value").join(lines, "order_id").select(
        "order_id", "payment_sequential", "order_item_id", "payment_type", "product_id", "seller_id",
        (part.cast("decimal(19,0)") * F.lit(Decimal("0.01"))).cast(MONEY).alias("allocated_value"),
    )
    _written(payments.join(t.order_items.select("order_id"), "order_id", "left_anti"), f"{target}/without_lines")
    return _written(parts, f"{target}/allocated")


def _mark_firsts(rows: DataFrame, key: str, names: list[str], mark: str) -> DataFrame:
    """Add a column ``<mark>_<grouping id>`` per subtotal of ``names``, which is true on one row of each ``key`` in each of its cells.

    Counting true marks counts distinct keys, and such counts add up over finer cells. Sorting a
    key's rows by each rotation of three names or fewer puts the rows of every cell side by side.
    """
    bits = {name: 1 << i for i, name in enumerate(reversed(names))}
    for turn in range(len(names)):
        turned = names[turn:] + names[:turn]
        in_order = Window.partitionBy(key).orderBy(*turned)
        before = {f"{name}_before": F.lag(name).over(in_order) for name in names}
        rows = rows.withColumns({"place": F.row_number().over(in_order), **before})
        first, marks = F.col("place") == 1, {}
        for used in range(len(names) + 1):
            if used:
                name = turned[used - 1]
                first = first | ~F.col(f"{name}_before").eqNullSafe(F.col(name))
            marks[f"{mark}_{sum(bits[n] for n in turned[used:])}"] = F.col(key).isNotNull() & first
        rows = rows.withColumns({c: m for c, m in marks.items() if c not in rows.columns}).drop("place", *before)
    return rows


@table_job
def sales_cube(t: OrderTables) -> DataFrame:
    """Orders, buyers, lines and revenue by purchase month, buyer state and category, with all subtotals.

    ``grouped_by`` names the dimensions of a row; null in one of them stands for an unknown
    value, and in others for all values. Lines are first brought to one row per order and category.
    Only the cells of the finest grouping are repeated for each subtotal, not the orders in them.
    """
    names = ["month", "state", "category"]
    orders = dated_orders(t).select("order_id", "customer_id", month_start("order_purchase_timestamp").alias("month"))
    buyers = t.customers.select("customer_id", "customer_unique_id", F.col("customer_state").alias("state"))
    products = t.products.select("product_id", F.col("product_category_name").alias("category"))
    count = F.count(F.lit(1))
    baskets = t.order_items.join(products, "product_id", "left").groupBy("order_id", "category").agg(
        count.alias("n"), F.sum("price").alias("value")
    )
    # Every basket of an order meets each of its header rows, so both sides can be marked while they are narrow.
    placed = _mark_firsts(orders.join(buyers, "customer_id", "left"), "order_id", names[:2], "header")
    sold = _mark_firsts(baskets, "order_id", names[2:], "basket").join(placed, "order_id")
    groupings = range(2 ** len(names))
    sums = [F.sum("n").alias("n"), F.sum("value").alias("value")]
    bought = sold.groupBy("customer_unique_id", *names).agg(
        *sums, *[F.count_if(F.col(f"header_{g >> 1}") & F.col(f"basket_{g & 1}")).alias(f"orders_{g}") for g in groupings]
    )
    cells = _mark_firsts(bought, "customer_unique_id", names, "buyers").groupBy(*names).agg(
        *sums,
        *[F.sum(f"orders_{g}").alias(f"orders_{g}") for g in groupings],
        *[F.count_if(f"buyers_{g}").alias(f"buyers_{g}") for g in groupings],
    )
    counted = lambda what: F.coalesce(*[F.when(F.grouping_id() == g, F.sum(f"{what}_{g}")) for g in groupings]).alias(what)
    cube = cells.cube(*names).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in names]).alias("grouped_by"),
        counted("orders"),
        counted("buyers"),
        F.sum("n").alias("lines"),
        F.sum("value").cast(MONEY).alias("revenue"),
    )
    label = F.when(F.col("grouped_by") == "", "total").otherwise(F.col("grouped_by")).alias("grouped_by")
    return cube.select(label, *names, "orders", "buyers", "lines", "revenue")


@table_job
def publish_sales_cube(t: OrderTables, target_dir: str | None = None) -> DataFrame:
    """Write the :func:`sales_cube` for dashboards."""
    return _written(sales_cube(t), target_dir or fresh_work_dir(t.spark, "sales_cube"))


@table_job
def backfill_status_history(t: OrderTables, target_dir: str | None = None) -> DataFrame:
    """Write the status feed's events, completed from the order snapshot for orders that the feed doesn't cover.

    Copies of an event become one, as first received. Snapshot events have the source
    ``snapshot`` and no time of receipt.
    """
    target = target_dir or fresh_work_dir(t.spark, "status_history")
    log = t.order_status_log
    first = F.min(F.struct("received_at", "source_system")).alias("first")
    fed = log.groupBy("order_id", "order_status", "status_time").agg(first).select(
        "order_id", "order_status", "status_time", "first.source_system", "first.received_at"
    )
    times = {
        "created": "order_purchase_timestamp",
        "approved": "order_approved_at",
        "shipped": "order_delivered_carrier_date",
        "delivered": "order_delivered_customer_date",
    }
    events = F.array(*[F.struct(F.lit(s).alias("order_status"), F.col(c).alias("status_time")) for s, c in times.items()])
    known = t.order_headers.join(log.select("order_id"), "order_id", "left_anti").select("order_id", F.inline(events))
    known = known.where("status_time IS NOT NULL").select(
        "*", F.lit("snapshot").alias("source_system"), F.lit(None).cast("timestamp_ntz").alias("received_at")
    )
    return _written(fed.unionByName(known), target)


@table_job
def standardize_customer_cities(t: OrderTables, target_dir: str | None = None) -> DataFrame:
    """Write the customers table with the most used spelling of each city, and upper-case states.

    Names are spellings of one city if they differ only in case, accents and white space
    within a state. Equally used spellings go by binary order, so a second run on the result
    changes nothing.
    """
    target = target_dir or fresh_work_dir(t.spark, "customers")
    state = F.upper(F.trim("customer_state")).alias("state")
    # Python folds every distinct name of a state once.
    names = t.customers.where(F.col("customer_city").isNotNull()).groupBy(state, F.col("customer_city").alias("name"))
    names = _written(
        names.agg(F.count(F.lit(1)).alias("uses")).select(
            "state", "name", "uses", fold_name("name").alias("city"), single_spaced("name").alias("spelling")
        ),
        fresh_work_dir(t.spark, "city-names"),
    )
    spellings = names.groupBy("state", "city", "spelling").agg(F.sum("uses").alias("uses"))
    best = spellings.groupBy(F.col("state").alias("in_state"), F.col("city").alias("of_city")).agg(
        F.min(F.struct(-F.col("uses"), "spelling")).getField("spelling").alias("customer_city")
    )
    chosen = names.join(best, F.col("state").eqNullSafe(F.col("in_state")) & (F.col("city") == F.col("of_city")))
    chosen = chosen.select(F.col("state").alias("in_state"), "name", "customer_city")
    rows = t.customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", F.col("customer_city").alias("stored_name"), state
    )
    same = F.col("state").eqNullSafe(F.col("in_state")) & (F.col("stored_name") == F.col("name"))
    return _written(
        rows.join(chosen, same, "left").select(
            "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", F.col("state").alias("customer_state")
        ),
        target,
    )


VALID_TABLES_SQL = """
with o as (select *, customer_id is null or customer_id in (from customers select customer_id) as valid from order_headers),
orders as (select order_id from o where valid),
checked as (
  select 'customers' as table_name, true as valid from customers union all
  select 'sellers', true from sellers union all
  select 'products', true from products union all
  select 'order_headers', valid from o union all
  select 'order_items', (order_id is null or order_id in (from orders)) and (product_id is null or product_id in (select product_id from products))
    and (seller_id is null or seller_id in (select seller_id from sellers)) from order_items union all
  select 'payments', order_id is null or order_id in (from orders) from payments union all
  select 'order_reviews', order_id is null or order_id in (from orders) from order_reviews)
select table_name, count(*) as rows, count(*) filter (valid) as published_rows, count(*) filter (not valid) as quarantined_rows
from checked group by table_name
"""

ORDER_SUMMARY_SQL = """
with i as (select order_id, count(*) as lines, sum(price) as revenue, sum(freight_value) as freight from order_items group by 1),
p as (select order_id, count(*) as payments, sum(payment_value) as paid from payments group by 1),
r as (select order_id, count(*) as reviews, sum(review_score) as total from order_reviews group by 1)
select o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, c.customer_city, c.customer_state,
       coalesce(lines, 0), revenue, freight, coalesce(payments, 0), paid, coalesce(reviews, 0),
       cast((200 * total + reviews) // (2 * reviews) / 100.0 as decimal(18,2)) as avg_score,
       epoch_us(o.order_delivered_customer_date - o.order_purchase_timestamp) / 1e6 / 86400 as delivery_days,
       o.order_delivered_customer_date > o.order_estimated_delivery_date as late
from order_headers o left join customers c using (customer_id) left join i using (order_id) left join p using (order_id)
left join r using (order_id)
"""

STANDARD_CITIES_SQL = r"""
with named as (
  select *, upper(trim(customer_state)) as state, regexp_replace(trim(customer_city), '\s+', ' ', 'g') as spelling,
         lower(strip_accents(regexp_replace(trim(customer_city), '\s+', ' ', 'g'))) as city
  from customers),
uses as (select state, city, spelling, count(*) as n from named group by all),
best as (select state, city, first(spelling order by n desc, spelling) as customer_city from uses where city is not null group by all)
select customer_id, customer_unique_id, customer_zip_code_prefix, best.customer_city, named.state as customer_state
from named left join best on named.state is not distinct from best.state and named.city = best.city
"""

ALLOCATED_PAYMENTS_SQL = """
with lines as (
  select distinct on (order_id, order_item_id) order_id, order_item_id, product_id, seller_id,
         cast((price + coalesce(freight_value, 0)) * 100 as hugeint) as weight from order_items),
summed as (
  select *, sum(weight) over (partition by order_id order by order_item_id) as upto, sum(weight) over (partition by order_id) as total,
         row_number() over (partition by order_id order by order_item_id) as no from lines),
paid as (
  select distinct on (order_id, payment_sequential) order_id, payment_sequential, payment_type,
         cast(payment_value * 100 as hugeint) as cents from payments where payment_value is not null)
select order_id, payment_sequential, order_item_id, payment_type, product_id, seller_id,
       cast(cast(case when total = 0 then case when no = 1 then cents else 0 end
                 else cast(cents * upto as hugeint) // cast(total as hugeint)
                      - cast(cents * (upto - weight) as hugeint) // cast(total as hugeint) end as decimal(18,0)) * 0.01 as decimal(18,2)) as allocated_value
from paid join summed using (order_id)
"""

SALES_CUBE_SQL = """
with lines as (
  select cast(date_trunc('month', o.order_purchase_timestamp) as date) as month, c.customer_state as state,
         p.product_category_name as category, i.order_id, c.customer_unique_id, i.price
  from order_items i join order_headers o using (order_id) left join customers c using (customer_id) left join products p using (product_id)
  where o.order_purchase_timestamp is not null)
select coalesce(nullif(concat_ws(',', case when grouping(month) = 0 then 'month' end, case when grouping(state) = 0 then 'state' end,
                                 case when grouping(category) = 0 then 'category' end), ''), 'total') as grouped_by,
       month, state, category, count(distinct order_id) as orders, count(distinct customer_unique_id) as buyers, count(*) as lines,
       cast(sum(price) as decimal(18,2)) as revenue
from lines group by cube (month, state, category)
"""

STATUS_HISTORY_SQL = """
with fed as (
  select distinct on (order_id, order_status, status_time) order_id, order_status, status_time, source_system, received_at
  from order_status_log order by order_id, order_status, status_time, received_at, source_system),
open as (select * from order_headers where order_id not in (select order_id from order_status_log)),
known as (
  select order_id, 'created' as order_status, order_purchase_timestamp as status_time from open
  union all select order_id, 'approved', order_approved_at from open
  union all select order_id, 'shipped', order_delivered_carrier_date from open
  union all select order_id, 'delivered', order_delivered_customer_date from open)
select * from fed union all select *, 'snapshot', null from known where status_time is not null
"""
