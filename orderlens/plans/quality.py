"""Data quality: schema profile, reconciliations, duplicates, timestamp order,
name variants and time-zone normalization."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.text import fold_name
from orderlens.operators.ranking import asc_nulls_last
from orderlens.operators.relations import dated_orders
from orderlens.plans import demand, logistics, revenue
from orderlens.sources.schemas import TABLE_NAMES
from orderlens.sources.tables import OrderTables, table_job

_DECLARED_LENGTH = re.compile(r"^(?:var)?char\((\d+)\)$")


def _declared_length(field: T.StructField) -> int | None:
    declared = field.metadata.get("__CHAR_VARCHAR_TYPE_STRING")
    if declared:
        m = _DECLARED_LENGTH.match(declared.strip().lower())
        if m:
            return int(m.group(1))
    if isinstance(field.dataType, (T.CharType, T.VarcharType)):
        return field.dataType.length
    return None


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, type, nullability, declared length, nulls, longest text.

    The schema gives the static attributes; a single aggregate pass over the
    data measures null counts and text lengths for all columns at once.
    """
    aggs = []
    rows = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(field.dataType, (T.StringType, T.CharType, T.VarcharType)):
            aggs.append(F.max(F.char_length(c)).alias(f"l{i}"))
            longest = F.col(f"l{i}").cast("int")
        else:
            longest = F.lit(None).cast("int")
        length = _declared_length(field)
        rows.append(
            F.struct(
                F.lit(i + 1).cast("int").alias("ordinal_position"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.lit("YES" if field.nullable else "NO").alias("is_nullable"),
                F.lit(length).cast("int").alias("character_maximum_length"),
                F.col(f"n{i}").cast("bigint").alias("null_count"),
                longest.alias("observed_max_length"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


@table_job
def customers_column_profile(t: OrderTables) -> DataFrame:
    """Column profile of the customers table."""
    return column_profile(t.customers)


@table_job
def data_quality_report(t: OrderTables) -> DataFrame:
    """Orders affected by each known data problem, against the total order count."""
    o = t.order_headers
    missing = {
        "missing_purchase_timestamp": "order_purchase_timestamp",
        "missing_approved_at": "order_approved_at",
        "missing_delivered_carrier_date": "order_delivered_carrier_date",
        "missing_delivered_customer_date": "order_delivered_customer_date",
        "missing_estimated_delivery_date": "order_estimated_delivery_date",
    }
    order_ids = o.select("order_id")
    multi_pay = (
        t.payments.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .join(order_ids, "order_id", "left_semi")
        .agg(F.count(F.lit(1)).alias("multiple_payments"))
    )
    products = t.products.where(F.col("product_category_name").isNotNull()).select(
        "product_id", "product_category_name"
    )
    multi_cat = (
        t.order_items.select("order_id", "product_id")
        .distinct()
        .join(products, "product_id")
        .groupBy("order_id")
        .agg(F.count_distinct("product_category_name").alias("n"))
        .where(F.col("n") >= 2)
        .join(order_ids, "order_id", "left_semi")
        .agg(F.count(F.lit(1)).alias("multiple_categories"))
    )
    base = o.agg(
        F.count(F.lit(1)).alias("total_orders"),
        *[F.count_if(F.col(c).isNull()).alias(name) for name, c in missing.items()],
    )
    names = list(missing) + ["multiple_payments", "multiple_categories"]
    stacked = base.crossJoin(multi_pay).crossJoin(multi_cat)
    pairs = ", ".join(f"'{n}', cast({n} as bigint)" for n in names)
    return stacked.selectExpr(
        f"stack({len(names)}, {pairs}) as (check_name, affected_orders)", "total_orders"
    )


@table_job
def duplicate_rows_report(t: OrderTables) -> DataFrame:
    """Total, distinct and repeated rows of each raw table, rows compared on every column.

    Rows are told apart by two 64-bit hashes of all their values, so no text is shuffled.
    The number of groups is the distinct count and the sum of their sizes the total.
    """
    out = None
    for name in TABLE_NAMES:
        df = t.table(name)
        values = [F.col(f"`{c}`") for c in df.columns]
        # A hash passes over nulls, so it also takes in where they are.
        nulls = F.concat(*[F.when(v.isNull(), "0").otherwise("1") for v in values])
        hashes = [F.xxhash64(F.lit(seed), nulls, *values).alias(f"hash_{seed}") for seed in (1, 2)]
        copies = df.select(*hashes).groupBy("hash_1", "hash_2").agg(F.count(F.lit(1)).alias("copies"))
        one = copies.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).select(
            F.lit(name).alias("table_name"),
            "total_rows",
            "distinct_rows",
            (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        )
        out = one if out is None else out.unionByName(one)
    return out


# Lifecycle checks: (name, earlier-expected column, later-expected column).
SEQUENCE_CHECKS = (
    ("approved_before_purchase", "order_purchase_timestamp", "order_approved_at"),
    ("carrier_before_approved", "order_approved_at", "order_delivered_carrier_date"),
    ("delivered_before_carrier", "order_delivered_carrier_date", "order_delivered_customer_date"),
    ("delivered_before_purchase", "order_purchase_timestamp", "order_delivered_customer_date"),
)


@table_job
def timestamp_sequence_violations(t: OrderTables) -> DataFrame:
    """Per lifecycle check: orders where both times are known, and those running backwards."""
    aggs = []
    for i, (_, first, second) in enumerate(SEQUENCE_CHECKS):
        both = F.col(first).isNotNull() & F.col(second).isNotNull()
        aggs.append(F.count_if(both).alias(f"c{i}"))
        aggs.append(F.count_if(both & (F.col(second) < F.col(first))).alias(f"v{i}"))
    pairs = ", ".join(
        f"'{name}', cast(c{i} as bigint), cast(v{i} as bigint)" for i, (name, _, _) in enumerate(SEQUENCE_CHECKS)
    )
    return t.order_headers.agg(*aggs).selectExpr(
        f"stack({len(SEQUENCE_CHECKS)}, {pairs}) as (check_name, checked_orders, violating_orders)"
    )


@table_job
def order_status_counts(t: OrderTables) -> DataFrame:
    """Orders per status and how many carry each lifecycle timestamp."""
    return (
        t.order_headers.groupBy("order_status")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("order_approved_at").alias("with_approved"),
            F.count("order_delivered_carrier_date").alias("with_carrier"),
            F.count("order_delivered_customer_date").alias("with_delivered"),
        )
        .orderBy(asc_nulls_last("order_status"))
    )


@table_job
def city_name_variants(t: OrderTables) -> DataFrame:
    """Customer city spellings grouped by a case-, space- and accent-free key within a state."""
    rows = t.customers.where(F.col("customer_city").isNotNull() & F.col("customer_state").isNotNull())
    # Python folds every distinct spelling of a state once; far fewer spellings than customers reach it.
    spellings = rows.groupBy(F.upper(F.trim("customer_state")).alias("state_key"), "customer_city").agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.select("state_key", fold_name(F.col("customer_city")).alias("city_key"), "n")
        .groupBy("state_key", "city_key")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("customers"))
        .orderBy("state_key", "city_key")
    )


@table_job
def product_attributes_by_category(t: OrderTables) -> DataFrame:
    """Products per category, those missing their attribute block, mean weight and photos."""
    return (
        t.products.groupBy(F.col("product_category_name").alias("category"))
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.count_if(F.col("product_name_length").isNull()).cast("bigint").alias("missing_attributes"),
            F.avg(F.col("product_weight_g").cast("double")).alias("avg_weight_g"),
            F.avg(F.col("product_photos_qty").cast("double")).alias("avg_photos"),
        )
        .orderBy(asc_nulls_last("category"))
    )


ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def normalize_timezone(df: DataFrame, columns, source_tz, target_tz) -> DataFrame:
    """Re-express wall-clock ``columns`` of ``source_tz`` as wall-clock times of ``target_tz``.

    Zones are IANA names (or columns holding them). ``convert_timezone`` on
    ``timestamp_ntz`` values never consults the session time zone.
    """
    src = F.lit(source_tz) if isinstance(source_tz, str) else source_tz
    dst = F.lit(target_tz) if isinstance(target_tz, str) else target_tz
    return df.select(
        *[
            F.convert_timezone(src, dst, F.col(c)).cast("timestamp_ntz").alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


@table_job
def normalize_order_timezone(
    t: OrderTables, source_tz: str = "UTC", target_tz: str = "America/Sao_Paulo"
) -> DataFrame:
    """Order id and the five order timestamps converted from ``source_tz`` to ``target_tz``."""
    return normalize_timezone(
        t.order_headers.select("order_id", *ORDER_TIMESTAMPS), ORDER_TIMESTAMPS, source_tz, target_tz
    )


@table_job
def reconcile_totals(t: OrderTables) -> DataFrame:
    """Compare each report's grand total (top-k cuts lifted) with a total taken from the sources."""
    dec = "decimal(38,2)"

    def total(df: DataFrame, c: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(c), F.lit(0)).cast(dec).alias("v"))

    with_customer = t.order_headers.select("order_id", "customer_id").join(
        t.customers.select("customer_id"), "customer_id", "left_semi"
    )
    known = t.products.where(F.col("product_category_name").isNotNull()).select("product_id")
    line_totals = t.order_items.groupBy("product_id").agg(F.sum("price").alias("price"))
    checks = [
        (
            "orders_by_year",
            dated_orders(t).agg(F.count(F.lit(1)).cast(dec).alias("v")),
            total(demand.orders_by_year(t), "orders_count"),
        ),
        (
            "order_value_by_state",
            total(t.payments.join(with_customer, "order_id", "left_semi"), "payment_value"),
            total(revenue.order_value_by_state(t), "total_order_price"),
        ),
        (
            "freight_by_state",
            total(t.order_items.join(with_customer, "order_id", "left_semi"), "freight_value"),
            total(logistics.freight_by_state(t), "total_freight"),
        ),
        (
            "top_categories_by_payment",
            total(revenue.payment_credit_by_product(t).join(known, "product_id", "left_semi"), "credited"),
            total(revenue.category_payment_revenue(t), "revenue"),
        ),
        (
            "category_item_revenue",
            total(line_totals.join(known, "product_id", "left_semi"), "price"),
            total(revenue.category_line_revenue(t), "revenue"),
        ),
    ]
    out = None
    for name, source, reported in checks:
        one = source.select(F.col("v").alias("source_total")).crossJoin(
            reported.select(F.col("v").alias("reported_total"))
        ).select(
            F.lit(name).alias("check_name"),
            "source_total",
            "reported_total",
            (F.col("reported_total") - F.col("source_total")).cast(dec).alias("difference"),
        )
        out = one if out is None else out.unionByName(one)
    return out


# DuckDB statements over the raw tables stating what some of these analyses return.
DATA_QUALITY_REPORT_SQL = """
with o as (select * from order_headers),
mp as (select count(*) as n from (select order_id from payments where order_id in (select order_id from o)
       group by 1 having count(*) > 1)),
mc as (select count(*) as n from (select i.order_id from order_items i join products p using (product_id)
       where p.product_category_name is not null and i.order_id in (select order_id from o)
       group by 1 having count(distinct p.product_category_name) >= 2))
select * from (
  select 'missing_purchase_timestamp' as check_name, count(*) filter (where order_purchase_timestamp is null) as affected_orders, count(*) as total_orders from o
  union all select 'missing_approved_at', count(*) filter (where order_approved_at is null), count(*) from o
  union all select 'missing_delivered_carrier_date', count(*) filter (where order_delivered_carrier_date is null), count(*) from o
  union all select 'missing_delivered_customer_date', count(*) filter (where order_delivered_customer_date is null), count(*) from o
  union all select 'missing_estimated_delivery_date', count(*) filter (where order_estimated_delivery_date is null), count(*) from o
  union all select 'multiple_payments', (select n from mp), count(*) from o
  union all select 'multiple_categories', (select n from mc), count(*) from o)
"""

DUPLICATE_ROWS_REPORT_SQL = " union all ".join(
    f"(select '{name}' as table_name, (select count(*) from {name}) as total_rows, "
    f"(select count(*) from (select distinct * from {name})) as distinct_rows, "
    f"(select count(*) from {name}) - (select count(*) from (select distinct * from {name})) as repeated_rows)"
    for name in TABLE_NAMES
)

TIMESTAMP_SEQUENCE_VIOLATIONS_SQL = " union all ".join(
    f"(select '{name}' as check_name, count(*) filter (where {a} is not null and {b} is not null) as checked_orders, "
    f"count(*) filter (where {b} < {a}) as violating_orders from order_headers)"
    for name, a, b in SEQUENCE_CHECKS
)

ORDER_STATUS_COUNTS_SQL = """
select order_status, count(*) as orders, count(order_approved_at) as with_approved,
       count(order_delivered_carrier_date) as with_carrier, count(order_delivered_customer_date) as with_delivered
from order_headers group by 1
"""

PRODUCT_ATTRIBUTES_BY_CATEGORY_SQL = """
select product_category_name as category, count(*) as products,
       count(*) filter (where product_name_length is null) as missing_attributes,
       avg(product_weight_g) as avg_weight_g, avg(product_photos_qty) as avg_photos
from products group by 1
"""
