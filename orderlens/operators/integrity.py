"""Foreign-key audits over Parquet tables.

Spark cannot declare or enforce foreign keys on files, so each constraint is
checked as a distributed audit. The child side is first reduced to one row per
key value (a map-side combined count), which also dissolves hot keys before the
shuffle; the anti-join against the distinct parent keys then runs on two inputs
already hash-partitioned by the key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.session import fresh_work_dir
from orderlens.sources.tables import OrderTables, table_job


@dataclass(frozen=True)
class ForeignKey:
    name: str
    child: str
    child_key: str
    parent: str
    parent_key: str


# The six constraints of the order schema.
FOREIGN_KEYS = (
    ForeignKey("fk_orders_customer", "order_headers", "customer_id", "customers", "customer_id"),
    ForeignKey("fk_order_items_order", "order_items", "order_id", "order_headers", "order_id"),
    ForeignKey("fk_order_items_product", "order_items", "product_id", "products", "product_id"),
    ForeignKey("fk_order_items_seller", "order_items", "seller_id", "sellers", "seller_id"),
    ForeignKey("fk_order_reviews_order", "order_reviews", "order_id", "order_headers", "order_id"),
    ForeignKey("fk_payments_order", "payments", "order_id", "order_headers", "order_id"),
)
FOREIGN_KEYS_BY_NAME = {fk.name: fk for fk in FOREIGN_KEYS}

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("constraint_name", T.StringType()),
        T.StructField("child_rows", T.LongType()),
        T.StructField("null_keys", T.LongType()),
        T.StructField("orphan_rows", T.LongType()),
        T.StructField("duplicate_parent_keys", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


class IntegrityError(RuntimeError):
    """Raised by strict audits when a constraint is violated."""


def child_key_counts(child: DataFrame, child_key: str) -> DataFrame:
    """``key, n``: child rows per key value, null keys as one group."""
    return child.groupBy(F.col(child_key).alias("key")).agg(F.count(F.lit(1)).alias("n"))


def parent_key_counts(parent: DataFrame, parent_key: str) -> DataFrame:
    """``key, m``: parent rows per non-null key value."""
    return (
        parent.where(F.col(parent_key).isNotNull())
        .groupBy(F.col(parent_key).alias("key"))
        .agg(F.count(F.lit(1)).alias("m"))
    )


def find_orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """``key, n``: every non-null child key value that equals no parent key, with its row count."""
    keys = child_key_counts(child, child_key).where(F.col("key").isNotNull())
    return keys.join(parent_key_counts(parent, parent_key).select("key"), "key", "left_anti")


def audit(t: OrderTables, fk: ForeignKey) -> DataFrame:
    """One row: constraint_name, child_rows, null_keys, orphan_rows, duplicate_parent_keys.

    Child and parent are each reduced to one row per key value, then meet in a
    single full outer join on the key, which both inputs are already
    partitioned by; one global aggregate reads every measure off the result.
    A null child key matches nothing, so it counts as a null key, not an orphan.
    """
    counts = child_key_counts(t.table(fk.child).select(fk.child_key), fk.child_key)
    parents = parent_key_counts(t.table(fk.parent).select(fk.parent_key), fk.parent_key)
    joined = counts.join(parents, "key", "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.agg(
        F.coalesce(F.sum("n"), zero).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), zero).cast("bigint").alias("null_keys"),
        F.coalesce(
            F.sum(F.when(F.col("key").isNotNull() & F.col("m").isNull(), F.col("n"))), zero
        ).cast("bigint").alias("orphan_rows"),
        F.count_if(F.col("m") > 1).cast("bigint").alias("duplicate_parent_keys"),
    ).select(
        F.lit(fk.name).alias("constraint_name"),
        "child_rows",
        "null_keys",
        "orphan_rows",
        "duplicate_parent_keys",
    )


@table_job
def fk_orders_customer(t: OrderTables) -> DataFrame:
    """Audit order_headers.customer_id against customers."""
    return audit(t, FOREIGN_KEYS_BY_NAME["fk_orders_customer"])


@table_job
def fk_order_items_order(t: OrderTables) -> DataFrame:
    """Audit order_items.order_id against order_headers."""
    return audit(t, FOREIGN_KEYS_BY_NAME["fk_order_items_order"])


@table_job
def fk_order_items_product(t: OrderTables) -> DataFrame:
    """Audit order_items.product_id against products."""
    return audit(t, FOREIGN_KEYS_BY_NAME["fk_order_items_product"])


@table_job
def fk_order_items_seller(t: OrderTables) -> DataFrame:
    """Audit order_items.seller_id against sellers."""
    return audit(t, FOREIGN_KEYS_BY_NAME["fk_order_items_seller"])


@table_job
def fk_order_reviews_order(t: OrderTables) -> DataFrame:
    """Audit order_reviews.order_id against order_headers."""
    return audit(t, FOREIGN_KEYS_BY_NAME["fk_order_reviews_order"])


@table_job
def fk_payments_order(t: OrderTables) -> DataFrame:
    """Audit payments.order_id against order_headers."""
    return audit(t, FOREIGN_KEYS_BY_NAME["fk_payments_order"])


@table_job
def integrity_report(t: OrderTables, strict: bool = False) -> DataFrame:
    """All six audits plus ``passed`` (no orphans and no duplicate parent keys).

    With ``strict`` the six rows are evaluated at once and an
    :class:`IntegrityError` naming the failing constraints is raised before
    anything is returned, so a publishing step never starts on bad data.
    """
    report = None
    for fk in FOREIGN_KEYS:
        one = audit(t, fk)
        report = one if report is None else report.unionByName(one)
    report = report.withColumn(
        "passed", (F.col("orphan_rows") == 0) & (F.col("duplicate_parent_keys") == 0)
    )
    if not strict:
        return report
    rows = report.collect()
    failing = [r.constraint_name for r in rows if not r.passed]
    if failing:
        raise IntegrityError("foreign-key audit failed: " + ", ".join(failing))
    return t.spark.createDataFrame(rows, AUDIT_SCHEMA)


@table_job
def orphan_key_list(t: OrderTables) -> DataFrame:
    """constraint_name, key_value, child_rows for every dangling child key value."""
    out = None
    for fk in FOREIGN_KEYS:
        orphans = find_orphans(
            t.table(fk.child).select(fk.child_key), fk.child_key, t.table(fk.parent), fk.parent_key
        ).select(
            F.lit(fk.name).alias("constraint_name"),
            F.col("key").alias("key_value"),
            F.col("n").cast("bigint").alias("child_rows"),
        )
        out = orphans if out is None else out.unionByName(orphans)
    return out


def quarantine_orphan_rows(t: OrderTables, out_dir: str) -> None:
    """Write, per constraint, the child rows whose key dangles to ``out_dir/<constraint>``."""
    for fk in FOREIGN_KEYS:
        child = t.table(fk.child)
        dangling = find_orphans(child.select(fk.child_key), fk.child_key, t.table(fk.parent), fk.parent_key)
        rows = child.join(
            dangling.select(F.col("key").alias(fk.child_key)), fk.child_key, "left_semi"
        )
        rows.write.mode("overwrite").parquet(f"{out_dir}/{fk.name}")


@table_job
def orphan_keys(t: OrderTables, quarantine_dir: str | None = None) -> DataFrame:
    """Dangling foreign-key values with their child row counts.

    The child rows carrying them are written first to one quarantine table per
    constraint under ``quarantine_dir`` (a fresh folder under the shared
    checkpoint folder when not given).
    """
    out_dir = quarantine_dir or fresh_work_dir(t.spark, "quarantine")
    quarantine_orphan_rows(t, out_dir)
    return orphan_key_list(t)


def _audit_sql(fk: ForeignKey) -> str:
    return f"""
select '{fk.name}' as constraint_name,
       (select count(*) from {fk.child}) as child_rows,
       (select count(*) from {fk.child} where {fk.child_key} is null) as null_keys,
       (select count(*) from {fk.child} c where c.{fk.child_key} is not null and not exists
          (select 1 from {fk.parent} p where p.{fk.parent_key} = c.{fk.child_key})) as orphan_rows,
       (select count(*) from (select {fk.parent_key} from {fk.parent} where {fk.parent_key} is not null
          group by 1 having count(*) > 1)) as duplicate_parent_keys
"""


# DuckDB statements over the raw tables stating what each audit returns.
FK_ORDERS_CUSTOMER_SQL = _audit_sql(FOREIGN_KEYS_BY_NAME["fk_orders_customer"])
FK_ORDER_ITEMS_ORDER_SQL = _audit_sql(FOREIGN_KEYS_BY_NAME["fk_order_items_order"])
FK_ORDER_ITEMS_PRODUCT_SQL = _audit_sql(FOREIGN_KEYS_BY_NAME["fk_order_items_product"])
FK_ORDER_ITEMS_SELLER_SQL = _audit_sql(FOREIGN_KEYS_BY_NAME["fk_order_items_seller"])
FK_ORDER_REVIEWS_ORDER_SQL = _audit_sql(FOREIGN_KEYS_BY_NAME["fk_order_reviews_order"])
FK_PAYMENTS_ORDER_SQL = _audit_sql(FOREIGN_KEYS_BY_NAME["fk_payments_order"])

ORPHAN_KEYS_SQL = " union all ".join(
    f"""(select '{fk.name}' as constraint_name, c.{fk.child_key} as key_value, count(*) as child_rows
    from {fk.child} c where c.{fk.child_key} is not null and not exists
      (select 1 from {fk.parent} p where p.{fk.parent_key} = c.{fk.child_key}) group by 2)"""
    for fk in FOREIGN_KEYS
)
