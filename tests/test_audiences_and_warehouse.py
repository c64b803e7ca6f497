"""Scores, classes, receipts and published tables on hand-worked rows, which are made up for these tests."""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from orderlens.operators.cumulative import totals_below
from orderlens.plans import audiences, receipts, warehouse
from orderlens.sources.tables import OrderTables

ORDER = (
    "order_id bigint, customer_id bigint, order_status string, order_purchase_timestamp timestamp_ntz, "
    "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
)
CUSTOMER = (
    "customer_id bigint, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string"
)
ITEM = "order_id bigint, order_item_id int, product_id bigint, seller_id bigint, price decimal(18,2), freight_value decimal(18,2)"
PAYMENT = "order_id bigint, payment_sequential int, payment_installments int, payment_value decimal(18,2)"


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def t(spark):
    orders = [(i, i, "delivered", day(f"2018-01-{i:02d} 10:00"), None, None) for i in range(1, 6)]
    orders += [(6, 99, "shipped", day("2018-02-01 10:00"), None, None), (7, None, "created", None, None, None)]
    items = [(1, 1, 1, 1, D("10.00"), D("1.00")), (2, 1, 1, 1, D("10.00"), None), (3, 1, 2, 1, D("5.00"), D("0.00"))]
    items += [(3, 1, 2, 1, D("5.00"), D("0.00")), (6, 1, 1, 1, D("2.00"), D("0.00")), (4, 1, 8, 1, D("3.00"), D("0.00"))]
    payments = [(1, 1, 3, D("11.00")), (2, 1, 0, D("9.99")), (3, 1, None, D("5.00")), (3, 1, None, D("5.00")), (6, 1, 1, D("2.00"))]
    reviews = [("a", 1, 5), ("b", 1, 4), ("c", 6, 1)]
    cities = ["São Paulo", "sao  paulo", " São Paulo ", "SAO PAULO", None]
    return OrderTables.from_frames(
        spark,
        customers=spark.createDataFrame([(i, f"p{i}", "1", c, " sp") for i, c in enumerate(cities, 1)], CUSTOMER),
        sellers=spark.createDataFrame([(1,)], "seller_id bigint"),
        products=spark.createDataFrame([(1, "toys"), (2, None)], "product_id bigint, product_category_name string"),
        order_headers=spark.createDataFrame(orders, ORDER),
        order_items=spark.createDataFrame(items, ITEM),
        payments=spark.createDataFrame(payments, PAYMENT),
        order_reviews=spark.createDataFrame(reviews, "review_id string, order_id bigint, review_score int"),
    )


def test_totals_below_across_ranges(spark):
    rows = [(v % 97, v) for v in range(2_000)]
    spread = spark.createDataFrame(rows, "v long, amount long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r.v: r.below for r in totals_below(spread, "v", "amount").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == {v: sum(a for w, a in rows if w < v) for v in range(97)}


def test_equal_buyers_have_equal_scores(t):
    found = {r.customer_unique_id: r for r in audiences.customer_rfm_scores(t).collect()}
    assert [found[f"p{i}"].recency_score for i in range(1, 6)] == [1, 2, 3, 4, 5]
    assert {r.frequency_score for r in found.values()} == {1}
    # Revenue 10, 10, 10, 3 and 0: the three equal ones have two persons behind them.
    assert [found[f"p{i}"].monetary_score for i in range(1, 6)] == [3, 3, 3, 2, 1]
    assert found["p1"].recency_days == 4


def test_parts_are_whole_cents_and_add_up(t):
    found = {(r.month.year, r.month.month): (r.parts_due, r.value_due) for r in receipts.installment_receipts_by_month(t).collect()}
    # 11.00 in three parts is 3.68, 3.66 and 3.66; order 6 pays in February.
    assert found == {(2018, 1): (4, D("23.67")), (2018, 2): (2, D("5.66")), (2018, 3): (1, D("3.66"))}


def test_copies_do_not_make_mismatches(t):
    found = {r.order_id: r.difference for r in receipts.payment_mismatches(t).collect()}
    assert found == {2: D("-0.01"), 4: D("-3.00")}


def test_invalid_order_holds_back_its_rows(spark, t):
    target = new_folder()
    found = {r.table_name: (r.published_rows, r.quarantined_rows) for r in warehouse.publish_valid_tables(t, target).collect()}
    assert found["order_headers"] == (6, 1) and found["payments"] == (4, 1) and found["order_reviews"] == (2, 1)
    # One line of the invalid order, and one of an unknown product.
    assert found["order_items"] == (4, 2) and found["customers"] == (5, 0)
    held_back = spark.read.parquet(f"{target}/quarantine/order_items.parquet")
    assert {r.order_id for r in held_back.collect()} == {4, 6} and held_back.columns == t.order_items.columns
    # What was published is valid as a whole.
    names = ("customers", "sellers", "products", "order_headers", "order_items", "payments", "order_reviews")
    valid = OrderTables.from_frames(spark, **{n: spark.read.parquet(f"{target}/published/{n}.parquet") for n in names})
    assert warehouse.publish_valid_tables(valid).where("quarantined_rows > 0").isEmpty()
    with pytest.raises(AnalysisException):
        warehouse.publish_valid_tables(t, target)


def test_one_row_per_order_whatever_it_holds(spark, t):
    plain = warehouse.publish_order_summary(t)
    found = {r.order_id: r for r in plain.collect()}
    assert len(found) == 7 and (found[1].revenue, found[1].reviews, found[1].avg_score) == (D("10.00"), 2, D("4.50"))
    assert (found[3].lines, found[3].revenue, found[3].payments, found[3].paid) == (2, D("10.00"), 2, D("10.00"))
    assert (found[7].lines, found[7].revenue, found[7].customer_city) == (0, None, None)
    bucketed = warehouse.publish_order_summary(t, new_folder(), table="order_summary_for_test", buckets=4)
    try:
        assert sorted(bucketed.collect()) == sorted(plain.collect(), key=lambda r: r.order_id)
        per_order = bucketed.groupBy("order_id").agg(F.count("*"))
        assert "Exchange" not in per_order._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.sql("drop table order_summary_for_test")


def test_standard_cities_stay_when_run_again(spark, t):
    once = warehouse.standardize_customer_cities(t)
    assert [(r.customer_city, r.customer_state) for r in once.orderBy("customer_id").collect()] == [("São Paulo", "SP")] * 4 + [(None, "SP")]
    again = warehouse.standardize_customer_cities(OrderTables.from_frames(spark, customers=once))
    assert sorted(map(str, again.collect())) == sorted(map(str, once.collect()))


def test_allocated_parts_add_up_to_the_payment(spark):
    cent = D("0.01")
    items = [(1, n, n, 1, D("1.00"), None) for n in (1, 2, 3, 3)] + [(2, 5, 1, 1, D("0.00"), None), (2, 7, 1, 1, D("0.00"), D("0.00"))]
    payments = [(1, 1, "boleto", D("10.00")), (1, 1, "boleto", D("10.00")), (1, 2, "voucher", cent), (2, 1, None, D("4.00"))]
    payments += [(3, 1, "voucher", D("2.00")), (1, 3, "voucher", None)]
    tables = OrderTables.from_frames(
        spark,
        order_items=spark.createDataFrame(items, ITEM),
        payments=spark.createDataFrame(payments, "order_id bigint, payment_sequential int, payment_type string, payment_value decimal(18,2)"),
    )
    target = new_folder()
    found = warehouse.allocate_payments_to_lines(tables, target).orderBy("order_id", "payment_sequential", "order_item_id").collect()
    assert [r.allocated_value for r in found] == [D("3.33"), D("3.33"), D("3.34"), 0, 0, cent, D("4.00"), 0]
    assert [r.order_id for r in spark.read.parquet(f"{target}/without_lines").collect()] == [3]


def test_cube_counts_keys_once_in_every_cell(spark):
    """Repeated orders, customers and lines, null keys and unknown values, against sets of keys per cell."""
    orders = [(1, 1, 1), (1, 2, 2), (2, 1, 1), (2, 1, 1), (3, 3, 2), (4, 4, 1), (5, 99, 1), (6, None, 3), (None, 1, 1), (7, 5, None), (8, 2, 3)]
    buyers = [(1, "a", "SP"), (2, "a", "RJ"), (3, "b", None), (3, "b", None), (4, None, "SP"), (5, "c", "SP")]
    products = [(1, "toys"), (2, "art"), (3, None)]
    items = [(1, 1), (1, 2), (1, 1), (2, 1), (2, 3), (3, 2), (3, 8), (4, 1), (5, 2), (6, 1), (7, 1), (None, 1), (8, 1), (8, None), (9, 1)]
    tables = OrderTables.from_frames(
        spark,
        order_headers=spark.createDataFrame([(o, c, "sent", m and day(f"2018-0{m}-05 10:00"), None, None) for o, c, m in orders], ORDER),
        customers=spark.createDataFrame([(c, u, "1", "x", s) for c, u, s in buyers], CUSTOMER),
        products=spark.createDataFrame(products, "product_id bigint, product_category_name string"),
        order_items=spark.createDataFrame([(o, n, p, 1, D("1.50"), None) for n, (o, p) in enumerate(items)], ITEM),
    )
    lines = [
        ((m, s, dict(products).get(p)), o, u)
        for o, p in items for h, c, m in orders if o is not None and o == h and m
        for u, s in [b[1:] for b in buyers if b[0] == c] or [(None, None)]
    ]
    want = set()
    names = ("month", "state", "category")
    for used in itertools.product((True, False), repeat=3):
        cells: dict[tuple, list] = {}
        for cell, *keys in lines:
            cells.setdefault(tuple(v if u else None for v, u in zip(cell, used)), []).append(keys)
        label = ",".join(n for n, u in zip(names, used) if u) or "total"
        want |= {(label, *k, len({o for o, _ in v}), len({u for _, u in v} - {None}), len(v), len(v) * D("1.50")) for k, v in cells.items()}
    found = [(r[0], r.month and r.month.month, *r[2:]) for r in warehouse.publish_sales_cube(tables).collect()]
    assert len(found) == len(want) and set(found) == want
    none_sold = OrderTables.from_frames(
        spark, order_headers=tables.order_headers.limit(0), customers=tables.customers, products=tables.products, order_items=tables.order_items
    )
    # Where nothing was sold there is no total either.
    assert warehouse.publish_sales_cube(none_sold).count() == 0
    # Rows are repeated for the subtotals once, when they are one per cell, and not again to count distinct keys.
    plan = warehouse.sales_cube(tables)._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Expand") :].splitlines()[1]
    assert plan.count("Expand") == 1 and "Aggregate [month" in below


def test_events_come_from_the_feed_or_the_snapshot(spark):
    """Events made up for the test."""
    at, later = day("2018-03-01 10:00"), day("2018-03-02 10:00")
    log = [(1, "created", at, "erp", later), (1, "created", at, "checkout", later), (9, "shipped", at, "erp", at)]
    orders = [(1, at, at, None, None), (2, at, None, None, later), (3, None, None, None, None)]
    times = "order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date"
    tables = OrderTables.from_frames(
        spark,
        order_status_log=spark.createDataFrame(
            log, "order_id bigint, order_status string, status_time timestamp_ntz, source_system string, received_at timestamp_ntz"
        ),
        order_headers=spark.createDataFrame(orders, "order_id bigint, " + times.replace(",", " timestamp_ntz,") + " timestamp_ntz"),
    )
    found = {(r.order_id, r.order_status, r.source_system) for r in warehouse.backfill_status_history(tables, new_folder()).collect()}
    assert found == {(1, "created", "checkout"), (2, "created", "snapshot"), (2, "delivered", "snapshot"), (9, "shipped", "erp")}
