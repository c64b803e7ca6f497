"""A hand-worked eight-order fixture pinning the analyses' edge semantics.

The rows are made up for this test: NULL times and keys, split payments, a
delivery logged before its purchase, ties after rounding and hours on the
day-part boundaries. Expected values were worked out by hand with exact
decimal arithmetic.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from orderlens.plans import demand, logistics, revenue
from orderlens.sources.tables import OrderTables


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def t(spark):
    customers = spark.createDataFrame(
        [(1, "Alpha", "AA"), (2, "Alpha", "BB"), (3, "Beta", "AA"), (4, None, None), (5, "Gamma", "CC")],
        "customer_id bigint, customer_city string, customer_state string",
    )
    products = spark.createDataFrame(
        [(1, "toys"), (2, "books"), (3, None)], "product_id bigint, product_category_name string"
    )
    orders = spark.createDataFrame(
        [
            (1, 1, ts("2017-01-01 00:00:00"), ts("2017-01-03 12:00:00"), ts("2017-01-05 00:00:00")),
            (2, 1, ts("2017-08-31 06:59:59"), ts("2017-09-10 06:59:59"), ts("2017-09-08 06:59:59")),
            (3, 2, ts("2017-09-01 07:00:00"), None, ts("2017-09-20 00:00:00")),
            (4, 3, ts("2018-01-15 12:59:59"), ts("2018-01-19 12:59:59"), None),
            (5, 2, ts("2018-08-31 18:59:59"), ts("2018-09-01 00:59:59"), ts("2018-09-04 00:59:59")),
            (6, 4, ts("2018-09-01 19:00:00"), ts("2018-09-01 07:00:00"), ts("2018-09-02 07:00:00")),
            (7, 1, None, ts("2018-03-02 00:00:00"), ts("2018-03-01 00:00:00")),
            (8, None, ts("2018-02-01 13:00:00"), None, None),
        ],
        "order_id bigint, customer_id bigint, order_purchase_timestamp timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    )
    items = spark.createDataFrame(
        [
            (1, 1, 1, D("30.00"), D("5.00")),
            (1, 1, 1, D("30.00"), D("5.00")),
            (1, 2, 2, D("25.00"), D("5.00")),
            (2, 2, 1, D("45.00"), D("5.01")),
            (3, 3, 2, D("18.00"), D("2.00")),
            (4, 1, 2, D("110.00"), D("10.00")),
            (5, 2, 1, D("70.00"), D("10.01")),
            (6, 1, 1, D("10.00"), None),
        ],
        "order_id bigint, product_id bigint, seller_id bigint, price decimal(18,2), freight_value decimal(18,2)",
    )
    payments = spark.createDataFrame(
        [
            (1, "credit_card", 3, D("80.00")),
            (1, "voucher", 1, D("10.00")),
            (1, "voucher", 1, D("10.00")),
            (2, "credit_card", 1, D("50.01")),
            (3, "debit_card", 1, D("20.00")),
            (4, "credit_card", 3, D("120.00")),
            (5, "credit_card", 0, D("80.01")),
            (6, "voucher", 1, None),
            (8, None, None, D("25.00")),
        ],
        "order_id bigint, payment_type string, payment_installments int, payment_value decimal(18,2)",
    )
    return OrderTables.from_frames(
        spark, customers=customers, products=products, order_headers=orders, order_items=items, payments=payments
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_payment_growth(t):
    assert rows(revenue.payment_growth(t)) == [(D("150.01"), D("225.01"), D("50.00"))]


def test_order_value_by_state(t):
    assert rows(revenue.order_value_by_state(t)) == [
        (None, None, None),
        ("AA", D("270.01"), D("90.00")),
        ("BB", D("100.01"), D("50.01")),
    ]


def test_freight_extremes(t):
    assert rows(logistics.freight_extremes(t)) == [
        ("highest", None, None),
        ("highest", "AA", D("10.00")),
        ("highest", "BB", D("6.01")),
        ("lowest", "BB", D("6.01")),
        ("lowest", "AA", D("10.00")),
        ("lowest", None, None),
    ]


def test_delivery_time_extremes(t):
    assert rows(logistics.delivery_time_extremes(t)) == [
        ("highest", 1, "AA", D("5.50")),
        ("highest", 2, "BB", D("0.25")),
        ("highest", 3, None, D("-0.50")),
        ("lowest", 1, None, D("-0.50")),
        ("lowest", 2, "BB", D("0.25")),
        ("lowest", 3, "AA", D("5.50")),
    ]


def test_fastest_vs_estimate(t):
    assert rows(logistics.fastest_vs_estimate(t)) == [
        ("fastest_vs_estimate", "BB", D("3.00")),
        ("fastest_vs_estimate", None, D("1.00")),
        ("fastest_vs_estimate", "AA", D("-0.50")),
    ]


def test_top_categories_by_payment_overcounts(t):
    assert rows(revenue.top_categories_by_payment(t)) == [("toys", D("320.00")), ("books", D("230.02"))]


def test_category_item_revenue(t):
    assert rows(revenue.category_item_revenue(t)) == [
        ("toys", D("180.00"), D("56.25")),
        ("books", D("140.00"), D("43.75")),
    ]


def test_revenue_and_order_value_by_state(t):
    got = [tuple(r) for r in revenue.revenue_aov_by_state(t).collect()]
    assert got == [
        ("AA", 3, D("240.00"), D("80.00"), D("10.00")),
        ("BB", 2, D("88.00"), D("44.00"), D("6.01")),
        (None, 1, D("10.00"), D("10.00"), None),
    ]
    got = [tuple(r) for r in revenue.revenue_aov_by_state(t, include_freight=True).collect()]
    assert got == [
        ("AA", 3, D("270.01"), D("90.00"), D("10.00")),
        ("BB", 2, D("100.01"), D("50.01"), D("6.01")),
        (None, 1, D("10.00"), D("10.00"), None),
    ]


def test_repeat_purchase_rate(t):
    assert rows(demand.repeat_purchase_rate(t)) == [(2, 5, D("40.00"))]


def test_top_cities(t):
    assert rows(demand.top_cities(t)) == [
        ("Alpha", "AA", 2, D("33.33")),
        ("Alpha", "BB", 2, D("33.33")),
        ("Beta", "AA", 1, D("16.67")),
        (None, None, 1, D("16.67")),
    ]


def test_orders_by_daypart(t):
    assert rows(demand.orders_by_daypart(t)) == [("Afternoon", 2), ("Dawn", 2), ("Morning", 2), ("Night", 1)]


def test_orders_by_installments(t):
    assert rows(revenue.orders_by_installments(t)) == [(0, 1), (1, 4), (3, 2), (None, 1)]


def test_geographic_coverage(t):
    assert rows(demand.geographic_coverage(t)) == [(2, 2)]


def test_empty_tables(spark, t):
    empty = OrderTables.from_frames(
        spark, **{name: t.table(name).limit(0) for name in ("customers", "products", "order_headers", "order_items", "payments")}
    )
    assert rows(revenue.payment_growth(empty)) == [(None, None, None)]
    assert rows(demand.repeat_purchase_rate(empty)) == [(None, 0, None)]
    assert rows(demand.geographic_coverage(empty)) == [(0, 0)]
    assert rows(demand.order_date_range(empty)) == [(None, None)]


def test_string_keys_give_the_same_answers(spark, t):
    def as_text(df):
        return df.select(*[df[c].cast("string").alias(c) if c.endswith("_id") else df[c] for c in df.columns])

    text = OrderTables.from_frames(
        spark, **{n: as_text(t.table(n)) for n in ("customers", "products", "order_headers", "order_items", "payments")}
    )
    assert rows(revenue.order_value_by_state(text)) == rows(revenue.order_value_by_state(t))
    assert rows(revenue.top_categories_by_payment(text)) == rows(revenue.top_categories_by_payment(t))
