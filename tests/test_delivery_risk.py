"""Chances of late delivery: worked out by hand on a few orders, and held against what happened."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.plans.delivery_risk import CUTOFF, SHARED_DELIVERIES, late_delivery_risk
from orderlens.sources.tables import OrderTables, load_tables

HEADERS = (
    "order_id bigint, customer_id bigint, order_purchase_timestamp timestamp_ntz, "
    "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
)


def risk(spark, orders):
    """Orders are ``(order, customer, day bought, days taken, days promised)``, days counted from the cutoff."""
    after = lambda start, days: None if days is None else CUTOFF + dt.timedelta(start + days)
    rows = [(order, customer, after(start, 0), after(start, took), after(start, promised)) for order, customer, start, took, promised in orders]
    customers = spark.createDataFrame([(1, "SP"), (2, " sp"), (3, "RJ"), (4, None)], "customer_id bigint, customer_state string")
    t = OrderTables.from_frames(spark, order_headers=spark.createDataFrame(rows, HEADERS), customers=customers)
    return {r.order_id: (r.late_probability, r.late) for r in late_delivery_risk(t).collect()}


def test_chances_by_hand(spark):
    past = [(1, 1, -90, 5.5, 9), (2, 2, -80, 15.5, 9), (3, 3, -70, 25.5, 30), (4, 4, -60, 8.5, 9)]
    unusable = [(5, 1, -10, 3, 9), (6, 1, -50, 60, 9), (7, 1, -50, None, 9)]
    found = risk(spark, past + unusable + [(10, 1, 0, 12, 10), (11, 3, 1, None, 10), (12, None, 2, 9, None), (13, 3, 3, 9, 25.25)])
    anywhere = (2 + 1) / (4 + 2)
    assert found[10] == (pytest.approx((1 + SHARED_DELIVERIES * anywhere) / (2 + SHARED_DELIVERIES)), True)
    assert found[11] == (pytest.approx((1 + SHARED_DELIVERIES * anywhere) / (1 + SHARED_DELIVERIES)), None)
    assert found[12] == (pytest.approx((1 + 1) / (4 + 2)), None)
    assert found[13] == (pytest.approx((0.75 + SHARED_DELIVERIES * 1.75 / 6) / (1 + SHARED_DELIVERIES)), False)
    assert len(found) == 4


def test_without_past_deliveries_every_chance_is_one_half(spark):
    assert risk(spark, [(1, 1, 0, 5, 9), (2, 9, 0, None, None)]) == {1: (0.5, False), 2: (0.5, None)}


def test_chances_beat_the_average_and_ignore_what_came_later(spark, sf001):
    t = load_tables(spark, sf001)
    known = late_delivery_risk(t).where("late IS NOT NULL").select("late_probability", F.col("late").cast("int").alias("late"))
    delivered = t.order_headers.where(F.col("order_delivered_customer_date") < F.lit(str(CUTOFF)).cast("timestamp_ntz"))
    average = delivered.agg(F.avg((F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("int"))).first()[0]
    error = lambda guess: F.avg((guess - F.col("late")) ** 2)
    model, plain = known.agg(error(F.col("late_probability")), error(F.lit(average))).first()
    assert model <= 0.85 * plain

    bought_later = F.col("order_purchase_timestamp") >= F.lit(str(CUTOFF)).cast("timestamp_ntz")
    arrival = F.when(~bought_later, F.col("order_delivered_customer_date"))
    blind = OrderTables.from_frames(
        spark, customers=t.customers, order_headers=t.order_headers.withColumn("order_delivered_customer_date", arrival)
    )
    chances = lambda tables: {r.order_id: r.late_probability for r in late_delivery_risk(tables).collect()}
    assert chances(t) == pytest.approx(chances(blind), abs=1e-12)
