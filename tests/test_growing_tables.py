"""Jobs run again after their tables have grown, in sessions with other time zones."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import normalize_rows
from orderlens.operators.quantiles import exact_percentiles
from orderlens.plans import publish, revenue
from orderlens.plans.status import latest_status, status_stays
from orderlens.sources.tables import OrderTables, load_tables
from orderlens.streaming import status_feed


@pytest.fixture(params=["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_late_orders_are_loaded(spark, sf0001, zone):
    orders = load_tables(spark, sf0001).order_headers
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in (orders.where("order_id % 3 > 0"), orders):
        loaded = publish.incremental_order_load(OrderTables.from_frames(spark, order_headers=part), target)
        assert normalize_rows(loaded.collect()) == normalize_rows(
            part.where("order_purchase_timestamp IS NOT NULL").select(*loaded.columns).collect()
        )
        held = spark.read.parquet(f"{target}/quarantine").count()
        assert held == part.where("order_purchase_timestamp IS NULL").count()


def test_late_status_events_are_merged(spark, sf0001, zone):
    feed = load_tables(spark, sf0001).order_status_log
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in (feed.where("order_id % 3 > 0"), feed):
        now = publish.current_order_status(OrderTables.from_frames(spark, order_status_log=part), root)
        want = latest_status(part.select("order_id", "order_status", "status_time", "received_at")).select(*now.columns)
        assert normalize_rows(now.collect()) == normalize_rows(want.collect())


def test_payment_growth_does_not_depend_on_the_zone(spark, zone):
    orders = spark.sql("SELECT 1L AS order_id, TIMESTAMP_NTZ'2017-01-01 00:30:00' AS order_purchase_timestamp")
    payments = spark.sql("SELECT 1L AS order_id, CAST(5 AS decimal(18,2)) AS payment_value")
    got = revenue.payment_growth(OrderTables.from_frames(spark, order_headers=orders, payments=payments)).first()
    assert got.base_total == 5


def test_exact_percentiles_of_large_groups(spark):
    """Groups of over 100,000 values, one of them a single repeated value, and a null group."""
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 < 2, F.col("id") % 3).alias("k"),
        F.when(F.col("id") % 3 == 0, F.lit(2.5)).otherwise(F.pmod(F.xxhash64("id"), F.lit(10_007)) / 97).alias("v"),
    ).unionByName(spark.sql("SELECT 9L AS k, 1.0D AS v"))
    got = exact_percentiles(df, ["k"], "v", [0.5, 0.9], ["a", "b"], width=0.1)
    want = df.groupBy("k").agg(F.count("v"), F.percentile("v", F.lit(0.5)), F.percentile("v", F.lit(0.9)))
    assert normalize_rows(got.collect()) == normalize_rows(want.collect())


def test_stays_take_one_shuffle_of_the_feed(spark):
    """Copies, ties, null statuses, sources and order ids, and events without a time. Events made up for the test."""
    rows = [
        (1, "created", 1, "erp", 5), (1, "created", 1, "checkout", 3), (1, "created", 2, "app", 2), (1, "shipped", 4, None, 4), (1, "shipped", 4, "erp", 4),
        (1, None, 4, "erp", 9), (1, None, 4, "app", None), (1, "created", 7, "erp", 7), (1, "created", None, "erp", 7),
        (None, "created", 1, "erp", 1), (None, "shipped", 3, "erp", 3), (2, "created", 1, "erp", 1), (2, "created", 1, "erp", 1),
    ]
    clock = lambda hour: hour and dt.datetime(2018, 3, 1, hour)
    schema = "order_id long, order_status string, status_time timestamp_ntz, source_system string, received_at timestamp_ntz"
    stays = status_stays(spark.createDataFrame([(o, s, clock(t), src, clock(r)) for o, s, t, src, r in rows], schema))
    found = sorted(map(tuple, stays.collect()), key=str)
    assert found == sorted([("checkout", "created", 3.0), ("app", None, 0.0), (None, "shipped", 3.0), ("erp", "created", 2.0)], key=str)
    assert stays._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1


def test_streams_show_the_earliest_copy_however_late_it_arrives(spark):
    """Three micro-batches and a restart; the earliest copy of the first event comes second. Events made up for the test."""
    feed, work = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    event = "SELECT {0}L AS order_id, 'shipped' AS order_status, TIMESTAMP_NTZ'2018-03-01 10:{0}0:00' AS status_time, " \
        "'{1}' AS source_system, TIMESTAMP_NTZ'2018-03-0{2} 00:00:00' AS received_at"
    for copies in (((1, "erp", 5), (2, "erp", 5)), ((1, "checkout", 3), (3, "erp", 6)), ((1, "carrier_api", 4), (2, "carrier_api", 5))):
        spark.sql(" UNION ALL ".join(event.format(*c) for c in copies)).coalesce(1).write.mode("append").parquet(feed)
        status_feed.start_status_dedup(spark, feed, f"{work}/events", f"{work}/events-checkpoint")
        status_feed.start_hourly_status_counts(spark, feed, f"{work}/hours", f"{work}/hours-checkpoint")
    rows = status_feed.read_status_dedup(spark, f"{work}/events").collect()
    assert sorted((r.order_id, r.source_system, r.received_at.day) for r in rows) == [(1, "checkout", 3), (2, "carrier_api", 5), (3, "erp", 6)]
    hours = status_feed.read_hourly_status_counts(spark, f"{work}/hours").collect()
    assert [(r.window_start.hour, r.events) for r in hours] == [(10, 3)]
