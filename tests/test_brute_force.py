"""Queries without a SQL statement, checked against plain-Python recomputation,
round trips or stated error bounds."""

from __future__ import annotations

import collections
import datetime as dt
import math
import unicodedata
import zoneinfo
from decimal import Decimal as D

import pyarrow.parquet as pq
import regex

from compare import duckdb_rows, normalize_rows
from orderlens.functions.expressions import ratio_round
from orderlens.operators.relations import order_items_enriched
from orderlens.plans import demand, logistics, quality, reviews
from orderlens.sources.tables import OrderTables, load_tables


def test_ratio_round_is_exact_at_half_boundaries(spark):
    df = spark.createDataFrame(
        [(D("0.05"), 10), (D("-0.05"), 10), (D("0.04"), 10), (D("1.00"), 3), (D("2.00"), 3), (D("0.01"), 0)],
        "n decimal(18,2), d bigint",
    )
    got = [r[0] for r in df.select(ratio_round("n", "d")).collect()]
    assert got == [D("0.01"), D("-0.01"), D("0.00"), D("0.33"), D("0.67"), None]


def test_city_name_variants_by_hand(spark, sf001):
    customers = pq.read_table(f"{sf001}/customers.parquet").to_pylist()
    groups = collections.defaultdict(lambda: [set(), 0])
    for c in customers:
        city, state = c["customer_city"], c["customer_state"]
        if city is None or state is None:
            continue
        bare = "".join(ch for ch in unicodedata.normalize("NFD", city) if not unicodedata.combining(ch))
        key = (state.strip(" ").upper(), " ".join(bare.lower().split()))
        groups[key][0].add(city)
        groups[key][1] += 1
    expected = sorted((k[0], k[1], len(v[0]), v[1]) for k, v in groups.items())
    got = sorted(tuple(r) for r in quality.city_name_variants(spark, sf001).collect())
    assert got == expected


def test_review_term_counts_by_hand(spark, sf001):
    reviews_rows = pq.read_table(f"{sf001}/order_reviews.parquet").column("review_comment_message").to_pylist()
    occurrences, used = collections.Counter(), collections.Counter()
    for msg in reviews_rows:
        if msg is None:
            continue
        words = regex.findall(r"[\p{L}\p{N}]+", unicodedata.normalize("NFC", msg).lower())
        occurrences.update(words)
        used.update(set(words))
    expected = sorted((w, occurrences[w], used[w]) for w in occurrences)
    got = sorted(tuple(r) for r in reviews.review_term_counts(spark, sf001).collect())
    assert got == expected


def test_approx_customers_within_bounds(spark, sf001):
    exact = {r.state: r.unique_customers for r in demand.customers_by_state(spark, sf001).collect()}
    approx = {r.state: r.unique_customers_estimate for r in demand.approx_customers_by_state(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for state, n in exact.items():
        if n <= 100:
            assert approx[state] == n
        else:
            assert abs(approx[state] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, sf001):
    days = collections.defaultdict(list)
    sql = """select c.customer_state, date_diff('microsecond', o.order_purchase_timestamp,
               o.order_delivered_customer_date) / 86400e6
             from order_headers o join customers c on o.customer_id = c.customer_id
             where o.order_purchase_timestamp is not null and o.order_delivered_customer_date is not null"""
    for state, v in duckdb_rows(sf001, sql):
        days[state].append(v)
    for r in logistics.approx_delivery_quantiles_by_state(spark, sf001).collect():
        values = sorted(days[r.state])
        n = len(values)
        assert r.orders == n
        for q, got in ((0.5, r.p50_days), (0.9, r.p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_column_profile_by_hand(spark, sf001):
    table = pq.read_table(f"{sf001}/customers.parquet")
    got = {r.column_name: r for r in quality.customers_column_profile(spark, sf001).collect()}
    assert [got[c].ordinal_position for c in table.column_names] == list(range(1, len(table.column_names) + 1))
    for name in table.column_names:
        values = table.column(name).to_pylist()
        assert got[name].null_count == sum(v is None for v in values)
        if isinstance(values[0], str) or got[name].data_type == "string":
            present = [len(v) for v in values if v is not None]
            assert got[name].observed_max_length == (max(present) if present else None)
        else:
            assert got[name].observed_max_length is None
        assert got[name].is_nullable == "YES"
        assert got[name].character_maximum_length is None


def test_normalize_timezone_round_trip_and_session_zone(spark, sf001):
    from orderlens.plans.quality import ORDER_TIMESTAMPS, normalize_timezone

    t = load_tables(spark, sf001)
    there = quality.normalize_order_timezone(t)
    back = normalize_timezone(there, ORDER_TIMESTAMPS, "America/Sao_Paulo", "UTC")
    original = {r.order_id: r for r in t.order_headers.select("order_id", *ORDER_TIMESTAMPS).collect()}
    converted = {r.order_id: r for r in there.collect()}
    zone = zoneinfo.ZoneInfo("America/Sao_Paulo")

    def ambiguous(w: dt.datetime) -> bool:
        return w.replace(tzinfo=zone, fold=0).utcoffset() != w.replace(tzinfo=zone, fold=1).utcoffset()

    for r in back.collect():
        for c in ORDER_TIMESTAMPS:
            if r[c] != original[r.order_id][c]:
                assert ambiguous(converted[r.order_id][c])
    before = normalize_rows(there.collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert normalize_rows(quality.normalize_order_timezone(t).collect()) == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_enriched_keeps_every_line(spark, sf001):
    t = load_tables(spark, sf001)
    assert order_items_enriched(t).count() == t.order_items.count()


def test_results_survive_repartitioning(spark, sf001):
    t = load_tables(spark, sf001)
    shuffled = OrderTables.from_frames(
        spark, **{n: t.table(n).repartition(13) for n in ("customers", "order_headers", "payments")}
    )
    assert normalize_rows(demand.top_cities(shuffled).collect()) == normalize_rows(demand.top_cities(t).collect())


def test_forecast_covers_the_horizon(spark, sf001):
    out = demand.daily_order_forecast(spark, sf001, horizon_days=14).collect()
    assert len(out) == 14
    days = [r.forecast_date for r in out]
    assert days == sorted(days) and all((b - a).days == 1 for a, b in zip(days, days[1:]))
    assert all(r.forecast_orders >= 0 for r in out)


def test_report_totals_reconcile(spark, sf001):
    rows = quality.reconcile_totals(spark, sf001).collect()
    assert len(rows) == 5
    assert all(r.difference == 0 for r in rows)
