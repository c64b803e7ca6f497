"""Writing jobs and streams: restarts neither lose nor repeat rows, results match the sources."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same, normalize_rows
from orderlens.operators import integrity
from orderlens.operators.relations import order_items_enriched
from orderlens.plans import pack, publish, status
from orderlens.sources.schemas import TABLE_NAMES, SchemaDriftError
from orderlens.sources.tables import OrderTables, load_tables
from orderlens.streaming import status_feed


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_incremental_load_survives_a_stop(spark, sf001):
    t = load_tables(spark, sf001)
    target = scratch()
    partial = publish.incremental_order_load(t, target, days_per_batch=40, stop_after_batches=3)
    assert 0 < partial.count() < t.order_headers.where(F.col("order_purchase_timestamp").isNotNull()).count()
    full = publish.incremental_order_load(t, target, days_per_batch=40)
    expected = t.order_headers.where(F.col("order_purchase_timestamp").isNotNull())
    assert normalize_rows(full.collect()) == normalize_rows(expected.collect())
    again = publish.incremental_order_load(t, target, days_per_batch=40)
    assert again.count() == expected.count()
    quarantined = spark.read.parquet(f"{target}/quarantine")
    assert quarantined.count() == t.order_headers.where(F.col("order_purchase_timestamp").isNull()).count()


def test_current_status_resumes_and_ignores_batching(spark, sf001):
    t = load_tables(spark, sf001)
    root = scratch()
    publish.current_order_status(t, root, stop_after_batches=2)
    resumed = publish.current_order_status(t, root)
    assert_same(resumed, sf001, status.FEED_LATEST_STATUS_SQL)
    daily = publish.current_order_status(t, scratch(), batch_unit="week")
    assert normalize_rows(daily.collect()) == normalize_rows(resumed.collect())


def test_export_round_trip_and_month_rewrite(spark, sf001):
    t = load_tables(spark, sf001)
    target = scratch()
    written = publish.export_enriched_items_by_month(t, target)
    expected = order_items_enriched(t).withColumn(
        "purchase_month", F.trunc(F.col("order_purchase_timestamp").cast("date"), "MM")
    )
    assert normalize_rows(written.collect()) == normalize_rows(expected.collect())
    month = written.where(F.col("purchase_month").isNotNull()).select("purchase_month").first()[0]
    again = publish.export_enriched_items_by_month(t, target, months=[month])
    assert again.count() == t.order_items.count()
    # The month loses all its orders: only its lines go, and no other month changes.
    in_month = F.trunc(F.col("order_purchase_timestamp").cast("date"), "MM") == F.lit(month)
    fewer = t.order_items.join(t.order_headers.where(in_month), "order_id", "left_anti").select(t.order_items.columns)
    emptied = OrderTables.from_frames(
        spark, order_items=fewer, order_headers=t.order_headers, customers=t.customers, products=t.products
    )
    left = publish.export_enriched_items_by_month(emptied, target, months=[month, None])
    assert normalize_rows(left.collect()) == normalize_rows(expected.where(~F.coalesce(F.col("purchase_month") == F.lit(month), F.lit(False))).collect())


def test_strict_integrity_fails_before_publishing(spark, sf001):
    t = load_tables(spark, sf001)
    report = integrity.integrity_report(t).collect()
    if all(r.passed for r in report):
        pytest.skip("tables have no violations")
    with pytest.raises(integrity.IntegrityError):
        integrity.integrity_report(t, strict=True)


def test_orphan_keys_add_up_and_are_quarantined(spark, sf001):
    t = load_tables(spark, sf001)
    out = scratch()
    keys = integrity.orphan_keys(t, quarantine_dir=out)
    per = {r.constraint_name: r.n for r in keys.groupBy("constraint_name").agg(F.sum("child_rows").alias("n")).collect()}
    for row in integrity.integrity_report(t).collect():
        assert per.get(row.constraint_name, 0) == row.orphan_rows
        quarantined = spark.read.parquet(f"{out}/{row.constraint_name}").count()
        assert quarantined == row.orphan_rows


def test_publish_rejects_schema_drift(spark, sf0001):
    folder = scratch()
    t = load_tables(spark, sf0001)
    for name in ("customers", "sellers", "products", "category_names", "order_items", "payments",
                 "order_reviews", "order_status_log"):
        t.table(name).write.parquet(f"{folder}/{name}.parquet")
    # A retyped declared column: the order id stored as text.
    t.order_headers.withColumn("order_id", F.col("order_id").cast("string")).write.parquet(
        f"{folder}/order_headers.parquet"
    )
    warehouse = scratch() + "/wh"
    with pytest.raises(SchemaDriftError):
        publish.load_order_tables(spark, folder, warehouse_dir=warehouse)
    from orderlens.sources import storage

    assert not storage.exists(spark, warehouse)


def test_publish_stops_when_one_part_file_lacks_a_column(spark, sf0001):
    folder, warehouse = scratch() + "/raw tables", scratch() + "/wh"
    for name in TABLE_NAMES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    publish.load_order_tables(spark, folder, warehouse_dir=scratch())
    sellers = spark.read.parquet(f"{sf0001}/sellers.parquet").drop("seller_state")
    sellers.coalesce(1).write.mode("append").parquet(f"{folder}/sellers.parquet")
    with pytest.raises(SchemaDriftError, match="sellers.seller_state is missing"):
        publish.load_order_tables(spark, folder, warehouse_dir=warehouse)
    assert not os.path.exists(warehouse)


def test_publish_keeps_every_row(spark, sf0001):
    out = publish.load_order_tables(spark, sf0001, warehouse_dir=scratch())
    t = load_tables(spark, sf0001)
    for row in out.collect():
        assert row.rows == t.table(row.table_name).count()


def _split_feed(spark, folder: str, parts: int) -> list[str]:
    """The status feed cut into ``parts`` single files in arrival order, as it would land over time."""
    feed = spark.read.parquet(f"{folder}/order_status_log.parquet")
    target = scratch() + "/feed"
    ranked = feed.withColumn("part", F.ntile(parts).over(Window.orderBy("received_at")))
    files = []
    for i in range(1, parts + 1):
        ranked.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{target}/p{i}")
        files.append(glob.glob(f"{target}/p{i}/part-*.parquet")[0])
    return files


def _land(files: list[str], landing: str) -> None:
    os.makedirs(landing, exist_ok=True)
    for f in files:
        landed = f"{landing}/{os.path.basename(os.path.dirname(f))}.parquet"
        shutil.copy(f, landed)
        # Streams take files in order of their times, which are equal for files copied at once.
        os.utime(landed, (1_500_000_000 + len(os.listdir(landing)),) * 2)


def test_dedup_stream_restarts_without_loss_or_repeats(spark, sf001):
    files = _split_feed(spark, sf001, 3)
    work = scratch()
    landing = scratch() + "/landing"
    # Land the first two files, run, then land the third and restart from the checkpoint.
    _land(files[:2], landing)
    status_feed.start_status_dedup(spark, landing, f"{work}/events", f"{work}/ckpt", max_files_per_trigger=1)
    _land(files[2:], landing)
    status_feed.start_status_dedup(spark, landing, f"{work}/events", f"{work}/ckpt", max_files_per_trigger=1)
    result = status_feed.read_status_dedup(spark, f"{work}/events")
    assert_same(result, sf001, status.STATUS_EVENTS_DEDUP_SQL)


def test_hourly_counts_stream_matches_batch(spark, sf001):
    files = _split_feed(spark, sf001, 3)
    work = scratch()
    landing = scratch() + "/landing"
    _land(files[:1], landing)
    status_feed.start_hourly_status_counts(spark, landing, f"{work}/counts", f"{work}/ckpt", max_files_per_trigger=1)
    _land(files[1:], landing)
    status_feed.start_hourly_status_counts(spark, landing, f"{work}/counts", f"{work}/ckpt", max_files_per_trigger=1)
    result = status_feed.read_hourly_status_counts(spark, f"{work}/counts")
    assert_same(result, sf001, status.HOURLY_STATUS_COUNTS_SQL)


def test_handover_alerts_do_not_depend_on_batches_or_restarts(spark, sf001):
    files = _split_feed(spark, sf001, 4)
    work = scratch()
    landing = scratch() + "/landing"
    items = load_tables(spark, sf001).order_items
    for landed in (files[:1], files[1:]):
        _land(landed, landing)
        status_feed.start_missed_handover_alerts(spark, landing, items, f"{work}/alerts", f"{work}/ckpt", max_files_per_trigger=1)
    assert_same(status_feed.read_missed_handover_alerts(spark, f"{work}/alerts"), sf001, status.MISSED_HANDOVERS_SQL)


def test_handover_alerts_judge_orders_by_what_was_known_at_the_deadline(spark):
    # Made-up events of orders due on day 10 (9 has no lines), received on the day given last.
    day = "TIMESTAMP_NTZ'2018-03-{:02} 00:00:00'".format
    events = [
        (1, "created", 1, 1), (1, "approved", 1, 2), (1, "shipped", 9, 11),  # reported too late: alert with the greater of two statuses
        (2, "created", 1, 1), (2, "shipped", 12, 10),  # reported just in time
        (3, "created", 1, 11),  # unknown until the deadline had passed
        (4, "created", 1, 3), (4, "canceled", 2, 4),
        (5, "invoiced", 3, 10),  # alert
        (9, "created", 1, 1),
        (6, "created", 1, 12),  # due on day 12, which nothing is received after
    ]
    rows = " UNION ALL ".join(
        f"SELECT {order}L AS order_id, '{name}' AS order_status, {day(at)} AS status_time, 'erp' AS source_system, {day(got)} AS received_at"
        for order, name, at, got in events
    )
    items = spark.sql(" UNION ALL ".join(
        f"SELECT {order}L AS order_id, {day(due)} AS shipping_limit_date" for order, due in
        [(1, 10), (1, 20), (2, 10), (3, 10), (4, 10), (5, 10), (6, 12)]
    ))
    for received in ([range(1, 32)], [range(1, 10), range(10, 11), range(11, 32)]):
        work, feed = scratch(), scratch() + "/feed"
        for days in received:
            batch = spark.sql(rows).where(F.dayofmonth("received_at").isin(list(days)))
            batch.coalesce(1).write.mode("append").parquet(feed)
            status_feed.start_missed_handover_alerts(spark, feed, items, f"{work}/alerts", f"{work}/ckpt")
        alerts = status_feed.read_missed_handover_alerts(spark, f"{work}/alerts").collect()
        assert sorted((a.order_id, a.deadline.day, a.last_status) for a in alerts) == [(1, 10, "created"), (5, 10, "invoiced")]


def test_second_pack_replaces_the_first(spark, sf0001):
    t, out = load_tables(spark, sf0001), scratch()
    names = ("customers", "products", "order_items", "payments")
    fewer = OrderTables.from_frames(
        spark, order_headers=t.order_headers.where("order_id % 3 > 0"), **{name: t.table(name) for name in names}
    )
    for tables in (t, fewer):
        counts = {r.query_name: r.rows for r in pack.run_analysis_pack(tables, out).collect()}
    assert len(counts) == len(pack.PACK) == 20
    for name, analysis in pack.PACK:
        want = normalize_rows(analysis(fewer).collect())
        assert normalize_rows(spark.read.parquet(f"{out}/{name}").collect()) == want and len(want) == counts[name]
