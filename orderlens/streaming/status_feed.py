"""Streaming jobs over the order-status feed.

All read the feed with ``readStream`` and write through ``foreachBatch`` into
tables whose every micro-batch lands in partitions named by its batch id, with
dynamic partition overwrite. A micro-batch replayed after a failure therefore
replaces its own earlier output instead of appending a second copy, and the
stream checkpoint records which batches are done, so a restart neither loses
nor repeats events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.session import fresh_work_dir
from orderlens.sources import storage
from orderlens.sources.schemas import TABLE_SCHEMAS
from orderlens.sources.tables import read_table, table_path

EVENT_KEY = ["order_id", "order_status", "status_time"]
FEED_SCHEMA = TABLE_SCHEMAS["order_status_log"]
DEDUP_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("status_time", T.TimestampNTZType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("batch", T.LongType()),
    ]
)
# Statuses after which an order no longer waits for its seller.
HANDED_OVER_OR_ENDED = ("shipped", "delivered", "canceled", "unavailable")
WAITING_SCHEMA = (
    "order_id bigint, deadline timestamp_ntz, last struct<status_time: timestamp_ntz, order_status: string>,"
    " settled boolean, batch bigint, slot int"
)
ALERT_SCHEMA = "order_id bigint, deadline timestamp_ntz, last_status string, batch bigint"
COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)


def _feed_stream(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None) -> DataFrame:
    """The feed as a stream; a single-file feed is watched through its folder, filtered by name."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_dir(spark, feed_path):
        return reader.parquet(feed_path)
    folder, _, name = feed_path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")


def _write_batch(df: DataFrame, path: str, partitions: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _first_copy(copies: DataFrame) -> DataFrame:
    """One row per event: its earliest received copy, the smallest source system on ties."""
    first = F.min(F.struct("received_at", "source_system")).alias("first")
    return copies.groupBy(*EVENT_KEY).agg(first)


def _merge_events(batch_df: DataFrame, batch_id: int, events_dir: str) -> None:
    """Write those events of a micro-batch that are new, or received earlier than the copy stored so far."""
    spark = batch_df.sparkSession
    events = _first_copy(batch_df).withColumn("event_date", F.col("status_time").cast("date"))
    # Calendar-sized: only the event dates that the batch touches are read again.
    dates = [r.event_date for r in events.select("event_date").distinct().collect()]
    if storage.exists(spark, events_dir):
        stored = spark.read.schema(DEDUP_SCHEMA).parquet(events_dir)
        stored = stored.where(F.col("event_date").isin(dates) & (F.col("batch") < batch_id))
        known = _first_copy(stored).withColumnRenamed("first", "known")
        events = events.join(known, EVENT_KEY, "left").where("known IS NULL OR first < known")
    rows = events.select(*EVENT_KEY, "first.source_system", "first.received_at", "event_date")
    _write_batch(rows.withColumn("batch", F.lit(batch_id).cast("bigint")), events_dir, ["event_date", "batch"])


def start_status_dedup(
    spark: SparkSession,
    feed_path: str,
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append each distinct status event to ``target_dir``; runs until the feed is drained.

    No event is dropped for arriving late. If a copy that was received earlier than the
    stored one turns up in a later micro-batch, it is appended as a correction;
    :func:`read_status_dedup` shows the earliest copy only.
    """
    stream = _feed_stream(spark, feed_path, max_files_per_trigger)
    merge = lambda batch_df, batch_id: _merge_events(batch_df, batch_id, target_dir)
    _run(stream.writeStream.foreachBatch(merge), checkpoint_dir)


def read_status_dedup(spark: SparkSession, target_dir: str) -> DataFrame:
    """One row per event of the table written by :func:`start_status_dedup`."""
    events = _first_copy(spark.read.schema(DEDUP_SCHEMA).parquet(target_dir))
    return events.select(*EVENT_KEY, "first.source_system", "first.received_at")


def status_events_dedup_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Run the dedup stream over ``folder``'s status feed into a fresh table and return it."""
    work = work_dir or fresh_work_dir(spark, "status_dedup")
    start_status_dedup(spark, table_path(folder, "order_status_log"), f"{work}/events", f"{work}/checkpoint")
    return read_status_dedup(spark, f"{work}/events")


def start_hourly_status_counts(
    spark: SparkSession,
    feed_path: str,
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Count distinct status events per hour of event time and status, updating late windows.

    Every micro-batch first merges its events into the event table ``target_dir/events``,
    then counts anew the hours that got events, however late those arrived. The stream
    itself keeps no state that grows with the feed. The counts are written to
    ``target_dir/counts`` under the batch id; the row of the latest batch is current.
    """
    events_dir = f"{target_dir}/events"

    def merge(batch_df: DataFrame, batch_id: int) -> None:
        _merge_events(batch_df, batch_id, events_dir)
        events = spark.read.schema(DEDUP_SCHEMA).parquet(events_dir).where(F.col("batch") <= batch_id)
        events = events.withColumn("window", F.window("status_time", "1 hour"))
        hours = events.where(F.col("batch") == batch_id).select("window", "event_date").distinct()
        dates = [r.event_date for r in hours.select("event_date").distinct().collect()]
        touched = events.where(F.col("event_date").isin(dates)).join(hours.select("window"), "window", "left_semi")
        counts = touched.select("window", *EVENT_KEY).distinct().groupBy("window", "order_status").count()
        rows = counts.select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "order_status",
            F.col("count").alias("events"),
            F.lit(batch_id).cast("bigint").alias("batch"),
        )
        _write_batch(rows, f"{target_dir}/counts", ["batch"])

    stream = _feed_stream(spark, feed_path, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(merge), checkpoint_dir)


def read_hourly_status_counts(spark: SparkSession, target_dir: str) -> DataFrame:
    """Current hourly counts: per window and status, the row of the latest batch."""
    rows = spark.read.schema(COUNT_SCHEMA).parquet(f"{target_dir}/counts")
    latest = Window.partitionBy("window_start", "order_status").orderBy(F.col("batch").desc())
    return (
        rows.withColumn("rn", F.row_number().over(latest))
        .where(F.col("rn") == 1)
        .select("window_start", "window_end", "order_status", "events")
    )


def hourly_status_counts_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Run the hourly count stream over ``folder``'s status feed and return the final counts."""
    work = work_dir or fresh_work_dir(spark, "hourly_status_counts")
    start_hourly_status_counts(
        spark, table_path(folder, "order_status_log"), f"{work}/hours", f"{work}/checkpoint"
    )
    return read_hourly_status_counts(spark, f"{work}/hours")


def start_missed_handover_alerts(
    spark: SparkSession,
    feed_path: str,
    order_items: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append an alert to ``target_dir/alerts`` for every order not shipped by its deadline.

    The deadline is the earliest shipping limit of the order's lines. The feed's files must
    arrive in order of ``received_at``, by their modification times: once it passes a deadline,
    the order is judged by the events received until then, and later ones change nothing.

    Orders whose deadline is still ahead wait in ``target_dir/waiting``, so what a micro-batch
    reads there grows with the orders under way, not with the feed. Micro-batches write to two
    slots in turn: one that is replayed finds the slot of its predecessor untouched.
    """
    waiting_dir = f"{target_dir}/waiting"

    def judge(batch_df: DataFrame, batch_id: int) -> None:
        limits = order_items.join(batch_df.select("order_id").distinct(), "order_id", "left_semi")
        deadlines = limits.groupBy("order_id").agg(F.min("shipping_limit_date").alias("deadline"))
        in_time = batch_df.join(deadlines, "order_id").where("received_at <= deadline")
        seen = in_time.select(
            "order_id",
            "deadline",
            F.struct("status_time", "order_status").alias("last"),
            F.col("order_status").isin(*HANDED_OVER_OR_ENDED).alias("settled"),
        )
        if batch_id > 0:
            waiting = spark.read.schema(WAITING_SCHEMA).parquet(waiting_dir)
            waiting = waiting.where((F.col("slot") == (batch_id - 1) % 2) & (F.col("batch") == batch_id - 1))
            seen = seen.unionByName(waiting.drop("batch", "slot"))
        orders = seen.groupBy("order_id", "deadline").agg(F.max("last").alias("last"), F.bool_or("settled").alias("settled"))
        orders = orders.withColumn("batch", F.lit(batch_id).cast("bigint"))
        now = F.lit(batch_df.agg(F.max("received_at").cast("string")).first()[0]).cast("timestamp_ntz")
        passed = F.coalesce(F.col("deadline") < now, F.lit(False))
        _write_batch(orders.where(~passed).withColumn("slot", F.lit(batch_id % 2)), waiting_dir, ["slot"])
        missed = orders.where(passed & ~F.col("settled"))
        alerts = missed.select("order_id", "deadline", F.col("last.order_status").alias("last_status"), "batch")
        _write_batch(alerts, f"{target_dir}/alerts", ["batch"])

    stream = _feed_stream(spark, feed_path, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(judge), checkpoint_dir)


def read_missed_handover_alerts(spark: SparkSession, target_dir: str) -> DataFrame:
    """All alerts raised so far by :func:`start_missed_handover_alerts`, one per order at most."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{target_dir}/alerts").drop("batch")


def missed_handover_alerts_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Run the alerts over ``folder``'s status feed and return those raised by its end."""
    work = work_dir or fresh_work_dir(spark, "missed_handovers")
    start_missed_handover_alerts(
        spark,
        table_path(folder, "order_status_log"),
        read_table(spark, folder, "order_items"),
        f"{work}/handovers",
        f"{work}/checkpoint",
    )
    return read_missed_handover_alerts(spark, f"{work}/handovers")
