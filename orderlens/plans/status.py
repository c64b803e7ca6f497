"""The order-status change feed: latest status, histories, lateness and comparison
with the order snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import elapsed_seconds, pct2
from orderlens.functions.sql_text import round_ratio_sql
from orderlens.operators.quantiles import exact_percentiles
from orderlens.operators.ranking import asc_nulls_last
from orderlens.sources.tables import OrderTables, table_job

EVENT_KEY = ("order_id", "order_status", "status_time")


def latest_status(events: DataFrame) -> DataFrame:
    """Per order id, the event with the latest status_time, then received_at, then status.

    The choice is a max over a struct, an associative and commutative reduction,
    so it does not depend on row order or on how events are split into batches,
    and re-applying an event changes nothing.
    """
    best = F.max(F.struct("status_time", "received_at", "order_status")).alias("best")
    return events.groupBy("order_id").agg(best).select(
        "order_id",
        F.col("best.order_status").alias("order_status"),
        F.col("best.status_time").alias("status_time"),
        F.col("best.received_at").alias("received_at"),
    )


@table_job
def feed_latest_status(t: OrderTables) -> DataFrame:
    """Latest status per order in the change feed (the batch form of the upsert job)."""
    return latest_status(t.order_status_log).select("order_id", "order_status", "status_time")


@table_job
def order_status_history(t: OrderTables) -> DataFrame:
    """Each order's statuses in event-time order, with event count and first and last times."""
    events = t.order_status_log.select(*EVENT_KEY).distinct()
    return (
        events.groupBy("order_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("status_time", "order_status"))).alias("ev"),
            F.min("status_time").alias("first_status_time"),
            F.max("status_time").alias("last_status_time"),
        )
        .select(
            "order_id",
            F.col("ev.order_status").alias("statuses"),
            F.size("ev").cast("bigint").alias("events"),
            "first_status_time",
            "last_status_time",
        )
    )


@table_job
def status_feed_vs_snapshot(t: OrderTables) -> DataFrame:
    """Orders per pair of snapshot status and latest feed status."""
    feed = latest_status(t.order_status_log).select("order_id", F.col("order_status").alias("feed_status"))
    snapshot = t.order_headers.select("order_id", F.col("order_status").alias("snapshot_status"))
    return (
        snapshot.join(feed, "order_id")
        .groupBy("snapshot_status", "feed_status")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(asc_nulls_last("snapshot_status"), asc_nulls_last("feed_status"))
    )


@table_job
def late_events_report(t: OrderTables, late_after_hours: int = 24) -> DataFrame:
    """Per source system and status: rows, rows arriving over a day late, and the longest lag."""
    lag = F.col("received_at") - F.col("status_time")
    lag_seconds = lag.cast("decimal(18,6)")
    return (
        t.order_status_log.groupBy("source_system", "order_status")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(lag_seconds > F.lit(late_after_hours * 3600)).cast("bigint").alias("late_rows"),
            F.max(lag_seconds).alias("max_lag"),
        )
        .select(
            "source_system",
            "order_status",
            "rows",
            "late_rows",
            pct2("late_rows", "rows").alias("late_pct"),
            F.col("max_lag").cast("bigint").alias("max_lag_seconds"),
        )
        .orderBy(asc_nulls_last("source_system"), asc_nulls_last("order_status"))
    )


def status_stays(events: DataFrame) -> DataFrame:
    """``source_system, order_status, hours`` of every ended stay of an order in a status.

    Consecutive events of one status are one stay, which takes the source system of its
    first event. Events without a time cannot be placed and are left out.
    """
    # Copies of an event stand side by side, earliest received first, so all but that one repeat the status before them.
    in_order = Window.partitionBy("order_id").orderBy("status_time", "order_status", "received_at", "source_system")
    placed = events.where("status_time IS NOT NULL").select(
        *EVENT_KEY, "source_system", "received_at", F.row_number().over(in_order).alias("place"), F.lag("order_status").over(in_order).alias("before")
    )
    begins = placed.where("place = 1 OR NOT before <=> order_status")
    stays = begins.withColumn("until", F.lead("status_time").over(in_order)).where("until IS NOT NULL")
    hours = elapsed_seconds("status_time", "until").cast("double") / 3600
    return stays.select("source_system", "order_status", hours.alias("hours"))


@table_job
def status_dwell_times(t: OrderTables) -> DataFrame:
    """Mean, median and 90th percentile of the hours orders stay in a status, per source system."""
    keys = ["source_system", "order_status"]
    found = exact_percentiles(
        status_stays(t.order_status_log), keys, "hours", [0.5, 0.9], ["p50_hours", "p90_hours"], width=1 / 60, mean="mean_hours"
    )
    columns = found.select(*keys, F.col("n").alias("stays"), "mean_hours", "p50_hours", "p90_hours")
    return columns.orderBy(*[asc_nulls_last(k) for k in keys])


# DuckDB statements over the raw tables stating what some of these analyses return.
FEED_LATEST_STATUS_SQL = """
select order_id, arg_max(order_status, (status_time, received_at, order_status)) as order_status,
       max(status_time) as status_time
from order_status_log group by 1
"""

STATUS_FEED_VS_SNAPSHOT_SQL = f"""
select o.order_status as snapshot_status, f.order_status as feed_status, count(*) as orders
from order_headers o join ({FEED_LATEST_STATUS_SQL}) f using (order_id) group by 1, 2
"""

LATE_EVENTS_REPORT_SQL = f"""
select source_system, order_status, count(*) as rows,
       count(*) filter (where date_diff('microsecond', status_time, received_at) > 86400000000) as late_rows,
       {round_ratio_sql("100 * count(*) filter (where date_diff('microsecond', status_time, received_at) > 86400000000)", "count(*)")}
         as late_pct,
       cast(trunc(max(date_diff('microsecond', status_time, received_at)) / 1000000) as bigint) as max_lag_seconds
from order_status_log group by 1, 2
"""

ORDER_STATUS_HISTORY_SQL = """
select order_id, list(order_status order by status_time, order_status) as statuses, count(*) as events,
       min(status_time) as first_status_time, max(status_time) as last_status_time
from (select distinct order_id, order_status, status_time from order_status_log) group by 1
"""

STATUS_EVENTS_DEDUP_SQL = """
select order_id, order_status, status_time, arg_min(source_system, (received_at, source_system)) as source_system,
       min(received_at) as received_at
from order_status_log group by 1, 2, 3
"""

HOURLY_STATUS_COUNTS_SQL = """
select time_bucket(interval 1 hour, status_time) as window_start,
       time_bucket(interval 1 hour, status_time) + interval 1 hour as window_end, order_status, count(*) as events
from (select distinct order_id, order_status, status_time from order_status_log) group by 1, 2, 3
"""

STATUS_DWELL_TIMES_SQL = f"""
with events as ({STATUS_EVENTS_DEDUP_SQL}),
marked as (
  select *, lag(order_status) over w as before, row_number() over w as nth
  from events where status_time is not null
  window w as (partition by order_id order by status_time, order_status nulls first)
),
stays as (
  select source_system, order_status, status_time,
         lead(status_time) over (partition by order_id order by nth) as until
  from marked where nth = 1 or before is distinct from order_status
),
ended as (
  select source_system, order_status, date_diff('microsecond', status_time, until) / 3600e6 as hours
  from stays where until is not null
)
select source_system, order_status, count(*) as stays, avg(hours) as mean_hours,
       quantile_cont(hours, 0.5) as p50_hours, quantile_cont(hours, 0.9) as p90_hours
from ended group by 1, 2
"""

MISSED_HANDOVERS_SQL = """
with deadlines as (
  select order_id, min(shipping_limit_date) as deadline from order_items group by order_id
)
select order_id, deadline,
       list(order_status order by status_time desc, order_status desc)[1] as last_status
from order_status_log join deadlines using (order_id)
where received_at <= deadline and deadline < (select max(received_at) from order_status_log)
group by order_id, deadline
having not bool_or(order_status in ('shipped', 'delivered', 'canceled', 'unavailable'))
"""
