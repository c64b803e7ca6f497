"""Jobs that write: publishing raw tables, restartable incremental loads,
partitioned exports, the current-status upsert and the analysis pack.

Every job is restartable. Work is split into units (a table, a set of days, a
feed batch, an analysis); each unit is written with an overwrite of exactly its
own output (a path or dynamically overwritten partitions) and then recorded
with a commit marker, so a rerun after a stop skips committed units and
rewrites any half-written one instead of appending twice.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.expressions import month_start
from orderlens.operators.relations import ENRICHED_COLUMNS, order_items_enriched
from orderlens.plans.status import latest_status
from orderlens.session import fresh_work_dir
from orderlens.sources import storage
from orderlens.sources.schemas import TABLE_NAMES, TABLE_SCHEMAS, SchemaDriftError, schema_drift
from orderlens.sources.tables import OrderTables, read_table, table_job


def _drift_in_parts(name: str, df: DataFrame) -> list[str]:
    """Drift in single part files of table ``name``, which Spark would read as nulls.

    A column that a file lacks has no value in it, so one distributed count per file
    leaves few files whose own schemas must be looked at.
    """
    columns = TABLE_SCHEMAS[name].names
    filled = df.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.array(*[F.count(c) for c in columns]).alias("values"))
    problems: set[str] = set()
    for row in filled.where(F.array_contains("values", 0)).select("file").toLocalIterator():
        problems.update(schema_drift(name, df.sparkSession.read.parquet(unquote(row.file)).schema))
    return sorted(problems)


@table_job
def load_order_tables(t: OrderTables, warehouse_dir: str | None = None) -> DataFrame:
    """Read the nine raw tables against their declared schemas and publish them unchanged.

    All schemas are checked before the first write, those of single part files
    too, so drift in any table publishes nothing. Output: table_name, rows published, declared column count.
    """
    if t.folder is None:
        raise ValueError("publishing reads the raw tables from a folder")
    frames = {}
    problems = []
    for name in TABLE_NAMES:
        try:
            frames[name] = read_table(t.spark, t.folder, name, check_schema=True)
            problems += _drift_in_parts(name, frames[name])
        except SchemaDriftError as exc:
            problems.append(str(exc))
    if problems:
        raise SchemaDriftError("; ".join(problems))
    out = warehouse_dir or fresh_work_dir(t.spark, "warehouse")
    result = None
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        one = t.spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"),
            "rows",
            F.lit(len(TABLE_SCHEMAS[name].fields)).cast("int").alias("columns"),
        )
        result = one if result is None else result.unionByName(one)
    return result


ORDER_COLUMNS = [f.name for f in TABLE_SCHEMAS["order_headers"].fields]
LOADED_SCHEMA = T.StructType(
    TABLE_SCHEMAS["order_headers"].fields + [T.StructField("purchase_date", T.DateType())]
)


def _last_states(markers: list[str]) -> dict[str, str]:
    """The latest committed state of every unit, from markers ``<run>_<unit>_<rows>_<hash>``."""
    return {m.split("_")[1]: m.split("_", 1)[1] for m in sorted(markers)}


@table_job
def incremental_order_load(
    t: OrderTables,
    target_dir: str | None = None,
    days_per_batch: int = 31,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Load orders into ``target_dir/orders`` by calendar day of purchase, oldest first.

    Each purchase day is its own partition and has commit markers in
    ``target_dir/_committed`` that name its row count and a hash of its rows. A
    batch writes up to ``days_per_batch`` days that are new or have changed since
    they were committed, with dynamic partition overwrite, then commits them: a
    restart never duplicates rows, and orders that arrive late for an old day
    are loaded by the next run. Orders without a purchase time go unchanged to
    ``target_dir/quarantine``, by the same rule. ``stop_after_batches`` ends the
    run early, as a stop would. Returns the loaded table.
    """
    spark = t.spark
    target = target_dir or fresh_work_dir(spark, "order_load")
    committed_dir = f"{target}/_committed"
    loaded_dir = f"{target}/orders"
    orders = t.order_headers.select(*ORDER_COLUMNS)
    ts = F.col("order_purchase_timestamp")

    # One row per purchase day: a calendar-sized list.
    row_hash = F.xxhash64(*ORDER_COLUMNS).cast("decimal(38,0)")
    found = orders.groupBy(ts.cast("date").alias("d")).agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash).alias("h"))
    states = {r.d: f"{r.d or 'quarantine'}_{r.n}_{r.h}" for r in found.collect()}
    done = _last_states(storage.list_names(spark, committed_dir))
    changed = {d: state for d, state in states.items() if done.get(str(d or "quarantine")) != state}
    next_no = 1 + max((int(n.split("_", 1)[0]) for n in storage.list_names(spark, committed_dir)), default=0)
    if None in changed or not storage.exists(spark, f"{target}/quarantine"):
        orders.where(ts.isNull()).write.mode("overwrite").parquet(f"{target}/quarantine")
        if None in changed:
            storage.touch(spark, f"{committed_dir}/{next_no:08d}_{changed[None]}")

    pending = sorted(d for d in changed if d is not None)
    batches = [pending[i : i + days_per_batch] for i in range(0, len(pending), days_per_batch)]
    for n, batch in enumerate(batches):
        if stop_after_batches is not None and n >= stop_after_batches:
            break
        # Wall-clock bounds: a Python datetime would be shifted by the session's time zone.
        lo = F.lit(f"{batch[0]} 00:00:00").cast("timestamp_ntz")
        hi = F.lit(f"{batch[-1] + dt.timedelta(days=1)} 00:00:00").cast("timestamp_ntz")
        rows = orders.where((ts >= lo) & (ts < hi)).withColumn("purchase_date", ts.cast("date"))
        rows = rows.where(F.col("purchase_date").isin(batch))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("purchase_date")
            .parquet(loaded_dir)
        )
        for d in batch:
            storage.touch(spark, f"{committed_dir}/{next_no:08d}_{changed[d]}")
    if not storage.exists(spark, loaded_dir):
        return spark.createDataFrame([], TABLE_SCHEMAS["order_headers"])
    return spark.read.schema(LOADED_SCHEMA).parquet(loaded_dir).select(*ORDER_COLUMNS)


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_item_id", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("freight_value", T.DecimalType(18, 2)),
        T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("product_category_name", T.StringType()),
        T.StructField("purchase_month", T.DateType()),
    ]
)


def _exported_parts(spark: SparkSession, target: str) -> list[str]:
    """The partitions named by the last complete manifest of an export."""
    manifests = [f"{target}/manifests/{n}" for n in storage.list_names(spark, f"{target}/manifests")]
    complete = [m for m in manifests if storage.exists(spark, f"{m}/_SUCCESS")]
    return [r.value for r in spark.read.text(complete[-1]).collect()] if complete else []


@table_job
def export_enriched_items_by_month(
    t: OrderTables, target_dir: str | None = None, months: list[dt.date | None] | None = None
) -> DataFrame:
    """Write the line-grain fact table partitioned by purchase month and read it back.

    Lines without a purchase time form the null-month partition. Pass ``months``
    (``None`` names the null month) to replace just those; without it the whole
    export is replaced. Months that have no lines any more disappear.

    Every run writes a folder ``run=<number>`` of its own, then lists the partitions
    that make up the export in ``manifests/<number>``. Readers see the last complete
    list, so a run that stops half-way changes nothing. Earlier runs are kept.
    """
    spark = t.spark
    target = target_dir or fresh_work_dir(spark, "enriched_items")
    rows = order_items_enriched(t).withColumn("purchase_month", month_start("order_purchase_timestamp"))
    if months is not None:
        named = F.col("purchase_month").isin([m for m in months if m is not None])
        rows = rows.where(F.coalesce(named, F.lit(None in months)))
    runs = [int(n.removeprefix("run=")) for n in storage.list_names(spark, target) if n.startswith("run=")]
    run = f"{max(runs, default=0) + 1:08d}"
    rows.write.partitionBy("purchase_month").parquet(f"{target}/run={run}")

    # One entry per calendar month.
    parts = [f"run={run}/{n}" for n in storage.list_names(spark, f"{target}/run={run}") if n.startswith("purchase_month=")]
    if months is not None:
        replaced = {f"purchase_month={m or '__HIVE_DEFAULT_PARTITION__'}" for m in months}
        parts += [p for p in _exported_parts(spark, target) if p.split("/")[1] not in replaced]
    spark.createDataFrame([(p,) for p in parts], "part string").coalesce(1).write.text(f"{target}/manifests/{run}")
    if not parts:
        return spark.createDataFrame([], EXPORT_SCHEMA)
    exported = spark.read.schema(EXPORT_SCHEMA).option("basePath", target).parquet(*[f"{target}/{p}" for p in parts])
    return exported.select(*ENRICHED_COLUMNS, "purchase_month")


STATE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("status_time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


@table_job
def current_order_status(
    t: OrderTables,
    state_dir: str | None = None,
    batch_unit: str = "month",
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Upsert the status feed, batch by batch, into a current-status table keyed by order id.

    Batches are the feed's arrival periods (``date_trunc(batch_unit,
    received_at)``), oldest first. ``stop_after_batches`` merges so many of them one
    by one; without it all that are new are merged at once. A merge starts from the previous version:
    the latest event per order wins (status_time, then received_at, then
    status), so late, repeated or reordered events never regress a status.
    Version ``n`` is written to ``state_dir/state/v=n`` and then committed with
    a marker for each of its batches. Batches that have changed since they were committed
    are merged again, so events that arrive later for an old period are not missed;
    merging an event twice changes nothing. Versions are re-read from storage, so
    lineage never grows.
    """
    spark = t.spark
    root = state_dir or fresh_work_dir(spark, "current_status")
    commits_dir = f"{root}/_commits"
    feed = t.order_status_log.select("order_id", "order_status", "status_time", "received_at")
    period = F.date_trunc(batch_unit, "received_at")
    row_hash = F.xxhash64(*feed.columns).cast("decimal(38,0)")
    found = feed.groupBy(period.alias("p")).agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash).alias("h"))
    states = {r.p: f"{r.p.strftime('%Y%m%dT%H%M%S')}_{r.n}_{r.h}" for r in found.collect()}
    commits = storage.list_names(spark, commits_dir)
    done = _last_states(commits)
    version = 1 + max((int(c.split("_", 1)[0]) for c in commits), default=-1)
    pending = sorted(p for p, state in states.items() if done.get(state.split("_")[0]) != state)
    merges = [[p] for p in pending[:stop_after_batches]] if stop_after_batches is not None else [pending] if pending else []
    for periods in merges:
        batch = feed.where(period.isin(periods))
        if version:
            batch = batch.unionByName(spark.read.schema(STATE_SCHEMA).parquet(f"{root}/state/v={version - 1}"))
        latest_status(batch).write.mode("overwrite").parquet(f"{root}/state/v={version}")
        for p in periods:
            storage.touch(spark, f"{commits_dir}/{version:08d}_{states[p]}")
        version += 1
    if version == 0:
        return spark.createDataFrame([], STATE_SCHEMA).drop("received_at")
    return spark.read.schema(STATE_SCHEMA).parquet(f"{root}/state/v={version - 1}").drop("received_at")
