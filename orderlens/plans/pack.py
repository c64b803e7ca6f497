"""The analysis pack: the twenty order analyses run end to end, each written to
its own output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans import demand, logistics, quality, revenue
from orderlens.session import fresh_work_dir
from orderlens.sources.tables import OrderTables, table_job

# The pack's analyses, in report order, with their default parameters.
PACK = (
    ("column_profile", quality.customers_column_profile),
    ("order_date_range", demand.order_date_range),
    ("geographic_coverage", demand.geographic_coverage),
    ("orders_by_year", demand.orders_by_year),
    ("monthly_seasonality", demand.monthly_seasonality),
    ("orders_by_daypart", demand.orders_by_daypart),
    ("monthly_orders_by_state", demand.monthly_orders_by_state),
    ("customers_by_state", demand.customers_by_state),
    ("payment_growth", revenue.payment_growth),
    ("order_value_by_state", revenue.order_value_by_state),
    ("freight_by_state", logistics.freight_by_state),
    ("delivery_times", logistics.delivery_times),
    ("freight_extremes", logistics.freight_extremes),
    ("delivery_time_extremes", logistics.delivery_time_extremes),
    ("fastest_vs_estimate", logistics.fastest_vs_estimate),
    ("monthly_orders_by_payment_type", revenue.monthly_orders_by_payment_type),
    ("orders_by_installments", revenue.orders_by_installments),
    ("top_categories_by_payment", revenue.top_categories_by_payment),
    ("repeat_purchase_rate", demand.repeat_purchase_rate),
    ("top_cities", demand.top_cities),
)


@table_job
def run_analysis_pack(t: OrderTables, out_dir: str | None = None) -> DataFrame:
    """Run the pack and write each result to ``out_dir/<name>``; return rows written per analysis.

    Every run computes all analyses and replaces the results of an earlier one.
    """
    spark = t.spark
    out = out_dir or fresh_work_dir(spark, "analysis_pack")
    counts = None
    for name, fn in PACK:
        path = f"{out}/{name}"
        fn(t).write.mode("overwrite").parquet(path)
        one = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("query_name"), "rows"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts
