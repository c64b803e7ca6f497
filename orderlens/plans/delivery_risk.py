"""How likely an order is to miss its estimated delivery date, judged at purchase.

The chance is read from past deliveries: the share of earlier orders to the same state that
took longer than the days now promised. States with few deliveries lean on those of all states.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import elapsed_seconds, seconds_to_days
from orderlens.sources.tables import OrderTables, table_job

CUTOFF = dt.datetime(2018, 7, 1)
# Deliveries that took longer are counted as having taken this many days.
LONGEST_DAYS = 120
# Of orders bought this shortly before the cutoff only the fast ones have arrived, so none of them is learnt from.
UNSETTLED_DAYS = 30
# The deliveries of all states weigh as much as this many deliveries to a state of its own.
SHARED_DELIVERIES = 50


def _wall_clock(moment: dt.datetime) -> Column:
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


def _whole_days(days: Column) -> Column:
    return F.greatest(F.lit(0), F.least(F.lit(LONGEST_DAYS), F.floor(days))).cast("int")


def days_taken_by_state(deliveries: DataFrame) -> DataFrame:
    """``state, day, taken, longer, total`` for every day up to the longest.

    ``taken`` counts the ``deliveries`` (``state, days``) that took ``day`` whole days, ``longer``
    those that took more, and ``total`` all of the state.
    """
    counts = deliveries.groupBy("state", _whole_days(F.col("days")).alias("day")).count()
    every_day = F.explode(F.sequence(F.lit(0), F.lit(LONGEST_DAYS))).alias("day")
    days = counts.select("state").distinct().select("state", every_day).join(counts, ["state", "day"], "left")
    of_state = Window.partitionBy("state")
    longer_first = of_state.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    return days.select("state", "day", F.coalesce("count", F.lit(0)).alias("taken")).select(
        "*",
        F.coalesce(F.sum("taken").over(longer_first), F.lit(0)).alias("longer"),
        F.sum("taken").over(of_state).alias("total"),
    )


@table_job
def late_delivery_risk(t: OrderTables, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Chance of every order bought from ``cutoff`` on to arrive after its estimate, and whether it did.

    Only deliveries made before the cutoff are learnt from. Order lines are not used: their
    number, sellers, freight and shipping limits do not tell late orders apart. An order without
    an estimate gets the share of late orders among earlier deliveries. Without any earlier
    delivery every chance is one half.
    """
    state = F.coalesce(F.upper(F.trim("customer_state")), F.lit(""))
    states = t.customers.select("customer_id", state.alias("state"))
    days_until = lambda end: seconds_to_days(elapsed_seconds("order_purchase_timestamp", end))
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")

    settled = t.order_headers.where(
        (F.col("order_delivered_customer_date") < _wall_clock(cutoff))
        & (F.col("order_purchase_timestamp") < _wall_clock(cutoff - dt.timedelta(UNSETTLED_DAYS)))
    )
    deliveries = settled.join(states, "customer_id", "left").select(
        F.coalesce("state", F.lit("")).alias("state"), days_until("order_delivered_customer_date").alias("days")
    )
    by_state = days_taken_by_state(deliveries)
    overall = by_state.groupBy("day").agg(*(F.sum(c).alias(f"all_{c}") for c in ("taken", "longer", "total")))
    late_share = settled.agg(((F.count_if(late) + 1) / (F.count(late) + 2)).alias("late_share"))

    promised = days_until("order_estimated_delivery_date")
    orders = t.order_headers.where(F.col("order_purchase_timestamp") >= _wall_clock(cutoff)).join(states, "customer_id", "left")
    orders = orders.select(
        "order_id", late.alias("late"), F.coalesce("state", F.lit("")).alias("state"), promised.alias("promised"), _whole_days(promised).alias("day")
    )
    # Deliveries are taken to be spread evenly over a day.
    rest_of_day = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("day") + 1 - F.col("promised")))
    count = lambda c: F.coalesce(F.col(c), F.lit(0))
    longer = lambda prefix: count(f"{prefix}longer") + rest_of_day * count(f"{prefix}taken")
    anywhere = (longer("all_") + 1) / (count("all_total") + 2)
    chance = (longer("") + SHARED_DELIVERIES * anywhere) / (count("total") + SHARED_DELIVERIES)
    # One row, and a row per day or per state and day, whatever the number of orders.
    found = orders.join(by_state, ["state", "day"], "left").join(overall, "day", "left").crossJoin(late_share)
    probability = F.when(F.col("promised").isNull(), F.col("late_share")).otherwise(chance)
    return found.select("order_id", probability.alias("late_probability"), "late")
