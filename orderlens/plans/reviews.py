"""Customer reviews: scores by delivery outcome and state, answer times, terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import elapsed_seconds, mean2, month_start, pct2
from orderlens.functions.sql_text import round_ratio_sql
from orderlens.functions.text import nfc_lower, terms
from orderlens.operators.ranking import asc_nulls_last
from orderlens.sources.tables import OrderTables, table_job


def _per_order_scores(t: OrderTables) -> DataFrame:
    """Reviews reduced to one row per order id: count, score sum and low-score count."""
    return t.order_reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"),
        F.count_if(F.col("review_score") <= 2).alias("low"),
    )


def _score_summary(per_order: DataFrame, keys: list[str], with_low: bool) -> DataFrame:
    agg = per_order.groupBy(*keys).agg(
        F.sum("reviews").cast("bigint").alias("reviews"),
        F.sum("score_sum").alias("s"),
        F.sum("score_n").alias("n"),
        F.sum("low").alias("low"),
    )
    cols = [*keys, "reviews", mean2("s", "n").alias("avg_score")]
    if with_low:
        cols.append(pct2("low", "reviews").alias("low_score_pct"))
    return agg.select(*cols).orderBy(*[asc_nulls_last(k) for k in keys])


@table_job
def review_score_by_delivery_outcome(t: OrderTables) -> DataFrame:
    """Review count, mean score and low-score share for late, on-time and undelivered orders."""
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    outcome = (
        F.when(delivered.isNull(), "not_delivered")
        .when(estimated.isNull(), "no_estimate")
        .when(delivered > estimated, "late")
        .otherwise("on_time")
    )
    orders = t.order_headers.select("order_id", outcome.alias("outcome"))
    return _score_summary(_per_order_scores(t).join(orders, "order_id"), ["outcome"], with_low=True)


@table_job
def review_score_by_state(t: OrderTables) -> DataFrame:
    """Review count and mean score per customer state."""
    orders = t.order_headers.select("order_id", "customer_id").join(
        t.customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id"
    )
    return _score_summary(_per_order_scores(t).join(orders, "order_id"), ["state"], with_low=False)


@table_job
def review_score_by_seller(t: OrderTables) -> DataFrame:
    """Review count and mean score per seller; a review counts once for every seller of its order."""
    sellers = t.order_items.select("order_id", "seller_id").distinct()
    return _score_summary(_per_order_scores(t).join(sellers, "order_id"), ["seller_id"], with_low=False)


@table_job
def review_answer_hours_by_month(t: OrderTables) -> DataFrame:
    """Per month of review creation: reviews, answered reviews and mean hours to answer."""
    secs = elapsed_seconds("review_creation_date", "review_answer_timestamp")
    return (
        t.order_reviews.groupBy(month_start("review_creation_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("review_answer_timestamp").alias("answered"),
            F.sum(secs).alias("s"),
        )
        .select(
            "month",
            "reviews",
            "answered",
            (F.try_divide(F.col("s"), F.col("answered")).cast("double") / F.lit(3600.0)).alias("mean_answer_hours"),
        )
        .orderBy(asc_nulls_last("month"))
    )


@table_job
def review_term_counts(t: OrderTables) -> DataFrame:
    """Occurrences of each term in review messages, and the number of reviews using it.

    Each message's terms are sorted inside the row, so the first copy of a term
    in a message is found by comparing with its neighbour; one aggregation then
    yields both counts without a per-row identifier or a second pass.
    """
    msgs = t.order_reviews.where(F.col("review_comment_message").isNotNull()).select(
        F.array_sort(terms(nfc_lower(F.col("review_comment_message")))).alias("terms")
    )
    exploded = msgs.select(
        F.posexplode("terms").alias("pos", "term"), "terms"
    ).select(
        "term",
        ((F.col("pos") == 0) | (F.element_at("terms", F.col("pos")) != F.col("term"))).alias("first"),
    )
    return (
        exploded.groupBy("term")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_if("first").cast("bigint").alias("reviews"))
        .orderBy(F.col("occurrences").desc(), "term")
    )


# DuckDB statements over the raw tables stating what some of these analyses return.
REVIEW_SCORE_BY_STATE_SQL = f"""
select c.customer_state as state, count(*) as reviews, {round_ratio_sql("sum(r.review_score)", "count(r.review_score)")} as avg_score
from order_reviews r join order_headers o using (order_id) join customers c on o.customer_id = c.customer_id
group by 1
"""

REVIEW_SCORE_BY_DELIVERY_OUTCOME_SQL = f"""
select case when o.order_delivered_customer_date is null then 'not_delivered'
            when o.order_estimated_delivery_date is null then 'no_estimate'
            when o.order_delivered_customer_date > o.order_estimated_delivery_date then 'late'
            else 'on_time' end as outcome,
       count(*) as reviews, {round_ratio_sql("sum(r.review_score)", "count(r.review_score)")} as avg_score,
       {round_ratio_sql("100 * count(*) filter (where r.review_score <= 2)", "count(*)")} as low_score_pct
from order_reviews r join order_headers o using (order_id) group by 1
"""

REVIEW_ANSWER_HOURS_BY_MONTH_SQL = """
select cast(date_trunc('month', review_creation_date) as date) as month, count(*) as reviews,
       count(review_answer_timestamp) as answered,
       avg(date_diff('microsecond', review_creation_date, review_answer_timestamp)) / 3600e6 as mean_answer_hours
from order_reviews group by 1
"""

REVIEW_SCORE_BY_SELLER_SQL = f"""
select s.seller_id, count(*) as reviews, {round_ratio_sql("sum(r.review_score)", "count(r.review_score)")} as avg_score
from order_reviews r join (select distinct order_id, seller_id from order_items) s using (order_id) group by 1
"""
