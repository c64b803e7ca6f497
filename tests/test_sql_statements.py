"""Each analysis equals its DuckDB statement on the sf0.01 tables and on the odd-row tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from orderlens.operators import integrity, relations
from orderlens.plans import audiences, demand, logistics, quality, receipts, revenue, reviews, status, warehouse

CASES = {
    "order_date_range": (demand.order_date_range, demand.ORDER_DATE_RANGE_SQL),
    "geographic_coverage": (demand.geographic_coverage, demand.GEOGRAPHIC_COVERAGE_SQL),
    "orders_by_year": (demand.orders_by_year, demand.ORDERS_BY_YEAR_SQL),
    "monthly_seasonality": (demand.monthly_seasonality, demand.MONTHLY_SEASONALITY_SQL),
    "orders_by_daypart": (demand.orders_by_daypart, demand.ORDERS_BY_DAYPART_SQL),
    "monthly_orders_by_state": (demand.monthly_orders_by_state, demand.MONTHLY_ORDERS_BY_STATE_SQL),
    "customers_by_state": (demand.customers_by_state, demand.CUSTOMERS_BY_STATE_SQL),
    "repeat_purchase_rate": (demand.repeat_purchase_rate, demand.REPEAT_PURCHASE_RATE_SQL),
    "repeat_purchase_rate_by_person": (
        demand.repeat_purchase_rate_by_person,
        demand.REPEAT_PURCHASE_RATE_BY_PERSON_SQL,
    ),
    "top_cities": (demand.top_cities, demand.TOP_CITIES_SQL),
    "basket_size_distribution": (demand.basket_size_distribution, demand.BASKET_SIZE_DISTRIBUTION_SQL),
    "city_orders": (relations.city_orders, demand.CITY_ORDERS_SQL),
    "customer_orders": (relations.customer_orders, demand.CUSTOMER_ORDERS_SQL),
    "first_purchase_cohorts": (demand.first_purchase_cohorts, demand.FIRST_PURCHASE_COHORTS_SQL),
    "payment_growth": (revenue.payment_growth, revenue.PAYMENT_GROWTH_SQL),
    "order_value_by_state": (revenue.order_value_by_state, revenue.ORDER_VALUE_BY_STATE_SQL),
    "monthly_orders_by_payment_type": (
        revenue.monthly_orders_by_payment_type,
        revenue.MONTHLY_ORDERS_BY_PAYMENT_TYPE_SQL,
    ),
    "orders_by_installments": (revenue.orders_by_installments, revenue.ORDERS_BY_INSTALLMENTS_SQL),
    "payment_value_by_month_type": (revenue.payment_value_by_month_type, revenue.PAYMENT_VALUE_BY_MONTH_TYPE_SQL),
    "top_categories_by_payment": (revenue.top_categories_by_payment, revenue.TOP_CATEGORIES_BY_PAYMENT_SQL),
    "category_item_revenue": (revenue.category_item_revenue, revenue.CATEGORY_ITEM_REVENUE_SQL),
    "revenue_aov_by_state": (revenue.revenue_aov_by_state, revenue.REVENUE_AOV_BY_STATE_SQL),
    "monthly_installment_usage": (revenue.monthly_installment_usage, revenue.MONTHLY_INSTALLMENT_USAGE_SQL),
    "repeat_revenue_share": (revenue.repeat_revenue_share, revenue.REPEAT_REVENUE_SHARE_SQL),
    "seller_revenue_leaderboard": (revenue.seller_revenue_leaderboard, revenue.SELLER_REVENUE_LEADERBOARD_SQL),
    "category_translation_gaps": (revenue.category_translation_gaps, revenue.CATEGORY_TRANSLATION_GAPS_SQL),
    "order_payment": (relations.order_payment, revenue.ORDER_PAYMENT_SQL),
    "order_state": (relations.order_state, relations.ORDER_STATE_SQL),
    "order_freight": (relations.order_freight, relations.ORDER_FREIGHT_SQL),
    "order_delivery": (relations.order_delivery, relations.ORDER_DELIVERY_SQL),
    "order_early": (relations.order_early, relations.ORDER_EARLY_SQL),
    "order_category": (relations.order_category, relations.ORDER_CATEGORY_SQL),
    "order_items_enriched": (relations.order_items_enriched, relations.ORDER_ITEMS_ENRICHED_SQL),
    "revenue_aov_by_city": (revenue.revenue_aov_by_city, revenue.REVENUE_AOV_BY_CITY_SQL),
    "monthly_gmv_growth": (revenue.monthly_gmv_growth, revenue.MONTHLY_GMV_GROWTH_SQL),
    "category_price_leaderboard": (revenue.category_price_leaderboard, revenue.CATEGORY_PRICE_LEADERBOARD_SQL),
    "delivery_times": (logistics.delivery_times, logistics.DELIVERY_TIMES_SQL),
    "delivery_sla_by_city": (logistics.delivery_sla_by_city, logistics.DELIVERY_SLA_BY_CITY_SQL),
    "delivery_sla_by_category": (logistics.delivery_sla_by_category, logistics.DELIVERY_SLA_BY_CATEGORY_SQL),
    "delivery_sla_by_payment_type": (
        logistics.delivery_sla_by_payment_type,
        logistics.DELIVERY_SLA_BY_PAYMENT_TYPE_SQL,
    ),
    "freight_by_state": (logistics.freight_by_state, logistics.FREIGHT_BY_STATE_SQL),
    "freight_extremes": (logistics.freight_extremes, logistics.FREIGHT_EXTREMES_SQL),
    "seller_customer_state_freight": (
        logistics.seller_customer_state_freight,
        logistics.SELLER_CUSTOMER_STATE_FREIGHT_SQL,
    ),
    "delivery_time_extremes": (logistics.delivery_time_extremes, logistics.DELIVERY_TIME_EXTREMES_SQL),
    "fastest_vs_estimate": (logistics.fastest_vs_estimate, logistics.FASTEST_VS_ESTIMATE_SQL),
    "delivery_sla_by_state": (logistics.delivery_sla_by_state, logistics.DELIVERY_SLA_BY_STATE_SQL),
    "delivery_sla_by_seller": (logistics.delivery_sla_by_seller, logistics.DELIVERY_SLA_BY_SELLER_SQL),
    "delivery_days_percentiles_by_state": (
        logistics.delivery_days_percentiles_by_state,
        logistics.DELIVERY_DAYS_PERCENTILES_BY_STATE_SQL,
    ),
    "state_freight_leaderboard": (logistics.state_freight_leaderboard, logistics.STATE_FREIGHT_LEADERBOARD_SQL),
    "fk_orders_customer": (integrity.fk_orders_customer, integrity.FK_ORDERS_CUSTOMER_SQL),
    "fk_order_items_order": (integrity.fk_order_items_order, integrity.FK_ORDER_ITEMS_ORDER_SQL),
    "fk_order_items_product": (integrity.fk_order_items_product, integrity.FK_ORDER_ITEMS_PRODUCT_SQL),
    "fk_order_items_seller": (integrity.fk_order_items_seller, integrity.FK_ORDER_ITEMS_SELLER_SQL),
    "fk_order_reviews_order": (integrity.fk_order_reviews_order, integrity.FK_ORDER_REVIEWS_ORDER_SQL),
    "fk_payments_order": (integrity.fk_payments_order, integrity.FK_PAYMENTS_ORDER_SQL),
    "orphan_keys": (integrity.orphan_key_list, integrity.ORPHAN_KEYS_SQL),
    "data_quality_report": (quality.data_quality_report, quality.DATA_QUALITY_REPORT_SQL),
    "duplicate_rows_report": (quality.duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
    "timestamp_sequence_violations": (
        quality.timestamp_sequence_violations,
        quality.TIMESTAMP_SEQUENCE_VIOLATIONS_SQL,
    ),
    "order_status_counts": (quality.order_status_counts, quality.ORDER_STATUS_COUNTS_SQL),
    "product_attributes_by_category": (
        quality.product_attributes_by_category,
        quality.PRODUCT_ATTRIBUTES_BY_CATEGORY_SQL,
    ),
    "status_feed_vs_snapshot": (status.status_feed_vs_snapshot, status.STATUS_FEED_VS_SNAPSHOT_SQL),
    "late_events_report": (status.late_events_report, status.LATE_EVENTS_REPORT_SQL),
    "order_status_history": (status.order_status_history, status.ORDER_STATUS_HISTORY_SQL),
    "feed_latest_status": (status.feed_latest_status, status.FEED_LATEST_STATUS_SQL),
    "review_score_by_state": (reviews.review_score_by_state, reviews.REVIEW_SCORE_BY_STATE_SQL),
    "review_score_by_delivery_outcome": (
        reviews.review_score_by_delivery_outcome,
        reviews.REVIEW_SCORE_BY_DELIVERY_OUTCOME_SQL,
    ),
    "seller_sla_trend": (logistics.seller_sla_trend, logistics.SELLER_SLA_TREND_SQL),
    "category_freight_ratio": (logistics.category_freight_ratio, logistics.CATEGORY_FREIGHT_RATIO_SQL),
    "review_score_by_seller": (reviews.review_score_by_seller, reviews.REVIEW_SCORE_BY_SELLER_SQL),
    "status_dwell_times": (status.status_dwell_times, status.STATUS_DWELL_TIMES_SQL),
    "customer_rfm_scores": (audiences.customer_rfm_scores, audiences.CUSTOMER_RFM_SCORES_SQL),
    "product_abc_classes": (audiences.product_abc_classes, audiences.PRODUCT_ABC_CLASSES_SQL),
    "categories_bought_together": (audiences.categories_bought_together, audiences.CATEGORIES_BOUGHT_TOGETHER_SQL),
    "payment_mismatches": (receipts.payment_mismatches, receipts.PAYMENT_MISMATCHES_SQL),
    "installment_receipts_by_month": (receipts.installment_receipts_by_month, receipts.INSTALLMENT_RECEIPTS_BY_MONTH_SQL),
    "publish_valid_tables": (warehouse.publish_valid_tables, warehouse.VALID_TABLES_SQL),
    "publish_order_summary": (warehouse.publish_order_summary, warehouse.ORDER_SUMMARY_SQL),
    "standardize_customer_cities": (warehouse.standardize_customer_cities, warehouse.STANDARD_CITIES_SQL),
    "late_delivery_causes": (logistics.late_delivery_causes, logistics.LATE_DELIVERY_CAUSES_SQL),
    "freight_outliers": (logistics.freight_outliers, logistics.FREIGHT_OUTLIERS_SQL),
    "allocate_payments_to_lines": (warehouse.allocate_payments_to_lines, warehouse.ALLOCATED_PAYMENTS_SQL),
    "publish_sales_cube": (warehouse.publish_sales_cube, warehouse.SALES_CUBE_SQL),
    "backfill_status_history": (warehouse.backfill_status_history, warehouse.STATUS_HISTORY_SQL),
    "review_answer_hours_by_month": (reviews.review_answer_hours_by_month, reviews.REVIEW_ANSWER_HOURS_BY_MONTH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement_on_odd_rows(spark, name):
    folder = os.environ["TEST_DATA_DIR"].rstrip("/") + "/odd"
    fn, sql = CASES[name]
    assert_same(fn(spark, folder), folder, sql)
