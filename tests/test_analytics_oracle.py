"""The analytics and audit jobs agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from tidemart.operators import duckdb_analytics_sql as q
from tidemart.plans import analytics as a

CASES = [
    (a.revenue_monthly, q.REVENUE_MONTHLY_SQL),
    (a.revenue_running_total, q.REVENUE_RUNNING_TOTAL_SQL),
    (a.revenue_7day_average, q.REVENUE_7DAY_AVERAGE_SQL),
    (a.revenue_by_category_month, q.REVENUE_BY_CATEGORY_MONTH_SQL),
    (a.revenue_by_country_month, q.REVENUE_BY_COUNTRY_MONTH_SQL),
    (a.supplier_performance, q.SUPPLIER_PERFORMANCE_SQL),
    (a.gross_margin_by_category, q.GROSS_MARGIN_BY_CATEGORY_SQL),
    (a.stock_value_by_category, q.STOCK_VALUE_BY_CATEGORY_SQL),
    (a.top_products_per_category, q.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (a.products_never_sold, q.PRODUCTS_NEVER_SOLD_SQL),
    (a.status_mix_daily, q.STATUS_MIX_DAILY_SQL),
    (a.orphan_orders, q.ORPHAN_ORDERS_SQL),
    (a.mart_consistency_audit, q.MART_CONSISTENCY_AUDIT_SQL),
    (a.customers_without_orders, q.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (a.new_customers_daily, q.NEW_CUSTOMERS_DAILY_SQL),
    (a.repeat_purchase_rate, q.REPEAT_PURCHASE_RATE_SQL),
    (a.cohort_revenue, q.COHORT_REVENUE_SQL),
    (a.ltv_deciles, q.LTV_DECILES_SQL),
    (a.customer_order_gaps, q.CUSTOMER_ORDER_GAPS_SQL),
    (a.signup_to_first_order, q.SIGNUP_TO_FIRST_ORDER_SQL),
    (a.customer_email_duplicates, q.CUSTOMER_EMAIL_DUPLICATES_SQL),
    (a.hot_customer_share, q.HOT_CUSTOMER_SHARE_SQL),
    (a.payment_method_daily, q.PAYMENT_METHOD_DAILY_SQL),
    (a.payment_failure_rate, q.PAYMENT_FAILURE_RATE_SQL),
    (a.payment_reconciliation, q.PAYMENT_RECONCILIATION_SQL),
    (a.raw_partition_counts, q.RAW_PARTITION_COUNTS_SQL),
    (a.duplicate_row_audit, q.DUPLICATE_ROW_AUDIT_SQL),
    (a.parse_raw_ids, q.PARSE_RAW_IDS_SQL),
    (a.raw_order_versions, q.RAW_ORDER_VERSIONS_SQL),
    (a.order_restatements, q.ORDER_RESTATEMENTS_SQL),
    (a.late_arriving_orders, q.LATE_ARRIVING_ORDERS_SQL),
    (a.customer_history, q.CUSTOMER_HISTORY_SQL),
    (a.customer_rfm_scores, q.CUSTOMER_RFM_SCORES_SQL),
    (a.restock_list, q.RESTOCK_LIST_SQL),
    (a.load_volume_check, q.LOAD_VOLUME_CHECK_SQL),
    (a.discount_by_category_month, q.DISCOUNT_BY_CATEGORY_MONTH_SQL),
    (a.products_bought_together, q.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (a.revenue_as_reported, q.REVENUE_AS_REPORTED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_current_history_rows_match_staged_customers(spark, sf001):
    from pyspark.sql import functions as F

    from tidemart.plans import core

    current = a.customer_history(spark, sf001).where("is_current").drop("valid_from", "valid_to", "is_current")
    staged = core.stage_customers(spark, sf001).select("customer_id", "email", "phone", "address", "country")
    assert current.exceptAll(staged).count() == 0 and staged.exceptAll(current).count() == 0
    assert a.customer_history(spark, sf001).groupBy("customer_id").agg(F.count_if("is_current").alias("n")).where("n <> 1").count() == 0
