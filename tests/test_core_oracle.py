"""The staging, mart, report and check jobs agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from tidemart.operators import duckdb_sql as q
from tidemart.plans import core

CASES = [
    (core.stage_orders, q.STAGE_ORDERS_SQL),
    (core.stage_customers, q.STAGE_CUSTOMERS_SQL),
    (core.stage_products, q.STAGE_PRODUCTS_SQL),
    (core.stage_payments, q.STAGE_PAYMENTS_SQL),
    (core.basic_stage_orders, q.BASIC_STAGE_ORDERS_SQL),
    (core.basic_stage_products, q.BASIC_STAGE_PRODUCTS_SQL),
    (core.basic_stage_customers, q.BASIC_STAGE_CUSTOMERS_SQL),
    (core.basic_stage_payments, q.BASIC_STAGE_PAYMENTS_SQL),
    (core.revenue_daily, q.REVENUE_DAILY_SQL),
    (core.top_products, q.TOP_PRODUCTS_SQL),
    (core.top_products_last_week, q.TOP_PRODUCTS_LAST_WEEK_SQL),
    (core.customer_ltv, q.CUSTOMER_LTV_SQL),
    (core.basic_revenue_daily, q.BASIC_REVENUE_DAILY_SQL),
    (core.basic_top_products, q.BASIC_TOP_PRODUCTS_SQL),
    (core.basic_customer_ltv, q.BASIC_CUSTOMER_LTV_SQL),
    (core.recent_revenue, q.RECENT_REVENUE_SQL),
    (core.product_leaderboard, q.PRODUCT_LEADERBOARD_SQL),
    (core.customer_leaderboard, q.CUSTOMER_LEADERBOARD_SQL),
    (core.kpi_summary, q.KPI_SUMMARY_SQL),
    (core.console_report_lines, q.CONSOLE_REPORT_LINES_SQL),
    (core.dashboard_money_labels, q.DASHBOARD_MONEY_LABELS_SQL),
    (core.table_row_counts, q.TABLE_ROW_COUNTS_SQL),
    (core.raw_checks, q.RAW_CHECKS_SQL),
    (core.mart_checks, q.MART_CHECKS_SQL),
    (core.order_date_range_check, q.ORDER_DATE_RANGE_CHECK_SQL),
    (core.freshness_check, q.FRESHNESS_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, sql)
