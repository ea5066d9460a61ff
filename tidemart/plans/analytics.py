"""Jobs of ``(spark, data_dir)`` for revenue, catalogue, customer, payment and audit analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators import analytics, audits, baskets, buyers, cube, customers, drift, estimates, identity, marts, outages, payments, pricing, restatements, sequences, withdrawals
from tidemart.plans.context import Run
from tidemart.session import checkpointed


def revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, orders and average order value of revenue-earning orders."""
    return analytics.revenue_monthly(Run(spark, data_dir).orders)


def revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue by order date from the daily revenue mart."""
    return analytics.revenue_running_total(Run(spark, data_dir).revenue_daily())


def revenue_7day_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day revenue per calendar day, gaps counted as zero."""
    return analytics.revenue_7day_average(Run(spark, data_dir).revenue_daily())


def revenue_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and quantity per product category."""
    run = Run(spark, data_dir)
    return analytics.revenue_by_category_month(run.orders, run.products)


def revenue_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and active customers per customer country."""
    run = Run(spark, data_dir)
    return analytics.revenue_by_country_month(run.orders, run.customers)


def supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold, units, revenue and gross margin per supplier."""
    run = Run(spark, data_dir)
    return analytics.supplier_performance(run.orders, run.products)


def gross_margin_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost of goods and margin per category and subcategory."""
    run = Run(spark, data_dir)
    return analytics.gross_margin_by_category(run.orders, run.products)


def stock_value_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory on hand per category at cost and at price."""
    return analytics.stock_value_by_category(Run(spark, data_dir).products)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-revenue products within each category."""
    run = Run(spark, data_dir)
    return analytics.top_products_per_category(run.orders, run.products)


def products_never_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue products without a revenue-earning order."""
    run = Run(spark, data_dir)
    return analytics.products_never_sold(run.orders, run.products)


def status_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders and amount per order date and status."""
    return analytics.status_mix_daily(Run(spark, data_dir).orders)


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders of unknown customers or products."""
    run = Run(spark, data_dir, label="orphan_orders")
    run.stage("stg_orders", "stg_customers", "stg_products")  # written tables let Spark split a hot key in both joins
    return analytics.orphan_orders(run.orders, run.customers, run.products)


def mart_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue totals of the three marts and what the joined marts lose to unknown keys."""
    run = Run(spark, data_dir, label="mart_consistency_audit")
    run.stage("stg_orders", "stg_customers", "stg_products")
    return analytics.mart_consistency(
        run.revenue_daily(), run.customer_ltv(), marts.product_revenue(run.orders, run.products)
    )


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered customers who never placed a revenue-earning order."""
    run = Run(spark, data_dir)
    return customers.customers_without_orders(run.orders, run.customers)


def new_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose first revenue-earning order falls on each date."""
    return customers.new_customers_daily(Run(spark, data_dir).customer_ltv())


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of repeat buyers per month of first order."""
    return customers.repeat_purchase_rate(Run(spark, data_dir).customer_ltv())


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per first-order cohort month and order month."""
    run = Run(spark, data_dir)
    return customers.cohort_revenue(run.orders, run.customers)


def ltv_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-count lifetime value bands with totals and shares."""
    return customers.ltv_deciles(Run(spark, data_dir).customer_ltv())


def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and longest gap between consecutive revenue-earning orders per customer."""
    return customers.customer_order_gaps(Run(spark, data_dir).orders)


def signup_to_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median days from sign-up to first revenue-earning order per sign-up month."""
    run = Run(spark, data_dir)
    return customers.signup_to_first_order(run.customer_ltv(), run.customers)


def customer_email_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised emails held by two or more customer ids."""
    return customers.customer_email_duplicates(Run(spark, data_dir).customers)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped into persons by shared email or phone, transitively."""
    run = Run(spark, data_dir, label="customer_identity_groups")
    run.stage("stg_customers")
    return identity.connected_accounts(run.customers)


def hot_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 customers with the most orders and their shares of orders and revenue."""
    return customers.hot_customer_share(Run(spark, data_dir).orders)


def payment_method_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and amount per date, method and status."""
    return payments.payment_method_daily(Run(spark, data_dir).payments)


def payment_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rate of payment attempts per method and month."""
    return payments.payment_failure_rate(Run(spark, data_dir).payments)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: total against completed payments, classified."""
    run = Run(spark, data_dir)
    return payments.payment_reconciliation(run.orders, run.payments)


def raw_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load history of the raw layer: rows, null keys and files per table and execution date."""
    return audits.raw_partition_counts(Run(spark, data_dir).raw.by_name())


def duplicate_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and repeated keys per raw table and execution date."""
    return audits.duplicate_row_audit(Run(spark, data_dir).raw.by_name())


def parse_raw_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every raw id text parses to an integer key."""
    return audits.parse_raw_ids(Run(spark, data_dir).raw.by_name())


def raw_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded version of each order with its version rank."""
    return audits.raw_order_versions(Run(spark, data_dir).raw.orders)


def order_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders loaded more than once with differing content."""
    return audits.order_restatements(Run(spark, data_dir).raw.orders)


def late_arriving_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of load lateness in days, with revenue shares."""
    run = Run(spark, data_dir)
    return audits.late_arriving_orders(run.raw.orders, run.orders)


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buying customers per order date."""
    return estimates.approx_daily_customers(Run(spark, data_dir).orders)


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate order value percentiles per month."""
    return estimates.order_value_quantiles(Run(spark, data_dir).orders)


def approx_top_products_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter products by units sold."""
    return estimates.heavy_hitter_products(Run(spark, data_dir).orders)


def payment_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each payment attempt fails, from a model fitted on completed and failed attempts."""
    from tidemart.operators import models

    run = Run(spark, data_dir, label="payment_failure_model")
    run.stage("stg_orders", "stg_payments")
    features = checkpointed(models.payment_features(run.payments, run.orders))
    return models.score_payments(models.fit_payment_failure(features), features)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of daily revenue for the 28 days after the last order date that had been loaded."""
    from tidemart.operators import models

    run = Run(spark, data_dir)
    last_load = run.raw.orders.agg(F.max("_execution_date")).first()[0]
    return models.forecast_revenue(checkpointed(models.daily_series(run.revenue_daily())), 28, last_load)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of each customer's email, phone, address and country across all loads."""
    from tidemart.operators import history

    return history.customer_history(Run(spark, data_dir).raw.customers)


def customer_rfm_scores(spark: SparkSession, data_dir: str, as_of: str = "2026-12-31") -> DataFrame:
    """Customers scored by how recently, how often and for how much they bought."""
    return customers.rfm_scores(Run(spark, data_dir).customer_ltv(), as_of)


def restock_list(spark: SparkSession, data_dir: str, as_of: str = "2026-12-31") -> DataFrame:
    """Products whose stock would not last another four weeks of sales."""
    run = Run(spark, data_dir)
    return analytics.restock_list(run.orders, run.products, as_of)


def load_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated, doubled and missing daily loads per raw table."""
    return audits.load_volume_check(Run(spark, data_dir).raw.by_name())


def discount_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounts per category and month against the list price in force when each order was placed."""
    run = Run(spark, data_dir)
    return pricing.discount_by_category_month(run.orders, run.products, run.raw.products)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that many customers buy both of, for cross-selling."""
    return baskets.products_bought_together(Run(spark, data_dir).orders)


def revenue_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the daily revenue mart reported after each load, to explain figures in past reports."""
    return restatements.revenue_as_reported(Run(spark, data_dir).raw.orders)


def payment_outages(spark: SparkSession, data_dir: str, min_orders: int = 5) -> DataFrame:
    """Periods in which every attempt by one payment method failed, with the orders lost through them."""
    return outages.payment_outages(Run(spark, data_dir).raw.table("payment_attempts"), min_orders)


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, customers and revenue for every mix of country, category and month, totals included."""
    run = Run(spark, data_dir)
    return cube.kpi_cube(run.orders, run.customers, run.products)


def buyers_of_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct and returning buyers of every span of months, from sketches stored per day in the lake."""
    run = Run(spark, data_dir, label="buyers_of_any_period")
    return buyers.buyers_of_spans(run.lake.replace(buyers.daily_buyers(run.orders), "sums", "daily_buyers"))


def file_withdrawal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How orders and revenue would change without each load file, to judge whether it can be taken back."""
    return withdrawals.file_withdrawal_impact(Run(spark, data_dir).raw.orders)


def value_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads whose quantities or amounts are distributed unlike those of the four weeks before, from stored sketches."""
    run = Run(spark, data_dir, label="value_drift_check")
    return drift.value_drift(run.lake.replace(drift.all_profiles(run.raw.by_name()), "sums", "load_profiles"))


def next_purchases(spark: SparkSession, data_dir: str, min_share: float = 0.005) -> DataFrame:
    """What customers buy next: product sequences that many customers followed, for follow-up offers."""
    return sequences.next_purchases(Run(spark, data_dir).orders, min_share)
