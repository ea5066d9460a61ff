"""Jobs of the daily transform: staging, marts, reports and checks.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds the raw tables as
Parquet (``raw_orders``, ``raw_customers``, ``raw_products``, ``raw_payments``).
Jobs that own a table write it into the lake at ``lake_root``, or into a fresh one
below the cluster's shared folder, and return it as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemart.config import BASIC
from tidemart.operators import quality, reports
from tidemart.plans.context import Run

# The run date that ``freshness_check`` measures against unless told otherwise.
FRESHNESS_AS_OF = dt.date(2027, 1, 1)
# The run date of the opt-in seven-day top products variant unless told otherwise.
LAST_WEEK_AS_OF = dt.date(2026, 12, 31)


def stage_orders(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Clean, type and deduplicate raw orders; writes ``stg_orders`` in full."""
    run = Run(spark, data_dir, label="stage_orders", lake_root=lake_root)
    run.stage("stg_orders")
    return run.orders


def stage_customers(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Clean, type and deduplicate raw customers; writes ``stg_customers`` in full."""
    run = Run(spark, data_dir, label="stage_customers", lake_root=lake_root)
    run.stage("stg_customers")
    return run.customers


def stage_products(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Clean, type and deduplicate the catalogue with margins; writes ``stg_products`` in full."""
    run = Run(spark, data_dir, label="stage_products", lake_root=lake_root)
    run.stage("stg_products")
    return run.products


def stage_payments(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Clean, type and deduplicate raw payments; writes ``stg_payments`` in full."""
    run = Run(spark, data_dir, label="stage_payments", lake_root=lake_root)
    run.stage("stg_payments")
    return run.payments


def basic_stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders under the lighter profile: typed ids and dates, upper-cased status, no defaults."""
    return Run(spark, data_dir, profile=BASIC).orders


def basic_stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue under the lighter profile: untrimmed text, null-propagating margins."""
    return Run(spark, data_dir, profile=BASIC).products


def basic_stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers under the lighter profile: typed ids and dates, untrimmed names, lower-cased email, upper-cased country."""
    return Run(spark, data_dir, profile=BASIC).customers


def basic_stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments under the lighter profile: typed ids and dates, upper-cased method and status, no defaults."""
    return Run(spark, data_dir, profile=BASIC).payments


def revenue_daily(spark: SparkSession, data_dir: str, as_of=None, lake_root: str | None = None) -> DataFrame:
    """Daily revenue mart; overwrites ``mart_revenue_daily``."""
    run = Run(spark, data_dir, as_of=as_of, label="revenue_daily", lake_root=lake_root)
    return run.lake.replace(run.revenue_daily(), "mart", "mart_revenue_daily")


def top_products(spark: SparkSession, data_dir: str, as_of=None, lake_root: str | None = None) -> DataFrame:
    """Top-50 products by all-time revenue; overwrites ``mart_top_products``."""
    run = Run(spark, data_dir, as_of=as_of, label="top_products", lake_root=lake_root)
    return run.lake.replace(run.top_products(), "mart", "mart_top_products")


def top_products_last_week(spark: SparkSession, data_dir: str, as_of=LAST_WEEK_AS_OF) -> DataFrame:
    """Top-50 products counting only orders dated in the seven days up to ``as_of``."""
    run = Run(spark, data_dir, as_of=as_of)
    return run.top_products(period_only=True).drop("_updated_at")


def customer_ltv(spark: SparkSession, data_dir: str, as_of=None, lake_root: str | None = None) -> DataFrame:
    """Customer lifetime value mart; overwrites ``mart_customer_ltv``."""
    run = Run(spark, data_dir, as_of=as_of, label="customer_ltv", lake_root=lake_root)
    return run.lake.replace(run.customer_ltv(), "mart", "mart_customer_ltv")


def basic_revenue_daily(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Daily revenue under the lighter profile (no PAID, no null defaults)."""
    return Run(spark, data_dir, as_of=as_of, profile=BASIC).revenue_daily()


def basic_top_products(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Top-20 products under the lighter profile."""
    return Run(spark, data_dir, as_of=as_of, profile=BASIC).top_products()


def basic_customer_ltv(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Customer lifetime value under the lighter profile."""
    return Run(spark, data_dir, as_of=as_of, profile=BASIC).customer_ltv()


def _marts(spark: SparkSession, data_dir: str, as_of=None, label: str = "marts") -> tuple[Run, dict[str, DataFrame]]:
    run = Run(spark, data_dir, as_of=as_of, label=label)
    run.stage("stg_orders", "stg_customers", "stg_products")
    return run, run.build_marts()


def recent_revenue(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The latest ``n`` rows of the daily revenue mart, as the dashboard shows them."""
    run = Run(spark, data_dir)
    return reports.recent_revenue(run.revenue_daily(), n)


def product_leaderboard(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Ranks 1..n of the top products mart, as the dashboard shows them."""
    run = Run(spark, data_dir)
    return reports.product_leaderboard(run.top_products(), n)


def customer_leaderboard(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest lifetime value."""
    run = Run(spark, data_dir)
    return reports.customer_leaderboard(run.customer_ltv(), n)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's one-row KPI summary, read from the three written marts."""
    _, m = _marts(spark, data_dir, label="kpi_summary")
    return reports.kpi_summary(m["mart_revenue_daily"], m["mart_customer_ltv"], m["mart_top_products"])


def console_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The console summary lines: five latest revenue days and five top products."""
    run = Run(spark, data_dir)
    return reports.console_report_lines(run.revenue_daily(), run.top_products())


def dashboard_money_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar labels with thousands separators for recent revenue and the customer leaderboard."""
    run = Run(spark, data_dir)
    return reports.dashboard_money_labels(
        reports.recent_revenue(run.revenue_daily()), reports.customer_leaderboard(run.customer_ltv())
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the raw, staged and mart tables after a transform run."""
    run, m = _marts(spark, data_dir, label="table_row_counts")
    run.stage("stg_payments")
    tables = dict(run.raw.by_name())
    tables.update({name: run.staged(name) for name in ("stg_orders", "stg_customers", "stg_products", "stg_payments")})
    tables.update(m)
    return reports.row_counts(tables)


def raw_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality checks over all raw history."""
    return quality.raw_checks(Run(spark, data_dir).raw.by_name())


def mart_checks(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Quality checks of the three marts against the run date."""
    run = Run(spark, data_dir, as_of=as_of)
    return quality.mart_checks(run.revenue_daily(), run.top_products(), run.customer_ltv(), run.clock.as_of)


def order_date_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order date texts that are missing, unparseable or outside 2000-01-01..2099-12-31."""
    return quality.order_date_range_check(Run(spark, data_dir).raw.orders)


def freshness_check(spark: SparkSession, data_dir: str, as_of=FRESHNESS_AS_OF) -> DataFrame:
    """Latest execution date per raw table and whether it is at most a day behind ``as_of``."""
    run = Run(spark, data_dir, as_of=as_of)
    return quality.freshness_check(run.raw.by_name(), run.clock.as_of)
