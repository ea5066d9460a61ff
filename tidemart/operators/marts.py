"""The three marts: daily revenue, top products and customer lifetime value.

Each mart aggregates the revenue-earning staged orders first and joins the
dimension afterwards. Dimension keys are unique after staging, so the join is
one-to-one on the aggregated side: a customer or product that holds a large
share of the orders is reduced to one row by map-side partial aggregation
before any shuffle, and the join never sees the skew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.config import FULL, Profile, RunClock
from tidemart.functions.money import MONEY_SUM, per_unit
from tidemart.operators.staging import revenue_orders


def _stamp(df: DataFrame, clock: RunClock) -> DataFrame:
    return df.withColumn("_updated_at", F.lit(clock.now).cast("timestamp"))


def build_revenue_daily(staged_orders: DataFrame, clock: RunClock, profile: Profile = FULL) -> DataFrame:
    """``mart_revenue_daily``: orders, quantity, revenue and average order value per order date.

    No join: orders of unknown customers or products count here. Orders with a
    null amount count in the divisor of the average, so it is not ``avg(amount)``.
    """
    daily = (
        revenue_orders(staged_orders, profile)
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("total_amount").cast(MONEY_SUM).alias("total_revenue"),
        )
    )
    return revenue_rows(daily, clock)


def revenue_rows(per_day: DataFrame, clock: RunClock) -> DataFrame:
    """Rows of ``mart_revenue_daily`` from the orders, quantity and revenue of each order date."""
    return _stamp(per_day.withColumn("average_order_value", per_unit("total_revenue", "total_orders")), clock)


def product_revenue(staged_orders: DataFrame, staged_products: DataFrame, profile: Profile = FULL) -> DataFrame:
    """Revenue, quantity and order count of every product with revenue-earning orders.

    Orders of unknown products drop out at the join.
    """
    per_product = (
        revenue_orders(staged_orders, profile)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("total_quantity"),
            F.sum("total_amount").cast(MONEY_SUM).alias("total_revenue"),
            F.count(F.lit(1)).alias("order_count"),
        )
    )
    names = staged_products.select("product_id", "product_name", "category")
    return per_product.join(names, "product_id", "inner")


def rank_by_revenue(per_product: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` highest-revenue rows ranked 1..limit (null revenue last, lower id first).

    The limit runs first as a distributed top-k, so the window that numbers
    the rows sees at most ``limit`` rows.
    """
    order = [F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()]
    top = per_product.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def build_top_products(
    staged_orders: DataFrame,
    staged_products: DataFrame,
    clock: RunClock,
    profile: Profile = FULL,
    period_only: bool = False,
) -> DataFrame:
    """``mart_top_products``: the top products by revenue with their rank.

    ``period_start`` (run date minus 7 days) and ``period_end`` (the run date)
    label the mart. By default they are labels only and all history counts;
    ``period_only`` counts just the orders dated inside the period.
    """
    orders = staged_orders
    if period_only:
        orders = orders.where(F.col("order_date").between(F.lit(clock.as_of - dt.timedelta(days=7)), F.lit(clock.as_of)))
    return top_product_rows(product_revenue(orders, staged_products, profile), clock, profile)


def top_product_rows(per_product: DataFrame, clock: RunClock, profile: Profile = FULL) -> DataFrame:
    """Rows of ``mart_top_products`` from the revenue of every known product."""
    start = clock.as_of - dt.timedelta(days=7)
    mart = rank_by_revenue(per_product, profile.top_products).select(
        "product_id",
        "product_name",
        "category",
        "total_quantity",
        "total_revenue",
        "order_count",
        F.col("rank").cast("int").alias("rank"),
        F.lit(start).alias("period_start"),
        F.lit(clock.as_of).alias("period_end"),
    )
    return _stamp(mart, clock)


def build_customer_ltv(
    staged_orders: DataFrame, staged_customers: DataFrame, clock: RunClock, profile: Profile = FULL
) -> DataFrame:
    """``mart_customer_ltv``: order history and lifetime value per known customer.

    ``customer_tenure_days`` is the span between first and last order, not the
    time since sign-up.
    """
    per_customer = (
        revenue_orders(staged_orders, profile)
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("total_amount").cast(MONEY_SUM).alias("lifetime_value"),
        )
    )
    return customer_rows(per_customer, staged_customers, clock)


def customer_rows(per_customer: DataFrame, staged_customers: DataFrame, clock: RunClock) -> DataFrame:
    """Rows of ``mart_customer_ltv`` from the order history of each customer."""
    people = staged_customers.select("customer_id", "full_name", "email")
    mart = per_customer.join(people, "customer_id", "inner").select(
        "customer_id",
        "full_name",
        "email",
        "first_order_date",
        "last_order_date",
        "total_orders",
        "total_quantity",
        "lifetime_value",
        per_unit("lifetime_value", "total_orders").alias("average_order_value"),
        F.datediff("last_order_date", "first_order_date").cast("int").alias("customer_tenure_days"),
    )
    return _stamp(mart, clock)


def refresh_revenue_daily(
    mart_before: DataFrame,
    staged_after: DataFrame,
    touched_dates: DataFrame,
    clock: RunClock,
    profile: Profile = FULL,
) -> DataFrame:
    """The daily revenue mart after a load, recomputing only the order dates the load touched.

    ``touched_dates`` holds the order dates (null included) of every staged
    order the load changed, before and after the change. Those dates are
    aggregated again from the staged orders; every other day's row is kept.
    A touched date that no longer has revenue-earning orders drops out.
    """
    dates = touched_dates.select("order_date").distinct()
    touched = F.col("order_date").eqNullSafe(F.col("_d"))
    keys = dates.select(F.col("order_date").alias("_d"))
    kept = mart_before.join(keys, touched, "left_anti")
    affected = staged_after.join(keys, touched, "left_semi")
    return kept.unionByName(build_revenue_daily(affected, clock, profile))
