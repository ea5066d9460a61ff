"""Approximate aggregates for long order histories.

Each runs in one pass with map-side partial aggregation: HyperLogLog++
sketches for distinct customers, Greenwald-Khanna summaries for percentiles,
and per-product unit sums (bounded by the catalogue, not by order volume) for
heavy hitters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.config import FULL, Profile
from tidemart.functions.money import MONEY
from tidemart.functions.parsing import month_start
from tidemart.operators.frames import with_totals
from tidemart.operators.staging import revenue_orders


def approx_daily_customers(staged_orders: DataFrame, log2_registers: int = 14, profile: Profile = FULL) -> DataFrame:
    """Estimated distinct buying customers per order date, from one HyperLogLog sketch per date."""
    orders = revenue_orders(staged_orders, profile).where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    sketches = orders.groupBy("order_date").agg(F.hll_sketch_agg("customer_id", F.lit(log2_registers)).alias("sketch"))
    return sketches.select("order_date", F.hll_sketch_estimate("sketch").cast("bigint").alias("customers"))


def order_value_quantiles(staged_orders: DataFrame, accuracy: int = 10000, profile: Profile = FULL) -> DataFrame:
    """Exact order count and approximate 50th, 90th and 99th percentile order values per month.

    A rank error of at most ``1 / accuracy`` of the month's orders is guaranteed.
    """
    orders = revenue_orders(staged_orders, profile).where(
        F.col("order_date").isNotNull() & F.col("total_amount").isNotNull()
    )
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    monthly = orders.groupBy(month_start("order_date").alias("month")).agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return monthly.select(
        "month",
        "orders",
        F.col("q")[0].cast(MONEY).alias("p50"),
        F.col("q")[1].cast(MONEY).alias("p90"),
        F.col("q")[2].cast(MONEY).alias("p99"),
    )


def heavy_hitter_products(staged_orders: DataFrame, floor: float = 0.005, profile: Profile = FULL) -> DataFrame:
    """All products that hold at least ``floor`` of all units sold, so at most ``1 / floor`` of them.

    Units are summed per product with map-side combining, so the shuffle
    carries at most one row per product and map task; the sums are exact.
    """
    orders = revenue_orders(staged_orders, profile).where(F.col("product_id").isNotNull())
    per = orders.groupBy("product_id").agg(F.sum("quantity").alias("est_quantity"))
    total = per.agg(F.sum("est_quantity").alias("all_units"))
    return (
        with_totals(per, total)
        .where(F.col("est_quantity") >= F.col("all_units") * F.lit(floor))
        .select("product_id", F.col("est_quantity").cast("bigint"))
    )
