"""Distinct buyers of any period, from one stored sketch per day.

A theta sketch keeps the smallest hashes of the customers it has seen. Sketches of
several days can be united and intersected, so questions about new periods need
only the daily sketches, not the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.config import FULL, Profile
from tidemart.functions.parsing import month_start
from tidemart.operators.staging import revenue_orders

# Each sketch keeps up to 2^14 hashes: exact below that number of buyers, about 0.8 % standard error above.
LOG2_HASHES = 14


def daily_buyers(staged_orders: DataFrame, log2_hashes: int = LOG2_HASHES, profile: Profile = FULL) -> DataFrame:
    """One sketch of the buying customers per order date."""
    orders = revenue_orders(staged_orders, profile).where("order_date is not null and customer_id is not null")
    return orders.groupBy("order_date").agg(F.theta_sketch_agg("customer_id", log2_hashes).alias("buyers"))


def buyers_of_spans(daily: DataFrame, log2_hashes: int = LOG2_HASHES) -> DataFrame:
    """Estimated buyers of every span of months, and how many of them had bought before it.

    Works on one row per month. The windows below order those, not orders.
    """
    months = daily.groupBy(month_start("order_date").alias("month")).agg(F.theta_union_agg("buyers", log2_hashes).alias("buyers"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    starts = months.select(F.col("month").alias("from_month"), F.theta_union_agg("buyers", log2_hashes).over(so_far).alias("before"))
    ends = (
        months.withColumn("_first", F.min("month").over(Window.partitionBy()))
        .withColumn("from_month", F.explode(F.expr("sequence(_first, month, interval 1 month)")))
    )
    span = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = ends.join(starts, "from_month").withColumn("during", F.theta_union_agg("buyers", log2_hashes).over(span))
    returning = F.theta_sketch_estimate(F.theta_intersection("during", "before"))
    return spans.select(
        "from_month",
        F.col("month").alias("to_month"),
        F.theta_sketch_estimate("during").alias("buyers"),
        F.coalesce(F.when(F.col("before").isNotNull(), returning), F.lit(0)).cast("bigint").alias("returning_buyers"),
    )
