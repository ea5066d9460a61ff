"""Selling prices against the list price in force on the day of the order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.money import MONEY_WIDE, percent_half_up
from tidemart.functions.parsing import month_start, parse_id
from tidemart.operators.staging import revenue_orders
from tidemart.operators.versions import keep_first, latest_first


def list_prices(raw_products: DataFrame) -> DataFrame:
    """The price above 0 that each catalogue load set per product: ``product_id, day, list_price``."""
    priced = raw_products.where("product_id is not null and price > 0").withColumn("_key", parse_id("product_id"))
    current = keep_first(priced, ["_key", "_execution_date"], latest_first(raw_products.columns))
    return current.select(F.col("_key").alias("product_id"), F.col("_execution_date").alias("day"), F.col("price").alias("list_price"))


def discount_by_category_month(staged_orders: DataFrame, staged_products: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Orders, list value, sold value and discount per category and month of order.

    Orders are summed per product and day before they meet the price history, so
    the window that carries the last price forward holds at most two rows per
    product and day, however often a product sells.
    """
    sales = (
        revenue_orders(staged_orders)
        .where("order_date is not null and unit_price > 0 and product_id is not null")
        .groupBy("product_id", F.col("order_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("quantity").alias("quantity"),
            F.sum(F.col("quantity") * F.col("unit_price")).cast(MONEY_WIDE).alias("sold"),
        )
    )
    timeline = list_prices(raw_products).unionByName(sales, allowMissingColumns=True)
    # A price loaded on the day of an order already holds for it.
    by_day = Window.partitionBy("product_id").orderBy("day", F.col("orders").isNotNull())
    in_force = F.last("list_price", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    dated = timeline.withColumn("in_force", in_force).where("orders is not null")
    has_price = F.col("in_force").isNotNull()
    zero = F.lit(0).cast(MONEY_WIDE)
    totals = (
        dated.join(staged_products.select("product_id", "category"), "product_id")
        .groupBy("category", month_start("day").alias("month"))
        .agg(
            F.sum("orders").alias("orders"),
            F.sum(F.when(has_price, F.col("orders")).otherwise(0)).alias("priced"),
            F.coalesce(F.sum(F.col("quantity") * F.col("in_force")).cast(MONEY_WIDE), zero).alias("list_value"),
            F.coalesce(F.sum(F.when(has_price, F.col("sold"))).cast(MONEY_WIDE), zero).alias("sold_value"),
        )
    )
    return totals.withColumn("discount_pct", percent_half_up(F.col("list_value") - F.col("sold_value"), "list_value", MONEY_WIDE))
