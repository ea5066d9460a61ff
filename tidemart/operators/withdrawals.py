"""What orders and revenue would lose or gain if a load file were withdrawn.

Withdrawing a file matters only for orders whose current version came from it. Each
of those falls back to its latest version from any other file. So two versions per
order answer the question for all files at once: the current one and the fallback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.config import FULL, Profile
from tidemart.functions.money import MONEY_SUM
from tidemart.functions.parsing import parse_id
from tidemart.operators.staging import revenue_orders, typed_orders
from tidemart.operators.versions import keep_first, latest_first


def file_withdrawal_impact(raw_orders: DataFrame, profile: Profile = FULL) -> DataFrame:
    """Per file: its rows, and the change of orders, revenue and days in the daily revenue without it.

    An order is first cut to one version per file, so an id that very many rows
    share brings at most one row per file to the comparison.
    """
    order = latest_first(raw_orders.columns)
    keyed = raw_orders.where("order_id is not null").withColumn("_key", parse_id("order_id"))
    versions = Window.partitionBy("_key").orderBy(*order)
    two = (
        keep_first(keyed, ["_key", "_source_file"], order)
        .withColumns({"_file": F.first("_source_file").over(versions), "_place": F.row_number().over(versions)})
        .where("_place <= 2")
    )
    sign = F.when(F.col("_place") == 1, -1).otherwise(1)
    days = (
        revenue_orders(typed_orders(two, profile, ["_file", "_place"]), profile)
        .groupBy("_file", "order_date")
        .agg(F.sum(sign).alias("_orders"), F.coalesce(F.sum(sign * F.col("total_amount")), F.lit(0)).cast(MONEY_SUM).alias("_revenue"))
    )
    changes = days.groupBy("_file").agg(
        F.sum("_orders").alias("orders_change"),
        F.sum("_revenue").cast(MONEY_SUM).alias("revenue_change"),
        F.count_if((F.col("_orders") != 0) | (F.col("_revenue") != 0)).alias("days_changed"),
    )
    files = raw_orders.groupBy("_source_file").agg(F.count(F.lit(1)).alias("row_count"))
    return files.join(changes, F.col("_source_file") == F.col("_file"), "left").select(
        "_source_file",
        "row_count",
        F.coalesce("orders_change", F.lit(0)).cast("bigint").alias("orders_change"),
        F.coalesce("revenue_change", F.lit(0)).cast(MONEY_SUM).alias("revenue_change"),
        F.coalesce("days_changed", F.lit(0)).cast("bigint").alias("days_changed"),
    )
