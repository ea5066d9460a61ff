"""What the daily revenue mart reported after each load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.config import FULL, Profile
from tidemart.functions.money import MONEY_SUM
from tidemart.functions.parsing import parse_id
from tidemart.operators.staging import typed_orders
from tidemart.operators.versions import keep_first, latest_first


def revenue_as_reported(raw_orders: DataFrame, profile: Profile = FULL) -> DataFrame:
    """Orders and revenue of each order date after every load that changed them.

    A load replaces an order's version from the load before. So each version
    adds its order to one date, and the next version takes it away again. The
    sum of these changes up to a load is what the mart held after it. One
    version per order and load is kept, which bounds the rows of an id that
    many broken id texts share.
    """
    keyed = raw_orders.where(F.col("order_id").isNotNull()).withColumn("_key", parse_id("order_id"))
    versions = typed_orders(keep_first(keyed, ["_key", "_execution_date"], latest_first(raw_orders.columns)), profile)
    replaced_on = F.lead("_execution_date").over(Window.partitionBy("order_id").orderBy("_execution_date"))
    events = (
        versions.withColumn("_replaced_on", replaced_on)
        .where(F.col("order_status").isin(*profile.revenue_statuses))
        .select(
            "order_date",
            "total_amount",
            F.explode(
                F.array(
                    F.struct(F.col("_execution_date").alias("reported_on"), F.lit(1).alias("sign")),
                    F.struct(F.col("_replaced_on").alias("reported_on"), F.lit(-1).alias("sign")),
                )
            ).alias("e"),
        )
        .select("order_date", "total_amount", "e.*")
        .where("reported_on is not null")
    )
    changes = events.groupBy("order_date", "reported_on").agg(
        F.sum("sign").alias("orders"),
        F.sum(F.when(F.col("total_amount").isNotNull(), F.col("sign")).otherwise(0)).alias("amounts"),
        F.coalesce(F.sum(F.col("total_amount") * F.col("sign")), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )
    by_load = Window.partitionBy("order_date").orderBy("reported_on")
    so_far = by_load.rowsBetween(Window.unboundedPreceding, 0)
    held = changes.select(
        "order_date",
        "reported_on",
        F.sum("orders").over(so_far).alias("total_orders"),
        F.when(F.sum("amounts").over(so_far) > 0, F.sum("revenue").over(so_far).cast(MONEY_SUM)).alias("total_revenue"),
    )
    before = held.withColumn("_orders", F.lag("total_orders", 1, 0).over(by_load)).withColumn("_revenue", F.lag("total_revenue").over(by_load))
    zero = F.lit(0).cast(MONEY_SUM)
    changed = (F.col("total_orders") != F.col("_orders")) | ~F.col("total_revenue").eqNullSafe(F.col("_revenue"))
    return before.where(changed).select(
        "order_date",
        "reported_on",
        "total_orders",
        "total_revenue",
        (F.col("total_orders") - F.col("_orders")).alias("orders_change"),
        (F.coalesce("total_revenue", zero) - F.coalesce("_revenue", zero)).cast(MONEY_SUM).alias("revenue_change"),
    )
