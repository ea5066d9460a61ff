"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.operators.frames import with_totals
from tidemart.operators.staging import revenue_orders
from tidemart.session import checkpointed


def products_bought_together(staged_orders: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Pairs of products that at least ``min_share`` of all customers buy both of, with their lift.

    A pair can't have more buyers than either product, so products below the
    share are left out first. At most (products per customer / ``min_share``)
    products remain, which also bounds the basket of an account that buys
    everything. Pairs are counted before they are shuffled.
    """
    bought = revenue_orders(staged_orders).where("customer_id is not null and product_id is not null")
    baskets = checkpointed(bought.select("customer_id", "product_id").distinct())
    everyone = baskets.agg(F.count_distinct("customer_id").alias("everyone"))
    sellers = with_totals(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")), everyone)
    common = checkpointed(sellers.where(F.col("buyers") / F.col("everyone") >= min_share))

    items = baskets.join(common.select("product_id"), "product_id").groupBy("customer_id").agg(F.collect_list("product_id").alias("items"))
    pairs = (
        items.select("items", F.explode("items").alias("product_a"))
        .select("product_a", F.explode(F.expr("filter(items, b -> b > product_a)")).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    a = common.select(F.col("product_id").alias("product_a"), (F.col("buyers") / F.col("everyone")).alias("share_a"), "everyone")
    b = common.select(F.col("product_id").alias("product_b"), (F.col("buyers") / F.col("everyone")).alias("share_b"))
    shared = pairs.join(a, "product_a").join(b, "product_b").withColumn("share", F.col("customers") / F.col("everyone"))
    return shared.where(F.col("share") >= min_share).select(
        "product_a", "product_b", "customers", "share", (F.col("share") / (F.col("share_a") * F.col("share_b"))).alias("lift")
    )
