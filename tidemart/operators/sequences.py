"""Sequences of products that many customers bought one after another.

A customer's history is kept as one row per product with the dates it was bought
on, so ever so many orders of one customer bring no more rows than there are
frequent products. A longer sequence can be no more frequent than its parts, so
sequences of three are formed only from frequent pairs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.config import FULL, Profile
from tidemart.operators.frames import with_totals
from tidemart.operators.staging import revenue_orders
from tidemart.session import checkpointed


def next_purchases(staged_orders: DataFrame, min_share: float = 0.005, min_customers: int = 10, profile: Profile = FULL) -> DataFrame:
    """Sequences of two or three products followed by enough customers, with the chance of the last step.

    Each product must be ordered on a later date than the one before; other orders
    may lie between, and a product may recur. A customer counts once per sequence.
    """
    bought = revenue_orders(staged_orders, profile).where("customer_id is not null and product_id is not null and order_date is not null")
    histories = checkpointed(bought.groupBy("customer_id", "product_id").agg(F.array_sort(F.collect_set("order_date")).alias("dates")))
    everyone = checkpointed(histories.agg(F.count_distinct("customer_id").alias("_everyone")))
    enough = (F.col("customers") >= min_customers) & (F.col("customers") >= F.lit(Decimal(str(min_share))) * F.col("_everyone"))

    def frequent(followed: DataFrame, *products: str) -> DataFrame:
        counts = followed.groupBy(*products).agg(F.count(F.lit(1)).alias("customers"))
        return checkpointed(with_totals(counts, everyone).where(enough).drop("_everyone"))

    buyers = frequent(histories, "product_id")
    histories = checkpointed(histories.join(buyers, "product_id", "left_semi"))
    first = histories.select("customer_id", F.col("product_id").alias("a"), F.col("dates")[0].alias("_from"))
    then = histories.select("customer_id", F.col("product_id").alias("b"), "dates", F.element_at("dates", -1).alias("_last"))
    # Earliest date on which each customer had bought b after a, and the last date of b.
    steps = first.join(then, "customer_id").where("_last > _from").select("customer_id", "a", "b", "_last", F.filter("dates", lambda d: d > F.col("_from"))[0].alias("_done"))
    pairs = frequent(steps, "a", "b")
    steps = checkpointed(steps.join(pairs, ["a", "b"], "left_semi"))
    further = steps.select("customer_id", F.col("a").alias("b"), F.col("b").alias("c"), F.col("_last").alias("_end"))
    triples = frequent(steps.join(further, ["customer_id", "b"]).where("_end > _done"), "a", "b", "c")

    after_one = pairs.join(buyers.select(F.col("product_id").alias("a"), F.col("customers").alias("_before")), "a")
    after_two = triples.join(pairs.select("a", "b", F.col("customers").alias("_before")), ["a", "b"])
    chance = (F.col("customers") / F.col("_before")).alias("chance")
    return after_one.select(F.lit(None).cast("bigint").alias("earlier_product"), F.col("a").alias("last_product"), F.col("b").alias("next_product"), "customers", chance).unionByName(
        after_two.select(F.col("a").alias("earlier_product"), F.col("b").alias("last_product"), F.col("c").alias("next_product"), "customers", chance)
    )
