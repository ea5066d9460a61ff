"""Periods in which every attempt to pay by one method failed.

A few methods hold all attempts, so a method can't be sorted in one task. Instead
all attempts are numbered across the cluster, then the failed ones among
themselves. Between two neighbouring failures the two numbers grow by the same
step exactly if no other attempt lies between them, so their difference names the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.operators.frames import with_row_number
from tidemart.session import checkpointed


def payment_outages(attempts: DataFrame, min_orders: int = 5) -> DataFrame:
    """Longest runs of failed attempts of one method that cover at least ``min_orders`` orders.

    Copies of an attempt count once. Attempts that are neither completed nor failed,
    or without a time, are left out; a missing method is a method of its own.
    ``lost_orders`` counts the orders of a run that no later attempt completed.
    """
    order = [F.col("payment_method").asc_nulls_first(), F.col("attempted_at"), F.col("attempt_id")]
    decided = (
        attempts.dropDuplicates(["attempt_id"])
        .select("attempt_id", "order_id", F.upper(F.trim("payment_method")).alias("payment_method"), "attempted_at", F.upper(F.trim("status")).alias("status"))
        .where(F.col("status").isin("COMPLETED", "FAILED") & F.col("attempted_at").isNotNull())
    )
    numbered = with_row_number(decided, order, "_place")
    failed = with_row_number(numbered.where("status = 'FAILED'"), order, "_failure").withColumn("_run", F.col("_place") - F.col("_failure"))
    first = F.min(F.struct("attempted_at", "attempt_id"))
    outages = checkpointed(
        failed.groupBy("payment_method", "_run")
        .agg(
            first["attempt_id"].alias("first_attempt_id"),
            F.min("attempted_at").alias("started_at"),
            F.max("attempted_at").alias("ended_at"),
            F.count(F.lit(1)).alias("failed_attempts"),
            F.count_distinct("order_id").alias("orders"),
        )
        .where(F.col("orders") >= min_orders)
    )
    runs = outages.select(F.col("payment_method").alias("_method"), F.col("_run").alias("_number"), "first_attempt_id", "started_at")
    same_run = F.col("payment_method").eqNullSafe(F.col("_method")) & (F.col("_run") == F.col("_number"))
    hit = failed.where("order_id is not null").join(runs, same_run).select("first_attempt_id", "started_at", "order_id").distinct()
    completed = numbered.where("status = 'COMPLETED'").groupBy(F.col("order_id").alias("_order")).agg(F.max("attempted_at").alias("_completed_at"))
    lost = (
        hit.join(completed, (F.col("order_id") == F.col("_order")) & (F.col("_completed_at") >= F.col("started_at")), "left_anti")
        .groupBy("first_attempt_id")
        .agg(F.count(F.lit(1)).alias("lost_orders"))
    )
    return outages.join(lost, "first_attempt_id", "left").select(
        "payment_method", "first_attempt_id", "started_at", "ended_at", "failed_attempts", "orders",
        F.coalesce("lost_orders", F.lit(0).cast("bigint")).alias("lost_orders"),
    )
