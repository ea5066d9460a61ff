"""Payment analytics: daily volume, failure rates and reconciliation against orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.money import MONEY_SUM
from tidemart.functions.parsing import month_start


def payment_method_daily(staged_payments: DataFrame) -> DataFrame:
    """Payments and amount per payment date, method and status as staged."""
    return staged_payments.groupBy("payment_date", "payment_method", "payment_status").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_amount").cast(MONEY_SUM).alias("amount")
    )


def payment_failure_rate(staged_payments: DataFrame) -> DataFrame:
    """Attempts, failures and failure rate per payment method and month."""
    dated = staged_payments.where(F.col("payment_date").isNotNull())
    return (
        dated.groupBy("payment_method", month_start("payment_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("payment_status") == "FAILED").alias("failed"))
        .withColumn("failure_rate", F.col("failed").cast("double") / F.col("attempts"))
    )


def payment_reconciliation(staged_orders: DataFrame, staged_payments: DataFrame) -> DataFrame:
    """Per order: its total, the completed payments and a state.

    States, first that applies: ``unpaid`` (nothing completed), ``paid``
    (equal), ``underpaid``, ``overpaid``, ``unknown_order`` (payments name an
    order that is not staged), ``no_total`` (a staged order without total).
    Payments are summed per order before the join, so an order with many
    attempts is one row on each side.
    """
    per_order = (
        staged_payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum(F.when(F.col("payment_status") == "COMPLETED", F.col("payment_amount"))).alias("completed"),
            F.count(F.lit(1)).alias("attempts"),
        )
    )
    orders = staged_orders.select("order_id", F.col("total_amount").alias("order_total"), F.lit(True).alias("_known"))
    joined = orders.join(per_order, "order_id", "full")
    paid = F.coalesce(F.col("completed"), F.lit(0)).cast(MONEY_SUM)
    state = (
        F.when(paid == 0, "unpaid")
        .when(paid == F.col("order_total"), "paid")
        .when(paid < F.col("order_total"), "underpaid")
        .when(paid > F.col("order_total"), "overpaid")
        .when(F.col("_known").isNull(), "unknown_order")
        .otherwise("no_total")
    )
    return joined.select(
        "order_id",
        "order_total",
        paid.alias("paid"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        state.alias("state"),
    )
