"""Customer analytics: acquisition, retention, value bands, order rhythm and identity.

Per-customer inputs are reduced to one row per customer (or per customer and
day or month) by partial aggregation before any window or join, so a guest
checkout account that holds a large share of all orders costs no more than
any other customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.config import FULL, Profile
from tidemart.functions.money import MONEY_SUM, MONEY_WIDE
from tidemart.functions.parsing import month_start
from tidemart.operators.frames import with_row_number, with_totals
from tidemart.operators.staging import revenue_orders
from tidemart.session import checkpointed


def customers_without_orders(staged_orders: DataFrame, staged_customers: DataFrame, profile: Profile = FULL) -> DataFrame:
    """Staged customers with no revenue-earning staged order."""
    buyers = revenue_orders(staged_orders, profile).select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return staged_customers.join(buyers, "customer_id", "left_anti").select(
        "customer_id", "full_name", "email", "country", "created_at"
    )


def new_customers_daily(customer_ltv: DataFrame) -> DataFrame:
    """Customers whose first revenue-earning order falls on each date, and their lifetime value."""
    return (
        customer_ltv.where(F.col("first_order_date").isNotNull())
        .groupBy("first_order_date")
        .agg(F.count(F.lit(1)).alias("new_customers"), F.sum("lifetime_value").cast(MONEY_WIDE).alias("first_period_value"))
    )


def repeat_purchase_rate(customer_ltv: DataFrame) -> DataFrame:
    """Share of customers with two or more revenue-earning orders, per month of first order."""
    return (
        customer_ltv.where(F.col("first_order_date").isNotNull())
        .groupBy(month_start("first_order_date").alias("cohort_month"))
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("total_orders") >= 2).alias("repeat_customers"))
        .withColumn("repeat_rate", F.col("repeat_customers").cast("double") / F.col("customers"))
    )


def cohort_revenue(staged_orders: DataFrame, staged_customers: DataFrame, profile: Profile = FULL) -> DataFrame:
    """Customers, orders and revenue per first-order cohort month and order month.

    Orders are first summed per customer and month; the cohort is the least
    month of each customer, a window over at most one row per month.
    """
    per = (
        revenue_orders(staged_orders, profile)
        .where(F.col("order_date").isNotNull())
        .groupBy("customer_id", month_start("order_date").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
        .join(staged_customers.select("customer_id"), "customer_id", "left_semi")
        .withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))
    )
    grid = per.groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    )
    months = F.months_between("order_month", "cohort_month").cast("int")
    return grid.select("cohort_month", "order_month", months.alias("months_since"), "customers", "orders", "revenue")


def ltv_deciles(customer_ltv: DataFrame) -> DataFrame:
    """Ten equal-count lifetime value bands, highest first, with band totals and shares.

    With ``n`` customers, the ``i``-th by lifetime value (ties by lower id)
    falls in band ``ceil(10 i / n)``. The numbering is distributed
    (range partitions plus per-range offsets); the result has at most 10 rows.
    """
    valued = customer_ltv.where(F.col("lifetime_value").isNotNull()).select("customer_id", "lifetime_value")
    numbered = with_row_number(valued, [F.col("lifetime_value").desc(), F.col("customer_id").asc_nulls_last()], "i")
    n = numbered.agg(F.count(F.lit(1)).alias("n"))
    banded = with_totals(numbered, n).withColumn("decile", F.ceil(F.col("i") * 10 / F.col("n")).cast("int"))
    bands = banded.groupBy("decile").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("lifetime_value").cast(MONEY_SUM).alias("min_ltv"),
        F.max("lifetime_value").cast(MONEY_SUM).alias("max_ltv"),
        F.sum("lifetime_value").cast(MONEY_WIDE).alias("total_ltv"),
    )
    grand = F.sum("total_ltv").over(Window.partitionBy())
    return bands.withColumn("share", F.try_divide(F.col("total_ltv").cast("double"), grand.cast("double")))


def customer_order_gaps(staged_orders: DataFrame, profile: Profile = FULL) -> DataFrame:
    """Order count, mean and longest gap in days between consecutive revenue-earning orders per customer.

    The gaps sum to last minus first order date, so the mean needs no window;
    the longest gap lies between consecutive distinct order days, so the window
    runs over one row per customer and day.
    """
    orders = revenue_orders(staged_orders, profile).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    per_day = orders.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    prev = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    gaps = per_day.withColumn("gap", F.datediff("order_date", prev)).groupBy("customer_id").agg(
        F.sum("n").alias("orders"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
        F.max("gap").alias("max_gap"),
    )
    return gaps.where(F.col("orders") >= 2).select(
        "customer_id",
        "orders",
        (F.datediff("last", "first").cast("double") / (F.col("orders") - 1)).alias("mean_gap_days"),
        F.coalesce(F.col("max_gap"), F.lit(0)).cast("int").alias("max_gap_days"),
    )


def signup_to_first_order(customer_ltv: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Customers, median days from sign-up to first order (lower middle), and negatives per sign-up month."""
    joined = customer_ltv.select("customer_id", "first_order_date").join(
        staged_customers.select("customer_id", "created_at"), "customer_id"
    )
    days = joined.where(F.col("created_at").isNotNull() & F.col("first_order_date").isNotNull()).select(
        month_start("created_at").alias("signup_month"), F.datediff("first_order_date", "created_at").alias("days")
    )
    return days.groupBy("signup_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days"),
        F.count_if(F.col("days") < 0).alias("negative"),
    )


def customer_email_duplicates(staged_customers: DataFrame) -> DataFrame:
    """Emails held by two or more customer ids, with the ascending id list."""
    return (
        staged_customers.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("accounts"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
        .where(F.col("accounts") >= 2)
    )


def hot_customer_share(staged_orders: DataFrame, k: int = 20, profile: Profile = FULL) -> DataFrame:
    """The ``k`` customers with the most revenue-earning orders and their shares of orders and revenue."""
    per = (
        revenue_orders(staged_orders, profile)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY_SUM).alias("revenue"))
    )
    totals = per.agg(F.sum("orders").alias("all_orders"), F.sum("revenue").alias("all_revenue"))
    top = per.orderBy(F.col("orders").desc(), F.col("customer_id").asc_nulls_last()).limit(k)
    return with_totals(top, totals).select(
        "customer_id",
        "orders",
        (F.col("orders") / F.col("all_orders")).alias("order_share"),
        "revenue",
        F.try_divide(F.col("revenue").cast("double"), F.col("all_revenue").cast("double")).alias("revenue_share"),
    )


def rfm_scores(customer_ltv: DataFrame, as_of: str) -> DataFrame:
    """Customers scored 1 to 5 (best) by how recently, how often and for how much they bought.

    Of ``n`` customers, one with ``b`` strictly lower values scores
    ``1 + floor(5 b / n)``, so equal values score equal. That is one more than
    the number of fifths whose last value lies below the customer's own. The
    customers are numbered across range partitions to find those four values.
    """
    measures = {"recency_score": "last_order_date", "frequency_score": "total_orders", "monetary_score": "lifetime_value"}
    known = checkpointed(customer_ltv.select("customer_id", *measures.values()).dropna(subset=["last_order_date", "lifetime_value"]))
    n = known.count()
    places = [-(-j * n // 5) for j in range(1, 5)]
    scores = {}
    for name, value in measures.items():
        numbered = with_row_number(known.select(value), [F.col(value)], "i")
        limits = {r["i"]: r[value] for r in numbered.where(F.col("i").isin(places)).collect()}  # at most four rows
        scores[name] = sum(((F.col(value) > F.lit(limits[i])).cast("int") for i in places if i), F.lit(1))
    recency = F.date_diff(F.lit(as_of).cast("date"), "last_order_date").alias("recency_days")
    return known.select("customer_id", recency, "total_orders", "lifetime_value", *(s.alias(name) for name, s in scores.items()))
