"""Revenue and catalogue analytics over the staged tables.

Order-level inputs are aggregated to the key the dimension is joined on
(product, or customer and month) before the join, so hot products or
customers are collapsed by map-side partial aggregation and the join sees
one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.config import FULL, Profile
from tidemart.functions.money import MONEY_SUM, MONEY_WIDE, per_unit, percent_half_up
from tidemart.functions.parsing import month_start
from tidemart.operators.staging import revenue_orders


def revenue_monthly(staged_orders: DataFrame, profile: Profile = FULL) -> DataFrame:
    """Orders, quantity, revenue and average order value per month of order date."""
    monthly = (
        revenue_orders(staged_orders, profile)
        .where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("total_amount").cast(MONEY_SUM).alias("total_revenue"),
        )
    )
    return monthly.withColumn("average_order_value", per_unit("total_revenue", "total_orders"))


def revenue_running_total(revenue_daily: DataFrame) -> DataFrame:
    """Cumulative revenue by order date over the daily mart (null-date row left out).

    The daily mart holds one row per calendar day, so the ordered window runs
    over a table bounded by the number of days, not by order volume.
    """
    days = revenue_daily.where(F.col("order_date").isNotNull()).select("order_date", "total_revenue")
    running = F.sum(F.coalesce(F.col("total_revenue"), F.lit(0))).over(
        Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return days.withColumn("cumulative_revenue", running.cast(MONEY_WIDE))


def revenue_7day_average(revenue_daily: DataFrame) -> DataFrame:
    """Trailing seven-day revenue per calendar day, days without orders counted as 0.

    Each day's revenue is sent to the seven days it counts towards and summed
    there, a shuffle keyed by day instead of one ordered window.
    """
    days = revenue_daily.where(F.col("order_date").isNotNull()).select(
        "order_date", F.coalesce("total_revenue", F.lit(0).cast(MONEY_SUM)).alias("revenue")
    )
    bounds = days.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    spread = days.select(
        F.explode(F.sequence(F.col("order_date"), F.date_add("order_date", 6))).alias("day"), "revenue"
    )
    window_sums = spread.groupBy("day").agg(F.sum("revenue").alias("revenue_7d"))
    daily = days.select(F.col("order_date").alias("day"), "revenue")
    out = (
        calendar.join(daily, "day", "left")
        .join(window_sums, "day", "left")
        .select(
            "day",
            F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
            F.coalesce("revenue_7d", F.lit(0)).cast(MONEY_WIDE).alias("revenue_7d"),
        )
    )
    return out.withColumn("avg_7d", per_unit("revenue_7d", F.lit(7), MONEY_WIDE))


def _product_month(staged_orders: DataFrame, profile: Profile) -> DataFrame:
    return (
        revenue_orders(staged_orders, profile)
        .where(F.col("order_date").isNotNull())
        .groupBy("product_id", month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("quantity").alias("quantity"),
            F.sum("total_amount").alias("revenue"),
        )
    )


def revenue_by_category_month(staged_orders: DataFrame, staged_products: DataFrame, profile: Profile = FULL) -> DataFrame:
    """Orders, quantity and revenue per staged category and month; unknown products left out."""
    per = _product_month(staged_orders, profile).join(staged_products.select("product_id", "category"), "product_id")
    return per.groupBy("category", "month").agg(
        F.sum("orders").alias("orders"),
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    )


def revenue_by_country_month(staged_orders: DataFrame, staged_customers: DataFrame, profile: Profile = FULL) -> DataFrame:
    """Orders, active customers and revenue per customer country and month; unknown customers left out."""
    per_customer = (
        revenue_orders(staged_orders, profile)
        .where(F.col("order_date").isNotNull())
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    )
    per = per_customer.join(staged_customers.select("customer_id", "country"), "customer_id")
    return per.groupBy("country", "month").agg(
        F.sum("orders").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    )


def _product_totals(staged_orders: DataFrame, profile: Profile) -> DataFrame:
    """Per product: all units and revenue, and units and revenue of orders with a known amount."""
    has_amount = F.col("total_amount").isNotNull()
    return (
        revenue_orders(staged_orders, profile)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("total_amount").alias("revenue"),
            F.sum(F.when(has_amount, F.col("quantity"))).alias("priced_quantity"),
            F.count_if(has_amount).alias("priced_orders"),
        )
    )


def supplier_performance(staged_orders: DataFrame, staged_products: DataFrame, profile: Profile = FULL) -> DataFrame:
    """Products sold, units, revenue and gross margin per supplier (null supplier its own group).

    Gross margin is revenue minus units times staged cost, over orders with a
    known amount; cost is per product, so it is applied after the per-product sums.
    """
    per = _product_totals(staged_orders, profile).join(staged_products.select("product_id", "supplier", "cost"), "product_id")
    cogs = F.col("priced_quantity").cast("decimal(20,0)") * F.col("cost")
    return per.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("products_sold"),
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.when(
            F.sum("priced_orders") > 0,
            F.coalesce(F.sum("revenue"), F.lit(0)) - F.coalesce(F.sum(cogs), F.lit(0)),
        ).cast(MONEY_WIDE).alias("gross_margin"),
    )


def gross_margin_by_category(staged_orders: DataFrame, staged_products: DataFrame, profile: Profile = FULL) -> DataFrame:
    """Revenue, cost of goods, margin and margin percentage per category and subcategory."""
    per = (
        _product_totals(staged_orders, profile)
        .where(F.col("priced_orders") > 0)
        .join(staged_products.select("product_id", "category", "subcategory", "cost"), "product_id")
    )
    cogs = F.col("priced_quantity").cast("decimal(20,0)") * F.col("cost")
    grouped = per.groupBy("category", "subcategory").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum(cogs).cast(MONEY_WIDE).alias("cogs")
    )
    margin = (F.col("revenue") - F.col("cogs")).cast(MONEY_WIDE)
    pct = F.when(F.col("revenue") != 0, percent_half_up(margin, F.col("revenue"), MONEY_WIDE))
    return grouped.select("category", "subcategory", "revenue", "cogs", margin.alias("margin"), pct.alias("margin_pct"))


def stock_value_by_category(staged_products: DataFrame) -> DataFrame:
    """Units on hand, stock value at cost and at price, and out-of-stock products per category."""
    units = F.col("stock_quantity").cast("decimal(20,0)")
    return staged_products.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("stock_quantity").alias("units"),
        F.sum(units * F.col("cost")).cast(MONEY_WIDE).alias("value_at_cost"),
        F.sum(units * F.col("price")).cast(MONEY_WIDE).alias("value_at_price"),
        F.count_if(F.col("stock_quantity") == 0).alias("out_of_stock"),
    )


def top_products_per_category(staged_orders: DataFrame, staged_products: DataFrame, k: int = 5, profile: Profile = FULL) -> DataFrame:
    """The ``k`` highest-revenue products of each staged category (null revenue last, lower id first)."""
    per = (
        revenue_orders(staged_orders, profile)
        .groupBy("product_id")
        .agg(F.sum("total_amount").cast(MONEY_SUM).alias("revenue"), F.sum("quantity").alias("quantity"))
        .join(staged_products.select("product_id", "product_name", "category"), "product_id")
    )
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last())
    )
    return (
        per.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "revenue", "quantity")
    )


def products_never_sold(staged_orders: DataFrame, staged_products: DataFrame, profile: Profile = FULL) -> DataFrame:
    """Staged products with no revenue-earning order, with their stock and price."""
    sold = revenue_orders(staged_orders, profile).select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return staged_products.join(sold, "product_id", "left_anti").select(
        "product_id", "product_name", "category", "stock_quantity", "price"
    )


def status_mix_daily(staged_orders: DataFrame) -> DataFrame:
    """Staged orders and amount per order date and staged status."""
    return staged_orders.groupBy("order_date", "order_status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY_SUM).alias("amount")
    )


def orphan_orders(staged_orders: DataFrame, staged_customers: DataFrame, staged_products: DataFrame, profile: Profile = FULL) -> DataFrame:
    """Staged orders whose customer or product is null or unknown, which joined marts drop."""
    known_c = staged_customers.select("customer_id", F.lit(True).alias("_c"))
    known_p = staged_products.select("product_id", F.lit(True).alias("_p"))
    flagged = staged_orders.join(known_c, "customer_id", "left").join(known_p, "product_id", "left")
    no_c, no_p = F.col("_c").isNull(), F.col("_p").isNull()
    missing = F.when(no_c & no_p, "both").when(no_c, "customer").when(no_p, "product")
    return flagged.where(no_c | no_p).select(
        "order_id",
        "customer_id",
        "product_id",
        missing.alias("missing"),
        F.col("order_status").isin(*profile.revenue_statuses).alias("revenue_status"),
        "total_amount",
    )


def mart_consistency(revenue_daily: DataFrame, customer_ltv: DataFrame, product_revenue: DataFrame) -> DataFrame:
    """Revenue totals of the three marts and the revenue the joined marts lose to unknown keys."""
    wide = MONEY_WIDE
    daily = revenue_daily.agg(F.sum("total_revenue").cast(wide).alias("v")).select(F.lit("daily").alias("k"), "v")
    ltv = customer_ltv.agg(F.sum("lifetime_value").cast(wide).alias("v")).select(F.lit("ltv").alias("k"), "v")
    prod = product_revenue.agg(F.sum("total_revenue").cast(wide).alias("v")).select(F.lit("product").alias("k"), "v")
    merged = daily.unionByName(ltv).unionByName(prod).coalesce(1)
    zero = F.lit(0).cast(wide)

    def pick(k):
        return F.coalesce(F.max(F.when(F.col("k") == k, F.col("v"))), zero)

    totals = merged.agg(pick("daily").alias("daily_revenue"), pick("ltv").alias("ltv_revenue"), pick("product").alias("product_revenue"))
    return totals.select(
        "daily_revenue",
        "ltv_revenue",
        "product_revenue",
        (F.col("daily_revenue") - F.col("ltv_revenue")).cast(wide).alias("orphan_customer_revenue"),
        (F.col("daily_revenue") - F.col("product_revenue")).cast(wide).alias("orphan_product_revenue"),
    )


def restock_list(staged_orders: DataFrame, staged_products: DataFrame, as_of: str, days: int = 28, profile: Profile = FULL) -> DataFrame:
    """Products with less stock than the last ``days`` days sold, and how much is missing."""
    last = F.lit(as_of).cast("date")
    sold = (
        revenue_orders(staged_orders, profile)
        .where(F.col("order_date").between(F.date_sub(last, days - 1), last))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"))
        .where("units_sold > 0")
    )
    return (
        staged_products.join(sold, "product_id")
        .where("stock_quantity < units_sold")
        .select("product_id", "product_name", "supplier", "stock_quantity", "units_sold", F.expr("units_sold - stock_quantity").alias("shortfall"))
    )
