"""Order figures for every mix of country, category and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.config import FULL, Profile
from tidemart.functions.money import MONEY_SUM, per_unit
from tidemart.functions.parsing import month_start
from tidemart.operators.staging import revenue_orders

SPLITS = ("country", "category", "month")


def _marked_firsts(per_customer: DataFrame) -> DataFrame:
    """Mark the rows that are a customer's first overall, in a category and in a month."""
    firsts = {"_overall": ([], ["category", "month"]), "_per_category": (["category"], ["month"]), "_per_month": (["month"], ["category"])}
    for name, (within, order) in firsts.items():
        rank = F.row_number().over(Window.partitionBy("customer_id", *within).orderBy(*order))
        per_customer = per_customer.withColumn(name, rank == 1)
    return per_customer


def kpi_cube(staged_orders: DataFrame, staged_customers: DataFrame, staged_products: DataFrame, profile: Profile = FULL) -> DataFrame:
    """Orders, distinct customers and revenue at all eight levels, from the grand total to all three columns.

    ``by_country``, ``by_category`` and ``by_month`` tell which columns a level
    splits by; the others are null there. Unknown countries and categories are
    UNKNOWN. Orders are summed per customer, product and month before the joins,
    so one customer with very many orders brings few rows. A customer has one
    country, so distinct customers add up over countries. Over categories and
    months each counts in the first row that holds them, and the levels are then
    added up from one row per combination instead of eight copies of all customers.
    """
    bought = (
        revenue_orders(staged_orders, profile)
        .groupBy("customer_id", "product_id", month_start("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_revenue"))
    )
    described = (
        bought.join(staged_products.select("product_id", "category"), "product_id", "left")
        .join(staged_customers.select("customer_id", "country"), "customer_id", "left")
        .withColumns({c: F.coalesce(c, F.lit("UNKNOWN")) for c in ("country", "category")})
    )
    per_customer = described.groupBy("customer_id", *SPLITS).agg(F.sum("_orders").alias("_orders"), F.sum("_revenue").alias("_revenue"))
    cells = _marked_firsts(per_customer).groupBy(*SPLITS).agg(
        F.sum("_orders").alias("_orders"),
        F.sum("_revenue").alias("_revenue"),
        F.count("customer_id").alias("_per_category_and_month"),
        *[F.count(F.when(F.col(c), F.col("customer_id"))).alias(c) for c in ("_per_category", "_per_month", "_overall")],
    )
    category, month = F.grouping("category") == 0, F.grouping("month") == 0
    customers = (
        F.when(category & month, F.sum("_per_category_and_month"))
        .when(category, F.sum("_per_category"))
        .when(month, F.sum("_per_month"))
        .otherwise(F.sum("_overall"))
    )
    levels = cells.cube(*SPLITS).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in SPLITS],
        F.sum("_orders").alias("orders"),
        customers.alias("customers"),
        F.sum("_revenue").cast(MONEY_SUM).alias("revenue"),
    )
    return levels.select(
        *[f"by_{c}" for c in SPLITS], *SPLITS, "orders", "customers", "revenue", per_unit("revenue", "orders").alias("average_order_value")
    )
