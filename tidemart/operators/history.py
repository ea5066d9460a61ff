"""Customer history: the periods during which a customer's contact details held, from every load.

Staging keeps only a customer's current row. The raw layer keeps every load,
so the history of email, phone, address and country can be rebuilt: one
version per customer and execution date (the latest-version rule within the
date), then a new period wherever the normalised details differ from the
previous load's. Each customer's window runs over at most one row per
execution date, however many rows share its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.parsing import parse_id
from tidemart.operators.versions import keep_first, latest_first

TRACKED = ["email", "phone", "address", "country"]


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """``customer_id, valid_from, valid_to, email, phone, address, country, is_current``.

    ``valid_to`` is the execution date of the next change (exclusive), null for
    the current period. Details are normalised as staging does: email trimmed
    and lower-cased, country trimmed and upper-cased with ``UNKNOWN`` for null.
    """
    raw_columns = raw_customers.columns
    keyed = raw_customers.where(F.col("customer_id").isNotNull()).withColumn("_key", parse_id("customer_id"))
    daily = keep_first(keyed, ["_key", "_execution_date"], latest_first(raw_columns)).select(
        F.col("_key").alias("customer_id"),
        "_execution_date",
        F.lower(F.trim("email")).alias("email"),
        "phone",
        "address",
        F.coalesce(F.upper(F.trim("country")), F.lit("UNKNOWN")).alias("country"),
    )
    by_load = Window.partitionBy("customer_id").orderBy("_execution_date")
    details = F.struct(*TRACKED)
    flagged = daily.withColumn("_previous", F.lag(details).over(by_load))
    starts = flagged.where(F.col("_previous").isNull() | ~details.eqNullSafe(F.col("_previous"))).drop("_previous")
    return starts.select(
        "customer_id",
        F.col("_execution_date").alias("valid_from"),
        F.lead("_execution_date").over(by_load).alias("valid_to"),
        *TRACKED,
    ).withColumn("is_current", F.col("valid_to").isNull())
