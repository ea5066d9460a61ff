"""Clearing the personal data of customers who have been inactive for a given time.

A customer stays active while any row of theirs, in customers or orders, was loaded
after the cutoff date. So only dates up to the cutoff can hold rows to clear, and of
those only the ones where personal values are still left are written again. Rows
without a usable customer id belong to nobody known and expire by their own date.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.parsing import parse_id
from tidemart.operators.ingest import RawLayer, raw_columns
from tidemart.session import checkpointed, concurrently

# Columns that identify a person, per raw table.
PERSONAL = {
    "raw_customers": ("first_name", "last_name", "email", "phone", "address"),
    "raw_orders": ("shipping_address",),
}


def _known_customer() -> Column:
    return F.nullif(parse_id("customer_id"), F.lit(0))


def active_customers(tables: list[DataFrame], cutoff: dt.date) -> DataFrame:
    """The distinct customers with a row loaded after ``cutoff`` in any of the tables."""
    recent = [t.where(F.col("_execution_date") > F.lit(cutoff)).select(_known_customer().alias("_active")) for t in tables]
    return reduce(DataFrame.unionByName, recent).where("_active is not null").distinct()


def marked_expired(rows: DataFrame, active: DataFrame, cutoff: dt.date) -> DataFrame:
    """Rows loaded up to ``cutoff`` with a column ``_expired``."""
    old = rows.where(F.col("_execution_date") <= F.lit(cutoff)).withColumn("_customer", _known_customer())
    return old.join(active, F.col("_customer") == F.col("_active"), "left").withColumn("_expired", F.col("_active").isNull())


def expire_customers(raw: RawLayer, cutoff: dt.date) -> dict[str, list[dt.date]]:
    """Clear expired personal data in the raw layer; returns the dates written again per table.

    Doing it again writes nothing. After a stop, the next call clears what is left.
    """
    # Stored before it is joined, so that Spark can split a customer with very many rows.
    active = checkpointed(active_customers([raw.read(t) for t in PERSONAL], cutoff))

    def expire(table: str) -> list[dt.date]:
        personal = PERSONAL[table]
        left = reduce(Column.__or__, [F.col(c).isNotNull() for c in personal])
        rows = marked_expired(raw.read(table), active, cutoff)
        dates = sorted(r[0] for r in rows.where(F.col("_expired") & left).select("_execution_date").distinct().collect())
        if dates:
            cleared = {c: F.when(~F.col("_expired"), F.col(c)) for c in personal}
            rows = rows.where(F.col("_execution_date").isin(*dates)).withColumns(cleared).select(*raw_columns(table))
            # Stored first, since a lasting lake reads the dates that it replaces.
            raw.replace_dates(table, checkpointed(rows.hint("rebalance", "_execution_date")))
        return dates

    return concurrently({table: (lambda t=table: expire(t)) for table in PERSONAL})
