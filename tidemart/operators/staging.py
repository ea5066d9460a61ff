"""Staging: clean, type and deduplicate each raw table into one row per key.

Every rule reads the raw value, never the output of another rule, so each
table is one projection over the surviving raw row. The ``full`` profile
trims text and fills null defaults; the ``basic`` profile only types ids and
dates and upper- or lower-cases codes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.config import FULL, Profile
from tidemart.functions.money import MONEY, percent_half_up
from tidemart.functions.parsing import parse_date, parse_id
from tidemart.operators.versions import keep_latest


def _current_rows(raw: DataFrame, key: str) -> DataFrame:
    """Raw rows with a key, reduced to the current version of each parsed key."""
    raw_columns = raw.columns
    keyed = raw.where(F.col(key).isNotNull()).withColumn("_key", parse_id(key))
    return keep_latest(keyed, "_key", raw_columns)


def stage_orders(raw_orders: DataFrame, profile: Profile = FULL) -> DataFrame:
    """``stg_orders``: one current row per parsed ``order_id``."""
    return typed_orders(_current_rows(raw_orders, "order_id"), profile)


def typed_orders(keyed_rows: DataFrame, profile: Profile = FULL, extra: Sequence[str] = ()) -> DataFrame:
    """Raw order rows with their parsed id in ``_key``, cleaned and typed as staged orders, with any ``extra`` columns."""
    q, p, amount = F.col("quantity"), F.col("unit_price"), F.col("total_amount")
    status = F.col("order_status")
    if profile.clean:
        quantity = F.coalesce(q, F.lit(1).cast("bigint"))
        unit_price = F.coalesce(p, F.lit(0).cast(MONEY))
        total = F.coalesce(amount, (q * p).try_cast(MONEY))
        status = F.coalesce(F.upper(F.trim(status)), F.lit("UNKNOWN"))
        address = F.trim("shipping_address")
    else:
        quantity, unit_price, total = q, p, amount
        status = F.upper(status)
        address = F.col("shipping_address")
    return keyed_rows.select(
        F.col("_key").alias("order_id"),
        parse_id("customer_id").alias("customer_id"),
        parse_id("product_id").alias("product_id"),
        quantity.cast("bigint").alias("quantity"),
        unit_price.cast(MONEY).alias("unit_price"),
        total.cast(MONEY).alias("total_amount"),
        parse_date("order_date").alias("order_date"),
        status.alias("order_status"),
        address.alias("shipping_address"),
        "_loaded_at",
        "_execution_date",
        *extra,
    )


def stage_customers(raw_customers: DataFrame, profile: Profile = FULL) -> DataFrame:
    """``stg_customers``: one current row per parsed ``customer_id``.

    Two ids with the same email stay two rows.
    """
    r = _current_rows(raw_customers, "customer_id")
    if profile.clean:
        first, last = F.trim("first_name"), F.trim("last_name")
        email = F.lower(F.trim("email"))
        country = F.coalesce(F.upper(F.trim("country")), F.lit("UNKNOWN"))
    else:
        first, last = F.col("first_name"), F.col("last_name")
        email = F.lower("email")
        country = F.upper("country")
    return r.select(
        F.col("_key").alias("customer_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.concat(first, F.lit(" "), last).alias("full_name"),
        email.alias("email"),
        "phone",
        "address",
        "city",
        country.alias("country"),
        parse_date("created_at").alias("created_at"),
        "_loaded_at",
        "_execution_date",
    )


def stage_products(raw_products: DataFrame, profile: Profile = FULL) -> DataFrame:
    """``stg_products``: one current row per parsed ``product_id``, with margins.

    ``margin_pct`` is ``(price - cost) / price * 100`` to cents when the raw
    price is above 0 (null when the raw cost is null) and 0 otherwise.
    """
    r = _current_rows(raw_products, "product_id")
    price, cost = F.col("price"), F.col("cost")
    zero = F.lit(0).cast(MONEY)
    pct = F.when(price > 0, percent_half_up(price - cost, price)).otherwise(zero)
    if profile.clean:
        texts = [F.trim(c).alias(c) for c in ("product_name", "category", "subcategory")]
        staged_price, staged_cost = F.coalesce(price, zero), F.coalesce(cost, zero)
        margin = staged_price - staged_cost
        stock = F.coalesce(F.col("stock_quantity"), F.lit(0).cast("bigint"))
    else:
        texts = [F.col(c) for c in ("product_name", "category", "subcategory")]
        staged_price, staged_cost = price, cost
        margin = price - cost
        stock = F.col("stock_quantity")
    return r.select(
        F.col("_key").alias("product_id"),
        *texts,
        staged_price.cast(MONEY).alias("price"),
        staged_cost.cast(MONEY).alias("cost"),
        margin.try_cast(MONEY).alias("margin"),
        pct.alias("margin_pct"),
        stock.cast("bigint").alias("stock_quantity"),
        "supplier",
        "_loaded_at",
        "_execution_date",
    )


def stage_payments(raw_payments: DataFrame, profile: Profile = FULL) -> DataFrame:
    """``stg_payments``: one current row per parsed ``payment_id``.

    An order may have several payments; payments of unknown orders stay.
    """
    r = _current_rows(raw_payments, "payment_id")
    if profile.clean:
        method = F.upper(F.trim("payment_method"))
        amount = F.coalesce(F.col("payment_amount"), F.lit(0).cast(MONEY))
        status = F.coalesce(F.upper(F.trim("payment_status")), F.lit("PENDING"))
    else:
        method = F.upper("payment_method")
        amount = F.col("payment_amount")
        status = F.upper("payment_status")
    return r.select(
        F.col("_key").alias("payment_id"),
        parse_id("order_id").alias("order_id"),
        method.alias("payment_method"),
        amount.cast(MONEY).alias("payment_amount"),
        parse_date("payment_date").alias("payment_date"),
        status.alias("payment_status"),
        "_loaded_at",
        "_execution_date",
    )


def revenue_orders(staged_orders: DataFrame, profile: Profile = FULL) -> DataFrame:
    """Staged orders whose status earns revenue under ``profile``."""
    return staged_orders.where(F.col("order_status").isin(*profile.revenue_statuses))


def restage_orders(
    staged_before: DataFrame, raw_after: DataFrame, touched_keys: DataFrame, profile: Profile = FULL
) -> DataFrame:
    """``stg_orders`` after a load, restaging only the order ids the load touched.

    ``touched_keys`` holds the parsed order ids of every raw row the load
    removed (the old rows of the reloaded dates) or added. Only those ids are
    deduplicated again, from all their remaining raw rows; every other staged
    row is kept as it was. An id whose rows all went away drops out. The
    result equals restaging all raw history, while the sort-heavy
    deduplication runs over the touched ids only.
    """
    keys = touched_keys.select(F.col("order_id").alias("_touched")).where(F.col("_touched").isNotNull()).distinct()
    affected_rows = (
        raw_after.where(F.col("order_id").isNotNull())
        .join(keys, parse_id("order_id") == F.col("_touched"), "left_semi")
    )
    restaged = stage_orders(affected_rows, profile)
    kept = staged_before.join(keys, staged_before["order_id"] == keys["_touched"], "left_anti")
    return kept.unionByName(restaged)
