"""One sortable text key per raw order row, ordered by the latest-version rule.

The rule compares the execution date and load time (later wins), then the raw
values in table order (smaller wins, null loses). Each part is encoded so that
plain text order follows the rule and the parts concatenate without
ambiguity. Dates and times are fixed-width digits. Text is its UTF-8 bytes in
hexadecimal with every digit inverted, closed by ``G``, which sorts above every
hexadecimal digit. Numbers are ``#`` and fixed-width digits of a large bound
minus the value. Null is ``!``, which sorts below both. The greatest key is the
current version, and ascending order is the order in which loads apply.

Comparing keys needs one text comparison, so stream state can be merged with
vectorised pandas operations instead of row-by-row Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Raw order columns after the lineage, in table order, with the decimal scale of numeric ones.
RAW_ORDER_PARTS = [
    ("order_id", None), ("customer_id", None), ("product_id", None), ("quantity", 0), ("unit_price", 2),
    ("total_amount", 2), ("order_date", None), ("order_status", None), ("shipping_address", None),
    ("_source_file", None),
]
_EPOCH = dt.date(1970, 1, 1)
_NUMBER_BOUND = 10**20


def _text_part(c: Column) -> Column:
    inverted = F.translate(F.hex(F.encode(c, "UTF-8")), "0123456789ABCDEF", "FEDCBA9876543210")
    return F.when(c.isNull(), F.lit("!")).otherwise(F.concat(inverted, F.lit("G")))


def _number_part(c: Column, scale: int) -> Column:
    units = (c * F.lit(10**scale)).cast("decimal(38,0)")
    flipped = (F.lit(str(_NUMBER_BOUND)).cast("decimal(38,0)") - units).cast("string")
    return F.when(c.isNull(), F.lit("!")).otherwise(F.concat(F.lit("#"), F.lpad(flipped, 21, "0")))


def version_text(execution_date: Column, loaded_at: Column, parts: list[tuple[str, int | None]] = RAW_ORDER_PARTS) -> Column:
    """The sortable version key of a raw row (see module doc)."""
    day = F.lpad((F.datediff(execution_date, F.lit(_EPOCH)) + F.lit(1_000_000)).cast("string"), 8, "0")
    micros = F.lpad((F.unix_micros(loaded_at) + F.lit(10**17)).cast("string"), 19, "0")
    encoded = [_text_part(F.col(name)) if scale is None else _number_part(F.col(name), scale) for name, scale in parts]
    return F.concat(day, micros, *encoded)


def with_version_text(raw_orders: DataFrame, name: str = "vkey") -> DataFrame:
    return raw_orders.withColumn(name, version_text(F.col("_execution_date"), F.col("_loaded_at")))


def state_buckets(raw_orders: DataFrame, keys_per_bucket: int = 50_000, minimum: int = 64) -> int:
    """Hash buckets for keyed stream state: a power of two giving about ``keys_per_bucket`` order ids each.

    The count of distinct order ids is a HyperLogLog estimate (one pass). The
    bucket count is fixed when a stream first starts, because it keys the
    stored state, so it is sized from the history the stream replays.
    """
    ids = raw_orders.agg(F.approx_count_distinct("order_id").alias("n")).first().n or 0
    buckets = minimum
    while buckets * keys_per_bucket < ids:
        buckets *= 2
    return buckets
