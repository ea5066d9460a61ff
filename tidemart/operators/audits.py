"""Audits of the raw layer: load history, repeats, id parsing, versions and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.money import MONEY_SUM
from tidemart.functions.parsing import id_is_clean, id_is_junk, parse_date, parse_id
from tidemart.operators.frames import with_group_rank, with_totals
from tidemart.operators.versions import earliest_first, keep_first, latest_first
from tidemart.schemas import RAW_KEYS

# Id columns of each raw table, in table order.
RAW_ID_COLUMNS = {
    "raw_orders": ["order_id", "customer_id", "product_id"],
    "raw_customers": ["customer_id"],
    "raw_products": ["product_id"],
    "raw_payments": ["payment_id", "order_id"],
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def normalised_status(c: str = "order_status"):
    """Status trimmed of spaces and upper-cased, null as ``UNKNOWN``."""
    return F.coalesce(F.upper(F.trim(c)), F.lit("UNKNOWN"))


def raw_partition_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, null keys, source files and load-time span per raw table and execution date."""
    frames = []
    for name, df in raw.items():
        key = RAW_KEYS[name]
        frames.append(
            df.groupBy(F.col("_execution_date").alias("execution_date"))
            .agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col(key).isNull()).alias("null_key_rows"),
                F.count_distinct("_source_file").alias("source_files"),
                F.min("_loaded_at").alias("first_loaded_at"),
                F.max("_loaded_at").alias("last_loaded_at"),
            )
            .select(F.lit(name).alias("table_name"), "*")
        )
    return _union(frames)


def duplicate_row_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Exact repeats, keys on several distinct rows, and keys loaded before, per table and execution date.

    Exact repeats collapse in one aggregation over all columns (nulls compare
    equal there); key counts then run over the distinct rows reduced to one
    row per date and key, so the earliest date of a key is a window over at
    most one row per execution date.
    """
    frames = []
    for name, df in raw.items():
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_date = distinct_rows.groupBy("_execution_date").agg(
            F.sum("copies").alias("rows"), (F.sum("copies") - F.count(F.lit(1))).alias("exact_repeats")
        )
        keyed = (
            distinct_rows.select("_execution_date", parse_id(RAW_KEYS[name]).alias("key"))
            .where(F.col("key").isNotNull())
            .groupBy("_execution_date", "key")
            .agg(F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("first_date", F.min("_execution_date").over(Window.partitionBy("key")))
        )
        key_stats = keyed.groupBy("_execution_date").agg(
            F.count_if(F.col("distinct_rows") > 1).alias("repeated_keys"),
            F.count_if(F.col("first_date") < F.col("_execution_date")).alias("keys_seen_earlier"),
        )
        frames.append(
            per_date.join(key_stats, "_execution_date", "left").select(
                F.lit(name).alias("table_name"),
                F.col("_execution_date").alias("execution_date"),
                F.col("rows").cast("bigint"),
                F.col("exact_repeats").cast("bigint"),
                F.coalesce("repeated_keys", F.lit(0)).cast("bigint").alias("repeated_keys"),
                F.coalesce("keys_seen_earlier", F.lit(0)).cast("bigint").alias("keys_seen_earlier"),
            )
        )
    return _union(frames)


def parse_raw_ids(raw: dict[str, DataFrame]) -> DataFrame:
    """How each distinct raw id text parses: key, whether canonical, whether junk, and occurrences."""
    frames = []
    for name, columns in RAW_ID_COLUMNS.items():
        df = raw[name]
        pairs = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text")) for c in columns])
        )
        texts = (
            df.select(pairs.alias("p"))
            .select("p.*")
            .where(F.col("raw_text").isNotNull())
            .groupBy("column_name", "raw_text")
            .agg(F.count(F.lit(1)).alias("occurrences"))
        )
        frames.append(
            texts.select(
                F.lit(name).alias("table_name"),
                "column_name",
                "raw_text",
                parse_id("raw_text").alias("parsed_id"),
                id_is_clean("raw_text").alias("clean"),
                id_is_junk("raw_text").alias("junk"),
                "occurrences",
            )
        )
    return _union(frames)


def _distinct_order_rows(raw_orders: DataFrame) -> DataFrame:
    rows = raw_orders.where(F.col("order_id").isNotNull())
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).withColumn("key", parse_id("order_id"))


def raw_order_versions(raw_orders: DataFrame) -> DataFrame:
    """Every distinct loaded version of each order, ranked by the latest-version rule (1 survives).

    The rank within an order id is computed without gathering an id's rows in
    one task (see :func:`with_group_rank`), since junk ids all share key 0.
    """
    raw_columns = raw_orders.columns
    versions = _distinct_order_rows(raw_orders).withColumn("_status", normalised_status())
    ranked = with_group_rank(
        versions,
        "key",
        latest_first(raw_columns),
        "version_rank",
        extra=[F.min_by("_status", "_i").alias("_survivor_status")],
    )
    return ranked.select(
        F.col("key").alias("order_id"),
        F.col("order_id").alias("raw_order_id"),
        "_execution_date",
        "_loaded_at",
        "order_status",
        "quantity",
        "total_amount",
        F.col("version_rank").cast("int"),
        F.col("_group_rows").cast("int").alias("versions"),
        "copies",
        (F.col("_status") != F.col("_survivor_status")).alias("status_changed"),
    )


def order_restatements(raw_orders: DataFrame) -> DataFrame:
    """Orders loaded as two or more distinct rows: first and surviving status, load span, amount change."""
    raw_columns = raw_orders.columns
    versions = _distinct_order_rows(raw_orders).drop("copies").withColumn("_status", normalised_status())
    stats = versions.groupBy("key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("_execution_date").alias("first_execution_date"),
        F.max("_execution_date").alias("last_execution_date"),
        (F.count_distinct("total_amount") > 1).alias("amount_changed"),
    ).where(F.col("versions") >= 2)
    last = keep_first(versions, "key", latest_first(raw_columns)).select("key", F.col("_status").alias("last_status"))
    first = keep_first(versions, "key", earliest_first(raw_columns)).select("key", F.col("_status").alias("first_status"))
    return stats.join(first, "key").join(last, "key").select(
        F.col("key").alias("order_id"),
        "versions",
        "first_status",
        "last_status",
        "first_execution_date",
        "last_execution_date",
        "amount_changed",
    )


def late_arriving_orders(raw_orders: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Orders per lateness in days (first load minus earliest order date) and their revenue share."""
    dated = raw_orders.where(F.col("order_id").isNotNull()).select(
        parse_id("order_id").alias("order_id"), "_execution_date", parse_date("order_date").alias("d")
    ).where(F.col("d").isNotNull())
    per_order = dated.groupBy("order_id").agg(
        F.datediff(F.min("_execution_date"), F.min("d")).alias("lateness_days")
    )
    with_amount = per_order.join(staged_orders.select("order_id", "total_amount"), "order_id", "left")
    per_lateness = with_amount.groupBy("lateness_days").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY_SUM).alias("revenue")
    )
    total = per_lateness.agg(F.sum("revenue").alias("all_revenue"))
    return with_totals(per_lateness, total).select(
        F.col("lateness_days").cast("int"),
        "orders",
        F.try_divide(F.col("revenue").cast("double"), F.col("all_revenue").cast("double")).alias("revenue_share"),
    )


def load_volume_check(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows loaded per table and calendar day against the median of the 28 days before.

    Days without a load count as 0. The window runs over one row per day.
    """
    loads = _union([df.groupBy(F.col("_execution_date").alias("day")).count().select(F.lit(name).alias("table_name"), "*") for name, df in raw.items()])
    calendar = loads.groupBy("table_name").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    daily = calendar.join(loads, ["table_name", "day"], "left").select("table_name", "day", F.coalesce("count", F.lit(0)).alias("row_count"))
    before = F.sort_array(F.collect_list("row_count").over(Window.partitionBy("table_name").orderBy("day").rowsBetween(-28, -1)))
    judged = (
        daily.withColumn("before", before)
        .where(F.size("before") == 28)
        .withColumn("usual", F.expr("(before[13] + before[14]) / 2D"))
        .withColumn("ratio", F.expr("try_divide(row_count, usual)"))
    )
    problem = F.expr("case when row_count = 0 and usual > 0 then 'missing' when ratio < 0.5D then 'low' when ratio > 2D then 'high' end")
    return judged.select("table_name", "day", "row_count", "usual", "ratio", problem.alias("problem"))
