"""The daily revenue mart kept current while raw order rows stream in.

Each order id's current version follows the latest-version rule over the rows
seen so far. A micro-batch looks up the stored versions of its own orders with a
join and writes those that its rows replace as a new part of the version table,
so what it writes grows with the batch, not with history. An order's last part
holds its current version. Every replacement takes the old version out of the
figures and adds the new one, so an order can move between dates or out of the
revenue statuses. The per-date figures are a table bounded by the number of days.
Both tables are written as one folder per batch, so a replayed batch rewrites its own.

With ``max_lateness_days`` set, rows that arrive more than that many days
after their order date (or without an order date) are dropped before they
are compared, and orders count by their latest version among the rows
kept. Lateness is measured per row against its own order date, so the result
does not depend on how rows are grouped into micro-batches. Versions are not
dropped by time: a restatement may move an order to a new date, and its old
version must still be taken out then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.config import FULL, Profile
from tidemart.functions.money import MONEY_SUM, per_unit
from tidemart.functions.parsing import parse_date, parse_id
from tidemart.operators.versions import keep_first, keep_latest
from tidemart.session import settings
from tidemart.streaming.replay import batch_versions, chunk_starts, run_available, write_chunk
from tidemart.streaming.versions import RAW_ORDER_PARTS, version_text

COUNTED = "struct<order_day: int, revenue: boolean, quantity: bigint, amount_cents: bigint>"
DELTA_SCHEMA = "order_day int, revenue boolean, sign int, quantity long, amount_cents long"
# A micro-batch may hold years of orders. Its tasks read small parts and deal the orders to this many at least, so that
# one task has little to sort; parts that turn out tiny are joined again. Spark needs no buffers to deal rows to 200 parts.
PART_BYTES = "16m"
LEAST_PARTS = 200
FIGURES = "order_day int, orders long, quantity long, amount_cents long, amounts long, quantities long"


def stream_inputs(raw_rows: DataFrame, profile: Profile = FULL) -> DataFrame:
    """Raw rows with their order ``key`` and, in ``counted``, the staged values the mart needs.

    Staged values follow the batch staging rules, applied row by row.
    """
    q, p, amount = F.col("quantity"), F.col("unit_price"), F.col("total_amount")
    staged_amount = F.coalesce(amount, (q * p).try_cast("decimal(18,2)")) if profile.clean else amount
    status = F.coalesce(F.upper(F.trim("order_status")), F.lit("UNKNOWN")) if profile.clean else F.upper("order_status")
    staged_qty = F.coalesce(q, F.lit(1).cast("bigint")) if profile.clean else q
    counted = F.struct(
        F.datediff(parse_date("order_date"), F.lit(dt.date(1970, 1, 1))).alias("order_day"),
        status.isin(*profile.revenue_statuses).alias("revenue"),
        staged_qty.alias("quantity"),
        (staged_amount * 100).cast("bigint").alias("amount_cents"),
    )
    return raw_rows.where(F.col("order_id").isNotNull()).select("*", parse_id("order_id").alias("key"), counted.alias("counted"))


def _version(row: str):
    """The sortable version key of the raw row in column ``row``."""
    parts = [(f"{row}.{name}", scale) for name, scale in RAW_ORDER_PARTS]
    return version_text(F.col(f"{row}._execution_date"), F.col(f"{row}._loaded_at"), parts)


def replacements(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The rows of :func:`stream_inputs` that become their order's current version, with the ``replaced`` one's values.

    ``stored`` holds earlier results of this function by ``batch``.
    """
    columns = rows.columns
    latest = keep_latest(rows, "key", [c for c in columns if c not in ("key", "counted")])
    if stored is None:
        return latest.withColumn("replaced", F.lit(None).cast(COUNTED))
    known = keep_first(stored.join(rows.select("key"), "key", "left_semi"), "key", [F.col("batch").desc()])
    pairs = latest.select("key", F.struct(*columns).alias("new")).join(known.select("key", F.struct(*columns).alias("old")), "key", "left")
    later = F.col("new._execution_date") > F.col("old._execution_date")
    return pairs.where(F.col("old").isNull() | later | (_version("new") > _version("old"))).select("new.*", F.col("old.counted").alias("replaced"))


def version_deltas(replaced: DataFrame) -> DataFrame:
    """What :func:`replacements` take out of the figures (``sign`` -1) and add to them (1)."""
    sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("replaced").alias("v")), F.struct(F.lit(1).alias("sign"), F.col("counted").alias("v")))
    return replaced.select(F.explode(sides).alias("s")).where("s.v is not null").select("s.sign", "s.v.*")


def fold_deltas(deltas: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Per-date figures after applying version deltas to the previous figures."""
    counted = F.col("revenue")
    step = deltas.where(counted).groupBy("order_day").agg(
        F.sum("sign").alias("orders"),
        F.sum(F.col("sign") * F.col("quantity")).alias("quantity"),
        F.sum(F.col("sign") * F.col("amount_cents")).alias("amount_cents"),
        F.sum(F.when(F.col("amount_cents").isNotNull(), F.col("sign")).otherwise(0)).alias("amounts"),
        F.sum(F.when(F.col("quantity").isNotNull(), F.col("sign")).otherwise(0)).alias("quantities"),
    )
    if previous is None:
        return step
    both = previous.unionByName(step)
    return both.groupBy("order_day").agg(*[F.sum(c).alias(c) for c in ("orders", "quantity", "amount_cents", "amounts", "quantities")])


def figures_to_mart(figures: DataFrame) -> DataFrame:
    """The daily revenue mart columns from folded per-date figures."""
    day = F.when(F.col("order_day").isNotNull(), F.date_add(F.lit(dt.date(1970, 1, 1)), F.col("order_day")))
    live = figures.where(F.col("orders") > 0)
    revenue = F.when(F.col("amounts") > 0, (F.col("amount_cents").cast("decimal(38,0)") / 100)).cast(MONEY_SUM)
    quantity = F.when(F.col("quantities") > 0, F.col("quantity")).cast("bigint")
    mart = live.select(
        day.alias("order_date"),
        F.col("orders").cast("bigint").alias("total_orders"),
        quantity.alias("total_quantity"),
        revenue.alias("total_revenue"),
    )
    return mart.withColumn("average_order_value", per_unit("total_revenue", "total_orders"))


class LiveRevenue:
    """A streaming daily revenue mart: source folder, checkpoint, current order versions and figures."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_lateness_days: int | None = None,
        profile: Profile = FULL,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.source = f"{self.root}/source"
        self.checkpoint = f"{self.root}/checkpoint"
        self.orders = f"{self.root}/orders"
        self.figures = f"{self.root}/figures"
        self.max_lateness_days = max_lateness_days
        self.profile = profile

    def _version(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(FIGURES).parquet(f"{self.figures}/batch={batch_id}")

    def current(self) -> DataFrame | None:
        """The per-date figures after the last processed micro-batch, or None before the first."""
        versions = batch_versions(self.spark, self.figures)
        return self._version(versions[-1]) if versions else None

    def _apply(self, rows: DataFrame, batch_id: int) -> None:
        """Store the order versions that a micro-batch replaces, then fold them into the figures."""
        schema = rows.withColumn("replaced", F.lit(None).cast(COUNTED)).schema
        stored = None
        if any(v < batch_id for v in batch_versions(self.spark, self.orders)):
            stored = self.spark.read.schema(schema).parquet(self.orders).where(F.col("batch") < batch_id)
        part = f"{self.orders}/batch={batch_id}"
        replacements(rows, stored).write.mode("overwrite").parquet(part)
        earlier = [v for v in batch_versions(self.spark, self.figures) if v < batch_id]
        previous = self._version(earlier[-1]) if earlier else None
        folded = fold_deltas(version_deltas(self.spark.read.schema(schema).parquet(part)), previous)
        folded.coalesce(1).write.mode("overwrite").parquet(f"{self.figures}/batch={batch_id}")

    def run(self, raw_schema) -> None:
        """Process every file now in the source folder, resuming from the checkpoint."""
        inputs = stream_inputs(self.spark.readStream.schema(raw_schema).parquet(self.source), self.profile)
        if self.max_lateness_days is not None:
            ordered = F.date_add(F.lit(dt.date(1970, 1, 1)), F.col("counted.order_day"))
            inputs = inputs.where(F.datediff("_execution_date", ordered) <= self.max_lateness_days)
        parts = max(LEAST_PARTS, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        small_tasks = {
            "spark.sql.files.maxPartitionBytes": PART_BYTES,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": PART_BYTES,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        }
        with settings(self.spark, small_tasks):
            run_available(inputs.writeStream.foreachBatch(self._apply), self.checkpoint)


def stream_daily_revenue(
    spark: SparkSession,
    raw_orders: DataFrame,
    root: str,
    max_lateness_days: int | None = None,
    period: str = "quarter",
    restart_every: int = 4,
) -> DataFrame:
    """Replay ``raw_orders`` in load order into a live daily revenue mart and return its final state.

    The stream is stopped and restarted from its checkpoint every
    ``restart_every`` chunks, as a scheduled job would be.
    """
    live = LiveRevenue(spark, root, max_lateness_days)
    starts = chunk_starts(raw_orders, period)
    for i, start in enumerate(starts):
        write_chunk(raw_orders, live.source, start, period)
        if (i + 1) % restart_every == 0 or i == len(starts) - 1:
            live.run(raw_orders.schema)
    figures = live.current()
    if figures is None:
        return figures_to_mart(fold_deltas(spark.createDataFrame([], DELTA_SCHEMA), None))
    return figures_to_mart(figures)
