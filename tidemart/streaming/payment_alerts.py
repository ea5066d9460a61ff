"""Alerts for orders that stay unpaid, from orders and payments as they stream in.

Each micro-batch is reduced to one row per order and load date, and per order and
date with a payment, and added to the facts of earlier batches. The latest load
date seen is the clock: an order is due a few days after its first load, and the
batch that moves the clock past that day decides whether to report it. So the
queue of due dates is the table of first loads itself, and nothing is kept in the
memory of a worker.

Loads must arrive whole and in date order, as the daily load delivers them. A date
loaded again later counts towards payments, but raises no second alert. Every batch
writes folders named after its number, so a batch repeated after a stop writes the
same rows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.functions.parsing import parse_id
from tidemart.operators.versions import keep_first, latest_first
from tidemart.schemas import RAW_SCHEMAS
from tidemart.sources.layers import Lake
from tidemart.streaming.replay import batch_versions, chunk_starts, run_available, write_chunk

FACTS = "order_id long, day date, status string, batch long, kind string"
ALERTS = "order_id long, first_loaded date, due_on date, status string, batch long"


def order_events(raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Rows of both tables in one frame: ``kind``, parsed order id, cleaned status and the order columns."""

    def event(rows: DataFrame, kind: str, status: str) -> DataFrame:
        cleaned = F.coalesce(F.upper(F.trim(status)), F.lit("UNKNOWN"))
        return rows.withColumns({"kind": F.lit(kind), "_key": parse_id("order_id"), "_status": cleaned})

    payments = event(raw_payments, "payment", "payment_status").select("kind", "_key", "_status", "_execution_date")
    return event(raw_orders, "order", "order_status").unionByName(payments, allowMissingColumns=True)


def daily_facts(events: DataFrame) -> DataFrame:
    """One row per kind, order and load date: the order's status at the end of that load, or COMPLETED once paid.

    Rows without an order id are kept as one row per date, since they move the clock too.
    """
    paid = (F.col("kind") == "payment") & (F.col("_status") == "COMPLETED")
    order = [paid.desc(), *latest_first(RAW_SCHEMAS["raw_orders"].names)]
    rows = keep_first(events, ["kind", "_key", "_execution_date"], order)
    return rows.select(F.col("_key").alias("order_id"), F.col("_execution_date").alias("day"), F.col("_status").alias("status"), "kind")


def newly_overdue(orders: DataFrame, payments: DataFrame, days: int, after: dt.date | None, until: dt.date) -> DataFrame:
    """Orders that fell due after ``after`` and up to ``until`` without a completed payment or a cancellation.

    ``orders`` and ``payments`` are daily facts. Only the orders of recent loads
    are grouped; of older ones just the ids are read, to leave out orders that
    were first loaded before.
    """
    recent = orders if after is None else orders.where(F.col("day") > F.date_sub(F.lit(after), days))
    first = F.min("day").over(Window.partitionBy("order_id"))
    due = (
        recent.withColumn("first_loaded", first)
        .withColumn("due_on", F.date_add("first_loaded", days))
        .where((F.col("day") <= F.col("due_on")) & (F.col("due_on") <= F.lit(until)))
        .groupBy("order_id", "first_loaded", "due_on")
        .agg(F.max_by("status", "day").alias("status"))
        .where("status <> 'CANCELLED'")
    )
    if after is not None:
        known = orders.where(F.col("day") <= F.date_sub(F.lit(after), days)).select("order_id")
        due = due.join(known, "order_id", "left_anti")
    paid = payments.groupBy(F.col("order_id").alias("_paid")).agg(F.min("day").alias("_paid_on"))
    return due.join(paid, (F.col("order_id") == F.col("_paid")) & (F.col("_paid_on") <= F.col("due_on")), "left_anti")


class PaymentAlerts:
    """The alert stream of one folder: delivered loads, progress record, facts, clock and alerts."""

    def __init__(self, spark: SparkSession, root: str, days: int = 3):
        self.spark = spark
        self.days = days
        self.lake = Lake(spark, root)
        self.root = self.lake.root

    def deliver(self, raw_orders: DataFrame, raw_payments: DataFrame, start: dt.date, period: str) -> None:
        """Put the loads of one period into the stream's folders, unless an earlier run did."""
        for name, rows in (("orders", raw_orders), ("payments", raw_payments)):
            if not self.lake.has(f"source/{name}", start.isoformat()):
                write_chunk(rows, self.lake.path(f"source/{name}", start.isoformat()), start, period, mode="overwrite")

    def run(self) -> None:
        """Process all loads delivered since the last run, going on from the progress record."""
        streams = {
            name: self.spark.readStream.schema(RAW_SCHEMAS[f"raw_{name}"]).parquet(f"{self.root}/source/{name}/*")
            for name in ("orders", "payments")
        }
        events = order_events(streams["orders"], streams["payments"])
        run_available(events.writeStream.foreachBatch(self._process), f"{self.root}/checkpoint")

    def _facts(self, kind: str) -> DataFrame:
        facts = self.spark.read.schema(FACTS).parquet(f"{self.root}/facts").where((F.col("kind") == kind) & F.col("order_id").isNotNull())
        return facts if kind == "order" else facts.where("status = 'COMPLETED'")

    def _clock(self, batch: int) -> dt.date | None:
        """The latest load date up to ``batch``."""
        return self.spark.read.schema("day date").parquet(f"{self.root}/clock/batch={batch}").first()[0]

    def _process(self, events: DataFrame, batch: int) -> None:
        facts = f"{self.root}/facts/batch={batch}"
        daily_facts(events).write.mode("overwrite").partitionBy("kind").parquet(facts)
        earlier = [b for b in batch_versions(self.spark, f"{self.root}/clock") if b < batch]
        after = self._clock(earlier[-1]) if earlier else None
        latest = self.spark.read.schema("day date").parquet(facts).agg(F.greatest(F.max("day"), F.lit(after).cast("date")).alias("day"))
        latest.write.mode("overwrite").parquet(f"{self.root}/clock/batch={batch}")
        until = self._clock(batch)
        if until is not None:
            seen = F.col("batch") <= batch
            alerts = newly_overdue(self._facts("order").where(seen), self._facts("payment").where(seen), self.days, after, until)
            alerts.write.mode("overwrite").parquet(f"{self.root}/alerts/batch={batch}")

    def alerts(self) -> DataFrame:
        """All alerts so far, with the day of the first completed payment after the due date, if any came."""
        if not batch_versions(self.spark, f"{self.root}/alerts"):
            return self.spark.createDataFrame([], ALERTS).drop("batch").withColumn("paid_on", F.lit(None).cast("date"))
        alerts = self.spark.read.schema(ALERTS).parquet(f"{self.root}/alerts").drop("batch")
        late = (
            self._facts("payment").join(alerts.select("order_id", "due_on"), "order_id")
            .where(F.col("day") > F.col("due_on"))
            .groupBy("order_id")
            .agg(F.min("day").alias("paid_on"))
        )
        return alerts.join(late, "order_id", "left")


def stream_payment_alerts(
    spark: SparkSession, raw_orders: DataFrame, raw_payments: DataFrame, root: str, days: int = 3, period: str = "quarter"
) -> DataFrame:
    """Replay both tables in load order, one start of the stream per period, and return all alerts.

    Called again with the same ``root`` after a stop, it goes on with the first period not yet delivered.
    """
    stream = PaymentAlerts(spark, root, days)
    for start in chunk_starts(raw_orders.select("_execution_date").union(raw_payments.select("_execution_date")), period):
        stream.deliver(raw_orders, raw_payments, start, period)
        stream.run()
    return stream.alerts()
