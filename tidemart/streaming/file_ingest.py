"""Incremental ingest of landed order files with a file stream.

Deliveries land as new files (one folder per arrival), which a manifest lists.
The stream follows the manifest, so that no start has to list all files landed
so far. It reads each new file whole, validates it and appends the rows of valid
files to the incremental raw table; invalid files are listed with their reason. Progress
is recorded in the checkpoint, so a restarted stream skips files it already
processed, and each micro-batch overwrites its own batch folder, so a batch
replayed after a failure does not append twice. The table lives apart from
the raw layer's date partitions, which reloads overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.session import checkpointed
from tidemart.sources import landing
from tidemart.streaming.replay import run_available

ROWS = (
    "order_id string, customer_id string, product_id string, quantity bigint, unit_price decimal(18,2), "
    "total_amount decimal(18,2), order_date string, order_status string, shipping_address string, "
    "_source_file string, _execution_date date"
)
REJECTS = "path string, valid boolean, reason string, records bigint"


class OrderFileStream:
    """Landing folder, checkpoint, appended rows and rejected files of the order file stream."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landing = f"{self.root}/landing"
        self.manifest = f"{self.root}/manifest"
        self.checkpoint = f"{self.root}/checkpoint"
        self.rows_path = f"{self.root}/rows"
        self.rejects_path = f"{self.root}/rejects"

    def _process(self, landed: DataFrame, batch_id: int) -> None:
        files = landed.select("path").repartition(4 * self.spark.sparkContext.defaultParallelism)
        records = checkpointed(landing.with_delivery(files.mapInPandas(landing.read_files(self.landing), landing.RECORD_SCHEMA), landed))
        verdicts = landing.validate_records(records)
        valid = verdicts.where("valid").select("path")
        rows = landing.bind_entity(records.join(valid, "path", "left_semi"), "orders")
        rows.write.mode("overwrite").parquet(f"{self.rows_path}/batch={batch_id}")
        verdicts.where(~F.col("valid")).write.mode("overwrite").parquet(f"{self.rejects_path}/batch={batch_id}")

    def land(self, deliveries: DataFrame) -> None:
        """Write order deliveries into the landing folder, each as its own new file; those that landed before are skipped."""
        self.spark.createDataFrame([], landing.MANIFEST_SCHEMA).write.mode("ignore").parquet(self.manifest)
        landed = self.spark.read.schema(landing.MANIFEST_SCHEMA).parquet(self.manifest)
        new = deliveries.join(landed.select("file_name", "arrived_at"), ["file_name", "arrived_at"], "left_anti")
        landing.land_deliveries(new, self.landing).write.mode("append").parquet(self.manifest)

    def run(self) -> None:
        landed = self.spark.readStream.schema(landing.MANIFEST_SCHEMA).parquet(self.manifest)
        run_available(landed.writeStream.foreachBatch(self._process), self.checkpoint)

    def rows(self) -> DataFrame:
        return self.spark.read.schema(ROWS + ", batch long").parquet(self.rows_path).drop("batch")

    def rejects(self) -> DataFrame:
        """Verdicts of the invalid files; a file without any record never reaches the stream and has no header."""
        listed = self.spark.read.schema(REJECTS + ", batch long").parquet(self.rejects_path).drop("batch")
        empty = self.spark.read.parquet(self.manifest).where("bytes = 0")
        return listed.where("records > 0 or reason <> 'missing_column'").union(
            empty.select(landing.normalised_path("path"), F.lit(False), F.lit("missing_column"), F.lit(0).cast("bigint"))
        ).union(listed.where("records = 0 and reason = 'missing_column'"))


def ingest_files_incrementally(spark: SparkSession, landed_files: DataFrame, root: str, runs: int = 4) -> DataFrame:
    """Land order deliveries in arrival order and ingest them in ``runs`` starts of the stream.

    Each run gets about the same number of deliveries, drains what is there and
    stops, as a scheduled incremental job would.
    """
    stream = OrderFileStream(spark, root)
    orders = landed_files.where(F.col("entity") == "orders").dropDuplicates(["file_name", "arrived_at"])
    micros = F.unix_micros("arrived_at")
    bounds = orders.agg(F.percentile_approx(micros, [i / runs for i in range(1, runs)], 1000)).first()[0] or []
    edges = [None, *sorted(set(bounds)), None]
    for after, until in zip(edges, edges[1:]):
        window = F.lit(True) if after is None else micros > after
        stream.land(orders.where(window if until is None else window & (micros <= until)))
        stream.run()
    return stream.rows()
