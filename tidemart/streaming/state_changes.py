"""Order rows applied as a change stream to a current-state orders table.

Rows apply in load order: by execution date, then load time, and within one
load in the reverse of the latest-version rule so that the surviving row of
a load comes last. The state store holds each order's current status (the
current-state table, updated by key); every applied version whose status
differs from the order's previous status is emitted as a transition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemart.functions.parsing import parse_id
from tidemart.streaming.replay import chunk_starts, run_available, write_chunk
from tidemart.streaming.versions import state_buckets, version_text

STATE_BUCKETS = 64
BUCKET_STATE = "keys array<long>, statuses array<string>, vkeys array<string>"
TRANSITIONS = "order_id long, from_status string, to_status string, at date"


def change_inputs(raw_rows: DataFrame, buckets: int = STATE_BUCKETS) -> DataFrame:
    """Keyed rows with their state bucket, normalised status, execution date and version key."""
    key = parse_id("order_id")
    return raw_rows.where(F.col("order_id").isNotNull()).select(
        F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket"),
        key.alias("key"),
        F.coalesce(F.upper(F.trim("order_status")), F.lit("UNKNOWN")).alias("status"),
        F.col("_execution_date").alias("at"),
        version_text(F.col("_execution_date"), F.col("_loaded_at")).alias("vkey"),
    )


def _apply_bucket(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply a bucket's new rows in version order to the stored statuses; emit status changes."""
    rows = pd.concat(list(batches), ignore_index=True)
    if rows.empty:
        return
    if state.exists:
        keys, statuses, vkeys = state.get
        old = pd.DataFrame({"key": keys, "status_old": statuses, "vkey_old": vkeys}).astype({"key": "int64"})
    else:
        old = pd.DataFrame(
            {"key": pd.Series([], dtype="int64"), "status_old": pd.Series([], dtype=object), "vkey_old": pd.Series([], dtype=object)}
        )
    rows = rows.merge(old, on="key", how="left")
    rows = rows[rows["vkey_old"].isna() | (rows["vkey"] >= rows["vkey_old"])]
    rows = rows.sort_values(["key", "vkey"], kind="stable")
    previous = rows.groupby("key", sort=False)["status"].shift(1)
    rows = rows.assign(prev=previous.where(previous.notna(), rows["status_old"]))
    changed = rows[rows["prev"].isna() | (rows["prev"] != rows["status"])]
    last = rows.drop_duplicates("key", keep="last")
    current = pd.concat(
        [
            old[~old["key"].isin(last["key"])].rename(columns={"status_old": "status", "vkey_old": "vkey"}),
            last[["key", "status", "vkey"]],
        ],
        ignore_index=True,
    )
    state.update((current["key"].astype("int64").tolist(), current["status"].tolist(), current["vkey"].tolist()))
    if not changed.empty:
        yield pd.DataFrame(
            {
                "order_id": changed["key"].astype("int64").to_numpy(),
                "from_status": changed["prev"].astype(object).where(changed["prev"].notna(), None).to_numpy(),
                "to_status": changed["status"].to_numpy(),
                "at": changed["at"].to_numpy(),
            }
        )


class OrderStateStream:
    """A change stream of raw order rows: source folder, checkpoint and transition sink."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = STATE_BUCKETS):
        self.spark = spark
        self.buckets = buckets
        self.root = root.rstrip("/")
        self.source = f"{self.root}/source"
        self.checkpoint = f"{self.root}/checkpoint"
        self.sink = f"{self.root}/transitions"

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.sink}/batch={batch_id}")

    def run(self, raw_schema) -> None:
        rows = self.spark.readStream.schema(raw_schema).parquet(self.source)
        changes = change_inputs(rows, self.buckets).groupBy("bucket").applyInPandasWithState(
            _apply_bucket, TRANSITIONS, BUCKET_STATE, "append", GroupStateTimeout.NoTimeout
        )
        run_available(changes.writeStream.foreachBatch(self._write), self.checkpoint)

    def transitions(self) -> DataFrame:
        return self.spark.read.schema(TRANSITIONS + ", batch long").parquet(self.sink).drop("batch")


def stream_order_changes(spark: SparkSession, raw_orders: DataFrame, root: str, period: str = "quarter", restart_every: int = 4) -> DataFrame:
    """Replay ``raw_orders`` in load order as a change stream and return every status transition."""
    stream = OrderStateStream(spark, root, state_buckets(raw_orders))
    starts = chunk_starts(raw_orders, period)
    for i, start in enumerate(starts):
        write_chunk(raw_orders, stream.source, start, period)
        if (i + 1) % restart_every == 0 or i == len(starts) - 1:
            stream.run(raw_orders.schema)
    return stream.transitions()
