"""Streaming jobs of ``(spark, data_dir)``: incremental file ingest and live marts from replayed raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.plans.context import Run
from tidemart.session import fresh_path
from tidemart.streaming.file_ingest import ingest_files_incrementally
from tidemart.streaming.payment_alerts import stream_payment_alerts
from tidemart.streaming.revenue import stream_daily_revenue
from tidemart.streaming.state_changes import stream_order_changes

# Rows arriving more than this many days after their order date are dropped by the watermarked mart.
MAX_LATENESS_DAYS = 7


def incremental_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed order files ingested by a restartable file stream; every valid delivery's rows exactly once."""
    run = Run(spark, data_dir)
    return ingest_files_incrementally(spark, run.raw.landed_files, fresh_path(spark, "incremental_file_ingest"))


def streaming_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily revenue mart kept current by a stream of raw order rows in load order."""
    run = Run(spark, data_dir)
    return stream_daily_revenue(spark, run.raw.orders, fresh_path(spark, "streaming_revenue_daily"))


def streaming_revenue_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue from streamed order rows, ignoring rows more than seven days late."""
    run = Run(spark, data_dir)
    return stream_daily_revenue(
        spark, run.raw.orders, fresh_path(spark, "streaming_revenue_watermarked"), max_lateness_days=MAX_LATENESS_DAYS
    )


def order_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status transition of every order, from raw order rows applied as a change stream."""
    run = Run(spark, data_dir)
    return stream_order_changes(spark, run.raw.orders, fresh_path(spark, "order_state_changes"))


def overdue_payment_alerts(spark: SparkSession, data_dir: str, days: int = 3, root: str | None = None) -> DataFrame:
    """Orders still unpaid ``days`` after their first load, from streamed orders and payments; each is reported once.

    With ``root`` the stream keeps its progress there, and the next call goes on from it.
    """
    run = Run(spark, data_dir)
    return stream_payment_alerts(spark, run.raw.orders, run.raw.payments, root or fresh_path(spark, "overdue_payment_alerts"), days)
