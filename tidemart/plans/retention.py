"""The job that clears expired personal data from the raw history and every table built from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemart.config import RunClock
from tidemart.operators import expiry, ingest
from tidemart.plans import refresh
from tidemart.plans.context import Run

# Run date and days of inactivity unless told otherwise.
EXPIRY_AS_OF = dt.date(2026, 12, 31)
INACTIVE_DAYS = 365


def expire_customer_data(
    spark: SparkSession, data_dir: str, as_of: dt.date = EXPIRY_AS_OF, days: int = INACTIVE_DAYS, lake_root: str | None = None
) -> DataFrame:
    """All raw customer rows after clearing the personal data of customers inactive for ``days``.

    Shipping addresses of expired orders are cleared too. Staged tables and marts are
    then built anew, also when nothing was left to clear, since an earlier run may have
    stopped before that. Files that loads keep for their own restarts (below ``landing``
    and ``refresh``) and deliveries themselves aren't changed: let the storage expire
    those folders.
    """
    run = Run(spark, data_dir, as_of=as_of, label="expire_customer_data", lake_root=lake_root)
    raw = ingest.RawLayer(run.lake, run.raw.by_name(), lasting=lake_root is not None)
    expiry.expire_customers(raw, as_of - dt.timedelta(days=days))
    refresh.rebuild(raw, RunClock.of(as_of))
    return raw.read("raw_customers")
