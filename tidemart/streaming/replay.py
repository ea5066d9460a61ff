"""Feeding a table to a file stream in load order, and running a stream to completion.

A stream of raw rows is a folder that receives new files. To replay a table
as it was loaded, its rows are written one chunk of execution dates after
another, each chunk as new files after the previous chunk, so the file source
picks them up in load order. Runs use ``availableNow`` triggers: everything
present is processed and the query stops, and the next run resumes from the
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The periods that a replayed chunk may cover, in months.
PERIODS = {"month": 1, "quarter": 3, "year": 12}
# A task reads at least one whole file, so this bounds the rows that it may have to sort.
ROWS_PER_FILE = 250_000


def chunk_starts(df: DataFrame, period: str = "quarter") -> list:
    """The distinct period starts of ``_execution_date``, ascending (one row per period)."""
    start = F.trunc("_execution_date", period).alias("start")
    return [r.start for r in df.select(start).distinct().orderBy("start").collect()]


def write_chunk(df: DataFrame, folder: str, start, period: str = "quarter", mode: str = "append") -> None:
    """Write the rows of one period as new files in ``folder``.

    The period is a range of dates, so the scan can skip files and row groups of other periods.
    """
    date = F.col("_execution_date")
    rows = df.where((date >= F.lit(start)) & (date < F.add_months(F.lit(start), PERIODS[period])))
    rows.write.mode(mode).option("maxRecordsPerFile", ROWS_PER_FILE).parquet(folder)


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything currently in the source, then stop; progress is kept in ``checkpoint``."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_versions(spark, folder: str) -> list[int]:
    """Batch ids of the ``batch=<id>`` folders below ``folder`` (empty when it does not exist yet).

    Listing happens on the driver through the cluster's file system; it reads
    folder names only.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            ids.append(int(name[len("batch="):]))
    return sorted(ids)
