"""Small DataFrame helpers used across operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.session import checkpointed


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate ``totals`` to every row of ``df``.

    ``totals`` must be a global aggregate (exactly one row), so broadcasting
    it is bounded by construction; the join is an equi-join on a constant key.
    """
    key = "_totals_key"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(totals.withColumn(key, F.lit(1))), key).drop(key)


def with_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order`` without funnelling them through one task.

    The rows are range-partitioned on the sort key (Spark samples the bounds,
    so one hot value is spread over ranges by the later sort columns), sorted
    inside each range and numbered as they stream out of the sort. The ranged
    rows are checkpointed so the per-range counts and the rows come from one
    sampling of the bounds; only the counts, one row per range, are broadcast.
    ``order`` must be a total order for the numbering to be repeatable.
    """
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_range").cast("bigint"), 33) + 1)
    )
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_range", "_local", "_offset")
    )


def with_group_rank(df: DataFrame, key: str, order: Sequence[Column], name: str = "rank", extra: Sequence[Column] = ()) -> DataFrame:
    """Rank rows 1..m within each ``key`` by ``order``, also for a key holding most rows.

    Rows are numbered globally by ``(key, order)`` with :func:`with_row_number`;
    a key's rank is its row number minus the key's first row number. The per-key
    first number, row count (``_group_rows``) and any ``extra`` aggregates (which
    may use the global number ``_i``) come from one partially-aggregated groupBy.
    """
    numbered = with_row_number(df, [F.col(key).asc_nulls_last(), *order], "_i")
    # Written before it is joined, so Spark can split a key that holds very many rows.
    firsts = checkpointed(numbered.groupBy(key).agg(F.min("_i").alias("_first"), F.count(F.lit(1)).alias("_group_rows"), *extra))
    return numbered.join(firsts, key).withColumn(name, F.col("_i") - F.col("_first") + 1).drop("_first", "_i")


def unpivot_checks(one_row: DataFrame, checks: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Reshape a one-row aggregate into ``(table_name, check_name, passed, observed)`` rows.

    ``checks`` holds ``(table, check, passed column, observed column)``.
    """
    rows = [
        F.struct(
            F.lit(t).alias("table_name"),
            F.lit(c).alias("check_name"),
            F.col(p).cast("boolean").alias("passed"),
            F.col(o).cast("bigint").alias("observed"),
        )
        for t, c, p, o in checks
    ]
    return one_row.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
