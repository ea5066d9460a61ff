"""The latest-version rule that picks one current row per key.

A raw table keeps every load of a record. The current version of a key is the
row with the latest ``_execution_date``, then the latest ``_loaded_at``, then
the smallest raw values compared column by column in table order, nulls last.
The order is total, so the choice is repeatable whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINEAGE_ORDER = ("_execution_date", "_loaded_at")


def latest_first(raw_columns: Sequence[str]) -> list[Column]:
    """Sort order that puts the current version first."""
    tail = [c for c in raw_columns if c not in LINEAGE_ORDER]
    return [F.col(c).desc_nulls_last() for c in LINEAGE_ORDER] + [F.col(c).asc_nulls_last() for c in tail]


def earliest_first(raw_columns: Sequence[str]) -> list[Column]:
    """The exact reverse of :func:`latest_first`: the first version loaded comes first."""
    tail = [c for c in raw_columns if c not in LINEAGE_ORDER]
    return [F.col(c).asc_nulls_first() for c in LINEAGE_ORDER] + [F.col(c).desc_nulls_first() for c in tail]


def keep_first(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first in ``order``.

    ``row_number() == 1`` is planned as a group limit that runs before the
    shuffle as well as after it, so a key holding a large share of the rows
    (such as junk ids that all parse to 0) is cut to one row per map task
    before it reaches a single reducer.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_version_rank", rank).where(F.col("_version_rank") == 1).drop("_version_rank")


def keep_latest(df: DataFrame, key: str, raw_columns: Sequence[str]) -> DataFrame:
    """Current version per ``key`` by the latest-version rule."""
    return keep_first(df, key, latest_first(raw_columns))
