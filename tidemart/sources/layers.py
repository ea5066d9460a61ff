"""Table layers on shared storage: raw (partitioned by execution date), staging, marts.

Writes are whole-table overwrites (staging and marts are rebuilt in full) or
overwrites of just the execution-date partitions present in the new rows
(raw reloads). Readers go through :meth:`Lake.read`, so every later step reads
what an earlier step committed instead of recomputing its lineage.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemart.schemas import LAYER_TABLES, SUM_TABLES


# Tables that are kept up to date in place may be stored by the month of their rows' dates. Readers don't see it.
MONTH = "_month"


def check_columns(df: DataFrame, name: str) -> None:
    """Raise ``ValueError`` unless ``df`` has the declared columns and types of table ``name``, in order."""
    declared = LAYER_TABLES[name][1]
    found = ", ".join(f"{column} {kind}" for column, kind in df.dtypes)
    if found != declared:
        raise ValueError(f"{name} is declared as ({declared}), not ({found})")


class Lake:
    """A folder holding the ``raw``, ``staging``, ``mart`` and ``reports`` layers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    @staticmethod
    def _check(df: DataFrame, name: str) -> None:
        if name in LAYER_TABLES:
            check_columns(df.drop(MONTH), name)

    def has(self, layer: str, name: str) -> bool:
        """Whether table ``name`` was written to its end, which Spark marks with a ``_SUCCESS`` file."""
        mark = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(layer, name)}/_SUCCESS")
        return mark.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(mark)

    def read(self, layer: str, name: str) -> DataFrame:
        """Table ``name`` as stored; a declared table without any rows has its declared columns."""
        return self._stored(layer, name).drop(MONTH)

    def _stored(self, layer: str, name: str, column: str | None = None, schema: StructType | None = None) -> DataFrame:
        """Table ``name`` with the ``column`` that it is stored by, also when that is a month and there are no rows.

        Columns that are declared, or given as ``schema``, aren't looked up in the files, which would take a job for each read.
        """
        declared = LAYER_TABLES[name][1] if name in LAYER_TABLES else SUM_TABLES.get(name) if layer == "sums" else None
        if declared:
            schema = declared + (f", {MONTH} date" if column == MONTH else "")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(layer, name))

    def create_tables(self) -> None:
        """Create the declared tables that the lake lacks, without rows; the others keep their contents."""
        for name, (layer, columns) in LAYER_TABLES.items():
            if not self.has(layer, name):
                empty = self.spark.createDataFrame([], columns)
                if layer == "raw":
                    self.create_partitioned(empty, layer, name)
                else:
                    self.replace(empty, layer, name)

    def replace(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Overwrite table ``name`` in full and return it as read back.

        A declared table refuses other columns or types and stays as it was.
        """
        self._check(df, name)
        df.write.mode("overwrite").parquet(self.path(layer, name))
        return self._stored(layer, name, schema=df.schema).drop(MONTH)

    def overwrite_partitions(self, df: DataFrame, layer: str, name: str, column: str = "_execution_date") -> None:
        """Replace only the ``column`` partitions present in ``df``; all others stay.

        Nothing is read back, since that lists the folders of all dates.
        """
        self._check(df, name)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(self.path(layer, name))
        )

    def create_partitioned(self, df: DataFrame, layer: str, name: str, column: str = "_execution_date") -> DataFrame:
        """Write table ``name`` in full, partitioned by ``column`` (replacing any earlier table)."""
        self._check(df, name)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(column)
            .parquet(self.path(layer, name))
        )
        return self.read(layer, name)

    def append(self, df: DataFrame, layer: str, name: str, column: str | None = None) -> DataFrame:
        """Add the rows of ``df`` to table ``name``."""
        self._check(df, name)
        writer = df.write.mode("append")
        if column:
            writer = writer.partitionBy(column)
        writer.parquet(self.path(layer, name))
        return self.read(layer, name)

    def merge(self, keys: DataFrame, rows: DataFrame, layer: str, name: str, on: Sequence[str], column: str = "_execution_date") -> DataFrame:
        """Replace the rows of table ``name`` with the given ``keys`` by ``rows``, partition by partition.

        Only the ``column`` partitions (dates) that gain or lose rows are rewritten.
        The rewrite reads the data it replaces: Spark swaps the partitions only when
        all are written. Rows that stay are written by the tasks that read them, so a
        partition gets at most a file per task and one for its new rows. A partition
        whose rows all moved elsewhere is emptied, not left stale. Null keys match
        null keys. Doing it again changes nothing.
        """
        existing = self._stored(layer, name, column)
        columns, other = existing.columns, keys.select(*[F.col(c).alias(f"_{c}") for c in on])
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in on])

        rows, path = rows.select(*columns), self.path("scratch", f"{name}_{uuid.uuid4().hex[:8]}")
        rows.write.parquet(path)
        rows = self.spark.read.schema(rows.schema).parquet(path)
        touched = existing.join(other, same, "left_semi").select(column).union(rows.select(column)).distinct()
        dates = [r[0] for r in touched.collect()]  # one per day at most
        if not dates:
            return self.read(layer, name)
        inside = F.col(column).isin(*[d for d in dates if d is not None])
        if None in dates:
            inside = inside | F.col(column).isNull()
        kept = existing.where(inside).join(other, same, "left_anti")
        filled = {r[0] for r in kept.select(column).union(rows.select(column)).distinct().collect()}
        if filled:
            self.overwrite_partitions(kept.unionByName(rows.hint("rebalance", column)), layer, name, column)
        self._empty_partitions([d for d in dates if d not in filled], layer, name, column)
        return self.read(layer, name)

    def _empty_partitions(self, dates: list, layer: str, name: str, column: str) -> None:
        if not dates:
            return
        fields = [(f.name, f.dataType.simpleString()) for f in self.spark.read.parquet(self.path(layer, name)).schema.fields if f.name != column]
        table = f"tidemart_{name}_{uuid.uuid4().hex[:8]}"
        declared, nothing = ", ".join(f"`{c}` {t}" for c, t in fields), ", ".join(f"CAST(NULL AS {t}) AS `{c}`" for c, t in fields)
        self.spark.sql(f"CREATE TABLE {table} ({declared}, `{column}` date) USING parquet PARTITIONED BY ({column}) LOCATION '{self.path(layer, name)}'")
        self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        for day in dates:
            label = "NULL" if day is None else f"'{day.isoformat()}'"
            self.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({column} = {label}) SELECT {nothing} WHERE false")
        self.spark.sql(f"DROP TABLE {table}")
