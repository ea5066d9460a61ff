"""Reading the raw layer from a folder of Parquet tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir`` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class RawTables:
    """The four raw tables and the landed-file log of one data folder, read lazily."""

    def __init__(self, spark: SparkSession, data_dir: str, reader=None):
        self.spark = spark
        self.data_dir = data_dir
        self._reader = reader

    def table(self, name: str) -> DataFrame:
        if self._reader is not None:
            return self._reader(name)
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("raw_orders")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("raw_customers")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("raw_products")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("raw_payments")

    @cached_property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "raw_orders": self.orders,
            "raw_customers": self.customers,
            "raw_products": self.products,
            "raw_payments": self.payments,
        }
