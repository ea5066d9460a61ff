"""Shared state of one job run over a data folder: raw tables, profile, clock, output lake."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidemart.config import FULL, Profile, RunClock
from tidemart.operators import marts, staging
from tidemart.schemas import STAGED_TABLES
from tidemart.session import apply_runtime_defaults, concurrently, fresh_path
from tidemart.sources.layers import Lake
from tidemart.sources.tables import RawTables


class Run:
    """One run: reads raw tables from ``data_dir`` and writes into the lake at ``lake_root``, or a fresh one.

    Staged frames are plans over the raw tables until :meth:`stage` writes
    them; after that every reader gets the written tables, so the three marts
    do not each recompute staging.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: dt.date | str | None = None,
        profile: Profile = FULL,
        label: str = "run",
        lake_root: str | None = None,
        raw: RawTables | None = None,
    ):
        apply_runtime_defaults(spark)
        self.spark = spark
        self.raw = raw or RawTables(spark, data_dir)
        self.clock = RunClock.of(as_of)
        self.profile = profile
        self.label = label
        self._lake_root = lake_root
        self._staged: dict[str, DataFrame] = {}

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self._lake_root or fresh_path(self.spark, self.label))

    # Staged tables, as plans until written.
    def staged(self, name: str) -> DataFrame:
        if name not in self._staged:
            build = {
                "stg_orders": lambda: staging.stage_orders(self.raw.orders, self.profile),
                "stg_customers": lambda: staging.stage_customers(self.raw.customers, self.profile),
                "stg_products": lambda: staging.stage_products(self.raw.products, self.profile),
                "stg_payments": lambda: staging.stage_payments(self.raw.payments, self.profile),
            }[name]
            self._staged[name] = build()
        return self._staged[name]

    @property
    def orders(self) -> DataFrame:
        return self.staged("stg_orders")

    @property
    def customers(self) -> DataFrame:
        return self.staged("stg_customers")

    @property
    def products(self) -> DataFrame:
        return self.staged("stg_products")

    @property
    def payments(self) -> DataFrame:
        return self.staged("stg_payments")

    def stage(self, *names: str) -> None:
        """Write staged tables in full and read them back for later steps.

        The tables are independent, so they are written by concurrent jobs that
        share the cluster's task slots.
        """
        names = names or ("stg_orders", "stg_customers", "stg_products", "stg_payments")
        plans = {name: self.staged(name) for name in names}
        written = concurrently({name: (lambda n=name: self.lake.replace(plans[n], "staging", n)) for name in names})
        self._staged.update(written)

    def use_staged(self) -> None:
        """Read the staged tables that the lake already holds."""
        self._staged = {name: self.lake.read("staging", name) for name in STAGED_TABLES}

    # Marts, as plans over the current staged frames.
    def revenue_daily(self) -> DataFrame:
        return marts.build_revenue_daily(self.orders, self.clock, self.profile)

    def top_products(self, period_only: bool = False) -> DataFrame:
        return marts.build_top_products(self.orders, self.products, self.clock, self.profile, period_only)

    def customer_ltv(self) -> DataFrame:
        return marts.build_customer_ltv(self.orders, self.customers, self.clock, self.profile)

    def build_marts(self) -> dict[str, DataFrame]:
        """Write the three marts in full (after staging is written) and return them read back.

        The marts only read staging, so they are written by concurrent jobs.
        """
        plans = {
            "mart_revenue_daily": self.revenue_daily(),
            "mart_top_products": self.top_products(),
            "mart_customer_ltv": self.customer_ltv(),
        }
        return concurrently({name: (lambda n=name: self.lake.replace(plans[n], "mart", n)) for name in plans})
