"""Builders of small raw tables for hand-worked tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tidemart.schemas import RAW_SCHEMAS


def money(v):
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))


def raw_frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A raw table from dicts; lineage defaults to one load per execution date."""
    schema = RAW_SCHEMAS[table]
    out = []
    for r in rows:
        r = dict(r)
        day = r.setdefault("_execution_date", dt.date(2024, 1, 1))
        r.setdefault("_loaded_at", dt.datetime(day.year, day.month, day.day, 6, 0, tzinfo=dt.timezone.utc))
        r.setdefault("_source_file", f"{table[4:]}_{day.isoformat()}.csv")
        for f in schema.fields:
            if f.dataType.simpleString().startswith("decimal"):
                r[f.name] = money(r.get(f.name))
        out.append(tuple(r.get(f.name) for f in schema.fields))
    return spark.createDataFrame(out, schema)
