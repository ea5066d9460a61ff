"""A lasting lake: daily runs that build on each other, resume after a stop and keep declared tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import raw_frame
from tidemart.plans import runs
from tidemart.schemas import ENTITY_COLUMNS, LAYER_TABLES, RAW_TABLES
from tidemart.sources.layers import Lake


def _csv(entity, *records):
    return "\n".join([",".join(f.name for f in ENTITY_COLUMNS[entity]), *records]) + "\n"


def _at(day, hour, minute=0):
    return dt.datetime(2026, 1, day, hour, minute, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """A small made-up shop: two loaded days in the raw tables and files delivered on three mornings."""
    root = str(tmp_path_factory.mktemp("shop"))
    days = [dt.date(2026, 1, 1), dt.date(2026, 1, 2)]
    rows = {
        "raw_orders": [
            {"order_id": str(i), "customer_id": "1", "product_id": "1", "quantity": 1, "unit_price": 10, "total_amount": 10,
             "order_date": d.isoformat(), "order_status": "PAID", "_execution_date": d}
            for i, d in enumerate(days, 1)
        ],
        "raw_customers": [{"customer_id": "1", "first_name": "A", "last_name": "B", "_execution_date": d} for d in days],
        "raw_products": [{"product_id": "1", "product_name": "Cup", "price": 10, "cost": 4, "_execution_date": d} for d in days],
        "raw_payments": [{"payment_id": str(i), "order_id": str(i), "payment_amount": 10, "_execution_date": d} for i, d in enumerate(days, 1)],
    }
    for table, values in rows.items():
        raw_frame(spark, table, values).write.parquet(f"{root}/{table}.parquet")
    order = "{},1,1,1,5.00,5.00,2026-01-0{},PAID,here".format
    files = [
        ("orders_2026-01-02_a.csv", "orders", _at(3, 5, 59), _csv("orders", order(3, 2))),
        ("customers_2026-01-02_a.csv", "customers", _at(3, 5), _csv("customers", "2,C,D,,,,,,2026-01-02")),
        ("orders_2026-01-02_b.csv", "orders", _at(3, 6), _csv("orders", order(4, 2), order(5, 2))),
        ("orders_2026-01-04_a.csv", "orders", _at(5, 4), _csv("orders", order(6, 4))),
        ("orders_2026-01-04_b.csv", "orders", _at(5, 5), "order_id\n1\n"),
    ]
    spark.createDataFrame(files, "file_name string, entity string, arrived_at timestamp, body string").write.parquet(f"{root}/landed_files.parquet")
    return root


# run date, deliveries, raw rows, orders, revenue, failed checks (the third file joins the first, the last is rejected)
EXPECTED = [
    (dt.date(2026, 1, 3), 2, 8, 2, 15, 0),
    (dt.date(2026, 1, 4), 1, 10, 4, 25, 1),
    (dt.date(2026, 1, 5), 2, 11, 5, 30, 0),
]


def _rows(df):
    return sorted((r.run_date, r.deliveries, r.raw_rows, r.total_orders, int(r.total_revenue), r.failed_checks) for r in df.collect())


def _contents(spark, lake):
    return {
        name: sorted(map(str, Lake(spark, lake).read(layer, name).drop("_loaded_at", "_updated_at").collect()))
        for name, (layer, _) in LAYER_TABLES.items()
    }


def test_load_rewrites_only_its_dates(spark, shop, tmp_path):
    lake = str(tmp_path)
    runs.daily_ingest(spark, shop, lake)
    loaded = {"orders": ["2026-01-02", "2026-01-04"], "customers": ["2026-01-02"], "products": [], "payments": []}
    for entity, table in RAW_TABLES.items():
        before, after = spark.read.parquet(f"{shop}/{table}.parquet"), Lake(spark, lake).read("raw", table)
        other = ~F.col("_execution_date").cast("string").isin(loaded[entity])
        assert sorted(map(str, after.where(other).collect())) == sorted(map(str, before.where(other).collect()))


def test_fresh_lake_holds_only_reloaded_dates(spark, shop):
    reloaded = runs.rerun_execution_date(spark, shop, dt.date(2026, 1, 2))
    assert sorted(r.order_id for r in reloaded.collect()) == ["1", "3", "4", "5"]
    assert not any("order_id=1" in f or "_execution_date=2026-01-01" in f for f in reloaded.inputFiles())


def test_declared_tables_refuse_other_columns_and_keep_their_rows(spark, shop, tmp_path):
    checked = runs.lake_schema_check(spark, shop, str(tmp_path)).collect()
    assert len(checked) == sum(len(columns.split(", ")) for _, columns in LAYER_TABLES.values())
    assert {r.column_name for r in checked if r.is_key and r.table_name == "mart_top_products"} == {"product_id", "period_start"}
    by_column = {(r.table_name, r.column_name): r for r in checked}
    assert by_column["stg_customers", "email"].nulls == 1 and by_column["stg_orders", "total_amount"].column_type == "decimal(18,2)"

    lake = Lake(spark, str(tmp_path))
    before = _contents(spark, str(tmp_path))
    with pytest.raises(ValueError, match="stg_orders is declared"):
        lake.replace(spark.range(3).withColumnRenamed("id", "order_id"), "staging", "stg_orders")
    lake.create_tables()
    assert _contents(spark, str(tmp_path)) == before


def test_missing_tables_are_created_without_rows(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.create_tables()
    for name, (layer, columns) in LAYER_TABLES.items():
        stored = lake.read(layer, name)
        assert stored.count() == 0 and ", ".join(" ".join(c) for c in stored.dtypes) == columns
