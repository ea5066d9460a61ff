"""Landed-file validation, raw reloads, upserts and file exports against brute-force Python versions."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tidemart.plans import runs
from tidemart.plans.context import Run
from tidemart.schemas import ENTITY_COLUMNS, INTEGER_COLUMNS, MONEY_COLUMNS, NULL_TOKENS
from tidemart.sources.layers import Lake


def brute_verdict(entity: str, body: str) -> tuple[str | None, int]:
    text = body[1:] if body.startswith("\ufeff") else body
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if not records:
        return "missing_column", 0
    header = [h.strip(" ").lstrip("\ufeff").strip(" ") for h in records[0]]
    data = records[1:]
    required = [f.name for f in ENTITY_COLUMNS[entity]]
    if any(c not in header for c in required):
        return "missing_column", len(data)
    if len(set(header)) != len(header):
        return "duplicate_column", len(data)
    if not data:
        return "no_rows", 0
    if any(len(r) != len(header) for r in data):
        return "field_count", len(data)
    for r in data:
        for c in INTEGER_COLUMNS.get(entity, []):
            v = r[header.index(c)]
            if v not in NULL_TOKENS and not re.fullmatch(r"[+-]?[0-9]+", v.strip(" ")):
                return "bad_value", len(data)
        for c in MONEY_COLUMNS.get(entity, []):
            v = r[header.index(c)]
            if v not in NULL_TOKENS and not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v.strip(" ")):
                return "bad_value", len(data)
    return None, len(data)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_validation_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r.file_name, r.arrived_at): (r.reason, r.records, r.valid) for r in runs.landed_file_validation(spark, data_dir).collect()}
    landed = Run(spark, data_dir).raw.landed_files.collect()
    expected = {}
    for r in landed:
        reason, n = brute_verdict(r.entity, r.body)
        expected[(r.file_name, r.arrived_at)] = (reason, n, reason is None)
    assert got == expected
    assert any(not v[2] for v in got.values()) and any(v[2] for v in got.values())


def test_rerun_replaces_one_date_only(spark, sf0001):
    day = dt.date(2026, 12, 29)
    before = Run(spark, sf0001).raw.orders
    first = runs.rerun_execution_date(spark, sf0001, day)
    second = runs.rerun_execution_date(spark, sf0001, day)
    other = F.col("_execution_date") != F.lit(day)
    assert first.where(other).exceptAll(before.where(other)).count() == 0
    assert before.where(other).exceptAll(first.where(other)).count() == 0
    new = first.where(~other).drop("_loaded_at")
    assert new.count() > 0
    assert new.select("_source_file").distinct().count() >= 1
    assert new.exceptAll(second.where(~other).drop("_loaded_at")).count() == 0
    parsed = runs.parse_landed_orders(spark, sf0001).where(F.col("_execution_date") == F.lit(day))
    assert new.drop("_loaded_at").select(*parsed.columns).exceptAll(parsed).count() == 0
    assert parsed.exceptAll(new.select(*parsed.columns)).count() == 0


def test_daily_ingest_counts_match_parsed_files(spark, sf0001):
    summary = {(r.entity, r.execution_date): (r.files_loaded, r.rows_loaded) for r in runs.daily_ingest(spark, sf0001).collect()}
    orders = runs.parse_landed_orders(spark, sf0001)
    expected = {("orders", r._execution_date): (r.files, r.rows) for r in orders.groupBy("_execution_date").agg(F.count_distinct("_source_file").alias("files"), F.count(F.lit(1)).alias("rows")).collect()}
    assert {k: v for k, v in summary.items() if k[0] == "orders"} == expected


def test_upsert_matches_brute_force_merge(spark, sf0001):
    from tidemart.operators.staging import stage_orders

    got = runs.upsert_orders_by_date(spark, sf0001)
    run = Run(spark, sf0001)
    existing = {r.order_id: r for r in run.orders.collect()}
    landed = runs.parse_landed_orders(spark, sf0001)
    verdicts = runs.landed_file_validation(spark, sf0001)
    latest = verdicts.groupBy("file_name").agg(F.max("arrived_at").alias("_loaded_at")).withColumnRenamed("file_name", "_source_file")
    raw = landed.join(latest, "_source_file").select(*run.raw.orders.columns)
    updates = {r.order_id: r for r in stage_orders(raw).collect()}
    merged = dict(existing)
    merged.update(updates)
    assert got.columns == run.orders.columns
    assert got.count() == len(merged)
    assert {r.order_id: tuple(r) for r in got.collect()} == {k: tuple(v[c] for c in got.columns) for k, v in merged.items()}


def test_csv_export_round_trips(spark, sf0001):
    back = runs.csv_export_staging(spark, sf0001)
    staged = Run(spark, sf0001).orders
    empty_to_null = [F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in staged.dtypes]
    expected = staged.select(*empty_to_null)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_json_report_keeps_nulls_and_round_trips(spark, sf0001):
    from tidemart.plans import core

    back = runs.report_json_export(spark, sf0001)
    expected = core.recent_revenue(spark, sf0001)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_warehouse_round_trip(spark, sf0001):
    from tidemart.plans import core

    back = runs.warehouse_sync(spark, sf0001).drop("_updated_at")
    expected = core.revenue_daily(spark, sf0001).drop("_updated_at")
    assert back.count() == expected.count()
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_dashboard_refresh_counts(spark, sf0001):
    got = {r.report_name: r.row_count for r in runs.dashboard_refresh(spark, sf0001).collect()}
    assert got["summary"] == 1 and got["revenue"] == 30 and got["top_products"] == 10 and got["top_customers"] == 10


def test_transform_and_standalone_runs(spark, sf0001):
    checks = runs.transform_run(spark, sf0001, as_of="2027-01-01")
    assert checks.count() == 5
    sizes = {r.table_name: r.row_count for r in runs.standalone_run(spark, sf0001).collect()}
    assert sizes["mart_top_products"] <= 20 and set(sizes) == {
        "stg_orders", "stg_customers", "stg_products", "stg_payments", "mart_revenue_daily", "mart_top_products", "mart_customer_ltv"
    }


def test_end_to_end_is_repeatable(spark, sf0001):
    first = {(r.table_name, r.check_name): (r.passed, r.observed) for r in runs.end_to_end_run(spark, sf0001).collect()}
    second = {(r.table_name, r.check_name): (r.passed, r.observed) for r in runs.end_to_end_run(spark, sf0001).collect()}
    assert first == second and len(first) == 11


def test_rejections_summarise_invalid_deliveries(spark, sf0001):
    from collections import Counter

    got = {(r.entity, r.execution_date, r.reason): (r.files, r.records) for r in runs.landed_file_rejections(spark, sf0001).collect()}
    expected_files, expected_records = Counter(), Counter()
    for r in Run(spark, sf0001).raw.landed_files.dropDuplicates(["file_name", "arrived_at"]).collect():
        reason, n = brute_verdict(r.entity, r.body)
        if reason is not None:
            key = (r.entity, dt.date.fromisoformat(re.match(r"^[A-Za-z]+_(\d{4}-\d{2}-\d{2})", r.file_name).group(1)), reason)
            expected_files[key] += 1
            expected_records[key] += n
    assert got == {k: (expected_files[k], expected_records[k]) for k in expected_files}


def _brute_orders(landed_rows):
    """Rows of the valid latest delivery of each order file, bound by header name (pure Python)."""
    latest = {}
    for r in landed_rows:
        if r.entity == "orders" and (r.file_name not in latest or r.arrived_at > latest[r.file_name].arrived_at):
            latest[r.file_name] = r
    out = []
    for name, r in latest.items():
        if brute_verdict("orders", r.body)[0] is not None:
            continue
        text = r.body[1:] if r.body.startswith("\ufeff") else r.body
        records = [x for x in csv.reader(io.StringIO(text, newline="")) if x]
        header = [h.strip(" ").lstrip("\ufeff").strip(" ") for h in records[0]]
        day = dt.date.fromisoformat(re.match(r"^[A-Za-z]+_(\d{4}-\d{2}-\d{2})", name).group(1))
        for rec in records[1:]:
            row = {}
            for f in ENTITY_COLUMNS["orders"]:
                v = rec[header.index(f.name)]
                v = None if v in NULL_TOKENS else v
                if v is not None and f.name == "quantity":
                    v = int(v.strip(" "))
                elif v is not None and f.name in ("unit_price", "total_amount"):
                    v = Decimal(v.strip(" ")).quantize(Decimal("0.01"))
                row[f.name] = v
            out.append(tuple(row[f.name] for f in ENTITY_COLUMNS["orders"]) + (name, day))
    return out


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_parse_landed_orders_matches_brute_force(spark, request, folder):
    from collections import Counter

    data_dir = request.getfixturevalue(folder)
    got = Counter(tuple(r) for r in runs.parse_landed_orders(spark, data_dir).collect())
    expected = Counter(_brute_orders(Run(spark, data_dir).raw.landed_files.collect()))
    assert got == expected and sum(got.values()) > 0


def test_incremental_restage_equals_full_restage(spark, sf0001):
    import datetime as dt

    from tidemart.operators.staging import stage_orders

    got = runs.incremental_stage_orders(spark, sf0001).drop("_loaded_at")
    raw = Run(spark, sf0001).raw.orders
    new = runs.parse_landed_orders(spark, sf0001)
    dates = new.select("_execution_date").distinct()
    stamped = new.withColumn("_loaded_at", F.lit(dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)).cast("timestamp"))
    after = raw.join(dates, "_execution_date", "left_anti").select(*raw.columns).unionByName(stamped.select(*raw.columns))
    expected = stage_orders(after).drop("_loaded_at")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_incremental_revenue_equals_full_rebuild(spark, sf0001):
    from tidemart.config import RunClock
    from tidemart.operators.marts import build_revenue_daily

    got = runs.incremental_revenue_daily(spark, sf0001).drop("_updated_at")
    expected = build_revenue_daily(runs.incremental_stage_orders(spark, sf0001), RunClock.of()).drop("_updated_at")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def _orders_csv(*records: str) -> str:
    return "\n".join([",".join(f.name for f in ENTITY_COLUMNS["orders"]), *records]) + "\n"


# Made-up deliveries with odd names and bodies.
ODD_DELIVERIES = {
    "orders_2026-01-01_a b.csv": (_orders_csv("1,2,3,4,5.00,20.00,2026-01-01,PAID,here"), None, 1),
    "orders_2026-01-01_c%20d+e.csv": (_orders_csv("2,2,3,4,5.00,20.00,2026-01-01,PAID,here"), None, 1),
    "orders_2026-01-02_long.csv": (_orders_csv("3,2,3,4,5.00,20.00,2026-01-02,PAID," + "x" * 200_000), None, 1),
    "orders_2026-01-02_short.csv": (_orders_csv("1,2"), "field_count", 1),
    "orders_2026-01-02_large.csv": (_orders_csv("1,2,3,99999999999999999999,5.00,20.00,2026-01-01,PAID,here"), "bad_value", 1),
    "orders_2026-01-03_empty.csv": ("", "missing_column", 0),
}


def _odd_landed_files(spark, names=tuple(ODD_DELIVERIES)):
    at = dt.datetime(2026, 1, 4, tzinfo=dt.timezone.utc)
    rows = [(n, "orders", at + dt.timedelta(minutes=i), ODD_DELIVERIES[n][0]) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "file_name string, entity string, arrived_at timestamp, body string")


def test_stream_lists_odd_files(spark, tmp_path):
    from tidemart.streaming.file_ingest import OrderFileStream

    stream = OrderFileStream(spark, str(tmp_path))
    stream.land(_odd_landed_files(spark))
    stream.run()
    assert {r._source_file for r in stream.rows().collect()} == {n for n, v in ODD_DELIVERIES.items() if v[1] is None}
    assert sorted(r.reason for r in stream.rejects().collect()) == ["bad_value", "field_count", "missing_column"]


def test_every_writer_refuses_undeclared_columns(spark, tmp_path):
    lake, wrong = Lake(spark, str(tmp_path)), spark.range(3).selectExpr("id order_id", "current_date() _execution_date")
    for write in (lake.replace, lake.append, lake.create_partitioned, lake.overwrite_partitions):
        with pytest.raises(ValueError, match="stg_orders is declared"):
            write(wrong, "staging", "stg_orders")
