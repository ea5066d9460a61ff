"""Work that grows with a load or a result, not with all history (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from tests.rows import raw_frame
from tidemart.operators.cube import kpi_cube
from tidemart.operators.staging import stage_customers, stage_orders, stage_products
from tidemart.plans import runs
from tidemart.sources.layers import Lake
from tidemart.streaming import replay
from tidemart.streaming.file_ingest import OrderFileStream
from tidemart.streaming.revenue import LiveRevenue, figures_to_mart

DAYS = [dt.date(2026, 1, 1), dt.date(2026, 2, 2)]


def _order(order_id, customer, product, amount, day, status="PAID", **more):
    return {"order_id": str(order_id), "customer_id": customer, "product_id": str(product), "quantity": 1, "unit_price": amount,
            "total_amount": amount, "order_date": day.isoformat(), "order_status": status, "_execution_date": day, **more}


def test_cube_counts_customers_once_per_level_without_copying_them(spark, capsys):
    orders = [_order(1, "1", 1, 10, DAYS[0]), _order(2, "1", 2, 10, DAYS[0]), _order(3, "1", 1, 10, DAYS[1]), _order(4, "2", 1, 10, DAYS[1]), _order(5, None, 1, 10, DAYS[1])]
    cube = kpi_cube(
        stage_orders(raw_frame(spark, "raw_orders", orders)),
        stage_customers(raw_frame(spark, "raw_customers", [{"customer_id": "1", "country": "FR"}])),
        stage_products(raw_frame(spark, "raw_products", [{"product_id": "1", "category": "Cups"}, {"product_id": "2", "category": "Pots"}])),
    )
    found = {(r.by_country, r.by_category, r.by_month, r.country, r.category, r.month): (r.orders, r.customers) for r in cube.collect()}
    feb = dt.date(2026, 2, 1)
    assert found[False, False, False, None, None, None] == (5, 2)
    assert found[False, True, False, None, "Cups", None] == (4, 2) and found[False, True, False, None, "Pots", None] == (1, 1)
    assert found[False, False, True, None, None, feb] == (3, 2)
    assert found[True, False, False, "FR", None, None] == (3, 1) and found[True, False, False, "UNKNOWN", None, None] == (2, 1)
    assert found[True, True, True, "UNKNOWN", "Cups", feb] == (2, 1)
    cube.explain()
    assert "distinct" not in capsys.readouterr().out


def _stream(spark, root, lateness=None):
    live = LiveRevenue(spark, root, lateness)
    first = raw_frame(spark, "raw_orders", [_order(i, "1", 1, 10, DAYS[0]) for i in (1, 2, 3)])
    restated = _order(2, "1", 1, 30, DAYS[1], order_date=DAYS[0 if lateness is None else 1].isoformat())
    late = _order(3, "1", 1, 99, DAYS[0], _execution_date=DAYS[1])
    for rows in (first, raw_frame(spark, "raw_orders", [restated] if lateness is None else [restated, late])):
        rows.write.mode("append").parquet(live.source)
        live.run(rows.schema)
    stored = spark.read.parquet(live.orders)
    mart = {r.order_date: (r.total_orders, int(r.total_revenue)) for r in figures_to_mart(live.current()).collect()}
    return mart, sorted((r.batch, r.key) for r in stored.collect())


def test_stream_stores_only_the_orders_of_each_batch(spark, tmp_path):
    assert _stream(spark, str(tmp_path)) == ({DAYS[0]: (3, 50)}, [(0, 1), (0, 2), (0, 3), (1, 2)])


def test_stream_without_late_rows_stores_only_the_orders_of_each_batch(spark, tmp_path):
    assert _stream(spark, str(tmp_path), 7) == ({DAYS[0]: (2, 20), DAYS[1]: (1, 30)}, [(0, 1), (0, 2), (0, 3), (1, 2)])


def test_stream_deals_a_large_batch_to_small_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "ROWS_PER_FILE", 10)
    sizes = {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
    small = sizes | {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200"}
    seen, apply = [], LiveRevenue._apply

    def watched(self, rows, batch_id):
        seen.append({key: rows.sparkSession.conf.get(key) for key in small})
        apply(self, rows, batch_id)

    monkeypatch.setattr(LiveRevenue, "_apply", watched)
    before = {key: spark.conf.get(key, None) for key in small}
    live = LiveRevenue(spark, str(tmp_path))
    rows = raw_frame(spark, "raw_orders", [_order(i, "1", 1, 10, DAYS[0]) for i in range(40)]).coalesce(1)
    replay.write_chunk(rows, live.source, dt.date(2026, 1, 1))
    live.run(rows.schema)
    assert len(list((tmp_path / "source").glob("*.parquet"))) == 4
    assert seen == [small] and before == {key: spark.conf.get(key, None) for key in small}
    assert [r.total_orders for r in figures_to_mart(live.current()).collect()] == [40]


def test_all_orders_are_staged_once_for_an_incremental_mart(spark, sf0001, monkeypatch):
    staged, stage = [], runs.stage_orders
    monkeypatch.setattr(runs, "stage_orders", lambda raw: staged.append(raw) or stage(raw))
    assert runs.incremental_revenue_daily(spark, sf0001).count() > 0
    assert len(staged) == 1


def test_declared_tables_are_opened_without_a_job(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.create_tables()
    spark.sparkContext.setJobGroup("opened", "opening a table")
    try:
        lake.read("mart", "mart_revenue_daily")
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("opened")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_merge_stores_only_the_new_rows_apart(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.create_partitioned(stage_orders(raw_frame(spark, "raw_orders", [_order(i, "1", 1, 10, DAYS[i % 2]) for i in range(100)])), "staging", "stg_orders")
    new = stage_orders(raw_frame(spark, "raw_orders", [_order(2, "1", 1, 30, DAYS[1])]))
    merged = lake.merge(new, new, "staging", "stg_orders", ["order_id"])
    assert {r.order_id: int(r.total_amount) for r in merged.collect()} == {i: 30 if i == 2 else 10 for i in range(100)} and merged.count() == 100
    assert spark.read.parquet(f"{lake.root}/scratch/*").count() == 1


def test_file_stream_follows_the_manifest_and_takes_a_delivery_once(spark, tmp_path):
    header = "order_id,customer_id,product_id,quantity,unit_price,total_amount,order_date,order_status,shipping_address"
    files = [(f"orders_2026-01-0{d}_a.csv", "orders", dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc), f"{header}\n{d},1,1,1,5,5,2026-01-01,PAID,É\n") for d in (1, 2)]
    deliveries = spark.createDataFrame(files, "file_name string, entity string, arrived_at timestamp, body string")
    for landed in (deliveries.limit(1), deliveries):
        stream = OrderFileStream(spark, str(tmp_path))
        stream.land(landed)
        stream.run()
    assert sorted((r.order_id, r.shipping_address) for r in stream.rows().collect()) == [("1", "É"), ("2", "É")]
    followed = spark.read.text(f"{stream.checkpoint}/sources/0").where("value like '{%'")
    assert followed.count() > 0 and followed.where("value like '%.csv%'").isEmpty()
