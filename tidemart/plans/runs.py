"""End-to-end jobs: landing-file ingest, reloads, upserts, the daily transform and the exports.

Each job of ``(spark, data_dir)`` works in the lake at ``lake_root``, or in a fresh
one below the cluster's shared folder. The raw tables in ``data_dir`` stay
untouched: a lasting lake starts with a copy of them, and a fresh one holds only
the execution dates that the job reloads.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.config import BASIC, RunClock
from tidemart.operators import ingest, quality, reports
from tidemart.operators.frames import with_totals
from tidemart.operators.staging import stage_orders
from tidemart.plans import refresh
from tidemart.plans.context import Run
from tidemart.schemas import LAYER_TABLES, MART_TABLES, TABLE_KEYS
from tidemart.session import checkpointed, concurrently
from tidemart.sources import exports, landing
from tidemart.sources.layers import Lake
from tidemart.sources.tables import RawTables

# Run date of the daily run unless told otherwise: the day of the last landed files.
DAILY_AS_OF = dt.date(2027, 1, 9)
# Execution date that the reload job replaces unless told otherwise.
RELOAD_DATE = dt.date(2026, 12, 29)


def _raw_layer(run: Run, lake_root: str | None = None) -> ingest.RawLayer:
    return ingest.RawLayer(run.lake, run.raw.by_name(), lasting=lake_root is not None)


def landed_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict and reason for every landed delivery; invalid files are copied to a quarantine folder."""
    run = Run(spark, data_dir, label="landed_file_validation")
    area = ingest.Landing(spark, run.lake, run.raw.landed_files, keep_records=False)
    return area.verdicts.select("file_name", "arrived_at", "entity", "valid", "reason", "records")


def parse_landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order rows of the valid latest delivery of every landed order file."""
    run = Run(spark, data_dir, label="parse_landed_orders")
    area = ingest.Landing(spark, run.lake, run.raw.landed_files.where(F.col("entity") == "orders"))
    return area.rows("orders")


def daily_ingest(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Ingest all landed files into the raw layer by execution date; one row per entity and date loaded."""
    run = Run(spark, data_dir, label="daily_ingest", lake_root=lake_root)
    summary, _, _ = ingest.ingest(spark, _raw_layer(run, lake_root), run.raw.landed_files, run.clock.now)
    return summary


def rerun_execution_date(spark: SparkSession, data_dir: str, day: dt.date = RELOAD_DATE, lake_root: str | None = None) -> DataFrame:
    """Reload one execution date of raw orders from its landed files; all other dates stay."""
    run = Run(spark, data_dir, label="rerun_execution_date", lake_root=lake_root)
    raw = _raw_layer(run, lake_root)
    area = ingest.Landing(spark, run.lake, run.raw.landed_files.where(F.col("entity") == "orders"))
    ingest.load_entity(raw, area, "orders", run.clock.now, day)
    return raw.read("raw_orders")


def upsert_orders_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge orders staged from the valid landed order files into staged orders, date partition by date.

    An updated order's ``_loaded_at`` is the time at which its file arrived.
    """
    run = Run(spark, data_dir, label="upsert_orders_by_date")
    run.lake.create_partitioned(run.orders.hint("rebalance", "_execution_date"), "staging", "stg_orders")
    area = ingest.Landing(spark, run.lake, run.raw.landed_files.where(F.col("entity") == "orders"))
    arrivals = area.loadable("orders").select(F.col("file_name").alias("_source_file"), F.col("arrived_at").alias("_loaded_at"))
    raw_rows = area.rows("orders").join(arrivals, "_source_file")
    updates = stage_orders(raw_rows.select(*ingest.raw_columns("raw_orders")))
    updates = checkpointed(updates)
    return run.lake.merge(updates, updates, "staging", "stg_orders", ["order_id"])


def transform_run(spark: SparkSession, data_dir: str, as_of=None, raw: RawTables | None = None, lake_root: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Rebuild the four staged tables, then the three marts (one ``_updated_at``), then check the marts.

    The marts are written only after all staging is written; a rerun over the
    same raw layer rewrites the same tables. Failing checks are reported, and
    stop the run only when ``raise_on_failure`` is set.
    """
    run = Run(spark, data_dir, as_of=as_of, label="transform_run", raw=raw, lake_root=lake_root)
    run.stage()
    m = run.build_marts()
    checks = run.lake.replace(
        quality.mart_checks(m["mart_revenue_daily"], m["mart_top_products"], m["mart_customer_ltv"], run.clock.as_of),
        "reports",
        "mart_checks",
    )
    if raise_on_failure:
        quality.raise_on_failure(checks)
    return checks


def standalone_run(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The lighter job end to end: stage with the basic profile, build the basic marts, report table sizes."""
    run = Run(spark, data_dir, as_of=as_of, profile=BASIC, label="standalone_run")
    run.stage()
    tables = {name: run.staged(name) for name in ("stg_orders", "stg_customers", "stg_products", "stg_payments")}
    tables.update(run.build_marts())
    return reports.row_counts(tables)


def write_dashboard_reports(lake: Lake, marts: dict[str, DataFrame], folder: str = "reports") -> dict[str, str]:
    """Write the four dashboard reports as JSON documents into a folder of the lake; returns their paths."""
    daily, top, ltv = marts["mart_revenue_daily"], marts["mart_top_products"], marts["mart_customer_ltv"]
    docs = {
        "revenue": reports.recent_revenue(daily),
        "top_products": reports.product_leaderboard(top),
        "top_customers": reports.customer_leaderboard(ltv),
        "summary": reports.kpi_summary(daily, ltv, top),
    }
    paths = {name: lake.path(folder, f"{name}.json") for name in docs}
    concurrently({name: (lambda n=name: exports.write_json(docs[n].coalesce(1), paths[n])) for name in docs})
    return paths


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's report set as JSON documents; one row per report with its record count."""
    run = Run(spark, data_dir, label="dashboard_refresh")
    run.stage("stg_orders", "stg_customers", "stg_products")
    paths = write_dashboard_reports(run.lake, run.build_marts())
    counts = [
        spark.read.json(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report_name"), "row_count")
        for name, path in paths.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


RECENT_REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("orders", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("revenue", T.DecimalType(28, 2)),
        T.StructField("aov", T.DecimalType(28, 2)),
    ]
)


def report_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recent revenue report as JSON lines (nulls kept) and return it as read back."""
    run = Run(spark, data_dir, label="report_json_export")
    path = run.lake.path("reports", "revenue.json")
    exports.write_json(reports.recent_revenue(run.revenue_daily()).coalesce(1), path)
    return exports.read_json(spark, path, RECENT_REVENUE_SCHEMA)


def csv_export_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four staged tables as headered CSV folders; return staged orders as read back."""
    run = Run(spark, data_dir, label="csv_export_staging")
    for name in ("stg_orders", "stg_customers", "stg_products", "stg_payments"):
        exports.write_csv(run.staged(name), run.lake.path("export", name))
    return exports.read_csv(spark, run.lake.path("export", "stg_orders"), run.orders.schema)


def warehouse_sync(spark: SparkSession, data_dir: str, url: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Replace the three marts in a relational warehouse and read the daily mart back in parallel.

    Without ``url``, an embedded in-memory database private to this job serves
    as the warehouse (no server is started).
    """
    run = Run(spark, data_dir, label="warehouse_sync")
    run.stage("stg_orders", "stg_customers", "stg_products")
    m = run.build_marts()
    url = url or f"jdbc:derby:memory:tidemart_{uuid.uuid4().hex[:8]};create=true"
    properties = properties or {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    for name, df in m.items():
        exports.write_jdbc(df, url, name.upper(), properties)
    bounds = m["mart_revenue_daily"].agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).first()
    lo = bounds.lo.isoformat() if bounds.lo else None
    hi = (bounds.hi + dt.timedelta(days=1)).isoformat() if bounds.hi else None
    back = exports.read_jdbc(spark, url, "MART_REVENUE_DAILY", properties, "order_date", lo, hi)
    return back.select([F.col(c.upper()).alias(c) for c in m["mart_revenue_daily"].columns]).select(
        "order_date",
        "total_orders",
        "total_quantity",
        F.col("total_revenue").cast("decimal(28,2)"),
        F.col("average_order_value").cast("decimal(28,2)"),
        "_updated_at",
    )


def end_to_end_run(spark: SparkSession, data_dir: str, as_of=DAILY_AS_OF, lake_root: str | None = None) -> DataFrame:
    """The daily run: ingest landed files, rebuild staging and marts, check everything, write the reports.

    Output: the raw and mart check rows on the tables after the run. Every
    step replaces what it writes, so starting again in the same lake after a stop
    at any step gives the same tables apart from load and update timestamps.
    """
    run = Run(spark, data_dir, as_of=as_of, label="end_to_end_run", lake_root=lake_root)
    checks, _ = load_and_transform(_raw_layer(run, lake_root), run.raw.landed_files, run.clock)
    return checks


def load_and_transform(raw: ingest.RawLayer, landed_files: DataFrame, clock: RunClock) -> tuple[DataFrame, dict[str, DataFrame]]:
    """One daily run on a raw layer and its lake; returns the check rows and the marts.

    Landed files and reports of a run date have their own folders, so later runs
    in the lake keep them.
    """
    lake = raw.lake
    _, _, raw_checks = ingest.ingest(lake.spark, raw, landed_files, clock.now, area=f"landing/{clock.as_of}")
    tables = RawTables(lake.spark, lake.root, reader=raw.read)
    run = Run(lake.spark, lake.root, as_of=clock.as_of, raw=tables, lake_root=lake.root)
    run.stage()
    marts = run.build_marts()
    mart_checks = lake.replace(
        quality.mart_checks(marts["mart_revenue_daily"], marts["mart_top_products"], marts["mart_customer_ltv"], clock.as_of),
        "reports",
        "mart_checks",
    )
    write_dashboard_reports(lake, marts, f"reports/{clock.as_of}")
    return raw_checks.unionByName(mart_checks), marts


# Time of day at which the daily run picks up what has been delivered.
PICK_UP_HOUR = 6


def daily_runs_one_lake(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """The daily run, day after day, on one lake; one row of figures per run.

    A run picks up the deliveries that arrived before 06:00 UTC of its date. It
    reloads only the execution dates they belong to, each from all files delivered for
    it so far, and updates staged tables and marts from what these change. A run's
    row is written last, so a start in the same lake goes on with the run that was
    stopped and skips those that were finished.
    """
    first = Run(spark, data_dir, label="daily_runs_one_lake", lake_root=lake_root)
    lake = first.lake
    raw = ingest.RawLayer(lake, first.raw.by_name(), lasting=True)
    landed = first.raw.landed_files.withColumn(
        "run_date", F.date_add(F.to_date(F.col("arrived_at") - F.expr(f"interval {PICK_UP_HOUR} hours")), 1)
    ).withColumn("file_date", F.regexp_extract("file_name", landing.FILE_DATE, 1))
    deliveries = {r.run_date: r["count"] for r in landed.groupBy("run_date").count().collect()}  # one row per day
    refresh.prepare(raw, first.clock)
    for day in sorted(deliveries):
        if lake.has("runs", day.isoformat()):
            continue
        new = landed.where(F.col("run_date") == F.lit(day)).select("entity", "file_date").distinct()
        files = landed.where(F.col("run_date") <= F.lit(day)).join(new, ["entity", "file_date"], "left_semi")
        _, checks = refresh.load_and_refresh(raw, files.select(*first.raw.landed_files.columns), RunClock.of(day), day.isoformat())
        marts = {name: lake.read("mart", name) for name in MART_TABLES}
        write_dashboard_reports(lake, marts, f"reports/{day}")
        kpis = reports.kpi_summary(marts["mart_revenue_daily"], marts["mart_customer_ltv"], marts["mart_top_products"])
        counts = checks.agg(
            F.sum(F.when(F.col("check_name") == "count_check", F.col("observed"))).alias("raw_rows"),
            F.count_if(~F.coalesce("passed", F.lit(False))).alias("failed_checks"),
        )
        row = with_totals(kpis, counts).select(
            F.lit(day).alias("run_date"),
            F.lit(deliveries[day]).cast("bigint").alias("deliveries"),
            "raw_rows",
            "total_orders",
            "total_revenue",
            "total_customers",
            "avg_ltv",
            "failed_checks",
        )
        lake.replace(row, "runs", day.isoformat())
    if not deliveries:
        return spark.createDataFrame([], DAILY_RUN_COLUMNS)
    return spark.read.schema(DAILY_RUN_COLUMNS).parquet(*[lake.path("runs", day.isoformat()) for day in sorted(deliveries)])


DAILY_RUN_COLUMNS = (
    "run_date date, deliveries bigint, raw_rows bigint, total_orders bigint, total_revenue decimal(38,2), "
    "total_customers bigint, avg_ltv decimal(38,2), failed_checks bigint"
)


def lake_schema_check(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Columns, types, keys and nulls that a lake stores after its tables were created and filled."""
    run = Run(spark, data_dir, label="lake_schema_check", lake_root=lake_root)
    raw = ingest.RawLayer(run.lake, run.raw.by_name(), lasting=True)
    run.lake.create_tables()
    transform_run(spark, data_dir, raw=RawTables(spark, run.lake.root, reader=raw.read), lake_root=run.lake.root)
    return quality.stored_columns({name: run.lake.read(layer, name) for name, (layer, _) in LAYER_TABLES.items()}, TABLE_KEYS)


def landed_file_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landed deliveries per entity, execution date (from the file name) and reason, with their records."""
    verdicts = landed_file_validation(spark, data_dir).where(~F.col("valid"))
    file_date = F.to_date(F.regexp_extract("file_name", landing.FILE_DATE, 1))
    return verdicts.groupBy("entity", file_date.alias("execution_date"), "reason").agg(
        F.count(F.lit(1)).alias("files"), F.sum("records").cast("bigint").alias("records")
    )


def _restaged_orders(run: Run) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Staged orders before and after loading the landed order files, and the order ids the load touched."""
    from tidemart.functions.parsing import parse_id
    from tidemart.operators.staging import restage_orders

    raw = _raw_layer(run)
    before = run.lake.replace(stage_orders(raw.read("raw_orders")), "staging", "stg_orders")
    area = ingest.Landing(run.spark, run.lake, run.raw.landed_files.where(F.col("entity") == "orders"))
    new_rows = checkpointed(area.rows("orders"))
    if new_rows.isEmpty():
        return before, before, before.select("order_id").limit(0)
    reloaded = new_rows.select("_execution_date").distinct()
    old_rows = raw.read("raw_orders").join(reloaded, "_execution_date", "left_semi")
    touched = checkpointed(
        old_rows.select(parse_id("order_id").alias("order_id")).unionByName(new_rows.select(parse_id("order_id").alias("order_id")))
    )
    ingest.load_entity(raw, area, "orders", run.clock.now)
    after = raw.read("raw_orders")
    return before, run.lake.replace(restage_orders(before, after, touched), "staging", "stg_orders_incremental"), touched


def incremental_stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders after loading the landed order files, restaging only the order ids the load touched."""
    return _restaged_orders(Run(spark, data_dir, label="incremental_stage_orders"))[1]


def incremental_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily revenue mart after loading the landed order files, recomputing only the order dates touched.

    Orders are compared before and after only if the load touched them; all others are the same rows.
    """
    from tidemart.operators.marts import build_revenue_daily, refresh_revenue_daily

    run = Run(spark, data_dir, label="incremental_revenue_daily")
    before, after, loaded = _restaged_orders(run)
    mart_before = run.lake.replace(build_revenue_daily(before, run.clock), "mart", "mart_revenue_daily_before")
    old, new = before.join(loaded, "order_id", "left_semi"), after.join(loaded, "order_id", "left_semi")
    changed = new.join(old, [c for c in after.columns if c != "_loaded_at"], "left_anti").select("order_id")
    gone = old.join(new, "order_id", "left_anti").select("order_id")
    ids = changed.unionByName(gone).distinct()
    touched = (
        old.join(ids, "order_id", "left_semi").select("order_date")
        .unionByName(new.join(ids, "order_id", "left_semi").select("order_date"))
    )
    return run.lake.replace(refresh_revenue_daily(mart_before, after, touched, run.clock), "mart", "mart_revenue_daily")
