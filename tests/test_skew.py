"""Results stay right when one key holds a third of all rows (made-up rows for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import raw_frame
from tidemart.config import RunClock
from tidemart.operators import audits, customers, marts, staging


@pytest.fixture(scope="module")
def skewed(spark):
    rows = []
    for i in range(3000):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i % 20)
        junk = i % 3 == 0
        rows.append(dict(
            order_id="n/a" if junk else str(i),
            customer_id="100" if i % 3 == 1 else str(i % 50),
            product_id=str(i % 7),
            quantity=1 + i % 4,
            unit_price=10.0,
            total_amount=float(10 * (1 + i % 4)),
            order_date=day.isoformat(),
            order_status="COMPLETED",
            shipping_address=f"{i} Test Road",
            _execution_date=day,
        ))
    raw = raw_frame(spark, "raw_orders", rows).repartition(6)
    people = raw_frame(spark, "raw_customers", [dict(customer_id=str(i), first_name="A", last_name=str(i)) for i in list(range(50)) + [100]])
    return raw, people, rows


def test_hot_customer_ltv_is_exact(spark, skewed):
    raw, people, rows = skewed
    orders = staging.stage_orders(raw)
    ltv = marts.build_customer_ltv(orders, staging.stage_customers(people), RunClock.of("2024-02-01"))
    hot = ltv.where("customer_id = 100").first()
    expected = [r for r in rows if r["customer_id"] == "100" and r["order_id"] != "n/a"]
    assert hot.total_orders == len(expected) == 1000
    assert hot.lifetime_value == Decimal(sum(r["total_amount"] for r in expected)).quantize(Decimal("0.01"))


def test_junk_key_collapses_to_one_staged_row(spark, skewed):
    raw, _, _ = skewed
    staged = staging.stage_orders(raw)
    assert staged.where("order_id = 0").count() == 1
    assert staged.count() == 2001


def test_version_ranks_of_the_hot_key_are_dense(spark, skewed):
    raw, _, rows = skewed
    versions = audits.raw_order_versions(raw).where("order_id = 0")
    ranks = sorted(r.version_rank for r in versions.select("version_rank").collect())
    distinct_junk = len({(r["customer_id"], r["product_id"], r["quantity"], r["shipping_address"], r["_execution_date"]) for r in rows if r["order_id"] == "n/a"})
    assert ranks == list(range(1, distinct_junk + 1))
    assert versions.where(F.col("versions") != distinct_junk).count() == 0


def test_order_gaps_for_the_hot_customer(spark, skewed):
    raw, _, rows = skewed
    gaps = customers.customer_order_gaps(staging.stage_orders(raw)).where("customer_id = 100").first()
    days = sorted(dt.date.fromisoformat(r["order_date"]) for r in rows if r["customer_id"] == "100" and r["order_id"] != "n/a")
    diffs = [(b - a).days for a, b in zip(days, days[1:])]
    assert gaps.orders == len(days) and gaps.max_gap_days == max(diffs)
    assert abs(gaps.mean_gap_days - sum(diffs) / len(diffs)) < 1e-9


def test_contact_groups_follow_long_chains(spark):
    from tidemart.operators.identity import connected_accounts

    # Made-up accounts: 1..300 form one chain (odd accounts share a phone with the next account, even
    # accounts an email), 301..310 stand alone, and 400..599 all share one email.
    rows = [
        (i, f"link{i if i % 2 == 0 else i - 1}@example.com", f"+1 555 {i if i % 2 == 1 else i - 1:04d}")
        for i in range(1, 301)
    ]
    rows += [(i, f"solo{i}@example.com", None) for i in range(301, 311)]
    rows += [(i, "shared@example.com", None) for i in range(400, 600)]
    accounts = spark.createDataFrame(rows, "customer_id long, email string, phone string")
    got = {r.customer_id: (r.group_id, r.group_size) for r in connected_accounts(accounts).collect()}
    assert {got[c] for c in range(1, 301)} == {(1, 300)}
    assert {got[c] for c in range(301, 311)} == {(c, 1) for c in range(301, 311)}
    assert {got[c] for c in range(400, 600)} == {(400, 200)}
