"""Staging and marts on a handful of hand-worked rows: duplicates, lenient ids, defaults, orphans, rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.rows import raw_frame
from tidemart.config import RunClock
from tidemart.operators import marts, staging

D1, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 3)


def _order(oid, cust, prod, qty, price, amount, date, status, day):
    return dict(order_id=oid, customer_id=cust, product_id=prod, quantity=qty, unit_price=price, total_amount=amount,
                order_date=date, order_status=status, shipping_address=" 1 Test Lane ", _execution_date=day)


@pytest.fixture(scope="module")
def staged(spark):
    orders = raw_frame(spark, "raw_orders", [
        _order("1", "1", "1", 2, 10.00, 20.00, "2024-01-01", "PENDING", D1),
        _order("01", "1", "1", 2, 10.00, 20.00, "2024-01-01", " completed ", D3),
        _order("2.0", "1", "2", 3, 5.00, None, "2024-01-03", "paid", D3),
        _order("3", "2", "1", None, 7.00, None, "2024-01-03", "SHIPPED", D3),
        _order("4", "99", "1", 1, 0.05, 0.05, "2024-01-01", "DELIVERED", D1),
        _order("5", "2", "99", 1, 20.00, 20.00, "2024-01-03", "COMPLETED", D3),
        _order("6", "1", "1", 1, 9.00, 9.00, "2024-01-01", None, D1),
        _order(None, "1", "1", 1, 9.00, 9.00, "2024-01-01", "COMPLETED", D1),
    ])
    # Names and addresses below are made up for the test.
    customers = raw_frame(spark, "raw_customers", [
        dict(customer_id="1", first_name=" Ada ", last_name="Stone", email=" ADA@Example.COM ", country=" fr"),
        dict(customer_id="2", first_name="Kim", last_name=None, email="kim@example.com", country=None),
        dict(customer_id="3", first_name="Lee", last_name="Park", email=None, country="us"),
    ])
    products = raw_frame(spark, "raw_products", [
        dict(product_id="1", product_name="Lamp", category="Home", price=10.00, cost=4.00),
        dict(product_id="2", product_name="Mug", category="Home", price=5.00, cost=None),
        dict(product_id="3", product_name="Pen", category="Office", price=None, cost=2.00),
    ])
    payments = raw_frame(spark, "raw_payments", [
        dict(payment_id="1", order_id="1", payment_method=" paypal", payment_amount=20.00, payment_status="completed"),
        dict(payment_id="2", order_id="2", payment_method=None, payment_amount=None, payment_status=None),
    ])
    return (
        staging.stage_orders(orders).cache(),
        staging.stage_customers(customers).cache(),
        staging.stage_products(products).cache(),
        staging.stage_payments(payments).cache(),
        orders,
    )


def test_staged_orders(staged):
    orders = {r.order_id: r for r in staged[0].collect()}
    assert sorted(orders) == [1, 2, 3, 4, 5, 6]
    assert orders[1].order_status == "COMPLETED" and orders[1]._execution_date == D3
    assert orders[2].total_amount == Decimal("15.00")
    assert orders[3].quantity == 1 and orders[3].total_amount is None
    assert orders[6].order_status == "UNKNOWN"
    assert orders[1].shipping_address == "1 Test Lane"


def test_staged_dimensions(staged):
    customers = {r.customer_id: (r.full_name, r.email, r.country) for r in staged[1].collect()}
    assert customers == {1: ("Ada Stone", "ada@example.com", "FR"), 2: (None, "kim@example.com", "UNKNOWN"), 3: ("Lee Park", None, "US")}
    products = {r.product_id: (r.price, r.cost, r.margin, r.margin_pct) for r in staged[2].collect()}
    assert products[1] == (Decimal("10.00"), Decimal("4.00"), Decimal("6.00"), Decimal("60.00"))
    assert products[2] == (Decimal("5.00"), Decimal("0.00"), Decimal("5.00"), None)
    assert products[3] == (Decimal("0.00"), Decimal("2.00"), Decimal("-2.00"), Decimal("0.00"))
    payments = {r.payment_id: (r.payment_method, r.payment_amount, r.payment_status) for r in staged[3].collect()}
    assert payments == {1: ("PAYPAL", Decimal("20.00"), "COMPLETED"), 2: (None, Decimal("0.00"), "PENDING")}


def test_ties_at_the_limit_keep_the_lower_id(spark):
    rows = [_order(str(i), "1", str(i), 1, 10.00, 10.00, "2024-01-01", "COMPLETED", D1) for i in range(1, 4)]
    orders = staging.stage_orders(raw_frame(spark, "raw_orders", rows))
    products = staging.stage_products(raw_frame(spark, "raw_products", [dict(product_id=str(i), product_name=f"P{i}") for i in range(1, 4)]))
    from tidemart.config import Profile

    two = Profile("two", ("COMPLETED",), 2, True)
    top = marts.build_top_products(orders, products, RunClock.of("2024-01-02"), two)
    assert [r.product_id for r in top.orderBy("rank").collect()] == [1, 2]


def test_staging_ignores_partitioning(spark, sf001):
    from tidemart.sources.tables import RawTables

    raw = RawTables(spark, sf001).orders
    a = staging.stage_orders(raw)
    b = staging.stage_orders(raw.repartition(13).sortWithinPartitions("shipping_address"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.groupBy("order_id").count().where("count > 1").count() == 0
