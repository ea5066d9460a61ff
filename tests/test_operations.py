"""Payment alerts, expiry of personal data, payment outages, the dashboard cube and buyers of any period."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duckdb_rows
from tests.rows import raw_frame
from tidemart.operators import buyers, expiry, outages, sequences
from tidemart.operators import duckdb_operations_sql as q
from tidemart.plans import analytics, retention, streams
from tidemart.session import fresh_path
from tidemart.streaming.payment_alerts import PaymentAlerts, stream_payment_alerts


def day(n: int) -> dt.date:
    return dt.date(2024, 3, 1) + dt.timedelta(days=n)


def test_overdue_alerts_match_batch_statement(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert assert_matches(streams.overdue_payment_alerts(spark, folder), folder, q.OVERDUE_PAYMENT_ALERTS_SQL) > 0


def test_each_overdue_order_is_reported_once_across_restarts(spark):
    # Made-up orders: 1 is never paid, 2 is paid in time, 3 too late, 4 is cancelled in time, 5 comes again after its alert.
    loads = [(1, 0, "NEW"), (2, 0, "NEW"), (3, 1, "NEW"), (4, 0, "NEW"), (4, 2, " cancelled "), (5, 0, "NEW"), (5, 6, "SHIPPED"), (None, 9, "NEW")]
    orders = raw_frame(spark, "raw_orders", [{"order_id": i and str(i), "order_status": s, "_execution_date": day(d)} for i, d, s in loads])
    paid = [("2", 3, "Completed"), ("3", 5, "COMPLETED"), ("3", 8, "COMPLETED"), ("1", 2, "FAILED")]
    payments = raw_frame(spark, "raw_payments", [{"order_id": i, "payment_status": s, "_execution_date": day(d)} for i, d, s in paid])
    expected = {(1, day(0), day(3), "NEW", None), (3, day(1), day(4), "NEW", day(5)), (5, day(0), day(3), "NEW", None)}

    stream = PaymentAlerts(spark, fresh_path(spark, "alerts"))
    reported = []
    for n in range(10):  # one load a day, each handled by a new start of the stream
        today = F.col("_execution_date") == F.lit(day(n))
        orders.where(today).write.parquet(stream.lake.path("source/orders", str(n)))
        payments.where(today).write.parquet(stream.lake.path("source/payments", str(n)))
        stream.run()
        reported.append({r.order_id for r in stream.alerts().collect()})
    assert {tuple(r) for r in stream.alerts().select("order_id", "first_loaded", "due_on", "status", "paid_on").collect()} == expected
    assert stream.alerts().count() == 3
    assert reported[2] == set() and reported[3] == reported[4] == {1, 5}
    assert reported[5] == {1, 3, 5}  # nothing was loaded on the day before, so the clock stood still

    root = fresh_path(spark, "alerts")
    for _ in range(2):  # the second call finds all periods processed
        assert {tuple(r) for r in stream_payment_alerts(spark, orders, payments, root).collect()} == expected


def test_expired_customers_match_statement(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_matches(retention.expire_customer_data(spark, folder), folder, q.EXPIRE_CUSTOMER_DATA_SQL)


def test_payment_outages_match_statement(spark, sf0001, sf001, odd_dir):
    found = [assert_matches(analytics.payment_outages(spark, folder), folder, q.PAYMENT_OUTAGES_SQL) for folder in (sf0001, sf001, odd_dir)]
    assert sum(found) > 0


def test_runs_end_at_a_success_and_at_another_method(spark):
    # Made-up attempts: (id, order, method, minute, status). Ties in time are broken by id.
    rows = [
        (1, 1, "CARD", 0, "FAILED"), (2, 2, " card", 1, "failed"), (3, 3, "CARD", 1, "PENDING"), (4, 2, "CARD", 2, "COMPLETED"),
        (5, 4, "CARD", 2, "FAILED"), (6, None, "CARD", 9, "FAILED"), (7, 5, "CARD", 10, "FAILED"), (7, 5, "CARD", 10, "FAILED"),
        (8, 6, None, 3, "FAILED"), (9, 7, None, 4, "FAILED"), (10, 6, "CASH", 3, "COMPLETED"), (11, 8, "CASH", None, "FAILED"),
    ]
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data = [(i, o, m, None if t is None else start + dt.timedelta(minutes=t), s) for i, o, m, t, s in rows]
    attempts = spark.createDataFrame(data, "attempt_id long, order_id long, payment_method string, attempted_at timestamp, status string")
    got = {r.first_attempt_id: (r.payment_method, r.failed_attempts, r.orders, r.lost_orders) for r in outages.payment_outages(attempts, 2).collect()}
    assert got == {1: ("CARD", 2, 2, 1), 5: ("CARD", 3, 2, 2), 8: (None, 2, 2, 1)}
    assert outages.payment_outages(attempts.limit(0), 2).count() == 0


def test_cube_levels_match_statement(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert assert_matches(analytics.kpi_cube(spark, folder), folder, q.KPI_CUBE_SQL) > 8


@pytest.mark.parametrize("hashes", [14, 10])
def test_buyers_of_spans_are_close_to_the_true_numbers(spark, sf001, hashes):
    """With 2^14 hashes these data are counted exactly; with 2^10 they are estimated."""
    _, rows = duckdb_rows(sf001, q.BUYERS_OF_ANY_PERIOD_SQL)
    true = {(a, b): (n, m) for a, b, n, m in rows}
    if hashes == buyers.LOG2_HASHES:
        got = analytics.buyers_of_any_period(spark, sf001)
    else:
        daily = buyers.daily_buyers(analytics.Run(spark, sf001).orders, hashes)
        got = buyers.buyers_of_spans(daily, hashes)
    got = {(r.from_month, r.to_month): (r.buyers, r.returning_buyers) for r in got.collect()}
    assert got.keys() == true.keys()
    everyone = max(n for n, _ in true.values())
    slack = 0 if hashes == buyers.LOG2_HASHES else 0.15 * everyone
    assert all(abs(got[k][i] - true[k][i]) <= slack for k in true for i in (0, 1))


def test_sequences_match_all_combinations(spark, sf0001):
    """Few customers must suffice here, so that pairs and triples of a small data set are frequent."""
    got = sequences.next_purchases(analytics.Run(spark, sf0001).orders, 0.01, 2)
    assert assert_matches(got, sf0001, q.next_purchases_sql("0.01", 2)) > 0
    assert got.where("earlier_product is not null").count() > 0
