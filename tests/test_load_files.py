"""Withdrawing load files, and loads whose values are distributed unlike those before."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from tests.oracle import assert_matches, duckdb_rows
from tests.rows import raw_frame
from tidemart.operators import drift
from tidemart.operators import duckdb_operations_sql as q
from tidemart.plans import analytics


def test_withdrawal_of_each_file_matches_computing_revenue_again(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert assert_matches(analytics.file_withdrawal_impact(spark, folder), folder, q.FILE_WITHDRAWAL_IMPACT_SQL) > 0


def test_distances_match_exact_distributions(spark, sf0001):
    _, rows = duckdb_rows(sf0001, "SELECT _execution_date, total_amount, quantity FROM raw_orders")
    got = {(r.column_name, r.day): r for r in analytics.value_drift_check(spark, sf0001).where("table_name = 'raw_orders'").collect()}
    days = {r[0] for r in rows}
    for i, column in ((1, "total_amount"), (2, "quantity")):
        by_day = {d: [] for d in days}
        for r in rows:
            by_day[r[0]].append(None if r[i] is None else float(r[i]))
        checked = 0
        for day in days:
            window = [d for d in days if 1 <= (day - d).days <= 28]
            assert ((column, day) in got) == bool(window)
            if not window:
                continue
            usual_rows = [v for d in window for v in by_day[d]]
            new, usual = (np.sort([v for v in side if v is not None]) for side in (by_day[day], usual_rows))
            row = got[column, day]
            assert (row.value_count, row.usual_count) == (len(new), len(usual))
            assert math.isclose(row.null_share, 1 - len(new) / len(by_day[day]), abs_tol=1e-9)
            assert math.isclose(row.usual_null_share, 1 - len(usual) / len(usual_rows), abs_tol=1e-9)
            if len(new) == 0 or len(usual) == 0:
                assert row.distance is None and row.drifted is False
                continue
            points = np.concatenate([new, usual])
            shares = [np.searchsorted(side, points, side="right") / len(side) for side in (new, usual)]
            assert abs(row.distance - np.abs(shares[0] - shares[1]).max()) <= 0.02
            checked += 1
        assert checked > 100


def test_amounts_sent_in_another_unit_are_found(spark):
    # Made-up loads: the same 300 amounts a day, on the last day in cents.
    start = dt.date(2024, 5, 1)
    rows = [
        {"order_id": str(i), "total_amount": (10 + i) * (100 if day == 9 else 1), "quantity": i % 4, "_execution_date": start + dt.timedelta(days=day)}
        for day in range(10) for i in range(300)
    ]
    found = drift.value_drift(drift.load_profiles(raw_frame(spark, "raw_orders", rows), "raw_orders")).where("drifted").collect()
    assert [(r.column_name, r.day) for r in found] == [("total_amount", start + dt.timedelta(days=9))]
    assert found[0].distance > 0.9
