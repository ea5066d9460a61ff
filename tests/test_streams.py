"""Streaming jobs reach the same final state as their batch statements."""

from __future__ import annotations

from tests.oracle import assert_matches
from tidemart.operators import duckdb_sql as q
from tidemart.plans import runs, streams
from tidemart.plans.context import Run


def test_streaming_revenue_matches_batch_mart(spark, sf0001):
    assert_matches(streams.streaming_revenue_daily(spark, sf0001), sf0001, q.STREAMING_REVENUE_DAILY_SQL)


def test_watermarked_revenue_drops_late_rows(spark, sf0001):
    assert_matches(streams.streaming_revenue_watermarked(spark, sf0001), sf0001, q.STREAMING_REVENUE_WATERMARKED_SQL)


def test_order_state_changes_match_ordered_lag(spark, sf0001):
    assert_matches(streams.order_state_changes(spark, sf0001), sf0001, q.ORDER_STATE_CHANGES_SQL)
