"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations
from tidemart.plans.context import Run


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_deduplication_limits_groups_before_the_shuffle(spark, sf001):
    plan = _plan(Run(spark, sf001).orders)
    limit_at = plan.find("WindowGroupLimit")
    assert limit_at >= 0
    # A partial group limit sits below (after, in the text) the exchange that feeds the window.
    assert plan.count("WindowGroupLimit") >= 2


def test_marts_aggregate_orders_before_joining_dimensions(spark, sf001):
    plan = _plan(Run(spark, sf001).customer_ltv())
    join_at = max(plan.find("BroadcastHashJoin"), plan.find("SortMergeJoin"), plan.find("ShuffledHashJoin"))
    assert join_at >= 0
    assert "HashAggregate" in plan[join_at:]


def test_top_products_limits_before_numbering(spark, sf001):
    plan = _plan(Run(spark, sf001).top_products())
    assert "TakeOrderedAndProject" in plan
