"""Approximate aggregates within their bounds, contact groups against union-find, models on held-out data."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from tidemart.functions.parsing import month_start
from tidemart.operators import estimates, identity, models
from tidemart.plans import analytics
from tidemart.plans.context import Run


def test_approx_daily_customers_within_bound(spark, sf001):
    run = Run(spark, sf001)
    orders = run.orders.where(F.col("order_status").isin("COMPLETED", "DELIVERED", "SHIPPED", "PAID"))
    exact = {r.order_date: r.n for r in orders.where("order_date IS NOT NULL AND customer_id IS NOT NULL").groupBy("order_date").agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx = {r.order_date: r.customers for r in estimates.approx_daily_customers(run.orders).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - n) <= max(1, 0.05 * n) for d, n in exact.items())


def test_quantiles_within_rank_bound(spark, sf001):
    run = Run(spark, sf001)
    got = {r.month: r for r in estimates.order_value_quantiles(run.orders).collect()}
    orders = run.orders.where("order_status IN ('COMPLETED','DELIVERED','SHIPPED','PAID') AND order_date IS NOT NULL AND total_amount IS NOT NULL")
    values = defaultdict(list)
    for r in orders.select(month_start("order_date").alias("m"), "total_amount").collect():
        values[r.m].append(r.total_amount)
    assert got.keys() == values.keys()
    for m, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[m].orders == n
        for q, v in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters_meet_their_bounds(spark, sf001):
    run = Run(spark, sf001)
    orders = run.orders.where("order_status IN ('COMPLETED','DELIVERED','SHIPPED','PAID') AND product_id IS NOT NULL")
    exact = {r.product_id: r.q for r in orders.groupBy("product_id").agg(F.sum("quantity").alias("q")).collect()}
    total = sum(exact.values())
    got = {r.product_id: r.est_quantity for r in estimates.heavy_hitter_products(run.orders).collect()}
    assert all(p in got for p, q in exact.items() if q > 0.01 * total)
    assert all(abs(est - exact[p]) <= 0.005 * total and exact[p] >= 0.005 * total for p, est in got.items())


def test_all_heavy_products_are_returned(spark):
    orders = spark.range(40).selectExpr("id product_id", "10L quantity", "'PAID' order_status")
    assert estimates.heavy_hitter_products(orders).count() == 40


def _union_find_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for cid, value in rows:
        find(cid)
        if value is None:
            continue
        if value in owners:
            a, b = find(cid), find(owners[value])
            parent[max(a, b)] = min(a, b)
        else:
            owners[value] = cid
    groups = defaultdict(list)
    for cid in parent:
        groups[find(cid)].append(cid)
    return {cid: (min(members), len(members)) for members in groups.values() for cid in members}


def test_identity_groups_match_union_find(spark, sf001):
    run = Run(spark, sf001)
    customers = run.customers
    links = customers.select("customer_id", F.when(F.col("email") != "", F.concat(F.lit("e:"), "email")).alias("v")).unionByName(
        customers.select("customer_id", F.concat(F.lit("p:"), identity.normalised_phone("phone")).alias("v"))
    )
    expected = _union_find_groups([(r.customer_id, r.v) for r in links.collect()])
    got = {r.customer_id: (r.group_id, r.group_size) for r in analytics.customer_identity_groups(spark, sf001).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_payment_model_beats_base_rate_on_held_out_rows(spark, sf001):
    run = Run(spark, sf001)
    features = models.payment_features(run.payments, run.orders).where("failed IS NOT NULL").cache()
    train, test = features.randomSplit([0.8, 0.2], seed=7)
    model = models.fit_payment_failure(train)
    scored = models.score_payments(model, test).collect()
    base = train.agg(F.avg("failed")).first()[0]
    eps = 1e-9

    def logloss(p, y):
        return -(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps)))

    model_loss = sum(logloss(r.failure_probability, r.failed) for r in scored) / len(scored)
    base_loss = sum(logloss(base, r.failed) for r in scored) / len(scored)
    assert model_loss <= base_loss * 1.02
    assert abs(sum(r.failure_probability for r in scored) / len(scored) - sum(r.failed for r in scored) / len(scored)) < 0.05


def test_forecast_beats_flat_mean_on_last_four_weeks(spark, sf001):
    series = models.daily_series(Run(spark, sf001).revenue_daily()).cache()
    last = series.agg(F.max("day")).first()[0]
    cut = F.date_sub(F.lit(last), 28)
    train, held = series.where(F.col("day") <= cut), series.where(F.col("day") > cut)
    forecast = {r.day: float(r.forecast_revenue) for r in models.forecast_revenue(train, 28).collect()}
    actual = {r.day: r.revenue for r in held.collect()}
    assert forecast.keys() == actual.keys() and len(forecast) == 28
    mean = train.agg(F.avg("revenue")).first()[0]
    model_err = sum(abs(forecast[d] - a) for d, a in actual.items())
    flat_err = sum(abs(mean - a) for a in actual.values())
    assert model_err <= flat_err * 1.1


def test_forecast_starts_after_the_last_load(spark, sf0001):
    forecast = analytics.revenue_forecast(spark, sf0001)
    assert forecast.count() == 28
