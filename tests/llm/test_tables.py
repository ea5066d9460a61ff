"""Conversations, web addresses and vectors against brute-force versions on rows made up for the tests."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from tidemart.llm import chat, url_rules, vector_search


def test_conversations_read_back_whatever_they_hold(spark):
    odd = "a<|user|>\n<\\|b</s>\n<\\\\/s>|>|\\>$1\\"  # made up: tries to end and begin turns
    turns = {1: [("user", "hi"), ("assistant", odd), ("user", ""), ("assistant", "bye")], 2: [("assistant", odd)], 3: [("us|>\ner", odd), ("", "")]}
    rows = [(c, i, role or None, text or None, "x") for c, ts in turns.items() for i, (role, text) in enumerate(ts)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, formatted string")
    got = {r.conv_id: r for r in chat.read_back(chat.formatted(table)).collect()}
    for c, expected in turns.items():
        assert [(t.role, t.text) for t in got[c].turns] == expected
        assert got[c].learned == "".join(text for role, text in expected if role == "assistant")
    assert [got[c].valid for c in (1, 2, 3)] == [True, False, False]
    assert chat.conversation_digests(table.limit(0)).count() == 0


def test_longest_rule_wins(spark):
    rules = [*url_rules.RULES, url_rules.Rule("com", "/fr/x", "block"), url_rules.Rule("a.com", "/", "block")]
    hosts, paths = ["org", "example.org", "www.EXAMPLE.org", "myexample.org", "b.com", "x.a.com", "a.com.", ""], ["", "/", "/es/1", "/en/12", "/fr/xy", "/fr/?q=/de/", "/de/#a"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "org/", "http://a.com/u?x=http://b.com/fr/"]
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, *urls[:1] * 1])], "page_id bigint, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judged(table, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    for i, url in enumerate(urls):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        assert got[i] == (host, path, best and best.host + best.path, best.verdict if best else "allow"), url
    assert url_rules.judged(table.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def test_repeated_pages_are_each_returned(spark):
    table = spark.createDataFrame([(1, "http://a.org/")] * 3, "page_id bigint, url string")
    rules = spark.createDataFrame(list(url_rules.RULES), "host string, path string, verdict string")
    assert [r.rule for r in url_rules.judged(table, rules).collect()] == ["org/"] * 3


def test_nearest_vectors_are_exact(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(0, 0.2, (600, 16)))]
    vectors += [(600, vectors[3][1]), (601, vectors[3][1]), (602, None), (603, [None] * 16), (604, [float("nan")] * 16), (605, [float("inf")] * 16)]
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")
    got = vector_search.nearest(table, table.where(F.col("vec_id") % 7 == 3), 5).collect()
    whole = np.floor(256 * np.array([v for _, v in vectors[:602]])).astype(int)
    expected = []
    for q in range(3, 602, 7):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(602), -score)) if i != q][:5]
        expected += [(q, rank + 1, i, score[i]) for rank, i in enumerate(best)]
    assert sorted(map(tuple, got)) == expected
    assert vector_search.nearest(table, table.limit(0)).count() == 0


def test_huge_components_are_scored_exactly():
    big = np.array([[2.0**40, 3.0]]), np.array([[2.0**20, 5.0]])
    assert vector_search.exact_scores(*big).tolist() == [2**60 + 15]
