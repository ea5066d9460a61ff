"""Hard negatives against a full ranking of all rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidemart.llm import hard_negatives


def _vectors():
    """Made-up vectors: random ones, near and exact copies with other labels, and rows that can't be used."""
    rng = np.random.default_rng(5)
    random = rng.normal(0, 0.2, (400, 12))
    near = random[:1] * rng.uniform(0.5, 1, (150, 1)) + rng.normal(0, 0.01, (150, 12))
    rows = [(i, [float(x) for x in v], str(i % 4)) for i, v in enumerate([*random, *near, *[random[7]] * 60])]
    broken = [(900, None, "1"), (901, [None] * 12, "1"), (902, [float("nan")] * 12, "1"), (903, [float("inf")] * 12, "1"), (904, rows[0][1], None), (905, [], "2")]
    return rows, broken


def test_mined_rows_match_a_full_ranking(spark):
    rows, broken = _vectors()
    table = spark.createDataFrame([(*r, "x") for r in rows + broken], "vec_id bigint, embedding array<double>, label string, score string")
    got = hard_negatives.mined(table, table.where(F.col("vec_id") % 9 == 0), positives=4, negatives=3).collect()
    whole = np.floor(256 * np.array([v for _, v, _ in rows])).astype(int)
    ids, labels, expected = np.arange(len(rows)), np.array([x for *_, x in rows]), []
    for q in range(0, len(rows), 9):
        score = whole @ whole[q]
        ranked = [i for i in np.lexsort((ids, -score)) if i != q]
        for p in [i for i in ranked if labels[i] == labels[q]][:4]:
            wanted = [i for i in ranked if labels[i] != labels[q] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            expected += [(q, p, rank + 1, i, score[p], score[i]) for rank, i in enumerate(wanted[:3])]
    assert sorted(map(tuple, got)) == sorted(expected) and expected
    assert hard_negatives.mined(table, table.limit(0)).count() == 0
    assert hard_negatives.mined(table.limit(0), table).count() == 0


def test_tree_covers_its_rows_and_skips_most_of_a_far_cluster():
    rng = np.random.default_rng(2)
    vectors = np.floor(np.concatenate([rng.normal(0, 1, (1000, 8)) + 300 * np.eye(8)[0], rng.normal(0, 1, (1000, 8)) - 300 * np.eye(8)[0]]))
    order, nodes = hard_negatives.cover_tree(vectors)
    assert sorted(order) == list(range(2000))
    placed = vectors[order]
    for start, end, _, _, radius in nodes:
        part = placed[int(start) : int(end)]
        assert np.sqrt(((part - part[0]) ** 2).sum(axis=1)).max() <= radius + 1e-6

    class Counting(np.ndarray):
        read = 0

        def __getitem__(self, at):
            Counting.read += np.size(at)
            return np.asarray(super().__getitem__(at))

    found = hard_negatives.best_in_windows(placed.view(Counting), np.arange(2000), nodes, np.ones(2000, bool), vectors[0], np.array([-np.inf]), np.array([np.inf]), 3)
    assert len(found[0][0]) == 3 and Counting.read < 1500
