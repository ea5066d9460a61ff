"""Hard negatives: rows of another label that score nearly as high as a row of the same label.

Each block of vectors keeps a cover tree. Its vectors get one more component
that makes them equally long, so that a greater inner product with a query means
a smaller distance from it. A node knows its centre and how far the vectors below
it lie from there at most. That bounds their inner products from both sides. A
search opens the most promising nodes first. It leaves out those that can't
hold a score within the wanted range, or none that is still among the best, and
scores the vectors of the leaves it reaches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.session import fresh_path

SCALE = 256.0
BLOCK_ROWS = 2048
ANCHOR_ROWS = 512
LEAF_ROWS = 8
OPENED_AT_ONCE = 128

ROWS = "id bigint, label string, vector array<double>"
BLOCK = "ids binary, labels array<string>, vectors binary, nodes binary"
ANCHORS = "anchors binary, anchor_ids binary, anchor_labels array<string>, anchor_vectors binary, least binary, most binary"
FOUND = "anchor bigint, window int, id bigint, score bigint"


def matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of floor(256 x), filled up with zeros where vectors differ in length."""
    whole = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for i, v in enumerate(vectors):
        whole[i, : len(v)] = v
    return np.floor(SCALE * whole)


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows, and nodes ``(first row, last row, first child, last child, radius)`` over it.

    The children of a node lie more than half its radius apart, and cover all
    its rows within that. The first row of a node is its centre. Ends are exclusive.
    """
    squares = (vectors**2).sum(axis=1)
    lift = np.sqrt(squares.max(initial=0) - squares)
    apart = squares[:, None] + squares[None, :] - 2 * (vectors @ vectors.T) + (lift[:, None] - lift[None, :]) ** 2
    apart = np.sqrt(np.maximum(apart, 0))
    order, nodes, todo = np.empty(len(vectors), np.int64), [], [(0, np.arange(len(vectors)))]
    for start, rows in todo:  # grows as nodes get children
        radius = apart[rows[0], rows].max()
        first = len(todo)
        if len(rows) <= LEAF_ROWS or not 0 < radius < np.inf:
            order[start : start + len(rows)] = rows
        else:
            left, at = rows, start
            while len(left):
                near = apart[left[0], left] <= radius / 2
                todo.append((at, left[near]))
                at, left = at + int(near.sum()), left[~near]
        nodes.append((start, start + len(rows), first, len(todo), radius))
    return order, np.array(nodes, float).reshape(-1, 5)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start to its end."""
    sizes = ends - starts
    return np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())


def best_in_windows(
    vectors: np.ndarray, ids: np.ndarray, nodes: np.ndarray, allowed: np.ndarray, query: np.ndarray, least: np.ndarray, most: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each range of scores from ``least`` to ``most``: the ``k`` best allowed rows and their scores, ties to the smaller id."""
    own, longest = query @ query, (vectors**2).sum(axis=1).max(initial=0)
    slack = 1e-9 * (own + longest) + 1e-9  # covers rounding in the distances
    bar, rows, scores = least.astype(float), np.empty(0, np.int64), np.empty(0)
    best = [(rows, scores)] * len(least)
    start, end, child, last = nodes[:, :4].astype(np.int64).T
    new, queue, low, high = np.zeros(1, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0)
    while len(new) or len(queue):
        distance = own + longest - 2 * (vectors[start[new]] @ query)
        near = np.sqrt(np.maximum(distance - slack, 0)) - nodes[new, 4]
        far = np.sqrt(np.maximum(distance + slack, 0)) + nodes[new, 4]
        queue = np.concatenate([queue, new])
        high = np.concatenate([high, (own + longest + slack - np.maximum(near, 0) ** 2) / 2])
        low = np.concatenate([low, (own + longest - slack - far**2) / 2])
        useful = ~((high[:, None] < bar) | (low[:, None] > most)).all(axis=1)
        queue, low, high = queue[useful], low[useful], high[useful]
        order = np.argsort(-high)
        opened, rest = queue[order[:OPENED_AT_ONCE]], order[OPENED_AT_ONCE:]
        queue, low, high = queue[rest], low[rest], high[rest]
        leaf = child[opened] == last[opened]
        found = _ranges(start[opened[leaf]], end[opened[leaf]])
        found = found[allowed[found]]
        if len(found):
            score = vectors[found] @ query
            for w in range(len(least)):
                inside = (score >= bar[w]) & (score <= most[w])
                if inside.any():
                    rows, scores = np.concatenate([best[w][0], found[inside]]), np.concatenate([best[w][1], score[inside]])
                    top = np.lexsort((ids[rows], -scores))[:k]
                    best[w] = rows[top], scores[top]
                    if len(top) == k:
                        bar[w] = max(bar[w], scores[top[-1]])
        new = _ranges(child[opened[~leaf]], last[opened[~leaf]])
    return best


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for at in range(0, len(frame), BLOCK_ROWS):
            part = frame.iloc[at : at + BLOCK_ROWS]
            vectors = matrix(part["vector"])
            order, nodes = cover_tree(vectors)
            ids, labels = part["id"].to_numpy("<i8")[order], part["label"].to_numpy()[order]
            yield pd.DataFrame({"ids": [ids.tobytes()], "labels": [labels], "vectors": [vectors[order].tobytes()], "nodes": [nodes.tobytes()]})


def _anchor_groups(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for at in range(0, len(frame), ANCHOR_ROWS):
            part = frame.iloc[at : at + ANCHOR_ROWS]
            packed = {
                "anchors": part["anchor"].to_numpy("<i8").tobytes(),
                "anchor_ids": part["id"].to_numpy("<i8").tobytes(),
                "anchor_labels": part["label"].to_numpy(),
                "anchor_vectors": matrix(part["vector"]).tobytes(),
                "least": np.concatenate(part["least"].to_list()).astype("<f8").tobytes(),
                "most": np.concatenate(part["most"].to_list()).astype("<f8").tobytes(),
            }
            yield pd.DataFrame({name: [value] for name, value in packed.items()})


def searched(index: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of every block for each anchor and range of scores, of its own label or of others.

    ``anchors`` has ``anchor, id, label, vector, least, most``; the last two are
    arrays of equal length, the same for all anchors.
    """

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for b in frame.itertuples():
                ids, own_ids, numbers = (np.frombuffer(x, "<i8") for x in (b.ids, b.anchor_ids, b.anchors))
                vectors, queries = np.frombuffer(b.vectors, "<f8").reshape(len(ids), -1), np.frombuffer(b.anchor_vectors, "<f8").reshape(len(own_ids), -1)
                size = max(vectors.shape[1], queries.shape[1])
                vectors, queries = (np.pad(m, ((0, 0), (0, size - m.shape[1]))) for m in (vectors, queries))
                nodes = np.frombuffer(b.nodes, "<f8").reshape(-1, 5)
                least, most = (np.frombuffer(x, "<f8").reshape(len(own_ids), -1) for x in (b.least, b.most))
                codes = pd.factorize(np.concatenate([b.labels, b.anchor_labels]))[0]
                labels, out = codes[: len(ids)], []
                for i, label in enumerate(codes[len(ids) :]):
                    allowed = ((labels == label) == same_label) & (ids != own_ids[i])
                    for w, (rows, scores) in enumerate(best_in_windows(vectors, ids, nodes, allowed, queries[i], least[i], most[i], k)):
                        out += zip([numbers[i]] * len(rows), [w] * len(rows), ids[rows], scores.astype(np.int64))
                yield pd.DataFrame(out, columns=["anchor", "window", "id", "score"])

    groups = math.ceil(anchors.count() / ANCHOR_ROWS)
    packed = anchors.repartition(max(1, groups)).mapInPandas(_anchor_groups, ANCHORS)
    # The stated anchors meet the index block by block; Spark picks the way by their size.
    found = index.crossJoin(packed).mapInPandas(search, FOUND)
    return found.withColumn("rank", F.expr("row_number() over (partition by anchor, window order by score desc, id)")).where(F.col("rank") <= k)


def mined(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the ``positives`` other rows of its label with the
    highest inner product. The negatives of each are the ``negatives`` best rows
    of other labels whose score is from ``least`` to ``most`` percent of the
    positive's. Ties go to the smaller key. Components x count as floor(256 x), and scores
    are exact up to 2^53. Rows with a null key, label or vector, or with a null, infinite
    or undefined component, take no part. Rows with the anchor's own key are
    neither positives nor negatives of it; a repeated anchor is mined for each time.
    """
    spark = vectors.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = fresh_path(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        whole = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
        return whole.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector"))

    index = stored(usable(vectors).mapInPandas(_blocks, BLOCK), "cover-trees")
    asked = stored(usable(anchors).withColumn("anchor", F.monotonically_increasing_id()), "anchors")
    any_score = asked.withColumn("least", F.array(F.lit(float("-inf")))).withColumn("most", F.array(F.lit(float("inf"))))
    near = stored(searched(index, any_score, True, positives), "positives")

    # One range of scores per positive; an anchor with fewer gets ranges that hold nothing.
    share = "cast(ceil(score * {0} / 100D) as double)", "cast(floor(score * {0} / 100D) as double)"
    limits = near.select("anchor", "rank", F.expr(share[0].format(least)).alias("low"), F.expr(share[1].format(most)).alias("high"))
    by_rank = limits.groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("rank", F.struct("low", "high")))).alias("ranges"))
    ranks = F.array(*[F.lit(r) for r in range(1, positives + 1)])
    windows = asked.join(by_rank, "anchor").select(
        "anchor", "id", "label", "vector",
        F.transform(ranks, lambda r: F.coalesce(F.try_element_at("ranges", r)["low"], F.lit(float("inf")))).alias("least"),
        F.transform(ranks, lambda r: F.coalesce(F.try_element_at("ranges", r)["high"], F.lit(float("-inf")))).alias("most"),
    )
    far = searched(index, stored(windows, "windows"), False, negatives)
    positive = near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = far.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(positive, ["anchor", "window"])
    return pairs.join(asked.select("anchor", F.col("id").alias("anchor_id")), "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
