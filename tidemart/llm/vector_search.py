"""Exact search for the greatest inner products over an impact-ordered index.

The index keeps vectors in blocks. Each component is a posting whose impact is
its size; the postings of a block fall into segments of similar impact, largest
first. A search adds up one segment after another for all its queries. What the
segments still to come can add to a score is bounded by the length of the rest
of the vector times that of the query. Once that proves that few vectors can be
among the best, those are scored exactly and the rest of the postings is never
read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.session import fresh_path
from tidemart.sources.tables import read_table

SCALE = 256.0
SEGMENTS = 6
BLOCK_ROWS = 8192
QUERY_ROWS = 512
# Vectors left in doubt are scored one by one when they are at most this share of a block.
IN_DOUBT = 0.02
BLOCK = "ids binary, vectors binary, size int"
FOUND = "query_id bigint, query bigint, vec_id bigint, score bigint"


def packed_vectors(vectors: DataFrame, key: str, vector: str, rows: int) -> DataFrame:
    """Blocks of at most ``rows`` ids and vectors, each component x turned into floor(256 x).

    Null vectors, and those with a null, infinite or undefined component, are
    left out. Vectors shorter than others of their block are filled with zeros.
    """

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), rows):
                part = frame.iloc[at : at + rows]
                size = max(map(len, part["vector"]))
                whole = np.zeros((len(part), size))
                for i, v in enumerate(part["vector"]):
                    whole[i, : len(v)] = v
                ids = part["id"].to_numpy("<i8").tobytes()
                yield pd.DataFrame({"ids": [ids], "vectors": [np.floor(SCALE * whole).tobytes()], "size": [size]})

    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite)
    return whole.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")).mapInPandas(blocks, BLOCK)


def exact_scores(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products of matching rows as 64-bit integers; beyond their range, the greatest or least."""
    reach = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * max(1, vectors.shape[1])
    if reach < 2.0**53:
        return (vectors * queries).sum(axis=1).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(v, q)) for v, q in zip(vectors, queries)]
    return np.array([min(max(s, -(2**63)), 2**63 - 1) for s in exact], np.int64)


def best_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, vector row and score of a block's ``k`` best vectors for every query, ties to the smaller id."""
    impact = np.abs(vectors)
    top = impact.max(initial=0)
    level = np.minimum((impact * (SEGMENTS / top)).astype(np.int8), SEGMENTS - 1) if top else np.zeros(vectors.shape, np.int8)
    lengths = np.sqrt((queries**2).sum(axis=1))
    own = ids[:, None] == query_ids[None, :]
    sums = np.zeros((len(ids), len(query_ids)))
    for segment in reversed(range(SEGMENTS)):
        sums += np.where(level == segment, vectors, 0) @ queries.T
        rest = np.sqrt((np.where(level < segment, vectors, 0) ** 2).sum(axis=1))
        # The slack covers rounding in the sums and bounds.
        slack = rest[:, None] * lengths[None, :] * (1 + 1e-9) + 1e-9 * (1 + top * lengths[None, :] * vectors.shape[1])
        least = np.where(own, -np.inf, sums - slack)
        bar = np.partition(least, len(ids) - k, axis=0)[len(ids) - k] if len(ids) > k else np.full(len(query_ids), -np.inf)
        doubt = (sums + slack >= bar) & ~own
        if segment == 0 or doubt.sum() <= max(2 * k, IN_DOUBT * len(ids)) * len(query_ids):
            break
    query, row = np.nonzero(doubt.T)
    score = np.concatenate([exact_scores(vectors[row[i : i + 65536]], queries[query[i : i + 65536]]) for i in range(0, len(row), 65536)] or [np.empty(0, np.int64)])
    order = np.lexsort((ids[row], -score.astype(object) if len(score) and score.min() == -(2**63) else -score, query))
    query, row, score = query[order], row[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], row[rank < k], score[rank < k]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` with the greatest inner product.

    Rows with the query's own key are no candidates. Ties go to the smaller key.
    """
    spark = vectors.sparkSession
    index, asked = fresh_path(spark, "index"), fresh_path(spark, "queries")
    packed_vectors(vectors, key, vector, BLOCK_ROWS).write.parquet(index)
    packed_vectors(queries, key, vector, QUERY_ROWS).withColumn("query_block", F.monotonically_increasing_id()).write.parquet(asked)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for b in frame.itertuples():
                size = max(b.size, b.query_size)
                side = [np.frombuffer(v, "<f8").reshape(-1, n) if n else np.zeros((len(i) // 8, 0)) for i, v, n in ((b.ids, b.vectors, b.size), (b.query_ids, b.query_vectors, b.query_size))]
                block, wanted = (np.pad(m, ((0, 0), (0, size - m.shape[1]))) for m in side)
                ids, query_ids = np.frombuffer(b.ids, "<i8"), np.frombuffer(b.query_ids, "<i8")
                query, row, score = best_in_block(ids, block, query_ids, wanted, k)
                yield pd.DataFrame({"query_id": query_ids[query], "query": b.query_block * QUERY_ROWS + query, "vec_id": ids[row], "score": score})

    sought = spark.read.parquet(asked).selectExpr("ids query_ids", "vectors query_vectors", "size query_size", "query_block")
    # Blocks of the stated queries meet blocks of the index; Spark picks the way by their size.
    found = spark.read.parquet(index).crossJoin(sought).mapInPandas(search, FOUND)
    ranked = found.withColumn("rank", F.expr("row_number() over (partition by query_id, query order by score desc, vec_id)"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The best ``k`` neighbours of every row of ``embeddings`` whose id ``every`` divides, among all rows."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0), k)
