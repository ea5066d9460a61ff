"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint holds one bit per bit position of the documents' shingle hashes:
1 where over half the hashes have a 1. Two documents are linked when their
fingerprints differ in at most ``radius`` bits.

Candidates come from bit masks with a guarantee. Every bit position gets a
non-zero vector of ``radius + 1`` bits, and every non-zero vector ``v`` of that
length makes a mask of the positions whose vector has an odd overlap with
``v``. At most ``radius`` differing positions span less than the whole space,
so some ``v`` overlaps evenly with all of them: that mask leaves them all out,
and the two fingerprints meet in its table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.components import components
from tidemart.llm.workers import release_memory
from tidemart.session import checkpointed
from tidemart.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
# Tables compare the members of a bucket up to this many distinct fingerprints; beyond it,
# meeting at shared neighbours costs less than comparing.
BUCKET_LIMIT = 16384


def fingerprint_of(text: bytes | None, shingle: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> int:
    """The fingerprint of one UTF-8 text as a signed 64-bit integer; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        size = min(1 << 16, n - at)
        part = words[at : at + size + shingle - 1]
        shingles = zip(*[part[i:] for i in range(shingle)]) if len(part) >= shingle else [part]
        hashes = np.fromiter((xxh64_intdigest(b" ".join(s), seed) for s in shingles), "<u8", size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> Column:
    """Column of the fingerprints of text column ``text``."""

    @F.pandas_udf("bigint")
    def marked(texts: pd.Series) -> pd.Series:
        release_memory()
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return marked(F.col(text).cast("binary"))


def covering_masks(radius: int) -> list[int]:
    """Masks such that any two fingerprints within ``radius`` bits agree under at least one."""
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    masks = [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]
    return [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in masks]


def _linked_in_buckets(prints: np.ndarray, bucket: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each fingerprint to the first of those it reaches inside its bucket.

    ``bucket`` numbers the buckets in order. Rows are compared with the row k
    places later for k = 1, 2, ... while some bucket is that long, and joined in
    a forest, so no list of pairs is kept.
    """
    parent = np.arange(len(prints))
    ends = np.searchsorted(bucket, bucket, side="right")
    rows = np.arange(len(prints))
    step = 1
    while len(rows := rows[rows + step < ends[rows]]):
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= radius]
        a, b = parent[near], parent[near + step]
        while len(apart := np.flatnonzero(a != b)):
            a, b = a[apart], b[apart]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := parent[parent], parent):
                parent = up
            a, b = parent[a], parent[b]
        step += 1
    moved = np.flatnonzero(parent != np.arange(len(prints)))
    return prints[moved], prints[parent[moved]]


def _bucket_links(frames: Iterator[pd.DataFrame], radius: int, limit: int) -> Iterator[pd.DataFrame]:
    """Links within the buckets of rows sorted by ``(mask, masked)``; members of larger buckets as ``(a, null)``."""

    def linked(part: pd.DataFrame) -> pd.DataFrame:
        first = (part["mask"].diff().ne(0) | part["masked"].diff().ne(0)).to_numpy()
        bucket = np.cumsum(first)
        shared = np.bincount(bucket)[bucket] > 1
        a, b = _linked_in_buckets(part["print"].to_numpy().view("u8")[shared], bucket[shared], radius)
        return pd.DataFrame({"a": a.view("i8"), "b": pd.array(b.view("i8"), "Int64")})

    def crowded(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"a": part["print"].to_numpy(), "b": pd.array([None] * len(part), "Int64")})

    open_rows, crowd = None, None
    for frame in frames:
        if crowd is not None:
            same = ((frame["mask"] == crowd[0]) & (frame["masked"] == crowd[1])).to_numpy()
            yield crowded(frame[same])
            if same.all():
                continue
            frame, crowd = frame[~same], None
        rows = frame if open_rows is None else pd.concat([open_rows, frame], ignore_index=True)
        if rows.empty:
            continue
        key = rows["mask"].iloc[-1], rows["masked"].iloc[-1]
        last = ((rows["mask"] == key[0]) & (rows["masked"] == key[1])).to_numpy()
        open_rows, rows = rows[last], rows[~last]
        sizes = rows.groupby(["mask", "masked"], sort=False)["print"].transform("size").to_numpy() if len(rows) > limit else np.zeros(len(rows))
        if (sizes > limit).any():
            yield crowded(rows[sizes > limit])
            rows = rows[sizes <= limit]
        yield linked(rows)
        if len(open_rows) > limit:
            yield crowded(open_rows)
            open_rows, crowd = None, key
    if open_rows is not None:
        yield linked(open_rows)


def _neighbour_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links between the given fingerprints found through neighbours they share.

    Two fingerprints within an even ``radius`` share a neighbour at half that
    distance from both, and any two that share one are within the radius. The
    fingerprints around one neighbour are few by construction.
    """
    flips = [sum(1 << i for i in bits) for k in range(radius // 2 + 1) for bits in combinations(range(BITS), k)]
    flips = [f - (1 << BITS) if f >= 1 << (BITS - 1) else f for f in flips]
    near = prints.select("a", F.explode(F.array(*[F.lit(f) for f in flips])).alias("flip")).select(
        "a", F.col("a").bitwiseXOR(F.col("flip")).alias("neighbour")
    )
    met = near.groupBy("neighbour").agg(F.collect_set("a").alias("members")).where(F.size("members") > 1)
    return met.select(F.explode("members").alias("a"), F.array_min("members").alias("b")).where("a != b").distinct()


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``print`` values within ``radius`` bits of each other."""
    if radius % 2:
        raise ValueError("radius must be even")
    tables = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("masked")) for i, m in enumerate(covering_masks(radius))])
    members = prints.select("print", F.explode(tables).alias("t")).select("print", "t.*")
    dealt = members.repartition("mask", "masked").sortWithinPartitions("mask", "masked")
    found = checkpointed(dealt.mapInPandas(lambda frames: _bucket_links(frames, radius, bucket_limit), "a bigint, b bigint").distinct())
    crowd = found.where("b is null").select("a")
    links = found.where("b is not null")
    return links if crowd.isEmpty() else links.union(_neighbour_links(crowd, radius))


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, radius: int = RADIUS, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the least key among all rows reachable over links, the
    row itself included. Null and empty texts have fingerprint 0 and are linked
    like any other; rows with a null key take part but never name a component.
    """
    marked = checkpointed(docs.select(F.col(key).alias("key"), fingerprint(text, shingle).alias("print")))
    prints = checkpointed(marked.groupBy("print").agg(F.min("key").alias("least")))
    roots = components(fingerprint_links(prints.select("print"), radius, bucket_limit))
    rooted = checkpointed(prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print")))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = checkpointed(rooted.select("print", "root").join(least, "root").select("print", "component_id"))
    return marked.join(named, "print").select(F.col("key").alias(key), F.col("print").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", **parameters: int) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each component, the row with the least key stays.

    Columns are unchanged. Of rows that repeat that key, one stays. Rows with a
    null key stay only when no row of their component has a key.
    """
    found = near_duplicates(docs, key, text, **parameters)
    kept = checkpointed(found.where(F.col(key).eqNullSafe(F.col("component_id"))).groupBy(key).count())
    named = docs.join(kept.where(F.col(key).isNotNull()).select(F.col(key)), key, "left_semi").select(docs.columns)
    again = kept.where((F.col("count") > 1) | F.col(key).isNull())
    if again.isEmpty():
        return named
    once = named.join(again.select(key), key, "left_anti").select(docs.columns)
    repeated = named.join(again.select(key), key, "left_semi").select(docs.columns).dropDuplicates([key])
    return once.union(repeated).union(docs.where(F.col(key).isNull()).dropDuplicates([text]) if not again.where(F.col(key).isNull()).isEmpty() else once.limit(0))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every row of ``documents``."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
