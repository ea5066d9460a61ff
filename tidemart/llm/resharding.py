"""Moving rows between shards so that the fewest bytes move.

The bytes that each shard holds and the bytes that each is to hold make a flow
problem: sending bytes to another shard costs their number, keeping them costs
nothing. Its cheapest solution says how much goes from where to where. Whole
blocks of rows are then chosen to fit those amounts, and only shards that give
or take a block are written again.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.session import fresh_path
from tidemart.sources.tables import read_table

SHARDS = 16
# Blocks per old shard; the plan made on the driver has a row for each.
BLOCKS = 4096
FILE_BYTES = 256 << 20


def cheapest_flow(held: Mapping[int, int], capacity: Mapping[int, int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old to each new shard: the cheapest way to fill the capacities.

    Successive cheapest paths: as long as a shard has bytes left, send as many
    as possible along the path that adds the least cost, where a path may take
    back what was sent before. Both totals must be equal.
    """
    supply, room, flow = dict(held), dict(capacity), defaultdict(int)
    while any(supply.values()):
        cost = {("from", s): 0 for s, n in supply.items() if n}
        back: dict[tuple, tuple] = {}
        changed = True
        while changed:  # shortest paths with negative steps
            changed = False
            for s in held:
                for t in capacity:
                    price = int(s != t)
                    if cost.get(("from", s), math.inf) + price < cost.get(("to", t), math.inf):
                        cost["to", t], back["to", t], changed = cost["from", s] + price, ("from", s), True
                    if flow[s, t] and cost.get(("to", t), math.inf) - price < cost.get(("from", s), math.inf):
                        cost["from", s], back["from", s], changed = cost["to", t] - price, ("to", t), True
        end = min((t for t, n in room.items() if n), key=lambda t: (cost["to", t], t))
        path, node = [], ("to", end)
        while node in back:
            path.append((back[node], node))
            node = back[node]
        amount = min([supply[node[1]], room[end], *(flow[b[1], a[1]] for a, b in path if a[0] == "to")])
        for a, b in path:
            if a[0] == "from":
                flow[a[1], b[1]] += amount
            else:
                flow[b[1], a[1]] -= amount
        supply[node[1]] -= amount
        room[end] -= amount
    return {k: n for k, n in flow.items() if n}


def equal_capacity(total: int, shards: int) -> dict[int, int]:
    """Capacities that add up to ``total`` and differ by at most one byte."""
    return {s: total // shards + (s < total % shards) for s in range(shards)}


def placed_blocks(blocks: list[tuple[int, int, int, int]], capacity: Mapping[int, int]) -> list[tuple[int, int, int, int]]:
    """``(old shard, block, shard, first slot)`` for blocks given as ``(old shard, block, rows, bytes)``.

    Large blocks are placed first, where the flow still has room for them; the
    small ones that follow even out what is left.
    """
    held = defaultdict(int)
    for old, _, _, size in blocks:
        held[old] += size
    flow, left, slots, out = cheapest_flow(held, capacity), dict(capacity), defaultdict(int), []
    ways = defaultdict(list)
    for old, new in flow:
        ways[old].append(new)
    for old, block, rows, size in sorted(blocks, key=lambda b: (-b[3], b)):
        fitting = [t for t in ways[old] if 2 * flow[old, t] >= size and left[t] >= size]
        shard = max(fitting or ways[old], key=lambda t: (left[t] if not fitting else flow[old, t], t == old, -t))
        flow[old, shard] -= size
        left[shard] -= size
        out.append((old, block, shard, slots[shard]))
        slots[shard] += rows
    return out


def resharded(docs: DataFrame, current: Column, shards: int = SHARDS, key: str = "doc_id", text: str = "text", blocks: int = BLOCKS) -> DataFrame:
    """The rows of ``docs`` in ``shards`` shards of nearly equal bytes, as written.

    ``current`` is the number of the shard that a row is in. Columns ``size``
    (bytes of the text and one more; a null text has none), ``shard`` and
    ``slot`` (the place in the shard, from 0 without gaps) are added, and
    ``moved`` says whether the row changed its shard. Shards that neither give
    nor take a block are not written.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.struct(*docs.columns).alias("_row"),
        current.cast("int").alias("_old"),
        F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("_block"),
        (F.octet_length(F.coalesce(F.col(text), F.lit(""))) + 1).cast("bigint").alias("size"),
    )
    measured = sized.groupBy("_old", "_block").agg(F.count(F.lit(1)), F.sum("size")).collect()  # at most shards x blocks rows
    capacity = equal_capacity(sum(b[3] for b in measured), shards)
    plan = placed_blocks([tuple(b) for b in measured], capacity)
    places = F.broadcast(spark.createDataFrame(plan, "_old int, _block int, shard int, _first bigint"))
    placed = sized.join(places, ["_old", "_block"]).withColumn("moved", F.col("_old") != F.col("shard"))

    touched = sorted({s for old, _, new, _ in plan if old != new for s in (old, new)})
    files = max(1, math.ceil(capacity[0] / FILE_BYTES))
    path = fresh_path(spark, "shards")
    rewritten = placed.where(F.col("shard").isin(touched)).repartitionById(shards * files, F.expr(f"shard * {files} + _block % {files}"))
    rewritten.write.option("compression", "zstd").partitionBy("shard").parquet(path)
    written = spark.read.schema(placed.schema).parquet(path).select(placed.columns)
    rows = written.union(placed.where(~F.col("shard").isin(touched)))
    slot = F.expr(f"_first + row_number() over (partition by _old, _block order by _row.`{key}`, size) - 1")
    return rows.withColumn("slot", slot).drop("_old", "_block", "_first")


def balanced_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents``, which lie in twelve shards by source, moved to sixteen of equal bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    by_source = F.crc32(F.coalesce("source", F.lit("")).cast("binary")) % 12
    body = F.coalesce("_row.text", F.lit("")).cast("binary")
    return resharded(docs, by_source).select(
        "_row.doc_id", "size", F.crc32(body).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "moved"
    )
