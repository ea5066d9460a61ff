"""Packing documents into training sequences that keep the mixture of their sources.

Every source is a queue of tokens. A deficit round-robin fills one sequence
after another: each round gives a source credit in proportion to its target,
and the source spends it on pieces of its next document. Credit that is too
small for a piece is carried to the next round, so over a few sequences every
source gets its share however long its documents are.

To spread the work, the queues are cut into lanes at the same fraction of their
length. A lane starts with the credit that the lanes before it left: the tokens
its sources were due up to there, less those already packed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.word_tokens import ID_TYPE, encoded_parts, vocabulary_file, word_encoder
from tidemart.llm.workers import release_memory, releasing
from tidemart.session import fresh_path
from tidemart.sources.tables import read_table

SEQUENCE_TOKENS = 4096
# The least piece to cut from a document that goes on.
GRAIN = 128
LANE_TOKENS = 1 << 20
END_ID = 2

PIECES = "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, ids binary"
PLACED = "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def token_pieces(docs: DataFrame, key: Column, text: Column, source: Column, end_id: int, piece: int, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's ids in pieces of at most ``piece`` tokens, with their place in its source.

    ``task`` and ``before`` say how many tokens of the same source the task that
    read the row had seen before the piece.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary_file(tokenizer_dir))

    def encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoder, width = word_encoder(vocabulary.value), np.dtype(ID_TYPE).itemsize
        task, seen = TaskContext.get().partitionId(), {}
        for frame in frames:
            for some, encoded_texts in encoded_parts(frame, encoder, end_id):
                rows = []
                for doc, name, ids in zip(some["doc_id"], some["source"], encoded_texts):
                    total = len(ids) // width
                    before = seen.get(name, 0)
                    seen[name] = before + total
                    for at in range(0, total, piece):
                        n = min(piece, total - at)
                        rows.append((doc, name, at, n, total, ids[at * width : (at + n) * width], task, before + at))
                out = pd.DataFrame(rows, columns=["doc_id", "source", "start", "length", "doc_tokens", "ids", "task", "before"])
                yield out.astype({"doc_id": "Int64"})

    read = docs.select(key.alias("doc_id"), text.alias("text"), source.alias("source"))
    return read.mapInPandas(releasing(encoded), f"{PIECES}, task int, before bigint")


def _phases(totals: Mapping[str, int], targets: Mapping[str, float], lane_tokens: int) -> list[tuple]:
    """Rows ``(source, first, last, share, lane, lanes)``: stretches in which the same sources have tokens left.

    Sources end at different times when the targets differ from what there is;
    from then on the others share the sequences in proportion.
    """
    done, rows, lane = dict.fromkeys(totals, 0), [], 0
    while left := {s: n - done[s] for s, n in totals.items() if n > done[s]}:
        weight = {s: max(targets.get(s, 0.0), 1e-9) for s in left}
        rounds = min(n / weight[s] for s, n in left.items())
        take = {s: n if n / weight[s] <= rounds else min(n, math.ceil(rounds * weight[s])) for s, n in left.items()}
        size = sum(take.values())
        lanes = math.ceil(size / lane_tokens)
        rows += [(s, done[s], done[s] + n, n / size, lane, lanes) for s, n in take.items()]
        lane += lanes
        done |= {s: done[s] + n for s, n in take.items()}
    return rows


def _fill(rows: pd.DataFrame, sequence_tokens: int, grain: int) -> pd.DataFrame:
    """Deficit round-robin over the queues of one lane."""
    rows = rows.sort_values(["source", "position"], kind="stable")
    queues = []
    for name, own in rows.groupby("source", sort=True):
        head = own.iloc[0]
        ids = [np.frombuffer(x, ID_TYPE).astype("<u4") for x in own["ids"]]
        pieces = list(zip(own["doc_id"], own["start"], own["length"], own["doc_tokens"], ids))[::-1]
        queues.append([name, head["share"] * sequence_tokens, head["due"] - head["position"], pieces, 0])
    out, sequence, room = [], int(rows["lane"].iloc[0]) << 32, sequence_tokens
    while queues:
        served = False
        for queue in queues:
            name, quantum, credit, pieces, used = queue
            credit += quantum
            while pieces:
                doc, start, length, total, ids = pieces[-1]
                take = min(length - used, room, max(int(credit), 0))
                if take < min(grain, length - used, room):
                    break
                out.append((doc, name, start + used, take, total, sequence, sequence_tokens - room, ids[used : used + take].tobytes()))
                served, credit, used, room = True, credit - take, used + take, room - take
                if used == length:
                    pieces.pop()
                    used = 0
                if not room:
                    sequence, room = sequence + 1, sequence_tokens
            queue[2], queue[4] = credit, used
        queues = [q for q in queues if q[3]]
        if queues and not served:  # skip the rounds in which no source can afford a piece
            rounds = min((min(grain, room, q[3][-1][2] - q[4]) - q[2]) / q[1] for q in queues)
            for q in queues:
                q[2] += q[1] * max(0, math.ceil(rounds) - 1)
    return pd.DataFrame(out, columns=["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]).astype({"doc_id": "Int64"})


def packed(
    docs: DataFrame,
    targets: Mapping[str, float] | None = None,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    end_id: int = END_ID,
    sequence_tokens: int = SEQUENCE_TOKENS,
    grain: int = GRAIN,
    lane_tokens: int = LANE_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pieces of documents placed in sequences: every token of every row once.

    Returns ``doc_id, source, start, length, doc_tokens, sequence_id, offset,
    ids`` (little-endian, four bytes each). ``targets`` gives sources their
    share of a sequence; sources that it doesn't name form one queue, with the
    empty name and what is left of 1 as its share. Without it a source's share
    is that of its tokens, so all sources last to the end. Sequences are full
    but for the last of each lane, which is to be padded. A null or empty text
    is a document of its end token; a null source counts as the empty name.
    """
    spark = docs.sparkSession
    queue = F.coalesce(F.col(source).cast("string"), F.lit(""))
    if targets is not None:
        queue = F.when(queue.isin(*targets), queue).otherwise("")
    path = fresh_path(spark, "pieces")
    token_pieces(docs, F.col(key), F.col(text), queue, end_id, sequence_tokens, tokenizer_dir).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)

    counts = pieces.groupBy("task", "source").agg(F.sum("length").alias("n"))
    totals = counts.groupBy("source").agg(F.sum("n").alias("last"))
    if targets is None:
        whole = totals.agg(F.sum("last")).first()[0] or 1
        lanes = math.ceil(whole / lane_tokens)
        plan = totals.selectExpr("source", "0L first", "last", f"last / {whole}D share", "0 lane_0", f"{lanes} lanes")
    else:
        named = {"": max(0.0, 1 - sum(targets.values()))} | dict(targets)
        rows = _phases({r["source"]: r["last"] for r in totals.collect()}, named, lane_tokens)  # a row per target, and one
        plan = spark.createDataFrame(rows, "source string, first bigint, last bigint, share double, lane_0 int, lanes int")
    earlier = "sum(n) over (partition by source order by task rows between unbounded preceding and 1 preceding)"
    path = fresh_path(spark, "places")
    counts.selectExpr("task", "source", f"coalesce({earlier}, 0) skipped").join(plan, "source").write.parquet(path)

    placed = pieces.join(spark.read.parquet(path), ["task", "source"]).withColumn("position", F.expr("skipped + before"))
    inside = placed.withColumn("middle", F.expr("position + length div 2")).where("middle >= first and middle < last")
    part = inside.withColumn("part", F.expr("cast(floor((middle - first) / (last - first) * lanes) as int)"))
    lane = part.withColumn("lane", F.expr("lane_0 + part")).withColumn("due", F.expr("first + (last - first) * (part / lanes)"))

    def filled(rows: pd.DataFrame) -> pd.DataFrame:
        release_memory()
        return _fill(rows, sequence_tokens, grain)

    columns = ["doc_id", "source", "start", "length", "doc_tokens", "ids", "lane", "position", "due", "share"]
    return lane.select(columns).groupBy("lane").applyInPandas(filled, PLACED)


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, length, ids`` of whole sequences, from the pieces of :func:`packed`."""
    ordered = pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return ordered.select("sequence_id", "length", F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of ``documents`` lies, with a checksum per piece."""
    pieces = packed(read_table(spark, data_dir, "documents"), tokenizer_dir=tokenizer_dir)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")
