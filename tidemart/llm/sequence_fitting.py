"""Packing whole documents into as few training sequences as possible.

Only documents longer than a sequence are cut. Which lengths share a sequence is
worked out from how many pieces there are of each length, so the plan stays
small however many documents there are:

1. Long pieces, sorted by length, fall into groups of equal size, and each counts
   as long as the longest of its group.
2. With few sizes left, a linear program finds which of them to put together
   and how often. Its columns, the combinations, are made as they are needed.
3. Actual pieces take the places of their sizes.
4. What is left over, and all short pieces, go longest first into the sequence
   with the least room that still takes them.
"""

from __future__ import annotations

import bisect
import math
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.word_tokens import ID_TYPE, encoded_parts, vocabulary_file, word_encoder
from tidemart.llm.workers import releasing
from tidemart.session import fresh_path
from tidemart.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
# Pieces above this share of a sequence count as long.
LONG = 1 / 8
GROUPS = 20

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary, task int, place bigint"
# Pieces number ``first`` to ``last`` of a length: ``copies`` of them in a row go into each sequence from ``sequence`` on.
FILLS = "length bigint, first bigint, last bigint, sequence bigint, copies bigint, at bigint"


def best_combination(sizes: np.ndarray, values: np.ndarray, room: int) -> np.ndarray:
    """How many of each size to put into ``room`` for the greatest total value."""
    best, taken = np.zeros(room + 1), []
    for _ in range(room // int(sizes.min())):
        gain, choice = best.copy(), np.full(room + 1, -1)
        for i, size in enumerate(sizes):
            more = best[: room + 1 - size] + values[i]
            better = more > gain[size:] + 1e-12
            gain[size:][better], choice[size:][better] = more[better], i
        best = gain
        taken.append(choice)
    counts, left = np.zeros(len(sizes)), room
    for choice in reversed(taken):
        if choice[left] >= 0:
            counts[choice[left]] += 1
            left -= int(sizes[choice[left]])
    return counts


def combinations(sizes: np.ndarray, wanted: np.ndarray, room: int, rounds: int = 3000) -> Iterator[tuple[np.ndarray, int]]:
    """Combinations of sizes that fit into ``room``, and how often to use each, for the fewest in all.

    The simplex method over a basis of as many combinations as sizes. Uses are
    rounded down, so fewer pieces than there are sizes per sequence stay behind.
    """
    basis = np.diag(room // sizes).astype(float)
    for _ in range(rounds):
        uses = np.linalg.solve(basis, wanted)
        values = np.linalg.solve(basis.T, np.ones(len(sizes)))
        new = best_combination(sizes, np.maximum(values, 0), room)
        if values @ new <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, new)
        steps = np.where(change > 1e-9, np.maximum(uses, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(np.argmin(steps))] = new
    uses = np.floor(np.linalg.solve(basis, wanted) + 1e-9).astype(int)
    left = np.array(wanted)
    for column, n in zip(basis.T.astype(int), uses):
        n = min([n, *(left[column > 0] // column[column > 0])])
        if n > 0:
            left -= n * column
            yield column, int(n)


class Plan:
    """Sequences filled so far. Runs of sequences that hold the same lengths are kept as one."""

    def __init__(self, room: int):
        self.room = room
        self.sequences = 0
        self.fills: list[tuple] = []
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: first sequence and count of each run
        self.gaps: list[int] = []

    def new(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def leave(self, gap: int, sequence: int, count: int) -> None:
        """Note that ``count`` sequences have ``gap`` tokens of room left."""
        if gap and count:
            if not self.open[gap]:
                bisect.insort(self.gaps, gap)
            self.open[gap].append((sequence, count))

    def best_fit(self, length: int, first: int, count: int) -> None:
        """Put ``count`` pieces where they leave the least room, opening sequences when none has room."""
        while count:
            at = bisect.bisect_left(self.gaps, length)
            if at == len(self.gaps):
                sequences = math.ceil(count / (self.room // length))
                self.leave(self.room, self.new(sequences), sequences)
                continue
            gap = self.gaps[at]
            sequence, free = self.open[gap].pop()
            if not self.open[gap]:
                self.gaps.pop(at)
            copies = gap // length
            whole, rest = (free, 0) if count >= copies * free else divmod(count, copies)
            placed = whole * copies + rest
            self.fills.append((length, first, first + placed - 1, sequence, copies, self.room - gap))
            self.leave(gap - copies * length, sequence, whole)
            if rest:
                self.leave(gap - rest * length, sequence + whole, 1)
            self.leave(gap, sequence + whole + (rest > 0), free - whole - (rest > 0))
            first, count = first + placed, count - placed

    def substitute(self, taken: list[deque], count: int) -> None:
        """Fill ``count`` new sequences, each with one piece from every list of ``[length, first, count]`` runs."""
        sequence = self.new(count)
        while count:
            n, at = min(runs[0][2] for runs in taken), 0
            for runs in taken:
                length, first, left = runs[0]
                self.fills.append((length, first, first + n - 1, sequence, 1, at))
                at += length
                runs[0] = [length, first + n, left - n]
                if left == n:
                    runs.popleft()
            self.leave(self.room - at, sequence, n)
            sequence, count = sequence + n, count - n


def _take(runs: deque, count: int) -> deque:
    """Cut the first ``count`` pieces off ``runs``."""
    out = deque()
    while count:
        length, first, left = runs[0]
        n = min(left, count)
        out.append([length, first, n])
        runs[0] = [length, first + n, left - n]
        if left == n:
            runs.popleft()
        count -= n
    return out


def fitted(counts: dict[int, int], room: int = SEQUENCE_TOKENS, groups: int = GROUPS) -> tuple[list[tuple], int]:
    """Where the pieces of each length go, as rows of FILLS, and the number of sequences.

    ``counts`` says how many pieces of each length there are. There are at most
    ``room`` lengths, so this is small whatever the size of the corpus. A run of
    sequences less than halves its room each time it is filled up, which bounds the rows.
    """
    plan = Plan(room)
    if full := counts.get(room):
        plan.fills.append((room, 0, full - 1, plan.new(full), 1, 0))
    long = deque([n, 0, counts[n]] for n in sorted(counts, reverse=True) if LONG * room < n < room)
    total = sum(n for _, _, n in long)
    if len(long) <= groups:
        queues = [deque([run]) for run in long]
    else:
        queues = [_take(long, total * (g + 1) // groups - total * g // groups) for g in range(groups)]
        queues = [q for q in queues if q]
    if queues:
        sizes, wanted = np.array([q[0][0] for q in queues]), np.array([sum(n for _, _, n in q) for q in queues])
        for combination, times in combinations(sizes, wanted, room):
            plan.substitute([_take(queues[g], times) for g, n in enumerate(combination) for _ in range(n)], times)
    for length, first, count in [run for q in queues for run in q]:
        plan.best_fit(length, first, count)
    for length in sorted((n for n in counts if n <= LONG * room), reverse=True):
        plan.best_fit(length, 0, counts[length])
    return plan.fills, plan.sequences


def cut_documents(docs: DataFrame, key: str, text: str, end_id: int, room: int, tokenizer_dir: str | None) -> DataFrame:
    """Each document's ids in pieces of ``room`` tokens, the last as long as it comes.

    ``place`` counts the pieces of the same length that the task had before.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary_file(tokenizer_dir))

    def encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoder, seen, task = word_encoder(vocabulary.value), defaultdict(int), TaskContext.get().partitionId()
        for frame in frames:
            for some, texts in encoded_parts(frame, encoder, end_id):
                rows = []
                for doc, short in zip(some["doc_id"], texts):
                    ids = np.frombuffer(short, ID_TYPE).astype("<u4")
                    for piece, at in enumerate(range(0, len(ids), room)):
                        part = ids[at : at + room].tobytes()
                        length = len(part) // 4
                        rows.append((doc, piece, at, length, zlib.crc32(part), part, task, seen[length]))
                        seen[length] += 1
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids", "task", "place"])
                yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInPandas(releasing(encoded), PIECES)


def packed_whole(
    docs: DataFrame, key: str = "doc_id", text: str = "text", end_id: int = END_ID, sequence_tokens: int = SEQUENCE_TOKENS, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pieces of documents placed in few sequences: ``doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset``.

    Every row of ``docs`` is packed, repeated ones included; a null or empty text
    is a document of its end token. ``ids`` are little-endian, four bytes each.
    Sequences that aren't full are to be padded.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "whole-pieces")
    cut_documents(docs, key, text, end_id, sequence_tokens, tokenizer_dir).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # a row per length
    fills = spark.createDataFrame(fitted(lengths, sequence_tokens)[0], FILLS)

    earlier = "coalesce(sum(n) over (partition by length order by task rows between unbounded preceding and 1 preceding), 0)"
    numbered = pieces.join(counts.selectExpr("task", "length", f"{earlier} earlier"), ["task", "length"]).withColumn("number", F.expr("earlier + place"))
    placed = numbered.join(fills, "length").where("number between first and last").withColumn("nth", F.expr("number - first"))
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "ids",
        F.expr("sequence + nth div copies").alias("sequence_id"),
        F.expr("at + nth % copies * length").alias("offset"),
    )


def fitted_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of ``documents`` lies, with a checksum of its ids."""
    return packed_whole(read_table(spark, data_dir, "documents"), tokenizer_dir=tokenizer_dir).drop("ids")
