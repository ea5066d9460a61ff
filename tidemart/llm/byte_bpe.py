"""Byte-level BPE encoding and decoding with every distinct word encoded once.

Merging bytes into tokens is the costly part of encoding, and a corpus repeats
its words. Texts are split into words; each block of texts keeps a list of its
distinct words and, for every position, the number of the word there. The words
of all blocks are shuffled into bins by their hash. A bin encodes each distinct
word once, and the ids are joined back to the blocks, which put them in place by
position. Frequent words are no hot keys, since a block sends each word once.

Numbers and words travel compressed, so that encoding moves about as many bytes
as the texts take on disk.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.session import fresh_path
from tidemart.sources.tables import read_table

# How the vocabulary's tokenizer splits a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 1 << 25
# Distinct words that a bin remembers. One that holds more encodes some of them again.
KNOWN_WORDS = 1_000_000
# Between words in a row of bytes: no UTF-8 text holds this byte.
BETWEEN = b"\xff"
# Ids on their way take two bytes: the vocabulary has 50,256 entries.
ID_TYPE = "<u2"


def rank_file(folder: str | None = None) -> bytes:
    """The vocabulary in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def token_ranks(lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def bytes_of(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """What a text's ids stand for, looked up in the token-byte table."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def squeezed(numbers: np.ndarray) -> bytes:
    """Integers compressed with their lowest bytes together, then the next ones, and so on."""
    import zstandard

    return zstandard.compress(numbers.view("u1").reshape(-1, numbers.itemsize).T.tobytes())


def unsqueezed(data: bytes, kind: str) -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.decompress(data), "u1").reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def word_blocks(frames: Iterator[pd.DataFrame], bins: int, block_chars: int = BLOCK_CHARS) -> Iterator[pd.DataFrame]:
    """One row per block of texts: its documents, how many words each has, the word numbers, and the distinct words by bin.

    Frequent words have low numbers. Words found once in the block follow in the
    order of the text, so all of them are written as the first one's number, ``once``.
    """
    import regex
    import zstandard
    from pyspark import TaskContext

    pattern, first = regex.compile(SPLIT), TaskContext.get().partitionId() << 32
    docs, sizes, numbers, words, chars = [], [], [], {}, 0

    def block() -> pd.DataFrame:
        found = np.concatenate(numbers)
        counts = np.bincount(found, minlength=len(words))
        by_count = np.argsort(-counts, kind="stable")
        once = int(np.count_nonzero(counts > 1))
        number = np.empty(len(words), "<u4")
        number[by_count] = np.minimum(np.arange(len(words)), once)
        spelled = [w.encode() for w in words]
        spelled = [spelled[i] for i in by_count]
        home = np.fromiter((zlib.crc32(w) % bins for w in spelled), "<u4", len(spelled))
        order = np.argsort(home, kind="stable")
        ends = np.searchsorted(home[order], np.arange(bins + 1))
        binned = [BETWEEN.join([spelled[i] for i in order[a:b]]) for a, b in zip(ends, ends[1:])]
        row = {
            "block": first,
            "docs": docs,
            "sizes": sizes,
            "numbers": squeezed(number[found]),
            "once": once,
            "bins": squeezed(home),
            "words": [zstandard.compress(w) if w else None for w in binned],
        }
        return pd.DataFrame({k: [v] for k, v in row.items()})

    for frame in frames:
        for doc, text in zip(frame["doc_id"].astype(object), frame["text"]):
            found = pattern.findall(text or "")
            numbers.append(np.fromiter((words.setdefault(w, len(words)) for w in found), "<u4", len(found)))
            docs.append(None if pd.isna(doc) else int(doc))
            sizes.append(len(found))
            chars += len(text or "")
            if chars >= block_chars:
                yield block()
                first += 1
                docs, sizes, numbers, words, chars = [], [], [], {}, 0
    if docs:
        yield block()


def encoded(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None, decode: bool = False) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every row: the token ids, little-endian, four bytes each.

    A null text is encoded as an empty one, which has no ids. With ``decode``, the
    column ``decoded`` holds the ids decoded again, to check the round trip without
    sending them to Python twice.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(rank_file(tokenizer_dir))

    bins = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return word_blocks(frames, bins)

    def encoded_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken
        import zstandard

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=token_ranks(ranks.value), special_tokens={})
        known: dict[bytes, bytes] = {}
        for frame in frames:
            ids, lengths = [], []
            for squeezed_words in frame["words"]:
                words = zstandard.decompress(squeezed_words).split(BETWEEN)
                if len(known) > KNOWN_WORDS:
                    known = {}
                known.update((w, np.array(encoding.encode_ordinary(w.decode()), ID_TYPE).tobytes()) for w in words if w not in known)
                found = [known[w] for w in words]
                ids.append(squeezed(np.frombuffer(b"".join(found), ID_TYPE)))
                lengths.append(squeezed(np.fromiter(map(len, found), "<u4", len(found))))
            yield frame[["block", "bin"]].assign(ids=ids, lengths=lengths)

    columns = ["docs", "sizes", "numbers", "once", "bins", "table"]

    def assembled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = {rank: token for token, rank in token_ranks(ranks.value).items()} if decode else {}
        for frame in frames:
            for docs_, sizes, numbers, once, homes, parts in zip(*(frame[c] for c in columns)):
                table: list[bytes] = []
                for part in parts:  # in the order of the bins
                    ids, ends = unsqueezed(part["ids"], ID_TYPE).tobytes(), np.cumsum(unsqueezed(part["lengths"], "<u4")).tolist()
                    table += [ids[a:b] for a, b in zip([0, *ends], ends)]
                place = np.empty(len(table), "<u4")
                place[np.argsort(unsqueezed(homes, "<u4"), kind="stable")] = np.arange(len(table))
                numbers = unsqueezed(numbers, "<u4")
                single = numbers == once
                numbers, at, out = place[np.where(single, once + np.cumsum(single) - 1, numbers)], 0, []
                for i, size in enumerate(sizes, 1):
                    ids = b"".join(map(table.__getitem__, numbers[at : at + size].tolist()))
                    out.append(np.frombuffer(ids, ID_TYPE).astype("<u4").tobytes())
                    at += size
                    if len(out) == 1000 or i == len(sizes):
                        keys = pd.array([None if pd.isna(d) else int(d) for d in docs_[i - len(out) : i]], "Int64")
                        rows = pd.DataFrame({"doc_id": keys, "n_tokens": [len(x) // 4 for x in out], "ids": out})
                        yield rows.assign(decoded=[bytes_of(x, tokens) for x in out]) if decode else rows
                        out = []

    path = fresh_path(spark, "word-blocks")
    read = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    schema = "block bigint, docs array<bigint>, sizes array<int>, numbers binary, once int, bins binary, words array<binary>"
    read.mapInPandas(split, schema).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.parquet(path)
    words = blocks.select("block", F.posexplode("words").alias("bin", "words")).where("words is not null")
    once = words.repartition("bin").mapInPandas(encoded_words, "block bigint, bin int, ids binary, lengths binary")
    tables = once.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bin", "ids", "lengths"))).alias("table"))
    schema = "doc_id bigint, n_tokens bigint, ids binary" + (", decoded binary" if decode else "")
    whole = blocks.drop("words").join(tables, "block", "left").withColumn("table", F.coalesce("table", F.array()))
    return whole.select(columns).mapInPandas(assembled, schema)


def decoded(spark: SparkSession, ids: str = "ids", tokenizer_dir: str | None = None) -> Column:
    """Column of the bytes that ``ids`` stand for, looked up in the token-byte table that every task holds."""
    ranks = spark.sparkContext.broadcast(rank_file(tokenizer_dir))

    @F.pandas_udf("binary")
    def text_of(column: pd.Series) -> pd.Series:
        tokens = {rank: token for token, rank in token_ranks(ranks.value).items()}
        return pd.Series([None if i is None else bytes_of(i, tokens) for i in column], dtype=object)

    return text_of(F.col(ids))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded ids of every row of ``documents``."""
    ids = encoded(read_table(spark, data_dir, "documents"), tokenizer_dir=tokenizer_dir, decode=True)
    return ids.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
