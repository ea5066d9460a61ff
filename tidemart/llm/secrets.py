"""Secrets in texts: known patterns, and random strings found by how badly they tokenise.

A tokenizer trained on text and code spends few tokens on words and names, and
many on random characters. A long run of key-like characters with few
characters per token is therefore taken for a secret, unless it is a known kind
of digest or identifier. Fixed patterns (assignments, access keys, long hex
strings) are always reported.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.workers import release_memory
from tidemart.sources.tables import read_table

# kind: pattern, the group whose length counts, its least length.
PATTERNS = {
    "assign": (re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
RANDOM = "random"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
CHARS_PER_TOKEN = 2.1
# Digests are hex strings of these lengths (MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512).
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
# Identifiers that look random but are public: UUIDs, plain numbers with separators, subresource digests.
IDENTIFIER = re.compile(r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9+/_=-]+|(sha(256|384|512)|md5)-.*")

SPANS = "array<struct<kind:string,start:int,end:int>>"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_file(folder: str | None = None) -> bytes:
    """The byte-level vocabulary in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def is_known_public(text: str) -> bool:
    """Whether a candidate is a digest or identifier rather than a secret."""
    return len(text) in DIGEST_LENGTHS and re.fullmatch("[0-9a-fA-F]+", text) is not None or IDENTIFIER.fullmatch(text) is not None


def spans_of(text: str, n_tokens: Callable[[str], int]) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in ``text``, by start, then kind as listed."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    fixed = [(start, end) for start, _, _, end in found]
    for m in CANDIDATE.finditer(text):
        run = m[0]
        if run.isalpha() and (run.islower() or run.isupper() or run.istitle()) or is_known_public(run):
            continue
        if len(run) < CHARS_PER_TOKEN * n_tokens(run) and all(m.end() <= s or e <= m.start() for s, e in fixed):
            found.append((m.start(), len(PATTERNS), RANDOM, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def secret_spans(spark: SparkSession, text: str, tokenizer_dir: str | None = None) -> Column:
    """Column of the secrets in text column ``text``: ``kind``, ``start``, ``end`` in code points.

    A null text has none. The vocabulary (below 1 MB) is sent to the tasks.
    """
    ranks = spark.sparkContext.broadcast(rank_file(tokenizer_dir))

    @F.pandas_udf(SPANS)
    def found(texts: pd.Series) -> pd.Series:
        import tiktoken

        release_memory()
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.value.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in spans_of(t or "", lambda run: len(encoding.encode_ordinary(run)))] for t in texts])

    return found(F.col(text))


def redacted(docs: DataFrame, text: str = "text", mark: str = "[SECRET]", tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay.

    Overlapping secrets become one mark. A column ``n_chars`` is set to the new length.
    """
    spans = secret_spans(docs.sparkSession, text, tokenizer_dir)

    @F.pandas_udf("string")
    def masked(texts: pd.Series, found: pd.Series) -> pd.Series:
        def clean(body, at):
            if body is None or not len(at):
                return body
            out, last = [], 0
            for s in at:
                if s["start"] >= last:
                    out += [body[last : s["start"]], mark]
                last = max(last, s["end"])
            return "".join(out) + body[last:]

        return pd.Series([clean(*row) for row in zip(texts, found)], dtype=object)

    result = docs.withColumn(text, masked(F.col(text), spans))
    return result.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else result


def document_secrets(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Secrets in every row of ``documents``: counts per fixed kind, a digest of those, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", secret_spans(spark, "text", tokenizer_dir).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("found", lambda s: s["kind"] != RANDOM)

    def counted(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, PATTERNS), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
