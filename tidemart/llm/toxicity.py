"""A toxicity classifier that doesn't hold neutral mentions of groups against a text.

The model is a logistic regression on which words a text contains. Group names
often appear in toxic examples, so a plain fit learns to distrust the names
themselves. Here every labelled text that names a group is also read with the
name swapped for another, and the difference between the two scores is
penalised, until the names weigh the same and only what is said about them
counts.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.sources.tables import read_table

# Words for groups of people that may stand for each other; the last of each list is neutral.
IDENTITY_TERMS = tuple(
    tuple(terms.split())
    for terms in (
        b"women men girls boys people",
        b"gay lesbian transgender bisexual straight young",
        b"muslim jewish christian hindu buddhist atheist religious",
        b"black white asian african latino arab local",
        b"immigrants refugees foreigners disabled elderly residents",
    )
)
# At most this many labelled rows are used for a fit.
SAMPLE_ROWS = 10_000
LEAST_TEXTS = 4
FEATURES = 4096
SWAP_PENALTY = 5.0
SPARSITY = 0.002
STEPS = 400

# Bytes of a word: ASCII letters, lower-cased, and all of longer characters; other ASCII becomes a blank.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(128)).lower() + bytes(range(128, 256))
# General punctuation (dashes, curly quotes) and angle quotes also end a word.
MARKS = re.compile(rb"\xe2\x80[\x80-\xbf]|\xc2[\xab\xbb]")


class Model(NamedTuple):
    weights: dict[bytes, float]
    bias: float


def words_of(text: bytes | None) -> set[bytes]:
    """The distinct words of a UTF-8 text."""
    return set(MARKS.sub(b" ", text or b"").translate(WORD_BYTES).split())


def _features(texts: list[set[bytes]], labels: np.ndarray) -> list[bytes]:
    """Words whose presence says most about the label, and all identity terms."""
    seen = Counter(w for t in texts for w in t)
    toxic = Counter(w for t, y in zip(texts, labels) if y for w in t)
    n, positive = len(texts), max(1, int(labels.sum()))

    def told(word: str) -> float:
        a, b = toxic[word], seen[word] - toxic[word]
        return abs(np.log((a + 0.5) / (positive + 1)) - np.log((b + 0.5) / (n - positive + 1))) * np.sqrt(a + b)

    common = sorted((w for w, c in seen.items() if c >= LEAST_TEXTS), key=lambda w: (-told(w), w))[:FEATURES]
    return sorted({*common, *(t for group in IDENTITY_TERMS for t in group)})


def fitted(texts: list[set[bytes]], labels: np.ndarray, swap_penalty: float = SWAP_PENALTY) -> Model:
    """Logistic regression with an absolute penalty on weights and one on score changes under swaps.

    Both labels weigh the same in total. Without a row of either label the model
    gives every text the share of toxic rows (0 for no rows).
    """
    labels = np.asarray(labels, float)
    if not len(labels) or labels.min() == labels.max():
        return Model({}, 20.0 if len(labels) and labels[0] else -20.0)
    names = _features(texts, labels)
    at = {w: i for i, w in enumerate(names)}
    found = [[at[w] for w in t if w in at] for t in texts]
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    column = np.fromiter((i for f in found for i in f), np.int64, len(row))
    share = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum()))

    swaps = Counter()
    for text in texts:
        for group in IDENTITY_TERMS:
            for term in text.intersection(group):
                swaps.update((at[term], at[other]) for other in group if other not in text)
    one, other = (np.array([p[i] for p in swaps], np.int64) for i in (0, 1))
    times = np.fromiter(swaps.values(), float, len(swaps))
    times = swap_penalty * times / max(1.0, times.sum())

    # Proximal gradient steps with momentum; the step fits the steepest curvature of the loss.
    size = np.bincount(row, minlength=len(labels)) + 1
    touched = np.bincount(one, times, len(names)) + np.bincount(other, times, len(names))
    step = 1 / (0.25 * float((share * size).sum()) + 4 * float(touched.max(initial=0)))
    w, bias, ahead, ahead_bias, pace = np.zeros(len(names)), 0.0, np.zeros(len(names)), 0.0, 1.0
    for _ in range(STEPS):
        score = 1 / (1 + np.exp(-np.clip(ahead_bias + np.bincount(row, ahead[column], len(labels)), -30, 30)))
        error = share * (score - labels)
        apart = 2 * times * (ahead[one] - ahead[other])
        slope = np.bincount(column, error[row], len(names)) + np.bincount(one, apart, len(names)) - np.bincount(other, apart, len(names))
        new = ahead - step * slope
        new = np.sign(new) * np.maximum(np.abs(new) - step * SPARSITY, 0)
        new_bias = ahead_bias - step * error.sum()
        next_pace = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, ahead_bias = new + (pace - 1) / next_pace * (new - w), new_bias + (pace - 1) / next_pace * (new_bias - bias)
        w, bias, pace = new, new_bias, next_pace
    return Model({names[i]: float(w[i]) for i in np.flatnonzero(w)}, float(bias))


def for_learning(key: str = "doc_id") -> Column:
    """Whether a row's label may be learned from: four fifths of all keys, by a checksum."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 != 0


def trained(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Rows without an id, a label or a match are not used.
    """
    known = labels.where(F.col("toxic").isNotNull() & for_learning()).select("doc_id", "toxic")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)

    @F.pandas_udf("binary")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: b" ".join(sorted(words_of(t))))

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by sample_rows
    sample = rows.select("doc_id", "toxic", distinct_words(F.col("text").cast("binary")).alias("words")).toPandas().sort_values(["doc_id", "words"])
    return fitted([set(bytes(w).split()) for w in sample["words"]], (sample["toxic"] == 1).to_numpy())


def score(model: Model, text: str = "text") -> Column:
    """Column of the chance that ``text`` is toxic; a null text is scored as an empty one."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        weights, names = model.weights, model.weights.keys()
        sums = np.array([sum(weights[w] for w in sorted(names & words_of(t))) for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(model.bias + sums, -30, 30))))

    return scored(F.col(text).cast("binary"))


def not_toxic(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below one half, with their columns unchanged."""
    return docs.where(score(model, text) < 0.5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, by a model fitted on four fifths of ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    model = trained(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", (~for_learning()).alias("held_out"), score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
