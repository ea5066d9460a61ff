"""Quality rules for documents: a threshold table compiled into one projection.

A document is measured by a handful of counts (words, symbols, stop words,
repeated lines, repeated word windows). Rules are rows of a table: a ratio of
two counts with its least and greatest allowed value. :func:`judged` compiles
counts and rules into built-in Spark expressions, so no user function runs and
no row leaves its partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and a to in is it for that this on with as by are was be at an from or "
    "le la les un une des du de et que qui dans pour sur au par en est il elle "
    "der die das den dem ein eine und in zu mit von auf als im ist nicht sich für "
    "el los las una y que se del por con su al lo es para"
).split()


class Rule(NamedTuple):
    """``least <= numerator / denominator <= most`` must hold; a bound of None is open."""

    name: str
    numerator: str
    denominator: str
    least: float | None
    most: float | None


# A text with fewer than 20 words, or with over 30 % of its words in repeated windows, always fails.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

THRESHOLDS = (
    Rule("mean_word_length", "word_chars", "n_words", 2.0, 14.0),
    Rule("symbols_per_word", "n_symbols", "n_words", None, 0.2),
    Rule("stop_words_per_word", "n_stop_words", "n_words", 0.04, None),
    Rule("repeated_lines_per_line", "n_dup_lines", "n_lines", None, 0.5),
)


def _count_of(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are one of ``chars``."""
    return F.size(F.split(text, f"[{chars}]")) - 1


def _paired(hashes: str, step: int) -> Column:
    """Hash of each element with the one ``step`` places later."""
    later = F.slice(hashes, step + 1, F.greatest(F.size(hashes) - step, F.lit(0)))
    return F.zip_with(hashes, later, lambda a, b: F.xxhash64(a, b))


def _with_repeated_words(counted: DataFrame) -> DataFrame:
    """Add ``_repeated``: the words inside windows whose hash occurs at least twice, each word once.

    Only texts with equal hashes are worked on. Their windows are sorted by hash,
    so equal ones are neighbours; the starts of those are sorted again, and each
    adds the words up to the next start. Each step is a column of its own, so
    that no step is computed twice.
    """
    some = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    sorted_ = counted.withColumn(
        "_sorted", F.when(some, F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    )
    equal = F.zip_with(
        "_sorted", F.slice("_sorted", 2, F.size("_hashes")), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))
    )
    starts = sorted_.withColumn("_starts", F.sort_array(F.array_distinct(F.flatten(F.array_compact(equal)))))
    gaps = F.zip_with("_starts", F.slice("_starts", 2, F.size("_hashes")), lambda a, b: F.least(b - a, F.lit(WINDOW)))
    repeated = F.aggregate(gaps, F.lit(0), lambda total, gap: total + F.coalesce(gap, F.lit(WINDOW)))
    return starts.withColumn("_repeated", F.coalesce(repeated, F.lit(0)))


def measured(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of ``docs`` with a struct ``_counts`` of what the rules refer to.

    Words are runs of characters other than ASCII white space; lines are split
    at line feeds and count when they hold a word. ``n_repeat_words`` counts the
    words covered by windows of eight words that occur twice or more in the
    text. Windows are compared by a 64-bit hash built in three steps, from pairs
    of words to pairs of pairs to pairs of those. A null text counts as empty:
    every count is 0.
    """
    carried = [F.col(c) for c in keep]
    body = F.coalesce(F.col(text), F.lit(""))
    words = docs.select(
        *carried,
        body.alias("_body"),
        F.array_remove(F.split(body, f"[{WHITE_SPACE}]+"), "").alias("_words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")).alias("_lines"),
    )
    counted = words.select(
        *carried,
        F.size("_words").alias("_n"),
        F.length(F.array_join("_words", "")).alias("_word_chars"),
        F.size(F.filter("_words", lambda w: w.isin(*STOP_WORDS))).alias("_stop"),
        _count_of(F.col("_body"), SYMBOLS).alias("_symbols"),
        F.size("_lines").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("_dup_lines"),
        _paired("_words", 1).alias("_hashes"),
    )
    for step in (2, 4):
        counted = counted.withColumn("_hashes", _paired("_hashes", step))
    windows = counted.withColumn("_hashes", F.slice("_hashes", 1, F.greatest(F.col("_n") - (WINDOW - 1), F.lit(0))))
    return _with_repeated_words(windows).select(
        *carried,
        F.struct(
            F.col("_n").cast("bigint").alias("n_words"),
            F.col("_word_chars").cast("bigint").alias("word_chars"),
            F.col("_symbols").cast("bigint").alias("n_symbols"),
            F.col("_dup_lines").cast("bigint").alias("n_dup_lines"),
            F.col("_repeated").cast("bigint").alias("n_repeat_words"),
            F.col("_stop").cast("bigint").alias("n_stop_words"),
            F.col("_n_lines").cast("bigint").alias("n_lines"),
            # Known only when a task runs, so Spark can't move a filter on the counts below them and count again.
            F.spark_partition_id().alias("task"),
        ).alias("_counts"),
    )


def holds(rule: Rule, counts: str = "_counts") -> Column:
    """Whether one rule holds; a ratio over nothing holds."""
    numerator, denominator = F.col(f"{counts}.{rule.numerator}"), F.col(f"{counts}.{rule.denominator}")
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    bounds = F.lit(True)
    if rule.least is not None:
        bounds = bounds & (ratio >= rule.least)
    if rule.most is not None:
        bounds = bounds & (ratio <= rule.most)
    return F.coalesce(bounds, F.lit(True))


def judged(docs: DataFrame, rules: Sequence[Rule] = THRESHOLDS, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with the counts, ``base_failed``, ``failed_rules`` and ``kept``.

    A document is kept when it has enough words, few repeated windows and every
    rule of the threshold table holds. Empty and null texts fail.
    """
    c = "_counts"
    base_failed = (F.col(f"{c}.n_words") < MIN_WORDS) | (100 * F.col(f"{c}.n_repeat_words") > MAX_REPEATED_PERCENT * F.col(f"{c}.n_words"))
    failed = F.array_compact(F.array(*[F.when(~holds(r), F.lit(r.name)) for r in rules]))
    result = measured(docs, text, keep).select(*keep, c, base_failed.alias("base_failed"), failed.alias("failed_rules"))
    return result.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def kept_documents(docs: DataFrame, rules: Sequence[Rule] = THRESHOLDS, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    return judged(docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text")), rules, "_text", ("_row",)).where("kept").select("_row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every row of ``documents``."""
    return judged(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[F.col(f"_counts.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines")],
        "base_failed",
        "kept",
        "failed_rules",
    )
