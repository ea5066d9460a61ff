"""Preparing a text corpus for training, stage by stage.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last returns packed token sequences. Between stages
the rows are written as Parquet, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.llm import packing, quality, secrets, simhash, toxicity
from tidemart.session import fresh_path
from tidemart.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones doesn't find toxic."""
    return toxicity.not_toxic(docs, toxicity.trained(docs, read_table(spark, data_dir, "labels")))


def remove_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.kept_documents(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    return secrets.redacted(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences: where each piece of each document lies, with its token ids."""
    return packing.packed(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality rules", remove_poor),
    ("near-duplicates", remove_near_duplicates),
    ("secret scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
