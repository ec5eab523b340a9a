"""From raw documents to packed training sequences.

``run(spark, folder)`` reads ``documents.parquet``, ``labels.parquet`` and
``benchmark.parquet`` in ``folder`` and applies the stages in order.  Each stage
works on what the one before it kept, written as Parquet in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from realtyflow.llm import decontamination, exact_dedup, quality, queries, simhash
from realtyflow.sources.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labelled = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.drop_rejected(docs, queries.classify_documents(docs, labelled, labels))


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=2)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 1,024 token ids, one row per piece of a document."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_first_copies),
    ("near-duplicate removal", keep_one_of_similar),
    ("benchmark decontamination", keep_clean_of_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
