"""The corpus operators applied to the tables of one folder.

``root`` holds ``documents.parquet``, ``labels.parquet`` and
``benchmark.parquet``.  Tokenizer files lie in ``tokenizers``, by default the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realtyflow.llm import (
    decontamination,
    encoding,
    exact_dedup,
    hard_negatives,
    language_model,
    packing,
    personal_data,
    phrases,
    quality,
    simhash,
    suffixes,
    token_counts,
    token_files,
    vector_index,
)
from realtyflow.session import run_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def classified_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: ``doc_id, quality_score, kept``."""
    docs = _table(spark, root, "documents")
    return classify_documents(docs, docs, _table(spark, root, "labels"))


def classify_documents(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of ``docs`` by a model of the ``labelled`` documents; a site is a source, its paths are languages."""
    classifier = quality.fit_text_classifier(labelled, labels)
    return quality.classify(docs, classifier, host=F.col("source"), path=F.col("lang"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of the benchmark."""
    return decontamination.contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def text_likelihoods(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Log-likelihood of every document; a tenth of them, by the checksum of ``doc_id``, is held out of training."""
    trains = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    docs = _table(spark, root, "documents").withColumn("trains", trains)
    model = token_counts.model_of(_tokenizer("piece_bpe_32k.model", tokenizers))
    return language_model.score_texts(docs, model, group_by="lang")


def token_file_index(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the corpus as token-id files and list each document's place, length and checksum from them."""
    folder = run_folder(spark, "token-files")
    definition = encoding.definition_of(_tokenizer("word_bpe_49k.json", tokenizers))
    token_files.write_token_files(_table(spark, root, "documents"), folder, definition, end_id=1)
    return token_files.with_checksum(token_files.read_token_files(spark, folder))


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of a document lies in the training sequences of 1,024 ids."""
    return pack_documents(_table(spark, root, "documents"), tokenizers).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Training sequences of 1,024 ids, as pieces with their ids."""
    return packing.pack(docs, encoding.definition_of(_tokenizer("byte_bpe_50k.json", tokenizers)), end_id=0)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, as counts by kind and as ``kind:start:end`` lists."""
    found = personal_data.find_personal_data(_table(spark, root, "documents"))
    known = F.filter("spans", lambda s: ~s.learned)
    return found.select(
        "doc_id",
        *(F.size(F.filter(known, lambda s: s.kind == k)).cast("long").alias(f"n_{k}") for k in personal_data.PATTERNS),
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s.learned)).cast("long").alias("n_learned"),
    )


def _listed(spans: Column) -> Column:
    text = F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string")))
    return F.array_join(text, ",")


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 4,096 tokens."""
    model = token_counts.model_of(_tokenizer("piece_bpe_32k.model", tokenizers))
    return token_counts.count_tokens(_table(spark, root, "documents"), model)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints of three-word shingles differ in two bits at most."""
    return simhash.near_duplicates(_table(spark, root, "documents"), shingle=3, distance=2)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    return suffixes.repeated_passages(_table(spark, root, "documents"), min_words=50)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, root, "documents"))


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Ten hard negatives for each of five positives of every hundredth vector; a seventh of the labels is shifted."""
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, root, "embeddings").select("vec_id", shifted.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.hard_negatives(rows, is_anchor=F.col("vec_id") % 100 == 0)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one."""
    rows = _table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return vector_index.nearest_vectors(rows, is_query=F.col("vec_id") % 20 == 0)
