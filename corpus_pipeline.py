"""From raw documents to token ids, in stages that each work on what the one before kept.

Every stage takes (spark, documents, folder) and returns a DataFrame, which is written
as Parquet and read again for the next one. `folder` holds the tables labels and
benchmark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvplens.llm import bpe, decontamination, line_dedup, quality_classifier, simhash
from rsvplens.llm.common import written
from rsvplens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier finds likelier bad than good."""
    model = quality_classifier.fit_quality_model(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_classifier.quality_score(F.col("text"), model) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep each line, or group of nearly equal lines, in the first document that has it."""
    kept = line_dedup.dedupe_lines(docs).drop("line_counts")
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    others = simhash.near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, folder, "benchmark")).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, lang, source, the token ids, their number, and whether they decode to the text."""
    tokenizer = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = docs.select("doc_id", "lang", "source", "text", tokenizer.encode(F.col("text")).alias("token_ids"))
    return encoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
                          (tokenizer.decode(F.col("token_ids")) == F.coalesce("text", F.lit(""))).alias("intact"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("bpe encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table documents of `folder`."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
