"""Jobs that apply each operator to whole tables of a folder.

Every function takes a session and the folder that holds `<table>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvplens.llm import (bpe, decontamination, language_id, line_dedup, page_archive, passage_dedup, quality_classifier,
                          quality_rules, simhash, suffix_dedup, token_alignment, vector_codes)
from rsvplens.session import scratch_path
from rsvplens.sources.tables import read_table


def _fold(parts: int) -> Column:
    """A repeatable part number of each doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _vocabulary(file: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def dedupe_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines that it is the first to hold."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.dedupe_lines(documents).select("doc_id", "text", "line_counts.*")


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and digest of every document without byte strings that occur elsewhere."""
    return suffix_dedup.remove_repeated_strings(read_table(spark, folder, "documents")).drop("kept")


def remove_copied_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and digest of every document without passages of earlier documents."""
    return passage_dedup.remove_copied_passages(read_table(spark, folder, "documents")).drop("kept")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, put each record together again and describe it."""
    path = scratch_path(spark, "page-archive")
    page_archive.write_archive(page_archive.page_records(read_table(spark, folder, "pages")), path)
    found = lambda pattern: F.nullif(F.regexp_extract("header", pattern, 1), F.lit(""))
    return page_archive.record_bytes(page_archive.read_archive(spark, path)).select(
        "page_id", F.length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
        found("\nWARC-Type: ([a-z]+)").alias("record_type"),
        found("\nWARC-Refers-To: <urn:page:(-?[0-9]+)>").cast("long").alias("refers_to"),
        F.length("record").cast("long").alias("record_bytes"), F.sha2("record", 256).alias("record_sha256"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    documents = read_table(spark, folder, "documents").withColumn("held_out", F.coalesce(_fold(4) == 2, F.lit(False)))
    model = language_id.fit_language_model(documents.where("not held_out"))
    return language_id.detect_language(documents, model, "doc_id", "held_out")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; the labels of a third are held out."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(_fold(3) != 1)
    model = quality_classifier.fit_quality_model(documents, labels)
    scored = documents.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"),
                              quality_classifier.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and keep-or-drop verdict of the quality rules for every document."""
    return quality_rules.judge_documents(read_table(spark, folder, "documents"))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and of decoded text for every document."""
    tokenizer = bpe.Tokenizer(spark, _vocabulary())
    return read_table(spark, folder, "documents").select("doc_id", tokenizer.round_trip(F.col("text")).alias("r")).select("doc_id", "r.*")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontamination.find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how the tokens of two vocabularies match up and how usual its links are."""
    aligned = token_alignment.align_tokens(read_table(spark, folder, "documents"), _vocabulary(), _vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as a short code, with the error that this makes."""
    return vector_codes.compress_vectors(read_table(spark, folder, "embeddings")).drop("label")
