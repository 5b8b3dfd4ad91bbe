"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, sf_dir)``, works on the whole table and
returns its full result.  Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsbook.llm import (credentials, decontaminate, jaccard_join, line_dedup, nearest, odd_sketches, pii,
                          sentencepiece_bpe, token_store, toxicity, warc)
from oddsbook.session import new_run_dir


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of their decoded text."""
    return sentencepiece_bpe.round_trip(_read(spark, sf_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to shard files and read them back."""
    shards = token_store.write_shards(_read(spark, sf_dir, "documents"), _tokenizer("word_bpe_49k.json"),
                                      new_run_dir(spark, "tokens"), end_id=1)
    return token_store.document_checksums(shards).withColumnRenamed("id", "doc_id")


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to web archives and read the records back."""
    archives = warc.write_archives(_read(spark, sf_dir, "pages"), new_run_dir(spark, "archives"))
    return warc.read_archives(archives).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "digest_ok")


def credential_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document."""
    return credentials.find_credentials(_read(spark, sf_dir, "documents"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.find_pii(_read(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity.score_toxicity(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "labels"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector id."""
    vectors = _read(spark, sf_dir, "embeddings")
    return nearest.nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that documents hold, with the number of edits."""
    return decontaminate.find_items(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "benchmark"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return jaccard_join.near_duplicates(_read(spark, sf_dir, "documents"))


def sketched_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs, by sketches."""
    return odd_sketches.near_duplicates(_read(spark, sf_dir, "documents"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document has."""
    return line_dedup.deduplicate_lines(_read(spark, sf_dir, "documents").select("doc_id", "text"))
