"""Prepare a text corpus for training: filter, deduplicate, decontaminate, encode.

Every stage takes ``(spark, docs, sf_dir)`` and returns the documents that it
keeps, with the columns of ``documents``; the last one returns token ids.
``run`` writes each stage's result to the shared work folder and reads it
again as the next stage's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsbook.llm import decontaminate, jaccard_join, line_dedup, sentencepiece_bpe, toxicity
from oddsbook.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    scores = toxicity.score_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(scores.filter("predicted = 1").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that earlier ones have; those with nothing else go."""
    done = line_dedup.deduplicate_lines(docs)
    return (done.filter("n_removed = 0 or length(trim(text)) > 0")
            .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("bigint"))
                        .otherwise(F.col("n_chars")))
            .select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates, once."""
    groups = jaccard_join.near_duplicates(docs)
    # Only rows of repeated ids are compared as a whole; the others stay where they are.
    again = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    docs = (docs.join(again, "doc_id", "left_anti")
            .unionByName(docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
            .select(docs.columns))
    return docs.join(groups.filter("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with an end id."""
    return sentencepiece_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        done = stage(spark, docs, sf_dir)
        done.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(done.schema).parquet(f"{folder}/{name}")
    return docs
