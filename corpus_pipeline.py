"""Prepare a document table for training a language model, stage by stage.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame. Its result is stored as
Parquet, and the next stage works on all of it. Every stage but the last keeps the columns of the
documents; the last returns their tokens.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemrec.llm import exact, line_quality, mixing, near, tokens
from gemrec.session import run_dir


def keep_good_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose lines are bad for the most part, as learned from the labelled ones."""
    return line_quality.drop_low_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return near.drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target weights."""
    return mixing.sample(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text that stays and decode it: doc_id, source, lang, its ids, their number, and the digest of the decoded text."""
    rows = docs.select(F.struct("doc_id", "source", "lang").alias("doc"), "text")
    decoded = tokens.encode(rows, tokens.read_model(), "doc", decoded=True)
    return decoded.select("doc.*", "ids", F.size("ids").alias("n_tokens"), F.sha2("text", 256).alias("decoded_sha256"))


STAGES = [
    ("line quality", keep_good_lines),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixture", balance_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir`` and return the tokens of those that stay."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
