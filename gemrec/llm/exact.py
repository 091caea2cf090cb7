"""Exact duplicates: documents whose texts are equal but for the kind and amount of white space.

Documents are grouped by the 128-bit hash of their normalised text together with the text itself,
so equal hashes of different texts never meet in one group. Copies are combined in each task before
the shuffle, so a text that a third of all documents repeat costs one row for each task. The
lookup of each document's group moves hashes only.

A null text counts as an empty one. Of equal texts the row with the smallest id stays; a null id
comes after all others. Rows that repeat an id and a text are copies of each other: ``duplicate_groups``
marks each of them as kept, as it goes by ids, and ``drop_duplicates`` keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Runs of these characters count as one space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null as an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document the group of its text.

    One row per input row: the id, ``keep_id`` (the id that stays), ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text).
    """
    rows = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    hashes = (F.md5("text").alias("hash"), F.sha2("text", 256).alias("text_sha256"))
    groups = (
        rows.withColumn("hash", hashes[0])
        .groupBy("hash", "text")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash", hashes[1], "keep_id", "group_size")
    )
    return (
        rows.select("id", *hashes)
        .join(groups, ["hash", "text_sha256"])
        .select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each text, with all its columns: the row with the smallest id.

    A row moves once, and only if it is the first of its text within its task.
    """
    rows = docs.select(F.struct("*").alias("row"), normalised(F.col(text_col)).alias("text")).withColumn("hash", F.md5("text"))
    own_id = F.col("row").getField(id_col)
    first = F.min_by("row", F.struct(own_id.isNull(), own_id))
    return rows.groupBy("hash", "text").agg(first.alias("row")).select("row.*")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duplicate group of every document."""
    return duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))


DOCUMENT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""
