"""Parquet sinks for stored results.

Every stored result is written whole with ``mode("overwrite")`` and then read
back, so downstream steps start from the stored table (a cut in lineage)
rather than recomputing its plan. A rerun replaces the earlier output.
Tables may be sorted within partitions by a key, which lets later lookups
skip Parquet row groups by min/max statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def save_table(df: DataFrame, path: str, sort_within: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a scan of what was written."""
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def save_product_features(features: DataFrame, path: str) -> DataFrame:
    """Store the product feature table, replacing any earlier one."""
    return save_table(features, path, sort_within=("product_id",))


def save_id_map(id_map: DataFrame, path: str) -> DataFrame:
    """Store the product id dictionary, replacing any earlier one."""
    return save_table(id_map, path, sort_within=("product_id",))


def save_customer_recs(recs: DataFrame, path: str) -> DataFrame:
    """Store one ordered recommendation list per customer, replacing earlier lists."""
    return save_table(recs, path, sort_within=("customer_id",))
