"""Declared schemas and readers for the three input tables.

``catalogue``    one row per product and size (product ids repeat).
``shop_orders``  one row per raw order line: sales, returns, corrections.
``rec_requests`` one row per recommendation request (retries repeat rows).

Readers scan Parquet with the declared column set: a missing column is an
error, extra columns are ignored, and every column is cast to its declared
type. Only the footer is read here; filters and projections applied later
reach the scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INDEX_COLUMN = "__index_level_0__"

CATALOGUE_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("material", T.StringType()),
        T.StructField("metal_type", T.StringType()),
        T.StructField("stone", T.StringType()),
        T.StructField("theme", T.StringType()),
        T.StructField("sub_theme", T.StringType()),
        T.StructField("launch_create_date", T.DateType()),
        T.StructField("size", T.DoubleType()),
        T.StructField(INDEX_COLUMN, T.LongType()),
    ]
)

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("gross_value_dkk", T.FloatType()),
        T.StructField("dw_ts", T.TimestampType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("n_recs", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "catalogue": CATALOGUE_SCHEMA,
    "shop_orders": ORDERS_SCHEMA,
    "rec_requests": REQUESTS_SCHEMA,
}


class MissingColumnError(ValueError):
    """A table lacks a column its declared schema requires."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns of ``df`` in declared order, cast to declared types."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{table} lacks column(s): {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        col = F.col(f"`{field.name}`")
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None, name: str = "table") -> DataFrame:
    """Scan a Parquet table; with ``schema``, conform it to the declared columns."""
    df = spark.read.parquet(path)
    return conform(df, schema, name) if schema is not None else df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "catalogue"), CATALOGUE_SCHEMA, "catalogue")


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "shop_orders"), ORDERS_SCHEMA, "shop_orders")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "rec_requests"), REQUESTS_SCHEMA, "rec_requests")


def drop_index_column(df: DataFrame) -> DataFrame:
    """Drop the leftover pandas index column if the table carries one."""
    return df.drop(INDEX_COLUMN) if INDEX_COLUMN in df.columns else df
