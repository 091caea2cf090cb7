"""Readers conform to the declared schema; sinks replace earlier output whole."""

from __future__ import annotations

import tempfile

import pytest

from gemrec.sources import (
    CATALOGUE_SCHEMA,
    ORDERS_SCHEMA,
    MissingColumnError,
    conform,
    drop_index_column,
    read_catalogue,
    read_orders,
    save_table,
)


def test_readers_return_declared_columns(spark, sf001):
    assert read_catalogue(spark, sf001).schema == CATALOGUE_SCHEMA
    assert read_orders(spark, sf001).schema == ORDERS_SCHEMA


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1, "c")], "order_id bigint, customer_id string")
    with pytest.raises(MissingColumnError, match="line_no"):
        conform(df, ORDERS_SCHEMA, "shop_orders")


def test_types_are_cast_and_extra_columns_dropped(spark):
    df = spark.createDataFrame(
        [(1, 2, "c", "p", 3, 1.5, None, "extra")],
        "order_id int, line_no bigint, customer_id string, product_id string, quantity int, "
        "gross_value_dkk double, dw_ts timestamp, note string",
    )
    assert conform(df, ORDERS_SCHEMA).schema == ORDERS_SCHEMA


def test_index_column_is_dropped_only_when_present(spark, sf001):
    cat = read_catalogue(spark, sf001)
    assert "__index_level_0__" not in drop_index_column(cat).columns
    assert drop_index_column(cat.drop("__index_level_0__")).columns == cat.columns[:-1]


def test_sink_overwrites_and_reads_back(spark):
    path = tempfile.mkdtemp(prefix="gemrec-sink-") + "/t"
    save_table(spark.range(5), path)
    again = save_table(spark.range(3), path)
    assert sorted(r.id for r in again.collect()) == [0, 1, 2]
