"""Feature table: values worked out with NumPy, and edge cases."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gemrec.operators import features as feat
from gemrec.operators import interactions
from gemrec.plans import jobs
from gemrec.sources import read_orders
from gemrec.sources.tables import CATALOGUE_SCHEMA, ORDERS_SCHEMA

# A small catalogue and its sales, made up for the tests; expected values are computed below.
PRODUCTS = [
    ("p1", "Ring", "Moon", "grey", "silver", "925", "none", "love", 52.0),
    ("p2", "Ring", "Sun", "gold", "silver", "925", "none", "sea", 56.0),
    ("p3", "Charm", "Moon", "blue", "steel", "316", "topaz", "sea", 8.0),
    ("p4", "Ring", "Moon", "grey", "silver", "925", "none", "love", 60.0),
    ("p5", "Chain", "Star", "grey", "gold", "585", "none", "love", 45.0),
]
SALES = [("c1", "p1", 0.5), ("c2", "p1", 0.75), ("c2", "p2", 2.0), ("c1", "p3", 0.25), ("c3", "p2", 1.5), ("c3", "p5", 4.0), ("c1", "p1", 1.0)]


def expected_features():
    """Signature and numeric vector of every product, worked out with NumPy."""
    themes = sorted({p[7] for p in PRODUCTS}, key=lambda t: (-sum(p[7] == t for p in PRODUCTS), t))
    values = {p[0]: [v for _, q, v in SALES if q == p[0]] for p in PRODUCTS}
    average = np.array([np.mean(values[p[0]]) if values[p[0]] else np.nan for p in PRODUCTS])
    columns = np.column_stack([
        [p[8] for p in PRODUCTS], np.where(np.isnan(average), np.nanmean(average), average), [len(values[p[0]]) for p in PRODUCTS],
    ])
    vectors = (columns - columns.mean(0)) / columns.std(0, ddof=1)
    return {p[0]: ("".join(p[1:7]) + f"{themes.index(p[7])}.0", v) for p, v in zip(PRODUCTS, vectors)}


def catalogue_df(spark, rows):
    full = [(p, c, co, col, m, mt, s, t, None, None, size, i) for i, (p, c, co, col, m, mt, s, t, size) in enumerate(rows)]
    return spark.createDataFrame(full, CATALOGUE_SCHEMA)


def orders_df(spark, sales):
    rows = [(i, 1, c, p, 1, v, None) for i, (c, p, v) in enumerate(sales)]
    return spark.createDataFrame(rows, ORDERS_SCHEMA)


@pytest.fixture(scope="module")
def golden(spark):
    return feat.product_features(catalogue_df(spark, PRODUCTS), orders_df(spark, SALES))


def test_vectors_and_signatures(golden):
    rows, expected = {r.product_id: r for r in golden.collect()}, expected_features()
    assert set(rows) == set(expected)
    for pid, (signature, vector) in expected.items():
        assert rows[pid].vector == pytest.approx(vector, abs=1e-12)
        assert rows[pid].category_string == signature
    assert rows["p1"].avg_value == 0.75 and rows["p1"].sales_amt == 3
    assert rows["p4"].avg_value is None and rows["p4"].sales_amt is None


def test_attach_vector(spark, golden):
    products = spark.createDataFrame([("p1",), ("p9",)], "product_id string")
    got = {r.product_id: r.vector for r in feat.attach_vector(products, golden.select("product_id", "vector")).collect()}
    assert got["p1"] == pytest.approx(expected_features()["p1"][1]) and got.get("p9") is None


def test_feature_columns(golden):
    assert tuple(golden.columns) == feat.FEATURE_COLUMNS


def test_null_theme_is_labelled_null(spark):
    rows = [("a", "X", "X", "X", "X", "X", "X", None, 1.0), ("b", "X", "X", "X", "X", "X", "X", None, 2.0),
            ("c", "X", "X", "X", "X", "X", "X", "Zed", 3.0)]
    idx = {r.theme: r for r in feat.theme_index(catalogue_df(spark, rows)).collect()}
    assert idx["Null"].catalogue_rows == 2 and idx["Null"].theme_id == "0.0"
    assert idx["Zed"].theme_id == "1.0"


def test_theme_ties_follow_code_points(spark):
    # 'Z' (U+005A) sorts before 'a' (U+0061) and 'Æ' (U+00C6) after both.
    rows = [(str(i), "X", "X", "X", "X", "X", "X", t, 1.0) for i, t in enumerate(["a", "Z", "Æ"])]
    idx = {r.theme: r.theme_id for r in feat.theme_index(catalogue_df(spark, rows)).collect()}
    assert idx == {"Z": "0.0", "a": "1.0", "Æ": "2.0"}


def test_null_attribute_nulls_signature(spark):
    rows = [("a", "X", "X", "X", "X", "X", None, "t", 1.0), ("b", "X", "X", "X", "X", "X", "S", "t", 2.0)]
    sig = {r.product_id: r.category_string for r in feat.category_signature(catalogue_df(spark, rows)).collect()}
    assert sig == {"a": None, "b": "XXXXXS0.0"}


def test_mean_fill_then_standardise(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, None)], "k int, size double")
    out = {r.k: r.vector for r in feat.numeric_vector(df, ("size",), zero_fill=()).collect()}
    # filled values 1, 2, 1.5: mean 1.5, sample deviation 0.5
    assert out[1] == pytest.approx([-1.0]) and out[2] == pytest.approx([1.0]) and out[3] == pytest.approx([0.0])


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, float("nan"))], "k int, size double")
    out = {r.k: r.vector for r in feat.numeric_vector(df, ("size",), zero_fill=()).collect()}
    assert out[3] == pytest.approx([0.0])


def test_integer_column_mean_is_not_truncated(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "k int, size bigint")
    out = {r.k: r.vector for r in feat.numeric_vector(df, ("size",), zero_fill=()).collect()}
    assert out[3] == pytest.approx([0.0]) and out[1] == pytest.approx([-1.0])


@pytest.mark.parametrize("values", [[5.0, 5.0, 5.0], [7.0], [None, None]])
def test_constant_one_row_or_empty_columns_score_zero(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, size double")
    out = [r.vector for r in feat.numeric_vector(df, ("size",), zero_fill=()).collect()]
    assert all(v == [0.0] for v in out)


def test_sales_stats_count_valued_lines_only(spark):
    sales = orders_df(spark, [("c", "p", 10.0), ("c", "p", None)])
    row = feat.product_sales_stats(sales).collect()[0]
    assert row.avg_value == 10.0 and row.sales_amt == 1


def test_repeated_product_keeps_all_rows(spark):
    rows = [("p", "X", "X", "X", "X", "X", "S", "t", s) for s in (48.0, 50.0, 52.0)] + [
        ("q", "Y", "X", "X", "X", "X", "S", "t", 20.0)
    ]
    out = feat.product_features(catalogue_df(spark, rows), orders_df(spark, [("c", "p", 1.0)]))
    assert out.where(F.col("product_id") == "p").count() == 3
    assert not any(math.isnan(x) for r in out.collect() for x in r.vector)


def test_attach_vector_fails_on_a_repeated_product(spark):
    products = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "product_id string, n int")
    vectors = spark.createDataFrame([("a", [1.0]), ("b", [2.0]), ("b", [3.0]), (None, [4.0])], "product_id string, vector array<double>")
    once = feat.attach_vector(products, vectors.where("product_id = 'a' or product_id is null"))
    assert {r.n: r.vector for r in once.collect()} == {1: [1.0], 2: None, 3: None}
    with pytest.raises(Exception, match="more than one vector for product b"):
        feat.attach_vector(products, vectors).collect()


def test_order_lines_get_the_mean_vector_of_their_product(spark, sf001):
    rows = jobs.order_line_vectors(spark, sf001)
    sales = interactions.sales_only(read_orders(spark, sf001))
    assert rows.count() == sales.count()
    features = jobs.product_features(spark, sf001).select("product_id", "vector").collect()
    own = [r.vector for r in features if r.product_id == features[0].product_id]
    got = rows.where(F.col("product_id") == features[0].product_id).select("vector").first()
    assert got is None or got.vector == pytest.approx([sum(x) / len(own) for x in zip(*own)])
