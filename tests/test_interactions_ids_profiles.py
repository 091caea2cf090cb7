"""Ratings, split, id dictionaries and profiles on small made-up tables."""

from __future__ import annotations

import hashlib

import pytest

from gemrec.operators import ids, interactions as inter, profiling as prof
from gemrec.sources.tables import CATALOGUE_SCHEMA, ORDERS_SCHEMA

# Made-up order lines for the tests: (customer_id, product_id, quantity).


def orders(spark, lines):
    rows = [(i, 1, c, p, q, 1.0, None) for i, (c, p, q) in enumerate(lines)]
    return spark.createDataFrame(rows, ORDERS_SCHEMA)


def catalogue(spark, products):
    rows = [(p, "C", "C", "C", "C", "C", "S", "t", None, None, 1.0, i) for i, p in enumerate(products)]
    return spark.createDataFrame(rows, CATALOGUE_SCHEMA)


def test_cap_drops_the_pair_and_returns_are_not_netted(spark):
    lines = [("c1", "p1", 2), ("c1", "p1", 3), ("c2", "p1", 3), ("c2", "p1", 3), ("c3", "p1", 2), ("c3", "p1", -2)]
    out = inter.build_interactions(orders(spark, lines), catalogue(spark, ["p1"]))
    assert sorted((r.customer_id, r.rating) for r in out.collect()) == [("c1", 1), ("c3", 1)]


def test_null_ids_and_unknown_products_are_dropped(spark):
    lines = [(None, "p1", 1), ("c1", None, 1), ("c1", "p9", 1), ("c1", "P1", 1), ("c1", "p1 ", 1), ("c1", "p1", 1)]
    out = inter.build_interactions(orders(spark, lines), catalogue(spark, ["p1"]))
    assert [(r.customer_id, r.product_id) for r in out.collect()] == [("c1", "p1")]
    orphans = inter.orphan_order_lines(orders(spark, lines), catalogue(spark, ["p1"]))
    assert sorted(r.product_id for r in orphans.collect()) == ["P1", "p1 ", "p9"]


def test_pair_aggregates_keep_null_groups(spark):
    lines = [(None, "p1", 1), (None, "p1", 2), ("c1", None, 4), ("c1", "p1", 0), ("c1", "p1", None)]
    sales = inter.sales_only(orders(spark, lines))
    pq = {(r.customer_id, r.product_id): r.quantity for r in inter.pair_quantity(sales).collect()}
    assert pq == {(None, "p1"): 3, ("c1", None): 4}
    lc = {(r.customer_id, r.product_id): r.line_count for r in inter.pair_line_counts(sales).collect()}
    assert lc == {(None, "p1"): 2, ("c1", None): 1}


def test_split_matches_md5_rule_and_ignores_partitioning(spark):
    pairs = spark.createDataFrame([(f"c{i}", f"p{i % 7}", 1) for i in range(400)], "customer_id string, product_id string, rating int")
    one = {(r.customer_id, r.product_id): r.split for r in inter.train_test_split(pairs.coalesce(1)).collect()}
    eight = {(r.customer_id, r.product_id): r.split for r in inter.train_test_split(pairs.repartition(8)).collect()}
    assert one == eight
    for (c, p), split in one.items():
        h = int(hashlib.md5(f"42|{c}|{p}".encode()).hexdigest()[:8], 16)
        assert split == ("train" if h < 0.8 * 2**32 else "test")


def test_known_hash_collision_is_reported_and_dictionary_separates_it(spark):
    # These two made-up ids share a 32-bit Murmur3 hash.
    a, b = "572a00eaca42", "5b734aa15927"
    df = spark.createDataFrame([(a,), (b,), ("x",)], "id string")
    hashes = {r.id: r.id_h for r in ids.hash_ids(df, ["id"]).collect()}
    assert hashes[a] == hashes[b] == -2089963807
    codes = {r.id: r.code for r in ids.dictionary_codes(df, "id").collect()}
    assert len(set(codes.values())) == 3 and all(0 <= c < 3 for c in codes.values())
    lines = [("x", a, 1), ("y", b, 1)]
    found = ids.hash_collisions(catalogue(spark, ["q"]), orders(spark, lines)).collect()
    assert sorted((r.kind, r.id) for r in found) == [("product", a), ("product", b)]


def test_dictionary_is_dense_and_stable(spark):
    df = spark.createDataFrame([(f"id{i}",) for i in range(500)] + [(None,), ("id3",)], "id string")
    first = {r.id: r.code for r in ids.dictionary_codes(df.repartition(3), "id", n_buckets=16).collect()}
    second = {r.id: r.code for r in ids.dictionary_codes(df.repartition(7), "id", n_buckets=16).collect()}
    assert first == second
    assert sorted(first.values()) == list(range(500))


def test_histogram_follows_numpy_bins(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 1, 1, 2, 2, 3, 5, 11)], "x double")
    rows = sorted(prof.histogram(df, "x", bins=5).collect())
    assert [r.rows for r in rows] == [5, 1, 1, 0, 1]
    assert rows[0].bin_lo == 1.0 and rows[-1].bin_hi == 11.0


def test_histogram_of_constant_values_widens_range(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = sorted(prof.histogram(df, "x", bins=4).collect())
    assert rows[0].bin_lo == 2.5 and rows[-1].bin_hi == 3.5 and sum(r.rows for r in rows) == 2


def test_outlier_threshold_example(spark):
    counts = (1, 1, 1, 2, 2, 3, 5, 11)
    lines = [(f"c{i}", "p", 1) for i, n in enumerate(counts) for _ in range(n)] + [("big", "p", 1)] * 25
    row = prof.outlier_threshold(orders(spark, lines)).collect()[0]
    assert row.pairs == 8 and row.median == 2.0
    assert row.threshold == pytest.approx(12.236489, abs=1e-6)
    approx = prof.approx_outlier_threshold(orders(spark, lines)).collect()[0]
    assert approx.pairs == 8 and approx.median == 2.0


def test_exact_median_of_odd_count(spark):
    df = spark.createDataFrame([(v,) for v in (5, 1, 3)], "x int")
    assert prof.exact_median(df, "x").collect()[0].median == 3.0


def test_cramers_v_extremes(spark):
    rows = [(a, a, b, "k") for a in ("x", "y") for b in ("u", "v") for _ in range(3)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    v = {(r.col_a, r.col_b): r.v for r in prof.cramers_v(df, ("a", "b", "c", "d")).collect()}
    assert v[("a", "b")] == pytest.approx(1.0)
    assert v[("a", "c")] == pytest.approx(0.0, abs=1e-12)
    assert v[("a", "d")] is None
    assert len(v) == 6


def test_null_profile_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), ""), (None, "x")], "size double, name string")
    got = {r.column_name: (r.missing, r.total) for r in prof.null_profile(df).collect()}
    assert got == {"size": (2, 3), "name": (1, 3)}


def test_cardinality_is_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([("Red",), ("red",), ("Red ",), (None,), ("Red",)], "color string")
    got = {r.column_name: r.distinct_values for r in prof.cardinality_profile(df, ("color",)).collect()}
    assert got == {"color": 3}


def test_approx_cardinality_is_close(spark):
    lines = [(f"c{i % 300}", f"p{i % 97}", 1) for i in range(3000)]
    got = {r.measure: r.approx_distinct for r in prof.approx_order_cardinality(orders(spark, lines)).collect()}
    assert abs(got["customer_id"] - 300) <= 15 and abs(got["product_id"] - 97) <= 5
    exact_pairs = orders(spark, lines).select("customer_id", "product_id").distinct().count()
    assert abs(got["customer_product"] - exact_pairs) <= 0.05 * exact_pairs


def test_encode_request_ids_matches_exactly_and_keeps_every_request(spark):
    # Made-up dictionary and requests for the test.
    dictionary = spark.createDataFrame(
        [("customer", "c1", 0), ("customer", "c2", 1), ("product", "p1", 0)], "kind string, id string, code int"
    )
    requests = spark.createDataFrame(
        [(1, "c1", "p1", 3, None), (2, "C1", "p1 ", 3, None), (3, None, None, 3, None), (4, "c2", None, 1, None)],
        "request_id bigint, customer_id string, product_id string, n_recs int, requested_at timestamp",
    )
    got = {r.request_id: (r.customer_code, r.product_code) for r in ids.encode_request_ids(requests, dictionary).collect()}
    assert got == {1: (0, 0), 2: (None, None), 3: (None, None), 4: (1, None)}
