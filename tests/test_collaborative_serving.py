"""ALS invariants, a planted-cluster quality check, and request serving statuses."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from gemrec.operators import collaborative as cf
from gemrec.operators import features as feat
from gemrec.operators import ids
from tests.test_features import catalogue_df, orders_df


def planted_ratings(spark):
    """Customers 0-199 and products 0-99; same parity means same cluster."""
    rows = []
    for c in range(200):
        for p in range(100):
            b = int(hashlib.md5(f"{c}|{p}".encode()).hexdigest()[:8], 16) % 100
            if b < (30 if c % 2 == p % 2 else 2):
                rows.append((f"c{c}", f"p{p}", 1))
    return spark.createDataFrame(rows, "customer_id string, product_id string, rating int")


@pytest.fixture(scope="module")
def planted(spark):
    ratings = planted_ratings(spark).cache()
    dictionary = ids.als_id_dictionary(ratings).cache()
    settings = cf.AlsSettings(num_blocks=2)
    model = cf.fit_als(cf.encode_ratings(ratings, dictionary), settings)
    return ratings, dictionary, model


def test_planted_cluster_count(spark):
    assert planted_ratings(spark).count() == 3212


def test_prediction_is_dot_product_of_factors(planted):
    ratings, dictionary, model = planted
    factors = {(r.kind, r.id): np.array(r.factors) for r in cf.factor_table(model, dictionary).collect()}
    assert sum(1 for k in factors if k[0] == "customer") == 200
    preds = cf.predict_pairs(model, ratings.limit(50), dictionary).collect()
    assert len(preds) == 50
    for r in preds:
        dot = float(factors[("customer", r.customer_id)] @ factors[("product", r.product_id)])
        assert r.prediction == pytest.approx(dot, rel=1e-4, abs=1e-4)


@pytest.mark.parametrize("per_block", [7, 1000])
def test_lists_hold_the_highest_products_of_factors(planted, monkeypatch, per_block):
    ratings, dictionary, model = planted
    monkeypatch.setattr(cf, "CUSTOMERS_PER_BLOCK", 5 * per_block)
    monkeypatch.setattr(cf, "PRODUCTS_PER_BLOCK", 5 * per_block)
    users, items = (sorted((r.id, list(r.features)) for r in f.collect()) for f in (model.userFactors, model.itemFactors))
    scores = np.array([f for _, f in users], np.float32) @ np.array([f for _, f in items], np.float32).T
    found = {r.user: r.recommendations for r in cf.recommend_codes(model, 10).collect()}
    assert sorted(found) == [code for code, _ in users]
    for (code, _), row in zip(users, scores):
        own = [x.rating for x in found[code]]
        assert own == pytest.approx(sorted(row, reverse=True)[:10], rel=1e-4)
        assert own == pytest.approx([row[[i for i, _ in items].index(x.item)] for x in found[code]], rel=1e-4)


def test_a_fit_keeps_the_exchanges_of_few_iterations():
    assert all(cf.build_als(s).getCheckpointInterval() <= 2 for s in (cf.DEFAULT, cf.TUNED, cf.IMPLICIT))


def test_cold_pairs_are_dropped(spark, planted):
    ratings, dictionary, model = planted
    cold = spark.createDataFrame([("nobody", "p1", 1), ("c1", "p1", 1)], "customer_id string, product_id string, rating int")
    assert [r.customer_id for r in cf.predict_pairs(model, cold, dictionary).collect()] == ["c1"]
    report = cf.evaluate(cold, ratings, cf.predict_pairs(model, cold, dictionary)).collect()[0]
    assert (report.test_pairs, report.scored_pairs, report.dropped_pairs) == (2, 1, 1)
    assert report.mae >= 0


def test_stored_lists_are_sorted_and_bounded(planted):
    ratings, dictionary, model = planted
    id_map = ids.product_id_map(ratings.select("product_id"))
    lists = cf.recommendation_lists(model, dictionary, id_map, n=10).collect()
    assert len(lists) == 200
    for row in lists:
        scores = [e.rating for e in row.recommendations]
        assert len(scores) == 10 and scores == sorted(scores, reverse=True)


def test_planted_clusters_are_recovered(spark, planted):
    ratings, dictionary, model = planted
    recs = cf.recommend_codes(model, 100).select("user", F.posexplode("recommendations").alias("pos", "rec"))
    users = dictionary.where("kind = 'customer'").select(F.col("id").alias("customer_id"), F.col("code").alias("user"))
    items = dictionary.where("kind = 'product'").select(F.col("id").alias("product_id"), F.col("code").alias("item"))
    flat = recs.select("user", "pos", F.col("rec.item").alias("item")).join(users, "user").join(items, "item")
    unbought = flat.join(ratings, ["customer_id", "product_id"], "left_anti")
    picks = [(r.customer_id, r.product_id, r.pos) for r in unbought.collect()]
    top = {}
    for c, p, pos in sorted(picks, key=lambda x: x[2]):
        top.setdefault(c, [])
        if len(top[c]) < 5:
            top[c].append(p)
    pairs = [(c, p) for c, ps in top.items() for p in ps]
    share = sum(int(c[1:]) % 2 == int(p[1:]) % 2 for c, p in pairs) / len(pairs)
    assert share >= 0.9


# Made-up catalogue, stored lists and requests for the serving tests.
PRODUCTS = [("p1", "A", "A", "B", "C", "A", "B", "one", 50.0), ("p2", "A", "B", "B", "C", "A", "B", "two", 20.0),
            ("p3", "B", "C", "B", "C", "A", "C", "two", 10.0), ("p4", "A", "A", "B", "C", "A", "B", "one", 100.0)]
REQUESTS_SCHEMA = "request_id bigint, customer_id string, product_id string, n_recs int"
LISTS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("recommendations", T.ArrayType(T.StructType([
        T.StructField("product_id_h", T.IntegerType()), T.StructField("rating", T.FloatType())]))),
])


@pytest.fixture(scope="module")
def serving_inputs(spark):
    catalogue = catalogue_df(spark, PRODUCTS)
    features = feat.product_features(catalogue, orders_df(spark, [("c", "p1", 1.0)])).cache()
    id_map = ids.product_id_map(catalogue).cache()
    codes = {r.product_id: r.product_id_h for r in id_map.collect()}
    lists = spark.createDataFrame(
        [("c1", [(codes["p2"], 0.9), (codes["p3"], 0.8), (codes["p4"], 0.7)])], LISTS_SCHEMA
    )
    requests = spark.createDataFrame(
        [(1, "c1", "p1", 2), (2, "stranger", "p1", 15), (3, "c1", "p1", 0), (4, "c1", "p1", None),
         (5, "c1", "P1", 5), (1, "c1", "p1", 2), (6, None, None, 3)],
        REQUESTS_SCHEMA,
    )
    return features, lists, id_map, requests, codes


def test_blocks_grow_with_the_ratings():
    assert [cf.block_count(n) for n in (0, 5_000_000, 10_000_001, 10**9, 10**10)] == [10, 10, 11, 100, 317]


def test_serving_from_an_earlier_training_run(spark, sf001, tmp_path):
    """Two servings from stored results agree and leave the stored files as they are."""
    import os

    from gemrec.plans import jobs
    from gemrec.plans.training import train_recommender
    from gemrec.sources import read_catalogue, read_orders

    folder = str(tmp_path / "trained")
    train_recommender(read_catalogue(spark, sf001), read_orders(spark, sf001), folder)

    def stored():
        return sorted((os.path.join(d, f), os.stat(os.path.join(d, f)).st_mtime_ns) for d, _, names in os.walk(folder) for f in names)

    before = stored()
    first, second = (sorted(map(str, jobs.serve_requests(spark, sf001, folder).collect())) for _ in range(2))
    assert first == second and stored() == before
    with_model = sorted(map(str, jobs.request_status(spark, sf001, folder).collect()))
    assert with_model == sorted(map(str, jobs.request_status(spark, sf001).collect()))
