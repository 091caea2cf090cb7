"""The training job stores every artefact, and a rerun replaces them with the same counts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from gemrec.plans.training import Artifacts, train_recommender
from gemrec.sources import read_catalogue, read_orders


def test_training_job_outputs_and_rerun(spark, sf001):
    out = tempfile.mkdtemp(prefix="gemrec-train-")
    catalogue, orders = read_catalogue(spark, sf001), read_orders(spark, sf001)
    first = train_recommender(catalogue, orders, out).collect()[0]
    art = Artifacts(out)
    features = spark.read.parquet(art.features)
    id_map = spark.read.parquet(art.id_map)
    lists = spark.read.parquet(art.customer_recs)
    assert first.catalogue_rows == catalogue.count() == first.feature_rows == features.count()
    assert first.id_map_rows == catalogue.select("product_id").distinct().count() == id_map.count()
    assert id_map.select("product_id_h").distinct().count() == id_map.count()
    assert first.train_pairs + first.test_pairs == first.interaction_pairs
    assert first.customers_with_lists == lists.count()
    assert first.scored_test_pairs + first.dropped_test_pairs == first.test_pairs
    assert first.test_mae is None or first.test_mae >= 0
    assert lists.select(F.max(F.size("recommendations"))).first()[0] <= 10
    second = train_recommender(catalogue, orders, out).collect()[0]
    keep = [c for c in first.asDict() if c != "test_mae"]
    assert {c: first[c] for c in keep} == {c: second[c] for c in keep}
    assert spark.read.parquet(art.customer_recs).count() == second.customers_with_lists
