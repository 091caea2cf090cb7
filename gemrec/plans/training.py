"""The training job: raw tables to the stored artefacts that serving reads.

Steps, all as one batch job with Parquet sinks (each replaced whole on rerun):

1. product feature table (``features/``),
2. product id map (``id_map/``): distinct catalogue ids to 32-bit codes,
3. ratings from sales with the train/test split (``ratings/``), stored once so
   that fitting, evaluation and counting read a table, not a re-run plan,
4. ALS id dictionary (``dictionary/``) and fitted model (``model/``),
5. one ordered recommendation list per trained customer (``customer_recs/``),
6. a one-row report of counts and the held-out error.

Without a training pair there is no model and no list, and the report says so.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemrec.operators import collaborative as cf
from gemrec.operators.features import product_features
from gemrec.operators.ids import als_id_dictionary, product_id_map
from gemrec.operators.interactions import build_interactions, train_test_split
from gemrec.sources.sinks import save_customer_recs, save_id_map, save_product_features, save_table

# Length of the stored personalised lists.
MAX_RECS = 10


@dataclass
class Artifacts:
    """Paths of the stored training outputs under one folder."""

    root: str

    @property
    def features(self) -> str:
        return f"{self.root}/features"

    @property
    def id_map(self) -> str:
        return f"{self.root}/id_map"

    @property
    def ratings(self) -> str:
        return f"{self.root}/ratings"

    @property
    def dictionary(self) -> str:
        return f"{self.root}/dictionary"

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def customer_recs(self) -> str:
        return f"{self.root}/customer_recs"

    @property
    def report(self) -> str:
        return f"{self.root}/report"


def split_ratings(catalogue: DataFrame, orders: DataFrame, proportion: float = 0.8, seed: int = 42) -> DataFrame:
    """Binary ratings of catalogue products with their 'train'/'test' label."""
    return train_test_split(build_interactions(orders, catalogue), proportion=proportion, seed=seed)


def store_ratings(catalogue: DataFrame, orders: DataFrame, path: str) -> DataFrame:
    return save_table(split_ratings(catalogue, orders), path, sort_within=("customer_id",))


def fit_recommender(ratings: DataFrame, dictionary: DataFrame, settings: cf.AlsSettings = cf.TUNED) -> ALSModel | None:
    train = ratings.where(F.col("split") == "train")
    return cf.fit_als(cf.encode_ratings(train, dictionary), settings)


def train_recommender(catalogue: DataFrame, orders: DataFrame, out_dir: str,
                      settings: cf.AlsSettings = cf.TUNED, n_recs: int = MAX_RECS) -> DataFrame:
    """Run the whole training job into ``out_dir`` and return its one-row report.

    Report columns: catalogue_rows, feature_rows, id_map_rows, interaction_pairs,
    train_pairs, test_pairs, customers_with_lists, scored_test_pairs,
    dropped_test_pairs, test_mae.
    """
    art = Artifacts(out_dir)
    features = save_product_features(product_features(catalogue, orders), art.features)
    id_map = save_id_map(product_id_map(catalogue), art.id_map)
    ratings = store_ratings(catalogue, orders, art.ratings)
    train = ratings.where(F.col("split") == "train")
    test = ratings.where(F.col("split") == "test")

    dictionary = save_table(als_id_dictionary(ratings, id_map), art.dictionary, sort_within=("kind", "id"))
    model = fit_recommender(ratings, dictionary, settings)
    if model:
        model.write().overwrite().save(art.model)

    lists = save_customer_recs(cf.recommendation_lists(model, dictionary, id_map, n_recs), art.customer_recs)
    predictions = cf.predict_pairs(model, test, dictionary)
    quality = cf.evaluate(test, train, predictions)

    counts = (
        catalogue.agg(F.count(F.lit(1)).alias("catalogue_rows"))
        .crossJoin(features.agg(F.count(F.lit(1)).alias("feature_rows")))
        .crossJoin(id_map.agg(F.count(F.lit(1)).alias("id_map_rows")))
        .crossJoin(
            ratings.agg(
                F.count(F.lit(1)).alias("interaction_pairs"),
                F.count(F.when(F.col("split") == "train", 1)).alias("train_pairs"),
                F.count(F.when(F.col("split") == "test", 1)).alias("test_pairs"),
            )
        )
        .crossJoin(lists.agg(F.count(F.lit(1)).alias("customers_with_lists")))
        .crossJoin(quality.select(
            F.col("scored_pairs").alias("scored_test_pairs"),
            F.col("dropped_pairs").alias("dropped_test_pairs"),
            F.col("mae").alias("test_mae"),
        ))
    )
    return save_table(counts, art.report)
