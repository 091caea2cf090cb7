"""Collaborative filtering with MLlib's ALS on customer-product ratings.

Ratings carry string ids; they are encoded with the collision-free id
dictionary (``gemrec.operators.ids``) before fitting and decoded after
scoring, so no two customers or products are ever merged. ALS itself and its
blocked factor updates are MLlib's. All customers are scored in blocks with NumPy.

Defaults follow the tuned settings: explicit feedback, rank 20, 15
iterations, regularisation 0.07, and a fixed seed (MLlib's own default seed is
derived from a Python string hash, which varies between processes). Pairs
whose customer or product was not trained are dropped when scoring.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gemrec.functions.ranking import highest_products

CUSTOMER = "customer_id"
PRODUCT = "product_id"


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyper-parameters. ``num_blocks`` None derives the blocks a side from the number of ratings.

    Every iteration exchanges all factors. Their files stay on disk until the next checkpoint, one every
    ``checkpoint_interval`` iterations, so this bounds the disk of a fit. It does not change the factors.
    """

    rank: int = 20
    max_iter: int = 15
    reg_param: float = 0.07
    implicit_prefs: bool = False
    alpha: float = 1.0
    seed: int = 42
    num_blocks: int | None = None
    checkpoint_interval: int = 2

    def as_dict(self) -> dict:
        return asdict(self)


# The tuned settings used for training, and the library defaults they were compared with.
TUNED = AlsSettings()
DEFAULT = AlsSettings(rank=10, max_iter=10, reg_param=0.1)
IMPLICIT = AlsSettings(implicit_prefs=True, alpha=1.0)


def _codes(dictionary: DataFrame, kind: str, id_name: str, code_name: str) -> DataFrame:
    return dictionary.where(F.col("kind") == kind).select(F.col("id").alias(id_name), F.col("code").alias(code_name))


def encode_ratings(ratings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach integer codes; pairs whose ids are not in the dictionary are dropped."""
    users = _codes(dictionary, "customer", CUSTOMER, "user")
    items = _codes(dictionary, "product", PRODUCT, "item")
    return ratings.join(users, on=CUSTOMER).join(items, on=PRODUCT)


def build_als(settings: AlsSettings = TUNED) -> ALS:
    als = ALS(
        rank=settings.rank,
        maxIter=settings.max_iter,
        regParam=settings.reg_param,
        implicitPrefs=settings.implicit_prefs,
        alpha=settings.alpha,
        seed=settings.seed,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        coldStartStrategy="drop",
        checkpointInterval=settings.checkpoint_interval,
    )
    if settings.num_blocks:
        als = als.setNumUserBlocks(settings.num_blocks).setNumItemBlocks(settings.num_blocks)
    return als


#: Ratings for each pair of a customer block and a product block; a fit has at least MLlib's ten blocks a side.
RATINGS_PER_PAIR, LEAST_BLOCKS = 100_000, 10


def block_count(ratings: int) -> int:
    """Blocks a side: ``blocks ** 2`` pairs share the ratings.

    Every task keeps a buffer for each block of the other side, so the number of pairs is what has to stay in
    proportion to the ratings: 10 billion of them get 317 blocks a side. It depends on nothing else, so a rerun
    on another cluster gives the same factors.
    """
    return max(LEAST_BLOCKS, math.ceil(math.sqrt(ratings / RATINGS_PER_PAIR)))


def fit_als(train_coded: DataFrame, settings: AlsSettings = TUNED) -> ALSModel | None:
    """Fit ALS on encoded ratings (columns user, item, rating); None where there is no rating to learn from."""
    # Kept until the fit has read them, so that the ratings are encoded once.
    data = train_coded.select("user", "item", F.col("rating").cast("float").alias("rating")).persist()
    try:
        ratings = data.count()
        return build_als(replace(settings, num_blocks=settings.num_blocks or block_count(ratings))).fit(data) if ratings else None
    finally:
        data.unpersist()


def factor_table(model: ALSModel, dictionary: DataFrame) -> DataFrame:
    """Latent factors per trained customer and product: kind, id, factors."""
    users = model.userFactors.join(_codes(dictionary, "customer", "uid", "id_code"), F.col("id") == F.col("id_code"))
    items = model.itemFactors.join(_codes(dictionary, "product", "uid", "id_code"), F.col("id") == F.col("id_code"))
    return users.select(F.lit("customer").alias("kind"), F.col("uid").alias("id"), "features").unionByName(
        items.select(F.lit("product").alias("kind"), F.col("uid").alias("id"), "features")
    ).withColumnRenamed("features", "factors")


def known_pairs(test: DataFrame, train: DataFrame) -> DataFrame:
    """Test pairs whose customer and product both occur among training pairs."""
    customers = train.select(CUSTOMER).distinct()
    products = train.select(PRODUCT).distinct()
    return test.join(customers, on=CUSTOMER, how="left_semi").join(products, on=PRODUCT, how="left_semi")


def predict_pairs(model: ALSModel | None, pairs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Score pairs; cold pairs (unseen customer or product) are dropped.

    Output: customer_id, product_id, rating, prediction.
    """
    coded = encode_ratings(pairs, dictionary)
    scored = model.transform(coded) if model else coded.withColumn("prediction", F.lit(0.0)).limit(0)
    return scored.select(CUSTOMER, PRODUCT, F.col("rating").cast("int").alias("rating"),
                         F.col("prediction").cast("float").alias("prediction"))


def mean_absolute_error(predictions: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: mean of |label - prediction| (null when there is no row)."""
    return predictions.agg(F.avg(F.abs(F.col(label) - F.col(prediction).cast("double"))).alias("mae"))


def evaluate(test: DataFrame, train: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row: test_pairs, scored_pairs, dropped_pairs, mae (null when nothing is scored)."""
    counts = test.agg(F.count(F.lit(1)).alias("test_pairs"))
    scored = known_pairs(test, train).agg(F.count(F.lit(1)).alias("scored_pairs"))
    err = mean_absolute_error(predictions)
    return (
        counts.crossJoin(scored)
        .crossJoin(err)
        .select("test_pairs", "scored_pairs", (F.col("test_pairs") - F.col("scored_pairs")).alias("dropped_pairs"), "mae")
    )


#: Factors that one task holds of either side when all customers are scored: some 5 and 20 MB at rank 20.
CUSTOMERS_PER_BLOCK, PRODUCTS_PER_BLOCK = 50_000, 250_000


def _factor_blocks(factors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """The factors in rows of about ``size`` each, one row a partition, and the number of rows."""
    blocks = max(1, math.ceil(factors.count() / size))
    rows = factors.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("id", "features"))).alias(name))
    return rows.repartitionById(blocks, F.col("block")).select(name), blocks


def recommend_codes(model: ALSModel, n: int = 10, users: DataFrame | None = None) -> DataFrame:
    """Top-n item codes per trained user, or per user of ``users``, by the product of their factors: user, recommendations.

    Every user is compared with every item, block by block. Each task keeps only the n best of its block.
    """
    asked = model.userFactors if users is None else model.userFactors.join(users.select(F.col("user").alias("id")), "id", "left_semi")
    customers, _ = _factor_blocks(asked, CUSTOMERS_PER_BLOCK, "users")
    products, parts = _factor_blocks(model.itemFactors, PRODUCTS_PER_BLOCK, "items")

    def best_of_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, others in zip(*batch.columns):
                (ids, vectors), (codes, places) = _codes_and_factors(own.values), _codes_and_factors(others.values)
                at, ratings = highest_products(vectors, places, n)
                recs = pa.StructArray.from_arrays([pa.array(codes[at.ravel()]), pa.array(ratings.ravel())], ["item", "rating"])
                offsets = pa.array(np.arange(len(ids) + 1, dtype=np.int32) * at.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.ListArray.from_arrays(offsets, recs)], ["user", "recommendations"])

    best = customers.crossJoin(products).mapInArrow(best_of_block, "user int, recommendations array<struct<item: int, rating: float>>")
    if parts == 1:
        return best
    highest_first = F.transform(F.flatten(F.collect_list("recommendations")), lambda r: F.struct((-r["rating"]).alias("neg"), r["item"].alias("item")))
    return best.groupBy("user").agg(F.slice(F.array_sort(highest_first), 1, n).alias("l")).select("user", F.transform(
        "l", lambda r: F.struct(r["item"].alias("item"), (-r["neg"]).alias("rating"))).alias("recommendations"))


def _codes_and_factors(block: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    return block.field("id").to_numpy(), block.field("features").flatten().to_numpy().reshape(len(block), -1)


def recommendation_lists(model: ALSModel | None, dictionary: DataFrame, id_map: DataFrame | None = None,
                         n: int = 10, customers: DataFrame | None = None) -> DataFrame:
    """One ordered list per trained customer, as stored for serving; none without a model.

    Output: customer_id, recommendations array<struct<product_id_h int, rating float>>,
    ordered by rating descending, ties by product id. Product codes are those of
    the product id map (``id_map``), or of the dictionary when none is given. With
    ``customers`` (customer_id), only those get a list.
    """
    if model is None:
        return dictionary.sparkSession.createDataFrame([], "customer_id string, recommendations array<struct<product_id_h: int, rating: float>>")
    asked = None if customers is None else _codes(dictionary, "customer", CUSTOMER, "user").join(customers, CUSTOMER, "left_semi").select("user")
    recs = recommend_codes(model, n, asked).select("user", F.posexplode("recommendations").alias("pos", "rec"))
    items = _codes(dictionary, "product", PRODUCT, "item")
    flat = recs.select("user", F.col("rec.item").alias("item"), F.col("rec.rating").alias("rating")).join(
        items, on="item"
    )
    if id_map is not None:
        flat = flat.join(id_map.select(PRODUCT, "product_id_h"), on=PRODUCT)
    else:
        flat = flat.withColumn("product_id_h", F.col("item"))
    users = _codes(dictionary, "customer", CUSTOMER, "user")
    # At most n entries per customer, so gathering a list per customer is bounded.
    ordered = F.array_sort(
        F.collect_list(F.struct((-F.col("rating")).alias("neg"), F.col(PRODUCT).alias("pid"),
                                F.col("product_id_h"), F.col("rating")))
    )
    lists = flat.groupBy("user").agg(ordered.alias("l")).join(users, on="user")
    return lists.select(CUSTOMER, F.transform("l", lambda x: F.struct(
        x["product_id_h"].alias("product_id_h"), x["rating"].alias("rating"))).alias("recommendations"))


def flatten_lists(lists: DataFrame, id_map: DataFrame) -> DataFrame:
    """Stored lists to rows: customer_id, rank, product_id, rating."""
    flat = lists.select(CUSTOMER, F.posexplode("recommendations").alias("pos", "rec")).select(
        CUSTOMER,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("rec.product_id_h").alias("product_id_h"),
        F.col("rec.rating").alias("rating"),
    )
    return flat.join(id_map.select(PRODUCT, "product_id_h"), on="product_id_h", how="left").select(
        CUSTOMER, "rank", PRODUCT, "rating"
    )
