"""Ready-to-run jobs: each takes a session and a folder of input tables.

Every function here reads ``catalogue``, ``shop_orders`` and/or
``rec_requests`` (``<data_dir>/<name>.parquet``), runs one job of the
package over the whole tables and returns its result as a DataFrame. Jobs
that store results write them below the session's work folder
(``gemrec.session.work_dir``), in a subfolder per job and input folder, and
replace them whole when rerun.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemrec.operators import baskets, cleaning
from gemrec.operators import collaborative as cf
from gemrec.operators import features as feat
from gemrec.operators import ids
from gemrec.operators import interactions as inter
from gemrec.operators import profiling as prof
from gemrec.operators import purchases as pur
from gemrec.operators import similarity as sim
from gemrec.plans import serving, versions
from gemrec.plans.comparison import compare_recommenders, compare_weights
from gemrec.plans.training import MAX_RECS, Artifacts, split_ratings, train_recommender as _train
from gemrec.session import run_dir, work_dir
from gemrec.sources import read_catalogue, read_orders, read_requests, save_table
from gemrec.sources.sinks import save_customer_recs, save_product_features
from gemrec.sources.sinks import save_id_map as store_id_map


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable output folder of ``job`` for the inputs in ``data_dir``."""
    key = hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/{job}/{key}"


# ---------------------------------------------------------------- order lines


def sales_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that are sales (quantity > 0), all columns unchanged."""
    return inter.sales_only(read_orders(spark, data_dir))


def product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per product (returns not netted): product_id, units."""
    return inter.product_units(inter.sales_only(read_orders(spark, data_dir)))


def pair_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units bought per (customer_id, product_id): the raw rating before the cap."""
    return inter.pair_quantity(inter.sales_only(read_orders(spark, data_dir)))


def pair_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines per (customer_id, product_id): the repeat-purchase measure."""
    return inter.pair_line_counts(inter.sales_only(read_orders(spark, data_dir)))


def product_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: mean sale-line value and number of valued sale lines."""
    return feat.product_sales_stats(inter.sales_only(read_orders(spark, data_dir)))


def build_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary customer-product ratings: sale pairs below the outlier cap, catalogue products only."""
    return inter.build_interactions(read_orders(spark, data_dir), read_catalogue(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings labelled 'train' (80%) or 'test' by a hash of the pair, whatever the partitioning."""
    return split_ratings(read_catalogue(spark, data_dir), read_orders(spark, data_dir))


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: order lines naming a product the catalogue does not hold."""
    return inter.orphan_order_lines(read_orders(spark, data_dir), read_catalogue(spark, data_dir))


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue products with no sale line: the ones whose sales features are imputed."""
    return inter.unsold_products(read_catalogue(spark, data_dir), read_orders(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold and returned per product, with the days that returned ones were kept."""
    return inter.product_return_rates(read_orders(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, the ten it shares orders with more often than chance explains; baskets are stored."""
    held = baskets.order_baskets(read_orders(spark, data_dir), read_catalogue(spark, data_dir))
    return baskets.bought_together(save_table(held, job_dir(spark, "bought_together", data_dir) + "/baskets"))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean record per product: sizes gathered, spellings united, gaps filled, contradictions named."""
    return cleaning.clean_products(read_catalogue(spark, data_dir))


# -------------------------------------------------------------------- features


def theme_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Theme labels numbered by falling frequency: theme, catalogue_rows, theme_id."""
    return feat.theme_index(read_catalogue(spark, data_dir))


def category_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue row: product_id, size, theme_id, category_string."""
    return feat.category_signature(read_catalogue(spark, data_dir))


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue row: raw size, avg_value, sales_amt and the standardised vector."""
    return feat.numeric_features(read_catalogue(spark, data_dir), read_orders(spark, data_dir))


def stored_features(spark: SparkSession, data_dir: str, job: str = "product_features") -> DataFrame:
    """Build and store the product feature table; return a scan of the stored table.

    Each job keeps its own copy (``job``), so rerunning one job never
    replaces files another job's result still reads.
    """
    built = feat.product_features(read_catalogue(spark, data_dir), read_orders(spark, data_dir))
    return save_product_features(built, job_dir(spark, job, data_dir) + "/features")


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored product feature table (written, replacing any earlier one)."""
    return stored_features(spark, data_dir)


def order_line_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines with the feature vector of their product, as input to models of baskets or customers."""
    vectors = feat.product_vectors(stored_features(spark, data_dir, "order_line_vectors"))
    return feat.attach_vector(inter.sales_only(read_orders(spark, data_dir)), vectors)


# ------------------------------------------------------------------ similarity


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar other products for every requested catalogue product."""
    features = stored_features(spark, data_dir, "similar_products")
    anchors = sim.request_anchors(read_requests(spark, data_dir), read_catalogue(spark, data_dir))
    return sim.similar_products(features, anchors, k=10)


def similar_products_weighted(spark: SparkSession, data_dir: str, w_cat: float = 0.5, w_num: float = 0.5) -> DataFrame:
    """Ten most similar products per requested anchor, with weights for the categorical and the numeric distance."""
    features = stored_features(spark, data_dir, "similar_products_weighted")
    anchors = sim.request_anchors(read_requests(spark, data_dir), read_catalogue(spark, data_dir))
    return sim.similar_products(features, anchors, k=10, weights=(w_cat, w_num))


def anchor_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row scored against every requested anchor, before ranking."""
    features = stored_features(spark, data_dir, "anchor_candidate_scores")
    anchors = sim.request_anchors(read_requests(spark, data_dir), read_catalogue(spark, data_dir))
    return sim.candidate_scores(features, anchors)


def _similar_lists(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    features = stored_features(spark, data_dir, job)
    lists = sim.similar_products(features, sim.catalogue_anchors(features), k=10)
    return save_table(lists, job_dir(spark, job, data_dir) + "/similar", sort_within=("anchor_id", "rank"))


def similar_products_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar products for every catalogue product, stored keyed by anchor."""
    return _similar_lists(spark, data_dir, "similar_products_all")


def similar_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products per customer most similar to what they bought, with the purchase behind each; stored by customer."""
    bought = pur.customer_purchases(read_orders(spark, data_dir), read_catalogue(spark, data_dir))
    lists = pur.similar_to_purchases(_similar_lists(spark, data_dir, "similar_to_purchases"), bought)
    return save_table(lists, job_dir(spark, "similar_to_purchases", data_dir) + "/lists", sort_within=("customer_id", "rank"))


def similar_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The similar-products half of serving, one answer per distinct request."""
    features = stored_features(spark, data_dir, "similar_for_requests")
    return serving.similar_for_requests(read_requests(spark, data_dir), features)


# ---------------------------------------------------------------- id handling


def save_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalogue product id to 32-bit code dictionary."""
    id_map = ids.product_id_map(read_catalogue(spark, data_dir))
    return store_id_map(id_map, job_dir(spark, "save_id_map", data_dir) + "/id_map")


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose 32-bit Murmur3 hash collides with another id of the same kind."""
    return ids.hash_collisions(read_catalogue(spark, data_dir), read_orders(spark, data_dir))


def als_id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collision-free codes for the customers and products of the ratings (stored)."""
    return _trained(spark, data_dir, "als_id_dictionary").dictionary


# ------------------------------------------------------- collaborative filter


class _Trained:
    """Ratings, dictionary and a fitted model, stored under one folder."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str, settings: cf.AlsSettings):
        root = job_dir(spark, job, data_dir)
        self.art = Artifacts(root)
        catalogue = read_catalogue(spark, data_dir)
        orders = read_orders(spark, data_dir)
        self.id_map = store_id_map(ids.product_id_map(catalogue), self.art.id_map)
        self.ratings = save_table(split_ratings(catalogue, orders), self.art.ratings, sort_within=("customer_id",))
        self.train = self.ratings.where(F.col("split") == "train")
        self.test = self.ratings.where(F.col("split") == "test")
        self.dictionary = save_table(
            ids.als_id_dictionary(self.ratings, self.id_map), self.art.dictionary, sort_within=("kind", "id")
        )
        self.settings = settings
        self._model = None

    @property
    def model(self):
        if self._model is None:
            self._model = cf.fit_als(cf.encode_ratings(self.train, self.dictionary), self.settings)
            self._model.write().overwrite().save(self.art.model)
        return self._model


def _trained(spark: SparkSession, data_dir: str, job: str, settings: cf.AlsSettings = cf.TUNED) -> _Trained:
    return _Trained(spark, data_dir, job, settings)


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latent factors per training customer and product (model saved with its dictionary)."""
    t = _trained(spark, data_dir, "als_fit")
    return cf.factor_table(t.model, t.dictionary)


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for test pairs whose customer and product were trained."""
    t = _trained(spark, data_dir, "als_predict")
    return cf.predict_pairs(t.model, t.test, t.dictionary)


def als_test_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out mean absolute error with scored and dropped pair counts."""
    t = _trained(spark, data_dir, "als_test_mae")
    return cf.evaluate(t.test, t.train, cf.predict_pairs(t.model, t.test, t.dictionary))


def als_param_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default against tuned ALS settings, compared by held-out MAE."""
    t = _trained(spark, data_dir, "als_param_search")
    rows = None
    for name, settings in (("default", cf.DEFAULT), ("tuned", cf.TUNED)):
        model = cf.fit_als(cf.encode_ratings(t.train, t.dictionary), settings)
        report = cf.evaluate(t.test, t.train, cf.predict_pairs(model, t.test, t.dictionary))
        row = report.select(
            F.lit(name).alias("setting"),
            F.lit(settings.rank).alias("rank"),
            F.lit(settings.max_iter).alias("max_iter"),
            F.lit(float(settings.reg_param)).alias("reg_param"),
            "scored_pairs",
            "mae",
        )
        row = save_table(row, f"{t.art.root}/search_{name}")
        rows = row if rows is None else rows.unionByName(row)
    return rows


def _lists_query(spark: SparkSession, data_dir: str, job: str, settings: cf.AlsSettings) -> DataFrame:
    t = _trained(spark, data_dir, job, settings)
    lists = save_customer_recs(cf.recommendation_lists(t.model, t.dictionary, t.id_map), t.art.customer_recs)
    return cf.flatten_lists(lists, t.id_map)


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products per trained customer from explicit ALS, stored as ordered lists."""
    return _lists_query(spark, data_dir, "customer_recommendations", cf.TUNED)


def implicit_customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products per trained customer from implicit-feedback ALS."""
    return _lists_query(spark, data_dir, "implicit_customer_recommendations", cf.IMPLICIT)


def recommender_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four recommenders measured by how well their lists predict held-out purchases."""
    t, similar = _trained(spark, data_dir, "recommender_comparison"), _similar_lists(spark, data_dir, "recommender_comparison")
    return compare_recommenders(t.ratings, t.dictionary, t.id_map, similar, t.art.root)


def distance_weight_search(spark: SparkSession, data_dir: str, cat_percents: Sequence[int] = range(0, 101, 10)) -> DataFrame:
    """Which weights of the two distances give the lists that best predict held-out purchases."""
    root = job_dir(spark, "distance_weight_search", data_dir)
    ratings = save_table(split_ratings(read_catalogue(spark, data_dir), read_orders(spark, data_dir)), f"{root}/ratings")
    features = stored_features(spark, data_dir, "distance_weight_search")
    weights = [(percent / 100, 1 - percent / 100) for percent in cat_percents]
    similar = sim.similar_products_by_weight(features, sim.catalogue_anchors(features), weights)
    return compare_weights(ratings, save_table(similar, f"{root}/similar", sort_within=("setting", "anchor_id")), cat_percents, root)


# ------------------------------------------------------------ train and serve


#: Ends of the weeks after which the recommender is trained again; the last version uses everything.
WEEK_ENDS = tuple(datetime(2023, 1, day, tzinfo=timezone.utc) for day in (8, 15, 22, 29)) + (None,)


def weekly_retraining(spark: SparkSession, data_dir: str, store: str | None = None, week_ends: Sequence[datetime | None] = WEEK_ENDS) -> DataFrame:
    """Train and store one version of the recommender per week, and report what each can answer.

    With ``store``, the folder of earlier versions, those that are complete stay as they are. Serving jobs
    take a version's folder (``versions.version_dir``) as ``trained_dir``.
    """
    store = store or run_dir(spark, "weekly_retraining")
    catalogue, orders, requests = read_catalogue(spark, data_dir), read_orders(spark, data_dir), read_requests(spark, data_dir)
    rows = []
    for version, before in enumerate(week_ends, 1):
        summary = versions.train_version(catalogue, orders, store, version, before)
        rows.append(summary.crossJoin(versions.answerable_requests(spark, requests, store, version)))
    return reduce(DataFrame.unionByName, rows).select(
        "version", "order_lines", "interaction_pairs", "train_pairs", "customers_with_lists", "scored_test_pairs",
        "answerable_requests", "test_mae",
    )


def train_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole training job; returns its one-row report of counts and test error."""
    report = _train(read_catalogue(spark, data_dir), read_orders(spark, data_dir), job_dir(spark, "train_recommender", data_dir))
    return report.select(
        "catalogue_rows", "feature_rows", "id_map_rows", "interaction_pairs", "train_pairs", "test_pairs",
        "customers_with_lists", "scored_test_pairs", "test_mae",
    )


def trained_artifacts(spark: SparkSession, data_dir: str, job: str = "train", trained_dir: str | None = None) -> Artifacts:
    """Where the outputs of a training run are stored.

    ``trained_dir`` names the folder of an earlier run, which is only read;
    without it the training job runs into ``job``'s folder.
    """
    if trained_dir:
        return Artifacts(trained_dir.rstrip("/"))
    root = job_dir(spark, job, data_dir)
    _train(read_catalogue(spark, data_dir), read_orders(spark, data_dir), root).collect()
    return Artifacts(root)


def request_status(spark: SparkSession, data_dir: str, trained_dir: str | None = None) -> DataFrame:
    """Per distinct request: answerable lists and their lengths."""
    if trained_dir:
        art = trained_artifacts(spark, data_dir, trained_dir=trained_dir)
        products, lists = spark.read.parquet(art.features), spark.read.parquet(art.customer_recs)
    else:
        # A list is as long as there are trained products, up to its bound; no model is needed to know it.
        products = read_catalogue(spark, data_dir)
        train = split_ratings(products, read_orders(spark, data_dir)).where(F.col("split") == "train")
        train = save_table(train, job_dir(spark, "request_status", data_dir) + "/train")
        items = train.agg(F.least(F.count_distinct("product_id"), F.lit(MAX_RECS)).cast("int").alias("items"))
        lists = train.select("customer_id").distinct().crossJoin(F.broadcast(items))
    return serving.request_status(read_requests(spark, data_dir), products, lists)


def serve_requests(spark: SparkSession, data_dir: str, trained_dir: str | None = None) -> DataFrame:
    """Both recommendation lists for every distinct request, from stored artefacts."""
    art = trained_artifacts(spark, data_dir, "serve_requests", trained_dir)
    return serving.serve_requests(
        read_requests(spark, data_dir),
        spark.read.parquet(art.features),
        spark.read.parquet(art.customer_recs),
        spark.read.parquet(art.id_map),
    )


def followed_recommendations(spark: SparkSession, data_dir: str, trained_dir: str | None = None) -> DataFrame:
    """How often customers went on to view what each list recommended, by position."""
    art = trained_artifacts(spark, data_dir, "followed_recommendations", trained_dir)
    requests = read_requests(spark, data_dir)
    answers = serving.serve_requests(
        requests.where(F.col("customer_id").isNotNull()), *(spark.read.parquet(p) for p in (art.features, art.customer_recs, art.id_map)))
    return serving.followed_recommendations(answers, requests)


# ------------------------------------------------------------------ profiles


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest and newest order-line time."""
    return prof.time_range(read_orders(spark, data_dir))


def catalogue_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per catalogue column."""
    return prof.null_profile(read_catalogue(spark, data_dir))


def order_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per order-line column."""
    return prof.null_profile(read_orders(spark, data_dir))


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each categorical attribute and of product ids."""
    return prof.cardinality_profile(read_catalogue(spark, data_dir))


def combination_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of possible attribute combinations (product of cardinalities)."""
    return prof.combination_space(read_catalogue(spark, data_dir))


def cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cramer's V between every pair of the eight categorical attributes."""
    return prof.cramers_v(read_catalogue(spark, data_dir))


def product_units_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin histogram of units per product below 10,000."""
    return prof.product_units_histogram(read_orders(spark, data_dir))


def product_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin histogram of mean sale-line value per product below 10."""
    return prof.product_value_histogram(read_orders(spark, data_dir))


def pair_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin histogram of sale lines per customer and product below 20."""
    return prof.pair_count_histogram(read_orders(spark, data_dir))


def outlier_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median plus three standard deviations of capped pair line counts."""
    return prof.outlier_threshold(read_orders(spark, data_dir))


def approx_outlier_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outlier threshold with an approximate (sketch) median."""
    return prof.approx_outlier_threshold(read_orders(spark, data_dir))


def approx_order_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct customers, products, orders and pairs."""
    return prof.approx_order_cardinality(read_orders(spark, data_dir))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest products per requested anchor, for callers that accept a tenth of them to differ.

    Each distance has to be exact, and so do the moments over all edit distances that it rests on. Once these are
    known, ranking all candidates costs little more than ranking some, so none is left out.
    """
    features = stored_features(spark, data_dir, "approx_similar_products")
    anchors = sim.request_anchors(read_requests(spark, data_dir), read_catalogue(spark, data_dir))
    return sim.similar_products(features, anchors, k=10)


# ------------------------------------------------------ building blocks


def catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product ids of the catalogue."""
    return inter.catalog_ids(read_catalogue(spark, data_dir))


def restrict_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines whose product id equals a catalogue product id exactly."""
    return inter.restrict_to_catalog(inter.sales_only(read_orders(spark, data_dir)), read_catalogue(spark, data_dir))


def hash_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with the 32-bit hashes of their customer and product ids (customer_id_h, product_id_h)."""
    return ids.hash_ids(read_orders(spark, data_dir), ["customer_id", "product_id"])


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows (every size) of the products named in requests."""
    return sim.product_lookup(stored_features(spark, data_dir, "product_lookup"), read_requests(spark, data_dir))


def anchor_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signature and vector each requested catalogue product is compared from."""
    features = stored_features(spark, data_dir, "anchor_points")
    anchors = sim.request_anchors(read_requests(spark, data_dir), read_catalogue(spark, data_dir))
    return sim.anchor_points(features, anchors)


def encode_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with the model's integer codes for their customer and product (null when unknown)."""
    return ids.encode_request_ids(read_requests(spark, data_dir), als_id_dictionary(spark, data_dir))


def personalised_for_requests(spark: SparkSession, data_dir: str, trained_dir: str | None = None) -> DataFrame:
    """The personalised half of serving: the stored list's first n_recs entries, or a status row."""
    art = trained_artifacts(spark, data_dir, "personalised_for_requests", trained_dir)
    return serving.personalised_for_requests(
        read_requests(spark, data_dir), spark.read.parquet(art.customer_recs), spark.read.parquet(art.id_map)
    )
