"""Order lines to sales, pair aggregates and customer-product ratings.

Sales are order lines with a positive quantity; returns are filtered out, not
netted. Ratings for collaborative filtering are the customer-product pairs of
sales whose summed quantity stays below an outlier cap, each rated 1.

Scale notes: every aggregate here is a ``groupBy`` with map-side partial
aggregation, so the shuffle carries one row per key and map task, not one per
line; the walk-in account that holds a tenth of all lines is spread over
its many products by the (customer, product) key. Membership in the
catalogue is a semi join against the distinct catalogue ids, which adaptive
execution broadcasts when the runtime size allows and otherwise runs as a
shuffle join with skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gemrec.functions import split_bucket

CUSTOMER = "customer_id"
PRODUCT = "product_id"
QUANTITY = "quantity"

# Summed pair quantity at which a pair counts as an outlier and is dropped.
OUTLIER_CAP = 6


def sales_only(orders: DataFrame, quantity: str = QUANTITY) -> DataFrame:
    """Keep order lines with quantity > 0 (drops returns, zero and null quantities)."""
    return orders.filter(F.col(quantity) > 0)


def catalog_ids(catalogue: DataFrame, product: str = PRODUCT) -> DataFrame:
    """Distinct product ids of the catalogue."""
    return catalogue.select(product).where(F.col(product).isNotNull()).distinct()


def restrict_to_catalog(df: DataFrame, catalogue: DataFrame, product: str = PRODUCT) -> DataFrame:
    """Keep rows whose product id equals a catalogue product id exactly (columns unchanged)."""
    return df.join(catalog_ids(catalogue, product), on=product, how="left_semi").select(*df.columns)


def orphan_order_lines(orders: DataFrame, catalogue: DataFrame, product: str = PRODUCT) -> DataFrame:
    """Order lines (any quantity) naming a non-null product the catalogue does not hold."""
    return orders.filter(F.col(product).isNotNull()).join(
        catalog_ids(catalogue, product), on=product, how="left_anti"
    ).select(*orders.columns)


def unsold_products(catalogue: DataFrame, orders: DataFrame, product: str = PRODUCT) -> DataFrame:
    """Distinct catalogue products that no sale line names."""
    sold = sales_only(orders).select(product).where(F.col(product).isNotNull()).distinct()
    return catalog_ids(catalogue, product).join(sold, on=product, how="left_anti")


def pair_quantity(sales: DataFrame, customer: str = CUSTOMER, product: str = PRODUCT) -> DataFrame:
    """Units per (customer, product); null ids form groups of their own."""
    return sales.groupBy(customer, product).agg(F.sum(QUANTITY).cast("bigint").alias(QUANTITY))


def pair_line_counts(sales: DataFrame, customer: str = CUSTOMER, product: str = PRODUCT) -> DataFrame:
    """Sale lines per (customer, product); null ids form groups of their own."""
    return sales.groupBy(customer, product).agg(F.count(F.lit(1)).alias("line_count"))


def product_units(sales: DataFrame, product: str = PRODUCT) -> DataFrame:
    """Units sold per product; a null product id is a group of its own."""
    return sales.groupBy(product).agg(F.sum(QUANTITY).cast("bigint").alias("units"))


def drop_outliers(pairs: DataFrame, value: str, cap: float) -> DataFrame:
    """Keep rows whose aggregate is strictly below ``cap`` (the pair is dropped, not clipped)."""
    return pairs.filter(F.col(value) < cap)


def build_interactions(
    orders: DataFrame,
    catalogue: DataFrame,
    cap: int = OUTLIER_CAP,
    binary: bool = True,
    customer: str = CUSTOMER,
    product: str = PRODUCT,
) -> DataFrame:
    """Sales to ratings: sum units per pair, drop pairs at or above ``cap``.

    Lines with a null id and products outside the catalogue are removed.
    With ``binary`` every kept pair is rated 1, otherwise by its units.
    Output: customer_id, product_id, rating.
    """
    sales = sales_only(orders).filter(F.col(customer).isNotNull() & F.col(product).isNotNull())
    pairs = drop_outliers(pair_quantity(sales, customer, product), QUANTITY, cap)
    pairs = restrict_to_catalog(pairs, catalogue, product)
    rating = F.lit(1) if binary else F.col(QUANTITY).cast("int")
    return pairs.select(customer, product, rating.alias("rating"))


def train_test_split(
    ratings: DataFrame,
    proportion: float = 0.8,
    seed: int = 42,
    method: str = "hash",
    customer: str = CUSTOMER,
    product: str = PRODUCT,
) -> DataFrame:
    """Label each pair 'train' or 'test'.

    ``method="hash"`` (default): a pair trains when the first 8 hex digits of
    md5('seed|customer|product') are below ``proportion * 2**32``; the result
    is independent of partitioning and reruns. ``method="random"`` uses
    Spark's seeded sampler, which depends on the partitioning.
    """
    if method == "hash":
        bucket = split_bucket(seed, customer, product)
        split = F.when(bucket < F.lit(proportion * 2.0**32), "train").otherwise("test")
        return ratings.withColumn("split", split)
    if method == "random":
        train, test = ratings.randomSplit([proportion, 1 - proportion], seed=seed)
        return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    raise ValueError(f"unknown split method {method!r}")


def distinct_lines(orders: DataFrame) -> DataFrame:
    """Each order line once, however often it was loaded."""
    return orders.dropDuplicates(["order_id", "line_no"])


def traced_returns(lines: DataFrame, customer: str = CUSTOMER, product: str = PRODUCT) -> DataFrame:
    """Returns of known customers with ``sold_at``, the time of their latest sale of the product until then.

    A sale at the same time counts; without one the time is null. A sale line that comes twice does no harm, a return
    that does is traced twice. Only sales of pairs with a return are looked at. The latest sale is looked up within a
    day first, then among the last sales of earlier days, so a pair with very many lines is split by day.
    """
    pair = [product, customer]
    known = lines.where(F.col(customer).isNotNull() & F.col(product).isNotNull() & (F.col(QUANTITY) != 0)).select(
        *pair, "dw_ts", (F.col(QUANTITY) < 0).alias("returned"))
    # Dealt out once: the lookup within a day and that of earlier days both read these rows.
    known = known.join(known.where("returned").select(*pair).distinct(), pair, "left_semi").withColumn(
        "day", F.to_date("dw_ts")).repartition(*pair, "day")
    sale = F.when(~F.col("returned"), F.col("dw_ts"))
    so_far = Window.partitionBy(*pair, "day").orderBy("dw_ts", "returned").rowsBetween(Window.unboundedPreceding, 0)
    returns = known.withColumn("same_day", F.max(sale).over(so_far)).where("returned").drop("returned")
    days = known.groupBy(*pair, "day").agg(F.max(sale).alias("last"))
    earlier = Window.partitionBy(*pair).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("earlier", F.max("last").over(earlier)).drop("last").where("earlier is not null")
    return returns.join(carried, [*pair, "day"], "left").select(*pair, "dw_ts", F.coalesce("same_day", "earlier").alias("sold_at"))


def product_return_rates(orders: DataFrame, product: str = PRODUCT) -> DataFrame:
    """Units sold and returned per product, and how long returned ones were kept.

    Output: product_id, sold_units, returned_units, return_rate (null without a sale), return_lines,
    traced_returns (those with an earlier sale to the same customer) and mean_days_kept (over these).
    """
    units = F.col(QUANTITY)
    totals = distinct_lines(orders).where(F.col(product).isNotNull() & (units != 0)).groupBy(product).agg(
        F.sum(F.greatest(units, F.lit(0))).alias("sold_units"),
        F.sum(F.greatest(-units, F.lit(0))).alias("returned_units"),
        F.count_if(units < 0).alias("return_lines"))
    kept = F.timestamp_diff("MICROSECOND", F.col("sold_at"), F.col("dw_ts")) / (86_400 * 1e6)
    # Copies of a sale cannot change the latest one, so only returns, which are few, are made distinct here.
    lines = sales_only(orders).unionByName(distinct_lines(orders.where(units < 0)))
    traced = traced_returns(lines).where("sold_at is not null").groupBy(product).agg(
        F.count(F.lit(1)).alias("traced_returns"), F.avg(kept).alias("mean_days_kept"))
    return totals.join(traced, product, "left").select(
        product, "sold_units", "returned_units",
        F.when(F.col("sold_units") > 0, F.col("returned_units") / F.col("sold_units")).alias("return_rate"),
        "return_lines", F.coalesce("traced_returns", F.lit(0).cast("long")).alias("traced_returns"), "mean_days_kept")


PRODUCT_RETURN_RATES_SQL = """
WITH lines AS (
  SELECT DISTINCT order_id, line_no, customer_id, product_id, quantity, dw_ts FROM shop_orders
  WHERE product_id IS NOT NULL AND quantity <> 0
),
sales AS (SELECT * FROM lines WHERE quantity > 0),
traced AS (
  SELECT r.product_id, r.order_id, r.line_no, epoch_us(r.dw_ts) - epoch_us(MAX(s.dw_ts)) AS kept
  FROM lines r JOIN sales s ON s.product_id = r.product_id AND s.customer_id = r.customer_id AND s.dw_ts <= r.dw_ts
  WHERE r.quantity < 0 GROUP BY r.product_id, r.order_id, r.line_no, r.dw_ts
),
totals AS (
  SELECT product_id, SUM(greatest(quantity, 0))::BIGINT AS sold_units, SUM(greatest(-quantity, 0))::BIGINT AS returned_units,
         COUNT(*) FILTER (WHERE quantity < 0) AS return_lines
  FROM lines GROUP BY product_id
),
days AS (SELECT product_id, COUNT(*) AS traced_returns, AVG(kept / 86400000000.0) AS mean_days_kept FROM traced GROUP BY product_id)
SELECT t.product_id, sold_units, returned_units, CASE WHEN sold_units > 0 THEN returned_units / sold_units END AS return_rate,
       return_lines, coalesce(traced_returns, 0) AS traced_returns, mean_days_kept
FROM totals t LEFT JOIN days d ON d.product_id = t.product_id
"""

BUILD_INTERACTIONS_SQL = """
SELECT customer_id, product_id, 1 AS rating
FROM shop_orders
WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND product_id IN (SELECT product_id FROM catalogue)
GROUP BY customer_id, product_id
HAVING SUM(quantity) < 6
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT customer_id, product_id, rating,
       CASE WHEN ('0x' || substr(md5('42|' || customer_id || '|' || product_id), 1, 8))::UBIGINT
                 < 0.8 * 4294967296 THEN 'train' ELSE 'test' END AS split
FROM ({BUILD_INTERACTIONS_SQL}) AS pairs
"""

SALES_ONLY_SQL = "SELECT * FROM shop_orders WHERE quantity > 0"

PAIR_QUANTITY_SQL = """
SELECT customer_id, product_id, SUM(quantity)::BIGINT AS quantity
FROM shop_orders WHERE quantity > 0 GROUP BY customer_id, product_id
"""

PAIR_LINE_COUNTS_SQL = """
SELECT customer_id, product_id, COUNT(*)::BIGINT AS line_count
FROM shop_orders WHERE quantity > 0 GROUP BY customer_id, product_id
"""

PRODUCT_UNITS_SQL = """
SELECT product_id, SUM(quantity)::BIGINT AS units
FROM shop_orders WHERE quantity > 0 GROUP BY product_id
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT * FROM shop_orders o
WHERE o.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM catalogue c WHERE c.product_id = o.product_id)
"""

UNSOLD_PRODUCTS_SQL = """
SELECT DISTINCT c.product_id FROM catalogue c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.quantity > 0 AND o.product_id = c.product_id)
"""

CATALOG_IDS_SQL = "SELECT DISTINCT product_id FROM catalogue WHERE product_id IS NOT NULL"

RESTRICT_TO_CATALOG_SQL = """
SELECT * FROM shop_orders
WHERE quantity > 0 AND product_id IN (SELECT product_id FROM catalogue)
"""
