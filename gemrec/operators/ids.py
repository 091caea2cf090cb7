"""Integer ids for string keys: hashing, collision reports and dictionaries.

MLlib's ALS needs 32-bit integer ids. A 32-bit hash is cheap but not
injective: two distinct ids that collide would silently merge two customers
or products. The default encoding is therefore a collision-free dictionary:

1. distinct ids are spread over ``n_buckets`` hash buckets,
2. each bucket numbers its ids in id order (a window per bucket, so the
   numbering runs in parallel across buckets),
3. bucket sizes (one row per bucket: a bounded table) give each bucket an
   offset, and ``code = offset + position``.

Codes are dense, non-negative and depend only on the set of ids, so a rerun on
the same input gives the same codes whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gemrec.functions import id_hash

# Hash buckets used to number ids in parallel; the offset table has this many rows per kind.
DICTIONARY_BUCKETS = 4096
INT_MAX = 2**31 - 1


def hash_ids(df: DataFrame, columns: Sequence[str], suffix: str = "_h") -> DataFrame:
    """Add ``<col><suffix>``: the signed 32-bit Murmur3 hash of each id column."""
    return df.withColumns({c + suffix: id_hash(c) for c in columns})


def dictionary_codes(ids: DataFrame, id_col: str = "id", kind_col: str | None = None,
                     n_buckets: int = DICTIONARY_BUCKETS, code_col: str = "code") -> DataFrame:
    """Collision-free dense int codes for the distinct non-null values of ``id_col``.

    With ``kind_col``, every kind is numbered on its own from 0.
    Output: [kind_col,] id_col, code_col.
    """
    keys = [kind_col] if kind_col else []
    distinct = ids.select(*keys, id_col).where(F.col(id_col).isNotNull()).distinct()
    bucket = F.pmod(F.xxhash64(id_col), F.lit(n_buckets)).cast("int")
    distinct = distinct.withColumn("__bucket", bucket)

    position = F.row_number().over(Window.partitionBy(*keys, "__bucket").orderBy(id_col)) - 1
    numbered = distinct.withColumn("__pos", position)

    sizes = distinct.groupBy(*keys, "__bucket").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__size").over(before), F.lit(0))).drop("__size")

    # At most n_buckets rows per kind: bounded, so broadcasting it is safe.
    coded = numbered.join(F.broadcast(offsets), on=[*keys, "__bucket"])
    code = F.col("__offset") + F.col("__pos")
    checked = F.when(code <= INT_MAX, code.cast("int")).otherwise(
        F.raise_error(F.lit("more distinct ids than 32-bit codes"))
    )
    return coded.select(*keys, id_col, checked.alias(code_col))


def product_id_map(catalogue: DataFrame, product: str = "product_id", code: str = "product_id_h") -> DataFrame:
    """Dictionary of distinct catalogue product ids to 32-bit codes."""
    return dictionary_codes(catalogue.select(product), id_col=product, code_col=code)


def als_id_dictionary(pairs: DataFrame, id_map: DataFrame | None = None,
                      customer: str = "customer_id", product: str = "product_id") -> DataFrame:
    """Codes for the customers and products of the rating pairs.

    Products reuse the stored product id map when given, so a code means the
    same product in the model, the stored lists and the map. Output: kind, id, code.
    """
    customers = dictionary_codes(pairs.select(F.col(customer).alias("id")), id_col="id").select(
        F.lit("customer").alias("kind"), "id", "code"
    )
    pair_products = pairs.select(F.col(product).alias("id")).distinct()
    if id_map is None:
        products = dictionary_codes(pair_products, id_col="id")
    else:
        products = id_map.select(F.col(product).alias("id"), F.col("product_id_h").alias("code")).join(
            pair_products, on="id", how="left_semi"
        )
    return customers.unionByName(products.select(F.lit("product").alias("kind"), "id", "code"))


def hash_collisions(catalogue: DataFrame, orders: DataFrame) -> DataFrame:
    """Ids whose 32-bit hash equals that of another id of the same kind.

    Products: distinct product ids of the catalogue and the order lines;
    customers: distinct customer ids of the order lines. Output: kind, id, id_hash.
    """
    products = catalogue.select(F.lit("product").alias("kind"), F.col("product_id").alias("id")).unionByName(
        orders.select(F.lit("product").alias("kind"), F.col("product_id").alias("id"))
    )
    customers = orders.select(F.lit("customer").alias("kind"), F.col("customer_id").alias("id"))
    ids = products.unionByName(customers).where(F.col("id").isNotNull())
    hashed = ids.withColumn("id_hash", id_hash("id")).select("kind", "id_hash", "id").distinct()
    sharing = F.count(F.lit(1)).over(Window.partitionBy("kind", "id_hash"))
    return hashed.withColumn("__n", sharing).where(F.col("__n") > 1).select("kind", "id", "id_hash")


def encode_request_ids(requests: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach the model's codes to each request's customer and product (null when unknown).

    ``dictionary`` is the stored ALS id dictionary (kind, id, code); ids
    match exactly as stored. Requests without a customer or product id never
    enter the joins, so null keys do not gather in one partition.
    """
    customers = dictionary.where(F.col("kind") == "customer").select(
        F.col("id").alias("customer_id"), F.col("code").alias("customer_code"))
    products = dictionary.where(F.col("kind") == "product").select(
        F.col("id").alias("product_id"), F.col("code").alias("product_code"))
    signed = requests.where(F.col("customer_id").isNotNull()).join(customers, "customer_id", "left")
    anonymous = requests.where(F.col("customer_id").isNull()).withColumn("customer_code", F.lit(None).cast("int"))
    both = signed.unionByName(anonymous)
    named = both.where(F.col("product_id").isNotNull()).join(products, "product_id", "left")
    unnamed = both.where(F.col("product_id").isNull()).withColumn("product_code", F.lit(None).cast("int"))
    return named.unionByName(unnamed).select(*requests.columns, "customer_code", "product_code")
