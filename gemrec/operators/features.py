"""Product feature table: sales statistics, theme index, signature, numeric vector.

The feature table has one row per catalogue row (a product with several
sizes keeps all of them) and adds:

* ``avg_value``  mean gross value of the product's sale lines (not per unit),
* ``sales_amt``  number of sale lines that carry a value,
* ``theme_id``   the theme's position by falling frequency, as text '0.0',
* ``category_string`` the attributes concatenated with no separator,
* ``vector``     z-scores of size, avg_value and sales_amt after imputation.

Scale notes: the sales statistics are one partial aggregation over the order
lines (a hot product such as the gift box becomes one partial row per map
task). The moments for imputation and standardisation are one-row
aggregates; they are attached with a broadcast of that single row, so the
numeric features need no window over the whole table and no driver round
trip. The theme index orders only the distinct theme labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gemrec.functions import (
    NULL_THEME_LABEL,
    NUMERIC_FEATURES,
    SIGNATURE_COLUMNS,
    clean_double,
    index_label,
    signature,
    zscore,
)
from gemrec.operators.interactions import sales_only
from gemrec.sources.tables import drop_index_column

PRODUCT = "product_id"

# Feature-table columns, in stored order.
FEATURE_COLUMNS = (
    "product_id",
    "category",
    "collection",
    "color",
    "material",
    "metal_type",
    "stone",
    "theme",
    "sub_theme",
    "launch_create_date",
    "size",
    "avg_value",
    "sales_amt",
    "theme_id",
    "category_string",
    "vector",
)


def product_sales_stats(sales: DataFrame, value: str = "gross_value_dkk", product: str = PRODUCT) -> DataFrame:
    """Per product: mean of non-null line values (double) and their count."""
    v = F.col(value).cast("double")
    return sales.groupBy(product).agg(F.avg(v).alias("avg_value"), F.count(v).alias("sales_amt"))


def attach_sales_stats(catalogue: DataFrame, stats: DataFrame, product: str = PRODUCT) -> DataFrame:
    """Left join: unsold products keep their rows with null statistics."""
    return catalogue.join(stats.where(F.col(product).isNotNull()), on=product, how="left")


def theme_index(catalogue: DataFrame, theme: str = "theme") -> DataFrame:
    """Number theme labels from 0 by falling row count, ties by code point order.

    A null theme is read as the label 'Null'. Output: theme, catalogue_rows,
    theme_id ('0.0', '1.0', ...). Only the distinct labels are ordered, in one
    small window; the label vocabulary is what bounds that window.
    """
    labels = (
        catalogue.select(F.coalesce(F.col(theme), F.lit(NULL_THEME_LABEL)).alias("theme"))
        .groupBy("theme")
        .agg(F.count(F.lit(1)).alias("catalogue_rows"))
    )
    order = Window.orderBy(F.col("catalogue_rows").desc(), F.col("theme").asc())
    return labels.withColumn("theme_id", index_label(F.row_number().over(order) - 1))


def with_theme_id(df: DataFrame, index: DataFrame | None = None, theme: str = "theme") -> DataFrame:
    """Add ``theme_id`` by joining each row's theme label to the theme index."""
    index = theme_index(df, theme) if index is None else index
    label = F.coalesce(F.col(theme), F.lit(NULL_THEME_LABEL))
    keyed = df.withColumn("__theme_label", label)
    lookup = index.select(F.col("theme").alias("__theme_label"), "theme_id")
    return keyed.join(lookup, on="__theme_label", how="left").drop("__theme_label")


def with_category_signature(df: DataFrame, columns: Sequence[str] = SIGNATURE_COLUMNS) -> DataFrame:
    """Add ``category_string``: the attributes joined with no separator (null if any is null)."""
    return df.withColumn("category_string", signature(columns))


def category_signature(catalogue: DataFrame) -> DataFrame:
    """Per catalogue row: product_id, size, theme_id, category_string."""
    return with_category_signature(with_theme_id(catalogue)).select(
        "product_id", "size", "theme_id", "category_string"
    )


def numeric_vector(
    df: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    zero_fill: Sequence[str] = ("sales_amt",),
    out: str = "vector",
) -> DataFrame:
    """Impute, standardise and pack ``features`` into the array column ``out``.

    A missing value (null or NaN) becomes 0 for ``zero_fill`` columns and the
    column mean otherwise. Each filled column is z-scored with the sample
    deviation over all rows; a column whose deviation is 0 or undefined
    scores 0. The raw columns are left unchanged.

    All moments come from one aggregate pass. Filling with the mean keeps the
    mean and the sum of squared deviations, so the filled column's sample
    variance is the observed one scaled by (k - 1) / (n - 1), where k values of
    n were present.
    """
    if not features:
        raise ValueError("at least one numeric feature is required")
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(features):
        x = clean_double(c)
        if c in zero_fill:
            filled = F.coalesce(x, F.lit(0.0))
            aggs += [F.avg(filled).alias(f"__m{i}"), F.var_samp(filled).alias(f"__v{i}")]
        else:
            aggs += [
                F.avg(x).alias(f"__m{i}"),
                (F.var_samp(x) * (F.count(x) - 1)).alias(f"__ss{i}"),
            ]
    moments = df.agg(*aggs)
    n = F.col("__n")
    cols = []
    for i, c in enumerate(features):
        if c in zero_fill:
            var = F.col(f"__v{i}")
        else:
            var = F.when(n > 1, F.col(f"__ss{i}") / (n - 1))
        cols.append(F.sqrt(var).alias(f"__s{i}"))
    moments = moments.select(*[F.col(f"__m{i}") for i in range(len(features))], *cols)

    # One row: a broadcast of it is bounded whatever the table size.
    joined = df.crossJoin(F.broadcast(moments))
    zs = []
    for i, c in enumerate(features):
        fill = F.lit(0.0) if c in zero_fill else F.col(f"__m{i}")
        filled = F.coalesce(clean_double(c), fill)
        zs.append(zscore(filled, F.col(f"__m{i}"), F.col(f"__s{i}")))
    helper = [f"__m{i}" for i in range(len(features))] + [f"__s{i}" for i in range(len(features))]
    return joined.withColumn(out, F.array(*zs)).drop(*helper)


def numeric_features(catalogue: DataFrame, orders: DataFrame) -> DataFrame:
    """Per catalogue row: product_id, size, avg_value, sales_amt (unfilled) and vector."""
    stats = product_sales_stats(sales_only(orders))
    base = attach_sales_stats(catalogue.select("product_id", "size"), stats)
    return numeric_vector(base).select("product_id", "size", "avg_value", "sales_amt", "vector")


def attach_vector(products: DataFrame, vectors: DataFrame, product: str = PRODUCT) -> DataFrame:
    """Left join a vector computed elsewhere; null where a product has none.

    ``vectors`` must have one row per product: a repeated product would repeat every row of ``products`` that
    names it, so the job fails and names the product instead.
    """
    message = F.concat(F.lit("more than one vector for product "), F.col(product).cast("string"))
    once = vectors.where(F.col(product).isNotNull()).groupBy(product).agg(F.any_value("vector").alias("vector"), F.count(F.lit(1)).alias("rows"))
    checked = once.select(product, F.when(F.col("rows") == 1, F.col("vector")).otherwise(F.raise_error(message)).alias("vector"))
    return products.join(checked, on=product, how="left")


def product_vectors(features: DataFrame) -> DataFrame:
    """One vector per product: the mean of its rows' vectors, which differ by size only."""
    places = features.select(PRODUCT, F.posexplode("vector").alias("place", "value")).groupBy(PRODUCT, "place").agg(F.avg("value").alias("value"))
    ordered = F.sort_array(F.collect_list(F.struct("place", "value")))
    return places.groupBy(PRODUCT).agg(F.transform(ordered, lambda p: p["value"]).alias("vector"))


def features_from_stats(catalogue: DataFrame, stats: DataFrame) -> DataFrame:
    """Build the feature table from the catalogue and per-product sales statistics.

    ``stats`` has product_id, avg_value and sales_amt; products missing from
    it are unsold. Used by the batch job and by the incremental job, which
    keeps the statistics up to date itself.
    """
    catalogue = drop_index_column(catalogue)
    features = attach_sales_stats(catalogue, stats.select(PRODUCT, "avg_value", "sales_amt"))
    features = with_category_signature(with_theme_id(features))
    features = numeric_vector(features)
    return features.select(*FEATURE_COLUMNS)


def product_features(catalogue: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the feature table (one row per catalogue row) from raw tables."""
    return features_from_stats(catalogue, product_sales_stats(sales_only(orders)))


THEME_INDEX_SQL = """
WITH labels AS (
  SELECT coalesce(theme, 'Null') AS theme, COUNT(*)::BIGINT AS catalogue_rows
  FROM catalogue GROUP BY 1
)
SELECT theme, catalogue_rows,
       CAST(row_number() OVER (ORDER BY catalogue_rows DESC, theme) - 1 AS VARCHAR) || '.0' AS theme_id
FROM labels
"""

PRODUCT_SALES_STATS_SQL = """
SELECT product_id, AVG(gross_value_dkk::DOUBLE) AS avg_value, COUNT(gross_value_dkk)::BIGINT AS sales_amt
FROM shop_orders WHERE quantity > 0 GROUP BY product_id
"""

CATEGORY_SIGNATURE_SQL = f"""
WITH themes AS ({THEME_INDEX_SQL})
SELECT c.product_id, c.size, t.theme_id,
       c.category || c.collection || c.color || c.material || c.metal_type || c.stone || t.theme_id
         AS category_string
FROM catalogue c JOIN themes t ON coalesce(c.theme, 'Null') = t.theme
"""

PRODUCT_FEATURES_SQL = f"""
WITH stats AS ({PRODUCT_SALES_STATS_SQL}),
themes AS ({THEME_INDEX_SQL}),
f AS (
  SELECT c.product_id, c.category, c.collection, c.color, c.material, c.metal_type, c.stone,
         c.theme, c.sub_theme, c.launch_create_date, c.size, s.avg_value, s.sales_amt, t.theme_id,
         c.category || c.collection || c.color || c.material || c.metal_type || c.stone || t.theme_id
           AS category_string
  FROM catalogue c
  LEFT JOIN stats s ON c.product_id = s.product_id
  JOIN themes t ON coalesce(c.theme, 'Null') = t.theme
),
m1 AS (
  SELECT AVG(CASE WHEN isnan(size) THEN NULL ELSE size END) AS ms,
         AVG(CASE WHEN isnan(avg_value) THEN NULL ELSE avg_value END) AS ma
  FROM f
),
filled AS (
  SELECT f.*,
         coalesce(CASE WHEN isnan(size) THEN NULL ELSE size END, ms) AS fs,
         coalesce(CASE WHEN isnan(avg_value) THEN NULL ELSE avg_value END, ma) AS fa,
         coalesce(sales_amt, 0)::DOUBLE AS fn
  FROM f, m1
),
m2 AS (
  SELECT AVG(fs) AS a1, stddev_samp(fs) AS s1, AVG(fa) AS a2, stddev_samp(fa) AS s2,
         AVG(fn) AS a3, stddev_samp(fn) AS s3
  FROM filled
)
SELECT product_id, category, collection, color, material, metal_type, stone, theme, sub_theme,
       launch_create_date, size, avg_value, sales_amt, theme_id, category_string,
       [CASE WHEN s1 > 0 THEN (fs - a1) / s1 ELSE 0 END,
        CASE WHEN s2 > 0 THEN (fa - a2) / s2 ELSE 0 END,
        CASE WHEN s3 > 0 THEN (fn - a3) / s3 ELSE 0 END] AS vector
FROM filled, m2
"""

NUMERIC_FEATURES_SQL = f"""
SELECT product_id, size, avg_value, sales_amt, vector FROM ({PRODUCT_FEATURES_SQL}) AS pf
"""
