"""Data profiles of the catalogue and the order lines, as Spark aggregates.

Each profile is a small result table computed by distributed aggregation; no
table is pulled into local memory. Wide profiles (one figure per column) are
computed in a single pass and unpivoted; distinct counts and Cramer's V
explode each row into (column, value) cells so that one shuffle serves every
column at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gemrec.operators.features import product_sales_stats
from gemrec.operators.interactions import pair_line_counts, product_units, sales_only

# Categorical catalogue attributes profiled for cardinality and association.
CATEGORICAL_ATTRIBUTES = (
    "category",
    "collection",
    "color",
    "launch_create_date",
    "material",
    "metal_type",
    "stone",
    "theme",
)

# Caps applied before the sales histograms and the repeat-purchase threshold.
UNITS_CAP = 10_000
MEAN_VALUE_CAP = 10
LINE_COUNT_CAP = 20
HISTOGRAM_BINS = 20


def time_range(orders: DataFrame, ts: str = "dw_ts") -> DataFrame:
    """One row: oldest and newest order-line time."""
    return orders.agg(F.min(ts).alias("oldest"), F.max(ts).alias("newest"))


def null_profile(df: DataFrame) -> DataFrame:
    """Missing (null, or NaN in a floating column) and total rows per column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("__total")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count(F.when(missing, F.lit(1))).alias(f"__m{i}"))
    wide = df.agg(*aggs)
    cells = F.array(
        *[
            F.struct(F.lit(field.name).alias("column_name"), F.col(f"__m{i}").alias("missing"))
            for i, field in enumerate(df.schema.fields)
        ]
    )
    return wide.select(F.inline(cells), F.col("__total").alias("total"))


def _cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One (column_name, value) row per input row and column; values as exact text."""
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    return df.select(F.inline(cells))


def cardinality_profile(catalogue: DataFrame, columns: Sequence[str] = CATEGORICAL_ATTRIBUTES + ("product_id",)) -> DataFrame:
    """Distinct non-null values per column, values compared exactly as stored."""
    cells = _cells(catalogue, columns).where(F.col("value").isNotNull()).distinct()
    counted = cells.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = catalogue.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(counted, on="column_name", how="left").select(
        "column_name", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")
    )


def combination_space(catalogue: DataFrame, columns: Sequence[str] = CATEGORICAL_ATTRIBUTES) -> DataFrame:
    """One row: product of the attribute cardinalities, as decimal(38,0)."""
    cards = cardinality_profile(catalogue, columns)
    dec = T.DecimalType(38, 0)
    wide = cards.agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("distinct_values"))).alias(f"__c{i}") for i, c in enumerate(columns)]
    )
    total = F.lit(1).cast(dec)
    for i in range(len(columns)):
        total = (total * F.col(f"__c{i}").cast(dec)).cast(dec)
    return wide.select(total.alias("combinations"))


def cramers_v(catalogue: DataFrame, columns: Sequence[str] = CATEGORICAL_ATTRIBUTES) -> DataFrame:
    """Uncorrected Cramer's V for every column pair (col_a before col_b).

    Rows where either value is null are dropped pair by pair.
    phi2 = max(0, sum(O^2 / (R C)) - 1); v = sqrt(phi2 / (min(r, c) - 1)),
    null when a side has one level or no row remains. Only observed cells are
    needed, so the contingency tables stay sparse, and the catalogue is read once.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    cells = F.array(
        *[
            F.struct(
                F.lit(a).alias("col_a"),
                F.lit(b).alias("col_b"),
                F.col(a).cast("string").alias("va"),
                F.col(b).cast("string").alias("vb"),
            )
            for a, b in pairs
        ]
    )
    exploded = catalogue.select(F.inline(cells)).where(F.col("va").isNotNull() & F.col("vb").isNotNull())
    observed = exploded.groupBy("col_a", "col_b", "va", "vb").agg(F.count(F.lit(1)).cast("double").alias("o"))
    per_row, per_column = Window.partitionBy("col_a", "col_b", "va"), Window.partitionBy("col_a", "col_b", "vb")
    o, row, column = F.col("o"), F.col("row_total"), F.col("column_total")
    totals = observed.withColumn("row_total", F.sum("o").over(per_row)).withColumn("column_total", F.sum("o").over(per_column))
    # A level's cells are its total in parts, so these parts add up to the number of levels.
    stats = totals.groupBy("col_a", "col_b").agg(
        F.sum(o * o / (row * column)).alias("s"), F.round(F.sum(o / row)).alias("r"), F.round(F.sum(o / column)).alias("c"))
    k = F.least("r", "c")
    phi2 = F.greatest(F.col("s") - 1.0, F.lit(0.0))
    v = F.when(k > 1, F.least(F.sqrt(phi2 / (k - 1)), F.lit(1.0)))
    names = catalogue.sparkSession.createDataFrame(pairs, "col_a string, col_b string")
    return names.join(stats.select("col_a", "col_b", v.alias("v")), ["col_a", "col_b"], "left")


def histogram(values: DataFrame, value: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram from the minimum to the maximum, last bin closed.

    Constant data widens the range by 0.5 on each side. Every bin is returned,
    empty ones with 0 rows. Output: bin, bin_lo, bin_hi, rows.
    """
    x = F.col(value).cast("double")
    raw = values.agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    bounds = raw.select(
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    )
    # One row: a bounded broadcast.
    b = F.broadcast(bounds)
    position = F.floor((x - F.col("lo")) * bins / (F.col("hi") - F.col("lo")))
    binned = (
        values.where(x.isNotNull())
        .crossJoin(b)
        .select(F.least(position, F.lit(bins - 1)).cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    width = (F.col("hi") - F.col("lo")) / bins
    edges = values.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(b).select(
        "bin",
        (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
        (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_hi"),
    )
    return edges.join(binned, "bin", "left").select(
        "bin", "bin_lo", "bin_hi", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def product_units_histogram(orders: DataFrame, cap: int = UNITS_CAP, bins: int = HISTOGRAM_BINS) -> DataFrame:
    units = product_units(sales_only(orders)).where(F.col("units") < cap)
    return histogram(units, "units", bins)


def product_value_histogram(orders: DataFrame, cap: float = MEAN_VALUE_CAP, bins: int = HISTOGRAM_BINS) -> DataFrame:
    stats = product_sales_stats(sales_only(orders)).where(F.col("avg_value") < cap)
    return histogram(stats, "avg_value", bins)


def capped_line_counts(orders: DataFrame, cap: int = LINE_COUNT_CAP) -> DataFrame:
    return pair_line_counts(sales_only(orders)).where(F.col("line_count") < cap)


def pair_count_histogram(orders: DataFrame, cap: int = LINE_COUNT_CAP, bins: int = HISTOGRAM_BINS) -> DataFrame:
    return histogram(capped_line_counts(orders, cap), "line_count", bins)


def exact_median(values: DataFrame, value: str) -> DataFrame:
    """One row with the exact median of an integer-valued column.

    The values are first reduced to a frequency table (one row per distinct
    value, which for capped counts is at most the cap), so no group of raw
    values is ever gathered in one place. The mean of the two middle values
    is returned when their number is even.
    """
    freq = values.groupBy(value).agg(F.count(F.lit(1)).alias("f"))
    w = Window.orderBy(value)
    cum = freq.withColumn("hi_pos", F.sum("f").over(w)).withColumn("lo_pos", F.col("hi_pos") - F.col("f"))
    n = F.sum("f").over(Window.partitionBy())
    cum = cum.withColumn("n", n)
    low_idx = F.floor((F.col("n") - 1) / 2)
    high_idx = F.floor(F.col("n") / 2)
    x = F.col(value).cast("double")
    return cum.agg(
        ((F.max(F.when((F.col("lo_pos") <= low_idx) & (low_idx < F.col("hi_pos")), x))
          + F.max(F.when((F.col("lo_pos") <= high_idx) & (high_idx < F.col("hi_pos")), x))) / 2).alias("median")
    )


def outlier_threshold(orders: DataFrame, cap: int = LINE_COUNT_CAP) -> DataFrame:
    """Median plus three sample standard deviations of capped pair line counts."""
    counts = capped_line_counts(orders, cap)
    moments = counts.agg(F.count(F.lit(1)).alias("pairs"), F.stddev_samp(F.col("line_count").cast("double")).alias("sd"))
    med = exact_median(counts, "line_count")
    return moments.crossJoin(med).select(
        "pairs", "median", "sd", (F.col("median") + 3 * F.col("sd")).alias("threshold")
    )


def approx_outlier_threshold(orders: DataFrame, cap: int = LINE_COUNT_CAP, accuracy: int = 10_000) -> DataFrame:
    """As ``outlier_threshold`` with a mergeable approximate median (rank error ~1/accuracy)."""
    x = F.col("line_count").cast("double")
    one = capped_line_counts(orders, cap).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.percentile_approx(x, 0.5, accuracy).alias("median"),
        F.stddev_samp(x).alias("sd"),
    )
    return one.select("pairs", "median", "sd", (F.col("median") + 3 * F.col("sd")).alias("threshold"))


def approx_order_cardinality(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct customers, products, orders and pairs."""
    pair = F.when(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull(),
        F.struct("customer_id", "product_id"),
    )
    wide = orders.agg(
        F.approx_count_distinct("customer_id", rsd).alias("customer_id"),
        F.approx_count_distinct("product_id", rsd).alias("product_id"),
        F.approx_count_distinct("order_id", rsd).alias("order_id"),
        F.approx_count_distinct(pair, rsd).alias("customer_product"),
    )
    cells = F.array(
        *[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("approx_distinct"))
            for m in ("customer_id", "product_id", "order_id", "customer_product")
        ]
    )
    return wide.select(F.inline(cells))


TIME_RANGE_SQL = "SELECT MIN(dw_ts) AS oldest, MAX(dw_ts) AS newest FROM shop_orders"

CARDINALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c})::BIGINT AS distinct_values FROM catalogue"
    for c in CATEGORICAL_ATTRIBUTES + ("product_id",)
)

COMBINATION_SPACE_SQL = (
    "SELECT ("
    + " * ".join(f"COUNT(DISTINCT {c})::DECIMAL(38,0)" for c in CATEGORICAL_ATTRIBUTES)
    + ")::DECIMAL(38,0) AS combinations FROM catalogue"
)


def _null_profile_sql(table: str, columns: Sequence[tuple[str, bool]]) -> str:
    parts = []
    for name, floating in columns:
        cond = f'"{name}" IS NULL' + (f' OR isnan("{name}")' if floating else "")
        parts.append(
            f"SELECT '{name}' AS column_name, COUNT(*) FILTER (WHERE {cond})::BIGINT AS missing, "
            f"COUNT(*)::BIGINT AS total FROM {table}"
        )
    return " UNION ALL ".join(parts)


CATALOGUE_NULL_PROFILE_SQL = _null_profile_sql(
    "catalogue",
    [(c, c == "size") for c in (
        "product_id", "category", "collection", "color", "material", "metal_type", "stone", "theme",
        "sub_theme", "launch_create_date", "size", "__index_level_0__",
    )],
)

ORDER_NULL_PROFILE_SQL = _null_profile_sql(
    "shop_orders",
    [(c, c == "gross_value_dkk") for c in (
        "order_id", "line_no", "customer_id", "product_id", "quantity", "gross_value_dkk", "dw_ts",
    )],
)


def _cramers_pair_sql(a: str, b: str) -> str:
    return f"""
SELECT '{a}' AS col_a, '{b}' AS col_b, (
  WITH d AS (SELECT CAST({a} AS VARCHAR) AS va, CAST({b} AS VARCHAR) AS vb FROM catalogue
             WHERE {a} IS NOT NULL AND {b} IS NOT NULL),
  o AS (SELECT va, vb, COUNT(*)::DOUBLE AS o FROM d GROUP BY va, vb),
  r AS (SELECT va, SUM(o) AS rt FROM o GROUP BY va),
  c AS (SELECT vb, SUM(o) AS ct FROM o GROUP BY vb),
  s AS (SELECT SUM(o.o * o.o / (r.rt * c.ct)) AS s FROM o JOIN r USING (va) JOIN c USING (vb)),
  k AS (SELECT LEAST((SELECT COUNT(*) FROM r), (SELECT COUNT(*) FROM c)) AS k)
  SELECT CASE WHEN k > 1 THEN LEAST(sqrt(GREATEST(s - 1, 0) / (k - 1)), 1.0) END FROM s, k
) AS v"""


CRAMERS_V_SQL = " UNION ALL ".join(
    _cramers_pair_sql(a, b)
    for i, a in enumerate(CATEGORICAL_ATTRIBUTES)
    for b in CATEGORICAL_ATTRIBUTES[i + 1:]
)


def _histogram_sql(values_sql: str) -> str:
    return f"""
WITH v AS ({values_sql}),
raw AS (SELECT MIN(x) AS lo, MAX(x) AS hi FROM v),
b AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM raw),
binned AS (SELECT LEAST(FLOOR((x - lo) * 20 / (hi - lo)), 19)::INTEGER AS bin, COUNT(*) AS n
           FROM v, b GROUP BY 1)
SELECT g.bin::INTEGER AS bin, lo + g.bin * ((hi - lo) / 20) AS bin_lo, lo + (g.bin + 1) * ((hi - lo) / 20) AS bin_hi,
       COALESCE(n, 0)::BIGINT AS rows
FROM range(20) AS g(bin) CROSS JOIN b LEFT JOIN binned ON binned.bin = g.bin
"""


PRODUCT_UNITS_HISTOGRAM_SQL = _histogram_sql(
    "SELECT SUM(quantity)::DOUBLE AS x FROM shop_orders WHERE quantity > 0 GROUP BY product_id "
    "HAVING SUM(quantity) < 10000"
)

PRODUCT_VALUE_HISTOGRAM_SQL = _histogram_sql(
    "SELECT x FROM (SELECT AVG(gross_value_dkk::DOUBLE) AS x FROM shop_orders WHERE quantity > 0 "
    "GROUP BY product_id) AS a WHERE x < 10"
)

PAIR_COUNT_HISTOGRAM_SQL = _histogram_sql(
    "SELECT COUNT(*)::DOUBLE AS x FROM shop_orders WHERE quantity > 0 GROUP BY customer_id, product_id "
    "HAVING COUNT(*) < 20"
)

OUTLIER_THRESHOLD_SQL = """
WITH v AS (SELECT COUNT(*)::DOUBLE AS x FROM shop_orders WHERE quantity > 0
           GROUP BY customer_id, product_id HAVING COUNT(*) < 20)
SELECT COUNT(*)::BIGINT AS pairs, median(x) AS median, stddev_samp(x) AS sd,
       median(x) + 3 * stddev_samp(x) AS threshold
FROM v
"""
