"""Frequently bought together: products that share orders more often than chance explains.

Every pair of products is judged by the log-likelihood ratio of its two-by-two table of orders (with both, with
either, with neither), which does not let popular products crowd out the rest as plain counts would, nor rare
ones as ratios would.

Scale notes: an order with one product forms no pair and is left out of the join. Each pair is counted once, not in
both directions, and combined within a task before the shuffle. The products of a very large order are dealt in
blocks, each of which meets the whole order in a task of its own, so no order fills one task.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gemrec.operators.interactions import PRODUCT, restrict_to_catalog, sales_only

ORDER = "order_id"
#: Products of one order that are paired with the whole order in one task.
BLOCK = 1000


def order_baskets(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of the sale lines; catalogue products only."""
    pairs = sales_only(orders).where(F.col(ORDER).isNotNull()).select(ORDER, PRODUCT).distinct()
    return restrict_to_catalog(pairs, catalogue)


def pairs_in_baskets(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """Orders that hold both products of a pair: first_id, second_id (the larger one), together."""
    sized = baskets.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy(ORDER))).where("size > 1")
    blocks = F.ceil(F.col("size") / block)
    first = sized.select(ORDER, F.pmod(F.xxhash64(PRODUCT), blocks).alias("block"), F.col(PRODUCT).alias("first_id"))
    second = sized.select(ORDER, F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), F.col(PRODUCT).alias("second_id"))
    met = first.join(second, [ORDER, "block"]).where("first_id < second_id")
    return met.groupBy("first_id", "second_id").agg(F.count(F.lit(1)).alias("together"))


def association_strength(both: Column, a: Column, b: Column, n: Column) -> Column:
    """Log-likelihood ratio of two events seen ``a`` and ``b`` times in ``n`` trials, ``both`` times together."""
    def part(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * n / (row * column))).otherwise(0.0)

    both, a, b, n = (c.cast("double") for c in (both, a, b, n))
    return 2 * reduce(add, [part(both, a, b), part(a - both, a, n - b), part(b - both, n - a, b), part(n - a - b + both, n - a, n - b)])


def bought_together(baskets: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """The ``k`` products most strongly bought with each product.

    ``baskets`` has one row per order and product. Pairs that meet no more often than by chance are left out.
    Output: product_id, rank, other_id, orders_together, strength; ties of the strength rounded to 6 decimals by id.
    """
    sold = baskets.groupBy(PRODUCT).agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.agg(F.count_distinct(ORDER).alias("n"))
    first, second = (sold.select(F.col(PRODUCT).alias(f"{c}_id"), F.col("orders").alias(c)) for c in ("first", "second"))
    counted = pairs_in_baskets(baskets, block).join(first, "first_id").join(second, "second_id").crossJoin(F.broadcast(total))
    wide, narrow = "decimal(19,0)", "decimal(18,0)"
    more = F.col("together").cast(wide) * F.col("n").cast(narrow) > F.col("first").cast(wide) * F.col("second").cast(narrow)
    strength = association_strength(F.col("together"), F.col("first"), F.col("second"), F.col("n"))
    strong = counted.where(more).select("first_id", "second_id", "together", strength.alias("strength"))
    ways = F.array(*[F.struct(F.col(x).alias(PRODUCT), F.col(y).alias("other_id")) for x, y in (("first_id", "second_id"), ("second_id", "first_id"))])
    order = Window.partitionBy(PRODUCT).orderBy(F.desc(F.round("strength", 6)), "other_id")
    both_ways = strong.select(F.inline(ways), F.col("together").alias("orders_together"), "strength")
    return both_ways.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        PRODUCT, "rank", "other_id", "orders_together", "strength")


BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT order_id, product_id FROM shop_orders
  WHERE quantity > 0 AND product_id IN (SELECT product_id FROM catalogue)
),
sold AS (SELECT product_id, COUNT(*)::DOUBLE AS orders FROM baskets GROUP BY product_id),
met AS (
  SELECT x.product_id, y.product_id AS other_id, COUNT(*) AS k
  FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL
),
counted AS (
  SELECT met.*, a.orders AS a, b.orders AS b, (SELECT COUNT(DISTINCT order_id) FROM baskets)::DOUBLE AS n
  FROM met JOIN sold a ON a.product_id = met.product_id JOIN sold b ON b.product_id = other_id
),
scored AS (
  SELECT product_id, other_id, k AS orders_together,
         2 * (k * ln(k * n / (a * b))
              + CASE WHEN a > k THEN (a - k) * ln((a - k) * n / (a * (n - b))) ELSE 0 END
              + CASE WHEN b > k THEN (b - k) * ln((b - k) * n / (b * (n - a))) ELSE 0 END
              + CASE WHEN n - a - b + k > 0 THEN (n - a - b + k) * ln((n - a - b + k) * n / ((n - a) * (n - b))) ELSE 0 END) AS strength
  FROM counted WHERE k * n > a * b
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY round(strength, 6) DESC, other_id)::INTEGER AS rank,
       other_id, orders_together, strength
FROM scored QUALIFY rank <= 10
"""
