"""One clean record per product from a catalogue with a row per size and years of hand-typed attributes.

Spellings of a value that differ in case or outer spaces are united, written as most rows write them. Each
attribute then takes the value that most of the product's rows hold, so a gap in one row is filled from the others.
Attributes whose rows contradict each other are named, for someone to look at.

Scale notes: rows are first counted by product, attribute and value. The vocabulary of spellings comes from these
counts, and is joined by size: broadcast when small, shuffled and split where one value dominates otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gemrec.operators.interactions import PRODUCT

TEXTS = ("category", "collection", "color", "material", "metal_type", "stone", "theme", "sub_theme")
LAUNCH = "launch_create_date"


def attribute_counts(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows by product, attribute and value, spellings united: product_id, attribute, value, rows.

    Values are text, dates as yyyy-MM-dd. Empty and null values are left out.
    """
    cells = [F.struct(F.lit(c).alias("attribute"), F.trim(F.col(c).cast("string")).alias("value")) for c in (*TEXTS, LAUNCH)]
    # Folded to upper case, as some letters, such as the Greek sigma, have two lower-case forms.
    typed = catalogue.select(PRODUCT, F.inline(F.array(*cells))).where("value != ''").groupBy(PRODUCT, "attribute", "value").agg(
        F.count(F.lit(1)).alias("rows")).withColumn("folded", F.upper("value"))
    usual = Window.partitionBy("attribute", "folded").orderBy(F.desc("uses"), "value")
    spellings = typed.groupBy("attribute", "folded", "value").agg(F.sum("rows").alias("uses")).withColumn(
        "place", F.row_number().over(usual)).where("place = 1").select("attribute", "folded", F.col("value").alias("spelling"))
    return typed.join(spellings, ["attribute", "folded"]).groupBy(PRODUCT, "attribute", F.col("spelling").alias("value")).agg(
        F.sum("rows").alias("rows"))


def clean_products(catalogue: DataFrame) -> DataFrame:
    """One row per product id: its attributes, launch date, sizes, source_rows and conflicts.

    An attribute is null only if no row of the product has it; ties between values go to the smallest. ``sizes`` are
    distinct and ascending, ``conflicts`` the attributes with more than one value. Rows without an id are left out.
    """
    names, counts = (*TEXTS, LAUNCH), attribute_counts(catalogue)
    chosen = [F.min(F.when(F.col("attribute") == c, F.struct(-F.col("rows"), "value")))["value"].alias(c) for c in names]
    values = [F.count_if(F.col("attribute") == c).alias(f"{c}_values") for c in names]
    attributes = counts.groupBy(PRODUCT).agg(*chosen, *values)
    products = catalogue.where(F.col(PRODUCT).isNotNull()).groupBy(PRODUCT).agg(
        F.array_sort(F.collect_set("size")).alias("sizes"), F.count(F.lit(1)).alias("source_rows"))
    conflicts = F.array_compact(F.array(*[F.when(F.col(f"{c}_values") > 1, F.lit(c)) for c in names]))
    return products.join(attributes, PRODUCT, "left").select(
        PRODUCT, *TEXTS, F.col(LAUNCH).cast("date").alias(LAUNCH), "sizes", "source_rows", conflicts.alias("conflicts"))


def _clean_products_sql() -> str:
    cells = " UNION ALL ".join(
        f"SELECT product_id, {i} AS place, '{c}' AS attribute, nullif(trim({c}::VARCHAR, ' '), '') AS value FROM catalogue"
        for i, c in enumerate((*TEXTS, LAUNCH)))
    columns = ", ".join(f"max(value) FILTER (WHERE attribute = '{c}' AND first) AS {c}" for c in TEXTS)
    return f"""
WITH cells AS ({cells}),
spellings AS (
  SELECT attribute, upper(value) AS folded, value AS spelling FROM cells WHERE value IS NOT NULL GROUP BY attribute, value
  QUALIFY row_number() OVER (PARTITION BY attribute, folded ORDER BY COUNT(*) DESC, value) = 1
),
counted AS (
  SELECT product_id, place, attribute, spelling AS value,
         row_number() OVER (PARTITION BY product_id, attribute ORDER BY COUNT(*) DESC, spelling) = 1 AS first
  FROM cells JOIN spellings USING (attribute) WHERE upper(value) = folded GROUP BY product_id, place, attribute, spelling
),
attributes AS (
  SELECT product_id, {columns}, (max(value) FILTER (WHERE attribute = '{LAUNCH}' AND first))::DATE AS {LAUNCH}
  FROM counted GROUP BY product_id
),
disputed AS (
  SELECT product_id, list(attribute ORDER BY place) AS conflicts
  FROM (SELECT DISTINCT product_id, place, attribute FROM counted WHERE NOT first) GROUP BY product_id
),
products AS (
  SELECT product_id, coalesce(list(DISTINCT size ORDER BY size) FILTER (WHERE size IS NOT NULL), []) AS sizes, COUNT(*) AS source_rows
  FROM catalogue GROUP BY product_id
)
SELECT * REPLACE (coalesce(conflicts, []) AS conflicts)
FROM products LEFT JOIN attributes USING (product_id) LEFT JOIN disputed USING (product_id)
"""


CLEAN_PRODUCTS_SQL = _clean_products_sql()
