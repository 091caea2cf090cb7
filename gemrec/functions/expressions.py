"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions``, so they run inside the
JVM and inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attributes that make up a product's categorical signature, in signature order.
SIGNATURE_COLUMNS = ("category", "collection", "color", "material", "metal_type", "stone", "theme_id")

# Numeric features packed into a product's vector, in vector order.
NUMERIC_FEATURES = ("size", "avg_value", "sales_amt")

# Label that stands for a missing theme before themes are indexed.
NULL_THEME_LABEL = "Null"


def col(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def signature(columns: Sequence[str] = SIGNATURE_COLUMNS) -> Column:
    """Concatenate the attributes with no separator; null if any attribute is null."""
    return F.concat(*[F.col(c) for c in columns])


def index_label(index: Column) -> Column:
    """Render a 0-based integer index as the decimal text '0.0', '1.0', '12.0'."""
    return F.concat(index.cast("bigint").cast("string"), F.lit(".0"))


def clean_double(c: str | Column) -> Column:
    """Cast to double and read NaN as missing."""
    x = col(c).cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def zscore(x: Column, mean: Column, sd: Column) -> Column:
    """(x - mean) / sd, or 0 when the deviation is 0 or undefined."""
    return F.when(sd > 0, (x - mean) / sd).otherwise(F.lit(0.0))


def euclidean(a: str | Column, b: str | Column, length: int) -> Column:
    """L2 distance of two double arrays of a known, equal length.

    The sum is unrolled so it stays a plain arithmetic expression (and in
    generated code); lengths are checked by the caller when vectors are built.
    """
    a, b = col(a), col(b)
    if length < 1:
        raise ValueError("vector length must be at least 1")
    total = None
    for i in range(length):
        d = a.getItem(i) - b.getItem(i)
        total = d * d if total is None else total + d * d
    return F.sqrt(total)


def edit_distance(a: str | Column, b: str | Column) -> Column:
    """Levenshtein distance (unit costs, over code points); null if either side is null."""
    return F.levenshtein(col(a), col(b))


def split_bucket(seed: int | str, *parts: str | Column) -> Column:
    """Unsigned 32-bit number from the first 8 hex digits of md5('seed|p1|p2|...').

    It depends only on the row's values, so a split made with it is the same
    however the data is partitioned.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[col(p) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def id_hash(c: str | Column) -> Column:
    """Spark's 32-bit Murmur3 hash (seed 42) of an id, as a signed int."""
    return F.hash(col(c))
