"""Products bought together and clean product records against plain versions, on small odd tables."""

from __future__ import annotations

import math
from datetime import date
from itertools import permutations

import numpy as np
import pytest

from gemrec.operators import baskets, cleaning


def plain_together(held, k=10):
    orders = {}
    for order, product in held:
        orders.setdefault(order, set()).add(product)
    n, products = len(orders), {p for _, p in held}
    out = []
    for x in products:
        scored = []
        for y in products - {x}:
            table = {(i, j): sum(((x in o) == i) and ((y in o) == j) for o in orders.values()) for i in (0, 1) for j in (0, 1)}
            a, b, both = table[1, 0] + table[1, 1], table[0, 1] + table[1, 1], table[1, 1]
            if both * n > a * b:
                rows, columns = (n - a, a), (n - b, b)
                strength = 2 * sum(o * math.log(o * n / (rows[i] * columns[j])) for (i, j), o in table.items() if o)
                scored.append((-round(strength, 6), y, both, strength))
        out += [(x, rank, y, both, pytest.approx(s)) for rank, (_, y, both, s) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("block", [1000, 3])
def test_together_equals_a_plain_version(spark, block):
    rng = np.random.default_rng(2)
    held = {(f"o{o}", f"p{p:02}") for o in range(60) for p in rng.choice(25, rng.integers(1, 5), False)} | {("large", f"p{p:02}") for p in range(20)}
    table = spark.createDataFrame(sorted(held), "order_id string, product_id string")
    got = sorted((tuple(r) for r in baskets.bought_together(table, 4, block).collect()), key=lambda r: r[:2])
    assert got == plain_together(held, 4)
    for x, y, together in baskets.pairs_in_baskets(table, block).collect():
        assert x < y and together == sum((o, y) in held for o, p in held if p == x)


def test_strength_of_a_known_table(spark):
    strength = baskets.association_strength(*[baskets.F.lit(v) for v in (3, 10, 20, 1000)])
    assert round(spark.range(1).select(strength).first()[0], 6) == 11.961831
    nothing = spark.createDataFrame([], "order_id string, product_id string")
    assert baskets.bought_together(nothing).count() == 0


def test_clean_records(spark):
    columns = "product_id string, category string, theme string, launch_create_date date, size double"
    rows = [
        ("ring", " Ring", "PÅSKE", date(2020, 1, 2), 52.0), ("ring", "ring ", None, date(2019, 5, 1), 50.0),
        ("ring", "Ring", "Påske ", None, 52.0), ("charm", "  ", "Påske", None, None), ("charm", None, "Jul", None, None),
        ("bare", None, "", None, None), ("sigma", "ΟΔΟΣ", None, None, None), ("delta", "οδος", None, None, None), ("echo", "οδοσ", None, None, None),
    ]
    table = spark.createDataFrame(rows, columns)
    for name in cleaning.TEXTS:
        if name not in table.columns:
            table = table.withColumn(name, baskets.F.lit(None).cast("string"))
    got = {r.product_id: r for r in cleaning.clean_products(table).collect()}
    ring, charm, bare = got["ring"], got["charm"], got["bare"]
    assert (ring.category, ring.theme, ring.launch_create_date) == ("Ring", "Påske", date(2019, 5, 1))
    assert (ring.sizes, ring.source_rows, ring.conflicts) == ([50.0, 52.0], 3, ["launch_create_date"])
    assert (charm.category, charm.theme, charm.sizes, charm.conflicts) == (None, "Jul", [], ["theme"])
    assert (bare.theme, bare.source_rows, bare.conflicts) == (None, 1, [])
    assert {got[p].category for p in ("sigma", "delta", "echo")} == {"ΟΔΟΣ"}
