"""Lists from purchases, ranking measures, the comparison of recommenders and stored versions."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from gemrec.operators import collaborative as cf
from gemrec.plans import jobs


def plain_lists(similar, bought, k=10):
    """Join the lists of a customer's purchases as the definition says."""
    owned, out = defaultdict(set), []
    for customer, product in bought:
        owned[customer].add(product)
    for customer, products in owned.items():
        best = {}
        for anchor, product, distance in similar:
            if anchor in products and product not in products:
                offer = (distance is None, round(distance or 0, 9), anchor, distance)
                best[product] = min(best.get(product, offer), offer, key=lambda o: o[:3])
        ranked = sorted(best.items(), key=lambda x: (x[1][0], x[1][1], x[0]))[:k]
        out += [(customer, rank, product, offer[2], offer[3]) for rank, (product, offer) in enumerate(ranked, 1)]
    return sorted(out)


def plain_measures(lists, held_out, k=10):
    scores, listed, wanted = [], set(), defaultdict(set)
    for customer, product in held_out:
        wanted[customer].add(product)
    for customer, products in wanted.items():
        own = [(rank, product) for c, rank, product in lists if c in (customer, None)]
        hits = [rank for rank, product in own if product in products]
        listed |= {product for _, product in own}
        gain = sum(1 / math.log2(r + 1) for r in hits) / sum(1 / math.log2(r + 1) for r in range(1, min(k, len(products)) + 1))
        scores.append((len(hits) / k, len(hits) / len(products), gain))
    return len(scores), *np.mean(scores, 0), len(listed)


def test_comparison_of_recommenders(spark, sf001, monkeypatch):
    fits, fit = [], cf.fit_als
    monkeypatch.setattr(cf, "fit_als", lambda data, settings: fits.append(settings) or fit(data, settings))
    found = {r.recommender: tuple(r)[1:] for r in jobs.recommender_comparison(spark, sf001).collect()}
    assert fits == [cf.TUNED, cf.IMPLICIT] and set(found) == {"explicit", "implicit", "similar", "popular"}
    pairs = [tuple(r) for r in jobs.train_test_split(spark, sf001).select("customer_id", "product_id", "split").collect()]
    train = [p[:2] for p in pairs if p[2] == "train"]
    held_out = [p[:2] for p in pairs if p[2] == "test" and p[0] in {c for c, _ in train}]
    similar = [tuple(r) for r in jobs.similar_products_all(spark, sf001).select("anchor_id", "product_id", "distance").collect()]
    customers = {c for c, _ in held_out}
    own = [row[:3] for row in plain_lists(similar, [p for p in train if p[0] in customers])]
    assert found["similar"] == pytest.approx(plain_measures(own, held_out))
    buyers = defaultdict(int)
    for _, product in train:
        buyers[product] += 1
    popular = [(None, rank, p) for rank, p in enumerate(sorted(buyers, key=lambda p: (-buyers[p], p))[:10], 1)]
    assert found["popular"] == pytest.approx(plain_measures(popular, held_out))
    assert {row[0] for row in found.values()} == {len(customers)}


def files(folder):
    return {str(p): hashlib.md5(p.read_bytes()).hexdigest() for p in Path(folder).rglob("*") if p.is_file()}



def test_weights_are_chosen_by_held_out_purchases(spark, sf001):
    rows = {r.cat_percent: r for r in jobs.distance_weight_search(spark, sf001).collect()}
    assert sorted(rows) == list(range(0, 101, 10)) and len({r.customers for r in rows.values()}) == 1
    compared = jobs.recommender_comparison(spark, sf001).where("recommender = 'similar'").first()
    assert tuple(rows[80])[1:5] == pytest.approx(tuple(compared)[1:5])
    best = max(rows.values(), key=lambda r: (round(r.ndcg, 9), r.cat_percent))
    assert [r.cat_percent for r in rows.values() if r.chosen] == [best.cat_percent]
