"""Property checks against plain-Python or NumPy versions on generated inputs."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gemrec.operators import interactions as inter
from gemrec.operators import profiling as prof

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=40), st.integers(1, 12))
def test_histogram_matches_numpy(spark, values, bins):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    rows = sorted(prof.histogram(df, "x", bins=bins).collect())
    counts, edges = np.histogram(np.array(values, dtype=float), bins=bins)
    assert [r.rows for r in rows] == counts.tolist()
    assert np.allclose([r.bin_lo for r in rows], edges[:-1]) and np.allclose([r.bin_hi for r in rows], edges[1:])


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "é", "Z"]), st.sampled_from(["p", "q", "r"])),
                min_size=1, max_size=30, unique=True))
def test_split_is_the_md5_rule(spark, pairs):
    df = spark.createDataFrame([(c, p, 1) for c, p in pairs], "customer_id string, product_id string, rating int")
    got = {(r.customer_id, r.product_id): r.split for r in inter.train_test_split(df).collect()}
    for (c, p), split in got.items():
        h = int(hashlib.md5(f"42|{c}|{p}".encode("utf-8")).hexdigest()[:8], 16)
        assert split == ("train" if h < 0.8 * 2**32 else "test")


@SETTINGS
@given(st.lists(st.integers(min_value=1, max_value=19), min_size=1, max_size=40))
def test_exact_median_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x int")
    assert prof.exact_median(df, "x").collect()[0].median == float(np.median(values))
