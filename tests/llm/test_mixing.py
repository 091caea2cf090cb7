"""Raking against a plain loop, and the calibrated sample."""

from __future__ import annotations

import numpy as np
import pytest

from gemrec.llm import mixing


def test_raking_matches_a_plain_loop(spark):
    rng = np.random.default_rng(5)
    tokens = rng.integers(1, 1000, (4, 3, 2))
    rows = [(f"s{i}", f"l{j}", f"t{k}", int(tokens[i, j, k])) for i in range(4) for j in range(3) for k in range(2)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    shares = [np.array(x) / sum(x) for x in ([1, 2, 3, 4], [5, 3, 2], [1, 1])]
    targets = {
        name: spark.createDataFrame([(f"{name[0]}{i}", float(x)) for i, x in enumerate(share)], f"{name} string, target double")
        for name, share in zip(mixing.DIMENSIONS, shares)
    }
    fitted = tokens.astype(float)
    for _ in range(200):
        for axis, share in enumerate(shares):
            others = tuple(a for a in range(3) if a != axis)
            fitted *= np.expand_dims(share / fitted.sum(others), others)
    size = 0.02 * tokens.sum()
    groups = {name: mixing.wanted_tokens(mixing.group_targets(cells, name, wanted), size) for name, wanted in targets.items()}
    mixing.checkpoint_dir(spark)
    got = {(r.source, r.lang, r.topic): r.chance * r.tokens / size for r in mixing.rake(cells, groups, size, 1e-9, 60).collect()}
    for (i, j, k), weight in np.ndenumerate(fitted):
        assert got[f"s{i}", f"l{j}", f"t{k}"] == pytest.approx(weight, rel=1e-5)


def test_groups_that_are_too_small_stay_whole(spark):
    groups = spark.createDataFrame([("a", 10, 0.5), ("b", 100, 0.2), ("c", 500, 0.3), ("d", 7, 0.0)], "group string, present long, share double")
    for size in (15.0, 60.0, 300.0, 610.0):
        low, high = 0.0, 1e9  # find the common level by halving
        for _ in range(200):
            level = (low + high) / 2
            low, high = (level, high) if sum(min(p, level * s) for p, s in ((10, 0.5), (100, 0.2), (500, 0.3))) < size else (low, level)
        got = {r.group: r.wanted for r in mixing.wanted_tokens(groups, size).collect()}
        assert [got[g] for g in "abc"] == pytest.approx([min(10, low * 0.5), min(100, low * 0.2), min(500, low * 0.3)], rel=1e-6)


def shares_off_target(out):
    """How far each group's expected share of the sample is from its default target, by dimension."""
    out = out[out.tokens > 0].assign(expected=out.chance * out.tokens)
    off = {}
    for name in mixing.DIMENSIONS:
        sums = out.groupby(name, dropna=False)[["tokens", "expected"]].sum()
        target = sums.tokens**mixing.POWER / (sums.tokens**mixing.POWER).sum()
        off[name] = (sums.expected / sums.expected.sum() - target).abs().max()
    return off


@pytest.mark.filterwarnings("ignore:these groups miss")
def test_sample_keeps_the_wanted_part(spark, sf01):
    out = mixing.mix(spark.read.parquet(f"{sf01}/documents.parquet"), keep=0.6).toPandas()
    assert len(out) == spark.read.parquet(f"{sf01}/documents.parquet").count()
    assert (out.chance * out.tokens).sum() == pytest.approx(0.6 * out.tokens.sum(), rel=0.01)
    assert out.chance.between(0, 1).all() and out.kept.mean() == pytest.approx(out.chance.mean(), abs=0.05)


def test_small_source_reaches_its_target(spark):
    docs = spark.createDataFrame([(i, "a b", "small" if i < 10 else "large", "en") for i in range(100)], "doc_id long, text string, source string, lang string")
    for share, chance in ((0.5, 1 / 9), (0.1, 1.0)):
        wanted = spark.createDataFrame([("small", share), ("large", 1 - share)], "source string, target double")
        got = {(r.source, round(r.chance, 6)) for r in mixing.mix(docs, {"source": wanted}).collect()}
        assert got == {("small", 1.0), ("large", round(chance, 6))}
    with pytest.warns(UserWarning, match="source small"):
        mixing.mix(docs, {"source": wanted.replace({0.1: 0.5, 0.9: 0.5})}, keep=0.8)


@pytest.mark.filterwarnings("ignore:these groups miss")
def test_odd_rows(spark):
    rows = [(1, "a b c", None, "en", 1), (2, None, "x", None, 2), (3, "", None, None, 3), (None, "a b", "x", "en", 4), (4, "a " * 100_000, "x", "en", 5), (1, "a b c", None, "en", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, chance int")
    out = mixing.mix(docs, keep=1.0).collect()
    assert len(out) == 6 and all(r.kept for r in out)
    assert {r.doc_id: r.tokens for r in out} == {1: 3, 2: 0, 3: 0, None: 2, 4: 100_000}
    assert mixing.sample(docs, keep=1.0).columns == docs.columns and mixing.sample(docs, keep=1.0).count() == 6
    assert {(2, True), (3, True)} <= {(r.doc_id, r.kept) for r in mixing.mix(docs, keep=0.5).collect()}
    assert mixing.mix(docs.limit(0)).count() == 0
