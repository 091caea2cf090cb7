"""The corpus pipeline: what each stage drops and keeps."""

from __future__ import annotations

import hashlib

import pytest

import corpus_pipeline
from gemrec.llm import mixing, tokens


@pytest.mark.filterwarnings("ignore:these groups miss")
def test_stages_keep_clean_documents_and_columns(spark, sf01, tmp_path):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf01).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        counts.append(docs.count())
        if number < 4:
            assert docs.columns == columns
    assert counts[0] > counts[1] > counts[2] > counts[3] > counts[4] == counts[5]
    before, after = (spark.read.parquet(str(tmp_path / str(i))).toPandas() for i in (2, 3))
    sums = [table.groupby("lang").text.agg(lambda texts: texts.str.split().str.len().sum()) for table in (before, after)]
    target, share = sums[0] ** mixing.POWER / (sums[0] ** mixing.POWER).sum(), sums[1] / sums[1].sum()
    assert (target - share).abs().max() < 0.1
    own = tokens.tokenizer(tokens.read_model())
    rows = docs.limit(20).collect()
    assert all(r.n_tokens == len(r.ids) > 0 and own.decode(r.ids) for r in rows)
    assert all(r.decoded_sha256 == hashlib.sha256(own.decode(r.ids).encode()).hexdigest() for r in rows)


def test_stages_on_an_empty_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    assert all(stage(spark, docs, sf001).count() == 0 for _, stage in corpus_pipeline.STAGES)
