"""WARC archives: round trip, revisits, and the merged index."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest

from gemrec.llm import warc


def expected(rows):
    payloads = {i: (html or "").encode() for i, _, html in rows}
    last = {}
    for i in sorted(payloads):
        last[payloads[i]] = i
    return {
        i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if last[p] == i else "revisit", None if last[p] == i else last[p])
        for i, p in payloads.items()
    }


def result(df):
    return {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_pages_round_trip(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    out = warc.archived_pages(spark, data_dir)
    assert result(out) == expected([tuple(r) for r in pages.collect()])
    keys = [(r.url_key, r.captured, r.page_id) for r in out.collect()]
    assert keys == sorted(keys, key=lambda k: (k[0].encode(), *k[1:]))


def test_odd_pages(spark, tmp_path):
    tricky = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nb\r\n\r\n"
    rows = [(1, "http://www.a.org/x", tricky), (2, None, None), (3, "http://a.org/x", ""), (4, "http://b.a.org\r\n/é", "é" * 300_000), (5, "::", tricky)]
    warc.write(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), str(tmp_path / "a"))
    index = warc.read_index(spark, str(tmp_path / "a"))
    assert result(index) == expected(rows)
    assert {r.page_id: r.url_key for r in index.collect()}[1] == "org,a)/x"
    warc.write(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "b"))
    assert warc.read_index(spark, str(tmp_path / "b")).count() == 0


def test_missing_and_repeated_ids_give_a_record_each(spark, tmp_path):
    rows = [(None, "http://a.org", "x"), (None, "http://a.org", "x"), (None, "http://b.org", "alone"), (4, None, "x"), (3, None, "x"), (3, None, "x"), (3, None, "y")]
    warc.write(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    got = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_index(spark, str(tmp_path / "a")).collect()]
    expected = [(None, 1, "revisit", 4)] * 2 + [(None, 5, "response", None), (4, 1, "response", None)] + [(3, 1, "revisit", 4)] * 2 + [(3, 1, "response", None)]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_merge_of_runs():
    rng = random.Random(1)
    for count in (0, 1, 2, 3, 7, 16):
        runs = [sorted((rng.randint(0, 50), i, k) for k in range(rng.randint(0, 30))) for i in range(count)]
        assert list(warc.merge([iter(run) for run in runs])) == sorted(x for run in runs for x in run)
