"""Exact duplicates against SQL and on small hand-made rows."""

from __future__ import annotations

import duckdb
import pytest

from gemrec.llm import exact


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_document_duplicates_match_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/documents.parquet')")
    expected = sorted(con.execute(exact.DOCUMENT_DUPLICATES_SQL).fetchall())
    assert sorted(map(tuple, exact.document_duplicates(spark, data_dir).collect())) == expected


def test_odd_rows(spark):
    rows = [(3, "a  b", "p"), (1, "a\tb", "q"), (2, " a b", "r"), (5, None, "s"), (4, "", None), (None, "a b", "t"), (6, "a\u00a0b", "u")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact.duplicate_groups(docs).collect()}
    assert got == {
        3: (1, 3, False), 1: (1, 3, True), None: (1, 3, False), 2: (2, 1, True),
        5: (4, 2, False), 4: (4, 2, True), 6: (6, 1, True),
    }
    kept = exact.drop_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 4, 6]


def test_long_texts_and_empty_table(spark):
    long = "word " * 300_000
    docs = spark.createDataFrame([(2, long), (1, long), (3, long + "x")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id) for r in exact.duplicate_groups(docs).collect()} == {(1, 1), (2, 1), (3, 3)}
    assert exact.duplicate_groups(docs.limit(0)).count() == 0


def test_a_group_with_a_null_id_only_stays(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "b")], "doc_id long, text string")
    assert exact.drop_duplicates(docs).count() == 2


def test_repeated_ids_leave_one_row_for_each_text(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "b", "y"), (2, "a", "z"), (2, "c", "z"), (None, "c", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept = exact.drop_duplicates(docs)
    assert sorted(map(tuple, kept.collect())) == [(1, "a", "x"), (1, "b", "y"), (2, "c", "z")]
