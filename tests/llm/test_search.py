"""Ranked search against the same ranking in SQL, and against plain sums on odd rows."""

import os

import duckdb
import pytest

from barlake.llm import search


def in_sql(documents, benchmark):
    con = duckdb.connect()
    con.execute("create table documents(doc_id bigint, text varchar)")
    con.execute("create table benchmark(item_id bigint, text varchar)")
    con.executemany("insert into documents values (?, ?)", documents)
    con.executemany("insert into benchmark values (?, ?)", benchmark)
    return sorted(con.execute(search.RANKED_DOCUMENTS_SQL).fetchall())


def ranked(spark, documents, benchmark, **options):
    docs = spark.createDataFrame(documents, "doc_id bigint, text string").repartition(5)
    items = spark.createDataFrame(benchmark, "item_id bigint, text string")
    return sorted(tuple(r) for r in search.rank_documents(docs, items, **options).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"create view {name} as select * from '{path}/{name}.parquet'")
    got = search.benchmark_matches(spark, path)
    assert [(f.name, f.dataType.simpleString()) for f in got.schema] == [
        ("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    rows = sorted(tuple(r) for r in got.collect())
    assert rows and rows == sorted(con.execute(search.RANKED_DOCUMENTS_SQL).fetchall())


def test_odd_rows(spark, texts, monkeypatch):
    documents = [(i, t) for i, t in texts.items()] + [(i, "river stones river") for i in range(100, 130)]
    benchmark = [(1, "River river stones"), (2, None), (3, ""), (4, "absent"), (5, " ".join((texts[70] or "").split()[:900])),
                 (6, "one ONE 漢字"), (7, "river stones, quiet lamps"), (8, "?!"), (None, "xyz the")]
    want = in_sql(documents, benchmark[:-1])
    assert [r for r in ranked(spark, documents, benchmark[:-1]) if r[0]] == want
    assert [r[2] for r in want if r[0] == 1] == list(range(100, 110))
    monkeypatch.setattr(search, "BLOCK_BYTES", 500)
    monkeypatch.setattr(search, "SCORES_AT_ONCE", 900)
    assert ranked(spark, documents, benchmark[:-1]) == want
    assert {r[0] for r in search.rank_documents(
        spark.createDataFrame(documents, "doc_id bigint, text string"),
        spark.createDataFrame(benchmark[-1:], "item_id bigint, text string")).collect()} == {None}


def test_without_rows(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "river")], "item_id bigint, text string")
    assert search.rank_documents(no_docs, items).collect() == []
    assert search.rank_documents(docs, items.limit(0)).collect() == []


def test_shared_sets_cover_every_query():
    queries = [{b"the": 1, b"of": 1, b"a": 2, b"x": 1}, {b"the": 1, b"of": 1, b"a": 2}, {b"the": 2}, {b"of": 1, b"the": 1, b"y": 1}]
    plan = search.SharedSets(queries)
    by_term = search.np.array([[10 ** i, 3 * i] for i in range(len(plan.terms))])
    at = {t: i for i, t in enumerate(plan.terms)}
    want = [[sum(by_term[at[t]][d] * n for t, n in q.items()) for d in range(2)] for q in queries]
    assert plan.scores(by_term).tolist() == want
    assert plan.rounds and len(plan.nodes) < sum(map(len, queries))
