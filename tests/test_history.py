"""Slowly changing history, incremental merges and key replacement."""

import datetime as dt

from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import history as H
from barlake.session import new_run_folder
from barlake.sources.commits import MonthlyTable

T = [dt.datetime(2024, 1, d) for d in range(1, 8)]


def tickers(spark, rows):
    return spark.createDataFrame(
        [(t, n, s, None, "stock", g, b, "feed_alpha", ts) for t, n, s, g, b, ts in rows], schemas.RAW_TICKERS)


def test_replay_snapshot(spark):
    log = tickers(spark, [
        ("AAA", "A", None, ["x"], "B1", T[0]),
        ("AAA", "A", None, ["x"], "B2", T[1]),
        ("AAA", "A", "Tech", ["x"], "B2", T[2]),
        ("AAA", "A", "Tech", None, "B2", T[3]),
        ("AAA", "A", "Tech", [], "B2", T[4]),
        ("BBB", "B", None, ["y", "x"], None, T[0]),
        ("BBB", "B", None, ["x", "y"], None, T[5]),
    ])
    snap = {(r["ticker"], r["valid_from"]): r for r in H.replay_snapshot(log).collect()}
    assert set(snap) == {("AAA", T[0]), ("AAA", T[2]), ("AAA", T[3]), ("BBB", T[0])}
    assert snap[("AAA", T[0])]["valid_to"] == T[2]
    assert snap[("AAA", T[2])]["valid_to"] == T[3]
    assert snap[("AAA", T[3])]["valid_to"] is None
    assert snap[("BBB", T[0])]["valid_to"] is None


def test_apply_snapshot_step(spark):
    log = tickers(spark, [("AAA", "A", None, ["x"], None, T[0]), ("GONE", "G", None, None, None, T[0])])
    snap = H.replay_snapshot(log)
    current = tickers(spark, [("AAA", "A", "Tech", ["x"], None, T[1]), ("NEW", "N", None, None, None, T[1])])
    out = {(r["ticker"], r["valid_from"]): r for r in H.apply_snapshot(snap, current, T[2]).collect()}
    assert out[("AAA", T[0])]["valid_to"] == T[2]
    assert out[("AAA", T[2])]["sector"] == "Tech" and out[("AAA", T[2])]["valid_to"] is None
    assert out[("GONE", T[0])]["valid_to"] is None
    assert out[("NEW", T[2])]["valid_to"] is None


def test_merge_incremental_window(spark):
    path = new_run_folder(spark, "merge-test") + "/fact"
    d = lambda day: dt.date(2024, 1, day)
    prior = spark.createDataFrame([(d(i), "AAA", float(i)) for i in range(1, 21)],
                                  "date date, ticker string, value double")
    H.merge_incremental(spark, path, prior, ("date", "ticker"), full_refresh=True)
    source = spark.createDataFrame([(d(i), "AAA", 100.0 + i) for i in (12, 13, 14, 20)] + [(d(25), "AAA", 1.0)],
                                   "date date, ticker string, value double")
    info = H.merge_incremental(spark, path, source, ("date", "ticker"))
    assert info["cutoff"] == d(13)
    got = {r["date"]: r["value"] for r in MonthlyTable(spark, path).read().collect()}
    assert got[d(12)] == 12.0
    assert got[d(13)] == 113.0 and got[d(14)] == 114.0 and got[d(20)] == 120.0
    assert got[d(15)] == 15.0 and got[d(25)] == 1.0
    assert len(got) == 21
    H.merge_incremental(spark, path, source, ("date", "ticker"))
    assert {r["date"]: r["value"] for r in MonthlyTable(spark, path).read().collect()} == got


def test_replace_keys(spark):
    path = new_run_folder(spark, "replace-test") + "/docs"
    docs = spark.createDataFrame([(dt.date(2024, 1, 2), "a"), (dt.date(2024, 2, 2), "b")],
                                 "date date, markdown string")
    H.replace_keys(spark, path, docs, ("date",))
    H.replace_keys(spark, path, spark.createDataFrame([(dt.date(2024, 1, 2), "c")], "date date, markdown string"),
                   ("date",))
    got = {r["date"]: r["markdown"] for r in MonthlyTable(spark, path).read().collect()}
    assert got == {dt.date(2024, 1, 2): "c", dt.date(2024, 2, 2): "b"}
    assert MonthlyTable(spark, path).read().select(F.col("month")).distinct().count() == 2


def test_bounded_history_gives_full_history_values(spark):
    import os

    from barlake.operators import marts as M
    from barlake.operators.signals import bounded_history
    from barlake.plans.inputs import clean_bars, table
    from tests.conftest import data_root

    d = os.path.join(data_root(), "sf0.01")
    bars, bmap = clean_bars(spark, d), table(spark, d, "benchmark_map")
    start = dt.date(2025, 6, 2)
    full = M.wide_signals(M.signal_frame(bars, bmap)).filter(F.col("date") >= start)
    part = M.wide_signals(M.signal_frame(bounded_history(bars, start), bmap)).filter(F.col("date") >= start)
    assert full.count() == part.count() > 0
    assert full.exceptAll(part).count() == 0
