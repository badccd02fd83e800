"""Loader scenarios on small hand-made logs and deliveries."""

import datetime as dt
import json
import math

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import ingest as I
from barlake.operators import universe as U
from barlake.operators.history import merge_incremental, read_fact
from barlake.plans.ingest import run_load
from barlake.sources.store import TableStore

DAYS = [dt.date(2024, 1, d) for d in (2, 3, 4, 5)]
STAMP1, STAMP2 = dt.datetime(2024, 1, 6), dt.datetime(2024, 1, 7)


def vendor(spark, rows):
    return spark.createDataFrame(rows, schemas.VENDOR_BARS)


def rising(ticker, days=DAYS, start=100.0, bar_hour=0):
    return [(ticker, dt.datetime(d.year, d.month, d.day, bar_hour), start + i, start + i + 1,
             start + i - 1, start + i, start + i, 1000.0, 0.0, 0.0) for i, d in enumerate(days)]


def load(spark, raw, delivery, source="feed_alpha", stamp=STAMP1):
    marked = I.mark_appends(I.normalize_vendor_bars(delivery), raw, source)
    counts = marked.groupBy("appended").count().collect()
    c = {r["appended"]: r["count"] for r in counts}
    new = I.stamped(marked.filter("appended"), source, stamp)
    return raw.unionByName(new), (c.get(True, 0), c.get(False, 0))


def empty_raw(spark):
    return spark.createDataFrame([], schemas.RAW_PRICES)


def test_first_load_rerun_restatement_and_second_source(spark):
    raw, counts = load(spark, empty_raw(spark), vendor(spark, rising("HULL")))
    assert counts == (4, 0)
    raw, counts = load(spark, raw, vendor(spark, rising("HULL")))
    assert counts == (0, 4)
    restated = rising("HULL")
    restated[2] = restated[2][:6] + (999.0,) + restated[2][7:]
    raw, counts = load(spark, raw, vendor(spark, restated), stamp=STAMP2)
    assert counts == (1, 3)
    assert raw.filter((F.col("date") == DAYS[2])).count() == 2
    raw, counts = load(spark, raw, vendor(spark, restated), stamp=STAMP2)
    assert counts == (0, 4)
    raw, counts = load(spark, raw, vendor(spark, rising("HULL", DAYS[:2])), source="feed_beta")
    assert counts == (2, 0)


def test_a_b_a_appends_the_second_a(spark):
    a = rising("HULL", DAYS[:1])
    b = [a[0][:5] + (555.0,) + a[0][6:]]
    raw, c1 = load(spark, empty_raw(spark), vendor(spark, a), stamp=dt.datetime(2024, 1, 6))
    raw, c2 = load(spark, raw, vendor(spark, b), stamp=dt.datetime(2024, 1, 7))
    raw, c3 = load(spark, raw, vendor(spark, a), stamp=dt.datetime(2024, 1, 8))
    assert (c1, c2, c3) == ((1, 0), (1, 0), (1, 0))
    assert raw.count() == 3


def test_same_stamp_versions_match_either(spark):
    a = rising("HULL", DAYS[:1])
    b = [a[0][:5] + (555.0,) + a[0][6:]]
    raw = I.stamped(I.normalize_vendor_bars(vendor(spark, a + b)), "feed_alpha", STAMP1)
    _, counts = load(spark, raw, vendor(spark, b), stamp=STAMP2)
    assert counts == (0, 1)
    _, counts = load(spark, raw, vendor(spark, a + a), stamp=STAMP2)
    assert counts == (0, 2)


def test_normalize_nan_and_missing_actions(spark):
    nan = float("nan")
    rows = [("HULL", dt.datetime(2024, 1, 2, 4), 1.0, 1.0, 1.0, nan, 1.0, nan, None, None),
            ("HULL", dt.datetime(2024, 1, 2, 4), 1.0, 1.0, 1.0, 2.0, 1.0, 1234.0, 0.5, 0.0)]
    out = I.normalize_vendor_bars(vendor(spark, rows)).collect()
    assert len(out) == 2
    assert out[0]["date"] == dt.date(2024, 1, 2)
    assert out[0]["close"] is None and out[0]["volume"] is None
    assert out[0]["dividend"] is None and out[0]["split_ratio"] is None
    assert out[1]["volume"] == 1234 and out[1]["split_ratio"] == 0.0
    assert I.normalize_vendor_bars(vendor(spark, [])).count() == 0


def test_plans(spark):
    raw = I.stamped(I.normalize_vendor_bars(vendor(spark, rising("HULL"))), "feed_alpha", STAMP1)
    tickers = spark.createDataFrame([("HULL",), ("OARS",)], "ticker string")
    daily = {r["ticker"]: r for r in I.plan_loads(tickers, raw, dt.date(2024, 1, 5), daily=True).collect()}
    assert daily["HULL"]["skip"] is True and daily["HULL"]["start_date"] == dt.date(2024, 1, 6)
    assert daily["OARS"]["start_date"] == I.DEFAULT_START and daily["OARS"]["skip"] is False
    later = {r["ticker"]: r for r in I.plan_loads(tickers, raw, dt.date(2024, 1, 12), daily=True).collect()}
    assert later["HULL"]["skip"] is False and later["HULL"]["start_date"] == dt.date(2024, 1, 6)
    back = I.plan_loads(tickers, raw, dt.date(2024, 1, 12), since=dt.date(2024, 1, 1)).collect()
    assert {r["start_date"] for r in back} == {dt.date(2024, 1, 1)}
    with pytest.raises(ValueError):
        I.plan_loads(tickers, raw, dt.date(2024, 1, 12))


def test_fetch_retries_and_error_rows(spark):
    import pandas as pd

    calls = {}

    def fetcher(ticker, start, end):
        calls[ticker] = calls.get(ticker, 0) + 1
        if ticker == "BAD":
            raise ConnectionError("down")
        if ticker == "EMPTY":
            return pd.DataFrame()
        return pd.DataFrame({"bar_ts": [pd.Timestamp(start)], "close": [1.0], "volume": [10.0]})

    plan = spark.createDataFrame([("OK", DAYS[0], DAYS[-1], False), ("BAD", DAYS[0], DAYS[-1], False),
                                  ("EMPTY", DAYS[0], DAYS[-1], False), ("SKIP", DAYS[0], DAYS[-1], True)],
                                 "ticker string, start_date date, end_date date, skip boolean")
    out = {r["ticker"]: r for r in I.fetch_bars(plan, fetcher, attempts=3, backoff=0.0,
                                                sleep=lambda s: None).collect()}
    assert set(out) == {"OK", "BAD"}
    assert out["OK"]["error"] is None and out["OK"]["close"] == 1.0
    assert "down" in out["BAD"]["error"]


def test_metadata_sync(spark):
    groups = spark.createDataFrame([("base", "watch_energy", None, ["HULL", "OARS"]), ("base", "core_book", None, ["HULL"])],
                                   schemas.UNIVERSE_GROUPS)
    per_ticker = U.ticker_groups(U.overlay(groups))
    bmap = spark.createDataFrame([("HULL", "SXTK")], schemas.BENCHMARK_MAP)
    info = spark.createDataFrame([("HULL", "", "Foo Short", "Tech", "Software", "EQUITY"),
                                  ("OARS", None, None, None, None, None)], schemas.VENDOR_INFO)
    empty = spark.createDataFrame([], schemas.RAW_TICKERS)
    first = {r["ticker"]: r for r in I.sync_metadata(empty, per_ticker, bmap, info, "feed_alpha", STAMP1).collect()}
    assert first["HULL"]["name"] == "Foo Short" and first["HULL"]["asset_type"] == "stock"
    assert first["HULL"]["groups"] == ["core_book", "watch_energy"] and first["HULL"]["benchmark"] == "SXTK"
    assert first["OARS"]["asset_type"] == "unknown" and first["OARS"]["benchmark"] is None
    stored = spark.createDataFrame([tuple(r) for r in first.values()], schemas.RAW_TICKERS)
    assert I.sync_metadata(stored, per_ticker, bmap, info, "feed_alpha", STAMP2).count() == 0
    regrouped = U.ticker_groups(U.overlay(groups.filter("group_name = 'watch_energy'")))
    again = I.sync_metadata(stored, regrouped, bmap, info, "feed_alpha", STAMP2).collect()
    assert [r["ticker"] for r in again] == ["HULL"] and again[0]["name"] == "Foo Short"


def test_audit_row_status(spark):
    ok = I.audit_row(spark, "daily", STAMP1, STAMP2, 2, 2, 0, 8, 0).collect()[0]
    assert ok["status"] == "success" and ok["tickers_failed"] == 0 and ok["error_message"] is None
    bad = I.audit_row(spark, "backfill", STAMP1, STAMP2, 2, 2, 0, 4, 0,
                      failures={"OARS": "down", "AAA": "timeout"}).collect()[0]
    assert bad["status"] == "partial" and bad["error_message"] == "AAA: timeout; OARS: down"


def test_migration_copies_once(spark):
    from barlake.plans.ingest import migrate
    from barlake.session import new_run_folder

    base = new_run_folder(spark, "legacy-fixture")
    legacy = [(DAYS[i], "OLD", 1.0, 1.0, 1.0, 1.0, 1.0, 10, 0.0, 1.0, "csv_import", STAMP1) for i in range(3)]
    spark.createDataFrame(legacy, schemas.LEGACY_PRICES).write.parquet(f"{base}/legacy_prices.parquet")
    spark.createDataFrame([("OLD", "Old Co", None, None, "stock", None, None, STAMP1, STAMP2)],
                          schemas.LEGACY_TICKERS).write.parquet(f"{base}/legacy_tickers.parquet")
    spark.createDataFrame([legacy[0][:10] + ("csv_import", STAMP1)], schemas.RAW_PRICES) \
        .write.parquet(f"{base}/raw_prices.parquet")
    store = TableStore(spark, new_run_folder(spark, "legacy-run"), base)
    first = migrate(store).collect()[0]
    assert (first["prices_copied"], first["tickers_copied"], first["missing_after"], first["passed"]) == (2, 1, 0, True)
    second = migrate(store).collect()[0]
    assert (second["prices_copied"], second["tickers_copied"]) == (0, 0)
    assert store.read("load_log").filter("mode = 'migration'").count() == 2
    nothing = migrate(TableStore(spark, new_run_folder(spark, "legacy-none"), None)).collect()[0]
    assert tuple(nothing) == (0, 0, 0, True)
    assert not math.isnan(first["missing_after"])


def test_read_seed(spark, tmp_path):
    # Made-up seed rows for the test.
    p = tmp_path / "tickers.csv"
    p.write_text("ticker,name,sector,industry,asset_type,groups,benchmark,_source,_loaded_at\n"
                 "AAA,Alpha,Tech,,stock,\"[core, b]\",XLK,sample,2024-03-28 00:00:00\n"
                 "BBB,Beta,,,etf,[],,sample,2024-03-28 00:00:00\n")
    from barlake.sources.tables import read_seed

    rows = {r["ticker"]: r for r in read_seed(spark, str(p), schemas.RAW_TICKERS).collect()}
    assert rows["AAA"]["groups"] == ["b", "core"] and rows["BBB"]["groups"] == []
    assert rows["AAA"]["_loaded_at"] == dt.datetime(2024, 3, 28)


def test_fetching_load_with_a_failing_ticker_is_partial(spark):
    import pandas as pd

    from barlake.plans.ingest import run_load
    from barlake.session import new_run_folder

    base = new_run_folder(spark, "fetch-load")
    spark.createDataFrame([("base", "watch_energy", None, ["HULL", "OARS"])], schemas.UNIVERSE_GROUPS) \
        .write.parquet(f"{base}/universe_groups.parquet")

    def fetcher(ticker, start, end):
        if ticker == "OARS":
            raise ConnectionError("service unavailable")
        days = pd.bdate_range(start, min(end, dt.date(2024, 1, 5)))
        return pd.DataFrame({"bar_ts": days, "open": 1.0, "high": 1.0, "low": 1.0, "close": 1.0,
                             "adj_close": 1.0, "volume": 10.0})

    store = TableStore(spark, new_run_folder(spark, "fetch-load-run"), base)
    out = run_load(store, "backfill", today=dt.date(2024, 1, 5), since=dt.date(2024, 1, 2),
                   fetcher=fetcher, backoff=0.0)
    audit = out["audit"].collect()[0]
    assert [r["ticker"] for r in store.read_written("raw_tickers", schemas.RAW_TICKERS).collect()] == ["HULL"]
    assert json.loads(audit["metadata"])["tickers"] == ["HULL", "OARS"]
    assert audit["status"] == "partial" and audit["tickers_failed"] == 1
    assert audit["error_message"].startswith("OARS: ")
    assert out["rows_appended"] == 4


def test_aborted_run_leaves_one_error_row(spark, sf0001):
    store = TableStore.for_run(spark, sf0001, "abort-test")
    with pytest.raises(Exception):
        run_load(store, "backfill", delivery="not a table")
    rows = store.read_written("load_log", schemas.LOAD_LOG).collect()
    assert [r["status"] for r in rows] == ["error"] and rows[0]["error_message"]


def test_fetches_are_spread_over_the_tasks(spark):
    tickers = spark.createDataFrame([(f"T{i}",) for i in range(64)], "ticker string")
    plan = I.plan_loads(tickers, spark.createDataFrame([], schemas.RAW_PRICES), dt.date(2025, 3, 4), daily=True)

    def fetcher(ticker, start, end):
        # Made-up bars that tell the task they were fetched in.
        return pd.DataFrame({"bar_ts": [pd.Timestamp(end)], "close": [float(TaskContext.get().partitionId())]})

    fetched = I.fetch_bars(plan, fetcher, backoff=0.0).collect()
    assert len({r["ticker"] for r in fetched}) == len(fetched) == 64 and len({r["close"] for r in fetched}) == 8


def test_second_run_with_the_same_stamp_returns_nothing(spark, sf0001):
    store = TableStore.for_run(spark, sf0001, "rerun-test")
    assert run_load(store, "daily")["appended"].count() > 0
    assert run_load(store, "daily")["appended"].count() == 0


def test_full_refresh_drops_vanished_months(spark, tmp_path):
    path = str(tmp_path / "fact")
    rows = spark.createDataFrame([(dt.date(2025, 3, 4), "HULL", 1.0), (dt.date(2025, 5, 6), "HULL", 2.0)],
                                 "date date, ticker string, value double")
    merge_incremental(spark, path, rows, ["date", "ticker"])
    merge_incremental(spark, path, rows.filter("value = 2"), ["date", "ticker"], full_refresh=True)
    assert [r["value"] for r in read_fact(spark, path, ["value"]).collect()] == [2.0]
