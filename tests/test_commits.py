"""Replacing stored months and logs: a run stopped between any two steps loses and changes nothing."""

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import history as H
from barlake.operators.upkeep import compact_versions
from barlake.plans import prices
from barlake.sources import commits
from barlake.sources import store as stores
from barlake.sources.commits import MonthlyTable
from barlake.sources.store import TableStore
from barlake.streaming import jobs


class Stopped(Exception):
    """Stands for a run that is killed."""


def fact(spark, rows):
    return spark.createDataFrame([(dt.date(2024, m, 1), k, v) for m, k, v in rows], "date date, key string, value int")


def rows_of(spark, path):
    return sorted((r.date.month, r.key, r.value) for r in H.read_fact(spark, path, ["date", "key", "value"]).collect())


def stop_at(monkeypatch, step, spark, folder):
    """Make the next replacement stop before it writes data, before its record, or within the record."""
    def stopped(*args, **kwargs):
        raise Stopped

    def half_written(spark, folder, record, previous):
        write_part(spark, f"{folder}/{99:012d}.json")
        raise Stopped

    if step == "data":
        monkeypatch.setattr(DataFrameWriter, "parquet", stopped)
    else:
        how = stopped if step == "record" else half_written
        monkeypatch.setattr(commits, "write_record", how)
        monkeypatch.setattr(stores, "write_record", how)


def write_part(spark, path):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(where, False)
    out.write(bytearray(b'{"months": {"2024-'))
    out.close()


@pytest.mark.parametrize("step", ["data", "record", "half a record"])
def test_a_stopped_merge_changes_nothing(spark, tmp_path, monkeypatch, step):
    path = str(tmp_path / "fact")
    old = [(1, "a", 1), (2, "a", 1), (3, "a", 1), (3, "b", 1)]
    H.merge_incremental(spark, path, fact(spark, old), ("date", "key"))
    new = fact(spark, [(3, "a", 2), (4, "a", 2)])
    with monkeypatch.context() as patched:
        stop_at(patched, step, spark, path)
        with pytest.raises(Stopped):
            H.merge_incremental(spark, path, new, ("date", "key"))
    assert rows_of(spark, path) == old
    H.merge_incremental(spark, path, new, ("date", "key"))
    assert rows_of(spark, path) == [(1, "a", 1), (2, "a", 1), (3, "a", 2), (3, "b", 1), (4, "a", 2)]


def test_months_without_rows_go_and_dates_may_be_missing(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path / "fact"))
    assert not table.exists()
    table.replace(H.with_month(fact(spark, [(1, "a", 1), (2, "b", 1)]).unionByName(
        spark.createDataFrame([(None, "c", 1)], "date date, key string, value int"))))
    table.replace(table.read().filter("key = 'none'"), ["2024-02", None])
    assert [(r.key, r.month) for r in table.read().collect()] == [("a", "2024-01")]
    table.replace(table.read().limit(0))
    assert table.exists() and table.read().count() == 0 and "month" in table.read().columns


def test_two_writers_do_not_overwrite_each_other(spark, tmp_path):
    folder = str(tmp_path / "commits")
    commits.write_record(spark, folder, {"who": "first"}, None)
    with pytest.raises(RuntimeError, match="has changed"):
        commits.write_record(spark, folder, {"who": "second"}, None)
    assert commits.latest_record(spark, folder)["who"] == "first"


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("step", ["data", "record", "half a record"])
def test_compaction_keeps_the_log_when_stopped(spark, sf0001, monkeypatch, step):
    store = TableStore.for_run(spark, sf0001, "compaction-test")
    extra = store.read("raw_prices").limit(5).withColumn("_source", F.lit("own"))
    store.append("raw_prices", extra)
    before = store.read("raw_prices")
    with monkeypatch.context() as patched:
        stop_at(patched, step, spark, store.path("_logs/raw_prices"))
        with pytest.raises(Stopped):
            store.replace_log("raw_prices", compact_versions)
    assert _same(store.read("raw_prices"), before)
    want = compact_versions(before)
    store.replace_log("raw_prices", compact_versions)
    assert _same(store.read("raw_prices"), want) and want.count() < before.count()
    store.append("raw_prices", extra.withColumn("_source", F.lit("later")))
    assert store.read("raw_prices").count() == want.count() + 5
    store.replace_log("raw_prices", compact_versions)
    assert store.read("raw_prices").count() == want.count() + 5


def test_compaction_gives_way_to_rows_appended_meanwhile(spark, sf0001):
    store = TableStore.for_run(spark, sf0001, "compaction-race")
    some = store.read("raw_prices").limit(3)

    def appended_meanwhile(log):
        store.append("raw_prices", some)
        return log

    with pytest.raises(RuntimeError, match="grew"):
        store.replace_log("raw_prices", appended_meanwhile)
    assert store.read("raw_prices").count() == TableStore(spark, None, sf0001).read("raw_prices").count() + 3


def test_compacted_log_gives_the_same_views(spark):
    rows = [(1, 10.0, "x", 1), (1, 10.0, "x", 2), (1, 11.0, "x", 3), (1, 10.0, "x", 4), (1, 10.0, "x", 4),
            (2, 5.0, "x", 1), (2, 5.0, "y", 2), (2, float("nan"), "y", 3), (2, None, "y", 4), (3, 1.0, "x", 1), (3, 2.0, "x", 1), (3, 2.0, "x", 2)]
    log = spark.createDataFrame([(dt.date(2024, 1, d), "AAA", None, None, None, c, c, 7, None, None, s, dt.datetime(2024, 2, t))
                                 for d, c, s, t in rows], schemas.RAW_PRICES)
    kept = sorted((r.date.day, str(r.close), r._source, r._loaded_at.day) for r in compact_versions(log).collect())
    assert kept == sorted([(1, "10.0", "x", 1), (1, "11.0", "x", 3), (1, "10.0", "x", 4), (2, "5.0", "x", 1), (2, "5.0", "y", 2),
                           (2, "nan", "y", 3), (2, "None", "y", 4), (3, "1.0", "x", 1), (3, "2.0", "x", 1), (3, "2.0", "x", 2)])


def test_latest_prices_resume_after_a_stop_in_any_batch(spark, sf0001, tmp_path, monkeypatch):
    folder = str(tmp_path / "log")
    log = TableStore(spark, None, sf0001).read("raw_prices")
    # Four files, so the stream has several batches that touch the same months.
    log.repartition(4).write.parquet(folder)
    store, done = TableStore.for_run(spark, sf0001, "stream-stop"), []
    write = commits.write_record

    def stopped_once(*args):
        done.append(1)
        if len(done) == 3:
            raise Stopped
        write(*args)

    monkeypatch.setattr(commits, "write_record", stopped_once)
    with pytest.raises(Exception):
        jobs.maintain_latest_prices(store, folder, files_per_batch=1)
    jobs.maintain_latest_prices(store, folder, files_per_batch=1)
    assert len(done) == 5
    got = H.read_fact(spark, store.path("latest_prices"), schemas.RAW_PRICES.names)
    assert _same(got, prices.latest_price_version(spark, sf0001))
    assert os.path.isdir(folder)
