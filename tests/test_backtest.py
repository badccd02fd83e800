"""What was published at the time, and which documents later loads replace."""

import datetime as dt

from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators.backtest import daily_versions, published_returns
from barlake.operators.history import read_fact, replace_keys
from barlake.operators.marts import SIGNAL_NAMES
from barlake.operators.signals import SignalParams
from barlake.plans.backtest import correct_digests
from barlake.sources.store import TableStore

P = SignalParams(horizons=(2,), relative_horizons=())


def day(n):
    return dt.date(2024, 1, n)


def log(spark, rows):
    """``rows`` of bar day, close, day and hour of the load."""
    return spark.createDataFrame(
        [(day(d), "AAA", None, None, None, c, c, 7, None, None, "feed", dt.datetime(2024, 1, at, hour))
         for d, c, at, hour in rows], schemas.RAW_PRICES)


def published(spark, rows):
    return {r.date.day: (r.return_1d, r.return_2d) for r in published_returns(log(spark, rows), P).collect()}


def test_each_day_sees_only_what_was_loaded_by_its_end(spark):
    rows = [(1, 10.0, 1, 20), (2, 20.0, 2, 23), (3, 40.0, 3, 20), (4, 80.0, 5, 0), (5, 160.0, 5, 20),
            # Day 1 is restated on day 3, day 3 becomes unusable on day 5.
            (1, 20.0, 3, 21), (3, float("nan"), 5, 9)]
    # Day 4 came after its own end, so it has no row but counts on day 5.
    assert published(spark, rows) == {1: (None, None), 2: (1.0, None), 3: (1.0, 1.0), 5: (1.0, 7.0)}
    later = [(d, 1.0, 6, 1) for d in range(1, 6)]
    assert published(spark, rows + later) == published(spark, rows)


def test_bars_delivered_again_unchanged_add_no_version(spark):
    rows = [(1, 10.0, at, 1) for at in range(1, 9)] + [(1, None, 9, 1), (1, float("nan"), 10, 1), (1, 10.0, 11, 1)]
    found = daily_versions(log(spark, rows)).orderBy("known").collect()
    assert [(r.known.day, r.price) for r in found] == [(1, 10.0), (9, None), (11, 10.0)]


def test_long_gaps_of_unusable_bars_do_not_hide_earlier_ones(spark):
    rows = [(1, 1.0, 1, 1), (2, 2.0, 2, 1)] + [(d, None, d, 1) for d in range(3, 20)] + [(20, 6.0, 20, 1), (21, 0.0, 21, 1), (22, 3.0, 22, 1)]
    assert published(spark, rows) == {1: (None, None), 2: (1.0, None), 20: (2.0, 5.0), 21: (-1.0, -1.0), 22: (None, -0.5)}


def signals(spark, rows):
    """Wide signals whose rows of day, ticker and z-score leave all others NULL."""
    frame = spark.createDataFrame(rows, "date date, ticker string, zscore double")
    return frame.select("date", "ticker", *[
        (F.col(n) if n == "zscore" else F.lit(None).cast("double")).alias(n) for n in SIGNAL_NAMES])


def test_only_documents_of_changed_dates_are_replaced(spark, sf0001):
    store = TableStore.for_run(spark, sf0001, "corrections-test")
    old = [(day(1), "a", 2.0), (day(2), "a", 2.0), (day(3), "a", 2.0)]
    new = [(day(1), "a", 2.5), (day(2), "a", 0.0), (day(3), "a", 2.0), (day(3), "b", 2.0)]
    documents = spark.createDataFrame([(d, "published") for d, _, _ in old], "date date, markdown string")
    replace_keys(spark, store.path("digest_documents"), documents, ("date",))
    # The same screening result with another metric on day 1 is no correction.
    widen = lambda rows: signals(spark, rows).withColumn("above_slow_ma", F.lit(1.0))
    changed = correct_digests(store, widen(old), widen(new)).orderBy("date", "ticker").collect()
    assert [(r.date.day, r.ticker, r.old_position, r.new_position) for r in changed] == [(2, "a", 1, None), (3, "b", None, 2)]
    kept = {r.date.day: r.markdown == "published" for r in read_fact(spark, store.path("digest_documents"), ("date", "markdown")).collect()}
    assert kept == {1: True, 2: False, 3: False}
