"""How much the jobs over whole histories move, sort and keep in a task."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from barlake import schemas
from barlake.operators import backtest
from barlake.operators import history as H
from barlake.operators import ingest as I
from barlake.operators import marts as M
from barlake.operators import signals as S
from barlake.operators.staging import clean_prices
from barlake.plans import inputs
from barlake.sources.commits import MonthlyTable
from barlake.sources.tables import partitions_for, shuffles_sized_for

DAY = dt.date(2024, 3, 1)
LONG = "date date, ticker string, signal_name string, value double"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_months_are_written_without_sorting_the_rows(spark, tmp_path, monkeypatch):
    name, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a, **k: (seen.append(int(spark.conf.get(name))), write(*a, **k)))
    before = spark.conf.get(name)
    rows = H.with_month(spark.createDataFrame([(dt.date(2024, m, 1), m) for m in (3, 1, 2, 1)], "date date, n int"))
    table = MonthlyTable(spark, str(tmp_path / "fact"))
    table.replace(rows)
    assert seen[0] > 0 and spark.conf.get(name) == before and "Sort" not in plan(rows)
    assert sorted((r["month"], r["n"]) for r in table.read().collect()) == [("2024-01", 1), ("2024-01", 1), ("2024-02", 2), ("2024-03", 3)]


def test_ranks_spread_over_as_many_tasks_as_the_input_needs(spark, tmp_path):
    returns = spark.range(1_300_000, numPartitions=1).select(
        F.lit(DAY).alias("date"), *[F.rand(h).alias(f"return_{h}d") for h in S.DEFAULT.horizons])
    returns.write.parquet(str(tmp_path / "returns"))
    stored = spark.read.parquet(str(tmp_path / "returns"))
    assert partitions_for(stored, mb=1) > 30 and partitions_for(spark.range(5)) == 8
    assert "hashpartitioning(date" in plan(S.momentum_ranks(stored)) and "REPARTITION_BY_NUM" in plan(S.momentum_ranks(stored))


def test_approximate_ranks_count_all_lower_quantiles(spark):
    rows = spark.createDataFrame([(DAY, f"T{i:04d}", i / 1000) for i in range(1001)], "date date, ticker string, r double")
    out = S.approx_momentum_ranks(rows.select("date", "ticker", *[F.col("r").alias(f"return_{h}d") for h in S.DEFAULT.horizons]))
    assert "slice(" in out._jdf.queryExecution().optimizedPlan().toString()
    assert all(abs(r["momentum_rank_21d"] - r["return_21d"]) <= 0.01 for r in out.collect())


def test_whole_dates_are_dealt_evenly_with_their_neighbours(spark):
    days = spark.range(3650).select(F.date_add(F.lit(DAY), F.col("id").cast("int")).alias("date")).crossJoin(spark.range(2))
    for tasks in (12, 200):
        dealt = S.by_date(days, tasks).withColumn("at", F.spark_partition_id())
        assert dealt.groupBy("date").agg(F.count_distinct("at").alias("n")).filter("n > 1").isEmpty()
        held = dealt.groupBy("at").agg(F.count("*").alias("rows"), F.count_distinct(F.trunc("date", "month")).alias("months")).collect()
        assert len(held) == tasks and max(r["rows"] for r in held) < 1.5 * 7300 / tasks
        assert sum(r["months"] for r in held) <= max(121, 6 * tasks)


def test_facts_are_stored_without_a_shuffle_for_their_months(spark):
    bars = spark.createDataFrame([(DAY, "KITE", 10.0, 5)], "date date, ticker string, adj_close double, volume long")
    names = spark.createDataFrame([("KITE", "FERN")], "ticker string, benchmark string")
    facts = plan(H.add_month(M.return_fact(bars, names)))
    # One for the bars by ticker and one for their dates; the rest is the benchmarks' side.
    assert facts.split("__b_date_task")[0].count("Exchange") <= 3 and "REBALANCE" not in facts
    log = spark.createDataFrame([(DAY, "KITE", *[10.0] * 5, 5, 0.0, 1.0, "feed", dt.datetime(2024, 3, 2))], schemas.RAW_PRICES)
    assert plan(H.add_month(clean_prices(S.by_date(log, 8)))).count("Exchange") == 1


def test_versions_are_picked_in_as_many_tasks_as_the_log_needs(spark, tmp_path, monkeypatch):
    log = spark.createDataFrame([(DAY, "KITE", *[10.0] * 5, 5, 0.0, 1.0, "feed", dt.datetime(2024, 3, 1))], schemas.RAW_PRICES)
    log.write.parquet(str(tmp_path / "raw_prices.parquet"))
    asked = []
    for module in (inputs, backtest):
        monkeypatch.setattr(module, "partitions_for", lambda df: asked.append(df.columns) or 9)
    assert inputs.stored_clean_bars(spark, str(tmp_path)).count() == 1
    returns = backtest.published_returns(log)
    assert returns.count() == 1 and len(asked) == 2 and "direct_shuffle_partition_id" in plan(returns)
    assert "hashpartitioning(ticker" in plan(returns) and plan(returns).count("Exchange") == 2


def test_a_load_shuffles_only_the_delivered_days_of_the_log(spark):
    log = spark.createDataFrame([(DAY, "KITE", *[10.0] * 5, 5, 0.0, 1.0, "feed", dt.datetime(2024, 3, 2)),
                                 (dt.date(2020, 1, 2), "KITE", *[9.0] * 5, 5, 0.0, 1.0, "feed", dt.datetime(2020, 1, 3))], schemas.RAW_PRICES)
    bars = log.filter(F.col("date") == DAY).select("date", "ticker")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        newest = I.newest_versions(log, "feed", bars)
        # Read from the bottom, the cut comes before the shuffle that compares single bars.
        assert plan(newest).index("SortMergeJoin") < plan(newest).index("BroadcastHashJoin")
        assert [(r["date"], r["close"]) for r in newest.collect()] == [(DAY, 10.0)]
    finally:
        spark.conf.set(name, before)


def test_ranks_get_more_tasks_than_the_stored_bars_alone_would(spark, monkeypatch):
    monkeypatch.setattr(M, "partitions_for", lambda df, mb=8: 64 // mb)
    bars = spark.createDataFrame([(DAY, "KITE", 10.0, 5)], "date date, ticker string, adj_close double, volume long")
    names = spark.createDataFrame([("KITE", "FERN")], "ticker string, benchmark string")
    assert "direct_shuffle_partition_id(date_task#" in plan(M.signal_frame(bars, names)) and ", 32)" in plan(M.signal_frame(bars, names))


def test_many_tasks_share_the_days_evenly(spark):
    days = spark.range(3650).select(F.date_add(F.lit(DAY), F.col("id").cast("int")).alias("date"))
    dealt = S.by_date(days, 2000).groupBy(S.DATE_TASK).count()
    assert dealt.agg(F.max("count")).first()[0] == 2


def test_shuffles_follow_the_size_of_the_log_while_a_job_runs(spark, tmp_path):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.range(9_000_000, numPartitions=1).select(F.rand(1)).write.parquet(str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log"))
    with shuffles_sized_for(log):
        assert int(spark.conf.get(name)) == partitions_for(log) > int(before)
    assert spark.conf.get(name) == before
