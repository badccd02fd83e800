"""Slowly changing history of instrument attributes and incremental fact upkeep.

The snapshot keeps one row per validity interval of a ticker's tracked
attributes.  The fact tables are Parquet partitioned by month; an
incremental run rewrites only the months its batch touches, carrying over
the untouched rows of those months.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.columns import ntz, sorted_groups
from barlake.operators.signals import by_date
from barlake.operators.staging import clean_prices, latest_version
from barlake.operators.universe import DEFAULT_BENCHMARK, with_benchmark
from barlake.sources.commits import MONTH, MonthlyTable
from barlake.sources.tables import partitions_for

TRACKED = ("name", "sector", "industry", "asset_type", "groups")
SNAPSHOT_COLUMNS = ("ticker", "name", "sector", "industry", "asset_type", "groups",
                    "valid_from", "valid_to")


def _tracked_key() -> F.Column:
    """Tracked attributes as one comparable value; groups sorted, NULL as []."""
    return F.struct(F.col("name"), F.col("sector"), F.col("industry"), F.col("asset_type"),
                    sorted_groups("groups").alias("groups"))


def replay_snapshot(raw_tickers: DataFrame) -> DataFrame:
    """Rebuild the full history by replaying the metadata log in stamp order.

    One snapshot per distinct stamp of a ticker (tied versions: one
    stands).  A version opens an interval when its tracked attributes
    differ NULL-safely from the live interval's; the live interval then
    closes at that stamp.  Benchmark changes open nothing.
    """
    per_stamp = latest_version(raw_tickers, ("ticker", "_loaded_at"),
                               ("_source", "name", "sector", "industry", "asset_type"))
    w = Window.partitionBy("ticker").orderBy("_loaded_at")
    marked = per_stamp.select(
        "*", _tracked_key().alias("__key"),
        F.lag(_tracked_key()).over(w).alias("__prev_key"))
    opened = marked.filter(~F.col("__key").eqNullSafe(F.col("__prev_key")))
    return opened.select(
        "ticker", "name", "sector", "industry", "asset_type", "groups",
        F.col("_loaded_at").alias("valid_from"),
        F.lead("_loaded_at").over(w).alias("valid_to"))


def apply_snapshot(snapshot: DataFrame, current: DataFrame, at) -> DataFrame:
    """One snapshot step: compare the current attributes with the live rows.

    New tickers open a row at ``at``; a changed ticker's live row closes at
    ``at`` and a new one opens; tickers absent from ``current`` stay live.
    Closed rows pass through untouched.
    """
    at_col = ntz(at)
    closed = snapshot.filter(F.col("valid_to").isNotNull())
    live = snapshot.filter(F.col("valid_to").isNull())
    cur = current.select("ticker", *TRACKED, _tracked_key().alias("__cur_key"))
    lv = live.select(*[F.col(c).alias(f"__live_{c}") for c in SNAPSHOT_COLUMNS],
                     _tracked_key().alias("__live_key"))
    j = lv.join(cur, F.col("__live_ticker") == F.col("ticker"), "full_outer")
    changed = F.col("__live_ticker").isNotNull() & F.col("ticker").isNotNull() & \
        ~F.col("__live_key").eqNullSafe(F.col("__cur_key"))
    is_new = F.col("__live_ticker").isNull()
    keep_live = j.filter(F.col("__live_ticker").isNotNull()).select(
        *[F.col(f"__live_{c}").alias(c) for c in SNAPSHOT_COLUMNS[:-1]],
        F.when(changed, at_col).otherwise(F.col("__live_valid_to")).alias("valid_to"))
    opened = j.filter(is_new | changed).select(
        "ticker", *TRACKED, at_col.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return closed.select(*SNAPSHOT_COLUMNS).unionByName(keep_live).unionByName(opened)


def ticker_dimension(snapshot: DataFrame, benchmark_map: DataFrame,
                     fallback: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Live snapshot rows with their benchmark from the hand-kept map."""
    live = snapshot.filter(F.col("valid_to").isNull()).select(
        "ticker", "name", "sector", "industry", "asset_type", "groups")
    return with_benchmark(live, benchmark_map, fallback).select(
        "ticker", "name", "sector", "industry", "asset_type", "groups", "benchmark")


def add_month(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add the ``month`` partition column to rows whose tasks hold few months each already."""
    return df.withColumn(MONTH, F.date_format(F.col(date_col), "yyyy-MM"))


def with_month(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add the ``month`` partition column and rebalance rows by it before a write.

    The rebalance is a hash shuffle on month that adaptive execution
    resizes at run time: small months are packed into one task and a
    heavy month is split over several, so each month is written as a few
    well-sized files instead of one small file per task.  Unlike a range
    partitioning it needs no sampling pass over a costly input.
    """
    return add_month(df, date_col).hint("rebalance", MONTH)


def store_prices(spark: SparkSession, target_path: str, log: DataFrame, lookback_days: int = 7,
                 full_refresh: bool = False) -> None:
    """Write or upsert the clean bars of a price log; one shuffle picks their versions and places them by month."""
    dealt = by_date(log, partitions_for(log))
    merge_incremental(spark, target_path, add_month(clean_prices(dealt)), ("date", "ticker"), lookback_days,
                      full_refresh=full_refresh, balanced=True)


def incremental_cutoff(spark: SparkSession, target_path: str, lookback_days: int = 7,
                       date_col: str = "date"):
    """The date from which an incremental run replaces rows, or None for a first run."""
    table = MonthlyTable(spark, target_path)
    if not table.exists():
        return None
    latest = table.read().agg(F.max(date_col)).first()[0]
    return (latest or dt.date(1900, 1, 1)) - dt.timedelta(days=lookback_days)


def merge_incremental(spark: SparkSession, target_path: str, source: DataFrame,
                      keys: Sequence[str], lookback_days: int = 7, date_col: str = "date",
                      full_refresh: bool = False, balanced: bool = False) -> dict:
    """Upsert the trailing window of ``source`` into a month-partitioned fact.

    The first run (or ``full_refresh``) writes everything.  Later runs take
    the cutoff ``max(target date) - lookback_days`` (1900-01-01 for an empty
    target), replace or add ``source`` rows dated on or after it by key,
    and leave every other stored row as it was, so keys missing from the
    batch keep their old rows.  Only months on or after the cutoff's month
    are rewritten, and a run that stops midway leaves the fact as it was.

    ``balanced`` says ``source`` already carries ``month`` and lies by it
    (as a signal frame does, or after :func:`with_month`), so a full write
    needs no further shuffle.
    """
    table = MonthlyTable(spark, target_path)
    if full_refresh or not table.exists():
        table.replace(source if balanced else with_month(source, date_col))
        return {"mode": "full", "cutoff": None}
    if balanced:
        source = source.drop(MONTH)
    cols = source.columns
    cutoff = incremental_cutoff(spark, target_path, lookback_days, date_col)
    delta = source.filter(F.col(date_col) >= F.lit(cutoff))
    touched = table.read().filter(F.col(MONTH) >= F.lit(cutoff.strftime("%Y-%m")))
    kept = touched.select(*cols).join(delta.select(*keys), list(keys), "left_anti")
    months = {r[0] for r in touched.select(MONTH).distinct().collect()}
    table.replace(with_month(kept.unionByName(delta.select(*cols)), date_col), months)
    return {"mode": "incremental", "cutoff": cutoff}


def read_fact(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    return MonthlyTable(spark, path).read().select(*columns)


def replace_keys(spark: SparkSession, target_path: str, batch: DataFrame,
                 keys: Sequence[str], date_col: str = "date") -> None:
    """Upsert ``batch`` into a month-partitioned table: its keys replace stored rows.

    Only the months present in the batch are read and rewritten (a short
    distinct list of months reaches the driver to prune partitions); other
    months are untouched.
    """
    table, cols = MonthlyTable(spark, target_path), batch.columns
    batch = with_month(batch, date_col)
    if not table.exists():
        table.replace(batch)
        return
    months = [r[0] for r in batch.select(MONTH).distinct().collect()]
    if months:
        current = table.read().filter(F.col(MONTH).isin(months)).select(*cols, MONTH)
        table.replace(current.join(batch.select(*keys), list(keys), "left_anti").unionByName(batch), months)
