"""Upkeep of the price log: dropping re-deliveries and finding stale adjustments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_STATE = ("open", "high", "low", "close", "adj_close", "volume", "dividend", "split_ratio", "_source")


def compact_versions(raw: DataFrame) -> DataFrame:
    """``raw`` without copies and without versions that repeat the one before.

    A version goes when its stamp and the bar's stamp before it each hold one
    distinct row and both rows agree in source and values, so every view of
    the log, now or as of a past moment, keeps its values.  NaN isn't NULL.

    Versions are first counted per stamp with a map-side combine; the window
    then runs over one row per stamp of a bar.
    """
    state = F.struct(*_STATE)
    stamps = raw.distinct().groupBy("date", "ticker", "_loaded_at").agg(
        F.count("*").alias("rows"), F.collect_list(state).alias("states"))
    order = Window.partitionBy("date", "ticker").orderBy("_loaded_at")
    before = F.lag(F.struct("rows", "states")).over(order)
    same = (F.col("rows") == 1) & (before["rows"] == 1) & before["states"].eqNullSafe(F.col("states"))
    kept = stamps.withColumn("repeat", F.coalesce(same, F.lit(False))).filter("not repeat")
    return kept.select("date", "ticker", "_loaded_at", F.inline("states")).select(*raw.columns)


def stale_adjustments(bars: DataFrame, actions: DataFrame, today) -> DataFrame:
    """Tickers whose older bars were loaded before a later dividend or split.

    ``bars`` has ``date, ticker, _loaded_at``; ``actions`` has ``date, ticker``.
    A bar is stale when its ticker's last action up to ``today`` comes after
    both the bar and the day it was loaded, so one date per ticker decides.
    """
    last = actions.filter(F.col("date") <= F.lit(today)).groupBy("ticker").agg(F.max("date").alias("last_action"))
    stale = bars.join(last, "ticker").filter(F.col("last_action") > F.greatest("date", F.to_date("_loaded_at")))
    return stale.groupBy("ticker").agg(F.min("date").alias("backfill_from"), F.count("*").alias("stale_bars"),
                                       F.max("last_action").alias("last_action"))


def rebuilt_adjustments(bars: DataFrame) -> DataFrame:
    """``date, ticker, adj_close, rebuilt_adj_close`` from stored closes, dividends and splits.

    A stored close already contains the splits up to the day it was loaded.  So
    it is divided by those after both its date and that day, and then scaled down by every
    later dividend's share of the close before it.  A split ratio of 0 or less and
    a dividend as large as the close before it change nothing.
    """
    latest_first = Window.partitionBy("ticker").orderBy(F.desc("at"), F.desc("is_bar"))
    so_far = latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ratio = F.when(F.col("split_ratio") > 0, F.col("split_ratio")).otherwise(F.lit(1.0))
    # Bars look up the splits after their own moment: both kinds of row lie in one order, a day's bars before its splits.
    looking = bars.select("ticker", F.greatest("date", F.to_date("_loaded_at")).alias("at"), F.lit(True).alias("is_bar"),
                          F.lit(1.0).alias("ratio"), F.struct("date", "close", "adj_close", "dividend").alias("bar"))
    splits = bars.filter(ratio != 1.0).select(
        "ticker", F.col("date").alias("at"), F.lit(False).alias("is_bar"), ratio.alias("ratio"))
    split = F.product("ratio").over(so_far)
    placed = looking.unionByName(splits, allowMissingColumns=True).withColumn("split", split).filter("is_bar")
    now = placed.select("ticker", "bar.date", "bar.adj_close", (F.col("bar.close") / F.col("split")).alias("close"),
                        (F.col("bar.dividend") / F.col("split")).alias("dividend"))
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    kept = F.when((F.col("dividend") > 0) & (before > 0) & (F.col("dividend") < before), 1 - F.col("dividend") / before)
    later = Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    factors = now.withColumn("factor", F.coalesce(kept, F.lit(1.0)))
    return factors.select("date", "ticker", "adj_close", (
        F.col("close") * F.coalesce(F.product("factor").over(later), F.lit(1.0))).alias("rebuilt_adj_close"))
