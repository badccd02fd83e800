"""The effective universe: named ticker groups and the benchmark map.

Groups are rows ``(layer, group_name, description, tickers)``; a ``local``
row replaces the ``base`` row of the same name whole.  These tables are
configuration-sized, but nothing here assumes so except the size-checked
broadcast of the benchmark map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Broad-market fund that unmapped tickers are measured against.
DEFAULT_BENCHMARK = "BRDX"


def overlay(groups: DataFrame) -> DataFrame:
    """One row per group name: the local row when there is one, else the base row."""
    pref = Window.partitionBy("group_name").orderBy(
        F.when(F.col("layer") == "local", 0).otherwise(1))
    return (groups.filter(F.col("layer").isin("base", "local"))
            .withColumn("__pick", F.row_number().over(pref))
            .filter(F.col("__pick") == 1)
            .select("group_name", "description", "tickers"))


def memberships(effective: DataFrame) -> DataFrame:
    """Distinct (group_name, ticker) pairs of the effective groups."""
    return (effective.select("group_name", F.explode("tickers").alias("ticker"))
            .filter(F.col("ticker").isNotNull())
            .distinct())


def all_tickers(effective: DataFrame) -> DataFrame:
    """Distinct tickers of all groups, sorted ascending."""
    return (effective.select(F.explode("tickers").alias("ticker"))
            .filter(F.col("ticker").isNotNull())
            .distinct()
            .orderBy("ticker"))


def ticker_groups(effective: DataFrame, known_tickers: DataFrame | None = None) -> DataFrame:
    """Sorted distinct group names per ticker; ``[]`` for a known ticker in no group."""
    per_ticker = (memberships(effective).groupBy("ticker")
                  .agg(F.sort_array(F.collect_set("group_name")).alias("groups")))
    universe = memberships(effective).select("ticker")
    if known_tickers is not None:
        universe = universe.unionByName(known_tickers.select("ticker"))
    universe = universe.filter(F.col("ticker").isNotNull()).distinct()
    return (universe.join(per_ticker, "ticker", "left")
            .select("ticker", F.coalesce("groups", F.array().cast("array<string>")).alias("groups")))


def with_benchmark(df: DataFrame, benchmark_map: DataFrame,
                   fallback: str = DEFAULT_BENCHMARK, ticker_col: str = "ticker") -> DataFrame:
    """Add ``benchmark``: the mapped value verbatim, else ``fallback``."""
    m = benchmark_map.select(F.col("ticker").alias("__map_ticker"),
                             F.col("benchmark").alias("__map_benchmark"))
    return (df.join(m, F.col(ticker_col) == F.col("__map_ticker"), "left")
              .withColumn("benchmark", F.coalesce("__map_benchmark", F.lit(fallback)))
              .drop("__map_ticker", "__map_benchmark"))


def benchmark_overlay(base: DataFrame, overrides: DataFrame) -> DataFrame:
    """``base`` with the entries of ``overrides`` in place of its own, per ticker; NULL benchmarks override too."""
    return overrides.unionByName(base.join(overrides.select("ticker"), "ticker", "left_anti"))
