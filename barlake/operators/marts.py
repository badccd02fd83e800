"""Marts built from clean bars: returns, the wide and long signal tables, breadth.

The wide frame adds every signal as a column of one DataFrame instead of
joining one table per signal family on ``(date, ticker)``: the per-ticker
windows share a single shuffle by ticker, the ranks a single shuffle by
date, and only the benchmark returns need a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators import signals as S
from barlake.operators.universe import DEFAULT_BENCHMARK, with_benchmark
from barlake.sources.tables import partitions_for

# The nineteen published signals, in the order of the long fact and the
# wide table; return_1d and the two moving averages are not among them.
SIGNAL_NAMES = (
    "return_5d", "return_21d", "return_63d", "return_252d",
    "momentum_rank_5d", "momentum_rank_21d", "momentum_rank_63d", "momentum_rank_252d",
    "above_slow_ma", "golden_cross", "death_cross",
    "rsi", "zscore", "realized_vol", "vol_percentile",
    "volume_ratio", "volume_spike",
    "relative_return_21d", "relative_return_63d",
)

def signal_names(p: S.SignalParams = S.DEFAULT) -> tuple[str, ...]:
    """Signal names for a parameter set; the defaults give ``SIGNAL_NAMES``."""
    return (tuple(f"return_{h}d" for h in p.horizons)
            + tuple(f"momentum_rank_{h}d" for h in p.horizons)
            + ("above_slow_ma", "golden_cross", "death_cross", "rsi", "zscore",
               "realized_vol", "vol_percentile", "volume_ratio", "volume_spike")
            + tuple(f"relative_return_{h}d" for h in p.relative_horizons))


def benchmark_tickers(benchmark_map: DataFrame, fallback: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Distinct tickers that serve as somebody's benchmark, the fallback included."""
    spark = benchmark_map.sparkSession
    mapped = benchmark_map.select(F.col("benchmark").alias("ticker")).filter(F.col("ticker").isNotNull())
    fb = spark.createDataFrame([(fallback,)], "ticker string")
    return mapped.unionByName(fb).distinct()


def relative_strength(rets: DataFrame, bars: DataFrame, benchmark_map: DataFrame,
                      p: S.SignalParams = S.DEFAULT,
                      fallback: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Add ``benchmark`` and ``relative_return_{h}d`` to a frame carrying returns.

    The benchmark's return is taken from its own bar on the same date
    (each side lags its own rows); no earlier date fills a gap.  Returns are
    computed for the benchmark tickers alone and joined on (date, benchmark):
    that side has one row per benchmark and date, however wide the universe.
    """
    return against_benchmarks(rets, benchmark_returns(bars, benchmark_map, p, fallback), benchmark_map, p, fallback)


def benchmark_returns(bars: DataFrame, benchmark_map: DataFrame, p: S.SignalParams = S.DEFAULT,
                      fallback: str = DEFAULT_BENCHMARK) -> DataFrame:
    """The bars of the benchmark tickers alone, with their returns."""
    # A list of tickers is small beside their bars, which needn't be shuffled to find the few wanted.
    bench_bars = bars.join(F.broadcast(benchmark_tickers(benchmark_map, fallback)), "ticker", "left_semi")
    return S.returns(bench_bars, S.SignalParams(
        horizons=p.relative_horizons, key=p.key, time=p.time, price=p.price))


def compared(rets: DataFrame, bench_rets: DataFrame, benchmark_map: DataFrame,
             p: S.SignalParams = S.DEFAULT, fallback: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Add the ranks and relative returns, which compare the tickers of a date.

    One shuffle serves both: the benchmarks' returns are dealt to the tasks
    that hold their dates.  The result lies there by :func:`~barlake.operators.signals.by_date`.
    """
    # Every horizon sorts rows that are many times as wide as the stored ones, so a task gets fewer of them.
    tasks = partitions_for(rets, mb=2)
    ranked = S.momentum_ranks(S.by_date(rets, tasks, p), p)
    # The map has a row per ticker; joined by a shuffle, it would pull the dates apart again.
    return against_benchmarks(
        ranked, S.by_date(bench_rets, tasks, p), F.broadcast(benchmark_map), p, fallback).drop(S.DATE_TASK)


def against_benchmarks(rets: DataFrame, bench_rets: DataFrame, benchmark_map: DataFrame,
                       p: S.SignalParams = S.DEFAULT, fallback: str = DEFAULT_BENCHMARK) -> DataFrame:
    """:func:`relative_strength` when the benchmarks' returns are known already."""
    dealt = [c for c in (S.DATE_TASK,) if c in rets.columns and c in bench_rets.columns]
    right = bench_rets.select(
        *[F.col(c).alias(f"__b_{c}") for c in dealt],
        F.col(p.time).alias("__b_date"), F.col(p.key).alias("__b_ticker"),
        *[F.col(f"return_{h}d").alias(f"__b_return_{h}d") for h in p.relative_horizons])
    same = (F.col(p.time) == F.col("__b_date")) & (F.col("benchmark") == F.col("__b_ticker"))
    for c in dealt:
        same = (F.col(c) == F.col(f"__b_{c}")) & same
    joined = with_benchmark(rets, benchmark_map, fallback).join(right, same, "left")
    cols = [(F.col(f"return_{h}d") - F.col(f"__b_return_{h}d")).alias(f"relative_return_{h}d")
            for h in p.relative_horizons]
    return joined.select("*", *cols).drop("__b_date", "__b_ticker", *[f"__b_{c}" for c in dealt], *[f"__b_return_{h}d" for h in p.relative_horizons])


def signal_frame(bars: DataFrame, benchmark_map: DataFrame, p: S.SignalParams = S.DEFAULT,
                 fallback: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Clean bars with every per-ticker signal, the ranks and the relative returns."""
    per_ticker = S.per_ticker_signals(bars, p)
    return compared(per_ticker, benchmark_returns(bars, benchmark_map, p, fallback), benchmark_map, p, fallback)


def return_fact(bars: DataFrame, benchmark_map: DataFrame, p: S.SignalParams = S.DEFAULT,
                fallback: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Wide returns, ranks, benchmark and relative returns; warm-up rows kept with NULLs."""
    rets = S.returns(S.by_key(bars, p), p)
    rel = compared(rets, benchmark_returns(bars, benchmark_map, p, fallback), benchmark_map, p, fallback)
    return rel.select(
        "date", "ticker",
        *[f"return_{h}d" for h in p.return_horizons],
        *[f"momentum_rank_{h}d" for h in p.horizons],
        "benchmark",
        *[f"relative_return_{h}d" for h in p.relative_horizons])


def wide_signals(frame: DataFrame, p: S.SignalParams = S.DEFAULT,
                 names: tuple[str, ...] | None = None) -> DataFrame:
    """One row per bar with the published signals, or those in ``names``, as doubles (flags as 1.0/0.0)."""
    return frame.select(
        "date", "ticker",
        *[F.col(n).cast("double").alias(n) for n in names or signal_names(p)])


def signal_fact(wide: DataFrame, p: S.SignalParams = S.DEFAULT,
                keep: tuple[str, ...] = (), names: tuple[str, ...] | None = None) -> DataFrame:
    """Long form ``(date, ticker, signal_name, value)`` of the computable signals.

    NULL means "not computable" and gives no row; zeros are kept.  The
    unpivot is a per-row expansion with no shuffle; ``keep`` carries extra
    columns (such as a partition column) through it.
    """
    long = wide.unpivot(["date", "ticker", *keep], list(names or signal_names(p)), "signal_name", "value")
    return long.filter(F.col("value").isNotNull())


def market_breadth(frame: DataFrame) -> DataFrame:
    """Per date: bars observed and the shares above the slow average,
    with a positive 21-bar return and with a volume spike.

    Each share skips its own NULLs and is NULL when none remain.  The
    aggregation combines map-side, so a date's bars are never gathered.
    """
    return frame.groupBy("date").agg(
        F.count(F.lit(1)).alias("tickers_observed"),
        F.avg(F.col("above_slow_ma").cast("double")).alias("pct_above_slow_ma"),
        F.avg((F.col("return_21d") > 0).cast("double")).alias("pct_positive_21d"),
        F.avg(F.col("volume_spike").cast("double")).alias("pct_volume_spike"),
    )


def sector_breadth(frame: DataFrame, dimension: DataFrame) -> DataFrame:
    """Breadth per (date, sector) of the dimension; NULL sector is its own group."""
    dim = dimension.select("ticker", "sector")
    return (frame.join(dim, "ticker", "inner")
            .groupBy("date", "sector").agg(
                F.count(F.lit(1)).alias("tickers_observed"),
                F.avg(F.col("above_slow_ma").cast("double")).alias("pct_above_slow_ma"),
                F.avg((F.col("return_21d") > 0).cast("double")).alias("pct_positive_21d")))
