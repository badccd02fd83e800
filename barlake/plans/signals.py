"""Signal jobs over the clean bars of a tables folder.

Each job projects the columns it publishes from the shared signal
pipeline; column pruning removes the windows a job does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.operators import signals as S
from barlake.operators.marts import relative_strength as add_relative_strength
from barlake.plans.inputs import clean_bars, table
from barlake.plans.prices import CLEAN_DAILY_PRICES_SQL

# Every per-bar signal of the clean bars, written for DuckDB: trailing
# returns, averages, crosses, RSI, z-score, volatility and its percentile,
# the volume baseline, momentum ranks and relative returns.
def signals_sql_base(clean_sql: str = CLEAN_DAILY_PRICES_SQL) -> str:
    """The ``sig`` CTE chain over the clean bars given by ``clean_sql``."""
    return _SIGNALS_SQL_TEMPLATE.replace("{clean}", clean_sql)


_SIGNALS_SQL_TEMPLATE = """
WITH clean AS ({clean}),
s1 AS (
  SELECT date, ticker, adj_close AS p, volume,
    lag(adj_close, 1) OVER w AS p1, lag(adj_close, 5) OVER w AS p5,
    lag(adj_close, 21) OVER w AS p21, lag(adj_close, 63) OVER w AS p63,
    lag(adj_close, 252) OVER w AS p252,
    CASE WHEN count(adj_close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50
         THEN avg(adj_close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS ma_fast,
    CASE WHEN count(adj_close) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) = 200
         THEN avg(adj_close) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END AS ma_slow,
    count(adj_close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS z_n,
    avg(adj_close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS z_mean,
    stddev_samp(adj_close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS z_sd,
    CASE WHEN count(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) = 20
         THEN avg(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS avg_volume_prior
  FROM clean WINDOW w AS (PARTITION BY ticker ORDER BY date)),
s2 AS (
  SELECT *,
    p / nullif(p1, 0) - 1 AS return_1d, p / nullif(p5, 0) - 1 AS return_5d,
    p / nullif(p21, 0) - 1 AS return_21d, p / nullif(p63, 0) - 1 AS return_63d,
    p / nullif(p252, 0) - 1 AS return_252d,
    p - p1 AS chg,
    CASE WHEN p > 0 AND p1 > 0 THEN ln(p / p1) END AS lr,
    lag(ma_fast) OVER w AS pf, lag(ma_slow) OVER w AS ps
  FROM s1 WINDOW w AS (PARTITION BY ticker ORDER BY date)),
s3 AS (
  SELECT *,
    p > ma_slow AS above_slow_ma,
    CASE WHEN ma_fast IS NOT NULL AND ma_slow IS NOT NULL AND pf IS NOT NULL AND ps IS NOT NULL
         THEN ma_fast > ma_slow AND pf <= ps END AS golden_cross,
    CASE WHEN ma_fast IS NOT NULL AND ma_slow IS NOT NULL AND pf IS NOT NULL AND ps IS NOT NULL
         THEN ma_fast < ma_slow AND pf >= ps END AS death_cross,
    CASE WHEN count(chg) OVER w14 = 14 THEN
      CASE WHEN avg(greatest(-chg, 0)) OVER w14 = 0 THEN 100.0
           ELSE 100.0 - 100.0 / (1.0 + avg(greatest(chg, 0)) OVER w14 / avg(greatest(-chg, 0)) OVER w14)
      END END AS rsi,
    CASE WHEN z_n = 20 AND z_sd <> 0 THEN (p - z_mean) / z_sd END AS zscore,
    CASE WHEN count(lr) OVER w20 = 20 THEN stddev_samp(lr) OVER w20 * sqrt(252.0) END AS realized_vol,
    volume / nullif(avg_volume_prior, 0) AS volume_ratio,
    volume >= 2.0 * avg_volume_prior AS volume_spike
  FROM s2 WINDOW w14 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
                 w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
s4 AS (
  SELECT *,
    CASE WHEN count(realized_vol) OVER w252 = 252
         THEN len(list_filter(list(realized_vol) OVER w252, lambda x: x <= realized_vol)) / 252.0
    END AS vol_percentile
  FROM s3 WINDOW w252 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)),
s5 AS (
  SELECT *,
    CASE WHEN return_5d IS NULL THEN NULL WHEN count(return_5d) OVER d = 1 THEN 0.0
         ELSE (rank() OVER (PARTITION BY date ORDER BY return_5d ASC NULLS LAST) - 1)::DOUBLE
              / (count(return_5d) OVER d - 1) END AS momentum_rank_5d,
    CASE WHEN return_21d IS NULL THEN NULL WHEN count(return_21d) OVER d = 1 THEN 0.0
         ELSE (rank() OVER (PARTITION BY date ORDER BY return_21d ASC NULLS LAST) - 1)::DOUBLE
              / (count(return_21d) OVER d - 1) END AS momentum_rank_21d,
    CASE WHEN return_63d IS NULL THEN NULL WHEN count(return_63d) OVER d = 1 THEN 0.0
         ELSE (rank() OVER (PARTITION BY date ORDER BY return_63d ASC NULLS LAST) - 1)::DOUBLE
              / (count(return_63d) OVER d - 1) END AS momentum_rank_63d,
    CASE WHEN return_252d IS NULL THEN NULL WHEN count(return_252d) OVER d = 1 THEN 0.0
         ELSE (rank() OVER (PARTITION BY date ORDER BY return_252d ASC NULLS LAST) - 1)::DOUBLE
              / (count(return_252d) OVER d - 1) END AS momentum_rank_252d
  FROM s4 WINDOW d AS (PARTITION BY date)),
sig AS (
  SELECT s.*, coalesce(m.benchmark, 'BRDX') AS benchmark,
    s.return_21d - b.return_21d AS relative_return_21d,
    s.return_63d - b.return_63d AS relative_return_63d
  FROM s5 s
  LEFT JOIN benchmark_map m ON m.ticker = s.ticker
  LEFT JOIN s5 b ON b.date = s.date AND b.ticker = coalesce(m.benchmark, 'BRDX'))
"""

SIGNALS_SQL_BASE = signals_sql_base()

# Trailing simple returns over 1, 5, 21, 63 and 252 bars.
MULTI_HORIZON_RETURNS_SQL = SIGNALS_SQL_BASE + """
SELECT date, ticker, return_1d, return_5d, return_21d, return_63d, return_252d FROM sig"""

# Cross-sectional percentile ranks of the trailing returns.
MOMENTUM_RANKS_SQL = SIGNALS_SQL_BASE + """
SELECT date, ticker, momentum_rank_5d, momentum_rank_21d, momentum_rank_63d, momentum_rank_252d
FROM sig"""

# 50- and 200-bar simple moving averages.
MOVING_AVERAGES_SQL = SIGNALS_SQL_BASE + "SELECT date, ticker, ma_fast, ma_slow FROM sig"

# Price strictly above its 200-bar average.
TREND_STATE_SQL = SIGNALS_SQL_BASE + "SELECT date, ticker, above_slow_ma FROM sig"

# Golden and death crosses.
MA_CROSSOVERS_SQL = SIGNALS_SQL_BASE + "SELECT date, ticker, golden_cross, death_cross FROM sig"

# Cutler's RSI over 14 changes.
CUTLER_RSI_SQL = SIGNALS_SQL_BASE + "SELECT date, ticker, rsi FROM sig"

# 20-bar z-score of the price.
PRICE_ZSCORE_SQL = SIGNALS_SQL_BASE + "SELECT date, ticker, zscore FROM sig"

# Annualised 20-bar realised volatility.
REALIZED_VOLATILITY_SQL = SIGNALS_SQL_BASE + "SELECT date, ticker, realized_vol FROM sig"

# Percentile of the volatility within its last 252 values.
VOLATILITY_PERCENTILE_SQL = SIGNALS_SQL_BASE + "SELECT date, ticker, vol_percentile FROM sig"

# Prior 20-bar volume baseline and today's ratio to it.
VOLUME_BASELINE_SQL = SIGNALS_SQL_BASE + "SELECT date, ticker, avg_volume_prior, volume_ratio FROM sig"

# Volume at least twice its prior baseline.
VOLUME_SPIKES_SQL = SIGNALS_SQL_BASE + "SELECT date, ticker, volume_spike FROM sig"

# Returns relative to the benchmark's on the same date.
RELATIVE_STRENGTH_SQL = SIGNALS_SQL_BASE + """
SELECT date, ticker, benchmark, relative_return_21d, relative_return_63d FROM sig"""

# Fifteen highest volume ratios per date.
UNUSUAL_VOLUME_TOP15_SQL = SIGNALS_SQL_BASE + """
SELECT date, position::INTEGER AS position, ticker, volume, avg_volume_prior, volume_ratio FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY volume_ratio DESC, ticker ASC) AS position
  FROM sig WHERE volume_ratio IS NOT NULL) WHERE position <= 15"""


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.by_key(clean_bars(spark, tables_dir))


def multi_horizon_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing simple returns over 1, 5, 21, 63 and 252 bars."""
    out = S.returns(_bars(spark, tables_dir))
    return out.select("date", "ticker", *[f"return_{h}d" for h in S.DEFAULT.return_horizons])


def momentum_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-sectional percentile ranks of each trailing return per date."""
    out = S.momentum_ranks(S.returns(_bars(spark, tables_dir)))
    return out.select("date", "ticker", *[f"momentum_rank_{h}d" for h in S.DEFAULT.horizons])


def approx_momentum_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Momentum ranks from per-date quantile sketches, within 0.01 of the exact ones."""
    out = S.approx_momentum_ranks(S.returns(_bars(spark, tables_dir)))
    return out.select("date", "ticker", *[f"momentum_rank_{h}d" for h in S.DEFAULT.horizons])


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fast and slow simple moving averages of the adjusted close."""
    return S.moving_averages(_bars(spark, tables_dir)).select("date", "ticker", "ma_fast", "ma_slow")


def trend_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjusted close strictly above the slow average."""
    out = S.trend_and_crosses(S.moving_averages(_bars(spark, tables_dir)))
    return out.select("date", "ticker", "above_slow_ma")


def ma_crossovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Golden and death crosses of the fast and slow averages."""
    out = S.trend_and_crosses(S.moving_averages(_bars(spark, tables_dir)))
    return out.select("date", "ticker", "golden_cross", "death_cross")


def cutler_rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RSI from simple means of the last 14 changes."""
    return S.rsi(_bars(spark, tables_dir)).select("date", "ticker", "rsi")


def wilder_rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RSI with Wilder's recursive smoothing."""
    return S.wilder_rsi(_bars(spark, tables_dir)).select("date", "ticker", "rsi_wilder")


def average_directional_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend strength of every ticker by Wilder's directional index over 14 bars."""
    return S.directional_index(_bars(spark, tables_dir))


def price_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-score of the adjusted close against its last 20 bars."""
    return S.zscore(_bars(spark, tables_dir)).select("date", "ticker", "zscore")


def realized_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualised volatility of the last 20 daily log returns."""
    return S.realized_volatility(_bars(spark, tables_dir)).select("date", "ticker", "realized_vol")


def volatility_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where today's volatility ranks within its last 252 values."""
    out = S.volatility_percentile(S.realized_volatility(_bars(spark, tables_dir)))
    return out.select("date", "ticker", "vol_percentile")


def volume_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prior 20-bar average volume and today's ratio to it."""
    out = S.volume_stats(_bars(spark, tables_dir))
    return out.select("date", "ticker", "avg_volume_prior", "volume_ratio")


def volume_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose volume is at least twice the prior baseline."""
    return S.volume_stats(_bars(spark, tables_dir)).select("date", "ticker", "volume_spike")


def relative_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """21- and 63-bar returns minus the benchmark's on the same date."""
    bars = _bars(spark, tables_dir)
    rets = S.returns(bars, S.SignalParams(horizons=(21, 63)))
    out = add_relative_strength(rets, bars, table(spark, tables_dir, "benchmark_map"))
    return out.select("date", "ticker", "benchmark", "relative_return_21d", "relative_return_63d")


def unusual_volume_top15(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` highest volume ratios per date, ties by ticker."""
    stats = S.volume_stats(_bars(spark, tables_dir)).filter(F.col("volume_ratio").isNotNull())
    w = Window.partitionBy("date").orderBy(F.col("volume_ratio").desc(), F.col("ticker").asc())
    return (stats.select("date", "ticker", "volume", "avg_volume_prior", "volume_ratio",
                         F.row_number().over(w).alias("position"))
            .filter(F.col("position") <= k)
            .select("date", "position", "ticker", "volume", "avg_volume_prior", "volume_ratio"))
