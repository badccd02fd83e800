"""Mart jobs: return fact, wide and long signal tables, breadth, dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import history as H
from barlake.operators import marts as M
from barlake.operators import universe as U
from barlake.operators.signals import per_ticker_signals
from barlake.operators.staging import current_tickers
from barlake.plans.inputs import clean_bars, full_signal_frame, stored_clean_bars, table
from barlake.plans.prices import CLEAN_DAILY_PRICES_SQL
from barlake.plans.signals import SIGNALS_SQL_BASE
from barlake.sources.store import TableStore
from barlake.sources.tables import write_table

RETURN_FACT_COLUMNS = ("date", "ticker", "return_1d", "return_5d", "return_21d", "return_63d",
                       "return_252d", "momentum_rank_5d", "momentum_rank_21d",
                       "momentum_rank_63d", "momentum_rank_252d", "benchmark",
                       "relative_return_21d", "relative_return_63d")

# Wide return mart over every clean bar.
RETURN_FACT_BUILD_SQL = SIGNALS_SQL_BASE + "SELECT " + ", ".join(RETURN_FACT_COLUMNS) + " FROM sig"

_WIDE_SELECT = ", ".join(
    f"{n}::DOUBLE AS {n}" for n in M.SIGNAL_NAMES)

# The nineteen signals side by side, flags as 1.0 / 0.0.
WIDE_SIGNAL_TABLE_SQL = SIGNALS_SQL_BASE + f"SELECT date, ticker, {_WIDE_SELECT} FROM sig"

# Long signal fact: one row per computable (bar, signal).
SIGNAL_FACT_BUILD_SQL = SIGNALS_SQL_BASE + f""", wide AS (SELECT date, ticker, {_WIDE_SELECT} FROM sig)
SELECT date, ticker, signal_name, value FROM (
  UNPIVOT wide ON {", ".join(M.SIGNAL_NAMES)} INTO NAME signal_name VALUE value)
WHERE value IS NOT NULL"""

# Per-date breadth of the clean bars.
MARKET_BREADTH_SQL = SIGNALS_SQL_BASE + """
SELECT date, count(*) AS tickers_observed,
  avg(above_slow_ma::DOUBLE) AS pct_above_slow_ma,
  avg((return_21d > 0)::DOUBLE) AS pct_positive_21d,
  avg(volume_spike::DOUBLE) AS pct_volume_spike
FROM sig GROUP BY date"""


def _run_store(spark: SparkSession, tables_dir: str, purpose: str) -> TableStore:
    return TableStore.for_run(spark, tables_dir, purpose)


def return_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = stored_clean_bars(spark, tables_dir)
    return M.return_fact(bars, table(spark, tables_dir, "benchmark_map"))


def return_fact_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the wide return mart and store it keyed on (date, ticker), partitioned by month."""
    out = _run_store(spark, tables_dir, "return-fact")
    H.merge_incremental(spark, out.path("fct_returns"), H.add_month(return_fact(spark, tables_dir)),
                        ("date", "ticker"), full_refresh=True, balanced=True)
    return H.read_fact(spark, out.path("fct_returns"), RETURN_FACT_COLUMNS)


def wide_signal_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All published signals as doubles, one row per bar."""
    return M.wide_signals(full_signal_frame(spark, tables_dir))


def signal_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.signal_fact(wide_signal_table(spark, tables_dir))


def signal_fact_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the long signal fact keyed on (date, ticker, signal_name), partitioned by month."""
    out = _run_store(spark, tables_dir, "signal-fact")
    wide = H.add_month(wide_signal_table(spark, tables_dir))
    H.merge_incremental(spark, out.path("fct_daily_signals"), M.signal_fact(wide, keep=(H.MONTH,)),
                        ("date", "ticker", "signal_name"), full_refresh=True, balanced=True)
    return H.read_fact(spark, out.path("fct_daily_signals"),
                       ("date", "ticker", "signal_name", "value"))


def breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.market_breadth(per_ticker_signals(clean_bars(spark, tables_dir), percentile=False))


def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-date breadth, written as a fully rebuilt table."""
    out = _run_store(spark, tables_dir, "breadth")
    write_table(breadth(spark, tables_dir), out.path("fct_market_breadth"), "overwrite")
    return spark.read.parquet(out.path("fct_market_breadth")).select(
        "date", "tickers_observed", "pct_above_slow_ma", "pct_positive_21d", "pct_volume_spike")


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.replay_snapshot(table(spark, tables_dir, "raw_tickers"))


def ticker_history_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the metadata log into SCD2 intervals and store the snapshot table."""
    out = _run_store(spark, tables_dir, "snapshot")
    write_table(snapshot(spark, tables_dir), out.path("tickers_snapshot"), "overwrite")
    return spark.read.parquet(out.path("tickers_snapshot")).select(*H.SNAPSHOT_COLUMNS)


def dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.ticker_dimension(snapshot(spark, tables_dir), table(spark, tables_dir, "benchmark_map"))


def ticker_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live snapshot rows with their benchmark, written as a fully rebuilt table."""
    out = _run_store(spark, tables_dir, "dimension")
    write_table(dimension(spark, tables_dir), out.path("dim_tickers"), "overwrite")
    return spark.read.parquet(out.path("dim_tickers")).select(
        "ticker", "name", "sector", "industry", "asset_type", "groups", "benchmark")


def sector_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breadth per date and sector of the ticker dimension."""
    frame = per_ticker_signals(clean_bars(spark, tables_dir), percentile=False)
    return M.sector_breadth(frame, dimension(spark, tables_dir))


def current_ticker_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest metadata version per ticker, without the loader's benchmark."""
    return current_tickers(table(spark, tables_dir, "raw_tickers"))


def benchmark_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark of every priced ticker: its mapping, else the broad-market fallback."""
    priced = table(spark, tables_dir, "raw_prices").select("ticker").distinct()
    return U.with_benchmark(priced, table(spark, tables_dir, "benchmark_map")).select(
        "ticker", "benchmark")


def effective_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.overlay(table(spark, tables_dir, "universe_groups"))


def universe_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base groups with local groups replacing same-named ones whole."""
    return effective_groups(spark, tables_dir)


def universe_ticker_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sorted tickers of the effective universe."""
    return U.all_tickers(effective_groups(spark, tables_dir))


def ticker_group_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted effective group names of every known ticker."""
    known = table(spark, tables_dir, "raw_tickers").select("ticker")
    return U.ticker_groups(effective_groups(spark, tables_dir), known)


def group_momentum_leaders(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` 21-bar returns among each effective group's members per date."""
    from barlake.operators.audits import group_leaders
    from barlake.operators.signals import SignalParams, returns

    rets = returns(clean_bars(spark, tables_dir), SignalParams(horizons=(21,)))
    return group_leaders(rets, U.memberships(effective_groups(spark, tables_dir)), k)


def corporate_action_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dividends and splits recorded in the clean bars."""
    bars = clean_bars(spark, tables_dir)
    return (bars.filter((F.col("dividend") > 0) | (F.col("split_ratio") != 1.0))
            .select("date", "ticker", "close", "dividend", "split_ratio",
                    F.try_divide("dividend", "close").alias("dividend_yield")))


# Newest metadata version per ticker, benchmark dropped.
CURRENT_TICKER_METADATA_SQL = """
SELECT ticker, name, sector, industry, asset_type, groups, _source, _loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY _loaded_at DESC, _source DESC) AS rn
  FROM raw_tickers) WHERE rn = 1"""

_OVERLAY_SQL = """
SELECT group_name, description, tickers FROM (
  SELECT *, row_number() OVER (PARTITION BY group_name
                               ORDER BY CASE WHEN layer = 'local' THEN 0 ELSE 1 END) AS rn
  FROM universe_groups WHERE layer IN ('base', 'local')) WHERE rn = 1"""

# Effective groups: local rows replace base rows of the same name.
UNIVERSE_OVERLAY_SQL = _OVERLAY_SQL

# Distinct sorted tickers of the effective groups.
UNIVERSE_TICKER_LIST_SQL = f"""
SELECT DISTINCT t AS ticker FROM ({_OVERLAY_SQL}) g, unnest(g.tickers) u(t)
WHERE t IS NOT NULL ORDER BY ticker"""

# Sorted effective group names of every known ticker.
TICKER_GROUP_LISTS_SQL = f"""
WITH g AS ({_OVERLAY_SQL}),
m AS (SELECT DISTINCT group_name, t AS ticker FROM g, unnest(g.tickers) u(t) WHERE t IS NOT NULL),
k AS (SELECT ticker FROM m UNION SELECT ticker FROM raw_tickers)
SELECT k.ticker, coalesce(list_sort(list(m.group_name) FILTER (WHERE m.group_name IS NOT NULL)),
                          []::VARCHAR[]) AS groups
FROM k LEFT JOIN m ON m.ticker = k.ticker GROUP BY k.ticker"""

# Benchmark of every priced ticker.
BENCHMARK_ASSIGNMENT_SQL = """
SELECT p.ticker, coalesce(m.benchmark, 'BRDX') AS benchmark
FROM (SELECT DISTINCT ticker FROM raw_prices) p LEFT JOIN benchmark_map m ON m.ticker = p.ticker"""

# Dividends and splits of the clean bars.
CORPORATE_ACTION_CALENDAR_SQL = f"""
SELECT date, ticker, close, dividend, split_ratio, dividend / nullif(close, 0) AS dividend_yield
FROM ({CLEAN_DAILY_PRICES_SQL}) WHERE dividend > 0 OR split_ratio <> 1.0"""

# Top five 21-bar returns among each effective group's members per date.
GROUP_MOMENTUM_LEADERS_SQL = SIGNALS_SQL_BASE + f""",
g AS ({_OVERLAY_SQL}),
m AS (SELECT DISTINCT group_name, t AS ticker FROM g, unnest(g.tickers) u(t) WHERE t IS NOT NULL)
SELECT date, group_name, position::INTEGER AS position, ticker, return_21d FROM (
  SELECT s.date, m.group_name, s.ticker, s.return_21d,
         row_number() OVER (PARTITION BY s.date, m.group_name
                            ORDER BY s.return_21d DESC, s.ticker ASC) AS position
  FROM sig s JOIN m ON m.ticker = s.ticker WHERE s.return_21d IS NOT NULL) WHERE position <= 5"""


_SNAPSHOT_SQL = """
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, _loaded_at
      ORDER BY _source DESC, name DESC NULLS LAST, sector DESC NULLS LAST,
               industry DESC NULLS LAST, asset_type DESC NULLS LAST) AS rn
    FROM raw_tickers) WHERE rn = 1),
c AS (
  SELECT *, list_sort(coalesce(groups, []::VARCHAR[])) AS sg,
    lag(name) OVER w AS pn, lag(sector) OVER w AS ps, lag(industry) OVER w AS pi,
    lag(asset_type) OVER w AS pa, lag(list_sort(coalesce(groups, []::VARCHAR[]))) OVER w AS pg,
    row_number() OVER w AS r
  FROM v WINDOW w AS (PARTITION BY ticker ORDER BY _loaded_at)),
o AS (
  SELECT * FROM c WHERE r = 1 OR name IS DISTINCT FROM pn OR sector IS DISTINCT FROM ps
    OR industry IS DISTINCT FROM pi OR asset_type IS DISTINCT FROM pa OR sg IS DISTINCT FROM pg)
SELECT ticker, name, sector, industry, asset_type, groups, _loaded_at AS valid_from,
       lead(_loaded_at) OVER (PARTITION BY ticker ORDER BY _loaded_at) AS valid_to
FROM o"""

# SCD2 intervals replayed from the metadata log.
TICKER_HISTORY_SNAPSHOT_SQL = _SNAPSHOT_SQL

# Live intervals with their mapped benchmark.
TICKER_DIMENSION_SQL = f"""
SELECT s.ticker, s.name, s.sector, s.industry, s.asset_type, s.groups,
       coalesce(m.benchmark, 'BRDX') AS benchmark
FROM ({_SNAPSHOT_SQL}) s LEFT JOIN benchmark_map m ON m.ticker = s.ticker
WHERE s.valid_to IS NULL"""

# Breadth per date and sector of the dimension's tickers.
SECTOR_BREADTH_SQL = SIGNALS_SQL_BASE + f"""
SELECT s.date, d.sector, count(*) AS tickers_observed,
  avg(s.above_slow_ma::DOUBLE) AS pct_above_slow_ma,
  avg((s.return_21d > 0)::DOUBLE) AS pct_positive_21d
FROM sig s JOIN ({TICKER_DIMENSION_SQL}) d ON d.ticker = s.ticker
GROUP BY s.date, d.sector"""
