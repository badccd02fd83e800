"""Data-quality jobs and the full data test suite."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import audits as A
from barlake.operators import quality as Q
from barlake.operators.marts import SIGNAL_NAMES, market_breadth, signal_frame, wide_signals
from barlake.operators.marts import signal_fact as long_signals
from barlake.operators.signals import DEFAULT
from barlake.plans import marts as PM
from barlake.plans.inputs import SIGNAL_INPUTS, clean_bars, stored_clean_bars, table
from barlake.plans.prices import CLEAN_DAILY_PRICES_SQL

TODAY = dt.date(2026, 12, 31)
NOW = dt.datetime(2027, 1, 1, 0, 0, 0)

# Asset types a dimension row may carry.
ASSET_TYPES = ("stock", "etf", "index", "mutualfund", "unknown")


def missing_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw versions whose close or adjusted close is NULL or NaN, one row per column."""
    return Q.missing_prices(table(spark, tables_dir, "raw_prices"))


def duplicate_bar_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar identities stored more than once, with their distinct value tuples."""
    return A.duplicate_bar_versions(table(spark, tables_dir, "raw_prices"))


def restatement_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars restated by the same source with differing values."""
    return A.restatement_audit(table(spark, tables_dir, "raw_prices"))


def source_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose two vendor feeds' newest closes disagree."""
    return A.source_disagreement(table(spark, tables_dir, "raw_prices"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, late daily bars and the worst delay in days."""
    return A.late_arrivals(table(spark, tables_dir, "raw_prices"))


def load_failure_by_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers named in partial loader runs, how often and when last."""
    return A.load_failures(table(spark, tables_dir, "load_log"))


SIGNAL_RANGES = (("realized_vol", 0.0, None), ("volume_ratio", 0.0, None), ("rsi", 0.0, 100.0),
                 ("momentum_rank_5d", 0.0, 1.0), ("momentum_rank_21d", 0.0, 1.0),
                 ("momentum_rank_63d", 0.0, 1.0), ("momentum_rank_252d", 0.0, 1.0),
                 ("vol_percentile", 0.0, 1.0))
BREADTH_RANGES = (("pct_above_slow_ma", 0.0, 1.0), ("pct_positive_21d", 0.0, 1.0),
                  ("pct_volume_spike", 0.0, 1.0))


def signal_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, signal and breadth values outside their allowed ranges."""
    bars = stored_clean_bars(spark, tables_dir)
    frame = signal_frame(bars, table(spark, tables_dir, "benchmark_map"))
    return (Q.out_of_range(bars, "prices", (("volume", 0.0, None),))
            .unionByName(Q.out_of_range(wide_signals(frame), "signals", SIGNAL_RANGES))
            .unionByName(Q.out_of_range(market_breadth(frame), "breadth", BREADTH_RANGES,
                                        ticker=False)))


def asset_type_values_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension rows with an asset type outside the accepted set."""
    return Q.check_values(PM.dimension(spark, tables_dir), "asset_type", ASSET_TYPES).select(
        "ticker", "asset_type")


def _orphans(child: DataFrame, column: str, dim: DataFrame, relation: str) -> DataFrame:
    bad = Q.check_relationship(child.select(F.col(column).alias("__v")), "__v", dim, "ticker")
    return bad.groupBy("__v").agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit(relation).alias("relation"), F.col("__v").alias("value"), "row_count")


def orphan_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact tickers and dimension benchmarks without a dimension row."""
    dim = PM.dimension(spark, tables_dir)
    bars = clean_bars(spark, tables_dir)
    return (_orphans(bars, "ticker", dim, "price_fact")
            .unionByName(_orphans(bars, "ticker", dim, "return_fact"))
            .unionByName(_orphans(PM.signal_fact(spark, tables_dir), "ticker", dim, "signal_fact"))
            .unionByName(_orphans(dim, "benchmark", dim, "dimension_benchmark")))


def price_freshness(spark: SparkSession, tables_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Age of the newest load stamp and its pass / warn / error status."""
    return Q.freshness(table(spark, tables_dir, "raw_prices"), now)


def negative_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars with a negative price or volume."""
    return Q.negative_prices(clean_bars(spark, tables_dir))


def future_dated_rows(spark: SparkSession, tables_dir: str, today: dt.date = TODAY) -> DataFrame:
    """Raw rows and price-fact rows dated after ``today``."""
    return Q.future_dated({"raw_prices": table(spark, tables_dir, "raw_prices"),
                           "price_fact": clean_bars(spark, tables_dir)}, today)


def trading_gaps(spark: SparkSession, tables_dir: str, max_days: int = 5) -> DataFrame:
    """Consecutive clean bars of a ticker more than ``max_days`` apart."""
    return Q.trading_gaps(clean_bars(spark, tables_dir), max_days)


# The data test suite as specs: (name, relation, kind, argument).  Kinds:
# not_null(column), range((column, lo, hi)), values((column, allowed)),
# unique(columns), relationship((column, parent relation, parent key)),
# negative (any negative price or volume), future (dated after today),
# gaps (bars more than five days apart).
SUITE = (
    ("stg_prices_unique_date_ticker", "prices", "unique", ("date", "ticker")),
    ("stg_prices_not_null_date", "prices", "not_null", "date"),
    ("stg_prices_not_null_ticker", "prices", "not_null", "ticker"),
    ("stg_prices_not_null_close", "prices", "not_null", "close"),
    ("stg_prices_not_null_adj_close", "prices", "not_null", "adj_close"),
    ("stg_prices_volume_at_least_0", "prices", "range", ("volume", 0.0, None)),
    ("stg_tickers_unique_ticker", "tickers", "unique", ("ticker",)),
    ("stg_tickers_not_null_ticker", "tickers", "not_null", "ticker"),
    ("returns_unique_date_ticker", "frame", "unique", ("date", "ticker")),
    ("returns_not_null_date", "frame", "not_null", "date"),
    ("returns_not_null_ticker", "frame", "not_null", "ticker"),
    ("returns_momentum_rank_21d_0_1", "frame", "range", ("momentum_rank_21d", 0.0, 1.0)),
    ("moving_averages_unique_date_ticker", "frame", "unique", ("date", "ticker")),
    ("rsi_0_100", "frame", "range", ("rsi", 0.0, 100.0)),
    ("realized_vol_at_least_0", "frame", "range", ("realized_vol", 0.0, None)),
    ("vol_percentile_0_1", "frame", "range", ("vol_percentile", 0.0, 1.0)),
    ("volume_ratio_at_least_0", "frame", "range", ("volume_ratio", 0.0, None)),
    ("relative_strength_not_null_benchmark", "frame", "not_null", "benchmark"),
    ("dim_tickers_unique_ticker", "dimension", "unique", ("ticker",)),
    ("dim_tickers_not_null_ticker", "dimension", "not_null", "ticker"),
    ("dim_tickers_accepted_asset_type", "dimension", "values", ("asset_type", ASSET_TYPES)),
    ("dim_tickers_not_null_benchmark", "dimension", "not_null", "benchmark"),
    ("dim_tickers_benchmark_in_dimension", "dimension", "relationship",
     ("benchmark", "dimension", "ticker")),
    ("fct_daily_prices_unique_date_ticker", "price_fact", "unique", ("date", "ticker")),
    ("fct_daily_prices_not_null_date", "price_fact", "not_null", "date"),
    ("fct_daily_prices_not_null_ticker", "price_fact", "not_null", "ticker"),
    ("fct_daily_prices_ticker_in_dimension", "price_fact", "relationship",
     ("ticker", "dimension", "ticker")),
    ("fct_daily_prices_not_null_adj_close", "price_fact", "not_null", "adj_close"),
    ("fct_returns_unique_date_ticker", "return_fact", "unique", ("date", "ticker")),
    ("fct_returns_ticker_in_dimension", "return_fact", "relationship", ("ticker", "dimension", "ticker")),
    ("fct_daily_signals_unique_key", "signal_fact", "unique", ("date", "ticker", "signal_name")),
    ("fct_daily_signals_ticker_in_dimension", "signal_fact", "relationship",
     ("ticker", "dimension", "ticker")),
    ("fct_daily_signals_not_null_signal_name", "signal_fact", "not_null", "signal_name"),
    ("fct_daily_signals_accepted_signal_name", "signal_fact", "values", ("signal_name", SIGNAL_NAMES)),
    ("fct_daily_signals_not_null_value", "signal_fact", "not_null", "value"),
    ("fct_market_breadth_unique_date", "breadth", "unique", ("date",)),
    ("fct_market_breadth_not_null_date", "breadth", "not_null", "date"),
    ("fct_market_breadth_pct_above_slow_ma_0_1", "breadth", "range", ("pct_above_slow_ma", 0.0, 1.0)),
    ("benchmark_map_unique_ticker", "benchmark_map", "unique", ("ticker",)),
    ("benchmark_map_not_null_ticker", "benchmark_map", "not_null", "ticker"),
    ("benchmark_map_not_null_benchmark", "benchmark_map", "not_null", "benchmark"),
    ("assert_no_negative_prices", "price_fact", "negative", None),
    ("assert_no_future_dated_rows", "raw+price_fact", "future", None),
    ("assert_trading_calendar_gaps", "price_fact", "gaps", None),
)

ROW_KINDS = ("not_null", "range", "values", "negative", "future")


def _row_predicate(kind: str, arg, today: dt.date):
    if kind == "not_null":
        return F.col(arg).isNull()
    if kind == "range":
        c, lo, hi = arg
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (F.col(c) < F.lit(lo))
        if hi is not None:
            bad = bad | (F.col(c) > F.lit(hi))
        return F.coalesce(bad, F.lit(False))
    if kind == "values":
        c, allowed = arg
        return F.col(c).isNotNull() & ~F.col(c).isin(list(allowed))
    if kind == "negative":
        cond = F.lit(False)
        for c in ("open", "high", "low", "close", "adj_close", "volume"):
            cond = cond | F.coalesce(F.col(c) < 0, F.lit(False))
        return cond
    if kind == "future":
        return F.col("date") > F.lit(today)
    raise ValueError(kind)


def failing_rows(relations: dict[str, DataFrame], spec, today: dt.date = TODAY) -> DataFrame:
    """The offending rows of one test, for inspection."""
    name, rel, kind, arg = spec
    if kind == "future":
        return Q.future_dated({"raw_prices": relations["raw"], "price_fact": relations["price_fact"]}, today)
    df = relations[rel]
    if kind in ROW_KINDS:
        return df.filter(_row_predicate(kind, arg, today))
    if kind == "unique" and "signal_name" in arg:
        return Q.check_unique_listed(df, list(arg), "signal_name", SIGNAL_NAMES)
    if kind == "unique":
        return Q.check_unique(df, list(arg))
    if kind == "relationship":
        col, parent, key = arg
        return Q.check_relationship(df, col, relations[parent], key)
    if kind == "gaps":
        return Q.trading_gaps(df)
    raise ValueError(kind)


def suite_report(relations: dict[str, DataFrame], today: dt.date = TODAY) -> DataFrame:
    """``(test_name, failing_rows, status)`` for every test of ``SUITE``.

    Row-level tests of one relation are counted together in a single
    aggregation (one scan per relation); key, relationship and gap tests
    run as their own grouped counts.  Everything is one union, so Spark
    schedules it as one job.
    """
    parts = []
    by_rel: dict[str, list] = {}
    for spec in SUITE:
        name, rel, kind, arg = spec
        if kind == "future":
            by_rel.setdefault("raw", []).append((name, _row_predicate(kind, arg, today)))
            by_rel.setdefault("price_fact", []).append((name, _row_predicate(kind, arg, today)))
        elif kind in ROW_KINDS:
            by_rel.setdefault(rel, []).append((name, _row_predicate(kind, arg, today)))
        else:
            counted = failing_rows(relations, spec, today).agg(
                F.count(F.lit(1)).cast("long").alias("failing_rows"))
            parts.append(counted.select(F.lit(name).alias("test_name"), "failing_rows"))
    for rel, preds in by_rel.items():
        names = sorted({n for n, _ in preds})
        aggs = [F.count(F.when(F.greatest(*[p for n2, p in preds if n2 == n], F.lit(False)), F.lit(1)))
                .cast("long").alias(n) for n in names]
        wide = relations[rel].agg(*aggs)
        parts.append(wide.unpivot([], names, "test_name", "failing_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    summed = out.groupBy("test_name").agg(F.sum("failing_rows").cast("long").alias("failing_rows"))
    return summed.select("test_name", "failing_rows",
                         F.when(F.col("failing_rows") == 0, F.lit("pass")).otherwise(F.lit("fail"))
                         .alias("status"))


def data_test_suite_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All forty-four data tests over a fresh build, failing rows per test."""
    from barlake.operators.staging import current_tickers

    from barlake.sources.store import TableStore

    out = TableStore.for_run(spark, tables_dir, "data-tests")
    # Several tests and the frame read the clean bars, so they are picked from the log once.
    clean_bars(spark, tables_dir).write.parquet(out.path("_clean_bars"))
    prices = spark.read.parquet(out.path("_clean_bars"))
    frame = signal_frame(prices.select(*SIGNAL_INPUTS), table(spark, tables_dir, "benchmark_map"))
    frame.write.parquet(out.path("_staged_signal_frame"))
    frame = spark.read.parquet(out.path("_staged_signal_frame"))
    relations = {
        "prices": prices, "price_fact": prices,
        "tickers": current_tickers(table(spark, tables_dir, "raw_tickers")),
        "frame": frame, "return_fact": frame,
        "dimension": PM.dimension(spark, tables_dir),
        "signal_fact": long_signals(wide_signals(frame, DEFAULT)),
        "breadth": market_breadth(frame),
        "benchmark_map": table(spark, tables_dir, "benchmark_map"),
        "raw": table(spark, tables_dir, "raw_prices"),
    }
    return suite_report(relations)


_VALUES = "open, high, low, close, adj_close, volume, dividend, split_ratio"

# Raw versions missing close or adjusted close, one row per missing column.
MISSING_PRICE_ROWS_SQL = """
SELECT date, ticker, _source, _loaded_at, 'close' AS column_name FROM raw_prices
WHERE close IS NULL OR isnan(close)
UNION ALL
SELECT date, ticker, _source, _loaded_at, 'adj_close' FROM raw_prices
WHERE adj_close IS NULL OR isnan(adj_close)"""

# Identities stored more than once and their distinct value tuples.
DUPLICATE_BAR_VERSIONS_SQL = f"""
SELECT date, ticker, _source, _loaded_at, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_values
FROM (SELECT date, ticker, _source, _loaded_at, {_VALUES}, count(*) AS n FROM raw_prices
      GROUP BY ALL) GROUP BY date, ticker, _source, _loaded_at HAVING sum(n) > 1"""

# Bars restated by one source with differing values.
RESTATEMENT_AUDIT_SQL = f"""
SELECT date, ticker, _source, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_values,
       min(f) AS first_loaded_at, max(l) AS last_loaded_at
FROM (SELECT date, ticker, _source, {_VALUES}, count(*) AS n, min(_loaded_at) AS f,
             max(_loaded_at) AS l FROM raw_prices GROUP BY ALL)
GROUP BY date, ticker, _source HAVING count(*) >= 2"""

# Newest closes of the two vendor feeds that disagree.
SOURCE_DISAGREEMENT_SQL = """
WITH f AS (
  SELECT date, ticker, _source, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    row_number() OVER (PARTITION BY date, ticker, _source
      ORDER BY _loaded_at DESC, CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST) AS rn
  FROM raw_prices WHERE _source IN ('feed_alpha', 'feed_beta'))
SELECT a.date, a.ticker, a.close AS close_alpha, b.close AS close_beta, b.close - a.close AS close_diff
FROM f a JOIN f b ON a.date = b.date AND a.ticker = b.ticker
WHERE a._source = 'feed_alpha' AND b._source = 'feed_beta' AND a.rn = 1 AND b.rn = 1
  AND a.close IS DISTINCT FROM b.close"""

# Late daily bars per ticker.
LATE_ARRIVAL_REPORT_SQL = """
SELECT ticker, count(*)::BIGINT AS late_rows, max(lag)::INTEGER AS max_lag_days FROM (
  SELECT ticker, date_diff('day', date, CAST(_loaded_at AS DATE)) AS lag FROM raw_prices)
WHERE lag BETWEEN 2 AND 60 GROUP BY ticker"""

# Tickers named by partial runs (message checked separately: any latest run's may stand).
LOAD_FAILURE_BY_TICKER_SQL = """
WITH parts AS (
  SELECT load_id, started_at, unnest(string_split(error_message, '; ')) AS part
  FROM load_log WHERE status = 'partial'),
named AS (
  SELECT load_id, started_at,
    CASE WHEN strpos(part, ': ') > 0 THEN part[1:strpos(part, ': ') - 1] ELSE part END AS ticker,
    CASE WHEN strpos(part, ': ') > 0 THEN part[strpos(part, ': ') + 2:] END AS message
  FROM parts)
SELECT ticker, count(DISTINCT load_id)::BIGINT AS failures, max(started_at) AS last_failed_at,
       arg_max(message, started_at) AS last_message
FROM named GROUP BY ticker"""

# Clean bars with a negative price or volume.
NEGATIVE_PRICE_ROWS_SQL = f"""
SELECT date, ticker, open, high, low, close, adj_close, volume FROM ({CLEAN_DAILY_PRICES_SQL})
WHERE open < 0 OR high < 0 OR low < 0 OR close < 0 OR adj_close < 0 OR volume < 0"""

# Raw and fact rows dated after 2026-12-31.
FUTURE_DATED_ROWS_SQL = f"""
SELECT 'raw_prices' AS relation, date, ticker, _source, _loaded_at FROM raw_prices
WHERE date > DATE '2026-12-31'
UNION ALL
SELECT 'price_fact', date, ticker, _source, _loaded_at FROM ({CLEAN_DAILY_PRICES_SQL})
WHERE date > DATE '2026-12-31'"""

# Consecutive clean bars more than five days apart.
TRADING_GAPS_SQL = f"""
SELECT ticker, prev_date, date, gap_days::INTEGER AS gap_days FROM (
  SELECT ticker, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date, date,
    date_diff('day', lag(date) OVER (PARTITION BY ticker ORDER BY date), date) AS gap_days
  FROM ({CLEAN_DAILY_PRICES_SQL})) WHERE gap_days > 5"""

# Age of the newest load stamp at 2027-01-01 00:00.
PRICE_FRESHNESS_SQL = """
SELECT newest_loaded_at, age_hours,
  CASE WHEN age_hours > 72 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT max(_loaded_at) AS newest_loaded_at,
        date_diff('microsecond', max(_loaded_at), TIMESTAMP '2027-01-01 00:00:00') / 3.6e9 AS age_hours
      FROM raw_prices)"""


def price_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: span, bar count, longest gap and weekday coverage of the clean bars."""
    return A.price_coverage(clean_bars(spark, tables_dir))


def benchmark_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per benchmark: mapped bars on dates the benchmark itself has no bar."""
    from barlake.operators.marts import benchmark_tickers
    from barlake.operators.universe import with_benchmark

    bars = clean_bars(spark, tables_dir)
    bmap = table(spark, tables_dir, "benchmark_map")
    return A.benchmark_gaps(bars, with_benchmark(bars.select("date", "ticker"), bmap),
                            benchmark_tickers(bmap))


_WEEKDAYS_BEFORE = """(floor(date_diff('day', DATE '1970-01-05', {d}) / 7)::BIGINT * 5
  + least(((date_diff('day', DATE '1970-01-05', {d}) % 7) + 7) % 7, 5))"""

# Span, bar count, longest gap and weekday coverage per ticker.
PRICE_COVERAGE_SQL = f"""
WITH g AS (
  SELECT ticker, date, date_diff('day', lag(date) OVER (PARTITION BY ticker ORDER BY date), date) AS gap
  FROM ({CLEAN_DAILY_PRICES_SQL})),
p AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*)::BIGINT AS bars,
             max(gap)::INTEGER AS max_gap_days, count(*) FILTER (isodow(date) < 6) AS weekdays
      FROM g GROUP BY ticker)
SELECT ticker, first_date, last_date, bars, max_gap_days,
  weekdays::DOUBLE / nullif({_WEEKDAYS_BEFORE.format(d="(last_date + INTERVAL 1 DAY)::DATE")}
                        - {_WEEKDAYS_BEFORE.format(d="first_date")}, 0) AS weekday_share
FROM p"""

# Mapped bars on dates their benchmark has no bar.
BENCHMARK_GAPS_SQL = f"""
WITH b AS (SELECT date, ticker FROM ({CLEAN_DAILY_PRICES_SQL})),
m AS (SELECT b.date, b.ticker, coalesce(bm.benchmark, 'BRDX') AS benchmark
      FROM b LEFT JOIN benchmark_map bm ON bm.ticker = b.ticker)
SELECT benchmark, count(*)::BIGINT AS bars_affected, count(DISTINCT date)::BIGINT AS dates_missing,
       count(DISTINCT ticker)::BIGINT AS tickers_affected, min(date) AS first_missing,
       max(date) AS last_missing
FROM m WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.date = m.date AND b.ticker = m.benchmark)
GROUP BY benchmark"""


def _dimension_sql() -> str:
    from barlake.plans.marts import TICKER_DIMENSION_SQL

    return TICKER_DIMENSION_SQL


# Dimension rows with an asset type outside the accepted set.
ASSET_TYPE_VALUES_CHECK_SQL = f"""
SELECT ticker, asset_type FROM ({_dimension_sql()})
WHERE asset_type IS NOT NULL AND asset_type NOT IN ('stock', 'etf', 'index', 'mutualfund', 'unknown')"""


def _orphan_sql(relation: str, child: str, column: str) -> str:
    return f"""
SELECT '{relation}' AS relation, {column} AS value, count(*)::BIGINT AS row_count FROM ({child}) c
WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT ticker FROM dim) GROUP BY {column}"""


def _orphan_reference_sql() -> str:
    from barlake.plans.marts import SIGNAL_FACT_BUILD_SQL

    clean = CLEAN_DAILY_PRICES_SQL
    return f"""
WITH dim AS ({_dimension_sql()})
{_orphan_sql('price_fact', clean, 'ticker')}
UNION ALL {_orphan_sql('return_fact', clean, 'ticker')}
UNION ALL {_orphan_sql('signal_fact', SIGNAL_FACT_BUILD_SQL, 'ticker')}
UNION ALL {_orphan_sql('dimension_benchmark', 'SELECT * FROM dim', 'benchmark')}"""


# Fact tickers and dimension benchmarks without a dimension row.
ORPHAN_REFERENCE_CHECK_SQL = _orphan_reference_sql()


def _signal_range_sql() -> str:
    from barlake.plans.signals import SIGNALS_SQL_BASE

    checks = [(c, lo, hi) for c, lo, hi in SIGNAL_RANGES]
    sig_parts = []
    for c, lo, hi in checks:
        cond = " OR ".join(x for x in (f"{c} < {lo}" if lo is not None else "",
                                       f"{c} > {hi}" if hi is not None else "") if x)
        sig_parts.append(f"SELECT 'signals' AS relation, date, ticker, '{c}' AS column_name, "
                         f"{c}::DOUBLE AS value FROM sig WHERE {cond}")
    br_parts = [f"SELECT 'breadth', date, NULL, '{c}', {c} FROM b WHERE {c} < 0 OR {c} > 1"
                for c, _, _ in BREADTH_RANGES]
    return SIGNALS_SQL_BASE + f""",
b AS (SELECT date, avg(above_slow_ma::DOUBLE) AS pct_above_slow_ma,
        avg((return_21d > 0)::DOUBLE) AS pct_positive_21d, avg(volume_spike::DOUBLE) AS pct_volume_spike
      FROM sig GROUP BY date)
SELECT 'prices' AS relation, date, ticker, 'volume' AS column_name, volume::DOUBLE AS value
FROM clean WHERE volume < 0
UNION ALL {" UNION ALL ".join(sig_parts)}
UNION ALL {" UNION ALL ".join(br_parts)}"""


# Volume, signal and breadth values outside their ranges.
SIGNAL_RANGE_CHECK_SQL = _signal_range_sql()
