"""Jobs on what was published at the time, and on what later loads have changed in it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import digest as D
from barlake.operators.backtest import published_returns
from barlake.operators.history import replace_keys
from barlake.operators.marts import market_breadth, signal_frame, wide_signals
from barlake.operators.refresh import compared_returns
from barlake.operators.signals import by_date
from barlake.operators.staging import as_known_at, clean_prices
from barlake.operators.universe import DEFAULT_BENCHMARK
from barlake.plans.digest import flags_sql, screen
from barlake.plans.inputs import table
from barlake.plans.marts import RETURN_FACT_COLUMNS
from barlake.plans.prices import LATEST_PRICE_VERSION_SQL
from barlake.plans.transform import PRIOR_AS_OF, signal_fact_sql, stored_bars
from barlake.sources.store import TableStore
from barlake.sources.tables import partitions_for, shuffles_sized_for


def as_published_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The return mart as each day's run would have published it that evening."""
    out = TableStore.for_run(spark, tables_dir, "published-returns")
    published_returns(out.read("raw_prices")).write.parquet(out.path("returns"))
    returns = spark.read.parquet(out.path("returns"))
    return compared_returns(returns, out.read("benchmark_map")).select(*RETURN_FACT_COLUMNS)


def correct_digests(store: TableStore, published: DataFrame, current: DataFrame) -> DataFrame:
    """Replace the stored documents of dates whose digest no longer holds; returns what changed in them.

    Both inputs are wide signals; of the published ones those of each date's top tickers are enough.
    Documents of all other dates stay as they are.
    """
    news = store.read("news_feed")
    screen(current, news).write.parquet(store.path("current_digest_rows"))
    rows = store.spark.read.parquet(store.path("current_digest_rows"))
    old = D.top_flagged(D.flag_tickers(published))
    D.changed_digests(old, rows).write.parquet(store.path("digest_corrections"))
    changed = store.spark.read.parquet(store.path("digest_corrections"))
    dates = changed.select("date").distinct()
    breadth = D.breadth_context(market_breadth(current.join(dates, "date", "left_semi")), dates)
    documents = D.render_digests(rows.join(dates, "date", "left_semi"), breadth, dates)
    replace_keys(store.spark, store.path("digest_documents"), documents, ("date",))
    return changed


def digest_corrections(spark: SparkSession, tables_dir: str, as_of: dt.datetime = PRIOR_AS_OF) -> DataFrame:
    """Publish the digests known at ``as_of``, then correct those that later loads have changed."""
    store = TableStore.for_run(spark, tables_dir, "digest-corrections")
    raw, benchmarks = store.read("raw_prices"), store.read("benchmark_map")

    def staged(log: DataFrame, name: str) -> DataFrame:
        dealt = by_date(log.filter(F.col("date") <= F.lit(as_of.date())), partitions_for(log))
        frame = signal_frame(stored_bars(store, clean_prices(dealt), name), benchmarks)
        # Without the signals that no digest reads, most of the ranks and their sorts fall away.
        wide_signals(frame, names=D.SIGNALS_READ).write.parquet(store.path(f"{name}_signals"))
        return spark.read.parquet(store.path(f"{name}_signals"))

    with shuffles_sized_for(raw):
        published, current = staged(as_known_at(raw, as_of), "published"), staged(raw, "current")
        screen(published, store.read("news_feed")).write.parquet(store.path("published_digest_rows"))
        rows = spark.read.parquet(store.path("published_digest_rows"))
        dates = published.select("date").distinct()
        documents = D.render_digests(rows, D.breadth_context(market_breadth(published), dates), dates)
        replace_keys(spark, store.path("digest_documents"), documents, ("date",))
        return correct_digests(store, rows.select(*published.columns), current)


_RETURNS = ", ".join(
    f"adj_close / nullif(lag(adj_close, {h}) OVER w, 0) - 1 AS return_{h}d" for h in (1, 5, 21, 63, 252))
_RANKS = ", ".join(
    f"""CASE WHEN return_{h}d IS NULL THEN NULL WHEN count(return_{h}d) OVER (PARTITION BY date) = 1 THEN 0.0
  ELSE (rank() OVER (PARTITION BY date ORDER BY return_{h}d NULLS LAST) - 1)::DOUBLE
       / (count(return_{h}d) OVER (PARTITION BY date) - 1) END AS momentum_rank_{h}d""" for h in (5, 21, 63, 252))

# For every day the newest versions loaded by its end, and the return mart's rows of that day from them.
AS_PUBLISHED_RETURNS_SQL = f"""
WITH versions AS (
  SELECT d.day, r.* FROM (SELECT DISTINCT date AS day FROM raw_prices) d
  JOIN raw_prices r ON r.date <= d.day AND r._loaded_at < d.day + INTERVAL 1 DAY),
known AS ({LATEST_PRICE_VERSION_SQL.format(source="versions").replace("PARTITION BY date", "PARTITION BY day, date")}),
r AS (
  SELECT day, date, ticker, {_RETURNS} FROM known
  WHERE close IS NOT NULL AND NOT isnan(close) AND adj_close IS NOT NULL AND NOT isnan(adj_close)
  WINDOW w AS (PARTITION BY day, ticker ORDER BY date)),
own AS (SELECT * EXCLUDE (day) FROM r WHERE date = day),
ranked AS (SELECT o.*, {_RANKS}, coalesce(m.benchmark, '{DEFAULT_BENCHMARK}') AS benchmark
           FROM own o LEFT JOIN benchmark_map m ON m.ticker = o.ticker)
SELECT {", ".join(f"k.{c}" for c in RETURN_FACT_COLUMNS[:-2])},
  k.return_21d - b.return_21d AS relative_return_21d, k.return_63d - b.return_63d AS relative_return_63d
FROM ranked k LEFT JOIN own b ON b.date = k.date AND b.ticker = k.benchmark"""


def _top_sql(log: str) -> str:
    return f"""
SELECT * FROM (
  SELECT date, ticker, reasons, row_number() OVER (PARTITION BY date ORDER BY reason_count DESC, ticker)::INTEGER AS position
  FROM ({flags_sql(signal_fact_sql(log))})) WHERE position <= 15 AND date <= DATE '2026-06-30'"""


# Top lists known at the prior moment against today's, where they differ.
DIGEST_CORRECTIONS_SQL = f"""
WITH o AS ({_top_sql("(SELECT * FROM raw_prices WHERE _loaded_at <= TIMESTAMP '2026-06-30 23:59:59')")}),
n AS ({_top_sql("raw_prices")})
SELECT coalesce(o.date, n.date) AS date, coalesce(o.ticker, n.ticker) AS ticker, o.position AS old_position,
  n.position AS new_position, o.reasons AS old_reasons, n.reasons AS new_reasons
FROM o FULL OUTER JOIN n ON o.date = n.date AND o.ticker = n.ticker
WHERE o.position IS DISTINCT FROM n.position OR o.reasons IS DISTINCT FROM n.reasons"""
