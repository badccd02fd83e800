"""Current and point-in-time views of the price log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas
from barlake.operators.staging import clean_prices, latest_version, point_in_time_prices
from barlake.plans.inputs import store, table
from barlake.sources.store import TableStore
from barlake.sources.tables import split_required

# A moment in the log's past used by the reproducible backtest view.
BACKTEST_AS_OF = dt.datetime(2024, 6, 30, 23, 59, 59)

# Newest version per (date, ticker), ties broken by source then values.
LATEST_PRICE_VERSION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY date, ticker
    ORDER BY _loaded_at DESC NULLS LAST, _source DESC NULLS LAST, close DESC NULLS LAST,
             adj_close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, volume DESC NULLS LAST, dividend DESC NULLS LAST,
             split_ratio DESC NULLS LAST) AS rn
  FROM {source}) WHERE rn = 1
"""


def _clean_sql(source: str) -> str:
    latest = LATEST_PRICE_VERSION_SQL.format(source=source)
    return f"""
SELECT date, ticker,
  CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
  CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
  CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
  CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
  CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
  volume,
  coalesce(CASE WHEN isnan(dividend) THEN NULL ELSE dividend END, 0.0) AS dividend,
  CASE WHEN split_ratio IS NULL OR isnan(split_ratio) OR split_ratio = 0.0 THEN 1.0
       ELSE split_ratio END AS split_ratio,
  _source, _loaded_at
FROM ({latest}) v
WHERE close IS NOT NULL AND NOT isnan(close) AND adj_close IS NOT NULL AND NOT isnan(adj_close)
"""


# Clean current bars: newest version, NaN as NULL, unusable prices dropped.
CLEAN_DAILY_PRICES_SQL = _clean_sql("raw_prices")

# Clean bars as known at the backtest moment.
POINT_IN_TIME_PRICES_SQL = _clean_sql(
    "(SELECT * FROM raw_prices WHERE _loaded_at <= TIMESTAMP '2024-06-30 23:59:59')")

# Raw rows whose required columns are all present.
TYPED_PRICE_SCAN_SQL = """
SELECT * FROM raw_prices
WHERE date IS NOT NULL AND ticker IS NOT NULL AND _source IS NOT NULL AND _loaded_at IS NOT NULL
"""


def latest_price_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version of each bar across all sources, values as stored."""
    return latest_version(table(spark, tables_dir, "raw_prices"))


def clean_daily_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean current bar per (date, ticker)."""
    return clean_prices(table(spark, tables_dir, "raw_prices"))


def point_in_time(spark: SparkSession, tables_dir: str,
                  as_of: dt.datetime = BACKTEST_AS_OF) -> DataFrame:
    """Clean bars exactly as the log knew them at ``as_of``."""
    return point_in_time_prices(table(spark, tables_dir, "raw_prices"), as_of)


def typed_price_scan(spark: SparkSession, tables_dir: str,
                     quarantine: TableStore | None = None) -> DataFrame:
    """Raw price rows with every required column set.

    Rows missing a required column are written to the ``quarantine``
    store's ``raw_prices_quarantine`` table when one is given.
    """
    raw = store(spark, tables_dir).read("raw_prices", schemas.RAW_PRICES)
    good, bad = split_required(raw, schemas.RAW_PRICES_REQUIRED)
    if quarantine is not None:
        quarantine.append("raw_prices_quarantine", bad, required=())
    return good


def typed_price_scan_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed scan, with rejected rows kept in a new quarantine table."""
    return typed_price_scan(spark, tables_dir,
                            TableStore.for_run(spark, tables_dir, "quarantine"))

