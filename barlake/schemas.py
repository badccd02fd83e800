"""Declared schemas of the stored tables.

Every table is read with one of these, never by inference, so a changed
upstream file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

VALUE_COLUMNS = (
    "open", "high", "low", "close", "adj_close",
    "volume", "dividend", "split_ratio",
)
PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")

BAR_FIELDS = [
    T.StructField("date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividend", T.DoubleType()),
    T.StructField("split_ratio", T.DoubleType()),
]

BARS = T.StructType(BAR_FIELDS)

RAW_PRICES = T.StructType(BAR_FIELDS + [
    T.StructField("_source", T.StringType()),
    T.StructField("_loaded_at", T.TimestampNTZType()),
])
RAW_PRICES_REQUIRED = ("date", "ticker", "_source", "_loaded_at")

TICKER_ATTRIBUTES = ("name", "sector", "industry", "asset_type", "groups")

RAW_TICKERS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("asset_type", T.StringType()),
    T.StructField("groups", T.ArrayType(T.StringType())),
    T.StructField("benchmark", T.StringType()),
    T.StructField("_source", T.StringType()),
    T.StructField("_loaded_at", T.TimestampNTZType()),
])
RAW_TICKERS_REQUIRED = ("ticker", "_source", "_loaded_at")

VENDOR_BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("bar_ts", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
])

VENDOR_INFO = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("longName", T.StringType()),
    T.StructField("shortName", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("quoteType", T.StringType()),
])

UNIVERSE_GROUPS = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("tickers", T.ArrayType(T.StringType())),
])

BENCHMARK_MAP = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("benchmark", T.StringType()),
])

LEGACY_PRICES = T.StructType(BAR_FIELDS + [
    T.StructField("data_source", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

LEGACY_TICKERS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("asset_type", T.StringType()),
    T.StructField("groups", T.ArrayType(T.StringType())),
    T.StructField("benchmark", T.StringType()),
    T.StructField("added_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

NEWS_FEED = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("fetched_on", T.DateType()),
    T.StructField("feed_pos", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

LOAD_LOG = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("universe_size", T.IntegerType()),
    T.StructField("rows_appended", T.IntegerType()),
    T.StructField("rows_unchanged", T.IntegerType()),
    T.StructField("tickers_failed", T.IntegerType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("metadata", T.StringType()),
])

SIGNALS_LONG = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("signal_name", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

BREADTH = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("tickers_observed", T.LongType()),
    T.StructField("pct_above_slow_ma", T.DoubleType()),
    T.StructField("pct_positive_21d", T.DoubleType()),
    T.StructField("pct_volume_spike", T.DoubleType()),
])

DELIVERY_ATTEMPTS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("attempt", T.LongType()),
    T.StructField("attempted_at", T.TimestampNTZType()),
    T.StructField("error", T.StringType()),
])

TABLES = {
    "delivery_attempts": DELIVERY_ATTEMPTS,
    "raw_prices": RAW_PRICES,
    "raw_tickers": RAW_TICKERS,
    "vendor_bars": VENDOR_BARS,
    "vendor_info": VENDOR_INFO,
    "universe_groups": UNIVERSE_GROUPS,
    "benchmark_map": BENCHMARK_MAP,
    "benchmark_overrides": BENCHMARK_MAP,
    "legacy_prices": LEGACY_PRICES,
    "legacy_tickers": LEGACY_TICKERS,
    "news_feed": NEWS_FEED,
    "load_log": LOAD_LOG,
}

REQUIRED = {
    "raw_prices": RAW_PRICES_REQUIRED,
    "raw_tickers": RAW_TICKERS_REQUIRED,
    "load_log": ("load_id", "mode", "started_at", "status"),
}
