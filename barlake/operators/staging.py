"""Current views of the append-only logs.

The newest version of each key is picked with ``row_number`` over the key;
Spark plans this as a partial top-1 before the shuffle and a final top-1
after it, so a key re-delivered thousands of times ships one row per map
task instead of all its versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.columns import nan_to_null, ntz
from barlake.operators.signals import DATE_TASK

BAR_KEY = ("date", "ticker")

# Order of preference among versions of one bar: newest stamp, then the
# greater source name; the value columns only make the pick repeatable.
VERSION_ORDER = ("_loaded_at", "_source", "close", "adj_close", "open", "high",
                 "low", "volume", "dividend", "split_ratio")


def latest_version(df: DataFrame, keys: Sequence[str] = BAR_KEY,
                   order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """Keep the newest row per key across all sources, NULL values included."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return (df.withColumn("__version_rank", F.row_number().over(w))
              .filter(F.col("__version_rank") == 1)
              .drop("__version_rank"))


def clean_prices(raw: DataFrame) -> DataFrame:
    """Clean current bars from the raw price log.

    The version is chosen first, so a bad newest version hides older good
    ones.  NaN prices read as NULL; bars without close or adjusted close
    are dropped; a missing dividend is 0.0 and a missing or zero split
    ratio is 1.0.  Volume and non-positive prices stay as stored.  A log that
    :func:`~barlake.operators.signals.by_date` has dealt out isn't shuffled again.
    """
    current = latest_version(raw, [c for c in (DATE_TASK, *BAR_KEY) if c in raw.columns])
    out = current.select(
        "date", "ticker",
        *[nan_to_null(c).alias(c) for c in schemas.PRICE_COLUMNS],
        "volume",
        F.coalesce(nan_to_null("dividend"), F.lit(0.0)).alias("dividend"),
        F.when(nan_to_null("split_ratio").isNull() | (F.col("split_ratio") == 0.0), F.lit(1.0))
         .otherwise(F.col("split_ratio")).alias("split_ratio"),
        "_source", "_loaded_at",
    )
    return out.filter(F.col("close").isNotNull() & F.col("adj_close").isNotNull())


def as_known_at(raw: DataFrame, as_of) -> DataFrame:
    """The log restricted to versions loaded at or before ``as_of``."""
    return raw.filter(F.col("_loaded_at") <= ntz(as_of))


def point_in_time_prices(raw: DataFrame, as_of) -> DataFrame:
    """Clean bars exactly as the log knew them at ``as_of``."""
    return clean_prices(as_known_at(raw, as_of))


def current_tickers(raw_tickers: DataFrame) -> DataFrame:
    """Newest metadata version per ticker, without the loader's benchmark."""
    newest = latest_version(raw_tickers, ("ticker",), ("_loaded_at", "_source"))
    return newest.select("ticker", "name", "sector", "industry", "asset_type", "groups",
                         "_source", "_loaded_at")
