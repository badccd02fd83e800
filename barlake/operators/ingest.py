"""Loading the raw logs: plan, fetch, normalise, diff and append, audit, migrate.

A load compares its whole batch with the log in one join: the log is cut
to the batch's bars with a size-checked semi join before the newest
version per bar is chosen, so a day's delivery never scans the history
of bars it does not touch beyond the initial filter.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.columns import all_equal_null_safe, classify_asset, nan_to_null, ntz, sorted_groups
from barlake.operators.staging import latest_version

DEFAULT_START = dt.date(2020, 1, 1)

# Vendor column names and the canonical names they map to.
VENDOR_RENAMES = (("open", "open"), ("high", "high"), ("low", "low"), ("close", "close"),
                  ("adj_close", "adj_close"), ("dividends", "dividend"),
                  ("stock_splits", "split_ratio"))


def normalize_vendor_bars(vendor: DataFrame) -> DataFrame:
    """Vendor-shaped rows to the canonical bar schema, NaN read as NULL.

    ``date`` is the calendar date of ``bar_ts``; volume becomes a whole
    number (NULL for NaN); a split of 0.0 stays 0.0; repeated rows and rows
    without a close are kept.
    """
    vol = F.col("volume")
    return vendor.select(
        F.to_date("bar_ts").alias("date"),
        F.col("ticker"),
        *[nan_to_null(src).alias(dst) for src, dst in VENDOR_RENAMES[:5]],
        F.when(vol.isNull() | F.isnan(vol), F.lit(None).cast("long"))
         .otherwise(vol.cast("long")).alias("volume"),
        *[nan_to_null(src).alias(dst) for src, dst in VENDOR_RENAMES[5:]],
    )


def plan_loads(tickers: DataFrame, raw: DataFrame, today: dt.date, since: dt.date | None = None,
               daily: bool = False, default_start: dt.date = DEFAULT_START) -> DataFrame:
    """Inclusive ``[start_date, end_date]`` to fetch per ticker, and whether to skip it.

    Backfill starts every ticker at ``since``.  Daily starts the day after
    the ticker's latest stored date (any source, any version), or at
    ``default_start`` for an unseen ticker; it skips when the start is
    after ``today``.  Exactly one mode must be chosen.
    """
    if (since is None) == (not daily):
        raise ValueError("choose exactly one of since=... (backfill) or daily=True")
    t = tickers.select("ticker").filter(F.col("ticker").isNotNull()).distinct()
    if daily:
        latest = raw.groupBy("ticker").agg(F.max("date").alias("__latest"))
        start = F.coalesce(F.date_add("__latest", 1), F.lit(default_start))
        planned = t.join(latest, "ticker", "left").select("ticker", start.alias("start_date"))
    else:
        planned = t.select("ticker", F.lit(since).alias("start_date"))
    return planned.select("ticker", "start_date", F.lit(today).alias("end_date"),
                          (F.col("start_date") > F.lit(today)).alias("skip"))


def planned_batch(batch: DataFrame, plan: DataFrame) -> DataFrame:
    """Delivered bars of planned, non-skipped tickers dated inside their plan."""
    p = plan.filter(~F.col("skip")).select(
        F.col("ticker").alias("__pt"), "start_date", "end_date")
    return (batch.join(p, F.col("ticker") == F.col("__pt"), "inner")
            .filter((F.col("date") >= F.col("start_date")) & (F.col("date") <= F.col("end_date")))
            .drop("__pt", "start_date", "end_date"))


def newest_versions(raw: DataFrame, source: str, bars: DataFrame | None = None) -> DataFrame:
    """Distinct value tuples of each bar's newest version(s) from ``source``.

    Versions tied on the newest stamp are all kept.  When ``bars`` is
    given, the log is first cut to those (date, ticker) keys.
    """
    log = raw.filter(F.col("_source") == source)
    if bars is not None:
        # The days that each ticker was delivered for are few beside its history, so most of the log needn't be shuffled.
        spans = bars.groupBy(F.col("ticker").alias("__st")).agg(F.min("date").alias("__first"), F.max("date").alias("__last"))
        log = log.join(F.broadcast(spans), (F.col("ticker") == F.col("__st")) & F.col("date").between(
            F.col("__first"), F.col("__last")), "left_semi")
        keys = bars.select("date", "ticker").distinct()
        log = log.join(keys, ["date", "ticker"], "left_semi")
    w = Window.partitionBy("date", "ticker").orderBy(F.col("_loaded_at").desc())
    newest = log.withColumn("__r", F.rank().over(w)).filter(F.col("__r") == 1)
    return newest.select("date", "ticker", *schemas.VALUE_COLUMNS).distinct()


def mark_appends(batch: DataFrame, raw: DataFrame, source: str) -> DataFrame:
    """Each batch row with ``appended``: true when it is a new bar for ``source``
    or differs NULL-safely from every newest version of that bar.

    Batch repeats are kept and each is marked.
    """
    newest = newest_versions(raw, source, batch).select(
        *[F.col(c).alias(f"__n_{c}") for c in ("date", "ticker") + schemas.VALUE_COLUMNS],
        F.lit(True).alias("__match"))
    cond = (F.col("date") == F.col("__n_date")) & (F.col("ticker") == F.col("__n_ticker")) & \
        all_equal_null_safe((F.col(c), F.col(f"__n_{c}")) for c in schemas.VALUE_COLUMNS)
    joined = batch.join(newest, cond, "left")
    return joined.select(*batch.columns, F.col("__match").isNull().alias("appended"))


def stamped(rows: DataFrame, source: str, loaded_at: dt.datetime) -> DataFrame:
    """Canonical bars as raw log rows carrying the load's source and stamp."""
    return rows.select(
        *[F.col(f.name) for f in schemas.BARS.fields],
        F.lit(source).alias("_source"),
        ntz(loaded_at).alias("_loaded_at"))


def sync_metadata(raw_tickers: DataFrame, groups_per_ticker: DataFrame, benchmark_map: DataFrame,
                  vendor_info: DataFrame, source: str, loaded_at: dt.datetime) -> DataFrame:
    """Metadata versions a load adds for the universe tickers.

    ``groups_per_ticker`` is ``(ticker, groups)`` for each universe ticker,
    groups sorted.  An unseen ticker gets its vendor description: name is
    ``longName`` unless it is NULL or empty, else ``shortName``.  A known
    ticker gets a version only when its groups or benchmark changed
    against its newest version (stored NULL groups equal ``[]``), copying
    the stored description.
    """
    latest = latest_version(raw_tickers, ("ticker",), ("_loaded_at", "_source")).select(
        F.col("ticker").alias("__lt"), F.col("name").alias("__l_name"),
        F.col("sector").alias("__l_sector"), F.col("industry").alias("__l_industry"),
        F.col("asset_type").alias("__l_asset_type"),
        sorted_groups("groups").alias("__l_groups"), F.col("benchmark").alias("__l_benchmark"))
    bm = benchmark_map.select(F.col("ticker").alias("__bt"),
                                                 F.col("benchmark").alias("__b"))
    info = vendor_info.select(F.col("ticker").alias("__it"), "longName", "shortName",
                              F.col("sector").alias("__i_sector"),
                              F.col("industry").alias("__i_industry"), "quoteType")
    u = (groups_per_ticker.select("ticker", sorted_groups("groups").alias("groups"))
         .join(bm, F.col("ticker") == F.col("__bt"), "left")
         .join(latest, F.col("ticker") == F.col("__lt"), "left")
         .join(info, F.col("ticker") == F.col("__it"), "left"))
    known = F.col("__lt").isNotNull()
    changed = ~(F.col("groups").eqNullSafe(F.col("__l_groups")) & F.col("__b").eqNullSafe(F.col("__l_benchmark")))
    vendor_name = F.when(F.col("longName").isNotNull() & (F.col("longName") != ""), F.col("longName")) \
        .otherwise(F.col("shortName"))
    return u.filter(~known | changed).select(
        "ticker",
        F.when(known, F.col("__l_name")).otherwise(vendor_name).alias("name"),
        F.when(known, F.col("__l_sector")).otherwise(F.col("__i_sector")).alias("sector"),
        F.when(known, F.col("__l_industry")).otherwise(F.col("__i_industry")).alias("industry"),
        F.when(known, F.col("__l_asset_type")).otherwise(classify_asset("quoteType")).alias("asset_type"),
        F.col("groups"),
        F.col("__b").alias("benchmark"),
        F.lit(source).alias("_source"),
        ntz(loaded_at).alias("_loaded_at"))


def audit_row(spark: SparkSession, mode: str, started_at: dt.datetime, finished_at: dt.datetime,
              universe_size: int, processed: int, skipped: int, appended: int, unchanged: int,
              failures: dict[str, str] | None = None, load_id: str | None = None,
              status: str | None = None, message: str | None = None,
              parameters: dict | None = None) -> DataFrame:
    """The audit row of one loader run; ``parameters`` are kept in its metadata.

    Status is ``partial`` when any ticker failed (even all of them), else
    ``success``; an aborted run passes ``status="error"``.  Errors are
    ``TICKER: message`` pairs joined by ``; `` in ticker order.
    """
    failures = failures or {}
    status = status or ("partial" if failures else "success")
    message = "; ".join(f"{t}: {m}" for t, m in sorted(failures.items())) or message
    meta = json.dumps({"mode": mode, "tickers_processed": processed, "tickers_skipped": skipped} | (parameters or {}), default=str)
    row = (load_id or str(uuid.uuid4()), mode, started_at, finished_at, status, universe_size,
           processed, skipped, appended, unchanged, len(failures), message, meta)
    schema = ("load_id string, mode string, started_at timestamp_ntz, finished_at timestamp_ntz, "
              "status string, universe_size int, tickers_processed int, tickers_skipped int, "
              "rows_appended int, rows_unchanged int, tickers_failed int, error_message string, "
              "metadata string")
    return spark.createDataFrame([row], schema)


def audit_of(outcomes: DataFrame, mode: str, started_at: dt.datetime, finished_at: dt.datetime, skipped: int,
             appended: int, unchanged: int, parameters: dict | None = None) -> DataFrame:
    """The audit row of a run from how each universe ticker went: ``ticker, error``, NULL where nothing failed.

    Like :func:`audit_row`, with the run's tickers in the metadata.  The row
    is put together by Spark, so no ticker passes through the driver.
    """
    message = F.when(F.col("error").isNotNull(), F.concat("ticker", F.lit(": "), "error"))
    total = outcomes.agg(
        F.count("*").cast("int").alias("universe_size"), F.count("error").cast("int").alias("tickers_failed"),
        F.nullif(F.concat_ws("; ", F.sort_array(F.collect_list(message))), F.lit("")).alias("error_message"),
        F.sort_array(F.collect_list("ticker")).alias("tickers"))
    plain = {"mode": mode} | {k: None if v is None else str(v) for k, v in (parameters or {}).items()}
    processed = F.col("universe_size") - F.lit(skipped)
    return total.select(
        F.lit(str(uuid.uuid4())).alias("load_id"), F.lit(mode).alias("mode"), ntz(started_at).alias("started_at"),
        ntz(finished_at).alias("finished_at"),
        F.when(F.col("tickers_failed") > 0, F.lit("partial")).otherwise(F.lit("success")).alias("status"), "universe_size",
        processed.alias("tickers_processed"), F.lit(skipped).alias("tickers_skipped"), F.lit(appended).cast("int").alias("rows_appended"),
        F.lit(unchanged).cast("int").alias("rows_unchanged"), "tickers_failed", "error_message",
        F.to_json(F.struct(*[F.lit(v).cast("string").alias(k) for k, v in plain.items()], processed.alias("tickers_processed"),
                           F.lit(skipped).alias("tickers_skipped"), "tickers")).alias("metadata"))


def as_load_log(audit: DataFrame) -> DataFrame:
    """The stored columns of an audit row."""
    return audit.select(*[f.name for f in schemas.LOAD_LOG.fields])


def legacy_price_copy(legacy: DataFrame, raw: DataFrame) -> DataFrame:
    """Legacy bars missing from the log on (date, ticker, source, stamp), renamed to raw columns.

    Repeated legacy rows are all copied; a NULL key part never matches.
    The log is first cut to the legacy date range, a literal filter that
    skips row groups of later dates.
    """
    renamed = legacy.select(*[F.col(f.name) for f in schemas.BARS.fields],
                            F.col("data_source").alias("_source"),
                            F.col("ingested_at").alias("_loaded_at"))
    last = legacy.agg(F.max("date")).first()[0]
    present = raw if last is None else raw.filter(F.col("date") <= F.lit(last))
    present = present.select("date", "ticker", "_source", "_loaded_at")
    return renamed.join(present, ["date", "ticker", "_source", "_loaded_at"], "left_anti").select(
        *[f.name for f in schemas.RAW_PRICES.fields])


def legacy_ticker_copy(legacy: DataFrame, raw_tickers: DataFrame,
                       source: str = "feed_alpha") -> DataFrame:
    """Legacy metadata rows missing from the log on (ticker, stamp = updated_at, or 1970 where that is NULL)."""
    renamed = legacy.select("ticker", "name", "sector", "industry", "asset_type", "groups",
                            "benchmark", F.lit(source).alias("_source"),
                            F.coalesce("updated_at", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("_loaded_at"))
    present = raw_tickers.select("ticker", "_loaded_at")
    return renamed.join(present, ["ticker", "_loaded_at"], "left_anti").select(
        *[f.name for f in schemas.RAW_TICKERS.fields])


def parity_check(legacy: DataFrame, raw: DataFrame) -> DataFrame:
    """One row: legacy rows, those without a raw match on the four-part identity, passed.

    Each legacy row (repeats counted) is matched against the distinct raw
    identities in one left join and one aggregation.
    """
    keys = ["date", "ticker", "_source", "_loaded_at"]
    renamed = legacy.select("date", "ticker", F.col("data_source").alias("_source"),
                            F.col("ingested_at").alias("_loaded_at"))
    last = legacy.agg(F.max("date")).first()[0]
    present = raw if last is None else raw.filter(F.col("date") <= F.lit(last))
    present = present.select(*keys).distinct().withColumn("__hit", F.lit(True))
    counted = renamed.join(present, keys, "left").agg(
        F.count(F.lit(1)).cast("long").alias("legacy_rows"),
        F.count(F.when(F.col("__hit").isNull(), F.lit(1))).cast("long").alias("missing_rows"))
    return counted.select("legacy_rows", "missing_rows",
                          (F.col("missing_rows") == 0).alias("passed"))


def fetch_outcomes(tickers: DataFrame, log: DataFrame, attempts: int = 3) -> DataFrame:
    """``ticker, attempts, failed, error``: how fetching each ticker went, by the log of attempts.

    Attempts are made until one succeeds.  One fails when the log holds an
    error for it, even an empty one; ``error`` is the last one's, if all failed.
    """
    errors = [F.max(F.when(F.col("attempt") == k, F.col("error"))).alias(f"e{k}") for k in range(1, attempts + 1)]
    known = tickers.join(log.filter("error is not null").groupBy("ticker").agg(*errors), "ticker", "left")
    answered = F.coalesce(*[F.when(F.col(f"e{k}").isNull(), F.lit(k)) for k in range(1, attempts + 1)])
    return known.select("ticker", F.coalesce(answered, F.lit(attempts)).alias("attempts"), answered.isNull().alias("failed"),
                        F.when(answered.isNull(), F.col(f"e{attempts}")).alias("error"))


Fetcher = Callable[[str, dt.date, dt.date], "object"]


def fetch_bars(plan: DataFrame, fetcher: Fetcher, attempts: int = 3, backoff: float = 2.0,
               partitions: int | None = None, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Run ``fetcher(ticker, start, end)`` for each planned ticker on the executors.

    The fetcher returns a pandas DataFrame of vendor-shaped bars
    (``bar_ts, open, high, low, close, adj_close, volume, dividends,
    stock_splits``; missing columns are NULL).  Each call is retried up to
    ``attempts`` times with waits of ``backoff * 2^(attempt - 1)``
    seconds; a ticker that still fails becomes one error row and never
    stops the others; an empty response is a success.  Output columns:
    the vendor bar columns plus ``error``.  Callers should write the
    result once before reusing it, since fetching is not repeatable.
    """
    import pandas as pd

    cols = [f.name for f in schemas.VENDOR_BARS.fields]
    out_schema = ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schemas.VENDOR_BARS.fields) + ", error string"

    def run(batches):
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                res, err = None, None
                for attempt in range(1, attempts + 1):
                    try:
                        res, err = fetcher(row.ticker, row.start_date, row.end_date), None
                        break
                    except Exception as exc:
                        err = f"{type(exc).__name__}: {exc}"
                        if attempt < attempts:
                            sleep(backoff * 2 ** (attempt - 1))
                res = pd.DataFrame({"error": [err]}) if err is not None else pd.DataFrame(res).copy()
                if isinstance(res.columns, pd.MultiIndex):
                    res.columns = res.columns.get_level_values(0)
                res["ticker"] = row.ticker
                res = res.reindex(columns=cols + ["error"])
                for c in cols[2:]:
                    res[c] = pd.to_numeric(res[c], errors="coerce").astype("float64")
                res["bar_ts"] = pd.to_datetime(res["bar_ts"])
                res["error"] = res["error"].astype(object).where(res["error"].notna(), None)
                yield res

    todo = plan.filter(~F.col("skip")).select("ticker", "start_date", "end_date")
    # Dealt out evenly: by ticker, Spark would keep the plan's own few partitions, and one task might fetch everything.
    todo = todo.repartition(partitions or int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return todo.mapInPandas(run, out_schema)
