"""Loader jobs: daily and backfill runs, metadata sync, audit rows, migration.

A run reads the raw logs of a :class:`TableStore` (delivered base tables
plus everything this deployment appended) and appends its new versions,
metadata and one audit row to the store's writable folder.  Reruns append
nothing, because each run diffs against what is stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.columns import classify_asset, ntz
from barlake.operators import ingest as I
from barlake.operators import universe as U
from barlake.plans.inputs import table
from barlake.session import new_run_folder
from barlake.sources.store import TableStore

TODAY = dt.date(2026, 12, 31)
SINCE = dt.date(2026, 12, 1)
SOURCE = "feed_alpha"
STAMP = dt.datetime(2027, 1, 1, 0, 0, 0)


def _universe(store: TableStore) -> DataFrame:
    return U.overlay(store.read("universe_groups"))


def load_plan(spark: SparkSession, tables_dir: str, today: dt.date = TODAY) -> DataFrame:
    """Daily-mode fetch range of every universe ticker."""
    groups = U.overlay(table(spark, tables_dir, "universe_groups"))
    tickers = U.memberships(groups).select("ticker")
    return I.plan_loads(tickers, table(spark, tables_dir, "raw_prices"), today, daily=True)


def vendor_bar_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor delivery rows in the canonical bar schema."""
    return I.normalize_vendor_bars(table(spark, tables_dir, "vendor_bars"))


def price_version_append(spark: SparkSession, tables_dir: str, source: str = SOURCE) -> DataFrame:
    """Whether each delivered bar appends as a new version for ``source``."""
    batch = I.normalize_vendor_bars(table(spark, tables_dir, "vendor_bars"))
    marked = I.mark_appends(batch, table(spark, tables_dir, "raw_prices"), source)
    return marked.select("date", "ticker", "close", "adj_close", "volume", "appended")


def metadata_versions(store: TableStore, source: str = SOURCE,
                      loaded_at: dt.datetime = STAMP) -> DataFrame:
    groups = _universe(store)
    per_ticker = U.ticker_groups(groups)
    return I.sync_metadata(store.read("raw_tickers"), per_ticker, store.read("benchmark_map"),
                           store.read("vendor_info"), source, loaded_at)


def ticker_metadata_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata versions a load adds: first sightings and changed groups or benchmark."""
    return metadata_versions(TableStore(spark, None, tables_dir))


def run_load(store: TableStore, mode: str, today: dt.date = TODAY, since: dt.date | None = None, **options) -> dict:
    """One loader run (see :func:`_load`); a run that aborts leaves an ``error`` audit row."""
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    try:
        return _load(store, mode, today=today, since=since, **options)
    except Exception as exc:
        _log_abort(store, mode, started, exc, {"since": since, "today": today})
        raise


def _log_abort(store: TableStore, mode: str, started: dt.datetime, exc: Exception, parameters: dict) -> None:
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    store.append("load_log", I.as_load_log(I.audit_row(
        store.spark, mode, started, finished, 0, 0, 0, 0, 0, status="error",
        message=f"{type(exc).__name__}: {exc}"[:2000], parameters=parameters)))


def _load(store: TableStore, mode: str, today: dt.date = TODAY, since: dt.date | None = None,
             source: str = SOURCE, stamp: dt.datetime = STAMP,
             delivery: DataFrame | None = None, sync_tickers: bool = True,
             fetcher=None, attempts: int = 3, backoff: float = 2.0) -> dict:
    """One loader run over a store: plan, fetch or read the delivery, diff, append, audit.

    With ``fetcher`` the planned tickers are fetched on the executors (with
    retries); the fetched rows are written once before use, and tickers
    whose fetch failed become the audit row's errors, making the run
    ``partial``, and get no metadata version.  Otherwise ``delivery`` (by
    default the store's ``vendor_bars``) is the vendor-shaped input.
    Returns the appended rows, the audit row and the run's counts.
    """
    spark = store.spark
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    raw = store.read("raw_prices")
    tickers = U.memberships(_universe(store)).select("ticker").distinct()
    plan = I.plan_loads(tickers, raw, today, since=since, daily=mode == "daily")
    plan_counts = plan.agg(F.count(F.when(F.col("skip"), F.lit(1))).alias("skipped")).first()
    outcomes = plan.select("ticker", F.lit(None).cast("string").alias("error"))
    if fetcher is not None:
        fetched_path = new_run_folder(spark, "fetched")
        I.fetch_bars(plan, fetcher, attempts, backoff).write.mode("overwrite").parquet(fetched_path)
        fetched = spark.read.parquet(fetched_path)
        failed = fetched.filter(F.col("error").isNotNull()).select("ticker", "error")
        outcomes = plan.select("ticker").join(failed, "ticker", "left")
        delivered = fetched.filter(F.col("error").isNull()).drop("error")
    else:
        delivered = delivery if delivery is not None else store.read("vendor_bars")
    batch = I.planned_batch(I.normalize_vendor_bars(delivered), plan)
    marked = I.mark_appends(batch, raw, source)
    staged = new_run_folder(spark, "staged-load")
    marked.write.mode("overwrite").parquet(staged)
    marked = spark.read.parquet(staged)
    counts = marked.agg(F.count(F.when(F.col("appended"), F.lit(1))).alias("a"),
                        F.count(F.when(~F.col("appended"), F.lit(1))).alias("u")).first()
    appended = I.stamped(marked.filter(F.col("appended")), source, stamp)
    store.append("raw_prices", appended)
    if sync_tickers:
        reached = outcomes.filter(F.col("error").isNull()).select("ticker")
        store.append("raw_tickers", metadata_versions(store, source, stamp).join(reached, "ticker", "left_semi"))
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    audit = I.audit_of(outcomes, mode, started, finished, int(plan_counts["skipped"]), int(counts["a"]), int(counts["u"]),
                       {"since": since, "today": today})
    store.append("load_log", I.as_load_log(audit))
    return {"appended": appended, "audit": audit, "rows_appended": int(counts["a"]), "rows_unchanged": int(counts["u"])}


def daily_ingest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily run: append delivered bars that are new or changed since each ticker's latest date."""
    store = TableStore.for_run(spark, tables_dir, "daily-load")
    return run_load(store, "daily")["appended"]


def backfill_ingest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill run from a start date: append restated or new bars, skip identical ones."""
    store = TableStore.for_run(spark, tables_dir, "backfill-load")
    return run_load(store, "backfill", since=SINCE)["appended"]


def backfill_through_outage(store: TableStore, since: dt.date, today: dt.date = TODAY, source: str = SOURCE,
                            stamp: dt.datetime = STAMP, attempts: int = 3) -> DataFrame:
    """Backfill from a feed that failed at times; one row per universe ticker with its outcome.

    ``delivery_attempts`` says which fetches failed.  A ticker whose every
    attempt failed gets no bars and no metadata version and makes the run
    ``partial``; the others load as usual.  Running it again appends nothing.
    """
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    parameters = {"since": since, "today": today}
    try:
        tickers = U.memberships(_universe(store)).select("ticker").filter("ticker is not null").distinct()
        outcomes = I.fetch_outcomes(tickers, store.read("delivery_attempts"), attempts)
        plan = outcomes.select("ticker", F.lit(since).alias("start_date"), F.lit(today).alias("end_date"),
                               F.col("failed").alias("skip"))
        batch = I.planned_batch(I.normalize_vendor_bars(store.read("vendor_bars")), plan)
        staged = new_run_folder(store.spark, "staged-load")
        I.mark_appends(batch, store.read("raw_prices"), source).write.parquet(staged)
        marked = store.spark.read.parquet(staged)
        counts = marked.groupBy("ticker").agg(F.count_if("appended").alias("rows_appended"),
                                              F.count_if(~F.col("appended")).alias("rows_unchanged"))
        report = outcomes.join(counts, "ticker", "left").select(
            "ticker", "attempts", "failed", F.coalesce("rows_appended", F.lit(0)).alias("rows_appended"),
            F.coalesce("rows_unchanged", F.lit(0)).alias("rows_unchanged"), "error")
        store.append("raw_prices", I.stamped(marked.filter("appended"), source, stamp))
        reached = outcomes.filter("not failed").select("ticker")
        store.append("raw_tickers", metadata_versions(store, source, stamp).join(reached, "ticker", "left_semi"))
        total = report.agg(F.sum("rows_appended").alias("appended"), F.sum("rows_unchanged").alias("unchanged")).first()
        finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        errors = outcomes.select("ticker", F.when(F.col("failed"), F.coalesce("error", F.lit(""))).alias("error"))
        store.append("load_log", I.as_load_log(I.audit_of(
            errors, "backfill", started, finished, 0, total["appended"] or 0, total["unchanged"] or 0, parameters)))
        return report
    except Exception as exc:
        _log_abort(store, "backfill", started, exc, parameters)
        raise


def feed_outage_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome per ticker of a backfill since 2020 from a feed that fails at times."""
    return backfill_through_outage(TableStore.for_run(spark, tables_dir, "outage-backfill"), I.DEFAULT_START)


def ingest_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit row of a daily run, with processed and skipped ticker counts."""
    store = TableStore.for_run(spark, tables_dir, "daily-load")
    return run_load(store, "daily")["audit"]


def legacy_price_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy bars the migration appends, keeping their source and stamp."""
    return I.legacy_price_copy(table(spark, tables_dir, "legacy_prices"),
                               table(spark, tables_dir, "raw_prices"))


def legacy_ticker_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy metadata rows the migration appends."""
    return I.legacy_ticker_copy(table(spark, tables_dir, "legacy_tickers"),
                                table(spark, tables_dir, "raw_tickers"))


def legacy_parity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy price rows still missing from the raw log."""
    return I.parity_check(table(spark, tables_dir, "legacy_prices"),
                          table(spark, tables_dir, "raw_prices"))


def migrate(store: TableStore, stamp: dt.datetime | None = None) -> DataFrame:
    """Copy the legacy tables into the raw logs, then check parity.

    A store without legacy prices is a no-op.  One audit row with mode
    ``migration`` is appended; the legacy tables are never touched here,
    so a failed check leaves them in place for the caller to inspect.
    """
    spark = store.spark
    schema = "prices_copied bigint, tickers_copied bigint, missing_after bigint, passed boolean"
    if not store.exists("legacy_prices"):
        return spark.createDataFrame([(0, 0, 0, True)], schema)
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    legacy_p, legacy_t = store.read("legacy_prices"), store.read("legacy_tickers")
    prices = I.legacy_price_copy(legacy_p, store.read("raw_prices"))
    tickers = I.legacy_ticker_copy(legacy_t, store.read("raw_tickers"))
    stage_p, stage_t = store.path("_staged_migration_prices"), store.path("_staged_migration_tickers")
    prices.write.mode("overwrite").parquet(stage_p)
    tickers.write.mode("overwrite").parquet(stage_t)
    prices, tickers = spark.read.parquet(stage_p), spark.read.parquet(stage_t)
    n_p, n_t = prices.count(), tickers.count()
    store.append("raw_prices", prices, required=())
    store.append("raw_tickers", tickers, required=())
    parity = I.parity_check(legacy_p, store.read("raw_prices")).first()
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    status = None if parity["passed"] else "error"
    audit = I.audit_row(spark, "migration", started, finished, 0, 0, 0, n_p, 0, status=status)
    store.append("load_log", I.as_load_log(audit))
    return spark.createDataFrame(
        [(n_p, n_t, int(parity["missing_rows"]), bool(parity["passed"]))], schema)


def legacy_migration_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate legacy prices and metadata into the raw logs and verify parity."""
    return migrate(TableStore.for_run(spark, tables_dir, "migration"))


def asset_type_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored asset type of each vendor quote type."""
    info = table(spark, tables_dir, "vendor_info")
    return info.select("ticker", F.col("quoteType").alias("quote_type"),
                       classify_asset("quoteType").alias("asset_type"))


# Vendor rows in the canonical bar schema.
VENDOR_BAR_NORMALIZE_SQL = """
SELECT CAST(bar_ts AS DATE) AS date, ticker,
  CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
  CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
  CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
  CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
  CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
  CASE WHEN volume IS NULL OR isnan(volume) THEN NULL ELSE TRY_CAST(trunc(volume) AS BIGINT) END AS volume,
  CASE WHEN isnan(dividends) THEN NULL ELSE dividends END AS dividend,
  CASE WHEN isnan(stock_splits) THEN NULL ELSE stock_splits END AS split_ratio
FROM vendor_bars"""

_UNIVERSE_TICKERS_SQL = """
SELECT DISTINCT t AS ticker FROM (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY group_name
                   ORDER BY CASE WHEN layer = 'local' THEN 0 ELSE 1 END) AS rn
                 FROM universe_groups WHERE layer IN ('base', 'local')) WHERE rn = 1) g,
  unnest(g.tickers) u(t) WHERE t IS NOT NULL"""

_PLAN_SQL = f"""
SELECT u.ticker, coalesce(l.latest + INTERVAL 1 DAY, DATE '2020-01-01')::DATE AS start_date,
       DATE '2026-12-31' AS end_date,
       coalesce(l.latest + INTERVAL 1 DAY, DATE '2020-01-01')::DATE > DATE '2026-12-31' AS skip
FROM ({_UNIVERSE_TICKERS_SQL}) u
LEFT JOIN (SELECT ticker, max(date) AS latest FROM raw_prices GROUP BY ticker) l ON l.ticker = u.ticker"""

# Daily-mode fetch range of every universe ticker.
LOAD_PLAN_SQL = _PLAN_SQL

_NEWEST_ALPHA_SQL = """
SELECT DISTINCT date, ticker, open, high, low, close, adj_close, volume, dividend, split_ratio FROM (
  SELECT *, rank() OVER (PARTITION BY date, ticker ORDER BY _loaded_at DESC) AS r
  FROM raw_prices WHERE _source = 'feed_alpha') WHERE r = 1"""


def _marked_sql(batch: str) -> str:
    return f"""
SELECT b.*, NOT EXISTS (
  SELECT 1 FROM ({_NEWEST_ALPHA_SQL}) n
  WHERE n.date = b.date AND n.ticker = b.ticker
    AND n.open IS NOT DISTINCT FROM b.open AND n.high IS NOT DISTINCT FROM b.high
    AND n.low IS NOT DISTINCT FROM b.low AND n.close IS NOT DISTINCT FROM b.close
    AND n.adj_close IS NOT DISTINCT FROM b.adj_close AND n.volume IS NOT DISTINCT FROM b.volume
    AND n.dividend IS NOT DISTINCT FROM b.dividend
    AND n.split_ratio IS NOT DISTINCT FROM b.split_ratio) AS appended
FROM ({batch}) b"""


# Append decision for every normalised delivered bar.
PRICE_VERSION_APPEND_SQL = f"""
SELECT date, ticker, close, adj_close, volume, appended FROM ({_marked_sql(VENDOR_BAR_NORMALIZE_SQL)})"""


def _run_sql(plan: str) -> str:
    batch = f"""SELECT v.* FROM ({VENDOR_BAR_NORMALIZE_SQL}) v JOIN ({plan}) p
      ON p.ticker = v.ticker AND NOT p.skip AND v.date BETWEEN p.start_date AND p.end_date"""
    return f"""
SELECT date, ticker, open, high, low, close, adj_close, volume, dividend, split_ratio,
  'feed_alpha' AS _source, TIMESTAMP '2027-01-01 00:00:00' AS _loaded_at
FROM ({_marked_sql(batch)}) WHERE appended"""


# Rows a daily run appends.
DAILY_INGEST_RUN_SQL = _run_sql(_PLAN_SQL)

# Rows a backfill run from 2026-12-01 appends.
BACKFILL_INGEST_RUN_SQL = _run_sql(f"""
SELECT ticker, DATE '2026-12-01' AS start_date, DATE '2026-12-31' AS end_date, false AS skip
FROM ({_UNIVERSE_TICKERS_SQL})""")

# Quote type to stored asset type.
ASSET_TYPE_CLASSIFICATION_SQL = """
SELECT ticker, quoteType AS quote_type,
  CASE WHEN quoteType IS NULL OR lower(quoteType) = '' THEN 'unknown'
       WHEN lower(quoteType) = 'equity' THEN 'stock' ELSE lower(quoteType) END AS asset_type
FROM vendor_info"""

# Legacy bars not yet in the raw log.
LEGACY_PRICE_COPY_SQL = """
SELECT date, ticker, open, high, low, close, adj_close, volume, dividend, split_ratio,
  data_source AS _source, ingested_at AS _loaded_at
FROM legacy_prices l WHERE NOT EXISTS (
  SELECT 1 FROM raw_prices r WHERE r.date = l.date AND r.ticker = l.ticker
    AND r._source = l.data_source AND r._loaded_at = l.ingested_at)"""

# Legacy metadata rows not yet in the raw log.
LEGACY_TICKER_COPY_SQL = """
SELECT ticker, name, sector, industry, asset_type, groups, benchmark,
  'feed_alpha' AS _source, coalesce(updated_at, TIMESTAMP '1970-01-01') AS _loaded_at
FROM legacy_tickers l WHERE NOT EXISTS (
  SELECT 1 FROM raw_tickers r WHERE r.ticker = l.ticker AND r._loaded_at = coalesce(l.updated_at, TIMESTAMP '1970-01-01'))"""

# Legacy rows and those still missing from the raw log.
LEGACY_PARITY_CHECK_SQL = f"""
SELECT (SELECT count(*) FROM legacy_prices) AS legacy_rows,
       (SELECT count(*) FROM ({LEGACY_PRICE_COPY_SQL})) AS missing_rows,
       (SELECT count(*) FROM ({LEGACY_PRICE_COPY_SQL})) = 0 AS passed"""

# Metadata versions a load adds.
TICKER_METADATA_SYNC_SQL = f"""
WITH g AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY group_name
                   ORDER BY CASE WHEN layer = 'local' THEN 0 ELSE 1 END) AS rn
                 FROM universe_groups WHERE layer IN ('base', 'local')) WHERE rn = 1),
m AS (SELECT DISTINCT group_name, t AS ticker FROM g, unnest(g.tickers) u(t) WHERE t IS NOT NULL),
u AS (SELECT ticker, list_sort(list(group_name)) AS groups FROM m GROUP BY ticker),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker
                       ORDER BY _loaded_at DESC, _source DESC) AS rn FROM raw_tickers) WHERE rn = 1)
SELECT u.ticker,
  CASE WHEN l.ticker IS NOT NULL THEN l.name
       WHEN i.longName IS NOT NULL AND i.longName <> '' THEN i.longName ELSE i.shortName END AS name,
  CASE WHEN l.ticker IS NOT NULL THEN l.sector ELSE i.sector END AS sector,
  CASE WHEN l.ticker IS NOT NULL THEN l.industry ELSE i.industry END AS industry,
  CASE WHEN l.ticker IS NOT NULL THEN l.asset_type
       WHEN i.quoteType IS NULL OR lower(i.quoteType) = '' THEN 'unknown'
       WHEN lower(i.quoteType) = 'equity' THEN 'stock' ELSE lower(i.quoteType) END AS asset_type,
  u.groups, bm.benchmark, 'feed_alpha' AS _source, TIMESTAMP '2027-01-01 00:00:00' AS _loaded_at
FROM u LEFT JOIN benchmark_map bm ON bm.ticker = u.ticker
LEFT JOIN l ON l.ticker = u.ticker
LEFT JOIN vendor_info i ON i.ticker = u.ticker
WHERE l.ticker IS NULL
   OR u.groups IS DISTINCT FROM list_sort(coalesce(l.groups, []::VARCHAR[]))
   OR bm.benchmark IS DISTINCT FROM l.benchmark"""

# Outcome per ticker of a backfill from 2020 with at most three attempts.
FEED_OUTAGE_BACKFILL_SQL = f"""
WITH o AS (
  SELECT u.ticker, max(CASE WHEN attempt = 1 THEN error END) AS e1,
    max(CASE WHEN attempt = 2 THEN error END) AS e2, max(CASE WHEN attempt = 3 THEN error END) AS e3
  FROM ({_UNIVERSE_TICKERS_SQL}) u LEFT JOIN delivery_attempts a ON a.ticker = u.ticker GROUP BY u.ticker),
m AS (
  SELECT ticker, count(*) FILTER (WHERE appended) AS a, count(*) FILTER (WHERE NOT appended) AS k
  FROM ({_marked_sql(VENDOR_BAR_NORMALIZE_SQL)})
  WHERE date BETWEEN DATE '2020-01-01' AND DATE '2026-12-31' GROUP BY ticker),
f AS (SELECT *, e1 IS NOT NULL AND e2 IS NOT NULL AND e3 IS NOT NULL AS failed FROM o)
SELECT f.ticker, (CASE WHEN e1 IS NULL THEN 1 WHEN e2 IS NULL THEN 2 ELSE 3 END)::INT AS attempts, failed,
  CASE WHEN failed THEN 0 ELSE coalesce(a, 0) END::BIGINT AS rows_appended,
  CASE WHEN failed THEN 0 ELSE coalesce(k, 0) END::BIGINT AS rows_unchanged,
  CASE WHEN failed THEN e3 END AS error
FROM f LEFT JOIN m ON m.ticker = f.ticker"""
