"""Structured Streaming jobs over the raw logs.

Each job reads a log as a file stream, processes micro-batches with
``foreachBatch`` and keeps its progress in a checkpoint under the store's
writable folder, so a restart resumes where it stopped.  Batch writes are
idempotent: a batch re-run after a failure replaces its own output
instead of adding to it.  No watermark is set: restated bars for old
dates must still be applied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.columns import ntz
from barlake.operators import ingest as I
from barlake.operators.history import read_fact, with_month
from barlake.operators.staging import VERSION_ORDER, latest_version
from barlake.sources.commits import MONTH, MonthlyTable
from barlake.sources.store import TableStore
from barlake.sources.tables import table_exists


def _stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of a Parquet table: one file, a folder of part files, or a landing folder.

    A run takes everything that is there as one batch, so results don't
    depend on how many files a delivery came in.  Jobs whose results don't
    depend on it anyway may take ``files_per_batch`` at once.
    """
    path = path.rstrip("/")
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, the path may name a single file; a plain path must be a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _batch_stamp(spark: SparkSession, store: TableStore, batch_id: int) -> dt.datetime:
    """The load stamp of a micro-batch, fixed at its first attempt and reused on retries."""
    path = store.path(f"_batch_stamps/batch={batch_id}")
    if table_exists(spark, path):
        return spark.read.parquet(path).first()["stamp"]
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(stamp,)], "stamp timestamp_ntz").write.mode("overwrite").parquet(path)
    return stamp


def append_deliveries(store: TableStore, vendor_folder: str, source: str = "feed_alpha") -> None:
    """Stream vendor deliveries into the store's price log as new versions.

    Each micro-batch is normalised, compared with the stored log (minus
    this batch's own earlier attempt) under the version-append rule, and
    its appended rows are written to a folder named for the batch.
    """
    spark = store.spark

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        stamp = _batch_stamp(spark, store, batch_id)
        log = store.read("raw_prices").filter(
            ~((F.col("_source") == source) & (F.col("_loaded_at") == ntz(stamp))))
        marked = I.mark_appends(I.normalize_vendor_bars(batch), log, source)
        rows = I.stamped(marked.filter(F.col("appended")), source, stamp)
        rows.write.mode("overwrite").parquet(f"{store.log_path('raw_prices')}/batch-{batch_id:08d}")

    writer = _stream(spark, vendor_folder, schemas.VENDOR_BARS).writeStream.foreachBatch(per_batch)
    _run(writer, store.path("_checkpoints/price_append"))


def streaming_price_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the delivery stream appended to the price log."""
    store = TableStore.for_run(spark, tables_dir, "stream-append")
    append_deliveries(store, f"{tables_dir}/vendor_bars.parquet")
    return store.read_written("raw_prices", schemas.RAW_PRICES)


def upsert_latest(spark: SparkSession, target: str, batch: DataFrame,
                  keys=("date", "ticker"), order=VERSION_ORDER) -> None:
    """Merge ``batch`` into a month-partitioned latest-version table.

    Only the months the batch touches are read, re-ranked together with
    the batch and replaced together.  Re-applying a batch gives the same
    table, so one that was stopped anywhere is simply run again.
    """
    table, batch = MonthlyTable(spark, target), with_month(batch)
    if not table.exists():
        table.replace(latest_version(batch, keys, order))
        return
    months = [r[0] for r in batch.select(MONTH).distinct().collect()]
    if months:
        current = table.read().filter(F.col(MONTH).isin(months))
        table.replace(latest_version(current.unionByName(batch), keys, order), months)


def maintain_latest_prices(store: TableStore, log_folder: str, files_per_batch: int | None = None) -> None:
    """Keep ``latest_prices`` equal to the newest version of every bar seen in the log stream.

    ``files_per_batch`` bounds how much of a long log a first run takes at once.
    """
    spark = store.spark
    target = store.path("latest_prices")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(spark, target, batch)

    writer = _stream(spark, log_folder, schemas.RAW_PRICES, files_per_batch).writeStream.foreachBatch(per_batch)
    _run(writer, store.path("_checkpoints/latest_prices"))


def streaming_latest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The maintained current-version table after streaming the whole price log."""
    store = TableStore.for_run(spark, tables_dir, "stream-latest")
    maintain_latest_prices(store, f"{tables_dir}/raw_prices.parquet")
    return read_fact(spark, store.path("latest_prices"), schemas.RAW_PRICES.names)


def monitor_loads(store: TableStore, log_folder: str) -> None:
    """Running counts of loader runs by mode and status, rewritten after every batch."""
    spark = store.spark
    counts = (_stream(spark, log_folder, schemas.LOAD_LOG)
              .groupBy("mode", "status").agg(
                  F.count(F.lit(1)).alias("runs"),
                  F.sum("rows_appended").cast("long").alias("rows_appended"),
                  F.max("started_at").alias("last_started_at")))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(store.path("load_monitor"))

    writer = counts.writeStream.outputMode("complete").foreachBatch(per_batch)
    _run(writer, store.path("_checkpoints/load_monitor"))


def streaming_load_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loader run counts per mode and status after streaming the whole audit log."""
    store = TableStore.for_run(spark, tables_dir, "stream-monitor")
    monitor_loads(store, f"{tables_dir}/load_log.parquet")
    return spark.read.parquet(store.path("load_monitor")).select(
        "mode", "status", "runs", "rows_appended", "last_started_at")


# The current-version table after streaming the whole log equals the batch view.
STREAMING_LATEST_PRICES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY date, ticker
    ORDER BY _loaded_at DESC NULLS LAST, _source DESC NULLS LAST, close DESC NULLS LAST,
             adj_close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, volume DESC NULLS LAST, dividend DESC NULLS LAST,
             split_ratio DESC NULLS LAST) AS rn
  FROM raw_prices) WHERE rn = 1"""

# Loader run counts per mode and status over the whole audit log.
STREAMING_LOAD_MONITOR_SQL = """
SELECT mode, status, count(*)::BIGINT AS runs, sum(rows_appended)::BIGINT AS rows_appended,
       max(started_at) AS last_started_at
FROM load_log GROUP BY mode, status"""
