"""Typed access to the tables of one tables folder.

A tables folder holds one ``<name>.parquet`` per table.  Jobs take the
folder as an argument; nothing here names a particular location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas
from barlake.operators.marts import signal_frame
from barlake.operators.signals import DEFAULT, SignalParams, by_date
from barlake.operators.staging import clean_prices
from barlake.session import new_run_folder
from barlake.sources.store import TableStore
from barlake.sources.tables import partitions_for


SIGNAL_INPUTS = ("date", "ticker", "adj_close", "volume")


def store(spark: SparkSession, tables_dir: str) -> TableStore:
    """A read-only view of the folder's tables."""
    return TableStore(spark, None, tables_dir)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return store(spark, tables_dir).read(name, schemas.TABLES[name])


def clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_prices(table(spark, tables_dir, "raw_prices"))


def stored_clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What signals need of the clean bars, written once for jobs that read them on two sides of a join."""
    folder = new_run_folder(spark, "clean-bars")
    raw = table(spark, tables_dir, "raw_prices")
    # As many tasks as the log's size asks for, so that none has to sort more of it as it grows.
    clean_prices(by_date(raw, partitions_for(raw))).select(*SIGNAL_INPUTS).write.parquet(folder)
    return spark.read.parquet(folder)


def full_signal_frame(spark: SparkSession, tables_dir: str,
                      p: SignalParams = DEFAULT) -> DataFrame:
    bars = stored_clean_bars(spark, tables_dir)
    return signal_frame(bars, table(spark, tables_dir, "benchmark_map"), p)
