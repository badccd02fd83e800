"""Replacing stored data in one step that a stop can't leave half done.

New data always goes into a new folder.  A small record then names the folders
that make up the table; it is written last, under the next number, and readers
follow the newest complete one.  A run stopped before that leaves the table as it
was, and the folder it began is never read.  Folders that no record names any more stay for
whoever keeps the storage to delete.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH = "month"
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def _hadoop(spark: SparkSession, path: str):
    """The path's file system and the path itself, as the JVM knows them."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none where it doesn't exist."""
    fs, where = _hadoop(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(where)) if fs.exists(where) else []


def files_below(spark: SparkSession, folder: str) -> list[str]:
    """Paths of all files in ``folder`` and the folders in it."""
    fs, where = _hadoop(spark, folder)
    found, files = fs.listFiles(where, True) if fs.exists(where) else None, []
    while found is not None and found.hasNext():
        files.append(found.next().getPath().toString())
    return sorted(files)


def latest_record(spark: SparkSession, folder: str) -> dict | None:
    """The newest complete record in ``folder``, with its ``number``."""
    for name in reversed(names_in(spark, folder)):
        fs, where = _hadoop(spark, f"{folder}/{name}")
        stream = fs.open(where)
        try:
            return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        except ValueError:
            # Its writer was stopped, so it never counted.
            continue
        finally:
            stream.close()
    return None


def write_record(spark: SparkSession, folder: str, record: dict, previous: dict | None) -> None:
    """Make ``record`` the newest one; fails when another writer has replaced ``previous`` meanwhile."""
    newest = latest_record(spark, folder)
    if (newest or {}).get("number") != (previous or {}).get("number"):
        raise RuntimeError(f"{folder} has changed since this run read it; nothing was replaced")
    taken = [int(name.split(".")[0]) for name in names_in(spark, folder)]
    number = max(taken, default=0) + 1
    fs, where = _hadoop(spark, f"{folder}/{number:012d}.json")
    # Creating without overwriting lets one of two writers through.
    out = fs.create(where, False)
    out.write(bytearray(json.dumps(record | {"number": number}).encode()))
    out.close()


@contextmanager
def _months_open_together(spark: SparkSession, months: int = 150) -> Iterator[None]:
    """Let a task write that many months at once; otherwise Spark sorts all rows by month first, which spills."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(months))
    try:
        yield
    finally:
        spark.conf.set(name, before)


class MonthlyTable:
    """A table stored by month whose months are replaced together or not at all."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _record(self) -> dict | None:
        return latest_record(self.spark, f"{self.path}/commits")

    def exists(self) -> bool:
        return self._record() is not None

    def read(self) -> DataFrame:
        """All rows, with ``month``; a filter on it skips the other months' files."""
        record = self._record()
        if record is None:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = T.StructType.fromJson(record["schema"])
        folders = [f"{self.path}/data/commit={made}/{MONTH}={month}" for month, made in sorted(record["months"].items())]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(T.StructType([*schema, T.StructField("commit", T.StringType())]))
                .option("basePath", f"{self.path}/data").parquet(*folders).drop("commit"))

    def replace(self, rows: DataFrame, months: Iterable[str | None] | None = None) -> None:
        """Put ``rows``, which have ``month``, in place of the given months, or of the whole table.

        ``rows`` may come from the table itself.  All their months must be among ``months``.
        """
        before, made = self._record(), uuid.uuid4().hex[:12]
        folder = f"{self.path}/data/commit={made}"
        rows = rows.select(*[c for c in rows.columns if c != MONTH], F.col(MONTH).cast("string").alias(MONTH))
        with _months_open_together(rows.sparkSession):
            rows.write.partitionBy(MONTH).parquet(folder, compression="zstd")
        current = {} if months is None or before is None else dict(before["months"])
        for month in months or ():
            current.pop(_NO_MONTH if month is None else month, None)
        written = [name.split("=", 1)[1] for name in names_in(self.spark, folder) if name.startswith(f"{MONTH}=")]
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
        write_record(self.spark, f"{self.path}/commits", {
            "schema": schema.jsonValue(), "months": current | dict.fromkeys(written, made)}, before)
