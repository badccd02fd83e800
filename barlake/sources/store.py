"""A deployment's tables: read-only inputs plus a writable folder.

Raw logs are append-only.  A log is read as the union of its delivered
base table (``<base>/<name>.parquet``) and whatever this deployment has
appended under ``<root>/<name>``; appends add files and never rewrite
what is there.  A log may be replaced whole, by a compacted copy for
example: it then lives in a folder of its own that a record names, and
neither base nor older folder is read any more.  Marts live only under
``root``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barlake import schemas
from barlake.session import new_run_folder
from barlake.sources.commits import files_below, latest_record, write_record
from barlake.sources.tables import empty, read_table, table_exists, write_table


class TableStore:
    def __init__(self, spark: SparkSession, root: str | None, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.base = base.rstrip("/") if base else None

    @classmethod
    def for_run(cls, spark: SparkSession, base: str | None, purpose: str) -> "TableStore":
        """A store whose writable folder is new, under the shared checkpoint root."""
        return cls(spark, new_run_folder(spark, purpose), base)

    def path(self, name: str) -> str:
        if self.root is None:
            raise ValueError("this store is read-only: it has no writable folder")
        return f"{self.root}/{name}"

    def _replaced(self, name: str) -> dict | None:
        """The record of the log that stands in place of the delivered one, if any."""
        return latest_record(self.spark, self.path(f"_logs/{name}")) if self.root is not None else None

    def log_path(self, name: str) -> str:
        """The folder that takes the rows appended to a log."""
        record = self._replaced(name)
        return self.path(record["folder"] if record else name)

    def _written(self, name: str) -> bool:
        return self.root is not None and table_exists(self.spark, self.log_path(name))

    def base_path(self, name: str) -> str | None:
        return f"{self.base}/{name}.parquet" if self.base else None

    def has_base(self, name: str) -> bool:
        bp = self.base_path(name)
        return bp is not None and table_exists(self.spark, bp)

    def exists(self, name: str) -> bool:
        return self.has_base(name) or self._written(name)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        schema = schema or schemas.TABLES[name]
        parts = []
        if self._replaced(name) is None and self.has_base(name):
            parts.append(read_table(self.spark, self.base_path(name), schema))
        if self._written(name):
            parts.append(read_table(self.spark, self.log_path(name), schema, recursive=True))
        if not parts:
            return empty(self.spark, schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_written(self, name: str, schema: T.StructType) -> DataFrame:
        """Only what this deployment wrote under ``root``."""
        return read_table(self.spark, self.log_path(name), schema, recursive=True)

    def append(self, name: str, df: DataFrame, required: Sequence[str] | None = None) -> None:
        """Add rows; NULLs in ``required`` columns (by default the table's own, none for ``()``) stop the write."""
        checked = schemas.REQUIRED.get(name, ()) if required is None else required
        write_table(df, self.log_path(name), "append", checked, table=name)

    def replace_log(self, name: str, change: Callable[[DataFrame], DataFrame]) -> None:
        """Put ``change(log)`` in place of the log in one step.

        Until then readers see the log as it was, also after a stop.  Rows
        appended meanwhile would be lost, so the step fails if there are any.
        """
        before, files = self._replaced(name), self._log_files(name)
        folder = f"{name}-{uuid.uuid4().hex[:12]}"
        # A folder of its own inside, as further appends go beside it.
        change(self.read(name)).write.parquet(self.path(f"{folder}/replaced"))
        if self._log_files(name) != files:
            raise RuntimeError(f"{name} grew while it was being replaced; nothing was changed")
        write_record(self.spark, self.path(f"_logs/{name}"), {"folder": folder}, before)

    def _log_files(self, name: str) -> list[str]:
        return files_below(self.spark, self.log_path(name))
