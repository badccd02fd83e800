"""Typed scans and writes of Parquet tables.

Reads always apply a declared schema.  A table that was never written
reads as an empty DataFrame of that schema, which lets a first run and a
later run share one code path.  Writes reject NULLs in required columns
inside the write job itself, with no extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def partitions_for(df: DataFrame, mb: int = 8) -> int:
    """Into how many tasks to shuffle ``df``: the session's number, or one for every ``mb`` MB of the files it reads."""
    spark = df.sparkSession
    path, conf = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()
    files = [path(f) for f in df.inputFiles()]
    size = sum(f.getFileSystem(conf).getFileStatus(f).getLen() for f in files)
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // (mb << 20)))


@contextmanager
def shuffles_sized_for(df: DataFrame) -> Iterator[None]:
    """Let every shuffle of the jobs run inside have at least as many partitions as ``df``'s size asks for.

    Adaptive execution merges partitions that turn out small but can't split large ones for a sort or a count.
    """
    conf, name = df.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(name)
    conf.set(name, str(partitions_for(df)))
    try:
        yield
    finally:
        conf.set(name, before)


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               recursive: bool = False) -> DataFrame:
    """Scan Parquet at ``path`` with ``schema``; empty when it does not exist.

    ``recursive`` also reads files in sub-folders (per-batch folders of an
    append-only log) without treating them as partitions.
    """
    if not table_exists(spark, path):
        return empty(spark, schema)
    reader = spark.read.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    try:
        df = reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return empty(spark, schema)
        raise
    return df.select(*[F.col(f.name) for f in schema.fields])


def required_present(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def split_required(df: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows whose required columns are all set, the other rows)."""
    ok = required_present(required)
    return df.filter(ok), df.filter(~ok)


def enforce_required(df: DataFrame, required: Sequence[str], table: str) -> DataFrame:
    """Rows of ``df``, failing the job on the first row with a NULL required column.

    The check is a filter that is true for good rows and raises for bad
    ones, so it runs inside the consuming job without an extra pass.
    """
    if not required:
        return df
    check = F.when(required_present(required), F.lit(True)).otherwise(
        F.raise_error(F.lit(f"NULL in a required column of {table}")))
    return df.filter(check)


def write_table(df: DataFrame, path: str, mode: str = "append",
                required: Sequence[str] = (), partition_by: Sequence[str] = (),
                table: str = "table") -> None:
    """Write ``df`` to ``path``; ``overwrite`` with ``partition_by`` replaces only touched partitions."""
    writer = enforce_required(df, required, table).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a headed CSV seed (benchmark map, sample bars or metadata) with declared types.

    ``FAILFAST`` rejects a malformed or mistyped row instead of reading it
    as NULLs.  Array columns are written as ``[a, b]`` text and parsed here.
    """
    arrays = [f for f in schema.fields if isinstance(f.dataType, T.ArrayType)]
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) if f in arrays else f
                                for f in schema.fields])
    df = spark.read.csv(path, header=True, schema=text_schema, mode="FAILFAST")
    for f in arrays:
        inner = F.regexp_replace(F.col(f.name), r"^\s*\[|\]\s*$", "")
        parsed = F.when(F.col(f.name).isNull(), F.lit(None)).otherwise(
            F.filter(F.transform(F.split(inner, ","), lambda x: F.trim(x)), lambda x: x != ""))
        df = df.withColumn(f.name, F.sort_array(parsed).cast(f.dataType))
    return df
