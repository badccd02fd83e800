"""From raw documents to training tokens, stage by stage.

Every stage takes the session, the documents so far and the folder of tables,
and works on all its predecessor kept.  Between stages the documents are
written to the shared checkpoint folder and read again, so a lost executor
never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import decontaminate, linedex, ngramjoin, quality, segment
from barlake.llm.common import read
from barlake.session import new_run_folder


def _key() -> Column:
    """What names a document in a join: its id, or without one its text, as verdicts depend on nothing else."""
    return F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.sha2("text", 256)).alias("text"))


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rejected = quality.judge(docs.select(_key().alias("_key"), "text")).filter("not kept").select("_key")
    return docs.withColumn("_key", _key()).join(rejected, "_key", "left_anti").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines of earlier ones; one with nothing left goes."""
    cleaned = linedex.remove_repeated_lines(docs).filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    groups = ngramjoin.similar_groups(docs.select("doc_id", "text"))
    return docs.join(groups.filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")


def uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontaminate.find_items(docs.select(_key().alias("doc_id"), "text"), read(spark, tables_dir, "benchmark"))
    hit = found.filter("n_hit > 0").select(F.col("doc_id").alias("_key"))
    return docs.withColumn("_key", _key()).join(hit, "_key", "left_anti").select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every remaining document as the ids of its best segmentation, with the runners-up."""
    return segment.encode_texts(docs, segment.model_bytes())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", uncontaminated),
    ("sentencepiece", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the documents table."""
    docs, folder = read(spark, tables_dir, "documents"), new_run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
