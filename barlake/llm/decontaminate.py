"""Finding benchmark passages in documents by a prefix-filtered set join.

An item is cut into windows of words; a document is contaminated where it holds
a whole window.  A window is a set of shingles, and a document that contains the
window contains its rarest shingle, so that one alone is looked up.  The few
documents words around each find then tell whether the window is there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.common import read, saved
from barlake.llm.tokens import ALNUM, LOWER, Words, hash_filter, passes, text_slices, windows, words

#: Words in a window and in a shingle.  A shorter item is one window, and one shingle when shorter than that.
WINDOW, SHINGLE = 10, 4


def _shingles(w: Words, sizes: range) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for size in sizes:
        first, hashes = windows(w, size)
        yield size, first, hashes.view(np.int64)


def item_windows(items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """``item_id, words, shingles`` for every distinct window of every item.

    ``shingles`` are ``struct<shingle, size, at>`` with ``at`` the shingle's place in the window.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                w = words(data, offsets, ALNUM)
                low = LOWER[data].tobytes()
                out: dict[str, list] = {"item_id": [], "words": [], "shingles": []}
                found = {size: dict(zip(first.tolist(), hashes.tolist()))
                         for size, first, hashes in _shingles(w, range(1, shingle + 1))}
                for row, item_id in enumerate(part.column("item_id")):
                    a, b = int(w.rows[row]), int(w.rows[row + 1])
                    length = min(window, b - a)
                    size = min(shingle, length)
                    for at in range(a, b - length + 1 if length else a):
                        out["item_id"].append(item_id.as_py())
                        out["words"].append([low[w.starts[i]:w.ends[i]].decode("utf-8", "replace")
                                             for i in range(at, at + length)])
                        out["shingles"].append([{"shingle": found[size][i], "size": size, "at": i - at}
                                                for i in range(at, at + length - size + 1)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out["item_id"], part.schema.field("item_id").type), pa.array(out["words"], pa.list_(pa.string())),
                     pa.array(out["shingles"], pa.list_(pa.struct(
                         [("shingle", pa.int64()), ("size", pa.int32()), ("at", pa.int32())])))], names=list(out))

    kind = dict(items.dtypes)["item_id"]
    made = items.select("item_id", "text").mapInArrow(run, f"item_id {kind}, words array<string>, "
                                                      "shingles array<struct<shingle:bigint,size:int,at:int>>")
    return made.groupBy("item_id", "words").agg(F.first("shingles").alias("shingles"))


def shingle_counts(docs: DataFrame, wanted: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``shingle, n``: how often the documents hold each of the benchmark's shingles."""
    bits = docs.sparkSession.sparkContext.broadcast(hash_filter(wanted.select(F.col("shingle").alias("hash"))))
    sizes = [r["size"] for r in wanted.select("size").distinct().collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch):
                w = words(data, offsets, ALNUM)
                for size in sizes:
                    hashes = windows(w, size)[1].view(np.int64)
                    found, n = np.unique(hashes[passes(bits.value, hashes)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["shingle", "n"])

    return docs.select("text").mapInArrow(run, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))


def candidates(docs: DataFrame, prefixes: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, finds``: where a document holds a prefix shingle, with the words around it.

    A find has the shingle's place in the document (``at``), the place of the
    first of its ``near`` words, and all words a window could reach.
    """
    bits = docs.sparkSession.sparkContext.broadcast(hash_filter(prefixes.select(F.col("shingle").alias("hash"))))
    sizes = [r["size"] for r in prefixes.select("size").distinct().collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                w = words(data, offsets, ALNUM)
                low = LOWER[data].tobytes()
                finds: list[list] = [[] for _ in range(part.num_rows)]
                row_of = w.row_of_word()
                for size in sizes:
                    first, hashes = windows(w, size)
                    hashes = hashes.view(np.int64)
                    hit = passes(bits.value, hashes)
                    for i, h in zip(first[hit].tolist(), hashes[hit].tolist()):
                        row = row_of[i]
                        a, b = int(w.rows[row]), int(w.rows[row + 1])
                        left, right = max(a, i + size - window), min(b, i + window)
                        near = [low[w.starts[j]:w.ends[j]].decode("utf-8", "replace") for j in range(left, right)]
                        finds[row].append({"shingle": h, "at": i - a, "left": left - a, "near": near})
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(w.rows)), pa.array(finds, pa.list_(pa.struct(
                        [("shingle", pa.int64()), ("at", pa.int64()), ("left", pa.int64()), ("near", pa.list_(pa.string()))])))],
                    names=["doc_id", "n_words", "finds"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words bigint, "
        "finds array<struct<shingle:bigint,at:bigint,left:bigint,near:array<string>>>")


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every document.

    ``n_hit`` counts the words inside any occurrence of a window, ``items``
    lists the ids of items with one.  Words are runs of digits, letters and
    characters outside ASCII, with A-Z lower-cased; NULL and empty texts have
    none, and items without words are never found.  Rows that repeat a doc_id
    repeat its text and count as one document.
    """
    cut = saved(item_windows(items, window, shingle))
    every = cut.select(F.explode("shingles").alias("s")).select("s.shingle", "s.size").distinct()
    counts = saved(shingle_counts(docs, every, shingle))
    spread = cut.select("item_id", "words", F.explode("shingles").alias("s")).join(
        counts.withColumnRenamed("shingle", "_s"), F.col("s.shingle") == F.col("_s"))
    # A window that lacks one of its shingles in the corpus drops out with the inner join's rarest count.
    rarest = spread.groupBy("item_id", "words").agg(
        F.min_by("s", F.struct("n", "s.shingle", "s.at")).alias("s"))
    prefixes = saved(rarest.select("item_id", "words", "s.shingle", "s.size", F.col("s.at").alias("offset")))
    found = saved(candidates(docs, prefixes, window).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.first("finds").alias("finds")))
    near = found.select("doc_id", "n_words", F.explode("finds").alias("f")).select("doc_id", "n_words", "f.*")
    start, length = F.col("at") - F.col("offset"), F.size("words")
    hits = near.join(prefixes, "shingle").filter(
        (start >= 0) & (start + length <= F.col("n_words"))
        & (F.slice("near", (start - F.col("left") + 1).cast("int"), length) == F.col("words"))
    ).select("doc_id", start.alias("start"), (start + length).alias("end"), "item_id")
    reach = F.max("end").over(Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    covered = (hits.groupBy("doc_id", "start").agg(F.max("end").alias("end")).withColumn("reach", reach)
               .withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce("reach", F.lit(0)))))
               .groupBy("doc_id").agg(F.sum("new").alias("n_hit")))
    named = hits.groupBy("doc_id").agg(F.collect_set("item_id").alias("items"))
    none = F.array().cast(f"array<{dict(items.dtypes)['item_id']}>")
    return found.select("doc_id", "n_words").join(covered, "doc_id", "left").join(named, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    found = find_items(read(spark, tables_dir, "documents").select("doc_id", "text"), read(spark, tables_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
