"""Removal of repeated lines through a sharded minimal perfect hash.

Every distinct line key of the corpus gets a slot in its shard's arrays: a
short fingerprint, the number of documents that hold it and, where there are
several, the document that keeps it.  A shard is a few bytes a key.  Documents
send their key hashes to the shards in compact lists and get back which lines
to drop; lines themselves are never joined.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.common import read, saved, sha256_text
from barlake.llm.tokens import mix

MIN_CHARS = 10
#: Keys that a shard's arrays hold and lists that one task answers, on average.
SHARD_KEYS, PROBE_KEYS = 1 << 18, 1 << 19
#: Slots per key at each level of the hash; more make it faster and larger.
ROOM = 2.0


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """Distinct 64-bit keys mapped one to one to ``0 .. n - 1``.

    Each level is a bitmap of the slots that exactly one remaining key fell
    on; keys that collide go on to the next level.  A key's number is the
    count of set bits before its own.  Unknown keys get -1 or any number.
    """

    levels: list[np.ndarray]

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys):
            size = max(64, int(ROOM * len(keys)))
            at = _slots(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        out, open_, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, bits in enumerate(self.levels):
            at = _slots(keys[open_], level, len(bits))
            hit = bits[at]
            rank = np.cumsum(bits)
            out[open_[hit]] = base + rank[at[hit]] - 1
            base, open_ = base + int(rank[-1]), open_[~hit]
        return out


@dataclass
class LineIndex:
    """The arrays of one shard."""

    place: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, keepers: np.ndarray) -> "LineIndex":
        place = PerfectHash.build(keys)
        at = place(keys)
        out = cls(place, np.zeros(len(keys), np.uint16), np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.int64))
        out.fingerprints[at] = (keys >> np.uint64(48)).astype(np.uint16)
        out.counts[at], out.keepers[at] = np.minimum(counts, 2**32 - 1), keepers
        return out

    def repeated(self, keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Whether each key is held by several documents and kept by another than ``doc_ids``."""
        if not len(self.counts):
            return np.zeros(len(keys), bool)
        at = self.place(keys)
        known = (at >= 0) & (self.fingerprints[at] == (keys >> np.uint64(48)).astype(np.uint16))
        return known & (self.counts[at] > 1) & (self.keepers[at] != doc_ids)


_BLANK = b" \t\n\x0b\x0c\r"


def line_keys(text: str, min_chars: int = MIN_CHARS) -> tuple[list[bytes], list[int]]:
    """The lines of ``text`` and the hash of each one's key, 0 for keys that are too short to count.

    A key is the line without white space at its ends and with A-Z lower-cased.
    """
    lines, keys = text.encode("utf-8", "surrogatepass").split(b"\n"), []
    for line in lines:
        key = line.strip(_BLANK).lower()
        long = len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars)
        keys.append(xxhash.xxh3_64_intdigest(key) | 1 if long else 0)
    return lines, keys


def _document_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, key``: the distinct countable keys of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(line_keys(t.as_py(), min_chars)[1]) - {0}) for t in batch.column("text")]
            flat = np.fromiter((k for keys in found for k in keys), np.uint64, sum(map(len, found)))
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(keys) for keys in found])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(flat.view(np.int64))], names=["doc_id", "key"])

    known = docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    return known.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, key bigint")


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().to_numpy(zero_copy_only=False)


def build_index(keys: DataFrame, shards: int) -> DataFrame:
    """``shard, probes, arrays``: one row per shard with the pickled arrays of its :class:`LineIndex`.

    ``keys`` has one row per document and distinct key; ``probes`` counts them.
    """
    counted = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("keeper"))

    def build(group: pa.Table) -> pa.Table:
        n = _column(group, "n")
        index = LineIndex.build(_column(group, "key").view(np.uint64), n, _column(group, "keeper"))
        arrays = pickle.dumps((index.place.levels, index.fingerprints, index.counts, index.keepers))
        return pa.table({"shard": group.column("shard")[:1], "probes": [int(n.sum())], "arrays": [arrays]})

    return counted.withColumn("shard", F.pmod("key", F.lit(shards))).groupBy("shard").applyInArrow(
        build, "shard bigint, probes bigint, arrays binary")


def repeated_keys(keys: DataFrame, shards: int) -> DataFrame:
    """``doc_id, drop``: for each document the keys that an earlier document holds too.

    A shard that many documents ask is copied, and each copy answers a part of
    them, so one line that stands in every document doesn't slow a task down.
    """
    index = saved(build_index(keys, shards).withColumn("copies", 1 + F.floor(F.col("probes") / PROBE_KEYS)))
    copies = index.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1)).alias("copy"))
    probes = keys.withColumn("shard", F.pmod("key", F.lit(shards))).join(index.select("shard", "copies"), "shard")
    probes = probes.select("shard", F.pmod(F.xxhash64("doc_id"), F.col("copies")).alias("copy"), "doc_id", "key")

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not held.num_rows or not asked.num_rows:
            return asked.select(["doc_id", "key"]).slice(0, 0)
        levels, *arrays = pickle.loads(held.column("arrays")[0].as_py())
        index = LineIndex(PerfectHash(levels), *arrays)
        drop = index.repeated(_column(asked, "key").view(np.uint64), _column(asked, "doc_id"))
        return asked.select(["doc_id", "key"]).filter(pa.array(drop))

    dropped = probes.groupBy("shard", "copy").cogroup(copies.groupBy("shard", "copy")).applyInArrow(
        answer, "doc_id bigint, key bigint")
    return dropped.groupBy("doc_id").agg(F.collect_set("key").alias("drop"))


def remove_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without lines that stand in a document of smaller ``doc_id``, plus ``n_lines`` and ``n_dropped``.

    Lines count as equal when their keys do (see :func:`line_keys`); keys under
    ``min_chars`` code points always stay.  A document keeps all its copies of
    a line that it is first to hold.  NULL and empty texts are one empty line.
    Documents without an id keep their lines and don't count for others; rows
    that repeat an id count as one document.
    """
    keys = saved(_document_keys(docs, min_chars))
    drops = repeated_keys(keys, 1 + keys.count() // SHARD_KEYS)
    kept = [c for c in docs.columns if c not in ("drop", "n_lines", "n_dropped")]
    none = F.lit(None).cast("bigint")
    schema = docs.select(*kept, none.alias("n_lines"), none.alias("n_dropped")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for value, drop in zip(batch.column("text"), batch.column("drop")):
                text, gone = value.as_py(), frozenset(drop.as_py() or ())
                if not gone:
                    texts.append(text)
                    counts.append(((text or "").count("\n") + 1, 0))
                    continue
                lines, own = line_keys(text, min_chars)
                left = [x for x, k in zip(lines, np.array(own, np.uint64).view(np.int64).tolist()) if k not in gone]
                texts.append(b"\n".join(left).decode("utf-8", "surrogatepass"))
                counts.append((len(lines), len(lines) - len(left)))
            columns = [pa.array(texts, batch.schema.field("text").type) if c == "text" else batch.column(c) for c in kept]
            columns += [pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "n_lines", "n_dropped"])

    return docs.select(*kept).join(drops, "doc_id", "left").select(*kept, "drop").mapInArrow(run, schema)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from every document and the digest of what is left."""
    cleaned = remove_repeated_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", sha256_text(F.coalesce("text", F.lit(""))).alias("kept_sha256"))
