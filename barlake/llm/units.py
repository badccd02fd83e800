"""Removal of lines, paragraphs and sentences that repeat across documents.

Units are compared by a digest of their normalised text.  The earliest ranked
occurrence of a unit stays; every other one is removed, and its place in the
original text is reported.  Units may be cut further, lines into sentences for
example: a part goes on its own where the unit around it is new, so a passage is also
found in the middle of a line.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.common import read, saved, sha256_text

LINE, PARAGRAPH = r"\n", r"\n[^\S\n]*\n\s*"
SENTENCE = r"[.!?]+[^\S\n]+|[\u3002\uff01\uff1f]+"
#: Shorter sentences, and lines like them, are common phrases rather than copies.
MIN_WORDS = 5
#: A word of letters and digits, or one character of a script that puts no blanks between words.
_ALONE = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[^\W_{_ALONE}]+|[{_ALONE}]")
SPANS = "array<struct<start:bigint,end:bigint>>"


def unit_digests(docs: DataFrame, separator: str = LINE, min_words: int = 8, inner: str | None = None) -> DataFrame:
    """``doc_id, unit, part, start, end, digest`` of every unit of at least ``min_words`` words, and of its parts.

    Case, punctuation and white space don't count.  ``start`` and ``end`` are
    code point offsets; ``end`` includes the separator after the unit, so
    cutting a span leaves no empty unit behind.  ``inner`` separates the parts of a
    unit; ``part`` tells them from whole units, and ``unit`` is where the unit starts.
    """
    cut, parts = re.compile(separator), re.compile(inner) if inner else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                start = 0
                for stop, end in [*(m.span() for m in cut.finditer(value)), (len(value), len(value))]:
                    ends = [m.span() for m in parts.finditer(value, start, stop)] if parts else []
                    found, at = [], start
                    for left, right in [*ends, (stop, stop)]:
                        found.append((at, right, _WORD.findall(value[at:left].lower())))
                        at = right
                    whole = [w for _, _, words in found for w in words]
                    for i, (a, b, words) in enumerate([(start, end, whole), *(found if len(found) > 1 else [])]):
                        if len(words) >= min_words:
                            rows.append((doc_id, start, i > 0, a, b, hashlib.md5(" ".join(words).encode()).digest()))
                    start = end
            kinds = {"doc_id": pa.int64(), "unit": pa.int64(), "part": pa.bool_(), "start": pa.int64(), "end": pa.int64(), "digest": pa.binary()}
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())],
                                             names=list(kinds))

    return docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, unit bigint, part boolean, start bigint, end bigint, digest binary")


def repeated_spans(units: DataFrame) -> DataFrame:
    """``doc_id, removed``: the spans of each document whose unit stands earlier, by doc_id and then place.

    A digest that makes up more than a thousandth of all units would crowd one
    task of a join.  There are fewer than a thousand of these, so they are broadcast.
    """
    units, at = saved(units), F.struct("doc_id", "start")
    first = saved(units.groupBy("digest").agg(F.min(at).alias("first"), F.count("*").alias("n")).filter("n > 1"))
    limit = units.count() / 1000
    often = F.broadcast(first.filter(F.col("n") > limit))
    seen = units.join(often, "digest").unionByName(
        units.join(often, "digest", "left_anti").join(first.filter(F.col("n") <= limit), "digest"))
    span = F.struct("start", "end")
    later = seen.filter(at > F.col("first")).groupBy("doc_id", "unit").agg(
        F.max(F.when(~F.col("part"), span)).alias("whole"), F.collect_set(F.when(F.col("part"), span)).alias("parts"))
    spans = F.when(F.col("whole").isNotNull(), F.array("whole")).otherwise(F.col("parts"))
    return later.groupBy("doc_id").agg(F.sort_array(F.flatten(F.collect_list(spans))).alias("removed"))


def remove_repeats(docs: DataFrame, separator: str = LINE, min_words: int = 8, inner: str | None = None) -> DataFrame:
    """``docs`` with repeated units cut from ``text`` and their original offsets in ``removed``.

    With ``inner``, repeated parts of units that are new as a whole go too.
    ``doc_id`` names a document: rows that repeat an id repeat its text and
    are treated alike.  Documents without an id or text keep what they have.
    Other columns keep their names and values; a column ``removed`` is replaced.
    """
    spans = repeated_spans(unit_digests(docs, separator, min_words, inner))
    joined = docs.drop("removed").join(spans, "doc_id", "left")
    removed = F.coalesce("removed", F.array().cast(SPANS))
    pieces = F.transform(removed, lambda s, i: F.substr(
        F.col("text"), (F.coalesce(F.get(removed, i - 1)["end"], F.lit(0)) + 1).cast("int"),
        (s["start"] - F.coalesce(F.get(removed, i - 1)["end"], F.lit(0))).cast("int")))
    tail = F.substr(F.col("text"), (F.coalesce(F.try_element_at(removed, F.lit(-1))["end"], F.lit(0)) + 1).cast("int"))
    return joined.select(*[F.when(F.size(removed) > 0, F.concat(F.array_join(pieces, ""), tail)).otherwise(
        F.col("text")).alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "removed"],
        removed.alias("removed"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document repeats lines or sentences of an earlier one, and what is left of it."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, LINE, MIN_WORDS, SENTENCE).select(
        "doc_id", F.size("removed").cast("long").alias("n_removed"), "removed",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("kept_chars"), sha256_text(F.coalesce("text", F.lit(""))).alias("kept_sha256"))
