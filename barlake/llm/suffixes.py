"""Removal of long byte strings that stand in an earlier document.

Sorting every suffix of a corpus would multiply its size, so only those that can
tell a repeat are sorted.  In each string of ``LENGTH`` bytes one place is marked, the
first whose ``LEAD`` bytes hash lowest.  Equal strings mark the same place, so two
documents that share a string also share a marked lead.  Neighbouring strings mostly mark
the same place and are handled together, as one piece of text around it.

Leads are range-partitioned first, without text, to find those that two documents have.
Only pieces around these are then partitioned the same way, at splitters from a
sample, and sorted byte by byte within their range, and neighbours in that order are compared.  A range never
ends within a lead, so no repeat lies across two ranges.  A lead so frequent that it would
fill a range has its strings dealt out one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.common import read, saved
from barlake.llm.packed import PACKED, bucket_of, pack, unpack
from barlake.llm.tokens import prefix_hashes, range_hashes, text_slices

LENGTH, LEAD = 50, 20
#: Bytes of text whose marks one task sorts, and bytes sampled for each such task.
BUCKET_BYTES, SAMPLE_BYTES = 12_000_000, 120_000
#: Marks that one row for each range carries together, at least.
GATHERED = 200_000
#: Rows of bytes copied at once, which bounds what a copy takes besides its result.
AT_ONCE = 1 << 16
#: A mark has at most so many strings, and its piece of text so many bytes, filled up to whole sort keys.
STRINGS = LENGTH - LEAD + 1
PIECE, WIDTH = LENGTH + STRINGS - 1, 88
_PIECES = "bucket int, settled boolean, docs binary, starts binary, strings binary, text binary"
_RANGES = "doc_id bigint, starts binary, ends binary"


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


class Marks:
    """Marked places of several texts: row, place, the lead's hash, and the first and last start of a string that marks it."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        start = np.arange(max(0, len(data) - LENGTH + 1))
        start = start[start + LENGTH <= np.repeat(offsets[1:], np.diff(offsets))[:len(start)]]
        prefix = prefix_hashes(data)
        every = np.arange(max(0, len(data) - LEAD + 1))
        # The place in the low half makes the first of equally low leads win.
        key = range_hashes(prefix, every, every + LEAD) >> np.uint64(32) << np.uint64(32) | every.astype(np.uint64)
        place = (_lowest(key, STRINGS)[start] & np.uint64(0xFFFFFFFF)).astype(np.int64) if len(start) else start
        new = np.flatnonzero(np.r_[True, place[1:] != place[:-1]]) if len(start) else start
        self.low, self.high = start[new], start[np.r_[new[1:], len(start)] - 1] if len(start) else start
        self.at = place[new]
        self.row = np.searchsorted(offsets, self.low, "right") - 1
        self.token = range_hashes(prefix, self.at, self.at + LEAD)


def sort_strings(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of a byte matrix, and which row of that order equals the one before.

    Multikey quicksort on keys of eight bytes: rows are sorted by the first key,
    then only those still equal by the next one.
    """
    keys = np.ascontiguousarray(chars).view(">u8")
    order = np.argsort(keys[:, 0].astype(np.uint64), kind="stable")
    same = np.r_[False, keys[order[1:], 0] == keys[order[:-1], 0]] if len(order) else np.zeros(0, bool)
    for column in range(1, keys.shape[1]):
        tied = np.flatnonzero(same | np.r_[same[1:], False])
        if not len(tied):
            break
        key = keys[order[tied], column].astype(np.uint64)
        within = np.lexsort((key, np.cumsum(~same)[tied]))
        order[tied], key = order[tied][within], key[within]
        same[tied[1:]] &= key[1:] == key[:-1]
    return order, same


def _columns(values: np.ndarray, kind: str) -> bytes:
    """All first bytes, then all second bytes, and so on: high bytes are mostly zero and compress well."""
    return np.ascontiguousarray(values.astype(kind).view(np.uint8).reshape(len(values), -1).T).tobytes()


def _values(data: bytes, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel().astype(np.int64)


def _ranges(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Table:
    """A row per document with its ranges, merged where they meet."""
    kinds = {"doc_id": pa.int64(), "starts": pa.binary(), "ends": pa.binary()}
    if not len(doc):
        return pa.table({name: pa.array([], kind) for name, kind in kinds.items()})
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    # Places of later documents are moved behind all of earlier ones, so one running maximum serves them all.
    shift = np.cumsum(np.r_[False, doc[1:] != doc[:-1]]) << 32
    reach = np.maximum.accumulate(end + shift)
    new = np.flatnonzero(np.r_[True, (start + shift)[1:] > reach[:-1]])
    end = (reach - shift)[np.r_[new[1:], len(doc)] - 1].astype("<u4")
    doc, start = doc[new], start[new].astype("<u4")
    cut = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    spans = list(zip(cut, np.r_[cut[1:], len(doc)]))
    return pa.table({"doc_id": doc[cut], "starts": pa.array([start[a:b].tobytes() for a, b in spans], pa.binary()),
                     "ends": pa.array([end[a:b].tobytes() for a, b in spans], pa.binary())})


def _within(ranges: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Whether each byte of the texts lies in one of its row's ranges."""
    steps = np.zeros(offsets[-1] + 1, np.int64)
    for i, own in enumerate(ranges.to_pylist()):
        for r in own or ():
            for side, step in (("starts", 1), ("ends", -1)):
                np.add.at(steps, np.minimum(np.frombuffer(r[side], "<u4") + offsets[i], offsets[i + 1]), step)
    return np.cumsum(steps)[:-1] > 0


def _by_document(ranges: DataFrame, name: str) -> DataFrame:
    return ranges.groupBy("doc_id").agg(F.collect_list(F.struct("starts", "ends")).alias(name))


def _ordinal(token: np.ndarray) -> np.ndarray:
    """Tokens as signed numbers in the same order."""
    return (token >> np.uint64(1)).astype(np.int64)


def splitters(docs: DataFrame, buckets: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Leads that cut the marks into about ``buckets`` equal ranges, and those that alone would fill a quarter of one.

    Both come from a sample of documents.  They decide which task sorts what,
    never what is found.  The driver gets some bytes for every ``BUCKET_BYTES`` of text.
    """
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch):
                yield pa.RecordBatch.from_arrays([pa.array(_ordinal(Marks(data, offsets).token))], names=["token"])

    part = docs.select("text").sample(min(1.0, buckets * SAMPLE_BYTES / max(total, 1)), seed=1)
    counts = saved(part.mapInArrow(tokens, "token bigint").groupBy("token").count())
    shares = [i / buckets for i in range(1, buckets)]
    found = counts.agg(F.percentile_approx("token", shares, 20 * buckets).alias("cuts"), F.sum("count").alias("n")).first()
    often = counts.filter(F.col("count") * 4 * buckets > F.lit(found["n"] or 0)).filter("count > 1")
    return np.unique(np.array(found["cuts"] or [], np.int64)), np.array(sorted(r["token"] for r in often.collect()), np.int64)


def _gathered(batches: Iterator[pa.RecordBatch], find: Callable[..., tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """What ``find`` gets from each slice of the texts, put together to ``GATHERED`` entries or more, so few rows carry them."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        for piece in text_slices(batch):
            held.append(find(*piece))
            if sum(len(h[0]) for h in held) >= GATHERED:
                yield tuple(map(np.concatenate, zip(*held)))
                held = []
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def shared_leads(docs: DataFrame, cuts: np.ndarray, often: np.ndarray) -> DataFrame:
    """``doc_id, starts, ends``: the marks of each document whose lead another one has too, but for those ``often`` found."""
    def find(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        m = Marks(data, offsets)
        some = ~np.isin(_ordinal(m.token), often)
        return part.column("doc_id").to_numpy()[m.row[some]], m.token[some], (m.at - offsets[m.row])[some]

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, token, at in _gathered(batches, find):
            bucket = np.searchsorted(cuts, _ordinal(token), "right")
            order = np.argsort(bucket, kind="stable")
            place = at[order].astype("<u4").view(np.uint8).reshape(-1, 4)
            yield pack(bucket[order], doc[order], np.zeros(len(order)), token[order], place)

    def resolve(table: pa.Table) -> pa.Table:
        doc, _, token, place = unpack(table)
        order = np.argsort(token, kind="stable")
        start = np.flatnonzero(np.r_[True, token[order][1:] != token[order][:-1]])
        mixed = np.minimum.reduceat(doc[order], start) != np.maximum.reduceat(doc[order], start)
        some = order[np.repeat(mixed, np.diff(np.r_[start, len(order)]))]
        at = place.view("<u4")[some].astype(np.int64)
        return _ranges(doc[some], at, at + 1)

    return docs.mapInArrow(scatter, PACKED).groupBy("bucket").applyInArrow(resolve, _RANGES)


def _pieces(data: np.ndarray, low: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """The text around each mark as a row of bytes; after it come zeros, then how many strings it has."""
    out = np.zeros((len(low), WIDTH), np.uint8)
    every = sliding_window_view(np.r_[data, np.zeros(PIECE, np.uint8)], PIECE)
    for at in range(0, len(low), AT_ONCE):
        part = slice(at, at + AT_ONCE)
        out[part, :PIECE] = every[low[part]] * (np.arange(PIECE) < (strings[part] + LENGTH - 1)[:, None])
    out[:, -1] = strings
    return out


def _packed_pieces(bucket: np.ndarray, doc: np.ndarray, start: np.ndarray, pieces: np.ndarray, settled: bool) -> pa.RecordBatch:
    """One row per bucket; settled marks go without their text."""
    order = np.argsort(bucket, kind="stable")
    bucket, doc, start, pieces = bucket[order], doc[order], start[order], pieces[order]
    edge = np.r_[np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket)]
    inside = np.arange(PIECE) < (pieces[:, -1:].astype(int) + LENGTH - 1)
    rows = [(int(bucket[a]), settled, _columns(doc[a:b], "<i8"), _columns(start[a:b], "<u4"), pieces[a:b, -1].tobytes(),
             b"" if settled else pa.compress(pieces[a:b, :PIECE][inside[a:b]].tobytes(), "zstd", asbytes=True))
            for a, b in zip(edge[:-1], edge[1:])]
    kinds = {"bucket": pa.int32(), "settled": pa.bool_()} | dict.fromkeys(("docs", "starts", "strings", "text"), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and number of strings of each mark, and the text of all of them in a row."""
    none = np.zeros(0, np.int64)
    doc, start, strings = (np.concatenate([none, *(_values(v, kind) for v in table.column(name).to_pylist())])
                           for name, kind in (("docs", "<i8"), ("starts", "<u4"), ("strings", "u1")))
    text = [pa.decompress(t, int((np.frombuffer(s, np.uint8).astype(int) + LENGTH - 1).sum()), "zstd", asbytes=True)
            for t, s in zip(table.column("text").to_pylist(), table.column("strings").to_pylist()) if t]
    return doc, start, strings, np.frombuffer(b"".join(text), np.uint8)


def _first_documents(rows: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The group of equal ones that each row belongs to, the groups' first documents, and one row of each."""
    order, same = sort_strings(rows)
    start = np.flatnonzero(~same)
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(~same) - 1
    return group, np.minimum.reduceat(doc[order], start) if len(order) else doc, order[start]


def _repeated_strings(pieces: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For pieces that all differ, which of their strings also stand in a piece of an earlier document."""
    count = pieces[:, -1].astype(np.int64)
    piece = np.repeat(np.arange(len(pieces)), count)
    at = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    strings = np.zeros((len(piece), -(-LENGTH // 8) * 8), np.uint8)
    for begin in range(0, len(piece), AT_ONCE):
        part = slice(begin, begin + AT_ONCE)
        strings[part, :LENGTH] = sliding_window_view(pieces, LENGTH, axis=1)[piece[part], at[part]]
    group, earliest, _ = _first_documents(strings, first[piece])
    out = np.zeros((len(pieces), STRINGS), bool)
    out[piece, at] = earliest[group] < first[piece]
    return out


def repeats_around(docs: DataFrame, buckets: int, cuts: np.ndarray, often: np.ndarray) -> DataFrame:
    """``doc_id, starts, ends``: bytes in strings that an earlier document has.

    ``docs`` has the marks to compare in ``marks``.  Where texts that are read together
    have the same piece, all but the first document's are settled there and travel without text.
    """
    def find(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        m, ids = Marks(data, offsets), part.column("doc_id")
        named = ids.is_valid().to_numpy(zero_copy_only=False)[m.row]
        ids, ordinal = ids.fill_null(0).to_numpy(), _ordinal(m.token)
        frequent = np.isin(ordinal, often)
        some = np.flatnonzero(named & ~frequent & _within(part.column("marks"), offsets)[m.at])
        bucket, low, count, row = np.searchsorted(cuts, ordinal[some], "right"), m.low[some], (m.high - m.low + 1)[some], m.row[some]
        hot = np.flatnonzero(named & frequent)
        if len(hot):
            each = (m.high - m.low + 1)[hot]
            at = np.repeat(m.low[hot] - np.cumsum(each) + each, each) + np.arange(each.sum())
            own = bucket_of(range_hashes(prefix_hashes(data), at, at + LENGTH), buckets)
            bucket, low, count = np.r_[bucket, own], np.r_[low, at], np.r_[count, np.ones(len(at), np.int64)]
            row = np.r_[row, np.repeat(m.row[hot], each)]
        return bucket, ids[row], low - offsets[row], _pieces(data, low, count)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, doc, start, pieces in _gathered(batches, find):
            group, first, _ = _first_documents(pieces, doc)
            later = doc > first[group]
            for some, settled in ((later, True), (~later, False)):
                yield _packed_pieces(bucket[some], doc[some], start[some], pieces[some], settled)

    def resolve(table: pa.Table) -> pa.Table:
        settled = table.column("settled")
        doc, start, strings, _ = _unpacked(table.filter(settled))
        covers = [(doc, start, start + strings + LENGTH - 1)]
        doc, start, strings, text = _unpacked(table.filter(pc.invert(settled)))
        size = strings + LENGTH - 1
        pieces = _pieces(text, np.cumsum(size) - size, strings)
        group, first, one = _first_documents(pieces, doc)
        later = doc > first[group]
        covers.append((doc[later], start[later], (start + size)[later]))
        # The first document of a piece may still repeat single strings, which stand in other pieces.
        repeated = _repeated_strings(pieces[one], first)
        rest = np.flatnonzero(~later)
        rest = rest[repeated.any(axis=1)[group[rest]]]
        which, at = np.nonzero(repeated[group[rest]])
        at += start[rest[which]]
        covers.append((doc[rest[which]], at, at + LENGTH))
        return _ranges(*map(np.concatenate, zip(*covers)))

    return docs.mapInArrow(scatter, _PIECES).groupBy("bucket").applyInArrow(resolve, _RANGES)


def later_copies(docs: DataFrame) -> DataFrame:
    """``doc_id`` of every document of ``LENGTH`` bytes or more whose whole text an earlier one has."""
    keys = saved(docs.filter(F.octet_length("text") >= LENGTH).select("doc_id", F.sha2("text", 256).alias("digest")))
    first = keys.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    return keys.join(first, "digest").filter("doc_id > first").select("doc_id").distinct()


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept`` (bytes), ``n_bytes``, ``n_removed`` and ``spans`` in place of ``text``.

    Every byte goes that lies in a ``LENGTH``-byte string which also starts in a
    document of smaller ``doc_id``, judged on the texts as they come.  ``spans``
    are the removed byte ranges.  NULL texts are empty.  Documents without an id
    stay whole and don't count for others; rows that repeat an id repeat its text.
    """
    known = docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("bigint"), "text")
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 8 + total // BUCKET_BYTES
    cuts, often = splitters(known, buckets, total)
    copies = saved(later_copies(known))
    marks = saved(shared_leads(known, cuts, often).join(copies, "doc_id", "left_anti"))
    made = {"kept": "binary", "n_bytes": "bigint", "n_removed": "bigint", "spans": "array<struct<start:bigint,end:bigint>>"}
    others = [c for c in docs.columns if c not in ("text", *made)]
    # Other columns travel in one, so their names can't clash with those used here.
    texts = docs.select(F.struct(*others).alias("others"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = texts.select("others", *[F.lit(None).cast(t).alias(c) for c, t in made.items()]).schema
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                rows, within = [], _within(part.column("covers"), offsets)
                for a, b, copy in zip(offsets[:-1], offsets[1:], part.column("copy").to_pylist()):
                    text, gone = data[a:b], within[a:b] | copy
                    edges = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
                    rows.append((text[~gone].tobytes(), len(text), int(gone.sum()),
                                 [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]))
                yield pa.RecordBatch.from_arrays([part.column("others")] + [
                    pa.array([r[j] for r in rows], t) for j, t in enumerate((pa.binary(), pa.int64(), pa.int64(), span))],
                    names=["others", *made])

    # All joins deal the texts by document alike, so Spark ships them once.
    marked = texts.join(_by_document(marks, "marks"), "doc_id", "left")
    covers = _by_document(repeats_around(marked, buckets, cuts, often), "covers")
    found = texts.join(covers, "doc_id", "left").join(copies.withColumn("copy", F.lit(True)), "doc_id", "left")
    return found.select("others", "text", "covers", F.coalesce("copy", F.lit(False)).alias("copy")).mapInArrow(
        cut, schema).select("others.*", *made)


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document an earlier one already says."""
    cut = remove_repeated_strings(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
