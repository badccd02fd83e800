"""Similarity join of documents on word shingles, and the groups its links form.

Two texts whose shingle sets overlap enough must share something among their
rarest shingles.  Each text is therefore indexed by a prefix of its set in order
of frequency: by single shingles while these are rare, and by pairs of shingles,
from a longer prefix, where they are frequent.  Texts that share an index key are
compared exactly.

Within the texts of one key only links between different groups matter, so they
are first compared with one of their number, and only those that this leaves in
different groups are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.common import read, saved
from barlake.llm.components import components
from barlake.llm.packed import PACKED, bucket_of, pack, unpack
from barlake.llm.tokens import NON_SPACE, mix, text_slices, windows, words

#: Words in a shingle and the least similarity of a link, in hundredths.
SHINGLE, SIMILARITY = 5, 80
#: Shingles that one counting task holds.
BUCKET_TOKENS = 3_000_000
#: Shingles in more documents than this are indexed in pairs.
RARE = 32


def _sets(batch: pa.RecordBatch, shingle: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of a batch with the distinct shingles of each text, as parallel arrays of row and hash.

    A text of fewer words than a shingle has its whole sequence of words as its one shingle.
    """
    for part, data, offsets in text_slices(batch):
        w = words(data, offsets, NON_SPACE)
        row_of, length = w.row_of_word(), np.diff(w.rows)
        rows, hashes = [], []
        for size in range(1, shingle + 1):
            first, found = windows(w, size)
            own = length[row_of[first]] == size if size < shingle else slice(None)
            rows.append(row_of[first][own])
            hashes.append(found[own])
        row, found = np.concatenate(rows), np.concatenate(hashes)
        order = np.lexsort((found, row))
        row, found = row[order], found[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
        yield part, row[new], found[new]


def set_sizes(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, n_shingles`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, row, _ in _sets(batch, shingle):
                n = np.bincount(row, minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n)], names=["doc_id", "n_shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_shingles bigint")


def shared_shingles(docs: DataFrame, shingle: int, similarity: int, buckets: int) -> DataFrame:
    """``doc_id, n, tokens, classes`` for documents that may have a partner.

    ``tokens`` are the shingles that other documents hold too, rarest first;
    a shingle's class grows with the logarithm of how many hold it.  A document
    with too many shingles of its own has no partner and is left out.
    """
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, row, token in _sets(batch, shingle):
                ids, size = part.column("doc_id").to_numpy(), np.bincount(row, minlength=part.num_rows)
                bucket = bucket_of(token, buckets)
                order = np.argsort(bucket, kind="stable")
                row = row[order]
                yield pack(bucket[order], ids[row], size[row], token[order], np.zeros(0, np.uint8))

    def count(table: pa.Table) -> pa.Table:
        doc, size, token, _ = unpack(table)
        order = np.argsort(token, kind="stable")
        edge = np.flatnonzero(np.r_[True, np.diff(token[order]) != 0])
        holders = np.diff(np.r_[edge, len(order)])
        held = np.repeat(holders, holders)
        order, held = order[held > 1], held[held > 1]
        token = mix(token[order] + np.uint64(table.column("bucket")[0].as_py() << 48))
        doc, size, kind = doc[order], size[order], np.minimum(255, 8 * np.log2(held)).astype(np.uint8)
        home = (mix(doc.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((doc, home))
        return pa.Table.from_batches([pack(home[order], doc[order], size[order], token[order], kind[order])])

    def gather(table: pa.Table) -> pa.Table:
        doc, size, token, kind = unpack(table)
        order = np.lexsort((token, kind, doc))
        doc, size, token, kind = doc[order], size[order], token[order], kind[order]
        edge = np.flatnonzero(np.r_[True, np.diff(doc) != 0])
        n, shared = size[edge].astype(np.int64), np.diff(np.r_[edge, len(doc)])
        rows = [(int(doc[a]), int(s), token[a:a + m].astype("<i8").tobytes(), kind[a:a + m].tobytes())
                for a, s, m in zip(edge, n, shared) if 100 * m >= similarity * s]
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(
            (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], names=["doc_id", "n", "tokens", "classes"])

    known = docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
    return (known.mapInArrow(scatter, PACKED).groupBy("bucket").applyInArrow(count, PACKED)
            .groupBy("bucket").applyInArrow(gather, "doc_id bigint, n bigint, tokens binary, classes binary"))


def index_keys(n: int, tokens: np.ndarray, classes: np.ndarray, similarity: int, spare: int) -> np.ndarray:
    """The keys under which a set of ``n`` shingles is indexed when a partner lacks at most ``spare`` of them.

    Own shingles come
    first in order of frequency and can't be shared, so they use up spare ones.
    If no rare shingle of the prefix is shared, more than ``groups`` frequent
    ones are, when the prefix is ``groups`` longer; two of them then fall into
    the same of ``groups`` groups.  ``groups`` depends on the smaller set's
    size, of which the partner's size leaves at most two powers of two open.
    """
    own, rare = n - len(tokens), classes <= 8 * np.log2(RARE)
    singles = min(int(rare.sum()), max(0, spare + 1 - own))
    keys = [mix(tokens[:singles])]
    if own + singles <= spare:
        frequent = tokens[int(rare.sum()):]
        for level in {n.bit_length(), max(1, -(-similarity * n // 100)).bit_length()}:
            groups = max(1, (1 << level) // 32)
            prefix = frequent[:spare + 1 - own - singles + groups]
            group = prefix % np.uint64(groups)
            order = np.argsort(group, kind="stable")
            prefix, group = prefix[order], group[order]
            for step in range(1, len(prefix)):
                same = group[step:] == group[:-step]
                if not same.any():
                    break
                low, high = np.minimum(prefix[step:], prefix[:-step]), np.maximum(prefix[step:], prefix[:-step])
                keys.append(mix(mix(low[same]) + high[same] + np.uint64(level)))
    return np.unique(np.concatenate(keys))


def _index(sets: DataFrame, similarity: int) -> DataFrame:
    """``key, doc_id, n, own, small``: every set's keys; ``own`` counts the shingles that only this set has.  ``small`` marks those for partners that are no smaller.

    A partner of at least the same size shares more of a set than one that may
    be smaller, so a shorter prefix does.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                keys, small = [], []
                for size, t, c in zip(part.column("n"), part.column("tokens"), part.column("classes")):
                    n, tokens, classes = size.as_py(), np.frombuffer(t.as_py(), "<u8"), np.frombuffer(c.as_py(), np.uint8)
                    lacks = [n - -(-similarity * n // 100), n - -(-2 * similarity * n // (100 + similarity))]
                    keys.append(index_keys(n, tokens, classes, similarity, lacks[0]))
                    small.append(np.isin(keys[-1], index_keys(n, tokens, classes, similarity, lacks[1])))
                times = [len(k) for k in keys]
                n = part.column("n").to_numpy()
                own = n - np.array([len(t.as_py()) // 8 for t in part.column("tokens")])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64))] + [
                        pa.array(np.repeat(c, times)) for c in (part.column("doc_id").to_numpy(), n, own)] + [
                        pa.array(np.concatenate(small))], names=["key", "doc_id", "n", "own", "small"])

    return sets.select("doc_id", "n", "tokens", "classes").mapInArrow(run, "key bigint, doc_id bigint, n bigint, own bigint, small boolean")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, n_both, n_any``: sizes of the pairs' intersections and unions."""
    side = lambda c: sets.select(F.col("doc_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("tokens").alias(f"t_{c}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.array([len(np.intersect1d(np.frombuffer(x.as_py(), "<u8"), np.frombuffer(y.as_py(), "<u8"), assume_unique=True))
                             for x, y in zip(batch.column("t_a"), batch.column("t_b"))], np.int64)
            either = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy() - both
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(both), pa.array(either)],
                                             names=["a", "b", "n_both", "n_any"])

    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    return joined.select("a", "b", "n_a", "n_b", "t_a", "t_b").mapInArrow(run, "a bigint, b bigint, n_both bigint, n_any bigint")


def similar_groups(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents link when their shingle sets overlap by ``similarity``
    hundredths of their union; ``component_id`` is the smallest doc_id that
    links lead to.  Words are runs of anything but white space, with A-Z
    lower-cased.  A document without words links with nothing, nor does one
    without an id.  Rows that repeat an id must repeat its text.
    """
    sizes = saved(set_sizes(docs, shingle))
    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    found = saved(shared_shingles(docs, shingle, similarity,
                                  8 + total // BUCKET_TOKENS))
    # Copies are one set: the first stands for all of them.  A set with shingles of its own has no copy.
    whole = F.length("tokens") == 8 * F.col("n")
    marked = found.select("doc_id", "n", F.when(whole, F.xxhash64("tokens")).otherwise(F.col("doc_id")).alias("h"),
                          F.when(whole, F.crc32("tokens")).otherwise(F.lit(-1)).alias("c"))
    first = marked.groupBy("n", "h", "c").agg(F.min("doc_id").alias("first"))
    member = saved(marked.join(first, ["n", "h", "c"]).select("doc_id", "first"))
    sets = saved(found.join(member.filter("doc_id = first").select("doc_id").distinct(), "doc_id"))
    index = saved(_index(sets, similarity))
    linked = 100 * F.col("n_both") >= similarity * F.col("n_any")
    # A key's leader is the text with the smallest share of shingles of its own: the likely original.
    leaders = index.groupBy("key").agg(F.min_by("doc_id", F.struct(F.col("own") / F.col("n"), "doc_id")).alias("b"), F.count("*").alias("holders"),
                                       F.max("small").alias("useful")).filter("holders > 1 and useful")
    # Texts that share a key share its leader: from here on leaders stand for the many keys they lead.
    held = saved(index.withColumnRenamed("doc_id", "a").join(leaders.select("key", "b"), "key").groupBy("a", "b").agg(
        F.first("n").alias("n"), F.first("own").alias("own"), F.max("small").alias("small")))
    stars = saved(_compared(held.filter("a <> b").select("a", "b"), sets))
    links = stars.filter(linked).select("a", "b")
    group = components(links).withColumnRenamed("node", "a")
    common = F.coalesce("n_both", "n")
    named = saved(held.join(group, "a", "left").join(stars.drop("n_any"), ["a", "b"], "left").select(
        "b", "a", "n", "small", F.coalesce("component", "a").alias("group"), common.alias("common"),
        (F.col("n") - F.col("own") - common).alias("other")))
    split = named.groupBy("b").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    left = saved(named.join(split.select("b"), "b").withColumnRenamed("b", "leader"))
    side = lambda c: left.select("leader", "small", *[F.col(x).alias(f"{x}_{c}") for x in ("a", "n", "group", "common", "other")])
    # What two texts share is in their leader too or not: neither part is larger than in either text.
    most = F.least("common_a", "common_b") + F.least("other_a", "other_b")
    rest = side("a").filter("small").drop("small").join(side("b").drop("small"), "leader").filter(
        (F.col("n_a") <= F.col("n_b")) & (100 * F.col("n_a") >= similarity * F.col("n_b")) & (F.col("group_a") != F.col("group_b"))
        & (100 * most >= similarity * (F.col("n_a") + F.col("n_b") - most)))
    rest = _compared(rest.select(F.col("a_a").alias("a"), F.col("a_b").alias("b")).distinct(), sets).filter(linked).select("a", "b")
    all_links = links.unionByName(rest).unionByName(
        member.filter("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    final = components(all_links).withColumnRenamed("node", "doc_id")
    return sizes.join(final, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 85 per cent."""
    return similar_groups(read(spark, tables_dir, "documents").select("doc_id", "text"), 4, 85)
