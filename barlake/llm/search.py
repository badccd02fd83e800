"""Ranking every document for many queries at once.

Queries share most of their common words.  Terms that several queries have
together form shared sets; a document's score for such a set is summed once and
used by every query that contains it, sets being built from smaller sets.  Each
task keeps only the best documents of every query, so what is shuffled depends on
the number of queries, not on how many documents match.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.common import read
from barlake.llm.tokens import ALNUM, LOWER, as_strings, spelled, text_slices

#: Bytes of query text ranked in one pass over the documents, and partial scores a task holds at once.
BLOCK_BYTES, SCORES_AT_ONCE = 1 << 20, 1 << 22

#: The same ranking by joining every term of every query with every document that has it.
RANKED_DOCUMENTS_SQL = r"""
with terms as (
    select doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from documents),
asked as (
    select item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from benchmark),
sizes as (select doc_id, count(*) as n from terms group by doc_id),
corpus as (select count(*) as docs, sum(n)::bigint as total from sizes),
held as (select doc_id, term, count(*) as tf from terms group by doc_id, term),
weights as (
    select term, floor(1000 * ln((2 * docs + 2)::double / (2 * count(*) + 1)))::bigint as w
    from held, corpus group by term, docs),
scores as (
    select item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // total))))::bigint as score
    from asked join held using (term) join weights using (term) join sizes using (doc_id), corpus
    group by item_id, doc_id)
select item_id, row_number() over (partition by item_id order by score desc, doc_id)::int as rank, doc_id, score
from scores where score > 0
qualify rank <= 10
"""


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    letters, sizes, rows = spelled(LOWER[data], offsets, ALNUM)
    return as_strings(letters, sizes), rows


class SharedSets:
    """The terms of several queries, split into sets that they share.

    Nodes are numbered: first the leaves, a term with how often a query has it,
    then sets, each the union of two earlier nodes.  ``rounds`` lists the sets in an order
    in which both parts come first; a query is the union of ``nodes[starts[i]:starts[i + 1]]``.
    """

    def __init__(self, queries: list[dict[bytes, int]]):
        popular = Counter(leaf for q in queries for leaf in q.items())
        # The most popular terms come first in every query, so queries that share terms share neighbours.
        leaves = sorted(popular, key=lambda leaf: (-popular[leaf], leaf))
        number = {leaf: i for i, leaf in enumerate(leaves)}
        self.terms = sorted({term for term, _ in leaves})
        place = {term: i for i, term in enumerate(self.terms)}
        self.leaf_term = np.array([place[term] for term, _ in leaves], np.int64)
        self.leaf_times = np.array([times for _, times in leaves], np.int64)
        self.rounds: list[tuple[int, np.ndarray]] = []
        size, parts = len(leaves), [sorted(number[leaf] for leaf in q.items()) for q in queries]
        while True:
            common = Counter(pair for p in parts for pair in zip(p, p[1:]))
            made: dict[tuple[int, int], int] = {}
            parts = [self._united(p, common, made, size) for p in parts]
            if not made:
                break
            self.rounds.append((size, np.array(list(made), np.int64)))
            size += len(made)
        self.size = size
        self.nodes = np.array([node for p in parts for node in p], np.int64)
        self.starts = np.cumsum([0, *map(len, parts)])[:-1]

    @staticmethod
    def _united(part: list[int], common: Counter, made: dict[tuple[int, int], int], size: int) -> list[int]:
        """``part`` with neighbours that other queries have too replaced by their set."""
        out, i = [], 0
        while i < len(part):
            pair = tuple(part[i:i + 2])
            if common[pair] > 1 and common[pair] >= common[tuple(part[i + 1:i + 3])]:
                out.append(made.setdefault(pair, size + len(made)))
                i += 2
            else:
                out.append(part[i])
                i += 1
        return out

    def scores(self, by_term: np.ndarray) -> np.ndarray:
        """A row per query with every document's score, from a row per term."""
        sums = np.empty((self.size, by_term.shape[1]), np.int64)
        sums[:len(self.leaf_term)] = by_term[self.leaf_term] * self.leaf_times[:, None]
        for first, pairs in self.rounds:
            sums[first:first + len(pairs)] = sums[pairs[:, 0]] + sums[pairs[:, 1]]
        return np.add.reduceat(sums[self.nodes], self.starts, axis=0)


def _counts(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How often each text has each of ``terms`` (a row per text), and each text's number of terms of any kind."""
    words, rows = _terms(data, offsets)
    place = pc.index_in(words, value_set=terms).fill_null(-1).to_numpy().astype(np.int64)
    of_row = np.repeat(np.arange(part.num_rows), np.diff(rows))[place >= 0]
    counts = np.bincount(of_row * len(terms) + place[place >= 0], minlength=part.num_rows * len(terms))
    return counts.reshape(part.num_rows, len(terms)), np.diff(rows)


def _pieces(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of ``batch`` with so few texts that ``width`` numbers for each stay within ``SCORES_AT_ONCE``."""
    step = max(1, SCORES_AT_ONCE // max(1, width))
    for at in range(0, batch.num_rows, step):
        yield from text_slices(batch.slice(at, step))


def corpus_statistics(docs: DataFrame, terms: list[bytes]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents hold each of ``terms``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, total = pa.array(terms, pa.large_binary()), np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for piece in _pieces(batch, len(terms)):
                counts, sizes = _counts(*piece, wanted)
                total += np.r_[(counts > 0).sum(axis=0), (sizes > 0).sum(), sizes.sum()]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["at", "n"])

    found = docs.select("text").mapInArrow(run, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(terms) + 2, np.int64)
    total[found.column("at").to_numpy()] = found.column("n").to_numpy()
    return int(total[-2]), int(total[-1]), total[:-2]


def _best(found: list[np.ndarray], top: int) -> np.ndarray:
    """The ``top`` rows of ``query, score, document`` of every query, best first."""
    query, score, doc = np.concatenate(found, axis=1)
    order = np.lexsort((doc, -score, query))
    query = query[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return np.stack([query, score[order], doc[order]])[:, place < top]


def _rank_block(docs: DataFrame, items: pa.Table, kind: str, top: int) -> DataFrame | None:
    """``query, item_id, score, doc_id``: the best documents of every task for each item of the block, whose ids are of type ``kind``."""
    data = items.select(["text"]).combine_chunks().to_batches()
    queries: list[dict[bytes, int]] = []
    for batch in data:
        for _, letters, offsets in text_slices(batch):
            words, rows = _terms(letters, offsets)
            words = words.to_pylist()
            queries += [Counter(words[a:b]) for a, b in zip(rows[:-1], rows[1:])]
    some = [i for i, q in enumerate(queries) if q]
    if not some:
        return None
    ids, plan = items.column("item_id").combine_chunks().take(pa.array(some)), SharedSets([queries[i] for i in some])
    n_docs, n_terms, held = corpus_statistics(docs, plan.terms)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in held], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, best = pa.array(plan.terms, pa.large_binary()), np.zeros((3, 0), np.int64)
        least = np.ones(len(ids), np.int64)
        for batch in batches:
            for piece in _pieces(batch, plan.size):
                tf, sizes = _counts(*piece, terms)
                length = 25 + 75 * sizes * n_docs // max(1, n_terms)
                gain = weight * (1_000_000_000 * tf // np.maximum(1, 1000 * tf + 8 * length[:, None]))
                scores = plan.scores(np.ascontiguousarray(gain.T))
                query, row = np.nonzero(scores >= least[:, None])
                doc = piece[0].column("doc_id").to_numpy(zero_copy_only=False)
                best = _best([best, np.stack([query, scores[query, row], doc[row]])], top)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(ids)) == top)
                least[full] = best[1][np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(best[0]), ids.take(pa.array(best[0])), pa.array(best[1]), pa.array(best[2])],
                                         names=["query", "item_id", "score", "doc_id"])

    return docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, f"query bigint, item_id {kind}, score bigint, doc_id bigint")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` best documents for the text of every item.

    Terms are runs of digits, letters and characters outside ASCII, with A-Z
    lower-cased.  A term counts more the fewer documents hold it, and the more often
    a document has it for its length; scores are whole numbers.  Equal scores rank by
    ``doc_id``; documents that share no term with an item, or only terms that nearly
    all hold, don't appear.  NULL and empty texts have no terms.  Every row of
    ``docs`` is a document, also where ids repeat; one without an id counts for the
    statistics but isn't ranked.
    Rows of ``items`` equal in id and text count once.  Items are taken in
    blocks of about ``BLOCK_BYTES``, with two passes over the documents for each.
    """
    items = items.select("item_id", "text").dropDuplicates()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, made = 1 + total // BLOCK_BYTES, []
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        ranked = _rank_block(docs, own, dict(items.dtypes)["item_id"], top)
        if ranked is not None:
            best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
            made.append(ranked.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top))
    out = docs.sparkSession.createDataFrame([], items.select("item_id").schema).selectExpr(
        "item_id", "0 as rank", "0L as doc_id", "0L as score")
    for ranked in made:
        out = out.unionByName(ranked.select("item_id", "rank", "doc_id", "score"))
    return out


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest in wording to every benchmark item."""
    return rank_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
