"""Detection and removal of periodic runs: words that loop with a fixed period.

Every stretch of ``2 ** k`` words gets a name, equal stretches of one text the same
one; names of one length follow from pairs of names of half that length.  Where a
stretch comes again within twice its length, the distance is a period to try, and
the names of all lengths tell at once how far it holds to both sides.  Neighbouring
places that propose the same period belong to one run, so only the first is tried.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.common import sha256_text
from barlake.llm.tokens import NON_SPACE, as_strings, spelled, text_slices

#: A run has at least so many words, and at least so many periods.  Fewer than three periods would need other proposals.
MIN_WORDS, MIN_PERIODS = 24, 3
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class _Texts:
    """Words of several texts: their bytes without white space, lengths, codes, and each row's range of words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.letters, self.sizes, self.rows = spelled(data, offsets, NON_SPACE)
        code = as_strings(self.letters, self.sizes).dictionary_encode().indices.to_numpy().astype(np.int64)
        # Words of different texts never count as equal.
        self.codes = code + np.repeat(np.arange(len(offsets) - 1), np.diff(self.rows)) * (len(code) + 1)

    def joined(self, keep: np.ndarray) -> list[bytes]:
        """The kept words of each text with single blanks between them."""
        sizes = self.sizes[keep]
        out = np.full(int(sizes.sum()) + len(sizes), 0x20, np.uint8)
        letters = self.letters[np.repeat(keep, self.sizes)]
        out[np.arange(len(letters)) + np.repeat(np.arange(len(sizes)), sizes)] = letters
        ends = np.r_[0, np.cumsum(sizes + 1)][np.r_[0, np.cumsum(keep)][self.rows]]
        return [out[a:max(a, b - 1)].tobytes() for a, b in zip(ends[:-1], ends[1:])]


def _named(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for every repeated key and -1 for the others, with all places in order of key, and which equal their successor."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.r_[same, False] | np.r_[False, same] if len(keys) else np.zeros(0, bool)
    names = np.full(len(keys), -1, np.int64)
    names[order] = np.where(repeated, np.cumsum(np.r_[True, ~same])[:len(keys)], -1)
    return names, order, same


def _reach(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, or with ``back`` those before them."""
    done = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        names, step = levels[k], 1 << k
        x, y = (a - done - step, b - done - step) if back else (a + done, b + done)
        fits = (x >= 0) & (y < len(names))
        left, right = names[np.where(fits, x, 0)], names[np.where(fits, y, 0)]
        done += np.where(fits & (left >= 0) & (left == right), step, 0)
    return done


def find_runs(codes: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """``start, length, period`` of every longest run in ``codes``, by start, then period.

    The period is the smallest one of the run.  A run of period ``p`` holds a
    stretch of ``2 ** k >= p`` words that comes again after exactly ``p`` words;
    ``first`` is the longest stretch that fits every shorter period.
    """
    first = max(0, int(min_words * (min_periods - 1) / min_periods).bit_length() - 1)
    names, order, same = _named(codes)
    levels, found, k, at = [names], [], 0, np.arange(len(codes))
    while same.any():
        if k >= first:
            here, step = at[order[:-1]][same], at[order[1:]][same] - at[order[:-1]][same]
            period = np.zeros(len(codes) + 1, np.int64)
            period[here] = np.where(step <= 2 << k, step, 0)
            new = np.flatnonzero((period[:-1] > 0) & (period[:-1] != np.r_[0, period[:-2]]))
            found.append(np.stack([new, period[new]], axis=1))
        half = 1 << k
        at = np.flatnonzero((names[:-half] >= 0) & (names[half:] >= 0)) if half < len(names) else np.zeros(0, np.int64)
        part, order, same = _named(names[at] * (len(codes) + 1) + names[at + half] if len(at) else at)
        names = np.full(len(codes), -1, np.int64)
        names[at] = part
        levels.append(names)
        k += 1
    if not found:
        return np.zeros((0, 3), np.int64)
    place, period = np.concatenate(found).T
    start = place - _reach(levels, place, place + period, back=True)
    length = place + period + _reach(levels, place, place + period, back=False) - start
    long = length >= np.maximum(min_words, min_periods * period)
    runs = np.unique(np.stack([start, period, length], axis=1)[long], axis=0)
    return runs[:, [0, 2, 1]]


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, the text without the repetitions.

    Words are runs of anything but white space, numbered from 0.  A run is a
    longest stretch of words with one smallest ``period`` that has at least
    ``min_words`` words and ``min_periods`` periods (three at least).  Of each run
    its first period stays; a word goes when any run has it after that.  What is
    left is joined by single blanks, also in texts without a run.  NULL and empty
    texts have no runs and collapse to an empty text.  Rows are judged one by one,
    so repeated ids or rows don't matter; columns named ``runs`` or ``collapsed``
    are replaced.
    """
    if min_periods < 3:
        raise ValueError("min_periods must be 3 or more")
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    schema = docs.select(*kept, F.lit(None).cast(RUNS).alias("runs"), F.lit(None).cast("string").alias("collapsed")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                texts = _Texts(data, offsets)
                runs = find_runs(texts.codes, min_words, min_periods)
                steps = np.zeros(len(texts.codes) + 1, np.int64)
                np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
                np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
                edges = np.searchsorted(runs[:, 0], texts.rows)
                local = runs - np.repeat(texts.rows[:-1], np.diff(edges))[:, None] * np.array([1, 0, 0])
                own = pa.StructArray.from_arrays([pa.array(c) for c in local.T], fields=list(_RUN))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), own),
                     pa.array(texts.joined(np.cumsum(steps)[:-1] == 0), pa.binary()).cast(pa.string())],
                    names=[*kept, "runs", "collapsed"])

    return docs.select(kept).mapInArrow(run, schema)


def strongest(runs: Column) -> Column:
    """The run with most periods, compared exactly; of equal ones the first."""
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the strongest one, and digests of all runs and of what is left."""
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("top", strongest(F.col("runs")))
    line = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        sha256_text(F.array_join(F.transform(line, lambda s: F.concat(s, F.lit("\n"))), "")).alias("runs_sha256"),
        sha256_text(F.col("collapsed")).alias("collapsed_sha256"))
