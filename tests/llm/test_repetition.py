"""Looping words against a plain version of the definition."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from barlake.llm import repetition


def plain_runs(w, min_words=24, min_periods=3):
    """Every longest stretch per period, shortest periods first, so that a stretch keeps its smallest one."""
    found = {}
    for p in range(1, len(w) // min_periods + 1):
        start = 0
        while start + p < len(w):
            end = start + p
            while end < len(w) and w[end] == w[end - p]:
                end += 1
            length = end - start
            if length >= max(min_words, min_periods * p):
                inner = [q for q in range(1, p) if all(w[i] == w[i - q] for i in range(start + q, end))]
                if not inner:
                    found[start, p] = length
            start = max(start + 1, end - p + 1)
    return sorted((s, n, p) for (s, p), n in found.items())


def looping_texts():
    """Made-up texts that loop in many ways: nested, adjacent and overlapping runs, edges, odd characters."""
    rng = random.Random(5)
    out = {1: None, 2: "", 3: " \n ", 4: "x", 5: " ".join("a" * 23), 6: " ".join("a" * 24), 7: "ab " * 12 + "ab",
           8: "\t".join("a b c d e f g h".split() * 3), 9: " ".join("a b c d e f g h i".split() * 3 + ["a", "b"]),
           10: " ".join((["a"] * 24 + ["b"]) * 4), 11: "\x1c  é " * 20, 12: "A a " * 20}
    for i in range(13, 90):
        words = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(1, 4)):
            unit = [rng.choice("abcd") for _ in range(rng.randint(1, 30))]
            words += (unit * 9)[:rng.randrange(len(unit), 9 * len(unit))] + [rng.choice("abcd") for _ in range(rng.randrange(3))]
        out[i] = rng.choice([" ", "\n", " \t"]).join(words)
    return out


@pytest.fixture(scope="module")
def loops():
    return looping_texts()


def test_runs_and_what_they_leave(spark, loops):
    docs = spark.createDataFrame([(i, t, "own") for i, t in loops.items()], "doc_id bigint, text string, top string").repartition(3)
    some = 0
    for row in repetition.collapse_runs(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", loops[row.doc_id] or "")
        runs = plain_runs(words)
        some += len(runs)
        assert [tuple(r) for r in row.runs] == runs
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert row.top == "own"
    assert some > 60


def test_report_names_the_strongest_run(spark, loops):
    docs = spark.createDataFrame(list(loops.items()), "doc_id bigint, text string")
    report = repetition.repetition_report(docs)
    assert [f.dataType.simpleString() for f in report.schema] == ["bigint"] * 6 + ["string"] * 2
    for row in report.collect():
        runs = plain_runs(re.findall(r"[^\x20\x09-\x0D]+", loops[row.doc_id] or ""))
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        text = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert row.runs_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_without_rows_or_ids(spark):
    docs = spark.createDataFrame([(None, "b " * 30), (None, "b " * 30)], "doc_id bigint, text string")
    assert repetition.collapse_runs(docs.limit(0)).collect() == []
    assert [r.collapsed for r in repetition.collapse_runs(docs).collect()] == ["b", "b"]
    with pytest.raises(ValueError):
        repetition.collapse_runs(docs, min_periods=2)


def test_other_lengths(spark, loops):
    docs = spark.createDataFrame(list(loops.items()), "doc_id bigint, text string").filter(F.col("doc_id") < 40)
    for row in repetition.collapse_runs(docs, min_words=5, min_periods=4).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", loops[row.doc_id] or "")
        assert [tuple(r) for r in row.runs] == plain_runs(words, 5, 4)
