"""Duplicate removal against plain Python versions of the same definitions."""

import random
import re

import numpy as np
import pytest

from barlake.llm import linedex, ngramjoin, suffixes, units
from barlake.llm.components import components

BLANK = " \t\n\x0b\x0c\r"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_lines_stay_in_the_first_document_only(docs, texts):
    holders = {}
    for i, t in sorted(texts.items()):
        for line in (t or "").split("\n"):
            holders.setdefault(lower(line.strip(BLANK)), i)
    for row in linedex.remove_repeated_lines(docs).collect():
        lines = (texts[row.doc_id] or "").split("\n")
        keep = [x for x in lines if len(lower(x.strip(BLANK))) < 10 or holders[lower(x.strip(BLANK))] == row.doc_id]
        assert ((row.text or "").split("\n") if keep else [row.text]) == (keep or [""])
        assert (row.n_lines, row.n_dropped, row.digest) == (len(lines), len(lines) - len(keep), "own")


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(3).integers(1, 2**63, 50_000, dtype=np.uint64))
    assert sorted(linedex.PerfectHash.build(keys)(keys)) == list(range(len(keys)))


def test_repeated_units_go_with_their_offsets(docs, texts):
    seen, gone = set(), {}
    for i, t in sorted(texts.items()):
        start, gone[i] = 0, []
        for line in (t or "").split("\n"):
            words, end = re.sub(r"[\W_]+", " ", line.lower()).split(), min(start + len(line) + 1, len(t or ""))
            if len(words) >= 8 and " ".join(words) in seen:
                gone[i].append((start, end))
            seen.add(" ".join(words))
            start = end
    got = units.remove_repeats(docs).collect()
    assert {r.doc_id: [tuple(s) for s in r.removed] for r in got} == gone
    for row in got:
        kept = "".join(c for j, c in enumerate(texts[row.doc_id] or "") if not any(a <= j < b for a, b in gone[row.doc_id]))
        assert (row.text or "") == kept


def test_every_byte_of_a_long_repeat_goes(docs, texts):
    first, want = {}, {}
    for i, t in sorted(texts.items()):
        data = (t or "").encode()
        marks = bytearray(len(data))
        for p in range(len(data) - 49):
            if first.setdefault(data[p:p + 50], i) < i:
                marks[p:p + 50] = b"\1" * 50
        want[i] = bytes(b for b, m in zip(data, marks) if not m)
    got = suffixes.remove_repeated_strings(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == want
    assert all(r.n_removed == sum(s.end - s.start for s in r.spans) for r in got)


@pytest.mark.parametrize("shingle, similarity", [(4, 85), (5, 80)])
def test_similar_documents_form_groups(docs, texts, shingle, similarity):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t or ""))
        sets[i] = {tuple(w[j:j + shingle]) for j in range(max(1, len(w) - shingle + 1))} if w else set()
    name = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= similarity * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
        if _ > 3:
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngramjoin.similar_groups(docs, shingle, similarity).collect()}
    assert got == {i: (len(sets[i]), name[i]) for i in sets}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 40)] + [(90, 80)], "a bigint, b bigint")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {80: 80, 90: 80}


def test_empty_tables(no_docs):
    assert linedex.remove_repeated_lines(no_docs).count() == 0
    assert units.remove_repeats(no_docs).count() == 0
    assert suffixes.remove_repeated_strings(no_docs).count() == 0
    assert ngramjoin.similar_groups(no_docs).count() == 0


def test_repeats_at_the_edges_of_texts(spark):
    words = [f"{w}{i}" for i in range(40) for w in ("amber", "birch", "cedar")]
    shared = [" ".join(words[k:k + 20])[:50 + k] for k in range(0, 40, 2)]
    rows = [(2 * k, s + f" ends here {k}") for k, s in enumerate(shared)] + [(2 * k + 1, s) for k, s in enumerate(shared)]
    rows += [(100 + k, f"{k} begins " + s) for k, s in enumerate(shared)]
    first, want = {}, {}
    for i, t in sorted(rows):
        marks = [False] * len(t)
        for p in range(len(t) - 49):
            if first.setdefault(t[p:p + 50], i) < i:
                marks[p:p + 50] = [True] * 50
        want[i] = "".join(c for c, m in zip(t, marks) if not m)
    got = suffixes.remove_repeated_strings(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in got} == want


def test_a_repeat_goes_from_every_place_of_a_document(spark):
    phrase = "the copper bridge over the quiet river opened again last winter"
    line = f"In a letter to the market she wrote that {phrase}, though nobody there had asked her about it."
    rows = [(1, f"Seven lamps later {phrase} and thunder followed."), (2, f"{line}\n{line}\n{line}")]
    got = suffixes.remove_repeated_strings(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    kept = {r.doc_id: bytes(r.kept).decode() for r in got}
    shared = f" {phrase}"
    assert kept == {1: rows[0][1], 2: rows[1][1].replace(shared, "")}


def plain_removal(texts, min_words):
    """Spans of repeated lines, and of repeated sentences in other lines, and what is left."""
    units = []
    for i, t in texts.items():
        start = 0
        for line in re.findall(r"[^\n]*\n|[^\n]+$", t or ""):
            ends = [m.end() for m in re.finditer(r"[.!?]+[^\S\n]+|[。！？]+", line.rstrip("\n"))] + [len(line.rstrip("\n"))]
            units.append((i, start, 0, start, start + len(line), line))
            if len(ends) > 1:
                units += [(i, start, 1, start + a, start + b, line[a:b]) for a, b in zip([0, *ends], ends)]
            start += len(line)
    first, spans = {}, {i: set() for i in texts}
    words = [" ".join(re.findall(r"[\u3400-\u9fff]|[^\W_\u3400-\u9fff]+", u[5].lower())) for u in units]
    for u, w in sorted(zip(units, words)):
        first[w] = min(first.get(w, (u[0], u[3])), (u[0], u[3]))
    gone = [u for u, w in zip(units, words) if len(w.split()) >= min_words and (u[0], u[3]) > first[w]]
    for i, unit, part, start, end, _ in gone:
        if not part or not any(u[:3] == (i, unit, 0) for u in gone):
            spans[i].add((start, end))
    return {i: (sorted(s), "".join(c for j, c in enumerate(texts[i] or "") if not any(a <= j < b for a, b in s))) for i, s in spans.items()}


def test_repeated_sentences_go_from_inside_new_lines(spark, texts):
    passage = "the copper bridge over the quiet river opened again last winter and nobody came"
    river = "河上的銅橋去年冬天又開放了。"
    made = {1: f"Seven lamps. {passage}. Then what?\nshort line\nİstanbul。{river}", 2: None, 3: "",
            4: f"Later she wrote... {passage.title().replace(' Over', ', over')}!  \"Thunder\" followed.\nSHORT line.\nİ say。{river}吧\nend",
            5: f"{passage}\n{passage}. {passage}.\nshort line"}
    rng = random.Random(3)
    lines = [" ".join(rng.choice(["The river rose.", "It is a long way to the sea!", "No.", "we walked home through seven quiet gardens"])
                      for _ in range(3)) for _ in range(30)]
    made |= {i: "\n".join(rng.choice(lines) for _ in range(rng.randrange(6))) for i in range(10, 60)}
    want = plain_removal(made, 5)
    docs = spark.createDataFrame([(i, t, "own") for i, t in made.items()] + [(None, passage, "own")], "doc_id bigint, text string, unit string")
    got = units.remove_repeats(docs, units.LINE, 5, units.SENTENCE).collect()
    assert {r.doc_id: ([tuple(s) for s in r.removed], r.text or "") for r in got if r.doc_id} == want
    assert want[4][1] == 'Later she wrote... "Thunder" followed.\nSHORT line.\nİ say。吧\nend'
    assert [(r.text, r.unit) for r in got if r.doc_id is None] == [(passage, "own")]


def without_repeats(texts):
    """What is left of each text, string by string."""
    first, out = {}, {}
    for i, t in sorted(texts.items()):
        data = t.encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if first.setdefault(data[p:p + 50], i) < i:
                gone[p:p + 50] = b"\1" * 50
        out[i] = bytes(b for b, g in zip(data, gone) if not g)
    return out


@pytest.mark.parametrize("gathered", [1, 400_000])
def test_frequent_phrases_are_no_repeats_by_themselves(spark, monkeypatch, gathered):
    monkeypatch.setattr(suffixes, "GATHERED", gathered)
    rng = random.Random(11)

    def noise(n):
        return "".join(rng.choice("abcdefghijklmnop ") for _ in range(n))

    # A phrase of 24 characters stands in every text, a longer passage in a few.
    phrase, passage = noise(24), noise(70)
    texts = {i: noise(rng.randrange(60)) + phrase + noise(rng.randrange(60)) for i in range(3000)}
    for i in range(0, 3000, 500):
        texts[i] += passage[i // 500:] + phrase
    got = suffixes.remove_repeated_strings(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3))
    assert {r.doc_id: bytes(r.kept) for r in got.collect()} == without_repeats(texts)
    cuts, often = suffixes.splitters(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), 8, 1)
    assert len(often) and len(cuts)


def test_repeats_in_texts_of_few_letters(spark):
    rng = random.Random(12)
    texts = {i: "".join(rng.choice("ab") * rng.randrange(1, 40) for _ in range(rng.randrange(30))) for i in range(150)}
    rows = [(i, t, 1, 2, 3) for i, t in texts.items()] + [(None, texts[140] or "b", 1, 2, 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, marks int, covers int, copy int")
    got = suffixes.remove_repeated_strings(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in got if r.doc_id is not None} == without_repeats(texts)
    assert all((r.marks, r.covers, r.copy) == (1, 2, 3) for r in got)
    assert [r.n_removed for r in got if r.doc_id is None] == [0]


def test_sorts_strings_key_by_key():
    rows = np.random.default_rng(4).integers(0, 2, (500, 24), dtype=np.uint8)
    rows[:, :20] = rows[:, :1]
    order, same = suffixes.sort_strings(rows)
    strings = [bytes(r) for r in rows[order]]
    assert strings == sorted(strings)
    assert same.tolist() == [False] + [a == b for a, b in zip(strings, strings[1:])]
