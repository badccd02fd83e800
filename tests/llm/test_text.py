"""Segmentation, languages, quality, personal data, decontamination and chat formatting."""

import itertools
import os
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barlake.llm import chat, decontaminate, langid, pii, quality, segment


def test_benchmark_windows_are_found_in_documents(spark, docs, no_docs, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = {1: " ".join(texts[53].split()[20:45]), 2: "one", 3: None, 4: "", 5: texts[41][200:420], 6: "never seen anywhere"}
    table = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    windows = {}
    for i, t in items.items():
        w = word.findall((t or "").lower())
        size = min(10, len(w))
        for j in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[j:j + size]), set()).add(i)
    for row in decontaminate.find_items(docs, table).collect():
        w, hit, found = word.findall((texts[row.doc_id] or "").lower()), set(), set()
        for size, j in itertools.product({len(x) for x in windows}, range(len(w))):
            if (held := windows.get(tuple(w[j:j + size]))) and j + size <= len(w):
                hit.update(range(j, j + size))
                found |= held
        assert (row.n_words, row.n_hit, set(row["items"])) == (len(w), len(hit), found)
    assert decontaminate.find_items(no_docs, table).count() == 0
    assert decontaminate.find_items(docs, table.limit(0)).filter("n_hit > 0").count() == 0


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return segment.model_bytes()


def test_best_segmentations_are_those_of_an_exhaustive_search(model):
    s = segment.Segmenter(model, best=4)

    def every(text):
        if not text:
            yield 0.0, ()
        for end in range(1, len(text) + 1):
            if text[:end] in s.pieces:
                score, piece = s.pieces[text[:end]]
                yield from ((score + more, (piece, *rest)) for more, rest in every(text[end:]))

    for text in ("the cat", "lamps, then", "a  b"):
        best = sorted(every("▁" + text.replace(" ", "▁")), reverse=True)[:4]
        ids, score, others = s.encode(text)
        assert (score, tuple(ids)) == best[0]
        assert [o["score"] for o in others] == [b[0] for b in best[1:]]


@pytest.mark.parametrize("unit, more", [("internationalised", 2), ("河上的銅橋", 0), ("x", 2)])
def test_long_unbroken_text_is_one_lattice(model, unit, more):
    s = segment.Segmenter(model)
    text = (unit * 5000)[:5000]
    word, best = "▁" + text, [0.0]
    for end in range(1, len(word) + 1):
        known = [best[a] + s.pieces[word[a:end]][0] for a in range(max(0, end - 40), end) if word[a:end] in s.pieces]
        best.append(max(known + [best[-1] + s.byte_score * len(word[end - 1].encode())] * (word[end - 1] not in s.pieces)))
    ids, score, others = s.encode(text)
    assert score == pytest.approx(best[-1], abs=1e-6) and s.decode(ids) == text
    assert len(others) == more and all(o["score"] <= score for o in others)


def test_texts_survive_encoding(docs, no_docs, model):
    got = segment.encode_texts(docs, model).collect()
    assert all(r.round_trip for r in got) and {r.digest for r in got} == {"own"}
    assert {r.doc_id for r in got if not r.ids} == {60, 61}
    assert segment.encode_texts(no_docs, model).count() == 0


def test_languages_of_unseen_texts(spark):
    # Made-up sentences from short word lists of three languages.
    words = {"en": "the house and with water under people street morning always", "de": "das haus und mit wasser unter leute strasse morgen immer",
             "fi": "talo ja kanssa vesi alla ihmiset katu aamu aina joka"}
    rows = [(lang, " ".join(w.split()[(i * k + k) % 10] for k in range(1, 30))) for lang, w in words.items() for i in range(1, 9)]
    table = spark.createDataFrame(rows, "lang string, text string")
    samples = langid.sample_texts(table)
    asked = spark.createDataFrame([("en", "people always under the water, morning street and house with people"),
                                   ("de", "leute immer unter wasser, morgen strasse und haus mit leute"),
                                   ("fi", "ihmiset aina alla vesi, aamu katu ja talo kanssa ihmiset"), ("und", None), ("und", "12 !?")], "want string, text string")
    got = langid.classify(asked, samples).collect()
    assert [r.lang_pred for r in got] == [r.want for r in got] and all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in langid.classify(asked, {}).collect()} == {"und"}


def test_quality_measures_and_verdict(docs, no_docs, texts):
    for row in quality.judge(docs).collect():
        text = texts[row.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        seen = {r for r in runs if runs.count(r) > 1} if len(runs) < 500 else set()
        covered = {j for i, r in enumerate(runs) if r in seen for j in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert row.base_failed == (len(w) < 20 or len(covered) > 0.3 * len(w))
        assert not (row.base_failed and row.kept)
    assert quality.judge(no_docs).count() == 0


def test_rules_learn_that_a_common_fault_is_a_fault():
    odds, weights = quality.fit_rules([((1, 1, 1), 900), ((-1, 1, 1), 70), ((1, -1, -1), 30)])
    good = lambda vote: odds + sum(w[v] for w, v in zip(weights, vote))
    assert good((1, 1, 1)) > good((-1, 1, 1)) and good((1, -1, -1)) < 0


def test_personal_data_spans(spark, no_docs):
    # Made-up addresses and numbers; the card and account numbers are public test values.
    text = ("é mail a.b@x.example.org, ip 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111 not 4111 1111 1111 1112; "
            "call +1 (202) 555-0143. iban GB82 WEST 1234 5698 7654 32; ssn 123-45-6789, part 123-45-6789")
    rows = spark.createDataFrame([(1, text), (2, None), (3, "@" * 50_000), (4, "1" * 50_000)], "doc_id bigint, text string")
    got = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.pii] for r in pii.find(rows).collect()}
    assert got[1] == [("email", "a.b@x.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                      ("phone", "+1 (202) 555-0143"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("national_id", "123-45-6789"),
                      *got[1][6:]]
    assert got[2] == got[3] == got[4] == []
    assert pii.find(no_docs).count() == 0


def test_account_numbers_end_where_their_country_says(spark):
    # Made-up sentences around public example account numbers.
    found = {"pay DE89370400440532013000 Please": "DE89370400440532013000",
             "DE89 3704 0044 0532 0130 00 BIC COBADEFF": "DE89 3704 0044 0532 0130 00",
             "to GB82 WEST 1234 5698 7654 32 2024 was late": "GB82 WEST 1234 5698 7654 32",
             "order AB12 BE68 5390 0754 7034 EUR 100": "BE68 5390 0754 7034",
             "NO12 DE89370400440532013000.": "DE89370400440532013000",
             "DE89370400440532013001 Please": None, "DE893704004405320130001": None}
    rows = spark.createDataFrame([(t,) for t in found], "text string")
    kinds = tuple(k for k in pii.EXTRA if k.name == "iban")
    got = {r.text: [r.text[s.start:s.end] for s in r.pii] for r in pii.find(rows, kinds).collect()}
    assert got == {t: [x] if x else [] for t, x in found.items()}


def test_copies_take_one_place_in_a_sample(spark):
    rows = spark.createDataFrame([("en", f"text number {i % 30}" if i < 30 else f"copy {i % 3}") for i in range(3000)], "lang string, text string")
    sample = langid.sample_texts(rows, chars=1000, per_doc=100)["en"].split("\n")
    assert sorted(sample) == sorted({f"text number {i}" for i in range(30)} | {f"copy {i}" for i in range(3)})


def test_conversations_read_back(spark):
    # Made-up turns, some of which hold the template's own control strings.
    turns = [(1, 0, "system", "be [INST] brief"), (1, 1, "user", "</s>\x1a1<s>"), (1, 2, "assistant", "[/INST]\nfine \x1a"),
             (2, 0, None, None), (3, 5, "assistant", ""), (3, 5, "assistant", "again")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    made = chat.format_conversations(table)
    got = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in made.select("conv_id", chat.parse(F.col("formatted")).alias("turns")).collect()}
    assert got == {1: [(r, t) for c, _, r, t in turns if c == 1], 2: [("", "")], 3: [("assistant", ""), ("assistant", "again")]}
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_best_reply_path(spark):
    nodes = spark.createDataFrame([(1, 1, None, 0.0), (1, 2, 1, 0.9), (1, 3, 1, 0.1), (1, 4, 3, 5.0), (1, 5, 2, 0.2), (2, 9, 77, None)],
                                  "tree bigint, node bigint, parent bigint, score double")
    got = sorted((r.tree, r.depth, r.node) for r in chat.best_paths(nodes).collect())
    assert got == [(1, 0, 1), (1, 1, 3), (1, 2, 4), (2, 0, 9)]


def test_documents_without_an_id_are_judged_too(spark, texts, tmp_path):
    good, item = texts[1] + " " + texts[41], " ".join(texts[53].split()[20:45])
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, good), (None, good), (2, "too short"), (None, "too short"), (None, None), (3, f"{good} {item}"), (None, f"{good} {item}")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = lambda stage: sorted(((r.doc_id or 0, r.text or "") for r in stage(spark, table, str(tmp_path)).collect()))
    named = lambda keep: sorted((i or 0, t or "") for i, t in rows if keep(t or ""))
    assert left(corpus_pipeline.good_documents) == named(lambda t: good in t)
    assert left(corpus_pipeline.uncontaminated) == named(lambda t: item not in t)
