"""Jobs over whole tables against plain versions of what they report."""

import hashlib
import os
import re
import zlib

import pytest

from barlake.llm import langid, pii


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def stored(spark, tables):
    return {r.doc_id: r for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def luhn(digits):
    total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, reversed(digits))))
    return total % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15),
}


def test_personal_data_equals_plain_patterns(spark, tables, stored):
    rows = pii.document_pii(spark, tables).collect()
    assert len(rows) == len(stored)
    for row in rows:
        found = [(kind, m.start(), m.end()) for kind, (pattern, valid) in PLAIN.items()
                 for m in re.finditer(pattern, stored[row.doc_id].text or "") if valid(m.group())]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(f[0] == kind for f in found) for kind in PLAIN]
        text = ",".join(f"{k}:{a}:{b}" for k, a, b in found)
        assert row.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        spans = row.spans.split(",") if row.spans else []
        assert row.n_spans == len(spans) >= len(found) and set(filter(None, text.split(","))) <= set(spans)


def test_personal_data_keeps_all_columns(spark):
    # A made-up address.
    rows = spark.createDataFrame([("write to a@b.org", "own", 1)], "text string, _t string, _text int")
    row = pii.find(rows).first()
    assert (row._t, row._text, len(row.pii)) == ("own", 1, 1)


def test_languages_of_documents(spark, tables, stored):
    rows = langid.document_languages(spark, tables).collect()
    assert len(rows) == len(stored)
    hits = []
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) and 0 <= row.score <= 1
        text, lang = stored[row.doc_id].text, stored[row.doc_id].lang
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        if row.held_out and lang and len(text or "") > 200:
            hits.append(row.lang_pred == lang)
    assert sum(hits) > 0.95 * len(hits) > 50


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([("½ ② Ⅷ",), ("½ a",)], "text string")
    assert [r.lang_pred for r in langid.classify(docs, {"en": "a house"}).collect()] == ["und", "en"]
    assert langid.classify(docs.limit(0), {"en": "a house"}).collect() == []
    assert langid.sample_texts(spark.createDataFrame([], "text string, lang string")) == {}
