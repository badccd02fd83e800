"""Shards: even sizes, gapless slots, and linked documents kept together."""

import os
import random
import zlib
from collections import Counter, defaultdict

import pytest

from barlake.llm import sharding


def shards_of(df, shards):
    """Rows with their shard, once sizes and slots are as they should be."""
    rows = df.collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    return rows


def test_numbers_rows_of_groups_larger_than_a_task(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([0, 0, 0, 1, 5])) for i in range(500)]
    got = sharding.numbered(spark.createDataFrame(rows, "key bigint, g int").repartition(7), ["key"], "g").collect()
    seen = Counter()
    for key, g in sorted(rows):
        assert next(r.slot for r in got if r.key == key) == seen[g]
        seen[g] += 1


def test_groups_that_fit_stay_whole(spark):
    rng = random.Random(2)
    # A third of the rows are copies of one text; small groups and single documents make up the rest.
    groups = [0] * 400 + [g for g in range(1, 120) for _ in range(rng.randint(2, 6))] + [None] * 300
    rng.shuffle(groups)
    docs = spark.createDataFrame([(i, g, "own") for i, g in enumerate(groups)], "doc_id bigint, text bigint, slot string")
    rows = shards_of(sharding.balanced_shards(docs, ["text"], shards=8), 8)
    places = defaultdict(set)
    for r in rows:
        assert r.text == groups[r.doc_id]
        places[r.text].add(r.shard)
    # Three shards could hold the large group; small ones already whole may keep it out of some.
    assert len(places[0]) <= 6
    assert sum(len(places[g]) > 1 for g in range(1, 120)) <= 8


def test_several_kinds_of_links(spark):
    docs = spark.createDataFrame([(i, i % 30, i // 10 if i < 60 else None) for i in range(120)], "doc_id int, a int, b int")
    shards_of(sharding.balanced_shards(docs, ["a", "b"], shards=4), 4)


@pytest.mark.parametrize("ids", [[], [1], [None, None, 5, 5, 5], list(range(17))])
def test_few_and_odd_rows(spark, ids):
    docs = spark.createDataFrame([(i, "same") for i in ids], "doc_id bigint, text string")
    assert len(shards_of(sharding.balanced_shards(docs, ["text"], shards=16), 16)) == len(ids)


def test_job_over_documents(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    out = sharding.sharded_documents(spark, path)
    assert [(f.name, f.dataType.simpleString()) for f in out.schema] == [
        ("doc_id", "bigint"), ("size", "bigint"), ("text_crc32", "bigint"), ("law", "string"), ("shard", "int"),
        ("slot", "bigint"), ("grown_shard", "int")]
    places = defaultdict(set)
    for r in shards_of(out, 16):
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "rows", None)
        places[data].add(r.shard)
    assert sum(len(p) > 1 for p in places.values()) <= 3
