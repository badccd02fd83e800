"""Dealing documents to shards of equal size that keep linked documents together.

Every document starts in the shard of its place in the table.  Then, round by
round, each one looks where the documents linked with it are and moves to the shard
that has most of them, as far as there is room.  A shard that gets more than its
quota passes documents on to shards below theirs, unlinked ones first.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.common import read, saved

SHARDS, ROUNDS = 16, 12


def numbered(df: DataFrame, order: list[str], group: str | None = None) -> DataFrame:
    """``df`` with ``slot``: each row's place in its ``group``, from 0 without gaps, by ``order``.

    Rows are sorted in ranges over all tasks, and a range's first slot follows from
    the sizes of those before it, so a group may be as large as the table.  The
    joined sizes have at most one row for every task and one for every group.
    """
    df = df.withColumn("_group", F.col(group) if group else F.lit(0))
    place = F.monotonically_increasing_id()
    rows = saved(df.repartitionByRange("_group", *order).sortWithinPartitions("_group", *order).withColumn(
        "_part", F.shiftright(place, 33)).withColumn("_at", place.bitwiseAND((1 << 33) - 1)))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_group", "_part").agg(F.min("_at").alias("_low"), F.count("*").alias("_n")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return rows.join(F.broadcast(parts), ["_group", "_part"]).withColumn(
        "slot", F.col("_before") + F.col("_at") - F.col("_low")).select(*[c for c in df.columns if c != "_group"], "slot")


def _pick(index: Column, values: list[int]) -> Column:
    """The value of a short list at ``index``."""
    return F.get(F.array(*map(F.lit, values)), index.cast("int"))


def _dealt(slot: Column, room: list[int]) -> Column:
    """The shard of each slot when shards are filled one after another with ``room`` documents."""
    return F.size(F.filter(F.array(*map(F.lit, accumulate(room))), lambda end: end <= slot))


def _sizes(docs: DataFrame, key: str, shards: int) -> list[int]:
    """How many rows every shard has; the driver gets one number for each."""
    found = {r[key]: r["n"] for r in docs.groupBy(key).agg(F.count("*").alias("n")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def _wishes(at: DataFrame, unlinked: list[int]) -> DataFrame:
    """``key, lead, shard, wish``: linked documents that have more neighbours in another shard than in their own.

    Full shards without unlinked documents are no goal.  Where two shards have equally many,
    all members of a group prefer the same one.
    """
    links = at.filter(F.size("links") > 0).select("key", "shard", F.array_min("links").alias("lead"), F.explode("links").alias("link"))
    votes = links.groupBy("link", "shard").agg(F.count("*").alias("n")).groupBy("link").agg(
        F.collect_list(F.struct("shard", "n")).alias("votes")).filter(F.size("votes") > 1)
    seen = links.join(votes, "link").select("key", "lead", "shard", F.explode("votes").alias("v")).groupBy(
        "key", "lead", "shard", F.col("v.shard").alias("wish")).agg(F.sum("v.n").alias("n"))
    goal = (F.col("wish") == F.col("shard")) | (_pick(F.col("wish"), unlinked) > 0)
    best = F.max_by("wish", F.struct("n", F.xxhash64("lead", "wish")))
    return seen.filter(goal).groupBy("key", "lead", "shard").agg(best.alias("wish")).filter("wish <> shard")


def _move(at: DataFrame, quotas: list[int]) -> DataFrame | None:
    """One round: ``at`` with documents nearer to their neighbours and all quotas kept; None where no one may move."""
    shards = len(quotas)
    unlinked = _sizes(at.filter(F.size("links") == 0), "shard", shards)
    wishes = saved(_wishes(at, unlinked))
    leaving = _sizes(wishes, "shard", shards)
    room = [a + b for a, b in zip(unlinked, leaving)]
    # Members of a group stand together, so at most one group of each shard is cut where the room ends.
    granted = numbered(wishes, ["lead", "key"], "wish").filter(F.col("slot") < _pick(F.col("wish"), room)).select("key", "wish")
    if granted.isEmpty():
        return None
    moved = saved(at.join(granted, "key", "left").select(
        "key", F.coalesce("wish", "shard").alias("shard"), "links", F.col("wish").isNotNull().alias("new")))
    sizes = _sizes(moved, "shard", shards)
    over = [max(0, n - q) for n, q in zip(sizes, quotas)]
    weight = moved.filter(_pick(F.col("shard"), over) > 0).select(
        "key", "shard", (F.size("links") > 0).alias("linked"), "new", F.array_min("links").alias("lead"))
    spare = numbered(weight, ["linked", "new", "lead", "key"], "shard").filter(F.col("slot") < _pick(F.col("shard"), over))
    first = _pick(F.col("shard"), [0, *accumulate(over)][:-1])
    passed = spare.select("key", _dealt(F.col("slot") + first, [max(0, q - n) for n, q in zip(sizes, quotas)]).alias("to"))
    return saved(moved.join(passed, "key", "left").select("key", F.coalesce("to", "shard").alias("shard"), "links"))


def balanced_shards(docs: DataFrame, link_columns: list[str], shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the document's place in its shard from 0 on.

    Documents are linked when they are equal in one of ``link_columns``; NULL links
    with nothing.  Shards have equally many rows, give or take one.  A group that fits
    stays in one shard; larger ones, and those that no shard has room for, are cut
    into few parts.  Every row is a document of its own, also where ids are missing or
    repeat.  Start and ties follow the column ``doc_id``.  Columns named ``shard`` or
    ``slot`` are replaced.  Hashes stand for linking values: two that share one
    would be kept together, which costs nothing else.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    values = F.array(*[F.when(F.col(c).isNotNull(), F.xxhash64(F.lit(i), c)) for i, c in enumerate(link_columns)])
    rows = docs.select(F.struct(*kept).alias("doc"), F.array_compact(values).alias("links"), F.xxhash64(*kept).alias("tie"), "doc_id")
    rows = saved(numbered(rows, ["doc_id", "tie"]).select("doc", "links", F.col("slot").alias("key")))
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    pairs = rows.select("key", F.explode("links").alias("link"))
    shared = pairs.join(pairs.groupBy("link").count().filter("count > 1"), "link", "left_semi")
    linked = shared.groupBy("key").agg(F.collect_list("link").alias("links"))
    at = saved(rows.select("key", _dealt(F.col("key"), quotas).alias("shard")).join(linked, "key", "left").select(
        "key", "shard", F.coalesce("links", F.array().cast("array<bigint>")).alias("links")))
    for _ in range(rounds):
        moved = _move(at, quotas)
        if moved is None:
            break
        at = moved
    return numbered(rows.join(at.select("key", "shard"), "key"), ["key"], "shard").select("doc.*", "shard", "slot")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards with equally many documents, equal texts side by side in one of them."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("text"))
    return balanced_shards(docs, ["text"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
