"""Chat formatting of reply trees.

A message names the message it replies to.  Every leaf is the end of one
root-to-leaf path; each tree's best paths become conversations.  Paths are
followed by iterative self-joins that double their stride, so a thread of a
thousand replies takes ten joins, and only keys travel through them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.common import saved, sha256_text

USER_OPEN, USER_CLOSE, BEGIN, END = "[INST]", "[/INST]", "<s>", "</s>"
_ESC = "\x1a"
#: Each string that means something in the template and what stands for it inside a text.
ESCAPES = ((_ESC, _ESC + "0"), (USER_OPEN, _ESC + "1"), (USER_CLOSE, _ESC + "2"),
           (BEGIN, _ESC + "3"), (END, _ESC + "4"))
_ROLE_BREAK = _ESC + "5"


def escape(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def best_paths(nodes: DataFrame, per_tree: int = 1) -> DataFrame:
    """Messages on the ``per_tree`` highest-scoring root-to-leaf paths of each tree.

    ``nodes`` has ``tree``, ``node`` (unique), ``parent`` (NULL at a root) and
    ``score`` (NULL counts as 0).  A path scores the mean of its messages;
    ties go to the smaller leaf.  Returns ``tree, leaf, node, depth`` with
    depth 0 at the root.  A reply to a missing message starts its own path;
    messages that reply to each other in a circle have no root and are left out.
    """
    ids = nodes.select("node")
    jumps = saved(nodes.join(ids.withColumnRenamed("node", "parent").withColumn("_known", F.lit(True)), "parent", "left")
                  .select("tree", "node", F.when(F.col("_known"), F.col("parent")).alias("up"),
                          F.coalesce(F.col("score"), F.lit(0.0)).cast("double").alias("total"),
                          F.lit(1).cast("bigint").alias("steps")))
    strides = []
    size = nodes.count()
    while (1 << len(strides)) <= 2 * size and not jumps.filter(F.col("up").isNotNull()).isEmpty():
        strides.append(jumps.filter(F.col("up").isNotNull()).select("node", "up"))
        above = jumps.select(F.col("node").alias("up"), F.col("up").alias("_up"),
                             F.col("total").alias("_total"), F.col("steps").alias("_steps"))
        jumps = saved(jumps.join(above, "up", "left").select(
            "tree", "node", F.col("_up").alias("up"),
            (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"),
            (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps")))
    rooted = jumps.filter(F.col("up").isNull())
    parents = nodes.select(F.col("parent").alias("node")).distinct()
    order = Window.partitionBy("tree").orderBy((F.col("total") / F.col("steps")).desc(), "node")
    leaves = (rooted.join(parents, "node", "left_anti").withColumn("_rank", F.row_number().over(order))
              .filter(F.col("_rank") <= per_tree))
    reached = leaves.select(F.col("node").alias("leaf"), "node")
    for stride in reversed(strides):
        jumped = reached.join(stride, "node").select("leaf", F.col("up").alias("node"))
        reached = saved(reached.unionByName(jumped))
    return reached.join(rooted.select("tree", "node", (F.col("steps") - 1).alias("depth")), "node").select(
        "tree", "leaf", "node", "depth")


def format_paths(turns: DataFrame) -> DataFrame:
    """One formatted conversation per ``conversation`` from rows of ``position, role, text``.

    Assistant texts end in ``</s>``; every other turn stands between
    ``[INST]`` and ``[/INST]`` after its role.  Control strings inside texts
    are escaped reversibly.  ``loss_spans`` are the code point ranges a model
    is trained on: the assistant texts.  NULL texts and roles are empty.
    """
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    answers = role == "assistant"
    role_line = F.concat(F.replace(escape(role), F.lit("\n"), F.lit(_ROLE_BREAK)), F.lit("\n"))
    before = Window.partitionBy("conversation").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (turns.select("conversation", "position", answers.alias("answer"), text.alias("body"), role_line.alias("head"))
              .withColumn("piece", F.when(F.col("answer"), F.concat("body", F.lit(END))).otherwise(
                  F.concat(F.lit(USER_OPEN), "head", "body", F.lit(USER_CLOSE))))
              .withColumn("start", len(BEGIN) + F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0))))
    span = F.when(F.col("answer"), F.struct(F.col("start"), (F.col("start") + F.length("body")).alias("end")))
    rows = F.sort_array(F.collect_list(F.struct("position", "piece", span.alias("span"))))
    return (pieces.groupBy("conversation").agg(rows.alias("rows"))
            .select("conversation", F.concat(F.lit(BEGIN), F.array_join("rows.piece", "")).alias("formatted"),
                    F.filter("rows.span", lambda s: s.isNotNull()).alias("loss_spans")))


def parse(formatted: Column) -> Column:
    """The ``array<struct<role, text>>`` that a formatted conversation was made from."""
    body = F.substr(formatted, F.lit(len(BEGIN) + 1))
    turns = F.filter(F.split(body, r"(?<=</s>|\[/INST\])"), lambda t: t != "")

    def turn(t: Column) -> Column:
        line = F.instr(t, "\n")
        asked = F.struct(
            unescape(F.replace(F.substr(t, F.lit(len(USER_OPEN) + 1), line - len(USER_OPEN) - 1),
                               F.lit(_ROLE_BREAK), F.lit("\n"))).alias("role"),
            unescape(F.substr(t, line + 1, F.length(t) - line - len(USER_CLOSE))).alias("text"))
        answered = F.struct(F.lit("assistant").alias("role"),
                            unescape(F.substr(t, F.lit(1), F.length(t) - len(END))).alias("text"))
        return F.when(t.startswith(USER_OPEN), asked).otherwise(answered)

    return F.transform(turns, turn)


def format_conversations(messages: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans`` for linear conversations of ``conv_id, turn, role, text``.

    Each turn replies to the one before, so a conversation is a tree with one
    path.  Equal turn numbers are ordered by role, then text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = saved(messages.select("conv_id", F.row_number().over(order).cast("bigint").alias("position"), "role", "text"))
    key = lambda position: F.struct(F.col("conv_id"), position.alias("position"))
    nodes = rows.select(F.col("conv_id").alias("tree"), key(F.col("position")).alias("node"),
                        F.when(F.col("position") > 1, key(F.col("position") - 1)).alias("parent"),
                        F.lit(None).cast("double").alias("score"))
    paths = best_paths(nodes).select("node.conv_id", "node.position")
    chosen = paths.join(rows, ["conv_id", "position"]).withColumnRenamed("conv_id", "conversation")
    return format_paths(chosen).withColumnRenamed("conversation", "conv_id")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations say, read from the output alone."""
    parsed = formatted.withColumn("turns", parse(F.col("formatted")))
    trained = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substr(
        F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.withColumn("_loss", trained).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), sha256_text(said).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"), sha256_text(F.col("_loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
