"""Quality filtering by weak supervision.

Simple rules look at a document's shape and vote "good", "bad" or abstain.
No rule has to be right: expectation-maximisation over how often votes occur
together estimates each rule's accuracy, and a document is kept when the
posterior probability that it is good reaches a threshold.  All work on
documents is built-in SQL functions; only the table of distinct vote patterns,
at most ``3 ** len(RULES)`` rows, reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.common import SPACE, let, read, saved

WINDOW = 8

#: Name, measure, good when at or below, bad when above.  Between the bounds the rule abstains.
RULES: tuple[tuple[str, str, float, float], ...] = (
    ("symbols", "n_symbols / n_words", 0.02, 0.25),
    ("repeated windows", "n_repeat_words / n_words", 0.05, 0.6),
    ("repeated lines", "n_dup_lines / n_lines", 0.1, 0.6),
    ("capitals", "n_upper / word_chars", 0.1, 0.4),
    ("exclamations", "n_exclaim / n_words", 0.05, 0.3),
    ("long words", "word_chars / n_words", 10, 25),
)


def repeated_window_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a ``window``-word run that occurs twice or more in ``words``.

    ``window`` is a power of two.

    Runs are compared by hash.  Only a text that has a repeated run pays for
    sorting; the words covered by runs starting at sorted positions
    ``p0 < p1 < ...`` are the sum of ``min(window, p[i+1] - p[i])``.
    """
    def covered(runs: Column) -> Column:
        pairs = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            n = F.size(s)
            same = lambda e, j: (j >= 0) & (j < n) & (F.get(s, j)["h"] == e["h"])
            marked = F.filter(s, lambda e, j: same(e, j - 1) | same(e, j + 1))
            return F.sort_array(F.transform(marked, lambda e: e["i"]))

        def length(p: Column) -> Column:
            gaps = F.transform(p, lambda x, j: F.least(
                F.lit(window), F.coalesce(F.get(p, j + 1) - x, F.lit(window))))
            return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, b: a + b)

        return let(let(pairs, starts), length)

    def joined(step: int) -> Callable[[Column], Column]:
        return lambda h: F.transform(F.slice(h, 1, F.size(h) - step), lambda x, i: F.xxhash64(x, F.get(h, i + step)))

    def runs_of(hashes: Column, width: int, end: int) -> Column:
        # Hashes of 1, 2, 4, ... words: each step joins two neighbours of the last.
        while width < end:
            hashes, width = let(hashes, joined(width)), 2 * width
        return hashes

    none, half = F.lit(0).cast("long"), window // 2
    repeats = lambda runs, least: F.size(runs) - F.size(F.array_distinct(runs)) >= least
    # A repeated run brings more than half as many repeated half-runs, which few texts have.
    repeated = let(runs_of(F.transform(words, lambda x: F.xxhash64(x)), 1, half), lambda h: F.when(
        repeats(h, half + 1), let(runs_of(h, half, window), lambda r: F.when(
            repeats(r, 1), covered(r)).otherwise(none))).otherwise(none))
    return F.when(F.size(words) > window, repeated).otherwise(F.lit(0).cast("long"))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, plus the counts that the rules read.  NULL text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    count = lambda chars: (F.length("_m") - F.length(F.regexp_replace("_m", chars, ""))).cast("long")
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    kept = [c for c in docs.columns if c != "text"]
    split = (docs.withColumn("_t", text)
             .withColumn("_w", F.filter(F.split("_t", SPACE + "+"), lambda w: w != ""))
             .withColumn("_m", F.regexp_replace("_t", r"[^#*$%&|<>!\p{Lu}]++", ""))
             .withColumn("_l", F.filter(F.split("_t", "\n"), has_word)))
    return split.select(
        *kept,
        F.size("_w").cast("long").alias("n_words"),
        F.length(F.array_join("_w", "")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("_w")).alias("n_repeat_words"),
        F.size("_l").cast("long").alias("n_lines"),
        count(r"\p{Lu}").alias("n_upper"),
        count("!").alias("n_exclaim"),
    )


def votes(rules: Sequence[tuple[str, str, float, float]] = RULES) -> list[Column]:
    """One column per rule: 1 good, -1 bad, 0 abstain (also when the measure is undefined)."""
    out = []
    for i, (_, ratio, good, bad) in enumerate(rules):
        over, under = (part.strip() for part in ratio.rsplit("/", 1))
        value = F.expr(f"{over} / nullif({under}, 0)")
        out.append(F.when(value <= good, 1).when(value > bad, -1).otherwise(0).alias(f"_v{i}"))
    return out


def fit_rules(patterns: Sequence[tuple[Sequence[int], int]], rounds: int = 50, prior: float = 0.9,
              catch: float = 0.3, false_alarm: float = 0.001, trust: float = 4.0) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over vote patterns and how many documents show each.

    Estimates for every rule how often it votes "bad" on bad documents and on
    good ones.  The bounds in ``RULES`` are set so that a good text hardly ever
    crosses them and a bad one crosses some; ``false_alarm`` and ``catch`` state
    that belief and count ``trust`` times as much as the data, so a common fault that comes
    without any other isn't taken for normal.
    Returns the log odds of "good" before any vote, and per rule the log odds
    that each vote adds.  An abstention adds none.
    """
    odds = math.log(prior / (1 - prior))
    n_rules = len(patterns[0][0]) if patterns else 0
    rates = [(catch, false_alarm)] * n_rules
    weigh = lambda: [{-1: math.log(f / r), 0: 0.0, 1: math.log((1 - f) / (1 - r))} for r, f in rates]
    for _ in range(rounds):
        weights, good_total, bad_total = weigh(), prior, 1 - prior
        tally = [[0.0] * 4 for _ in rates]  # bad documents: bad votes, votes; good documents: the same
        for vote, n in patterns:
            score = odds + sum(w[v] for w, v in zip(weights, vote))
            good = n / (1 + math.exp(-score))
            good_total, bad_total = good_total + good, bad_total + n - good
            for t, v in zip(tally, vote):
                if v:
                    for i, share in ((0, n - good), (2, good)):
                        t[i] += share * (v < 0)
                        t[i + 1] += share
        odds = math.log(good_total / bad_total)
        hold = lambda part, whole, belief: (part + belief * (trust * whole + 1)) / ((1 + trust) * whole + 1)
        rates = [(hold(b, nb, catch), hold(g, ng, false_alarm)) for b, nb, g, ng in tally]
    return odds, weigh()


def judge(docs: DataFrame, min_words: int = 20, max_repeat: float = 0.3,
          threshold: float = 0.9) -> DataFrame:
    """Measures of every document with ``base_failed``, ``quality`` and ``kept``.

    ``base_failed`` marks documents too short or too repetitive to judge;
    they are never kept.  ``quality`` is the posterior probability of "good".
    The columns of ``docs`` other than ``text`` stay, also under repeated ids.
    """
    names = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
             "n_upper", "n_exclaim", "base_failed", "quality", "kept"}
    measured = saved(measure(docs.select(*[c for c in docs.columns if c not in names]))
                     .select("*", *votes()))
    cast = [f"_v{i}" for i in range(len(RULES))]
    fails = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > F.lit(round(100 * max_repeat)) * F.col("n_words"))
    patterns = [([r[c] for c in cast], r["count"])
                for r in measured.filter(F.col("n_words") >= min_words).groupBy(*cast).count().collect()]
    odds, weights = fit_rules(sorted(patterns))
    score = F.lit(odds)
    for column, weight in zip(cast, weights):
        score = score + F.when(F.col(column) == 1, weight[1]).when(F.col(column) == -1, weight[-1]).otherwise(weight[0])
    return (measured.withColumn("base_failed", fails)
            .withColumn("quality", 1 / (1 + F.exp(-score)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
            .drop(*cast))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = judge(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality")
