"""Personal data detection with built-in SQL functions only.

Regular expressions propose spans, checksums confirm card and account numbers,
and words close to a weak proposal raise or lower its score.  Spans are code
point offsets into the text, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.common import let, read, sha256_text

_LOCAL = "[A-Za-z0-9._%+-]"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """16 to 19 digits whose Luhn sum is a multiple of ten."""
    def total(d: Column) -> Column:
        def add(i: Column) -> Column:
            x = F.substr(d, F.length(d) - i, F.lit(1)).cast("int") * (1 + i % 2)
            return F.when(x > 9, x - 9).otherwise(x)
        return F.aggregate(F.transform(F.sequence(F.lit(0), F.length(d) - 1), add), F.lit(0), lambda a, b: a + b)
    return let(_digits(match), lambda d: F.length(d).between(16, 19) & (total(d) % 10 == 0))


def _mod97(match: Column) -> Column:
    """An account number of 15 to 34 characters whose mod-97 remainder is one."""
    def remainder(s: Column) -> Column:
        moved = F.concat(F.substr(s, F.lit(5)), F.substr(s, F.lit(1), F.lit(4)))
        value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        return F.aggregate(F.split(moved, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(
            (r * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97))
    return let(F.replace(match, F.lit(" "), F.lit("")),
               lambda s: F.length(s).between(15, 34) & (remainder(s) == 1))


@dataclass(frozen=True)
class Kind:
    """What proposes a kind of personal data and what confirms it.

    ``hint`` is a cheap test a text must pass before the pattern runs.
    ``context`` words within ``NEAR`` characters before a match add to
    ``score``; without ``context`` the score stands as it is.  With ``whole``,
    ``pattern`` finds only where a match begins, and ``whole`` tells how far it
    goes, so a false start never hides a match that begins inside it.
    """

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float = 1.0
    context: str | None = None
    whole: str | None = None


NEAR = 40
#: Characters that ``whole`` gets to see: 34 with a blank between any two, and the one after them.
LONGEST = 68

#: Characters of an account number after its country and check digits, and the countries that use so many.
_IBAN = {
    11: "NO", 12: "BE", 14: "DK FI FK FO GL NL SD", 15: "MK SI", 16: "AT BA EE KZ LT LU MN XK", 17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA", 19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG",
    21: "AO CV GW LY MZ PT ST", 22: "DZ IR IS TR",
    23: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 24: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    25: "BR EG PS QA UA", 26: "JO KW MU YE", 27: "MT SC", 28: "LC", 29: "RU",
}
_NEXT, _END = r"(?:\x20?[A-Z0-9])", "(?![A-Za-z0-9])"
#: The country's own length where it is known, and else as much as there is.
_ACCOUNT = "^(?:" + "|".join(rf"(?:{c.replace(' ', '|')})[0-9]{{2}}{_NEXT}{{{n}}}{_END}" for n, c in _IBAN.items()) + (
    rf"|(?!{'|'.join(' '.join(_IBAN.values()).split())})[A-Z]{{2}}[0-9]{{2}}{_NEXT}{{11,30}}{_END})")

#: Patterns start at a run's first character or where the last match ended (``\G``), and use
#: possessive repeats, so they take linear time and find the same leftmost matches.
BASE = (
    Kind("email", "@", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True)),
    Kind("ip", "[0-9][.][0-9]", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: F.forall(F.split(m, r"\."), lambda p: F.length(F.regexp_replace(p, "^0+(?=.)", "")).between(1, 3)
                            & (F.substr(F.regexp_replace(p, "^0+(?=.)", ""), F.lit(1), F.lit(3)).cast("int") <= 255))),
    Kind("card", "[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _luhn),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(8, 15)),
)
EXTRA = (
    Kind("iban", "[A-Z]{2}[0-9]{2}", rf"(?<![A-Za-z0-9])[A-Z]{{2}}[0-9]{{2}}(?={_NEXT}{{11}})", _mod97, whole=_ACCOUNT),
    Kind("national_id", "[0-9]{3}-[0-9]{2}-[0-9]{4}", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(000|666|9)|-00-|-0000$"), 0.4, "ssn|social security|tax id|national id"),
)


def matches(text: Column, kind: Kind, threshold: float) -> Column:
    """Confirmed matches of one kind as ``array<struct<kind, start, end, score>>``.

    The pieces between matches and the matches alternate, so running lengths
    of both give every match's position.
    """
    def spans(found: Column) -> Column:
        gaps = F.transform(F.split(text, kind.pattern, -1), lambda g: F.length(g))
        rows = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, g: F.struct(m.alias("m"), g.alias("g")))
        none = F.array().cast("array<struct<m:string,start:bigint,end:bigint>>")
        step = lambda acc, r: let(F.coalesce(F.try_element_at(acc["all"], F.lit(-1))["end"], F.lit(0).cast("bigint")) + r["g"],
                                  lambda s: F.struct(F.concat(acc["all"], F.array(F.struct(
                                      r["m"].alias("m"), s.alias("start"),
                                      (s + F.length(r["m"])).alias("end")))).alias("all")))
        placed = F.aggregate(rows, F.struct(none.alias("all")), step)["all"]
        if kind.whole is not None:
            placed = F.transform(placed, lambda s: let(
                F.regexp_extract(F.substr(text, (s["start"] + 1).cast("int"), F.lit(LONGEST)), kind.whole, 0),
                lambda m: F.struct(m.alias("m"), s["start"].alias("start"), (s["start"] + F.length(m)).alias("end"))))
        scored = F.transform(placed, lambda s: F.struct(
            F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            _score(text, s, kind).alias("score"), s["m"].alias("m")))
        ok = F.filter(scored, lambda s: (s["score"] >= threshold) & kind.valid(s["m"]))
        return F.transform(ok, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                  s["end"].alias("end"), s["score"].alias("score")))

    nothing = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,score:double>>")
    return F.when(text.rlike(kind.hint), let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), spans)
                  ).otherwise(nothing)


def _score(text: Column, span: Column, kind: Kind) -> Column:
    if kind.context is None:
        return F.lit(kind.score)
    left = F.greatest(span["start"] - NEAR, F.lit(0))
    before = F.lower(F.substr(text, (left + 1).cast("int"), (span["start"] - left).cast("int")))
    return F.when(before.rlike(rf"\b(?:{kind.context})\b"), kind.score + 0.5).otherwise(F.lit(kind.score))


def find(docs: DataFrame, kinds: tuple[Kind, ...] = BASE + EXTRA, threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``pii``: confirmed spans ordered by kind as listed, then by start.

    NULL and empty texts have no spans.  An existing column ``pii`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # A name longer than any other, so it hides no column.
    own = "_" + max(docs.columns, key=len)
    with_text = docs.drop("pii").withColumn(own, text)
    return with_text.withColumn("pii", F.concat(*[matches(F.col(own), k, threshold) for k in kinds])).drop(own)


def document_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = find(read(spark, tables_dir, "documents").select("doc_id", "text"))
    base = [k.name for k in BASE]
    count = lambda name: F.size(F.filter("pii", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", *[count(n) for n in base],
                        sha256_text(joined(F.filter("pii", lambda s: s["kind"].isin(base)))).alias("base_sha256"),
                        joined(F.col("pii")).alias("spans"), F.size("pii").cast("long").alias("n_spans"))
