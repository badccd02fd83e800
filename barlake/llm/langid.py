"""Language identification by compression.

A text shrinks most when the compressor already knows its language.  Each
language has a raw-content dictionary of sample text; a text is cut into
blocks, every block is compressed with every dictionary, and the language with
the smallest total wins.  When the runner-up comes close the answer is marked
unreliable, as it often is for a text of a few words, which hardly compresses.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.common import read

#: Characters of sample text per language, and most characters taken from one document.
SAMPLE_CHARS, SAMPLE_PER_DOC = 100_000, 1_000
BLOCK = 4096
#: Texts of at most so many bytes are compressed at a higher effort, as every byte counts there.
SHORT, SHORT_LEVEL = 1024, 12
#: A runner-up within this share of the winner's size makes an answer unreliable.
MARGIN = 0.01
UNKNOWN = "und"
#: Letters, and number signs such as a half or a Roman numeral, which ``isalpha`` tells apart.
_LETTER = re.compile(r"[^\W\d_]")


def sample_texts(labelled: DataFrame, chars: int = SAMPLE_CHARS, per_doc: int = SAMPLE_PER_DOC) -> dict[str, str]:
    """Up to ``chars`` characters of each language of ``labelled`` (``text, lang``).

    Texts are drawn in the order of their hash, at most ``per_doc`` characters
    from each, equal texts once.  The driver gets ``chars`` characters a language.
    """
    drawn = (labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
             .select("lang", F.lower(F.substring("text", 1, per_doc)).alias("part")).distinct()
             .withColumn("draw", F.xxhash64("part")).withColumn("slice", F.shiftright("draw", 48)))
    need = 4 * chars // per_doc
    # Most texts may be in one language: counts by slices of the hash tell which slices hold its first ones.
    earlier = Window.partitionBy("lang").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = drawn.groupBy("lang", "slice").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    order = Window.partitionBy("lang").orderBy("draw")
    first = drawn.join(slices.filter(F.col("before") < need).select("lang", "slice"), ["lang", "slice"]).withColumn(
        "rank", F.row_number().over(order)).filter(F.col("rank") <= need)
    parts: dict[str, dict[int, str]] = {}
    for row in first.collect():
        parts.setdefault(row["lang"], {})[row["draw"]] = row["part"]
    return {lang: "\n".join(p for _, p in sorted(found.items()))[:chars] for lang, found in sorted(parts.items())}


def classify(docs: DataFrame, samples: Mapping[str, str], margin: float = MARGIN) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``reliable`` in place of its text.

    ``score`` is 0.5 when two languages do equally well and nears 1 as the
    runner-up needs more space.  A NULL text or one without a letter gets
    ``und`` and score 0, as every text does when there are no samples.  Rows are
    judged one by one, repeated ones alike; of languages that do equally well the
    first by name wins.  An empty table gives an empty one.
    """
    langs = sorted(samples)
    packed = docs.sparkSession.sparkContext.broadcast([samples[x].encode() for x in langs])
    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "score", "reliable")]
    schema = docs.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"),
                         F.lit(True).alias("reliable")).schema

    def coder(sample: bytes, **effort: object) -> zstandard.ZstdCompressor:
        known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(**effort)
        return zstandard.ZstdCompressor(dict_data=known, **effort)

    def sizes(coders: list[zstandard.ZstdCompressor], data: bytes) -> list[int]:
        blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
        return [sum(len(c.compress(b)) for b in blocks) for c in coders]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quick = zstandard.ZstdCompressionParameters(
            window_log=18, chain_log=16, hash_log=17, search_log=3, min_match=3, target_length=8,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=False)
        fast = [coder(s, compression_params=quick) for s in packed.value]
        thorough = [coder(s, level=SHORT_LEVEL) for s in packed.value]
        for batch in batches:
            found = []
            for text in batch.column("text"):
                value = text.as_py()
                if not langs or not value or not any(m.group().isalpha() for m in _LETTER.finditer(value)):
                    found.append((UNKNOWN, 0.0, False))
                    continue
                data = value.lower().encode()
                ranked = sorted(zip(sizes(thorough if len(data) <= SHORT else fast, data), langs))
                best, lang = ranked[0]
                gap = (ranked[1][0] - best) / best if len(ranked) > 1 else 1.0
                found.append((lang, 1 - 0.5 / (1 + 20 * gap), gap >= margin))
            columns = [batch.column(c) for c in kept] + [pa.array([f[i] for f in found], t) for i, t in enumerate(
                (pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "lang_pred", "score", "reliable"])

    return docs.select(*kept, "text").mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones."""
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1
    docs = read(spark, tables_dir, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    samples = sample_texts(docs.filter(~F.col("held_out")).select("text", "lang"))
    return classify(docs.select("doc_id", "held_out", "text"), samples)
