"""N-best segmentation of text into the pieces of a SentencePiece model, and back.

A word's pieces form a lattice.  A forward Viterbi pass gives the best score up
to every position; a backward A-star search that starts at the word's end uses
those scores as exact estimates of what is left, so it yields segmentations best
first and never expands a path in vain.  Pieces don't reach over word borders,
hence a text's best segmentations combine those of its words.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.common import read

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: How much worse than the worst piece one byte of a character without a piece scores.
BYTE_PENALTY = 10.0
#: Segmented words that a task remembers; the table starts anew when full.
CACHE_WORDS = 400_000
_LETTER, _MARK = "[A-Za-zÀ-ÖØ-öø-ɏ]", r"[!-&(-/:-@\[-^`{-~]"


class Segmenter:
    """Pieces of a model with their scores.  ``best`` is how many segmentations to find."""

    def __init__(self, model: bytes, best: int = 3):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.best, self.pieces, self.byte_ids = best, {}, [0] * 256
        self.texts: list[bytes] = []
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.texts.append(bytes([int(piece[3:5], 16)]))
            elif sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i):
                self.texts.append(b"")
            else:
                self.pieces[piece] = (sp.get_score(i), i)
                self.texts.append(piece.replace(SPACE, " ").encode())
        if any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.|{_LETTER}{_MARK}", p, re.S) for p in self.pieces):
            raise ValueError("the model has pieces that reach over word borders")
        #: Every beginning of a piece; the value is empty when it isn't a piece itself.
        self.starts: dict[str, tuple] = {p[:i]: () for p in self.pieces for i in range(1, len(p))} | self.pieces
        self.byte_score = min(s for s, _ in self.pieces.values()) - BYTE_PENALTY
        self.cut = re.compile(f"\n|{SPACE}*{_LETTER}+(?={_MARK}|[{SPACE}\n]|$)|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.known: dict[str, tuple[float, float, bytes]] = {}

    def edges(self, word: str, start: int) -> list[tuple[int, float, int | tuple[int, ...]]]:
        """End, score and id of every piece at ``start``; a character without one is spelled in bytes."""
        starts, found = self.starts, []
        for end in range(start + 1, len(word) + 1):
            piece = starts.get(word[start:end])
            if piece is None:
                break
            if piece:
                found.append((end, *piece))
        if not found or found[0][0] > start + 1:
            codes = word[start].encode()
            found.append((start + 1, self.byte_score * len(codes), tuple(self.byte_ids[c] for c in codes)))
        return found

    def viterbi(self, word: str) -> tuple[float, float, bytes]:
        """Best score, what the runner-up loses against it, and the best ids."""
        n, nothing = len(word), float("-inf")
        first, second, back = [nothing] * (n + 1), [nothing] * (n + 1), [(0, 0)] * (n + 1)
        first[0] = 0.0
        piece_at = self.starts.get
        for start in range(n):
            best, next_best = first[start], second[start]
            for end in range(start + 1, n + 1):
                piece = piece_at(word[start:end])
                if piece:
                    score, piece = piece
                elif end == start + 1:
                    _, score, piece = self.edges(word, start)[-1]
                elif piece is None:
                    break
                else:
                    continue
                total = best + score
                if total > first[end]:
                    second[end] = max(first[end], next_best + score)
                    first[end], back[end] = total, (start, piece)
                elif total > second[end]:
                    second[end] = total
        ids, at = [], n
        while at:
            at, piece = back[at]
            ids.extend(reversed(piece) if isinstance(piece, tuple) else (piece,))
        return first[n], first[n] - second[n], array("i", reversed(ids)).tobytes()

    def search(self, word: str) -> list[tuple[float, bytes]]:
        """The ``best`` highest-scoring segmentations, best first."""
        n = len(word)
        reach, into = [0.0] + [float("-inf")] * n, [[] for _ in range(n + 1)]
        for start in range(n):
            for end, score, piece in self.edges(word, start):
                into[end].append((start, score, piece))
                reach[end] = max(reach[end], reach[start] + score)
        found, order = [], 0
        heap: list[tuple] = [(-reach[n], 0, n, 0.0, None)]
        while heap and len(found) < self.best:
            cost, _, at, behind, path = heapq.heappop(heap)
            if at == 0:
                ids = array("i")
                while path:
                    ids.extend(path[0] if isinstance(path[0], tuple) else (path[0],))
                    path = path[1]
                found.append((-cost, ids.tobytes()))
                continue
            for start, score, piece in into[at]:
                # Among equals the newest goes first, so a long word with many ties is still walked straight through.
                order -= 1
                heapq.heappush(heap, (-(reach[start] + score + behind), order, start, score + behind, (piece, path)))
        return found

    def ranked(self, word: str) -> list[tuple[float, bytes]]:
        """What ``search`` finds, led by the segmentation that ``viterbi`` chose among equals."""
        score, _, ids = self.known[word]
        return [(score, ids), *[f for f in self.search(word) if f[1] != ids][:self.best - 1]]

    def encode(self, text: str) -> tuple[np.ndarray, float, list[dict]]:
        """Ids and score of the best segmentation, and the others as changes to it, best first."""
        if not text:
            return np.zeros(0, np.int32), 0.0, []
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        known, words = self.known, self.cut.findall(SPACE + text.replace(" ", SPACE))
        for w in set(words).difference(known):
            known[w] = self.viterbi(w)
        rows = [known[w] for w in words]
        score = sum([r[0] for r in rows])
        ids = np.frombuffer(b"".join([r[2] for r in rows]), np.int32)
        # Only the words that lose least can differ from the best in the next few segmentations.
        loose = heapq.nsmallest(self.best - 1, range(len(rows)), key=[r[1] for r in rows].__getitem__)
        combos: list[tuple[float, tuple]] = [(0.0, ())]
        for i in sorted(loose):
            combos = heapq.nsmallest(self.best, [
                (lost + rows[i][0] - s, picks + ((i, other),) if j else picks)
                for lost, picks in combos for j, (s, other) in enumerate(self.ranked(words[i]))])
        starts = np.cumsum([0] + [len(r[2]) // 4 for r in rows])
        return ids, score, [{"score": score - lost, "changes": [
            {"start": int(starts[i]), "end": int(starts[i + 1]), "ids": np.frombuffer(other, np.int32)}
            for i, other in picks]} for lost, picks in combos if picks]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for; the blank before its first word is dropped."""
        texts = self.texts
        return b"".join([texts[i] for i in ids.tolist()]).decode("utf-8", "replace")[1:]


_OTHERS = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))


def model_bytes(path: str | None = None) -> bytes:
    """A model file's content, by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model: bytes, best: int = 3) -> DataFrame:
    """``docs`` with ``ids, score, others, round_trip`` in place of ``text``.

    ``others`` are the next best segmentations, each as the token ranges where
    it differs from ``ids``.  ``round_trip`` tells whether decoding ``ids``
    gives the text again.  NULL and empty texts have no ids and score 0.
    """
    packed = docs.sparkSession.sparkContext.broadcast(model)
    made = ("ids", "score", "others", "round_trip")
    kept = [c for c in docs.columns if c != "text" and c not in made]
    others = "array<struct<score:double,changes:array<struct<start:int,end:int,ids:array<int>>>>>"
    schema = docs.select(*kept, *[F.lit(None).cast(t).alias(c) for c, t in zip(
        made, ("array<int>", "double", others, "boolean"))]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(packed.value, best)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [t.as_py() or "" for t in part.column("text")]
                found = [segmenter.encode(t) for t in texts]
                ends = np.cumsum([0] + [len(f[0]) for f in found])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([f[0] for f in found])))
                same = [segmenter.decode(f[0]) == t for f, t in zip(found, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + [ids, pa.array([f[1] for f in found], pa.float64()),
                                                      pa.array([f[2] for f in found], _OTHERS), pa.array(same)],
                    names=[*kept, *made])

    return docs.select(*kept, "text").mapInArrow(run, schema)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best segmentation of every document with its runners-up."""
    encoded = encode_texts(read(spark, tables_dir, "documents").select("doc_id", "text"), model_bytes())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "score", "ids", "others", "round_trip")
