"""Compact rows for shuffling many small hashes.

A row carries all tokens that one piece of the input has for one bucket: 48 bits
a token beside its bucket, and each document's id once.  Millions of tokens then
travel as a few thousand rows, and the task that gets a bucket sorts them at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PACKED = "bucket int, docs binary, sizes binary, counts binary, tokens binary, classes binary"


def bucket_of(token: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each token: equal ranges of the hash."""
    return (((token >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)


def _short(tokens: np.ndarray) -> bytes:
    """The low 48 bits of each token."""
    return np.ascontiguousarray(tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _long(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes, and so on: high bytes are mostly zero and compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _whole(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """The numbers of a column of planes, row after row."""
    width = np.dtype(kind).itemsize
    parts = [np.frombuffer(v.as_py(), np.uint8).reshape(width, -1).T.ravel() for v in column]
    return np.concatenate([np.zeros(0, np.uint8), *parts]).view(kind)


def pack(bucket: np.ndarray, doc: np.ndarray, size: np.ndarray, token: np.ndarray, kind: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with its tokens, document by document.

    The arrays have an entry per token and come sorted by bucket, then document.
    ``kind`` holds one or more bytes for each token.
    """
    edge = np.flatnonzero(np.r_[True, (bucket[1:] != bucket[:-1]) | (doc[1:] != doc[:-1])]) if len(doc) else np.zeros(0, int)
    count = np.diff(np.r_[edge, len(doc)])
    start = np.flatnonzero(np.r_[True, np.diff(bucket[edge]) != 0]) if len(edge) else np.zeros(0, int)
    stop = np.r_[start[1:], len(edge)]
    out: dict[str, list] = {c: [] for c in ("bucket", "docs", "sizes", "counts", "tokens", "classes")}
    for a, b in zip(start, stop) if len(edge) else ():
        own, lo, hi = edge[a:b], edge[a], edge[b] if b < len(edge) else len(doc)
        out["bucket"].append(int(bucket[lo]))
        out["docs"].append(_planes(doc[own].astype("<i8")))
        out["sizes"].append(_planes(size[own].astype("<i4")))
        out["counts"].append(_planes(count[a:b].astype("<i4")))
        out["tokens"].append(_short(token[lo:hi]))
        out["classes"].append(_planes(kind[lo:hi].astype(np.uint8)) if len(kind) else b"")
    return pa.RecordBatch.from_arrays([pa.array(out["bucket"], pa.int32())] + [
        pa.array(out[c], pa.binary()) for c in list(out)[1:]], names=list(out))


def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, its size, token and the bytes of its kind, one entry per token."""
    count = _whole(table.column("counts"), "<i4")
    kinds = [np.frombuffer(k.as_py(), np.uint8).reshape(-1, len(t.as_py()) // 6).T.ravel()
             for k, t in zip(table.column("classes"), table.column("tokens")) if len(k.as_py())]
    return (np.repeat(_whole(table.column("docs"), "<i8"), count), np.repeat(_whole(table.column("sizes"), "<i4"), count),
            _long(b"".join(v.as_py() for v in table.column("tokens"))), np.concatenate([np.zeros(0, np.uint8), *kinds]))
