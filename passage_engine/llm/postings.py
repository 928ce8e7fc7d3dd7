"""Hashes of many texts, dealt to buckets in packed form and answered with one bit each.

A task packs the hashes of all its texts into one row per bucket.  In a bucket
all equal hashes meet.  The answers, whether or how often a hash is
repeated, go back in the order in which the text's own hashes fall into the
bucket, so no positions travel either way.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from passage_engine.llm.words import mix

PACKED = "bucket int, texts binary, sizes binary, keys binary"
_SCHEMA = pa.schema([("bucket", pa.int32()), ("texts", pa.binary()), ("sizes", pa.binary()), ("keys", pa.binary())])
ANSWERS = "bucket int, number int, texts binary, hits binary, sizes binary, bits binary"
_ANSWERS = pa.schema([("bucket", pa.int32()), ("number", pa.int32()), ("texts", pa.binary()), ("hits", pa.binary()), ("sizes", pa.binary()), ("bits", pa.binary())])
MARKS = "text long, hits long, numbers array<int>, bits array<binary>"


class Bucket(NamedTuple):
    """All that one bucket received: for each text its key and number of hashes, and the hashes in that order."""

    number: int
    texts: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray


def bucket_of(keys: np.ndarray, n: int) -> np.ndarray:
    """The bucket comes from the low half of a hash; the high half alone can then tell hashes apart in it."""
    return ((keys & np.uint64(0xFFFFFFFF)) % np.uint64(n)).astype(np.uint16 if n <= 1 << 16 else np.uint32)


def deal(texts: np.ndarray, sizes: np.ndarray, keys: np.ndarray, n: int, half: bool) -> pa.RecordBatch:
    """One packed row per bucket; half keeps only the high 32 bits of each hash."""
    bucket = bucket_of(keys, n)
    order = np.argsort(bucket, kind="stable")
    bucket, owner = bucket[order], np.repeat(np.arange(len(texts)), sizes)[order]
    keys = (keys[order] >> np.uint64(32)).astype(np.uint32) if half else keys[order]
    new = np.flatnonzero((np.diff(bucket.astype(np.int64)) != 0) | (np.diff(owner) != 0)) + 1
    run = np.append(0, new) if len(keys) else new
    size = np.diff(np.append(run, len(keys))).astype(np.uint32)
    out = [[], [], [], []]
    numbers, first = np.unique(bucket[run], return_index=True)
    for number, a, b in zip(numbers.tolist(), first, np.append(first[1:], len(run))):
        end = run[b] if b < len(run) else len(keys)
        for column, x in zip(out, (number, texts[owner[run[a:b]]].tobytes(), size[a:b].tobytes(), keys[run[a]:end].tobytes())):
            column.append(x)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, _SCHEMA)], schema=_SCHEMA)


def gather(batches: Iterator[pa.RecordBatch], half: bool) -> Iterator[Bucket]:
    """The buckets of a task, which holds each of its buckets whole."""
    rows: dict[int, list] = {}
    for batch in batches:
        for number, *packed in zip(*(c.to_pylist() for c in batch.columns)):
            rows.setdefault(number, []).append(packed)
    for number in list(rows):
        texts, sizes, keys = (b"".join(x) for x in zip(*rows.pop(number)))
        yield Bucket(number, np.frombuffer(texts, np.int64), np.frombuffer(sizes, np.uint32),
                     np.frombuffer(keys, np.uint32 if half else np.uint64))


def to_buckets(packed: DataFrame, n: int) -> DataFrame:
    return packed.repartitionById(n, "bucket")


def without_copies(b: Bucket) -> Bucket:
    """Equal texts have the same key and the same hashes; the first stands for all of them."""
    first = np.append(0, np.cumsum(b.sizes, dtype=np.int64))
    total = np.append(np.uint64(0), np.cumsum(b.keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    what = np.stack([b.texts.view(np.uint64), total[first[1:]] - total[first[:-1]]], axis=1)
    _, kept = np.unique(what.view("V16").ravel(), return_index=True)
    mask = np.zeros(len(b.texts), bool)
    mask[kept] = True
    return Bucket(b.number, b.texts[mask], b.sizes[mask], b.keys[np.repeat(mask, b.sizes)])


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which hashes occur more than once."""
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def frequencies(keys: np.ndarray) -> np.ndarray:
    """For each hash the rounded-up binary logarithm of its number of occurrences; 0 for one."""
    order = np.argsort(keys)
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)) if len(keys) else order
    size = np.diff(np.append(first, len(keys)))
    out = np.empty(len(keys), np.uint8)
    out[order] = np.repeat(np.ceil(np.log2(size)).astype(np.uint8), size)
    return out


def answer(b: Bucket, hit: np.ndarray, n: int) -> pa.RecordBatch:
    """The answers of all texts with at least one hit, packed again by the bucket in which a text's answers meet.

    An answer is a bit for each hash if hit is boolean, else a byte.
    """
    first = np.append(0, np.cumsum(b.sizes, dtype=np.int64))
    total = np.append(0, np.cumsum(hit > 0))
    found = np.flatnonzero(total[first[1:]] > total[first[:-1]])
    pack = np.packbits if hit.dtype == bool else np.asarray
    home = bucket_of(mix(b.texts[found].view(np.uint64)), n)
    order = np.argsort(home, kind="stable")
    found, home = found[order], home[order]
    bits = [pack(hit[first[i]:first[i + 1]]).tobytes() for i in found]
    sizes, hits = np.array([len(x) for x in bits], np.uint32), (total[first[found + 1]] - total[first[found]]).astype(np.uint32)
    edges = np.flatnonzero(np.append(True, home[1:] != home[:-1])).tolist() + [len(home)] if len(home) else [0]
    rows = [(int(home[i]), b.number, b.texts[found[i:j]].tobytes(), hits[i:j].tobytes(), sizes[i:j].tobytes(), b"".join(bits[i:j])) for i, j in zip(edges, edges[1:])]
    return pa.RecordBatch.from_pylist([dict(zip(_ANSWERS.names, r)) for r in rows], schema=_ANSWERS)


def _by_text(batches):
    texts, hits, numbers, bits = [], [], [], []
    for batch in batches:
        for _, number, t, h, sizes, packed in zip(*(c.to_pylist() for c in batch.columns)):
            texts.append(np.frombuffer(t, np.int64))
            hits.append(np.frombuffer(h, np.uint32))
            numbers.append(np.full(len(texts[-1]), number, np.int32))
            ends = np.cumsum(np.frombuffer(sizes, np.uint32), dtype=np.int64).tolist()
            bits += [packed[a:b] for a, b in zip([0, *ends], ends)]
    if bits:
        texts = np.concatenate(texts)
        order = np.argsort(texts, kind="stable")
        texts = texts[order]
        first = np.flatnonzero(np.append(True, texts[1:] != texts[:-1]))
        at = pa.array(np.append(first, len(texts)), pa.int32())
        yield pa.RecordBatch.from_arrays([
            pa.array(texts[first]), pa.array(np.add.reduceat(np.concatenate(hits)[order], first, dtype=np.int64)), pa.ListArray.from_arrays(at, pa.array(np.concatenate(numbers)[order])),
            pa.ListArray.from_arrays(at, pa.array([bits[i] for i in order], pa.binary()))], ["text", "hits", "numbers", "bits"])


def by_text(answers: DataFrame, n: int) -> DataFrame:
    """(text, hits, numbers, bits): all answers of a text in one row, and how many of its hashes they hit."""
    return to_buckets(answers, n).mapInArrow(_by_text, MARKS)


def marked(keys: np.ndarray, n: int, numbers: list[int], bits: list[bytes], kind: type = bool) -> np.ndarray:
    """The answer for each of a text's own hashes: a bit, or a byte if kind is np.uint8.

    Two texts might share a key by chance; an answer of another length is then
    read as all set, which is safe where marks only narrow a search.
    """
    bucket = bucket_of(keys, n)
    order = np.argsort(bucket, kind="stable")
    first = np.searchsorted(bucket[order], np.arange(n + 1))
    out = np.zeros(len(keys), kind)
    for number, packed in zip(numbers, bits):
        a, b = first[number], first[number + 1]
        if len(packed) != (b - a if kind is np.uint8 else (b - a + 7) // 8):
            out[a:b] = 1
        elif kind is np.uint8:
            out[a:b] = np.frombuffer(packed, np.uint8)
        else:
            out[a:b] |= np.unpackbits(np.frombuffer(packed, np.uint8), count=b - a).astype(bool)
    back = np.empty(len(keys), kind)
    back[order] = out
    return back
