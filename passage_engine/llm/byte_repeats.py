"""Byte-level substring deduplication with a difference cover, one suffix bucket at a time.

Two suffixes at any places of any texts reach, within one cover period, a pair
of places that are both in the cover sample.  So the sample is ranked first,
by the string that any repeated window must hold from there on.  Only suffixes
within reach of a repeated sample are then dealt to buckets and sorted, one
bucket in memory at a time.  The order inside a bucket is that of hashes, not
of letters: only equality matters here.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passage_engine.llm import postings as p
from passage_engine.llm import words as w
from passage_engine.llm.steps import buckets, documents, stored
from passage_engine.session import read_table

LENGTH = 400
#: A perfect difference set: every distance modulo the period lies between exactly one pair of its members.
PERIOD = 133
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)


@lru_cache(maxsize=1)
def _sample(periods: int) -> np.ndarray:
    return (np.arange(periods)[:, None] * PERIOD + np.array(COVER)).ravel()


def sample_places(size: int, length: int) -> np.ndarray:
    """Cover places of a text from which a string of length - PERIOD + 1 bytes fits."""
    last = size - (length - PERIOD + 1)
    if last < 0:
        return np.zeros(0, np.int64)
    places = _sample(1 << (last // PERIOD + 1).bit_length())
    return places[:np.searchsorted(places, last, "right")]


def _sample_hashes(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the strings at all cover places of the texts, and how many each text has."""
    places = [sample_places(int(n), length) for n in np.diff(at)]
    all_places = np.concatenate([x + a for x, a in zip(places, at)])
    return w.hashes_at(data, all_places, length - PERIOD + 1), np.array([len(x) for x in places])


def _suffixes(data: np.ndarray, length: int, n: int, numbers, bits) -> tuple[np.ndarray, np.ndarray]:
    """Places of one text from which a repeated sample is in reach, and the hashes of their windows."""
    places = sample_places(len(data), length)
    hit = places[p.marked(w.hashes_at(data, places, length - PERIOD + 1), n, numbers, bits)]
    reach = np.zeros(len(data) + 1, np.int64)
    np.add.at(reach, np.maximum(hit - PERIOD + 1, 0), 1)
    np.subtract.at(reach, hit + 1, 1)
    starts = np.flatnonzero(np.cumsum(reach)[:len(data) - length + 1] > 0)
    return starts, w.hashes_at(data, starts, length)


def _deal_samples(length: int, n: int):
    def run(batches):
        for batch in batches:
            same = batch.column("same").to_numpy()
            for row, data, at in w.slices(batch.column("text"), 8 << 20):
                keys, sizes = _sample_hashes(data, at, length)
                yield p.deal(same[row:row + len(sizes)], sizes, keys, n, half=True)

    return run


def _rank_samples(n: int):
    def run(batches):
        for b in map(p.without_copies, p.gather(batches, half=True)):
            yield p.answer(b, p.repeated(b.keys), n)

    return run


def _deal_suffixes(length: int, n: int):
    def run(batches):
        for batch in batches:
            ids, numbers, bits = batch.column("doc_id").to_numpy(), batch.column("numbers").to_pylist(), batch.column("bits").to_pylist()
            for row, data, at in w.slices(batch.column("text")):
                keys = [_suffixes(data[at[i]:at[i + 1]], length, n, numbers[row + i], bits[row + i])[1] for i in range(len(at) - 1)]
                yield p.deal(ids[row:row + len(keys)], np.array([len(k) for k in keys]), np.concatenate(keys), n, half=False)

    return run


def _sort_suffixes(n: int):
    def run(batches):
        for b in p.gather(batches, half=False):
            yield p.answer(b, p.repeated(b.keys), n)

    return run


def _cut(length: int, n: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def run(batches):
        for batch in batches:
            copies, columns = batch.column("copied").to_pylist(), [batch.column(c).to_pylist() for c in ("numbers", "bits", "hit_numbers", "hit_bits")]
            for row, data, at in w.slices(batch.column("text")):
                rows = []
                for i in range(len(at) - 1):
                    text = data[at[i]:at[i + 1]]
                    numbers, bits, hit_numbers, hit_bits = (c[row + i] for c in columns)
                    if copies[row + i]:
                        rows.append((len(text), len(text), 1, b""))
                    elif hit_numbers:
                        starts, keys = _suffixes(text, length, n, numbers, bits)
                        gone = w.covered(starts[p.marked(keys, n, hit_numbers, hit_bits)], length, len(text))
                        spans = np.count_nonzero(np.diff(np.append(0, gone.astype(np.int8))) > 0)
                        rows.append((len(text), int(gone.sum()), spans, text[~gone].tobytes()))
                    else:
                        rows.append((len(text), 0, 0, text.tobytes()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(rows)), *(
                    pa.array(c, f.type) for c, f in zip(zip(*rows), list(schema)[1:]))], schema=schema)

    return run


def remove_byte_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): texts without bytes of any repeated string of `length` bytes.

    Every occurrence goes, the first one too.  Texts are UTF-8 bytes, null is
    empty, and kept may begin or end inside a character.  docs needs doc_id
    (long, unique) and text; other columns are ignored.
    """
    if length < PERIOD:
        raise ValueError(f"length must be at least {PERIOD}")
    docs, n = documents(docs), buckets(docs.sparkSession)
    long = docs.where(F.octet_length("text") >= length)
    texts = stored(long.select("doc_id", F.sha2("text", 256).alias("digest"), F.xxhash64("text").alias("same")), "text-digests")
    one = texts.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.min("same").alias("text"), F.count("*").alias("n"))
    copied = texts.join(one.where("n > 1").select("digest"), "digest").select("doc_id", F.lit(True).alias("copied")).distinct()

    samples = long.select("text", F.xxhash64("text").alias("same")).mapInArrow(_deal_samples(length, n), p.PACKED)
    ranked = p.by_text(p.to_buckets(samples, n).mapInArrow(_rank_samples(n), p.ANSWERS), n)
    near = stored(one.join(ranked, "text").select("doc_id", "numbers", "bits"), "repeated-samples")

    suffixes = docs.join(near, "doc_id").mapInArrow(_deal_suffixes(length, n), p.PACKED)
    hits = p.by_text(p.to_buckets(suffixes, n).mapInArrow(_sort_suffixes(n), p.ANSWERS), n)
    hits = hits.select(F.col("text").alias("doc_id"), F.col("numbers").alias("hit_numbers"), F.col("bits").alias("hit_bits"))
    hits = stored(hits, "repeated-suffixes")

    marked = near.join(hits, "doc_id").join(copied, "doc_id", "full")
    return docs.join(marked, "doc_id", "left").mapInArrow(
        _cut(length, n), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def byte_deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without its repeated 400-byte strings; the kept bytes as a digest."""
    return remove_byte_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
