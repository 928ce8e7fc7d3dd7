"""Substring deduplication: word windows that stand in an earlier document are removed.

Consecutive windows mostly share their minimiser, the smallest hash of a short
word group inside them.  Such a run travels as one packed string (a super-k-mer)
to the bucket of its minimiser, where equal windows of all documents meet and are
counted by sorting.  A minimiser found in one document only has no equals to
meet, so its strings are never sent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passage_engine.llm import words as w
from passage_engine.llm.steps import buckets, documents, stored, whole_groups
from passage_engine.session import read_table

WINDOW = 50
GROUP = 8
#: A minimiser in more documents than this has its windows counted one by one, spread over all tasks.
CROWDED = 20_000


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` consecutive values."""
    low, span = x, 1
    while span * 2 <= width:
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    n = len(x) - width + 1
    return np.minimum(low[:n], low[width - span:width - span + n])


def super_kmers(hashes: np.ndarray, first: np.ndarray, window: int, group: int):
    """Runs of windows with one minimiser: (text index, first window, windows, minimiser)."""
    if len(hashes) < window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    least = sliding_min(w.rolling_hashes(hashes, group), window - group + 1)
    owner = w.owners(first)[:len(least)]
    at = np.flatnonzero(np.arange(len(least)) + window <= first[owner + 1])
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (least[at[1:]] != least[at[:-1]])
    begin = np.flatnonzero(new)
    return owner[at[begin]], at[begin], np.diff(np.append(begin, len(at))), least[at[begin]]


def _outline(window: int, group: int):
    """For each text: word count, a digest of its words, and its distinct minimisers."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("same", pa.binary()), ("minimisers", pa.list_(pa.int64()))])

    def run(batches):
        for batch in batches:
            for row, data, at in w.slices(batch.column("text")):
                found = w.find_words(data, at, w.NOT_SPACE)
                hashes = w.word_hashes(data, found)
                owner, _, _, least = super_kmers(hashes, found.first, window, group)
                n = len(at) - 1
                pairs = np.unique(np.stack([owner.astype(np.uint64), least]), axis=1) if len(owner) else np.zeros((2, 0), np.uint64)
                offsets = np.searchsorted(pairs[0], np.arange(n + 1))
                place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(found.first[:-1], np.diff(found.first)).astype(np.uint64)
                sums = [np.append(np.uint64(0), np.cumsum(w.mix(hashes + place * np.uint64(k)))) for k in (0x632BE59BD9B4E019, 0xD1342543DE82EF95)]
                same = np.stack([s[found.first[1:]] - s[found.first[:-1]] for s in sums], axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, n), pa.array(np.diff(found.first)),
                    pa.array([x.tobytes() for x in same], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(pairs[1].view(np.int64)))], schema=schema)

    return run


def _send(window: int, group: int):
    """The packed strings of wanted minimisers; of crowded ones each window by itself, with its hash."""
    schema = pa.schema([("minimiser", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int64()), ("crowded", pa.bool_()), ("packed", pa.binary())])

    def run(batches):
        for batch in batches:
            wanted, crowded = (batch.column(c).to_pylist() for c in ("wanted", "crowded"))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, data, at in w.slices(batch.column("text")):
                found = w.find_words(data, at, w.NOT_SPACE)
                hashes = w.word_hashes(data, found)
                owner, start, size, least = super_kmers(hashes, found.first, window, group)
                single = w.rolling_hashes(hashes, window).view(np.int64) if any(crowded[row:row + len(at) - 1]) else None
                out = [[], [], [], [], []]
                keys = least.view(np.int64).tolist()
                sets = [(set(wanted[row + i] or ()), set(crowded[row + i] or ())) for i in range(len(at) - 1)]
                for o, s, n, key in zip(owner.tolist(), start.tolist(), size.tolist(), keys):
                    begin = s - int(found.first[o])
                    if key in sets[o][0]:
                        packed = data[found.starts[s]:found.ends[s + n + window - 2]].tobytes()
                        rows = [(key, ids[row + o], begin, False, packed)]
                    elif key in sets[o][1]:
                        rows = [(int(single[s + k]), ids[row + o], begin + k, True, None) for k in range(n)]
                    else:
                        continue
                    for r in rows:
                        for column, x in zip(out, r):
                            column.append(x)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, schema)], schema=schema)

    return run


def _count(window: int):
    """Sort the windows of whole minimisers; spans of those that an earlier document has as well."""
    schema = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("windows", pa.int64())])

    def spans(rows: pa.Table) -> pa.RecordBatch:
        packed = rows.column("packed").combine_chunks()
        data, at = w.text_bytes(packed)
        found = w.find_words(data, at, w.NOT_SPACE)
        owner = w.owners(found.first)
        hashes = w.rolling_hashes(w.word_hashes(data, found), window)
        at = np.flatnonzero(np.arange(len(hashes)) + window <= found.first[owner[:len(hashes)] + 1])
        owner, ids = owner[at], rows.column("doc_id").to_numpy()
        order = np.argsort(hashes[at])
        doc, sorted_hashes = ids[owner[order]], hashes[at][order]
        begin = np.flatnonzero(np.append(True, sorted_hashes[1:] != sorted_hashes[:-1]))
        earliest = np.repeat(np.minimum.reduceat(doc, begin), np.diff(np.append(begin, len(doc))))
        late = np.zeros(len(at), bool)
        late[order] = doc > earliest
        hit = np.flatnonzero(late)
        new = np.append(True, (np.diff(hit) != 1) | (owner[hit[1:]] != owner[hit[:-1]])) if len(hit) else np.zeros(0, bool)
        start = np.flatnonzero(new)
        o = owner[hit[start]]
        first = rows.column("first").to_numpy()[o] + at[hit[start]] - found.first[o]
        return pa.RecordBatch.from_arrays([pa.array(ids[o]), pa.array(first), pa.array(np.diff(np.append(start, len(hit))))], schema=schema)

    def run(batches):
        for rows in whole_groups(batches, "minimiser"):
            yield spans(rows)

    return run


def _cut(window: int):
    """Leave out the words under the given windows; a text that loses none stays as it is."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    def run(batches):
        for batch in batches:
            firsts, counts, copies = (batch.column(c).to_pylist() for c in ("firsts", "counts", "copy"))
            for row, data, at in w.slices(batch.column("text")):
                found = w.find_words(data, at, w.NOT_SPACE)
                n = np.diff(found.first)
                removed, kept = np.zeros(len(n), np.int64), []
                for i in range(len(n)):
                    a, b = found.first[i], found.first[i + 1]
                    gone = np.full(n[i], bool(copies[row + i]))
                    for first, count in zip(firsts[row + i] or (), counts[row + i] or ()):
                        gone[first:first + count + window - 1] = True
                    removed[i] = gone.sum()
                    text = data[at[i]:at[i + 1]].tobytes()
                    left = np.flatnonzero(~gone)
                    if len(left) == n[i]:
                        kept.append(b" ".join(text.split()) if n[i] else b"")
                    else:
                        lo, hi = found.starts[a:b][left] - at[i], found.ends[a:b][left] - at[i]
                        kept.append(b" ".join([text[s:e] for s, e in zip(lo.tolist(), hi.tolist())]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(n)), pa.array(n), pa.array(removed),
                                                  pa.array(kept, pa.binary()).cast(pa.string())], schema=schema)

    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW, group: int = GROUP, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each text without the windows that a smaller doc_id has too.

    kept holds the remaining words, one space between them.  docs needs doc_id
    (long, unique) and text; other columns are ignored, and a null text has no
    words.  Two windows count as equal if their minimiser and their 64-bit hash
    agree.  Windows are judged on the input, so removal never uncovers others.
    """
    docs = documents(docs)
    outline = stored(docs.mapInArrow(_outline(window, group), "doc_id long, n_words long, same binary, minimisers array<long>"), "outline")
    # Of texts with the same words the first stands for all; the others go whole.
    long = outline.where(F.col("n_words") >= window)
    firsts = long.groupBy("same").agg(F.min(F.struct("doc_id", "minimisers")).alias("f")).select("f.*")
    originals = long.groupBy("same").agg(F.min("doc_id").alias("original"))
    copies = long.join(originals, "same").where("doc_id > original").select("doc_id", F.lit(True).alias("copy")).distinct()
    places = firsts.select("doc_id", F.explode("minimisers").alias("minimiser"))
    shared = places.groupBy("minimiser").agg(F.count("*").alias("n")).where("n > 1")
    wanted = places.join(shared, "minimiser").groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("n") <= crowded, F.col("minimiser"))).alias("wanted"),
        F.collect_list(F.when(F.col("n") > crowded, F.col("minimiser"))).alias("crowded"))
    wanted = stored(wanted, "shared-minimisers")

    sent = stored(docs.join(wanted, "doc_id").mapInArrow(
        _send(window, group), "minimiser long, doc_id long, first long, crowded boolean, packed binary"), "super-kmers")
    packed = sent.where("not crowded").repartition(buckets(docs.sparkSession), "minimiser").sortWithinPartitions("minimiser")
    spans = packed.select("minimiser", "doc_id", "first", "packed").mapInArrow(_count(window), "doc_id long, first long, windows long")
    single = sent.where("crowded").select("minimiser", "doc_id", "first")
    earliest = single.groupBy("minimiser").agg(F.min("doc_id").alias("earliest"))
    late = single.join(earliest, "minimiser").where("doc_id > earliest").select("doc_id", "first", F.lit(1).cast("long").alias("windows"))
    by_doc = spans.unionByName(late).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "windows")).alias("s")).select("doc_id", "s.first", "s.windows")
    by_doc = stored(by_doc.toDF("doc_id", "firsts", "counts"), "repeated-windows")
    marked = by_doc.join(copies, "doc_id", "full")
    return docs.join(marked, "doc_id", "left").mapInArrow(_cut(window), "doc_id long, n_words long, n_removed long, kept string")


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 50-word windows of earlier ones; the kept text as a digest."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
