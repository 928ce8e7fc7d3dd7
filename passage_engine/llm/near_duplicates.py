"""Exact Jaccard join of shingle sets with signature trees.

Texts that can have no partner leave early: a text needs most of its shingles
to occur elsewhere.  The others fall into blocks that no link can cross, and in
each block a tree of signatures is joined with itself.  Every node knows the
union of its members' token bitmaps and the range of their sizes; a pair of
nodes whose members could not overlap enough is dropped with all below it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passage_engine.llm import postings as p
from passage_engine.llm import words as w
from passage_engine.llm.components import connected
from passage_engine.llm.steps import buckets, documents, stored, whole_groups
from passage_engine.session import read_table

SHINGLE = 5
PERCENT = 75
#: Documents of a block that one task compares; a larger block is dealt out as pairs of parts.
BLOCK = 4096
_WORDS = 16  # 64-bit words of a signature
_FAN = 8


def shingle_sets(data: np.ndarray, at: np.ndarray, size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; a text of fewer words is one shingle, an empty one has none."""
    found = w.find_words(data, at, w.NOT_SPACE)
    hashes = w.word_hashes(w.LOWER[data], found)
    grams, out = w.rolling_hashes(hashes, size), []
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if b - a >= size:
            s = np.sort(grams[a:b - size + 1])
            out.append(s[np.append(True, s[1:] != s[:-1])])
        else:
            out.append(w.mix(w.rolling_hashes(hashes[a:b], b - a) + np.uint64(b - a)) if b > a else hashes[:0])
    return out


def _digests(sets: list[np.ndarray]) -> np.ndarray:
    """Two 64-bit sums over each set; the order of a set does not matter."""
    return np.array([[(s * np.uint64(k) ^ (s >> np.uint64(29))).sum(dtype=np.uint64) for k in (0x632BE59BD9B4E019, 0xD1342543DE82EF95)]
                     for s in sets], np.uint64).reshape(len(sets), 2)


def _outline(shingle: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])

    def run(batches):
        for batch in batches:
            for row, data, at in w.slices(batch.column("text")):
                sets = shingle_sets(data, at, shingle)
                a, b = _digests(sets).view(np.int64).T
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                                                  pa.array(a.copy()), pa.array(b.copy())], schema=schema)

    return run


def _deal(shingle: int, n: int):
    def run(batches):
        for batch in batches:
            for _, data, at in w.slices(batch.column("text"), 8 << 20):
                sets = shingle_sets(data, at, shingle)
                yield p.deal(_digests(sets)[:, 0].copy().view(np.int64), np.array([len(s) for s in sets]), np.concatenate(sets), n, half=True)

    return run


def _count_shared(n: int):
    """For each different set, how common each of its shingles is."""
    def run(batches):
        for b in map(p.without_copies, p.gather(batches, half=True)):
            yield p.answer(b, p.frequencies(b.keys), n)

    return run


def _sets(shingle: int, percent: int, n: int):
    """Each text's set, and its rarest shingles, of which two linked texts must have one in common."""
    schema = pa.schema([("doc_id", pa.int64()), ("hashes", pa.binary()), ("prefix", pa.list_(pa.int64()))])

    def run(batches):
        for batch in batches:
            numbers, bits = batch.column("numbers").to_pylist(), batch.column("bits").to_pylist()
            for row, data, at in w.slices(batch.column("text")):
                sets, prefix = shingle_sets(data, at, shingle), []
                for i, s in enumerate(sets, row):
                    common = p.marked(s, n, numbers[i], bits[i], np.uint8)
                    rarest = np.argsort(common, kind="stable")[:len(s) - -(-percent * len(s) // 100) + 1]
                    prefix.append(s[rarest[common[rarest] > 0]].view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary()),
                                                  pa.array(prefix, pa.list_(pa.int64()))], schema=schema)

    return run


class _Tree:
    """Signatures of a block's texts in rising order of size, and joined ones for runs of 8, 64, ... of them."""

    def __init__(self, sets: list[np.ndarray]):
        bits = np.zeros((len(sets), _WORDS * 64), bool)
        for i, s in enumerate(sets):
            bits[i, (s % np.uint64(_WORDS * 64)).astype(np.int64)] = True
        maps = np.packbits(bits, axis=1).view(np.uint64)
        size = np.array([len(s) for s in sets])
        self.levels = [(maps, size, size, np.bitwise_count(maps).sum(axis=1, dtype=np.int64))]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, bits = self.levels[-1]
            at = np.arange(0, len(maps), _FAN)
            self.levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.minimum.reduceat(bits, at)))

    def may_link(self, level: int, a: slice, b: slice, percent: int) -> np.ndarray:
        """For each pair of nodes: whether a text under one could overlap enough with one under the other.

        Each token bit of a text that the other side lacks stands for at least one shingle without a partner.
        """
        maps, low, high, bits = self.levels[level]
        common = np.bitwise_count(maps[a, None] & maps[None, b]).sum(axis=2, dtype=np.int64)
        most = np.minimum((high - bits)[a, None] + np.minimum(common, bits[a, None]), (high - bits)[None, b] + np.minimum(common, bits[None, b]))
        return (100 + percent) * most >= percent * (low[a, None] + low[None, b])


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def join_block(sets: list[np.ndarray], known: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """For each text, the place of one that it is linked to, directly or through others.

    known names the component of each text as far as it is known.  The search
    goes depth-first over pairs of nodes; a pair whose texts are all connected
    by now has nothing left to find.
    """
    order = np.lexsort(([len(s) for s in sets], known))
    sets, known = [sets[i] for i in order], known[order]
    label = np.searchsorted(known, known)
    tree = _Tree(sets)
    top = len(tree.levels) - 1
    stack = [(top, 0, 0)] if top else []
    while stack:
        level, i, j = stack.pop()
        span = _FAN ** level
        a, b = label[i * span:(i + 1) * span], label[j * span:(j + 1) * span]
        if a[0] == b[0] and (a == a[0]).all() and (b == a[0]).all():
            continue
        rows, columns = np.nonzero(tree.may_link(level - 1, slice(i * _FAN, (i + 1) * _FAN), slice(j * _FAN, (j + 1) * _FAN), percent))
        below = [(x, y) for x, y in zip((rows + i * _FAN).tolist(), (columns + j * _FAN).tolist()) if x < y or x == y and level > 1]
        if level > 1:
            stack.extend((level - 1, x, y) for x, y in sorted(below, key=lambda t: t[0] - t[1]))
            continue
        for x, y in below:
            if label[x] != label[y] and similar(sets[x], sets[y], percent):
                label[label == label[y]] = label[x]
    out = np.empty(len(sets), np.int64)
    out[order] = order[label]
    return out


def _join(percent: int):
    schema = pa.schema([("doc_id", pa.int64()), ("linked", pa.int64())])

    def run(batches):
        for rows in whole_groups(batches, "part"):
            ids, part, known = (rows.column(c).to_numpy() for c in ("doc_id", "part", "component"))
            sets = [np.frombuffer(x, np.uint64) for x in rows.column("hashes").to_pylist()]
            edge = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part))
            linked = np.concatenate([ids[a:b][join_block(sets[a:b], known[a:b], percent)] for a, b in zip(edge, edge[1:])])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked)], schema=schema)

    return run


def _compare(percent: int):
    """Each text of a part with the part's first row, its hub; only the hub is held."""
    schema = pa.schema([("doc_id", pa.int64()), ("linked", pa.int64())])

    def run(batches):
        hub, found = None, []
        for batch in batches:
            for doc_id, is_hub, hashes in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "is_hub", "hashes"))):
                if is_hub:
                    hub = doc_id, np.frombuffer(hashes, np.uint64)
                elif similar(hub[1], np.frombuffer(hashes, np.uint64), percent):
                    found.append((doc_id, hub[0]))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], schema=schema)
            found = []

    return run


def _hub_links(near: DataFrame, sets: DataFrame, percent: int, block: int, n: int) -> DataFrame:
    """Links of each text to the two hubs with which it has most rare shingles in common.

    This joins a large group of near copies in one pass, however large it is.
    A hub with many texts is sent to several parts.
    """
    best = Window.partitionBy("doc_id").orderBy(F.desc("common"), "hub")
    pairs = near.withColumn("place", F.row_number().over(best)).where("place <= 2").select("doc_id", "hub")
    salts = pairs.groupBy("hub").agg(F.ceil(F.count("*") / block).alias("salts"))
    members = pairs.join(salts, "hub").select("doc_id", F.lit(False).alias("is_hub"), F.xxhash64("hub", F.pmod(F.xxhash64("doc_id"), "salts")).alias("part"))
    hubs = salts.select(F.col("hub").alias("doc_id"), F.lit(True).alias("is_hub"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1)).alias("salt"))
    hubs = hubs.select("doc_id", "is_hub", F.xxhash64("doc_id", "salt").alias("part"))
    dealt = members.unionByName(hubs).join(sets.select("doc_id", "hashes"), "doc_id")
    dealt = dealt.repartition(n, "part").sortWithinPartitions("part", F.desc("is_hub"))
    return dealt.select("doc_id", "is_hub", "hashes").mapInArrow(_compare(percent), "doc_id long, linked long")


def _deal_blocks(blocks: DataFrame, block: int) -> DataFrame:
    """(doc_id, component, part) of the texts that may still find a link, so that any two of different components meet.

    blocks has doc_id, block and component.  A large block is mostly one
    component by now.  Its texts go to one part each, and the others to all.
    """
    sizes = blocks.groupBy("block", "component").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("block").agg(F.sum("n").alias("size"), F.max(F.struct("n", "component")).alias("main")).where("size > main.n")
    small, half = F.col("size") <= block, block / 2
    sizes = sizes.select("block", F.col("main.component").alias("main"),
                         F.when(small, 1).otherwise(F.ceil((F.col("size") - F.col("main.n")) / half)).alias("others"),
                         F.when(small, 0).otherwise(F.ceil(F.col("main.n") / half)).alias("mains"))
    in_main = (F.col("component") == F.col("main")) & (F.col("mains") > 0)
    number = F.xxhash64("doc_id")
    dealt = blocks.join(sizes, "block").select(
        "doc_id", "block", "component", (F.col("others") + F.col("mains")).alias("parts"),
        F.when(in_main, F.col("others") + F.pmod(number, "mains")).otherwise(F.pmod(number, "others")).alias("i"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1)).alias("j"))
    return dealt.where("i <> j or parts = 1").select("doc_id", "component", F.xxhash64("block", F.least("i", "j"), F.greatest("i", "j")).alias("part"))


def link_near_duplicates(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE, block: int = BLOCK) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents joined by links of at least `percent` Jaccard similarity.

    component_id is the smallest doc_id that links lead to, the document's own
    included.  Letters A-Z count as a-z.  A text without words has no shingles
    and no links.  docs needs doc_id (long, unique) and text; other columns
    are ignored.
    """
    docs, n = documents(docs), buckets(docs.sparkSession)
    outline = stored(docs.mapInArrow(_outline(shingle), "doc_id long, n_shingles long, a long, b long"), "shingle-digests")
    # Texts with equal sets are one class; its smallest doc_id takes part in the search.
    classes = outline.where("n_shingles > 0").groupBy("a", "b", "n_shingles").agg(F.min("doc_id").alias("original"))
    packed = docs.mapInArrow(_deal(shingle, n), p.PACKED)
    shared = p.by_text(p.to_buckets(packed, n).mapInArrow(_count_shared(n), p.ANSWERS), n)
    able = classes.join(shared, F.col("a") == F.col("text")).where(100 * F.col("hits") >= percent * F.col("n_shingles"))
    able = stored(able.groupBy(F.col("original").alias("doc_id")).agg(F.first("numbers").alias("numbers"), F.first("bits").alias("bits")), "able")
    sets = stored(docs.join(able, "doc_id").mapInArrow(_sets(shingle, percent, n), "doc_id long, hashes binary, prefix array<long>"), "shingle-sets")

    keys = sets.select("doc_id", F.explode("prefix").alias("key"))
    least = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = keys.join(least, "key").where("doc_id > hub").groupBy("doc_id", "hub").agg(F.count("*").alias("common"))
    near = stored(near, "common-hashes")
    first = stored(_hub_links(near, sets, percent, block, n), "hub-links")
    known = connected(first)
    blocks = connected(near.select("doc_id", "hub")).toDF("doc_id", "block").join(known.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    blocks = stored(blocks.withColumn("component", F.coalesce("component", "doc_id")), "blocks")
    grouped = _deal_blocks(blocks, block).join(sets.select("doc_id", "hashes"), "doc_id").repartition(n, "part").sortWithinPartitions("part")
    links = grouped.mapInArrow(_join(percent), "doc_id long, linked long").where("doc_id <> linked")
    found = connected(links.unionByName(first)).toDF("original", "component")

    named = classes.join(found, "original", "left").select("a", "b", "n_shingles", F.coalesce("component", "original").alias("component"))
    return outline.join(named, ["a", "b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components over every document."""
    return link_near_duplicates(read_table(spark, sf_dir, "documents"))
