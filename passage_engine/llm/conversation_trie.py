"""The prefix trie of conversations that share their first turns.

A turn is named by a digest of its role and text, and a conversation by its path:
the names of its turns, end to end.  Sorted by path, all conversations under a
node stand together, so the sorted paths are parted into ranges, one task each:

* Splitter paths, drawn from a bounded sample, part the ranges.  Only their own
  prefixes can have conversations in more than one range.  These nodes are the
  skeleton of the trie; it is broadcast.
* Each task goes through its sorted paths once and finishes all other nodes.  For
  skeleton nodes it gives partial sums.
* The partial sums are reduced by node, and the few skeleton nodes are summed up
  from the deepest to the root.

Equal conversations are one path with a count, so a text that very many
conversations repeat is as much work as any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passage_engine.llm.steps import buckets, some_rows, stored
from passage_engine.session import read_table

#: Characters of a turn's name: 120 bits of its digest in base 64.
NAME = 20
#: Conversations whose ids are joined into one string before they are hashed in order.
IDS_AT_ONCE = 4096
#: Sampled paths per range, turns of a path that a splitter keeps at most, and turns per range to aim for.
SAMPLES, SPLITTER_TURNS, RANGE_TURNS = 32, 100, 1_000_000
NOTHING = hashlib.sha256(b"").hexdigest()
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): every conversation's turns in order, each with its name and the bytes of its text.

    Turns are ordered by number, null first, and those with equal numbers by
    name.  A null role or text is empty; a row without a conv_id is left out.
    One conversation takes about 40 bytes a turn in one row.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256))
    turn = F.struct("turn", F.base64(F.substring(digest, 1, 15)).alias("name"), F.octet_length(text).cast("long").alias("size"))
    return (conversations.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["name"].alias("name"), t["size"].alias("size"))).alias("turns")))


def _shared(conv_id: str) -> Column:
    return F.expr(f"cast(crc32(cast({conv_id} as string)) % 9 as int)")


def with_shared_openings(turns: DataFrame, family: int = 5) -> DataFrame:
    """Conversations rebuilt so that they branch off one another, as regenerated answers do.

    A conversation begins with up to eight turns of the first one of its family of
    ids, and goes on with its own turns after as many.  How many is a hash of its id.
    """
    turns = stored(turns, "turns")
    first = turns.where(f"conv_id % {family} = 0").select(F.col("conv_id").alias("first"), F.slice("turns", 1, 8).alias("opening"))
    rebuilt = turns.withColumn("first", F.expr(f"conv_id - conv_id % {family}")).join(first, "first", "left")
    many = _shared("conv_id")
    opening = F.coalesce(F.slice("opening", F.lit(1), many), F.slice("turns", 1, 0))
    return rebuilt.select("conv_id", F.concat(opening, F.slice("turns", many + 1, F.greatest(F.size("turns"), F.lit(1)))).alias("turns"))


def distinct_paths(turns: DataFrame) -> DataFrame:
    """(path, sizes, n, least, ends): each distinct conversation, how many there are, and a digest of their ids in order.

    Ids are first joined in ranges, so that the one task which hashes all ids of
    a very frequent conversation reads few rows, one after another.
    """
    path, sizes = F.array_join(F.transform("turns", lambda t: t["name"]), ""), F.transform("turns", lambda t: t["size"])
    convs = turns.select("conv_id", path.alias("path"), sizes.alias("sizes"))
    ranges = (convs.groupBy(F.unhex(F.sha2("path", 256)).alias("end"), F.expr(f"floor(conv_id / {IDS_AT_ONCE})").alias("range"))
              .agg(F.any_value("path").alias("path"), F.any_value("sizes").alias("sizes"), F.count("*").alias("n"), F.min("conv_id").alias("least"),
                   F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["path", "sizes", "n", "least", "ends"]
        types = [pa.string(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]

        def packed(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        now, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if now and now["end"] == row["end"]:
                    now["n"] += row["n"]
                    now["digest"].update(b"," + row["ids"].encode())
                    continue
                if now:
                    done.append([now["path"], now["sizes"], now["n"], now["least"], now["digest"].hexdigest()])
                now = row | {"digest": hashlib.sha256(row["ids"].encode())}
            if done:
                yield packed(done)
                done = []
        if now:
            yield packed([[now["path"], now["sizes"], now["n"], now["least"], now["digest"].hexdigest()]])

    ordered = ranges.repartition("end").sortWithinPartitions("end", "range")
    return ordered.mapInArrow(hashed, "path string, sizes array<long>, n long, least long, ends string")


def splitters(paths: DataFrame, ranges: int, turns: int = SPLITTER_TURNS) -> list[str]:
    """At most ranges - 1 paths, in order, that part the table into ranges of similar size; each has a bounded length."""
    sample = some_rows(paths.select(F.substring("path", 1, turns * NAME).alias("path")), SAMPLES * ranges, "path")
    found = sorted(r["path"] for r in sample.collect())
    return sorted({found[i * len(found) // ranges] for i in range(1, ranges)} - {""}) if found else []


class Skeleton:
    """The trie of all proper prefixes of the splitters; node 0 is the root."""

    def __init__(self, paths: list[str]):
        self.below: list[dict[str, int]] = [{}]
        self.parent, self.depth = [-1], [0]
        for path in paths:
            node = 0
            for at in range(0, len(path) - NAME, NAME):
                name = path[at:at + NAME]
                if name not in self.below[node]:
                    self.below[node][name] = len(self.parent)
                    self.parent.append(node)
                    self.depth.append(self.depth[node] + 1)
                    self.below.append({})
                node = self.below[node][name]


class _Range:
    """One pass over the sorted paths of a range: finished nodes, and partial sums of skeleton nodes."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton = skeleton
        # By skeleton node: least id, conversations, children, leaves, saved tokens, bytes of the text, digest of ids.
        self.partial: dict[int, list] = {}
        self.finished: list[tuple] = []
        self.open: list[list] = []  # the nodes from below the skeleton down to the last path
        self.waiting: list[list] = []  # closed nodes whose parent's least id may still fall
        self.last, self.top, self.base = "", 0, 0

    def _close(self, down_to: int) -> None:
        while len(self.open) > down_to:
            node = self.open.pop()
            least, depth, _, n, children, leaves, saved, size, _ = node
            node[5] = leaves = leaves or 1
            node[6] = saved = saved + (n - 1) * size
            self.waiting.append(node)
            if self.open:
                above = self.open[-1]
                above[0], above[3], above[4] = min(above[0], least), above[3] + n, above[4] + 1
                above[5], above[6] = above[5] + leaves, above[6] + saved
                continue
            above = self.partial[self.top]
            above[0], above[1], above[2] = min(above[0], least), above[1] + n, above[2] + 1
            above[3], above[4] = above[3] + leaves, above[4] + saved
            for done in self.waiting:
                parent = done[2]
                self.finished.append((done[0], done[1], parent[0] if parent else None, *done[3:7], done[8], None if parent else self.top))
            self.waiting = []

    def add(self, path: str, sizes: list[int], n: int, least: int, ends: str) -> None:
        turns, node, depth = len(path) // NAME, 0, 0
        self.partial.setdefault(0, [least, 0, 0, 0, 0, 0, None])
        while depth < turns and (below := self.skeleton.below[node].get(path[depth * NAME:(depth + 1) * NAME])) is not None:
            node, depth = below, depth + 1
            self.partial.setdefault(node, [least, 0, 0, 0, 0, sizes[depth - 1], None])
        same = depth
        if node == self.top:
            while same < turns and same - depth < len(self.open) and path[same * NAME:(same + 1) * NAME] == self.last[same * NAME:(same + 1) * NAME]:
                same += 1
        self._close(same - depth)
        self.last, self.top = path, node
        if turns == depth:
            here = self.partial[node]
            here[0], here[1], here[6] = min(here[0], least), here[1] + n, ends
            return
        for d in range(same + 1, turns + 1):
            above = self.open[-1] if self.open else None
            self.open.append([least, d, above, 0, 0, 0, 0, sizes[d - 1], NOTHING])
        end = self.open[-1]
        end[0], end[3], end[8] = min(end[0], least), end[3] + n, ends

    def rows(self, last: bool = False) -> Iterator[pa.RecordBatch]:
        """What is finished so far; at the end also the partial sums."""
        if last:
            self._close(0)
        out = [(*row, None, None) for row in self.finished]
        self.finished = []
        if last:
            out += [(p[0], None, None, *p[1:5], p[6], None, node, p[5]) for node, p in self.partial.items()]
        names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "above", "node", "size"]
        if out:
            types = [pa.int64()] * 7 + [pa.string()] + [pa.int64()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def _skeleton_nodes(skeleton: Skeleton, partial: list) -> list[tuple]:
    """The finished skeleton nodes, with their number last, from their reduced partial sums."""
    held = {r["node"]: r.asDict() for r in partial}
    for i in sorted(held, key=lambda i: -skeleton.depth[i]):
        own = held[i]
        own["n_leaves"] = own["n_leaves"] or 1
        own["saved_tokens"] += (own["n_convs"] - 1) * own["size"]
        if i:
            above = held[skeleton.parent[i]]
            above["conv_id"] = min(above["conv_id"], own["conv_id"])
            above["n_children"] += 1
            for column in ("n_convs", "n_leaves", "saved_tokens"):
                above[column] += own[column]
    return [(r["conv_id"], skeleton.depth[i], held[skeleton.parent[i]]["conv_id"] if i else None, r["n_convs"], r["n_children"],
             r["n_leaves"], r["saved_tokens"], r["ends_sha256"] or NOTHING, i) for i, r in held.items()]


def prefix_trie(turns: DataFrame, ranges: int | None = None) -> DataFrame:
    """One row per node of the trie of conversations: every distinct sequence of first turns.

    turns has conv_id (long, one row each) and turns, an array of (name, size); a
    conversation may have none.  A node's conv_id is the smallest of the n_convs
    conversations that begin with it, and ends_sha256 the digest of those that end
    there.  saved_tokens is what a cache of the shared prefixes would save below and
    at the node.  Without conversations there is no node.
    """
    spark = turns.sparkSession
    paths = stored(distinct_paths(turns), "paths")
    total = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ranges = ranges or max(buckets(spark), total // RANGE_TURNS)
    borders = splitters(paths, ranges)
    skeleton = Skeleton(borders)
    sent = spark.sparkContext.broadcast((skeleton, borders))

    def dealt(batches):
        from bisect import bisect_right

        for batch in batches:
            places = [bisect_right(sent.value[1], p) for p in batch.column("path").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int32())], [*batch.schema.names, "place"])

    def finish(batches):
        work = _Range(sent.value[0])
        for batch in batches:
            for path, sizes, n, least, ends in zip(*(batch.column(c).to_pylist() for c in ("path", "sizes", "n", "least", "ends"))):
                work.add(path, sizes, n, least, ends)
            yield from work.rows()
        yield from work.rows(last=True)

    placed = paths.mapInArrow(dealt, "path string, sizes array<long>, n long, least long, ends string, place int")
    shards = placed.repartitionById(len(borders) + 1, "place").sortWithinPartitions("path")
    nodes = stored(shards.mapInArrow(finish, f"{_NODE}, above long, node long, size long"), "nodes")

    sums = (F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))
    partial = nodes.where("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *sums, F.max("size").alias("size"), F.max("ends_sha256").alias("ends_sha256"))
    # No more rows than the splitters have turns.
    top = spark.createDataFrame(_skeleton_nodes(skeleton, partial.collect()), f"{_NODE}, node long")
    local = (nodes.where("node is null").join(F.broadcast(top.select(F.col("node").alias("above"), F.col("conv_id").alias("_above"))), "above", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above")))
    return local.select(*top.drop("node").columns).unionByName(top.drop("node"))


def conversation_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The trie of all conversations, rebuilt so that families of them share their first turns."""
    return prefix_trie(with_shared_openings(conversation_turns(read_table(spark, sf_dir, "conversations"))))
