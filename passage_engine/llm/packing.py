"""Packing documents into training sequences of a fixed number of tokens.

How full the sequences get depends on the lengths alone, and there are no more
lengths than a sequence has tokens.  So the plan is made from the number of
pieces of each length, however many pieces there are:

1. Large lengths are parted into groups of about equal cardinality, and every
   length counts as the largest of its group.
2. For these few sizes a linear program finds the cheapest mix of
   configurations (sets of sizes that fit one sequence), each found when needed
   by a knapsack over the current prices.
3. Each configuration is used a whole number of times, and actual pieces take the
   places of the sizes, which frees the room that rounding up had claimed.
4. Small pieces, and the few large ones left over, go by falling length each into
   the sequence with the least room that holds it.

The plan is a table of runs: "pieces a to b of length n go to sequences c to d
at offset e".  Pieces are numbered within their length and find their run by it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passage_engine.llm import words as w
from passage_engine.llm.byte_pairs import PATTERN
from passage_engine.llm.steps import documents, stored
from passage_engine.session import read_table

CAPACITY = 2048
END = 0
#: Number of groups of large lengths.
GROUPS = 128
#: Shares of a sequence up to which a piece counts as small.  Each is tried: small pieces fill what rounding up
#: leaves free, so the best border depends on how many there are.
BORDERS = (1 / 2, 1 / 3, 1 / 4)


# --- tokens ---------------------------------------------------------------------

@lru_cache(maxsize=1)
def _encoding(tokenizer: str):
    """The vocabulary of a byte-level BPE tokenizer file; its special tokens are found inside texts."""
    import tiktoken

    spec = json.loads(tokenizer)
    if spec["model"]["type"] != "BPE" or spec["normalizer"] or not (spec["pre_tokenizer"] or {}).get("use_regex"):
        raise ValueError("the tokenizer file holds no plain byte-level BPE vocabulary")
    # The file writes each byte as a printable character: its own, or one from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """(doc_id, piece, start, length, ids): the tokens of each whole text and an end token, cut to fit a sequence.

    docs needs doc_id (long) and text; other columns are ignored.  A null or
    empty text is its end token alone, and a repeated row is a document of its own.
    Only documents longer than a sequence are cut: the last pieces fill one each, and
    piece 0 has the rest.  start counts the document's tokens before the piece; ids
    are little-endian unsigned 32-bit integers.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    names = ["doc_id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(tokenizer.value)
        for batch in batches:
            for row, _, at in w.slices(batch.column("text"), 2 << 20):
                part = batch.slice(row, len(at) - 1)
                doc, piece, start, length, ids = [], [], [], [], []
                for doc_id, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text"))):
                    tokens = np.array([*encoding.encode(text or "", allowed_special="all"), end], "<u4")
                    edges = [0, *range((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(edges, edges[1:])):
                        doc.append(doc_id)
                        piece.append(k)
                        start.append(a)
                        length.append(b - a)
                        ids.append(tokens[a:b].tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                                                  pa.array(length, pa.int64()), pa.array(ids, pa.binary())], names)

    return documents(docs).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


# --- the plan -------------------------------------------------------------------

class Plan(NamedTuple):
    """Runs of places, sorted by length and rank: pieces of `length` from number `first` on lie in sequences
    from `sequence` on, `each` of them one after another in every one, at `offset`."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray
    sequences: int


def _best_configuration(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The set of sizes, repeats allowed, that fits the capacity and has the highest total price."""
    value, last = np.zeros(capacity + 1), []
    room = np.arange(capacity + 1)[None, :] - sizes[:, None]
    for _ in range(capacity // int(sizes.min())):
        with_one = np.where(room >= 0, value[np.maximum(room, 0)] + prices[:, None], -1.0)
        pick = with_one.argmax(axis=0)
        best = with_one[pick, np.arange(capacity + 1)]
        pick[best <= value + 1e-12] = -1
        last.append(pick)
        value = np.maximum(value, best)
    chosen, left = np.zeros(len(sizes)), capacity
    for pick in reversed(last):
        if pick[left] >= 0:
            chosen[pick[left]] += 1
            left -= sizes[pick[left]]
    return float(prices @ chosen), chosen


def _configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns of configurations and how often each is used, to hold all of the demand in the fewest sequences."""
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(40 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, column = _best_configuration(sizes, np.maximum(prices, 0), capacity)
        if value <= 1 + 1e-7:
            break
        used, change = np.linalg.solve(basis, np.column_stack([demand, column])).T
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.where(change > 1e-9, np.maximum(used, 0) / change, np.inf)
        basis[:, ratio.argmin()] = column
    return basis, np.maximum(np.linalg.solve(basis, demand), 0)


def plan_packing(counts: np.ndarray, capacity: int = CAPACITY, groups: int = GROUPS, borders: tuple[float, ...] = BORDERS) -> Plan:
    """Places for counts[n] pieces of every length n up to the capacity: the best plan of those with the given borders."""
    best, least = None, -(-int(counts @ np.arange(capacity + 1)) // capacity)
    for border in borders:
        if best is None or best.sequences > least:
            best = min(filter(None, (best, _plan(counts, capacity, groups, border))), key=lambda p: p.sequences)
    return best


def _plan(counts: np.ndarray, capacity: int, groups: int, border: float) -> Plan:
    left, taken = counts.astype(np.int64).copy(), np.zeros(capacity + 1, np.int64)
    runs: list[tuple[int, int, int, int, int]] = []
    open_runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: first sequence, how many
    sequences = 0

    def put(length: int, many: int, sequence: int, each: int, offset: int) -> None:
        runs.append((length, int(taken[length]), sequence, each, offset))
        taken[length] += many
        left[length] -= many

    large = np.flatnonzero(left)[::-1]
    large = large[large > capacity * border]
    if len(large):
        before = np.cumsum(left[large]) - left[large]
        group = np.unique(before * groups // left[large].sum(), return_inverse=True)[1]
        members = [large[group == g] for g in range(group[-1] + 1)]
        sizes = np.array([m[0] for m in members])
        columns, used = _configurations(sizes, np.array([left[m].sum() for m in members], float), capacity)
        for column, times in zip(columns.T.astype(int), np.floor(used + 1e-9).astype(np.int64)):
            places = [g for g in np.flatnonzero(column) for _ in range(column[g])]
            while times > 0:
                # As many sequences as can hold the same actual lengths, the longest left of each group.
                lengths = []
                for g in places:
                    free = [n for n in members[g] if left[n] > lengths.count(n)]
                    lengths.append(int(free[0]) if free else 0)
                lengths = [n for n in lengths if n]
                if not lengths:
                    break
                many = int(min(times, *(left[n] // lengths.count(n) for n in set(lengths))))
                offset = 0
                for n in lengths:
                    put(n, many, sequences, 1, offset)
                    offset += n
                open_runs[capacity - offset].append((sequences, many))
                sequences += many
                times -= many

    room = np.array([len(r) > 0 for r in open_runs])
    for n in np.flatnonzero(left)[::-1].tolist():
        while left[n]:
            gap = n + int(room[n:].argmax())
            if not room[gap]:
                gap, each = capacity, capacity // n
                open_runs[gap].append((sequences, -(-int(left[n]) // each)))
                sequences += open_runs[gap][-1][1]
            first, many = open_runs[gap].pop()
            each = min(gap // n, int(left[n]))
            filled = min(many, int(left[n]) // each)
            put(n, filled * each, first, each, capacity - gap)
            open_runs[gap - each * n].append((first, filled))
            if filled < many:
                open_runs[gap].append((first + filled, many - filled))
            room[gap], room[gap - each * n] = bool(open_runs[gap]), True
    table = np.array(runs, np.int64).reshape(-1, 5)
    return Plan(*table[np.lexsort((table[:, 1], table[:, 0]))].T, sequences)


# --- the job --------------------------------------------------------------------

def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """pieces with sequence_id and offset: as few sequences of at most `capacity` tokens as the plan finds.

    pieces has a column length from 1 to the capacity; its other columns are
    carried along.  Every row gets a place, equal rows each their own.
    Sequences are numbered from 0 and have no gaps between their pieces.
    """
    spark = pieces.sparkSession
    fields = [f for f in pieces.schema if f.name not in ("_task", "_place", "sequence_id", "offset")]
    carried = [f.name for f in fields]

    def number(batches):
        from pyspark import TaskContext

        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy()
            order = np.argsort(length, kind="stable")
            ranked, many = length[order], np.bincount(length, minlength=capacity + 1)
            place = np.empty(len(length), np.int64)
            place[order] = seen[ranked] + np.arange(len(length)) - (np.cumsum(many) - many)[ranked]
            seen += many
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), task, np.int64)), pa.array(place)],
                                             [*carried, "_task", "_place"])

    extra = [T.StructField("_task", T.LongType()), T.StructField("_place", T.LongType())]
    numbered = stored(pieces.select(*carried).mapInArrow(number, T.StructType([*fields, *extra])), "pieces")
    # The pieces of a length are numbered on from task to task.
    tasks = numbered.groupBy("length", "_task").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = stored(tasks.select("length", "_task", "_n", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")), "tasks")
    counts = np.zeros(capacity + 1, np.int64)
    for row in tasks.groupBy("length").agg(F.sum("_n").alias("n")).collect():  # no more rows than a sequence has tokens
        counts[row["length"]] = row["n"]
    plan = spark.sparkContext.broadcast(plan_packing(counts, capacity))

    def place(batches):
        p = plan.value
        begins = np.searchsorted(p.length, np.arange(capacity + 2))
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            run = np.empty(len(length), np.int64)
            for n in np.unique(length):
                own = length == n
                run[own] = begins[n] + np.searchsorted(p.first[begins[n]:begins[n + 1]], rank[own], "right") - 1
            sequence, turn = np.divmod(rank - p.first[run], p.each[run])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), pa.array(p.sequence[run] + sequence),
                                              pa.array(p.offset[run] + turn * length)], [*carried, "sequence_id", "offset"])

    ranked = numbered.join(tasks.select("length", "_task", "_before"), ["length", "_task"]).select(
        *carried, (F.col("_before") + F.col("_place")).alias("_rank"))
    extra = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return ranked.mapInArrow(place, T.StructType([*fields, *extra]))


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids) from packed pieces that carry their ids: the training sequences themselves."""
    return packed.groupBy("sequence_id").agg(F.expr("listagg(ids) within group (order by offset)").alias("ids"))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = tokenised_pieces(read_table(spark, sf_dir, "documents"), path)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
