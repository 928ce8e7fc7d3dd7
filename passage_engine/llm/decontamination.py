"""Benchmark decontamination with an FM-index over each shard of the training texts.

All test phrases are searched at once, from their last word to their first:
each step narrows a range of sorted suffixes by two ranks in a wavelet matrix
over the Burrows-Wheeler transform.  Occurrences are located by walking back
to the next sampled suffix position, and their words merged into spans.

A word that no test phrase holds cannot be part of an occurrence.  So the
index of a shard leaves out such words, and each of them ends a run.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passage_engine.llm import words as w
from passage_engine.llm.steps import documents
from passage_engine.session import read_table

WINDOW = 10
#: Every so many text positions one is kept for locating.
SAMPLE = 8
#: Bytes of test items that are searched for in one pass.  Their phrases take about ten times as much in every task.
ITEM_BYTES = 8 << 20
_SHARD = 8 << 20


class Phrases(NamedTuple):
    """Distinct test phrases as word numbers, padded with 0, and the items that hold each one."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    items: np.ndarray
    names: list[str | None]


def phrases(items: pa.Table, window: int) -> Phrases:
    """The windows of each item; an item with fewer words is one phrase, one without words none."""
    data, at = w.text_bytes(items.column("text").combine_chunks())
    data = w.LOWER[data]
    found = w.find_words(data, at, w.ALPHANUMERIC)
    vocabulary, number = np.unique(w.word_hashes(data, found), return_inverse=True)
    size = np.diff(found.first)
    count = np.where(size > 0, np.maximum(1, size - window + 1), 0)
    item = np.repeat(np.arange(len(size)), count)
    start = found.first[item] + np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
    length = np.minimum(size, window)[item]
    symbols, hashes = np.zeros((len(item), window), np.int32), np.zeros(len(item), np.uint64)
    for k in range(window):
        on = length > k
        symbols[on, k] = number[start[on] + k] + 1
        hashes = w.mix(hashes + symbols[:, k].astype(np.uint64) + np.uint64(1))
    # Equal phrases lie side by side; a chance collision could only leave a phrase in twice, which changes no result.
    order = np.lexsort((item, hashes))
    symbols, item = symbols[order], item[order]
    new = np.append(True, (symbols[1:] != symbols[:-1]).any(axis=1))[:len(item)]
    once = new | np.append(True, np.diff(item) != 0)[:len(item)]
    return Phrases(vocabulary, symbols[new], length[order][new], np.append(np.cumsum(once)[new] - 1, once.sum()), item[once],
                   [None if x is None else str(x) for x in items.column("item_id").to_pylist()])


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Suffix array by doubling; each 0 counts as a symbol of its own, in order of position."""
    ends = text == 0
    rank, step = np.where(ends, np.cumsum(ends) - 1, text + np.count_nonzero(ends)), 1
    while True:
        next_rank = np.zeros(len(text), np.int64)
        next_rank[:-step] = rank[step:] + 1
        key = rank * (int(next_rank.max()) + 1) + next_rank
        order = np.argsort(key)
        new = np.append(0, np.cumsum(np.diff(key[order]) != 0))
        rank = np.empty(len(text), np.int64)
        rank[order] = new
        if new[-1] == len(text) - 1:
            return order
        step *= 2


class WaveletMatrix:
    """Bits of all symbols, the highest first; each level holds its zeros before its ones."""

    def __init__(self, symbols: np.ndarray, most: int):
        self.levels = []
        for shift in range(max(1, int(most).bit_length()) - 1, -1, -1):
            ones = (symbols >> shift) & 1
            total = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=total[1:])
            self.levels.append((shift, total, len(symbols) - int(total[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For each pair: how often the symbol stands before the place."""
        start = np.zeros(len(places), np.int64)
        for shift, total, zeros in self.levels:
            one = (symbols >> shift) & 1 == 1
            start = np.where(one, zeros + total[start], start - total[start])
            places = np.where(one, zeros + total[places], places - total[places])
        return places - start


class FMIndex:
    """Counts and locates phrases in a text of symbols that begins and ends with 0."""

    def __init__(self, text: np.ndarray, most: int):
        order = sort_suffixes(text)
        self.last = text[order - 1]
        self.before = np.append(0, np.cumsum(np.bincount(text, minlength=most + 1)))
        self.tree = WaveletMatrix(self.last, most)
        sampled = (order % SAMPLE == 0) | (self.last == 0)  # a walk cannot pass the 0 before a run
        self.sampled, self.number, self.positions = sampled, np.cumsum(sampled) - 1, order[sampled]

    def search(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each phrase, the range of suffixes that begin with it."""
        low, high = np.zeros(len(symbols), np.int64), np.full(len(symbols), len(self.last), np.int64)
        for k in range(symbols.shape[1] - 1, -1, -1):
            on = np.flatnonzero((lengths > k) & (high > low))
            c = symbols[on, k]
            low[on] = self.before[c] + self.tree.rank(c, low[on])
            high[on] = self.before[c] + self.tree.rank(c, high[on])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by steps back to a sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(on := np.flatnonzero(~self.sampled[rows])):
            c = self.last[rows[on]]
            rows[on] = self.before[c] + self.tree.rank(c, rows[on])
            steps[on] += 1
        return self.positions[self.number[rows]] + steps


def occurrences(symbols: np.ndarray, wanted: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(first word, phrase) of each occurrence in a shard's word numbers, where 0 parts texts and unknown words."""
    none = np.zeros(0, np.int64)
    edge = np.flatnonzero(np.diff(np.concatenate([[0], symbols > 0, [0]]).astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    long = end - start >= (wanted.lengths.min() if len(wanted.lengths) else len(symbols) + 1)
    start, size = start[long], (end - start)[long]
    if not len(start):
        return none, none
    # The runs, one 0 before each and one at the end; place maps back to the shard's words.
    place = np.repeat(start - np.cumsum(np.append(0, size[:-1] + 1)), size + 1) + np.arange((size + 1).sum()) - 1
    text = symbols[np.maximum(place, 0)]
    text[np.cumsum(np.append(0, size[:-1] + 1))] = 0
    index = FMIndex(np.append(text, 0), len(wanted.vocabulary))
    low, high = index.search(wanted.symbols, wanted.lengths)
    count = high - low
    phrase = np.repeat(np.arange(len(count)), count)
    rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
    return place[index.locate(rows)], phrase


def _search(wanted):
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()),
                        ("items", pa.list_(pa.string())), ("begins", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))])

    def run(batches):
        want = wanted.value
        for batch in batches:
            for row, data, at in w.slices(batch.column("text"), _SHARD):
                data = w.LOWER[data]
                found = w.find_words(data, at, w.ALPHANUMERIC)
                hashes, n = w.word_hashes(data, found), len(at) - 1
                number = np.searchsorted(want.vocabulary, hashes)
                known = want.vocabulary[np.minimum(number, len(want.vocabulary) - 1)] == hashes if len(want.vocabulary) else np.zeros(len(hashes), bool)
                # One 0 between texts, so that no run crosses from one into the next.
                owner = w.owners(found.first)
                symbols = np.zeros(len(hashes) + n, np.int64)
                symbols[np.arange(len(hashes)) + owner] = np.where(known, number + 1, 0)
                word, phrase = occurrences(symbols, want)
                text = np.searchsorted(found.first + np.arange(n + 1), word, "right") - 1
                word -= text
                edge = np.bincount(word, minlength=len(hashes) + 1) - np.bincount(word + want.lengths[phrase], minlength=len(hashes) + 1)
                hit = np.cumsum(edge[:len(hashes)]) > 0
                total = np.append(0, np.cumsum(hit))
                pairs = np.unique(text * len(want.lengths) + phrase)
                items: dict[int, set] = {}
                for t, p in zip(*(x.tolist() for x in np.divmod(pairs, max(1, len(want.lengths))))):
                    items.setdefault(t, set()).update(want.items[want.first[p]:want.first[p + 1]].tolist())
                begins, ends = [[] for _ in range(n)], [[] for _ in range(n)]
                on = np.flatnonzero(hit)
                new = np.ones(len(on) + 1, bool)
                new[1:-1] = (np.diff(on) > 1) | (np.diff(owner[on]) > 0)
                cut = np.flatnonzero(new)
                for a, b in zip(on[cut[:-1]], on[cut[1:] - 1]) if len(on) else ():
                    t = owner[a]
                    begins[t].append(int(found.starts[a] - at[t]))
                    ends[t].append(int(found.ends[b] - at[t]))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, n), pa.array(np.diff(found.first)), pa.array(total[found.first[1:]] - total[found.first[:-1]]),
                    pa.array([sorted({want.names[i] for i in items.get(t, ())} - {None}) for t in range(n)], pa.list_(pa.string())),
                    pa.array(begins, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64()))], schema=schema)

    return run


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """(doc_id, n_words, n_hit, items, begins, ends) for each document.

    items are the ids, as sorted strings, of the test items of which a window
    of `window` words occurs in the text; begins and ends bound the hit words
    as byte offsets, neighbouring hits merged.  Letters A-Z count as a-z.  A
    null text has no words.  docs needs doc_id (long, unique) and text; items
    needs item_id and text; an id on several rows is named once,
    and an item without an id counts as hit but is not named.  Test sets above item_bytes
    are searched for in several passes, so what is broadcast stays bounded.
    """
    docs, sc = documents(docs), docs.sparkSession.sparkContext
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // item_bytes
    found = []
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        wanted = sc.broadcast(phrases(block, window))
        found.append(docs.mapInArrow(_search(wanted), "doc_id long, n_words long, n_hit long, items array<string>, begins array<long>, ends array<long>"))
    if passes == 1:
        return found[0]
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    every = every.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
                                        F.flatten(F.collect_list(F.arrays_zip("begins", "ends"))).alias("spans"))
    return docs.join(every, "doc_id").mapInArrow(_merge, found[0].schema)


def without_spans(text: str = "text", begins: str = "begins", ends: str = "ends") -> Column:
    """The text without the bytes between begins and ends, as find_contamination gives them."""
    def piece(i: Column) -> Column:
        start = F.coalesce(F.get(ends, i - 1), F.lit(0))
        end = F.coalesce(F.get(begins, i), F.octet_length(text))
        return F.substring(F.col(text).cast("binary"), (start + 1).cast("int"), (end - start).cast("int")).cast("string")

    return F.array_join(F.transform(F.sequence(F.lit(0), F.size(begins)), piece), "")


def _merge(batches):
    """Union of the spans of several passes, and the words in it."""
    for batch in batches:
        rows = []
        for text, n_words, items, spans in zip(*(batch.column(c).to_pylist() for c in ("text", "n_words", "items", "spans"))):
            data, at = w.text_bytes(pa.array([text], pa.string()))
            found = w.find_words(w.LOWER[data], at, w.ALPHANUMERIC)
            hit = np.zeros(len(found.starts), bool)
            for s in spans:
                hit[np.searchsorted(found.starts, s["begins"]):np.searchsorted(found.starts, s["ends"])] = True
            edge = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8)))
            rows.append((n_words, int(hit.sum()), items, found.starts[edge[::2]].tolist(), found.ends[edge[1::2] - 1].tolist()))
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))],
                                         ["doc_id", "n_words", "n_hit", "items", "begins", "ends"])


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its overlap with the benchmark."""
    found = find_contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
