"""The exact k best rows of a large table for each of many queries.

The number of pairs grows with both tables, so no more of them may leave a task
than are asked for:

1. The rows are stored once, in the order that settles ties, and numbered.
2. The queries are dealt into blocks.  A task scores one block against one part of
   the stored rows, which it reads a batch at a time, and holds the best k rows
   seen so far for each query.  With many blocks a part is the whole table, so
   that what is shuffled grows with the hits, not with the pairs.
3. The parts' best rows are ranked by score, then by number.  Other columns are
   joined to the winners only.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passage_engine.operators.topk import METRICS, _pair_scores
from passage_engine.session import checkpoint_root, file_system, work_location

#: Queries that a task holds with their best rows.
BLOCK_QUERIES = 4096
#: Rows scored at once against a block.
BATCH_ROWS = 2048
#: Pairs whose exact score is computed at once.
PAIRS = 1 << 16


def rounded(scores: np.ndarray, decimals: int | None) -> np.ndarray:
    """Scores rounded half up on their shortest decimal form, as Spark's ``round`` does."""
    if decimals is None:
        return scores
    scaled = scores * 10.0 ** decimals
    whole = np.floor(scaled + 0.5)
    for i in np.flatnonzero(np.abs(scaled - np.floor(scaled) - 0.5) < 1e-6):
        whole[i] = int((Decimal(repr(float(scores[i]))).scaleb(decimals)).to_integral_value(ROUND_HALF_UP))
    return whole / 10.0 ** decimals


class Best:
    """The best rows seen so far for each query of a block, by score and then by row number."""

    def __init__(self, ks: np.ndarray, decimals: int | None = None):
        self.ks, self.decimals = ks, decimals
        #: The score that a further row must reach, -inf while a query has fewer than k rows.
        self.least = np.full(len(ks), -np.inf)
        self.held = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        self.new: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, query: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        if len(query):
            self.new.append((query, row, score))
            self.waiting += len(query)

    def settle(self, at_least: int = 1) -> None:
        """Drop what is not among the best k any more, once so many rows were added."""
        if self.waiting < max(1, at_least):
            return
        query, row, score = (np.concatenate(c) for c in zip(self.held, *self.new))
        value = rounded(score, self.decimals)
        order = np.lexsort((row, -value, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        k = self.ks[query[order]]
        last = order[place == k - 1]
        self.least[query[last]] = value[last] - (0.5000001 * 10.0 ** -self.decimals if self.decimals else 0.0)
        order = order[place < k]
        self.held, self.new = (query[order], row[order], score[order]), []
        self.waiting = 0


def vector_scorer(metric: str):
    """Scores of a block's ``qvec`` against rows' ``vec``; see :mod:`passage_engine.operators.topk` for the metrics.

    One matrix product in single precision finds the rows that may be among the best, with
    a margin above its rounding error.  Only their exact scores count.
    """

    def prepare(block: pa.Table):
        flat = block.column("qvec").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        q = flat.reshape(block.num_rows, -1)
        qn2 = np.zeros(len(q))
        for i in range(q.shape[1]):
            qn2 += q[:, i] * q[:, i]
        qn = np.sqrt(qn2)
        cosine = metric in ("cosine", "raw_cosine")
        with np.errstate(divide="ignore", invalid="ignore"):
            side = q / np.where(qn > 0, qn, 1.0)[:, None] if cosine else q
        side = np.hstack([side, np.ones((len(q), 1))]) if metric == "l2" else side

        def limits(least: np.ndarray, slack: np.ndarray) -> np.ndarray:
            """The least product with which a row can reach a score."""
            if metric == "raw_cosine":
                out = least
            elif metric == "l2":
                with np.errstate(divide="ignore"):
                    reach = np.where(least > 0, 1.0 / np.maximum(least, 1e-300), np.inf)
                out = (qn2 + 1.0 - reach) / 2.0 - 1e-9 * reach
            else:
                out = np.where(least > 0, 2.0 * least - 1.0, -np.inf)
            return out - slack

        def score(rows: pa.RecordBatch, number: np.ndarray, best: Best) -> None:
            vec = rows.column("vec")
            fits = np.flatnonzero(pc.list_value_length(vec).fill_null(-1).to_numpy(zero_copy_only=False) == q.shape[1])
            for lo in range(0, len(fits), BATCH_ROWS):
                at = fits[lo:lo + BATCH_ROWS]
                v = vec.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(at), -1)
                vn2 = (v * v).sum(axis=1)
                good = np.isfinite(vn2) & ((vn2 > 0) | (not cosine))
                at, v, vn2 = at[good], v[good], vn2[good]
                if not len(at):
                    continue
                vn = np.sqrt(vn2)
                left = v / vn[:, None] if cosine else np.hstack([v, -vn2[:, None] / 2]) if metric == "l2" else v
                longest = vn.max()
                error = 2e-5 * max(1.0, q.shape[1] / 64)
                slack = np.full(len(q), error) if cosine else error * longest * (qn + (longest if metric == "l2" else 0.0))
                kind = np.float32 if longest < 1e15 and qn.max() < 1e15 else np.float64
                product = side.astype(kind) @ left.astype(kind).T
                limit = limits(best.least, slack)
                # A query without k rows yet takes the best k of this batch.
                for k in np.unique(best.ks[np.isneginf(best.least)]):
                    if k < len(at) and not (metric == "l2" and best.decimals):
                        some = np.flatnonzero(np.isneginf(best.least) & (best.ks == k))
                        kth = -np.partition(-product[some], k - 1, axis=1)[:, k - 1].astype(np.float64)
                        if metric == "dot":  # all scores of such rows are 0
                            kth = np.where(kth <= -1.0 + slack[some], -np.inf, kth)
                        near = 2 * slack[some] + (10.0 ** -best.decimals * 2 if best.decimals else 0.0)
                        limit[some] = kth - near
                if cosine:
                    limit[qn <= 0] = np.inf
                hit = np.flatnonzero(product >= limit.astype(kind)[:, None])
                for first in range(0, len(hit), PAIRS):
                    j, r = np.divmod(hit[first:first + PAIRS], len(at))
                    exact = _pair_scores(v[r], q[j], qn[j], metric)
                    ok = np.isfinite(exact) & (exact >= best.least[j])
                    best.add(j[ok], number[at[r[ok]]], exact[ok])
                    best.settle(PAIRS)
                best.settle(len(best.held[0]) // 8)

        return score

    return prepare


def _batches(folder: str, part: int, parts: int, columns: list[str], rows: int) -> Iterator[pa.RecordBatch]:
    import pyarrow.parquet as pq
    from pyarrow import fs

    system, base = file_system(folder)
    files = sorted(f.path for f in system.get_file_info(fs.FileSelector(base)) if f.path.endswith(".parquet"))
    for path in files[part::parts]:
        with system.open_input_file(path) as source:
            yield from pq.ParquetFile(source).iter_batches(rows, columns=columns, use_threads=False)


def _search(prepare: Callable, folder: str, parts: int, column: str, group: str | None, batch_rows: int, decimals: int | None):
    def run(key, block):
        score, ks = prepare(block), block.column("k").to_numpy().astype(np.int64)
        of_group: dict[object, Best] = {}
        for rows in _batches(folder, key[0].as_py() % parts, parts, ["row", column, *([group] if group else [])], batch_rows):
            values = rows.column(group) if group else pa.array(np.zeros(rows.num_rows, np.int8))
            for value in values.unique().to_pylist():
                mine = rows if not group else rows.filter(pc.equal(values, value) if value is not None else pc.is_null(values))
                score(mine, mine.column("row").to_numpy(), of_group.setdefault(value, Best(ks, decimals)))
        for best in of_group.values():
            best.settle()
        held = [best.held for best in of_group.values()]
        query, row, scores = (np.concatenate(c) for c in zip(*held)) if held else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table([block.column("_key").take(pa.array(query)), pa.array(row, pa.int64()), pa.array(scores, pa.float64())],
                        ["_key", "row", "score"])

    return run


def store_in_order(rows: DataFrame, order: list[str], more: dict | None = None, drop: tuple[str, ...] = ()) -> str:
    """Store rows sorted by ``order`` and numbered by ``row`` in a new work folder; ``more`` adds columns to what is stored."""
    spark = rows.sparkSession
    checkpoint_root(spark)
    path = os.path.join(work_location(spark, "rows-in-order"), "rows")
    dealt = rows.repartitionByRange(2 * spark.sparkContext.defaultParallelism, *order).sortWithinPartitions(*order)
    dealt.withColumn("row", F.monotonically_increasing_id()).withColumns(more or {}).drop(*drop).write.parquet(path)
    return path


def rank_stored(queries: DataFrame, path: str, prepare: Callable, column: str, group: str | None = None,
                decimals: int | None = None, batch_rows: int = 1 << 14, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """``_key, rank, score, row`` of the k best stored rows for each query.

    ``queries`` has a unique ``_key``, ``k`` and what ``prepare`` needs; ``column`` is the stored column
    that it scores.  With ``group`` the best k rows are found for each value of that column, which is returned too.
    With ``decimals`` rows are ranked by rounded scores.
    """
    spark = queries.sparkSession
    count = queries.count()
    blocks = max(1, -(-count // block_queries))
    cores = spark.sparkContext.defaultParallelism
    parts = max(1, min(2 * cores, -(-2 * cores // blocks)))
    block = F.pmod(F.xxhash64("_key"), F.lit(blocks)) * parts
    dealt = queries.withColumn("_part", F.explode(F.sequence(block, block + parts - 1)))
    found = (dealt.repartitionByRange(blocks * parts, "_part").groupBy("_part")
             .applyInArrow(_search(prepare, path, parts, column, group, batch_rows, decimals),
                           f"_key {queries.schema['_key'].dataType.simpleString()}, row long, score double"))
    if group:
        found = found.join(spark.read.parquet(path).select("row", group), "row")
    if parts > 1 or group:
        found = found.join(queries.select("_key", "k"), "_key")
    value = F.col("score") if decimals is None else F.round("score", decimals)
    order = Window.partitionBy("_key", *([group] if group else [])).orderBy(value.desc(), "row")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("int"))
    ranked = ranked.filter("rank <= k") if parts > 1 or group else ranked
    return ranked.select("_key", "rank", "score", "row", *([group] if group else []))


def nearest_rows(queries: DataFrame, rows: DataFrame, metric: str, order: list[str], group: str | None = None,
                 decimals: int | None = None, **sizes) -> tuple[DataFrame, DataFrame]:
    """The k best rows by vector for each query, and the stored rows to join to them by ``row``.

    ``queries`` has a unique ``_key``, ``qvec`` and ``k``; ``rows`` has ``vec``.  Vectors of unequal length are never
    paired.  Ties go by the columns ``order`` of ``rows``.
    """
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    path = store_in_order(rows, order)
    queries = queries.select("_key", "qvec", "k").checkpoint()
    stored = queries.sparkSession.read.parquet(path).drop("vec")
    lengths = [r[0] for r in queries.select(F.size("qvec")).filter(F.size("qvec") > 0).distinct().collect()]
    hits = None
    for length in sorted(lengths):
        part = rank_stored(queries.filter(F.size("qvec") == length), path, vector_scorer(metric), "vec", group, decimals, **sizes)
        hits = part if hits is None else hits.unionByName(part)
    if hits is None:
        hits = queries.filter(F.lit(False)).select("_key", F.lit(0).alias("rank"), F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("row"),
                                                   *([F.lit(None).cast(stored.schema[group].dataType).alias(group)] if group else []))
    return hits, stored.drop(group) if group else stored


def best_pairs(queries: DataFrame, rows: DataFrame, metric: str = "cosine", query_key: str = "query_id",
               carry: tuple[str, ...] = ("shard", "doc_id", "chunk_id"), order: tuple[str, ...] = ("doc_id", "chunk_id", "shard"),
               group: str | None = None, decimals: int | None = None) -> DataFrame:
    """``query_key``, the carried columns of ``rows``, ``score`` and the query's ``k`` for the k best rows of each query."""
    asked = queries.select(F.col(query_key).alias("_key"), "qvec", "k")
    hits, stored = nearest_rows(asked, rows.select(*dict.fromkeys((*carry, *order)), "vec"), metric, list(order), group, decimals)
    found = hits.join(stored, "row").join(asked.select("_key", "k"), "_key")
    return found.select(F.col("_key").alias(query_key), *carry, "score", "k")
