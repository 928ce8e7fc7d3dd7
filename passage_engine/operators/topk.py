"""Exact top-k candidates of a query table against a scanned table of vectors.

Spark evaluates array lambdas one element at a time without generated code,
which makes the all-pairs score of a large index against many queries the
slowest part of a search.  Here each task scores a batch of index rows
against a block of query vectors with array arithmetic instead:

1. Query vectors that fit a broadcast limit (checked, as for a broadcast join)
   are broadcast.  More of them are written to the shared work folder in blocks
   of that size, which each task reads one after another, so that the index
   is scanned once and neither the driver nor a task holds all queries.
2. ``mapInArrow`` runs over the scanned table in its own partitions (no
   shuffle of the index).  Scores are computed in double, summing over the
   dimensions in index order, so they are bit-identical to the column
   expressions in :mod:`passage_engine.functions.vectors`.
3. Per batch and query only the rows scoring at least the batch's k-th best
   score (ties included) leave the task.  A matrix product chooses them,
   with a margin far above its rounding error, and their exact in-order
   scores are then computed for those rows only.  The global top k of a query is
   always among those, so the exact ranking done afterwards in Spark is the
   same as ranking every pair; only candidates are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passage_engine.session import file_system, work_location

# Upper bound on the bytes of query vectors broadcast to every task at once.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Vectors of the scanned table that a task gathers before it goes through the stored query blocks.
GATHERED_BYTES = 128 * 1024 * 1024
# Upper bound on the score matrix (index rows x queries) built at once in a task.
MAX_CELLS = 4_000_000

METRICS = ("cosine", "dot", "l2", "raw_cosine")


def _scores(v: np.ndarray, q: np.ndarray, qn: np.ndarray, metric: str) -> np.ndarray:
    """Score matrix (rows x queries); NaN where undefined.

    Sums run over the dimensions in order, one elementwise add per
    dimension, exactly as the column expressions fold them.
    """
    n, d = v.shape
    if metric == "l2":
        acc = np.zeros((n, q.shape[0]))
        for i in range(d):
            diff = np.subtract.outer(v[:, i], q[:, i])
            acc += diff * diff
        return 1.0 / (1.0 + acc)
    acc = np.zeros((n, q.shape[0]))
    for i in range(d):
        acc += np.multiply.outer(v[:, i], q[:, i])
    if metric == "dot":
        return np.maximum(0.0, (1.0 + acc) / 2.0)
    vn2 = np.zeros(n)
    for i in range(d):
        vn2 += v[:, i] * v[:, i]
    vn = np.sqrt(vn2)
    with np.errstate(divide="ignore", invalid="ignore"):
        cos = acc / np.multiply.outer(vn, qn)
    bad = np.logical_or.outer(vn <= 0, qn <= 0)
    out = cos if metric == "raw_cosine" else (1.0 + cos) / 2.0
    out[bad] = np.nan
    return out


# Margin on a matrix-product score under which a row still counts as a
# candidate; far above float64 rounding error for any realistic vector.
SCREEN_MARGIN = 1e-9


def _fast_scores(v: np.ndarray, q: np.ndarray, metric: str) -> np.ndarray:
    """Score matrix from one matrix product: only for choosing candidates."""
    prod = v @ q.T
    if metric == "l2":
        sq = (v * v).sum(axis=1)[:, None] + (q * q).sum(axis=1)[None, :] - 2.0 * prod
        return 1.0 / (1.0 + np.maximum(sq, 0.0))
    if metric == "dot":
        return np.maximum(0.0, (1.0 + prod) / 2.0)
    vn = np.sqrt((v * v).sum(axis=1))
    qn = np.sqrt((q * q).sum(axis=1))
    with np.errstate(divide="ignore", invalid="ignore"):
        cos = prod / np.multiply.outer(vn, qn)
    out = cos if metric == "raw_cosine" else (1.0 + cos) / 2.0
    out[np.logical_or.outer(vn <= 0, qn <= 0)] = np.nan
    return out


def _pair_scores(v: np.ndarray, q: np.ndarray, qn: np.ndarray, metric: str) -> np.ndarray:
    """Exact scores of row i of ``v`` with row i of ``q``, summed in dimension order."""
    acc = np.zeros(len(v))
    d = v.shape[1]
    if metric == "l2":
        for i in range(d):
            diff = v[:, i] - q[:, i]
            acc += diff * diff
        return 1.0 / (1.0 + acc)
    for i in range(d):
        acc += v[:, i] * q[:, i]
    if metric == "dot":
        return np.maximum(0.0, (1.0 + acc) / 2.0)
    vn2 = np.zeros(len(v))
    for i in range(d):
        vn2 += v[:, i] * v[:, i]
    vn = np.sqrt(vn2)
    with np.errstate(divide="ignore", invalid="ignore"):
        cos = acc / (vn * qn)
    out = cos if metric == "raw_cosine" else (1.0 + cos) / 2.0
    out[(vn <= 0) | (qn <= 0)] = np.nan
    return out


def _keep(scores: np.ndarray, ks: np.ndarray, margin: float = 0.0) -> np.ndarray:
    """Mask of rows scoring at least each query's k-th best less ``margin`` (ties kept); NaN never kept."""
    s = np.where(np.isfinite(scores), scores, -np.inf)
    n = s.shape[0]
    keep = np.zeros(s.shape, dtype=bool)
    for k in np.unique(ks):
        cols = np.nonzero(ks == k)[0]
        sub = s[:, cols]
        if k >= n:
            keep[:, cols] = np.isfinite(sub)
            continue
        thr = -np.partition(-sub, int(k) - 1, axis=0)[int(k) - 1]
        keep[:, cols] = (sub >= thr[None, :] - margin) & np.isfinite(sub)
    return keep


class _Block(NamedTuple):
    """Query vectors with their keys, norms and k, and for each cell the queries that probe it."""

    keys: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    ks: np.ndarray
    by_cell: dict[int, np.ndarray] | None


def _block(rows: pa.Table, dim: int, extra: int, probe_lists) -> _Block:
    """Pack rows of (key, qvec, _k)."""
    rows = rows.combine_chunks()
    keys = np.array(rows.column(0).to_pylist(), dtype=object if pa.types.is_string(rows.schema.types[0]) else np.int64)
    flat = rows.column("qvec").combine_chunks().flatten()
    vectors = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(keys), dim)
    squares = np.zeros(len(keys))
    for i in range(dim):
        squares += vectors[:, i] * vectors[:, i]
    by_cell = None
    if probe_lists:
        lists: dict[int, list[int]] = {}
        for pos, cells in enumerate(probe_lists(vectors)):
            for c in {int(x) for x in cells}:
                lists.setdefault(c, []).append(pos)
        by_cell = {c: np.array(v, dtype=np.int64) for c, v in lists.items()}
    ks = np.maximum(rows.column("_k").to_numpy(), 0).astype(np.int64) + extra
    return _Block(keys, vectors, np.sqrt(squares), ks, by_cell)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer, larger batches."""
    held, size = [], 0
    for b in batches:
        held.append(b)
        size += b.nbytes
        if size >= GATHERED_BYTES:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, size = [], 0
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _stored_blocks(folder: str, dim: int, extra: int, probe_lists):
    """Function giving the blocks written to a folder, one in memory at a time."""

    def blocks() -> Iterator[_Block]:
        import pyarrow.parquet as pq
        from pyarrow import fs

        system, base = file_system(folder)
        for f in sorted(system.get_file_info(fs.FileSelector(base)), key=lambda f: f.path):
            if f.path.endswith(".parquet"):
                with system.open_input_file(f.path) as source:
                    rows = pq.read_table(source)
                if rows.num_rows:
                    yield _block(rows, dim, extra, probe_lists)

    return blocks


def _scorer(blocks, gather: bool, dim: int, carry: list[str], key: str, key_type: pa.DataType, metric: str, k_col: str,
            extra: int, cell_col: str | None, every_pair: bool, group_col: str | None, margin: float):
    def groups(b: pa.RecordBatch, rows: np.ndarray, by_cell):
        """(row positions, query positions) to score: all pairs, or per cell its probing queries."""
        if cell_col is None and group_col is None:
            yield rows, None
            return
        cells = b.column(cell_col or group_col).fill_null(-1).to_numpy(zero_copy_only=False)[rows]
        for c in np.unique(cells):
            if cell_col is None:
                yield rows[cells == c], None
                continue
            qs = by_cell.get(int(c))
            if qs is not None and len(qs):
                yield rows[cells == c], qs

    def score(b: pa.RecordBatch, block: _Block) -> Iterator[pa.RecordBatch]:
        kv, qv, qnv, kk, by_cell = block
        vec = b.column("vec")
        lens = pc.list_value_length(vec).fill_null(-1).to_numpy(zero_copy_only=False)
        for rows, qs in groups(b, np.nonzero(lens == dim)[0], by_cell):
            qsel = np.arange(len(kv)) if qs is None else qs
            per_slice = max(1, MAX_CELLS // max(1, len(qsel)))
            for lo in range(0, len(rows), per_slice):
                part = rows[lo:lo + per_slice]
                sub = vec.take(pa.array(part))
                v = sub.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(part), dim)
                if every_pair:
                    s = _scores(v, qv[qsel], qnv[qsel], metric)
                    r_idx, j_idx = np.nonzero(np.isfinite(s))
                    exact = s[r_idx, j_idx]
                else:
                    # A matrix product screens the rows; the exact, in-order
                    # score is then computed for the candidates only.
                    screen = _fast_scores(v, qv[qsel], metric)
                    r_idx, j_idx = np.nonzero(_keep(screen, kk[qsel], SCREEN_MARGIN + margin))
                    exact = _pair_scores(v[r_idx], qv[qsel][j_idx], qnv[qsel][j_idx], metric)
                    ok = np.isfinite(exact)
                    r_idx, j_idx, exact = r_idx[ok], j_idx[ok], exact[ok]
                if len(r_idx) == 0:
                    continue
                q_idx = qsel[j_idx]
                picked = pa.array(part[r_idx])
                cols = [pa.array(kv[q_idx], type=key_type)]
                cols += [b.column(c).take(picked) for c in carry]
                cols.append(pa.array(exact, type=pa.float64()))
                cols.append(pa.array(kk[q_idx] - extra, type=pa.int32()))
                yield pa.RecordBatch.from_arrays(cols, names=[key, *carry, "score", k_col])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _gathered(batches) if gather else batches:
            for block in blocks():
                yield from score(b, block)

    return run


def top_candidates(queries: DataFrame, index: DataFrame, metric: str = "cosine", query_key: str = "query_id",
                   k_col: str = "k", carry: list[str] | None = None, extra: int = 0,
                   max_broadcast_bytes: int = MAX_BROADCAST_BYTES, cell_col: str | None = None,
                   probe_lists=None, every_pair: bool = False, group_col: str | None = None, margin: float = 0.0) -> DataFrame:
    """Candidate pairs containing every query's exact top k (by score, ties kept).

    ``queries`` has ``query_key``, ``qvec`` and an integer ``k_col``; ``index``
    has ``vec`` and the ``carry`` columns.  Returns ``query_key``, ``carry``,
    ``score`` (double) and the query's ``k_col`` for at least each query's best ``k + extra`` rows
    of every batch, rows of another vector length never paired.  Rank the
    result with a window to get the exact top k.  ``raw_cosine`` scores the
    plain cosine; ``cosine`` scores (1 + cos) / 2.

    With ``cell_col`` (an int column of ``index``) and ``probe_lists`` (a
    function from a block's query matrix to each query's list of cells), a
    row is scored only against the queries that probe its cell: the
    inverted-file search.

    With ``group_col`` (an int column of ``carry``) the best rows are kept for each
    query and value of that column.

    With ``margin`` rows that score less than the k-th best by no more than that are
    kept as well, for rankings by rounded scores.

    With ``every_pair`` every pair with a defined score is returned (a
    similarity join), not only each batch's best.
    """
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    carry = carry if carry is not None else ["shard", "doc_id", "chunk_id"]
    spark = queries.sparkSession
    idx = index.select(*carry, "vec", *([cell_col] if cell_col else []))
    out_fields = [queries.schema[query_key]] + [idx.schema[c] for c in carry]
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in out_fields]
                          + [T.StructField("score", T.DoubleType(), True), T.StructField(k_col, T.IntegerType(), True)])
    key_type = pa.int64() if isinstance(queries.schema[query_key].dataType, T.LongType) else pa.string()
    q = (queries.select(query_key, "qvec", F.col(k_col).cast("long").alias("_k"), F.size("qvec").alias("_d"))
         .filter(F.col("_d") > 0))
    # Query lengths and the number of queries per length: one small aggregate.
    dims = {int(r["_d"]): int(r["n"]) for r in q.groupBy("_d").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = None
    for dim, n in sorted(dims.items()):
        per_block = max(1, max_broadcast_bytes // (8 * dim + 64))
        of_dim = q.filter(F.col("_d") == dim).drop("_d")
        if n <= per_block:
            one = spark.sparkContext.broadcast(_block(of_dim.toArrow(), dim, extra, probe_lists))
            blocks = _one_block(one)
        else:
            folder = work_location(spark, "query-blocks")
            of_dim.write.option("maxRecordsPerFile", per_block).parquet(folder)
            blocks = _stored_blocks(folder, dim, extra, probe_lists)
        part = idx.mapInArrow(_scorer(blocks, n > per_block, dim, carry, query_key, key_type, metric, k_col, extra, cell_col,
                                      every_pair, group_col, margin), schema)
        out = part if out is None else out.unionByName(part)
    return spark.createDataFrame([], schema) if out is None else out


def _one_block(block):
    return lambda: [block.value]
