"""Exact vector search over index rows.

Plan shape:

1. Queries are embedded and deduplicated by vector: a popular query typed
   many times (in any letter case, since tokens are lower-cased) is scored
   once, with the largest k asked for it.
2. The vectors of the index are stored once in the order that settles ties, and
   scored against blocks of queries of bounded size.  Only each query's best k
   rows leave a task: :mod:`passage_engine.operators.best_rows`.
3. Stored text or snippets are joined to the winners only.

:func:`similarity_join` returns every scored pair, as an equi-join on the vector length.

Scores follow the similarity functions of the original index format; higher
is always better:

* cosine: (1 + cos) / 2, undefined (no row) when a vector is all zero;
* dot: max(0, (1 + dot) / 2);
* l2: 1 / (1 + squared distance).

Ties are broken by ``doc_id`` then ``chunk_id`` ascending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passage_engine.functions.text import collapse_whitespace, jvm_trim
from passage_engine.operators.best_rows import BLOCK_QUERIES, nearest_rows
from passage_engine.session import spread
from passage_engine.functions.vectors import (
    check_metric,
    dot,
    squared_distance,
    sum_squares,
)

DEFAULT_K = 10
SNIPPET_CHARS = 240
# Upper bound on the bytes of query vectors broadcast to every task at once.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def parse_query_requests(log: DataFrame, default_k: int = DEFAULT_K) -> DataFrame:
    """Validate logged requests: JVM-trimmed query, effective k, ``valid`` flag.

    k is ``k_arg`` read as a plain signed decimal 32-bit integer; NULL,
    unparseable or out-of-range values give ``default_k``; then at least 1.
    A NULL or blank query is kept with ``valid = false`` rather than failing.
    """
    q = jvm_trim("query_text")
    q = F.when(F.length(q) > 0, q)
    parsed = F.when(F.col("k_arg").rlike(r"\A[+-]?[0-9]+\z"), F.col("k_arg").try_cast("int"))
    k = F.greatest(F.coalesce(parsed, F.lit(default_k)), F.lit(1)).cast("int")
    return log.select(
        "query_id", q.alias("query"), k.alias("k"), q.isNotNull().alias("valid"), "index_dir", "asked_at"
    )


def snippet(text: Column | str, chars: int = SNIPPET_CHARS) -> Column:
    """First ``chars`` characters, then whitespace runs collapsed (not trimmed)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(collapse_whitespace(F.substring(t, 1, chars)), F.lit(""))


def _prepare_index(index: DataFrame, metric: str, carry: list[str]) -> DataFrame:
    cols = [F.col(c) for c in carry] + [F.col("vec"), F.size("vec").alias("_dim")]
    if metric == "cosine":
        cols.append(F.sqrt(sum_squares("vec")).alias("_vnorm"))
    return index.select(*cols)


def _prepare_queries(queries: DataFrame, key: str, metric: str, extra: list[str]) -> DataFrame:
    cols = [F.col(key), F.col("qvec"), F.size("qvec").alias("_qdim")] + [F.col(c) for c in extra]
    if metric == "cosine":
        cols.append(F.sqrt(sum_squares("qvec")).alias("_qnorm"))
    return queries.select(*cols)


def _score(metric: str) -> Column:
    if metric == "cosine":
        cos = dot("vec", "qvec") / (F.col("_vnorm") * F.col("_qnorm"))
        valid = (F.col("_vnorm") > 0) & (F.col("_qnorm") > 0)
        return F.when(valid, (F.lit(1.0) + cos) / 2.0)
    if metric == "dot":
        return F.greatest(F.lit(0.0), (F.lit(1.0) + dot("vec", "qvec")) / 2.0)
    return F.lit(1.0) / (F.lit(1.0) + squared_distance("vec", "qvec"))


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))


def broadcast_blocks(queries: DataFrame, key: str, row_bytes: int,
                     max_bytes: int = MAX_BROADCAST_BYTES) -> list[DataFrame]:
    """Split a query table into blocks whose vectors fit the broadcast limit.

    Counting the queries is a small action on the query side only.  Blocks
    are chosen by a hash of the key, so each block is a deterministic subset.
    """
    n = queries.count()
    per_block = max(1, max_bytes // max(1, row_bytes))
    blocks = max(1, -(-n // per_block))
    if blocks == 1:
        return [queries]
    tagged = queries.withColumn("_blk", F.pmod(F.xxhash64(F.col(key)), F.lit(blocks)))
    return [tagged.filter(F.col("_blk") == b).drop("_blk") for b in range(blocks)]


def similarity_join(queries: DataFrame, index: DataFrame, metric: str = "cosine",
                    query_key: str = "query_id", carry: list[str] | None = None,
                    query_extra: list[str] | None = None, dim_hint: int = 64,
                    max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Score every query against every index row of the same vector length.

    ``queries`` has ``query_key`` and ``qvec``; ``index`` has ``vec`` and
    the ``carry`` columns.  Returns ``query_key``, ``query_extra``, ``carry``
    and ``score`` (double); pairs without a finite score give no row.
    """
    metric = check_metric(metric)
    carry = carry if carry is not None else ["shard", "doc_id", "chunk_id"]
    extra = query_extra or []
    idx = _prepare_index(spread(index), metric, carry)
    q = _prepare_queries(queries, query_key, metric, extra)
    out = None
    for block in broadcast_blocks(q, query_key, 4 * dim_hint + 64, max_broadcast_bytes):
        joined = idx.join(F.broadcast(block), F.col("_dim") == F.col("_qdim"))
        scored = joined.select(F.col(query_key), *[F.col(c) for c in extra], *[F.col(c) for c in carry],
                               _score(metric).alias("score")).filter(_finite(F.col("score")))
        out = scored if out is None else out.unionByName(scored)
    return out


def rank_within(scored: DataFrame, partition: list[str], k: Column | int, k_bound: int,
                order: list[Column] | None = None) -> DataFrame:
    """Keep the best ``k`` rows per partition by score, ranked from 1.

    ``k_bound`` is a literal upper bound on ``k`` so Spark can cut each task's
    candidates before the shuffle.  Ties go to ``doc_id`` then ``chunk_id``.
    """
    order = order or [F.col("score").desc(), F.col("doc_id").asc(), F.col("chunk_id").asc()]
    w = Window.partitionBy(*partition).orderBy(*order)
    kc = F.lit(k) if isinstance(k, int) else k
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= max(1, int(k_bound))).filter(F.col("rank") <= kc)


def shard_candidates(k: Column) -> Column:
    """Candidates taken from each shard: max(k, min(256, 3k))."""
    return F.greatest(k, F.least(F.lit(256), k * 3))


def top_k_hits(scored: DataFrame, k_col: str = "k", key: str = "query_id", k_bound: int | None = None) -> DataFrame:
    """Global k best per query over all shards, ranked from 1."""
    bound = k_bound if k_bound is not None else _max_int(scored, k_col)
    return rank_within(scored, [key], F.col(k_col), bound)


def shard_top_k(scored: DataFrame, k_col: str = "k", key: str = "query_id", k_bound: int | None = None) -> DataFrame:
    """Best max(k, min(256, 3k)) candidates per query and shard, ranked from 1."""
    bound = k_bound if k_bound is not None else _max_int(scored, k_col)
    return rank_within(scored, [key, "shard"], shard_candidates(F.col(k_col)),
                       max(bound, min(256, 3 * bound)))


def _max_int(df: DataFrame, col: str) -> int:
    v = df.agg(F.max(col)).collect()[0][0]
    return int(v) if v is not None else 1


def fetch_hits(hits: DataFrame, index: DataFrame) -> DataFrame:
    """Join the stored text of the winning rows only (by shard, doc_id, chunk_id).

    Every stored row with the hit's key matches, so a key stored with
    different texts gives the hit once per such row.  The hits are the
    small side.
    """
    stored = index.select("shard", "doc_id", "chunk_id", "text")
    return hits.join(stored, ["shard", "doc_id", "chunk_id"])


def format_hits(hits: DataFrame, snippet_chars: int = SNIPPET_CHARS) -> DataFrame:
    """Add the label, snippet and display line the search tool prints per hit.

    The score has four decimals, rounded half up on its shortest decimal form
    (Java's formatter), and the rank at least two digits.
    """
    label = F.concat(F.lit("doc_id="), F.col("doc_id").cast("string"),
                     F.lit(" chunk_id="), F.col("chunk_id").cast("string"))
    line = F.concat(F.lit(" #"), F.format_string("%02d", F.col("rank")),
                    F.lit("  score="), F.format_string("%.4f", F.col("score")),
                    F.lit("  "), label)
    return hits.select("*", label.alias("label"), snippet("text", snippet_chars).alias("snippet"),
                       line.alias("line"))


def search_rows(index: DataFrame, queries: DataFrame, metric: str = "cosine",
                snippet_chars: int = SNIPPET_CHARS, dim_hint: int = 64,
                max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Top-k hits with snippets for embedded queries.

    ``queries`` has ``query_id``, ``k`` and ``qvec`` (already scaled for
    cosine).  Requests with equal vectors are scored once; each then takes
    its own k from the shared ranking, which is exact because the order
    (score, doc_id, chunk_id, snippet) is total up to identical rows.
    """
    metric = check_metric(metric)
    distinct = queries.groupBy("qvec").agg(F.max("k").alias("k")).withColumn("_qkey", F.xxhash64("qvec"))
    stats = distinct.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("_qkey").alias("keys")).collect()[0]
    if stats["n"] == 0:
        return queries.sparkSession.createDataFrame(
            [], "query_id bigint, rank int, score double, shard int, doc_id string, chunk_id int, snippet string")
    if stats["keys"] != stats["n"]:
        # A 64-bit hash collision between distinct vectors: score requests one by one.
        distinct = queries.select(F.col("query_id").alias("_qkey"), "qvec", "k")
        requests = queries.select("query_id", F.col("query_id").alias("_qkey"), F.col("k").alias("_rk"))
    else:
        requests = queries.select("query_id", F.xxhash64("qvec").alias("_qkey"), F.col("k").alias("_rk"))
    idx = index.select("shard", "doc_id", "chunk_id", "vec", snippet("text", snippet_chars).alias("snippet"))
    best, stored = nearest_rows(distinct.withColumnRenamed("_qkey", "_key"), idx, metric, ["doc_id", "chunk_id", "snippet", "shard"],
                                block_queries=max(1, min(BLOCK_QUERIES, max_broadcast_bytes // (8 * dim_hint + 64))))
    hits = requests.withColumnRenamed("_qkey", "_key").join(best, "_key").filter(F.col("rank") <= F.col("_rk"))
    return hits.join(stored, "row").select("query_id", "rank", "score", "shard", "doc_id", "chunk_id", "snippet")
