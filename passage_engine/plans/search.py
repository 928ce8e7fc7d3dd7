"""Search jobs: logged queries against a stored index, top-k passages per query.

The query table is validated (trimmed text, effective k), embedded whole and
checked against the index meta (metric and dimension) before any scoring.
Scoring then runs over the stored vectors against blocks of queries; only each
query's best rows are shuffled for the final ranking.  See :mod:`passage_engine.operators.search` for the plan shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passage_engine.functions.vectors import METRICS, check_metric
from passage_engine.operators.embedding import HashingEmbedder, embed_queries
from passage_engine.operators.search import (
    DEFAULT_K,
    SNIPPET_CHARS,
    parse_query_requests,
    search_rows,
)
from passage_engine.session import checkpoint_root, work_location
from passage_engine.sources.index_store import (
    IndexMeta,
    StoredIndex,
    check_compatible,
    read_index,
    write_index,
    write_reports,
)

HIT_COLUMNS = ["query_id", "rank", "score", "doc_id", "chunk_id", "snippet"]


def declare_index(rows: DataFrame, metric: str = "cosine", dimension: int = 64, model: str = "hashing-64",
                  shards: int = 8) -> StoredIndex:
    """Treat a table of index rows as a stored index with the given meta."""
    return StoredIndex(rows, IndexMeta(check_metric(metric), dimension, model, shards))


def valid_query_vectors(log: DataFrame, embedder=None, metric: str = "cosine",
                        default_k: int = DEFAULT_K) -> DataFrame:
    """Valid requests with ``query_id, k, qvec`` (vectors scaled for cosine only)."""
    parsed = parse_query_requests(log, default_k).filter("valid")
    return embed_queries(parsed.select("query_id", "query", "k"), embedder, metric,
                         text_col="query", vec_col="qvec")


def check_queries_against(index: StoredIndex, metric: str, embedder) -> None:
    """Fail before scoring when the query side disagrees with the index meta."""
    dim = getattr(embedder, "dim", None)
    check_compatible(index.meta, metric, dim, getattr(embedder, "model", None))


def search_index(index: StoredIndex, query_log: DataFrame, metric: str | None = None, embedder=None,
                 default_k: int = DEFAULT_K, snippet_chars: int = SNIPPET_CHARS) -> DataFrame:
    """Top-k hits with snippets for every valid logged query.

    ``metric`` defaults to the index's own and is matched in any letter case;
    an unknown name fails.  Columns: ``query_id, rank, score, doc_id,
    chunk_id, snippet``.
    """
    embedder = embedder or HashingEmbedder(index.meta.dimension or 64)
    m = check_metric(metric or index.meta.metric)
    check_queries_against(index, m, embedder)
    queries = valid_query_vectors(query_log, embedder, m, default_k)
    hits = search_rows(index.rows, queries, m, snippet_chars, dim_hint=index.meta.dimension or 64)
    return hits.select(*HIT_COLUMNS)


def search_named_indexes(query_log: DataFrame, metas: DataFrame, rows_of, embedder=None) -> DataFrame:
    """Answer each request from the index that its ``index_dir`` names, with that index's own metric.

    ``metas`` holds the meta record of every index (``index_dir, metric, dim,
    model``), a small table; ``rows_of(index_dir)`` gives an index's rows.
    A request whose index has no record, an unknown metric, or vectors of
    another dimension or model than the embedder's is refused before any
    scoring: it gives one row with rank 0 and the reason in ``error``.
    """
    embedder = embedder or HashingEmbedder(64)
    family = embedder.model.partition("-")[0]
    metric = F.lower("metric")
    reason = (F.when(F.col("_known").isNull(), "meta")
              .when(~F.coalesce(metric.isin(*METRICS), F.lit(False)), "metric")
              .when(~F.coalesce(F.col("dim") == embedder.dim, F.lit(False)), "dimension")
              .when(~F.coalesce(F.col("model") == family, F.lit(False)), "model"))
    known = metas.select("index_dir", metric.alias("metric"), "dim", "model", F.lit(True).alias("_known"))
    requests = parse_query_requests(query_log).filter("valid").join(F.broadcast(known), "index_dir", "left").withColumn("error", reason)
    nothing = {"score": "double", "doc_id": "string", "chunk_id": "int", "snippet": "string"}
    out = requests.filter(F.col("error").isNotNull()).select(
        "query_id", F.lit(0).alias("rank"), *(F.lit(None).cast(t).alias(c) for c, t in nothing.items()), "error")
    usable = requests.filter(F.col("error").isNull()).select("index_dir", "metric").distinct().collect()
    for r in sorted(usable):
        index = declare_index(rows_of(r.index_dir), r.metric, embedder.dim, embedder.model)
        hits = search_index(index, query_log.filter(F.col("index_dir") == r.index_dir), r.metric, embedder)
        out = out.unionByName(hits.withColumn("error", F.lit(None).cast("string")))
    return out


def semantic_search(extractions: DataFrame, query_log: DataFrame, embedder, index_path: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Index extracted texts with a trained model and answer the logged queries from that index.

    Returns the hits, with the columns of :func:`search_index`, and the stored
    reports: ``empty_chunks`` and ``empty_queries`` are those that the model
    has no vector for.  They are left out; other chunks keep their numbers.
    """
    from passage_engine.operators.records import assign_shard, drop_empty_vectors
    from passage_engine.plans.build import ChunkParams, documents_from_extractions, embedded_chunks

    spark, p = extractions.sparkSession, ChunkParams(embedder=embedder)
    checkpoint_root(spark)
    docs, rejected = documents_from_extractions(extractions)
    chunks = embedded_chunks(docs, p).checkpoint()
    write_index(assign_shard(drop_empty_vectors(chunks), p.shards), index_path, p.metric, p.model, p.shards, "overwrite", p.dimension)
    requests = parse_query_requests(query_log).filter("valid").select("query_id", "query", "k")
    vectors = embed_queries(requests, embedder, p.metric, fail_on_empty=False).checkpoint()
    reports = write_reports(spark, index_path, {
        "rejected": rejected, "empty_chunks": chunks.filter(F.size("vec") == 0).select("doc_id", "chunk_id"),
        "empty_queries": vectors.filter(F.size("qvec") == 0).select("query_id", "query")})
    index = read_index(spark, index_path)
    check_queries_against(index, p.metric, embedder)
    return search_rows(index.rows, vectors.filter(F.size("qvec") > 0), p.metric).select(*HIT_COLUMNS), reports


def search_documents(docs: DataFrame, query_texts: DataFrame, k: int = 5, params=None,
                     key_col: str = "doc_id", query_key: str = "item_id",
                     snippet_chars: int = SNIPPET_CHARS) -> DataFrame:
    """Best ``k`` chunks of a document table for each query text, with no stored index.

    The documents are chunked and embedded exactly as a build would.  The search
    goes through the chunk rows more than once, so they are kept in a work folder, with no more of
    their text than a snippet shows.  Output keeps the caller's key
    types: ``query_key, rank, score, doc_id, chunk_id, snippet``.
    """
    from passage_engine.plans.build import ChunkParams, index_rows_from_documents

    p = params or ChunkParams(metric="cosine")
    spark, path = docs.sparkSession, work_location(docs.sparkSession, "document-chunks")
    cut = index_rows_from_documents(docs, p, key_col=key_col).withColumn("text", F.substring("text", 1, snippet_chars))
    cut.write.parquet(path)
    rows = spark.read.schema(cut.schema).parquet(path)
    queries = query_texts.select(F.col(query_key).alias("query_id"), F.col("text").alias("query"),
                                 F.lit(int(k)).alias("k"))
    embedded = embed_queries(queries, p.embedder, p.metric, text_col="query", vec_col="qvec")
    hits = search_rows(rows, embedded, p.metric, snippet_chars, dim_hint=p.dimension or 64)
    return hits.select(F.col("query_id").alias(query_key), "rank", "score", "doc_id", "chunk_id", "snippet")


def self_retrieval_check(rows: DataFrame, embedder=None) -> DataFrame:
    """Search every document's chunk 0 text as a query against the whole index.

    ``rows`` are cosine index rows (``doc_id, chunk_id, text, vec``).  Per
    document with a chunk 0: ``top_score`` is its best score over all rows,
    ``self_score`` its score against its own chunk 0 row (NULL when that
    vector is all zero) and ``found`` whether the two are equal.  Scores of
    both kinds are computed in the same order, so equal means bit-equal.
    """
    from passage_engine.functions.vectors import dot, sum_squares
    from passage_engine.operators.best_rows import nearest_rows

    embedder = embedder or HashingEmbedder()
    firsts = rows.filter(F.col("chunk_id") == 0).select(F.col("doc_id").alias("query_id"),
                                                        F.col("text").alias("query"), F.col("vec").alias("_own"))
    queries = embed_queries(firsts, embedder, "cosine", text_col="query", vec_col="qvec", fail_on_empty=False)
    vectors = queries.groupBy("qvec").agg(F.lit(1).alias("k")).withColumn("_qkey", F.xxhash64("qvec"))
    best, _ = nearest_rows(vectors.withColumnRenamed("_qkey", "_key"), rows.select("doc_id", "chunk_id", "vec"), "cosine", ["doc_id", "chunk_id"])
    best = best.select(F.col("_key").alias("_qkey"), F.col("score").alias("top_score"))
    qn, on = F.sqrt(sum_squares("qvec")), F.sqrt(sum_squares("_own"))
    own = F.when((qn > 0) & (on > 0) & (F.size("qvec") == F.size("_own")),
                 (F.lit(1.0) + dot("qvec", "_own") / (qn * on)) / 2.0)
    out = (queries.withColumn("_qkey", F.xxhash64("qvec")).withColumn("self_score", own)
           .join(best, "_qkey", "left"))
    found = F.coalesce(F.col("self_score") == F.col("top_score"), F.lit(False))
    return out.select(F.col("query_id").alias("doc_id"), "top_score", "self_score", found.alias("found"))


def recall_table(exact: DataFrame, approx: DataFrame, k: int, probes: int, cells: int) -> DataFrame:
    """Per query: exact hits, how many approximate search found, recall; plus an overall row.

    The overall row has ``query_id`` NULL and the mean recall over queries
    that have exact hits.
    """
    e = exact.select("query_id", "doc_id", "chunk_id").withColumn("_e", F.lit(1))
    a = approx.select("query_id", "doc_id", "chunk_id").distinct().withColumn("_a", F.lit(1))
    joined = e.join(a, ["query_id", "doc_id", "chunk_id"], "left")
    per_q = joined.groupBy("query_id").agg(F.count(F.lit(1)).alias("exact_hits"),
                                           F.count("_a").alias("found"))
    per_q = per_q.withColumn("recall", F.col("found") / F.col("exact_hits"))
    overall = per_q.agg(F.lit(None).cast("bigint").alias("query_id"), F.sum("exact_hits").alias("exact_hits"),
                        F.sum("found").alias("found"), F.avg("recall").alias("recall"))
    return (per_q.select("query_id", F.col("exact_hits").cast("bigint"), F.col("found").cast("bigint"), "recall")
            .unionByName(overall.select("query_id", F.col("exact_hits").cast("bigint"),
                                        F.col("found").cast("bigint"), "recall"))
            .withColumn("k", F.lit(int(k))).withColumn("probes", F.lit(int(probes)))
            .withColumn("cells", F.lit(int(cells))))
