"""Every job of the library run over a folder of Parquet tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns the job's result as a
DataFrame.  Jobs that store an index or export files write them to a fresh
folder under the session's shared checkpoint area and return what they
stored, read back.

Tables used:

* ``manifest_lines (line_no, path)``: lines of a manifest of PDF paths;
* ``pdf_files (file_id, path, content, size_bytes, modified_at)``: file bytes;
* ``extracted_texts (extract_id, path, text, n_pages, extracted_at)``;
* ``chunk_records (line_no, shard, line)``: JSON chunk records;
* ``index_rows (doc_id, chunk_id, text, vec, shard)``: a stored index;
* ``query_log (query_id, query_text, k_arg, index_dir, asked_at)``;
* ``index_meta (index_dir, metric, dim, model, ...)`` and ``side_index_rows``: the other indexes;
* ``token_vectors (token, vec)``, ``similarity_pairs``, ``analogy_questions``;
* ``documents (doc_id, text, ...)`` and ``benchmark (item_id, text)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passage_engine.operators import audit, chunking, codes, documents, embedding, ivf, keywords, postings, records, search, stats
from passage_engine.operators.best_rows import best_pairs
from passage_engine.operators.topk import top_candidates
from passage_engine.plans import build, maintain, repair, retrieval
from passage_engine.plans import search as search_jobs
from passage_engine.session import checkpoint_root, read_table, spread, spread_rows, work_location
from passage_engine.sources import files, index_store, manifest
from passage_engine.sources import records as record_io
from passage_engine.streaming import jobs as streams

DEFAULT_SCAN_FOLDER = "/corpus/theses/2020"
MAIN_INDEX = "/indexes/main"
IVF_CELLS = 64


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _loc(spark: SparkSession, name: str) -> str:
    checkpoint_root(spark)
    return work_location(spark, name)


# --- files, manifests and records ---------------------------------------------

def read_manifest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest.clean_manifest(_t(spark, tables_dir, "manifest_lines"))


def load_manifest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.load_files(read_manifest_lines(spark, tables_dir), _t(spark, tables_dir, "pdf_files"))


def extract_file_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    pdf = _t(spark, tables_dir, "pdf_files").select("file_id", "path", "content")
    return files.extract_text(pdf, "utf8", on_error="skip").select("file_id", "path", "text", "error")


def file_doc_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.with_doc_id(_t(spark, tables_dir, "pdf_files").select("file_id", "path"))


def manifest_duplicate_doc_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest.duplicate_doc_ids(read_manifest_lines(spark, tables_dir))


def import_chunk_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = record_io.parse_record_lines(_t(spark, tables_dir, "chunk_records"))
    return parsed.select("line_no", "shard", "doc_id", "chunk_id", "text", "vec", "reason")


def scan_pdf_folder(spark: SparkSession, tables_dir: str, folder: str = DEFAULT_SCAN_FOLDER,
                    limit: int | None = None) -> DataFrame:
    return manifest.scan_directory(_t(spark, tables_dir, "pdf_files"), folder, limit)


def index_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.index_integrity_report(_t(spark, tables_dir, "index_rows"), shards=8)


def query_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.parse_query_requests(_t(spark, tables_dir, "query_log"))


def current_extractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.latest_extraction_per_path(_t(spark, tables_dir, "extracted_texts"))


# --- builds --------------------------------------------------------------------

def build_from_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = build.build_index_from_manifest(_t(spark, tables_dir, "manifest_lines"), _t(spark, tables_dir, "pdf_files"),
                                          _loc(spark, "index-from-manifest"), build.ChunkParams(shards=8))
    return out.rows


def build_from_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = build.build_index_from_texts(_t(spark, tables_dir, "extracted_texts"), _loc(spark, "index-from-texts"),
                                       build.ChunkParams(shards=8))
    return out.rows


def rebuild_reusing_vectors(spark: SparkSession, tables_dir: str, since: str = "2026-04-01 00:00:00") -> DataFrame:
    """The index of all extractions, built after one of those made before `since`, and which chunks kept their vectors."""
    texts = _t(spark, tables_dir, "extracted_texts")
    earlier = texts.filter(F.col("extracted_at") < F.lit(f"{since} UTC").cast("timestamp"))
    return build.rebuild_with_stored_vectors(earlier, texts, _loc(spark, "index-rebuilt"), _loc(spark, "vectors")).rows


def build_single_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The local builder's job: one shard, replacing whatever index was at the location."""
    loc = _loc(spark, "index-single-shard")
    ml, pdf = _t(spark, tables_dir, "manifest_lines"), _t(spark, tables_dir, "pdf_files")
    build.build_index_from_manifest(ml, pdf, loc, build.ChunkParams(shards=8))
    out = build.build_index_from_manifest(ml, pdf, loc, build.ChunkParams(shards=1), mode="overwrite")
    print(f"index rows stored: {out.report.rows_stored}")
    return out.rows


def build_with_sliding_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _t(spark, tables_dir, "documents").select("doc_id", "text")
    out = build.build_index_from_documents(docs, _loc(spark, "index-slide"), build.ChunkParams(tail="slide"))
    return out.rows


def append_new_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    loc = _loc(spark, "index-append")
    maintain.seed_index(_t(spark, tables_dir, "index_rows"), loc)
    return maintain.append_documents(_t(spark, tables_dir, "extracted_texts"), loc)


def overwrite_existing_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    loc = _loc(spark, "index-overwrite")
    maintain.seed_index(_t(spark, tables_dir, "index_rows"), loc)
    return build.build_index_from_texts(_t(spark, tables_dir, "extracted_texts"), loc, mode="overwrite").rows


def upsert_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    loc = _loc(spark, "index-upsert")
    maintain.seed_index(_t(spark, tables_dir, "index_rows"), loc)
    rows, _ = maintain.upsert_documents(_t(spark, tables_dir, "extracted_texts"), loc)
    return rows


def reduce_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = maintain.reduce_records_to_index(_t(spark, tables_dir, "chunk_records"), _loc(spark, "index-reduced"),
                                           _loc(spark, "quarantine"))
    return out.rows


def export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the index as JSON lines and return them imported again."""
    out = _loc(spark, "records-export")
    maintain.export_index_records(_t(spark, tables_dir, "index_rows"), out)
    lines = spark.read.text(out).select(F.lit(0).cast("bigint").alias("line_no"), F.col("value").alias("line"))
    back = record_io.parse_record_lines(lines)
    return back.select("doc_id", "chunk_id", "text", "vec")


def records_written_and_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index exported as JSON lines and imported again, checked row by row."""
    return maintain.records_round_trip(_t(spark, tables_dir, "index_rows"), _loc(spark, "records"), _loc(spark, "records-rejected"))


def reembed_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maintain.reembed_rows(_t(spark, tables_dir, "index_rows"), _loc(spark, "index-reembedded"))


def repaired_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored index with each chunk once, and only rows that a search can find."""
    loc = _loc(spark, "index-repaired")
    maintain.seed_index(_t(spark, tables_dir, "index_rows"), loc)
    return repair.repair_index(spark, loc).rows


def synced_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of the chunk records, brought in line with the manifest."""
    loc = _loc(spark, "index-synced")
    maintain.reduce_records_to_index(_t(spark, tables_dir, "chunk_records"), loc, _loc(spark, "quarantine"), dimension=64)
    return repair.sync_index_with_manifest(_t(spark, tables_dir, "manifest_lines"), _t(spark, tables_dir, "pdf_files"), loc).rows


def guarded_index_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An append and a search tried on every index that has a meta record, and what each was refused for."""
    metas, side = _t(spark, tables_dir, "index_meta").collect(), _t(spark, tables_dir, "side_index_rows")
    texts, log = _t(spark, tables_dir, "extracted_texts"), _t(spark, tables_dir, "query_log")
    results = []
    for m in metas:
        rows = _t(spark, tables_dir, "index_rows") if m.index_dir == MAIN_INDEX else side.filter(F.col("index_dir") == m.index_dir)
        loc = _loc(spark, "index-guarded")
        index_store.store_rows(rows, loc, index_store.IndexMeta(m.metric, m.dim, m.model, m.shards or 8))
        results += [(m.index_dir, *r) for r in maintain.try_jobs(spark, loc, texts, log, embedding.HashingEmbedder(64, "hashing"))]
    return spark.createDataFrame(results, "index_dir string, job string, accepted boolean, mismatches array<string>, stored_rows bigint")


# --- text and chunks -------------------------------------------------------------

def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "extracted_texts").select("extract_id", "text")


def normalized_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chunking.normalize_text(_texts(spark, tables_dir))


def chunks_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chunking.chunk_documents(_texts(spark, tables_dir), ["extract_id"], tail="stop")


def chunks_slide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chunking.chunk_documents(_texts(spark, tables_dir), ["extract_id"], tail="slide")


def chunks_custom_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of up to 1,600 characters that share 240, with their place in the text."""
    pieces = chunking.chunk_documents(_texts(spark, tables_dir), ["extract_id"], window=1600, overlap=240)
    return pieces.select("extract_id", "raw_pos", "start", "text")


def kept_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chunking.filter_chunks(chunks_stop(spark, tables_dir)).select("extract_id", "raw_pos", "text")


def numbered_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chunking.chunk_table(_texts(spark, tables_dir), ["extract_id"]).select(
        "extract_id", "chunk_id", "raw_pos", "text")


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.drop_repeated_lines(_texts(spark, tables_dir))


def without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current texts without the lines that more than two different documents hold."""
    return documents.drop_shared_lines(current_extractions(spark, tables_dir))


def without_boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.drop_boilerplate_lines(_texts(spark, tables_dir))


def cleaned_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.clean_documents(_texts(spark, tables_dir))


def chunking_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chunking.chunk_stats(_texts(spark, tables_dir), ["extract_id"])


def index_term_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.term_postings(_t(spark, tables_dir, "index_rows"))


# --- embeddings and vectors ------------------------------------------------------

def hashed_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    chunks = numbered_chunks(spark, tables_dir).select("extract_id", "chunk_id", "text")
    return embedding.embed_chunks(chunks, embedding.HashingEmbedder(64))


def model_embedded_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks embedded by the pretrained token-vector model (mean of token vectors)."""
    chunks = spread_rows(numbered_chunks(spark, tables_dir).select("extract_id", "chunk_id", "text"))
    model = embedding.TokenVectorEmbedder(_t(spark, tables_dir, "token_vectors"), 64)
    return embedding.embed_chunks(chunks, model)


def unit_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _t(spark, tables_dir, "index_rows").select("doc_id", "chunk_id", "vec")
    return records.normalize_vectors(rows, "cosine")


def non_empty_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = record_io.parse_record_lines_lenient(_t(spark, tables_dir, "chunk_records"))
    complete = (F.col("parsed") & F.col("doc_id").isNotNull() & F.col("chunk_id").isNotNull()
                & F.col("text").isNotNull() & F.col("vec").isNotNull()
                & ~F.coalesce(F.exists("vec", lambda x: x.isNull()), F.lit(False)))
    return records.drop_empty_vectors(p.filter(complete)).select("line_no", "doc_id", "chunk_id", "text", "vec")


def chunks_with_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    chunks = _t(spark, tables_dir, "index_rows").select("doc_id", "chunk_id", "text")
    good = record_io.good_records(record_io.parse_record_lines(_t(spark, tables_dir, "chunk_records")))
    return records.attach_vectors(chunks, good.select("doc_id", "chunk_id", "vec")).select(
        "doc_id", "chunk_id", "text", "vec")


def query_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = search_jobs.valid_query_vectors(_t(spark, tables_dir, "query_log"), embedding.HashingEmbedder(64), "cosine")
    return q.select("query_id", F.col("qvec").alias("vec"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = _t(spark, tables_dir, "index_rows").select("doc_id").distinct()
    return records.assign_shard(ids, 8)


def record_embedding_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.embedding_audit(record_io.parse_record_lines_lenient(_t(spark, tables_dir, "chunk_records")))


def stored_index_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.index_stats(_t(spark, tables_dir, "index_rows"))


# --- search ------------------------------------------------------------------------

def _declared(spark: SparkSession, tables_dir: str, metric: str) -> index_store.StoredIndex:
    return search_jobs.declare_index(spread(_t(spark, tables_dir, "index_rows")), metric=metric.lower(), dimension=64)


def search_logged_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_jobs.search_index(_declared(spark, tables_dir, "cosine"), _t(spark, tables_dir, "query_log"))


def search_logged_queries_dot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_jobs.search_index(_declared(spark, tables_dir, "dot"), _t(spark, tables_dir, "query_log"), "DOT")


def search_logged_queries_l2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_jobs.search_index(_declared(spark, tables_dir, "l2"), _t(spark, tables_dir, "query_log"), "L2")


def search_each_named_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged query against the index it names, by that index's stored meta."""
    side = _t(spark, tables_dir, "side_index_rows")

    def rows_of(index_dir: str) -> DataFrame:
        if index_dir == MAIN_INDEX:
            return _t(spark, tables_dir, "index_rows")
        return side.filter(F.col("index_dir") == index_dir).drop("index_dir")

    return search_jobs.search_named_indexes(_t(spark, tables_dir, "query_log"), _t(spark, tables_dir, "index_meta"), rows_of)


def semantic_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged queries against the extracted texts, both embedded by the token-vector model."""
    model = embedding.TokenVectorEmbedder(_t(spark, tables_dir, "token_vectors"), 64)
    return search_jobs.semantic_search(_t(spark, tables_dir, "extracted_texts"), _t(spark, tables_dir, "query_log"), model,
                                       _loc(spark, "index-semantic"))[0]


def keyword_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged queries against the stored chunk text, ranked by BM25."""
    return keywords.keyword_search(query_requests(spark, tables_dir).filter("valid"), spread(_t(spark, tables_dir, "index_rows")))


def phrase_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored chunks that quote the longest run of words of each logged query."""
    path = _loc(spark, "postings")
    postings.write_postings(spread(_t(spark, tables_dir, "index_rows")), path)
    return postings.search_postings(spark, path, query_requests(spark, tables_dir).filter("valid"), phrases=True)


def hybrid_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged queries against the repaired index, by vectors and keywords together."""
    return retrieval.hybrid_search(spread(repaired_index(spark, tables_dir)), query_requests(spark, tables_dir).filter("valid"))


def query_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the extracted texts to answer each logged query from."""
    docs, _ = build.documents_from_extractions(_t(spark, tables_dir, "extracted_texts"))
    return retrieval.retrieve_contexts(build_from_texts(spark, tables_dir), docs, query_requests(spark, tables_dir).filter("valid"))


def retrieval_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often vector, keyword and hybrid search find the document that a question was cut from."""
    docs, _ = build.documents_from_extractions(_t(spark, tables_dir, "extracted_texts"))
    return retrieval.evaluate_retrieval(build_from_texts(spark, tables_dir), docs)


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _t(spark, tables_dir, "documents").select("doc_id", "text")
    return search_jobs.search_documents(docs, _t(spark, tables_dir, "benchmark"), k=5)


def _scored_pairs(spark: SparkSession, tables_dir: str, metric: str) -> DataFrame:
    """Valid logged queries scored against the stored rows of their vector length: every pair with a defined score."""
    q = search_jobs.valid_query_vectors(_t(spark, tables_dir, "query_log"), embedding.HashingEmbedder(64), metric)
    return top_candidates(q.select("query_id", "qvec", "k"), spread(_t(spark, tables_dir, "index_rows")), metric,
                          every_pair=True)


def similarity_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored_pairs(spark, tables_dir, "cosine").select("query_id", "shard", "doc_id", "chunk_id", "score")


def similarity_dot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored_pairs(spark, tables_dir, "dot").select("query_id", "shard", "doc_id", "chunk_id", "score")


def similarity_l2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored_pairs(spark, tables_dir, "l2").select("query_id", "shard", "doc_id", "chunk_id", "score")


def _k_bound(spark: SparkSession, tables_dir: str) -> int:
    row = query_requests(spark, tables_dir).filter("valid").agg(F.max("k")).collect()[0][0]
    return int(row or 1)


def per_shard_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A shard gives up to max(k, min(256, 3k)) rows.
    q = _cosine_queries(spark, tables_dir)
    deep = q.withColumn("k", search.shard_candidates(F.col("k")))
    scored = best_pairs(deep, _t(spark, tables_dir, "index_rows"), group="shard").drop("k").join(q.select("query_id", "k"), "query_id")
    out = search.shard_top_k(scored, "k", k_bound=_k_bound(spark, tables_dir))
    return out.select("query_id", "rank", "score", "shard", "doc_id", "chunk_id")


def global_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = best_pairs(_cosine_queries(spark, tables_dir), _t(spark, tables_dir, "index_rows"))
    out = search.top_k_hits(scored, "k", k_bound=_k_bound(spark, tables_dir))
    return out.select("query_id", "rank", "score", "shard", "doc_id", "chunk_id")


def hits_with_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = global_top_k(spark, tables_dir)
    out = search.fetch_hits(hits, _t(spark, tables_dir, "index_rows"))
    return out.select("query_id", "rank", "score", "doc_id", "chunk_id", "text")


def printed_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.format_hits(hits_with_text(spark, tables_dir)).select("query_id", "rank", "label", "snippet", "line")


def self_retrieval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's first chunk, searched as a query, should find itself first."""
    docs = _t(spark, tables_dir, "documents").select("doc_id", "text")
    checkpoint_root(spark)
    # The rows are read three times (queries, their own vectors, the scan);
    # a reliable checkpoint in the shared folder chunks and embeds them once.
    rows = build.index_rows_from_documents(docs, build.ChunkParams(tail="stop")).checkpoint()
    return search_jobs.self_retrieval_check(rows)


# --- approximate search ------------------------------------------------------------

def _cosine_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_jobs.valid_query_vectors(_t(spark, tables_dir, "query_log"), embedding.HashingEmbedder(64),
                                           "cosine").select("query_id", "qvec", "k")


def ivf_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ivf.train_cells(_t(spark, tables_dir, "index_rows"), IVF_CELLS, 64).table


def _coded_index(spark: SparkSession, tables_dir: str) -> tuple[str, codes.Codebook]:
    """The stored index rows with their codes, and the codebook stored beside them."""
    path, rows = _loc(spark, "codes"), spread(_t(spark, tables_dir, "index_rows"))
    codes.save_codebook(spark, codes.fit_codebook(rows, 64, IVF_CELLS), os.path.join(path, "codebook"))
    book = codes.load_codebook(spark, os.path.join(path, "codebook"))
    codes.write_codes(rows, os.path.join(path, "rows"), book)
    return os.path.join(path, "rows"), book


def approx_search(spark: SparkSession, tables_dir: str, probes: int = codes.PROBES) -> DataFrame:
    """About the best chunks for each logged query, from the codes of the cells nearest to it."""
    hits = codes.search_codes(_cosine_queries(spark, tables_dir), *_coded_index(spark, tables_dir), probes)
    return hits.select("query_id", "rank", "score", "doc_id", "chunk_id")


def approx_recall(spark: SparkSession, tables_dir: str, probes: int = codes.PROBES, k: int = 10) -> DataFrame:
    """Recall at ``k`` of approximate search against exact search, per query, for the logged queries."""
    queries = _cosine_queries(spark, tables_dir).withColumn("k", F.lit(k))
    path, book = _coded_index(spark, tables_dir)
    approx = codes.search_codes(queries, path, book, probes)
    exact = search.rank_within(top_candidates(queries, spread(_t(spark, tables_dir, "index_rows")), "cosine"), ["query_id"], F.col("k"), k)
    return search_jobs.recall_table(exact, approx, k, probes, len(book.cells))


# --- vocabulary and token statistics ------------------------------------------------

def corpus_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return stats.vocabulary(current_extractions(spark, tables_dir))


def exported_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _loc(spark, "stats")
    return stats.write_stats(corpus_vocabulary(spark, tables_dir), os.path.join(out, "vocabulary.csv"),
                             os.path.join(out, "vocabulary.yaml"))


def nearest_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.token_neighbors(_t(spark, tables_dir, "token_vectors"), k=10)


def nearest_tokens_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.token_neighbors_approx(_t(spark, tables_dir, "token_vectors"), k=10)


def sampled_chunk_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.chunk_neighbors(_t(spark, tables_dir, "index_rows"), n=20, k=10)


def word_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.eval_similarity(_t(spark, tables_dir, "similarity_pairs"), _t(spark, tables_dir, "token_vectors"))


def word_similarity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.eval_similarity_summary(word_similarity(spark, tables_dir))


def word_analogies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.eval_analogy(_t(spark, tables_dir, "analogy_questions"), _t(spark, tables_dir, "token_vectors"))


def analogy_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.analogy_accuracy_by_section(word_analogies(spark, tables_dir))


# --- streaming -----------------------------------------------------------------------

def _stream_of(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return streams.stored_table_stream(spark, tables_dir, name)


def streamed_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    results, ck = _loc(spark, "stream-hits"), _loc(spark, "stream-hits-ck")
    q = streams.stream_search_queries(_stream_of(spark, tables_dir, "query_log"),
                                      _declared(spark, tables_dir, "cosine"), results, ck)
    q.awaitTermination()
    return streams.search_results(spark, results)


def streamed_records_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    idx, quarantine, ck = _loc(spark, "stream-index"), _loc(spark, "stream-quarantine"), _loc(spark, "stream-ck")
    for q in streams.stream_index_records(_stream_of(spark, tables_dir, "chunk_records"), idx, quarantine, ck):
        q.awaitTermination()
    return index_store.read_index_rows(spark, idx)


def streamed_manifest_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _loc(spark, "stream-build"), _loc(spark, "stream-build-ck")
    q = streams.stream_build_from_manifest(_stream_of(spark, tables_dir, "manifest_lines"),
                                           _t(spark, tables_dir, "pdf_files"), out, ck)
    q.awaitTermination()
    return streams.manifest_index(spark, out)


def streamed_current_extractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, ck = _loc(spark, "stream-current"), _loc(spark, "stream-current-ck")
    q = streams.stream_latest_extractions(_stream_of(spark, tables_dir, "extracted_texts"), table, ck)
    q.awaitTermination()
    return streams.current_extractions(spark, table)

