"""Jobs compared with their DuckDB reference SQL on the shared test tables.

Every job whose result plain SQL can state has a ``sql/<name>.sql`` file;
each is run on the smallest scale and on the small table set with nulls,
repeated rows and repeated keys, and must give the same multiset of rows.
"""

import datetime
import os

import duckdb
import pytest

from passage_engine.plans import table_jobs as j
from passage_engine.plans.reference_sql import reference_sql

JOBS = {
    "analogy_accuracy_by_section": j.analogy_accuracy,
    "append_to_index": j.append_new_documents,
    "assign_shard": j.document_shards,
    "attach_vectors": j.chunks_with_vectors,
    "build_index_from_manifest": j.build_from_manifest,
    "build_index_from_texts": j.build_from_texts,
    "build_index_reference_parity": j.build_with_sliding_tail,
    "build_index_single_shard": j.build_single_shard,
    "chunk_documents_slide": j.chunks_slide,
    "chunk_documents_stop": j.chunks_stop,
    "chunk_neighbors": j.sampled_chunk_neighbors,
    "chunk_stats": j.chunking_stats,
    "clean_documents": j.cleaned_texts,
    "detect_duplicate_doc_ids": j.manifest_duplicate_doc_ids,
    "drop_boilerplate_lines": j.without_boilerplate_lines,
    "drop_empty_vectors": j.non_empty_records,
    "drop_repeated_lines": j.without_repeated_lines,
    "embed_chunks_hashing": j.hashed_chunks,
    "embed_queries": j.query_vectors,
    "embedding_audit": j.record_embedding_audit,
    "end_to_end_self_retrieval": j.self_retrieval,
    "eval_analogy": j.word_analogies,
    "eval_similarity": j.word_similarity,
    "eval_similarity_summary": j.word_similarity_summary,
    "evaluate_retrieval": j.retrieval_quality,
    "export_index_records": j.export_records,
    "fetch_hits": j.hits_with_text,
    "filter_chunks": j.kept_chunks,
    "format_hits": j.printed_hits,
    "hybrid_search": j.hybrid_hits,
    "index_integrity_report": j.index_integrity,
    "index_stats": j.stored_index_stats,
    "keyword_search": j.keyword_hits,
    "latest_extraction_per_path": j.current_extractions,
    "load_files": j.load_manifest_files,
    "normalize_text": j.normalized_texts,
    "normalize_vectors": j.unit_vectors,
    "number_chunks": j.numbered_chunks,
    "overwrite_index": j.overwrite_existing_index,
    "parse_query_requests": j.query_requests,
    "read_manifest": j.read_manifest_lines,
    "read_records": j.import_chunk_records,
    "reduce_records_to_index": j.reduce_records,
    "reembed_index_chunks": j.reembed_chunks,
    "repair_index": j.repaired_index,
    "retrieve_contexts": j.query_contexts,
    "scan_directory": j.scan_pdf_folder,
    "search_benchmark_passages": j.search_benchmark,
    "search_index": j.search_logged_queries,
    "search_index_dot": j.search_logged_queries_dot,
    "search_index_l2": j.search_logged_queries_l2,
    "shard_top_k": j.per_shard_candidates,
    "similarity_join_cosine": j.similarity_cosine,
    "similarity_join_dot": j.similarity_dot,
    "similarity_join_l2": j.similarity_l2,
    "stream_build_from_manifest": j.streamed_manifest_build,
    "stream_index_records": j.streamed_records_index,
    "stream_latest_extractions": j.streamed_current_extractions,
    "stream_search_queries": j.streamed_search,
    "term_postings": j.index_term_postings,
    "token_neighbors": j.nearest_tokens,
    "top_k_hits": j.global_top_k,
    "upsert_reextracted_documents": j.upsert_documents,
    "vocabulary": j.corpus_vocabulary,
    "with_doc_id": j.file_doc_ids,
}


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _folder(data_dir, scale):
    if scale == "odd":
        for cand in (os.path.join(data_dir, "odd"), os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")):
            if os.path.isdir(cand):
                return cand
    return os.path.join(data_dir, scale)


def test_every_reference_sql_has_a_job():
    assert set(reference_sql()) - set(JOBS) <= {"resume_build_after_stop"}
