"""Indexing jobs: documents to a stored, hash-sharded vector index.

One lazy plan per build.  Documents are chunked on their own rows (no
shuffle), embedded, scaled for cosine, routed to a shard by the hash of their
id, and written partitioned by shard.  The only shuffles are the ones the
inputs need: choosing the current extraction per path, and finding document
ids that two paths or manifest lines would share (the index key is
``(doc_id, chunk_id)``, so such ids are rejected and reported).

Each build stores its reports (missing files, extraction errors, rejected ids)
beside the index and returns them with the stored rows in a :class:`BuildResult`.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passage_engine.functions.text import file_name, jvm_trim
from passage_engine.operators.chunking import (
    DEFAULT_MIN_CHARS,
    DEFAULT_OVERLAP,
    DEFAULT_WINDOW,
    chunk_table,
)
from passage_engine.operators.documents import latest_extraction_per_path
from passage_engine.operators.embedding import HashingEmbedder
from passage_engine.operators.records import assign_shard, drop_empty_vectors, normalize_vectors
from passage_engine.session import checkpoint_root, spread_rows
from passage_engine.sources.files import ERROR_MISSING, extract_text, load_files
from passage_engine.sources.index_store import WriteReport, read_index_rows, write_index, write_reports
from passage_engine.sources.manifest import clean_manifest, duplicate_doc_ids
from passage_engine.sources.vector_store import VectorStore, embed_once, text_digest


@dataclass
class ChunkParams:
    """Chunking, embedding and routing settings shared by every build.

    With ``vectors`` builds keep the model's answers there and reuse them.
    """

    window: int = DEFAULT_WINDOW
    overlap: int = DEFAULT_OVERLAP
    min_chars: int = DEFAULT_MIN_CHARS
    tail: str = "stop"
    shards: int = 8
    metric: str = "cosine"
    embedder: object = field(default_factory=HashingEmbedder)
    batch_size: int | None = None
    vectors: VectorStore | None = None

    @property
    def model(self) -> str:
        return getattr(self.embedder, "model", "unknown")

    @property
    def dimension(self) -> int | None:
        return getattr(self.embedder, "dim", None)


@dataclass
class BuildResult:
    rows: DataFrame
    report: WriteReport | None = None
    missing: DataFrame | None = None
    errors: DataFrame | None = None
    rejected: DataFrame | None = None
    calls: DataFrame | None = None


def index_rows_from_documents(docs: DataFrame, params: ChunkParams | None = None,
                              key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Chunk, number, embed, scale, filter and route documents: the index rows.

    ``docs`` has ``key_col`` and ``text_col``; the key keeps its type, and the
    shard is computed from its decimal string form.  Columns out:
    ``doc_id, chunk_id, text, vec, shard``.
    """
    p = params or ChunkParams()
    embedded = embedded_chunks(docs, p, key_col, text_col)
    return assign_shard(drop_empty_vectors(embedded), p.shards).select("doc_id", "chunk_id", "text", "vec", "shard")


def embedded_chunks(docs: DataFrame, p: ChunkParams, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, chunk_id, text, vec`` of every kept chunk, those with an empty vector included."""
    chunks = chunk_table(spread_rows(docs), [key_col], text_col, p.window, p.overlap, p.tail, p.min_chars)
    if key_col != "doc_id":
        chunks = chunks.withColumnRenamed(key_col, "doc_id")
    embedded = embed_once(chunks.select("doc_id", "chunk_id", "text"), p.embedder, batch_size=p.batch_size, store=p.vectors)
    return normalize_vectors(embedded, p.metric).select("doc_id", "chunk_id", "text", "vec")


def documents_from_extractions(extractions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current text per path, given its ``doc_id``; ids shared by two paths are split off.

    Returns ``(docs, rejected)``: ``docs`` has ``doc_id, path, text`` for
    paths with non-blank current text; ``rejected`` has ``doc_id, n_paths,
    paths`` for ids reached from more than one distinct path (whatever their
    text), none of whose rows may be written.
    """
    current = latest_extraction_per_path(extractions).withColumn("doc_id", file_name("path"))
    rejected = (current.groupBy("doc_id")
                .agg(F.count(F.lit(1)).alias("n_paths"), F.array_sort(F.collect_list("path")).alias("paths"))
                .filter(F.col("n_paths") >= 2))
    usable = current.filter(F.length(jvm_trim("text")) > 0)
    docs = usable.join(rejected.select("doc_id"), "doc_id", "left_anti").select("doc_id", "path", "text")
    return docs, rejected


def build_index_from_texts(extractions: DataFrame, index_path: str, params: ChunkParams | None = None,
                           mode: str = "overwrite") -> BuildResult:
    """Index already extracted texts: current extraction per path, then the shared build."""
    p = params or ChunkParams()
    docs, rejected = documents_from_extractions(extractions)
    rows = index_rows_from_documents(docs, p)
    report = write_index(rows, index_path, p.metric, p.model, p.shards, mode, p.dimension)
    spark = extractions.sparkSession
    return BuildResult(read_index_rows(spark, index_path), report, **write_reports(spark, index_path, {"rejected": rejected}))


def documents_from_manifest(manifest_lines: DataFrame, files: DataFrame,
                            extractor="utf8") -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Manifest lines and a file store to ``(docs, missing, errors, rejected)``.

    * ``missing``: manifest lines whose path no file has (``line_no, path``);
    * ``errors``: lines whose file failed extraction (``line_no, path, error``);
    * ``rejected``: ids met on two or more manifest lines, as
      :func:`passage_engine.sources.manifest.duplicate_doc_ids` reports them.

    ``docs`` (``doc_id, path, text``) holds the remaining lines' texts.  Files
    are read and extracted once; the texts are checkpointed for all three.
    """
    checkpoint_root(manifest_lines.sparkSession)
    manifest = clean_manifest(manifest_lines)
    extracted = extract_text(load_files(manifest, files), extractor, on_error="skip").checkpoint()
    missing = extracted.filter(F.col("error") == ERROR_MISSING).select("line_no", "path")
    errors = extracted.filter(F.col("error") != ERROR_MISSING).select("line_no", "path", "error")
    rejected = duplicate_doc_ids(manifest)
    docs = (extracted.filter(F.col("error").isNull())
            .withColumn("doc_id", file_name("path"))
            .join(rejected.select("doc_id"), "doc_id", "left_anti")
            .select("doc_id", "path", "text"))
    return docs, missing, errors, rejected


def build_index_from_manifest(manifest_lines: DataFrame, files: DataFrame, index_path: str,
                              params: ChunkParams | None = None, mode: str = "overwrite",
                              extractor="utf8") -> BuildResult:
    """The whole indexing job: manifest → files → text → chunks → vectors → sharded index."""
    p = params or ChunkParams()
    docs, missing, errors, rejected = documents_from_manifest(manifest_lines, files, extractor)
    rows = index_rows_from_documents(docs, p)
    report = write_index(rows, index_path, p.metric, p.model, p.shards, mode, p.dimension)
    spark = manifest_lines.sparkSession
    return BuildResult(read_index_rows(spark, index_path), report,
                       **write_reports(spark, index_path, {"missing": missing, "errors": errors, "rejected": rejected}))


def rebuild_with_stored_vectors(before: DataFrame, after: DataFrame, index_path: str, vectors_path: str,
                                params: ChunkParams | None = None) -> BuildResult:
    """Index some extractions and then, in place of that index, all of them, with vectors kept between the builds.

    The rows of the second build have ``reused``: whether the first one stored a
    chunk with the same text.  The report ``calls`` counts for each build the texts
    that were sent to the model and those whose vectors were there already.
    """
    store, spark = VectorStore(vectors_path), after.sparkSession
    p = replace(params or ChunkParams(), vectors=store)
    first = build_index_from_texts(before, index_path, p).rows
    result = build_index_from_texts(after, index_path, p)
    seen = first.select(text_digest("text").alias("_digest")).distinct().withColumn("reused", F.lit(True))
    rows = (result.rows.withColumn("_digest", text_digest("text")).join(seen, "_digest", "left").drop("_digest")
            .withColumn("reused", F.col("reused").isNotNull()))
    calls = spark.createDataFrame([(i + 1, *c) for i, c in enumerate(store.calls)], "build int, texts_sent bigint, texts_reused bigint")
    return replace(result, rows=rows, **write_reports(spark, index_path, {"calls": calls}))


def build_index_from_documents(docs: DataFrame, index_path: str, params: ChunkParams | None = None,
                               mode: str = "overwrite", key_col: str = "doc_id",
                               text_col: str = "text") -> BuildResult:
    """Index a table of documents as they are (every row its own document)."""
    p = params or ChunkParams()
    rows = index_rows_from_documents(docs, p, key_col=key_col, text_col=text_col)
    report = write_index(rows, index_path, p.metric, p.model, p.shards, mode, p.dimension)
    return BuildResult(read_index_rows(docs.sparkSession, index_path), report)
