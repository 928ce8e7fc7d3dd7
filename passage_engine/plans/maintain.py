"""Index maintenance jobs: append, upsert, re-embed, bulk import and export, resumable builds.

Every write goes through Spark's file commit protocol, so a failed attempt
never leaves visible partial output.  Replaced rows stay in their own files,
so a job can read the index that it replaces.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passage_engine.operators.embedding import HashingEmbedder
from passage_engine.operators.records import normalize_vectors
from passage_engine.plans.build import ChunkParams, documents_from_extractions, index_rows_from_documents
from passage_engine.session import checkpoint_root
from passage_engine.sources.index_store import (
    INDEX_COLUMNS,
    INDEX_SCHEMA,
    check_compatible,
    path_exists,
    read_index_rows,
    read_meta,
    replace_shards,
    write_index,
)
from passage_engine.sources.records import bad_records, good_records, parse_record_lines, write_records
from passage_engine.sources.vector_store import embed_once


def append_documents(extractions: DataFrame, index_path: str, params: ChunkParams | None = None) -> DataFrame:
    """Append newly extracted documents to an existing index; nothing is rewritten.

    The new rows' metric, dimension and model must equal the stored meta,
    checked before anything is written.  Ids already present are appended again, so
    keys may repeat.  Returns the stored rows after the append.
    """
    spark = extractions.sparkSession
    p = params or ChunkParams()
    meta = read_meta(spark, index_path)
    if meta is None:
        raise FileNotFoundError(f"no index to append to at {index_path}")
    check_compatible(meta, p.metric, p.dimension, p.model)
    docs, _ = documents_from_extractions(extractions)
    rows = index_rows_from_documents(docs, replace(p, shards=meta.shards))
    write_index(rows, index_path, p.metric, p.model, meta.shards, "append", p.dimension)
    return read_index_rows(spark, index_path)


def try_jobs(spark: SparkSession, index_path: str, extractions: DataFrame, query_log: DataFrame, embedder,
             metric: str = "cosine") -> list[tuple[str, bool, list[str], int]]:
    """Search an index and append to it: (job, accepted, what the meta differs in, rows stored afterwards)."""
    from passage_engine.plans.search import search_index
    from passage_engine.sources.index_store import IndexMismatch, read_index

    def search():
        search_index(read_index(spark, index_path), query_log, metric, embedder).count()

    def append():
        append_documents(extractions, index_path, ChunkParams(metric=metric, embedder=embedder))

    out = []
    for name, job in (("search", search), ("append", append)):
        names: list[str] = []
        try:
            job()
        except IndexMismatch as refused:
            names = refused.names
        out.append((name, not names, names, read_index_rows(spark, index_path).count()))
    return out


@dataclass
class UpsertReport:
    replaced: int
    added: int
    emptied: int
    shards_rewritten: list


def upsert_documents(extractions: DataFrame, index_path: str,
                     params: ChunkParams | None = None) -> tuple[DataFrame, UpsertReport]:
    """Replace every stored row of each re-extracted document with its new chunks.

    Only the shards holding an affected document (where its old rows are, or
    where its new rows go) are written again, all at once for readers: they find the whole
    old index until the whole new one is ready, wherever a run stops.  A document whose new text gives
    no chunks loses all its rows.  Running twice equals running once.  An id
    that two paths share is rejected, as in a build: its stored rows stay.
    """
    spark = extractions.sparkSession
    p = params or ChunkParams()
    meta = read_meta(spark, index_path)
    if meta is None:
        raise FileNotFoundError(f"no index at {index_path}")
    check_compatible(meta, p.metric, p.dimension)
    _, rejected = documents_from_extractions(extractions)
    current = latest_current_documents(extractions).join(rejected.select("doc_id"), "doc_id", "left_anti")
    changed = current.select("doc_id").distinct()
    docs = current.filter(F.col("_usable")).select("doc_id", "path", "text")
    p_idx = replace(p, shards=meta.shards)
    checkpoint_root(spark)
    new_rows = index_rows_from_documents(docs, p_idx).checkpoint()
    old = read_index_rows(spark, index_path)

    old_ids = old.select("doc_id").distinct().join(changed, "doc_id", "left_semi")
    new_ids = new_rows.select("doc_id").distinct()
    counts = (changed.join(old_ids.withColumn("_old", F.lit(True)), "doc_id", "left")
              .join(new_ids.withColumn("_new", F.lit(True)), "doc_id", "left")
              .agg(F.count_if(F.col("_old").isNotNull() & F.col("_new").isNotNull()).alias("replaced"),
                   F.count_if(F.col("_old").isNull() & F.col("_new").isNotNull()).alias("added"),
                   F.count_if(F.col("_old").isNotNull() & F.col("_new").isNull()).alias("emptied"))
              .collect()[0])

    touched = (old.join(changed, "doc_id", "left_semi").select("shard")
               .union(new_rows.select("shard")).distinct())
    shard_list = sorted(r["shard"] for r in touched.collect())
    if shard_list:
        kept = old.join(F.broadcast(touched), "shard", "left_semi").join(changed, "doc_id", "left_anti")
        replace_shards(kept.select(*INDEX_COLUMNS).unionByName(new_rows.select(*INDEX_COLUMNS)), index_path, shard_list)
    report = UpsertReport(int(counts["replaced"]), int(counts["added"]), int(counts["emptied"]), shard_list)
    return read_index_rows(spark, index_path), report


def latest_current_documents(extractions: DataFrame) -> DataFrame:
    """Current extraction per path with ``doc_id`` and a ``_usable`` flag (non-blank text)."""
    from passage_engine.functions.text import file_name, jvm_trim
    from passage_engine.operators.documents import latest_extraction_per_path

    cur = latest_extraction_per_path(extractions).withColumn("doc_id", file_name("path"))
    return cur.withColumn("_usable", F.coalesce(F.length(jvm_trim("text")) > 0, F.lit(False)))


def reembed_index(index_path: str, spark: SparkSession, embedder=None, metric: str | None = None,
                  out_path: str | None = None) -> DataFrame:
    """Re-embed every stored chunk text with the current embedder and scale for cosine.

    Keys, text and shard are unchanged; the meta records the new model and
    dimension.  The rows are written to ``out_path`` (a new index folder),
    since a folder cannot be overwritten while it is being read.
    """
    embedder = embedder or HashingEmbedder()
    meta = read_meta(spark, index_path)
    m = metric or (meta.metric if meta else "cosine")
    rows = read_index_rows(spark, index_path)
    return reembed_rows(rows, out_path, embedder, m, meta.shards if meta else 8)


def reembed_rows(rows: DataFrame, out_path: str, embedder=None, metric: str = "cosine",
                 shards: int = 8) -> DataFrame:
    """Re-embed the text of index rows into a new index at ``out_path``."""
    embedder = embedder or HashingEmbedder()
    fresh = normalize_vectors(embed_once(rows.select("doc_id", "chunk_id", "text", "shard"), embedder), metric)
    write_index(fresh.select(*INDEX_COLUMNS), out_path, metric, embedder.model, shards, "overwrite",
                getattr(embedder, "dim", None))
    return read_index_rows(rows.sparkSession, out_path)


@dataclass
class ReduceResult:
    rows: DataFrame
    quarantine: DataFrame
    per_shard: dict


def reduce_records_to_index(record_lines: DataFrame, index_path: str, quarantine_path: str,
                            metric: str = "cosine", model: str = "unknown", shards: int = 8,
                            dimension: int | None = None) -> ReduceResult:
    """Store JSON chunk records by their routing shard; set bad lines aside.

    ``record_lines`` has ``line_no, shard, line``.  Good records are stored as
    given (vectors unscaled, repeats kept) under their line's shard; bad
    lines go to ``quarantine_path`` with ``line_no`` and ``reason``.  Parsing
    runs once: the parsed table is checkpointed and both outputs read it.
    """
    parsed = parse_record_lines(record_lines).checkpoint()
    good = good_records(parsed).select(*INDEX_COLUMNS)
    bad = bad_records(parsed).select("line_no", "shard", "reason")
    bad.write.mode("overwrite").parquet(quarantine_path)
    report = write_index(good, index_path, metric, model, shards, "overwrite", dimension)
    spark = record_lines.sparkSession
    return ReduceResult(read_index_rows(spark, index_path), spark.read.parquet(quarantine_path), report.per_shard)


def export_index_records(rows: DataFrame, out_path: str) -> DataFrame:
    """Write index rows as JSON lines and return the lines read back as text."""
    write_records(rows, out_path, mode="overwrite")
    return rows.sparkSession.read.text(out_path)


def records_round_trip(rows: DataFrame, out_path: str, rejected_path: str) -> DataFrame:
    """Export index rows as JSON lines, import them again, and fail unless every row came back as it was.

    Rows whose vector is empty or holds a NULL, NaN or infinite element are no
    valid records; the import sets them aside under ``rejected_path`` with the
    reason.
    """
    columns = ["doc_id", "chunk_id", "text", "vec"]
    lines = export_index_records(rows, out_path).select(F.monotonically_increasing_id().alias("line_no"),
                                                        F.lit(None).cast("int").alias("shard"), F.col("value").alias("line"))
    parsed = parse_record_lines(lines).checkpoint()
    bad_records(parsed).select("line_no", "reason").write.mode("overwrite").parquet(rejected_path)
    back = good_records(parsed).select(*columns)
    usable = (F.size("vec") > 0) & F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))

    def state(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()

    if state(rows.filter(usable)) != state(back):
        raise RuntimeError("the rows read back differ from the rows written")
    return back


# --- Resumable build ---------------------------------------------------------

def _progress_folder(spark: SparkSession, index_path: str, work_dir: str | None) -> str:
    if work_dir:
        return work_dir.rstrip("/")
    key = hashlib.md5(index_path.encode("utf-8")).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "resumable-builds", key)


def _fingerprint(docs: DataFrame, params: ChunkParams, units: int) -> str:
    """Names one input with one set of parameters, whatever the order of its rows."""
    text = F.struct("doc_id", "path", "text")
    n, total = docs.agg(F.count(F.lit(1)), F.sum(F.xxhash64(text).cast("decimal(38,0)"))).first()
    named = (n, total, units, params.window, params.overlap, params.min_chars, params.tail, params.shards, params.metric,
             params.model, params.dimension)
    return hashlib.sha256(repr(named).encode()).hexdigest()[:24]


def _committed_units(spark: SparkSession, progress: str) -> set[int]:
    marks = os.path.join(progress, "committed")
    if not path_exists(spark, marks):
        return set()
    found = spark.read.schema("done_unit int").option("recursiveFileLookup", "true").json(marks)
    return {int(r["done_unit"]) for r in found.collect()}


def _mark_committed(spark: SparkSession, progress: str, unit: int) -> None:
    marks = os.path.join(progress, "committed", f"u{unit:05d}")
    spark.createDataFrame([(unit,)], "done_unit int").coalesce(1).write.mode("overwrite").json(marks)


class BuildStopped(RuntimeError):
    """Raised by a build asked to stop after some units (to exercise restarts)."""


def build_index_resumable(extractions: DataFrame, index_path: str, params: ChunkParams | None = None,
                          units: int = 8, work_dir: str | None = None,
                          stop_after_units: int | None = None) -> DataFrame:
    """A restartable build from extracted texts: as if it ran once, however often it stops.

    The documents are split into ``units`` fixed groups by a hash of their
    id.  Each unit's rows are written to its own staging folder in one
    committed job and then recorded as done; a restart skips recorded units
    and rewrites any unit that was in flight (its overwrite discards partial
    files).  When every unit is recorded, one final committed job publishes
    the staged rows as the index, so no reader ever sees a partial build.
    Staging and progress live under ``work_dir`` (by default a folder of the
    shared checkpoint area derived from ``index_path``), in a folder for each
    input and set of parameters: a restart goes on only where both are the
    same, and a changed input is built anew.
    """
    spark = extractions.sparkSession
    p = params or ChunkParams()
    docs, _ = documents_from_extractions(extractions)
    progress = os.path.join(_progress_folder(spark, index_path, work_dir), _fingerprint(docs, p, units))
    staging = os.path.join(progress, "staged")
    docs = docs.withColumn("_unit", F.pmod(F.xxhash64("doc_id"), F.lit(units)).cast("int"))
    done = _committed_units(spark, progress)
    newly = 0
    for unit in range(units):
        if unit in done:
            continue
        if stop_after_units is not None and newly >= stop_after_units:
            raise BuildStopped(f"stopped after {newly} units")
        rows = index_rows_from_documents(docs.filter(F.col("_unit") == unit).drop("_unit"), p)
        rows.write.mode("overwrite").parquet(os.path.join(staging, f"unit={unit}"))
        _mark_committed(spark, progress, unit)
        newly += 1
    if path_exists(spark, staging):
        staged = spark.read.schema(f"{INDEX_SCHEMA}, unit int").parquet(staging).select(*INDEX_COLUMNS)
    else:
        staged = spark.createDataFrame([], INDEX_SCHEMA)
    write_index(staged, index_path, p.metric, p.model, p.shards, "overwrite", p.dimension)
    return read_index_rows(spark, index_path)


def seed_index(rows: DataFrame, index_path: str, metric: str = "cosine", model: str = "hashing-64",
               shards: int = 8, dimension: int = 64) -> None:
    """Store a table of index rows as an index with the given meta (rows as they are)."""
    write_index(rows.select(*INDEX_COLUMNS), index_path, metric, model, shards, "overwrite", dimension)


__all__ = [
    "append_documents", "upsert_documents", "UpsertReport", "reembed_index", "reembed_rows",
    "reduce_records_to_index", "ReduceResult", "export_index_records", "build_index_resumable",
    "BuildStopped", "seed_index",
]
