"""Keeping an index in line with a folder of files whose contents change.

Every run stores a ledger beside the index: path, size and time of each file
seen.  The next run compares it with the folder's listing and reads only files
that are new or changed, and those whose document id has become free since.

A doc_id is a file's name, so two files in different folders can share one.  Such
files are rejected as in any build, for as long as there are several of them.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passage_engine.functions.text import file_name
from passage_engine.operators.records import assign_shard
from passage_engine.plans.build import ChunkParams, index_rows_from_documents
from passage_engine.session import checkpoint_root
from passage_engine.sources.files import extract_text, read_file_store
from passage_engine.sources.index_store import INDEX_COLUMNS, path_exists, read_index_rows, read_meta, replace_shards, write_index, write_reports
from passage_engine.sources.manifest import list_files

_LEDGER = "path string, doc_id string, size_bytes bigint, modified_at timestamp"


@dataclass
class FolderSync:
    """The stored rows, files counted by what became of them, files read, and the stored reports."""

    rows: DataFrame
    added: int
    changed: int
    deleted: int
    unchanged: int
    read: int
    errors: DataFrame
    rejected: DataFrame


def _ledger_path(index_path: str, commit: int) -> str:
    return os.path.join(index_path, "ledger", f"{commit:08d}")


def read_ledger(spark: SparkSession, index_path: str) -> DataFrame:
    """The files that the last finished run saw; none if there was no run."""
    meta = read_meta(spark, index_path)
    for commit in range(meta.commit if meta else 0, 0, -1):
        if path_exists(spark, os.path.join(_ledger_path(index_path, commit), "_SUCCESS")):
            return spark.read.schema(_LEDGER).parquet(_ledger_path(index_path, commit))
    return spark.createDataFrame([], _LEDGER)


def sync_index_with_files(listing: DataFrame, read: Callable[[DataFrame], DataFrame], index_path: str,
                          params: ChunkParams | None = None, extractor="utf8") -> FolderSync:
    """Bring the index at ``index_path`` in line with the PDF files listed, or build it if there is none.

    ``listing`` has ``path, size_bytes, modified_at``, each path once; other
    names than ``*.pdf``, in any letter case, are ignored.  ``read`` gets a table of
    paths and returns ``path, content`` and, for files it could not read, ``error``.
    The rows are those of a build from all files listed.  They change all at once, and
    the ledger is written after them: a run that stops is made good by the next.
    """
    spark, p = listing.sparkSession, params or ChunkParams()
    checkpoint_root(spark)
    meta = read_meta(spark, index_path)
    p = replace(p, shards=meta.shards, metric=meta.metric) if meta else p
    now = listing.filter(F.lower("path").endswith(".pdf")).select("path", file_name("path").alias("doc_id"), "size_bytes", "modified_at")
    before = read_ledger(spark, index_path).select("path", "doc_id", F.struct("size_bytes", "modified_at").alias("_old"))
    both = now.withColumn("_new", F.struct("size_bytes", "modified_at")).join(before, ["path", "doc_id"], "full")
    state = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "deleted")
             .when(F.col("_old").eqNullSafe(F.col("_new")), "unchanged").otherwise("changed"))
    files = both.select("path", "doc_id", "size_bytes", "modified_at", state.alias("state")).checkpoint()
    counts = {r.state: r["count"] for r in files.groupBy("state").count().collect()}

    there = F.col("state") != "deleted"
    documents = files.groupBy("doc_id").agg(F.count_if(there).alias("n_paths"), F.count_if(F.col("state") != "unchanged").alias("_news"),
                                            F.max(F.when(there, F.col("path"))).alias("path"))
    touched = documents.filter("_news > 0").checkpoint()
    wanted = touched.filter("n_paths = 1").select("path", "doc_id")
    texts = extract_text(read(wanted.select("path")), extractor, on_error="skip").select("path", "text", "error").checkpoint()
    docs = texts.filter(F.col("error").isNull()).join(wanted, "path").select("doc_id", "path", "text")
    fresh = index_rows_from_documents(docs, p).select(*INDEX_COLUMNS)
    if meta is None:
        write_index(fresh, index_path, p.metric, p.model, p.shards, "overwrite", p.dimension)
    else:
        shards = sorted(r.shard for r in assign_shard(touched.select("doc_id"), p.shards).select("shard").distinct().collect())
        if shards:
            kept = read_index_rows(spark, index_path).filter(F.col("shard").isin(shards)).join(touched.select("doc_id"), "doc_id", "left_anti")
            replace_shards(kept.select(*INDEX_COLUMNS).unionByName(fresh), index_path, shards)
    commit = read_meta(spark, index_path).commit
    if meta is None or commit != meta.commit:
        files.filter(there).select("path", "doc_id", "size_bytes", "modified_at").write.mode("overwrite").parquet(_ledger_path(index_path, commit))
    sharing = files.filter(there).join(documents.filter("n_paths > 1").select("doc_id"), "doc_id", "left_semi")
    reports = write_reports(spark, index_path, {
        "errors": texts.filter(F.col("error").isNotNull()).select("path", "error"),
        "rejected": sharing.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_paths"), F.array_sort(F.collect_list("path")).alias("paths"))})
    return FolderSync(read_index_rows(spark, index_path), *(counts.get(s, 0) for s in ("added", "changed", "deleted", "unchanged")),
                      texts.count(), **reports)


def sync_index_with_folder(spark: SparkSession, folder: str, index_path: str, params: ChunkParams | None = None, extractor="utf8") -> FolderSync:
    """Bring an index in line with the PDF files anywhere under a folder."""
    return sync_index_with_files(list_files(spark, folder, recursive=True), lambda paths: read_file_store(spark, paths), index_path, params, extractor)
