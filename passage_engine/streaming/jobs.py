"""Continuous versions of the search and indexing jobs, on Structured Streaming.

Every job reads an unbounded stream, keeps its progress in a checkpoint
folder on shared storage, and writes each micro-batch so that a replay after
a failure gives the same files:

* ``stream_search_queries``: each batch of requests is searched against a
  static index; hits go to ``results/batch_id=N`` with overwrite, so a
  replayed batch replaces its own output and no query is answered twice.
* ``stream_index_records``: parsed records go through Spark's exactly-once
  file sink, good rows partitioned by shard and bad lines to a quarantine.
* ``stream_latest_extractions``: a streaming aggregation keeps, per path, the
  record with the greatest ``(extracted_at, extract_id)`` and the number of
  versions in the state store (no watermark: late records are never
  dropped); each batch's changed paths are upserted into a bucketed table.
* ``stream_build_from_manifest``: manifest lines are logged per batch; a
  document is indexed in the batch its id is first met, and an id met again
  later is recorded as rejected, which removes its rows from the index view.

Sources are any streaming DataFrame; :func:`table_stream` reads the files that arrive in a
folder, :func:`stored_table_stream` a table that is already there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from passage_engine.functions.text import file_name
from passage_engine.plans.build import ChunkParams, documents_from_manifest, index_rows_from_documents
from passage_engine.plans.search import HIT_COLUMNS, search_index
from passage_engine.session import read_table, table_path
from passage_engine.sources.index_store import (
    INDEX_COLUMNS,
    INDEX_SCHEMA,
    IndexMeta,
    StoredIndex,
    data_path,
    path_exists,
    read_meta,
    write_meta,
)
from passage_engine.sources.manifest import clean_manifest
from passage_engine.sources.records import parse_record_lines


def table_stream(spark: SparkSession, folder: str, file_glob: str, schema=None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``folder`` (any depth) whose names match ``file_glob``, oldest first."""
    if schema is None:
        schema = (spark.read.option("pathGlobFilter", file_glob).option("recursiveFileLookup", "true")
                  .parquet(folder).schema)
    r = (spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
         .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def stored_table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream a named Parquet table of a folder of tables, stored as one file or as a folder of files.

    Spark streams from a folder or from a pattern, not from the path of a file; the braces
    make a pattern that only the table's own path matches.
    """
    schema = read_table(spark, tables_dir, name).schema
    return spark.readStream.schema(schema).parquet(table_path(tables_dir, f"{{{name}}}"))


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Rows written per batch under ``root``, without the batch column; empty if none yet."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(root).drop("batch_id")


# --- search ------------------------------------------------------------------

HITS_SCHEMA = "query_id bigint, rank int, score double, doc_id string, chunk_id int, snippet string"


def stream_search_queries(requests: DataFrame, index: StoredIndex, results_path: str, checkpoint: str,
                          metric: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Answer each micro-batch of logged requests against a static index."""

    def answer(batch: DataFrame, batch_id: int) -> None:
        hits = search_index(index, batch, metric)
        hits.write.mode("overwrite").parquet(_batch_folder(results_path, batch_id))

    w = requests.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    return _run(w, available_now)


def search_results(spark: SparkSession, results_path: str) -> DataFrame:
    return read_batches(spark, results_path, HITS_SCHEMA).select(*HIT_COLUMNS)


# --- reduce side ---------------------------------------------------------------

def stream_index_records(lines: DataFrame, index_path: str, quarantine_path: str, checkpoint: str,
                         meta: IndexMeta | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Store streamed JSON chunk records by shard; quarantine bad lines.

    ``lines`` has ``line_no, shard, line``.  Two file sinks read the same
    parsed stream, each with its own checkpoint; Spark's sink log makes every
    committed batch visible exactly once, and a restart resumes after the
    last committed batch.
    """
    spark = lines.sparkSession
    stored = read_meta(spark, index_path)
    if stored is None:
        stored = meta or IndexMeta("cosine", 64, "unknown", 8)
        write_meta(spark, index_path, stored)
    if stored.parts:
        raise ValueError(f"shards of the index at {index_path} were replaced since; overwrite it before streaming into it again")
    parsed = parse_record_lines(lines)
    good = parsed.filter(F.col("reason").isNull()).select(*INDEX_COLUMNS)
    bad = parsed.filter(F.col("reason").isNotNull()).select("line_no", "shard", "reason")
    q1 = _run(good.writeStream.format("parquet").partitionBy("shard")
              .option("checkpointLocation", os.path.join(checkpoint, "rows"))
              .option("path", data_path(index_path, stored)), available_now)
    q2 = _run(bad.writeStream.format("parquet")
              .option("checkpointLocation", os.path.join(checkpoint, "quarantine"))
              .option("path", quarantine_path), available_now)
    return [q1, q2]


# --- current text per path -----------------------------------------------------

CURRENT_SCHEMA = ("path string, extract_id bigint, text string, n_pages int, extracted_at timestamp, "
                  "n_versions bigint")


def stream_latest_extractions(extractions: DataFrame, table_path: str, checkpoint: str, buckets: int = 16,
                              available_now: bool = True) -> StreamingQuery:
    """Keep ``table_path`` holding the current extraction of every path.

    The state store holds, per path, the best record so far and its version
    count; each batch emits the paths it changed with their new absolute
    values.  Those rows replace the stored rows of the same paths in the
    table's hash buckets they fall in (dynamic partition overwrite of the
    touched buckets only).  Because the values are absolute, replaying a
    batch writes the same table.
    """
    order = F.struct("extracted_at", "extract_id")
    payload = F.struct("extract_id", "text", "n_pages", "extracted_at")
    state = extractions.groupBy("path").agg(F.max_by(payload, order).alias("_w"),
                                            F.count(F.lit(1)).alias("n_versions"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updates = batch.select("path", "_w.extract_id", "_w.text", "_w.n_pages", "_w.extracted_at",
                               "n_versions").withColumn("bucket", F.pmod(F.xxhash64("path"), F.lit(buckets)))
        updates = updates.checkpoint()
        touched = [r["bucket"] for r in updates.select("bucket").distinct().collect()]
        if not touched:
            return
        merged = updates
        if path_exists(spark, table_path):
            old = (spark.read.schema(f"{CURRENT_SCHEMA}, bucket int").parquet(table_path)
                   .filter(F.col("bucket").isin(touched)))
            merged = old.join(updates.select("path"), "path", "left_anti").unionByName(updates).checkpoint()
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(table_path))

    w = state.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(w, available_now)


def current_extractions(spark: SparkSession, table_path: str) -> DataFrame:
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], CURRENT_SCHEMA)
    return spark.read.schema(f"{CURRENT_SCHEMA}, bucket int").parquet(table_path).drop("bucket")


# --- build from a growing manifest ------------------------------------------------

LINES_SCHEMA = "line_no bigint, path string, doc_id string"


def stream_build_from_manifest(manifest_lines: DataFrame, files: DataFrame, out_path: str, checkpoint: str,
                               params: ChunkParams | None = None, available_now: bool = True) -> StreamingQuery:
    """Index PDFs as their paths are appended to the manifest.

    Per batch N, all idempotent on replay (each output is that batch's own
    folder, overwritten):

    * the batch's cleaned lines go to ``lines/batch_id=N``;
    * ids whose line count through batch N reaches 2 for the first time go
      to ``rejected/batch_id=N``;
    * lines of this batch whose id has been met once in all (so far) are
      loaded, extracted and indexed into ``rows/batch_id=N``;
    * the batch's missing paths and extraction errors go to ``missing`` and
      ``errors``.

    :func:`manifest_index` is the index: all rows minus rejected ids.
    """
    p = params or ChunkParams()
    lines_root = os.path.join(out_path, "lines")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = clean_manifest(batch).withColumn("doc_id", file_name("path")).checkpoint()
        lines.write.mode("overwrite").parquet(_batch_folder(lines_root, batch_id))
        history = (spark.read.schema(f"{LINES_SCHEMA}, batch_id bigint").parquet(lines_root)
                   .filter(F.col("batch_id") <= batch_id))
        counts = history.groupBy("doc_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("batch_id") < batch_id).alias("n_before"))
        newly_rejected = counts.filter((F.col("n") >= 2) & (F.col("n_before") < 2)).select("doc_id", "n")
        newly_rejected.write.mode("overwrite").parquet(_batch_folder(os.path.join(out_path, "rejected"),
                                                                     batch_id))
        docs, missing, errors, _ = documents_from_manifest(lines.select("line_no", "path"), files)
        single = counts.filter(F.col("n") == 1).select("doc_id")
        rows = index_rows_from_documents(docs.join(single, "doc_id", "left_semi"), p)
        rows.write.mode("overwrite").parquet(_batch_folder(os.path.join(out_path, "rows"), batch_id))
        # A path is reported in the batch that first lists it, and once.
        first = history.groupBy("path").agg(F.min("batch_id").alias("b")).filter(F.col("b") == batch_id).select("path")
        missing, errors = (x.join(first, "path", "left_semi").groupBy("path").agg(F.min_by(F.struct("*"), "line_no").alias("r"))
                           .select("r.*").select(*x.columns) for x in (missing, errors))
        missing.write.mode("overwrite").parquet(_batch_folder(os.path.join(out_path, "missing"), batch_id))
        errors.write.mode("overwrite").parquet(_batch_folder(os.path.join(out_path, "errors"), batch_id))

    w = manifest_lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _run(w, available_now)


def manifest_index(spark: SparkSession, out_path: str) -> DataFrame:
    """The streamed index: every indexed row whose id was never rejected."""
    rows = read_batches(spark, os.path.join(out_path, "rows"), INDEX_SCHEMA)
    rejected = read_batches(spark, os.path.join(out_path, "rejected"), "doc_id string, n bigint")
    return rows.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*INDEX_COLUMNS)


def manifest_reports(spark: SparkSession, out_path: str) -> dict:
    return {
        "missing": read_batches(spark, os.path.join(out_path, "missing"), "line_no bigint, path string"),
        "errors": read_batches(spark, os.path.join(out_path, "errors"), "line_no bigint, path string, error string"),
        "rejected": read_batches(spark, os.path.join(out_path, "rejected"), "doc_id string, n bigint"),
    }
