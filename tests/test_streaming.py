"""Streaming jobs over several arriving files, stopped and restarted."""

import datetime as dt
import glob
import shutil

from passage_engine.plans.build import ChunkParams, build_index_from_documents
from passage_engine.plans.search import search_index
from passage_engine.sources.index_store import read_index
from passage_engine.streaming import jobs


def _drop(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_search_stream_restart_matches_batch(spark, scratch):
    docs = spark.createDataFrame([(f"d{i}.pdf", f"alpha{i} beta gamma{i % 3} delta " * 20) for i in range(8)],
                                 "doc_id string, text string")
    build_index_from_documents(docs, scratch + "/idx", ChunkParams(shards=4))
    idx = read_index(spark, scratch + "/idx")
    schema = "query_id bigint, query_text string, k_arg string, index_dir string, asked_at timestamp"
    t = dt.datetime(2024, 1, 1)
    batches = [[(0, "alpha1 beta", "2", "/i", t), (1, "  ", "2", "/i", t)],
               [(2, "gamma2", "3", "/i", t), (3, "gamma2", "3", "/i", t)]]
    src, out, ck = scratch + "/src", scratch + "/hits", scratch + "/ck"
    _drop(spark, src, "b0", batches[0], schema)
    stream = jobs.table_stream(spark, src, "*", spark.createDataFrame([], schema).schema)
    jobs.stream_search_queries(stream, idx, out, ck).awaitTermination()
    _drop(spark, src, "b1", batches[1], schema)
    stream = jobs.table_stream(spark, src, "*", spark.createDataFrame([], schema).schema)
    jobs.stream_search_queries(stream, idx, out, ck).awaitTermination()
    got = sorted(map(tuple, jobs.search_results(spark, out).collect()))
    whole = spark.createDataFrame(batches[0] + batches[1], schema)
    assert got == sorted(map(tuple, search_index(idx, whole).collect()))
    assert {r[0] for r in got} == {0, 2, 3}


def test_latest_extractions_stream_keeps_newest(spark, scratch):
    schema = "extract_id bigint, path string, text string, n_pages int, extracted_at timestamp"
    t = dt.datetime(2024, 1, 1)
    src, table, ck = scratch + "/src", scratch + "/cur", scratch + "/ck"
    _drop(spark, src, "b0", [(1, "/a", "new", 1, t + dt.timedelta(hours=2)), (2, "/b", "b1", 1, t)], schema)
    sch = spark.createDataFrame([], schema).schema
    jobs.stream_latest_extractions(jobs.table_stream(spark, src, "*", sch), table, ck).awaitTermination()
    _drop(spark, src, "b1", [(3, "/a", "late", 1, t), (4, "/b", "b2", 1, t)], schema)
    jobs.stream_latest_extractions(jobs.table_stream(spark, src, "*", sch), table, ck).awaitTermination()
    cur = {r.path: (r.extract_id, r.text, r.n_versions) for r in jobs.current_extractions(spark, table).collect()}
    assert cur == {"/a": (1, "new", 2), "/b": (4, "b2", 2)}


def test_manifest_stream_rejects_id_met_later(spark, scratch):
    fschema = "file_id bigint, path string, content binary"
    text = ("lorem ipsum dolor sit amet " * 10).encode()
    files = spark.createDataFrame([(1, "/c/a.pdf", text), (2, "/c/b.pdf", text), (3, "/d/a.pdf", text),
                                   (4, "/c/bad.pdf", b"\xff\xfe")], fschema)
    schema = "line_no bigint, path string"
    src, out, ck = scratch + "/src", scratch + "/out", scratch + "/ck"
    sch = spark.createDataFrame([], schema).schema
    _drop(spark, src, "b0", [(0, "/c/a.pdf"), (1, "/c/b.pdf"), (2, "/c/missing.pdf")], schema)
    jobs.stream_build_from_manifest(jobs.table_stream(spark, src, "*", sch), files, out, ck).awaitTermination()
    assert {r.doc_id for r in jobs.manifest_index(spark, out).collect()} == {"a.pdf", "b.pdf"}
    _drop(spark, src, "b1", [(3, " /d/a.pdf\r"), (4, "/c/bad.pdf")], schema)
    jobs.stream_build_from_manifest(jobs.table_stream(spark, src, "*", sch), files, out, ck).awaitTermination()
    assert {r.doc_id for r in jobs.manifest_index(spark, out).collect()} == {"b.pdf"}
    rep = jobs.manifest_reports(spark, out)
    assert [r.path for r in rep["missing"].collect()] == ["/c/missing.pdf"]
    assert [r.path for r in rep["errors"].collect()] == ["/c/bad.pdf"]
    assert [r.doc_id for r in rep["rejected"].collect()] == ["a.pdf"]


def test_a_table_is_streamed_whole_from_one_file_or_many(spark, scratch):
    rows = spark.range(6).withColumnRenamed("id", "line_no")
    rows.repartition(3).write.parquet(f"{scratch}/many.parquet")
    rows.coalesce(1).write.parquet(f"{scratch}/parts")
    shutil.copy(glob.glob(f"{scratch}/parts/*.parquet")[0], f"{scratch}/one.parquet")
    for name in ("many", "one"):
        sink = jobs.stored_table_stream(spark, scratch, name).writeStream.format("parquet").trigger(availableNow=True)
        sink.option("checkpointLocation", f"{scratch}/ck-{name}").start(f"{scratch}/out-{name}").awaitTermination()
        assert sorted(r.line_no for r in spark.read.parquet(f"{scratch}/out-{name}").collect()) == list(range(6))
