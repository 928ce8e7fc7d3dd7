"""The streaming jobs over tables that are stored as folders of several files.  All rows are made up."""

import datetime as dt
import json

from passage_engine.plans import table_jobs

TEXT = "lorem ipsum dolor sit amet " * 5


def _store(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


def test_records_of_every_file_are_indexed(spark, scratch):
    lines = [(i, 0, json.dumps({"doc_id": f"d{i}", "chunk_id": 0, "text": TEXT, "vec": [1.0, 0.5]})) for i in range(6)]
    _store(spark, scratch, "chunk_records", lines, "line_no long, shard int, line string")
    assert sorted(r.doc_id for r in table_jobs.streamed_records_index(spark, scratch).collect()) == [f"d{i}" for i in range(6)]


def test_manifest_lines_of_every_file_are_indexed(spark, scratch):
    _store(spark, scratch, "manifest_lines", [(i, f"/c/{i}.pdf") for i in range(6)], "line_no long, path string")
    _store(spark, scratch, "pdf_files", [(i, f"/c/{i}.pdf", TEXT.encode()) for i in range(6)], "file_id long, path string, content binary")
    assert sorted(r.doc_id for r in table_jobs.streamed_manifest_build(spark, scratch).collect()) == [f"{i}.pdf" for i in range(6)]


def test_extractions_of_every_file_are_kept(spark, scratch):
    day = dt.datetime(2024, 1, 1)
    rows = [(i, f"/c/{i % 3}.pdf", f"text {i}", 1, day + dt.timedelta(days=i)) for i in range(6)]
    _store(spark, scratch, "extracted_texts", rows, "extract_id long, path string, text string, n_pages int, extracted_at timestamp")
    current = table_jobs.streamed_current_extractions(spark, scratch).collect()
    assert sorted((r.path, r.extract_id, r.n_versions) for r in current) == [(f"/c/{i}.pdf", i + 3, 2) for i in range(3)]
