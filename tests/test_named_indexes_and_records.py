"""Requests that name their index, records written and read back, and chunking with another window."""

import pytest

from passage_engine.operators.chunking import chunk_documents
from passage_engine.operators.embedding import HashingEmbedder
from passage_engine.plans.maintain import records_round_trip
from passage_engine.plans.search import search_named_indexes

ROWS = "doc_id string, chunk_id int, text string, vec array<float>, shard int"


def test_each_request_searches_the_index_it_names(spark):
    texts = {"/a": "red green blue", "/b": "one two three", "/c": "x y z"}
    log = spark.createDataFrame([(1, "red green", "2", "/a", None), (2, "two", "1", "/b", None), (3, "x", "1", "/c", None), (4, "x", "1", "/none", None),
                                 (5, "x", "1", "/d", None), (6, " ", "1", "/a", None), (7, "x", "1", "/e", None)],
                                "query_id long, query_text string, k_arg string, index_dir string, asked_at timestamp")
    metas = spark.createDataFrame([("/a", "Cosine", 64, "hashing"), ("/b", "L2", 64, "hashing"), ("/c", "hamming", 64, "hashing"),
                                   ("/d", "dot", 32, None), ("/e", "dot", 64, None)], "index_dir string, metric string, dim int, model string")

    def rows_of(name):
        one = spark.createDataFrame([(f"{name}.pdf", 0, texts[name], 0)], "doc_id string, chunk_id int, text string, shard int")
        return HashingEmbedder(64).embed(one, "text", "vec")

    got = {(r.query_id, r["rank"], r.doc_id, r.error) for r in search_named_indexes(log, metas, rows_of).collect()}
    assert got == {(1, 1, "/a.pdf", None), (2, 1, "/b.pdf", None), (3, 0, None, "metric"), (4, 0, None, "meta"), (5, 0, None, "dimension"), (7, 0, None, "model")}


def test_records_come_back_character_for_character(spark, scratch):
    good = [("a\"\\.pdf", 0, " line\nbreak\r \x01 é😀\t ", [0.1, -2.5], 0), ("A", 1, "", [1e-30], 3), ("A", 1, "", [1e-30], 3)]
    bad = [("b", 0, "text", [], 0), ("b", 1, "text", [float("nan")], 0), ("b", 2, "text", [1.0, None], 0), ("b", 3, "text", [float("inf")], 0)]
    back = records_round_trip(spark.createDataFrame(good + bad, ROWS), scratch + "/lines", scratch + "/bad")
    want = spark.createDataFrame(good, ROWS).drop("shard")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))
    assert spark.read.parquet(scratch + "/bad").where("reason is not null").count() == len(bad)


def test_another_window_and_its_limits(spark):
    docs = spark.createDataFrame([(1, "x" * 10_000), (2, None)], "extract_id long, text string")
    pieces = chunk_documents(docs, ["extract_id"], window=1600, overlap=240).collect()
    assert len(pieces) == 8 and max((p.start, len(p.text)) for p in pieces) == (9520, 480)
    for overlap in (1600, 1700, -1):
        with pytest.raises(ValueError):
            chunk_documents(docs, ["extract_id"], window=1600, overlap=overlap)
