"""Chunk spans, normalising and filtering on small hand-made documents."""

import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from passage_engine.functions.chunking import SLICE_BYTES, cut_in_slices, piece_spans
from passage_engine.operators.chunking import chunk_documents, chunk_stats, chunk_table, normalize_text


def spans(spark, text, window=1400, overlap=200, tail="stop"):
    df = spark.createDataFrame([("d", text)], "doc_id string, text string")
    rows = chunk_documents(df, ["doc_id"], window=window, overlap=overlap, tail=tail).orderBy("raw_pos").collect()
    return [(r.start, len(r.text)) for r in rows]


def counts(spark, text, window=1400, overlap=200, tail="slide"):
    df = spark.createDataFrame([("d", text)], "doc_id string, text string")
    r = chunk_stats(df, ["doc_id"], window=window, overlap=overlap, tail=tail).collect()[0]
    return r.raw_chunks, r.kept_chunks


@pytest.mark.parametrize("text,w,o,expected,slide", [
    ("a" * 10000, 1600, 240, [(i * 1360, 1600) for i in range(7)] + [(9520, 480)], (248, 209)),
    ("a" * 3000, 1400, 200, [(0, 1400), (1200, 1400), (2400, 600)], (203, 164)),
    ("a" * 840 + "." + "b" * 1159, 1400, 200, [(0, 841), (641, 1359)], (202, 163)),
    ("a" * 839 + "." + "b" * 1160, 1400, 200, [(0, 1400), (1200, 800)], (202, 163)),
    ("a" * 900 + "." + "b" * 99, 1400, 200, [(0, 901), (701, 299)], (202, 163)),
    ("a" * 100, 1400, 200, [(0, 100)], (100, 61)),
    ("a" * 40, 1400, 200, [(0, 40)], (40, 1)),
    ("a" * 39, 1400, 200, [(0, 39)], (39, 0)),
    ("     ", 1400, 200, [], (0, 0)),
])
def test_span_table(spark, text, w, o, expected, slide):
    assert spans(spark, text, w, o) == expected
    assert counts(spark, text, w, o, "slide") == slide


def test_null_and_whitespace(spark):
    df = spark.createDataFrame([(1, None), (2, " a\t\n b "), (3, "x y")], "doc_id int, text string")
    out = {r.doc_id: r.text for r in normalize_text(df).collect()}
    assert out == {1: None, 2: "a b", 3: "x y"}
    assert chunk_table(df.filter("doc_id = 1"), ["doc_id"]).count() == 0


def test_emoji_on_boundary_stays_whole(spark):
    text = "a" * 1399 + "\U0001F600" + "b" * 100
    got = spans(spark, text)
    assert got[0] == (0, 1400)
    df = spark.createDataFrame([("d", text)], "doc_id string, text string")
    first = chunk_documents(df, ["doc_id"]).orderBy("raw_pos").first().text
    assert first.endswith("\U0001F600")


@settings(max_examples=15, deadline=None)
@given(st.text(alphabet="ab. \n", min_size=0, max_size=400), st.integers(20, 120), st.integers(0, 19))
def test_stop_is_prefix_of_slide_and_covers_text(spark, text, w, o):
    stop = spans(spark, text, w, o, "stop")
    slide = spans(spark, text, w, o, "slide")
    assert slide[:len(stop)] == stop
    assert all(length <= w for _, length in stop)
    norm = " ".join(text.split())
    if norm:
        assert stop[-1][0] + stop[-1][1] == len(norm)
        covered = set()
        for s, n in stop:
            covered.update(range(s, s + n))
        assert covered == set(range(len(norm)))


def test_numbering_has_no_gaps(spark):
    df = spark.createDataFrame([("d", ("word " * 50 + ". ") * 40)], "doc_id string, text string")
    ids = [r.chunk_id for r in chunk_table(df, ["doc_id"]).orderBy("raw_pos").collect()]
    assert ids == list(range(len(ids)))
    assert F is not None


@pytest.mark.parametrize("tail", ["stop", "slide"])
def test_time_grows_with_the_length_of_a_text(spark, tail):
    """Ten times the text may take at most twelve times as long."""
    sentence = "Made up für this test, with a stop somewhere near its end. "

    def seconds(n):
        text = sentence * (n // len(sentence))
        begun = time.perf_counter()
        piece_spans(text, 1400, 200, tail)
        return time.perf_counter() - begun

    seconds(5_000_000)
    assert min(seconds(50_000_000) for _ in range(3)) <= 12 * max(seconds(5_000_000) for _ in range(5))


def test_a_long_text_is_cut_in_one_task(spark):
    df = spark.createDataFrame([("d", 12_000_000)], "doc_id string, n int").selectExpr("doc_id", "repeat('Made up. ', n div 9) as text")
    last = chunk_documents(df, ["doc_id"]).orderBy("start", ascending=False).first()
    assert last.start + len(last.text) == 12_000_000 // 9 * 9 - 1


def test_pieces_of_a_large_batch_are_handed_on_in_slices():
    texts = ["ab. " * (SLICE_BYTES // 12), None, "", "é" * SLICE_BYTES, "short. text"] * 3
    arrays = list(cut_in_slices(iter([pa.array(texts), pa.array([], pa.string())]), 1400, 200, "stop"))
    held = [sum(len(p["text"].encode()) for pieces in a.to_pylist() for p in pieces) for a in arrays]
    assert len(arrays) > 5 and max(held) < 3 * SLICE_BYTES
    got = [[(p["start"], p["start"] + len(p["text"])) for p in pieces] for a in arrays for pieces in a.to_pylist()]
    assert got == [piece_spans(t or "", 1400, 200, "stop") for t in texts]
