"""Shard routing, the hashing embedder, vector scaling and the three scores."""

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from passage_engine.functions.hashing import java_string_hash
from passage_engine.operators.embedding import SLICE_ROWS, HashingEmbedder, dense_in_slices
from passage_engine.operators.records import assign_shard, normalize_vectors
from passage_engine.operators.search import shard_candidates, shard_top_k, similarity_join, top_k_hits


@pytest.mark.parametrize("doc_id,h,s8,s3", [
    ("a", 97, 1, 1), ("a.pdf", 91062757, 5, 1), ("é.pdf", 216661613, 5, 2),
    ("polygenelubricants", -2147483648, 0, 2),
])
def test_shard_hash(spark, doc_id, h, s8, s3):
    df = spark.createDataFrame([(doc_id,)], "doc_id string")
    assert df.select(java_string_hash("doc_id")).first()[0] == h
    assert assign_shard(df, 8).first().shard == s8
    assert assign_shard(df, 3).first().shard == s3


def test_hash_of_surrogate_pair_matches_jvm(spark):
    s = "x\U0001F600"
    units = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    h = h - (1 << 32) if h >= 1 << 31 else h
    assert spark.createDataFrame([(s,)], "d string").select(java_string_hash("d")).first()[0] == h


def test_hashing_embedder_cat(spark):
    df = spark.createDataFrame([("cat",), ("",), ("Cat cat",)], "text string")
    rows = HashingEmbedder(64).embed(df).collect()
    assert rows[0].vec[4] == -1.0 and sum(abs(x) for x in rows[0].vec) == 1.0
    assert rows[1].vec == [0.0] * 64
    assert rows[2].vec[4] == -2.0


def test_normalize_vectors(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],)], "vec array<float>")
    out = [r.vec for r in normalize_vectors(df, "cosine").collect()]
    assert out[0] == pytest.approx([0.6, 0.8]) and out[1] == [0.0, 0.0]
    assert [r.vec for r in normalize_vectors(df, "DOT").collect()][0] == [3.0, 4.0]
    with pytest.raises(ValueError):
        normalize_vectors(df, "manhattan")


INDEX = [("a", 0, 0, [1.0, 0.0]), ("b", 0, 1, [3.0, 4.0]), ("c", 0, 0, [0.0, 1.0]), ("d", 0, 1, [-2.0, 0.0]),
         ("e", 0, 0, [0.0, 0.0]), ("f", 0, 2, [1.0, 0.0, 0.0])]


@pytest.mark.parametrize("metric,scores,top3", [
    ("cosine", {"a": 1, "b": 0.8, "c": 0.5, "d": 0}, ["a", "b", "c"]),
    ("dot", {"a": 1, "b": 2, "c": 0.5, "d": 0, "e": 0.5}, ["b", "a", "c"]),
    ("l2", {"a": 1, "b": 1 / 21, "c": 1 / 3, "d": 0.1, "e": 0.5}, ["a", "e", "c"]),
])
def test_scores_and_top_k(spark, metric, scores, top3):
    index = spark.createDataFrame(INDEX, "doc_id string, chunk_id int, shard int, vec array<float>")
    q = spark.createDataFrame([(1, [1.0, 0.0], 3)], "query_id bigint, qvec array<float>, k int")
    scored = similarity_join(q, index, metric, query_extra=["k"])
    got = {r.doc_id: r.score for r in scored.collect()}
    assert set(got) == set(scores)
    for d, v in scores.items():
        assert math.isclose(got[d], v, abs_tol=1e-6)
    ranked = top_k_hits(scored, "k", k_bound=3).orderBy("rank").collect()
    assert [r.doc_id for r in ranked] == top3
    per_shard = shard_top_k(scored, "k", k_bound=3)
    assert per_shard.groupBy("shard").count().agg(F.max("count")).first()[0] <= 3


@pytest.mark.parametrize("k,kept", [(1, 3), (10, 30), (85, 255), (86, 256), (300, 300)])
def test_shard_candidate_counts(spark, k, kept):
    assert spark.range(1).select(shard_candidates(F.lit(k))).first()[0] == kept


def test_vectors_of_a_large_batch_are_handed_on_in_slices():
    codes = [[1, -2, 1], [], None, [-3]] * SLICE_ROWS
    arrays = list(dense_in_slices(iter([pa.array(codes, pa.list_(pa.int32())), pa.array([], pa.list_(pa.int32()))]), 3))
    assert max(map(len, arrays)) == SLICE_ROWS
    assert [v for a in arrays for v in a.to_pylist()] == [[2, -1, 0], [0, 0, 0], [0, 0, 0], [0, 0, -1]] * SLICE_ROWS
