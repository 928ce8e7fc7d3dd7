"""Searches whose queries do not fit one broadcast give the hits of those that do."""

import random

import pytest

from passage_engine.operators import topk
from passage_engine.operators.search import rank_within


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)

    def vector(i):
        return [0.0] * 4 if i % 17 == 0 else [rng.gauss(0, 1) for _ in range(3 if i % 7 == 0 else 4)]

    rows = spark.createDataFrame([(i % 3, f"d{i % 50}", i, vector(i)) for i in range(300)], "shard int, doc_id string, chunk_id int, vec array<float>")
    queries = spark.createDataFrame([(i, 1 + i % 5, vector(i + 1)) for i in range(40)], "query_id long, k int, qvec array<float>")
    return rows.repartition(3), queries


def _cosine(a, b):
    norms = (sum(x * x for x in a) * sum(x * x for x in b)) ** 0.5
    return (1 + sum(x * y for x, y in zip(a, b)) / norms) / 2 if norms and len(a) == len(b) else None


@pytest.mark.parametrize("size", [1 << 20, 300])
def test_ranked_hits_equal_brute_force(tables, size):
    rows, queries = tables
    want = set()
    stored = rows.collect()
    for q in queries.collect():
        scored = [(-s, r.doc_id, r.chunk_id) for r in stored if (s := _cosine(q.qvec, r.vec)) is not None]
        want |= {(q.query_id, i + 1, d, c) for i, (_, d, c) in enumerate(sorted(scored)[:q.k])}
    found = rank_within(topk.top_candidates(queries, rows, max_broadcast_bytes=size), ["query_id"], 5, 5).where("rank <= k")
    assert {(r.query_id, r["rank"], r.doc_id, r.chunk_id) for r in found.collect()} == want
    of_shards = rank_within(topk.top_candidates(queries, rows, max_broadcast_bytes=size, group_col="shard"), ["query_id", "shard"], 1, 1)
    best = {}
    for q in queries.collect():
        for r in stored:
            if (s := _cosine(q.qvec, r.vec)) is not None:
                best[q.query_id, r.shard] = min(best.get((q.query_id, r.shard), (9,)), (-s, r.doc_id, r.chunk_id))
    assert {(r.query_id, r.shard): (r.doc_id, r.chunk_id) for r in of_shards.collect()} == {k: v[1:] for k, v in best.items()}
