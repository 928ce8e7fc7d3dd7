"""The k best rows of each query, when the queries fill many blocks and many rows tie."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from passage_engine.operators import best_rows

ROWS, QUERIES = 900, 300


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    # A third of the rows are copies of one vector; some are zero or of another length.
    same = [rng.gauss(0, 1) for _ in range(6)]
    vectors = [same if i % 3 == 0 else [0.0] * 6 if i % 50 == 1 else [rng.gauss(0, 1) for _ in range(5 if i % 40 == 2 else 6)] for i in range(ROWS)]
    rows = spark.createDataFrame([(i % 4, f"d{i % 37}", i, v) for i, v in enumerate(vectors)], "shard int, doc_id string, chunk_id int, vec array<float>")
    queries = spark.createDataFrame([(i, [1, 3, 40][i % 3], [float(x) for x in same] if i % 5 == 0 else [rng.gauss(0, 1) for _ in range(6)])
                                     for i in range(QUERIES)], "_key long, k int, qvec array<float>")
    return rows.repartition(3).cache(), queries.cache()


def _wanted(rows, queries, metric, group, decimals):
    out = set()
    for q in queries:
        found = {}
        a = np.array(q.qvec)
        for r in rows:
            b = np.array(r.vec)
            if len(a) != len(b) or metric == "cosine" and not b.any():
                continue
            acc = 0.0
            for x, y in zip(a, b):
                acc += (y - x) ** 2 if metric == "l2" else x * y
            norm = lambda v: np.sqrt(np.add.accumulate(v * v)[-1])
            score = 1 / (1 + acc) if metric == "l2" else max(0.0, (1 + acc) / 2) if metric == "dot" else (1 + acc / (norm(b) * norm(a))) / 2
            found.setdefault(r.shard if group else None, []).append((-round(score, decimals) if decimals else -score, r.doc_id, r.chunk_id))
        out |= {(q["_key"], g, i + 1, *hit[1:]) for g, hits in found.items() for i, hit in enumerate(sorted(hits)[:q.k])}
    return out


@pytest.mark.parametrize("metric, group, decimals, block", [("cosine", None, None, 4096), ("cosine", "shard", None, 50), ("cosine", None, 2, 50),
                                                            ("dot", None, None, 7), ("l2", None, None, 50)])
def test_best_rows_equal_brute_force(tables, metric, group, decimals, block):
    rows, queries = tables
    hits, stored = best_rows.nearest_rows(queries, rows, metric, ["doc_id", "chunk_id"], group, decimals, block_queries=block)
    found = hits.join(stored, "row").withColumn("_g", F.col(group) if group else F.lit(None)).collect()
    assert {(r["_key"], r["_g"], r["rank"], r.doc_id, r.chunk_id) for r in found} == _wanted(rows.collect(), queries.collect(), metric, group, decimals)


def test_no_more_rows_are_held_than_asked_for():
    best = best_rows.Best(np.full(20, 3))
    rng = np.random.default_rng(1)
    for first in range(0, 5000, 50):
        query, row = np.divmod(np.arange(20 * 50), 50)
        best.add(query, first + row, np.round(rng.random(1000), 1))
        best.settle()
        assert len(best.held[0]) == 60
    assert (best.least == 1.0).all()


def test_scores_are_rounded_like_in_spark(spark):
    scores = [0.1234565, 0.9999995, 0.5, 0.12345649999, 0.0000005, 1.2345675, 0.7071065]
    want = [r[0] for r in spark.createDataFrame([(s,) for s in scores], "s double").select(F.round("s", 6)).collect()]
    assert best_rows.rounded(np.array(scores), 6).tolist() == pytest.approx(want, abs=1e-12)
