"""Search by codes and the batch scorer against exhaustive scoring."""

import os

from pyspark.sql import functions as F

from passage_engine.operators import search
from passage_engine.operators.topk import top_candidates
from passage_engine.plans import table_jobs as j


def _exact(queries, rows):
    scored = search.similarity_join(queries, rows, "cosine", query_extra=["k"])
    return search.rank_within(scored, ["query_id"], F.col("k"), 10)


def _keyed(df):
    return sorted((r.query_id, r.rank, round(r.score, 12), r.doc_id, r.chunk_id) for r in df.collect())


def test_recall_at_ten_with_default_probes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    report = j.approx_recall(spark, folder)
    overall = report.filter(F.col("query_id").isNull()).collect()[0]
    assert overall.recall >= 0.9
    per_query = report.filter(F.col("query_id").isNotNull())
    assert per_query.filter(F.col("found") > F.col("exact_hits")).count() == 0


def test_batch_scorer_matches_brute_force_with_ties(spark):
    # Small made-up vectors: exact copies (ties), a zero vector, another length.
    rows = [("a", 0, [1.0, 0.0, 0.0]), ("b", 0, [1.0, 0.0, 0.0]), ("c", 1, [0.0, 1.0, 0.0]),
            ("d", 0, [0.6, 0.8, 0.0]), ("e", 0, [0.0, 0.0, 0.0]), ("f", 2, [1.0, 1.0]),
            ("g", 0, [-1.0, 0.0, 0.0]), ("h", 3, [0.5, 0.5, 0.5])]
    index = spark.createDataFrame([(i % 4, d, c, v) for i, (d, c, v) in enumerate(rows)],
                                  "shard int, doc_id string, chunk_id int, vec array<float>")
    queries = spark.createDataFrame([(1, [1.0, 0.0, 0.0], 2), (2, [0.0, 0.0, 0.0], 3), (3, [1.0, 1.0, 0.0], 1),
                                     (4, [1.0, 1.0], 5), (5, [0.2, 0.9, 0.1], 10)],
                                    "query_id bigint, qvec array<float>, k int")
    for metric in ("cosine", "dot", "l2"):
        brute = search.rank_within(search.similarity_join(queries, index, metric, query_extra=["k"]),
                                   ["query_id"], F.col("k"), 10)
        fast = search.rank_within(top_candidates(queries, index, metric), ["query_id"], F.col("k"), 10)
        assert _keyed(fast) == _keyed(brute), metric
