"""A model is asked once for each text, and searches and builds live with answers that vary."""

import random

from pyspark.sql import functions as F

from passage_engine.operators.embedding import BatchEmbedder, HashingEmbedder
from passage_engine.plans import build, table_jobs
from passage_engine.plans.search import declare_index, search_index
from passage_engine.session import read_table, work_location
from passage_engine.sources.vector_store import VectorStore


def noisy(log, name="noisy"):
    """A made-up model whose vector for a text differs a little from call to call; it notes every text it gets."""

    class Noisy(BatchEmbedder):  # defined here, so that it travels to the workers with its code
        dim, batch_size, model = 3, 4, name

        def ask(self, texts):
            with open(log, "a", encoding="utf-8") as f:
                f.writelines(t + "\n" for t in texts)
            return [[len(t) + random.random() / 10, 1.0, random.random() / 10] for t in texts]

        def asked(self):
            with open(log, encoding="utf-8") as f:
                return sorted(f.read().splitlines())

    return Noisy()


def test_a_search_with_varying_vectors_answers_every_query(spark, tmp_path):
    model = noisy(str(tmp_path / "asked"))
    rows = spark.createDataFrame([(f"d{i}", 0, "made up", [float(i), 1.0, 0.0], i % 2) for i in range(40)],
                                 "doc_id string, chunk_id int, text string, vec array<float>, shard int")
    texts = ["query" + "x" * (i % 18) for i in range(20)]
    log = spark.createDataFrame([(i, t, "3", "/i", None) for i, t in enumerate(texts)],
                                "query_id long, query_text string, k_arg string, index_dir string, asked_at timestamp")
    hits = search_index(declare_index(rows, dimension=3, model="noisy"), log, embedder=model).collect()
    assert {r.query_id for r in hits} == set(range(20)) and len(hits) == 60
    assert model.asked() == sorted(set(texts))


def test_texts_are_embedded_once_and_for_good(spark, tmp_path):
    model, store = noisy(str(tmp_path / "asked")), VectorStore(work_location(spark, "vectors"))
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, None)], "id int, text string")
    one = {r.id: r.vec for r in store.embed(first, model).collect()}
    again = first.unionByName(spark.createDataFrame([(5, "c"), (6, "A")], "id int, text string"))
    two = {r.id: r.vec for r in store.embed(again, model).collect()}
    assert one[1] == one[3] and two == one | {5: two[5], 6: two[6]}
    assert model.asked() == ["", "A", "a", "b", "c"] and store.calls == [(3, 0), (2, 3)]
    other = noisy(str(tmp_path / "other"), "noisy/2")
    assert len(store.embed(first, other).collect()) == 4 and other.asked() == ["", "a", "b"]


def test_a_second_build_sends_new_texts_only(spark, data_dir, tmp_path):
    texts = read_table(spark, f"{data_dir}/sf0.001", "extracted_texts")
    path, model = work_location(spark, "index"), noisy(str(tmp_path / "asked"))
    result = build.rebuild_with_stored_vectors(texts.limit(3), texts, path, work_location(spark, "vectors"), build.ChunkParams(embedder=model))
    calls = result.calls.orderBy("build").collect()
    assert len(model.asked()) == len(set(model.asked())) == calls[0].texts_sent + calls[1].texts_sent
    assert calls[1].texts_reused > 0
    assert result.rows.groupBy("text").agg(F.count_distinct("vec").alias("n")).filter("n > 1").count() == 0


def test_stored_vectors_leave_the_index_as_it_is(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = table_jobs.rebuild_reusing_vectors(spark, folder)
    want = table_jobs.build_from_texts(spark, folder)
    assert sorted(map(repr, got.drop("reused").collect())) == sorted(map(repr, want.select(*got.drop("reused").columns).collect()))
    assert {r.reused for r in got.select("reused").distinct().collect()} == {True, False}
    assert HashingEmbedder().repeatable
