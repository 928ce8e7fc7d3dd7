"""Index repair and manifest sync, refused jobs, stored reports, and search with a trained model."""

import pytest

from passage_engine.operators.embedding import BatchEmbedder, HashingEmbedder, TokenVectorEmbedder
from passage_engine.plans.build import ChunkParams, build_index_from_manifest
from passage_engine.plans.maintain import seed_index, try_jobs
from passage_engine.plans.search import semantic_search
from passage_engine.sources.files import load_files, read_file_store, utf8_extractor
from passage_engine.sources.index_store import INDEX_SCHEMA, IndexMeta, read_index_rows, read_meta, store_rows
from passage_engine.sources.manifest import read_manifest

TEXT = "red green blue and a few more words to make a chunk long enough. "
EXTRACTIONS = "extract_id long, path string, text string, n_pages int, extracted_at timestamp"
LOG = "query_id long, query_text string, k_arg string, index_dir string, asked_at timestamp"


def test_refused_jobs_name_what_differs_and_change_nothing(spark, scratch):
    rows = spark.createDataFrame([("a.pdf", 0, TEXT, [1.0] * 64, 0)], INDEX_SCHEMA)
    texts = spark.createDataFrame([(1, "/c/b.pdf", TEXT, 1, None)], EXTRACTIONS)
    log = spark.createDataFrame([(1, "red", "1", "/i", None)], LOG)
    cases = [(("Cosine", 64, "hashing"), []), (("dot", 32, None), ["metric", "dimension", "model"]), ((None, None, "Hashing"), ["metric", "dimension", "model"])]
    for i, (stored, names) in enumerate(cases):
        path = f"{scratch}/i{i}"
        store_rows(rows, path, IndexMeta(*stored, 8))
        meta = read_meta(spark, path)
        found = try_jobs(spark, path, texts, log, HashingEmbedder(64, "hashing"))
        assert found == [("search", not names, names, 1), ("append", not names, names, 1 if names else 2)]
        assert read_meta(spark, path) == meta and read_index_rows(spark, path).count() == found[1][3]


@pytest.mark.parametrize("word", ["fail", "none", "few", "fine"])
def test_batches_do_not_change_vectors(spark, word):
    class Unsteady(BatchEmbedder):
        """A made-up model: batches with "fail" fail, those with "none" come back all empty, those with "few" too short."""

        def ask(self, texts):
            if len(texts) > 1 and "fail" in texts:
                return None
            if len(texts) > 1 and "none" in texts:
                return [[] for _ in texts]
            return [[float(len(t)), 1.0] for t in texts][: 1 if "few" in texts else None]

    df = spark.createDataFrame([("a",), ("bb",), (word,)], "text string").coalesce(1)
    assert {r.text: r.vec for r in Unsteady().embed(df, batch_size=3).collect()} == {t: [float(len(t)), 1.0] for t in ("a", "bb", word)}


def test_search_with_token_vectors(spark, scratch):
    vectors = [("red", [1.0, 0.0]), ("green", [0.0, 1.0]), ("blue", [1.0, 1.0]), ("blue", [5.0, 1.0]), ("few", [0.0, 0.0])]
    model = TokenVectorEmbedder(spark.createDataFrame(vectors, "token string, vec array<float>"), 2)
    filler = " nothing known" * 5
    texts = spark.createDataFrame([(1, "/c/a.pdf", "Red red, GREEN." + filler, 1, None), (2, "/c/b.pdf", "green" + filler, 1, None),
                                   (3, "/c/c.pdf", "blue few" + filler, 1, None)], EXTRACTIONS)
    log = spark.createDataFrame([(1, "green", "5", "/i", None), (2, "unheard", "5", "/i", None), (3, "red", "1", "/i", None)], LOG)
    hits, reports = semantic_search(texts, log, model, scratch + "/i")
    got = {(r.query_id, r["rank"]): (r.doc_id, r.score) for r in hits.collect()}
    assert got == {(1, 1): ("b.pdf", 1.0), (1, 2): ("a.pdf", pytest.approx(0.5 + 0.5 / 5 ** 0.5)), (3, 1): ("a.pdf", pytest.approx(0.5 + 1 / 5 ** 0.5))}
    assert [r.doc_id for r in reports["empty_chunks"].collect()] == ["c.pdf"]
    assert [r.query_id for r in reports["empty_queries"].collect()] == [2]


def test_build_from_files_reports_what_it_left_out(spark, scratch):
    import os
    os.makedirs(scratch + "/pdf/folder.pdf")
    for name, content in (("a.pdf", TEXT.encode()), ("twice.pdf", TEXT.encode()), ("bad.pdf", b"\xff\xfe")):
        with open(f"{scratch}/pdf/{name}", "wb") as f:
            f.write(content)
    names = ["a.pdf", "twice.pdf", "twice.pdf", "missing.pdf", "bad.pdf", "folder.pdf"]
    with open(scratch + "/manifest.txt", "w") as f:
        f.write("\n".join(f"{scratch}/pdf/{n}" for n in names) + "\n\n")
    lines = read_manifest(spark, scratch + "/manifest.txt")
    store = read_file_store(spark, lines)
    assert load_files(lines, store).count() == len(names)
    for extractor in ("utf8", utf8_extractor):
        out = build_index_from_manifest(lines, store, scratch + "/i", ChunkParams(), extractor=extractor)
        assert {r.doc_id for r in out.rows.collect()} == {"a.pdf"}
        assert [r.path.rpartition("/")[2] for r in out.missing.collect()] == ["missing.pdf"]
        errors = {r.path.rpartition("/")[2]: r.error for r in out.errors.collect()}
        assert set(errors) == {"bad.pdf", "folder.pdf"} and errors["folder.pdf"].startswith("unreadable")
        assert [r.doc_id for r in out.rejected.collect()] == ["twice.pdf"]
