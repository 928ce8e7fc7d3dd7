"""Build, reload, search, append, overwrite, upsert and resume on a stored index."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from passage_engine.plans.build import ChunkParams, build_index_from_documents, build_index_from_texts
from passage_engine.plans.maintain import BuildStopped, append_documents, build_index_resumable, upsert_documents
from passage_engine.plans.search import search_index
from passage_engine.sources.index_store import INDEX_SCHEMA, IndexMismatch, read_index, read_index_rows, replace_shards, write_index

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma".split()


def _text(i, n=60):
    return " ".join(WORDS[(i * 7 + j * (i + 3)) % len(WORDS)] + str(j % (i + 2)) for j in range(n)) + "."


def _docs(spark, n=12):
    return spark.createDataFrame([(f"doc{i}.pdf", _text(i)) for i in range(n)], "doc_id string, text string")


def _extractions(spark, rows):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, p, t, 1, t0 + dt.timedelta(seconds=s)) for i, (p, t, s) in enumerate(rows)],
                                 "extract_id bigint, path string, text string, n_pages int, extracted_at timestamp")


def _log(spark, texts):
    return spark.createDataFrame([(i, t, "3", "/indexes/main") for i, t in enumerate(texts)],
                                 "query_id bigint, query_text string, k_arg string, index_dir string")


def test_one_and_eight_shards_give_same_hits(spark, scratch):
    docs = _docs(spark)
    hits = []
    for shards in (1, 8):
        path = f"{scratch}/idx{shards}"
        build_index_from_documents(docs, path, ChunkParams(shards=shards))
        idx = read_index(spark, path)
        assert idx.meta.shards == shards and idx.meta.dimension == 64
        log = _log(spark, [_text(3), _text(5)]).withColumn("asked_at", F.current_timestamp())
        hits.append(sorted((r.query_id, r.rank, r.doc_id, r.chunk_id) for r in search_index(idx, log).collect()))
    assert hits[0] == hits[1]
    assert hits[0][0][2] == "doc3.pdf"


def test_self_match_scores_one(spark, scratch):
    build_index_from_documents(_docs(spark, 3), scratch + "/i", ChunkParams(shards=2))
    log = _log(spark, [_text(1)]).withColumn("asked_at", F.current_timestamp())
    top = search_index(read_index(spark, scratch + "/i"), log).orderBy("rank").first()
    assert top.doc_id == "doc1.pdf" and top.score == pytest.approx(1.0)


def test_append_overwrite_and_mismatch(spark, scratch):
    path = scratch + "/idx"
    first = _extractions(spark, [("/c/a.pdf", _text(1), 0), ("/c/b.pdf", _text(2), 0)])
    n1 = build_index_from_texts(first, path).rows.count()
    more = _extractions(spark, [("/c/c.pdf", _text(3), 0)])
    n2 = append_documents(more, path).count()
    assert n2 > n1
    with pytest.raises(IndexMismatch):
        append_documents(more, path, ChunkParams(metric="dot"))
    assert read_index(spark, path).rows.count() == n2
    again = build_index_from_texts(more, path, ChunkParams(shards=1), mode="overwrite").rows
    assert {r.doc_id for r in again.collect()} == {"c.pdf"} and {r.shard for r in again.collect()} == {0}


def test_latest_extraction_and_duplicate_ids(spark, scratch):
    rows = [("/c/a.pdf", _text(1), 5), ("/c/a.pdf", _text(2), 9), ("/c/a.pdf", _text(3), 1),
            ("/c/x/b.pdf", _text(4), 0), ("/c/y/b.pdf", _text(5), 0), ("/c/e.pdf", "   ", 0)]
    out = build_index_from_texts(_extractions(spark, rows), scratch + "/i")
    ids = {r.doc_id for r in out.rows.collect()}
    assert ids == {"a.pdf"}
    assert [r.doc_id for r in out.rejected.collect()] == ["b.pdf"]
    first = out.rows.filter("chunk_id = 0").first().text
    assert first.startswith(_text(2)[:30])


def test_upsert_replaces_and_is_idempotent(spark, scratch):
    path = scratch + "/idx"
    build_index_from_texts(_extractions(spark, [(f"/c/d{i}.pdf", _text(i), 0) for i in range(6)]), path)
    change = _extractions(spark, [("/c/d1.pdf", _text(9), 0), ("/c/d2.pdf", "", 0), ("/c/new.pdf", _text(7), 0)])
    rows, rep = upsert_documents(change, path)
    once = sorted((r.doc_id, r.chunk_id, r.text) for r in rows.collect())
    assert (rep.replaced, rep.added, rep.emptied) == (1, 1, 1)
    assert "d2.pdf" not in {d for d, _, _ in once} and "new.pdf" in {d for d, _, _ in once}
    rows2, _ = upsert_documents(change, path)
    assert sorted((r.doc_id, r.chunk_id, r.text) for r in rows2.collect()) == once


def test_resumed_build_equals_one_run(spark, scratch):
    ext = _extractions(spark, [(f"/c/d{i}.pdf", _text(i), 0) for i in range(10)])
    whole = sorted(map(tuple, build_index_from_texts(ext, scratch + "/once").rows.collect()))
    work, path = scratch + "/work", scratch + "/resumed"
    for stop in (2, 0, 3):
        with pytest.raises(BuildStopped):
            build_index_resumable(ext, path, units=6, work_dir=work, stop_after_units=stop)
    resumed = sorted(map(tuple, build_index_resumable(ext, path, units=6, work_dir=work).collect()))
    assert resumed == whole


class _FailingEmbedder:
    """Stands in for a model whose server goes away while an index is being written."""

    model, dim = "failing", 64

    def embed(self, df, text_col="text", vec_col="vec", batch_size=None):
        return df.withColumn(vec_col, F.raise_error(F.lit("the model is gone")).cast("array<float>"))


def test_failed_overwrite_leaves_the_old_index(spark, scratch):
    path = scratch + "/idx"
    build_index_from_documents(_docs(spark), path, ChunkParams(shards=2))
    before, meta = sorted(map(tuple, read_index(spark, path).rows.collect())), read_index(spark, path).meta
    with pytest.raises(Exception, match="the model is gone"):
        build_index_from_documents(_docs(spark, 3), path, ChunkParams(shards=4, embedder=_FailingEmbedder()))
    after = read_index(spark, path)
    assert after.meta == meta and sorted(map(tuple, after.rows.collect())) == before


def test_restartable_build_takes_up_new_input(spark, scratch):
    path = scratch + "/idx"
    for name in ("a", "b"):
        rows = build_index_resumable(_extractions(spark, [(f"/c/{name}.pdf", _text(3), 0)]), path, units=2, work_dir=scratch + "/work")
        assert {r.doc_id for r in rows.collect()} == {f"{name}.pdf"}


def test_upsert_rejects_an_id_of_two_paths(spark, scratch):
    path = scratch + "/idx"
    build_index_from_texts(_extractions(spark, [("/c/b.pdf", _text(1), 0), ("/c/a.pdf", _text(2), 0)]), path)
    before = sorted(map(tuple, read_index(spark, path).rows.collect()))
    rows, report = upsert_documents(_extractions(spark, [("/x/b.pdf", _text(5), 0), ("/y/b.pdf", _text(6), 0)]), path)
    assert sorted(map(tuple, rows.collect())) == before and (report.replaced, report.added, report.emptied) == (0, 0, 0)


def test_unreadable_files_are_skipped_only_when_asked_and_named(spark, scratch):
    path = scratch + "/idx"
    build_index_from_documents(_docs(spark), path, ChunkParams(shards=4))
    broken = sorted(glob.glob(f"{path}/data*/shard=*/*.parquet"))[0]
    with open(broken, "wb") as f:
        f.write(b"made up for the test: no Parquet file")
    with pytest.raises(Exception):
        read_index(spark, path).rows.collect()
    index = read_index(spark, path, skip_corrupt=True)
    assert 0 < len(index.rows.collect())
    assert [r.path.rpartition("/")[2] for r in index.skipped.collect()] == [broken.rpartition("/")[2]]


def test_shards_are_replaced_together_and_appends_still_count(spark, scratch):
    """Made-up rows: shard 1 gets new ones, shard 2 is emptied, shard 0 stays in its files."""
    def table(*rows):
        return spark.createDataFrame([(d, 0, t, [1.0, 2.0], s) for d, t, s in rows], INDEX_SCHEMA)

    def found():
        return sorted((r.doc_id, r.text, r.shard) for r in read_index_rows(spark, path).collect())

    path = os.path.join(scratch, "replaced")
    write_index(table(("a", "old", 0), ("b", "old", 1), ("c", "old", 2)), path, shards=3)
    kept = {f: os.stat(f).st_mtime for f in glob.glob(f"{path}/data*/shard=0/*.parquet")}
    replace_shards(table(("b", "new", 1), ("d", "new", 1)), path, [1, 2])
    assert found() == [("a", "old", 0), ("b", "new", 1), ("d", "new", 1)]
    write_index(table(("e", "added", 2), ("f", "added", 0)), path, shards=3, mode="append")
    assert found() == [("a", "old", 0), ("b", "new", 1), ("d", "new", 1), ("e", "added", 2), ("f", "added", 0)]
    replace_shards(table(("a", "third", 0)), path, [0, 1])
    assert found() == [("a", "third", 0), ("e", "added", 2)]
    assert kept and kept == {f: os.stat(f).st_mtime for f in kept}
    assert read_index(spark, path, skip_corrupt=True).skipped.count() == 0
