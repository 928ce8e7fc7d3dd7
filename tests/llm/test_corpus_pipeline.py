"""Stages of the document pipeline on small made-up tables with nulls, blanks and repeated rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, new_text int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents and one benchmark passage; the documents have a column that a stage uses inside, too."""
    rng = random.Random(9)

    def prose(n):
        return [rng.choice("mnopqr") + rng.choice("aeiou") + str(rng.randrange(90)) for _ in range(n)]

    passage, leak, base = prose(80), prose(20), prose(200)
    texts = [None, "", " \t", " ".join(base), " ".join(base[:-1] + ["other"]), " ".join(prose(90) + passage), " ".join(passage + prose(90)),
             " ".join(prose(60) + leak + prose(60)), " ".join(leak), " ".join(prose(70))]
    rows = [(i, t, "en", "made up", len(t or ""), 7) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, " ".join(leak))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return rows, folder, len(leak), len(passage)


def test_each_row_stays_one_row(spark, tables):
    rows, folder, leak, passage = tables
    docs = spark.createDataFrame(rows + [rows[0], rows[7], rows[9]], SCHEMA)
    stages = dict(corpus_pipeline.STAGES)

    def run(name, df):
        out = stages[name](spark, df, folder)
        assert out.columns == df.columns
        return sorted((tuple(r) for r in out.collect()), key=repr)

    given = sorted(map(tuple, docs.collect()), key=repr)
    assert run("near_duplicates", docs) == [r for r in given if r[0] != 4]
    cut = run("decontamination", docs)
    assert [r[0] for r in cut] == [r[0] for r in given if r[0] != 8]
    assert all(len(r[1].split()) == 120 and r[4] == len(r[1]) for r in cut if r[0] == 7)
    assert [r for r in cut if r[0] != 7] == [r for r in given if r[0] not in (7, 8)]
    once = run("repeated_passages", spark.createDataFrame(rows, SCHEMA))
    assert {r[0]: len(r[1].split()) for r in once if r[0] in (5, 6)} == {5: 90 + passage, 6: 90}
    assert [r for r in once if r[0] in (0, 1, 2, 9)] == [r for r in sorted(rows, key=repr) if r[0] in (0, 1, 2, 9)]


@pytest.mark.parametrize("name", ["near_duplicates", "repeated_passages", "decontamination"])
def test_an_empty_table_stays_empty(spark, tables, name):
    empty = spark.createDataFrame([], SCHEMA)
    assert dict(corpus_pipeline.STAGES)[name](spark, empty, tables[1]).collect() == []
