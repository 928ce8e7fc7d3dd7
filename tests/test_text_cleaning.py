"""Line cleaning before chunking."""

from passage_engine.operators.documents import clean_documents, drop_boilerplate_lines, drop_repeated_lines


def _doc(spark, text):
    return spark.createDataFrame([(1, text)], "extract_id int, text string")


LINES = ["Header", "alpha", "Header", "twice", "", "twice", "  Header  ", "see https://example.com/x",
         "COPYRIGHT 2020", "DOI : 10.1/x", "omega"]


def test_both_rules(spark):
    out = clean_documents(_doc(spark, "\n".join(LINES))).first().text
    assert out == "alpha\ntwice\ntwice\nomega"


def test_repeats_only(spark):
    out = drop_repeated_lines(_doc(spark, "\n".join(LINES))).first().text
    assert out.split("\n") == ["alpha", "twice", "twice", "see https://example.com/x", "COPYRIGHT 2020",
                               "DOI : 10.1/x", "omega"]


def test_boilerplate_only_and_empty_result(spark):
    out = drop_boilerplate_lines(_doc(spark, "arXiv:1234\nAll Rights Reserved\r\n")).first().text
    assert out == ""
    assert drop_boilerplate_lines(_doc(spark, None)).first().text is None


def test_lines_of_many_documents_go(spark, data_dir):
    """Made-up documents: a header in each, a line in two, one repeated in its own, and copies under other paths."""
    from passage_engine.operators.documents import drop_shared_lines

    texts = {f"p{i}": f"Header\n own {i}\n\n Header \nend {i % 40}" for i in range(80)}
    texts |= {"copy1": "a\nb", "copy2": " a \n\nb", "copy3": "a\nb", "own": "x\nx\nx\nx", "all": "Header", "none": None, "blank": " \n"}
    docs = spark.createDataFrame(list(texts.items()), "path string, text string")
    want = {f"p{i}": (f"own {i}\nend {i % 40}", 2) for i in range(80)}
    want |= {"copy1": ("a\nb", 0), "copy2": ("a\nb", 0), "copy3": ("a\nb", 0), "own": ("x\nx\nx\nx", 0), "all": ("", 1), "none": (None, 0), "blank": ("", 0)}
    for cells in (1, 1 << 20):
        assert {r.path: (r.text, r.dropped) for r in drop_shared_lines(docs, cells=cells).collect()} == want
    assert drop_shared_lines(docs.limit(0)).collect() == []
