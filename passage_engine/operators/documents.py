"""Document-level operators: current extraction per path and line cleaning.

Cleaning runs on raw extracted text, before whitespace normalising (which
would destroy the line breaks it relies on):

* ``drop_repeated_lines`` removes every copy of a line that occurs more than
  ``max_repeats`` times in the document (running headers and footers);
* ``drop_boilerplate_lines`` removes lines holding a URL or a publishing
  notice.

Both work on the document's own row with array functions, so they need no
shuffle and keep line order.  ``drop_shared_lines`` removes lines that recur across
documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passage_engine.functions.text import trimmed_lines

# Cells of the sketch that finds lines which may recur.
SKETCH_CELLS = 1 << 20

# Noise patterns matched anywhere in a line, ignoring case: a URL, and the
# publishing notices that PDF extraction leaves behind.
BOILERPLATE_PATTERNS = [
    r"https?://\S",
    r"available online at",
    r"all rights reserved",
    r"permission to make digital",
    r"copyright",
    r"doi\s*:",
    r"arxiv",
]


def latest_extraction_per_path(extractions: DataFrame) -> DataFrame:
    """One row per path: the extraction with the greatest ``extracted_at``, ties to the greater id.

    Arrival order plays no part.  ``n_versions`` counts all rows of the path.
    Implemented as a grouped ``max_by`` over a struct, which aggregates map-side
    before the shuffle, so a path with many versions does not gather them all
    in one task.
    """
    order = F.struct("extracted_at", "extract_id")
    payload = F.struct("extract_id", "text", "n_pages", "extracted_at")
    agg = extractions.groupBy("path").agg(
        F.max_by(payload, order).alias("_w"), F.count(F.lit(1)).alias("n_versions")
    )
    return agg.select(
        "path", "_w.extract_id", "_w.text", "_w.n_pages", "_w.extracted_at", "n_versions"
    )


def _boilerplate_regex() -> str:
    return "(?i)(" + "|".join(BOILERPLATE_PATTERNS) + ")"


def _clean(text: Column, max_repeats: int | None, boilerplate: bool) -> Column:
    def body(lines: Column) -> Column:
        out = lines
        if max_repeats is not None:
            out = _repeat_survivors(lines, max_repeats)
        if boilerplate:
            out = F.filter(out, lambda x: ~x.rlike(_boilerplate_regex()))
        return F.array_join(out, "\n")

    joined = F.element_at(F.transform(F.array(trimmed_lines(text)), body), 1)
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(joined)


def _repeat_survivors(lines: Column, max_repeats: int) -> Column:
    """Lines whose value occurs at most ``max_repeats`` times in the document."""
    def kept(ordered: Column) -> Column:
        # In order, a line with more copies equals the one max_repeats places on.
        often = F.array_distinct(F.filter(ordered, lambda x, i: F.coalesce(F.get(ordered, i + max_repeats) == x, F.lit(False))))
        return F.element_at(F.transform(F.array(often), lambda o: F.filter(lines, lambda x: ~F.array_contains(o, x))), 1)

    return F.element_at(F.transform(F.array(F.array_sort(lines)), kept), 1)


def drop_repeated_lines(docs: DataFrame, text_col: str = "text", max_repeats: int = 2) -> DataFrame:
    """Remove every copy of a line seen more than ``max_repeats`` times; keep order.

    Lines are split at line feeds and JVM-trimmed; empty lines are dropped.
    Comparison is exact and case-sensitive.  NULL stays NULL.
    """
    return docs.withColumn(text_col, _clean(F.col(text_col), max_repeats, False))


def drop_boilerplate_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Remove lines holding a URL or a publishing notice (see ``BOILERPLATE_PATTERNS``)."""
    return docs.withColumn(text_col, _clean(F.col(text_col), None, True))


def clean_documents(docs: DataFrame, text_col: str = "text", max_repeats: int = 2) -> DataFrame:
    """Both rules; repeats are counted before boilerplate lines are removed."""
    return docs.withColumn(text_col, _clean(F.col(text_col), max_repeats, True))


def drop_shared_lines(docs: DataFrame, key_col: str = "path", max_documents: int = 2, cells: int = SKETCH_CELLS) -> DataFrame:
    """Remove lines that stand in more than ``max_documents`` documents: ``key_col, text, dropped``.

    Headers and notices recur across documents, often once in each.  Lines are split and
    trimmed as in :func:`drop_repeated_lines` and compared exactly.  Documents with the same lines in the
    same order are copies and count as one, so a text filed several times stays.
    ``dropped`` counts the removed lines, every copy; a document may lose them all.
    NULL text stays NULL.  ``key_col`` names each row.

    A sketch first counts lines by a hash in a bounded number of cells, which is
    summed before the shuffle.  Only lines of a cell with enough documents can
    recur, and only those are then counted exactly.
    """
    lined = docs.select(F.col(key_col).alias("_key"), "text", trimmed_lines("text").alias("_lines"))
    content = F.sha2(F.array_join("_lines", "\n"), 256)
    # One row for each distinct content; a line counts once in it.
    contents = lined.filter(F.size("_lines") > 0).groupBy(content.alias("_c")).agg(F.any_value("_lines").alias("_lines"))
    lines = contents.select(F.explode(F.array_distinct("_lines")).alias("line")).withColumn("_cell", F.pmod(F.xxhash64("line"), F.lit(cells)))
    often = F.count(F.lit(1)) > max_documents
    crowded = lines.groupBy("_cell").agg(often.alias("_often")).filter("_often").select("_cell")
    shared = lines.join(crowded, "_cell", "left_semi").groupBy("line").agg(often.alias("_often")).filter("_often")
    each = lined.select("_key", F.posexplode("_lines").alias("_at", "line")).join(shared, "line", "left")
    kept = F.collect_list(F.when(F.col("_often").isNull(), F.struct("_at", "line")))
    left = each.groupBy("_key").agg(F.array_join(F.transform(F.array_sort(kept), lambda x: x["line"]), "\n").alias("_kept"),
                                    F.count("_often").alias("dropped"))
    return lined.join(left, "_key", "left").select(
        F.col("_key").alias(key_col), F.when(F.col("text").isNotNull(), F.coalesce("_kept", F.lit(""))).alias("text"),
        F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"))


__all__ = [
    "drop_shared_lines", "BOILERPLATE_PATTERNS", "latest_extraction_per_path", "drop_repeated_lines",
    "drop_boilerplate_lines", "clean_documents",
]
