"""Document text to numbered chunks, without a shuffle.

Every step here is a narrow, per-row transformation: normalising, cutting,
trimming, filtering and numbering all happen on the
document's own row, and ``posexplode`` emits the chunks.  Numbering kept
chunks by their position in the filtered array gives the same ids as a
``row_number`` window over ``raw_pos`` without the exchange that window would
need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passage_engine.functions.chunking import check_chunk_params, chunk_pieces
from passage_engine.functions.text import jvm_trim, normalize_whitespace

DEFAULT_WINDOW = 1400
DEFAULT_OVERLAP = 200
DEFAULT_MIN_CHARS = 40


def normalize_text(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Collapse JVM whitespace runs to one space and JVM-trim; NULL stays NULL."""
    return docs.withColumn(text_col, normalize_whitespace(text_col))


def _with_norm(docs: DataFrame, key_cols: list[str], text_col: str) -> DataFrame:
    """Key columns plus the normalised text in its own column ``_norm``.

    Keeping it a column (rather than an inline expression) makes Spark normalise once.
    """
    return docs.select(*key_cols, F.coalesce(normalize_whitespace(text_col), F.lit("")).alias("_norm"))


def chunk_documents(docs: DataFrame, key_cols: list[str], text_col: str = "text",
                    window: int = DEFAULT_WINDOW, overlap: int = DEFAULT_OVERLAP,
                    tail: str = "stop") -> DataFrame:
    """One row per raw piece: key columns, ``raw_pos``, ``start`` and untrimmed ``text``.

    NULL or empty text gives no rows.  ``start`` is the code-point offset in
    the normalised text.
    """
    check_chunk_params(window, overlap, tail)
    pieces = _with_norm(docs, key_cols, text_col).select(
        *key_cols, F.posexplode(chunk_pieces(F.col("_norm"), window, overlap, tail)).alias("raw_pos", "_p"))
    return pieces.select(
        *key_cols,
        "raw_pos",
        "_p.start",
        F.col("_p.text").alias("text"),
    )


def kept_chunk_array(norm: Column, window: int = DEFAULT_WINDOW, overlap: int = DEFAULT_OVERLAP,
                     tail: str = "stop", min_chars: int = DEFAULT_MIN_CHARS) -> Column:
    """Trimmed pieces of at least ``min_chars`` code points, as ``array<struct<raw_pos, text>>``.

    ``norm`` must be a column of already normalised, non-NULL text.
    """
    check_chunk_params(window, overlap, tail)
    trimmed = F.transform(
        chunk_pieces(norm, window, overlap, tail),
        lambda p, pos: F.struct(pos.alias("raw_pos"), jvm_trim(p["text"]).alias("text")),
    )
    return F.filter(trimmed, lambda p: F.length(p["text"]) >= min_chars)


def filter_chunks(chunks: DataFrame, min_chars: int = DEFAULT_MIN_CHARS, text_col: str = "text") -> DataFrame:
    """JVM-trim chunk text and keep chunks of at least ``min_chars`` code points."""
    return chunks.withColumn(text_col, jvm_trim(text_col)).filter(F.length(text_col) >= min_chars)


def number_chunks(chunks: DataFrame, key_cols: list[str]) -> DataFrame:
    """0-based ``chunk_id`` per document in ``raw_pos`` order (window form).

    For chunks produced by :func:`chunk_table` the ids are assigned without
    a shuffle; this form serves chunk tables that arrive from elsewhere.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*key_cols).orderBy("raw_pos")
    return chunks.withColumn("chunk_id", (F.row_number().over(w) - 1).cast("int"))


def chunk_table(docs: DataFrame, key_cols: list[str], text_col: str = "text",
                window: int = DEFAULT_WINDOW, overlap: int = DEFAULT_OVERLAP,
                tail: str = "stop", min_chars: int = DEFAULT_MIN_CHARS) -> DataFrame:
    """Normalise, chunk, trim, filter and number in one narrow pass.

    Returns key columns, ``chunk_id``, ``raw_pos`` and trimmed ``text``; a
    document whose chunks are all short gives no rows.
    """
    kept = kept_chunk_array(F.col("_norm"), window, overlap, tail, min_chars)
    staged = _with_norm(docs, key_cols, text_col)
    return staged.select(*key_cols, F.posexplode(kept).alias("chunk_id", "_p")).select(
        *key_cols,
        F.col("chunk_id").cast("int").alias("chunk_id"),
        F.col("_p.raw_pos").cast("int").alias("raw_pos"),
        F.col("_p.text").alias("text"),
    )


def chunk_stats(docs: DataFrame, key_cols: list[str], text_col: str = "text",
                window: int = DEFAULT_WINDOW, overlap: int = DEFAULT_OVERLAP,
                tail: str = "stop", min_chars: int = DEFAULT_MIN_CHARS) -> DataFrame:
    """Per document: code-point length before normalising, raw and kept chunk counts.

    Computed on the document's own row, so documents without chunks show 0
    and no join back to the documents is needed.
    """
    check_chunk_params(window, overlap, tail)
    staged = docs.select(
        *key_cols,
        F.coalesce(F.length(text_col), F.lit(0)).cast("bigint").alias("text_len"),
        F.coalesce(normalize_whitespace(text_col), F.lit("")).alias("_norm"),
    )
    cut = staged.select(*key_cols, "text_len", chunk_pieces(F.col("_norm"), window, overlap, tail).alias("_pieces"))
    kept = F.filter("_pieces", lambda p: F.length(jvm_trim(p["text"])) >= min_chars)
    return cut.select(
        *key_cols,
        "text_len",
        F.size("_pieces").cast("bigint").alias("raw_chunks"),
        F.size(kept).cast("bigint").alias("kept_chunks"),
    )
