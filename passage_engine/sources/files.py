"""File bytes and text extraction.

``load_files`` joins a manifest with a file store (``path, content``), keeping
one row per manifest line and reporting absent files as ``error='missing'``
instead of failing.  ``read_file_store`` builds such a store from a
filesystem: the manifest's distinct paths are spread over tasks and each
task opens its own files with ``pyarrow.fs``, so a missing file is a row, not
a failed job (Spark's ``binaryFile`` reader fails on an absent path).

``extract_text`` turns file bytes into document text with a pluggable
extractor.  The built-in ``"utf8"`` extractor decodes strict UTF-8 on the JVM;
any other extractor is a Python ``bytes -> str`` function run in
``mapInArrow``.  With ``on_error="skip"`` a failing file keeps a row with its
error; with ``on_error="fail"`` the job fails.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passage_engine.functions.text import file_name

ERROR_MISSING = "missing"
# Bytes of files that a reading task collects before it passes them on.
READ_BYTES = 32 * 1024 * 1024


def with_doc_id(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``doc_id``: the file name with its extension, case kept."""
    return files.withColumn("doc_id", file_name(path_col))


def load_files(manifest: DataFrame, store: DataFrame) -> DataFrame:
    """One row per manifest line: ``line_no, path, content, error``.

    ``store`` has ``file_id, path, content``; if it lists a path twice the
    row with the smaller ``file_id`` is the file.  A store may have an
    ``error`` for files that it could not read, which is kept.  Ids and paths
    settle which files are wanted; the bytes of others stay where they are.
    """
    own = F.col("error") if "error" in store.columns else F.lit(None).cast("string")
    first = store.groupBy("path").agg(F.min("file_id").alias("file_id"))
    wanted = first.join(manifest.select("path").distinct(), "path", "left_semi")
    found = (store.select("path", "file_id", "content", own.alias("_error"), F.lit(True).alias("_found"))
             .join(wanted, ["path", "file_id"], "left_semi").drop("file_id"))
    return manifest.join(found, "path", "left").select(
        "line_no", "path", "content",
        F.when(F.col("_found").isNull(), F.lit(ERROR_MISSING)).otherwise(F.col("_error")).alias("error"),
    )


def read_file_store(spark: SparkSession, paths: DataFrame, partitions: int | None = None) -> DataFrame:
    """Read the bytes of distinct paths: ``file_id, path, content`` plus ``error``.

    ``file_id`` is a hash of the path.  Reading happens inside tasks, one
    ``pyarrow.fs`` filesystem per partition, which passes files on whenever it
    holds ``READ_BYTES`` of them.
    """
    schema = T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        cache: dict = {}
        fields = pa.schema([("path", pa.string()), ("content", pa.binary()), ("error", pa.string())])

        def packed(*columns) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

        for rb in batches:
            out_p, out_c, out_e, held = [], [], [], 0
            for p in rb.column("path").to_pylist():
                if held > READ_BYTES:
                    yield packed(out_p, out_c, out_e)
                    out_p, out_c, out_e, held = [], [], [], 0
                try:
                    if "://" in p:
                        filesystem, inner = pafs.FileSystem.from_uri(p)
                    else:
                        filesystem = cache.setdefault("local", pafs.LocalFileSystem())
                        inner = p
                    with filesystem.open_input_stream(inner) as f:
                        out_c.append(f.read())
                    out_e.append(None)
                    held += len(out_c[-1])
                except FileNotFoundError:
                    out_c.append(None)
                    out_e.append(ERROR_MISSING)
                except OSError as e:
                    out_c.append(None)
                    out_e.append(f"unreadable: {e}")
                out_p.append(p)
            yield packed(out_p, out_c, out_e)

    distinct = paths.select("path").distinct()
    if partitions:
        distinct = distinct.repartition(partitions)
    read_df = distinct.mapInArrow(read, schema)
    return read_df.withColumn("file_id", F.xxhash64("path")).select("file_id", "path", "content", "error")


def _python_extract(files: DataFrame, extractor: Callable[[bytes], str], content_col: str) -> DataFrame:
    keep = [f for f in files.schema.fields if f.name not in (content_col, "text", "error")]
    schema = T.StructType(keep + [T.StructField("text", T.StringType()), T.StructField("error", T.StringType())])
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb in batches:
            texts, errors = [], []
            prior = rb.column("error").to_pylist() if "error" in rb.schema.names else [None] * rb.num_rows
            for b, error in zip(rb.column(content_col).to_pylist(), prior):
                if b is None or error:
                    texts.append(None)
                    errors.append(error or ERROR_MISSING)
                    continue
                try:
                    texts.append(extractor(b))
                    errors.append(None)
                except Exception as e:  # the error row carries the extractor's message
                    texts.append(None)
                    errors.append(f"{type(e).__name__}: {e}")
            cols = [rb.column(f.name) for f in keep]
            yield pa.RecordBatch.from_arrays(cols + [pa.array(texts, pa.string()), pa.array(errors, pa.string())],
                                             names=names)

    return files.mapInArrow(run, schema)


def utf8_extractor(b: bytes) -> str:
    """Strict UTF-8 decoding, as a Python extractor."""
    return b.decode("utf-8", errors="strict")


def pdf_extractor(b: bytes) -> str:
    """All pages of a PDF in one string, pages separated by form feeds.

    Needs the optional ``pypdf`` package on the executors.
    """
    try:
        from pypdf import PdfReader
    except ImportError as e:
        raise RuntimeError("pdf extraction needs the pypdf package") from e
    import io

    reader = PdfReader(io.BytesIO(b))
    return "\f".join((p.extract_text() or "") for p in reader.pages)


def extract_text(files: DataFrame, extractor: str | Callable[[bytes], str] = "utf8",
                 on_error: str = "skip", content_col: str = "content") -> DataFrame:
    """Replace ``content`` with ``text`` and ``error`` columns.

    With the ``"utf8"`` extractor decoding runs on the JVM: bytes that are
    not valid UTF-8 give NULL text and an error.  ``on_error="fail"`` raises
    on the first failing file instead.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError("on_error must be 'skip' or 'fail'")
    if extractor == "utf8":
        as_str = F.col(content_col).cast("string")
        valid = F.is_valid_utf8(as_str)
        prior = F.col("error") if "error" in files.columns else F.lit(None).cast("string")
        err = (F.when(prior.isNotNull(), prior)
               .when(F.col(content_col).isNull(), F.lit(ERROR_MISSING))
               .when(~valid, F.lit("invalid utf-8")))
        out = files.withColumn("error", err).withColumn(
            "text", F.when(F.col("error").isNull(), as_str)
        ).drop(content_col)
    elif callable(extractor):
        out = _python_extract(files, extractor, content_col)
    else:
        raise ValueError(f"unknown extractor {extractor!r}")
    if on_error == "fail":
        out = out.withColumn(
            "text",
            F.when(F.col("error").isNull(), F.col("text")).otherwise(
                F.raise_error(F.concat(F.lit("text extraction failed: "), F.col("error"))).cast("string")
            ),
        )
    return out
