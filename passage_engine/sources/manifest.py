"""Manifests of PDF paths and folder listings.

A manifest is a text file with one path per line.  Lines are JVM-trimmed
(characters up to U+0020 stripped at both ends, so a trailing carriage return
or tab goes but a no-break space stays), blank lines are dropped, and
repeated paths are kept, each as its own row with its line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passage_engine.functions.text import file_name, jvm_trim


def clean_manifest(lines: DataFrame, path_col: str = "path") -> DataFrame:
    """``line_no, path`` for every non-blank line, path JVM-trimmed."""
    return (lines.select("line_no", jvm_trim(path_col).alias("path"))
            .filter(F.col("path").isNotNull() & (F.length("path") > 0)))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest text file; ``line_no`` follows file order."""
    raw = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("path")
    )
    return clean_manifest(raw)


def duplicate_doc_ids(manifest: DataFrame) -> DataFrame:
    """Document ids produced by two or more manifest lines.

    One row per such id with the number of lines, the number of distinct
    paths and the distinct paths sorted by code point.  The build must
    reject these ids, since ``(doc_id, chunk_id)`` is the index key.
    """
    with_ids = manifest.withColumn("doc_id", file_name("path"))
    return (with_ids.groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.countDistinct("path").alias("n_paths"),
                 F.array_sort(F.collect_set("path")).alias("paths"))
            .filter(F.col("n_lines") >= 2))


def scan_directory(listing: DataFrame, folder: str, limit: int | None = None) -> DataFrame:
    """Files directly inside ``folder`` whose name ends in ``.pdf`` in any letter case.

    ``listing`` has ``path, size_bytes, modified_at`` (see :func:`list_files`), with
    paths that begin as ``folder`` does.
    Sub-folders are not searched.  Rows are ordered by path; ``limit`` keeps
    the first rows, for smoke tests.
    """
    prefix = folder.rstrip("/") + "/"
    name = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    picked = listing.filter(
        F.col("path").startswith(prefix)
        & (F.length(name) > 0)
        & ~name.contains("/")
        & F.lower(name).endswith(".pdf")
    ).select("path", "size_bytes", "modified_at")
    ordered = picked.orderBy("path")
    return ordered.limit(limit) if limit is not None else ordered


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List files in a folder as ``path, size_bytes, modified_at`` without reading content.

    Spark names files with their file system.  The paths returned begin with ``folder`` as it
    was given, so that they can be compared with a manifest or scanned.
    """
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", str(recursive).lower())
             .load(folder))
    given = folder.rstrip("/")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(given or "/")
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")
    return files.select(F.concat(F.lit(given), F.substring("path", len(full) + 1, 1 << 30)).alias("path"), F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("modified_at"))
