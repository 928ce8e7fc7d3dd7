"""The stored vector index: Parquet rows partitioned by shard, plus a meta record.

Layout under an index folder::

    <index>/<data>/shard=<n>/part-*.parquet  doc_id, chunk_id, text, vec
    <index>/meta/part-*.json                 metric, dimension, model, shards,
                                             schema, and the data folder in use

A shard is a partition folder, so a document (which always routes to one
shard) is stored whole in one place, and shards can be listed, pruned or
rewritten on their own.  Writes go through Spark's file commit protocol on
shared storage: a failed or retried task never leaves visible duplicates.

Overwrite writes all rows to a new data folder and only then adds a meta record
that names it; the newest record counts.  A build that fails leaves the old
rows and the old meta in use, and so does one still running.  The folder of the
earlier version is kept for readers that have it open.  Append adds files under
the existing shard folders after checking that the new rows' metric and
dimension equal the stored meta.

Single shards are replaced in the same way: their new rows go to a folder of
their own, and the meta record then says which shards to read from which folder.
Readers find all of the old rows or all of the new ones, and no other shard is
written again.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from passage_engine.functions.vectors import check_metric
from passage_engine.session import checkpoint_root

INDEX_SCHEMA = "doc_id string, chunk_id int, text string, vec array<float>, shard int"
INDEX_COLUMNS = ["doc_id", "chunk_id", "text", "vec", "shard"]
FORMAT_VERSION = 1


class Part(NamedTuple):
    """A data folder and which of its shards count: the ones in ``only``, or all but those in ``without``."""

    folder: str
    only: list[int] | None = None
    without: list[int] = []

    def less(self, shards: set[int]) -> Part | None:
        """What is left of the part when some shards have moved elsewhere."""
        if self.only is None:
            return Part(self.folder, None, sorted({*self.without, *shards}))
        left = sorted(set(self.only) - shards)
        return Part(self.folder, left) if left else None

    def holds(self, shard: Column) -> Column:
        return shard.isin(self.only) if self.only is not None else ~shard.isin(self.without)


@dataclass(frozen=True)
class IndexMeta:
    metric: str
    dimension: int
    model: str
    shards: int
    schema: str = INDEX_SCHEMA
    version: int = FORMAT_VERSION
    data: str = "data"
    commit: int = 0
    parts: str | None = None

    def folders(self) -> list[Part]:
        """The folders to read; an index written at once has one."""
        return [Part(*p) for p in json.loads(self.parts)] if self.parts else [Part(self.data)]


META_SCHEMA = ("metric string, dimension int, model string, shards int, schema string, version int, "
               "data string, commit int, parts string")


class IndexMismatch(ValueError):
    """New rows or queries disagree with the stored index meta; ``names`` lists in what."""

    names: list[str] = []


def data_path(index_path: str, meta: IndexMeta | None) -> str:
    """The data folder that the meta names."""
    return os.path.join(index_path, meta.data if meta else "data")


def meta_path(index_path: str) -> str:
    return os.path.join(index_path, "meta")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def read_meta(spark: SparkSession, index_path: str) -> IndexMeta | None:
    """The stored meta record, or None when the index has none yet."""
    mp = meta_path(index_path)
    if not path_exists(spark, mp):
        return None
    r = spark.read.schema(META_SCHEMA).json(mp).orderBy(F.desc_nulls_last("commit")).first()
    if r is None:
        return None
    return IndexMeta(r.metric, r.dimension, r.model, r.shards, r.schema or INDEX_SCHEMA, r.version or FORMAT_VERSION,
                     r.data or "data", r.commit or 0, r.parts)


def write_meta(spark: SparkSession, index_path: str, meta: IndexMeta) -> None:
    """Add a meta record; it takes effect when its file appears."""
    df = spark.createDataFrame([asdict(meta)], META_SCHEMA)
    df.coalesce(1).write.mode("append").json(meta_path(index_path))


def vector_dimensions(records: DataFrame, vec_col: str = "vec") -> list[int]:
    """Distinct vector lengths of a table (a small aggregate)."""
    return sorted(r[0] for r in records.select(F.size(vec_col).alias("d")).distinct().collect())


def mismatches(meta: IndexMeta, metric: str, dimension: int | None, model: str | None = None) -> dict[str, str]:
    """Which of metric, dimension and model differ from the index's, and how; a setting of None is not compared."""
    pairs = {"metric": (check_metric(metric), meta.metric and meta.metric.lower()),
             "dimension": (dimension, meta.dimension), "model": (model, meta.model)}
    return {name: f"{name} {given!r} differs from the index {name} {stored!r}"
            for name, (given, stored) in pairs.items() if given is not None and given != stored}


def check_compatible(meta: IndexMeta, metric: str, dimension: int | None, model: str | None = None) -> None:
    """Raise an error that names each mismatch."""
    if found := mismatches(meta, metric, dimension, model):
        error = IndexMismatch("; ".join(found.values()))
        error.names = list(found)
        raise error


@dataclass
class WriteReport:
    rows_written: int
    rows_stored: int
    per_shard: dict

    @property
    def reconciled(self) -> bool:
        return self.rows_written == self.rows_stored


def write_index(records: DataFrame, index_path: str, metric: str = "cosine", model: str = "hashing-64",
                shards: int = 1, mode: str = "overwrite", dimension: int | None = None) -> WriteReport:
    """Store index rows partitioned by shard and record the meta.

    ``mode`` is ``"overwrite"`` (replace the whole index) or ``"append"``
    (add rows; the stored meta must match).  The number of rows written is
    observed on the write itself and reconciled with the rows stored.
    """
    spark = records.sparkSession
    metric = check_metric(metric)
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    dims = [d for d in vector_dimensions(records) if d > 0] if dimension is None else [dimension]
    if len(dims) > 1:
        raise IndexMismatch(f"rows carry vectors of several dimensions: {dims}")
    dim = dims[0] if dims else None
    existing = read_meta(spark, index_path)
    if mode == "append" and existing is not None:
        check_compatible(existing, metric, dim)
        if shards != existing.shards:
            raise IndexMismatch(f"shard count {shards} differs from the index's {existing.shards}")
    schema_json = records.select(*INDEX_COLUMNS).schema.json()
    meta = existing
    if mode == "overwrite" or existing is None:
        meta = IndexMeta(metric, dim if dim is not None else (existing.dimension if existing else 0), model, shards,
                         schema_json, data=f"data-{uuid.uuid4().hex}", commit=existing.commit + 1 if existing else 1)
    elif existing.parts:
        # Shards lie in several folders: the new rows get one more, which counts from the new record on.
        folder = f"data-{uuid.uuid4().hex}"
        meta = replace(existing, data=folder, commit=existing.commit + 1, parts=json.dumps([*existing.folders(), Part(folder)]))
    before = read_index_rows(spark, index_path).count() if mode == "append" and existing else 0

    obs = Observation("index_write")
    rows = records.select(*INDEX_COLUMNS).observe(obs, F.count(F.lit(1)).alias("rows"))
    (rows.sortWithinPartitions("shard", "doc_id", "chunk_id")
     .write.mode("append").partitionBy("shard").parquet(data_path(index_path, meta)))
    written = int(obs.get["rows"])
    if meta is not existing:
        write_meta(spark, index_path, meta)
    stored = read_index_rows(spark, index_path)
    per_shard = {r["shard"]: r["count"] for r in stored.groupBy("shard").count().collect()}
    total = sum(per_shard.values())
    if total != before + written:
        raise RuntimeError(f"index holds {total} rows after writing {written} to {before}")
    return WriteReport(written, total, per_shard)


def replace_shards(rows: DataFrame, index_path: str, shards: list[int]) -> None:
    """Put new rows in place of everything that the given shards hold; other shards are not written.

    A shard without new rows is empty afterwards.  Until all rows are written and the meta
    record that names them appears, readers find the old rows; what a run that stopped has left is never read.
    """
    spark = rows.sparkSession
    meta, folder = read_meta(spark, index_path), f"data-{uuid.uuid4().hex}"
    (rows.select(*INDEX_COLUMNS).sortWithinPartitions("shard", "doc_id", "chunk_id")
     .write.partitionBy("shard").parquet(os.path.join(index_path, folder)))
    kept = [p for p in (part.less(set(shards)) for part in meta.folders()) if p]
    write_meta(spark, index_path, replace(meta, commit=meta.commit + 1, parts=json.dumps([*kept, Part(folder, sorted(shards))])))


def store_rows(rows: DataFrame, index_path: str, meta: IndexMeta) -> None:
    """Take over an index built elsewhere: its rows and its meta exactly as they are, whatever they say."""
    rows.select(*INDEX_COLUMNS).write.mode("append").partitionBy("shard").parquet(data_path(index_path, meta))
    write_meta(rows.sparkSession, index_path, meta)


def _schema_of(meta: IndexMeta | None):
    from pyspark.sql.types import StructType

    if meta is None or not meta.schema or not meta.schema.startswith("{"):
        return INDEX_SCHEMA
    return StructType.fromJson(json.loads(meta.schema))


def read_index_rows(spark: SparkSession, index_path: str, skip_corrupt: bool = False) -> DataFrame:
    """The stored rows with their ``shard`` partition column; empty if none yet.

    The row schema comes from the meta record (``doc_id`` may be a string or
    an integer id).
    """
    meta = read_meta(spark, index_path)
    schema = _schema_of(meta)
    if meta is None and not path_exists(spark, data_path(index_path, None)):
        raise FileNotFoundError(f"no index at {index_path}")
    reader = spark.read.schema(schema)
    if skip_corrupt:
        reader = reader.option("ignoreCorruptFiles", "true")
    found = []
    for part in meta.folders() if meta else [Part("data")]:
        folder = os.path.join(index_path, part.folder)
        if path_exists(spark, folder):
            rows = reader.parquet(folder).select(*INDEX_COLUMNS)
            found.append(rows.filter(part.holds(F.col("shard"))) if part.only or part.without else rows)
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)


def stored_files(spark: SparkSession, index_path: str) -> DataFrame:
    """``path, readable`` of each stored file; a readable one was read to its end."""

    def whole(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq

        for batch in batches:
            good = []
            for path, content in zip(*(batch.column(c).to_pylist() for c in ("path", "content"))):
                try:
                    for _ in pq.ParquetFile(pa.BufferReader(content)).iter_batches():
                        pass
                except (OSError, ValueError):
                    continue
                good.append(path)
            yield pa.RecordBatch.from_arrays([pa.array(good, pa.string())], ["path"])

    reader = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
              .option("ignoreCorruptFiles", "true"))
    shard = F.regexp_extract("path", "/shard=([0-9]+)/", 1).try_cast("int")
    files = reduce(DataFrame.unionByName, (reader.load(os.path.join(index_path, p.folder)).filter(F.coalesce(p.holds(shard), F.lit(True)))
                                           for p in read_meta(spark, index_path).folders()))
    good = files.select("path", "content").mapInArrow(whole, "path string").withColumn("_good", F.lit(True))
    return files.select("path").join(good, "path", "left").select("path", F.col("_good").isNotNull().alias("readable"))


@dataclass
class StoredIndex:
    """Index rows and their meta, as searched; skipped names the files left out, if that was asked for."""

    rows: DataFrame
    meta: IndexMeta
    path: str | None = None
    skipped: DataFrame | None = None


def write_reports(spark: SparkSession, index_path: str, reports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Store a build's reports beside the data it wrote; returns them as stored."""
    folder = os.path.join(index_path, "reports", read_meta(spark, index_path).data, uuid.uuid4().hex[:12])
    for name, report in reports.items():
        report.write.parquet(os.path.join(folder, name))
    return {name: spark.read.schema(r.schema).parquet(os.path.join(folder, name)) for name, r in reports.items()}


def read_index(spark: SparkSession, index_path: str, skip_corrupt: bool = False) -> StoredIndex:
    """The stored rows with their meta.

    With ``skip_corrupt`` unreadable files are left out and named in
    ``skipped``; an index without any readable file is an error all the same.
    """
    meta = read_meta(spark, index_path)
    if meta is None:
        raise FileNotFoundError(f"no index meta at {index_path}")
    if not skip_corrupt:
        return StoredIndex(read_index_rows(spark, index_path), meta, index_path)
    checkpoint_root(spark)
    state = stored_files(spark, index_path).checkpoint()
    if not state.filter("readable").count() and state.count():
        raise OSError(f"no file of the index at {index_path} can be read, among them {state.first().path}")
    return StoredIndex(read_index_rows(spark, index_path, True), meta, index_path, state.filter("not readable").select("path"))
