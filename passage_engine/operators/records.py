"""Row-level operators on chunk records: vectors, shards and pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passage_engine.functions.hashing import shard_of
from passage_engine.functions.vectors import check_metric, l2_normalize


def normalize_vectors(df: DataFrame, metric: str = "cosine", vec_col: str = "vec") -> DataFrame:
    """Scale vectors to unit length for cosine; dot and l2 leave them unchanged."""
    if check_metric(metric) != "cosine":
        return df
    return df.withColumn(vec_col, l2_normalize(vec_col))


def drop_empty_vectors(records: DataFrame, text_col: str = "text", vec_col: str = "vec") -> DataFrame:
    """Keep rows whose text and vector are both non-empty."""
    return records.filter((F.length(text_col) > 0) & (F.size(vec_col) > 0))


def assign_shard(records: DataFrame, shards: int, key_col: str = "doc_id") -> DataFrame:
    """``shard = abs(String.hashCode(str(doc_id))) % shards``; a document stays in one shard."""
    return records.withColumn("shard", shard_of(F.col(key_col).cast("string"), shards))


def attach_vectors(chunks: DataFrame, vectors: DataFrame) -> DataFrame:
    """Pair chunks with precomputed vectors by ``(doc_id, chunk_id)``.

    Repeated keys on either side multiply; a chunk without a vector gets an
    empty one; vectors without a chunk are dropped.
    """
    v = vectors.select("doc_id", "chunk_id", F.col("vec").alias("_v"))
    joined = chunks.join(v, ["doc_id", "chunk_id"], "left")
    return joined.withColumn("vec", F.coalesce(F.col("_v"), F.array().cast("array<float>"))).drop("_v")
