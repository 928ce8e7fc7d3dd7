"""Vectors kept by text and model, so that a model is asked for each text once.

A store is a folder of Parquet files partitioned by model, with one row per
distinct text: its SHA-256 digest, the text and the vector the model gave.
Builds look their chunk texts up by digest and send only unknown ones to the model.
What is returned always comes from the stored rows, so a text has the same vector
everywhere and for good, also when the model's answers vary from call to call.

New vectors are appended through Spark's commit protocol, so a failed run adds
nothing.  Should two runs that overlap in time both store a text, all readers
agree on one of its vectors.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passage_engine.session import checkpoint_root, work_location
from passage_engine.sources.index_store import path_exists

_SCHEMA = "digest binary, text string, vec array<float>"


def text_digest(text: Column | str) -> Column:
    """SHA-256 of a text; NULL counts as empty, as embedders take it."""
    return F.unhex(F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), 256))


@dataclass
class VectorStore:
    """A folder of vectors; ``calls`` has (texts sent, texts reused) for every table embedded through it."""

    path: str
    calls: list[tuple[int, int]] = field(default_factory=list)

    def _folder(self, embedder) -> str:
        return os.path.join(self.path, "model=" + quote(str(getattr(embedder, "model", "unknown")), safe=""))

    def vectors(self, spark, embedder) -> DataFrame:
        """``digest, vec`` of every text that the embedder's model has answered, each once."""
        folder = self._folder(embedder)
        if not path_exists(spark, folder):
            return spark.createDataFrame([], _SCHEMA).select("digest", "vec")
        return spark.read.schema(_SCHEMA).parquet(folder).groupBy("digest").agg(F.min("vec").alias("vec"))

    def embed(self, df: DataFrame, embedder, text_col: str = "text", vec_col: str = "vec", batch_size: int | None = None) -> DataFrame:
        """df with the stored vector of each text; unknown texts are embedded and stored first, each distinct one once."""
        spark = df.sparkSession
        checkpoint_root(spark)
        keyed = df.drop(vec_col).withColumn("_digest", text_digest(text_col))
        texts = keyed.groupBy(F.col("_digest").alias("digest")).agg(F.any_value(F.coalesce(text_col, F.lit(""))).alias("text"))
        known = self.vectors(spark, embedder).select("digest", F.lit(True).alias("_known"))
        # Which texts are unknown is settled before any is sent, whatever is added meanwhile.
        state = texts.join(known, "digest", "left").select("digest", F.when(F.col("_known").isNull(), F.col("text")).alias("text")).checkpoint()
        new = state.filter(F.col("text").isNotNull())
        sent, total = state.agg(F.count("text"), F.count(F.lit(1))).first()
        if sent:
            (embedder.embed(new, "text", "vec", batch_size).select("digest", "text", F.col("vec").cast("array<float>").alias("vec"))
             .write.mode("append").parquet(self._folder(embedder)))
        self.calls.append((sent, total - sent))
        found = self.vectors(spark, embedder).select(F.col("digest").alias("_digest"), F.col("vec").alias(vec_col))
        return keyed.join(found, "_digest", "left").drop("_digest")


def embed_once(df: DataFrame, embedder, text_col: str = "text", vec_col: str = "vec", batch_size: int | None = None,
               store: VectorStore | None = None) -> DataFrame:
    """Embed a text column so that later uses of the result never ask the model again.

    An embedder that is ``repeatable`` gives equal vectors whenever Spark computes
    a plan anew and is simply part of it.  The answers of any other one are kept in
    the given store, or in one for this table alone.
    """
    if store is None and getattr(embedder, "repeatable", False):
        return embedder.embed(df, text_col=text_col, vec_col=vec_col, batch_size=batch_size)
    store = store or VectorStore(work_location(df.sparkSession, "vectors"))
    return store.embed(df, embedder, text_col, vec_col, batch_size)
