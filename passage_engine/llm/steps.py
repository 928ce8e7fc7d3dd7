"""Steps of a longer job, stored as tables in the shared checkpoint folder.

A stored step cuts lineage in a way that survives lost executors, and lets
Spark drop the step's shuffle files before the next one begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passage_engine.session import work_location

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df to a fresh work folder and return the table read from there."""
    spark = df.sparkSession
    path = work_location(spark, name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def buckets(spark: SparkSession) -> int:
    """Number of hash buckets, one task each: the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def documents(docs: DataFrame) -> DataFrame:
    """Just the id and the text, so that other columns cannot clash; a row without an id is no document."""
    return docs.select("doc_id", "text").where("doc_id is not null")


def some_rows(df: DataFrame, most: int, *key: str) -> DataFrame:
    """At most `most` rows of df, always the same ones: those with the smallest hash of the key columns.

    Of a large table only about twice as many are looked at more closely, so
    little is moved however many tasks read it.
    """
    total, order = df.count(), F.xxhash64(*key)
    if total > 2 * most:
        df = df.where(F.pmod(order, F.lit(total)) < 2 * most)
    return df.orderBy(order, *key).limit(most)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least: int = 8 << 20) -> Iterator[pa.Table]:
    """Tables of about `least` bytes from rows sorted by key, each holding all rows of its keys."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size < least:
            continue
        rows = pa.Table.from_batches(held)
        keys = rows.column(key).to_numpy()
        done = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if done:
            yield rows.slice(0, done).combine_chunks()
            held = rows.slice(done).combine_chunks().to_batches()
        size = sum(b.nbytes for b in held) if done else 0
    if held and sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks()
