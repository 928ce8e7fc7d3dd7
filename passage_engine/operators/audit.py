"""Audits that reconcile counts from documents to stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passage_engine.functions.hashing import content_digest, shard_of
from passage_engine.functions.text import has_control_char
from passage_engine.functions.vectors import is_zero_or_empty


def embedding_audit(parsed: DataFrame) -> DataFrame:
    """Per document: records sent, non-empty vectors back, and empty ones.

    ``parsed`` comes from :func:`passage_engine.sources.records.parse_record_lines_lenient`;
    unparseable lines and lines without a string ``doc_id`` are not counted.
    """
    ok = parsed.filter(F.col("parsed") & F.col("doc_id").isNotNull())
    has_vec = F.coalesce(F.size("vec") > 0, F.lit(False))
    return ok.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.count_if(has_vec).alias("vectors"),
        F.count_if(~has_vec).alias("empty"),
    )


def index_stats(index: DataFrame) -> DataFrame:
    """Rows and distinct documents per shard, plus a total row with shard NULL."""
    return (index.rollup("shard")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("doc_id").alias("docs"))
            .select(F.col("shard").cast("int"), "rows", "docs"))


def index_integrity_report(index: DataFrame, shards: int = 8) -> DataFrame:
    """Per document: repeats, conflicting keys, dimensions, zero vectors, misrouted rows.

    * ``dup_rows``: rows beyond the first of each fully identical group;
    * ``conflict_keys``: chunk ids carrying more than one distinct (text, vec);
    * ``bad_shard``: any row whose shard differs from the routing hash.

    Texts and vectors stay in the scan, which sends on a digest of them.  Each
    aggregation combines map-side, so a document with very many rows is
    reduced before its final group is formed.
    """
    rows = index.select(
        "doc_id", "chunk_id", "shard", content_digest().alias("_content"),
        F.size("vec").alias("_dim"),
        is_zero_or_empty("vec").alias("_zero"),
        has_control_char("text").alias("_ctrl"),
    )
    by_row = rows.groupBy("doc_id", "chunk_id", "_content", "shard").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("_dim").alias("_dim"),
        F.first("_zero").alias("_zero"),
        F.first("_ctrl").alias("_ctrl"),
    )
    by_key = by_row.groupBy("doc_id", "chunk_id").agg(
        F.sum("_n").alias("_rows"),
        F.sum(F.col("_n") - 1).alias("_dups"),
        F.count_distinct("_content").alias("_variants"),
        F.collect_set("_dim").alias("_dims"),
        F.sum(F.when(F.col("_zero"), F.col("_n")).otherwise(0)).alias("_zeros"),
        F.sum(F.when(F.col("_ctrl"), F.col("_n")).otherwise(0)).alias("_ctrls"),
        F.collect_set("shard").alias("_shards"),
    )
    per_doc = by_key.groupBy("doc_id").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_dups").cast("bigint").alias("dup_rows"),
        F.count_if(F.col("_variants") > 1).cast("bigint").alias("conflict_keys"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_dims")))).alias("dims"),
        F.sum("_zeros").cast("bigint").alias("zero_vecs"),
        F.array_distinct(F.flatten(F.collect_set("_shards"))).alias("_shards"),
        F.sum("_ctrls").cast("bigint").alias("control_chars"),
    )
    expected = shard_of(F.col("doc_id"), shards)
    return per_doc.select(
        "doc_id", "rows", "dup_rows", "conflict_keys", F.col("dims").cast("array<int>"), "zero_vecs",
        F.exists("_shards", lambda s: s != expected).alias("bad_shard"),
        "control_chars",
    )
