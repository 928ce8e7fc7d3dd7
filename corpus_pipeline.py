"""From raw documents to clean, deduplicated, tokenised training text.

Each stage takes what the one before it kept.  All but the last return the
columns of `documents`; a stage that cuts text updates n_chars with it.  Null and
blank texts pass all stages that drop documents, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passage_engine.llm.byte_pairs import round_trip
from passage_engine.llm.decontamination import find_contamination, without_spans
from passage_engine.llm.near_duplicates import link_near_duplicates
from passage_engine.llm.repeats import remove_repeats
from passage_engine.llm.toxicity import classify_toxicity
from passage_engine.session import read_table, work_location


def _with_texts(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """docs with the new texts of changed (doc_id, new_text); a document of which only blanks are left goes.

    A row given several times was changed as often, and stays as many rows as it was.
    """
    given = docs.select("doc_id", F.struct(*docs.columns).alias("given"))  # so that no column of theirs can clash
    joined = given.join(changed.dropDuplicates(["doc_id"]), "doc_id", "left").where(r"new_text is null or new_text rlike '[^\\x20\\x09-\\x0D]'")
    new = {"text": F.coalesce("new_text", "given.text"),
           "n_chars": F.when(F.col("new_text").isNotNull(), F.length("new_text")).otherwise(F.col("given.n_chars")).cast(docs.schema["n_chars"].dataType)}
    return joined.select(*(new.get(c, F.col("given")[c]).alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain does not reject."""
    verdict = classify_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(verdict.where("toxic").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id."""
    others = link_near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the 50-word windows that an earlier document has too."""
    return _with_texts(docs, remove_repeats(docs).where("n_removed > 0").select("doc_id", F.col("kept").alias("new_text")))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that the benchmark holds."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0")
    cut = docs.select("doc_id", "text").join(found, "doc_id").select("doc_id", without_spans().alias("new_text"))
    return _with_texts(docs, cut)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded texts."""
    return round_trip(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("byte_pair_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written as Parquet and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_location(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
