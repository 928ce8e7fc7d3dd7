"""Token counts of whole texts, kept in a cache by content and tokenizer version.

A text's normalised content and the tokenizer file are named by digests.  The
join with the cache finds the counts known from earlier runs; each distinct
content that is missing is encoded once and its count appended to the cache.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passage_engine.llm.steps import documents, stored
from passage_engine.session import read_table, work_location

CACHE_SCHEMA = "digest string, tokenizer string, n_tokens long"
#: Words whose counts a worker remembers; beyond this it starts anew.
REMEMBERED = 300_000


@lru_cache(maxsize=1)
def _counter(model: bytes, kind: str):
    """A function from a list of strings to their token counts, as the model's own library gives them."""
    if kind == ".model":
        import sentencepiece

        piece = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(x) for x in piece.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(x.ids) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _count(model, kind: str, gaps: str):
    """Count batches of texts; with gaps, word by word, each distinct word encoded once."""

    def run(batches):
        count, known = _counter(model.value, kind), {}
        for batch in batches:
            texts, out = [t or "" for t in batch.column("text").to_pylist()], []
            for text in texts:
                if not gaps:
                    out += count([text])
                    continue
                for g in gaps[1:]:
                    text = text.replace(g, gaps[0])
                words = text.split(gaps[0])
                if new := set(words).difference(known):
                    if len(known) > REMEMBERED:
                        known.clear()
                        new = set(words)
                    new = list(new)
                    known.update(zip(new, count(new)))
                out.append(sum(map(known.__getitem__, words)))
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(out, pa.int64())], ["digest", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, model_path: str, cache_path: str, gaps: str = "") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text; new counts are appended to the table at cache_path.

    model_path is a .json file of the tokenizers library or a .model file of
    sentencepiece.  gaps names white-space characters that the tokenizer
    drops and never merges across; only then may runs of them be normalised
    to one and texts be counted word by word.  Leave it empty for any other
    tokenizer.  A null text counts as empty.  Other columns of docs are ignored.
    """
    spark = docs.sparkSession
    with open(model_path, "rb") as f:
        model = f.read()
    version = hashlib.sha256(model + gaps.encode()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    content = text
    if gaps:
        kind = "[" + "".join(f"\\x{ord(g):02x}" for g in gaps) + "]+"
        content = F.trim(F.regexp_replace(text, kind, " "))
    keyed = documents(docs).select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                                   F.sha2(content, 256).alias("digest"), text.alias("text"))

    try:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        cache = spark.createDataFrame([], CACHE_SCHEMA)
    # Copies meet here once: each task first drops its own, so no digest gathers more rows than there are tasks.
    distinct = keyed.groupBy("digest").agg(F.any_value("text").alias("text"))
    known = cache.where(F.col("tokenizer") == version).select("digest")
    misses = distinct.join(known, "digest", "left_anti")
    kind = os.path.splitext(model_path)[1]
    counted = misses.mapInArrow(_count(spark.sparkContext.broadcast(model), kind, gaps), "digest string, n_tokens long")
    fresh = stored(counted.select("digest", F.lit(version).alias("tokenizer"), "n_tokens"), "token-counts")
    fresh.write.mode("append").parquet(cache_path)
    # Two runs at once may both have stored a content; either row will do.
    counts = (spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
              .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return keyed.drop("text").join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, sf_dir: str, model_path: str | None = None,
                          cache_path: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of `limit` tokens."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cache_path = cache_path or work_location(spark, "token-count-cache")
    counts = count_tokens(read_table(spark, sf_dir, "documents"), model_path, cache_path, gaps=" \n")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
