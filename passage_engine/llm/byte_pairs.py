"""Byte-level BPE encoding and decoding of whole texts of any length.

A text longer than a chunk is cut into overlapping chunks, which are
pre-tokenised in parallel.  Inside an overlap two neighbouring chunks soon
agree on a pre-token boundary; from there on they split the text alike, so
the text can be parted at that boundary and its parts encoded in parallel.
Decoding looks up the bytes of each id and puts them end to end.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passage_engine.llm import words as w
from passage_engine.llm.steps import documents
from passage_engine.session import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16
OVERLAP = 1 << 11
#: A match is final once this many characters after its end were in sight (the longest contraction).
SIGHT = 3
_ID = np.dtype("<u4")


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def _small(batches, column: str):
    """The batches in slices of a few megabytes, which bounds what a worker holds besides its input."""
    for batch in batches:
        for row, _, at in w.slices(batch.column(column), 2 << 20):
            yield batch.slice(row, len(at) - 1)


def _boundaries(text: str, base: int, last: bool) -> list[int]:
    """Ends of the final pre-tokens that part the text safely: behind a character that is no white space."""
    import regex

    sure = len(text) if last else len(text) - SIGHT
    return [base + m.end() for m in regex.finditer(PATTERN, text) if m.end() <= sure and not text[m.end() - 1].isspace()]


def split_points(long: DataFrame, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(doc_id, cuts): character positions at which each long text can be parted, in rising order.

    Where two chunks never agree inside their overlap (one endless run of
    letters, say), no later cut is trusted: the rest of that text stays whole.
    """

    def cut(batches):
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                n = max(1, -(-len(text) // chunk))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([doc_id] * n, pa.int64()), "chunk": pa.array(range(n), pa.int32()),
                    "last": pa.array([k == n - 1 for k in range(n)]),
                    "text": [text[k * chunk:(k + 1) * chunk + overlap] for k in range(n)]})

    def edges(batches):
        for batch in batches:
            rows = {"doc_id": [], "chunk": [], "head": [], "tail": []}
            for doc_id, k, last, text in zip(*(c.to_pylist() for c in batch.columns)):
                ends = _boundaries(text, k * chunk, last)
                rows["doc_id"].append(doc_id)
                rows["chunk"].append(k)
                rows["head"].append([e for e in ends if e < k * chunk + overlap])
                rows["tail"].append([e for e in ends if e >= (k + 1) * chunk])
            yield pa.RecordBatch.from_pydict(rows, pa.schema([
                ("doc_id", pa.int64()), ("chunk", pa.int32()), ("head", pa.list_(pa.int64())), ("tail", pa.list_(pa.int64()))]))

    chunks = long.mapInArrow(cut, "doc_id long, chunk int, last boolean, text string").repartition("doc_id", "chunk")
    parted = chunks.mapInArrow(edges, "doc_id long, chunk int, head array<long>, tail array<long>")
    order = Window.partitionBy("doc_id").orderBy("chunk")
    meet = F.array_min(F.array_intersect("tail", F.lead("head").over(order)))
    more = F.lead("chunk").over(order).isNotNull()
    lost = F.max(F.when(F.col("more") & F.col("cut").isNull(), 1).otherwise(0)).over(order)
    cuts = parted.select("doc_id", "chunk", meet.alias("cut"), more.alias("more"))
    return (cuts.withColumn("lost", lost).where("lost = 0 and more")
            .groupBy("doc_id").agg(F.array_sort(F.collect_list("cut")).alias("cuts")))


def encode(docs: DataFrame, ranks_path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(doc_id, ids): the token ids of each whole text as little-endian unsigned 32-bit integers.

    docs needs doc_id (long, unique) and text; other columns are ignored.  A
    null or empty text has no ids.  Strings of special tokens are plain text.
    """
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def ids(batches):
        encoding = _encoding(ranks.value)
        for batch in _small(batches, "text"):
            out = [np.array(encoding.encode_ordinary(t or ""), _ID).tobytes() for t in batch.column("text").to_pylist()]
            keep = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(out, pa.binary())], [*keep, "ids"])

    docs = documents(docs)
    is_long = F.coalesce(F.octet_length("text") > chunk, F.lit(False))
    short = docs.where(~is_long).mapInArrow(ids, "doc_id long, ids binary")
    long = docs.where(is_long)

    def part(batches):
        for batch in batches:
            for doc_id, text, cuts in zip(*(c.to_pylist() for c in batch.columns)):
                at = [0, *sorted(set(cuts or ())), len(text)]
                parts = [text[a:b] for a, b in zip(at, at[1:]) if a < b]
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array([doc_id] * len(parts), pa.int64()),
                                                  "part": pa.array(range(len(parts)), pa.int32()), "text": parts})

    parts = (long.join(split_points(long, chunk, overlap), "doc_id", "left")
             .mapInArrow(part, "doc_id long, part int, text string").repartition("doc_id", "part")
             .mapInArrow(ids, "doc_id long, part int, ids binary").dropDuplicates(["doc_id", "part"]))
    whole = parts.groupBy("doc_id").agg(F.expr("listagg(ids) within group (order by part)").alias("ids"))
    return short.unionByName(long.select("doc_id").join(whole, "doc_id"))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """encoded (doc_id, ids) with a column `bytes`: the bytes of all ids, end to end."""
    with open(ranks_path, "rb") as f:
        ranks = encoded.sparkSession.sparkContext.broadcast(f.read())

    def back(batches):
        encoding = _encoding(ranks.value)
        for batch in _small(batches, "ids"):
            out = [encoding.decode_bytes(np.frombuffer(x or b"", _ID).tolist()) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(out, pa.binary())],
                                             ["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(back, "doc_id long, ids binary, bytes binary")


def encoded_documents(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token ids of every document and what they decode to, as digests."""
    return round_trip(read_table(spark, sf_dir, "documents"), ranks_path)


def round_trip(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode docs; digests of the ids and of the decoded bytes, one row per document."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return decode(encode(docs, ranks_path), ranks_path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
