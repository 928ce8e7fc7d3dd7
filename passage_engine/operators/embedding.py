"""Embedding text columns.

Three embedders are provided:

* :class:`HashingEmbedder` is the offline default: signed feature hashing of
  lower-cased letter/digit tokens into ``dim`` slots (Weinberger et al., ICML
  2009).  Tokenising and MD5 run on the JVM; a vectorised Arrow UDF then sums
  the signed slot codes of each row into a dense float32 vector.  It measures
  word overlap, not meaning, but lets build and search run anywhere.
* :class:`HttpEmbedder` posts batches of texts to an embedding service with
  the request and response shapes of the common local model servers
  (``{model, input: [...]}`` answered by ``{"embeddings": [[...]]}`` or
  ``{"embedding": [...]}``).  A failed batch, a batch whose vectors are all
  empty, or a batch answered with the wrong number of vectors is retried one
  text at a time with ``{model, prompt}``; an error there fails the task.
  It runs in ``mapInArrow``, one client per partition.
* :class:`TokenVectorEmbedder` averages pretrained token vectors, with the same
  batches and retries.

A lazy plan can run a model call more than once.  An embedder whose answers are
always the same says so with ``repeatable``; the vectors of any other are
stored when they are first computed (:mod:`passage_engine.sources.vector_store`).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passage_engine.functions.hashing import signed_slot_codes
from passage_engine.functions.text import tokens
from passage_engine.functions.vectors import check_metric, is_zero_or_empty, l2_normalize


#: Texts whose slot codes are summed at once.
SLICE_ROWS = 512


def _dense(codes: pa.Array, dim: int) -> pa.Array:
    n = len(codes)
    codes = codes.fill_null(pa.scalar([], codes.type)) if codes.null_count else codes
    flat = codes.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    parents = pc.list_parent_indices(codes).to_numpy(zero_copy_only=False).astype(np.int64)
    idx = parents * dim + (np.abs(flat) - 1)
    sums = np.bincount(idx, weights=np.sign(flat), minlength=n * dim).astype(np.float32)
    offsets = np.arange(0, (n + 1) * dim, dim, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(sums, type=pa.float32()))


def dense_in_slices(batches: Iterator[pa.Array], dim: int) -> Iterator[pa.Array]:
    """The vectors of every text, summed for ``SLICE_ROWS`` texts at a time, since the sums take many times the codes' memory."""
    for codes in batches:
        for first in range(0, len(codes), SLICE_ROWS):
            yield _dense(codes.slice(first, SLICE_ROWS), dim)


@lru_cache(maxsize=None)
def _dense_from_codes(dim: int):
    """Arrow UDF: ``array<int>`` of signed 1-based slot codes to a dense ``array<float>``.

    Spark would evaluate a deterministic one again for each filter on its vectors.
    """

    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def dense(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return dense_in_slices(batches, dim)

    return dense.asNondeterministic()


class HashingEmbedder:
    """Offline signed feature-hashing embedder as a column expression."""

    repeatable = True

    def __init__(self, dim: int = 64, model: str | None = None):
        if dim < 1:
            raise ValueError("dim must be at least 1")
        self.dim = dim
        self.model = model or f"hashing-{dim}"

    def column(self, text: Column | str) -> Column:
        t = F.col(text) if isinstance(text, str) else text
        return _dense_from_codes(self.dim)(signed_slot_codes(tokens(t), self.dim))

    def embed(self, df: DataFrame, text_col: str = "text", vec_col: str = "vec",
              batch_size: int | None = None) -> DataFrame:
        """Add ``vec_col``; batch size does not change hashing results."""
        return df.withColumn(vec_col, self.column(text_col))


Transport = Callable[[str, dict], tuple[int, str]]


def _urllib_transport(url: str, payload: dict, timeout: float = 120.0) -> tuple[int, str]:
    import urllib.error
    import urllib.request

    req = urllib.request.Request(url, data=json.dumps(payload).encode("utf-8"),
                                 headers={"Content-Type": "application/json"}, method="POST")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")


def _parse_vectors(body: str) -> list[list[float]] | None:
    try:
        obj = json.loads(body)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None
    if isinstance(obj.get("embeddings"), list):
        return [list(map(float, v)) if isinstance(v, list) else [] for v in obj["embeddings"]]
    if isinstance(obj.get("embedding"), list):
        return [list(map(float, obj["embedding"]))]
    return None


class BatchEmbedder:
    """Sends texts to a model in batches inside ``mapInArrow``; subclasses say how to ask it.

    ``ask`` gets a list of texts and returns their vectors, or None if it failed.
    ``ask_one`` does so for a single text.
    """

    batch_size = 32
    repeatable = False
    max_partitions: int | None = None

    def ask(self, texts: Sequence[str]) -> list[list[float]] | None:
        raise NotImplementedError

    def ask_one(self, text: str) -> list[list[float]] | None:
        return self.ask([text])

    def embed_texts(self, texts: Sequence[str]) -> list[list[float]]:
        """Vectors for a list of texts; empty input makes no call.

        A batch that fails, is all empty or has another number of vectors is
        repeated one text at a time, where a failure is an error.
        """
        if not texts:
            return []
        vecs = self.ask(texts)
        if vecs is not None and len(vecs) == len(texts) and any(len(v) > 0 for v in vecs):
            return vecs
        out = []
        for t in texts:
            one = self.ask_one(t)
            if one is None or len(one) != 1:
                raise RuntimeError("the embedding model failed for one text")
            out.append(one[0])
        return out

    def embed(self, df: DataFrame, text_col: str = "text", vec_col: str = "vec",
              batch_size: int | None = None) -> DataFrame:
        """Add ``vec_col`` by asking the model in batches."""
        size = max(1, int(batch_size or self.batch_size))
        out_schema = T.StructType(
            [f for f in df.schema.fields if f.name != vec_col]
            + [T.StructField(vec_col, T.ArrayType(T.FloatType()))]
        )
        embedder = self

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rb in batches:
                texts = rb.column(text_col).to_pylist()
                vecs: list[list[float]] = []
                for s in range(0, len(texts), size):
                    part = [t or "" for t in texts[s:s + size]]
                    vecs.extend(embedder.embed_texts(part))
                cols = [rb.column(f.name) for f in out_schema.fields if f.name != vec_col]
                arr = pa.array(vecs, type=pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays(cols + [arr], names=[f.name for f in out_schema.fields])

        src = df.drop(vec_col) if vec_col in df.columns else df
        if self.max_partitions:
            src = src.coalesce(self.max_partitions)
        return src.mapInArrow(run, out_schema)


class HttpEmbedder(BatchEmbedder):
    """Batch client for an embedding service; the transport is injectable for tests."""

    def __init__(self, host: str = "http://localhost:11434", model: str = "bge-m3",
                 path: str = "/api/embeddings", batch_size: int = 2,
                 transport: Transport | None = None, max_partitions: int | None = None):
        self.url = host.rstrip("/") + path
        self.model = model
        self.batch_size = max(1, int(batch_size))
        self.transport = transport
        self.max_partitions = max_partitions

    def _send(self, payload: dict) -> list[list[float]] | None:
        status, body = (self.transport or _urllib_transport)(self.url, {"model": self.model, **payload})
        return _parse_vectors(body) if 200 <= status < 300 else None

    def ask(self, texts: Sequence[str]) -> list[list[float]] | None:
        return self._send({"input": list(texts)})

    def ask_one(self, text: str) -> list[list[float]] | None:
        return self._send({"prompt": text})


class TokenVectorEmbedder(BatchEmbedder):
    """A trained model given as token vectors: a text's vector is the mean over its token occurrences.

    Tokens are found as for the hashing embedder and looked up exactly among
    the table's unambiguous tokens with usable vectors of length ``dim``.  A
    text without a known token gets an empty vector.  Every worker holds the
    whole model, so one above ``max_bytes`` is refused.
    """

    repeatable = True

    def __init__(self, token_vectors: DataFrame, dim: int = 64, name: str = "token-mean",
                 max_bytes: int = 512 * 1024 * 1024):
        from passage_engine.operators.stats import token_vocabulary

        self.dim = dim
        self.model = f"{name}-{dim}"
        vocab = token_vocabulary(token_vectors).filter(F.size("vec") == dim)
        size = vocab.agg(F.sum(F.octet_length("token") + 4 * dim)).first()[0] or 0
        if size > max_bytes:
            raise ValueError(f"the token vectors take {size} bytes, more than the {max_bytes} a worker may hold")
        rows = vocab.orderBy("token").toArrow()
        matrix = np.array(rows.column("vec").to_pylist(), np.float64).reshape(-1, dim)
        places = {t: i for i, t in enumerate(rows.column("token").to_pylist())}
        self._vectors = token_vectors.sparkSession.sparkContext.broadcast((places, matrix))

    def ask(self, texts: Sequence[str]) -> list[list[float]]:
        """``texts`` are tokens with single spaces between them."""
        places, matrix = self._vectors.value
        out = []
        for text in texts:
            found = sorted(places[t] for t in text.split(" ") if t in places)
            out.append((matrix[found].sum(axis=0) / len(found)).astype(np.float32).tolist() if found else [])
        return out

    def embed(self, df: DataFrame, text_col: str = "text", vec_col: str = "vec",
              batch_size: int | None = None) -> DataFrame:
        spaced = df.withColumn("_tokens", F.array_join(tokens(text_col), " "))
        return super().embed(spaced, "_tokens", vec_col, batch_size).drop("_tokens")


def embed_chunks(chunks: DataFrame, embedder=None, text_col: str = "text", vec_col: str = "vec",
                 batch_size: int | None = None) -> DataFrame:
    """Embed a text column with the given embedder (hashing by default), asking a model once for each text."""
    from passage_engine.sources.vector_store import embed_once

    return embed_once(chunks, embedder or HashingEmbedder(), text_col, vec_col, batch_size)


def embed_queries(queries: DataFrame, embedder=None, metric: str = "cosine",
                  text_col: str = "query", vec_col: str = "qvec", fail_on_empty: bool = True) -> DataFrame:
    """Embed each query whole (no chunking, no whitespace collapse); scale for cosine.

    An empty vector back from the embedder is an error unless
    ``fail_on_empty`` is false.
    """
    m = check_metric(metric)
    out = embed_chunks(queries, embedder, text_col=text_col, vec_col=vec_col)
    if fail_on_empty:
        out = out.withColumn(
            vec_col,
            F.when(F.size(vec_col) > 0, F.col(vec_col)).otherwise(
                F.raise_error(F.lit("embedder returned an empty query vector")).cast("array<float>")
            ),
        )
    if m == "cosine":
        out = out.withColumn(vec_col, l2_normalize(vec_col))
    return out


__all__ = ["BatchEmbedder", "HashingEmbedder", "HttpEmbedder", "TokenVectorEmbedder", "embed_chunks", "embed_queries", "is_zero_or_empty"]
