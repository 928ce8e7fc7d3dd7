"""Overlapping text windows that prefer to end at a full stop.

For normalised text of length L (code points), window W and overlap O, start
at i = 0 and, while i < L, take the slice [i, min(i + W, L)).  If the slice's
last '.' sits at a 0-based index of at least floor(0.6 W) the piece ends just
after it, otherwise the piece is the whole slice.  Emit the piece and advance
by max(1, len(piece) - O).

* ``tail="stop"`` ends right after the first piece that reaches L.
* ``tail="slide"`` keeps going until i reaches L, so the last characters come
  again as ever shorter suffixes (the behaviour of the original JVM chunker).

The stop-mode pieces are a prefix of the slide-mode pieces.  Each start depends
on the cut before it, so a text is walked once from its start.  Spark's strings
are UTF-8 and finds a character by counting from the first, which makes such a
walk quadratic in column functions; an Arrow function walks a string that
can be indexed, in time proportional to its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

TAILS = ("stop", "slide")

PIECE_TYPE = "array<struct<start:int,text:string>>"

#: Bytes of text whose pieces a task holds at once, unless one text is longer.
SLICE_BYTES = 4 << 20


def check_chunk_params(window: int, overlap: int, tail: str) -> None:
    if window < 1:
        raise ValueError("window must be at least 1")
    if not 0 <= overlap < window:
        raise ValueError("overlap must satisfy 0 <= overlap < window")
    if tail not in TAILS:
        raise ValueError(f"tail must be one of {TAILS}")


def piece_spans(text: str, window: int, overlap: int, tail: str) -> list[tuple[int, int]]:
    """(start, end) of every piece of one normalised text."""
    least_stop, length, at, spans = int(window * 0.6), len(text), 0, []
    while at < length:
        end = min(at + window, length)
        stop = text.rfind(".", at + least_stop, end)
        end = stop + 1 if stop >= 0 else end
        spans.append((at, end))
        if tail == "stop" and end == length:
            break
        at = max(at + 1, end - overlap)
    return spans


def _cut(texts: pa.Array, window: int, overlap: int, tail: str) -> pa.Array:
    starts, parts, counts = [], [], [0]
    for text in texts:
        text = text.as_py() or ""
        spans = piece_spans(text, window, overlap, tail)
        starts += [a for a, _ in spans]
        parts += [text[a:b] for a, b in spans]
        counts.append(len(starts))
    rows = pa.StructArray.from_arrays([pa.array(np.array(starts, np.int32)), pa.array(parts, pa.string())], ["start", "text"])
    return pa.ListArray.from_arrays(pa.array(np.array(counts, np.int32)), rows)


def cut_in_slices(batches: Iterator[pa.Array], window: int, overlap: int, tail: str) -> Iterator[pa.Array]:
    """The pieces of every text, in arrays made from about ``SLICE_BYTES`` of text each.

    A batch can hold thousands of long texts, so its pieces are handed on
    while it is cut, never held all at once.
    """
    for texts in batches:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        end, first = np.cumsum(sizes), 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(end, end[first] - sizes[first] + SLICE_BYTES, "right")))
            yield _cut(texts.slice(first, last - first), window, overlap, tail)
            first = last


@lru_cache(maxsize=None)
def _cutter(window: int, overlap: int, tail: str):
    @F.arrow_udf(PIECE_TYPE)
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return cut_in_slices(batches, window, overlap, tail)

    return pieces


def chunk_pieces(text: Column, window: int = 1400, overlap: int = 200, tail: str = "stop") -> Column:
    """``array<struct<start int, text string>>`` of the pieces of already normalised text; NULL has none."""
    check_chunk_params(window, overlap, tail)
    return _cutter(window, overlap, tail)(text)
