"""Words and rolling hashes over the raw UTF-8 bytes of an Arrow text column.

Everything works on whole batches with numpy.  A word is a maximal run of
non-separator bytes; separators are ASCII, so cutting bytes never cuts a
character.  Hashes are 64-bit polynomial hashes: equal content gives equal
hashes wherever it stands, in any batch on any machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def _table(separators) -> np.ndarray:
    keep = np.ones(256, bool)
    keep[list(separators)] = False
    return keep


#: Word bytes of the pattern [^\x20\x09-\x0D]+
NOT_SPACE = _table([0x20, *range(0x09, 0x0E)])
#: Word bytes of the pattern [^\x00-\x2F\x3A-\x60\x7B-\x7F]+, for text in lower case
ALPHANUMERIC = _table([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


class Words(NamedTuple):
    """Byte spans of all words, and where each text's words begin in them (one entry more than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column back to back, and each text's offset in them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    every = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return every[at[0]:at[-1]], at - at[0]


def slices(column: pa.Array, most: int = 4 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of at most `most` bytes together (one text at least): first row, bytes, offsets."""
    data, at = text_bytes(column)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(at, at[i] + most, "right")) - 1)
        yield i, data[at[i]:at[j]], at[i:j + 1] - at[i]
        i = j


def find_words(data: np.ndarray, at: np.ndarray, keep: np.ndarray) -> Words:
    """Maximal runs of kept bytes; no run crosses from one text into the next."""
    inside = keep[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = at[:-1] < at[1:]
    begins[at[:-1][full]] = inside[at[:-1][full]]
    stops[at[1:][full] - 1] = inside[at[1:][full] - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, at))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        both.append(np.cumprod(p, dtype=np.uint64))
    return both[0], both[1]


def _sums(values: np.ndarray, up: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return total


def rolling_hashes(values: np.ndarray, k: int) -> np.ndarray:
    """A hash of each k consecutive 64-bit values."""
    out = np.empty(max(0, len(values) - k + 1), np.uint64)
    up, down = _powers(BLOCK + (1 << (k - 1).bit_length()) + 1)
    for a in range(0, len(out), BLOCK):
        total = _sums(values[a:a + BLOCK + k - 1], up)
        n = len(total) - k
        out[a:a + BLOCK] = mix((total[k:] - total[:-k]) * down[:n])
    return out


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """A hash of each word's bytes."""
    starts, ends, _ = words
    out = np.empty(len(starts), np.uint64)
    up, down = _powers(BLOCK + 2)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = int(np.searchsorted(ends, low + BLOCK, "right"))
        if j <= i:  # one word longer than a block
            digest = hashlib.blake2b(data[low:ends[i]].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        total = _sums(_BYTE[data[low:ends[j - 1]]], up)
        s = starts[i:j] - low
        out[i:j] = mix((total[ends[i:j] - low] - total[s]) * down[s])
        i = j
    return out


def owners(first: np.ndarray) -> np.ndarray:
    """For each word, the index of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def hashes_at(data: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """A hash of the k bytes from each of the given places, which rise."""
    out = np.empty(len(places), np.uint64)
    up, down = _powers(BLOCK + (1 << (k - 1).bit_length()) + 1)
    i = 0
    while i < len(places):
        low = places[i]
        j = int(np.searchsorted(places, low + BLOCK))
        total = _sums(_BYTE[data[low:places[j - 1] + k]], up)
        at = places[i:j] - low
        out[i:j] = mix((total[at + k] - total[at]) * down[at])
        i = j
    return out


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n places lie in a stretch of the given length from any of the starts."""
    edge = np.bincount(starts, minlength=n + 1) - np.bincount(np.minimum(starts + length, n), minlength=n + 1)
    return np.cumsum(edge[:n]) > 0
