"""Hash expressions: shard routing and the feature-hashing embedder's slots.

Shard routing must agree with indexes written by JVM tools, which place a
document by ``abs(String.hashCode(doc_id)) % shards``.  ``String.hashCode``
folds ``h = 31 * h + u`` over the UTF-16 code units of the string, wrapping to
a signed 32-bit integer.  We fold over the UTF-16BE bytes of the id modulo
2^32 in ``bigint``, convert to signed, and take ``abs`` in 64 bits, so the
smallest int gives shard 0 instead of a negative shard.  Characters above
U+FFFF contribute their two surrogates, exactly as on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_string_hash(c: Column | str) -> Column:
    """JVM ``String.hashCode`` of a string column, as a signed ``bigint``."""
    hx = F.hex(F.encode(_col(c).cast("string"), "UTF-16BE"))
    n_units = (F.length(hx) / 4).cast("int")
    folded = F.aggregate(
        F.sequence(F.lit(0), n_units - 1),
        F.lit(0).cast("bigint"),
        lambda h, i: (
            h * 31 + F.conv(F.substring(hx, i * 4 + 1, 4), 16, 10).cast("bigint")
        )
        % _TWO_32,
    )
    unsigned = F.when(n_units == 0, F.lit(0).cast("bigint")).otherwise(folded)
    return F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)


def shard_of(c: Column | str, shards: int) -> Column:
    """``abs(hashCode(id)) % shards`` with ``abs`` in 64 bits; always in range."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    return (F.abs(java_string_hash(c)) % shards).cast("int")


def md5_prefix32(c: Column | str) -> Column:
    """Unsigned 32-bit value of the first 8 hex digits of the MD5 of the UTF-8 bytes."""
    return F.conv(F.substring(F.md5(_col(c)), 1, 8), 16, 10).cast("bigint")


def signed_slot_codes(token_array: Column, dim: int) -> Column:
    """Per token, ``slot + 1`` when the sign is +1 and ``-(slot + 1)`` when -1.

    The slot is ``h % dim`` and the sign is + when ``h div dim`` is even
    (signed feature hashing, Weinberger et al., ICML 2009).  Packing slot and
    sign into one small integer keeps the array Arrow-friendly for the
    vectorised sum that turns it into a dense vector.
    """
    def code(t: Column) -> Column:
        h = md5_prefix32(t)
        slot1 = (h % dim + 1).cast("int")
        return F.when(F.floor(h / dim) % 2 == 0, slot1).otherwise(-slot1)

    return F.transform(token_array, code)


def content_digest(text: str = "text", vec: str = "vec") -> Column:
    """SHA-256 of a chunk's text and vector; equal content, -0.0 taken as 0.0, gives equal digests."""
    numbers = F.transform(vec, lambda x: F.when(x == 0, F.lit(0.0).cast("float")).otherwise(x))
    return F.sha2(F.to_json(F.struct(F.col(text).alias("t"), numbers.alias("v"))), 256)
