"""Text column expressions.

All of them are built from Spark's own string functions, so they run inside
whole-stage code generation and need no Python worker.

Whitespace follows the JVM definitions the index format was designed around:
``\\s`` is space, tab, line feed, U+000B, form feed and carriage return (a
no-break space is not whitespace), and "trim" strips every character up to
U+0020 at both ends.  Spark's own ``trim`` strips spaces only, so we trim with
a regular expression.  Lengths and offsets are in code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of the six JVM whitespace characters.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
# Characters up to U+0020 at either end of the string; \A and \z rather than
# ^ and $ so that a trailing U+2028 or U+0085 is not taken for an end of line.
CONTROL_EDGES = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jvm_trim(c: Column | str) -> Column:
    """Strip characters up to U+0020 at both ends; NULL stays NULL."""
    return F.regexp_replace(_col(c), CONTROL_EDGES, "")


def collapse_whitespace(c: Column | str) -> Column:
    """Turn every run of JVM whitespace into a single space (no trimming)."""
    return F.regexp_replace(_col(c), WHITESPACE_RUN, " ")


def normalize_whitespace(c: Column | str) -> Column:
    """Collapse whitespace runs to one space, then JVM-trim. Idempotent."""
    return jvm_trim(collapse_whitespace(c))


def tokens(c: Column | str) -> Column:
    """Lower-cased maximal runs of letters and digits; empty for NULL text.

    Tokens are found first and lower-cased afterwards, so a letter whose lower
    case is not a letter cannot split a token.
    """
    found = F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(
        F.transform(found, lambda t: F.lower(t)),
        F.array().cast("array<string>"),
    )


def trimmed_lines(c: Column | str) -> Column:
    """Lines split at line feeds, each JVM-trimmed, empty ones dropped."""
    parts = F.split(_col(c), "\n")
    return F.filter(F.transform(parts, jvm_trim), lambda s: F.length(s) > 0)


def file_name(c: Column | str) -> Column:
    """The part of a path after its last '/', or the whole path."""
    return F.substring_index(_col(c), "/", -1)


def has_control_char(c: Column | str) -> Column:
    """True when the text holds a character below U+0020."""
    return _col(c).rlike(r"[\x00-\x1F]")
