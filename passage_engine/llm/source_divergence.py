"""How the wording of each source differs from the other sources of its language.

Only terms in enough documents of a language count.  They are found by iceberg
prefix refinement: the documents that hold a term beginning with some bytes are
counted for short prefixes first.  A prefix in too few documents goes, and every
term under it with it; the prefixes left are extended, until all terms that
remain are complete.  So the long tail of rare terms never reaches the grouping
by whole terms and sources.

A document counts once for a prefix, at the first of its sorted terms that has
it.  How many levels a term shares with the term before it in its document is
noted when the text is read, so all levels are counted exactly from one reading.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passage_engine.llm import words as w
from passage_engine.llm.steps import stored
from passage_engine.session import read_table

#: Word bytes of the pattern [^\x00-\x40\x5B-\x60\x7B-\x7F]+, for text in lower case
LETTERS = w.ALPHANUMERIC.copy()
LETTERS[ord("0"):ord("9") + 1] = False
LEAST_DOCUMENTS = 10
#: Bytes of the shortest prefixes, and how many times longer those of the next level are.
FIRST_PREFIX, LONGER = 4, 4
BEST_TERMS = 10
#: Terms whose probabilities are compared at once, for all sources of a language.
TERMS_AT_ONCE = 4096
#: Bytes of kept prefixes up to which every task gets them all; beyond that they are joined by shuffling.
SENT_PREFIXES = 16 << 20
_TALLY = "lang string, term binary, docs array<long>, found array<struct<source:string,n:long>>"


def _lists(ends: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), values)


def _coded(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    coded = column.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _tallied(batch: pa.RecordBatch) -> pa.RecordBatch:
    """For each lang and term the occurrences by source, and the documents to count it for at every level."""
    data, at = w.text_bytes(batch.column("text"))
    data = w.LOWER[data]
    words = w.find_words(data, at, LETTERS)
    ends = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int64)
    term, names = _coded(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data[LETTERS[data]])]))
    order = pc.sort_indices(names).to_numpy()
    names, rank = names.take(pa.array(order)), np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))

    size = max(1, len(names))
    pairs, times = np.unique(w.owners(words.first) * size + rank[term], return_counts=True)
    doc, term = np.divmod(pairs, size)
    follows = np.zeros(len(pairs), bool)
    follows[1:] = doc[1:] == doc[:-1]
    # Number of levels at which a term has the same prefix as the term before it in its document.
    shared, length, levels = np.zeros(len(pairs), np.int64), FIRST_PREFIX, 1
    longest = pc.max(pc.binary_length(names)).as_py() or 0
    while length <= longest:
        head = pc.binary_slice(names, 0, length)
        block = np.concatenate([[0], np.cumsum(pc.not_equal(head[1:], head[:-1]).to_numpy(zero_copy_only=False))])[term]
        shared[1:] += follows[1:] & (block[1:] == block[:-1])
        length, levels = length * LONGER, levels + 1

    lang, langs = _coded(batch.column("lang"))
    source, sources = _coded(batch.column("source"))
    row = lang[doc] * size + term
    rows, row = np.unique(row, return_inverse=True)
    docs = np.bincount(row * levels + shared, minlength=len(rows) * levels).reshape(-1, levels).cumsum(axis=1)
    held, place = np.unique(row * len(sources) + source[doc], return_inverse=True)
    n = np.bincount(place, times, len(held)).astype(np.int64)
    # The empty term stands for the documents themselves, so that a source without any word is known too.
    known = np.unique(lang * len(sources) + source)
    source = pa.array(np.concatenate([known, held]) % len(sources))
    found = pa.StructArray.from_arrays([sources.take(source), pa.array(np.concatenate([np.zeros(len(known), np.int64), n]))], ["source", "n"])
    per_row = np.concatenate([np.bincount(known // len(sources), minlength=len(langs)), np.bincount(held // len(sources), minlength=len(rows))])
    docs = np.concatenate([np.zeros((len(langs), levels), np.int64), docs])
    terms = pa.concat_arrays([pa.array([b""] * len(langs), pa.binary()), names.take(pa.array(rows % size)).cast(pa.binary())])
    return pa.RecordBatch.from_arrays([langs.take(pa.array(np.concatenate([np.arange(len(langs)), rows // size]))), terms,
                                       _lists(np.arange(1, len(docs) + 1) * levels, pa.array(docs.ravel())), _lists(np.cumsum(per_row), found)],
                                      ["lang", "term", "docs", "found"])


def tally_terms(docs: DataFrame) -> DataFrame:
    """Term counts of docs (text, lang, source), summed only within each few megabytes of text."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, at in w.slices(batch.column("text"), 16 << 20):
                yield _tallied(batch.slice(row, len(at) - 1))

    known = docs.select("text", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")))
    return known.mapInArrow(tally, _TALLY)


def _only(rows: DataFrame, kept: DataFrame, column: str) -> DataFrame:
    """rows whose lang and `column` are in kept, which is broadcast if it is small."""
    size = kept.agg(F.sum(F.octet_length("lang") + F.octet_length(column) + 16)).first()[0] or 0
    return rows.join(F.broadcast(kept) if size <= SENT_PREFIXES else kept, ["lang", column], "left_semi")


def frequent_terms(tallies: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, term): terms in at least `least` documents of a language, found prefix by prefix."""
    rows, level, length = tallies.where("octet_length(term) > 0").select("lang", "term", "docs"), 1, FIRST_PREFIX
    while True:
        headed = rows.withColumn("head", F.expr(f"substring(term, 1, {length})"))
        here = F.expr(f"element_at(docs, least({level}, size(docs)))")
        kept = stored(headed.groupBy("lang", "head").agg(F.sum(here).alias("docs")).where(F.col("docs") >= least).select("lang", "head"), "prefixes")
        longest = kept.agg(F.max(F.octet_length("head"))).first()[0] or 0
        if longest < length:  # every prefix left is a whole term
            return kept.withColumnRenamed("head", "term")
        rows = _only(headed, kept, "head").drop("head")
        level, length = level + 1, length * LONGER


def _share(count: str, total: str, terms: str) -> Column:
    """1 + floor(10^9 (count + 2) / (total + 2 terms)), exact for any counts."""
    return F.expr(f"1 + (cast(1000000000 as decimal(10,0)) * (cast({count} as decimal(20,0)) + 2)) div (cast({total} as decimal(20,0)) + 2 * {terms})")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the distance of every two sources of a language, summed over its terms.

    shares has lang, source, term and p where the source has the term; groups has
    lang, source, terms (kept terms of the language), sources and rest, the p of a term
    that the source lacks.  Terms are dealt out in blocks with all sources in
    each.  A block has at least as many terms as there are sources, so that the
    partial sums are never more than the probabilities they come from.
    """
    blocks = F.expr(f"1 + terms div greatest({TERMS_AT_ONCE}, sources)")
    known = groups.withColumn("blocks", blocks)
    rows = (shares.join(known.select("lang", "blocks").distinct(), "lang")
            .select("lang", F.expr("pmod(xxhash64(term), blocks)").alias("block"), "source", "term", "p"))
    rest = known.select("lang", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"), "source",
                        F.lit(None).cast("binary").alias("term"), F.col("rest").alias("p"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        absent = pc.is_null(table.column("term"))
        base, own = table.filter(absent), table.filter(pc.invert(absent))
        names = base.column("source").combine_chunks()
        terms = own.column("term").combine_chunks().dictionary_encode()
        p = np.repeat(base.column("p").to_numpy()[:, None], len(terms.dictionary), axis=1)
        p[pc.index_in(own.column("source"), names).to_numpy(), terms.indices.to_numpy()] = own.column("p").to_numpy()
        value = np.stack([((p - q) ** 2 // (p + q)).sum(axis=1) for q in p])
        a, b = np.nonzero(~np.eye(len(p), dtype=bool))
        lang = pa.array([table.column("lang")[0].as_py()] * len(a), pa.string())
        return pa.table([lang, names.take(pa.array(a)), names.take(pa.array(b)), pa.array(value[a, b].astype(np.int64))],
                        ["lang", "source", "item", "value"])

    parts = rows.unionByName(rest).groupBy("lang", "block").applyInArrow(compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, best: int = BEST_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part `pair` ranks the other sources of the language by their distance, part `term`
    the source's own terms that are more frequent in it than in the whole language, up
    to rank `best`.  docs needs text, lang and source; other columns are ignored.  Null
    counts as an empty text or name, and a repeated row is a document of its own.  A
    source without terms is compared like any other; in a language without frequent
    terms all distances are 0.  Equal values are ranked by item.
    """
    tallies = stored(tally_terms(docs), "tallies")
    terms = stored(frequent_terms(tallies, least), "terms")
    counts = _only(tallies, terms, "term").select("lang", "term", F.inline("found"))
    counts = stored(counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")), "counts")

    groups = tallies.where("octet_length(term) = 0").select("lang", F.inline("found")).select("lang", "source").distinct()
    groups = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    groups = groups.join(terms.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").fillna(0, ["total", "terms"])
    lang = Window.partitionBy("lang")
    groups = stored(groups.select("*", F.count("*").over(lang).alias("sources"), F.sum("total").over(lang).alias("all")), "groups")

    shares = (counts.withColumn("n_all", F.sum("n").over(Window.partitionBy("lang", "term"))).join(groups, ["lang", "source"])
              .select("lang", "source", "term", _share("n", "total", "terms").alias("p"), _share("n_all", "all", "terms").alias("q")))
    rest = groups.withColumn("rest", F.when(F.col("terms") > 0, _share("0", "total", "greatest(terms, 1)")).otherwise(1))
    pairs = source_distances(shares.drop("q"), rest).withColumn("part", F.lit("pair"))
    own = shares.where("p > q").select("lang", "source", F.col("term").cast("string").alias("item"), _distance("p", "q").alias("value"), F.lit("term").alias("part"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = own.withColumn("rank", rank).where(F.col("rank") <= best).unionByName(pairs.withColumn("rank", rank))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def document_source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(read_table(spark, sf_dir, "documents"))
