"""Quality rules: a table of thresholds compiled into column expressions of one projection.

Each row of the table bounds one measure of a text.  All measures are built-in
functions, so the whole decision is made while the text is scanned.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passage_engine.session import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: The commonest function words of English, German, French and Spanish.
STOP_WORDS = ("the and of to in that is was for with on as at by it be from this are or an not but "
              "der die das und ist nicht ein eine zu den mit von auf für sich dem des im auch "
              "le la les et est une un des du en que pour dans sur par au qui ne pas avec "
              "el los las y es de por con para una se del al lo como más su no").split()
#: Codes of those languages, and all in a text but letters of other scripts than theirs.
STOP_WORD_LANGUAGES = ("en", "eng", "de", "deu", "ger", "fr", "fra", "fre", "es", "spa")
NOT_FOREIGN = r"[^\p{L}\p{M}]|\p{IsLatin}"


class Rule(NamedTuple):
    """A text passes if its measure lies within the bounds; None leaves a side open."""

    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("mean_word_chars", 2.0, 16.0),
    Rule("symbol_ratio", None, 0.1),
    Rule("stop_word_ratio", 0.02, None),
    Rule("dup_line_ratio", None, 0.5),
)
LEAST_WORDS = 50
MOST_REPEATED = 50


def _has_stop_words(docs: DataFrame, text: Column) -> Column:
    """Whether a text's language is one of the stop words': by its code in lang, or else by the script of most of the text."""
    latin = 2 * F.length(F.regexp_replace(text, NOT_FOREIGN, "")) <= F.length(text)
    if "lang" not in docs.columns:
        return latin
    code = F.lower(F.split(F.col("lang").cast("string"), "[-_]")[0])
    return F.when(code.rlike("^[a-z]{2,3}$") & (code != "und"), code.isin(*STOP_WORD_LANGUAGES)).otherwise(latin)


def _counts(docs: DataFrame) -> DataFrame:
    """The base counts of each text; steps that are used more than once are columns of their own."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<h:bigint,i:int>>")
    df = docs.where("doc_id is not null").select(
        "doc_id", _has_stop_words(docs, text).alias("has_stop_words"), F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    three = F.transform(F.sequence(F.lit(0), F.size("words") - 3),
                        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))
    df = df.select("*", F.when(F.size("words") >= 3, three).otherwise(F.array().cast("array<bigint>")).alias("windows"))
    # Only a text with a repeated window has its windows sorted, so that equal ones are neighbours.
    pairs = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.select("*", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), pairs).otherwise(none).alias("sorted"))

    def repeated(x: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("sorted", i - 1)["h"])
        return F.coalesce(before == x["h"], F.lit(False)) | F.coalesce(F.get("sorted", i + 1)["h"] == x["h"], F.lit(False))

    places = F.transform(F.filter("sorted", repeated), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))
    return df.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(F.flatten(places))).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"), "has_stop_words",
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"))


def measures() -> dict[str, Column]:
    """What a rule can bound, as ratios of the counts; null where a measure says nothing about the text."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {"n_words": F.col("n_words"), "mean_word_chars": F.col("word_chars") / words,
            "symbol_ratio": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
            "stop_word_ratio": F.when(F.col("has_stop_words"), F.col("n_stop_words") / words), "dup_line_ratio": F.col("n_dup_lines") / lines,
            "repeat_word_ratio": F.col("n_repeat_words") / words}


def compile_rules(rules) -> Column:
    """One condition that holds where every rule does; a null measure is within any bounds."""
    known, verdict = measures(), F.lit(True)
    for rule in rules:
        if rule.least is not None:
            verdict = verdict & F.coalesce(known[rule.measure] >= rule.least, F.lit(True))
        if rule.most is not None:
            verdict = verdict & F.coalesce(known[rule.measure] <= rule.most, F.lit(True))
    return verdict


def judge_quality(docs: DataFrame, rules=RULES) -> DataFrame:
    """Counts and verdict for each document, from doc_id, text and, if docs has it, lang; other columns are ignored.

    base_failed: under 50 words, or over half of them in three-word windows
    that the text repeats.  kept: not base_failed, and within every rule.  A
    null or empty text has no words, so it fails.

    The stop-word rule holds for English, German, French and Spanish only.  lang
    is a language code; a text without one counts as one of these languages
    unless most of it is in another script than theirs.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counts = _counts(docs)
    return counts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & compile_rules(rules)).alias("kept"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality rules over every document."""
    return judge_quality(read_table(spark, sf_dir, "documents"))
