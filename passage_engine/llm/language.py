"""Word-level language identification with a linear-chain conditional random field.

Each word is labelled in its context, so text that switches language is
handled; a document's language is the one with the largest share of its words.
Word scores come from character n-grams, which are affixes where they touch a
word's edge, and from a lexicon of known words.  Transitions between the labels
of neighbouring words are learned along with them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passage_engine.llm import words as w
from passage_engine.llm.steps import documents
from passage_engine.session import read_table

UNKNOWN = "und"
#: The model is fitted on about so many distinct labelled texts at most, and on so many of their words.
TRAINING_DOCS = 2_000
TRAINING_WORDS = 200_000
_SLOTS = 1 << 16
_LETTERS = np.array([0] * 97 + list(range(97, 123)) + [0] * 5 + list(range(128, 256)), np.uint8)
_LONGEST = 64  # words of a training sequence


class Model(NamedTuple):
    """Weights of n-gram slots and lexicon slots by label, and of the step from one label to the next."""

    labels: list[str]
    grams: np.ndarray
    lexicon: np.ndarray
    known: np.ndarray
    steps: np.ndarray


class Features(NamedTuple):
    """Two n-gram slots for each letter byte, a lexicon slot for each word, and where words begin in the bytes."""

    grams: np.ndarray
    words: np.ndarray
    hashes: np.ndarray
    begins: np.ndarray
    first: np.ndarray


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, w.Words]:
    """Letters of lower-cased texts (0 elsewhere), text offsets, and the words."""
    texts = pc.binary_join_element_wise(pc.utf8_lower(pc.fill_null(texts, "")), "", "\n")
    data, at = w.text_bytes(texts)
    letters = _LETTERS[data]
    return letters, at, w.find_words(letters, at, w.NOT_SPACE & (np.arange(256) > 0))


def word_features(letters: np.ndarray, found: w.Words) -> Features:
    """n-grams of 3 and 5 bytes around each letter; what lies beyond the word's edge does not count."""
    x = np.concatenate([[0, 0], letters, [0, 0]]).astype(np.uint32)
    a, b, c, d, e = (x[i:i + len(letters)] for i in range(5))
    three = b | c << np.uint32(8) | d << np.uint32(16)
    far = np.where(b > 0, a, 0) | np.where(d > 0, e, 0) << np.uint32(8)
    inside = letters > 0
    three, far = three[inside], far[inside]
    slot = np.stack([(three * np.uint32(0x9E3779B1)) >> np.uint32(16), ((three * np.uint32(0x85EBCA6B)) ^ (far * np.uint32(0xC2B2AE35))) >> np.uint32(16)])
    hashes = w.word_hashes(letters, found)
    size = found.ends - found.starts
    return Features(slot.astype(np.int64), (hashes >> np.uint64(48)).astype(np.int64), hashes, np.cumsum(size) - size, found.first)


def scores(model: Model, f: Features) -> np.ndarray:
    """Each word's score for each label."""
    out = np.empty((len(f.words), len(model.labels)), np.float32)
    known = (model.known[f.words] == f.hashes)[:, None]
    for k in range(0, len(out), 1 << 16):
        a, b = f.begins[k], f.begins[k + (1 << 16)] if k + (1 << 16) < len(out) else f.grams.shape[1]
        letters = model.grams[f.grams[0, a:b]] + model.grams[_SLOTS + f.grams[1, a:b]]
        out[k:k + (1 << 16)] = np.add.reduceat(letters, f.begins[k:k + (1 << 16)] - a, axis=0)
    return out + known * model.lexicon[f.words]


def forward_backward(score: np.ndarray, steps: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The probability of each label at each word, given the whole text.

    first bounds the texts in score.  All texts advance together, the longest
    in front, so that those still running are always the leading ones.
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    start, size = first[:-1][order], size[order]
    local, move = np.exp(score - score.max(axis=1, keepdims=True)), np.exp(steps - steps.max()).astype(np.float32)
    running = np.searchsorted(-size, -np.arange(1, (size[0] if len(size) else 0) + 1), "right")
    ahead, out = np.ones((len(size), score.shape[1]), np.float32), np.empty_like(local)
    for t, n in enumerate(running.tolist()):
        p = local[start[:n] + t] * (ahead[:n] @ move if t else 1)
        ahead[:n] = out[start[:n] + t] = p / p.sum(axis=1, keepdims=True)
    back = np.ones((len(size), score.shape[1]), np.float32)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = start[:n] + t
        both = out[at] * back[:n]
        out[at] = both / both.sum(axis=1, keepdims=True)
        p = (local[at] * back[:n]) @ move.T
        back[:n] = p / p.sum(axis=1, keepdims=True)
    return out


def _spliced(first: np.ndarray, label: np.ndarray, most: int, rng) -> tuple[np.ndarray, np.ndarray]:
    """Training sequences of words and labels, spliced from runs of different texts.

    Documents carry one label each, which alone would teach that a language never changes.
    """
    runs, total = [], 0
    while total < most:
        for text in rng.permutation(len(label)):
            a, b = first[text], first[text + 1]
            if a < b:
                size = min(b - a, int(rng.geometric(0.04)))
                start = rng.integers(a, b - size + 1)
                runs.append((np.arange(start, start + size), np.full(size, label[text])))
                total += size
            if total >= most:
                break
    words, labels = (np.concatenate(x) for x in zip(*runs))
    n = max(1, len(words) // _LONGEST)
    length = min(len(words), _LONGEST)
    return words[:n * length].reshape(n, length), labels[:n * length].reshape(n, length)


def fit(texts: pa.Array, langs: list[str], most_words: int = TRAINING_WORDS, rounds: int = 12, seed: int = 7) -> Model:
    """Maximum-likelihood weights by gradient steps over small batches of sequences."""
    labels = sorted(set(langs))
    k, rng = len(labels), np.random.default_rng(seed)
    letters, _, found = features(texts)
    model = Model(labels, np.zeros((2 * _SLOTS, k), np.float32), np.zeros((_SLOTS, k), np.float32), np.zeros(_SLOTS, np.uint64), np.zeros((k, k), np.float32))
    if not len(found.starts):
        return model
    f = word_features(letters, found)
    known, count = np.unique(f.hashes, return_counts=True)
    known = known[count >= 3]
    model.known[(known >> np.uint64(48)).astype(np.int64)] = known
    ends = np.append(f.begins[1:], f.grams.shape[1])
    words, gold = _spliced(f.first, np.array([labels.index(x) for x in langs]), most_words, rng)
    squares = [np.full_like(x, 1e-6) for x in (model.grams, model.lexicon, model.steps)]
    for _ in range(rounds):
        for batch in np.array_split(rng.permutation(len(words)), max(1, len(words) // 128)):
            at = words[batch].ravel()
            size = ends[at] - f.begins[at]
            begins = np.cumsum(size) - size
            letter = np.arange(size.sum()) - np.repeat(begins - f.begins[at], size)
            part = Features(f.grams[:, letter], f.words[at], f.hashes[at], begins, np.arange(len(batch) + 1) * words.shape[1])
            score = scores(model, part)
            error = -forward_backward(score, model.steps, part.first)
            truth = gold[batch].ravel()
            error[np.arange(len(truth)), truth] += 1
            by_letter = np.repeat(error, size, axis=0)
            gram = np.stack([np.bincount(part.grams[0], by_letter[:, j], _SLOTS) for j in range(k)], 1), \
                np.stack([np.bincount(part.grams[1], by_letter[:, j], _SLOTS) for j in range(k)], 1)
            lexicon = np.stack([np.bincount(part.words, error[:, j] * (model.known[part.words] == part.hashes), _SLOTS) for j in range(k)], 1)
            gradients = (np.concatenate(gram), lexicon, _step_errors(score, model.steps, part.first, truth))
            for weight, square, g in zip((model.grams, model.lexicon, model.steps), squares, gradients):
                square += g * g
                weight += 0.1 * g / np.sqrt(square) - 1e-5 * weight
    return model


def _step_errors(score: np.ndarray, steps: np.ndarray, first: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """How often each step between labels happens in the truth, less how often the model expects it."""
    k, length = len(steps), int(first[1])
    local = np.exp(score - score.max(axis=1, keepdims=True)).reshape(-1, length, k)
    move, truth = np.exp(steps - steps.max()), truth.reshape(-1, length)
    ahead, back = np.ones_like(local), np.ones_like(local)
    for t in range(length):
        p = local[:, t] * (ahead[:, t - 1] @ move if t else 1)
        ahead[:, t] = p / p.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        p = (local[:, t + 1] * back[:, t + 1]) @ move.T
        back[:, t] = p / p.sum(axis=1, keepdims=True)
    pair = ahead[:, :-1, :, None] * move * (local * back)[:, 1:, None, :]
    pair /= pair.sum(axis=(2, 3), keepdims=True)
    seen = np.bincount((truth[:, :-1] * k + truth[:, 1:]).ravel(), minlength=k * k).reshape(k, k)
    return seen - pair.sum(axis=(0, 1))


def _label(model):
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def run(batches):
        m = model.value
        for batch in batches:
            column = batch.column("text")
            for row, _, offsets in w.slices(column, 8 << 20):
                texts, n = column.slice(row, len(offsets) - 1), len(offsets) - 1
                letters, at, found = features(texts)
                share = np.zeros((n, len(m.labels)))
                if len(found.starts) and m.labels:
                    sure = forward_backward(scores(m, word_features(letters, found)), m.steps, found.first)
                    total = np.concatenate([np.zeros((1, sure.shape[1])), np.cumsum(sure, axis=0, dtype=np.float64)])
                    share = (total[found.first[1:]] - total[found.first[:-1]]) / np.maximum(np.diff(found.first), 1)[:, None]
                names, best = [], []
                plain = np.add.reduceat((letters > 0) & (letters < 128), at[:-1]) if n else []
                for i in range(n):
                    # Bytes above ASCII may be signs only, so a text without a-z is looked at again.
                    if not m.labels or found.first[i] == found.first[i + 1] or not plain[i] and not any(map(str.isalpha, texts[i].as_py())):
                        names.append(UNKNOWN)
                        best.append(0.0)
                    else:
                        names.append(m.labels[int(share[i].argmax())])
                        best.append(min(1.0, float(share[i].max())))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, n), pa.array(names, pa.string()), pa.array(best, pa.float64())], schema=schema)

    return run


def _share(sizes: list[int], most: int) -> int:
    """How many texts each language may give, so that all give `most` at most; what small ones leave goes to the others."""
    for k, size in enumerate(sorted(sizes)):
        if size * (len(sizes) - k) > most:
            return max(1, most // (len(sizes) - k))
        most -= size
    return max(sizes, default=1)


def training_texts(labelled: DataFrame, most: int) -> DataFrame:
    """Distinct (text, lang) of every language, always the same ones: those with the smallest hash of the text.

    There are about `most` of them at most, as sizes are estimates, or one for each language if that is more.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()
    share, order = _share([r.n for r in sizes], most), F.xxhash64("text")
    # Of a large language only about twice its share is looked at more closely, and some more so that none falls short.
    sizes = labelled.sparkSession.createDataFrame([(r.lang, max(1, r.n)) for r in sizes], "lang string, n long")
    rows = rows.join(F.broadcast(sizes), "lang").where(F.pmod(order, "n") < 2 * share + 50).select("text", "lang").distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(order, "text"))
    return rows.withColumn("place", place).where(F.col("place") <= share).orderBy(order, "text", "lang").select("text", "lang")


def identify_languages(docs: DataFrame, labelled: DataFrame, most_docs: int = TRAINING_DOCS) -> DataFrame:
    """(doc_id, lang_pred, score): the language of each whole text, and the mean probability of its words for it.

    labelled has text and lang; the model learns from about most_docs of its
    distinct texts at most, with every language among them.  A text that is null or has no letter
    is `und` with score 0, as is every text if nothing is labelled.  docs needs
    doc_id and text; other columns are ignored.
    """
    sample = training_texts(labelled, most_docs).toArrow()
    model = fit(sample.column("text").combine_chunks(), sample.column("lang").to_pylist())
    model = docs.sparkSession.sparkContext.broadcast(model)
    return documents(docs).mapInArrow(_label(model), "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, which no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, sf_dir, "documents")
    return identify_languages(docs, docs.where(~held_out())).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
