"""Toxicity with a classifier chain: each category is predicted knowing the ones before it.

Every link of the chain is a linear model over the words and word beginnings of
a text, plus the probabilities that the earlier links gave.  In training those
come from models that have not seen the row (out of fold), so a later link
learns how far an earlier one can be trusted on new text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passage_engine.llm import words as w
from passage_engine.llm.steps import documents, some_rows
from passage_engine.session import read_table

#: Degrees of toxicity, the highest first; the last is the verdict.  Labels tell only toxic from clean, so the
#: higher degrees are the toxic texts with a larger share of toxic wording than these parts of all labelled toxic texts.
CATEGORIES = ("severe", "strong", "toxic")
_ABOVE = (2 / 3, 1 / 3)

#: Labelled rows of either kind that the chain is fitted on at most, and the text features it uses.
TRAINING_ROWS = 3_000
FEATURES = 1_500
#: The verdict counts a feature up to so many times; degrees go by its share, in occurrences for so many words.
ENOUGH = 5
WORDS = 100
FOLDS = 5
THRESHOLD = 0.5
#: Lengths in bytes of the word beginnings that count as features; whole words do too.
_STEMS = (4, 5, 6)


class Chain(NamedTuple):
    """Known feature hashes, rising, and for each category the weights of features, earlier links and a constant."""

    known: np.ndarray
    weights: list[np.ndarray]


def _found(data: np.ndarray, at: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(text, feature) of every word and word beginning."""
    data = w.LOWER[data]
    found = w.find_words(data, at, w.ALPHANUMERIC)
    owner, out = w.owners(found.first), [(w.owners(found.first), w.word_hashes(data, found))]
    for size in _STEMS:
        long = np.flatnonzero(found.ends - found.starts > size)
        stems = w.Words(found.starts[long], found.starts[long] + size, found.first)
        out.append((owner[long], w.word_hashes(data, stems) ^ np.uint64(size)))
    return out


def _present(data: np.ndarray, at: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of text and known feature, how often the text has it, up to ENOUGH times, and how often in WORDS words."""
    slots = np.zeros(1 << 16, bool)
    slots[(known >> np.uint64(48)).astype(np.int64)] = True
    texts, columns = [], []
    found = _found(data, at)
    words = np.bincount(found[0][0], minlength=len(at) - 1)
    for owner, hashes in found:
        maybe = np.flatnonzero(slots[(hashes >> np.uint64(48)).astype(np.int64)])
        column = np.searchsorted(known, hashes[maybe])
        hit = known[np.minimum(column, len(known) - 1)] == hashes[maybe]
        texts.append(owner[maybe][hit])
        columns.append(column[hit])
    pairs, count = np.unique(np.concatenate(texts) * len(known) + np.concatenate(columns), return_counts=True)
    text = pairs // len(known)
    return text, pairs % len(known), np.minimum(count, ENOUGH), WORDS * count / words[text]


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of a regularised logistic model; both classes weigh the same."""
    weight, square = np.zeros(x.shape[1], np.float32), np.full(x.shape[1], 1e-6, np.float32)
    positive = max(1, int(y.sum()))
    balance = np.where(y > 0, len(y) / (2 * positive), len(y) / (2 * max(1, len(y) - positive))).astype(np.float32)
    for _ in range(rounds):
        gradient = x.T @ (balance * (y - _probability(x @ weight))) / len(y) - 1e-4 * weight
        square += gradient * gradient
        weight += 0.3 * gradient / np.sqrt(square)
    return weight


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def degrees(wording: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """0/1 labels, one column for each category, from the share of toxic wording in each text."""
    return np.stack([toxic & (wording > bound) for bound in np.quantile(wording[toxic], _ABOVE)] + [toxic], axis=1)


def fit(texts: pa.Array, toxic: np.ndarray, most_features: int = FEATURES) -> Chain:
    """Fit a chain to texts in any languages and whether each is toxic.

    Toxic wording is what the labelled toxic texts hold more often than the others.
    """
    counts, toxic = {}, toxic > 0
    for row, data, at in w.slices(texts):
        pairs = np.unique(np.stack([np.concatenate(x).astype(np.uint64) for x in zip(*_found(data, at))]), axis=1)
        for side in (True, False):
            here = toxic[row + pairs[0].astype(np.int64)] == side
            for h, n in zip(*(x.tolist() for x in np.unique(pairs[1][here], return_counts=True))):
                counts.setdefault(h, [0, 0])[side] += n
    many, few = max(1, toxic.sum()), max(1, (~toxic).sum())
    # Most telling first: how far the shares of toxic and other texts with the feature lie apart.  On a
    # square-root scale chance moves any share alike, so one bound, of four deviations, parts signal from noise.
    noise = 2 * np.sqrt(1 / many + 1 / few)
    gap = {h: x for h, (c, t) in counts.items() if abs(x := np.sqrt(t / many) - np.sqrt(c / few)) > noise}
    known = np.array(sorted(sorted(gap, key=lambda h: (-abs(gap[h]), h))[:most_features]), np.uint64)
    if not len(known) or toxic.all() or not toxic.any():
        return Chain(known[:0], [])
    x = np.zeros((len(texts), len(known) + len(CATEGORIES)), np.float32)
    x[:, len(known)] = 1
    counts = np.zeros((len(texts), len(known)), np.float32)
    for row, data, at in w.slices(texts):
        text, column, count, share = _present(data, at, known)
        counts[row + text, column], x[row + text, column] = count, share
    labels = degrees(x[:, :len(known)] @ np.array([gap[h] > 0 for h in known.tolist()], np.float32), toxic)
    fold, weights, last = np.arange(len(texts)) % FOLDS, [], labels.shape[1] - 1
    for k in range(last + 1):
        if k == last:
            x[:, :len(known)] = counts
        y, seen = labels[:, k].astype(np.float32), x[:, :len(known) + 1 + k]
        weights.append(_logistic(seen, y))
        if k < last:
            for part in range(FOLDS):
                x[fold == part, len(known) + 1 + k] = _probability(seen[fold == part] @ _logistic(seen[fold != part], y[fold != part]))
    return Chain(known, weights)


def predict(chain: Chain, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The probability of each category for each text."""
    n, f, last = len(at) - 1, len(chain.known), len(chain.weights) - 1
    out = np.zeros((n, len(chain.weights)))
    text, column, count, share = _present(data, at, chain.known)
    for k, weight in enumerate(chain.weights):
        out[:, k] = _probability(np.bincount(text, weight[column] * (count if k == last else share), n) + weight[f] + out[:, :k] @ weight[f + 1:])
    return out


def _classify(chain, names):
    def run(batches):
        c = chain.value
        for batch in batches:
            for row, data, at in w.slices(batch.column("text")):
                n = len(at) - 1
                found = predict(c, data, at) if c.weights else np.zeros((n, len(names)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, n), *(pa.array(x.copy()) for x in found.T)], ["doc_id", *names])

    return run


def classify_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, a probability for each category (p_severe, p_strong, p_toxic), and the verdict `toxic`.

    labels has doc_id and toxic (0 or 1) for some of docs.  The chain learns
    from at most most_rows of either kind, picked by a hash of the id.  Without
    both kinds nothing is called toxic.  A null text counts as empty.  docs needs
    doc_id and text; other columns are ignored.
    """
    rows = labels.where("doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = some_rows(rows.where("toxic = 1"), most_rows, "doc_id").unionAll(some_rows(rows.where("toxic = 0"), most_rows, "doc_id"))
    # At most two times most_rows ids, so they can go to every task.
    sample = documents(docs).join(F.broadcast(chosen), "doc_id").where("text is not null")
    sample = sample.select("text", "toxic").orderBy(F.xxhash64("text"), "text", "toxic").toArrow()
    chain = docs.sparkSession.sparkContext.broadcast(fit(sample.column("text").combine_chunks(), sample.column("toxic").to_numpy()))
    names = [f"p_{c}" for c in CATEGORIES]
    found = documents(docs).mapInArrow(_classify(chain, names), "doc_id long, " + ", ".join(f"{c} double" for c in names))
    return found.withColumn("toxic", F.col(names[-1]) >= threshold)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return classify_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
