"""Quality of documents by supervised subword embeddings.

Words, pairs of words and runs of characters hash to learned vectors. A document is the mean of the vectors of
its features, and a softmax over it tells low from high quality. Vectors and output weights are trained by
stochastic gradient descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.texts import filter_texts, gram_hashes, map_texts, mix, word_bounds, word_hashes

BUCKETS = 1 << 18
GRAMS = (3, 5)  # lengths of character n-grams, in bytes
REPEAT = np.uint64(1)  # stands for a word that repeats the one before it, whichever it is
SAMPLE = 3000  # labelled documents that a model is trained on, at most


class Model(NamedTuple):
    """``pull``: how far a feature pulls a document towards high quality, in log odds; it sums up its vector and
    the output weights, which is all that scoring needs of them."""

    pull: np.ndarray
    bias: float


def features(text: bytes) -> np.ndarray:
    """Bucket of every word, adjacent pair of words and character n-gram of a text."""
    data = np.frombuffer(text, dtype=np.uint8)
    words = word_hashes(data, *word_bounds(data))
    words[1:][words[1:] == words[:-1]] = REPEAT
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    found = np.concatenate([words, pairs, *(gram_hashes(data, size) for size in GRAMS)])
    return (found >> np.uint64(20)).astype(np.int64) & (BUCKETS - 1)


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], size: int = 8, epochs: int = 3, rate: float = 0.3,
          seed: int = 11) -> Model:
    """Fit vectors of ``size`` numbers to examples (feature buckets, their shares of the text, label 0 or 1)."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    output, bias = np.zeros((2, size), dtype=np.float32), np.zeros(2, dtype=np.float32)
    steps = max(epochs * len(examples), 1)
    for step, at in enumerate(i for _ in range(epochs) for i in random.permutation(len(examples))):
        buckets, shares, label = examples[at]
        pace = np.float32(rate * (1 - step / steps))
        mean = shares @ vectors[buckets]
        odds = np.exp(output @ mean + bias - (output @ mean + bias).max())
        miss = -odds / odds.sum()
        miss[label] += 1
        change = pace * (miss @ output)
        output += pace * np.outer(miss, mean)
        bias += np.float32(0.1) * pace * miss
        # Shares are tiny; scaling by the number of features gives each about the step of a single feature.
        vectors[buckets] += np.outer(shares * len(shares), change)
    return Model((vectors @ (output[1] - output[0])).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Train on the ``sample`` labelled documents whose ids hash lowest, or on all if there are fewer.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label`` (0 or 1). Rows without an id or
    label are left out. Without any example every text scores 0.5.
    """
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def start():
        def compute(texts):
            found = [np.unique(features(t), return_counts=True) for t in texts]
            return [[b.astype(np.int32).tobytes() for b, _ in found],
                    [(n / max(n.sum(), 1)).astype(np.float32).tobytes() for _, n in found]]

        return compute

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = map_texts(texts, ["doc_id", "label"], "text", "buckets binary, shares binary", start).toArrow().sort_by("doc_id")
    return train([(np.frombuffer(b, np.int32), np.frombuffer(s, np.float32), y)
                  for b, s, y in zip(*(rows[c].to_pylist() for c in ("buckets", "shares", "label")), strict=True)])


def scorer(model: Model):
    """A function from texts to their probability of high quality."""

    def score(texts):
        odds = np.array([model.pull[found].mean() if len(found := features(t)) else 0.0 for t in texts], dtype=np.float64)
        return 1 / (1 + np.exp(-np.clip(odds + model.bias, -500, 500)))

    return score


def score_quality(docs: DataFrame, model: Model, threshold: float = 0.7, id_col: str = "doc_id", text_col: str = "text",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Per document: id, ``keep`` columns, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts get the model's prior; repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        score = scorer(shared.value)

        def compute(texts):
            found = score(texts)
            return [found, (found >= threshold).astype(np.int32)]

        return compute

    return map_texts(docs, [id_col, *keep], text_col, "score double, predicted int", start)


def keep_quality(docs: DataFrame, model: Model, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        score = scorer(shared.value)
        return lambda texts: score(texts) >= threshold

    return filter_texts(docs, text_col, start)
