"""Toxicity of documents by gradient-boosted trees over a few dense features, with calibrated scores.

The features are how often words of a lexicon occur, how near to a form of address, and the rates of capitals,
punctuation and disguised words. The lexicon is learned from the labelled sample: words and beginnings of words
that mark toxic documents. Trees fit log odds; isotonic regression on documents that the trees have not seen
turns these into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.texts import Memo, filter_texts, map_texts

SAMPLE = 2000  # labelled documents of each kind that a model is trained on, at most
STEMS = (4, 5, 6)  # lengths of beginnings of words that a lexicon may hold
NEAR = 5  # words within which a form of address counts as near
# Forms of address, second person, in English, German, French and Spanish.
ADDRESS = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split()
)
# Digits and signs that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
LEXICON, ADDRESSED, DISGUISED = 1, 2, 4
TRIM = re.compile(r"^[\W_]+|[\W_]+$")
HIDDEN = re.compile(r"[^\W\d_][\d@$!*._-]+[^\W\d_]")

_KIND = np.zeros(256, dtype=np.int64)  # of a byte: 1 capital, 2 punctuation
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2


class Model(NamedTuple):
    """``trees``: per tree the (feature, limit) of its splits, root first, and its leaf values; ``steps``: log odds
    and probabilities of the calibration."""

    lexicon: frozenset[str]
    trees: list[tuple[list[tuple[int, float]], np.ndarray]]
    steps: tuple[np.ndarray, np.ndarray]


def plain_word(word: bytes) -> str:
    """A word in lower case, without signs around it and with disguised letters restored."""
    text = TRIM.sub("", word.decode("utf-8", "replace").lower())
    if HIDDEN.search(text):
        text = re.sub(r"[\W\d_]", "", text.translate(DISGUISE))
    return text


def terms(word: str) -> list[str]:
    """What a lexicon may hold of a word: the word itself, and its beginnings, marked by a hyphen."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) > n)] if len(word) > 2 else []


def learn_lexicon(texts: list[bytes], toxic: np.ndarray, size: int = 300, least: float = 20.0) -> frozenset[str]:
    """The terms that speak most clearly for toxic documents, by a log-likelihood ratio of at least ``least``."""
    plain = Memo(lambda word: terms(plain_word(word)))
    counts = [Counter(), Counter()]
    for text, label in zip(texts, toxic.tolist(), strict=True):
        counts[label].update({t for word in set(text.split()) for t in plain[word]})
    bad, good = max(int(toxic.sum()), 1), max(int((1 - toxic).sum()), 1)
    ratings = {}
    for term, n in counts[1].items():
        m = counts[0][term]
        share = (n + m) / (bad + good)
        if n / bad > 10 * m / good:
            ratings[term] = 2 * (n * np.log(n / bad / share) + (m * np.log(m / good / share) if m else 0))
    lexicon: set[str] = set()
    for term in sorted((t for t, r in ratings.items() if r >= least), key=lambda t: (-ratings[t], t)):
        if len(lexicon) < size and lexicon.isdisjoint(terms(term.rstrip("-"))):  # else a beginning covers it
            lexicon.add(term)
    return frozenset(lexicon)


def feature_maker(lexicon: frozenset[str]):
    """A function from a text to its features."""

    def kind(word: bytes) -> int:
        plain = plain_word(word)
        found = LEXICON * (not lexicon.isdisjoint(terms(plain))) + ADDRESSED * (plain in ADDRESS)
        return found + DISGUISED * bool(HIDDEN.search(word.decode("utf-8", "replace")))

    kinds = Memo(kind)

    def features(text: bytes) -> list[float]:
        words = text.split()
        found = np.fromiter(map(kinds.__getitem__, words), np.int64, len(words))
        signs = np.bincount(_KIND[np.frombuffer(text, dtype=np.uint8)], minlength=3)
        n, size = max(len(words), 1), max(len(text), 1)
        bad, address = np.flatnonzero(found & LEXICON), np.flatnonzero(found & ADDRESSED)
        near = np.searchsorted(address, bad + NEAR, side="right") > np.searchsorted(address, bad - NEAR)
        return [len(bad), len(bad) / n, near.sum() / n, signs[1] / size, signs[2] / size, np.count_nonzero(found & DISGUISED) / n]

    return features


def leaf_of(rows: np.ndarray, splits: list[tuple[int, float]]) -> np.ndarray:
    """The leaf that each row falls into, in a full tree whose splits are numbered level by level."""
    at = np.zeros(len(rows), dtype=np.int64)
    feature, limit = np.array([f for f, _ in splits]), np.array([x for _, x in splits])
    for _ in range((len(splits) + 1).bit_length() - 1):
        at = 2 * at + 1 + (rows[np.arange(len(rows)), feature[at]] > limit[at])
    return at - len(splits)


def boost(rows: np.ndarray, labels: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3) -> list:
    """Gradient-boosted trees for the logistic loss; splits are chosen among quantiles of each feature."""
    limits = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[:-1])) for column in rows.T]
    trees, odds = [], np.zeros(len(rows))
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = labels - chance, chance * (1 - chance)
        splits, at = [], np.zeros(len(rows), dtype=np.int64)
        for node in range(2**depth - 1):
            here = np.flatnonzero(at == node)
            best = (1e-9, 0, np.inf)  # all rows to the left
            whole = slope[here].sum() ** 2 / (bend[here].sum() + 1)
            for f, values in enumerate(limits):
                side = np.searchsorted(values, rows[here, f])  # rows up to values[i] have side <= i
                g = np.cumsum(np.bincount(side, slope[here], len(values) + 1))
                h = np.cumsum(np.bincount(side, bend[here], len(values) + 1))
                gains = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - whole
                top = int(gains.argmax())
                best = max(best, (float(gains[top]), f, float(values[top])))
            splits.append(best[1:])
            at[here] = 2 * node + 1 + (rows[here, best[1]] > best[2])
        leaf = at - len(splits)
        values = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + 1)
        trees.append((splits, values))
        odds += values[leaf]
    return trees


def log_odds(rows: np.ndarray, trees: list) -> np.ndarray:
    return sum((values[leaf_of(rows, splits)] for splits, values in trees), np.zeros(len(rows)))


def isotonic(odds: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising probabilities by log odds: neighbours that fall are pooled until none does."""
    points, at = np.unique(odds, return_inverse=True)
    total, hits = np.bincount(at, weights), np.bincount(at, weights * labels)
    pools: list[list[float]] = []
    for point, w, y in zip(points.tolist(), total.tolist(), hits.tolist(), strict=True):
        pools.append([point, point, w, y])
        while len(pools) > 1 and pools[-2][3] * pools[-1][2] >= pools[-1][3] * pools[-2][2]:
            _, high, w, y = pools.pop()
            pools[-1] = [pools[-1][0], high, pools[-1][2] + w, pools[-1][3] + y]
    ends = [(x, y / w) for low, high, w, y in pools for x in dict.fromkeys((low, high))]
    return np.array([x for x, _ in ends]), np.array([p for _, p in ends])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Train on at most ``sample`` toxic and as many other documents, those whose ids hash lowest.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label`` (1: toxic). Rows without an id
    or label are left out. Without examples of both kinds every text scores 0.
    """
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("label = 1").orderBy(*order).limit(sample).union(known.where("label = 0").orderBy(*order).limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(*order).collect()
    sizes = dict(known.groupBy("label").count().collect())
    texts, toxic = [(r.text or "").encode() for r in rows], np.array([r.label for r in rows], dtype=np.int64)
    if len(set(toxic.tolist())) < 2:
        return Model(frozenset(), [], (np.zeros(1), np.zeros(1)))
    # Each third document calibrates; the lexicon and the trees learn from the others.
    apart = np.arange(len(rows)) % 3 == 0
    lexicon = learn_lexicon([t for t, a in zip(texts, apart, strict=True) if not a], toxic[~apart])
    table = np.array(list(map(feature_maker(lexicon), texts)), dtype=np.float64)
    trees = boost(table[~apart], toxic[~apart])
    weights = np.array([sizes[0] / (toxic == 0).sum(), sizes[1] / (toxic == 1).sum()])[toxic]
    return Model(lexicon, trees, isotonic(log_odds(table[apart], trees), toxic[apart], weights[apart]))


def scorer(model: Model):
    """A function from texts to their probability of being toxic."""
    features = feature_maker(model.lexicon)

    def score(texts):
        rows = np.array(list(map(features, texts)), dtype=np.float64).reshape(len(texts), 6)
        return np.interp(log_odds(rows, model.trees), *model.steps)

    return score


def score_toxicity(docs: DataFrame, model: Model, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Per document: id, ``keep`` columns, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts are scored as texts without any sign of toxicity; repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        score = scorer(shared.value)

        def compute(texts):
            found = score(texts)
            return [found, (found >= threshold).astype(np.int32)]

        return compute

    return map_texts(docs, [id_col, *keep], text_col, "score double, predicted int", start)


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        score = scorer(shared.value)
        return lambda texts: score(texts) < threshold

    return filter_texts(docs, text_col, start)
