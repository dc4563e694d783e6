"""Log-likelihood of texts over the lattice of all their segmentations into subwords.

The pieces of an existing subword vocabulary weight every way to cut a word; a forward recursion in log space sums
them to the word's probability. The vocabulary's own scores give the first weights, and expected counts over the
distinct training words fit them to the corpus. Each training word is a further piece of the lattice, an arc over the
whole word weighted by its discounted frequency; what the discount frees weights the cuts into smaller pieces. A text's
score is the sum over all its segmentations.

Texts also reuse their words. A second score, ``adapted_score``, therefore moves each text's probabilities from these
towards its own frequencies (a Dirichlet prior of ``OWN`` tokens).

No piece runs across words, so distinct words are worked out once. Counts of all words stay in Spark.
"""

from __future__ import annotations

from collections import Counter
from math import lgamma, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.texts import batch_texts, in_fold, map_texts, small_batches
from cadenza.session import cut_lineage

OWN = 2000.0  # tokens of a text that weigh as much as the whole corpus in its probabilities
HEAD_SHARE = 1 / 100_000  # words with at least this share of all tokens are sent to every task: at most 100,000
_BASE = np.uint64(0x100000001B3)
_SLOTS = 22  # bits of a slot number in the table of pieces


class Vocabulary(NamedTuple):
    """Pieces as bytes, a leading space marking the start of a word; ``weights`` are natural logarithms, the last
    one for the end of a text."""

    pieces: list[bytes]
    weights: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces and first weights of a sentencepiece ``.model`` file.

    Unigram files hold log-probabilities. Files of merged pieces hold the negative rank of each piece instead,
    which becomes a weight inverse to the rank. Every byte is a piece, so that any text can be cut.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores: dict[bytes, float] = {bytes([b]): -np.inf for b in range(256)}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ").encode()
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) and b" " not in piece[1:]:
            scores[piece] = model.get_score(i)
    values = np.array([*scores.values(), -1.0])
    ranked = values[np.isfinite(values)].min() < -1000
    weights = -np.log(np.maximum(-values, 1) + 10) if ranked else values
    weights[~np.isfinite(values)] = weights[np.isfinite(values)].min()
    return Vocabulary(list(scores), weights - np.log(np.exp(weights).sum()))


class Lattice:
    """Finds the pieces at all positions of many words at once."""

    def __init__(self, pieces: list[bytes]):
        self.longest = max(map(len, pieces))
        hashes = np.array([self._hash(p) for p in pieces], dtype=np.uint64)
        self.tables = []
        left = np.arange(len(pieces))
        while len(left):  # pieces whose slot is taken go to a further table
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.tables))
            slots = (hashes[left] * factor) >> np.uint64(64 - _SLOTS)
            _, first = np.unique(slots, return_index=True)
            table = np.full(1 << _SLOTS, -1, dtype=np.int32)
            table[slots[first]] = left[first]
            self.tables.append((factor, table))
            left = np.delete(left, first)
        self.hashes = np.append(hashes, np.uint64(0))

    @staticmethod
    def _hash(piece: bytes) -> int:
        value = 0
        for b in piece:
            value = (value * int(_BASE) + b + 1) % 2**64
        return value

    def arcs(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``found[k, i]``: the piece of k+1 bytes that starts at position i, or -1; and the words' bounds."""
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        room = np.repeat(ends, lengths) - np.arange(len(data))
        longest = min(self.longest, int(lengths.max()))
        found = np.full((longest, len(data)), -1, dtype=np.int32)
        at, value = np.arange(len(data)), np.zeros(len(data), dtype=np.uint64)
        for k in range(longest):
            fits = room[at] > k
            at, value = at[fits], value[fits]
            value = value * _BASE + data[at + k] + np.uint64(1)
            for factor, table in self.tables:
                piece = table[(value * factor) >> np.uint64(64 - _SLOTS)]
                right = self.hashes[piece] == value
                found[k, at[right]] = piece[right]
        return found, ends - lengths, ends


def recursion(scores: np.ndarray, starts: np.ndarray, ends: np.ndarray, backward: bool = False) -> np.ndarray:
    """Log of the summed weight of all ways to reach each boundary of each word from its start (or its end).

    ``scores[k, i]``: log-weight of the piece of k+1 bytes from position i on. A word with n bytes has n+1
    boundaries; they follow each other word by word. Words go forward together, the longest first.
    """
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    edge = starts + np.arange(len(starts))  # first boundary of a word
    sums = np.full(int(ends[-1]) + len(starts), -np.inf)
    sums[edge + lengths if backward else edge] = 0.0
    active = np.searchsorted(-lengths[order], -np.arange(1, lengths.max() + 1), side="right")
    for step, count in enumerate(active.tolist(), 1):
        word = order[:count]
        k = np.arange(min(step, len(scores)))[:, None]
        if backward:
            here = lengths[word] - step
            terms = scores[k, starts[word] + here] + sums[edge[word] + here + k + 1]
        else:
            here = np.full(count, step)
            terms = scores[k, starts[word] + step - k - 1] + sums[edge[word] + step - k - 1]
        top = terms.max(axis=0)
        top[np.isneginf(top)] = 0.0
        with np.errstate(divide="ignore"):
            sums[edge[word] + here] = top + np.log(np.exp(terms - top).sum(axis=0))
    return sums


def word_scores(words: list[bytes], lattice: Lattice, weights: np.ndarray, whole: np.ndarray | None = None) -> np.ndarray:
    """Log-probability of each word, summed over its segmentations. ``whole``: log-weights of the words as one piece."""
    result = np.zeros(len(words))
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    for at in range(0, len(order), 20_000):
        part = order[at : at + 20_000]
        found, starts, ends = lattice.arcs([words[i] for i in part])
        scores = np.where(found >= 0, weights[found], -np.inf)
        result[part] = recursion(scores, starts, ends)[ends + np.arange(len(part))]
    return result if whole is None else np.logaddexp(result, whole)


def expected_counts(words: list[bytes], lattice: Lattice, weights: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the segmentations of ``words``."""
    total = np.zeros(len(weights))
    words = sorted(words, key=len)
    for at in range(0, len(words), 20_000):
        found, starts, ends = lattice.arcs(words[at : at + 20_000])
        scores = np.where(found >= 0, weights[found], -np.inf)
        ahead, back = recursion(scores, starts, ends), recursion(scores, starts, ends, backward=True)
        k, i = np.nonzero(found >= 0)
        word = np.searchsorted(ends, i, side="right")
        share = ahead[i + word] + scores[k, i] + back[i + word + k + 1] - back[starts[word] + word]
        total += np.bincount(found[k, i], np.exp(share), len(weights))
    return total


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` (bytes, A-Z in lower case) and ``n``, its number of occurrences in all texts."""

    def run(batches):
        for batch in batches:
            counts = Counter()
            for text in batch_texts(batch.column(0)):
                counts.update(text.lower().split())
            yield pa.record_batch([pa.array(list(counts), type=pa.binary()), pa.array(list(counts.values()), type=pa.int64())], ["word", "n"])

    return docs.select(text_col).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit(words: DataFrame, vocabulary: Vocabulary, rounds: int = 2) -> Vocabulary:
    """Fit the weights to the distinct ``words`` and as an end for each by expectation maximisation.

    Each round sums expected counts in Spark and brings one number per piece to the driver.
    """
    sc = words.sparkSession.sparkContext
    for _ in range(rounds):
        shared = sc.broadcast(vocabulary)

        def run(batches, shared=shared):
            lattice, total = Lattice(shared.value.pieces), np.zeros(len(shared.value.weights))
            for batch in batches:
                if batch.num_rows:
                    total += expected_counts([b" " + w for w in batch.column(0).to_pylist()], lattice, shared.value.weights)
            used = np.flatnonzero(total)
            yield pa.record_batch({"piece": used, "n": total[used]})

        sums = words.select("word").mapInArrow(run, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        counts = np.full(len(vocabulary.weights), 0.01)  # no piece becomes impossible
        counts[sums["piece"].to_numpy()] += sums["n"].to_numpy()
        vocabulary = Vocabulary(vocabulary.pieces, np.log(counts / counts.sum()))
    return vocabulary


def score_texts(docs: DataFrame, vocabulary: str, parts: int = 5, part: int = 1, rounds: int = 2,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model learned from those whose id is not in the held-out fold.

    Returns per document: id, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens that training
    texts hold), ``train_tokens``, ``base_score`` (log10 probability by smoothed word frequencies), ``score`` (log10
    probability, summed over all segmentations) and ``adapted_score`` (the same, adapted to the text's own words). ``vocabulary`` is the path of a sentencepiece file, read here.
    A null text counts as empty and has only its end; repeated rows are scored each; without training texts the
    vocabulary's own weights score.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    training = rows.where(~in_fold("id", parts, part))
    words = cut_lineage(count_words(training))
    texts = training.count()
    once, twice = (F.coalesce(F.sum((F.col("n") == n).cast("long")), F.lit(0)) for n in (1, 2))
    tokens, kinds, once, twice = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), once, twice).first()
    tokens, kinds = tokens + texts, kinds + (texts > 0)
    pieces = fit(words, read_vocabulary(vocabulary), rounds if kinds else 0)
    bottom = float(np.log10(tokens + 0.5 * (kinds + 1)))
    discount = once / (once + 2 * twice) if once else 0.5
    freed = discount * kinds + 1
    # At most 1 / HEAD_SHARE words reach this count, whatever the size of the corpus.
    head = {bytes(r.word): r.n for r in words.where(F.col("n") > max(int(tokens * HEAD_SHARE), 1)).toLocalIterator()}
    # Log-weight of every cut into smaller pieces, and those of whole words relative to it.
    cutting = log(freed / (tokens + 1))
    whole = np.log((np.fromiter(head.values(), np.float64, len(head)) - discount) / freed)
    summed = cutting + word_scores([b" " + w for w in head], Lattice(pieces.pieces), pieces.weights, whole)
    common = {w: (float(np.log10(n + 0.5)) - bottom, p / log(10), OWN * float(np.exp(p)))
              for (w, n), p in zip(head.items(), summed.tolist(), strict=True)}
    end = log((texts + freed * float(np.exp(pieces.weights[-1]))) / (tokens + 1))
    shared = rows.sparkSession.sparkContext.broadcast((pieces, common))

    def start():
        common = shared.value[1]

        def compute(texts):
            columns = [[], [], [], [], []]
            for text in texts:
                split = text.lower().split()
                known, base, score = 0, 0.0, end / log(10)
                adapted = lgamma(OWN) - lgamma(OWN + len(split) + 1) + log(OWN) + end
                for word, n in Counter(split).items():
                    if found := common.get(word):
                        known += n
                        base += n * found[0]
                        score += n * found[1]
                        adapted += log(found[2]) if n == 1 else lgamma(found[2] + n) - lgamma(found[2])
                for column, value in zip(columns, (len(split) + 1, known, base, score, adapted / log(10)), strict=True):
                    column.append(value)
            return columns

        return compute

    def rare(batches):
        pieces, common = shared.value
        lattice, spelled = Lattice(pieces.pieces), {}
        for batch in small_batches(batches):
            found = [Counter(w for w in t.lower().split() if w not in common) for t in batch_texts(batch.column(2))]
            if len(spelled) > 500_000:
                spelled.clear()
            if new := list({w for c in found for w in c}.difference(spelled)):
                spelled.update(zip(new, word_scores([b" " + w for w in new], lattice, pieces.weights).tolist(), strict=True))
            at = np.repeat(np.arange(batch.num_rows), [len(c) for c in found])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)),
                pa.array([w for c in found for w in c], type=pa.binary()),
                pa.array([n for c in found for n in c.values()], type=pa.int64()),
                pa.array([spelled[w] for c in found for w in c], type=pa.float64()),
                pa.array((np.diff(at, prepend=-1) > 0).astype(np.int64)),
            ], ["id", "text_hash", "word", "times", "spelled", "copies"])

    hashed = rows.select("id", F.xxhash64("text").alias("text_hash"), "text")
    scored = map_texts(hashed, ["id", "text_hash"], "text", "n_tokens long, n_common long, common_base double, common_score double, common_adapted double", start)
    kind = rows.schema["id"].dataType.simpleString()
    uses = hashed.mapInArrow(rare, f"id {kind}, text_hash long, word binary, times long, spelled double, copies long")
    n = F.coalesce("n", F.lit(0))
    # The arc over a whole word is added here to the sum over its cuts. Long words are less likely than the smallest number,
    # so this is done with logarithms.
    arc, cut = F.log((n - F.lit(discount)) / freed), F.col("spelled")
    both = F.greatest(arc, cut) + F.log1p(F.exp(-F.abs(arc - cut)))
    weight = F.when(n > discount, both).otherwise(cut) + cutting + log(OWN)
    repeats = F.col("weight") / log(10) + F.when(F.col("times") == 1, 0.0).otherwise(
        F.aggregate(F.sequence(F.lit(1).cast("long"), F.col("times") - 1), F.lit(0.0), lambda total, i: total + F.log10(i + F.exp("weight"))))
    rated = uses.join(words, "word", "left").select(
        "id", "text_hash", "copies", F.when(n > 0, F.col("times")).otherwise(0).alias("known"),
        (F.col("times") * (F.log10(n + 0.5) - bottom)).alias("base"), weight.alias("weight"), "times").withColumns(
        {"score": F.col("times") * (F.col("weight") - log(OWN)) / log(10), "adapted": repeats})
    # Rows that repeat an id and text add up here, so their sums are divided by their number.
    mean = lambda name: (F.sum(name) / F.sum("copies")).alias(f"rare_{name}")
    rest = rated.groupBy(F.col("id").alias("rare_id"), F.col("text_hash").alias("rare_hash")).agg(*map(mean, ("known", "base", "score", "adapted")))
    joined = scored.join(rest, scored["id"].eqNullSafe(rest["rare_id"]) & (scored["text_hash"] == rest["rare_hash"]), "left")
    ended = float(np.log10(texts + 0.5)) - bottom
    rare_part = lambda name: F.coalesce(f"rare_{name}", F.lit(0.0))
    return joined.select(
        F.col("id").alias(id_col), in_fold("id", parts, part).alias("held_out"), "n_tokens",
        (F.col("n_common") + F.round(rare_part("known")).cast("long") + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("common_base") + rare_part("base") + ended).alias("base_score"),
        (F.col("common_score") + rare_part("score")).alias("score"),
        (F.col("common_adapted") + rare_part("adapted")).alias("adapted_score"))
