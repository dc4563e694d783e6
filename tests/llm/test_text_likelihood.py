import os
import zlib
from collections import Counter

import numpy as np
import pytest

from cadenza.llm import lattice_lm
from tests.llm.rows import no_documents, odd_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary():
    return lattice_lm.read_vocabulary(VOCABULARY)


def summed_cuts(word, weights):
    """Log of the summed probability of all cuts, one position after the other."""
    sums = [0.0] + [-np.inf] * len(word)
    for end in range(1, len(word) + 1):
        for start in range(end):
            if word[start:end] in weights:
                sums[end] = np.logaddexp(sums[end], sums[start] + weights[word[start:end]])
    return sums[-1]


def test_word_scores_sum_all_segmentations(vocabulary):
    words = [b" the", b" thinking", b" \xff\xfe", " señor中".encode(), b" " + b"ab" * 60, b" a", b" international"]
    weights = dict(zip(vocabulary.pieces, vocabulary.weights))
    found = lattice_lm.word_scores(words, lattice_lm.Lattice(vocabulary.pieces), vocabulary.weights)
    assert found == pytest.approx([summed_cuts(w, weights) for w in words], abs=1e-9)


def test_expected_counts_cover_every_byte(vocabulary):
    words = [b" thinking", b" the", b" xq"]
    counts = lattice_lm.expected_counts(words, lattice_lm.Lattice(vocabulary.pieces), vocabulary.weights)
    sizes = np.array([len(p) for p in vocabulary.pieces] + [0])
    assert (counts * sizes).sum() == pytest.approx(sum(map(len, words)))


def test_counts_and_base_match_a_plain_computation(spark):
    docs = odd_documents(spark)
    rows = [(r.doc_id, (r.text or "").encode().lower().split()) for r in docs.collect()]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    training = [words for i, words in rows if not held(i)]
    counts = Counter(w for words in training for w in [*words, None])
    total, kinds = sum(counts.values()), len(counts)
    base = lambda words: sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in [*words, None])
    expected = sorted((str(i), held(i), len(w) + 1, sum(counts[x] > 0 for x in [*w, None]), total, round(base(w), 6)) for i, w in rows)
    found = lattice_lm.score_texts(docs, VOCABULARY).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(np.isfinite(r.score) and r.score < 0 for r in found)


def all_cuts(word):
    """Every way to cut a word, piece by piece."""
    yield [word]
    for at in range(1, len(word)):
        for rest in all_cuts(word[at:]):
            yield [word[:at], *rest]


def test_score_sums_every_segmentation_of_a_text(spark):
    held = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 5 == 1)
    texts = {i: "the cat sat on the mat" if i % 2 else "a cat and a dog sat" for i in range(100, 130)}
    docs = odd_documents(spark).where("false").unionByName(spark.createDataFrame(
        [(i, t, None, None, 1, None) for i, t in [*texts.items(), (held, "the dogs sat sat xq")]], odd_documents(spark).schema))
    found = {r.doc_id: r.score for r in lattice_lm.score_texts(docs, VOCABULARY).collect()}

    training = [t.encode().split() for i, t in texts.items() if zlib.crc32(str(i).encode()) % 5 != 1]
    counts = Counter(w for words in training for w in words)
    tokens, discount = counts.total() + len(training), 0.5  # no word occurs once
    freed = discount * (len(counts) + 1) + 1
    pieces = lattice_lm.fit(spark.createDataFrame([(w, n) for w, n in counts.items()], "word binary, n long"), lattice_lm.read_vocabulary(VOCABULARY))
    weights = dict(zip(pieces.pieces, np.exp(pieces.weights)))

    def likelihood(word):
        cuts = sum(np.prod([weights.get(p, 0) for p in cut]) for cut in all_cuts(b" " + word))
        return (max(counts[word] - discount, 0) + freed * cuts) / (tokens + 1)

    end = (len(training) + freed * np.exp(pieces.weights[-1])) / (tokens + 1)
    for i, text in [*texts.items(), (held, "the dogs sat sat xq")]:
        assert found[i] == pytest.approx(np.log10(end) + sum(np.log10(likelihood(w)) for w in text.encode().split()), abs=1e-6)


def test_likelier_texts_score_higher_and_an_empty_table_works(spark):
    known = [(i, "the cat sat on the mat and the dog sat too", None, None, 1, None) for i in range(100, 130)]
    strange = [(200, "zqxv jjkw qqqz", None, None, 1, None), (201, "the dog sat", None, None, 1, None)]
    scores = {r.doc_id: r.score for r in lattice_lm.score_texts(odd_documents(spark, known + strange), VOCABULARY).collect()}
    assert scores[201] > scores[200]
    assert lattice_lm.score_texts(no_documents(spark), VOCABULARY).count() == 0


def test_every_letter_of_a_long_word_counts(spark, vocabulary):
    # Runs without white space, made up for the test; no training text holds them.
    held = [i for i in range(300, 400) if zlib.crc32(str(i).encode()) % 5 == 1][:4]
    texts = ["語学" * 50, "語学" * 500, "語学" * 5000, "語学" * 500 + " " + "語学" * 500]
    rows = [(i, text, None, None, 1, None) for i, text in zip(held, texts, strict=True)]
    found = {r.doc_id: r for r in lattice_lm.score_texts(odd_documents(spark, rows), VOCABULARY).collect()}
    short, long, longest, twice = (found[i].score for i in held)
    assert long < 8 * short and longest == pytest.approx(10 * long, rel=0.02) and twice == pytest.approx(2 * long, rel=0.02)
    short, long, longest, twice = (found[i].adapted_score for i in held)
    assert long < 8 * short and longest == pytest.approx(10 * long, rel=0.02)
    assert long - 10 < twice < long  # a text's own words become likely
