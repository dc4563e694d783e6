"""Language identification. The languages of these tests are made up from syllables."""

import random

import numpy as np
import pyarrow as pa

from cadenza.llm import language
from cadenza.llm.texts import gram_hashes
from tests.llm.rows import SCHEMA, no_documents, odd_documents

SYLLABLES = {"aa": "ka lo mi ter sun".split(), "bb": "ка ло ми тер сун".split(), "cc": "gri wop sten ülf ny".split(), "dd": "ka wop mi sten dor".split()}


def text_in(name, seed, words=30):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[name], k=rng.randint(1, 3))) for _ in range(words)).capitalize() + "."


def corpus(spark, start, n):
    rows = [(i, text_in(name, i), name, None, 1, None) for i, name in enumerate(list(SYLLABLES) * n, start)]
    return spark.createDataFrame(rows, SCHEMA)


def test_held_out_languages_are_told_apart(spark):
    model = language.fit(corpus(spark, 0, 50).unionByName(spark.createDataFrame([(None, "x", "aa", None, 1, None), (1, None, "aa", None, 1, None)], SCHEMA)))
    assert sorted(model.languages) == sorted(SYLLABLES)
    rows = language.predict_language(corpus(spark, 1000, 50), model).collect()
    names = list(SYLLABLES)
    assert sum(r.lang_pred == names[(r.doc_id - 1000) % 4] for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_documents(spark):
    model = language.fit(corpus(spark, 0, 20))
    docs = odd_documents(spark, [(50, "12 :-) 7", "aa", None, 1, None)])
    found = language.predict_language(docs.withColumnRenamed("source", "lang_pred"), model)
    assert found.count() == docs.count() and found.where("lang_pred IS NULL OR score IS NULL").count() == 0
    assert {r.doc_id for r in found.where("lang_pred = 'und'").collect()} == {1, 2, 3, 50}
    assert language.predict_language(no_documents(spark), model).count() == 0
    none = language.fit(no_documents(spark))
    assert {(r.lang_pred, r.score) for r in language.predict_language(docs, none).collect()} == {("und", 0.0)}


def test_filter_never_misses_and_seldom_errs():
    rng = np.random.default_rng(3)
    names = [f"l{i:03}" for i in range(130)]  # needs three columns of bits
    grams = {k: rng.integers(0, 2**63, 500, dtype=np.uint64) for k in names}
    model = language.build_filter(names, grams)
    other = rng.integers(0, 2**63, 20_000, dtype=np.uint64)
    for i in (0, 63, 64, 129):
        def share(hashes):
            known = np.bitwise_and.reduce([model.slots[i // 64][p] for p in language.slots_of(hashes, model.slots.shape[1])])
            return ((known >> np.uint64(i % 64)) & np.uint64(1)).mean()

        assert share(grams[names[i]]) == 1
        assert abs(share(other) - model.chance[i]) < 0.01


def test_hits_equal_counts_of_each_text(monkeypatch):
    texts = [text_in("aa", 1), "", text_in("cc", 2, 200), "ka", text_in("bb", 3), " "]
    plain, _ = language.plain_letters(pa.array(texts))
    words = plain.to_pylist()
    known = {k: np.unique(gram_hashes(np.frombuffer(f" {text_in(k, 9, 300).lower()} ".encode(), np.uint8), language.GRAM)) for k in ("aa", "cc")}
    model = language.build_filter(["aa", "cc"], known)
    whole, total = language.hits(model, plain)
    for i, text in enumerate(words):
        one, n = language.hits(model, pa.array([text], pa.large_string()))
        assert (one[:, 0] == whole[:, i]).all() and n[0] == total[i] == max(len(text.encode()) - language.GRAM + 1, 0)
    monkeypatch.setattr(language, "CHUNK", 50)
    assert (language.hits(model, plain)[0] == whole).all()
