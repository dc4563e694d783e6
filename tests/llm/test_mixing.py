import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadenza.llm import mixing, queries
from tests.llm.rows import no_documents, odd_documents, sentence


def mix(docs, weights, tokens="n_chars", **options):
    return mixing.mix_sources(docs, {"language": F.col("lang"), "source": F.col("source")}, weights, F.expr(tokens), **options)


def corpus(spark, sizes, tokens=10):
    rows = [(i, f"{lang}{source}{i}", lang, source, tokens, None) for (lang, source), n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")


def taken(found):
    return {(r.lang, r.source): r.n for r in found.groupBy("lang", "source").agg(F.sum("n_chars").alias("n")).collect()}


def test_shortages_go_to_siblings_before_ancestors(spark):
    docs = corpus(spark, {("en", "a"): 100, ("en", "b"): 10, ("de", "a"): 300})
    # English gets 1000 of 2000; source b gives 100 only, so source a gives 900 and German stays at 1000.
    assert taken(mix(docs, [{}, {}], total=2000, epochs=1)) == {("en", "a"): 900, ("en", "b"): 100, ("de", "a"): 1000}
    # English is short as a whole, so German takes what is left.
    assert taken(mix(docs, [{"en": 3.0}, {}], total=3000, epochs=1)) == {("en", "a"): 1000, ("en", "b"): 100, ("de", "a"): 1900}


def test_small_leaves_repeat_in_whole_epochs_and_a_part(spark):
    found = mix(corpus(spark, {("en", "a"): 40, ("de", "a"): 400}), [{}, {}], total=2000, epochs=4).collect()
    times = Counter(r.doc_id for r in found if r.lang == "en")
    assert Counter(times.values()) == {2: 20, 3: 20}
    assert len({(r.lang, r.doc_id, r.epoch) for r in found}) == len(found) == 200


def test_seeds_choose_differently_and_runs_repeat(spark):
    docs = corpus(spark, {("en", "a"): 200})
    chosen = lambda seed: {r.doc_id for r in mix(docs, [{}, {}], total=500, seed=seed).collect()}
    assert chosen(1) == chosen(1) != chosen(2)
    assert len(chosen(1)) == 50


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = mix(docs, [{}, {}], "length(coalesce(text, ''))")
    assert found.columns == [*docs.columns, "epoch"]
    assert found.count() > 0
    assert mix(no_documents(spark), [{}, {}]).count() == 0


def test_total_is_met(spark):
    docs = corpus(spark, {("en", "a"): 70, ("en", "b"): 200, ("de", "c"): 30, ("fr", "c"): 5}, tokens=7)
    found = sum(taken(mix(docs, [{"en": 0.5, "de": 0.3, "fr": 0.2}, {}], total=1500)).values())
    assert found == pytest.approx(1500, abs=4 * 7)


def test_shares_hold_in_packed_tokens(spark):
    # All in one domain; German has no spaces, so its texts are one word each.
    texts = {"en": lambda i: "the house and the dog " * 12, "es": lambda i: sentence(i, 40), "de": lambda i: sentence(i, 40).replace(" ", "\n")}
    rows = [(i, f"{make(i)} {i}", lang, "a4", 1, None) for lang, make in texts.items() for i in range(300)]
    docs = spark.createDataFrame(rows, no_documents(spark).schema)
    found = queries.mix_documents(docs)
    assert found.columns == [*docs.columns, "epoch"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = Counter()
    for r in found.collect():
        tokens[r.lang] += len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1
    wanted = {lang: queries.WEIGHTS[1][lang] for lang in texts}
    shares = {lang: n / tokens.total() for lang, n in tokens.items()}
    assert shares == pytest.approx({lang: w / sum(wanted.values()) for lang, w in wanted.items()}, abs=0.01)
