"""Documents that the tests of the corpus operators share; all texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(("ka", "lo", "mi", "ter", "sun", "ve", "dor"), k=rng.randint(1, 4))) for _ in range(words))


def odd_documents(spark, extra=()):
    """Nulls in every column, empty and very long texts, repeated rows and ids, and a column named like a result."""
    long_text = sentence(1, 30_000)
    rows = [
        (1, None, "en", "a1", None, "x"),
        (2, "", None, None, 0, None),
        (3, " \t\n ", "en", "a1", 4, "x"),
        (4, long_text, "en", "a1", len(long_text), "x"),
        (5, "y" * 20_000, "de", "b2", 20_000, "x"),
        (6, sentence(2, 60), "en", "a1", 1, "x"),
        (6, sentence(2, 60), "en", "a1", 1, "x"),
        (6, sentence(3, 60), "fr", "a1", 1, "x"),
        (None, sentence(4, 50), "en", "b2", 1, "x"),
        (None, "é 中文 \U0001f600 <|endoftext|> tail", "en", "b2", 1, "x"),
        (7, sentence(2, 60).upper(), "en", "c3", 1, "x"),
        *((i, sentence(i, 40), "en", "c3", 1, "x") for i in range(10, 40)),
        *extra,
    ]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
