import os
import random

from tokenizers import Tokenizer

from cadenza.llm import token_counts
from tests.llm.rows import no_documents, odd_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_tokenizer_library(spark):
    docs = odd_documents(spark)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    expected = sorted((str(i), len(t.encode()), n := len(tokenizer.encode(t, add_special_tokens=False)), n > 1024) for i, t in texts)
    found = token_counts.count_tokens(docs, TOKENIZER, limit=1024).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in found) == expected
    assert token_counts.count_tokens(no_documents(spark), TOKENIZER, limit=1024).count() == 0


def test_random_strings():
    parts = ["a", "é", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "'s", "12", "²", "|", "<|endoftext|>", "中", "I'm", "ing", "́"]
    rng, tokenizer = random.Random(0), Tokenizer.from_file(TOKENIZER)
    count = token_counts.text_counter(*token_counts.read_tokenizer(TOKENIZER))
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 10)))
        assert count(text) == len(tokenizer.encode(text, add_special_tokens=False)), repr(text)
