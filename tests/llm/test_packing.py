import json
import os
import random
import time
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from cadenza.llm import packing
from tests.llm.rows import no_documents, odd_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_every_token_once_and_fill_sequences(spark):
    docs = odd_documents(spark)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = defaultdict(list)
    for r in docs.collect():
        expected[r.doc_id].append([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2])
    pieces = packing.pack(docs, TOKENIZER, end_id=2, window=1024).collect()
    sequences, covered = defaultdict(list), defaultdict(int)
    for p in pieces:
        sums = {zlib.crc32(np.array(ids[p.start : p.start + p.length], dtype="<u4").tobytes())
                for ids in expected[p.doc_id] if len(ids) == p.doc_tokens}
        assert p.ids_crc32 in sums and p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        covered[p.doc_id] += p.length
    assert covered == {i: sum(map(len, ids)) for i, ids in expected.items()}
    for parts in sequences.values():
        parts.sort()
        ends = [offset + length for offset, length in parts]
        assert [offset for offset, _ in parts] == [0, *ends[:-1]]
        assert ends[-1] == 1024 or ends[-1].bit_count() == 1


def test_texts_have_the_ids_of_the_tokenizer_library():
    parts = ["the", "Straße", "ÀÉÿ", "naïve", "zzzzzz", "a", "x" * 700, "aaa", "ing", ",", "!?", "'s", "'", " ", " ", "\n", "12", "中", "\u0301", "\0"]
    rng, tokenizer = random.Random(0), Tokenizer.from_file(TOKENIZER)
    words = ["".join(rng.choices("abcdeéßinorstuæ", k=rng.randint(1, 14))) for _ in range(20_000)]
    texts = [" ".join(words), "", *("".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(5000))]
    with open(TOKENIZER, encoding="utf-8") as file:
        encode = packing.text_tokenizer(file.read(), 2)
    for text, found in zip(texts, encode([t.encode() for t in texts]), strict=True):
        assert found.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2], repr(text)


def test_every_character_has_the_ids_of_the_tokenizer_library():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    characters = [chr(i) for i in range(0x10400) if not 0xD800 <= i < 0xE000]
    texts = [*(f"a{c}B{c}{c}1 {c} .{c}, É{c}" for c in characters), "a<|endoftext|> <|ENDOFTEXT|> <b>", "it's 'tis don't! 're"]
    with open(TOKENIZER, encoding="utf-8") as file:
        encode = packing.text_tokenizer(file.read(), 2)
    expected = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    for text, found, ids in zip(texts, encode([t.encode() for t in texts]), expected, strict=True):
        assert found.tolist() == [*ids.ids, 2], repr(text)


def test_words_never_seen_before_take_little_time():
    rng, tokenizer = random.Random(1), Tokenizer.from_file(TOKENIZER)
    with open(TOKENIZER, encoding="utf-8") as file:
        encode = packing.text_tokenizer(file.read(), 2)

    def seconds(run):
        texts = [" ".join("".join(rng.choices("adeinorst", k=9)) for _ in range(500)) for _ in range(100)]
        start = time.process_time()
        run(texts)
        return time.process_time() - start

    own = min(seconds(lambda texts: encode([t.encode() for t in texts])) for _ in range(5))
    library = min(seconds(lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)) for _ in range(5))
    assert own < library / 2


def test_neighbours_share_words():
    statistics = packing.Statistics(np.ones(100), 10.0)
    near, far = np.arange(10, 20), np.arange(50, 60)
    pieces = packing.arrange([near, far, near + 2, far + 2], statistics, 20)
    assert [p[0] for p in pieces] == [0, 2, 1, 3]


def test_empty_table(spark):
    assert packing.pack(no_documents(spark), TOKENIZER, end_id=2).count() == 0


def test_related_documents_with_one_rarest_token_share_a_shard(spark, monkeypatch):
    with open(TOKENIZER, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    words = sorted((t.removesuffix("</w>") for t in vocabulary if t.endswith("</w>") and t[:-4].isascii() and t[:-4].isalpha()), key=lambda w: vocabulary[w + "</w>"])
    rng, rows = random.Random(0), []
    for i in range(400):
        topic = words[-200 + i % 20 * 8 :][:8]
        rows.append((i, " ".join([words[-1], *rng.sample(topic, 7), *rng.choices(words[:500], k=40)]), None, None, 1, None))
    monkeypatch.setattr(packing, "SHARD_TOKENS", 2000)
    pieces = packing.pack(spark.createDataFrame(rows, no_documents(spark).schema), TOKENIZER, end_id=2, window=256).collect()
    shards = defaultdict(set)
    for p in pieces:
        shards[p.doc_id % 20].add(p.sequence_id >> 33)
    assert len(set().union(*shards.values())) > 8
    assert sum(map(len, shards.values())) / len(shards) < 4
