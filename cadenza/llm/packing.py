"""Packing of documents into training sequences of fixed length, beside their lexical neighbours.

Documents become token ids and are dealt into shards in the order of their rarest tokens: vocabularies of merged pairs
number frequent tokens first, so these are the highest ids. Documents that share the first few stay together, however
many shards the rarest one fills. Each shard is one BM25 inverted index. Starting from a seed
document, its best unused neighbours fill the window; the document that does not fit is cut, and its rest is the
seed of the next window. Document frequencies cover the whole corpus.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tiktoken import Encoding

from cadenza.llm.texts import batch_texts, small_batches
from cadenza.llm.token_counts import byte_alphabet
from cadenza.session import cut_lineage

SHARD_TOKENS = 2_000_000  # of a shard on average; tasks hold one shard each
RAREST = 8  # tokens of a document that place it among the others
K1, B = 1.2, 0.75  # how BM25 damps repeated tokens and long documents
ODD, SPACE, SIGN, DIGIT, LETTER = range(5)  # kinds of characters
KINDS = {"L": LETTER, "N": DIGIT, "P": SIGN, "S": SIGN}  # by the first letter of their Unicode category
PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Statistics(NamedTuple):
    """Inverse document frequency of every token id, at most zero for those of half the documents or more, and
    the mean document length."""

    rarity: np.ndarray
    mean_length: float


@lru_cache(maxsize=1)
def character_kinds(odd: str) -> tuple[np.ndarray, np.ndarray]:
    """Kind and lower case of each UTF-16 unit.

    Only characters that mean the same beside any others have a kind: not those that join with the one before, change
    in normal form or have several letters in lower case, halves of a pair, nor those of ``odd``.
    """
    kinds, lower = np.full(1 << 16, ODD, dtype=np.uint8), np.arange(1 << 16, dtype="<u2")
    for number, c in enumerate(map(chr, range(1 << 16))):
        kind, small = KINDS.get(unicodedata.category(c)[0]), c.lower()
        if kind and len(small) == 1 and unicodedata.is_normalized("NFC", c) and not 0x1100 <= number < 0x1200:
            kinds[number], lower[number] = kind, ord(small)
    kinds[np.frombuffer(odd.encode("utf-16-le"), dtype="<u2")] = ODD
    kinds[[ord(c) for c in " \t\n\v\f\r"]] = SPACE
    return kinds, lower


def word_encoding(spec: dict) -> Encoding:
    """The merges of a tokenizer for text whose words each end in a space; a line feed is the token after the last.

    Merging by rank needs no more than the vocabulary if its pairs are numbered in order of merging. The space takes
    the place of the end mark ``</w>``; words can't hold one.
    """
    model, byte = spec["model"], byte_alphabet()
    vocabulary = model["vocab"]
    made = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if model.get("end_of_word_suffix") != "</w>" or made != sorted(made):
        raise ValueError("the tokenizer must mark word ends with </w> and number its pairs in order of merging")
    ranks = {}
    for token, number in vocabulary.items():
        letters = token.removesuffix("</w>")
        if all(byte.get(c, 32) != 32 for c in letters):
            ranks[bytes(byte[c] for c in letters) + b" " * (letters != token)] = number
    return Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={"\n": max(vocabulary.values()) + 1})


@lru_cache(maxsize=1)  # a worker process keeps the tokenizer for its next tasks
def text_tokenizer(spec: str, end_id: int):
    """A function from texts to arrays of token ids, each ended by ``end_id``, in the smallest unsigned type.

    The tokenizer must drop white space and case and split texts into runs of letters, single digits and runs of other
    signs. Parts of a text between spaces that hold an apostrophe, the start of a special token or a character
    without a kind are left to the tokenizer's own library.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    from tokenizers import Tokenizer

    tokenizer, rules = Tokenizer.from_str(spec), json.loads(spec)
    words, known = word_encoding(rules), {}
    kinds, lower = character_kinds("".join(["'", *(t["content"][0] for t in rules.get("added_tokens") or [])]))
    kind = np.dtype("<u2" if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
    end = np.array([end_id], dtype=kind).tobytes()

    def learn(parts: list[bytes]) -> None:
        if len(known) > 400_000:
            known.clear()
        new = list(set(parts).difference(known))
        found = tokenizer.encode_batch_fast([part.decode("utf-16-le") for part in new], add_special_tokens=False)
        known.update({part: np.array(x.ids, dtype=kind).tobytes() for part, x in zip(new, found, strict=True)})

    def encode_some(texts: list[bytes]) -> list[np.ndarray]:
        """All texts go through the merges as one string; the ids of odd parts are put in afterwards."""
        coded = [t.decode("utf-8", "replace").encode("utf-16-le") for t in texts]
        ends = np.cumsum([len(t) // 2 + 1 for t in coded]) - 1
        units = np.frombuffer(b"\n\0".join([*coded, b""]), dtype="<u2")
        found = kinds[units]
        # Each character and the space that may follow it; a line feed stands for the end of a text or an odd part.
        line, kept = np.full((len(units), 2), 32, dtype="<u2"), np.zeros((len(units), 2), dtype=bool)
        line[:, 0], kept[:, 0] = lower[units], found != SPACE
        kept[:-1, 1] = kept[:-1, 0] & ((found[:-1] != found[1:]) | (found[:-1] == DIGIT))
        spaces = np.flatnonzero(found == SPACE)
        after = np.unique(np.searchsorted(spaces, np.flatnonzero(found == ODD)))
        starts, stops = np.append(-1, spaces)[after] + 1, spaces[after]
        parts = []
        for a, b in zip(starts.tolist(), stops.tolist(), strict=True):
            parts.append(units[a:b].tobytes())
            kept[a:b] = False
        marks = np.concatenate([ends, starts])
        line[marks, 0], kept[marks, 0] = 10, True
        ids = words.encode_to_numpy(line[kept].tobytes().decode("utf-16-le"), allowed_special="all")
        learn(parts)
        fill = [*[end] * len(texts), *map(known.__getitem__, parts)]
        data, done, text, result = ids.astype(kind).tobytes(), 0, [], []
        cuts = np.flatnonzero(ids == words.max_token_value) * kind.itemsize
        for at, mark in zip(cuts.tolist(), np.argsort(marks).tolist(), strict=True):
            text += data[done:at], fill[mark]
            done = at + kind.itemsize
            if mark < len(texts):
                result.append(np.frombuffer(b"".join(text), dtype=kind))
                text = []
        return result

    def encode(texts: list[bytes]) -> list[np.ndarray]:
        return [ids for at in range(0, len(texts), 100) for ids in encode_some(texts[at : at + 100])]

    return encode


def with_token_counts(docs: DataFrame, tokenizer: str, end_id: int, name: str, text_col: str = "text") -> DataFrame:
    """``docs`` and a column ``name``: the tokens that ``pack`` makes of each text, with the end token."""
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    schema, at = StructType([*docs.schema, StructField(name, LongType())]), docs.columns.index(text_col)

    def run(batches):
        encode = text_tokenizer(shared.value, end_id)
        for batch in small_batches(batches):
            counts = pa.array(map(len, encode(batch_texts(batch.column(at)))), type=pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], names=schema.names)

    return docs.mapInArrow(run, schema)


def rarest_tokens(ids: np.ndarray) -> bytes:
    """The highest distinct ids, falling, as bytes that sort like them."""
    ids = np.sort(ids, kind="stable")  # the fastest for short numbers
    return ids[np.append(ids[1:] != ids[:-1], True)][: -RAREST - 1 : -1].astype(">u4").tobytes()


def bm25_postings(documents: list[np.ndarray], statistics: Statistics) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, token and BM25 weight for each distinct token of each document, in this order.

    Tokens that half of all documents hold, or more, tell nothing and are left out.
    """
    sizes = np.fromiter(map(len, documents), np.int64, len(documents))
    span, telling = len(statistics.rarity), statistics.rarity > 0
    keys = np.concatenate([ids[telling[ids]] + np.int64(i * span) for i, ids in enumerate(documents)])
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.diff(first, append=len(keys))
    owner, token = np.divmod(keys[first], span)
    damped = times * (K1 + 1) / (times + K1 * (1 - B + B * sizes[owner] / statistics.mean_length))
    return owner, token, statistics.rarity[token] * damped


def arrange(documents: list[np.ndarray], statistics: Statistics, window: int) -> list[tuple[int, int, int, int, int]]:
    """Cut and order the documents of a shard: (document, start, length, sequence, offset) for each piece.

    Sequences are full but for the last tokens of the shard, which make sequences of powers of two.
    """
    owner, held, weight = bm25_postings(documents, statistics)
    bounds = np.searchsorted(owner, np.arange(len(documents) + 1)).tolist()
    order = np.argsort(held, kind="stable")
    token, owner, weight = held[order], owner[order], weight[order]
    unused, waiting, indexed = np.ones(len(documents), dtype=bool), len(documents) - 1, len(documents)
    left = int(sum(map(len, documents)))
    pieces, sequence, offset, room = [], 0, 0, 0
    document, start = 0, 0
    unused[0] = False
    scores = None
    while True:
        if not room:
            room, offset = window if left >= window else 1 << left.bit_length() - 1, 0
        length = min(len(documents[document]) - start, room)
        pieces.append((document, start, length, sequence, offset))
        start, offset, room, left = start + length, offset + length, room - length, left - length
        if not left:
            return pieces
        if not room:
            sequence += 1
            scores = None
        if start < len(documents[document]):
            continue
        if scores is None:
            # The document just placed asks the index for unused neighbours.
            if waiting < indexed * 7 // 8:  # used documents leave the index from time to time
                kept, indexed = unused[owner], waiting
                token, owner, weight = token[kept], owner[kept], weight[kept]
            asked = held[bounds[document] : bounds[document + 1]]
            low, high = np.searchsorted(token, asked), np.searchsorted(token, asked, side="right")
            sizes = high - low
            at = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            scores = np.where(unused, np.bincount(owner[at], weight[at], len(documents)), -1.0)
        document, start = int(scores.argmax()), 0
        scores[document] = -1.0
        unused[document] = False
        waiting -= 1


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens; one row per piece of a document.

    ``tokenizer`` is the path of a ``.json`` file of byte pairs with word ends, read here. Columns: id, ``start`` (tokens of the document
    before the piece), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``doc_tokens``
    (with the end token), ``sequence_id`` and ``offset`` (place in the sequence). Each token of each row lies in
    one piece. Null and empty texts are a single end token; repeated rows are packed each; an empty table gives
    an empty result. The order of neighbours depends on the shards, so on the number of tokens.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(spec)
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches):
        run = text_tokenizer(shared.value, end_id)
        for batch in small_batches(batches):
            found = run(batch_texts(batch.column(1)))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([x.tobytes() for x in found], type=pa.binary()),
                pa.array([x.itemsize for x in found], type=pa.int32()), pa.array(map(rarest_tokens, found), type=pa.binary()),
            ], ["id", "ids", "width", "rarest"])

    encoded = cut_lineage(docs.select(id_col, text_col).mapInArrow(encode, f"id {kind}, ids binary, width int, rarest binary"))

    def read(batch):
        kinds = {2: "<u2", 4: "<u4"}
        return [np.frombuffer(x, dtype=kinds[w]) for x, w in zip(*(batch.column(c).to_pylist() for c in ("ids", "width")), strict=True)]

    def frequencies(batches):
        counts, total, rows = np.zeros(0, dtype=np.int64), 0, 0
        for batch in batches:
            for found in read(batch):
                if (lacking := int(found.max()) + 1 - len(counts)) > 0:
                    counts = np.pad(counts, (0, lacking))
                counts[found] += 1  # once for each distinct token: numpy reads all before it writes
                total, rows = total + len(found), rows + 1
        used = np.flatnonzero(counts)
        yield pa.record_batch({"token": np.concatenate([used, [-1, -2]]), "n": np.concatenate([counts[used], [total, rows]])})

    sums = dict(encoded.select("ids", "width").mapInArrow(frequencies, "token long, n long").groupBy("token").agg(F.sum("n")).collect())
    total, rows = sums.pop(-1, 0), sums.pop(-2, 0)
    rarity = np.zeros(max(sums, default=0) + 1)
    rarity[list(sums)] = [np.log((rows - n + 0.5) / (n + 0.5)) for n in sums.values()]
    statistics = spark.sparkContext.broadcast(Statistics(rarity, total / max(rows, 1)))

    def fill(batches):
        ids, documents = [], []
        for batch in batches:
            ids.append(batch.column(0))
            documents += read(batch)
        if not documents:
            return
        found = np.array(arrange(documents, statistics.value, window), dtype=np.int64)
        document, start, length, sequence, offset = found.T
        sums = [crc32(documents[d][a : a + n].astype("<u4")) for d, a, n, *_ in found.tolist()]
        first = TaskContext.get().partitionId() << 33
        owners = pa.chunked_array(ids).combine_chunks().take(pa.array(document))
        sizes = np.array([len(d) for d in documents], dtype=np.int64)
        columns = [owners, *map(pa.array, (start, length, np.array(sums, dtype=np.int64), sizes[document], first + sequence, offset))]
        yield pa.RecordBatch.from_arrays(columns, names=[id_col, *(p.split()[0] for p in PIECES.split(", "))])

    # The hash spreads copies, which share all their rarest tokens, over several shards if one can't hold them.
    order = ["rarest", F.xxhash64("ids", "id")]
    shards = encoded.repartitionByRange(total // SHARD_TOKENS + 1, *order).sortWithinPartitions(*order)
    return shards.select("id", "ids", "width").mapInArrow(fill, f"`{id_col}` {kind}, {PIECES}")
