"""Exact token counts of a byte-level BPE tokenizer without producing token ids.

A text is split into pieces as the tokenizer splits it. Within a piece the adjacent pair of lowest merge rank
is merged again and again, taken from a heap over a linked list of symbols; the piece then has as many tokens
as it had bytes, less the merges. Pieces repeat, so each task remembers the counts it has worked out.
"""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import DataFrame

from cadenza.llm.texts import Memo, map_texts

# The split pattern of byte-level BPE vocabularies.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# A space within a run of white space: such texts can't be cut at every space.
INNER_SPACE = regex.compile(r"[\s\x1c-\x1f] [\s\x1c-\x1f]")

_BITS = 24  # a pair of symbol numbers makes one dictionary key


class Merges(NamedTuple):
    """Merge table: rank by pair of symbols, and the symbol that each rank makes. Symbols 0-255 are the bytes."""

    ranks: dict[int, int]
    made: list[int]


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_tokenizer(path: str) -> tuple[Merges, list[str]]:
    """Merge table and special strings of a byte-level BPE ``.json`` tokenizer file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    numbers, ranks, made = byte_alphabet(), {}, []
    for rank, pair in enumerate(spec["model"]["merges"]):
        left, right = pair if isinstance(pair, list) else pair.split(" ")
        ranks[numbers[left] << _BITS | numbers[right]] = rank
        made.append(numbers.setdefault(left + right, len(numbers)))
    return Merges(ranks, made), [t["content"] for t in spec.get("added_tokens", []) if t["special"]]


def piece_tokens(piece: bytes, merges: Merges) -> int:
    """Tokens of one piece: its bytes less the merges that apply, lowest rank first, leftmost on a tie."""
    rank_of, made = merges.ranks.get, merges.made
    symbols = list(piece)
    count = end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [r * end + i for i in range(end - 1) if (r := rank_of(symbols[i] << _BITS | symbols[i + 1])) is not None]
    heapify(heap)
    while heap:
        rank, i = divmod(heappop(heap), end)
        j = after[i]
        if j >= end or rank_of(symbols[i] << _BITS | symbols[j]) != rank:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = made[rank], -1
        count -= 1
        after[i] = k = after[j]
        if k < end:
            before[k] = i
            if (r := rank_of(symbols[i] << _BITS | symbols[k])) is not None:
                heappush(heap, r * end + i)
        if (h := before[i]) >= 0 and (r := rank_of(symbols[h] << _BITS | symbols[i])) is not None:
            heappush(heap, r * end + h)
    return count


def text_counter(merges: Merges, special: list[str]):
    """A function that counts the tokens of a text; a special string in it is one token."""
    pieces = Memo(lambda piece: piece_tokens(piece.encode(), merges))
    chunks = Memo(lambda chunk: sum(map(pieces.__getitem__, PIECES.findall(chunk))))
    cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def plain(text: str) -> int:
        if INNER_SPACE.search(text):
            return sum(map(pieces.__getitem__, PIECES.findall(text)))
        first, *rest = text.split(" ")
        return chunks[first] + sum(map(chunks.__getitem__, map(" ".__add__, rest)))

    def count(text: str) -> int:
        parts = cut.split(text) if cut and any(s in text for s in special) else [text]
        return len(parts) - 1 + sum(map(plain, parts))

    return count


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer`` is the path of a byte-level BPE ``.json`` file, read here and shipped with the job. Null and
    empty texts have no tokens; repeated rows are counted each; no table size changes the result.
    """
    merges = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def start():
        count = text_counter(*merges.value)

        def compute(texts):
            tokens = np.array([count(t.decode("utf-8", "replace")) for t in texts], dtype=np.int64)
            return [np.array([len(t) for t in texts], dtype=np.int64), tokens, tokens > limit]

        return compute

    return map_texts(docs, [id_col], text_col, "n_bytes long, n_tokens long, over_limit boolean", start)
