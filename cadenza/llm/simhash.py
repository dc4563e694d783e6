"""Near-duplicate documents by SimHash: a self-join of binary tries under a Hamming error budget.

Two fingerprints that differ in at most d bits agree in some of any more than d blocks of bits. Fingerprints are
therefore grouped by the bits of the chosen blocks, once for each choice, and each group is joined with itself
as a trie: pairs of nodes go down together, add up the bits in which they differ, and end when these exceed the
budget. Equal fingerprints are joined once for all their documents, so copies cost nothing.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.components import components, map_buckets, merge_labels, split_buckets
from cadenza.llm.texts import map_texts, unused_name
from cadenza.session import cut_lineage

BITS = 64
LARGE_BUCKET = 50_000  # fingerprints of a group that one task joins at once
FRONTIER = 1_000_000  # node pairs that are held at once


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64 bits, each set where over half of the text's word shingles have it set in their XXH64 (seed 42)."""
    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - shingle_words + 1, 1)
    bounds = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in bounds), np.uint64, n)
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        part = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, BITS)
        counts += part.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, keep: list[str], shingle_words: int, text_col: str = "text") -> DataFrame:
    """The ``keep`` columns and ``bits``, the text's fingerprint as a signed 64-bit number."""

    def start():
        return lambda texts: [np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64)]

    return map_texts(docs, keep, text_col, "bits long", start)


def trie_links(bits: np.ndarray, bucket: np.ndarray, max_bits: int):
    """Yield links between members of a bucket as arrays of positions.

    ``bits`` is sorted within each bucket, so a trie node is a range of positions: its members share the bits
    above its depth.
    """
    edges = np.flatnonzero(np.diff(bucket)) + 1
    low, high = np.concatenate([[0], edges]), np.concatenate([edges, [len(bits)]])
    stack = [(0, np.stack([low, high, low, high, np.zeros_like(low)]))]
    ones: dict[int, np.ndarray] = {}
    while stack:
        depth, nodes = stack.pop()
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            stack += [(depth, nodes[:, half:]), (depth, nodes[:, :half])]
            continue
        single = (nodes[1] - nodes[0] == 1) & (nodes[3] - nodes[2] == 1)
        a, b = nodes[0, single], nodes[2, single]
        near = (np.bitwise_count(bits[a] ^ bits[b]) <= max_bits) & (a != b)
        if near.any():
            yield a[near], b[near]
        a_low, a_high, b_low, b_high, errors = nodes[:, ~single]
        if not len(errors):
            continue
        if depth == BITS:  # only equal fingerprints are left, which need no link
            continue
        if depth not in ones:
            ones[depth] = np.concatenate([[0], np.cumsum((bits >> np.uint64(BITS - 1 - depth)) & np.uint64(1))]).astype(np.int64)
        sums = ones[depth]
        a_mid, b_mid = a_high - (sums[a_high] - sums[a_low]), b_high - (sums[b_high] - sums[b_low])
        same = a_low == b_low
        below = np.concatenate([
            np.stack([a_low, a_mid, b_low, b_mid, errors]),
            np.stack([a_mid, a_high, b_mid, b_high, errors]),
            np.stack([a_low, a_mid, b_mid, b_high, errors + 1]),
            np.stack([a_mid, a_high, b_low, b_mid, errors + 1])[:, ~same],
        ], axis=1)
        stack.append((depth + 1, below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)]))


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """For each choice of ``blocks - max_bits`` of the blocks, the bits of those, as signed numbers."""
    cuts = [BITS * k // blocks for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(choice) for choice in combinations(parts, blocks - max_bits)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_links(distinct: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct ``bits`` within ``max_bits`` of each other, directly or by others."""
    masks = block_masks(max_bits, blocks)
    keys = F.explode(F.array(*(F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(m)) for i, m in enumerate(masks))))
    rows = split_buckets(distinct.select("bits", keys.alias("key")), "key", "bits", LARGE_BUCKET)

    def join(table: pa.Table, bucket: np.ndarray) -> pa.RecordBatch:
        bits = table["bits"].to_numpy().view(np.uint64)
        order = np.lexsort((bits, bucket))
        bits, labels = bits[order], np.arange(len(order))
        for left, right in trie_links(bits, bucket, max_bits):
            merge_labels(labels, left, right)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.record_batch({"a": bits[linked].view(np.int64), "b": bits[labels[linked]].view(np.int64)})

    return map_buckets(rows.select("key", "pair", "bits"), ["key", "pair"], "a long, b long", join)


def grouped(docs: DataFrame, shingle_words: int, max_bits: int, blocks: int | None) -> DataFrame:
    """``id``, ``text_hash``, ``bits``, ``root`` (the component) and ``component_id`` for documents (``id``, ``text``)."""
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    marked = cut_lineage(fingerprints(hashed, ["id", "text_hash"], shingle_words))
    distinct = cut_lineage(marked.groupBy("bits").agg(F.min("id").alias("least")))
    if blocks is None:
        members = distinct.count()
        wider = range(max_bits + 1, max_bits + 4)
        blocks = next((b for b in wider if members >> (BITS * (b - max_bits) // b) < 256), max_bits + 4)
    roots = components(near_links(distinct, max_bits, blocks)).withColumnRenamed("node", "bits")
    classes = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(classes.join(least, "root").select("bits", "root", "component_id"), "bits")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, blocks: int | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable by links.

    Documents link when their fingerprints differ in at most ``max_bits`` bits. ``blocks`` (over ``max_bits``)
    only sets how the join is divided; by default it follows the number of fingerprints, so that groups stay
    small. Null and wordless texts all have fingerprint zero and link like any other; repeated rows return
    repeated rows; a component whose ids are all null has a null id; an empty table gives an empty result.
    """
    found = grouped(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), shingle_words, max_bits, blocks)
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return found.select(F.col("id").alias(id_col), digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document for each component: that of its smallest id.

    Of rows that share this id one stays. In a component without ids one row stays.
    """
    found = grouped(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), shingle_words, max_bits, None)
    named = F.coalesce(F.col("id").cast("string"), F.lit(""))
    names = [unused_name(docs, "kept_id"), unused_name(docs, "kept_hash")]
    kept = found.where(F.col("id").eqNullSafe(F.col("component_id"))).groupBy("root").agg(
        F.min(F.struct(named.alias(names[0]), F.col("text_hash").alias(names[1]))).alias("kept")
    ).select("kept.*")
    keyed = docs.withColumns({names[0]: F.coalesce(F.col(id_col).cast("string"), F.lit("")), names[1]: F.xxhash64(text_col)})
    return keyed.join(kept, names, "left_semi").dropDuplicates(names).select(docs.columns)
