"""Near-duplicate embeddings: cross-polytope hashing after fast Hadamard rotations, then exact cosines.

A rotated vector hashes to its largest coordinate with its sign. Several such values make a bucket of one
table; each vector also enters the buckets next best for it, so that few tables find nearly all close pairs.
All members of a bucket are compared by their true cosine. Equal vectors are compared once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.components import components, map_buckets, merge_labels, split_buckets
from cadenza.llm.texts import mix
from cadenza.session import cut_lineage

LARGE_BUCKET = 20_000  # vectors of a bucket that one task compares at once
ROUNDS = 3  # sign flips and Hadamard transforms that make one rotation


class Hashing(NamedTuple):
    """Parameters of the search; ``width`` is a power of two that holds every vector."""

    width: int
    tables: int = 5
    values: int = 2
    seed: int = 7


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of length one in double precision, filled with zeros up to ``width``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width))
    at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rows[np.repeat(np.arange(len(vectors)), lengths), at] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, initial=0, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def rotate(rows: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Flip signs and apply a fast Hadamard transform, once for each row of ``signs``."""
    n, width = rows.shape
    for flip in signs:
        rows = rows * flip
        step = 1
        while step < width:
            pairs = rows.reshape(n, -1, 2, step)
            rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
            step *= 2
    return rows


def bucket_keys(rows: np.ndarray, how: Hashing) -> np.ndarray:
    """Keys of each row's buckets, by table: its own and one for each value replaced by the second best."""
    random = np.random.default_rng(how.seed)
    n, span = len(rows), np.arange(len(rows))
    keys = np.empty((n, how.tables, how.values + 1), dtype=np.uint64)
    for table in range(how.tables):
        best, second = [], []
        for _ in range(how.values):
            turned = rotate(rows, random.choice([-1.0, 1.0], size=(ROUNDS, how.width)))
            size = np.abs(turned)
            for found in (best, second):
                top = size.argmax(axis=1)
                found.append((2 * top + (turned[span, top] < 0)).astype(np.uint64))
                size[span, top] = -1
        for probe in range(how.values + 1):
            key = np.full(n, table + 1, dtype=np.uint64)
            for k in range(how.values):
                key = mix(key * np.uint64(4 * how.width + 1) + (second if k == probe else best)[k])
            keys[:, table, probe] = key
    return keys


def first_common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest bucket key that both of a pair have, for pairs of rows of ``bucket_keys``."""
    shared = (left[:, :, :, None] == right[:, :, None, :]).any(axis=3)
    return np.where(shared, left, np.uint64(2**64 - 1)).min(axis=(1, 2))


def bucket_links(rows: np.ndarray, bucket: np.ndarray, least: float):
    """Yield pairs of positions, in the same bucket, whose rows have a cosine of at least ``least``."""
    ends = np.searchsorted(bucket, bucket, side="right")
    left, apart = np.arange(len(rows)), 1
    while len(left := left[left + apart < ends[left]]):
        for part in np.array_split(left, len(left) // 50_000 + 1):
            near = part[np.einsum("ij,ij->i", rows[part], rows[part + apart]) >= least]
            if len(near):
                yield near, near + apart
        apart += 1


def near_vectors(vectors: DataFrame, least_cosine: float = 0.98, tables: int = 5, values: int = 2,
                 id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label") -> DataFrame:
    """Per vector: id, ``n_links`` (other vectors of its group at ``least_cosine`` or more), ``component_id``
    (smallest id reachable by links) and ``kept`` (whether that is its own id).

    Vectors that are null, zero or hold null or non-finite numbers, and those without a group, link with
    nothing, nor do vectors of different length. Repeated rows are separate vectors. More ``tables`` find more
    of the pairs close to the limit; no pair below it is linked. An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(group_col).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("sound", sound)
    distinct = rows.where("sound").groupBy("label", "vector").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    distinct = cut_lineage(distinct.withColumn("node", F.monotonically_increasing_id()))
    longest = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    how = Hashing(1 << (longest - 1).bit_length(), tables, values)

    def enter(batches):
        for batch in batches:
            keys = bucket_keys(unit_rows(batch.column(2), how.width), how).reshape(batch.num_rows, -1)
            yield pa.record_batch([batch.column(0), batch.column(1), batch.column(2), batch.column(3),
                                   pa.array(keys.view(np.int64).tolist(), type=pa.list_(pa.int64()))],
                                  names=["node", "copies", "vector", "place", "keys"])

    place = F.xxhash64("label", F.size("vector")).alias("place")
    kind = distinct.schema["vector"].dataType.simpleString()
    entered = distinct.select("node", "copies", "vector", place).mapInArrow(
        enter, f"node long, copies long, vector {kind}, place long, keys array<long>")
    entered = entered.select("node", "copies", "vector", "place", F.explode(F.array_distinct("keys")).alias("key"))
    entered = entered.withColumn("bucket", F.xxhash64("place", "key"))
    dealt = split_buckets(entered, "bucket", "node", LARGE_BUCKET)

    def compare(table: pa.Table, bucket: np.ndarray) -> pa.RecordBatch:
        column = lambda name: table[name].to_numpy()
        units = unit_rows(table["vector"].combine_chunks(), how.width)
        nodes, copies, key = column("node"), column("copies"), column("key").view(np.uint64)
        side = table["side"].fill_null(-1).to_numpy()
        labels, found = np.arange(len(nodes)), np.zeros(len(nodes), dtype=np.int64)
        keys, known = np.empty((len(nodes), how.tables, how.values + 1), dtype=np.uint64), np.zeros(len(nodes), dtype=bool)
        for left, right in bucket_links(units, bucket, least_cosine):
            met = (side[left] != side[right]) | (side[left] < 0)
            left, right = left[met], right[met]
            # A pair may share several buckets; it counts in that of its smallest common key.
            new = np.unique(np.concatenate([left, right]))
            new = new[~known[new]]
            if len(new):
                keys[new], known[new] = bucket_keys(units[new], how), True
            own = first_common(keys[left], keys[right]) == key[left]
            left, right = left[own], right[own]
            np.add.at(found, left, copies[right])
            np.add.at(found, right, copies[left])
            merge_labels(labels, left, right)
        linked = np.flatnonzero(found)
        return pa.record_batch({"a": nodes[linked], "b": nodes[labels[linked]], "found": found[linked]})

    links = cut_lineage(map_buckets(dealt.select("bucket", "pair", "side", "key", "node", "copies", "vector"),
                                    ["bucket", "pair"], "a long, b long, found long", compare, rows_at_once=50_000))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("found").alias("found"))
    classes = distinct.join(counts, "node", "left").join(components(links), "node", "left")
    classes = classes.withColumn("root", F.coalesce("root", "node"))
    least = classes.groupBy("root").agg(F.min("least").alias("component"))
    named = classes.join(least, "root").select(
        "label", "vector", F.lit(True).alias("sound"), "component", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("links"))
    component = F.when(F.col("sound"), F.col("component")).otherwise(F.col("id"))
    return rows.join(named, ["label", "vector", "sound"], "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
