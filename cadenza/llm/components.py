"""Connected components over links, and the handling of large buckets, for the near-duplicate operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadenza.session import cut_lineage


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give the members joined by links (positions ``left`` and ``right``) their smallest common label, in place.

    ``labels`` holds positions; each points to a position no larger than itself.
    """
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, parents := labels[labels]):
            labels[:] = parents


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node of ``links`` (``a``, ``b``: long).

    Each step points every node at the smallest neighbour of its neighbourhood and keeps only those pointers,
    in turn for the larger and for the smaller neighbours, until nothing changes. A step groups by node and
    joins, so a node with very many links is split like any skewed key, and is checkpointed.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    before = None
    while True:
        # Each larger neighbour u of v is pointed at the smallest node among v and its neighbours.
        both = edges.select("u", "v").union(edges.select("v", "u")).toDF("v", "other")
        least = both.groupBy("v").agg(F.min("other").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = edges.join(least, "v").select("u", F.col("m").alias("v")).distinct()
        # Each smaller neighbour of u, and u itself, is pointed at the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(small.where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def split_buckets(rows: DataFrame, key: str, unit: str, limit: int) -> DataFrame:
    """Cut buckets of over ``limit`` rows into parts, so that every two members still meet.

    Adds ``pair``: a row of a large bucket is repeated once for each part of the bucket, with the number of the
    two parts that meet; and ``side``: 0 or 1 where two different parts meet, null where a part meets itself.
    ``unit`` is the column whose hash deals the rows into parts.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("size")).where(F.col("size") > limit)
    parts = sizes.select(key, F.ceil(F.col("size") / (limit / 2)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64(unit), F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(None).cast("int"))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = rows.join(parts, key, "left").withColumn("own", own).withColumn("other", other)
    pair = F.coalesce(F.least("own", "other").cast("long") * F.col("parts") + F.greatest("own", "other"), F.lit(0))
    side = F.when(F.col("own") != F.col("other"), (F.col("own") > F.col("other")).cast("int"))
    return dealt.withColumn("pair", pair).withColumn("side", side).drop("own", "other", "parts")


def map_buckets(rows: DataFrame, keys: list[str], schema: str, compute: Callable[[pa.Table, np.ndarray], pa.RecordBatch],
                rows_at_once: int = 100_000) -> DataFrame:
    """Apply ``compute`` to whole buckets, many at a time.

    ``compute`` gets a table whose rows are sorted by bucket and each row's bucket number, counted from 0. A
    task holds no more than ``rows_at_once`` rows and its largest bucket.
    """
    names = StructType.fromDDL(schema).names
    sorted_rows = rows.repartition(*keys).sortWithinPartitions(*keys)

    def done(parts: list[pa.RecordBatch], new: np.ndarray) -> pa.RecordBatch:
        return compute(pa.Table.from_batches(parts), np.cumsum(new) - 1).select(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, news, last, size = [], [], None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in keys]
            new = np.ones(batch.num_rows, dtype=bool)
            new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
            first = tuple(c[0] for c in columns)
            new[0] = first != last
            last = tuple(c[-1] for c in columns)
            if size >= rows_at_once and new.any():
                cut = int(np.argmax(new))
                yield done([*held, batch.slice(0, cut)], np.concatenate([*news, new[:cut]]))
                held, news, size = [], [], 0
                batch, new = batch.slice(cut), new[cut:]
            held.append(batch)
            news.append(new)
            size += batch.num_rows
        if held:
            yield done(held, np.concatenate(news))

    return sorted_rows.mapInArrow(run, schema)
