"""Deterministic dense ids for new catalog rows.

A lower id means an older row, so new rows take ``base + rank`` in a stable key order, where ``base``
is the largest existing id. The rank is computed without a single-task global window: rows are range
partitioned and sorted on the key, each partition counts its rows, a prefix sum over the per-partition
counts (one row per partition) gives each partition's offset, and the row's position inside its
partition completes the rank. The key must be unique for the ids to be reproducible.

The sorted partitions are checkpointed once before they are counted and numbered. Range bounds come
from a sample of the input, so two separate evaluations could cut the rows differently; reading both the
counts and the rows from one materialisation keeps every id unique and dense.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def max_id(df: DataFrame, col: str) -> int:
    """Largest value of ``col`` (0 for an empty table); one scalar aggregate."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(df: DataFrame, order_cols: list[str | Column], base: int, id_col: str,
               num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``base`` + 1-based rank of each row in ``order_cols`` order."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = cut_lineage(df.repartitionByRange(n, *cols).sortWithinPartitions(*cols))
    tagged = (
        ranged.withColumn("__ids_part", F.spark_partition_id())
        .withColumn("__ids_pos", F.monotonically_increasing_id())
    )
    counts = tagged.groupBy("__ids_part").agg(F.count(F.lit(1)).alias("__ids_rows"))
    before = Window.orderBy("__ids_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__ids_part", F.coalesce(F.sum("__ids_rows").over(before), F.lit(0)).alias("__ids_offset"))
    in_part = F.col("__ids_pos") - F.shiftleft(F.col("__ids_part").cast("long"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "__ids_part")
        .withColumn(id_col, F.lit(base).cast("long") + F.col("__ids_offset") + in_part + 1)
        .drop("__ids_part", "__ids_pos", "__ids_offset")
    )
