"""Running totals over groups of any size.

A window over a whole group sorts it in one task. Here rows are range partitioned, so a group spreads over many tasks;
each adds up its own rows, and the totals of the ranges before it (a row for each range) complete the sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import cut_lineage


def total_before(df: DataFrame, groups: list[str], order: list[Column], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same group that come before in ``order``.

    The order must be unique within a group for the totals to be reproducible; group columns must not be null.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample, so rows and totals are read from one materialised partitioning.
    ranged = cut_lineage(df.repartitionByRange(n, *groups, *order)).withColumns({"_range": F.spark_partition_id(), "_amount": amount})
    sums = ranged.groupBy(*groups, "_range").agg(F.sum("_amount").alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*groups, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*groups, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
        .join(offsets, [*groups, "_range"])
        .withColumn(name, F.col("_offset") + F.col("_inside"))
        .drop("_range", "_amount", "_inside", "_offset")
    )
