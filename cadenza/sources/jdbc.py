"""Catalog tables in a relational database: parallel range-partitioned reads and append-only writes.

A read is split into ``num_partitions`` ranges of an integer id column between its minimum and maximum,
one query per range, so the table is read by many tasks at once; rows outside the bounds still land in
the first or last range, so every row is read exactly once whatever the bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.schema import CATALOG_TABLES


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest ``column`` value, read with one aggregate query pushed to the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return (int(row[0]), int(row[1])) if row[0] is not None else (0, 0)


def read_table(spark: SparkSession, url: str, table: str, partition_column: str, num_partitions: int,
               properties: dict | None = None, name: str | None = None) -> DataFrame:
    """Range-partitioned parallel read of a catalog table, cast to its declared schema."""
    lo, hi = id_bounds(spark, url, table, partition_column, properties)
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lo, upperBound=hi + 1,
                         numPartitions=num_partitions, properties=properties or {})
    declared = CATALOG_TABLES.get(name or table)
    if declared is None:
        return df
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in declared.fields])


def append_table(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Append rows in batched inserts, one connection per partition; existing rows are never touched."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode("append").jdbc(url, table, properties=props)
