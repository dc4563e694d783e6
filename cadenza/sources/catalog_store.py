"""Typed catalog scans and versioned catalog writes.

A multi-table change (an ingest, a merge, a backfill) is published as a new version folder under a
catalog root: ``<root>/v<NNNNNNNN>/<table>``. Its tables are written first; a ``_COMMITTED`` marker, which
names the places of tables taken over unchanged, is created last. Readers open the highest committed version, so they see either the old catalog
or the complete new one, never a mix, and the previous version stays readable and unchanged. The fact
table is partitioned by calendar day (``pop_date``) so day filters prune folders.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.catalog import Catalog, fact_columns, load_table, open_catalog, table_path
from cadenza.schema import CATALOG_TABLES

MARKER = "_COMMITTED"


def catalog_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows read per catalog table under the declared schemas; nothing is dropped or repaired."""
    parts = [
        load_table(spark, table_path(root, name), name).groupBy().count()
        .select(F.lit(name).alias("table_name"), F.col("count").alias("rows"))
        for name in CATALOG_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if there is no such folder."""
    fs, jpath = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    out = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            committed = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER))
            out.append((int(name[1:]), committed))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:08d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    return [v for v, ok in _versions(spark, root) if ok]


def latest_version(spark: SparkSession, root: str) -> int | None:
    committed = committed_versions(spark, root)
    return committed[-1] if committed else None


def write_catalog(cat: Catalog, root: str, extra: dict[str, DataFrame] | None = None, reuse: bool = False) -> str:
    """Write the tables of ``cat`` (plus ``extra`` side tables) as a new version; return its path.

    With ``reuse``, tables that are unchanged since they were read stay where they lie, and the version's marker
    names that place; it must then be kept as long as the version.
    """
    spark = cat.composer.sparkSession
    known = _versions(spark, root)
    version = (known[-1][0] + 1) if known else 1
    path = version_path(root, version)
    kept = dict(cat.stored) if reuse else {}
    for name in (n for n in CATALOG_TABLES if n not in kept):
        df = getattr(cat, name)
        target = f"{path}/{name}"
        if name == "popularity_measure":
            # A day's rows go to one task, so a task writes a few day folders instead of one file per day it happens to
            # hold; adaptive execution splits large days. Ranges would need a sample, so all of the fact's joins twice.
            n = int(spark.conf.get("spark.sql.shuffle.partitions"))
            fact = fact_columns(df).withColumn("pop_date", F.to_date("date"))
            fact.hint("rebalance", n, F.col("pop_date")).write.mode("errorifexists").partitionBy("pop_date").parquet(target)
        else:
            df.write.mode("errorifexists").parquet(target)
    for name, df in (extra or {}).items():
        df.write.mode("errorifexists").parquet(f"{path}/_side/{name}")
    fs, jpath = _fs(spark, f"{path}/{MARKER}")
    marker = fs.create(jpath, False)
    marker.writeBytes(json.dumps(kept))
    marker.close()
    return path


def read_catalog(spark: SparkSession, root: str, version: int | None = None) -> Catalog:
    """Open a committed version (the latest by default)."""
    version = version if version is not None else latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed catalog version under {root}")
    path = version_path(root, version)
    fs, jpath = _fs(spark, f"{path}/{MARKER}")
    marker = fs.open(jpath)
    kept = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(marker, "UTF-8") or "{}")
    marker.close()
    return open_catalog(spark, {name: kept.get(name, f"{path}/{name}") for name in CATALOG_TABLES})


def read_side_table(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    version = version if version is not None else latest_version(spark, root)
    return spark.read.parquet(f"{version_path(root, version)}/_side/{name}")


def has_side_table(spark: SparkSession, root: str, name: str, version: int) -> bool:
    return path_exists(spark, f"{version_path(root, version)}/_side/{name}")


def catalog_write_report(cat: Catalog, root: str) -> DataFrame:
    """Write ``cat`` as a new version, then count the rows read back per table."""
    spark = cat.composer.sparkSession
    path = write_catalog(cat, root)
    version = int(path.rsplit("v", 1)[1])
    back = read_catalog(spark, root, version)
    parts = [
        df.groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("rows"))
        for name, df in back.tables().items()
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB): rows per catalog table.
CATALOG_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}" for name in CATALOG_TABLES)
