"""The catalog bundle and its typed scans.

A ``Catalog`` holds the nine catalog tables as DataFrames. Operators take a catalog and return
DataFrames or a new catalog; they never mutate their input. Two storage layouts are read:

* a flat folder with one ``<table>.parquet`` per table (as landed by the loaders), and
* a versioned catalog root written by ``cadenza.sources.catalog_store.write_catalog``, where the fact
  table is partitioned by calendar day (``pop_date``) so day filters prune whole folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.schema import CATALOG_TABLES, INPUT_TABLES


class Catalog:
    """The nine catalog tables. Tables given as zero-argument loaders are opened on first use, so an
    operator touching two tables never lists or validates the other seven."""

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        unknown = set(tables) - set(CATALOG_TABLES)
        missing = set(CATALOG_TABLES) - set(tables)
        if unknown or missing:
            raise TypeError(f"catalog tables: unknown {sorted(unknown)}, missing {sorted(missing)}")
        self._items = dict(tables)
        self.stored: dict[str, str] = {}  # where the tables lie that are just as they were read

    def __getattr__(self, name: str) -> DataFrame:
        items = self.__dict__.get("_items", {})
        if name not in items:
            raise AttributeError(name)
        value = items[name]
        if not isinstance(value, DataFrame):
            value = value()
            items[name] = value
        return value

    def replace(self, **tables: DataFrame) -> "Catalog":
        changed = Catalog(**{**self._items, **tables})
        changed.stored = {name: path for name, path in self.stored.items() if name not in tables}
        return changed

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in CATALOG_TABLES}


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def _same_type(declared: T.DataType, stored: T.DataType) -> bool:
    if isinstance(declared, T.StructType) and isinstance(stored, T.StructType):
        names = {f.name: f.dataType for f in stored.fields}
        return all(f.name in names and _same_type(f.dataType, names[f.name]) for f in declared.fields)
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _same_type(declared.elementType, stored.elementType)
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(stored, T.TimestampNTZType)
    return type(declared) is type(stored)


def check_schema(name: str, declared: T.StructType, stored: T.StructType) -> None:
    """Raise ``SchemaMismatch`` if a declared column is missing or stored with another type."""
    have = {f.name: f.dataType for f in stored.fields}
    for f in declared.fields:
        if f.name not in have:
            raise SchemaMismatch(f"{name}: column {f.name} is missing")
        if not _same_type(f.dataType, have[f.name]):
            raise SchemaMismatch(f"{name}: column {f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


_VALIDATED: dict[tuple[str, int], T.StructType] = {}


def _stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """Footer schema of a stored table, remembered per path and modification time."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    key = (path, fs.getFileStatus(jpath).getModificationTime())
    if key not in _VALIDATED:
        _VALIDATED[key] = spark.read.parquet(path).schema  # footer only, no data read
    return _VALIDATED[key]


def load_table(spark: SparkSession, path: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Typed scan of one table: the footer schema is checked, then the data is read under the declaration."""
    declared = schema or CATALOG_TABLES.get(name) or INPUT_TABLES[name]
    stored = _stored_schema(spark, path)
    check_schema(name, declared, stored)
    cols = list(declared.fieldNames())
    extra = [f for f in stored.fields if f.name == "pop_date"] if name == "popularity_measure" else []
    read_schema = T.StructType(list(declared.fields) + extra)
    return spark.read.schema(read_schema).parquet(path).select(*cols, *[f.name for f in extra])


def load_catalog(spark: SparkSession, root: str) -> Catalog:
    """Load the nine catalog tables from a flat folder of ``<table>.parquet`` files."""
    return open_catalog(spark, {name: table_path(root, name) for name in CATALOG_TABLES})


def open_catalog(spark: SparkSession, paths: dict[str, str]) -> Catalog:
    """A catalog whose tables lie at ``paths``."""
    def loader(name: str) -> Callable[[], DataFrame]:
        return lambda: load_table(spark, paths[name], name)

    cat = Catalog(**{name: loader(name) for name in CATALOG_TABLES})
    cat.stored = dict(paths)
    return cat


def load_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load ``landed_payload`` or ``search_results`` from a flat folder."""
    return load_table(spark, table_path(root, name), name)


def fact_columns(fact: DataFrame) -> DataFrame:
    """The five declared fact columns, dropping the storage-only ``pop_date`` partition column."""
    return fact.select(*CATALOG_TABLES["popularity_measure"].fieldNames())


def on_day(fact: DataFrame, day) -> DataFrame:
    """Fact rows measured on calendar ``day``; prunes ``pop_date`` partitions when the layout has them."""
    day_lit = F.lit(day).cast("date")
    start = day_lit.cast("timestamp_ntz")
    end = F.date_add(day_lit, 1).cast("timestamp_ntz")
    cond = (F.col("date") >= start) & (F.col("date") < end)
    if "pop_date" in fact.columns:
        cond = cond & (F.col("pop_date") == day_lit)
    return fact.filter(cond)
