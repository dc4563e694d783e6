"""Build small catalogs from literal rows for golden cases."""

from __future__ import annotations

from cadenza.catalog import Catalog
from cadenza.schema import CATALOG_TABLES
from cadenza.sources.seeds import MEASURE_TYPES, SOURCES


def make_catalog(spark, **rows) -> Catalog:
    defaults = {"source_service": SOURCES, "pop_measure_type": MEASURE_TYPES}
    tables = {}
    for name, schema in CATALOG_TABLES.items():
        data = rows.get(name, defaults.get(name, []))
        tables[name] = spark.createDataFrame(data, schema)
    return Catalog(**tables)
