"""Daily catalog maintenance: ingest every service, merge duplicates, backfill composers, merge again
(the backfill adds composers and links that may duplicate existing ones), and publish one version."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.catalog import load_input
from cadenza.operators import backfill, resolve
from cadenza.plans import ingest_jobs
from cadenza.session import job_output_dir
from cadenza.sources import catalog_store


def _long(df: DataFrame, step: str, item_col: str, value_cols: list[str] | None = None) -> DataFrame:
    if value_cols is None:
        return df.select(F.lit(step).alias("step"), F.col(item_col).cast("string").alias("item"),
                         F.col("groups").cast("long").alias("value"))
    return df.select(F.lit(step).alias("step"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(c).cast("long").alias("value")) for c in value_cols])).alias("_x")).select(
        "step", "_x.item", "_x.value")


def catalog_refresh(spark: SparkSession, root: str, catalog_root: str | None = None) -> DataFrame:
    """Run the whole maintenance chain and return its report: (step, item, value) rows."""
    catalog_root = catalog_root or job_output_dir(spark, "refresh-catalog")
    cat, counts, rejects = ingest_jobs.ingest_all(spark, root)
    first = resolve.dedupe_catalog(cat)
    filled, metrics = backfill.composer_backfill(first.catalog, load_input(spark, root, "search_results"))
    second = resolve.dedupe_catalog(filled.catalog)
    measurements = resolve.repoint_measurements(cat.popularity_measure, first.mappings["recording"], second.mappings["recording"])
    catalog_store.write_catalog(second.catalog.replace(popularity_measure=measurements), catalog_root,
                                extra={"ingest_rejects": rejects, "backfill_applied": filled.applied})
    ingest_rows = counts.select(F.lit("ingest").alias("step"),
                                F.concat(F.lit("source_"), F.col("source_id").cast("string"), F.lit("_staged")).alias("item"),
                                F.col("staged").alias("value"))
    parts = [
        ingest_rows,
        _long(first.stage_groups, "dedupe_before_backfill", "stage"),
        _long(metrics, "backfill", "", ["searched", "resolved", "ambiguous"]),
        _long(second.stage_groups, "dedupe_after_backfill", "stage"),
    ]
    return reduce(DataFrame.unionByName, parts)
