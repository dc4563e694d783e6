"""Composer-backfill jobs over a folder holding the catalog and the landed search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.catalog import load_catalog, load_input
from cadenza.operators import backfill
from cadenza.session import job_output_dir
from cadenza.sources import catalog_store


def _inputs(spark: SparkSession, root: str):
    return load_catalog(spark, root), load_input(spark, root, "search_results")


def songs_missing_composer(spark: SparkSession, root: str) -> DataFrame:
    return backfill.songs_missing_composer(load_catalog(spark, root))


def backfill_search_keys(spark: SparkSession, root: str) -> DataFrame:
    return backfill.backfill_search_keys(load_catalog(spark, root))


def backfill_candidates(spark: SparkSession, root: str) -> DataFrame:
    cat, results = _inputs(spark, root)
    return backfill.backfill_candidates(backfill.backfill_search_keys(cat), results)


def backfill_consensus(spark: SparkSession, root: str) -> DataFrame:
    return backfill.backfill_consensus(backfill_candidates(spark, root))


def backfill_apply(spark: SparkSession, root: str) -> DataFrame:
    cat, results = _inputs(spark, root)
    accepted = backfill.backfill_consensus(backfill.backfill_candidates(backfill.backfill_search_keys(cat), results))
    return backfill.backfill_apply(cat, accepted).applied


def backfill_metrics(spark: SparkSession, root: str) -> DataFrame:
    cat, results = _inputs(spark, root)
    candidates = backfill.backfill_candidates(backfill.backfill_search_keys(cat), results)
    return backfill.backfill_metrics(backfill.songs_missing_composer(cat), candidates)


def composer_backfill_job(spark: SparkSession, root: str, catalog_root: str | None = None) -> DataFrame:
    """Run the backfill, publish the updated catalog as a new version under ``catalog_root`` and
    return the searched/resolved/ambiguous counts."""
    catalog_root = catalog_root or job_output_dir(spark, "backfill-catalog")
    cat, results = _inputs(spark, root)
    result, metrics = backfill.composer_backfill(cat, results)
    catalog_store.write_catalog(result.catalog, catalog_root, extra={"backfill_applied": result.applied}, reuse=True)
    return metrics
