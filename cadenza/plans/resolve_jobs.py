"""Entity-resolution jobs over a catalog folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cadenza.catalog import Catalog, load_catalog
from cadenza.operators import resolve, review
from cadenza.session import cut_lineage, job_output_dir
from cadenza.sources import catalog_store


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return resolve.duplicate_groups(load_catalog(spark, root))


def dedupe_composers(spark: SparkSession, root: str) -> DataFrame:
    return resolve.dedupe_composers_mapping(load_catalog(spark, root))


def dedupe_performers(spark: SparkSession, root: str) -> DataFrame:
    cat = load_catalog(spark, root)
    merged = resolve.apply_performer_merge(cat, resolve.dedupe_performers_mapping(cat))
    return merged.recording_performer


def dedupe_songs(spark: SparkSession, root: str) -> DataFrame:
    return resolve.dedupe_songs_mapping(load_catalog(spark, root))


def recording_performer_sets(spark: SparkSession, root: str) -> DataFrame:
    return resolve.recording_performer_sets(load_catalog(spark, root))


def dedupe_recordings(spark: SparkSession, root: str) -> DataFrame:
    return resolve.dedupe_recordings_mapping(load_catalog(spark, root))


def merge_recording_children(spark: SparkSession, root: str) -> DataFrame:
    cat = load_catalog(spark, root)
    # The mapping feeds four repoints; materialise it once instead of recomputing its shuffles.
    mapping = cut_lineage(resolve.dedupe_recordings_mapping(cat))
    measurements = resolve.merged_measurement_counts(cat.popularity_measure, mapping)
    return resolve.merged_recording_summary(resolve.apply_recording_merge(cat, mapping), measurements)


def dedupe_recording_sources(spark: SparkSession, root: str) -> DataFrame:
    return resolve.dedupe_recording_sources(load_catalog(spark, root).recording_source)


def dedupe_catalog(spark: SparkSession, root: str) -> DataFrame:
    return resolve.dedupe_catalog(load_catalog(spark, root)).stage_groups


def catalog_dedupe_job(spark: SparkSession, root: str, catalog_root: str | None = None) -> DataFrame:
    """Merge duplicates stage by stage, publish the merged catalog as a new version under
    ``catalog_root`` and return the group count of each stage."""
    catalog_root = catalog_root or job_output_dir(spark, "dedupe-catalog")
    result = resolve.dedupe_catalog(load_catalog(spark, root))
    catalog_store.write_catalog(result.catalog, catalog_root)
    return result.stage_groups


MERGE_MAP = "merge_map"  # side table of a catalog version that came from a merge


def catalog_merge_map(spark: SparkSession, root: str, catalog_root: str | None = None) -> DataFrame:
    """Merge duplicates, publish the merged catalog with a map from removed ids to those that took their place, and
    return the map."""
    catalog_root = catalog_root or job_output_dir(spark, "merged-catalog")
    publish_merge(spark, load_catalog(spark, root), catalog_root)
    return catalog_store.read_side_table(spark, catalog_root, MERGE_MAP)


def publish_merge(spark: SparkSession, cat: Catalog, catalog_root: str) -> None:
    """Merge ``cat`` and write it, with its merge map, as the next version under ``catalog_root``."""
    result = resolve.dedupe_catalog(cat)
    catalog_store.write_catalog(result.catalog, catalog_root, extra={MERGE_MAP: resolve.merge_map(result.mappings)})


def ids_merged_since(spark: SparkSession, catalog_root: str, version: int) -> DataFrame:
    """For holders of ids from an older ``version``: what each id removed since then has become by now."""
    maps = [catalog_store.read_side_table(spark, catalog_root, MERGE_MAP, later)
            for later in catalog_store.committed_versions(spark, catalog_root)
            if later > version and catalog_store.has_side_table(spark, catalog_root, MERGE_MAP, later)]
    nothing = spark.createDataFrame([], "kind string, old_id long, keep_id long")
    return reduce(resolve.compose_merge_maps, maps, nothing)


def name_merge_review(spark: SparkSession, root: str) -> DataFrame:
    """Composers and performers whose names are nearly the same, for review before a merge."""
    return review.name_merge_review(load_catalog(spark, root))


def recording_match_review(spark: SparkSession, root: str) -> DataFrame:
    """Recordings that may be the same track loaded from several services, for review before a merge."""
    return review.recording_match_review(load_catalog(spark, root))
