"""Service-load jobs: landed payloads into staged tracks and into a new catalog version."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.catalog import Catalog, load_catalog, load_input
from cadenza.operators import catalog_update, ingest, shred
from cadenza.session import cut_lineage, job_output_dir
from cadenza.sources import catalog_store, payloads, seeds


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return load_input(spark, root, "landed_payload")


def payload_scan(spark: SparkSession, root: str) -> DataFrame:
    return payloads.payload_scan(_landed(spark, root))


def payload_scan_report(spark: SparkSession, root: str) -> DataFrame:
    return payloads.payload_scan_report(_landed(spark, root))


def playlist_filter(spark: SparkSession, root: str) -> DataFrame:
    return ingest.playlist_filter(_landed(spark, root))


def playlist_track_ids(spark: SparkSession, root: str) -> DataFrame:
    landed = _landed(spark, root)
    return ingest.playlist_track_ids(landed, ingest.playlist_filter(landed))


def artist_split(spark: SparkSession, root: str) -> DataFrame:
    return ingest.artist_split(_landed(spark, root))


def credit_roles(spark: SparkSession, root: str) -> DataFrame:
    return ingest.credit_roles(_landed(spark, root))


def release_date_parse(spark: SparkSession, root: str) -> DataFrame:
    return ingest.release_date_parse(_landed(spark, root))


def spotify_tracks(spark: SparkSession, root: str) -> DataFrame:
    return ingest.spotify_tracks(_landed(spark, root))


def deezer_chart_tracks(spark: SparkSession, root: str) -> DataFrame:
    return ingest.deezer_chart_tracks(_landed(spark, root))


def performer_split(spark: SparkSession, root: str) -> DataFrame:
    return ingest.performer_split(_landed(spark, root))


def deezer_tracks(spark: SparkSession, root: str) -> DataFrame:
    return ingest.deezer_tracks(_landed(spark, root))


def lastfm_tracks(spark: SparkSession, root: str) -> DataFrame:
    return ingest.lastfm_tracks(_landed(spark, root))


def tidal_tracks(spark: SparkSession, root: str) -> DataFrame:
    return ingest.tidal_tracks(_landed(spark, root))


def performer_get_or_create(spark: SparkSession, root: str) -> DataFrame:
    names = ingest.deezer_tracks(_landed(spark, root)).select(F.explode("performers").alias("performer_name"))
    return shred.performer_get_or_create(load_catalog(spark, root).performer, names)


def recording_get_or_create(spark: SparkSession, root: str) -> DataFrame:
    recording = load_catalog(spark, root).recording
    return shred.recording_get_or_create(recording, recording.select("song_id", "recorded_date"))


def catalog_shred(spark: SparkSession, root: str) -> DataFrame:
    staged, _ = ingest.staged_tracks(_landed(spark, root))
    return shred.catalog_shred(load_catalog(spark, root), staged).rows


def _seeded(cat: Catalog) -> Catalog:
    sources, types = seeds.seed_dimensions(cat.source_service, cat.pop_measure_type)
    return cat.replace(source_service=sources, pop_measure_type=types)


def _load_service(spark: SparkSession, root: str, catalog_root: str | None, name: str,
                  staged: DataFrame, rejects: DataFrame | None) -> DataFrame:
    catalog_root = catalog_root or job_output_dir(spark, f"{name}-catalog")
    result = shred.catalog_shred(_seeded(load_catalog(spark, root)), staged)
    extra = {"ingest_rejects": rejects} if rejects is not None else {}
    catalog_store.write_catalog(result.catalog, catalog_root, extra=extra, reuse=True)
    return staged


def spotify_catalog_ingest(spark: SparkSession, root: str, catalog_root: str | None = None) -> DataFrame:
    """Load Spotify's classical playlists into the catalog; returns the staged tracks."""
    staged, rejects = ingest.spotify_staging(_landed(spark, root))
    return _load_service(spark, root, catalog_root, "spotify", staged, rejects)


def deezer_catalog_ingest(spark: SparkSession, root: str, catalog_root: str | None = None) -> DataFrame:
    return _load_service(spark, root, catalog_root, "deezer", ingest.deezer_tracks(_landed(spark, root)), None)


def lastfm_catalog_ingest(spark: SparkSession, root: str, catalog_root: str | None = None) -> DataFrame:
    return _load_service(spark, root, catalog_root, "lastfm", ingest.lastfm_tracks(_landed(spark, root)), None)


def tidal_catalog_ingest(spark: SparkSession, root: str, catalog_root: str | None = None) -> DataFrame:
    return _load_service(spark, root, catalog_root, "tidal", ingest.tidal_tracks(_landed(spark, root)), None)


def ingest_all(spark: SparkSession, root: str) -> tuple[Catalog, DataFrame, DataFrame]:
    """The four service loads shredded together: (grown catalog, per-service counts, rejects)."""
    landed = _landed(spark, root)
    staged, rejects = ingest.staged_tracks(landed, checkpoint=True)
    result = shred.catalog_shred(_seeded(load_catalog(spark, root)), staged)
    return result.catalog, ingest.ingest_counts(staged, rejects), rejects


def catalog_ingest_all(spark: SparkSession, root: str, catalog_root: str | None = None) -> DataFrame:
    """Stage all four services into one new catalog version with one rejects table; per-service counts."""
    catalog_root = catalog_root or job_output_dir(spark, "ingest-all-catalog")
    cat, counts, rejects = ingest_all(spark, root)
    catalog_store.write_catalog(cat, catalog_root, extra={"ingest_rejects": rejects}, reuse=True)
    return counts


SERVICE_TRACKS = (ingest.spotify_tracks, ingest.deezer_tracks, ingest.lastfm_tracks, ingest.tidal_tracks)


def catalog_update_job(spark: SparkSession, root: str, catalog_root: str | None = None) -> DataFrame:
    """Add the landed tracks service by service, each as a new catalog version, and report what became of their names.

    Names are merged once, in the first version; each ingest then only looks up those of its own tracks.
    """
    catalog_root = catalog_root or job_output_dir(spark, "updated-catalog")
    given, landed = load_catalog(spark, root), _landed(spark, root)

    def publish(cat: Catalog, ids: dict[str, int]) -> None:
        marks = spark.createDataFrame(list(ids.items()), "kind string, id long")
        catalog_store.write_catalog(cat, catalog_root, extra={"last_ids": marks}, reuse=True)

    if catalog_store.latest_version(spark, catalog_root) is None:
        publish(catalog_update.merge_names(_seeded(given)), catalog_update.last_ids(given))
    staged = [cut_lineage(tracks(landed)) for tracks in SERVICE_TRACKS]
    for tracks in staged:
        merged = catalog_store.read_catalog(spark, catalog_root)
        ids = dict(map(tuple, catalog_store.read_side_table(spark, catalog_root, "last_ids").collect()))
        grown = catalog_update.add_tracks(merged, tracks, ids)
        publish(grown, catalog_update.last_ids(grown, ids))
    return catalog_update.name_report(given, catalog_store.read_catalog(spark, catalog_root), reduce(DataFrame.unionByName, staged))


def catalog_write(spark: SparkSession, root: str, catalog_root: str | None = None) -> DataFrame:
    catalog_root = catalog_root or job_output_dir(spark, "catalog")
    return catalog_store.catalog_write_report(load_catalog(spark, root), catalog_root)
