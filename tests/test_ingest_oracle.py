"""Service loads and snapshots against reference SQL run in DuckDB over the same tables."""

import os

import pytest

from cadenza.operators import ingest, snapshots
from cadenza.plans import ingest_jobs, snapshot_jobs
from cadenza.sources import payloads
from cadenza.streaming import payload_stream
from tests.helpers import assert_same_rows

CASES = {
    "payload_scan": (ingest_jobs.payload_scan, payloads.PAYLOAD_SCAN_SQL),
    "playlist_filter": (ingest_jobs.playlist_filter, ingest.PLAYLIST_FILTER_SQL),
    "playlist_track_ids": (ingest_jobs.playlist_track_ids, ingest.PLAYLIST_TRACK_IDS_SQL),
    "lastfm_tracks": (ingest_jobs.lastfm_tracks, ingest.LASTFM_TRACKS_SQL),
    "tidal_tracks": (ingest_jobs.tidal_tracks, ingest.TIDAL_TRACKS_SQL),
    "release_date_parse": (ingest_jobs.release_date_parse, ingest.RELEASE_DATE_PARSE_SQL),
    "artist_split": (ingest_jobs.artist_split, ingest.ARTIST_SPLIT_SQL),
    "credit_roles": (ingest_jobs.credit_roles, ingest.CREDIT_ROLES_SQL),
    "performer_split": (ingest_jobs.performer_split, ingest.PERFORMER_SPLIT_SQL),
    "deezer_chart_tracks": (ingest_jobs.deezer_chart_tracks, ingest.DEEZER_CHART_TRACKS_SQL),
    "deezer_tracks": (ingest_jobs.deezer_tracks, ingest.DEEZER_TRACKS_SQL),
    "spotify_tracks": (ingest_jobs.spotify_tracks, ingest.SPOTIFY_TRACKS_SQL),
    "snapshot_worklist": (snapshot_jobs.snapshot_worklist, snapshots.SNAPSHOT_WORKLIST_SQL),
    "snapshot_extract": (snapshot_jobs.snapshot_extract, snapshots.SNAPSHOT_EXTRACT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_load_matches_reference_sql(spark, sf001, name):
    run, sql = CASES[name]
    assert_same_rows(run(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", ["payload_scan", "snapshot_extract", "lastfm_tracks", "spotify_tracks",
                                  "deezer_tracks", "artist_split", "release_date_parse"])
def test_load_matches_reference_sql_on_odd_rows(spark, odd, name):
    run, sql = CASES[name]
    assert_same_rows(run(spark, odd), odd, sql)


def test_redelivery_dedupe_stream_equals_distinct(spark, sf001, scratch):
    out = snapshot_jobs.payload_redelivery_dedupe(spark, sf001, f"{scratch}/out", f"{scratch}/ck")
    assert_same_rows(out, sf001, payload_stream.PAYLOAD_REDELIVERY_DEDUPE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drop_report_matches_reference_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(ingest_jobs.payload_scan_report(spark, root), root, payloads.PAYLOAD_SCAN_REPORT_SQL)
