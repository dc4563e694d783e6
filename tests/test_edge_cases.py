"""Odd payload bodies, tables stored as folders, shared snapshot stores, exact means and unchanged tables."""

import datetime as dt
import json

import pytest

from cadenza.catalog import load_catalog, load_table, table_path
from cadenza.operators import ingest, shred, snapshots
from cadenza.plans import ingest_jobs, snapshot_jobs
from cadenza.schema import LANDED_PAYLOAD
from cadenza.sources import catalog_store, payloads

WHEN = dt.datetime(2022, 5, 1, 6)


def landed(spark, *rows):
    """Payloads made up for the test: (source_id, kind, request_key, body)."""
    return spark.createDataFrame(
        [(s, k, key, WHEN, body if isinstance(body, str) else json.dumps(body)) for s, k, key, body in rows], LANDED_PAYLOAD)


@pytest.mark.parametrize(("body", "reason"), [
    ('{"id":1}', None), ('{"id":1,"items":5,"tracks":"x"}', None), ('{"a":{"error":1}}', None),
    ('{"error":null}', "error"), ('{"status":404}', "error"),
    ("{'id':1}", "unparsable"), ('{"id":1} xx', "unparsable"), ('{"id":1}{"id":2}', "unparsable"), ('{"id":1', "unparsable"),
    ("", "unparsable"), ("[1]", "unparsable"), ("null", "unparsable"), ('{"id":1}]', "unparsable"), ('{"id":1}] junk', "unparsable"),
    ('{"id":1}, {"end": 5}], [{"id":1}', "unparsable"), ('{"id":NaN}', "unparsable"), ('{"error":null}', "error"), ('{"\\u0065rror":1}', "error"),
    ('{"id":"no error, no status"}', None), (' {"end":[{"id":1}], "items":5} ', None),
])
def test_reason_to_drop_a_body(spark, body, reason):
    rows = landed(spark, (1, "track", "1", body))
    assert rows.select(payloads.problem()).first()[0] == reason
    assert payloads.payload_scan(rows).count() == (reason is None)
    assert [tuple(r) for r in payloads.payload_scan_report(rows).collect()] == ([(reason, 1)] if reason else [])


def test_album_keys_that_are_no_numbers_are_passed_over(spark):
    rows = landed(
        spark, (1, "chart", "chart", {"tracks": {"data": [{"id": 5}]}, "albums": {"data": [{"id": 90}]}}),
        (1, "album", "90", {"tracks": {"data": [{"id": 6}]}}), (1, "album", "album/91", {"tracks": {"data": [{"id": 7}]}}))
    assert {tuple(r) for r in ingest.deezer_chart_tracks(rows).collect()} == {(5, None), (6, 90)}


def test_credit_beside_an_error_is_split(spark):
    rows = landed(spark, (1, "track", "1", {"error": None, "artist": {"name": "A, B and C/D"}}))
    assert ingest.performer_split(rows).first().names == ["A", "B", "C", "D"]


@pytest.mark.parametrize(("rank", "value"), [("-5", None), (-5, -5), ("12\n", None), ("12", 12), (12, 12), (1.5, None)])
def test_usable_values(spark, rank, value):
    rows = landed(spark, (1, "track", "77", {"id": 77, "rank": rank}))
    links = spark.createDataFrame([(1, 1, "77", "Deezer", "track")],
                                  "recording_id long, source_id long, source_song_id string, service_name string, kind string")
    assert [r.value for r in snapshots.snapshot_extract(links, rows).collect()] == ([] if value is None else [value])
    assert snapshots.snapshot_rejects(links, rows).count() == (value is None)


def test_a_track_without_an_artist_makes_no_performer(spark, tiny):
    cat = load_catalog(spark, tiny)
    page = {"tracks": {"track": [{"name": "Air", "mbid": "m-1"}, {"name": "Aria", "mbid": "m-2", "artist": {"name": "Made Up"}}]}}
    grown = shred.catalog_shred(cat, ingest.lastfm_tracks(landed(spark, (3, "tag_page", "1", page)))).catalog
    new = grown.performer.join(cat.performer, "performer_id", "left_anti").collect()
    assert [r.performer_name for r in new] == ["Made Up"]
    assert grown.song.count() == cat.song.count() + 2


@pytest.fixture(scope="module")
def folder_tables(spark, tiny, tmp_path_factory):
    """The small tables, each stored as a folder of several files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("landed_payload", "recording_source", "source_service", "popularity_measure"):
        load_table(spark, table_path(tiny, name), name).repartition(3).write.parquet(table_path(root, name))
    return root


def test_streams_read_tables_stored_as_folders(spark, tiny, folder_tables, scratch):
    expected = sorted(map(tuple, snapshot_jobs.popularity_snapshot_batch(spark, tiny).collect()))
    store = f"{scratch}/store"
    for _ in range(2):  # a restart adds nothing
        found = snapshot_jobs.popularity_snapshot_incremental(spark, folder_tables, store)
        assert sorted(map(tuple, found.collect())) == expected and expected
    passed = snapshot_jobs.payload_redelivery_dedupe(spark, folder_tables)
    assert passed.count() == load_table(spark, table_path(tiny, "landed_payload"), "landed_payload").distinct().count()


def test_an_ingest_writes_no_fact_files(spark, tiny, scratch):
    root = f"{scratch}/catalog"
    ingest_jobs.tidal_catalog_ingest(spark, tiny, root)
    written = catalog_store.list_names(spark, catalog_store.version_path(root, 1))
    assert "song" in written and "popularity_measure" not in written
    published = catalog_store.read_catalog(spark, root)
    assert published.popularity_measure.count() == load_catalog(spark, tiny).popularity_measure.count()
    assert published.song.count() > load_catalog(spark, tiny).song.count()
