"""Hand-derived cases for the service loads and snapshot extraction. All payloads are made up for the tests."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from cadenza.operators import ingest, shred, snapshots
from cadenza.sources import payloads
from tests.catalog_builder import make_catalog
from tests.payload_builder import landed


def spotify_track(tid, artists, date="2001-02-03", precision="day", popularity=10):
    return {"id": tid, "name": f"Work {tid}", "popularity": popularity, "artists": [{"name": a} for a in artists],
            "album": {"release_date": date, "release_date_precision": precision}}


def test_spotify_roles_dates_and_rejects(spark):
    rows = [
        (2, "user_playlists", "user_playlists?offset=0", 0,
         {"offset": 0, "next": "x", "items": [{"uri": "p:1", "name": "Modern Classical Mix"}, {"uri": "p:2", "name": "Jazz"}]}),
        (2, "user_playlists", "user_playlists?offset=2", 1,
         {"offset": 2, "next": None, "items": [{"uri": "p:3", "name": "CLASSICAL Sunday"}]}),
        (2, "playlist_items", "p:1?offset=0", 2, {"items": [{"track": {"id": "a"}}, {"track": None}, {"track": {"id": "b"}}]}),
        (2, "playlist_items", "p:3?offset=0", 3, {"items": [{"track": {"id": "c"}}, {"track": {"id": "a"}}]}),
        (2, "playlist_items", "p:2?offset=0", 4, {"items": [{"track": {"id": "z"}}]}),
        (2, "track", "a", 5, spotify_track("a", ["B/A", "A", "C"], "1987", "year")),
        (2, "track", "a", 1, spotify_track("a", ["Old"])),
        (2, "track", "b", 6, spotify_track("b", ["Solo"], "1987-06", "month")),
        (2, "track", "c", 7, spotify_track("c", [])),
        (2, "track", "z", 8, spotify_track("z", ["Nobody"])),
    ]
    df = landed(spark, rows)
    playlists = {(r.position, r.uri) for r in ingest.playlist_filter(df).collect()}
    assert playlists == {(1, "p:1"), (3, "p:3")}
    assert {r.track_id for r in ingest.playlist_track_ids(df, ingest.playlist_filter(df)).collect()} == {"a", "b", "c"}
    staged, rejects = ingest.spotify_staging(df)
    got = {r.source_song_id: r for r in staged.collect()}
    assert sorted(got) == ["a", "b"]
    assert (got["a"].composer_name, got["a"].performers) == ("B", ["A", "C"])
    assert got["a"].recorded_date == dt.date(1987, 1, 1) and got["a"].date_precision == "year"
    assert (got["b"].composer_name, got["b"].performers, got["b"].recorded_date) == (None, ["Solo"], dt.date(1987, 6, 1))
    assert [r.source_song_id for r in rejects.collect()] == ["c"]


def test_artist_split_keeps_spaces_and_empty_pieces_once(spark):
    df = landed(spark, [(2, "track", "x", 0, spotify_track("x", ["A / B", "C//D", "A ", "C"]))])
    assert ingest.artist_split(df).first().names == ["A ", " B", "C", "", "D"]


def test_deezer_credit_split_chart_albums_and_bad_dates(spark):
    rows = [
        (1, "chart", "chart/0", 0, {"tracks": {"data": [{"id": 11}]}, "albums": {"data": [{"id": 90}, {"id": 91}]}}),
        (1, "album", "90", 1, {"tracks": {"data": [{"id": 11}, {"id": 12}]}}),
        (1, "track", "11", 2, {"id": 11, "title": "T11", "release_date": "0000-00-00", "rank": "77",
                               "artist": {"name": "A, B and C/D, A"}}),
        (1, "track", "12", 3, {"id": 12, "title": "T12", "release_date": "1999-05-06", "rank": 5, "artist": {"name": "E"}}),
    ]
    df = landed(spark, rows)
    chart = Counter((r.track_id, r.album_id) for r in ingest.deezer_chart_tracks(df).collect())
    assert chart == Counter([(11, None), (11, 90), (12, 90)])
    tracks = Counter((r.source_song_id, tuple(r.performers), r.recorded_date) for r in ingest.deezer_tracks(df).collect())
    assert tracks == Counter([("11", ("A", "B", "C", "D"), None), ("11", ("A", "B", "C", "D"), None),
                              ("12", ("E",), dt.date(1999, 5, 6))])


def test_lastfm_reads_every_page_and_drops_empty_mbid(spark):
    page = lambda n, tracks: {"tracks": {"@attr": {"page": str(n), "totalPages": "2"}, "track": tracks}}
    rows = [
        (3, "tag_page", "tag=classical&page=1", 0, page(1, [{"name": "W1", "mbid": "m1", "artist": {"name": "P1"}},
                                                          {"name": "W2", "mbid": "", "artist": {"name": "P2"}}])),
        (3, "tag_page", "tag=classical&page=2", 1, page(2, [{"name": "W3", "mbid": "m3", "artist": {"name": "P3"}},
                                                          {"name": "W4", "mbid": "m4", "artist": {"name": "P4"}}])),
        (3, "tag_page", "tag=classical&page=2", 1, page(2, [{"name": "W3", "mbid": "m3", "artist": {"name": "P3"}},
                                                          {"name": "W4", "mbid": "m4", "artist": {"name": "P4"}}])),
    ]
    got = sorted((r.source_song_id, tuple(r.performers)) for r in ingest.lastfm_tracks(landed(spark, rows)).collect())
    assert got == [("m1", ("P1",)), ("m3", ("P3",)), ("m4", ("P4",))]


def test_tidal_keeps_four_digit_years_and_repeats(spark):
    item = {"id": 7, "name": "W", "popularity": 3, "artists": [{"name": "X"}, {"name": "Y"}],
            "album": {"release_date": "1965-08-01"}}
    rows = [(4, "playlist_tracks", "pl1", 0, {"items": [item]}), (4, "playlist_tracks", "pl2", 0, {"items": [item]})]
    got = [(r.source_song_id, r.performers, r.recorded_date) for r in ingest.tidal_tracks(landed(spark, rows)).collect()]
    assert got == [("7", ["X", "Y"], dt.date(1965, 8, 1))] * 2


def test_payload_scan_drops_errors_truncated_empty_and_repeats(spark):
    # The error, truncated and empty bodies are made up for the test.
    rows = [
        (1, "track", "1", 0, {"id": 1, "rank": 3}),
        (1, "track", "1", 0, {"id": 1, "rank": 3}),
        (1, "track", "2", 0, {"error": {"type": "DataException"}}),
        (4, "track", "3", 0, {"status": 404, "userMessage": "Resource not found"}),
        (2, "track", "4", 0, '{"id": "4", "name": "cut of'),
        (2, "track", "5", 0, ""),
        (2, "playlist_items", "p?offset=100", 0, {"items": []}),
        (3, "tag_page", "tag=classical&page=9", 0, {"tracks": {"track": []}}),
        (1, "track", "6", 0, [1, 2]),
    ]
    df = landed(spark, rows)
    assert [r.request_key for r in payloads.payload_scan(df).collect()] == ["1"]
    report = {r.reason: r.rows for r in payloads.payload_scan_report(df).collect()}
    assert report == {"duplicate": 1, "error": 2, "unparsable": 3, "empty": 2}


def test_lastfm_needs_both_numbers_and_quoted_numbers_count(spark):
    rows = [
        (3, "track_info", "m1", 0, {"track": {"playcount": "12", "listeners": "5"}}),
        (3, "track_info", "m2", 0, {"track": {"playcount": "12"}}),
        (1, "track", "9", 0, {"id": 9, "rank": "1.5"}),
    ]
    cat = make_catalog(spark, recording_source=[(100, 3, "m1"), (101, 3, "m2"), (102, 1, "9"), (103, 2, "never"),
                                                (100, 3, "m1")])
    work = snapshots.snapshot_worklist(cat.recording_source, cat.source_service)
    df = landed(spark, rows)
    got = sorted((r.pop_measure_type_id, r.value, r.recording_id) for r in snapshots.snapshot_extract(work, df).collect())
    assert got == [(3, 12, 100), (3, 12, 100), (4, 5, 100), (4, 5, 100)]
    rejects = sorted((r.recording_id, r.reason) for r in snapshots.snapshot_rejects(work, df).collect())
    assert rejects == [(101, "missing_value"), (102, "missing_value"), (103, "not_fetched")]
    date = snapshots.snapshot_extract(work, df).first().date
    assert date == dt.datetime(2021, 3, 1, 6, 0)


def test_shred_gives_fresh_deterministic_ids_and_reuses_deezer_performers(spark):
    cat = make_catalog(spark, composer=[(5, "C")], performer=[(8, "Ann"), (9, "ANN")], song=[(50, 5, "s", None)],
                       recording=[(70, 50, None)])
    staged = spark.createDataFrame([
        (1, "11", "T", None, ["ann", "Bob", "bob"], None, "day"),
        (2, "s2", "U", "Kom", ["Ann", "Cy"], None, "day"),
        (3, "m3", "V", None, ["Bob"], None, None),
    ], "source_id long, source_song_id string, title string, composer_name string, performers array<string>, "
       "recorded_date date, date_precision string")
    first = shred.catalog_shred(cat, staged)
    rows = {r.source_song_id: r for r in first.rows.collect()}
    assert sorted(r.song_id for r in rows.values()) == [51, 52, 53]
    assert sorted(r.recording_id for r in rows.values()) == [71, 72, 73]
    assert rows["s2"].composer_id == 6 and rows["11"].composer_id is None
    deezer = rows["11"].performer_ids
    assert deezer[0] == 8 and deezer[1] == deezer[2] and deezer[1] > 9
    others = rows["s2"].performer_ids + rows["m3"].performer_ids
    assert len(set(others)) == 3 and min(others) > deezer[1]
    again = {r.source_song_id: tuple(r.performer_ids) for r in shred.catalog_shred(cat, staged).rows.collect()}
    assert again == {k: tuple(v.performer_ids) for k, v in rows.items()}
    bridge = first.catalog.recording_performer.filter(F.col("recording_id") == rows["11"].recording_id).count()
    assert bridge == 2


def test_recording_get_or_create_null_dates_never_match(spark):
    rec = spark.createDataFrame([(1, 10, dt.date(2000, 1, 1)), (2, 10, dt.date(2000, 1, 1)), (3, 10, None), (4, 11, None)],
                                "recording_id long, song_id long, recorded_date date")
    got = {(r.song_id, r.recorded_date, r.recording_id, r.is_new) for r in
           shred.recording_get_or_create(rec, rec.select("song_id", "recorded_date")).collect()}
    assert got == {(10, dt.date(2000, 1, 1), 1, False), (10, None, 5, True), (11, None, 6, True)}
