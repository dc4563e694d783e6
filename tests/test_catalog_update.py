"""Adding tracks to a merged catalog equals adding all rows and merging everything. Tracks are made up for the tests."""

import datetime as dt

import pytest

from cadenza.operators import catalog_update, resolve, shred
from cadenza.plans import ingest_jobs
from cadenza.schema import STAGED_TRACK
from cadenza.sources import catalog_store
from tests.catalog_builder import make_catalog
from tests.helpers import assert_same_rows

DAY = dt.date(2021, 1, 2)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reference_sql(spark, request, folder, scratch):
    root = request.getfixturevalue(folder)
    assert_same_rows(ingest_jobs.catalog_update_job(spark, root, scratch), root, catalog_update.CATALOG_UPDATE_SQL)
    assert catalog_store.committed_versions(spark, scratch) == [1, 2, 3, 4, 5]
    cat = catalog_store.read_catalog(spark, scratch)
    for kind in ("composer", "performer"):
        assert resolve.duplicate_groups_of(cat, kind).count() == 0
    assert cat.recording.join(cat.song, "song_id", "left_anti").count() == ingest_jobs.load_catalog(spark, root).recording.join(
        ingest_jobs.load_catalog(spark, root).song, "song_id", "left_anti").count()


def tracks(spark, *rows):
    """(source, id, title, composer, performers)"""
    return spark.createDataFrame([(*row, DAY, "day") for row in rows], STAGED_TRACK)


def contents(cat):
    """The catalog by names, without ids."""
    composers = {r.composer_id: r.composer_name.lower() for r in cat.composer.collect()}
    performers = {r.performer_id: r.performer_name.lower() for r in cat.performer.collect()}
    songs = {r.song_id: (r.title and r.title.lower(), composers.get(r.composer_id)) for r in cat.song.collect()}
    recordings = {r.recording_id: songs[r.song_id] for r in cat.recording.collect()}
    links = [(recordings[r.recording_id], r.source_id, r.source_song_id) for r in cat.recording_source.collect()]
    credits = [(recordings[r.recording_id], performers[r.performer_id]) for r in cat.recording_performer.collect()]
    return [sorted(map(str, x)) for x in (composers.values(), performers.values(), songs.values(), recordings.values(), links, credits)]


def test_each_ingest_equals_a_full_merge(spark):
    given = make_catalog(
        spark, composer=[(1, "Ana Holt"), (2, "ANA HOLT"), (3, "Vry")], performer=[(1, "Trio"), (4, "trio"), (5, "Solo")],
        song=[(5, None, "Air", None), (6, 2, "Gavotte", None), (7, None, "gavotte", None), (8, None, None, None)],
        recording=[(1, 5, None), (2, 7, None), (3, 8, None)], recording_performer=[(1, 1), (1, 4), (2, 5)], recording_source=[(1, 1, "a")])
    ingests = [
        tracks(spark, (2, "t1", "AIR", None, ["TRIO", "Duo"]), (2, "t2", "Bourrée", None, []), (2, "t3", None, "Holt", ["duo"]), (2, "t4", None, None, None)),
        tracks(spark, (3, "m1", "air", "ana holt", ["Solo", None]), (3, "m2", "aIR", "New", ["Solo", "solo"]), (3, "m1", "air", "ana holt", ["Solo", None])),
        tracks(spark, (4, "d1", "bourree", "new", ["DUO"]), (4, "d2", "Gavotte", "Vry", ["x"])),
    ]
    merged = catalog_update.merge_names(given)
    grown = given
    for staged in ingests:
        merged = catalog_update.add_tracks(merged, staged)
        grown = shred.catalog_shred(grown, staged).catalog
        assert contents(merged) == contents(catalog_update.merge_names(grown))
    songs = {r.title: r.song_id for r in merged.song.collect()}
    assert songs["Gavotte"] == 6 and "Air" not in songs and songs["air"] > 8
    assert merged.composer.where("composer_id = 1").first().composer_name == "Ana Holt"
