"""Composer backfill against reference SQL and hand-derived cases."""

import pytest

from cadenza.operators import backfill
from cadenza.plans import backfill_jobs
from tests.catalog_builder import make_catalog
from tests.helpers import assert_same_rows

CASES = {
    "songs_missing_composer": (backfill_jobs.songs_missing_composer, backfill.SONGS_MISSING_COMPOSER_SQL),
    "backfill_search_keys": (backfill_jobs.backfill_search_keys, backfill.BACKFILL_SEARCH_KEYS_SQL),
    "backfill_candidates": (backfill_jobs.backfill_candidates, backfill.BACKFILL_CANDIDATES_SQL),
    "backfill_consensus": (backfill_jobs.backfill_consensus, backfill.BACKFILL_CONSENSUS_SQL),
    "backfill_apply": (backfill_jobs.backfill_apply, backfill.BACKFILL_APPLY_SQL),
    "backfill_metrics": (backfill_jobs.backfill_metrics, backfill.BACKFILL_METRICS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_backfill_matches_reference_sql(spark, sf001, name):
    run, sql = CASES[name]
    assert_same_rows(run(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", ["songs_missing_composer", "backfill_candidates", "backfill_metrics"])
def test_backfill_matches_reference_sql_on_odd_rows(spark, odd, name):
    run, sql = CASES[name]
    assert_same_rows(run(spark, odd), odd, sql)


def test_unanimous_ambiguous_and_no_hit_songs(spark):
    cat = make_catalog(
        spark,
        composer=[(7, "Old")],
        song=[(1, None, "A", None), (2, None, "B", None), (3, None, "C", None), (4, None, None, None)],
        recording=[(10, 1, None), (11, 1, None), (12, 1, None), (20, 2, None), (21, 2, None), (30, 3, None)],
        performer=[(100, "P Q"), (101, "Z")],
        recording_performer=[(10, 100), (10, 101), (20, 100)],
    )
    results = spark.createDataFrame(
        [("track:A artist:P Q Z", 2, "t2", ["Y"]), ("track:A artist:P Q Z", 1, "t1", ["X", "W"]),
         ("track:A", 1, "t3", ["X"]), ("track:B artist:P Q", 1, "t4", ["X"]), ("track:B", 1, "t5", ["Y"]),
         ("track:B", 1, "t5", ["Y"]), ("track:C", 1, "t6", [])],
        "query string, hit_rank int, track_id string, artists array<string>")
    keys = backfill.backfill_search_keys(cat)
    assert {(r.recording_id, r.search_key) for r in keys.collect()} == {
        (10, "track:A artist:P Q Z"), (11, "track:A"), (12, "track:A"), (20, "track:B artist:P Q"),
        (21, "track:B"), (30, "track:C")}
    candidates = backfill.backfill_candidates(keys, results)
    consensus = backfill.backfill_consensus(candidates).collect()
    assert [(r.song_id, r.composer_name, r.recording_id, r.track_id) for r in consensus] == [(1, "X", 10, "t1")]
    metrics = backfill.backfill_metrics(backfill.songs_missing_composer(cat), candidates).first()
    assert (metrics.searched, metrics.resolved, metrics.ambiguous) == (4, 1, 1)
    result = backfill.backfill_apply(cat, backfill.backfill_consensus(candidates))
    assert [tuple(r) for r in result.applied.collect()] == [(1, "X", 8, 10, 2, "t1")]
    assert {r.song_id: r.composer_id for r in result.catalog.song.collect()} == {1: 8, 2: None, 3: None, 4: None}
    missing = {r.song_id: r.recordings for r in backfill.songs_missing_composer(cat).collect()}
    assert missing[4] == [] and [x.performers for x in missing[1]] == [["P Q", "Z"], [], []]
