"""Hand-derived merge cases and properties of the chained merge."""

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from cadenza.catalog import load_catalog
from cadenza.operators import quality, resolve
from tests.catalog_builder import make_catalog


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_composer_names_equal_ignoring_case_and_accents_but_not_spaces(spark):
    decomposed = unicodedata.normalize("NFD", "Ärvik")
    cat = make_catalog(spark, composer=[(1, "Ärvik"), (2, "ARVIK"), (3, "Arvik "), (4, decomposed)],
                       song=[(10, 2, "x", None), (11, 3, "y", None)])
    mapping = resolve.dedupe_composers_mapping(cat)
    assert rows(mapping, "composer_id", "keep_id") == [(2, 1), (4, 1)]
    merged = resolve.apply_composer_merge(cat, mapping)
    assert rows(merged.song, "song_id", "composer_id") == [(10, 1), (11, 3)]
    assert rows(merged.composer, "composer_id", "composer_name") == [(1, "Ärvik"), (3, "Arvik ")]


def test_recording_crediting_both_equal_performers_keeps_one_row(spark):
    cat = make_catalog(spark, performer=[(1, "Ann"), (2, "ann")], recording_performer=[(5, 1), (5, 2), (6, 2)])
    merged = resolve.apply_performer_merge(cat, resolve.dedupe_performers_mapping(cat))
    assert rows(merged.recording_performer, "recording_id", "performer_id") == [(5, 1), (6, 1)]
    assert rows(merged.performer, "performer_id") == [(1,)]


def test_song_survivor_is_first_with_composer_and_null_titles_stay(spark):
    cat = make_catalog(spark, song=[(1, None, "Air", None), (2, 7, "air", None), (3, 8, "Air", None),
                                    (4, None, None, None), (5, None, None, None)])
    assert rows(resolve.dedupe_songs_mapping(cat), "song_id", "keep_id") == [(1, 2), (3, 2)]
    groups = resolve.duplicate_groups(cat).filter(F.col("kind") == "song")
    found = {(r.group_key, r.members) for r in groups.collect()}
    assert found == {("Air", 3), (None, 2)}


def test_recording_absorbed_by_first_superset_not_transitively(spark):
    # one song: r1 {a}, r2 {a,b}, r3 {a,c}, r4 {a,b}, r5 {d}, r6 {} (no performers)
    a, b, c, d = 100, 101, 102, 103
    bridge = [(1, a), (2, a), (2, b), (3, a), (3, c), (4, a), (4, b), (5, d)]
    cat = make_catalog(
        spark,
        recording=[(i, 9, None) for i in range(1, 7)],
        recording_performer=bridge,
        recording_source=[(i, 2, f"t{i}") for i in range(1, 7)],
        popularity_measure=[(1000 + i, 2, dt.datetime(2021, 1, 1), i, i) for i in range(1, 7)],
    )
    mapping = resolve.dedupe_recordings_mapping(cat)
    assert rows(mapping, "recording_id", "keep_id") == [(1, 2), (4, 2)]
    merged = resolve.apply_recording_merge(cat, mapping)
    summary = {r.recording_id: r for r in resolve.merged_recording_summary(merged).collect()}
    assert sorted(summary) == [2, 3, 5, 6]
    assert summary[2].performers == [a, b] and summary[2].links == 3 and summary[2].measurements == 3
    assert merged.popularity_measure.count() == 6


def test_identical_links_collapse(spark):
    cat = make_catalog(spark, recording_source=[(1, 2, "x"), (1, 2, "x"), (1, 2, "x"), (1, 2, "X")])
    assert rows(resolve.dedupe_recording_sources(cat.recording_source), "source_song_id") == [("X",), ("x",)]


def test_chain_preserves_measurements_creates_no_orphans_and_is_idempotent(spark, sf001):
    cat = load_catalog(spark, sf001)
    before = {r.check_name: r.bad_rows for r in quality.catalog_orphans(cat).report.collect()}
    first = resolve.dedupe_catalog(cat)
    merged = first.catalog
    assert merged.popularity_measure.count() == cat.popularity_measure.count()
    after = {r.check_name: r.bad_rows for r in quality.catalog_orphans(merged).report.collect()}
    assert all(after[k] <= before[k] for k in before), (before, after)
    stages = [r.stage for r in first.stage_groups.collect()]
    assert stages == ["composer", "performer", "song", "recording", "recording_source"]
    second = resolve.dedupe_catalog(merged)
    for stage in ("composer", "performer", "song", "recording"):
        assert second.mappings[stage].count() == 0, stage
    assert merged.recording_source.count() == merged.recording_source.distinct().count()


def test_measurements_follow_two_merges_in_one_join(spark):
    fact = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 4), (5, None)], "popularity_measure_id long, recording_id long")
    first = spark.createDataFrame([(1, 2, 9)], "recording_id long, keep_id long, song_id long")
    second = spark.createDataFrame([(2, 3, 9)], "recording_id long, keep_id long, song_id long")
    moved = resolve.repoint_measurements(fact, first, second)
    assert sorted(map(tuple, moved.collect())) == [(1, 3), (2, 3), (3, 3), (4, 4), (5, None)]
