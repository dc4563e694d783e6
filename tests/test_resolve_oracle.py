"""Merges against reference SQL run in DuckDB over the same tables."""

import os

import pytest

from cadenza.operators import resolve
from cadenza.plans import resolve_jobs
from tests.helpers import assert_same_rows

CASES = {
    "duplicate_groups": (resolve_jobs.duplicate_groups, resolve.DUPLICATE_GROUPS_SQL),
    "dedupe_composers": (resolve_jobs.dedupe_composers, resolve.DEDUPE_COMPOSERS_SQL),
    "dedupe_performers": (resolve_jobs.dedupe_performers, resolve.DEDUPE_PERFORMERS_SQL),
    "dedupe_songs": (resolve_jobs.dedupe_songs, resolve.DEDUPE_SONGS_SQL),
    "recording_performer_sets": (resolve_jobs.recording_performer_sets, resolve.RECORDING_PERFORMER_SETS_SQL),
    "dedupe_recordings": (resolve_jobs.dedupe_recordings, resolve.DEDUPE_RECORDINGS_SQL),
    "dedupe_recording_sources": (resolve_jobs.dedupe_recording_sources, resolve.DEDUPE_RECORDING_SOURCES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_merge_matches_reference_sql(spark, sf001, name):
    run, sql = CASES[name]
    assert_same_rows(run(spark, sf001), sf001, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chained_merge_counts_match_reference_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(resolve_jobs.dedupe_catalog(spark, root), root, resolve.DEDUPE_CATALOG_SQL)
