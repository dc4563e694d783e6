"""More queries against reference SQL run in DuckDB over the same tables."""

import os

import pytest

from cadenza.operators import ingest, snapshots
from cadenza.plans import ingest_jobs, snapshot_jobs
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_append_with_its_new_ids_matches_reference_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(snapshot_jobs.snapshot_append(spark, root), root, snapshots.SNAPSHOT_APPEND_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shred_ids_match_reference_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(ingest_jobs.catalog_shred(spark, root), root, ingest.CATALOG_SHRED_SQL)
