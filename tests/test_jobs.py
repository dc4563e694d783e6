"""Whole jobs: the daily refresh publishes one merged, backfilled version; the report set matches its parts."""

from pyspark.sql import functions as F

from cadenza.catalog import load_catalog
from cadenza.operators import resolve, snapshots
from cadenza.plans import refresh, snapshot_jobs
from cadenza.sources import catalog_store
from tests.helpers import assert_same_rows


def test_refresh_publishes_one_merged_version(spark, tiny, scratch):
    root = f"{scratch}/catalog"
    report = {(r.step, r.item): r.value for r in refresh.catalog_refresh(spark, tiny, root).collect()}
    assert catalog_store.latest_version(spark, root) == 1
    published = catalog_store.read_catalog(spark, root)
    original = load_catalog(spark, tiny)
    assert published.popularity_measure.count() == original.popularity_measure.count()
    for kind in ("composer", "performer"):
        assert resolve.duplicate_groups_of(published, kind).count() == 0
    staged = sum(v for (step, _), v in report.items() if step == "ingest")
    assert staged > 0 and ("backfill", "searched") in report
    steps = {step for step, _ in report}
    assert steps == {"ingest", "dedupe_before_backfill", "backfill", "dedupe_after_backfill"}
    rejects = catalog_store.read_side_table(spark, root, "ingest_rejects")
    assert set(rejects.columns) >= {"source_id", "source_song_id", "reason"}


def test_batch_snapshot_appends_exactly_the_extracted_rows(spark, sf001, scratch):
    appended = snapshot_jobs.popularity_snapshot_batch(spark, sf001, f"{scratch}/store")
    assert_same_rows(appended, sf001, snapshots.SNAPSHOT_EXTRACT_SQL)
    assert appended.filter(F.col("date").isNull()).count() == 0
