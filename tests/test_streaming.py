"""Incremental jobs survive stops and restarts: after all input has landed, in any batching, they equal
the batch results exactly once."""

from collections import Counter

from pyspark.sql import functions as F

from cadenza.catalog import load_catalog, load_input
from cadenza.functions.ids import max_id
from cadenza.operators import snapshots
from cadenza.plans import snapshot_jobs
from cadenza.streaming import payload_stream


def _arrivals(spark, root, landing):
    """Land the table in three arrivals; the third also re-delivers copies of rows from the first."""
    landed = load_input(spark, root, "landed_payload")
    part = F.abs(F.hash("request_key", "fetched_at")) % 3
    first = landed.filter(part == 0)
    yield lambda: first.write.mode("append").parquet(landing)
    yield lambda: landed.filter(part == 1).write.mode("append").parquet(landing)
    yield lambda: landed.filter(part == 2).unionByName(first.limit(50)).write.mode("append").parquet(landing)


def test_incremental_snapshot_restarts_equal_batch(spark, sf001, scratch):
    cat = load_catalog(spark, sf001)
    worklist = snapshots.snapshot_worklist(cat.recording_source, cat.source_service)
    fact_max = max_id(cat.popularity_measure, "popularity_measure_id")
    landing, store, checkpoint = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/checkpoint"
    for arrive in _arrivals(spark, sf001, landing):
        arrive()
        appended = payload_stream.run_incremental_snapshot(spark, landing, worklist, fact_max, store, checkpoint)
    rows = appended.collect()
    batch = snapshot_jobs.popularity_snapshot_batch(spark, sf001, f"{scratch}/batch_store")
    cols = ["pop_measure_type_id", "date", "value", "recording_id"]
    assert Counter(tuple(r[c] for c in cols) for r in rows) == Counter(tuple(r) for r in batch.select(*cols).collect())
    ids = [r.popularity_measure_id for r in rows]
    assert len(ids) == len(set(ids)) and min(ids) > fact_max
    rejects = spark.read.parquet(f"{store}/rejects").select("reason").distinct().collect()
    assert {r.reason for r in rejects} <= {"unparsable", "error", "missing_value"}


def test_batch_snapshot_rerun_appends_nothing(spark, sf001, scratch):
    store = f"{scratch}/store"
    first = snapshot_jobs.popularity_snapshot_batch(spark, sf001, store).count()
    second = snapshot_jobs.popularity_snapshot_batch(spark, sf001, store).count()
    assert first > 0 and second == 0


def test_redelivery_dedupe_restarts_deliver_each_row_once(spark, sf001, scratch):
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    for arrive in _arrivals(spark, sf001, landing):
        arrive()
        result = payload_stream.run_redelivery_dedupe(spark, landing, out, checkpoint)
    landed = load_input(spark, sf001, "landed_payload")
    assert result.count() == landed.distinct().count() == result.distinct().count()


def test_snapshot_append_is_idempotent(spark, sf001):
    cat = load_catalog(spark, sf001)
    worklist = snapshots.snapshot_worklist(cat.recording_source, cat.source_service)
    landed = load_input(spark, sf001, "landed_payload")
    once = snapshots.snapshot_append(cat.popularity_measure, worklist, landed)
    twice = snapshots.snapshot_append(once.fact, worklist, landed, once.ledger)
    assert twice.appended.count() == 0
    assert twice.fact.count() == once.fact.count() == cat.popularity_measure.count() + once.appended.count()
    assert once.fact.select("popularity_measure_id").distinct().count() == once.fact.count()
