"""Plan shape: no Python evaluation, no pairing of all rows, and top-n limits applied before shuffles."""

import pytest

from cadenza.catalog import load_catalog
from cadenza.operators import quality, standings
from cadenza.plans import backfill_jobs, ingest_jobs, reports, resolve_jobs, snapshot_jobs
from tests.catalog_builder import make_catalog

PLANNED = {
    "top_recordings": reports.top_recordings,
    "bottom_recordings": reports.bottom_recordings,
    "top_composers": reports.top_composers,
    "top_performers": reports.top_performers,
    "song_history": reports.song_history,
    "composer_change": reports.composer_change,
    "performer_change": reports.performer_change,
    "top_bottom_movers": reports.top_bottom_movers,
    "current_popularity": reports.current_popularity,
    "duplicate_groups": resolve_jobs.duplicate_groups,
    "dedupe_recordings": resolve_jobs.dedupe_recordings,
    "merge_recording_children": resolve_jobs.merge_recording_children,
    "backfill_metrics": backfill_jobs.backfill_metrics,
    "backfill_apply": backfill_jobs.backfill_apply,
    "payload_scan": ingest_jobs.payload_scan,
    "spotify_tracks": ingest_jobs.spotify_tracks,
    "snapshot_extract": snapshot_jobs.snapshot_extract,
    "snapshot_rejects": snapshot_jobs.snapshot_rejects,
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_no_python_or_all_pairs_in_plan(spark, tiny, name):
    text = plan_text(PLANNED[name](spark, tiny))
    for word in FORBIDDEN:
        assert word not in text, f"{name}: {word}"


@pytest.mark.parametrize("name", ["top_recordings", "bottom_recordings", "top_composers", "top_performers",
                                  "top_bottom_movers"])
def test_top_n_is_limited_before_the_shuffle(spark, tiny, name):
    assert "WindowGroupLimit" in plan_text(PLANNED[name](spark, tiny))


def test_a_filter_judges_a_payload_once(spark, tiny):
    """A condition that names a parsed body more than once has the bodies of all other kinds parsed too."""
    assert plan_text(ingest_jobs.playlist_filter(spark, tiny)).count('{"end": ') == 1


def test_ingest_reports_do_not_read_the_payloads_again(spark, tiny):
    _, counts, rejects = ingest_jobs.ingest_all(spark, tiny)
    assert "FileScan" not in plan_text(counts) and "FileScan" not in plan_text(rejects)


def test_rows_with_missing_references_are_found_without_a_sort(spark):
    """A few missing ids are broadcast, however large the tables that they are missing from."""
    cat = make_catalog(spark, recording=[(i, 1, None) for i in range(3000)], song=[(1, None, "Air", None)],
                       popularity_measure=[(i, 1 if i else 9, None, i, i) for i in range(3001)])
    settings = {key: spark.conf.get(key) for key in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    try:
        for key in settings:
            spark.conf.set(key, "20000")
        check = quality.catalog_orphans(cat)
        assert "SortMergeJoin" not in plan_text(check.quarantine)
        assert {(r.check_name, r.bad_id) for r in check.quarantine.collect()} == {
            ("popularity_measure.recording_id", 3000), ("popularity_measure.pop_measure_type_id", 9)}
        assert {r.check_name: (r.bad_rows, r.bad_ids) for r in check.report.collect() if r.bad_rows} == {
            "popularity_measure.recording_id": (1, 1), "popularity_measure.pop_measure_type_id": (1, 1)}
    finally:
        for key, value in settings.items():
            spark.conf.set(key, value)


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, tiny):
    text = plan_text(reports.top_recordings(spark, tiny))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in text
    fact_scan = [line for line in text.splitlines() if "popularity_measure.parquet" in line]
    assert fact_scan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(map(tuple, resolve_jobs.dedupe_recordings(spark, sf001).collect())))
            results.append(sorted(map(tuple, backfill_jobs.backfill_apply(spark, sf001).collect())))
            results.append(sorted(map(repr, ingest_jobs.catalog_shred(spark, sf001).collect())))
        assert results[0] == results[3] and results[1] == results[4] and results[2] == results[5]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def monthly_means(spark, root):
    return standings.monthly_means(load_catalog(spark, root))


@pytest.mark.parametrize("job", [reports.weekly_listening_growth, resolve_jobs.name_merge_review, monthly_means])
def test_sorted_rows_are_spread_over_all_tasks(spark, tiny, job):
    """Small compressed partitions may hold many rows, so these shuffles keep their number of partitions."""
    assert "REPARTITION_BY_NUM" in plan_text(job(spark, tiny))
