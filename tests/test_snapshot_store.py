"""The stored fact: few files, compaction without loss, totals equal to a full count, reports of the updated fact."""

import datetime as dt
from collections import Counter

import pytest

from cadenza.catalog import fact_columns, load_catalog
from cadenza.operators import snapshots
from cadenza.plans import snapshot_jobs, snapshot_reports
from cadenza.sources import snapshot_store
from tests.helpers import assert_same_rows

MONDAY = dt.datetime(2022, 5, 2, 6)


def facts(spark, *rows):
    """Measurements of one recording: (id, days after Monday or none, value)."""
    return spark.createDataFrame([(i, 1, None if day is None else MONDAY + dt.timedelta(days=day), value, 7) for i, day, value in rows],
                                 snapshot_store.FACT_SCHEMA)


def contents(df):
    return Counter(map(tuple, fact_columns(df).collect()))


def test_reports_and_totals_equal_a_full_count(spark, sf001, scratch):
    report = snapshot_reports.snapshot_report_job(spark, sf001, scratch)
    assert_same_rows(report, sf001, snapshots.SNAPSHOT_REPORT_SQL)
    rows, size = sorted(map(tuple, report.collect()), key=str), snapshot_store.read_fact(spark, scratch).count()
    assert sorted(map(tuple, snapshot_reports.snapshot_report_job(spark, sf001, scratch).collect()), key=str) == rows
    assert snapshot_store.read_fact(spark, scratch).count() == size
    some = snapshot_reports.read_reports(spark, scratch, service="last.fm", measure=3)
    assert sorted(map(tuple, some.collect()), key=str) == [r for r in rows if r[3] == "last.fm" and r[1] == 3]
    # The stream finds all payloads applied; the totals stay as they were.
    assert_same_rows(snapshot_jobs.popularity_totals_job(spark, sf001, scratch), sf001, snapshots.POPULARITY_TOTALS_SQL)


def test_compaction_keeps_every_row(spark, odd, scratch):
    assert_same_rows(snapshot_jobs.snapshot_store_compaction(spark, odd, scratch), odd, snapshots.SNAPSHOT_STORE_COMPACTION_SQL)
    appended = snapshot_store.read_appended(spark, scratch)
    whole = contents(load_catalog(spark, odd).popularity_measure) + contents(appended)
    assert contents(snapshot_store.read_fact(spark, scratch)) == whole and appended.count() > 0


def test_a_run_writes_about_one_file_a_day(spark, sf001, scratch):
    snapshot_jobs.popularity_snapshot_batch(spark, sf001, scratch)
    sizes = snapshot_store._day_sizes(spark, scratch, snapshot_store.read_state(spark, scratch))
    assert sum(files for files, _ in sizes.values()) < len(sizes) + 30


def test_a_stopped_compaction_loses_nothing(spark, scratch, monkeypatch):
    for i in range(3):
        snapshot_store.write_run(spark, scratch, f"r{i}", facts(spark, (3 * i, 1, i), (3 * i + 1, 2, None), (3 * i + 2, None, 5)))
    before, state = contents(snapshot_store.read_fact(spark, scratch)), snapshot_store.read_state(spark, scratch)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(snapshot_store, "commit", stop)
        with pytest.raises(InterruptedError):
            snapshot_store.compact(spark, scratch)
    assert snapshot_store.read_state(spark, scratch) == state
    assert contents(snapshot_store.read_fact(spark, scratch)) == before and sum(before.values()) == 9
    merged = snapshot_store.compact(spark, scratch)
    assert contents(snapshot_store.read_fact(spark, scratch)) == before
    assert {r.files for r in snapshot_store.day_report(spark, scratch).collect()} == {1}
    assert snapshot_store.compact(spark, scratch) == merged  # nothing is left to do
    snapshot_store.write_run(spark, scratch, "late", facts(spark, (20, 1, 8)))
    assert snapshot_store.compact(spark, scratch).version == merged.version + 2
    assert contents(snapshot_store.read_fact(spark, scratch)) == before + contents(facts(spark, (20, 1, 8)))


def test_an_append_during_a_compaction_is_kept(spark, scratch, monkeypatch):
    for i in range(2):
        snapshot_store.write_run(spark, scratch, f"r{i}", facts(spark, (i, 1, i)))
    publish = snapshot_store.commit

    def late(spark, store, change):
        monkeypatch.setattr(snapshot_store, "commit", publish)
        snapshot_store.write_run(spark, store, "meanwhile", facts(spark, (5, 1, 5), (6, 4, 6)))
        return publish(spark, store, change)

    monkeypatch.setattr(snapshot_store, "commit", late)
    snapshot_store.compact(spark, scratch)
    assert {r.popularity_measure_id for r in snapshot_store.read_fact(spark, scratch).collect()} == {0, 1, 5, 6}


def test_large_days_are_split(spark, scratch):
    for i in range(6):
        snapshot_store.write_run(spark, scratch, f"r{i}", facts(spark, *((1000 * i + k, 1, k) for k in range(500))))
    files, size = snapshot_store._day_sizes(spark, scratch, snapshot_store.read_state(spark, scratch))["pop_date=2022-05-03"]
    snapshot_store.compact(spark, scratch, file_bytes=size // 4)
    after, left = snapshot_store._day_sizes(spark, scratch, snapshot_store.read_state(spark, scratch))["pop_date=2022-05-03"]
    assert files == 6 and 1 < after <= 1 + left // (size // 4)
    assert snapshot_store.read_fact(spark, scratch).count() == 3000


def test_totals_take_readings_in_any_order(spark, scratch):
    # Monday 50, Wednesday 80 and, landing last, 20 from the Sunday before.
    for i, row in enumerate([(1, 0, 50), (2, 2, 80), (3, -1, 20)]):
        snapshot_store.write_run(spark, scratch, f"r{i}", facts(spark, row))
    found = snapshot_store.read_totals(spark, scratch).first()
    assert (found.first_value, found.last_value, found.total, found.valued) == (20, 80, 150, 3)
    odd = [(10, 2, None), (11, 2, 90), (12, None, 7), (13, -9, None)]
    for i in range(snapshot_store.TOTALS_PARTS):  # folds the partial totals on the way
        snapshot_store.write_run(spark, scratch, f"o{i}", facts(spark, *([odd[i]] if i < len(odd) else [])))
    assert len(snapshot_store.read_state(spark, scratch).totals) <= snapshot_store.TOTALS_PARTS
    whole = snapshot_store.totals_of(snapshot_store.read_fact(spark, scratch)).collect()
    assert snapshot_store.read_totals(spark, scratch).collect() == whole
    assert (whole[0].readings, whole[0].valued, whole[0].first_value, whole[0].last_value) == (7, 5, None, 90)


def test_the_day_report_does_not_copy_its_rows(spark, scratch):
    """Distinct recordings and files are counted apart; together, Spark copies each row for either count."""
    snapshot_store.write_run(spark, scratch, "a", facts(spark, (1, 0, 5), (2, 0, None), (3, 1, 5), (4, None, 5)))
    snapshot_store.write_run(spark, scratch, "b", facts(spark, (5, 0, 5)))
    report = snapshot_store.day_report(spark, scratch)
    assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()
    day = MONDAY.date()
    assert {tuple(r) for r in report.collect()} == {(day, 3, 1, 1, 2), (day + dt.timedelta(days=1), 1, 0, 1, 1), (None, 1, 0, 1, 1)}
